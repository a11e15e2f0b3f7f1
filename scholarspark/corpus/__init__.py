"""Corpus data model: raw rows are normalized into records, and records with the same id form a paper."""
