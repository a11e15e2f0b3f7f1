"""Data cleaning, reporting, graph analysis and machine learning on large collections of research papers."""

__version__ = "0.1.0"
