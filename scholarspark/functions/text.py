"""Normalise titles and names for comparison."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{Nd}]+"

# Han script has no spaces between words, so each Han character is a separate token.
WORD_PATTERN = r"\p{IsHan}|[[\p{L}\p{Nd}]&&\P{IsHan}]+"


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build a translation table from precomposed lowercase letters to their Unicode NFD base letters."""
    decomposed = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))
        for code_point in range(0xC0, 0x3100)
    }
    base_by_letter = {
        letter: parts[0]
        for letter, parts in decomposed.items()
        if letter.isalpha() and letter == letter.lower() and len(parts) > 1
    }
    return "".join(base_by_letter), "".join(base_by_letter.values())


def keep_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and keep only letters and decimal digits. Accents are preserved."""
    return F.regexp_replace(F.lower(text), NON_ALPHANUMERIC_PATTERN, "")


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, strip accents and join its words with single spaces."""
    unaccented = F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_table()), r"\p{M}+", ""
    )
    return F.trim(F.regexp_replace(unaccented, NON_ALPHANUMERIC_PATTERN, " "))


def tokenize_words(text: Column | str) -> Column:
    """Split the text into an array of normalised words."""
    return F.regexp_extract_all(normalize_text(text), F.lit(WORD_PATTERN), 0)


def trigrams(normalized_text: Column | str) -> Column:
    """Return the distinct character trigrams of normalised text, padded with a space at each end."""
    padded = F.concat(F.lit(" "), normalized_text, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(...))."), 1))


def normalize_name(name: Column | str) -> Column:
    """Normalise a person's name, reordering ``Family, Given`` to put the family name last."""
    return normalize_text(F.regexp_replace(name, r"\A([^,]*),([^,]*)\z", "$2 $1"))


def family_name(normalized_name: Column | str) -> Column:
    return F.substring_index(normalized_name, " ", -1)


def initial_and_family(normalized_name: Column | str) -> Column:
    """Abbreviate a normalised name to its first initial and family name, such as ``a lovelace``."""
    return F.regexp_replace(normalized_name, r"\A(\S).* (\S+)\z", "$1 $2")


def is_abbreviated(normalized_name: Column | str) -> Column:
    """Check whether only initials precede the family name."""
    return F.regexp_like(normalized_name, F.lit(r"\A(\S )++\S+\z"))


def containment(left: Column | str, right: Column | str) -> Column:
    """Return the overlap coefficient (intersection size / smaller set size), or null if either set is null or empty."""
    return F.try_divide(
        F.array_size(F.array_intersect(left, right)),
        F.least(F.size(left), F.size(right)),
    )
