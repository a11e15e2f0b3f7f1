"""Column expressions for paper records."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid page number is one to nine ASCII digits with no other characters, not even a trailing newline.
PAGE_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"


def page_number(page_col: str) -> Column:
    """Parse a page number, returning null for values such as ``xiv``, ``e12`` or ``12-19``."""
    return F.when(
        F.col(page_col).rlike(PAGE_NUMBER_PATTERN), F.col(page_col).try_cast("long")
    )


def page_span(start_col: str = "page_start", end_col: str = "page_end") -> Column:
    """Return the end page minus the start page, or null if either is invalid. Negative spans are kept."""
    return page_number(end_col) - page_number(start_col)


def has_element(array_col: str) -> Column:
    """Check whether the array has at least one non-null element. Never returns null."""
    return F.array_max(array_col).isNotNull()


def fingerprint(columns: Iterable[str]) -> Column:
    """Compute a 16-byte row hash over ``columns``.

    This allows deduplication without shuffling abstracts. The row is serialised to JSON first
    because Spark's row hashes skip nulls and so cannot distinguish ``[a, null]`` from ``[a]``.
    """
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
    )
