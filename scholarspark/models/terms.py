"""Term extraction from paper titles and keywords, for use as model features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarspark.functions.text import tokenize_words


def extract_terms() -> Column:
    """Return the distinct tokens in a record's full title and all its keywords."""
    return F.array_distinct(tokenize_words(F.concat_ws(" ", "title", "keywords")))
