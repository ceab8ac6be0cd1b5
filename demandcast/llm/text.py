"""Column expressions for splitting text into words and lines."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, size, split

# Spark regexes treat only these six ASCII characters as whitespace.
WHITE_SPACE = " \t\n\v\f\r"
WORD = r"\S+"


def text_or_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by an empty string."""
    return coalesce(col(name), lit(""))


def words(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of the pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in the text."""
    return size(words(text)).cast("long")


def lines(text: Column) -> Column:
    """Split the text on line feeds, keeping empty lines so that the split is reversible."""
    return split(text, "\n", -1)


def has_word(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(WORD)
