"""Stripping and tokenising text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Python's str.strip removes. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def tokens(text: Column | str) -> Column:
    """Lowercase the text and tokenise it into runs of Unicode letters, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def total_length(text: Column | str) -> Column:
    """Sum text lengths in code points across rows, treating null as empty."""
    return F.coalesce(F.sum(F.length(text)), F.lit(0))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash for use as a join or comparison key; null for null input."""
    return F.unhex(F.sha2(text, 256))
