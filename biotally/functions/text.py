"""Expressions for cleaning and splitting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that feeds use for missing values.
NULL_PLACEHOLDERS = ("", "null", "none", "nan")

# Unicode whitespace, including the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The same characters, for use inside a regex character class.
WHITE_SPACE_RANGES = r"\p{IsWhite_Space}\x1c-\x1f"


def strip_text(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Trimming a character set is slow, and most text starts and ends with visible ASCII.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = F.ascii(text).between(ord("!"), ord("~")) & last_byte.between(
        b"!", b"~"
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalize_text(text: Column) -> Column:
    """Apply strict cleaning: lowercase and trim spaces, preserving other whitespace."""
    return F.lower(F.trim(text))


def scrub_text(text: Column) -> Column:
    """Apply tolerant cleaning: lowercase, trim whitespace and replace placeholders with null."""
    return nullify_placeholder(F.lower(strip_text(text)))


def nullify_placeholder(text: Column) -> Column:
    """Return null if the text exactly matches a placeholder, otherwise the text unchanged."""
    return F.when(~text.isin(*NULL_PLACEHOLDERS), text)


def is_usable(text: Column) -> Column:
    """Check that the text is neither null nor exactly a placeholder. Never returns null."""
    return text.isNotNull() & ~text.isin(*NULL_PLACEHOLDERS)


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_words(text: Column) -> Column:
    """Split on runs of whitespace, ignoring leading and trailing whitespace."""
    return F.split(strip_text(text), f"[{WHITE_SPACE_RANGES}]+")


def split_lines(text: Column) -> Column:
    """Split on LF or CRLF and drop empty lines."""
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def chunk_by_lines(text: Column, chunk_size: int) -> Column:
    """Split the text at line boundaries into chunks of about ``chunk_size`` characters."""
    chunks = F.regexp_extract_all(
        text, F.lit(rf"(?s).{{1,{chunk_size}}}+[^\n]*+\n?"), 0
    )
    return F.when(F.octet_length(text) > chunk_size, chunks).otherwise(F.array(text))
