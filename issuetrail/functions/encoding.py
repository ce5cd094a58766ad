"""Encodings for storing arbitrary text in a single field of a tab-separated line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuetrail.functions.text import matches

_BASE64_ALPHABET = "A-Za-z0-9+/"


def to_base64(content: Column) -> Column:
    """Encode text (as UTF-8) or bytes as standard padded base64, without Spark's line wrapping."""
    return _apply_substitutions(F.base64(content.cast("binary")), ("\r\n", ""))


def is_base64(text: Column) -> Column:
    """Check whether the entire string is standard padded base64."""
    return (F.octet_length(text) % 4 == 0) & matches(
        text, f"[{_BASE64_ALPHABET}]*+={{0,2}}"
    )


def from_base64(text: Column) -> Column:
    """Decode base64 to text; return null if decoding fails or the result is not valid UTF-8."""
    return utf8_text(F.try_to_binary(text, F.lit("base64")))


def utf8_text(content: Column) -> Column:
    """Decode bytes as UTF-8; return null if they are invalid."""
    return F.try_validate_utf8(content.cast("string"))


def extract_base64_groups(text: Column) -> Column:
    """Extract the decodable part of possibly malformed base64.

    Strips non-base64 characters and keeps complete four-character groups, up to and including
    the first group that contains padding.
    """
    cleaned = F.regexp_replace(text, f"[^{_BASE64_ALPHABET}=]+", "")
    unpadded_length = F.length(F.substring_index(cleaned, "=", 1))
    n_groups = F.least(F.floor(F.length(cleaned) / 4), F.floor(unpadded_length / 4) + 1)
    return F.left(cleaned, (n_groups * 4).cast("int"))


def decode_base64_groups(groups: Column) -> Column:
    """Decode the output of `extract_base64_groups`, allowing padding anywhere in the last group.

    Each `=` is decoded as zero bits and removes one of that group's three output bytes.
    """
    decoded = F.unbase64(_apply_substitutions(groups, ("=", "A")))
    n_padding = F.length(groups) - F.length(_apply_substitutions(groups, ("=", "")))
    return F.substr(decoded, F.lit(1), F.length(decoded) - F.least(n_padding, F.lit(3)))


def escape_field(text: Column) -> Column:
    """Replace backslashes, tabs and newlines with backslash escape sequences."""
    return _apply_substitutions(text, ("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"))


def unescape_field(field: Column) -> Column:
    """Reverse `escape_field`, scanning left to right. Unrecognized escapes are left unchanged."""
    # An escaped field contains no literal tabs, so tabs can mark decoded characters and prevent
    # double unescaping.
    with_placeholders = _apply_substitutions(
        field, (r"\\", "\tb"), (r"\t", "\tt"), (r"\n", "\n")
    )
    return _apply_substitutions(with_placeholders, ("\tb", "\\"), ("\tt", "\t"))


def _apply_substitutions(text: Column, *substitutions: tuple[str, str]) -> Column:
    for old, new in substitutions:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
