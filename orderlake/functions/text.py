"""Text normalization. Whitespace and case handling are ASCII-only, so a non-breaking space is ordinary text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.logic import any_of

_IRREGULAR_WHITESPACE = ("\n", "\t", "\r", "\v", "\f", "  ")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space. `text` is evaluated several times, so keep it cheap."""
    # Most text needs no change, and substring checks detect that in a third of the time the regex takes.
    needs_cleanup = any_of(
        F.contains(text, F.lit(whitespace)) for whitespace in _IRREGULAR_WHITESPACE
    )
    return F.call_function(
        "if", needs_cleanup, F.regexp_replace(text, r"\s+", " "), text
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(_is_ascii(text), F.lower(text)).otherwise(translated)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(_is_ascii(text), F.upper(text)).otherwise(translated)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def digest(content: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash of the content, used in place of long text in shuffles."""
    return F.unhex(F.sha2(content, 256))


def _is_ascii(text: Column | str) -> Column:
    """Return whether the text is all ASCII, in which case the faster Unicode-aware case functions are equivalent."""
    return F.length(text) == F.octet_length(text)
