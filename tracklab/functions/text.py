"""String expressions: trimming, list splitting and raw-line normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when raw lines are normalised:
# space, tab, carriage return, line feed, vertical tab and form feed.
WHITESPACE = " \t\r\n\x0b\f"
_WS_CLASS = "[ \\t\\r\\n\\x0B\\f]"

# Bracket characters deleted from raw lines.
BRACKETS = "[]{}()"
_BRACKET_CLASS = "[\\[\\]{}()]"


def trim_chars(col: Column | str, chars: str = " ") -> Column:
    """Remove every character of ``chars`` from both ends of ``col``."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(chars))


def split_items(col: Column | str, sep: str = ";") -> Column:
    """Split a delimited list, keeping empty and trailing items."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, _regex_literal(sep), -1)


def comma_pieces(col: Column | str) -> Column:
    """Pieces of a line between commas, quotes ignored, empty pieces kept."""
    return split_items(col, ",")


def normalize_line(col: Column | str) -> Column:
    """Trim both ends, collapse whitespace around commas, delete brackets.

    The steps run in this order, so ``'a,( b)'`` keeps the space that was
    inside the brackets and becomes ``'a, b'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = F.btrim(c, F.lit(WHITESPACE))
    c = F.regexp_replace(c, f"{_WS_CLASS}*,{_WS_CLASS}*", ",")
    return F.regexp_replace(c, _BRACKET_CLASS, "")


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
