"""Column expressions shared by the operators (all built-in Spark functions)."""
from tracklab.functions.draws import md5_draw
from tracklab.functions.numbers import finite, parse_integer, parse_number
from tracklab.functions.text import (
    WHITESPACE,
    comma_pieces,
    normalize_line,
    split_items,
    trim_chars,
)

__all__ = [
    "WHITESPACE",
    "comma_pieces",
    "finite",
    "md5_draw",
    "normalize_line",
    "parse_integer",
    "parse_number",
    "split_items",
    "trim_chars",
]
