"""Strict number parsing and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in plain decimal or scientific notation: 12, -0.5, .5, 4e1, 2.1e-04.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str) -> Column:
    """Read text as a double; NULL unless it is a decimal or scientific number.

    A plain cast would also accept words such as ``Infinity`` or suffixes such
    as ``1d``; the pattern keeps the accepted forms to written numbers.
    """
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Read text as an integer; scientific forms such as ``4e1`` are allowed.

    Digits-only text is cast exactly; other numbers must have an integral
    value that fits the target type.
    """
    t = _col(text)
    as_double = parse_number(t)
    return (
        F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))
        .when(
            as_double.isNotNull() & (as_double == F.floor(as_double)),
            as_double.try_cast(type_name),
        )
    )


def finite(col: Column | str) -> Column:
    """The value as a double, with NaN turned into NULL."""
    c = _col(col).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))
