"""What a delivered version of a table would change in the current one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _compared(rows: DataFrame, column: str) -> Column:
    """A column as it is compared: text without outer spaces; empty text and NaN are NULL."""
    kind, value = rows.schema[column].dataType.typeName(), F.col(column)
    if kind == "string":
        return F.nullif(F.btrim(value, F.lit(" ")), F.lit(""))
    return F.when(~F.isnan(value), value) if kind in ("double", "float") else value


def table_changes(current: DataFrame, delivered: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key``, ``status`` and ``changed_columns`` for every key on either side.

    Both tables have one row for each key, and none without.  ``status`` is 'new' if
    only the delivered table has the key, 'missing' if only the current one has,
    'changed' if any of ``columns`` differs, else 'same'.
    """
    old = current.select(key, F.struct(*[_compared(current, c).alias(c) for c in columns]).alias("old"))
    new = delivered.select(key, F.struct(*[_compared(delivered, c).alias(c) for c in columns]).alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.when(both, differing).otherwise(F.array().cast("array<string>"))
    status = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "missing")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("same")
    )
    joined = old.join(new, key, "full").select(key, "old", "new", changed.alias("changed_columns"))
    return joined.select(key, status.alias("status"), "changed_columns")
