"""Writers with explicit layout control, and matching readers.

Every writer overwrites by default, so a rerun replaces its output instead
of duplicating it; ``mode='append'`` must be asked for.  ``max_files`` bounds
the number of data files with a final round-robin repartition.  Unlike
``coalesce``, that leaves the upstream stages at full parallelism; it is
meant for small results such as summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# NULL is written as nothing between separators, and an empty text as two quotes.
# The reader is told to call the former this, so that it stays apart from the latter.
READ_NULL = "\u0000NULL\u0000"


def arranged(
    df: DataFrame, max_files: int | None = None, repartition_by: list[str] | None = None, cluster_by: list[str] | None = None
) -> DataFrame:
    """The rows dealt out to files as :func:`write_parquet_table` describes it."""
    if cluster_by:
        parts = max_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartitionByRange(parts, *cluster_by).sortWithinPartitions(*cluster_by)
    if repartition_by:
        n = max_files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        return df.repartition(int(n), *repartition_by)
    if max_files:
        return df.repartition(max_files)
    return df


def write_parquet_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    max_files: int | None = None,
    repartition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
) -> None:
    """Parquet, optionally capped at ``max_files``.

    ``repartition_by`` puts rows that agree in these columns into one file.
    ``cluster_by`` sorts the table across its files, so a reader that filters by
    the first of these columns skips most of them; a frequent value can span files.
    """
    arranged(df, max_files, repartition_by, cluster_by).write.mode(mode).parquet(path)


def write_partitioned_parquet(
    df: DataFrame, path: str, partition_col: str, mode: str = "overwrite"
) -> None:
    """One folder per value of ``partition_col`` (NULL gets its own folder).

    Rows are first clustered by the partition column so each task writes few
    folders.
    """
    df.repartition(partition_col).write.mode(mode).partitionBy(partition_col).parquet(path)


def _text_options(sep: str, header: bool) -> dict:
    return {
        "sep": sep,
        "header": str(header).lower(),
        "quote": '"',
        "escape": '"',
        "quoteAll": "false",
        "nullValue": "",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "lineSep": "\n",
    }


def write_csv_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    header: bool = True,
    sep: str = ",",
    max_files: int | None = None,
) -> None:
    """Delimited UTF-8 text; fields with separators, quotes or line breaks are quoted."""
    writer = arranged(df, max_files, None).write.mode(mode)
    writer.options(**_text_options(sep, header)).csv(path)


def write_tsv_table(
    df: DataFrame, path: str, mode: str = "overwrite", header: bool = False, max_files: int | None = None
) -> None:
    """Tab-separated text, no header by default."""
    write_csv_table(df, path, mode=mode, header=header, sep="\t", max_files=max_files)


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, header: bool = True, sep: str = ","
) -> DataFrame:
    """Read text written by :func:`write_csv_table` back with an explicit schema."""
    opts = _text_options(sep, header)
    opts.update({"nullValue": READ_NULL, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST", "nanValue": "NaN"})
    return spark.read.schema(schema).options(**opts).csv(path)


def read_tsv_table(spark: SparkSession, path: str, schema: StructType, header: bool = False) -> DataFrame:
    """Read text written by :func:`write_tsv_table`."""
    return read_csv_table(spark, path, schema, header=header, sep="\t")
