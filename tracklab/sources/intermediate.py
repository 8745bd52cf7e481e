"""Tables that a job keeps between its steps, on storage that all machines share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tracklab.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder for one run, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


# For tables whose rows take a megabyte or so.  Without a limit, Parquet holds a hundred rows
# before it looks at their size, and readers hold thousands of one row group at once.
LARGE_ROWS = {"parquet.block.row.count.limit": 4}


def saved(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write a table to shared storage and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values that depend on how rows were dealt to tasks stay as they are.
    Spark also knows the table's size, and can split a hot key in a join with it.
    With ``large_rows`` only a few rows are held in memory at once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
