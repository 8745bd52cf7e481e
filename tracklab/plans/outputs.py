"""Where a job writes its outputs, and how many rows each has."""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklab.session import output_root
from tracklab.sources.writers import (
    arranged,
    read_tsv_table,
    write_csv_table,
    write_parquet_table,
    write_partitioned_parquet,
    write_tsv_table,
)

COUNTS_SCHEMA = T.StructType([T.StructField("output", T.StringType()), T.StructField("rows", T.LongType())])


class Outputs:
    """Writes outputs of one job under one folder and records their row counts.

    Counts are observed while the write runs (``DataFrame.observe``), so no
    second pass over an output is needed to count it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{output_root(spark)}/{job}"
        self.counts: list[tuple[str, int]] = []
        self._lock = threading.Lock()

    def run_chains(self, *chains: Callable[[], object]) -> None:
        """Run independent chains of outputs at the same time.

        Each chain writes its outputs in order; chains share nothing but the
        source tables, so Spark schedules their jobs side by side and the
        cluster stays busy while one chain waits on a straggler.  Counts are
        listed in a fixed order afterwards.
        """
        with ThreadPoolExecutor(max_workers=min(len(chains), 8)) as pool:
            for future in [pool.submit(chain) for chain in chains]:
                future.result()

    def path(self, name: str) -> str:
        """Folder of one output."""
        return f"{self.root}/{name}"

    def _observed(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        obs = Observation()
        return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs

    def _record(self, name: str, obs: Observation, record: bool) -> None:
        if record:
            rows = int(obs.get["rows"])
            with self._lock:
                self.counts.append((name, rows))

    def parquet(self, name: str, df: DataFrame, max_files: int | None = None, record: bool = True, **layout: list[str]) -> DataFrame:
        """Write Parquet, record its rows (unless ``record`` is false) and return the written table.

        ``layout`` is as in :func:`write_parquet_table`.
        """
        # Counted after the rows are arranged, as Spark reads them twice to sort them across files.
        observed, obs = self._observed(arranged(df, max_files, **layout))
        write_parquet_table(observed, self.path(name))
        self._record(name, obs, record)
        return self.spark.read.parquet(self.path(name))

    def partitioned(self, name: str, df: DataFrame, col: str) -> DataFrame:
        """Write Parquet with one folder per value of ``col``."""
        observed, obs = self._observed(df)
        write_partitioned_parquet(observed, self.path(name), col)
        self._record(name, obs, True)
        return self.spark.read.parquet(self.path(name))

    def tsv(self, name: str, df: DataFrame, header: bool = False) -> DataFrame:
        """Write tab-separated text and return it read back with the same schema."""
        observed, obs = self._observed(df)
        write_tsv_table(observed, self.path(name), header=header)
        self._record(name, obs, True)
        schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
        return read_tsv_table(self.spark, self.path(name), schema, header=header)

    def csv(self, name: str, df: DataFrame) -> None:
        """Write comma-separated text with a header."""
        observed, obs = self._observed(df)
        write_csv_table(observed, self.path(name), header=True)
        self._record(name, obs, True)

    def result(self) -> DataFrame:
        """One row per recorded output: its name and row count."""
        return self.spark.createDataFrame(sorted(self.counts), COUNTS_SCHEMA)
