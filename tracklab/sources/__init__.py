"""Readers and writers for catalogue tables."""

from tracklab.sources.tables import (
    read_energy_lookup,
    read_track_csv,
    read_track_lines,
    read_track_rows,
    select_named,
    table_path,
)
from tracklab.sources.writers import (
    read_csv_table,
    read_tsv_table,
    write_csv_table,
    write_parquet_table,
    write_partitioned_parquet,
    write_tsv_table,
)

__all__ = [
    "read_csv_table",
    "read_energy_lookup",
    "read_track_csv",
    "read_track_lines",
    "read_track_rows",
    "read_tsv_table",
    "select_named",
    "table_path",
    "write_csv_table",
    "write_parquet_table",
    "write_partitioned_parquet",
    "write_tsv_table",
]
