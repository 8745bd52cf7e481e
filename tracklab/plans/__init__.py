"""Named reports and jobs over a folder of catalogue tables.

Each report is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and chains operators.  Where a report's
result can be stated in SQL, the SQL text sits beside it as a constant
(``<NAME>_SQL``), written for DuckDB over views named after the tables; the
tests compare both.
"""
