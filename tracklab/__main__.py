"""Run one job or report from the command line.

    python -m tracklab <name> <data_dir> [--output-dir DIR] [--show N]

On a cluster, ship the package with ``--py-files`` and submit this file:
``spark-submit --py-files tracklab.zip tracklab/__main__.py <name> <data_dir>``.

``name`` is a job (``feature_report_job``, ``artist_graph_job``,
``profile_and_gate_job``, ``frequency_job``, ``notebook_overview_job``,
``ingest_job``, ``file_gate_job``, ...) or any report of ``tracklab.plans``.  Jobs write their
outputs under ``--output-dir`` (or the session's configured output folder);
reports print their first rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tracklab.plans import catalogue_jobs, exports, file_jobs, graph_reports, jobs, line_reports, model_jobs, recording_jobs, reports
from tracklab.session import OUTPUT_DIR_CONF

MODULES = (jobs, catalogue_jobs, file_jobs, model_jobs, recording_jobs, reports, graph_reports, line_reports, exports)


def find(name: str):
    """The job or report function called ``name``."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "").startswith("tracklab."):
            return fn
    raise SystemExit(f"unknown job or report: {name}")


def main(argv: list[str] | None = None) -> None:
    """Parse arguments, run the named job or report and show its first rows."""
    parser = argparse.ArgumentParser(prog="tracklab", description=__doc__.splitlines()[0])
    parser.add_argument("name")
    parser.add_argument("data_dir")
    parser.add_argument("--output-dir")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    # No web UI: batch runs are observed through logs and the event log.
    spark = (
        SparkSession.builder.appName(f"tracklab-{args.name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.output_dir:
        spark.conf.set(OUTPUT_DIR_CONF, args.output_dir)
    find(args.name)(spark, args.data_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
