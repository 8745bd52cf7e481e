"""Turn raw documents into token files for training, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes the
result of every stage to shared storage and reads it back for the next, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklab.llm.decontamination import find_benchmark_text
from tracklab.llm.importance import Selection
from tracklab.llm.jaccard_join import jaccard_components
from tracklab.llm.mixing import mixed_documents
from tracklab.llm.queries import encoded_documents
from tracklab.llm.tables import read_table
from tracklab.sources.intermediate import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not resemble those labelled as good."""
    return Selection(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is in ``ids``, and all rows without an id."""
    return docs.join(ids, "doc_id", "left_semi").select(docs.columns).union(docs.filter("doc_id is null"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that links of similarity join, keep the one with the smallest id.

    Of rows that share an id one is kept.  Rows without an id can't be named as
    another's copy and stay.
    """
    groups = jaccard_components(docs)
    kept = _only(docs, saved(groups.filter("doc_id = component_id").select("doc_id").distinct(), "kept-ids"))
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    numbered = kept.filter("doc_id is not null").select(F.struct("*").alias("row"), number.alias("number"))
    return numbered.filter("number = 1").select("row.*").union(kept.filter("doc_id is null"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = saved(found.filter("n_hit > 0").select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, most_repeats=2)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; return where each document is in them."""
    return encoded_documents(spark, docs)


STAGES = [
    ("keep_good", keep_good),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_text", drop_benchmark_text),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
