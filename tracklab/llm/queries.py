"""The corpus operators as reports over the tables of a data folder.

Each function takes a session and the folder that holds ``documents`` and, where
they are needed, ``benchmark`` and ``labels``.  It applies an operator to every
row and adds digests that make results easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.llm.decontamination import find_benchmark_text
from tracklab.llm.exact_dedup import exact_duplicates
from tracklab.llm.importance import Selection
from tracklab.llm.jaccard_join import jaccard_components
from tracklab.llm.line_dedup import LineIndex
from tracklab.llm.mixing import mix_sources
from tracklab.llm.pii import KINDS, find_personal_data
from tracklab.llm.secret_scan import RULES, find_secrets
from tracklab.llm.sequence_packing import pack_sequences
from tracklab.llm.spans import written
from tracklab.llm.tables import read_table
from tracklab.llm.token_alignment import align_tokens
from tracklab.llm.token_counts import count_pieces
from tracklab.llm.token_files import read_documents, write_token_files
from tracklab.sources.intermediate import new_folder


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces_file() -> str:
    """The SentencePiece model in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing terms in each document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[_count(F.col("entities"), k) for k in KINDS[:4]],
        F.sha2(written(F.col("entities")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("entities", "terms"))).alias("spans"),
    )


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return count_pieces(read_table(spark, data_dir, "documents"), tokenizer_file())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles good text, and whether it is kept."""
    return Selection(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).decisions()


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of identical ones stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines that an earlier one has."""
    docs = read_table(spark, data_dir, "documents")
    index = LineIndex(spark, new_folder(spark, "line-index"))
    index.add(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token files; what the files say of each document."""
    return encoded_documents(spark, read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write token files and read back start, length and checksum of each document."""
    folder = new_folder(spark, "token-files")
    write_token_files(docs, folder, tokenizer_file(), end_id=2)
    return read_documents(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix with weighted sources."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most_repeats=2)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, from a ledger that starts empty."""
    found = find_secrets(read_table(spark, data_dir, "documents"), new_folder(spark, "blob-ledger"))
    spans = written(F.col("findings"))
    return found.select("doc_id", *[_count(F.col("findings"), r.name) for r in RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers go together in each document."""
    return align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(), pieces_file())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_file(), size=1024, end_id=0)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
