"""Scan every version of every text for secrets, each distinct content once.

A text is known by the SHA-256 digest of its bytes, as in a version control
system: all paths, copies and earlier versions with the same content are one
blob.  A ledger on shared storage says which blobs have been scanned with which
version of which rule, and what was found.  A run scans only what the ledger
lacks, appends it, and joins the findings back to all rows that hold the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tracklab.llm.spans import find_spans, tagged
from tracklab.llm.tables import documents_of
from tracklab.sources.intermediate import saved


@dataclass(frozen=True)
class Rule:
    """What to look for.  A change to any field needs a new version, or old blobs keep their old findings."""

    name: str
    version: int
    pattern: str
    shortest: int
    # The part of the match whose length counts.
    group: int = 0
    if_contains: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"

    def find(self, text: Column) -> Column:
        long_enough = lambda x: F.length(F.regexp_extract(x["value"], self.pattern, self.group)) >= self.shortest
        return F.filter(find_spans(text, self.pattern, self.if_contains), long_enough)


RULES = (
    Rule(
        "assign", 1,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12, 1, (":", "="),
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 18, 0, ("AKIA",)),
    Rule("hex", 1, r"[0-9a-f]{16,}+", 16),
)

LEDGER = "blob string, scanned array<string>, findings array<struct<start:int,rank:int,end:int,kind:string>>"


def read_ledger(docs: DataFrame, folder: str) -> DataFrame:
    """The ledger in a folder; an absent one is empty."""
    spark = docs.sparkSession
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def update_ledger(docs: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the blobs of ``docs`` (doc_id, text) for the rule versions that the ledger lacks, and append them."""
    known = (
        read_ledger(docs, folder)
        .groupBy("blob")
        .agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("done"))
    )
    blobs = docs.select(F.sha2("text", 256).alias("blob"), "text").dropDuplicates(["blob"])
    current = F.array(*[F.lit(r.key) for r in rules])
    missing = F.array_except(current, F.coalesce("done", F.array().cast("array<string>")))
    pending = blobs.join(known, "blob", "left").withColumn("scanned", missing).filter(F.size("scanned") > 0)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    # A finding is kept under its rule's version, so that it ends with it.
    found = {r.key: F.when(F.array_contains("scanned", r.key), r.find(F.col("text"))).otherwise(none) for r in rules}
    pending.select("blob", "scanned", tagged(found).alias("findings")).write.mode("append").parquet(folder)


def find_secrets(
    docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Find secrets in every row, whatever path or version it is.

    ``ledger`` is a folder on shared storage that belongs to these scans; it is
    made by the first one.  Returns one row for each input row: ``doc_id`` and
    ``findings``, an array of ``start``, ``end`` (code points, end exclusive),
    ``kind`` and ``rank`` (the rule's number), sorted by start, then rule.

    Null and empty texts have no findings.  Repeated rows and rows without an id
    are each answered.
    """
    docs = documents_of(docs, id_col, text_col)
    update_ledger(docs, ledger, rules)
    current = F.array(*[F.lit(r.key) for r in rules])
    of_rule = lambda x: F.struct(
        x["start"].alias("start"), (F.array_position(current, x["kind"]) - 1).cast("int").alias("rank"), x["end"].alias("end"),
        F.regexp_replace(x["kind"], "@[0-9]+$", "").alias("kind"),
    )
    kept = F.transform(F.filter("findings", lambda x: F.array_contains(current, x["kind"])), of_rule)
    # Of blobs with findings only; a blob has one ledger row for each run that scanned it.
    findings = saved(
        read_ledger(docs, ledger)
        .filter(F.size("findings") > 0)
        .select("blob", kept.alias("findings"))
        .filter(F.size("findings") > 0)
        .groupBy("blob")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings")),
        "findings",
    )
    paths = saved(docs.select("doc_id", F.sha2("text", 256).alias("blob")), "paths")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return paths.join(findings, "blob", "left").select("doc_id", F.coalesce("findings", none).alias("findings"))
