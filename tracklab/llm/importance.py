"""Select documents that resemble target text, by importance resampling.

Two bags of hashed words and word pairs are counted: one over documents labelled
as good (the target), one over all documents (the raw text).  Each distinct text
counts once: labels seldom cover all copies of a text, whose words would look rare
in the target.  A document's
weight is the logarithm of how much likelier the target makes it.  Adding Gumbel
noise to the weights and keeping the k largest draws k documents without
replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklab.llm.bitmaps import flagged, place_of
from tracklab.llm.hashing import WHITE_SPACE, byte_classes, run_hashes, text_chunks, word_hashes
from tracklab.llm.mixing import PLACE_BITS, budget_thresholds
from tracklab.sources.intermediate import saved

# Words and pairs are counted in this many buckets, whatever the corpus holds.
BUCKETS = 2**20
# Text whose words are counted at once; that takes a few hundred bytes for each byte of it.
CHUNK_BYTES = 250_000
# Counts travel in so many parts.
PARTS = 64
# The counts of so many tasks are added first, then their sums, so no task holds those of all.
TEAM = 32
COUNTS = "part int, team int, places binary, raw binary, target binary"
# A bucket counts only if the target's count is far from what raw text lets
# expect: by a factor of e at least, and with a deviance that chance rarely gives.
LEAST_RATIO = 1.0
LEAST_DEVIANCE = 20.0
# Weights beyond this are as sure as can be.
LARGEST_WEIGHT = 1000.0
# Labelled good documents that are counted as target; of more, a random part of about this size.
# Their ids are broadcast, at 8 bytes each.
TARGET_DOCUMENTS = 200_000
# One labelled document in five is not counted as target and serves to find the cut.
HELD_OUT = 5

_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words, marks and pairs of neighbours, and the text that each belongs to.

    Each text names a bucket once: a word that one text repeats is no more evidence than a single one.
    """
    words, counts = word_hashes(data, bounds, byte_classes(WHITE_SPACE, _PUNCTUATION))
    owner = np.repeat(np.arange(len(counts)), counts)
    together = owner[1:] == owner[:-1]
    buckets = (np.concatenate([words, run_hashes(words, 2)[together]]) % np.uint64(BUCKETS)).astype(np.int64)
    both = np.unique(np.concatenate([owner, owner[1:][together]]) * BUCKETS + buckets)
    return both % BUCKETS, both // BUCKETS


def _used(raw: np.ndarray, target: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The buckets of a part that have counts, and these counts; a task with little text has few."""
    places = np.flatnonzero(raw)
    return places.astype(np.uint32).tobytes(), raw[places].tobytes(), target[places].tobytes()


def _sums(counts: Iterable[tuple[bytes, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The counts of all buckets of one part."""
    raw, target = np.zeros(BUCKETS // PARTS, np.int64), np.zeros(BUCKETS // PARTS, np.int64)
    for places, more_raw, more_target in counts:
        at = np.frombuffer(places, np.uint32)
        raw[at] += np.frombuffer(more_raw, np.int64)
        target[at] += np.frombuffer(more_target, np.int64)
    return raw, target


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        is_target = batch.column("is_target").to_numpy(zero_copy_only=False).astype(bool)
        for row, data, bounds in text_chunks(batch, chunk_bytes=CHUNK_BYTES):
            buckets, owner = features(data, bounds)
            np.add.at(raw, buckets, 1)
            np.add.at(target, buckets[is_target[row + owner]], 1)
    team = TaskContext.get().partitionId() // TEAM
    for part, counts in enumerate(zip(np.split(raw, PARTS), np.split(target, PARTS))):
        yield _row(part, team, *_used(*counts))


def _row(part: int, team: int, *counts: bytes) -> pa.RecordBatch:
    names = [x.split()[0] for x in COUNTS.split(", ")]
    return pa.record_batch([pa.array([part], pa.int32()), pa.array([team], pa.int32()), *([x] for x in counts)], names)


def _add(counts: pa.Table) -> pa.Table:
    columns = [counts.column(c).to_pylist() for c in ("places", "raw", "target")]
    return pa.Table.from_batches([_row(counts["part"][0].as_py(), counts["team"][0].as_py(), *_used(*_sums(zip(*columns))))])


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The weight of each bucket: log of target over raw likelihood, or 0 where that may be chance."""
    expected = raw * (target.sum() / max(1, raw.sum()))
    ratio = np.log((target + 1) / (expected + 1))
    deviance = 2 * (target * np.log(np.maximum(target, 1) / np.maximum(expected, 1e-9)) - target + expected)
    return np.where((np.abs(ratio) >= LEAST_RATIO) & (deviance >= LEAST_DEVIANCE), ratio, 0).astype(np.float32)


def distinct_texts(marked: DataFrame) -> DataFrame:
    """One row for each distinct text of (is_target, text); it is target if any copy is.

    Only texts that may have copies are shuffled.  A text whose digest has the place
    of a copied one is shuffled too, and still counts once.
    """
    marked = marked.withColumn("digest", F.xxhash64("text"))
    copied = marked.groupBy("digest").count().filter("count > 1")
    told = flagged(marked, place_of("digest"), copied, place_of("digest"), "may_be_copied")
    # Each task drops the copies it sees before texts are sent, so a large group of them burdens none.
    once = told.filter("may_be_copied").groupBy("digest").agg(F.max("is_target").alias("is_target"), F.first("text").alias("text"))
    return told.filter("not may_be_copied").select("is_target", "text").union(once.select("is_target", "text"))


def fit(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Count both bags over all distinct texts of (doc_id, text) and return the weights of the buckets.

    ``labelled`` has ``doc_id`` and ``good``, one row for each id.  What comes to
    the Spark driver has the size of the buckets, whatever the corpus holds.
    """
    counted = labelled.filter(F.col("good") & (F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) > 0))
    share = min(1.0, TARGET_DOCUMENTS / max(1, counted.count()))
    counted = counted.filter(F.pmod(F.xxhash64(F.lit("target"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    marked = docs.join(F.broadcast(counted), "doc_id", "left").select(F.coalesce("good", F.lit(False)).alias("is_target"), "text")
    sums = distinct_texts(marked).mapInArrow(_count, COUNTS)
    for group in (("part", "team"), ("part",)):
        sums = sums.groupBy(*group).applyInArrow(_add, COUNTS)
    parts = sorted(sums.collect(), key=lambda r: r["part"])
    if not parts:
        return np.zeros(BUCKETS, np.float32)
    raw, target = zip(*(_sums([(r["places"], r["raw"], r["target"])]) for r in parts))
    return log_ratios(np.concatenate(raw).astype(float), np.concatenate(target).astype(float))


def weight_of(ratios: np.ndarray) -> Callable[[Column], Column]:
    """A function of a text column: the log weight of each text."""
    shared = ratios

    # Arrow hands over the texts as they are; as Python strings they would be in memory several times.
    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts))
        for row, data, bounds in text_chunks(pa.record_batch({"text": texts}), chunk_bytes=CHUNK_BYTES):
            buckets, owner = features(data, bounds)
            found[row : row + len(bounds) - 1] = np.bincount(owner, shared[buckets], len(bounds) - 1)
        return pa.array(found)

    return weight


def best_cut(weights: DataFrame, labelled: DataFrame) -> float:
    """The weight that best parts good from other labelled documents that were not counted.

    Both kinds count the same, however many there are.  Reads one sum for each
    step of a quarter between -50 and 50.
    """
    step = F.round(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), F.col("weight"))) * 4)
    held = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0)
    rows = weights.join(held, "doc_id").groupBy(step.alias("step"), "good").count().collect()
    good = {r["step"]: r["count"] for r in rows if r["good"]}
    other = {r["step"]: r["count"] for r in rows if not r["good"]}
    if not good or not other:
        return -LARGEST_WEIGHT

    def error(cut: float) -> float:
        lost = sum(n for x, n in good.items() if x < cut) / sum(good.values())
        return lost + sum(n for x, n in other.items() if x >= cut) / sum(other.values())

    cuts = sorted({*good, *other})
    least = min(map(error, cuts))
    best = [x for x in cuts if error(x) == least]
    below = max([x for x in cuts if x < best[0]], default=best[0])
    return (best[0] + below) / 8  # halfway, in quarters


class Selection:
    """A fitted selection of the documents that resemble the target.

    ``labels`` has an id and two flags, ``quality`` and ``toxic``; good documents
    are of quality 1 and not toxic.  An id that is labelled more than once is good
    only if all its labels say so; null flags count as not good.

    The number of documents to keep is the number whose weight is above the cut
    that best parts labelled documents.  Without labels of both kinds, or without
    words that tell them apart, every document is kept.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        self.id_col, self.text_col = id_col, text_col
        rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
        is_good = F.coalesce((labels["quality"] == 1) & (labels["toxic"] == 0), F.lit(False))
        labelled = labels.select(labels[id_col].alias("doc_id"), is_good.alias("good")).filter("doc_id is not null")
        labelled = saved(labelled.groupBy("doc_id").agg(F.min("good").alias("good")), "labelled")
        self._weight = weight_of(fit(rows, labelled))
        self.weights = saved(
            rows.select("doc_id", self._weight("text").alias("weight"), self._noise(F.col("doc_id"), F.col("text")).alias("noise")),
            "weights",
        )
        cut = best_cut(self.weights, labelled)
        wanted = self.weights.filter(F.col("weight") >= cut).count()
        places = self.weights.select(
            F.lit(1).alias("group"), self._place(F.col("weight"), F.col("noise")).alias("place"), F.lit(1).alias("weight")
        )
        budget = docs.sparkSession.createDataFrame([(1, float(wanted))], "group int, budget double")
        found = budget_thresholds(places, budget).first()
        self.threshold = found["threshold"] if found else 2**PLACE_BITS

    @staticmethod
    def _noise(*columns: Column) -> Column:
        """Gumbel noise, always the same for the same document."""
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("noise"), *columns), 12) + 0.5) / F.lit(2.0**52)
        return -F.log(-F.log(uniform))

    @staticmethod
    def _place(weight: Column, noise: Column) -> Column:
        """The noisy weight on a line of 2**36 places, largest first."""
        top = F.lit(2 * LARGEST_WEIGHT)
        inside = F.greatest(-top, F.least(top, F.greatest(F.lit(-LARGEST_WEIGHT), F.least(F.lit(LARGEST_WEIGHT), weight)) + noise))
        return F.floor((top - inside) / (2 * top) * F.lit(2.0**PLACE_BITS - 1))

    def decisions(self) -> DataFrame:
        """One row for each document: ``doc_id``, ``weight`` and ``kept``."""
        place = self._place(F.col("weight"), F.col("noise"))
        return self.weights.select("doc_id", "weight", (place < self.threshold).alias("kept"))

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that are kept, as they are."""
        text = F.coalesce(docs[self.text_col], F.lit(""))
        place = self._place(self._weight(text), self._noise(docs[self.id_col], text))
        return docs.filter(place < self.threshold)
