"""Documents that share most of their word runs: an exact Jaccard similarity join.

A document's set holds its distinct runs of five words (shingles).  Two sets
link when their intersection has at least 75 % of the members of their union.

1. Every shingle goes to the inverted list it belongs to, packed by the
   thousand, and each list answers with how many sets hold the shingle.  A
   linked set has at least 75 % of its members in another set, so sets with too
   many unique shingles are done here; usually that is almost all of them.
2. In order of rarity, linked sets must share one of their first members, and
   two if each looks one member further.  Small sets enumerate these pairs,
   which few sets share by chance; for large sets the pairs would be many, so
   they scan the inverted lists of the single members.  The size at which one
   gives way to the other is the one that costs the fewest rows.
3. Sets that meet are compared in full.  First each set is compared with one
   leader of its group; a set that already belongs to the leader's component
   needs no other comparison.  Sets that still meet members of another component
   are compared with the likeliest of them, and only those that are then left with
   each one, so a large group of near
   copies takes about as many comparisons as it has members.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklab.llm.hashing import byte_classes, mix, shingle_sets, text_chunks, word_hashes
from tracklab.llm.tables import documents_of
from tracklab.operators.components import component_labels
from tracklab.sources.intermediate import saved

# Shingles that one block of documents may hold.
BLOCK_SHINGLES = 2_000_000
# A shingle in more sets than this counts as common; common ones come last in the order of rarity.
COMMON = 100
# Sets larger than this never enumerate pairs: they would have over a thousand.
LARGEST_SMALL_SET = 200

# Places where each set looks for a leader before it is compared with any others.
PLACES_ASKED = 16

PARCEL = "list int, block string, content binary"
PROFILE = (
    "doc_id long, n_shingles long, set_key string, members binary, size int, needed int, rarest array<long>, scan long"
)


def set_key(members: np.ndarray) -> str:
    """A 128-bit name of a set, the same for equal sets."""
    return f"{int(members.sum(dtype=np.uint64)):016x}{int(mix(members ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)):016x}"


def _post(lists: int, shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack the shingles of blocks of documents into one parcel for each inverted list."""

    def parcels(block: str, documents: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        members = np.concatenate([np.zeros(0, np.uint64), *sets])
        owners = np.repeat(np.arange(len(sets), dtype=np.uint32), [len(x) for x in sets])
        to, short = ((members >> np.uint64(32)) % np.uint64(lists)).astype(np.int32), members.astype(np.uint32)
        order = np.lexsort((short, to))
        to, short, owners = to[order], short[order], owners[order]
        # A shingle that is common within this block alone needs no answer: only
        # enough of its holders to prove it are sent, and the rest are noted here.
        fresh = np.ones(len(to), bool)
        fresh[1:] = (to[1:] != to[:-1]) | (short[1:] != short[:-1])
        starts = np.flatnonzero(fresh)
        place = np.arange(len(to)) - np.repeat(starts, np.diff(np.append(starts, len(to))))
        rest = place > COMMON
        known = (to[rest].astype(np.uint64) << np.uint64(32) | short[rest], owners[rest])
        to, short, owners = to[~rest], short[~rest], owners[~rest]
        at = np.searchsorted(to, np.arange(lists + 1))
        rows = [
            (i, pickle.dumps((short[at[i] : at[i + 1]], owners[at[i] : at[i + 1]])))
            for i in range(lists)
            if at[i] < at[i + 1]
        ]
        rows.append((lists + zlib.crc32(block.encode()) % lists, pickle.dumps((documents, [len(x) for x in sets], known))))
        return pa.record_batch(
            {"list": pa.array([i for i, _ in rows], pa.int32()), "block": [block] * len(rows), "content": [x for _, x in rows]}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, classes, number = TaskContext.get().partitionId(), byte_classes(), 0
        documents, sets, known, held = [], [], {}, 0
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, data, bounds in text_chunks(batch):
                for i, members in enumerate(shingle_sets(*word_hashes(data, bounds, classes), shingle), row):
                    key = set_key(members) if len(members) else None
                    if key not in known:
                        known[key] = len(sets)
                        sets.append(members)
                        held += len(members)
                    documents.append((ids[i], key, known[key]))
                if held >= BLOCK_SHINGLES:
                    yield parcels(f"{task}-{number}", documents, sets)
                    documents, sets, known, held, number = [], [], {}, 0, number + 1
        if documents:
            yield parcels(f"{task}-{number}", documents, sets)

    return run


def _count(lists: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For one inverted list: tell each block which of its shingles other sets hold, and how many do."""

    def run(parcels: pd.DataFrame) -> pd.DataFrame:
        number = int(parcels["list"].iloc[0])
        if number >= lists:  # what a block notes for itself
            return parcels
        contents = [pickle.loads(x) for x in parcels["content"]]
        short = np.concatenate([x for x, _ in contents])
        _, place, holders = np.unique(short, return_inverse=True, return_counts=True)
        holders = np.minimum(holders, COMMON + 1).astype(np.uint8)[place]
        answers, at = [], 0
        for x, owners in contents:
            own = holders[at : at + len(x)]
            shared = own > 1
            answers.append(pickle.dumps((np.uint64(number << 32) | x[shared], owners[shared], own[shared])))
            at += len(x)
        return parcels.assign(content=answers)

    return run


def _profile(lists: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For one block: a row for each document; those that may have links carry their shared shingles."""

    def run(parcels: pd.DataFrame) -> pd.DataFrame:
        notes = parcels["list"] >= lists
        documents, sizes, (known, known_owners) = pickle.loads(parcels["content"][notes].iloc[0])
        answers = [pickle.loads(x) for x in parcels["content"][~notes]]
        members = np.concatenate([known, *(x for x, _, _ in answers)])
        owners = np.concatenate([known_owners, *(x for _, x, _ in answers)])
        holders = np.concatenate([np.full(len(known), COMMON + 1, np.uint8), *(x for _, _, x in answers)])
        order = np.lexsort((mix(members), holders, owners))
        members, owners, holders = members[order], owners[order], holders[order]
        at = np.searchsorted(owners, np.arange(len(sizes) + 1))
        # What a set meets in each list, as cheapest_boundary counts it.
        met = np.where(holders > COMMON, 1, holders)
        rows, told = [], set()
        for doc_id, key, own in documents:
            size, shared = sizes[own], int(at[own + 1] - at[own])
            needed = -(-size * percent // 100)
            if own in told or not size or shared < needed:
                rows.append((doc_id, size, key, None, None, None, None, None))
                continue
            told.add(own)
            mine = members[at[own] : at[own + 1]]
            first = shared - needed + 1
            rows.append(
                (doc_id, size, key, np.sort(mine).tobytes(), size, needed, mine[: first + 1].astype(np.int64), int(met[at[own] : at[own] + first].sum(dtype=np.int64)))
            )
        frame = pd.DataFrame(rows, columns=[x.split()[0] for x in PROFILE.split(", ")])
        return frame.astype({x: "Int64" for x in ("doc_id", "n_shingles", "size", "needed", "scan")})

    return run


def profiles(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Step 1: every document's number of shingles and the name of its set; for sets that may link, their members."""
    lists = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.mapInArrow(_post(lists, shingle), PARCEL)
        .groupBy("list")
        .applyInPandas(_count(lists), PARCEL)
        .groupBy("block")
        .applyInPandas(_profile(lists, percent), PROFILE)
    )


def cheapest_boundary(sets: DataFrame, percent: int) -> int:
    """The size up to which enumerating pairs makes fewer rows than scanning lists.

    Scanning a list costs a row for each of its sets.  A list that more than COMMON
    sets are in costs one: it mostly belongs to copies, which only meet their leader.
    Reads one row for each size up to LARGEST_SMALL_SET.
    """
    n = F.size("rarest")
    costs = {
        r["size"]: (r["pairs"], r["scan"])
        for r in sets.filter(F.col("size") <= LARGEST_SMALL_SET)
        .groupBy("size")
        .agg(F.sum(n * (n - 1) / 2).alias("pairs"), F.sum("scan").alias("scan"))
        .collect()
    }

    def cost(boundary: int) -> float:
        # Sets that can link with one beyond the boundary are in the lists too.
        return sum(p for size, (p, _) in costs.items() if size <= boundary) + sum(
            s for size, (_, s) in costs.items() if 100 * size >= percent * (boundary + 1)
        )

    return min(range(LARGEST_SMALL_SET + 1), key=cost)


def meeting_places(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Step 2: (place, set_key, size, shared, left) such that sets that link meet in one place at least.

    ``shared`` is how many of a set's members other sets hold too.
    ``left`` is how many shared members a set still has there, in order of rarity.
    Where two sets first meet, neither can have more than that in common.
    """
    pairs = F.expr(
        "flatten(transform(sequence(1, size(rarest)), i -> transform(slice(rarest, i + 1, size(rarest)),"
        " x -> struct(xxhash64(element_at(rarest, i), x) as place, shared - i + 1 as left))))"
    )
    # The last member is only there for the pairs.
    single = F.expr("transform(slice(rarest, 1, shared - needed + 1), (x, i) -> struct(x as place, shared - i as left))")
    sets = sets.withColumn("shared", (F.length("members") / 8).cast("int"))
    small = sets.filter(F.col("size") <= boundary).select("set_key", "size", "shared", F.inline(pairs))
    large = sets.filter(100 * F.col("size") >= percent * (boundary + 1)).select("set_key", "size", "shared", F.inline(single))
    return small.union(large).select("place", "set_key", "size", "shared", "left")


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets that first meet in a place can have enough in common."""
    size, left = F.col(f"{a}size") + F.col(f"{b}size"), F.least(F.col(f"{a}left"), F.col(f"{b}left"))
    return left * (100 + percent) >= size * percent


def similar(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of candidates whose sets are similar enough."""

    @F.pandas_udf("boolean")
    def alike(size_a: pd.Series, a: pd.Series, size_b: pd.Series, b: pd.Series) -> pd.Series:
        common = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True)) for x, y in zip(a, b)]
        common = np.array(common, np.int64)
        return pd.Series(100 * common >= percent * (size_a.to_numpy() + size_b.to_numpy() - common))

    one = sets.select(F.col("set_key").alias("a"), F.col("size").alias("size_a"), F.col("members").alias("members_a"))
    other = sets.select(F.col("set_key").alias("b"), F.col("size").alias("size_b"), F.col("members").alias("members_b"))
    near = (F.col("size_a") * 100 >= percent * F.col("size_b")) & (F.col("size_b") * 100 >= percent * F.col("size_a"))
    return (
        candidates.join(one, "a")
        .join(other, "b")
        .filter(near)
        .filter(alike("size_a", "members_a", "size_b", "members_b"))
        .select("a", "b")
    )


def leaders_met(places: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a set and the leader of its group.

    In each place the set with the fewest unique members leads, as it is the
    likeliest to be like the others.  Each set looks at PLACES_ASKED of its places,
    which are mostly the same ones for sets that are alike, and takes the leader
    that it meets most often.
    """
    member = F.struct("set_key", "size", "left")
    leaders = places.groupBy("place").agg(F.max_by(member, F.struct(F.col("left") / F.col("size"), "set_key")).alias("b"))
    own = F.array_sort(F.collect_list(F.struct(F.xxhash64("place").alias("order"), "place", "size", "left")))
    chosen = places.groupBy("set_key").agg(F.slice(own, 1, PLACES_ASKED).alias("own")).select("set_key", F.inline("own"))
    return (
        chosen.join(leaders, "place")
        .filter(F.col("set_key") != F.col("b.set_key"))
        .filter(may_link("", "b.", percent))
        .groupBy(F.col("set_key").alias("a"), F.col("b.set_key").alias("b"))
        .count()
        .groupBy("a")
        .agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    )


def guests_met(places: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All places with the ``label`` of each set's component, and the guests in them with their ``home`` and ``host``.

    Where several components meet in a place, the one with the most sets there is
    at home and the sets of the others are guests.  Every pair of components that
    meet has a guest, so guests look for partners and the members of a large group
    never do.  The host is the set at home with the smallest share of unique members.
    """
    known = labels.withColumnRenamed("node", "set_key")
    now = places.join(known, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    now = saved(now, "places")
    member = F.struct((F.col("shared") / F.col("size")).alias("share"), "set_key", "size", "left")
    homes = (
        now.groupBy("place", "label")
        .agg(F.count("*").alias("count"), F.max(member).alias("host"))
        .groupBy("place")
        .agg(F.max_by(F.struct("label", "host"), F.struct("count", "label")).alias("first"), F.count("*").alias("components"))
        .filter("components > 1")
        .select("place", F.col("first.label").alias("home"), "first.host")
    )
    guests = now.join(saved(homes, "homes"), "place").filter("label != home")
    return now, saved(guests, "guests")


def hosts_met(guests: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a guest and one host in each component where it is a guest.

    Of the hosts in all places where they meet, it is the one with the smallest share
    of unique members.  Copies of a text that differ by edits of their own can be too far
    from each other to link, but are nearest to the one with the fewest edits.
    """
    return (
        guests.filter(may_link("", "host.", percent))
        .groupBy(F.col("set_key").alias("a"), "home")
        .agg(F.max(F.struct("host.share", "host.set_key")).alias("b"))
        .select("a", F.col("b.set_key").alias("b"))
        .distinct()
    )


def others_met(now: DataFrame, guests: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of sets that meet, may link, and are not in one component yet."""
    one = guests.select("place", "home", *[F.col(c).alias(f"a_{c}") for c in ("set_key", "label", "size", "left")])
    other = now.select("place", *[F.col(c).alias(f"b_{c}") for c in ("set_key", "label", "size", "left")])
    # Two guests meet once, in the order of their labels.
    apart = (F.col("b_label") == F.col("home")) | (F.col("a_label") < F.col("b_label"))
    return (
        one.join(other, "place")
        .filter((F.col("a_label") != F.col("b_label")) & apart & may_link("a_", "b_", percent))
        .select(F.least("a_set_key", "b_set_key").alias("a"), F.greatest("a_set_key", "b_set_key").alias("b"))
        .distinct()
    )


def link_sets(sets: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Step 3: (node, label) for all sets that link with another; equal labels mean one component."""
    places = saved(places, "places")
    links = saved(similar(leaders_met(places, percent), sets, percent), "similar")
    labels = saved(component_labels(links), "labels")
    now, guests = guests_met(places, labels)
    joined = saved(similar(hosts_met(guests, percent), sets, percent), "similar")
    if not joined.isEmpty():
        links = links.union(joined)
        labels = saved(component_labels(links), "labels")
        now, guests = guests_met(places, labels)
    more = saved(similar(others_met(now, guests, percent), sets, percent), "similar")
    return labels if more.isEmpty() else component_labels(links.union(more))


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents by links of similarity ``percent`` or more between their shingle sets.

    Words are separated by ASCII white space and A-Z count as a-z.  Returns one
    row for each input row: ``doc_id``, ``n_shingles`` (the set's size) and
    ``component_id``, the smallest id that links lead to, its own included.

    A text with fewer words than a shingle has one shingle, the whole text.  A
    null text, an empty one and one of white space have none and link with
    nothing.  Repeated rows and rows that share an id are each answered; equal
    sets are always linked.  A row without an id keeps null as its id and is
    passed over when the smallest id is sought.  Ids are integers.
    """
    found = saved(profiles(documents_of(docs, id_col, text_col), shingle, percent), "shingle-profiles")
    sets = saved(
        found.filter("members is not null").select("set_key", "members", "size", "needed", "rarest", "scan").dropDuplicates(["set_key"]),
        "shingle-sets",
    )
    places = meeting_places(sets, cheapest_boundary(sets, percent), percent)
    labels = link_sets(sets, places, percent).withColumnRenamed("node", "set_key")
    grouped = found.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
    grouped = saved(grouped.select("doc_id", "n_shingles", F.coalesce("label", "set_key").alias("label")), "labelled")
    least = grouped.filter("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"), F.count("*").alias("held"))
    # Most documents stand alone; only groups are joined back.
    groups = saved(least.filter("held > 1").select("label", "least"), "groups")
    return grouped.join(groups, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )
