"""Find personal data, and the terms around it that give it away.

Patterns find the protected entities: e-mail addresses, IP addresses, payment
cards and phone numbers.  Removing them is not enough where a word nearby, such
as a user name, appears with one entity and hardly anywhere else.  How much a
term reveals is estimated from the whole corpus: the information that the term
gives about the entity (their pointwise mutual information) as a share of all
the information there is about the entity.  Terms above a threshold are marked
too, wherever they are, and a document can then be sanitised by replacing the marked spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklab.llm.bitmaps import flagged, place_of
from tracklab.llm.importance import distinct_texts
from tracklab.llm.spans import find_spans, once, rewritten, runs, tagged
from tracklab.llm.tables import documents_of
from tracklab.sources.intermediate import saved

# The kinds, in their order.  The lookbehinds start a search only where a run of
# characters starts (or the last match ended), and possessive quantifiers (++) never go
# back into one: neither changes what matches, and long runs take linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
KINDS = ("email", "ip", "card", "phone", "term")

# Terms are words of any length: names can be short.
TERM = r"\p{L}[\p{L}\p{M}]*+"
# The surroundings of an entity are this many characters on each side.
REACH = 80
# A term is marked if it gives this share of the information about an entity ...
DISCLOSURE = 0.9
# ... and was seen with it in this many different surroundings.
LEAST_SUPPORT = 2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def entities(text: Column) -> dict[str, Column]:
    """The spans of each kind of entity."""
    card = lambda x: F.length(_digits(x["value"])).between(12, 19) & F.call_function("luhn_check", _digits(x["value"]))
    phone = lambda x: F.length(_digits(x["value"])).between(9, 15)
    return {
        "email": find_spans(text, EMAIL, ("@",)),
        "ip": F.filter(find_spans(text, IP, (".",)), lambda x: x["value"].rlike(IP_PARTS)),
        "card": F.filter(find_spans(text, CARD), card),
        "phone": F.filter(find_spans(text, PHONE, ("+",)), phone),
    }


def _blanked(text: Column, spans: Column) -> Column:
    """The text with blanks for all spans (sorted by start), so that their parts are no terms and positions stay."""
    return rewritten(text, spans, lambda x, at: F.repeat(F.lit(" "), F.greatest(x["end"] - F.greatest(at, x["start"]), F.lit(0))))


def _around(text: Column, rest: Column, spans: Column) -> Column:
    """For each span its ``entity``, a digest of its ``context`` and the text ``near`` it without entities."""

    def near(run: Column) -> Column:
        begin = F.greatest(F.element_at(run, 1)["start"] - REACH, F.lit(0))
        length = F.element_at(run, F.size(run))["end"] + REACH - begin
        # One part of the text serves a run of spans.
        part = F.struct(begin.alias("begin"), F.substring(text, begin + 1, length).alias("text"), F.substring(rest, begin + 1, length).alias("rest"))
        return once(part, lambda p: F.transform(run, lambda x: one(p, x)))

    def one(part: Column, x: Column) -> Column:
        first = F.greatest(x["start"] - REACH, F.lit(0))
        at = first - part["begin"] + 1
        before = F.substring(part["text"], at, x["start"] - first)
        after = F.substring(part["text"], x["end"] - part["begin"] + 1, F.lit(REACH))
        return F.struct(
            x["value"].alias("entity"), F.xxhash64(before, after).alias("context"),
            F.substring(part["rest"], at, x["end"] + REACH - first).alias("near"),
        )

    return F.flatten(F.transform(runs(spans), near))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))


def revealing_terms(surroundings: DataFrame, texts: DataFrame) -> DataFrame:
    """The terms that disclose an entity, each once.

    ``surroundings`` has a row for each entity found: the ``digest`` of its text,
    ``entity``, ``context`` and the ``terms`` near it.  ``texts`` has the ``digest``
    of each text of the corpus and ``rest``, the text without its entities.

    A term discloses an entity if it does so near it, where distinct surroundings
    are counted, or in the same text at any distance, where distinct texts are.
    """
    total = texts.select("digest").distinct().count()
    # Digests keep texts apart that differ in their entities only.
    once = distinct_texts(texts.select(F.lit(False).alias("is_target"), F.concat_ws("\n", "rest", "digest").alias("text")))
    # Words are counted in each task before they are sent.
    counts = once.select(F.explode(_words(F.lower("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    counts = saved(counts, "term-counts")
    n_entity = F.least(F.col("n_entity"), F.lit(max(1, total // 2)))
    about_entity = F.log2(F.lit(float(max(2, total))) / n_entity)
    # A term can't be in fewer texts than surroundings, except where one text has several.
    given = F.log2(F.col("both") * F.lit(float(total)) / (F.greatest("n_term", "both") * F.col("n_entity")))
    discloses = given >= DISCLOSURE * about_entity

    # Copies of one passage count once.
    near = surroundings.select("entity", "context", F.explode("terms").alias("term")).distinct()
    near = near.groupBy("entity", "term").agg(F.count("*").alias("both")).filter(F.col("both") >= LEAST_SUPPORT)
    alone = surroundings.select("entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    near = near.join(alone, "entity").join(counts, "term").filter(discloses).select("term")

    holders = surroundings.groupBy("digest", "entity").agg(F.min("context").alias("context"))
    alone = holders.groupBy("entity").agg(F.count("*").alias("n_entity"), F.count_distinct("context").alias("support"))
    holders = saved(holders.join(alone.filter(F.col("support") >= LEAST_SUPPORT).drop("support"), "entity"), "holders")
    # Only the texts that may be among them are shuffled.
    maybe = flagged(texts, place_of("digest"), holders, place_of("digest"), "may_hold").filter("may_hold")
    held = maybe.join(holders.select("digest").distinct(), "digest", "left_semi").select("digest", F.explode(_words(F.lower("rest"))).alias("term"))
    held = held.distinct().join(counts.filter(F.col("n_term") >= LEAST_SUPPORT), "term")
    # More frequent terms can't disclose the entity, even if they are in all of its texts.
    most = 1.001 * max(2, total) * F.pow(n_entity / F.lit(float(max(2, total))), F.lit(DISCLOSURE))
    far = holders.join(held, "digest").filter(F.col("n_term") <= most).groupBy("entity", "term", "n_entity", "n_term")
    far = far.agg(F.count("*").alias("both"), F.count_distinct("context").alias("support"))
    return near.union(far.filter((F.col("support") >= LEAST_SUPPORT) & discloses).select("term")).distinct()


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark entities, and terms that disclose them, in every row.

    Returns one row for each input row: ``doc_id``, ``entities`` and ``terms``;
    both are arrays of ``start``, ``end`` (code points, end exclusive), ``kind``
    and ``rank`` (the kind's number), sorted by start, then kind.

    Null and empty texts have neither.  Repeated rows and rows without an id are
    each answered; copies of a passage don't make its words more revealing.
    """
    docs = documents_of(docs, id_col, text_col)
    found = docs.select("doc_id", "text", F.struct(*[x.alias(k) for k, x in entities(F.col("text")).items()]).alias("found"))
    spans = tagged({k: F.col(f"found.{k}") for k in KINDS[:4]})
    found = found.select("*", spans.alias("entities")).select("*", _blanked(F.col("text"), F.col("entities")).alias("rest"))
    around = F.concat(*[_around(F.col("text"), F.col("rest"), F.col(f"found.{k}")) for k in KINDS[:4]])
    # From here on rows are known by a number that is written with them.
    found = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("digest"), "rest", "entities", around.alias("around"))
    found = saved(found, "entities")
    surroundings = saved(
        found.select("digest", F.explode("around").alias("x"))
        .select("digest", F.lower("x.entity").alias("entity"), "x.context", _words(F.lower("x.near")).alias("terms")),
        "surroundings",
    )
    revealing = saved(revealing_terms(surroundings, found.select("digest", "rest")), "revealing")
    named = (
        found.select("row", F.explode(_words(F.col("rest"))).alias("word"))
        .join(revealing, F.lower("word") == F.col("term"), "left_semi")
        .groupBy("row")
        .agg(F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.array_join(F.collect_set("word"), "|"), F.lit(r")(?![\p{L}\p{M}])")).alias("pattern"))
    )
    term = lambda x: F.struct(x["start"].alias("start"), F.lit(4).alias("rank"), x["end"].alias("end"), F.lit("term").alias("kind"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    # Few rows have terms to mark; the others are not shuffled.
    named = saved(named, "named")
    told = flagged(found, F.col("row"), named, F.col("row"), "is_named")
    terms = F.transform(find_spans(F.col("rest"), F.col("pattern")), term)
    marked = told.filter("is_named").join(named, "row").select("doc_id", "entities", terms.alias("terms"))
    return told.filter("not is_named").select("doc_id", "entities", none.alias("terms")).union(marked)


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each marked span replaced: entities by their kind in angle brackets, terms by ``<term>``.

    ``spans`` are sorted by start.  Where spans overlap, the first one names the kind.
    """
    tag = lambda x, at: F.when(x["start"] < at, F.lit("")).otherwise(F.concat(F.lit("<"), x["kind"], F.lit(">")))
    return rewritten(text, spans, tag)
