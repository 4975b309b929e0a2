"""Personal data in texts, and words that give it away.

Addresses and numbers are found by pattern. That alone doesn't protect anybody if the words around
them say whose they are. So the corpus is asked how much each word reveals: how much likelier a
place in a text is to lie near a certain address or number if the word stands there (pointwise
mutual information), relative to all there is to know about it (its information content). At 1, the
word occurs nowhere else. In documents that hold the address or number, words above the thresholds
are replaced by a general word or removed.

Everything here is DataFrame functions; texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.once import with_evaluated
from shopflow.session import work_path
from shopflow.sources.tables import read_table

#: Every run of characters is looked at from its start only, and never given back: texts without
#: blanks take no longer than others.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD_GAP = r"[^\p{L}\p{M}\p{N}]+"
WORD = r"[\p{L}\p{M}\p{N}]++"
KEYS = ["id_key", "text_key"]
SPAN = "struct<kind:string,start:int,end:int,value:string>"

#: Characters on each side of an address or number that count as near it.
NEAR = 60
#: Different surroundings in which a word must stand near the same address or number.
SUPPORT = 3
#: Share of the information content from which a word is replaced, or removed.
REPLACE_FROM, REMOVE_FROM = 0.9, 0.95


def is_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."),
                    lambda part: F.regexp_like(part, F.lit("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_card(value: Column) -> Column:
    number = digits(value)
    return F.length(number).between(16, 19) & F.call_function("luhn_check", number)


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": is_address,
    "card": is_card,
    "phone": lambda value: F.length(digits(value)).between(8, 15),
}


def matches(text: Column, pattern: str, kind: str, accept: Callable[[Column], Column]) -> Column:
    """Accepted matches of ``pattern`` with their places in characters, end exclusive.

    Matches and what lies between them alternate, so a running sum of lengths gives the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        piece["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(
            piece["match"].isNotNull() & accept(piece["match"]),
            F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
        lambda state: state["spans"])).otherwise(none)


def base_spans(text: Column) -> Column:
    """All addresses and numbers, by kind and then by place."""
    return F.concat(*(matches(text, pattern, kind, CHECKS[kind])
                      for kind, pattern in PATTERNS.items()))


def words_near(text: Column, span: Column) -> Column:
    """Whole lower-case words within ``NEAR`` characters of a span."""
    first = F.greatest(span["start"] - NEAR, F.lit(0))
    before = F.split(F.lower(F.substring(text, first + 1, span["start"] - first)), WORD_GAP)
    after = F.split(F.lower(F.substring(text, span["end"] + 1, F.lit(NEAR))), WORD_GAP)
    # Where the surroundings are cut, a part of a word may be left.
    before = F.when(first > 0, F.slice(before, F.lit(2), F.size(before))).otherwise(before)
    after = F.when(F.length(text) > span["end"] + NEAR,
                   F.slice(after, F.lit(1), F.size(after) - 1)).otherwise(after)
    return F.array_remove(F.concat(before, after), "")


def find_base(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_key, n_chars, spans, near`` of each row; ``near`` has the words around."""
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    found = with_evaluated(rows, ["doc_id", "text"], {"spans": base_spans(F.col("text"))})
    near = F.transform("spans", lambda span: F.struct(
        F.concat(span["kind"], F.lit(":"), F.lower(span["value"])).alias("entity"),
        words_near(F.col("text"), span).alias("words")))
    return found.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.length("text").cast("long").alias("n_chars"), "spans",
                        near.alias("near"))


def revealing_words(docs: DataFrame, base: DataFrame, text_col: str = "text",
                    support: int = SUPPORT, share: float = REPLACE_FROM) -> DataFrame:
    """``entity, word, disclosure`` of the words that reveal at least ``share`` of an entity.

    Words count once for each place, over the whole corpus. A word must stand near the entity in
    ``support`` different surroundings, so copies of one document are no evidence.
    """
    near = base.select(F.explode("near").alias("one")).select("one.entity", "one.words")
    pairs = near.select("entity", F.xxhash64("words").alias("place"),
                        F.explode("words").alias("word"))
    pairs = pairs.groupBy("entity", "word").agg(
        F.count(F.lit(1)).alias("near_entity"), F.countDistinct("place").alias("places")
    ).where(F.col("places") >= support)
    counts = docs.select(F.explode(F.split(F.lower(text_col), WORD_GAP)).alias("word")).groupBy(
        F.xxhash64("word").alias("word_key")).agg(F.count(F.lit(1)).alias("anywhere"))
    entities = near.groupBy("entity").agg((F.count(F.lit(1)) * 2 * NEAR).alias("chars"))
    total = base.agg(F.sum("n_chars").alias("all_chars"))
    known = -F.log(F.least(F.lit(0.5), F.col("chars") / F.col("all_chars")))
    given = F.least(F.lit(1.0), F.col("near_entity") / F.col("anywhere"))
    return (pairs.join(entities, "entity").crossJoin(F.broadcast(total))  # one row
            .withColumn("word_key", F.xxhash64("word")).join(counts, "word_key")
            .select("entity", "word", (1 + F.log(given) / known).alias("disclosure"))
            .where(F.col("disclosure") >= share))


def find_personal_data(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", support: int = SUPPORT,
                       replace_from: float = REPLACE_FROM,
                       remove_from: float = REMOVE_FROM) -> DataFrame:
    """``doc_id, id_key, text_key, spans`` for each row of ``docs``.

    A span has a kind (email, ip, card, phone, or term for a revealing word), a start and an end in
    characters, and what to put in its place. The two keys tell rows apart that share an id. A null
    text counts as empty. Repeated rows get equal spans, and rows without an id are looked at like
    others. An empty table gives no rows; other columns don't matter.
    """
    path = work_path(spark, "personal-data")
    find_base(docs, id_col, text_col).write.parquet(f"{path}/base")
    base = spark.read.parquet(f"{path}/base").withColumn("id_key", F.xxhash64("doc_id"))
    revealing_words(docs, base, text_col, support, replace_from).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")

    # The words to mask in each document that holds what they reveal.
    held = base.select(*KEYS, F.explode("near.entity").alias("entity"))
    masked = (held.join(words, "entity").groupBy(*KEYS, "word")
              .agg(F.max("disclosure").alias("disclosure")).groupBy(*KEYS)
              .agg(F.collect_set("word").alias("words"), F.collect_set(F.when(
                  F.col("disclosure") >= remove_from, F.col("word"))).alias("removed")))
    texts = keyed(docs, id_col, text_col).join(masked, KEYS)
    terms = with_evaluated(texts, [*KEYS, "removed"], {"terms": matches(
        F.col("text"), WORD, "term", lambda w: F.array_contains(F.col("words"), F.lower(w)))})
    terms = terms.select(*KEYS, with_masks("terms", lambda word: F.when(
        F.array_contains("removed", F.lower(word["value"])), "")
        .when(F.regexp_like(word["value"], F.lit(r"^\p{N}+$")), "[number]").otherwise("[word]"))
        .alias("terms")).dropDuplicates(KEYS)
    spans = with_masks("spans", lambda s: F.concat(F.lit("["), s["kind"], F.lit("]")))
    return base.join(terms, KEYS, "left").select(
        "doc_id", *KEYS, F.when(F.col("terms").isNull(), spans)
        .otherwise(F.concat(spans, "terms")).alias("spans"))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.xxhash64(id_col).alias("id_key"),
                       F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text"))


def with_masks(spans: str, mask: Callable[[Column], Column]) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        mask(s).alias("mask")))


def masked_text(text: Column, spans: Column) -> Column:
    """``text`` with its spans replaced; of overlapping ones the first counts, then the longest."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), s["mask"].alias("mask"))))

    def step(state: Column, span: Column) -> Column:
        free = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], -span["back"]).alias("at"),
            F.when(free, F.concat(state["parts"], F.array(
                F.substring(text, state["at"] + 1, span["start"] - state["at"]), span["mask"])))
            .otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(ordered, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, text`` of each row, with personal data and the words that reveal it masked."""
    found = find_personal_data(spark, docs, id_col, text_col).where(F.size("spans") > 0).select(
        *KEYS, "spans").dropDuplicates(KEYS)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col).alias("id_key"),
                       F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_key"))
    return rows.join(found, KEYS, "left").select("doc_id", F.when(
        F.col("spans").isNull(), F.col("text")).otherwise(
        masked_text(F.col("text"), F.col("spans"))).alias("text"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts, places, and a digest of the places."""
    found = find_personal_data(spark, read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{kind}") for kind in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
