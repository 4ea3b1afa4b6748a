"""Find and mask personal data, including words that give a masked value away.

E-mail and IP addresses, payment cards and phone numbers are found by form. A masked value can
still be revealed by the words around it, so the corpus tells how strongly: over all documents,
the pointwise mutual information of a word and a protected value, as a share of what there is
to know about the value, is 1 if the word only ever occurs with it. Words at or above the lower
threshold are generalised to ``[TERM]``, those at or above the upper one are removed, wherever
they stand in a text that holds the value. Words are judged by where they stand near a value.

Null and empty texts hold nothing and stay as they are. Spans may overlap across kinds; the
text is masked from the first start to the last end. Copies of a passage count as one piece of
evidence. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.stored import stored

KINDS = ("email", "ip", "card", "phone", "term")
MARKS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[TERM]", "")

# A match can only start where a run of its first characters starts, or where the match before
# it ended (\G); with possessive runs the search stays linear in the text's length.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Characters on each side of a protected value in which words may reveal it.
REACH = 60
_TERM = r"(?<![\p{L}\p{N}])\p{L}[\p{L}\p{N}]{3,}+"


def located(text: Column, pattern: str | Column) -> Column:
    """Leftmost matches of a Java pattern without groups, as (start, end, value) in code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    search = F.concat(F.lit(r"\G((?s:.*?))("), pattern, F.lit(")"))
    found = F.arrays_zip(
        F.regexp_extract_all(text, search, F.lit(1)).alias("gap"), F.regexp_extract_all(text, search, F.lit(2)).alias("value")
    )
    none = F.expr("struct(0 AS at, CAST(array() AS array<struct<start: int, end: int, value: string>>) AS spans)")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(found, none, add, lambda state: state["spans"])
    return F.when(F.rlike(text, pattern), spans).otherwise(none["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts twice."""

    def weigh(c: Column, i: Column) -> Column:
        twice = c.cast("int") * (i % 2 + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda a, b: a + b) % 10 == 0


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: s.withField("kind", F.lit(kind)))


def _protected(text: Column) -> Column:
    """All valid spans of the four forms, by kind and start."""
    part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
    valid_ip = lambda x: F.forall(
        F.split(x["value"], r"\."), lambda p: (F.length(part(p)) <= 3) & (F.substring(part(p), 1, 3).cast("int") <= 255)
    )
    valid_card = lambda x: F.when(F.length(_digits(x["value"])) <= 19, passes_luhn(_digits(x["value"]))).otherwise(False)
    valid_phone = lambda x: F.length(_digits(x["value"])).between(9, 15)
    forms = [
        located(text, _EMAIL),
        F.filter(located(text, _IP), valid_ip),
        F.filter(located(text, _CARD), valid_card),
        F.filter(located(text, _PHONE), valid_phone),
    ]
    return F.concat(*(_of_kind(x, k) for k, x in enumerate(forms)))


def _around(text: Column, span: Column) -> Column:
    """(start, end, value) of whole words within reach of a span."""
    first = F.greatest(span["start"] - REACH, F.lit(0))
    before = F.filter(located(text.substr(first + 1, span["start"] - first), _TERM), lambda x: (x["start"] > 0) | (first == 0))
    after = F.filter(located(text.substr(span["end"] + 1, F.lit(REACH)), _TERM), lambda x: x["end"] < REACH)

    def moved(words: Column, by: Column) -> Column:
        return F.transform(
            words, lambda x: F.struct((x["start"] + by).alias("start"), (x["end"] + by).alias("end"), x["value"].alias("value"))
        )

    return F.concat(moved(before, first), moved(after, span["end"]))


def revealing_terms(
    holders: DataFrame, documents: DataFrame, least_contexts: int, generalise_from: float, remove_from: float
) -> DataFrame:
    """(row, generalised, removed): the words that give a protected value of the same text away.

    ``holders`` are the rows (row, text, spans) with protected values, ``documents`` all texts.
    A word needs ``least_contexts`` different surroundings shared with the value to be judged.
    """
    span = F.col("span")
    near = holders.select("row", "text", "spans", F.explode("spans").alias("span")).select(
        "row", F.lower(span["value"]).alias("entity"), "spans", F.explode(_around(F.col("text"), span)).alias("term"),
        F.xxhash64(F.col("text").substr(F.greatest(span["start"] - REACH, F.lit(0)) + 1, F.lit(2 * REACH))).alias("context"),
    )
    inside = F.exists("spans", lambda s: (F.col("term.start") < s["end"]) & (F.col("term.end") > s["start"]))
    near = near.where(~inside).drop("spans").withColumn("word", F.xxhash64(F.lower("term.value")))

    together = near.groupBy("entity", "word").agg(
        F.count_distinct("row").alias("n_both"), F.count_distinct("context").alias("n_contexts")
    )
    together = together.where(F.col("n_contexts") >= least_contexts)
    with_entity = near.groupBy("entity").agg(F.count_distinct("row").alias("n_entity"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)))
    with_word = documents.select(F.explode(words).alias("word")).groupBy(F.xxhash64("word").alias("word")).agg(F.count("*").alias("n_word"))
    total = documents.count()
    share = F.log2(F.col("n_both") * total / (F.col("n_entity") * F.col("n_word"))) / F.log2(total / F.col("n_entity"))
    revealing = (
        together.join(with_entity, "entity").join(with_word, "word").withColumn("share", share)
        .where(F.col("share") >= generalise_from).select("entity", "word", "share")
    )
    names = near.join(revealing, ["entity", "word"]).select("entity", "term.value", (F.col("share") >= remove_from).alias("gone")).distinct()
    holding = holders.select("row", F.explode("spans").alias("span")).select("row", F.lower(span["value"]).alias("entity")).distinct()
    return holding.join(names, "entity").groupBy("row").agg(
        F.collect_set(F.when(~F.col("gone"), F.col("value"))).alias("generalised"), F.collect_set(F.when(F.col("gone"), F.col("value"))).alias("removed")
    )


def _occurrences(text: Column, spans: Column, words: Column, kind: int) -> Column:
    """Spans of the given words in any case, outside of ``spans``."""
    whole = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    found = located(text, F.when(F.size(words) > 0, whole).otherwise("(?!)"))
    return _of_kind(F.filter(found, lambda x: ~F.exists(spans, lambda s: (x["start"] < s["end"]) & (x["end"] > s["start"]))), kind)


def find_personal_data(
    documents: DataFrame, least_contexts: int = 3, generalise_from: float = 0.9, remove_from: float = 0.99
) -> DataFrame:
    """``documents`` with ``found``, an array of (start, end, value, kind) by kind and start.

    ``kind`` is an index into ``MARKS``, the texts that take the spans' places.
    """
    row = F.xxhash64("doc_id", "text")
    spans = _protected(F.coalesce("text", F.lit("")))
    holders = stored(documents.withColumns({"row": row, "spans": spans}).where(F.size("spans") > 0))
    terms = revealing_terms(holders.select("row", "text", "spans"), documents, least_contexts, generalise_from, remove_from)
    none = F.expr("CAST(array() AS array<struct<start: int, end: int, value: string, kind: int>>)")
    held = holders.join(terms, "row", "left")
    text, removed = F.col("text"), F.col("removed")
    words = F.concat(
        _occurrences(text, F.col("spans"), F.array_except("generalised", removed), 4), _occurrences(text, F.col("spans"), removed, 5)
    )
    held = held.withColumn("found", F.concat("spans", F.when(removed.isNotNull(), F.array_sort(words)).otherwise(none)))
    others = documents.where(F.size(spans) == 0).withColumn("found", none)
    return others.unionByName(held.drop("row", "spans", "generalised", "removed"))


def masked(text: Column, found: Column) -> Column:
    """The text with each span replaced by its mark; overlapping spans leave the first one's."""
    marks = F.array(*map(F.lit, MARKS))

    def add(state: Column, s: Column) -> Column:
        kept = text.substr(state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] >= state["at"], F.element_at(marks, s["kind"] + 1)).otherwise("")
        return F.struct(F.greatest(s["end"], state["at"]).alias("at"), F.concat(state["out"], kept, mark).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(F.array_sort(found), start, add, rest)).otherwise(text)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The same documents and columns with personal data masked."""
    # the other columns travel in one, so that none can be taken for a column of the search
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    found = find_personal_data(documents.select("doc_id", "text", F.struct(*others).alias("others")))
    text = masked(F.col("text"), F.col("found")).alias("text")
    return found.select(*(text if c == "text" else F.col("others")[c].alias(c) for c in documents.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, digest of the spans found by form, all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, (*KINDS, KINDS[-1])))

    def said(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ","
        )

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("found", lambda s: s["kind"] < 4)
    return found.select("doc_id", *map(count, range(4)), F.sha2(said(base), 256).alias("base_sha256"), said(F.col("found")).alias("spans"))
