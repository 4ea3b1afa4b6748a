"""Near-duplicate documents by a join on word n-gram similarity.

Two texts are linked if the Jaccard similarity of their sets of five-word runs is at least 0.8.
Texts with the same words are one to begin with. The rest go into a MinHash LSH forest: each tree
is the trie of one part of the signatures, kept as a sorted table. ``forest_depth`` shortens the
prefix that texts must share, from the whole part on, until pairs at the threshold meet in some
tree with the target recall. Among the texts of a prefix, each is compared with its neighbours in
the trie, which share the longest prefixes with it, and linked with the most similar of them.
Texts of one prefix that are still unconnected after that are compared pair by pair. Every pair
is verified on the full sets before it links anything.

That settles the classes. The links of each text are then counted within its class, block by block
of texts, so that none is missed and none has to be written down.

Texts of fewer than five words are compared as one run. Null texts and texts without a word are
never linked. ``doc_id`` identifies a document; repeated rows are returned as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.stored import stored
from feedlens.llm.texts import hashed_words, mix
from feedlens.operators.components import connected_components

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995

TREES = 16
DEPTH = 8

#: Values of a signature; the forest uses the first ones.
VALUES = 256
#: So many values may differ in four bits: three standard deviations more than at the
#: threshold. Saves reading the sets of clearly different texts.
MAX_UNLIKE = 66

#: To find the classes, a text is first verified against so many of the texts it meets, the most
#: similar ones. Its links are counted afterwards, among all texts of the class.
PARTNERS = 4
#: Texts of a class that are compared with as many others at once, when links are counted.
BLOCK = 128
#: Bits at most in the filter that tells whose sets of runs are needed.
FILTER_BITS = 1 << 28
#: Texts of one prefix are ordered in portions of about this size to find neighbours.
PORTION = 500


def forest_depth(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix at which texts at the threshold meet in some tree with the recall."""
    return next(d for d in range(DEPTH, 0, -1) if 1 - (1 - threshold**d) ** TREES >= recall or d == 1)


def shingles(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``WORDS`` words of each text, and the offsets between texts."""
    many = np.diff(bounds)
    runs = np.where(many >= WORDS, many - WORDS + 1, np.minimum(many, 1))
    edges = np.concatenate(([0], np.cumsum(runs)))
    padded = np.concatenate((hashes, np.zeros(WORDS, np.uint64)))
    at = np.arange(edges[-1]) + np.repeat(bounds[:-1] - edges[:-1], runs)
    room = np.repeat(bounds[1:], runs) - at  # words left in the text; only short texts run out
    total = np.zeros(edges[-1], np.uint64)
    for k in range(WORDS):
        total = total * np.uint64(0x100000001B3) + np.where(room > k, padded[at + k], np.uint64(0))
    return mix(total), edges


def _signatures(documents: DataFrame) -> DataFrame:
    """(doc_id, words, one, two, trees, tails, sketch): two digests of the words in order, the prefix
    in each tree, what follows it there, and the packed samples. Texts without words have no row."""
    random = np.random.default_rng(7)
    scale = random.integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = random.integers(0, 1 << 32, VALUES, dtype=np.uint32)
    depth = forest_depth()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, bounds in hashed_words(batch.column(1)):
                texts = np.flatnonzero(np.diff(bounds))
                if not len(texts):
                    continue
                bounds = np.concatenate((bounds[:-1][texts], bounds[-1:]))
                runs, edges = shingles(hashes, bounds)
                place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
                one = np.add.reduceat(mix(hashes + place * np.uint64(0x9E3779B97F4A7C15)), bounds[:-1])
                two = np.add.reduceat(mix(hashes ^ mix(place + np.uint64(1))), bounds[:-1])
                low = (runs >> np.uint64(32)).astype(np.uint32)
                least = np.stack([np.minimum.reduceat(low * a + b, edges[:-1]) for a, b in zip(scale, shift, strict=True)])
                trees, tails = [], []
                for t in range(TREES):
                    key, tail = np.full(len(texts), t + 1, np.uint64), np.zeros(len(texts), np.uint64)
                    for k in range(depth):
                        key = mix(key + least[t * DEPTH + k])
                    for k in range(depth, DEPTH):  # earlier values count more, as in a sorted trie
                        tail = (tail << np.uint64(20)) + (least[t * DEPTH + k] & np.uint32(0xFFFFF))
                    trees.append(key)
                    tails.append(tail)
                samples = (mix(least.astype(np.uint64)) & np.uint64(15)).reshape(-1, 16, len(texts))
                places = (np.arange(16, dtype=np.uint64) * np.uint64(4))[None, :, None]
                sketch = np.bitwise_or.reduce(samples << places, axis=1)
                packed = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(np.stack(x, 1).view(np.int64).ravel()), len(x)).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + texts)), pa.array(np.diff(bounds)),
                        pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), packed(trees), packed(tails), packed(list(sketch)),
                    ],
                    ["doc_id", "words", "one", "two", "trees", "tails", "sketch"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, words long, one long, two long, trees array<long>, tails array<long>, sketch array<long>"
    )


def _id_filter(ids: DataFrame) -> tuple[int, np.ndarray]:
    """The number of bits, and the bytes that hold a set bit for the hash of each id. With more ids
    than fit, the filter lets more others through, but never fewer of its own."""
    bits = 1 << min(max(16 * ids.count(), 1 << 15).bit_length(), FILTER_BITS.bit_length() - 1)
    place = F.pmod(F.xxhash64("id"), F.lit(bits)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
    held = np.zeros(bits // 8, np.uint8)
    for part, bitmap in parts.collect():  # 32,768 bits each
        held[(part - 1) * 4096 : part * 4096] = np.frombuffer(bitmap, np.uint8)
    return bits, held


def _shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, runs): the different runs of each text whose id is in ``ids``, and of a few others,
    once for each row. The texts are read where they are instead of joined with the ids."""
    bits, held = _id_filter(ids)
    held = documents.sparkSession.sparkContext.broadcast(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            needed = np.flatnonzero(held.value[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            batch = batch.take(pa.array(needed))
            for row, hashes, bounds in hashed_words(batch.column(1)):
                runs, edges = shingles(hashes, bounds)
                sets = [np.unique(runs[a:b]).view(np.int64) for a, b in zip(edges, edges[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array(sets, pa.list_(pa.int64()))], ["id", "runs"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(bits))).mapInArrow(run, f"id {kind}, runs array<long>")


def _unlike(a: str, b: str) -> Column:
    """How many of the packed samples differ."""
    total = F.lit(0)
    for k in range(VALUES // 16):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        total = total + F.bit_count(x)
    return total


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose sets reach the threshold."""
    first = sets.select(F.col("id").alias("src"), F.col("runs").alias("a"))
    second = sets.select(F.col("id").alias("dst"), F.col("runs").alias("b"))
    both = pairs.join(second, "dst").join(first, "src").withColumn("common", F.size(F.array_intersect("a", "b")))
    return both.where(F.col("common") >= THRESHOLD * (F.size("a") + F.size("b") - F.col("common"))).select("src", "dst").distinct()


def similar_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """Which texts reach the threshold with each other, given their sets of runs."""
    sizes = np.array(list(map(len, sets)))
    _, term = np.unique(np.concatenate(sets), return_inverse=True)
    text = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(term, kind="stable")
    text, term = text[order], term[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(term[-1]) + 1, 4096):  # some runs at a time
        here = slice(*np.searchsorted(term, (low, low + 4096)))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[text[here], term[here] - low] = 1
        common += holds @ holds.T
    return common >= THRESHOLD * (sizes[:, None] + sizes - common) - 1e-3


def count_links(classes: DataFrame, sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(id, n_links): with how many other texts of its class each text is linked.

    ``classes`` has the ``component`` of each ``id``. Larger classes are cut into blocks, and every
    two blocks compared in a task of their own.
    """
    sizes = classes.groupBy("component").agg(F.count("*").alias("many"))
    placed = classes.join(sizes, "component")
    pairs = placed.where("many = 2").select("id", F.lit(1).cast("long").alias("n_links"))
    blocks = F.ceil(F.col("many") / block).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    rows = placed.where("many > 2").select("id", "component", mine.alias("mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    rows = rows.select("id", "component", "mine", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))

    def count(table: pa.Table) -> pa.Table:
        once = {x: k for k, x in enumerate(table["id"].to_pylist())}  # repeated rows have equal sets
        table = table.take(list(once.values()))
        mine = table["mine"].to_numpy()
        linked = similar_pairs([x.values.to_numpy() for x in table["runs"]])
        np.fill_diagonal(linked, False)
        if table["low"][0] != table["high"][0]:  # pairs inside a block are counted elsewhere
            linked &= mine[:, None] != mine
        return pa.table({"id": table["id"], "n_links": linked.sum(1).astype(np.int64)})

    kind = classes.schema["id"].dataType.simpleString()
    counted = rows.join(sets, "id").groupBy("component", "low", "high").applyInArrow(count, f"id {kind}, n_links long")
    return pairs.union(counted.groupBy("id").agg(F.sum("n_links").alias("n_links")))


def link_near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, text_id, n_links) for every row of ``documents`` (doc_id, text).

    ``class_id`` is the smallest id among all texts connected by links, ``text_id`` the smallest
    with the same words, and ``n_links`` the number of different texts that are similar to it.
    Texts of one class need not all be linked with each other.
    """
    signed = stored(_signatures(documents))
    words = ["words", "one", "two"]
    copies = signed.groupBy(words).agg(F.min("doc_id").alias("id"))
    texts = stored(signed.join(copies.withColumnRenamed("id", "doc_id"), [*words, "doc_id"], "left_semi").dropDuplicates(["doc_id"]))
    texts = texts.select(F.col("doc_id").alias("id"), "trees", "tails", "sketch")

    # every prefix that several texts share, with the first text that has it
    prefixes = texts.select("id", F.explode(F.arrays_zip("trees", "tails")).alias("x")).select("id", F.col("x.trees").alias("prefix"), F.col("x.tails").alias("tail"))
    shared = prefixes.groupBy("prefix").agg(F.min("id").alias("first"), F.count("*").alias("many")).where("many > 1")
    members = stored(prefixes.join(shared, "prefix"))
    sets = stored(_shingle_sets(documents, members.select("id").distinct()))

    # a large prefix is cut into portions by id, each a sorted trie of its own
    portion = Window.partitionBy("prefix", F.pmod(F.xxhash64("id"), F.ceil(F.col("many") / PORTION))).orderBy("tail", "id")
    met = F.array("first", F.lag("id", 1).over(portion), F.lag("id", 2).over(portion))
    meetings = members.select("id", met.alias("met")).select("id", F.explode("met").alias("other_id"))
    meetings = meetings.where("id <> other_id").distinct()
    sketches = texts.select("id", "sketch")
    meetings = meetings.join(sketches, "id").join(sketches.toDF("other_id", "other_sketch"), "other_id")
    meetings = meetings.withColumn("unlike", _unlike("sketch", "other_sketch")).where(F.col("unlike") <= MAX_UNLIKE)
    nearest = F.slice(F.array_sort(F.collect_set(F.struct("unlike", "other_id"))), 1, PARTNERS)
    pairs = meetings.groupBy("id").agg(nearest.alias("others"))
    pairs = pairs.select("id", F.explode("others.other_id").alias("other_id"))
    pairs = pairs.select(F.least("id", "other_id").alias("src"), F.greatest("id", "other_id").alias("dst")).distinct()
    links = stored(_verified(pairs, sets))
    groups = connected_components(links)

    # what a prefix still holds apart
    last = members.select("prefix", "id")
    placed = last.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = placed.groupBy("prefix").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = placed.join(apart.select("prefix"), "prefix").join(texts.select("id", "sketch", F.col("trees").alias("keys")), "id")
    other = left.select("prefix", *(F.col(c).alias(f"other_{c}") for c in ("id", "component", "sketch", "keys")))
    close = (F.col("component") < F.col("other_component")) & (_unlike("sketch", "other_sketch") <= MAX_UNLIKE)
    # texts that share several prefixes are compared under the first of them
    agreed = F.filter(F.arrays_zip("keys", "other_keys"), lambda x: x["keys"] == x["other_keys"])
    rest = left.join(other, "prefix").where(close & (F.element_at(agreed, 1)["keys"] == F.col("prefix")))
    rest = rest.select(F.least("id", "other_id").alias("src"), F.greatest("id", "other_id").alias("dst"))
    links = stored(links.union(_verified(rest.join(links, ["src", "dst"], "left_anti"), sets)))

    groups = stored(connected_components(links).withColumnRenamed("node", "id"))
    degree = count_links(groups, sets)
    classes = copies.join(groups.join(degree, "id"), "id", "left")
    ids = documents.select("doc_id").join(signed.select("doc_id", *words).distinct(), "doc_id", "left").join(classes, words, "left")
    text_id = F.coalesce("id", "doc_id")
    return ids.select(
        "doc_id", F.coalesce("component", text_id).alias("class_id"), text_id.alias("text_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id."""
    first = link_near_duplicates(documents).where("doc_id = class_id").groupBy("doc_id").agg(F.count("*").alias("rows")).checkpoint()
    once = documents.join(first.where("rows = 1"), "doc_id", "left_semi")
    repeated = documents.join(first.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.union(repeated).select(documents.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and links of every document."""
    return link_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
