"""Token totals by source, language and tokenizer version, maintained from changes.

Documents arrive, are revised and are withdrawn in batches. Each batch is turned into signed
rows: a document's former count is taken back and its new one added. What these rows add up to
per group is stored with them, so totals never read single documents, and no batch ever reads the
texts of others. A batch has a name and is written in one commit under it; committing a name again
changes nothing, so a failed job can simply be rerun.

Null sources and languages are kept as groups of their own; null and empty texts have no
tokens. Of several changes to a document in one batch, the last by ``seq`` counts, then the one
with most tokens. Withdrawing an unknown document and repeating an insert have no effect.
"""

from __future__ import annotations

import base64
import os
import time
import uuid
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.stored import stored

#: How the byte-pair vocabularies cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, source, lang, version, tokens) for every row of ``documents``.

    ``vocabulary`` is a rank file that all workers can open; its name is the version.
    """
    version = os.path.basename(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary)
        for batch in batches:
            counts = [len(encoding.encode_ordinary(x.as_py() or "")) for x in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = documents.select("doc_id", "source", "lang", "text").mapInArrow(
        run, f"doc_id {kind}, source string, lang string, tokens long"
    )
    return counted.withColumn("version", F.lit(version))


#: Signed rows are stored in so many parts by document, so that a small batch reads few of them.
PARTS = 64


class TokenLedger:
    """The signed rows of all batches, and their sums, in a folder that all executors share.

    A commit reads the counts of earlier batches for the documents it changes, never texts. An
    attempt counts once its sums are complete, which are written last.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint"):
        self.spark, self.folder = spark, folder
        self.schema = f"doc_id {id_type}, version string, source string, lang string, tokens bigint, sign int, part int"

    def _committed(self) -> dict[str, str]:
        """The folder of each committed batch. A failed attempt leaves a folder that is ignored."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path
        files = path(self.folder).getFileSystem(context._jsc.hadoopConfiguration())
        done: dict[str, str] = {}
        if files.exists(path(self.folder)):
            for batch in files.listStatus(path(self.folder)):
                tries = sorted(str(x.getPath()) for x in files.listStatus(batch.getPath()))
                if whole := [x for x in tries if files.exists(path(f"{x}/sums/_SUCCESS"))]:
                    done[batch.getPath().getName()] = whole[0]
        return done

    def rows(self) -> DataFrame:
        """All signed rows of committed batches."""
        return self._read("rows", self.schema)

    def _read(self, name: str, schema: str) -> DataFrame:
        tables = [self.spark.read.schema(schema).parquet(f"{x}/{name}") for x in sorted(self._committed().values())]
        return reduce(DataFrame.unionByName, tables) if tables else self.spark.createDataFrame([], schema)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply a batch of (doc_id, version, source, lang, tokens), with null tokens for a
        withdrawal and an optional ``seq``; False if the batch was committed before."""
        if batch in self._committed():
            return False
        seq = F.col("seq") if "seq" in changes.columns else F.lit(0)
        order = Window.partitionBy("doc_id", "version").orderBy(seq.desc(), F.desc_nulls_last("tokens"), "source", "lang")
        new = changes.withColumn("place", F.row_number().over(order)).where("place = 1")
        new = stored(new.select("doc_id", "version", F.struct("source", "lang", "tokens").alias("new")))
        part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
        touched = [x.part for x in new.select(part.alias("part")).distinct().collect()]
        held = self.rows().where(F.col("part").isin(touched)).join(new, ["doc_id", "version"], "left_semi").groupBy("doc_id", "version", "source", "lang", "tokens").agg(F.sum("sign").alias("n")).where("n > 0")
        old = held.select("doc_id", "version", F.struct("source", "lang", "tokens").alias("old"))
        both = new.join(old, ["doc_id", "version"], "left").where(~F.col("new").eqNullSafe(F.col("old")))
        back = F.struct(F.col("old").alias("row"), F.lit(-1).alias("sign"))
        forth = F.struct(F.col("new").alias("row"), F.lit(1).alias("sign"))
        signed = both.select("doc_id", "version", F.explode(F.array(back, forth)).alias("x")).where("x.row.tokens IS NOT NULL")
        signed = signed.select("doc_id", "version", "x.row.*", "x.sign", part.alias("part"))
        attempt = f"{self.folder}/{batch}/try-{time.time_ns():020}-{uuid.uuid4().hex}"
        signed.repartition("part").write.partitionBy("part").parquet(f"{attempt}/rows")
        sums = self.spark.read.schema(self.schema).parquet(f"{attempt}/rows").groupBy("source", "lang", "version").agg(
            F.sum("sign").alias("docs"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
        )
        sums.write.parquet(f"{attempt}/sums")
        return True

    def totals(self) -> DataFrame:
        """(source, lang, version, docs, tokens) of all documents held now."""
        sums = self._read("sums", "source string, lang string, version string, docs bigint, tokens bigint")
        return sums.groupBy("source", "lang", "version").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0")


def withdrawals(ids: DataFrame, version: str) -> DataFrame:
    """Changes that take the documents of ``ids`` (doc_id) out of the totals."""
    none = {c: F.lit(None).cast(t) for c, t in (("source", "string"), ("lang", "string"), ("tokens", "long"))}
    return ids.select("doc_id").withColumns({"version": F.lit(version), **none})


def corpus_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token totals of all documents, and of those left once the ones labelled toxic are withdrawn.

    The vocabulary is by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ledger = TokenLedger(spark, f"{spark.sparkContext.getCheckpointDir()}/tokens-{uuid.uuid4().hex}")
    ledger.commit("arrived", count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary))
    whole = stored(ledger.totals())
    toxic = spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic = 1")
    ledger.commit("withdrawn", withdrawals(toxic, os.path.basename(vocabulary)))
    left = ledger.totals().select("source", "lang", "version", F.col("docs").alias("docs_left"), F.col("tokens").alias("tokens_left"))
    group = F.struct("source", "lang", "version")  # structs compare nulls as equal
    joined = whole.withColumn("group", group).join(left.select(group.alias("group"), "docs_left", "tokens_left"), "group", "left")
    return joined.drop("group").fillna(0, ["docs_left", "tokens_left"])
