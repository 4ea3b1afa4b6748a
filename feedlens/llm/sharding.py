"""Deal documents into shards of nearly equal size whose members resemble each other.

The documents' metadata span a k-d tree. Each node is split where the bytes on both sides are in
proportion to the shards they become, along the dimension in which the node is widest, until the
leaves hold the target bytes. Shards are therefore boxes of metadata: a reader that wants one
source or one language finds it in few of them.

The medians are exact. All nodes of a level are sorted at once in ranges of equal length; sums
over the ranges, one row each, tell where every range stands in its node. Ties are broken by a
row's number, so that a value with a third of all rows is split like any other stretch. The few
documents around a median are dealt to the two sides by falling size, which leaves both sides
equal but for the smallest of them.

A document counts the bytes of its text and ``ROW_BYTES``; a null text has none. Nulls in the
metadata sort first. Repeated rows are placed one by one. An empty table has no shards.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.stored import stored

ROW_BYTES = 16
#: Documents on each side of a median that may change sides.
AROUND = 20


def _text_position(documents: DataFrame, name: str) -> Column:
    """Seven bytes of a text column as a number that keeps its order, after what all values share."""
    low, high = documents.agg(F.min(name), F.max(name)).first()
    shared = len(os.path.commonprefix([(low or "").encode(), (high or "").encode()]))
    part = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), shared + 1, 7)), 14, "0")
    return F.conv(part, 16, 10).cast("double")


def _positions(documents: DataFrame, dimensions: Sequence[str], kept: Sequence[str]) -> DataFrame:
    """(row, kept, size, at): the columns to return, the bytes, and the place from 0 to 1 in every dimension."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    at = [_text_position(documents, x) if documents.schema[x].dataType.typeName() == "string" else F.col(x).cast("double") for x in dimensions]
    points = documents.select(F.monotonically_increasing_id().alias("row"), F.struct("doc_id", *kept).alias("kept"), size.alias("size"), F.array(*at, F.log2(size)).alias("at"))
    points = stored(points)
    many = len(dimensions) + 1
    ends = points.agg(F.array([F.min(F.col("at")[k]) for k in range(many)]), F.array([F.max(F.col("at")[k]) for k in range(many)])).first()
    scaled = []
    for k, (low, high) in enumerate(zip(*ends, strict=True)):
        wide = high - low if low is not None and high > low else 1.0
        scaled.append(F.coalesce((F.col("at")[k] - (low or 0.0)) / wide, F.lit(-1.0)))
    return points.withColumn("at", F.array(*scaled))


def _ranked(points: DataFrame, *order: str) -> tuple[DataFrame, pd.DataFrame]:
    """``points`` sorted by node and ``order``, with each row's place and bytes within its range, and
    for each range and node the rows and bytes of the node in earlier ranges.

    Adds ``part``, the number of the range, ``nth`` and ``upto``, this row included.
    """
    names = points.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows, total = None, 0, 0
        for batch in batches:
            node, size = (batch.column(names.index(x)).to_numpy() for x in ("node", "size"))
            if not len(node):
                continue
            first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            many = np.diff(np.append(first, len(node)))
            upto, nth = np.cumsum(size), np.arange(1, len(node) + 1)
            before = np.repeat(upto[first] - size[first], many)
            behind = np.repeat(first, many)
            carried = node == last if last is not None else np.zeros(len(node), bool)
            upto, nth = upto - before + carried * total, nth - behind + carried * rows
            last, rows, total = node[-1], nth[-1], upto[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nth), pa.array(upto)], [*names, "nth", "upto"])

    sorted_points = points.repartitionByRange("node", *order).sortWithinPartitions("node", *order)
    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in points.schema)
    placed = stored(sorted_points.mapInArrow(run, f"{kinds}, nth long, upto long").withColumn("part", F.spark_partition_id()))
    sums = placed.groupBy("node", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).toPandas()
    sums = sums.sort_values(["node", "part"], ignore_index=True)
    for name in ("rows", "bytes"):
        sums[f"{name}_before"] = sums.groupby("node")[name].cumsum() - sums[name]
    return placed, sums


def _table(spark: SparkSession, rows: pd.DataFrame) -> DataFrame:
    """A table with a few rows for each node and range, for joins by broadcast."""
    return F.broadcast(spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False)))


def deal_around(rows: pd.DataFrame, need: float) -> list[int]:
    """The documents (row, size) around a median that go to its left side, which lacks ``need`` bytes."""
    spare, left = rows["size"].sum() - need, []
    for row, size in sorted(zip(rows["row"], rows["size"], strict=True), key=lambda x: (-x[1], x[0])):
        if need >= spare:
            left.append(row)
            need -= size
        else:
            spare -= size
    return left


def shard_documents(
    documents: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = ("source", "lang", "doc_id"),
    kept: Sequence[str] = (),
) -> DataFrame:
    """(doc_id, *kept, size, shard, slot) for every row of ``documents`` (doc_id, text, the dimensions).

    Either the number of shards is given or the bytes each should hold. The size is always one of
    the dimensions. ``slot`` numbers the documents of a shard from 0.
    """
    spark = documents.sparkSession
    points = _positions(documents, dimensions, kept).withColumn("node", F.lit(0).cast("long"))
    total = points.agg(F.sum("size")).first()[0]
    if total is None:
        return points.select("kept.*", "size", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    shards = shards or max(1, round(total / target_bytes))
    leaves = {0: shards}  # first shard of each node -> number of its shards
    while max(leaves.values()) > 1:
        width = [F.max(F.col("at")[k]) - F.min(F.col("at")[k]) for k in range(len(dimensions) + 1)]
        widths = points.groupBy("node").agg(F.array(*width).alias("width")).toPandas()
        widest = pd.DataFrame({"node": widths["node"].astype("int64"), "axis": [int(np.argmax(x)) for x in widths["width"]]})
        along = points.join(_table(spark, widest), "node").withColumn("along", F.expr("at[axis]")).select(*points.columns, "along")
        placed, sums = _ranked(along, "along", "row")

        nodes = sums.groupby("node").agg(rows=("rows", "sum"), bytes=("bytes", "sum")).reset_index()
        many = nodes["node"].map(leaves)
        nodes["right"] = nodes["node"] + many // 2
        nodes["goal"] = nodes["bytes"] * (many // 2) / many
        here = sums[["node", "part", "rows_before", "bytes_before"]].merge(nodes[["node", "right", "goal"]], on="node")
        here = placed.join(_table(spark, here), ["node", "part"]).withColumns(
            {"nth": F.col("nth") + F.col("rows_before"), "upto": F.col("upto") + F.col("bytes_before")}
        )
        median = here.where("upto <= goal").groupBy("node").agg(F.max("nth").alias("median")).toPandas()
        nodes = nodes.merge(median, on="node", how="left").fillna({"median": 0})
        nodes["median"] = nodes["median"].astype("int64")
        here = here.join(_table(spark, nodes[["node", "median"]]), "node")
        near = here.where(F.abs(F.col("nth") - F.col("median")) <= AROUND).select("node", "row", "size", "nth", "upto", "goal").toPandas()
        moved = []
        for node, rows in near.groupby("node"):
            first = rows.loc[rows["nth"].idxmin()]
            if leaves[node] > 1:
                moved += deal_around(rows, first["goal"] - (first["upto"] - first["size"]))
        left = pd.DataFrame({"row": pd.Series(moved, dtype="int64"), "chosen": True})
        chosen = F.when(F.abs(F.col("nth") - F.col("median")) <= AROUND, F.col("chosen").isNotNull()).otherwise(F.col("nth") < F.col("median"))
        here = here.join(_table(spark, left), "row", "left").withColumn("node", F.when(chosen, F.col("node")).otherwise(F.col("right")))
        points = here.select(points.columns)
        leaves = {k: n for node, many in leaves.items() for k, n in ((node, many // 2), (node + many // 2, many - many // 2)) if n}
    placed, sums = _ranked(points.drop("at"), "kept.doc_id", "row")
    before = _table(spark, sums[["node", "part", "rows_before"]])
    slot = F.col("nth") - 1 + F.col("rows_before")
    return placed.join(before, ["node", "part"]).select("kept.*", "size", F.col("node").cast("int").alias("shard"), slot.alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard of every document, with a checksum of its text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    documents = documents.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    dealt = shard_documents(documents, shards, kept=["text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
