"""Top-k per group and global ranks.

``row_number() <= k`` directly over a window is planned by Spark as a ``WindowGroupLimit``:
every map task keeps only its k best rows per group before the shuffle, so a hot group
(one author holding a third of all rows) never travels whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import checkpoint_root


def top_k(df: DataFrame, partition_by: list[str], order_by: list[Column | str], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_by`` (a total order makes it exact)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def first_rows_per_window(df: DataFrame, order_by: list[Column | str], n: int = 10,
                          window_col: str = "window_end") -> DataFrame:
    """The first ``n`` rows of each window in an explicit order: the per-slide preview a
    monitoring sink prints or stores, without collecting whole windows."""
    return top_k(df, [window_col], order_by, n, rank_col="row")


def global_rank(df: DataFrame, order_by: list[Column | str], rank_col: str = "rank") -> DataFrame:
    """A 1-based rank over the whole table without funnelling it through one task.

    The rows are range-partitioned and sorted by ``order_by`` and checkpointed, which fixes
    each row's partition and position. The per-partition row counts (one row per
    partition) become running offsets, and a row's rank is its partition's offset plus its
    position inside the partition. ``order_by`` must be a total order.
    """
    checkpoint_root(df.sparkSession)
    placed = (df.orderBy(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = placed.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mono").alias("_m0"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # one row per partition: small by construction
    joined = placed.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid")
    return joined.withColumn(rank_col, (F.col("_off") + F.col("_mono") - F.col("_m0") + 1)
                             .cast("long")).drop("_pid", "_off", "_m0", "_mono")
