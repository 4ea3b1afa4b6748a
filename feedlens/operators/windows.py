"""Sliding and tumbling time windows built from per-pane partial aggregates.

``F.window`` with a slide copies every input row into each of the W/S windows holding it
(an ``Expand`` of 60x for an hour sliding by the minute) before aggregating. Here rows are
first aggregated per *pane* (a slot of length gcd(W, S)), which is a map-side-combined
hash aggregate. Running sums over the panes change at few window ends, and only after the
last shuffle are they spread to all ends.

Time values are epoch microseconds (BIGINT); a window ending at ``e`` covers
``[e - W, e)`` and window ends are multiples of the slide S.

``expired_zeros`` reproduces the "expired keys stay at zero" reading of an incremental
windowed count: once a key has been seen, every later window end reports it, with 0 when
nothing of it is in the window. Instead of building and joining the dense key x end grid,
it derives only the zero rows from the gaps between a key's occupied panes, so the output
is a plain union of the live counts and the gap rows.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.time import slot_end_us

#: Window ends written together where keys stay at 0.
ENDS_TOGETHER = 8192


def pane_length(window_us: int, slide_us: int) -> int:
    return gcd(window_us, slide_us)


def floor_to(x: Column, step: int) -> Column:
    """Largest multiple of ``step`` at or below ``x`` (BIGINT arithmetic)."""
    return x - F.pmod(x, F.lit(step))


def above(x: Column, step: int) -> Column:
    """Smallest multiple of ``step`` strictly above ``x``."""
    return floor_to(x, step) + F.lit(step)


def at_or_above(x: Column, step: int) -> Column:
    """Smallest multiple of ``step`` at or above ``x``."""
    return floor_to(x + F.lit(step - 1), step)


def add_pane(df: DataFrame, ts: str, window_us: int, slide_us: int,
             name: str = "pane_end") -> DataFrame:
    """Tag each row with the end (micros) of the pane holding ``ts``."""
    return df.withColumn(name, slot_end_us(ts, pane_length(window_us, slide_us)))


def window_ends_of_pane(pane_end: Column, window_us: int, slide_us: int) -> Column:
    """Array of the ends of all windows that contain the whole pane ending at ``pane_end``."""
    g = pane_length(window_us, slide_us)
    first = at_or_above(pane_end, slide_us)
    last = floor_to(pane_end + F.lit(window_us - g), slide_us)
    return F.sequence(first, last, F.lit(slide_us))


def window_ends_of_ts(ts: str, window_us: int, slide_us: int) -> Column:
    """Array of the ends of all windows ``[e - W, e)`` that contain ``ts``."""
    first = slot_end_us(ts, slide_us)
    return F.sequence(first, first + F.lit(window_us - slide_us), F.lit(slide_us))


def _spread(steps: DataFrame, slide_us: int, lo_us: int | None, hi_us: int | None, end_col: str) -> DataFrame:
    """One row per window end for each row of ``steps``, which holds from end ``e`` to before ``next_e``."""
    if lo_us is not None:
        steps = steps.withColumn("e", F.greatest("e", F.lit(lo_us)))
    if hi_us is not None:
        steps = steps.withColumn("next_e", F.least("next_e", F.lit(hi_us + slide_us)))
    values = [c for c in steps.columns if c not in ("e", "next_e")]
    return steps.where(F.col("e") < F.col("next_e")).select(
        *values, F.explode(F.sequence("e", F.col("next_e") - F.lit(slide_us), F.lit(slide_us))).alias(end_col))


def _spread_in_blocks(steps: DataFrame, keys: list[str], slide_us: int, lo_us: int | None, hi_us: int | None,
                      end_col: str) -> DataFrame:
    """``_spread`` for keys that stay at 0 for very many ends: they come some ends at a time, so
    that their times take little room where they are written.

    The few rows that come in give very many, so they are dealt out by what they give: tasks cut by
    the size of their input would leave most of the writing to a few."""
    span = slide_us * ENDS_TOGETHER
    tasks = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.explode(F.sequence(floor_to(F.col("e"), span), F.col("next_e") - F.lit(1), F.lit(span)))
    cut = steps.where(F.col("e") < F.col("next_e")).withColumn("_block", block) \
        .withColumn("e", F.greatest("e", "_block")).withColumn("next_e", F.least("next_e", F.col("_block") + F.lit(span)))
    dealt = cut.repartition(tasks, "_block", *keys).sortWithinPartitions("_block", *keys, "e")
    return _spread(dealt.drop("_block"), slide_us, lo_us, hi_us, end_col)


def sliding_sums(panes: DataFrame, keys: list[str], sums: list[str], window_us: int,
                 slide_us: int, pane_col: str = "pane_end", lo_us: int | None = None,
                 hi_us: int | None = None, end_col: str = "window_end_us",
                 keep_expired: bool = False) -> DataFrame:
    """Sum per-pane values into every sliding window that contains the pane.

    ``panes`` holds one row per key and pane with additive integer columns ``sums``. Windows whose
    end lies outside ``[lo_us, hi_us]`` are dropped. With ``keep_expired`` a key stays at 0 in
    the windows up to ``hi_us`` that no longer hold it.

    A pane adds its values at the first window end that holds it and takes them back after the
    last, so two rows a pane are shuffled however many windows overlap. Running sums per key
    give the values, which are spread to the window ends last of all.
    """
    first = at_or_above(F.col(pane_col), slide_us)
    after = floor_to(F.col(pane_col) + F.lit(window_us - pane_length(window_us, slide_us)), slide_us) + F.lit(slide_us)
    changes = panes.select(*keys, F.explode(F.array(
        F.struct(first.alias("e"), F.lit(1).alias("_panes"), *[F.col(c).cast("long").alias(c) for c in sums]),
        F.struct(after.alias("e"), F.lit(-1).alias("_panes"), *[(-F.col(c).cast("long")).alias(c) for c in sums]))).alias("_x")) \
        .select(*keys, "_x.*")
    by_end = Window.partitionBy(*keys).orderBy("e")  # rows of the same end are summed together
    following = F.lead("e").over(by_end)
    if keep_expired:
        following = F.coalesce(following, F.lit(hi_us + slide_us))
    steps = changes.select(*keys, "e", following.alias("next_e"), *[F.sum(c).over(by_end).alias(c) for c in ["_panes", *sums]]) \
        .where(F.col("next_e") > F.col("e"))
    if not keep_expired:
        return _spread(steps.where("_panes > 0").drop("_panes"), slide_us, lo_us, hi_us, end_col).select(end_col, *keys, *sums)
    return _spread_in_blocks(steps.drop("_panes"), keys, slide_us, lo_us, hi_us, end_col).select(end_col, *keys, *sums)


def expired_zeros(occupied: DataFrame, keys: list[str], window_us: int, slide_us: int,
                  hi_us: int, pane_col: str = "pane_end",
                  end_col: str = "window_end_us") -> DataFrame:
    """Zero rows for window ends at or below ``hi_us`` where a seen key has no data.

    ``occupied`` has one row per key and occupied pane. Between two consecutive occupied
    panes p1 < p2 of a key, the windows ending after p1's last window and before p2 hold
    nothing of the key; after the key's last pane, every end up to ``hi_us`` is empty.
    The per-key window is ordered by pane, so a key's rows number at most the panes in
    the time span, however hot the key is.
    """
    g = pane_length(window_us, slide_us)
    w = Window.partitionBy(*keys).orderBy(pane_col)
    nxt = occupied.select(*keys, pane_col).withColumn("next_pane", F.lead(pane_col).over(w))
    gap_lo = above(F.col(pane_col) + F.lit(window_us - g), slide_us)
    gap_hi = F.when(F.col("next_pane").isNull(), F.lit(hi_us)).otherwise(
        F.least(floor_to(F.col("next_pane") - F.lit(1), slide_us), F.lit(hi_us)))
    gaps = nxt.select(*keys, gap_lo.alias("e"), (gap_hi + F.lit(slide_us)).alias("next_e"))
    return _spread_in_blocks(gaps, keys, slide_us, None, None, end_col)


def time_bounds(df: DataFrame, ts: str, slide_us: int) -> tuple[int, int] | None:
    """First and last window end of a feed: the first ends above its earliest and latest
    ``ts``. One small aggregate; returns ``None`` for an empty input."""
    row = df.agg(F.min(F.unix_micros(ts)).alias("lo"), F.max(F.unix_micros(ts)).alias("hi")) \
        .collect()[0]
    if row["lo"] is None:
        return None
    lo = row["lo"] - row["lo"] % slide_us + slide_us
    hi = row["hi"] - row["hi"] % slide_us + slide_us
    return lo, hi


def distinct_in_windows(occupied: DataFrame, keys: list[str], member: str, window_us: int,
                        slide_us: int, pane_col: str = "pane_end", lo_us: int | None = None,
                        hi_us: int | None = None, end_col: str = "window_end_us",
                        out_col: str = "n_distinct", sums: tuple[str, ...] = ()) -> DataFrame:
    """Per window end and key: the number of distinct ``member`` values with data in the
    window, without copying each (member, pane) into every window holding it, and the sums of
    the columns ``sums``.

    A member is live in the windows ending in [first end of a pane, last end of a pane].
    Where live ranges of a (key, member) follow each other without a gap, only the first
    adds +1 and only the last takes it back. A running sum per key over those changes (at most
    one row per window end) gives the count; only the (end, key) cells with a positive
    count are produced.
    """
    first = at_or_above(F.col(pane_col), slide_us)
    after = floor_to(F.col(pane_col) + F.lit(window_us - pane_length(window_us, slide_us)), slide_us) + F.lit(slide_us)
    # all panes of a member come to one place, once for the grouping and the order
    live = occupied.select(*keys, member, *sums, first.alias("a"), after.alias("b")).repartition(*keys, member) \
        .groupBy(*keys, member, "a", "b").agg(F.count("*").alias("_rows"), *[F.sum(c).alias(c) for c in sums])
    wm = Window.partitionBy(*keys, member).orderBy("a", "b")
    begins = F.coalesce(F.col("a") > F.lag("b").over(wm), F.lit(True)).cast("int")
    stops = F.coalesce(F.lead("a").over(wm) > F.col("b"), F.lit(True)).cast("int")
    changes = live.select(*keys, *sums, "a", "b", begins.alias("begins"), stops.alias("stops")).select(*keys, F.explode(F.array(
        F.struct(F.col("a").alias("e"), F.col("begins").alias("d"), *[F.col(c).cast("long").alias(c) for c in sums]),
        F.struct(F.col("b").alias("e"), (-F.col("stops")).alias("d"), *[(-F.col(c).cast("long")).alias(c) for c in sums]))).alias("_x")) \
        .select(*keys, "_x.*")
    per_end = changes.groupBy(*keys, "e").agg(*[F.sum(c).alias(c) for c in ["d", *sums]])
    wk = Window.partitionBy(*keys).orderBy("e")
    steps = per_end.select(*keys, "e", F.lead("e").over(wk).alias("next_e"), F.sum("d").over(wk).alias(out_col),
                           *[F.sum(c).over(wk).alias(c) for c in sums]).where(F.col(out_col) > 0)
    return _spread(steps, slide_us, lo_us, hi_us, end_col).select(*keys, end_col, out_col, *sums)
