"""Windows are spread to their ends after the last shuffle, so overlap doesn't multiply what is shuffled."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import functions as F

from feedlens.operators.windows import expired_zeros
from feedlens.plans import interactions, retweets


def plan_of(df) -> str:
    out = StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def assert_spread_last(df) -> None:
    plan = plan_of(df)
    assert plan.index("explode(sequence(") < plan.index("Exchange")


def test_pages_are_counted_without_a_join_of_windows(spark, sf_small):
    plan = plan_of(interactions.popular_links(spark, sf_small))
    assert "Join" not in plan


def test_edge_counts_spread_last(spark, sf_small):
    assert_spread_last(retweets.sliding_edge_counts(spark, sf_small))


def test_only_leading_pairs_are_sorted(spark, sf_small):
    plan = plan_of(retweets.heaviest_edges_per_window(spark, sf_small))
    assert "least" in plan[plan.index("Window"):]


def test_in_degrees_spread_last(spark, sf_small):
    assert_spread_last(retweets.retweeted_in_degree_windows(spark, sf_small))


def test_expired_edge_counts_spread_last(spark, sf_small):
    assert_spread_last(retweets.sliding_edge_counts_expired(spark, sf_small))


def test_words_at_zero_are_written_by_many_tasks(spark):
    seen = spark.range(80).selectExpr("concat('w', id) AS word", "10000000L AS pane_end")
    zeros = expired_zeros(seen, ["word"], 60_000_000, 10_000_000, 10_000_000_000)
    given = [r["count"] for r in zeros.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(given) == 80 * 994 and max(given) < sum(given) / 2
