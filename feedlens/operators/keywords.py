"""Tracked keyword sets: tagging posts with the sets whose keywords they mention.

A post mentions a set when one of its match terms (runs of letters, digits and underscore,
lowercased) equals a lowercased keyword of the set; there is no accent folding.

The keyword table is small and fixed in practice. When it is under ``MAX_INLINE_TERMS``
the sets are compiled into the query as literal hash sets (no join at all); beyond that,
tagging falls back to an equi-join of exploded distinct terms against the keyword table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import match_terms

MAX_INLINE_TERMS = 50_000


def load_term_sets(track_terms: DataFrame, limit: int = MAX_INLINE_TERMS) -> dict[str, list[str]] | None:
    """The keyword sets as a dict, or ``None`` when the table exceeds ``limit`` rows."""
    rows = track_terms.select("term_set", F.lower("term").alias("term")).distinct() \
        .limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    sets: dict[str, list[str]] = {}
    for r in rows:
        sets.setdefault(r.term_set, []).append(r.term)
    return {k: sorted(v) for k, v in sets.items()}


def _member_of(keys: list[str]):
    return lambda t: t.isin(keys)


def tag_term_sets(df: DataFrame, text_col: str, track_terms: DataFrame,
                  out_col: str = "term_set", key: str = "post_id") -> DataFrame:
    """One row per (input row, matching set); rows matching no set are dropped.

    ``key`` must identify input rows; it is only used by the join fallback."""
    sets = load_term_sets(track_terms)
    if sets is not None:
        if not sets:
            return df.withColumn(out_col, F.lit(None).cast("string")).where(F.lit(False))
        tags = F.array(*[F.when(F.exists("_terms", _member_of(ks)), F.lit(name))
                         for name, ks in sorted(sets.items())])
        return df.withColumn("_terms", match_terms(text_col)) \
            .withColumn(out_col, F.explode(F.filter(tags, lambda x: x.isNotNull()))) \
            .drop("_terms")
    terms = df.select(key, F.explode(F.array_distinct(match_terms(text_col))).alias("_term"))
    kw = track_terms.select(F.col("term_set").alias(out_col), F.lower("term").alias("_term")).distinct()
    hits = terms.join(kw, "_term").select(key, out_col).distinct()
    return df.join(hits, key)
