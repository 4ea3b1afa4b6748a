"""Broadcasting the small side of a join only after its size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 1024 * 1024


def is_small(df: DataFrame) -> bool:
    """Whether the rows of ``df`` take at most ``BROADCAST_BYTES`` as JSON.

    This reads ``df`` once, so it should be stored or cheap."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return size <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it ``is_small``. A larger side is shuffled."""
    return F.broadcast(df) if is_small(df) else df
