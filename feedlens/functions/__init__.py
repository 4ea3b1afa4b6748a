"""Column expressions shared by the jobs."""

from feedlens.functions.text import (
    space_words, letter_tokens, match_terms, long_tokens, without_words, basket_items,
)
from feedlens.functions.time import (
    duration_us, micros, slot_start_us, slot_end_us, to_ts, floor_ts, utc_date, MICROS,
)

__all__ = [
    "space_words", "letter_tokens", "match_terms", "long_tokens", "without_words",
    "basket_items", "duration_us", "micros", "slot_start_us", "slot_end_us", "to_ts",
    "floor_ts", "utc_date", "MICROS",
]
