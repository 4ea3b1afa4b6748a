"""Readers for the feed tables (batch) and their streaming counterparts."""

from feedlens.sources.tables import (
    POSTS_SCHEMA, LINE_FEED_SCHEMA, DOC_LINES_SCHEMA, STOP_TERMS_SCHEMA, TRACK_TERMS_SCHEMA,
    read_table, read_posts, read_line_feed, read_doc_lines, read_stop_terms,
    read_track_terms, read_text_files,
)

__all__ = [
    "POSTS_SCHEMA", "LINE_FEED_SCHEMA", "DOC_LINES_SCHEMA", "STOP_TERMS_SCHEMA",
    "TRACK_TERMS_SCHEMA", "read_table", "read_posts", "read_line_feed", "read_doc_lines",
    "read_stop_terms", "read_track_terms", "read_text_files",
]
