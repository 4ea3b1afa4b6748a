"""Relational operators: dedup, windows, top-k, mining, graph iterations and sketches."""
