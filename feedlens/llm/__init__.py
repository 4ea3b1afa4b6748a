"""Operators that clean, filter, score and encode text corpora for training language models."""
