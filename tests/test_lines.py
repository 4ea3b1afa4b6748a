"""Text-file jobs against reference SQL, and the raw text-file reader."""

from __future__ import annotations

import os

import pytest

from feedlens.plans import lines
from feedlens.sources.tables import read_text_files
from tests.util import assert_same_rows, duck

CASES = [
    ("line_match_counts", lines.LINE_MATCH_COUNTS_SQL),
    ("line_match_counts_per_file", lines.LINE_MATCH_COUNTS_PER_FILE_SQL),
    ("lines_containing", lines.LINES_CONTAINING_SQL),
    ("doc_word_counts", lines.DOC_WORD_COUNTS_SQL),
    ("duplicate_files", lines.DUPLICATE_FILES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(lines, name)(spark, sf_mid), duck(sf_mid, sql))


def test_match_counts_golden(spark):
    df = spark.createDataFrame([(x,) for x in ["banana", "ABBA", "cat", "bob", "", "data"]],
                               "line string")
    r = lines.match_counts(df).collect()[0]
    assert (r.lines_with_a, r.lines_with_b, r.lines_total) == (3, 2, 6)


def test_read_text_files_numbers_lines_and_keeps_cr(spark, workdir):
    with open(os.path.join(workdir, "a.txt"), "w", newline="") as f:
        f.write("first\r\nsecond\r\n\r\nlast")
    with open(os.path.join(workdir, "b.md"), "w") as f:
        f.write("".join(f"line {i}\n" for i in range(1, 2001)))
    got = {(os.path.basename(r.path), r.line_no): r.line
           for r in read_text_files(spark, workdir).collect()}
    assert got[("a.txt", 1)] == "first\r" and got[("a.txt", 3)] == "\r"
    assert got[("a.txt", 4)] == "last"
    assert all(got[("b.md", i)] == f"line {i}" for i in range(1, 2001))
    assert len(got) == 2004
