"""Batch jobs over text files read line by line (the ``doc_lines`` table).

Every row is one line of one file; copies of a file under another path count again, and a
trailing carriage return is part of the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import space_words
from feedlens.sources.tables import read_doc_lines


def match_counts(lines: DataFrame, needles: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Lines containing each needle (literal, case-sensitive) and all lines: one aggregate."""
    return lines.agg(
        *[F.count_if(F.col("line").contains(n)).alias(f"lines_with_{n}") for n in needles],
        F.count("*").alias("lines_total"))


def line_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines contain 'a', how many contain 'b', and how many lines there are."""
    return match_counts(read_doc_lines(spark, data_dir).select("line"))


def line_match_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts per file path."""
    lines = read_doc_lines(spark, data_dir).select("path", "line")
    return lines.groupBy("path").agg(
        F.count_if(F.col("line").contains("a")).alias("lines_with_a"),
        F.count_if(F.col("line").contains("b")).alias("lines_with_b"),
        F.count("*").alias("lines_total"))


def lines_with(lines: DataFrame, needle: str) -> DataFrame:
    """Lines holding ``needle`` as a literal, case-sensitive substring."""
    return lines.where(F.col("line").contains(needle))


def lines_containing(spark: SparkSession, data_dir: str, needle: str = "spark") -> DataFrame:
    """Every file line containing ``needle`` (default 'spark'), with its path and number."""
    return lines_with(read_doc_lines(spark, data_dir), needle).select("path", "line_no", "line")


def doc_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classic word count over all files: occurrences and files holding each word."""
    lines = read_doc_lines(spark, data_dir).select("path", "line")
    per_file = lines.select("path", F.explode(space_words("line")).alias("word")) \
        .groupBy("word", "path").agg(F.count("*").alias("c"))
    return per_file.groupBy("word").agg(F.sum("c").cast("long").alias("n"),
                                        F.count("*").alias("n_files"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose whole content equals another file's, grouped under the smallest path.

    Each file gets a fingerprint from two independent 64-bit hashes of (line_no, line),
    XOR-combined, plus its line count; these are partial aggregates, so even the largest
    file never needs one task. Files sharing a fingerprint are then verified line by line
    against the group's smallest path with an equi-join on (group, line_no), so hash
    collisions cannot produce false duplicates. Only the candidate files' lines are read a
    second time, once.
    """
    lines = read_doc_lines(spark, data_dir).select("path", "line_no", "line")
    prints = lines.groupBy("path").agg(
        F.count("*").alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.hash("line_no", "line").cast("long") * F.lit(2654435761)
                  + F.length("line")).alias("h2"))
    groups = prints.groupBy("n_lines", "h1", "h2").agg(
        F.min("path").alias("group_path"), F.count("*").alias("n"))
    members = prints.join(groups.where(F.col("n") > 1), ["n_lines", "h1", "h2"]) \
        .select("path", "group_path", "n_lines").checkpoint(eager=True)
    # lines of candidate files only, read once and verified against their group's
    # representative (the group's smallest path) line by line
    member_lines = lines.join(members.select("path", "group_path"), "path").checkpoint(eager=True)
    rep_lines = member_lines.where(F.col("path") == F.col("group_path")) \
        .select("group_path", "line_no", F.col("line").alias("rep_line"))
    matched = member_lines.join(rep_lines, ["group_path", "line_no"]) \
        .where(F.col("line") == F.col("rep_line")) \
        .groupBy("path", "group_path").agg(F.count("*").alias("same"))
    verified = members.join(matched, ["path", "group_path"]) \
        .where(F.col("same") == F.col("n_lines")).select("path", "group_path", "n_lines")
    sizes = verified.groupBy("group_path").agg(F.count("*").alias("n_copies"))
    return verified.join(sizes.where(F.col("n_copies") > 1), "group_path") \
        .select("path", "group_path", "n_copies", F.col("n_lines").cast("long"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

LINE_MATCH_COUNTS_SQL = """
SELECT CAST(count_if(contains(line, 'a')) AS BIGINT) AS lines_with_a,
       CAST(count_if(contains(line, 'b')) AS BIGINT) AS lines_with_b,
       CAST(count(*) AS BIGINT) AS lines_total
FROM doc_lines
"""

LINE_MATCH_COUNTS_PER_FILE_SQL = """
SELECT path, CAST(count_if(contains(line, 'a')) AS BIGINT) AS lines_with_a,
       CAST(count_if(contains(line, 'b')) AS BIGINT) AS lines_with_b,
       CAST(count(*) AS BIGINT) AS lines_total
FROM doc_lines GROUP BY path
"""

LINES_CONTAINING_SQL = """
SELECT path, line_no, line FROM doc_lines WHERE contains(line, 'spark')
"""

DOC_WORD_COUNTS_SQL = """
WITH words AS (
  SELECT path, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM doc_lines)
SELECT word, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT path) AS BIGINT) AS n_files
FROM words GROUP BY word
"""

DUPLICATE_FILES_SQL = """
WITH content AS (
  SELECT path, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS body,
         list(line_no ORDER BY line_no) AS nos
  FROM doc_lines GROUP BY path),
grp AS (SELECT path, n_lines, min(path) OVER (PARTITION BY n_lines, body, nos) AS group_path,
               count(*) OVER (PARTITION BY n_lines, body, nos) AS n_copies FROM content)
SELECT path, group_path, CAST(n_copies AS BIGINT) AS n_copies, CAST(n_lines AS BIGINT) AS n_lines
FROM grp WHERE n_copies > 1
"""
