"""Quality rules per document, tempered by how the whole host does.

Each document is measured and held against simple rules. Failures are then counted per host,
and each host's failure rate is shrunk towards the rate usual among hosts, with a beta prior
fitted to all hosts, so that a host with few documents is not judged by chance. A host whose
shrunk rate is too high is distrusted: there, one broken rule is enough to drop a document.

Null and empty texts have no words and fail. Documents without a host share one. Repeated rows
count and return as often as they occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"

#: The prior weighs at most as much as so many documents.
STRONGEST = 1000.0

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def measure(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of a text.

    ``n_repeat_words`` counts the words inside three-word runs that occur at least twice.
    """
    words = _WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(runs) < len(words) - 2:
        upto = 0
        for i, run in enumerate(zip(words, words[1:], words[2:], strict=False)):
            if runs[run] > 1:
                repeated += i + 3 - max(upto, i)
                upto = i + 3
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    symbols = sum(text.count(x) for x in _SYMBOLS)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, len(lines)


def measured(documents: DataFrame, *keep: str, text_column: str = "text") -> DataFrame:
    """The ``keep`` columns and the measures of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(x.as_py() or "") for x in batch.column(len(keep))]
            columns = zip(*rows, strict=True) if rows else [[]] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *(pa.array(x, pa.int64()) for x in columns)], [*keep, *MEASURES]
            )

    kinds = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep]
    return documents.select(*keep, text_column).mapInArrow(run, ", ".join([*kinds, *(f"{m} long" for m in MEASURES)]))


def base_failed() -> Column:
    """Too short, or mostly repeating itself."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def breaks_rule() -> Column:
    """Fails a base rule, has a symbol per two words, or repeats a third of its lines."""
    return base_failed() | (2 * F.col("n_symbols") > F.col("n_words")) | (3 * F.col("n_dup_lines") > F.col("n_lines"))


def fit_prior(hosts: float, docs: float, failures: float, squares: float, between: float) -> tuple[float, float]:
    """Mean and strength, in documents, of a beta prior for the hosts' failure rates.

    Moments of the beta-binomial distribution, from sums over the hosts: their number, documents,
    failures, squared documents, and squared failures per document. What chance alone makes the
    rates differ is taken off first, so hosts with one document each say nothing about how hosts
    differ. Then the prior is as strong as allowed.
    """
    mean = min(max(failures / docs, 1e-3), 1 - 1e-3) if docs else 0.5
    chance = mean * (1 - mean)
    room = docs - squares / docs - (hosts - 1) if docs else 0.0
    alike = (between - mean * mean * docs - chance * (hosts - 1)) / (chance * room) if room > 1e-9 else 0.0
    return mean, min(max(1 / alike - 1, 1.0), STRONGEST) if alike > 0 else STRONGEST


def host_rates(rows: DataFrame, host_column: str) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the prior of all hosts."""
    hosts = rows.groupBy(host_column).agg(
        F.count("*").alias("host_docs"), F.sum(F.col("broken").cast("long")).alias("host_failures")
    )
    docs, failures = F.col("host_docs"), F.col("host_failures")
    sums = hosts.agg(F.count("*"), F.sum(docs), F.sum(failures), F.sum(docs * docs.cast("double")), F.sum(failures * failures / docs)).first()
    mean, strength = fit_prior(*(float(x or 0) for x in sums))
    return hosts.withColumn(
        "host_failure_rate", (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    )


def judge_quality(
    documents: DataFrame, id_column: str = "doc_id", host_column: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Measures and verdict per document; ``kept`` is false for documents to drop."""
    named = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(host_column), F.lit("")).alias("host"), "text")
    rows = measured(named, "id", "host").withColumns({"base_failed": base_failed(), "broken": breaks_rule()}).checkpoint()
    judged = rows.join(host_rates(rows, "host"), "host")
    trusted = F.col("host_failure_rate") <= max_failure_rate
    return judged.select(
        F.col("id").alias(id_column), *MEASURES[:5], "base_failed",
        (~F.col("base_failed") & (trusted | ~F.col("broken"))).alias("kept"), "host_failure_rate",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, its source being the host."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
