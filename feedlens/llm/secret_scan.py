"""Find credentials in texts: known forms, and strings that look random.

Three known forms are matched leftmost and without overlap: values assigned to a name such as
``password`` or ``api_key``, cloud access keys, and long hexadecimal strings. Beyond these, a
window slides over every long unbroken string; where its Shannon entropy exceeds the threshold
of the string's character class, the string's dense part is reported as ``entropy`` unless an
allow-list knows it. Symbol counts are updated by one character in and one out per step.

Null and empty texts have no secrets. Equal spans of several kinds are all reported, in the
order of ``KINDS``. Repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Characters of a window, and the bits per character from which it counts as random.
WINDOW = 20
THRESHOLDS = {"hex": 3.0, "base36": 3.6, "base64": 3.9}
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
_CLASSES = (
    ("hex", re.compile(r"(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]+")),
    ("base36", re.compile(r"(?=.*[0-9])(?:[0-9a-z]+|[0-9A-Z]+)")),
    ("base64", re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+")),
)

#: Strings that look random but are public by nature.
ALLOWED = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    r"(?:sha(?:1|256|384|512)|md5)[-=].+",  # checksum that says so
    r".*(?:EXAMPLE|example|0123456789|abcdefghij|ABCDEFGHIJ).*",  # placeholders and alphabets
)

_WEIGHT = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def dense_spans(text: str, threshold: float) -> list[tuple[int, int]]:
    """The stretches of ``text`` covered by windows whose entropy reaches ``threshold``."""
    counts: Counter[str] = Counter(text[:WINDOW])
    load = sum(_WEIGHT[n] for n in counts.values())
    most = WINDOW * (math.log2(WINDOW) - threshold) + 1e-9
    spans: list[tuple[int, int]] = []
    for start in range(len(text) - WINDOW + 1):
        if start:
            gone, new = text[start - 1], text[start + WINDOW - 1]
            load -= _WEIGHT[counts[gone]] - _WEIGHT[counts[gone] - 1]
            counts[gone] -= 1
            load += _WEIGHT[counts[new] + 1] - _WEIGHT[counts[new]]
            counts[new] += 1
        if load <= most:
            first = spans.pop()[0] if spans and start <= spans[-1][1] else start
            spans.append((first, start + WINDOW))
    return spans


def find_secrets(text: str, allowed: re.Pattern[str]) -> list[tuple[int, int, int]]:
    """(start, index into KINDS, end) of each secret, sorted."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        kind = next((name for name, form in _CLASSES if form.fullmatch(m[0])), None)
        if kind and not allowed.fullmatch(m[0]):
            found += [(m.start() + start, 3, m.start() + end) for start, end in dense_spans(m[0], THRESHOLDS[kind])]
    return sorted(found)


def scan_secrets(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", allowed: Iterable[str] = ALLOWED
) -> DataFrame:
    """One row per document with the counts of each kind and all spans.

    Spans read ``kind:start:end`` in code points, end exclusive, by start and then kind;
    ``base_sha256`` is the digest of those of the three known forms. ``allowed`` lists regular
    expressions of whole strings that are never reported as random.
    """
    allow = "|".join(f"(?:{x})" for x in allowed) or r"(?!)"
    kind = documents.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = re.compile(allow)
        for batch in batches:
            counts: list[list[int]] = [[], [], [], []]
            digests, spans = [], []
            for value in batch.column(1):
                found = find_secrets(value.as_py() or "", known)
                for k, column in enumerate(counts):
                    column.append(sum(x[1] == k for x in found))
                said = [f"{KINDS[k]}:{start}:{end}" for start, k, end in found]
                base = ",".join(s for s, x in zip(said, found, strict=True) if x[1] < 3)
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                spans.append(",".join(said))
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", *KINDS, "digest", "spans"])

    out = documents.select(id_column, text_column).mapInArrow(
        scan, f"id {kind}, assign long, access long, hex long, entropy long, digest string, spans string"
    )
    names = [id_column, *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    return out.toDF(*names).select(id_column, *(f"n_{k}" for k in KINDS[:3]), "base_sha256", "spans", f"n_{KINDS[3]}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
