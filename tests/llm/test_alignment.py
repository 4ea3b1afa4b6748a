"""Token alignment against a definition written out token by token."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlens.llm import alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def mixed_texts(many):
    # random characters, made up for the test
    draw = random.Random(5)
    signs = [*"abz1é.,!?'  \n\t\r\x1c\x85\xa0 　▁世😀\x00", "<|endoftext|>", "<s>", "'s", "the", " there", "ing", "   "]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 30))) for _ in range(many)]
    return [*texts, None, "", " ", "hello world " * 3000, "x" * 5000, " " * 3000 + "a", texts[0], "a▁b"]


def by_hand(texts, files):
    """For every text (ids a, ids b, groups, links)."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    told = alignment.load_pair(*files).bytes
    for text in texts:
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if text and any(b"".join(map(t.__getitem__, ids)) != f" {text}".encode() for t, ids in zip(told, (a, b), strict=True)):
            a, b = [], []
        spans = []
        for t, ids in zip(told, (a, b), strict=True):
            at, out = 0, []
            for k in ids:
                out.append((at, at + len(t[k]), k))
                at += len(t[k])
            spans.append(out)
        common = sorted({x[1] for x in spans[0]} & {x[1] for x in spans[1]})
        groups, low = [], 0
        for cut in common:
            groups.append("|".join(",".join(str(k) for s, e, k in side if low <= s and e <= cut) for side in spans))
            low = cut
        links, k = [], 0
        for s, e, x in spans[0]:
            while k and spans[1][k - 1][1] > s:
                k -= 1
            while k < len(b) and spans[1][k][0] < e:
                if spans[1][k][1] > s:
                    links.append((x, spans[1][k][2]))
                k += 1
        yield len(a), len(b), groups, links


@pytest.mark.parametrize("portion", [alignment.PORTION, 300])
def test_alignment_matches_definition(spark, files, portion):
    texts = mixed_texts(800)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    aligned = alignment.align_tokens(docs, *files)
    found = {r.doc_id: r for r in alignment.weigh_links(aligned, portion).collect()}
    expected = list(by_hand(texts, files))
    times = Counter(x for *_, links in expected for x in links)
    most = defaultdict(int)
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    assert len(found) == len(texts)
    for k, (n_a, n_b, groups, links) in enumerate(expected):
        row = found[k]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == (n_a, n_b, len(groups), len(links), ";".join(groups))
        assert (row.n_best, row.count_sum) == (sum(times[x] == most[x[1]] for x in links), sum(times[x] for x in links))
        assert Counter(links) == dict(zip(zip(row.a, row.b, strict=True), row.times, strict=True))


def test_document_alignment(spark, sf_small, files):
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").orderBy("doc_id").collect()]
    found = alignment.document_alignment(spark, sf_small).orderBy("doc_id").collect()
    for row, (n_a, n_b, groups, links) in zip(found, by_hand(texts, files), strict=True):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups_sha256) == (n_a, n_b, len(groups), len(links), digest)


def test_alignment_of_nothing(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string, a string")
    assert alignment.weigh_links(alignment.align_tokens(none, *files)).count() == 0
