"""Aligned tokens against a version that compares all pairs of tokens of a text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tracklab.llm.token_alignment import Aligner, align_tokens, byte_level_tokens, group_ends, piece_tokens
from tracklab.llm.token_files import Encoder
from tracklab.sources.intermediate import saved

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids, tokens):
    ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
    return list(zip(ids, [0, *ends[:-1]], ends))


def plain_alignment(docs, paths):
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=paths[1])
    tokens_a, tokens_b = byte_level_tokens(Encoder(paths[0])), piece_tokens(pieces)
    found = []
    for doc_id, text in docs:
        text = text or ""
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if {b"".join(tokens_a[i] for i in a), b"".join(tokens_b[i] for i in b)} != {(" " + text).encode()}:
            a = b = []
        a, b = spans(a, tokens_a), spans(b, tokens_b)
        links = [(x, y) for x, i, j in a for y, k, m in b if i < m and k < j]
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {x[2] for x in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in own if start <= s and e <= end) for own in (a, b)))
            start = end
        found.append((doc_id, len(a), len(b), groups, links))
    count = Counter(x for *_, links in found for x in links)
    best = Counter()
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    return sorted(
        (
            (i, a, b, len(groups), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, a, b, groups, links in found
        ),
        key=str,
    )


def test_alignment_equals_all_pairs(spark, paths):
    rng = random.Random(5)
    parts = [*" \n\tabé中'.1", " the", " token", "ization", "  ", "<|endoftext|>", "</s>", "▁", "\U0001f600", "\x00", "un", "believable"]
    docs = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))) for i in range(200)]
    docs += [(1000, None), (1001, ""), (1002, " "), (None, "no id"), (1003, "same twice"), (1003, "same twice")]
    df = spark.createDataFrame([(*x, 1, "x") for x in docs], "doc_id long, text string, block int, pairs string").repartition(4)
    got = sorted((tuple(r) for r in align_tokens(df, *paths).select(COLUMNS).collect()), key=str)
    assert got == plain_alignment(docs, paths)
    assert align_tokens(df.limit(0), *paths).count() == 0


def test_odd_documents(odd_docs, odd_texts, paths):
    short = [(i, t) for i, t in odd_texts if len(t or "") < 5000]
    df = odd_docs.filter("text is null or length(text) < 5000")
    assert sorted((tuple(r) for r in align_tokens(df, *paths).select(COLUMNS).collect()), key=str) == plain_alignment(short, paths)


def test_long_texts_are_cut_between_words(paths):
    text = " " + "unbelievable tokenization, of  words.\n" * 70_000  # 2.7 MB
    data = np.frombuffer(text.encode(), np.uint8)
    aligner = Aligner(*paths)
    assert aligner.cuts_at_words
    a, b = aligner.tokens(data, np.array([0, len(data)]))[0]
    assert b.tolist() == SentencePieceProcessor(model_file=paths[1]).encode(text[1:])
    assert len(a) and np.array_equal(aligner.spelling_a.spell(a), data)


def test_a_long_chain_of_overlaps_is_one_group():
    ends_a, ends_b = np.arange(2, 4002, 2), np.append(np.arange(1, 4000, 2), 4000)
    assert set(group_ends(ends_a, ends_b).tolist()) == {len(ends_b) - 1}


def test_large_rows_are_kept_in_small_row_groups(spark):
    [path] = saved(spark.range(0, 90, numPartitions=1), "large-rows", large_rows=True).inputFiles()
    found = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert found.num_rows == 90 and max(found.row_group(i).num_rows for i in range(found.num_row_groups)) <= 4
