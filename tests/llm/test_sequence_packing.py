"""Packed sequences: nothing lost, nothing padded, and choices as good as trying every one."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from tracklab.llm.sequence_packing import Rests, pack_sequences, sequences


def test_closest_choice_equals_trying_all():
    rng = random.Random(6)
    for _ in range(200):
        lengths = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        rests = Rests()
        for n in lengths:
            rests.add((0, n, 0, np.zeros(n, np.uint32)))
        room = rng.randrange(1, 80)
        best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= room)
        chosen = rests.closest(room)
        assert sum(n * copies for n, copies in chosen) == best
        assert all(copies <= lengths.count(n) for n, copies in chosen)


def test_sequences_are_full_and_cuts_are_few():
    rng = random.Random(7)
    docs = [(i, np.arange(int(rng.lognormvariate(5, 1)) + 1, dtype=np.uint32)) for i in range(8000)]
    found = list(sequences(iter(docs), 1024))
    sizes = [sum(len(ids) for *_, ids in pieces) for pieces in found]
    short = [n for n in sizes if n != 1024]
    assert sum(sizes) == sum(len(x) for _, x in docs)
    assert len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)
    unavoidable = sum(-(-len(x) // 1024) for _, x in docs)
    assert sum(map(len, found)) - unavoidable < 0.01 * len(docs)


def test_every_token_lies_in_one_piece(spark, odd_docs, odd_texts, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_sequences(odd_docs, path, size=64).collect()
    documents: dict = {}
    by_sequence: dict = {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        documents.setdefault((r["doc_id"], r["doc_tokens"]), []).append((r["start"], ids))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], len(ids)))
    want: dict = {}
    for doc_id, text in odd_texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.setdefault((doc_id, len(ids)), []).extend(ids)
    # Rows that share an id have the same text here, so their pieces may stand in any order.
    assert {k: sorted(x for _, ids in v for x in ids) for k, v in documents.items()} == {k: sorted(v) for k, v in want.items()}
    for doc_id, n in [(11, None), (3, None), (13, None)]:
        key = next(k for k in want if k[0] == doc_id)
        assert [x for _, ids in sorted(documents[key]) for x in ids] == want[key]
    for pieces in by_sequence.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        total = sum(n for _, n in pieces)
        assert total == 64 or total & (total - 1) == 0 and total < 64
    assert pack_sequences(no_docs, path).count() == 0
