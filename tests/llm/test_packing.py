"""Packing: an exact round trip of all tokens, and how full the sequences are."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from plantpulse.llm.packing import TOKENIZER_FILE, pack_documents, plan_sequences

TEXTS = [None, "", " ", "  two  spaces ", "tab\t x\n y \n\n z", "it's we'll  'quoted' 12,5 %   x  y",
         "é à　ß <|endoftext|> \U0001f600\U0001f600 é", "\x1c a \x85 b", "same text", "same text",
         "word " * 5000, "x" * 9000, "\n" * 3000, "<|endoftext|>", "a <|endoftext|><|endoftext|> b </s><s> <pad>x <|end"]


def least_sequences(counts, capacity):
    """The Martello-Toth lower bound: pieces over half a sequence never share one."""
    best = 0
    for small in range(capacity // 2 + 1):
        alone = sum(n for x, n in counts.items() if x > capacity - small)
        large = [(x, n) for x, n in counts.items() if capacity / 2 < x <= capacity - small]
        rest = sum(x * n for x, n in counts.items() if small <= x <= capacity / 2)
        room = sum((capacity - x) * n for x, n in large)
        best = max(best, alone + sum(n for _, n in large) + max(0, -(-(rest - room) // capacity)))
    return best


def test_plan_uses_every_piece_once():
    rng = random.Random(1)
    for capacity in (10, 64, 1024):
        counts = {rng.randint(1, capacity): rng.randint(1, 10**9) for _ in range(capacity)}
        plan, used = plan_sequences(counts, capacity), defaultdict(int)
        for lengths, times in plan:
            assert sum(lengths) <= capacity and times > 0
            for length in lengths:
                used[length] += times
        assert used == counts
        assert sum(times for _, times in plan) <= least_sequences(counts, capacity) * 1.1 + 1


def test_plan_is_near_the_lower_bound_for_texts():
    """Lengths spread as those of ordinary documents."""
    rng, counts = random.Random(4), defaultdict(int)
    for _ in range(50_000):
        counts[min(1024, max(1, int(rng.lognormvariate(6.2, 1))))] += 1
    plan = plan_sequences(counts, 1024)
    assert sum(times for _, times in plan) <= least_sequences(counts, 1024) * 1.005 + 1


def test_gap_is_filled_from_what_is_left():
    """The first combination found for a gap needs a piece that the sequence itself already holds."""
    plan = plan_sequences({27: 2, 6: 1, 4: 2, 12: 2, 39: 2, 20: 1, 16: 2, 35: 2}, 44)
    assert sum(times for _, times in plan) == 7


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_round_trip(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choice("alpha beta, gamma. Δέλτα x9".split()) for _ in range(rng.randint(1, 700)))
                     for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024)))
        assert all(r.length == 1024 for r in own[1:])
        at = 0
        for r in own:
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(length for places in sequences.values() for _, length in places)
    assert len(sequences) <= total / 1024 * 1.02 + 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
