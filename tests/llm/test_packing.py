"""Packed documents against tokenizing whole texts, and bounds on the number of sequences."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from filingmart.llm import packing


def test_pieces_hold_the_ids_of_whole_texts_without_gaps(spark):
    rng = random.Random(8)
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    words = ["The", "cat's", "naïve", "ΣΑΣ", "x1y22", "日本語", "é", "́x", "a b", "<|endoftext|>", "http://a.b", "İ"]
    texts = [None, "", "  \n", "one"] + ["".join(rng.choice(words) + rng.choice([" ", "\n", "\t", "  "]) for _ in range(rng.randrange(90)))
                                         for _ in range(300)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length int"), path, capacity=64).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    expected = sorted((i, n, s, len(ids[i][s:s + 64]), zlib.crc32(np.array(ids[i][s:s + 64], "<u4").tobytes()))
                      for i, *_ in rows for n, s in enumerate(range(0, len(ids[i]), 64)))
    assert sorted(tuple(r)[:5] for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in found) / 64 + 1
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_best_fit_takes_the_smallest_gap():
    # 7 and 6 open sequences of 10; 4 fits only beside 6; 3 beside 7
    placed = {(length, rank): (first, offset) for length, rank, _, _, first, offset in packing.best_fit({7: 1, 6: 1, 4: 1, 3: 1}, 10)}
    assert placed == {(7, 0): (0, 0), (6, 0): (1, 0), (4, 0): (1, 6), (3, 0): (0, 7)}
    many = packing.best_fit({4096: 10**9, 1000: 10**10, 96: 10**10}, 4096)
    assert len(many) < 10 and sum(end - rank for _, rank, end, *_ in many) == 21 * 10**9
