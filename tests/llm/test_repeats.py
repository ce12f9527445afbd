"""Repeated passages and strings against brute force, and the indexes that find them."""

import random

import numpy as np
import pytest

from filingmart.llm import automata, passages, runindex


def corpus(seed, words, documents, length):
    """Texts that share passages, some with one word changed, and some that repeat themselves."""
    rng = random.Random(seed)
    vocabulary = [f"{rng.choice('abcdé')}{i}" for i in range(words)]
    pool = [[rng.choice(vocabulary) for _ in range(length)] for _ in range(8)]
    texts = [None, "", " ", "short one", "x " * 90, "x " * 90, "ab" * 200, "pq rs tu " * 40]
    for _ in range(documents):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            part = list(rng.choice(pool)) if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randrange(60))]
            if rng.random() < 0.5:
                part[rng.randrange(len(part)) if part else 0:][:1] = ["edit"]
                part = part[rng.randrange(5):]
            parts += part
        texts.append(rng.choice([" ", "\n"]).join(parts))
    rows = [(i * 5 % 997, t, "x") for i, t in enumerate(texts)]
    return rows + [rows[-1], (None, texts[-2], "x")]


@pytest.mark.parametrize("crowded", [500, 1])
def test_passages_of_earlier_documents_go(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "SHARD_SYMBOLS", 200)
    size, rows = 12, corpus(1, 40, 60, 30)
    found = automata.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, spans string"), size).collect()
    first = {}
    for one, text, _ in rows:
        words = (text or "").split()
        for k in range(len(words) - size + 1):
            key, one_ = tuple(words[k:k + size]), -1 if one is None else one
            first[key] = min(one_, first.get(key, one_))
    expected = []
    for one, text, _ in rows:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - size + 1) for j in range(size)
                if first[tuple(words[k:k + size])] < (-1 if one is None else one)}
        expected.append((one, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in expected) > 500


@pytest.mark.parametrize("crowded", [500, 1])
def test_strings_that_occur_elsewhere_go(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "SHARD_SYMBOLS", 500)
    size, rows = 40, corpus(2, 40, 40, 30)
    found = runindex.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string, spans string"), size).collect()
    count = {}
    texts = [(one, (text or "").encode()) for one, text, _ in rows]
    for _, text in texts:
        for k in range(len(text) - size + 1):
            count[text[k:k + size]] = count.get(text[k:k + size], 0) + 1
    expected = []
    for one, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - size + 1):
            if count[text[k:k + size]] > 1:
                gone[k:k + size] = True
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(text)))
        expected.append((one, len(text), int(gone.sum()), runs, bytes(b for b, g in zip(text, gone) if not g)))
    assert sorted((tuple(r)[:4] + (bytes(r.kept),) for r in found), key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in expected) > 1000


def test_run_length_index_finds_shared_prefixes():
    rng = np.random.default_rng(0)
    text = np.append(np.tile(rng.integers(5, 8, 50), 6), 0)
    text[[77, 160]] = 9
    index = runindex.RunLengthIndex(text)
    suffixes = [text[i:].tolist() for i in index.order]
    assert suffixes == sorted(suffixes)
    for row in range(1, len(text)):
        a, b = suffixes[row - 1], suffixes[row]
        shared = next(k for k in range(len(a) + 1) if k == min(len(a), len(b)) or a[k] != b[k])
        assert index.matches()[index.order[row]] == shared
    assert len(index.runs) < len(text) / 2
