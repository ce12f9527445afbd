"""Near-duplicate groups against brute-force comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from filingmart.llm import embeddings, simhash
from filingmart.llm.components import connected_components


def groups_of(ids, linked):
    """The smallest id reachable from each row when ``linked(i, j)`` says which rows are linked."""
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if linked(i, j):
                root[find(i)] = find(j)
    least = {}
    for i, one in enumerate(ids):
        least[find(i)] = min(one, least.get(find(i), one))
    return [least[find(i)] for i in range(len(ids))]


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i + 1, i) for i in range(40)]
    links = chain + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    random.Random(1).shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200, 202: 200}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text, size=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in text.replace("\t", " ").replace("\n", " ").replace("\r", " ")
             .replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)][:len(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["Ab", "cd", "É", "fg h", "ij", "kl", "mn", "op", "qr", "st"]
    texts = [None, "", " \t\n", "one", "One two", "ONE\x0btwo  three", "a " * 3000]
    for _ in range(12):
        base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.randrange(40, 400))]
        for _ in range(12):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "x"
            texts.append(rng.choice([" ", "\n"]).join(copy))
    rows = [(i * 3 % 1009, t, "extra") for i, t in enumerate(texts)] + [(0, None, "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    fps = [plain_fingerprint(t) for _, t, _ in rows]
    wanted = groups_of([r[0] for r in rows], lambda i, j: (fps[i] ^ fps[j]).bit_count() <= 2)
    expected = sorted((r[0], f"{f:016x}", c) for r, f, c in zip(rows, fps, wanted))
    assert len(set(wanted)) < len(set(fps))
    for limit in (simhash.LONG_LIST, 1):  # with short posting lists only, and with long ones
        before, simhash.LONG_LIST = simhash.LONG_LIST, limit
        found = simhash.near_duplicates(docs)
        assert sorted(map(tuple, found.collect())) == expected
        simhash.LONG_LIST = before
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [8, 24])
def test_vector_groups_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(embeddings, "LEAF", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, size))
    vectors = [(centres[k % 60] + 0.12 * rng.normal(size=size)).tolist() for k in range(400)]
    vectors += [vectors[0]] * 30 + [[2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * size, [float("nan")] + [1.0] * (size - 1), [float("inf")] + [1.0] * (size - 1),
           [None] + [1.0] * (size - 1), [1.0, 2.0], [2.0, 4.0]]
    rows = [(1000 - i, v, 1) for i, v in enumerate(vectors + odd)]
    found = embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, key int"))

    def cosine(i, j):
        a, b = rows[i][1], rows[j][1]
        if not a or not b or len(a) != len(b) or None in a or None in b:
            return 0
        a, b = np.array(a), np.array(b)
        with np.errstate(all="ignore"):
            return float(a @ b / np.sqrt((a @ a) * (b @ b)))

    linked = [[i != j and cosine(i, j) >= 0.95 for j in range(len(rows))] for i in range(len(rows))]
    groups = groups_of([r[0] for r in rows], lambda i, j: linked[i][j])
    expected = sorted((r[0], sum(linked[i]), groups[i], r[0] == groups[i]) for i, r in enumerate(rows))
    assert sorted(map(tuple, found.collect())) == expected
    assert embeddings.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
