"""Prefix trie against node sets built in plain Python; turns are made up from a few letters."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from filingmart.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long"


def expected(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def sums(node):
        below = [sums(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))

    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), *sums(n),
                   sha256(",".join(str(c) for c in sorted(m) if convs[c] == n).encode()).hexdigest()) for n, m in members.items())


def found(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *tuple(r)[3:]) for r in df.collect())


@pytest.mark.parametrize("seed, per_task", [(1, 200_000), (2, 40), (3, 7)])
def test_trie_equals_plain_nodes(spark, monkeypatch, seed, per_task):
    monkeypatch.setattr(trie, "TURNS_PER_TASK", per_task)  # few turns per task: many borders between parts
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 16)
    rng = random.Random(seed)
    convs = {}
    for c in range(150):
        start = convs[rng.randrange(c)] if c and rng.random() < 0.7 else ()
        convs[c * 3] = start[:rng.randrange(12)] + tuple((rng.choice(["user", "bot", ""]), rng.choice(["", "a", "bb", "é"]))
                                                        for _ in range(rng.choice([0, 1, 2, 9])))
        convs[c] = convs.get(c, convs[c * 3])
    convs[1000] = convs[1001] = tuple(("user", str(i)) for i in range(300))
    rows = [(c, t if t else None, r or None, x or None, 9) for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = trie.turn_digests(spark.createDataFrame(rows + [(None, 1, "user", "nobody", 9)], SCHEMA))
    ids = spark.createDataFrame([(c,) for c in convs] * 2 + [(None,)], "conv_id long")
    assert found(trie.prefix_trie(turns, ids)) == expected(convs)


def test_exit_nodes_are_found_wherever_paths_part():
    rng = random.Random(4)
    for _ in range(60):
        paths = {tuple(rng.choice("ab") for _ in range(rng.randrange(20))) for _ in range(12)}
        built = trie.ZFastTrie("")
        known = []
        for path in rng.sample(sorted(paths), len(paths)):
            prefixes = ["".join(path[:i]) for i in range(len(path) + 1)]
            _, depth = built.exit(prefixes)
            assert depth == max([next((i for i, (a, b) in enumerate(zip(path, other)) if a != b), min(len(path), len(other)))
                                 for other in known], default=0)
            built.insert(prefixes, [0] * len(prefixes), 1, 1, "")
            known.append(path)


def test_no_conversations_give_no_nodes(spark):
    assert trie.prefix_trie(trie.turn_digests(spark.createDataFrame([], SCHEMA))).collect() == []
