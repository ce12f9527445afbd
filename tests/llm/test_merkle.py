"""Manifest against a tree built in plain Python."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from filingmart.llm import merkle

COLUMNS = ["id", "source", "text"]


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The digest of all nodes, and each node's siblings as (left, right) per level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for o in owners[i]:
                    paths[o].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        owners = [[o for i in run for o in owners[i]] for run in runs]
        nodes = [h("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0] or 0, leaf(row[:3]), leaf((*row[:2], row[3]))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    built = {name: tree([r[2] for r in sorted(sources[name])]) for name in names}
    root, above = tree([built[name][0] for name in names])
    found = []
    for name, upper in zip(names, above):
        for row, path in zip(sorted(sources[name]), built[name][1]):
            folded = row[3]
            for left, right in path + upper:
                folded = h(left + folded + right)
            found.append((row[1] if row[0] else None, row[2], built[name][0], root,
                          h("".join(left + right for left, right in path + upper)), folded, folded == root))
    return found


# Made-up texts, some of which lose their line breaks on the way.
def rows_of(counts):
    rng = random.Random(5)
    texts = [None, "", "a\nb", "ü\n", "1:x", "-", "x" * 50_000 + "\n"]
    rows, n = [], 0
    for source, count in counts.items():
        for _ in range(count):
            text = rng.choice(texts)
            rows.append((n, source, text, text.replace("\n", "") if text and rng.random() < 0.5 else text))
            n += 1
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width", [None, 9])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, width):
    if width:  # small superblocks, so that trees need several layers of them
        monkeypatch.setattr(merkle, "LEVELS", 2)
        monkeypatch.setattr(merkle, "WIDTH", width)
    counts = {"web": 1200, None: 5, "": 3, "é": 1, "z": 30, "Z": 9, "a": 10, "b": 81, "c": 82, "d": 2, "e": 3, "f": 4}
    rows = rows_of(counts) + [(None, "a", "no id", "no id"), (None, "a", "no id", "no id"), (5000, "b", "x", "x"), (5000, "b", "x", "y")]
    table = spark.createDataFrame([(*r, "?") for r in rows], "id long, source string, text string, arrived string, digest string")
    found = merkle.manifest(table, COLUMNS, "id", "source", {"text": "arrived"})
    assert found.columns == ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(rows), key=key)


def test_one_row_and_no_rows(spark):
    schema = "id long, source string, text string"
    (one,) = merkle.manifest(spark.createDataFrame([(1, "a", "x")], schema), COLUMNS, "id", "source").collect()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.verified and one.proof_sha256 == h("")
    assert merkle.manifest(spark.createDataFrame([], schema), COLUMNS, "id", "source").collect() == []
