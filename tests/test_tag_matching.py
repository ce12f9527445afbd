"""Suggested tags against a comparison of all pairs of labels."""

import random
from fractions import Fraction

from filingmart.operators import tag_matching


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(6)
    words = ["Net", "net", "ÄRGER", "ärger", "total", "other", "of", "assets", "cash", "x", "y", "z"]
    rows = [(f"T{i % 90}", f"v{i}", int(rng.random() < 0.6), int(rng.random() < 0.1),
             rng.choice([None, "", "  "]) if i % 17 == 0 else " ".join(rng.choices(words, k=rng.randint(1, 9))) + rng.choice(["", " "]))
            for i in range(300)]
    table = spark.createDataFrame(rows + rows[:40], "tag string, version string, custom int, abstract int, tlabel string")
    split = lambda text: {w for w in (text or "").lower().split(" ") if w}
    standard = [(tag, split(label)) for tag, _, custom, abstract, label in rows if not custom and not abstract]
    want = []
    for tag, version, custom, abstract, label in rows:
        if custom and not abstract:
            own = split(label)
            best = min((-Fraction(len(own & other), len(own | other) or 1), name) for name, other in standard)
            want.append((tag, version, best[1] if best[0] else None, float(-best[0])))
    assert sorted(map(tuple, tag_matching.suggest_standard_tags(table).collect()), key=str) == sorted(want, key=str)
