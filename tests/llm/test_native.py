"""Quality rules, line dedup and source mixing against plain Python."""

import random
import re

from filingmart.llm import cleaning, lines, mixing

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_counts_equal_plain_python(spark):
    rng = random.Random(2)
    vocabulary = ["Alpha", "beta,", "gämma", "del#ta", "x", "|", "omega."]
    texts = [None, "", " \n\t", "one two three one two three", "a a a a a", "Same line.\nSame line.\n\nSame line. "]
    texts += ["".join(rng.choice(vocabulary[:rng.randrange(2, 8)]) + str(rng.randrange(12)) + rng.choice([" ", "\n", "  ", "\t", "\x0b"])
                      for _ in range(rng.randrange(300))) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = cleaning.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, words string"))
    found = {r.doc.doc_id: r for r in found.collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        text, row = text or "", found[i]
        words = SPLIT.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        worded = [line for line in text.split("\n") if SPLIT.search(line)]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        assert (row.n_words, row.word_chars, row.n_symbols) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(repeated), len(worded) - len(set(worded)))
        assert row.base_failed == failed and not (failed and row.kept)


def test_quality_rules_drop_lines_and_documents(spark):
    prose = "\n".join(f"Sentence{i} tells{i} of thing{i} and its{i} parts{i}." for i in range(20))
    menu = "\n".join(f"Home{i} | News{i} | Sport{i} | Contact{i} | About{i}" for i in range(20))
    noise = " ".join(f"word{i}$$$ other{i}%%%" for i in range(60))
    rows = [(1, prose), (2, menu), (3, noise), (4, prose + "\nAll Rights Reserved by us.")]
    found = {r.doc.doc_id: r for r in cleaning.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.kept for i, r in found.items()} == {1: True, 2: False, 3: False, 4: True}
    assert found[4].clean_text == found[1].clean_text == prose


def near(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < lines.NEAR_WORDS or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(4)
    bases = [[f"w{rng.randrange(30)}" for _ in range(n)] for n in (1, 2, 7, 8, 8, 9, 12, 30)]

    def line():
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randrange(2)] = [rng.choice(["new", "w1", "w2"])][:rng.randrange(2)]
        return rng.choice([" ", "  "]).join(words)

    rows = [(k * 7 % 101, "\n".join(line() for _ in range(rng.randrange(1, 9))), 0) for k in range(60)]
    rows += [(200, None, 0), (201, "", 0), (202, " \n\n ", 0), (203, "same\nsame", 0), (203, "same\nsame", 0)]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, place int"))
    every = sorted((i, k, tuple(l.split())) for i, text, _ in set(rows) for k, l in enumerate((text or "").split("\n")) if l.split())
    gone = {(i, k) for n, (i, k, words) in enumerate(every) if any(near(words, w) for *_, w in every[:n])}
    expected = [(i, None if text is None else "\n".join(l for k, l in enumerate(text.split("\n")) if (i, k) not in gone))
                for i, text, _ in rows]
    assert sorted(((r.doc.doc_id, r.kept_text) for r in found.collect()), key=str) == sorted(expected, key=str)
    assert 20 < len(gone) < len(every)
    assert lines.repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "é"]), " ".join(["w"] * rng.randrange(60))) for i in range(3000)]
    rows += [(3000 + i, None, "one two") for i in range(40)] + [(4000, "empty", None), (4001, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 3000, 3)], "doc_id long, quality int")
    before, mixing.ROWS_PER_BUCKET = mixing.ROWS_PER_BUCKET, 100
    sized = mixing.sized_documents(docs, labels)
    found = mixing.mix(sized, mixing.cyclic_targets(sized)).collect()
    again = mixing.mix(sized.repartition(7), mixing.cyclic_targets(sized)).collect()
    mixing.ROWS_PER_BUCKET = before
    assert sorted((r.doc_id, r.times) for r in found) == sorted((r.doc_id, r.times) for r in again)
    assert len(found) == len(rows)

    size = {s: sum(len((t or "").split()) for _, x, t in rows if x == s) for s in {r[1] for r in rows}}
    weight = dict(zip(sorted(size, key=lambda s: (s is None, s or "")), [3, 1, 2] * 2))
    target, free = {}, set(size)
    while True:  # deal out what is left until no source is above its limit
        level = (1.5 * sum(size.values()) - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * size[s]}
        if not full:
            break
        target |= {s: 2 * size[s] for s in full}
        free -= full
    target |= {s: weight[s] * level for s in free}
    for source, words in size.items():
        own = [r for r in found if r.source == source]
        assert {(round(r.target, 6), r.source_size) for r in own} == {(round(target[source], 6), words)}
        assert {r.times for r in own} <= {0, 1, 2}
        assert abs(sum(r.times * r.size for r in own) - target[source]) <= 30
    good, bad = (sum(r.times for r in found if r.source == "a" and r.weight == w) for w in (2.0, 0.5))
    assert good > bad
    assert mixing.mix(sized.limit(0), mixing.cyclic_targets(sized.limit(0))).count() == 0
