"""Stages of the corpus pipeline on rows without ids, repeated ids and copies; the texts are made up."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string"


def made_text(seed, lines=8):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9)))
    return "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(lines))


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    rows = [(1, made_text(1)), (2, made_text(1)), (2, made_text(2)), (2, made_text(2)), (None, made_text(3)), (None, made_text(4)),
            (None, made_text(3)), (3, made_text(5)), (None, made_text(5)), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "x") for i, t in rows], SCHEMA)
    want = sorted([(1, made_text(1)), (2, made_text(2)), (3, made_text(5)), (4, None), (None, made_text(3)), (None, made_text(4))], key=str)
    docs.write.parquet(f"{tmp_path}/docs")
    for given in (docs, spark.read.parquet(f"{tmp_path}/docs")):
        kept = corpus_pipeline.keep_one_of_near_duplicates(spark, given, "")
        assert kept.columns == docs.columns
        assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == want


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rows = [(i if i % 5 else None, made_text(i), "en", f"s{i % 3}", 0, "x") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        if name != "source mixing":
            assert sorted(r.text for r in found.collect()) == sorted(r[1] for r in rows)
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
