"""Strict JSON documents, and number rows in step with corrected ones."""
from filingmart.streaming import jobs


def document(name, *values):
    return f'{{"adsh":"{name}","facts":[' + ",".join(f'{{"tag":"T","value":{v}}}' for v in values) + "]}"


def test_late_and_repeated_documents_change_nothing(spark, tmp_path):
    schema = "doc_path string, body string, day int"
    arriving = [("p", document("a", 1), 1), ("p", document("b", 2, 2), 3), ("p", document("c", 9), 2), ("p", document("b", 2, 2), 3),
                ("q", document("d", 5), 1)]
    for i, doc in enumerate(arriving):
        spark.createDataFrame([doc], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
        if i != 2:  # the third and fourth arrive together
            stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/docs")
            found = jobs.sync_filing_documents(spark, stream, f"{tmp_path}/store", ("day",))
    assert sorted((r.doc_path, r.adsh, int(r.value)) for r in found.collect()) == [("p", "b", 2), ("p", "b", 2), ("q", "d", 5)]
