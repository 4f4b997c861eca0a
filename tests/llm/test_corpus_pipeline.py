from collections import Counter

from corpus_pipeline import STAGES


def test_null_and_repeated_ids(spark, scratch):
    good = [" ".join(f"text{i}word{k}" for k in range(20)) for i in range(4)]
    rows = [(None, good[0]), (None, "short"), (5, good[1]), (5, good[1]), (5, good[2]), (5, "short"), (6, good[3])]
    docs = spark.createDataFrame([(*row, "a") for row in rows], "doc_id long, text string, source string")
    for i, (_, stage) in enumerate(STAGES[:4]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        if i == 2:
            assert sorted(r["text"] for r in docs.collect()) == good
    assert docs.columns == ["doc_id", "text", "source"]
    times = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    assert set(times) == {(None, good[0]), (5, good[1]), (5, good[2]), (6, good[3])}
    assert set(times.values()) <= {1, 2}
