import pytest
from pyspark.sql import types as T

#: ``extra`` columns clash with names that the operators return.
SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("kept", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("ids", T.StringType()),
    ]
)


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, sources=None):
        sources = sources or ["a"] * len(texts)
        rows = [(i, t, s, "x", "y", "z") for i, (t, s) in enumerate(zip(texts, sources))]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made up: null, empty, blank, tied, repeated, unusual and very long texts."""
    story = " ".join(f"word{i * i % 97} and{i}" for i in range(300))
    return [None, "", " \n\t", "one", "one", "One  one", story, story, story + " more", "aa " * 30_000, "é中😀 \x1f　x", "it's 12,5 'll\r\n\r\n  end "]
