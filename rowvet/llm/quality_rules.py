"""Quality rules: word and repetition counts per text, and lines that recur across a host.

Lines are normalised and hashed, and for every host (here: source) the distinct
documents holding a line are counted.  Lines above the limit are site text; a document
of which little is left without them is depleted and rejected.

Copies must not make a good text look like site text, so a line counts once for each
distinct set of lines it stands in: documents made of the same lines count as one, for the
line as for the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvet.llm.words import SPACES, without_spaces, words
from rowvet.session import checkpoint_root

WINDOW = 5


def _lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` counts the words that lie in a five-word window which occurs
    twice or more in the text, its first occurrence included.  Null counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.withColumn("_words", words(text))
    df = df.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
            "_line_hashes": F.transform(_lines(text), lambda x: F.xxhash64(x)),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    )
    first_words = F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0)))
    df = df.withColumn(
        "_windows",
        F.transform(first_words, lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + k) for k in range(1, WINDOW)])),
    )
    # Sorted by hash, equal windows are neighbours.  Only texts with a repeat get here.
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    repeated = F.filter(
        "_sorted",
        lambda x, i: F.coalesce(x["h"] == F.get("_sorted", i - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("_sorted", i + 1)["h"], F.lit(False)),
    )
    df = df.withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.transform(
        "_at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", i + 1) - p, F.lit(WINDOW)))
    )
    return df.withColumns(
        {
            "n_dup_lines": (F.size("_line_hashes") - F.size(F.array_distinct("_line_hashes"))).cast("long"),
            "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"),
        }
    ).drop("_words", "_hashes", "_line_hashes", "_windows", "_sorted", "_at")


def site_lines(rows: DataFrame, line_share: float, min_documents: int) -> DataFrame:
    """``_line`` keys found in more than ``line_share`` of a host's documents, copies counting once."""
    lines = F.array_sort(F.array_distinct(F.transform("_lines", lambda x: x["h"])))
    totals = rows.groupBy("_host").agg(F.count_distinct(F.xxhash64(lines)).alias("_docs"))
    documents = rows.select("_host", F.explode(lines).alias("_line"), F.xxhash64(lines).alias("_document")).distinct()
    counts = documents.groupBy("_host", "_line").agg(F.count("*").alias("_n"))
    counts = counts.where(F.col("_n") >= min_documents).withColumnRenamed("_host", "_h")
    return (
        counts.join(totals, F.col("_h").eqNullSafe(F.col("_host")))
        .where(F.col("_n") > F.col("_docs") * line_share)
        .select("_line")
    )


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    line_share: float = 0.005,
    min_documents: int = 10,
    min_left: float = 0.2,
) -> DataFrame:
    """One row per input row: the id, the counts of ``text_counts``, and the verdict.

    ``base_failed``: fewer than 10 words, or over 20% of the words in repeated windows.
    ``site_chars``: characters in the words of lines found in more than ``line_share`` of the host's
    distinct documents (and in ``min_documents`` at least).  ``kept`` is false for documents that
    fail the base rules or keep less than ``min_left`` of these characters without site lines.
    Null texts count as empty and fail.  Null is a host of its own.  Rows repeating an id
    are judged one by one.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(
        F.col(id_col).alias("_id"),
        F.col(host_col).alias("_host"),
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
        F.monotonically_increasing_id().alias("_row"),
    )
    line = F.transform(
        _lines(F.lower("_text")),
        # The key holds the host, so that one hash identifies a line of a host.
        lambda x: F.struct(
            F.xxhash64(F.coalesce("_host", F.lit("")), F.col("_host").isNull(), F.btrim(x, F.lit(SPACES))).alias("h"),
            F.length(without_spaces(x)).alias("n"),
        ),
    )
    # Counts and line hashes, without the texts: everything after this reads only them.
    rows = text_counts(source.withColumn("_lines", line), "_text").drop("_text").checkpoint()
    removed = (
        rows.select("_row", F.inline("_lines"))
        .join(site_lines(rows, line_share, min_documents), F.col("h") == F.col("_line"))
        .groupBy(F.col("_row").alias("_of"))
        .agg(F.sum("n").alias("_removed"))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("word_chars") - F.coalesce("_removed", F.lit(0))
    return rows.join(removed, F.col("_row") == F.col("_of"), "left").select(
        F.col("_id").alias(id_col),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.coalesce("_removed", F.lit(0)).cast("long").alias("site_chars"),
        failed.alias("base_failed"),
        (~failed & (left >= F.col("word_chars") * min_left)).alias("kept"),
    )
