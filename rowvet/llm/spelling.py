"""Groups spelling variants: words that are one edit from a much more frequent word.

All frequent words form a trie, kept as a table of edges.  A state is a word, a position
in it, a node of the trie and the number of edits so far.  Level by level, all states are
joined with the edges of their nodes; an edge can be followed as it is, or with one letter
replaced or removed.  States that end in a word after one edit are near words.

Two things keep the frontier small.  If two words differ by one edit, their first or their
second halves are equal; so the search starts in the middle of a word, and a second trie
of reversed words finds the edits in the first half.  And nodes with a single way on are
skipped: an edge carries all letters up to the next fork, so a level costs nothing for the
length of a word, however long it is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvet.llm.shingles import mix
from rowvet.session import checkpoint_root

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
REMEMBERED = 200_000
END = -1


def word_counts(docs: DataFrame, shortest: int, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of all runs of letters with ``shortest`` code points or more, A-Z lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(rows, ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                # Bytes are lower-cased in the ASCII range only.
                counts.update(w for w in LETTERS.findall((text or b"").lower().decode("utf-8", "replace")) if len(w) >= shortest)
                if len(counts) > REMEMBERED:
                    yield counted()
                    counts.clear()
        yield counted()

    texts = docs.select(F.encode(text_col, "UTF-8"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes of each text from its middle on: a hash of the letters before, and the next letter."""
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        lengths = np.array([len(t) for t in texts], np.int64)
        # One more symbol per text closes it.
        codes = np.frombuffer("".join(t + "\0" for t in texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        first = np.cumsum(lengths + 1) - lengths - 1
        row = np.repeat(np.arange(len(texts)), lengths + 1)
        at = np.arange(len(codes)) - first[row]
        letters = mix(codes.astype(np.uint64) + mix(at.astype(np.uint64) * np.uint64(2) + (ids[row] % 2).astype(np.uint64)))
        before = np.cumsum(letters, dtype=np.uint64) - letters
        nodes = before - before[first[row]] + (ids[row] % 2).astype(np.uint64)
        start = lengths[row] // 2
        some = at >= start
        columns = [ids[row], at, nodes.view(np.int64), np.where(at == lengths[row], END, codes), at == start]
        yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in columns], ["id", "at", "node", "next", "start"])


def _edges(texts: DataFrame) -> DataFrame:
    """``node``, ``label``, ``child``, whether a word ``ends`` there, and the letters that lead ``onward``."""
    places = texts.select("id", "text").mapInArrow(_places, "id long, at long, node long, next long, start boolean")
    nodes = places.groupBy("node").agg(F.min("next").alias("least"), F.max("next").alias("most"), F.max("start").alias("start"))
    forks = nodes.where(f"start or least != most or most = {END}").select("node", (F.col("least") == END).alias("ends"))
    cuts = places.join(forks, "node").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "node", "ends"))).alias("cuts"))
    steps = F.arrays_zip(F.col("cuts").alias("a"), F.slice("cuts", F.lit(2), F.size("cuts")).alias("b"))
    spans = cuts.join(texts, "id").select("text", F.explode(steps).alias("s")).where("s.b is not null")
    label = F.substring("text", F.col("s.a.at").cast("int") + 1, (F.col("s.b.at") - F.col("s.a.at")).cast("int"))
    edges = spans.select(
        F.col("s.a.node").alias("node"), label.alias("label"), F.col("s.b.node").alias("child"), F.col("s.b.ends").alias("ends")
    ).distinct().checkpoint()
    onward = edges.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_set(F.left("label", F.lit(1))), "").alias("onward"))
    return edges.join(onward, "child", "left")


def _followed(text: Column, at: Column, edits: Column, label: Column) -> Column:
    """The ways to take an edge: an array of the positions after it and the edits so far."""
    size = F.length(label)
    same, longer = F.substring(text, at + 1, size), F.substring(text, at + 1, size + 1)
    replaced = (F.length(same) == size) & ((size == 1) & (same != label) | (size > 1) & (F.levenshtein(label, same, 1) == 1))
    removed = (F.length(longer) == size + 1) & (F.levenshtein(label, longer, 1) == 1)
    ways = [
        (same == label, size, edits),
        ((edits == 0) & replaced, size, F.lit(1)),
        ((edits == 0) & removed, size + 1, F.lit(1)),
    ]
    return F.filter(
        F.array(*[F.when(fits, F.struct((at + by).alias("at"), after.alias("edits"))) for fits, by, after in ways]),
        lambda way: way.isNotNull(),
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all ``words`` that differ by exactly one letter more, less or other."""
    numbered = words.select("word", (F.monotonically_increasing_id() * 2).alias("id"))
    texts = (
        numbered.select("id", F.col("word").alias("text"))
        .union(numbered.select(F.col("id") + 1, F.reverse("word")))
        .checkpoint()
    )
    edges = _edges(texts).checkpoint()
    starts = texts.select("id", "text").mapInArrow(_places, "id long, at long, node long, next long, start boolean").where("start")
    frontier = starts.join(texts, "id").select(
        (F.col("id") % 2 == 1).alias("backwards"), "text", F.col("at").cast("int").alias("at"), "node",
        F.lit(0).alias("edits"), F.expr("left(text, int(at))").alias("path"),
    )
    found = []
    goes_on = (F.col("edits") == 0) | F.contains("onward", F.substring("text", F.col("at") + 1, F.lit(1)))
    # After an edit only the edge that starts with the word's next letter will do.
    fits = (F.col("edits") == 0) | (F.left("label", F.lit(1)) == F.substring("text", F.col("at") + 1, F.lit(1)))
    while True:
        ways = _followed(F.col("text"), F.col("at"), F.col("edits"), F.col("label"))
        moved = (
            frontier.join(edges, (frontier["node"] == edges["node"]) & fits)
            .select("backwards", "text", "child", "ends", "onward", F.concat("path", "label").alias("path"), F.explode(ways).alias("way"))
            .select("backwards", "text", "way.at", F.col("child").alias("node"), "way.edits", "path", "ends", "onward")
            .where(F.when(F.col("at") == F.length("text"), F.col("ends") & (F.col("edits") == 1)).otherwise(goes_on))
            .drop("onward")
            .checkpoint()
        )
        if moved.isEmpty():
            break
        done = moved.where(F.col("at") == F.length("text"))
        found.append(done.select(*[F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("text", "path")]))
        frontier = moved.where(F.col("at") < F.length("text")).drop("ends")
    pairs = found[0] if found else moved.select("text", "path")
    for more in found[1:]:
        pairs = pairs.union(more)
    # Letters are only ever removed, so a word finds the shorter ones; these get their pairs here.
    return pairs.union(pairs.select("path", "text")).toDF("word", "near").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word that its chain of forms leads to.  Each round doubles the steps taken."""
    chains = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = chains.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        longer = chains.join(ahead, F.col("root") == F.col("_at"), "left").checkpoint()
        chains = longer.select("word", F.coalesce("_next", "root").alias("root"))
        if longer.where("_next is not null").isEmpty():
            return chains


def spelling_variants(
    docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5, text_col: str = "text"
) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of letters with ``shortest`` code points or more that occur ``least`` times or
    more in all texts.  ``n_near`` counts the words exactly one edit away.  ``form`` is the most
    frequent of them (of equals the first in code-point order) if it is at least ``times`` times
    as frequent, else null.  ``root`` follows the forms to the last one, and is the word itself
    without a form.  ``times`` must be above 1, so that no chain is a circle.  Null and empty
    texts have no words; repeated rows count each time; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs, shortest, text_col).where(F.col("n") >= least).checkpoint()
    sizes = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    nearest = near_words(words).join(sizes, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    formed = words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
