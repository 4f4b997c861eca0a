"""Near duplicates by SuperMinHash: signatures, banding, exact verification, grouping.

Texts with equal shingle sets form a class, and one text stands for each class.  Texts
that agree in a whole band of their signatures share a bucket.  Within a bucket all are
compared with one hub first, on full sets, which joins most true groups.  Where that
leaves several groups in a bucket, all are compared with a second hub, the text with the
fewest shingles of its own.  What is left are pairs of one bucket in different groups.
Their similarity follows from how each differs from that hub, so nothing but links leaves
the last join.  No link between texts sharing a bucket is thus lost, and groups of copies
are never spread out into pairs.

Two texts of similarity s share a bucket with probability 1 - (1 - s^6)^42 at the
defaults: over 0.999997 for s = 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvet.llm.components import components
from rowvet.llm.shingles import WordHashes, shingle_set
from rowvet.llm.superminhash import signatures
from rowvet.session import checkpoint_root

BANDS = 42
ROWS = 6
CHUNK = 256


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.encode(F.col(text_col), "UTF-8").alias("text"))


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def band_keys(sets: list[np.ndarray]) -> list[np.ndarray]:
    """For each set one key per band; equal keys mean an equal band of the signature."""
    full = [s for s in sets if len(s)]
    bands = signatures(full, BANDS * ROWS).reshape(len(full), BANDS, ROWS)
    keys = iter(
        np.array([xxhash.xxh64_intdigest(b.tobytes(), seed=i) for i, b in enumerate(text)], np.uint64)
        for text in bands
    )
    return [next(keys) if len(s) else np.zeros(0, np.uint64) for s in sets]


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(start, CHUNK)
                sets = [shingle_set(t, words, hashes) for t in rows.column(1).to_pylist()]
                digests = [xxhash.xxh128_digest(s.tobytes()) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(s) for s in sets]), pa.array(digests, pa.binary()), _lists(band_keys(sets))],
                    ["id", "n", "digest", "keys"],
                )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(start, CHUNK)
                sets = [shingle_set(t, words, hashes) for t in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), _lists(sets)], ["id", "shingles"])

    return run


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a``, ``b``, the sizes of their sets and of the intersection."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", F.size("_a").alias("n_a"), F.size("_b").alias("n_b"), F.size(F.array_intersect("_a", "_b")).alias("common"))
    )


def _similar(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (n_a + n_b - common)


def _split_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that hold texts of different groups, with their ``group``."""
    grouped = members.join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("root", "id"))
    split = grouped.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g != h")
    return grouped.join(split, "key", "left_semi").select("key", "id", "group").checkpoint()


def _shared_shingles(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Of each text: the size of its set, ``n``, and how many of its shingles another text has too, ``n_shared``."""
    elements = sets.join(texts, "id", "left_semi").select("id", F.explode("shingles").alias("s"))
    shared = elements.groupBy("s").agg(F.count("*").alias("n")).where("n > 1")
    counts = elements.join(shared, "s", "left_semi").groupBy("id").agg(F.count("*").alias("n_shared"))
    return sets.select("id", F.size("shingles").alias("n")).join(counts, "id").checkpoint()


def _central(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """The members with the ``hub`` of their bucket: the text with the fewest shingles of its own.

    Copies that were changed independently share only what none of them changed.  Two such
    copies that are similar are therefore similar to the least changed one as well.
    """
    own = F.struct((F.col("n") - F.col("n_shared")).alias("own"), "id")
    hubs = members.join(sizes, "id").groupBy("key").agg(F.min(own)["id"].alias("hub"))
    return members.join(hubs, "key").checkpoint()


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Every member compared with its hub: what it lacks of the hub's set, and what it has besides."""
    pairs = members.select("id", "hub").distinct()
    own = sets.select("id", F.col("shingles").alias("_own"))
    hubs = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("_hub"))
    return (
        pairs.join(own, "id")
        .join(hubs, "hub")
        .select("id", "hub", F.array_except("_hub", "_own").alias("lacks"), F.array_except("_own", "_hub").alias("extra"), F.size("_hub").alias("n_hub"))
        .checkpoint()
    )


def _further_links(members: DataFrame, differences: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links between texts of one bucket that are in different groups.

    What two texts have in common follows from their differences from the hub, so no full set
    is needed, and only links leave the join.  Both sides of the join use the same columns, so
    that Spark shuffles the rows once.
    """
    buckets = members.groupBy("id").agg(F.sort_array(F.collect_set("key")).alias("keys"))
    rows = (
        members.join(sizes.where(100 * F.col("n_shared") >= percent * F.col("n")), "id")
        .join(buckets, "id")
        .withColumn("smaller_keys", F.slice("keys", F.lit(1), F.array_position("keys", F.col("key")).cast("int") - 1))
        .join(differences, ["id", "hub"])
        .withColumn("in_hub", F.col("n_hub") - F.size("lacks"))
        # Of the rest, only what some other text has too can be common.
        .withColumn("outside", F.greatest(F.col("n_shared") - F.col("in_hub"), F.lit(0)))
        .select("key", "id", "group", "smaller_keys", "n", "in_hub", "outside", "lacks", "extra")
    )
    a, b = rows.alias("a"), rows.alias("b")
    most = F.least("a.in_hub", "b.in_hub") + F.least("a.outside", "b.outside")
    both_lack, both_have = F.size(F.array_intersect("a.lacks", "b.lacks")), F.size(F.array_intersect("a.extra", "b.extra"))
    common = F.col("a.in_hub") - F.size("b.lacks") + both_lack + both_have
    condition = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.id") < F.col("b.id"))
        & (F.col("a.group") != F.col("b.group"))
        & _similar(most, F.col("a.n"), F.col("b.n"), percent)
        & ~F.arrays_overlap("a.smaller_keys", "b.smaller_keys")  # each pair once, in the first bucket that it shares
        & _similar(common, F.col("a.n"), F.col("b.n"), percent)
    )
    return a.join(b, condition).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Texts are linked when their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more; ``component_id`` is the smallest id reachable by links.
    Texts with fewer words have their whole sequence as one shingle.  Null texts and
    texts without words have an empty set and no links.  ``id_col`` must hold integers.  Rows
    that repeat an id belong to one document.  Rows without an id get the group of their text, and
    are kept if no row with an id has a text like it.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    texts = _texts(docs, id_col, text_col)
    sketches = texts.mapInArrow(_sketches(words), "id long, n long, digest binary, keys array<long>").checkpoint()
    classes = sketches.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("keys").alias("keys"))

    # Dealt out by key once, for finding the hubs and for joining them.
    entries = classes.select("id", F.explode("keys").alias("key")).repartition("key")
    hubs = entries.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("_last")).where("hub != _last")
    members = entries.join(hubs.drop("_last"), "key").checkpoint()
    ids = members.select("id").distinct()
    sets = (
        texts.join(ids, "id", "left_semi")
        .mapInArrow(_sets(words), "id long, shingles array<long>")
        .dropDuplicates(["id"])
        .checkpoint()
    )
    similar = _similar(F.col("common"), F.col("n_a"), F.col("n_b"), percent)

    stars = members.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    groups = components(_compare(stars, sets).where(similar).select("a", "b"))

    left = _split_buckets(members, groups)
    sizes = _shared_shingles(left, sets)
    left = _central(left, sizes)
    differences = _differences(left, sets)
    ends = sizes.select("id", "n").join(differences, "id")
    near_hub = _similar(F.col("n_hub") - F.size("lacks"), F.col("n"), F.col("n_hub"), percent)
    more = ends.where(near_hub & (F.col("id") != F.col("hub"))).select("id", "hub")
    groups = components(groups.toDF("a", "b").union(more))
    hubs = left.select("key", "hub").distinct()
    left = _split_buckets(left.select("key", "id"), groups).join(hubs, "key")
    groups = components(groups.toDF("a", "b").union(_further_links(left, differences, sizes, percent)))

    named = classes.select(F.col("digest").alias("_digest"), F.col("id").alias("_class")).join(
        groups, F.col("_class") == F.col("node"), "left"
    )
    named = named.select("_digest", F.coalesce("root", "_class").alias("_component"))
    component = F.coalesce("_component", "id")
    # Texts without shingles all have one digest; their ids keep them apart.
    key = F.when(F.col("n") > 0, F.col("digest")).otherwise(F.encode(F.col("id").cast("string"), "UTF-8"))
    return sketches.join(named, key == F.col("_digest"), "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )
