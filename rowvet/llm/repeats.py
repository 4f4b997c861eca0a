"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the last 16 bytes of a text; where it is small, a chunk ends.
Boundaries depend on nearby bytes only, so a passage is cut alike wherever it stands, and
an insertion moves no boundary but those next to it.  Chunks are counted by digest; runs
of chunks that other documents hold too are the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowvet.llm.shingles import mix

#: One position in so many ends a chunk, unless another end lies within the gap before it.
SPACING = 22
GAP = 10
LONGEST = 2048
NO_ID = -(1 << 63)
GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a byte array end; the last is its length."""
    if not len(data):
        return np.zeros(0, np.int64)
    rolled = GEAR[data]
    for shift in (1, 2, 4, 8):  # doubles the window up to the 16 bytes that 16 bits can hold
        rolled[shift:] = rolled[shift:] + (rolled[:-shift] << np.uint16(shift))
    found = np.flatnonzero(rolled < (1 << 16) // SPACING) + 1
    ends = found[np.diff(found, prepend=-GAP) >= GAP]
    ends = np.unique(np.append(ends, len(data)))
    sizes = np.diff(ends, prepend=0)
    if sizes.max() > LONGEST:  # monotonous text: cut at fixed distances from the boundary before
        starts = ends - sizes
        more = [np.arange(s + LONGEST, e, LONGEST) for s, e in zip(starts[sizes > LONGEST], ends[sizes > LONGEST])]
        ends = np.unique(np.concatenate([ends, *more]))
    return ends


def chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``digest``, ``start`` and ``end`` (UTF-8 bytes) of every chunk, and the sizes of the
    chunks ``before`` and ``after`` it.  Rows without an id have ``NO_ID``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids, digests, starts, ends, before, after = [], [], [], [], [], []
                for i, text in zip(*(c.to_pylist() for c in rows.columns)):
                    stop = chunk_ends(np.frombuffer(text or b"", np.uint8))
                    start = np.concatenate([[0], stop[:-1]])[: len(stop)]
                    digests += [xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(start.tolist(), stop.tolist())]
                    ids.append(np.full(len(stop), NO_ID if i is None else i))
                    starts.append(start)
                    ends.append(stop)
                    sizes = np.concatenate([[0], stop - start, [0]])
                    before.append(sizes[: len(stop)])
                    after.append(sizes[2 : len(stop) + 2])
                columns = {
                    "id": np.concatenate(ids),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "start": np.concatenate(starts).astype(np.int32),
                    "end": np.concatenate(ends).astype(np.int32),
                    "before": np.concatenate(before).astype(np.int16),
                    "after": np.concatenate(after).astype(np.int16),
                }
                yield pa.RecordBatch.from_pydict({name: pa.array(c) for name, c in columns.items()})

    source = docs.select(F.col(id_col).cast("long"), F.encode(F.col(text_col), "UTF-8"))
    return source.mapInArrow(run, "id long, digest long, start int, end int, before short, after short")


def repeated_passages(docs: DataFrame, min_bytes: int = 250, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of a document that other documents hold too.

    ``id_col``; ``start`` and ``end`` in bytes of the UTF-8 text; ``n_chunks``;
    ``first_id``, the smallest id of a document with a part of it; ``kept``, true where the
    document is the first to hold every chunk of the passage, so cutting the others leaves
    one copy of each.

    Passages are runs of repeated chunks, split where the chunks that the document is first to
    hold begin or end.  A repeated stretch of text begins and ends somewhere inside the chunks
    around its run, so a run counts if it has ``min_bytes`` together with these two: every
    stretch of that length around a whole chunk is found, and some that are up to two chunks
    shorter.

    Repeats inside one document alone don't count.  Null and empty texts have no passages.  Rows
    that share an id are one document, and so are all rows without an id, which comes first.
    """
    found = chunks(docs, id_col, text_col)
    shared = found.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("_last"))
    shared = shared.where("first_id != _last").drop("_last")
    order = Window.partitionBy("id").orderBy("start", "end")
    rows = found.join(shared, "digest").drop("digest").distinct()
    rows = rows.withColumn("kept", F.col("id") == F.col("first_id"))
    new = F.col("start") != F.lag("end", 1, -1).over(order)
    rows = rows.withColumns({"_new": new.cast("int"), "_turn": (new | (F.col("kept") != F.lag("kept").over(order))).cast("int")})
    rows = rows.withColumns({"_run": F.sum("_new").over(order), "_part": F.sum("_turn").over(order)})
    parts = rows.groupBy("id", "_run", "_part", "kept").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.count("*").alias("n_chunks"),
        F.min("first_id").alias("first_id"),
        F.min(F.col("start") - F.col("before")).alias("_from"),
        F.max(F.col("end") + F.col("after")).alias("_to"),
    )
    run = Window.partitionBy("id", "_run")
    long_enough = F.max("_to").over(run) - F.min("_from").over(run) >= min_bytes
    return parts.withColumn("_long", long_enough).where("_long").select(
        F.nullif("id", F.lit(NO_ID)).alias(id_col), "start", "end", "n_chunks",
        F.nullif("first_id", F.lit(NO_ID)).alias("first_id"), "kept",
    )
