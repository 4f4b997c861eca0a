"""Nearest vectors by a block matrix join with quantised products.

Vectors are rounded to one byte per component and packed into blocks.  Every block of
queries meets every block of candidates in a tile of its own, where one product of the two
byte matrices estimates all inner products at once.  The rounding errors of both sides bound
how far an estimate can be off, so most candidates are ruled out for certain; the rest
are computed from the original vectors in double precision.  Each tile returns its nearest
few per query, which heaps merge.  The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvet.session import checkpoint_root

BLOCK_BYTES = 4 << 20  # of the vectors in one block; a tile holds two blocks
PRODUCTS = 1 << 21  # estimates held at a time
MERGED = 256  # lists merged at once
BLOCK_COLUMNS = ["block", "ids", "vectors", "dims"]
FOUND = "part int, query_id long, ids array<long>, scores array<double>"
EXACT_DIMS = 1000  # so many products of two signed bytes add up exactly in single precision


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector as bytes times a step, and the length of what rounding took off."""
    step = np.abs(vectors).max(axis=1) / 127
    # The smallest numbers have no step of their own; all that they are counts as rounding error.
    codes = np.rint(vectors / np.where(step > 0, step, np.inf)[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(vectors - codes * step[:, None], axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two byte matrices, exactly."""
    total = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], EXACT_DIMS):
        total += a[:, i : i + EXACT_DIMS].astype(np.float32) @ b[:, i : i + EXACT_DIMS].astype(np.float32).T
    return total


def inner(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in double precision; equal vectors get equal results wherever they stand."""
    return (vectors * query).sum(axis=1)


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its ``k`` nearest vectors, other than those of its own id."""
    codes, step, error = quantised(vectors)
    lengths = np.linalg.norm(vectors, axis=1)
    q_codes, q_step, q_error = quantised(queries)
    q_lengths = np.linalg.norm(queries, axis=1)
    rows = max(1, PRODUCTS // len(ids))
    for start in range(0, len(queries), rows):
        part = slice(start, start + rows)
        about = products(q_codes[part], codes) * q_step[part, None] * step
        # q.x - q'.x' = (q - q').x + q'.(x - x'), and q' is at most |q| + |q - q'| long.
        off = q_error[part, None] * lengths + (q_lengths + q_error)[part, None] * error
        off = off * (1 + 1e-9) + 1e-12 * q_lengths[part, None] * lengths
        low = about - off
        low[query_ids[part, None] == ids] = -np.inf
        least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(low), -np.inf)
        for i, at in enumerate(about + off >= least[:, None], start):
            at = np.flatnonzero(at & (ids != query_ids[i]))
            scores = inner(queries[i], vectors[at])
            best = np.lexsort((ids[at], -scores))[:k]
            yield query_ids[i], ids[at[best]], scores[best]


def _pack(kind: type, table: pa.Table) -> pa.Table:
    """One row for all vectors of a block and dimension; repeated rows are kept once."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(kind)
    vectors += 0  # no negative zeros, which would tell equal rows apart
    once = list({(i, v.tobytes()): at for at, (i, v) in enumerate(zip(ids.tolist(), vectors))}.values())
    row = [table["block"][0].as_py(), ids[once].tobytes(), vectors[once].tobytes(), vectors.shape[1]]
    return pa.table([pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.binary(), pa.binary(), pa.int32()))], BLOCK_COLUMNS)


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    kinds = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["part", "query_id", "ids", "scores"])


def _tile(kind: type, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            q, x = (np.frombuffer(row[c], kind).reshape(-1, row["dims"]).astype(float) for c in ("queries", "vectors"))
            q_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
            yield _found([(row["block"] // MERGED, *found) for found in nearest_in_tile(q_ids, q, ids, x, k)])


def _merge(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest of the sorted lists that were found for each query."""
    for batch in batches:
        rows = []
        for part, query, lists in zip(*(batch.column(c).to_pylist() for c in ("part", "query_id", "lists"))):
            merged = heapq.merge(*([(-s, i) for i, s in zip(x["ids"], x["scores"])] for x in lists))
            # Queries that share an id find each row once.
            best = list(islice((pair for pair, _ in groupby(merged)), k))
            rows.append((part // MERGED, query, [i for _, i in best], [-s for s, _ in best]))
        yield _found(rows)


def nearest_vectors(
    table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query``.

    One row per query and find: ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, in
    double precision.  Ties go to the smaller id.  A query does not find its own id, and
    finds all other vectors if there are fewer than ``k``.  Ids are integers.  Rows without an id,
    and vectors that are null, empty, zero, or hold null or non-finite components take no
    part.  Repeated rows count once; different vectors of one id count one by one, and
    queries that share an id share one answer.  Vectors meet only those with as many components.
    An empty table gives an empty result.
    """
    checkpoint_root(table.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    rows = table.select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")
    ).where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    kind = np.float32 if dict(table.dtypes)[vector_col] == "array<float>" else np.float64
    size = F.size("vector").cast("long")
    sizes = rows.agg(F.sum(size), F.sum(F.when(F.col("query"), size))).first()
    blocks, query_blocks = (np.dtype(kind).itemsize * (n or 0) // BLOCK_BYTES + 1 for n in sizes)

    def pack(vectors: pa.Table) -> pa.Table:
        return _pack(kind, vectors)

    def packed(some: DataFrame, count: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        keyed = some.select(block.alias("block"), F.size("vector").alias("dims"), "id", "vector")
        schema = "block int, ids binary, vectors binary, dims int"
        return keyed.groupBy("block", "dims").applyInArrow(pack, schema).checkpoint()

    # One row per block; each is copied to every tile that it is part of.
    candidates = packed(rows, blocks).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = packed(rows.where("query"), query_blocks).select(
        F.col("block").alias("tile"), "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    tiles = candidates.join(queries, ["tile", "block", "dims"])
    found = tiles.mapInArrow(partial(_tile, kind, k), FOUND)
    while True:
        lists = found.groupBy("part", "query_id").agg(F.collect_list(F.struct("ids", "scores")).alias("lists"))
        found = lists.mapInArrow(partial(_merge, k), FOUND)
        if blocks <= MERGED:
            break
        blocks = blocks // MERGED + 1
    nearest = found.select("query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "found"))
    return nearest.select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("found.ids").alias(id_col), F.col("found.scores").alias("score")
    )
