"""Encode texts with a byte-level BPE rank file, and decode the ids again.

``pretokens`` finds the pieces of many texts at once; each distinct piece is merged once
and remembered.  Both directions work on Arrow batches, a few texts at a time, so memory
follows the longest text, not the batch.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvet.llm.pretokens import piece_starts

REMEMBERED = 300_000
CHUNK_CHARS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> id, from lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PieceEncoder(dict):
    """Piece of text -> ids; merges a missing piece and remembers it."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self.merge(piece.encode())
        return ids

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Joins the adjacent parts whose union has the lowest rank until none has one."""
        ranks = self.ranks
        if data in ranks:
            return (ranks[data],)
        if len(data) > 200:
            return self.merge_long(data)
        cuts = list(range(len(data) + 1))
        none = len(ranks)
        gains = [ranks.get(data[i : i + 2], none) for i in range(len(data) - 1)]
        while gains and (best := min(gains)) < none:
            i = gains.index(best)
            del cuts[i + 1], gains[i]
            if i < len(gains):
                gains[i] = ranks.get(data[cuts[i] : cuts[i + 2]], none)
            if i:
                gains[i - 1] = ranks.get(data[cuts[i - 1] : cuts[i + 1]], none)
        return tuple(ranks[data[a:b]] for a, b in zip(cuts, cuts[1:]))

    def merge_long(self, data: bytes) -> tuple[int, ...]:
        """The same for long pieces, with a heap of candidate pairs."""
        import heapq

        ranks, size = self.ranks, len(data)
        end = list(range(1, size + 1))  # of the part that begins at each position; 0: merged away
        previous = list(range(-1, size - 1))
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := ranks.get(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = end[i]
            if not j or j >= size or end[j] != stop:
                continue
            end[i], end[j] = stop, 0
            if stop < size:
                previous[stop] = i
                if (r := ranks.get(data[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (h := previous[i]) >= 0 and (r := ranks.get(data[h:stop])) is not None:
                heapq.heappush(heap, (r, h, stop))
        return tuple(ranks[data[i:e]] for i, e in enumerate(end) if e)


def _chunks(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``CHUNK_CHARS`` characters, one row at least."""
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if total and total + n > CHUNK_CHARS:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def _encode_texts(texts: list[str], encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts, the piece of each id's start as a character offset, and ids per text."""
    joined = "".join(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    starts = piece_starts(points, begins[sizes > 0])
    cuts = [*starts.tolist(), len(joined)]
    found = [encoder[joined[a:b]] for a, b in zip(cuts, cuts[1:])]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum()))
    piece_text = np.searchsorted(begins, starts, side="right") - 1  # an empty text shares its start with the next
    offsets = np.repeat(starts - begins[piece_text], counts).astype(np.int32)
    per_text = np.bincount(piece_text, counts, len(texts)).astype(np.int64)
    return ids, offsets, per_text


def encode(docs: DataFrame, rank_file: str, text_col: str = "text", offsets: bool = True) -> DataFrame:
    """``docs`` with ``text_col`` replaced by ``ids`` and, if asked for, ``offsets``.

    ``ids`` are the token ids without special tokens.  ``offsets`` holds for each id the
    character where its piece begins, so a span of ids can be traced to the text.  Null
    and empty texts give empty arrays.  Rows keep their other columns, except any
    named ``ids`` or ``offsets``, which are replaced.  Repeated rows are encoded alike.
    """
    added = ["ids", "offsets"] if offsets else ["ids"]
    others = [c for c in docs.columns if c not in (text_col, *added)]
    source = docs.select(*[F.col(f"`{c}`") for c in others], F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType(
        [*source.select(*[f"`{c}`" for c in others]).schema.fields]
        + [T.StructField(c, T.ArrayType(T.IntegerType())) for c in added]
    )
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(ranks.value)
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            for a, b in _chunks(np.asarray(pa.compute.binary_length(text))):
                ids, places, counts = _encode_texts(text.slice(a, b - a).to_pylist(), encoder)
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                arrays = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (ids, places)[: len(added)]]
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *arrays], [*others, *added])

    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the UTF-8 bytes of its ids in the binary column ``out_col``.

    Null and empty id arrays give empty bytes.  An existing ``out_col`` is replaced.
    """
    source = encoded.drop(out_col)
    names = [*source.columns, out_col]
    at = names.index(ids_col)
    schema = T.StructType([*source.schema.fields, T.StructField(out_col, T.BinaryType())])
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: token for token, i in ranks.value.items()}
        for batch in batches:
            lists = batch.column(at)
            for a, b in _chunks(np.asarray(pa.compute.fill_null(pa.compute.list_value_length(lists), 0))):
                part = lists.slice(a, b - a).to_numpy(zero_copy_only=False)
                texts = [b"" if x is None else b"".join(map(tokens.__getitem__, x.tolist())) for x in part]
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], names)

    return source.mapInArrow(run, schema)
