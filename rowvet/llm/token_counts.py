"""Token counts of a byte-level BPE tokenizer, without producing tokens.

Each piece of a text starts as a linked list of byte symbols.  A heap holds the
adjacent pairs that the merge table knows; the pair of lowest rank (then the leftmost)
is merged until none is left.  A piece has as many tokens as it had symbols, less the
merges done.  Pieces repeat, so each Python worker remembers the counts of recent ones.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizer files split texts.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 300_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the characters from
    U+0100 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PieceCounter(dict):
    """Piece of text -> number of tokens; counts a missing piece and remembers it."""

    def __init__(self, merges: list[tuple[str, str]]):
        super().__init__()
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.symbols = byte_symbols()

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[piece] = self.count([self.symbols[b] for b in piece.encode()])
        return n

    def count(self, symbols: list[str]) -> int:
        ranks, size = self.ranks, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [
            (ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks
        ]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j >= size or symbols[i] != left or symbols[j] != right:
                continue  # one side has been merged since
            symbols[i], symbols[j] = left + right, ""
            after[i] = k = after[j]
            merges += 1
            if k < size:
                before[k] = i
                if (pair := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(heap, (ranks[pair], i, *pair))
            if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(heap, (ranks[pair], h, *pair))
        return size - merges


def read_tokenizer(path: str) -> tuple[list[tuple[str, str]], list[str]]:
    """The merges and the special strings of a byte-level BPE file in JSON form."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    return merges, [t["content"] for t in spec["added_tokens"]]


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``tokenizer_file`` is read where the job is defined and sent to the tasks.  Special
    strings of the tokenizer inside a text are one token each, as the tokenizer's own
    default has it.  Null and empty texts have 0 bytes and 0 tokens.  Repeated rows give
    repeated results, an empty table an empty one; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import regex

        merges, special = model.value
        counter = PieceCounter(merges)
        pieces = regex.compile(SPLIT_PATTERN).findall
        parts = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))).split

        def tokens(text: str) -> int:
            if not any(s in text for s in special):
                return sum(map(counter.__getitem__, pieces(text)))
            runs = parts(text)
            return len(runs) - 1 + sum(sum(map(counter.__getitem__, pieces(run))) for run in runs)

        for texts in batches:
            yield texts.map(tokens)

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")
    )
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
