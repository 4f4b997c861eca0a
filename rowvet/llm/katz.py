"""Katz backoff language model over words, with Good-Turing discounts.

Texts are sequences of lower-cased words (A-Z only) closed by an end token.  The model
knows every n-gram of the training texts up to its order and backs off recursively:

    P(w | h) = discount(c(h w)) * c(h w) / (c(h) + 1)     if h w was seen
             = backoff(h) * P(w | h without its first word)   otherwise

Single words end the recursion: P(w) = c(w) / (N + 1), and 1 / (N + 1) is shared by all words
never seen.  ``backoff(h)`` is the mass that the words seen after h leave, divided by their
complement's mass in the lower order, so the probabilities after each h add up to 1.

N-grams are known by 64-bit hashes.  Texts are handled in groups of a few megabytes:

1. Each group names its distinct n-grams once, with how often its training texts hold them.
   A frequent n-gram thus makes one entry a group, however common it is.
2. The entries are dealt by ranges of hashes.  Each range adds up its counts and answers every
   group with the counts of the n-grams that it named, in the same order.
3. With all its counts at hand, each group scores its texts token by token.  It also adds up
   what its training texts contribute to each history's backoff weight.
4. Where a text backs off, the history's weight is joined from the table of backoff weights.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvet.llm.shingles import mix
from rowvet.session import run_folder

ORDER = 2
GOOD_TURING = 5
GROUP_BYTES = 5_000_000
RANGE_BYTES = 12_000_000
#: Parquet readers hold a row group at a time, and by default writers look at its size only every
#: 100 rows.  A row with a group of texts has megabytes, so these tables get few rows in each.
GROUPS_READ_AT_ONCE = 4
END = b""
BEGIN = b" "  # no word holds a space

TEXTS = "group long, ids array<bigint>, held_out array<boolean>, texts binary"
NAMED = "group long, size int, part int, keys binary, counts array<int>"
#: ``sums``: occurrences of all n-grams, then how many n-grams occur once, twice and so on.
COUNTED = "group long, size int, part int, counts array<bigint>, sums array<bigint>"
SCORED = (
    "texts array<struct<text:bigint,id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,base:double,score:double>>,"
    " backed_off array<struct<text:bigint,history:bigint,times:bigint>>,"
    " histories array<struct<history:bigint,seen:double,lower:double>>"
)


def tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _before(values: np.ndarray, starts: np.ndarray, begin: int) -> np.ndarray:
    """The value of the token before each token; ``begin`` for the first of a text."""
    before = np.roll(values, 1)
    before[starts] = begin
    return before


def _longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of n-grams with one more word at their end."""
    return mix(mix(keys) + words)


def begin_keys(order: int) -> np.ndarray:
    """Hashes of the histories of 1, 2, ... words that stand before the first word of a text."""
    word = np.array([xxhash.xxh64_intdigest(BEGIN)], np.uint64)
    keys = [word]
    while len(keys) < order:
        keys.append(_longer(keys[-1], word))
    return np.concatenate(keys)


def ngrams(texts: list[bytes | None], order: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Tokens per text, and for each size the sorted distinct hashes and every token's place among them.

    A token stands for the n-gram that ends with it.
    """
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = [tokens(text) for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    at = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, int(lengths.sum()))
    keys, places = np.unique(np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers)), return_inverse=True)
    found = [(keys, places[at])]
    single = keys[places[at]]
    starts, ends = np.cumsum(lengths) - lengths, single
    for begin in begin_keys(order)[: order - 1]:
        ends = _longer(_before(ends, starts, begin), single)
        found.append(np.unique(ends, return_inverse=True))
    return lengths, found


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted hashes as differences, highest bytes first: those are zero, and compress to nothing."""
    return np.diff(keys, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(">u8").ravel(), dtype=np.uint64)


def pack_texts(texts: list[bytes | None]) -> bytes:
    """The texts of a group as one compressed value, which stays small in every shuffle and table."""
    column = pa.record_batch([pa.array(texts, pa.binary())], ["text"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, column.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_batch(column)
    return sink.getvalue().to_pybytes()


def unpack_texts(data: pa.BinaryScalar) -> list[bytes | None]:
    return pa.ipc.open_stream(data.as_buffer()).read_all()["text"].to_pylist()


def _structs(kind: str, columns: dict[str, np.ndarray]) -> pa.Array:
    """One list holding a struct for each row of the columns."""
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


def group_texts(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``id``, ``held_out``, ``text``) in groups of about ``GROUP_BYTES``, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 16  # numbers of its groups follow
        rows, size = [], 0

        def packed() -> pa.RecordBatch:
            ids, held_out, texts = zip(*rows)
            columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([held_out], pa.list_(pa.bool_())), pa.array([pack_texts(texts)])]
            return pa.RecordBatch.from_arrays([pa.array([group]), *columns], ["group", "ids", "held_out", "texts"])

        for batch in batches:
            for at in range(0, batch.num_rows, 64):  # so that few texts are held twice
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns)):
                    rows.append(row)
                    size += len(row[2] or b"") + 1
                    if size >= GROUP_BYTES:
                        yield packed()
                        group, rows, size = group + 1, [], 0
        if rows:
            yield packed()

    return docs.mapInArrow(run, TEXTS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield {name: column[at] for name, column in zip(batch.schema.names, batch.columns)}


def name_ngrams(texts: DataFrame, order: int, parts: int) -> DataFrame:
    """Each group's distinct n-grams by range of hashes, with their occurrences in its training texts."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            lengths, found = ngrams(unpack_texts(row["texts"]), order)
            train = np.repeat(~np.array(row["held_out"].as_py(), bool), lengths)
            for size, (keys, places) in enumerate(found, 1):
                times = np.bincount(places[train], minlength=len(keys)).astype(np.int32)
                ends = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(np.int32)
                some = np.flatnonzero(np.diff(ends)).astype(np.int32)
                offsets = pa.array(np.append(ends[some], ends[-1]))
                columns = [
                    pa.array(np.full(len(some), row["group"].as_py())), pa.array(np.full(len(some), size, np.int32)), pa.array(some),
                    pa.array([pack_sorted(keys[ends[i] : ends[i + 1]]) for i in some], pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(times)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["group", "size", "part", "keys", "counts"])

    return texts.mapInArrow(run, NAMED)


def count_ngrams(named: DataFrame, tasks: int) -> DataFrame:
    """Answers each row of ``name_ngrams`` with the counts over all training texts."""

    def run(table: pa.Table) -> pa.Table:
        keys = [unpack_sorted(k.as_py()) for k in table["keys"]]
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(places, table["counts"].combine_chunks().flatten().to_numpy(), len(distinct)).astype(np.int64)
        sums = np.bincount(np.minimum(counts, GOOD_TURING + 2), minlength=GOOD_TURING + 3)
        sums[0] = counts.sum()
        answers = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]).astype(np.int32)), pa.array(counts[places]))
        once = pa.array([sums.tolist()] + [None] * (len(table) - 1), pa.list_(pa.int64()))
        return pa.table([table["group"], table["size"], table["part"], answers, once], ["group", "size", "part", "counts", "sums"])

    return named.repartition(tasks, "size", "part").groupBy("size", "part").applyInArrow(run, COUNTED)


def discounts(types: np.ndarray) -> np.ndarray:
    """Katz's discounts for counts 0, 1, ... from how many n-grams occur once, twice and so on.

    Counts above ``GOOD_TURING`` are not discounted.  Where the numbers give no discount
    between 0 and 1, as in small texts, half an occurrence is taken off instead.
    """
    n, r = types.astype(float), np.arange(1, GOOD_TURING + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        beyond = (GOOD_TURING + 1) * n[GOOD_TURING] / n[0]
        found = ((r + 1) * n[1 : GOOD_TURING + 1] / (r * n[:GOOD_TURING]) - beyond) / (1 - beyond)
    good = np.isfinite(found) & (found > 0) & (found < 1)
    return np.concatenate([[0.0], np.where(good, found, (r - 0.5) / r), [1.0]])


def score_groups(
    texts: DataFrame, counted: DataFrame, order: int, sums: np.ndarray, train_texts: int, tasks: int
) -> DataFrame:
    """One row per group: its texts' sums without backoff weights, where they back off, and its
    share of each history's seen mass and of the lower order's mass of the same words.

    A task holds its groups with all their counts, so ``tasks`` should grow with the groups."""
    total = int(sums[0, 0])
    discount = [discounts(s[1:]) for s in sums]
    begins = begin_keys(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            lengths, found = ngrams(unpack_texts(row["texts"]), order)
            sizes, parts, counts = row["answers"].values.flatten()
            answers = sorted(zip(sizes.to_pylist(), parts.to_pylist(), count()))
            times = [
                np.concatenate([counts[i].values.to_numpy() for size, _, i in answers if size == k])[places]
                for k, (_, places) in enumerate(found, 1)
            ]
            n = len(lengths)
            owner, starts = np.repeat(np.arange(n), lengths), np.cumsum(lengths) - lengths
            held_out = np.array(row["held_out"].as_py(), bool)
            train = ~held_out[owner]
            chance = np.maximum(times[0], 1) / (total + 1)
            backed_off, histories = [], []
            for k in range(1, order):
                keys = np.append(found[k - 1][0], begins[k - 1])
                history = _before(found[k - 1][1], starts, len(keys) - 1)
                before, now = _before(times[k - 1], starts, train_texts), times[k]
                seen = now > 0
                higher = discount[k][np.minimum(now, GOOD_TURING + 1)] * now / (before + 1)
                # Each of the c occurrences of an n-gram brings 1/c of what the n-gram counts.
                shares = [np.bincount(history[train], (p / np.maximum(now, 1))[train], len(keys)) for p in (higher, chance)]
                some = np.flatnonzero(shares[0])
                histories.append((keys[some], shares[0][some], shares[1][some]))
                chance = np.where(seen, higher, chance)
                unseen = ~seen & (before > 0)
                pairs, repeats = np.unique(owner[unseen] * len(keys) + history[unseen], return_counts=True)
                backed_off.append((pairs // len(keys), keys[pairs % len(keys)], repeats))
            first = row["group"].as_py() << 23  # a group has at most GROUP_BYTES texts
            of_text = {
                "text": first + np.arange(n),
                "id": row["ids"].values,
                "held_out": held_out,
                "n_tokens": lengths,
                "n_known": np.bincount(owner, times[0] > 0, n).astype(np.int64),
                "base": np.bincount(owner, np.log10(times[0] + 1), n),
                "score": np.bincount(owner, np.log10(chance), n),
            }
            none = np.zeros(0, np.int64)
            text, key, repeats = (np.concatenate([none.view(t), *c]) for t, c in zip((np.int64, np.uint64, np.int64), zip(*backed_off) if backed_off else [()] * 3))
            history, seen, lower = (np.concatenate([none.view(t), *c]) for t, c in zip((np.uint64, float, float), zip(*histories) if histories else [()] * 3))
            yield pa.RecordBatch.from_arrays(
                [
                    _structs("texts", of_text),
                    _structs("backed_off", {"text": first + text, "history": key.view(np.int64), "times": repeats}),
                    _structs("histories", {"history": history.view(np.int64), "seen": seen, "lower": lower}),
                ],
                ["texts", "backed_off", "histories"],
            )

    dealt = counted.select(F.col("group").alias("of"), "size", "part", "counts").repartition(tasks, "of")
    answers = dealt.groupBy("of").agg(F.collect_list(F.struct("size", "part", "counts")).alias("answers"))
    return texts.repartition(tasks, "group").join(answers, F.col("group") == F.col("of")).drop("of").mapInArrow(run, SCORED)


def write_groups(df: DataFrame, path: str) -> None:
    """Writes a table of one row per group of texts."""
    df.write.options(**{"compression": "zstd", "parquet.block.row.count.limit": GROUPS_READ_AT_ONCE}).parquet(path)


def language_model_scores(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, folder: str | None = None
) -> DataFrame:
    """Learns n-grams of up to ``order`` words from the texts that are not ``held_out`` and scores all.

    One row per input row: ``id_col`` (an integer), ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (add-one single words) and
    ``score``, both as log10 of the text's probability.  Null and empty texts are the end
    token alone.  Rows with a null or repeated id are scored one by one; where ``held_out`` is
    null, the text is learnt from.  Without training texts every token is unknown.  The model's
    tables are written to ``folder``, by default a new one under the checkpoint folder.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "language-model")

    def stored(df: DataFrame, name: str, groups: bool = False) -> DataFrame:
        if groups:
            write_groups(df, f"{folder}/{name}")
        else:
            df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    text = F.encode(F.col(text_col), "UTF-8").alias("text")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text)
    size = docs.select(F.sum(F.octet_length(text_col))).first()[0] or 0
    texts = stored(group_texts(source), "texts", groups=True)
    train_texts = texts.select(F.sum(F.size(F.filter("held_out", lambda x: ~x)))).first()[0] or 0
    parts = size // RANGE_BYTES + 1
    counted = stored(count_ngrams(name_ngrams(texts, order, parts), order * parts), "counts")
    sums = np.zeros((order, GOOD_TURING + 3), np.int64)
    by_count = counted.where("sums is not null").select("size", F.posexplode("sums").alias("r", "n"))
    for k, r, n in by_count.groupBy("size", "r").agg(F.sum("n")).collect():  # a few numbers per size
        sums[k - 1, r] = n
    scored = stored(score_groups(texts, counted, order, sums, train_texts, size // GROUP_BYTES + 1), "scores", groups=True)

    mass = scored.select(F.inline("histories")).groupBy("history").agg(F.sum("seen").alias("seen"), F.sum("lower").alias("lower"))
    left = [F.greatest(1 - F.col(c), F.lit(1e-12)) for c in ("seen", "lower")]
    backoff = stored(mass.select("history", F.log10(left[0] / left[1]).alias("weight")), "backoff")
    weights = (
        scored.select(F.inline("backed_off"))
        .join(backoff, "history")
        .groupBy(F.col("text").alias("of"))
        .agg(F.sum(F.col("times") * F.col("weight")).alias("weights"))
    )
    total, types = int(sums[0, 0]), int(sums[0, 1:].sum())
    return scored.select(F.inline("texts")).join(weights, F.col("text") == F.col("of"), "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + types + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("weights", F.lit(0.0))).alias("score"),
    )
