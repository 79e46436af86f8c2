"""Tokenise documents and pack them into training sequences of one window with almost no padding.

Whole windows are cut off long documents. What is left of each document has one of window - 1
lengths, so the whole corpus is described by a small histogram. Combinations of two lengths that
exactly fill a window, each repeated a few times, are fitted to the histogram by non-negative least
squares; the rounded solution says how often each combination is laid. Documents that are left over
are laid end to end and cut at the window's edges. The last window is cut into powers of two.

The plan only handles numbers; which document takes which place in the plan follows from its rank
among the documents of its length, counted per partition, so no length is gathered in one task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetrail.llm.arrays import _LOWER, hash_spans, slices, utf8, word_spans
from dosetrail.plans.storage import broadcast_if_small, materialize

#: Distinct words whose ids a worker remembers.
REMEMBERED = 750_000


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with n_tokens and ids (little-endian unsigned 32-bit), end id included.

    ``tokenizer_file`` is a tokenizers JSON file that drops white space and never joins letters with
    punctuation, so that each word can be encoded on its own and once per task; its content is sent
    to the tasks. A null text is empty and only has its end.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    carried = [c for c in docs.columns if c not in (text_col, "n_tokens", "ids")]
    rows = docs.select(*carried, F.col(text_col).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition)
        for batch in slices(batches, "_text", 1_000_000):
            ids, bounds = words.encode(batch.column("_text"), end_id)
            pieces = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.diff(bounds)), pa.array(pieces, pa.binary())],
                names=[*batch.schema.names[:-1], "n_tokens", "ids"],
            )
        pa.default_memory_pool().release_unused()  # the worker waits for its next task without it

    return rows.mapInArrow(encode, f"{schema}, n_tokens long, ids binary")


#: What a Python worker has encoded so far; its later tasks go on from there.
_ENCODED: dict[str, _WordIds] = {}


def _word_ids(definition: str) -> _WordIds:
    if definition not in _ENCODED:
        _ENCODED.clear()
        _ENCODED[definition] = _WordIds(definition)
    return _ENCODED[definition]


class _WordIds:
    """Token ids of words, encoded once and looked up by hash."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, each text followed by ``end_id``, and the n + 1 offsets between texts."""
        data, offsets = utf8(texts)
        data = _LOWER[data]
        starts, ends, first = word_spans(data, offsets)
        docs = len(offsets) - 1
        # A full stop or comma after a letter a-z is a word of its own.
        apart = np.isin(data[ends - 1], [44, 46]) & (ends - starts > 1) & (data[ends - 2] >= 97) & (data[ends - 2] <= 122)
        shift = np.concatenate([[0], np.cumsum(apart)])
        place = np.arange(len(starts)) + shift[:-1]
        new_starts, new_ends = np.empty((2, len(starts) + shift[-1]), np.int64)
        new_starts[place], new_ends[place] = starts, ends - apart
        new_starts[place[apart] + 1], new_ends[place[apart] + 1] = ends[apart] - 1, ends[apart]
        first = first + shift[first]
        slots = self._slots(data, new_starts, new_ends)
        # Each text's end takes one more place.
        n = np.concatenate([[0], np.cumsum(self.bounds[slots + 1] - self.bounds[slots])])
        bounds = n[first] + np.arange(docs + 1)
        ids = np.full(bounds[-1], end_id, np.uint32)
        at = np.arange(n[-1]) + np.repeat(np.arange(docs), np.diff(n[first]))
        source = np.arange(n[-1]) + np.repeat(self.bounds[slots] - n[:-1], np.diff(n))
        ids[at] = self.ids[source]
        return ids, bounds

    def _slots(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, np.int64)
        words, example, place = np.unique(hash_spans(data, starts, ends - starts), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, words)
        known = np.zeros(len(words), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == words[inside]
        new = np.flatnonzero(~known)
        slots = np.zeros(len(words), np.int64)
        slots[known] = self.slots[at[known]]
        if len(new):
            ids, sizes = [self.ids], []
            for some in batched(example[new], 5000):  # an encoding takes far more memory than its ids
                texts = [data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace") for i in some]
                found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                sizes += map(len, found)
                ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            slots[new] = len(self.bounds) - 1 + np.arange(len(new))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate(ids)
            self.slots = np.insert(self.slots, at[new], slots[new])
            self.hashes = np.insert(self.hashes, at[new], words[new])
        return slots[place]


@dataclass
class PackingPlan:
    """Where the documents of each length go, by their rank among the documents of that length."""

    window: int
    #: Sorted length * 2**40 + first rank of each stretch of ranks, and how the stretch is laid.
    first: np.ndarray
    ranks: np.ndarray
    per_sequence: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int

    @classmethod
    def fitted(cls, counts: np.ndarray, window: int) -> PackingPlan:
        """``counts[n]`` documents have n tokens left, for n below ``window``."""
        a, m, b, n = _combinations(counts, window)
        repeats = _repeat_counts(a, m, b, n, counts)
        free, used, rows, sequence = counts.copy(), np.zeros(len(counts), np.int64), [], 0
        order = np.argsort(-repeats, kind="stable")
        for wanted in (np.rint(repeats), np.full(len(a), np.inf)):  # the fit, then whatever still fits
            possible = np.minimum(free[a] // m, np.where(n > 0, free[b] // np.maximum(n, 1), free[a]))
            for i in order[(np.minimum(possible, wanted) > 0)[order]]:
                times = min(wanted[i], free[a[i]] // m[i], free[b[i]] // n[i] if n[i] else np.inf)
                if times < 1:
                    continue
                times = int(times)
                for length, per, offset in ((a[i], m[i], 0), (b[i], n[i], a[i] * m[i])):
                    if per:
                        rows.append((length << 40 | used[length], times * per, per, sequence, offset))
                        used[length] += times * per
                        free[length] -= times * per
                sequence += times
        columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        return cls(window, *columns, sequence)

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each document; -1 for those left over."""
        if not len(self.first):
            return np.full((2, len(length)), -1)
        at = np.maximum(np.searchsorted(self.first, length << 40 | rank, "right") - 1, 0)
        turn = (length << 40 | rank) - self.first[at]
        fits = (turn >= 0) & (turn < self.ranks[at])
        sequence = self.sequence[at] + turn // self.per_sequence[at]
        offset = self.offset[at] + turn % self.per_sequence[at] * length
        return np.where(fits, sequence, -1), np.where(fits, offset, -1)


def _combinations(counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """All ways to fill the window with m documents of length a and up to three of another length b."""
    present = np.flatnonzero(counts)
    found = [np.zeros((4, 0), np.int64)]
    for a in present:
        m = np.arange(1, min(window // a, counts[a]) + 1)
        rest = window - a * m
        if rest[-1] == 0:
            found.append(np.array([[a], [m[-1]], [a], [0]]))
        for n in (1, 2, 3):
            b = rest // n
            good = (b * n == rest) & (b > 0) & (b != a)
            good[good] = counts[b[good]] >= n
            found.append(np.stack([np.full(good.sum(), a), m[good], b[good], np.full(good.sum(), n)]))
    return tuple(np.concatenate(found, axis=1))


def _repeat_counts(a, m, b, n, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to lay each combination so that lengths match ``counts``.

    Multiplicative steps keep the solution non-negative without a constraint.
    """
    x = np.ones(len(a))
    pull = m * counts[a] + n * counts[b]
    for _ in range(steps if len(a) else 0):
        laid = np.bincount(a, m * x, len(counts)) + np.bincount(b, n * x, len(counts))
        x = x * pull / np.maximum(m * laid[a] + n * laid[b], 1e-12)
    return x


def pack(tokens: DataFrame, window: int = 4096) -> DataFrame:
    """One row per piece: the columns of ``tokens`` with start, length, sequence_id and offset.

    ``tokens`` is what ``tokenize`` returns; ids then holds the piece's ids. Every id lies in exactly
    one piece, and the pieces of a sequence follow each other without a gap. All sequences are full
    but for the last few, which are powers of two long.
    """
    carried = [c for c in tokens.columns if c not in _PLACE]
    tokens = tokens.select(*carried, F.monotonically_increasing_id().alias("_row"))
    tokens = materialize(tokens, "tokens")
    # The upper bits of the row number tell the partition that wrote the row.
    part, tail = F.shiftright("_row", 33), (F.col("n_tokens") % window).cast("long")
    light = tokens.select("_row", part.alias("part"), tail.alias("tail"), F.floor(F.col("n_tokens") / window).alias("full"))
    counts = np.zeros(window, np.int64)
    for row in light.where("tail > 0").groupBy("tail").count().collect():
        counts[row["tail"]] = row["count"]
    plan = PackingPlan.fitted(counts, window)

    ranked = _running(_running(light, F.lit(1), "rank", "tail"), F.col("full"), "before")
    placed = ranked.mapInArrow(
        lambda batches: _planned(batches, plan), "_row long, part long, tail long, full long, before long, sequence long, offset long"
    )
    placed = materialize(placed, "places")
    left = placed.where("sequence < 0 and tail > 0")
    total = left.agg(F.sum("tail")).first()[0] or 0
    laid = _running(left, F.col("tail"), "at").select("_row", "at")
    full = placed.agg(F.sum("full")).first()[0] or 0
    pieces = placed.join(laid, "_row", "left").mapInArrow(
        lambda batches: _pieces(batches, plan, full, total),
        "_row long, pieces array<struct<start:long,length:long,sequence_id:long,offset:long>>",
    )
    pieces = broadcast_if_small(materialize(pieces, "pieces"), 64 << 20)
    rows = tokens.join(pieces, "_row").select(*carried, F.explode("pieces").alias("_piece"))
    piece = F.expr("substring(ids, int(4 * _piece.start + 1), int(4 * _piece.length))")
    return rows.select(*[piece.alias(c) if c == "ids" else c for c in carried], "_piece.*")


_PLACE = ("start", "length", "sequence_id", "offset")


def _running(rows: DataFrame, value: Column, name: str, *keys: str) -> DataFrame:
    """Sum of ``value`` over all earlier rows of the same keys, without gathering a key in one task."""
    valued = rows.withColumn("_value", value)
    sums = valued.groupBy("part", *keys).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("part", *keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("part", *keys).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    local = valued.withColumn("_local", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return local.join(sums, ["part", *keys]).select(*rows.columns, (F.col("_base") + F.col("_local")).cast("long").alias(name))


def _planned(batches: Iterator[pa.RecordBatch], plan: PackingPlan) -> Iterator[pa.RecordBatch]:
    names = ["_row", "part", "tail", "full", "before"]
    for batch in batches:
        sequence, offset = plan.place(batch.column("tail").to_numpy(), batch.column("rank").to_numpy())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)], names=[*names, "sequence", "offset"]
        )


def _pieces(batches: Iterator[pa.RecordBatch], plan: PackingPlan, full: int, total: int) -> Iterator[pa.RecordBatch]:
    """Pieces of each document: its whole windows, then its tail, cut where sequences end."""
    window = plan.window
    base = full + plan.n_sequences
    last = total // window * window
    powers = [1 << k for k in range(window.bit_length() - 1, -1, -1) if total - last >> k & 1]
    edges = last + np.cumsum([0, *powers])  # of the last few sequences
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            done = row["full"] * window
            pieces = [(i * window, window, row["before"] + i, 0) for i in range(row["full"])]
            if row["sequence"] >= 0:
                pieces.append((done, row["tail"], full + row["sequence"], row["offset"]))
            elif row["tail"]:
                at, end = row["at"], row["at"] + row["tail"]
                while at < end:
                    if at < last:
                        k, begin, edge = at // window, at // window * window, (at // window + 1) * window
                    else:
                        i = int(np.searchsorted(edges, at, "right")) - 1
                        k, begin, edge = last // window + i, int(edges[i]), int(edges[i + 1])
                    size = min(edge, end) - at
                    pieces.append((done, size, base + k, at - begin))
                    at, done = at + size, done + size
            out.append([dict(zip(_PLACE, x, strict=True)) for x in pieces])
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in _PLACE]))
        yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(out, kind)], names=["_row", "pieces"])
