"""Remove long passages that occur more than once anywhere in a corpus.

Every window of ``length`` bytes picks an *anchor*: the gram of half that length with the smallest
hash. Equal windows pick the same anchor, so windows only have to be compared with windows of the
same anchor gram. The stretch of text that one anchor's windows cover is its context.

Contexts that occur twice as a whole need no search. The others are indexed by anchor: their suffixes
are sorted into a Burrows-Wheeler transform, which is kept as runs of equal letters with the text
positions at both ends of each run. Inside a run the longest match of a position is that of the
position before it less one letter, so the matches at the run ends are the matching statistics of
the whole text: streaming over them marks every repeated window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.llm.arrays import runs, slices, utf8, whole_groups
from dosetrail.plans.storage import broadcast_if_small, materialize

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Contexts of one anchor that are indexed together; more are dealt into blocks.
BLOCK_CONTEXTS = 2000
#: Bytes of context that are indexed in one step.
INDEX_BYTES = 1_500_000


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with columns n_bytes, n_removed, n_spans, kept_sha256 and kept_text.

    A text is its UTF-8 bytes; null counts as empty. Every byte covered by a string of ``length``
    bytes that also starts elsewhere, in the same or another document, is removed, overlaps
    included; all places are judged on the input, so no copy stays. n_spans counts the maximal
    removed runs. kept_text is what is left; a character cut in half is left out of it, while
    kept_sha256 is of the exact remaining bytes. Ids must be unique integers; rows without an id
    are returned as they came, with null in the new columns.
    """
    if length < 16:
        raise ValueError("length must be at least 16 bytes")
    spans = repeated_spans(docs, length, id_col, text_col)
    per_doc = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    per_doc = per_doc.mapInArrow(_merged, per_doc.schema)
    per_doc = broadcast_if_small(materialize(per_doc, "spans"), 64 << 20).withColumnRenamed("id", "_id")
    joined = docs.join(per_doc, F.col(id_col) == F.col("_id"), "left").drop("_id")
    columns = [c for c in docs.columns if c not in _NEW]
    plain = joined.select(*columns, F.col(id_col).isNotNull().alias("_known"), "_spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema[:-2])
    new = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return plain.mapInArrow(lambda batches: _cut(batches, text_col), f"{schema}, {new}")


_NEW = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")


def repeated_spans(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """(id, start, end): byte ranges whose union is all that is repeated; they may overlap."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    anchors = materialize(
        texts.mapInArrow(
            lambda batches: _anchors(batches, length), "id long, gram long, context long, start int, windows int"
        ),
        "anchors",
    )
    grams = anchors.groupBy("gram").agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
    grams = materialize(grams.where("n > 1").select("gram", (F.col("low") == F.col("high")).alias("alike")), "grams")
    seen = materialize(anchors.join(broadcast_if_small(grams, 64 << 20), "gram"), "repeated-anchors")
    end = F.col("start") + F.col("windows") + length - 1

    mixed = seen.where("not alike").groupBy("gram", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start", "windows")).alias("first")
    )
    mixed = materialize(mixed, "contexts")
    twice = seen.where("not alike").join(mixed.where("n > 1").select("gram", "context"), ["gram", "context"])
    whole = seen.where("alike").select("id", "start", end.alias("end")).unionByName(twice.select("id", "start", end.alias("end")))

    wanted = mixed.select("first.*", "gram").groupBy("id").agg(
        F.collect_list(F.struct("gram", "start", "windows")).alias("places")
    )
    wanted = broadcast_if_small(materialize(wanted, "context-places"), 64 << 20)
    cut = texts.join(wanted, "id").mapInArrow(
        lambda batches: _contexts(batches, length), "gram long, id long, start int, windows int, piece binary"
    )
    cut = materialize(cut, "context-texts")
    many = cut.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_CONTEXTS)
    many = many.select("gram", F.ceil(F.col("n") / BLOCK_CONTEXTS).alias("blocks"))
    dealt = cut.join(many, "gram", "left").withColumn("block", F.pmod(F.xxhash64("id", "start"), F.coalesce("blocks", F.lit(1))))
    dealt = dealt.select(
        F.xxhash64("gram", "block").alias("cell"), F.col("blocks").isNotNull().alias("open"), "id", "start", "windows", "piece"
    )
    found = dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _index(batches, length), "id long, start int, end int, print long"
    )
    found = materialize(found, "matches")
    # Blocks of one anchor have been indexed apart: what they hold in common is found by window.
    single = found.where("print is not null")
    common = single.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    across = single.where("id is not null").join(common, "print")
    return whole.unionByName(found.where("print is null").drop("print")).unionByName(across.drop("print"))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same ranges of each document, with those that overlap or touch joined into one."""
    for batch in batches:
        spans = batch.column("_spans")
        sizes = pa.compute.list_value_length(spans).to_numpy(zero_copy_only=False)
        flat = spans.flatten()
        doc = np.repeat(np.arange(batch.num_rows, dtype=np.int64), sizes)
        # Each document has its own stretch of numbers, so that all are merged in one sweep.
        start, end = ((doc << 32) + flat.field(i).to_numpy() for i in range(2))
        order = np.argsort(start)
        start, reach, doc = start[order], np.maximum.accumulate(end[order]), doc[order]
        first = np.append(True, (start[1:] > reach[:-1]) | (doc[1:] != doc[:-1]))[: len(start)]
        last = np.append(first[1:], True)[: len(start)]
        low, high = ((x & 0xFFFFFFFF).astype(np.int32) for x in (start[first], reach[last]))
        merged = pa.StructArray.from_arrays([pa.array(low), pa.array(high)], fields=list(spans.type.value_type))
        bounds = np.searchsorted(doc[first], np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), merged, type=spans.type)
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists], schema=batch.schema)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` >= 8 bytes from each position on; the last size - 1 positions have none."""
    eight = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,)).copy()
    out, width = eight * _ODD, 8
    while width < size:
        step = min(width, size - width)
        out = (out[:-step] ^ (out[:-step] >> np.uint64(29))) * _ODD + out[step:]
        width += step
    return out ^ (out >> np.uint64(32))


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The anchors of every text: hash of gram and context, first window, number of windows."""
    size = length // 2
    reach = length - size + 1  # grams in a window
    for batch in slices(batches, "text", 500_000):
        data, offsets = utf8(batch.column("text"))
        n = len(data) - length + 1
        if n <= 0:
            continue
        grams = _gram_hashes(data, size)
        ranked = (grams * _ODD) >> np.uint64(28) << np.uint64(28) | np.arange(len(grams), dtype=np.uint64)
        pad = np.full(-len(ranked) % reach, np.iinfo(np.uint64).max, np.uint64)
        rows = np.concatenate([ranked, pad]).reshape(-1, reach)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        best = np.minimum(behind[:n], ahead[reach - 1 : reach - 1 + n]) & np.uint64((1 << 28) - 1)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
        inside = np.arange(n) + length <= offsets[1:][text]
        change = np.ones(n, bool)
        change[1:] = (best[1:] != best[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(change & inside)
        ends = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True)) + 1
        anchor = best[starts].astype(np.int64)
        last = ends - 1 + length - size
        context = grams[starts]
        for at in (np.minimum(starts + size, last), np.minimum(starts + 2 * size, last), last):
            context = (context ^ (context >> np.uint64(31))) * _ODD + grams[at]
        context = (context ^ (ends - starts).astype(np.uint64)) * _ODD + (anchor - starts).astype(np.uint64)
        ids = batch.column("id").to_numpy()[text[starts]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids),
                pa.array(grams[anchor].view(np.int64)),
                pa.array(context.view(np.int64)),
                pa.array((starts - offsets[text[starts]]).astype(np.int32)),
                pa.array((ends - starts).astype(np.int32)),
            ],
            names=["id", "gram", "context", "start", "windows"],
        )


def _contexts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted contexts of each text."""
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        places = batch.column("places")
        parent = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
        flat = places.flatten()
        gram, start, windows = (flat.field(i) for i in range(3))
        at = offsets[parent] + start.to_numpy()
        to = at + windows.to_numpy() + length - 1
        pieces = pa.array([data[a:b].tobytes() for a, b in zip(at, to, strict=True)], pa.binary())
        ids = pa.array(batch.column("id").to_numpy()[parent])
        yield pa.RecordBatch.from_arrays([gram, ids, start, windows, pieces], names=["gram", "id", "start", "windows", "piece"])


def _index(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated ranges among the contexts of each cell.

    Of a cell that is only a block of its anchor, every different window is also given once by its
    hash: with its place if it is alone in the block, without one if it is marked already.
    """
    for table in whole_groups(batches, "cell"):
        sizes = np.cumsum(pa.compute.binary_length(table.column("piece")).to_numpy())
        bounds, at = runs(table.column("cell").to_numpy()), 0
        while at < table.num_rows:
            done = sizes[at - 1] if at else 0
            fits = bounds[(bounds > at) & (sizes[np.maximum(bounds, 1) - 1] <= done + INDEX_BYTES)]
            to = int(fits[-1]) if len(fits) else int(bounds[np.searchsorted(bounds, at, "right")])
            yield from _match(table.slice(at, to - at), length)
            at = to


def _match(cells: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    data, offsets = utf8(cells.column("piece"))
    ids, start, windows = (cells.column(c).to_numpy() for c in ("id", "start", "windows"))
    piece = np.repeat(np.arange(len(ids)), np.diff(offsets))
    owned = np.arange(len(data)) - offsets[piece] < windows[piece]
    ranks = _suffix_ranks(data, length + length - length // 2 + 1)
    a, b = _run_ends(data, owned, ranks[-1])
    size = np.minimum(_common_length(data, ranks, a, b), np.minimum(offsets[piece[a] + 1] - a, offsets[piece[b] + 1] - b))
    a, b, size = a[size >= length], b[size >= length], size[size >= length]
    at, size = np.concatenate([a, b]), np.concatenate([size, size])
    at, size = np.unique(np.stack([at, size]), axis=1)
    begin = start[piece[at]] + at - offsets[piece[at]]
    yield _spans(ids[piece[at]], begin, begin + size, None)
    if cells.column("open").to_numpy().any():
        rows = np.flatnonzero(cells.column("open").to_numpy()[piece] & owned)
        marks = np.zeros(len(data) + 1, np.int64)
        np.add.at(marks, at, 1)
        np.add.at(marks, at + size - length + 1, -1)
        marked = np.cumsum(marks)[rows] > 0
        prints = _gram_hashes(data, length)[rows]
        _, once = np.unique(prints[marked], return_index=True)
        yield _spans(None, None, None, prints[marked][once])
        rows = rows[~marked]
        begin = start[piece[rows]] + rows - offsets[piece[rows]]
        yield _spans(ids[piece[rows]], begin, begin + length, prints[~marked])


def _spans(ids, begin, end, prints) -> pa.RecordBatch:
    n = len(ids if ids is not None else prints)
    columns = [
        pa.nulls(n, kind) if x is None else pa.array(x.view(np.int64) if x.dtype == np.uint64 else x, kind)
        for x, kind in ((ids, pa.int64()), (begin, pa.int32()), (end, pa.int32()), (prints, pa.int64()))
    ]
    return pa.RecordBatch.from_arrays(columns, names=["id", "start", "end", "print"])


def _suffix_ranks(data: np.ndarray, depth: int) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 8, 16, 32 ... and at last ``depth`` bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    out, width = [], 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(len(data), np.uint32)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]), dtype=np.uint32)
        out.append(rank)
        if width >= depth:
            return out
        step = min(width, depth - width)
        later = np.zeros(len(data), np.uint64)
        later[: max(0, len(data) - step)] = rank[step:]
        key = rank.astype(np.uint64) << np.uint64(32) | later
        width += step


def _run_ends(data: np.ndarray, owned: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text positions on both sides of every border between two runs of the transform.

    A run also ends where the positions before its two neighbours are not neighbours themselves: between them
    stands the last window of a context, whose match ends with that context.
    """
    places = np.flatnonzero(owned)
    order = places[np.argsort(rank[places], kind="stable")]
    before = np.where((order > 0) & owned[order - 1], data[order - 1].astype(np.int16), -1)
    border = (before[1:] != before[:-1]) | (before[1:] < 0)
    place = np.zeros(len(data), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    border |= np.diff(place[order - 1]) != 1
    return order[:-1][border], order[1:][border]


def _common_length(data: np.ndarray, ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at a and b have in common, as far as two contexts may reach."""
    n, size = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        for _ in range(2 if level == len(ranks) - 2 else 1):
            at, to = a + size, b + size
            inside = np.maximum(at, to) + (8 << level) <= n
            size += (inside & (ranks[level][np.minimum(at, n - 1)] == ranks[level][np.minimum(to, n - 1)])) * (8 << level)
    for _ in range(7):
        at, to = a + size, b + size
        size += (np.maximum(at, to) < n) & (data[np.minimum(at, n - 1)] == data[np.minimum(to, n - 1)])
    return size


def _cut(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """Apply the removed ranges of each row and describe what is left."""
    for batch in slices(batches, text_col):
        data, offsets = utf8(batch.column(text_col))
        known, spans = batch.column("_known").to_pylist(), batch.column("_spans")
        flat = spans.flatten()
        begin, end = flat.field(0).to_numpy(), flat.field(1).to_numpy()
        first = np.concatenate([[0], np.cumsum(np.nan_to_num(pa.compute.list_value_length(spans).to_numpy(zero_copy_only=False)))]).astype(int)
        rows = []
        for i in range(batch.num_rows):
            text = data[offsets[i] : offsets[i + 1]]
            if not known[i]:
                rows.append((None, None, None, None, text.tobytes().decode("utf-8", "ignore")))
                continue
            depth = np.zeros(len(text) + 1, np.int64)
            np.add.at(depth, begin[first[i] : first[i + 1]], 1)
            np.add.at(depth, end[first[i] : first[i + 1]], -1)
            gone = np.cumsum(depth)[:-1] > 0
            kept = text[~gone].tobytes()
            n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(text), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        new = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new], names=[*batch.schema.names[:-2], *_NEW])
