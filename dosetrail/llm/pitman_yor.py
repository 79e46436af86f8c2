"""Score texts with a hierarchical Pitman-Yor language model.

Every word is a restaurant whose customers are the words that follow it in the training texts and whose
dishes are word types, however rare. Its parent is the restaurant of the word's ending, which knows the ``DISHES``
most frequent words as dishes and all others as one, 'another word'. These restaurants share one parent, which
serves the uniform distribution. All seatings are sampled by Gibbs sweeps, whose predictive probabilities are
averaged: those of the endings in several independent chains, each a Spark task, with all tokens as customers;
those of the words given the endings, in as many tasks as there are pairs for.

Which word 'another word' is comes from a restaurant over all of them, whose parent never serves a word twice; so
each has one table there, and what is left over is the probability of a word not seen in training.

Word counts cover the whole corpus and stay in a Spark table. Only the ``HEAD`` most frequent words
are sent to the tasks that score texts; all other words are looked up by a join. Pairs of words are too many to be
stored or sent: the pairs of the training texts and those to be scored meet by their first word, in one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.llm.arrays import _LOWER, hash_spans, mix, runs, slices, utf8, whole_groups, word_spans
from dosetrail.plans.storage import materialize

DISHES, HEAD = 512, 400_000
CHAINS, SWEEPS, BURN_IN = 4, 12, 4
STRENGTH = 1.0
#: Training tokens whose pairs are seated together, and those of one word from which on it takes several buckets.
BUCKET_TOKENS, SPLIT_TOKENS = 500_000, 2_000_000
#: Pairs that a task holds before it deals them out, and texts that they may come from.
HELD_TOKENS, HELD_TEXTS = 2_000_000, 1 << 15
#: Pairs of one bucket: first and second words, and for each the restaurant of the first word's ending and how often
#: it was seen, or, where _counts is null, the text to be scored.
BLOCKS = "_bucket int, _row long, _contexts binary, _words binary, _marks binary, _counts binary"
#: The same pairs as they are sent: each first word once, with the number of its pairs, and the words of the head by
#: their place there. Places take three bytes, the highest of them in a column of its own, as it changes seldom.
SENT = (
    "_bucket int, _row long, _contexts binary, _high_contexts binary, _other_contexts binary, _sizes binary, "
    "_words binary, _high_words binary, _other_words binary, _marks binary, _counts binary"
)
#: Stands for the end of a text, which is a token of its own.
END = np.uint64(0x5EED0E4D)


@dataclass
class LanguageModel:
    """What was learned; ``words`` (word, n) holds the count of every training token.

    ``texts`` are the training texts, whose pairs of words are worked out whenever texts are scored.
    """

    words: DataFrame
    texts: DataFrame
    n_tokens: int
    n_types: int
    head: np.ndarray
    head_counts: np.ndarray
    dishes: np.ndarray
    #: log10 probability of each dish, and of 'another word', after each context.
    predictive: np.ndarray
    other_tokens: int
    other_types: int
    discount: float
    buckets: int
    #: Into how many buckets the pairs of a word go, by the place of its restaurant among the contexts.
    parts: np.ndarray

    @property
    def pairs(self) -> DataFrame:
        """The pairs of words that follow each other in the training texts, in ``BLOCKS``."""
        dishes, parts, buckets = self.dishes, self.parts, self.buckets
        return self.texts.mapInArrow(lambda batches: _training_pairs(batches, dishes, parts, buckets), BLOCKS)

    def rare_scores(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of being the given other word, by its training count (0: not seen)."""
        total = STRENGTH + self.other_tokens
        return np.log10(np.where(counts > 0, counts - self.discount, STRENGTH + self.discount * self.other_types) / total)


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learn from all texts of ``docs``: A-Z lower-cased, words cut at ASCII white space, then one end.

    A null text is empty and only has its end. Without any documents the model knows no word.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    words = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(words, "word-counts")
    total = words.agg(F.sum("n"), F.count("*")).first()
    most_frequent = words.orderBy(F.desc("n"), "word").limit(DISHES).toPandas()
    head = words.where(F.col("n") >= _least_head_count(words)).toPandas()
    head = pd.concat([head, most_frequent]).drop_duplicates("word")
    hashes, counts = head["word"].to_numpy(np.int64).view(np.uint64), head["n"].to_numpy(np.int64)
    dishes = np.sort(most_frequent["word"].to_numpy(np.int64).view(np.uint64))
    other = words.join(F.broadcast(words.sparkSession.createDataFrame(most_frequent[["word"]], "word long")), "word", "left_anti")
    rest = other.agg(
        F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    cells = texts.mapInArrow(lambda batches: _count_pairs(batches, dishes), "cell int, n long")
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    served = np.zeros((DISHES + 1) * (DISHES + 1), np.int64)
    served[cells["cell"].to_numpy(int)] = cells["n"]
    order = np.argsort(hashes)
    parts = np.ones(DISHES + 1, np.int64)
    parts[_find(dishes, hashes, DISHES)] += counts // SPLIT_TOKENS
    parts[DISHES] = 1
    return LanguageModel(
        words=words,
        texts=texts,
        n_tokens=total[0] or 0,
        n_types=total[1],
        head=hashes[order],
        head_counts=counts[order],
        dishes=dishes,
        predictive=_seat(words.sparkSession, served.reshape(-1, DISHES + 1), len(dishes)),
        other_tokens=rest[0] or 0,
        other_types=rest[1],
        discount=(rest[2] + 1) / (rest[2] + 2 * rest[3] + 2),
        buckets=(total[0] or 0) // BUCKET_TOKENS + 1,
        parts=parts,
    )


def _least_head_count(words: DataFrame) -> int:
    """The smallest count such that no more than ``HEAD`` words are as frequent."""
    sizes = words.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    fits = sizes["n"][sizes["words"].cumsum() <= HEAD]
    return int(fits.min()) if len(fits) else 1 << 62


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with n_tokens, n_known, base_score and score.

    n_known counts tokens seen in training; score is the log10 probability of the text; base_score
    is that of a model which knows only word counts, each raised by one. Every row gets a row.
    """
    carried = [c for c in docs.columns if c not in (text_col, "n_tokens", "n_known", "base_score", "score")]
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *carried, F.col(text_col).alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:-1])
    kept = f"{kept + ', ' if kept else ''}n_tokens long, n_known long, base_score double, score double"
    light = replace(model, words=None, texts=None)
    asked = rows.mapInArrow(lambda batches: _score(batches, light), f"{SENT}, {kept}")
    seen = model.texts.mapInArrow(lambda batches: _seen(batches, light), SENT)
    dealt = asked.unionByName(seen, allowMissingColumns=True).repartition("_bucket")
    found = dealt.sortWithinPartitions("_bucket", "_row").mapInArrow(
        lambda batches: _answer(batches, light), f"_row long, _word long, _gain double, {kept}"
    )
    found = materialize(found, "text-scores")
    n = F.coalesce("n", F.lit(0))
    total, left = STRENGTH + model.other_tokens, STRENGTH + model.discount * model.other_types
    rare = found.where("_word is not null").select("_row", F.col("_word").alias("word"), "_gain").join(model.words, "word", "left").select(
        "_row",
        (n > 0).cast("long").alias("_known"),
        F.log10((n + 1) / F.lit(float(model.n_tokens + model.n_types + 1))).alias("_base"),
        F.log10(F.when(n > 0, n - model.discount).otherwise(left) / total + F.col("_gain")).alias("_score"),
    )
    sums = found.where("_word is null and n_tokens is null").select(
        "_row", F.lit(0).cast("long").alias("_known"), F.lit(0.0).alias("_base"), F.col("_gain").alias("_score")
    )
    more = rare.unionByName(sums).groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("_known", "_base", "_score")])
    added = {"n_known": "_known", "base_score": "_base", "score": "_score"}
    return found.where("n_tokens is not null").join(more, "_row", "left").select(
        *carried, "n_tokens", *[(F.col(c) + F.coalesce(x, F.lit(0))).alias(c) for c, x in added.items()]
    )


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens with each text's end, the ending class of each, and the n + 1 offsets."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    n, docs = len(starts), len(offsets) - 1
    bounds = first + np.arange(docs + 1)
    hashes, endings = np.full(n + docs, END), np.zeros(n + docs, np.int64)
    if n:
        place = np.arange(n) + np.repeat(np.arange(docs), np.diff(first))
        hashes[place] = hash_spans(data, starts, ends - starts)
        size = np.minimum(ends - starts, 3)
        endings[place] = (hash_spans(data, ends - size, size) % np.uint64(DISHES)).astype(np.int64)
    return hashes, endings, bounds


def _find(table: np.ndarray, hashes: np.ndarray, missing: int) -> np.ndarray:
    """Position of each hash in the sorted table, or ``missing``."""
    if not len(table):
        return np.full(len(hashes), missing)
    last = len(table) - 1
    if len(hashes) < len(table) or len(table) < 4096:
        at = np.minimum(np.searchsorted(table, hashes), last)
    else:  # hashes are spread evenly, so their first bits lead to within a few places
        shift = np.uint64(64 - len(table).bit_length())
        cells = np.searchsorted(table, np.arange(1 << len(table).bit_length(), dtype=np.uint64) << shift)
        at = np.minimum(cells, last)[hashes >> shift]
        below = np.flatnonzero((table[at] < hashes) & (at < last))
        while len(below):
            at[below] += 1
            below = below[(table[at[below]] < hashes[below]) & (at[below] < last)]
    return np.where(table[at] == hashes, at, missing)


def _before(values: np.ndarray, bounds: np.ndarray, start: int | np.uint64) -> np.ndarray:
    """The value of each token's previous word, and ``start`` for the first token of a text."""
    out = np.roll(values, 1)
    out[bounds[:-1]] = start
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the tokens of a partition, given out whenever two million are held."""
    held, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        words, place = np.unique(np.concatenate([x[0] for x in held]), return_inverse=True)
        return words, np.bincount(place, np.concatenate([x[1] for x in held]), len(words)).astype(np.int64)

    for batch in slices(batches, "text"):
        held.append(np.unique(_tokens(batch.column("text"))[0], return_counts=True))
        size += len(held[-1][0])
        if size > 2_000_000:
            held = [merged()]
            size = len(held[0][0])
            if size > 1_000_000:
                yield _counts(*held[0])
                held, size = [], 0
    if held:
        yield _counts(*merged())


def _counts(words: np.ndarray, counts: np.ndarray, name: str = "word") -> pa.RecordBatch:
    words = pa.array(words.view(np.int64) if words.dtype == np.uint64 else words.astype(np.int32))
    return pa.RecordBatch.from_arrays([words, pa.array(counts)], names=[name, "n"])


def _count_pairs(batches: Iterator[pa.RecordBatch], dishes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each dish follows each ending, as one number per pair."""
    served = np.zeros((DISHES + 1) * (DISHES + 1), np.int64)
    for batch in slices(batches, "text"):
        hashes, endings, bounds = _tokens(batch.column("text"))
        dish = _find(dishes, hashes, DISHES)
        served += np.bincount(_before(endings, bounds, DISHES) * (DISHES + 1) + dish, minlength=len(served))
    cells = np.flatnonzero(served)
    yield _counts(cells, served[cells], "cell")


def _joined(held: list[tuple]) -> list[np.ndarray]:
    """The held columns, each in one piece. ``held`` is emptied, so that nothing is kept twice."""
    columns = [list(x) for x in zip(*held, strict=True)]
    held.clear()
    return [np.concatenate(columns.pop(0)) for _ in range(len(columns))]


def _blocks(pairs: list[np.ndarray], buckets: int, parts: np.ndarray, dishes: np.ndarray, row: int | None) -> pa.RecordBatch:
    """The given pairs (first word, second word, mark) in one row for each bucket.

    With ``row`` they are to be scored, and the marks are texts, counted from that row on. Without it they were
    seen in training, and equal ones are counted. ``pairs`` is emptied, and each column let go once it is in order.
    """
    order = np.argsort(mix(pairs[0]) >> np.uint64(32) << np.uint64(32) | pairs[1] >> np.uint64(32))
    context = pairs.pop(0)[order]
    word = pairs.pop(0)[order]
    mark = pairs.pop(0)[order]
    del order
    if row is None:
        first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (word[1:] != word[:-1]))[: len(word)])
        counts = np.diff(np.append(first, len(word)))
        context, word, mark = context[first], word[first], mark[first]
    n_parts = parts[_find(dishes, context, DISHES)]
    if row is None:  # all parts of a frequent word need all its pairs
        again = np.repeat(np.arange(len(word)), n_parts)
        part = np.arange(len(again)) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts)
        context, word, mark, counts = (x[again] for x in (context, word, mark, counts))
    else:
        part = mark % n_parts
    bucket = ((mix(context) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    bucket = (bucket + part) % buckets
    order = np.argsort(bucket, kind="stable")
    bounds = runs(bucket[order])
    columns = [context, word, mark] + ([counts.astype(np.uint32)] if row is None else [])
    del context, word, mark
    packed = []
    while columns:
        x = columns.pop(0)[order]
        packed.append(pa.array([x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()))
    n = len(bounds) - 1
    rows = pa.array(np.full(n, -1 if row is None else row))
    packed += [pa.nulls(n, pa.binary())] * (4 - len(packed))
    return pa.RecordBatch.from_arrays([pa.array(bucket[order][bounds[:-1]].astype(np.int32)), rows, *packed], names=_BLOCK)


_BLOCK = ["_bucket", "_row", "_contexts", "_words", "_marks", "_counts"]


def _training_pairs(batches: Iterator[pa.RecordBatch], dishes: np.ndarray, parts: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """The pairs of a partition with the endings of their first words, given out whenever ``HELD_TOKENS`` are held."""
    held, size = [], 0
    for batch in slices(batches, "text"):
        hashes, endings, bounds = _tokens(batch.column("text"))
        held.append((_before(hashes, bounds, END), hashes, _before(endings, bounds, DISHES).astype(np.uint16)))
        size += len(hashes)
        if size > HELD_TOKENS:
            yield _blocks(_joined(held), buckets, parts, dishes, None)
            held, size = [], 0
    if held:
        yield _blocks(_joined(held), buckets, parts, dishes, None)


def _seen(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """The pairs of the training texts, as they are sent."""
    for blocks in _training_pairs(batches, model.dishes, model.parts, model.buckets):
        yield _packed(blocks, model.head)
        del blocks
    pa.default_memory_pool().release_unused()  # the worker waits for its next task without it


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut into one binary value for each row at the n + 1 ``bounds``."""
    ends = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _values(rows: pa.RecordBatch, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """What ``_binary`` was given."""
    data, bounds = utf8(rows.column(name))
    return np.frombuffer(data, kind), bounds // np.dtype(kind).itemsize


def _packed(blocks: pa.RecordBatch, head: np.ndarray) -> pa.RecordBatch:
    """Pairs in ``BLOCKS``, either all seen in training or all to be scored, as they are sent."""

    def coded(hashes: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        place = _find(head, hashes, _OTHER).astype(np.uint32)
        other = np.flatnonzero(place == _OTHER)
        low, high = place.astype(np.uint16), (place >> np.uint32(16)).astype(np.uint8)
        return [_binary(low, bounds), _binary(high, bounds), _binary(hashes[other], np.searchsorted(other, bounds))]

    context, bounds = _values(blocks, "_contexts", np.uint64)
    starts = np.append(True, context[1:] != context[:-1])[: len(context)]
    starts[bounds[:-1]] = True
    first = np.flatnonzero(starts)
    sizes, rows = np.diff(np.append(first, len(context))).astype(np.uint32), np.searchsorted(first, bounds)
    marks, counts = blocks.column("_marks"), blocks.column("_counts")
    if not counts.null_count:  # the marks belong to the first words
        marks = _binary(_values(blocks, "_marks", np.uint16)[0][first], rows)
    words = coded(*_values(blocks, "_words", np.uint64))
    sent = [*blocks.columns[:2], *coded(context[first], rows), _binary(sizes, rows), *words, marks, counts]
    return pa.RecordBatch.from_arrays(sent, names=_SENT)


def _opened(sent: pa.Table, head: np.ndarray) -> pa.Table:
    """What ``_packed`` was given."""

    def hashes(name: str) -> tuple[np.ndarray, np.ndarray]:
        low, bounds = _values(sent, f"_{name}", np.uint16)
        place = _values(sent, f"_high_{name}", np.uint8)[0].astype(np.uint32) << np.uint32(16) | low
        other = place == _OTHER
        found = np.append(head, END)[np.where(other, len(head), place)]
        found[other] = _values(sent, f"_other_{name}", np.uint64)[0]
        return found, bounds

    sizes = _values(sent, "_sizes", np.uint32)[0]
    words, bounds = hashes("words")
    marks, counts = sent.column("_marks"), sent.column("_counts")
    if not counts.null_count:
        marks = _binary(np.repeat(_values(sent, "_marks", np.uint16)[0], sizes), bounds)
    contexts = _binary(np.repeat(hashes("contexts")[0], sizes), bounds)
    return pa.table([*sent.columns[:2], contexts, _binary(words, bounds), marks, counts], names=_BLOCK)


#: The place of a word outside the head.
_OTHER = (1 << 24) - 1
_SENT = [column.split()[0] for column in SENT.split(", ")]


def _other_scores(model: LanguageModel) -> np.ndarray:
    """log10 probability of each word of the head, given that it is none of the dishes; 0 for these."""
    rare = model.rare_scores(model.head_counts)
    rare[_find(model.head, model.dishes, 0)[: len(model.dishes)]] = 0
    return rare


def _score(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """Texts with the sums over their frequent tokens, given the endings before them, and the pairs to be looked up.

    Pairs whose second word is not in the head are marked, as nothing but its dish is in the sums.
    """
    base = np.log10((model.head_counts + 1) / (model.n_tokens + model.n_types + 1))
    rare = _other_scores(model)
    dishes = np.append(_find(model.dishes, model.head, DISHES), DISHES)  # the last one for words outside the head
    held, size, n_texts, row = [], 0, 0, 0
    for batch in slices(batches, "_text"):
        for part in (batch.slice(i, HELD_TEXTS) for i in range(0, batch.num_rows, HELD_TEXTS)):
            hashes, endings, bounds = _tokens(part.column("_text"))
            if held and (size + len(hashes) > HELD_TOKENS or n_texts + part.num_rows > HELD_TEXTS):
                yield _asked(held, row, model, blank)
                held, size, n_texts = [], 0, 0
            place = _find(model.head, hashes, -1)
            score = model.predictive[_before(endings, bounds, DISHES), dishes[place]]
            known = place >= 0
            sums = [
                np.add.reduceat(x, bounds[:-1])
                for x in (
                    known.astype(np.int64),
                    np.where(known, base[place] if len(base) else 0, 0.0),
                    score + np.where(known, rare[place] if len(rare) else 0, 0.0),
                )
            ]
            rows = part.column("_row").to_numpy()
            row = row if held else int(rows[0])
            text = np.repeat(rows - row, np.diff(bounds))
            held.append((_before(hashes, bounds, END), hashes, (text + np.where(known, 0, HELD_TEXTS)).astype(np.uint16)))
            size, n_texts = size + len(hashes), n_texts + part.num_rows
            n = part.num_rows
            kept = [*part.columns[1:-1], pa.array(np.diff(bounds)), *map(pa.array, sums)]
            names = [*part.schema.names[1:-1], "n_tokens", "n_known", "base_score", "score"]
            blank = list(zip(names, (x.type for x in kept), strict=True))
            block = [pa.array((rows % model.buckets).astype(np.int32)), part.column("_row"), *[pa.nulls(n, pa.binary())] * (len(_SENT) - 2)]
            yield pa.RecordBatch.from_arrays([*block, *kept], names=[*_SENT, *names])
    if held:
        yield _asked(held, row, model, blank)
    pa.default_memory_pool().release_unused()


def _asked(held: list, row: int, model: LanguageModel, blank: list) -> pa.RecordBatch:
    """The held pairs as blocks, with nothing in the columns that texts have."""
    blocks = _packed(_blocks(_joined(held), model.buckets, model.parts, model.dishes, row), model.head)
    nothing = [pa.nulls(blocks.num_rows, kind) for _, kind in blank]
    return pa.RecordBatch.from_arrays([*blocks.columns, *nothing], names=[*_SENT, *[name for name, _ in blank]])


def _answer(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """Texts as they came, and what their pairs add: a sum for each text, and a share for each word outside the head."""
    rare, sums, schema = _other_scores(model), {}, None

    def rows(row: np.ndarray, word: np.ndarray | None, gain: np.ndarray) -> pa.RecordBatch:
        words = pa.nulls(len(row), pa.int64()) if word is None else pa.array(word.view(np.int64))
        rest = [pa.nulls(len(row), f.type) for f in schema]
        return pa.RecordBatch.from_arrays([pa.array(row), words, pa.array(gain), *rest], names=_ANSWER + [f.name for f in schema])

    def added() -> Iterator[pa.RecordBatch]:
        for first, gain in sums.items():
            at = np.flatnonzero(gain)
            yield rows(first + at, None, gain[at])
        sums.clear()

    for table in whole_groups(batches, "_bucket"):
        schema = list(table.schema)[len(_SENT) :]
        is_text = pa.compute.is_valid(table.column("n_tokens"))
        for texts in table.filter(is_text).combine_chunks().to_batches():
            n = texts.num_rows
            kept = [texts.column("_row"), pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64()), *texts.columns[len(_SENT) :]]
            yield pa.RecordBatch.from_arrays(kept, names=_ANSWER + [f.name for f in schema])
        blocks = table.filter(pa.compute.invert(is_text)).select(_SENT)
        bounds = runs(blocks.column("_bucket").to_numpy())
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            bucket = blocks.slice(a, b - a)
            seen = pa.compute.is_valid(bucket.column("_counts"))
            pairs = _Pairs(_opened(bucket.filter(seen), model.head), int(bucket.column("_bucket")[0].as_py()), model, rare)
            asked = bucket.filter(pa.compute.invert(seen)).combine_chunks().to_batches(max_chunksize=16)
            for block in (x for rows in asked for x in _opened(pa.table(rows), model.head).to_pylist()):
                context, word, text = _unpacked(block)
                gain, share = pairs.look_up(context, word)
                tail = text >= HELD_TEXTS
                per_text = np.bincount(text % HELD_TEXTS, gain + np.where(tail, 0, share), HELD_TEXTS)
                known = sums.get(block["_row"], np.zeros(0))
                last = np.flatnonzero(per_text)[-1:].sum() + 1
                per_text = per_text[: max(last, len(known))].copy()
                per_text[: len(known)] += known
                sums[block["_row"]] = per_text
                if tail.any():
                    yield rows(block["_row"] + text[tail].astype(np.int64) % HELD_TEXTS, word[tail], share[tail])
            if sum(map(len, sums.values())) > 2_000_000:
                yield from added()
    yield from added()


_ANSWER = ["_row", "_word", "_gain"]


def _unpacked(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(block[c], kind) for c, kind in (("_contexts", np.uint64), ("_words", np.uint64), ("_marks", np.uint16)))


class _Pairs:
    """The restaurants of the first words in one bucket, seated given those of the endings."""

    def __init__(self, blocks: pa.Table, seed: int, model: LanguageModel, rare: np.ndarray) -> None:
        found = [(*_unpacked(x), np.frombuffer(x["_counts"], np.uint32)) for x in blocks.to_pylist()]
        context, word, ending, count = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, np.uint64)] * 4
        self.pairs, first, same = np.unique(mix(context) ^ word, return_index=True, return_inverse=True)
        count = np.bincount(same, count, len(first)).astype(np.int64)
        word, ending = word[first], ending[first].astype(np.int64)
        self.contexts, at = np.unique(context[first], return_inverse=True)
        dish, place = _find(model.dishes, word, DISHES), _find(model.head, word, -1)
        served = 10 ** model.predictive[ending, dish]
        # Words outside the head are seated as if they occurred nowhere else.
        other = np.where(place >= 0, rare[place], model.rare_scores(count)) if len(rare) else model.rare_scores(count)
        parent = served * 10**other
        ones, twos = (count == 1).sum(), (count == 2).sum()
        discount = min(0.95, (ones + 1) / (ones + 2 * twos + 2))
        tables, mean = np.ones(len(count)), np.zeros(len(count))
        often, rng = np.flatnonzero(count > 1), np.random.default_rng(seed)
        for sweep in range(SWEEPS):
            taken = np.bincount(at, tables, len(self.contexts))[at[often]] - tables[often]
            tables[often] = _tables(count[often], (STRENGTH + discount * taken) * parent[often], discount, rng)
            mean += tables / (SWEEPS - BURN_IN) if sweep >= BURN_IN else 0
        left = STRENGTH + discount * np.bincount(at, mean, len(self.contexts))
        self.left = np.log10(left / (STRENGTH + np.bincount(at, count, len(left))))
        share = (count - discount * mean) / left[at]
        self.share = np.where(place >= 0, np.log10(1 + share / parent), share / served)

    def look_up(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of what each first word leaves to its parent, and what the pair itself adds to that.

        The latter is a log10 too for words of the head. For others it is to be added to the probability of being
        that other word.
        """
        at, pair = _find(self.contexts, context, -1), _find(self.pairs, mix(context) ^ word, -1)
        if not len(self.pairs):
            return np.zeros(len(word)), np.zeros(len(word))
        return np.where(at >= 0, self.left[at], 0), np.where(pair >= 0, self.share[pair], 0)


def _seat(spark, served: np.ndarray, n_dishes: int) -> np.ndarray:
    """log10 of the averaged predictive probabilities over several chains, each a task."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column("id").to_pylist():
                mean = _gibbs(served, n_dishes, np.random.default_rng(seed))
                yield pa.RecordBatch.from_arrays([pa.array([mean.astype(np.float64).tobytes()])], names=["mean"])

    found = spark.range(0, CHAINS, 1, CHAINS).mapInArrow(chain, "mean binary").collect()
    return np.log10(np.mean([np.frombuffer(r["mean"]).reshape(served.shape) for r in found], axis=0))


def _gibbs(served: np.ndarray, n_dishes: int, rng: np.random.Generator) -> np.ndarray:
    """Mean predictive probabilities of one chain.

    A sweep lets all customers of each dish in each restaurant leave and seats them again one after
    another, given the tables of all other dishes. The tables of the context restaurants are the
    customers of the parent.
    """
    dishes = np.append(np.arange(n_dishes), served.shape[1] - 1)  # fewer in a tiny corpus
    context, dish = np.nonzero(served)
    count = served[context, dish]
    ones, twos = (count == 1).sum(), (count == 2).sum()
    discount = min(0.95, (ones + 1) / (ones + 2 * twos + 2))
    total = served.sum(axis=1)
    even = np.zeros(served.shape[1])
    even[dishes] = 1 / len(dishes)
    parent, tables, mean = even, np.ones(len(count)), np.zeros(served.shape)
    above = np.ones(served.shape[1])
    for sweep in range(SWEEPS):
        per_context = np.bincount(context, tables, len(served))
        weight = (STRENGTH + discount * (per_context[context] - tables)) * parent[dish]
        tables = _tables(count, weight, discount, rng)
        guests = np.bincount(dish, tables, served.shape[1])
        seated = guests > 0
        above = np.where(seated, _tables(guests, (STRENGTH + discount * (above.sum() - above)) * even, discount, rng), 0)
        parent = (guests - discount * above + (STRENGTH + discount * above.sum()) * even) / (STRENGTH + guests.sum())
        if sweep >= BURN_IN:
            per_context = np.bincount(context, tables, len(served))
            one = (STRENGTH + discount * per_context)[:, None] * parent[None, :]
            one[context, dish] += count - discount * tables
            mean += one / (STRENGTH + total)[:, None]
    return np.maximum(mean / (SWEEPS - BURN_IN), 1e-300)


def _tables(count: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by ``count`` customers of one dish when a new table weighs ``weight``.

    With j customers at t tables the next one opens a table with odds weight against j - t * discount. The first 32
    are seated one by one, later ones in groups of a sixteenth of those seated, so that the steps grow with the
    logarithm of the count.
    """
    tables, seated = np.ones(len(count)), 1
    live = np.flatnonzero(count > 1)
    while len(live):
        odds = weight[live] / (weight[live] + np.maximum(seated - discount * tables[live], 1e-9))
        group = max(1, seated // 16)
        if group == 1:
            tables[live] += rng.random(len(live)) < odds
        else:
            tables[live] += rng.binomial(np.minimum(group, count[live] - seated).astype(np.int64), odds)
        seated += group
        live = live[count[live] > seated]
    return tables
