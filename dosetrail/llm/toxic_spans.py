"""Tag toxic words with a linear-chain conditional random field and score whole documents.

Only whole documents carry labels, so words get theirs in two steps. First every word and word
beginning is counted over all labelled documents; those seen in toxic documents far more often than
in clean ones form a lexicon with graded evidence. Then the words of toxic documents that have
strong evidence count as toxic, all others as clean, and the field learns from them how far to
trust each grade and how toxic words follow each other.

Words without evidence all look alike to the field, so a run of them is one matrix power, and
tagging a document takes as many steps as it has words with evidence. A document's score comes from
the marginals of its words; words whose marginal is at least one half are returned as spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.llm.arrays import _LOWER, hash_spans, slices, utf8, word_spans
from dosetrail.plans.storage import broadcast_if_small, materialize

#: Log odds at which the grades of evidence begin.
GRADES = np.array([0.7, 1.5, 2.5, 3.5, 4.5])
#: Grade from which a word of a toxic document is taken as toxic.
TOXIC_GRADE = 4
_PREFIXES = (4, 5, 6)


@dataclass
class ToxicityModel:
    """Lexicon (sorted feature hashes and their grades), field weights and document weights."""

    features: np.ndarray
    grades: np.ndarray
    #: Weight of the toxic tag for no evidence and each grade, then of the tag pairs 01, 10 and 11.
    weights: np.ndarray
    document: np.ndarray
    known: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.known = np.zeros(1 << 20, bool)
        self.known[self.features & np.uint64(0xFFFFF)] = True

    def grade(self, found: np.ndarray) -> np.ndarray:
        """Grade of each feature hash, 0 for those without evidence."""
        out = np.zeros(len(found), np.int8)
        maybe = np.flatnonzero(self.known[found & np.uint64(0xFFFFF)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.features, found[maybe]), len(self.features) - 1)
            out[maybe] = np.where(self.features[at] == found[maybe], self.grades[at], 0)
        return out


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_features: int = 50_000,
    sample_docs: int = 1_000,
    min_docs: int = 4,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``id_col``, ``label_col``) marks with 0 or 1.

    The lexicon is counted over all of them and keeps the ``max_features`` features with the most
    toxic documents; the weights are fitted on at most ``sample_docs`` documents of each label,
    drawn by the hash of their ids. Without documents of both labels every score is the share of
    toxic ones, or 0. Null labels and other values are ignored, null texts count as empty.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    marks = marks.where("id is not null and toxic in (0, 1)").dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.join(broadcast_if_small(marks, 64 << 20), "id").select("id", "toxic", "text")
    totals = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        prior = np.array([50.0 if toxic else -50.0, 0, 0])
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1, np.int8), np.zeros(len(GRADES) + 4), prior)

    counted = marked.mapInArrow(_count_features, "feature long, toxic long, clean long").groupBy("feature")
    counted = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # The odds are taken two standard errors low, so that rare words need a clear case.
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    odds = odds - 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 2))
    best = counted.where(F.col("toxic") >= min_docs).select("feature", "toxic", odds.alias("odds"))
    rows = best.where(F.col("odds") >= float(GRADES[0])).orderBy(F.desc("toxic"), "feature").limit(max_features).toPandas()
    features = rows["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    grades = np.searchsorted(GRADES, rows["odds"].to_numpy(float), "right").astype(np.int8)
    if not len(order):
        features, grades, order = np.zeros(1, np.uint64), np.zeros(1, np.int8), np.zeros(1, int)
    model = ToxicityModel(features[order], grades[order], np.zeros(len(GRADES) + 4), np.zeros(3))

    drawn = [
        marked.where(F.col("toxic") == mark).orderBy(F.xxhash64("id"), "id").limit(sample_docs) for mark in (0, 1)
    ]
    ids = materialize(marks.join(drawn[0].unionByName(drawn[1]).select("id"), "id"), "toxicity-sample")
    sample = texts.join(F.broadcast(ids), "id").mapInArrow(
        lambda batches: _evidence(batches, model), "toxic int, words long, at array<int>, grade array<tinyint>"
    )
    _fit(model, sample.toPandas())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with toxicity (0 to 1) and toxic_spans, the toxic words' character ranges.

    Every row gets a score, empty and null texts too. Columns of these names are replaced.
    """
    kept = docs.drop("toxicity", "toxic_spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, 2_000_000):
            data, words, first, starts, ends = _words(batch.column(text_col))
            grade = _word_grades(data, starts, ends, model)
            at = np.flatnonzero(grade)
            doc = np.searchsorted(first, at, "right") - 1
            bounds = np.searchsorted(at, first)
            marginal, _ = _marginals(model.weights, grade[at], at - first[doc], bounds, np.diff(first))
            toxic = _document_score(model.document, marginal, bounds, np.diff(first))
            hit = np.flatnonzero(marginal >= 0.5)
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            base = letters[words[doc[hit]]]
            spans = pa.StructArray.from_arrays(
                [pa.array((letters[x[at[hit]]] - base).astype(np.int32)) for x in (starts, ends)], names=["start", "end"]
            )
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, bounds).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(toxic), spans], names=[*batch.schema.names, "toxicity", "toxic_spans"]
            )

    return kept.mapInArrow(score, f"{schema}, toxicity double, toxic_spans array<struct<start:int,end:int>>")


def _words(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Lower-cased bytes, text offsets, each text's first word, and the words' starts and ends."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    return data, offsets, first, starts, ends


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the whole words and of their beginnings, with the words they belong to."""
    length = ends - starts
    yield np.arange(len(starts)), hash_spans(data, starts, length)
    for size in _PREFIXES:
        longer = np.flatnonzero(length > size)
        yield longer, hash_spans(data, starts[longer], np.full(len(longer), size)) ^ np.uint64(size << 40)


def _word_grades(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, model: ToxicityModel) -> np.ndarray:
    out = np.zeros(len(starts), np.int8)
    if len(starts):
        for words, found in _features(data, starts, ends):
            out[words] = np.maximum(out[words], model.grade(found))
    return out


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature the numbers of toxic and of clean documents that have it, summed by slice."""
    for batch in slices(batches, "text", 2_000_000):
        data, _, first, starts, ends = _words(batch.column("text"))
        if not len(starts):
            continue
        toxic = batch.column("toxic").to_numpy().astype(bool)
        doc = np.repeat(np.arange(len(toxic)), np.diff(first))
        kinds = [(found, doc[words]) for words, found in _features(data, starts, ends)]
        found, doc = (np.concatenate(x) for x in zip(*kinds, strict=True))
        order = np.argsort(found ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        found, doc = found[order], doc[order]
        new = np.append(True, (found[1:] != found[:-1]) | (doc[1:] != doc[:-1]))
        found, doc = found[new], doc[new]
        names, place = np.unique(found, return_inverse=True)
        n_toxic = np.bincount(place, toxic[doc], len(names)).astype(np.int64)
        n_all = np.bincount(place, minlength=len(names)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), pa.array(n_toxic), pa.array(n_all - n_toxic)], names=["feature", "toxic", "clean"]
        )


def _evidence(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """Per document the places and grades of its words with evidence."""
    for batch in slices(batches, "text", 2_000_000):
        data, _, first, starts, ends = _words(batch.column("text"))
        grade = _word_grades(data, starts, ends, model)
        at = np.flatnonzero(grade)
        bounds = pa.array(np.searchsorted(at, first).astype(np.int32))
        place = at - first[np.searchsorted(first, at, "right") - 1]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("toxic"),
                pa.array(np.diff(first).astype(np.int64)),
                pa.ListArray.from_arrays(bounds, pa.array(place.astype(np.int32))),
                pa.ListArray.from_arrays(bounds, pa.array(grade[at])),
            ],
            names=["toxic", "words", "at", "grade"],
        )


def _run(weights: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step matrix of a word without evidence to the power of each of ``steps``, scaled, and the log scale."""
    w, a01, a10, a11 = weights[0], *weights[-3:]
    m = np.exp(np.array([[0, a01 + w], [a10, a11 + w]]))
    half, det = (m[0, 0] + m[1, 1]) / 2, m[0, 0] * m[1, 1] - m[0, 1] * m[1, 0]
    root = np.sqrt(max(half * half - det, 1e-30))
    high, low = half + root, half - root
    ratio = np.power(low / high, steps)[:, None, None]
    return ((m - low * np.eye(2)) - ratio * (m - high * np.eye(2))) / (high - low), steps * np.log(high)


def _marginals(
    weights: np.ndarray, grade: np.ndarray, place: np.ndarray, bounds: np.ndarray, words: np.ndarray, backward: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag for each word with evidence, and each document's log partition sum.

    All documents of a slice step forward and backward together. Without the way back there are no
    probabilities.
    """
    n, docs = np.diff(bounds), len(words)
    order = np.argsort(-n, kind="stable")
    active = np.searchsorted(-n[order], -np.arange(1, (n.max() if docs else 0) + 1), "right")
    gap = place.copy()
    gap[1:] -= place[:-1] + 1
    heads = bounds[:-1][n > 0]
    gap[heads] = place[heads]
    tail = words.copy()
    tail[n > 0] -= place[bounds[1:][n > 0] - 1] + 1
    before, log_before = _run(weights, gap)
    after, log_after = _run(weights, tail)
    w = np.exp(weights[grade])
    pairs = np.exp(np.array([[0, weights[-3]], weights[-2:]]))
    alpha, beta = np.zeros((len(grade), 2)), np.zeros((len(grade), 2))
    state, log_z = np.tile([1.0, 0.0], (docs, 1)), np.zeros(docs)
    for k, m in enumerate(active):
        rows = order[:m]
        i = bounds[rows] + k
        step = np.einsum("ni,nij->nj", state[rows], before[i]) @ pairs
        step[:, 1] *= w[i]
        scale = step.sum(axis=1)
        state[rows] = alpha[i] = step / scale[:, None]
        log_z[rows] += np.log(scale) + log_before[i]
    log_z += np.log(np.einsum("ni,nij->n", state, after)) + log_after
    if not backward:
        return alpha[:, 1], log_z
    state = after.sum(axis=2)
    for k in range(len(active) - 1, -1, -1):
        rows = order[: active[k]]
        i = bounds[rows] + k
        beta[i] = state[rows]
        back = state[rows] * np.stack([np.ones(len(i)), w[i]], axis=1)
        back = np.einsum("nij,nj->ni", before[i], back @ pairs.T)
        state[rows] = back / back.sum(axis=1, keepdims=True)
    both = alpha * beta
    return both[:, 1] / np.maximum(both.sum(axis=1), 1e-300), log_z


def _document_inputs(marginal: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Constant, log of the expected number of toxic words, and log of the number of words."""
    total = np.concatenate([[0.0], np.cumsum(marginal)])
    expected = np.maximum(total[bounds[1:]] - total[bounds[:-1]], 0)
    return np.stack([np.ones(len(words)), np.log(expected + 0.05), np.log1p(words) / 10], axis=1)


def _document_score(weights: np.ndarray, marginal: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_document_inputs(marginal, bounds, words) @ weights, -50, 50)))


def _fit(model: ToxicityModel, sample) -> None:
    """Fit the field's weights by maximum likelihood, then the document weights by logistic regression."""
    toxic = sample["toxic"].to_numpy(float)
    words = sample["words"].to_numpy(np.int64)
    n = np.array([len(x) for x in sample["at"]])
    bounds = np.concatenate([[0], np.cumsum(n)])
    place = np.concatenate([np.zeros(0, np.int64), *sample["at"]]).astype(np.int64)
    grade = np.concatenate([np.zeros(0, np.int64), *sample["grade"]]).astype(np.int64)
    tag = (grade >= TOXIC_GRADE) & (np.repeat(toxic, n) > 0)
    # Tag pairs of the labelled chains; words between two words with evidence are clean.
    prior = np.zeros(len(tag), bool)
    same = np.ones(len(tag), bool)
    same[bounds[:-1][n > 0]] = False
    prior[1:] = tag[:-1] & same[1:] & (place[1:] == place[:-1] + 1)
    last = np.ones(len(tag), bool)
    last[bounds[1:][n > 0] - 1] = place[bounds[1:][n > 0] - 1] + 1 < words[n > 0]
    counts = np.zeros(len(model.weights))
    counts[: len(GRADES) + 1] = np.bincount(grade[tag], minlength=len(GRADES) + 1)
    follow = (tag & prior).sum()
    counts[-3:] = tag.sum() - follow, (tag & last).sum() - follow, follow

    def loss(weights: np.ndarray) -> float:
        return (_marginals(weights, grade, place, bounds, words, False)[1].sum() - counts @ weights) / len(words) + 0.002 * weights @ weights

    start = np.zeros(len(model.weights))
    start[0], start[-3] = -4, -2
    model.weights = _minimise(loss, start)
    marginal, _ = _marginals(model.weights, grade, place, bounds, words)
    inputs, weights = _document_inputs(marginal, bounds, words), np.zeros(3)
    for _ in range(50):  # Newton's method, slightly damped towards zero
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        slope = inputs.T @ (p - toxic) + 0.1 * weights
        weights = weights - np.linalg.solve((inputs * (p * (1 - p) + 1e-9)[:, None]).T @ inputs + 0.1 * np.eye(3), slope)
    model.document = weights


def _minimise(loss, x: np.ndarray, steps: int = 30) -> np.ndarray:
    """Quasi-Newton descent with slopes from small differences; for a handful of weights."""

    def slope(x: np.ndarray, here: float) -> np.ndarray:
        return np.array([(loss(x + d) - here) / 1e-5 for d in np.eye(len(x)) * 1e-5])

    here, inverse = loss(x), np.eye(len(x))
    g = slope(x, here)
    for _ in range(steps):
        way, size = -inverse @ g, 1.0
        while loss(x + size * way) > here + 1e-4 * size * (g @ way) and size > 1e-6:
            size /= 2
        move = size * way
        x, there = x + move, loss(x + move)
        new = slope(x, there)
        if here - there < 1e-5:
            break
        y, here = new - g, there
        g = new
        if (sy := move @ y) > 1e-12:
            left = np.eye(len(x)) - np.outer(move, y) / sy
            inverse = left @ inverse @ left.T + np.outer(move, move) / sy
    return x
