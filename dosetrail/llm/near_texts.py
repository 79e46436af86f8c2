"""Near-duplicate documents by MinHash with one permutation.

A document is the set of its distinct word shingles. One hash of every shingle falls into one of
``BINS`` bins, and the smallest value of each bin is kept; an empty bin borrows from another bin,
drawn at random but alike for all documents (optimal densification). Bands of bins make buckets.

Candidates stay linear in the number of documents: each bucket first links its members with its
smallest member only (a star), and these links are confirmed on the full sets. What a star can miss
is a link between members that are still in different components; those alone are compared inside
the bucket, which gives back no more links than it needs to join them. Documents with equal sets are compared
once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.llm.arrays import mix, runs, slices, whole_groups, word_hashes
from dosetrail.llm.blocks import pair_cells
from dosetrail.operators.graph import connected_components
from dosetrail.plans.storage import broadcast_if_small, materialize

BINS, BAND = 128, 5
#: Members that one star sends to a task together with its centre.
STAR_ROWS = 200


def near_duplicate_texts(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id, kept.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Two documents
    link when their sets' intersection is at least ``min_percent`` percent of the union.
    component_id is the smallest id reachable over links, the document's own included; kept marks
    that document. A text shorter than a shingle is one shingle; a text without words, or null, has
    an empty set and links with nothing. Rows without an id are left out; ids are expected to be
    unique integers, and rows that repeat an id each get a row.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = materialize(
        texts.mapInArrow(
            lambda batches: _signatures(batches, shingle_words),
            "id long, n long, k1 long, k2 long, bands array<long>, signature binary",
        ),
        "signatures",
    )
    sets = signed.where("n > 0").groupBy("n", "k1", "k2").agg(F.min("id").alias("rep"))
    by_rep = signed.join(sets.select(F.col("rep").alias("id"), "k1", "k2"), ["id", "k1", "k2"]).dropDuplicates(["id"])
    members = materialize(by_rep.select(F.posexplode("bands").alias("band", "bucket"), F.col("id").alias("rep"), "n"), "buckets")
    stars = members.groupBy("bucket").agg(F.min(F.struct("rep", "n")).alias("hub"), F.max("rep").alias("last"))
    spokes = (
        members.join(stars.where("hub.rep != last"), "bucket")
        .where("rep != hub.rep")
        .where(F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * min_percent)
        .select(F.col("hub.rep").alias("a"), F.col("rep").alias("b"))
        .distinct()
    )
    spokes = materialize(spokes, "spokes")
    links = materialize(_confirmed(spokes, texts, shingle_words, min_percent), "links")
    roots = connected_components(links, "a", "b").toDF("rep", "root")

    placed = members.join(roots, "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    apart = materialize(placed.join(split.select("bucket"), "bucket"), "apart")
    ends = broadcast_if_small(materialize(apart.select(F.col("rep").alias("id")).distinct(), "ends"), 64 << 20)
    about = signed.join(sets.select(F.col("rep").alias("id"), "k1", "k2"), ["id", "k1", "k2"]).select("id", "bands", "signature")
    about = about.join(ends, "id").dropDuplicates(["id"]).join(texts.join(ends, "id").dropDuplicates(["id"]), "id")
    cells = pair_cells(apart, "bucket", "rep").select("cell", "band", "rep", "root", "n", "block", "mixed")
    cells = cells.join(about.withColumnRenamed("id", "rep"), "rep").repartition("cell").sortWithinPartitions("cell")
    more = cells.mapInArrow(lambda batches: _links_across(batches, shingle_words, min_percent), "a long, b long")
    roots = connected_components(roots.toDF("a", "b").unionByName(more), "a", "b").toDF("rep", "root")

    classes = sets.join(roots, "rep", "left").select("n", "k1", "k2", F.coalesce("root", "rep").alias("root"))
    out = signed.select("id", "n", "k1", "k2").join(classes, ["n", "k1", "k2"], "left")
    out = out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))
    return out.withColumn("kept", F.col(id_col) == F.col("component_id"))


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its shingles of ``words`` words."""
    hashes, first = word_hashes(column)
    counts = np.diff(first)
    chain, whole = hashes, {}
    for k in range(1, words + 1):
        if k > 1:
            chain = mix(chain[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[k - 1 :]) if len(chain) else chain
        if k < words:
            whole |= {i: chain[first[i] : first[i] + 1] for i in np.flatnonzero(counts == k)}
    return [
        whole[i] if i in whole else np.unique(chain[at : at + max(0, n - words + 1)])
        for i, (at, n) in enumerate(zip(first[:-1], counts, strict=True))
    ]


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint, band hashes and signature of every document's shingle set."""
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
    bands = BINS // BAND
    for batch in slices(batches, "text", 2_000_000):
        sets = shingle_sets(batch.column("text"), words)
        low = np.zeros((len(sets), BINS), np.uint64)
        full = np.zeros((len(sets), BINS), bool)
        prints = np.zeros((len(sets), 2), np.uint64)
        for i, found in enumerate(sets):
            if len(found):
                at = np.searchsorted(found, edges)
                full[i] = np.diff(at, append=len(found)) > 0
                low[i] = found[np.minimum(at, len(found) - 1)]
                prints[i] = np.add.reduce(mix(found)), np.bitwise_xor.reduce(mix(~found))
        _fill(low, full)
        keys = low[:, : bands * BAND].reshape(len(sets), bands, BAND)
        band = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
        for k in range(BAND):
            band = mix(band * np.uint64(0x9E3779B97F4A7C15) ^ keys[:, :, k])
        short = mix(low).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array(prints[:, 0].view(np.int64)),
                pa.array(prints[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, band.size + 1, bands, dtype=np.int32), band.ravel().view(np.int64)),
                pa.array([x.tobytes() for x in short], pa.binary()),
            ],
            names=["id", "n", "k1", "k2", "bands", "signature"],
        )


def _fill(low: np.ndarray, full: np.ndarray) -> None:
    """Give every empty bin the value of a full one; attempt t of bin i looks at the same bin in all rows."""
    rng = np.random.default_rng(BINS)
    rows = np.flatnonzero(full.any(axis=1) & ~full.all(axis=1))
    values, given = low[rows], full[rows]
    filled = given.copy()
    while len(rows):
        look = rng.integers(0, BINS, BINS)
        take = ~filled & given[:, look]
        values = np.where(take, values[:, look], values)
        filled |= take
        done = filled.all(axis=1)
        if done.any():
            low[rows[done]] = values[done]
            rows, values, given, filled = (x[~done] for x in (rows, values, given, filled))


def _links_across(batches: Iterator[pa.RecordBatch], words: int, min_percent: int) -> Iterator[pa.RecordBatch]:
    """Links between documents of one bucket that are still in different components.

    Pairs whose signatures allow the wanted similarity are compared on their full sets, the most
    similar first, until they are joined: so a cell gives back fewer links than it has documents. A
    pair is compared in the first bucket it shares. A signature's share of equal values strays from
    the similarity by chance; five standard deviations are allowed for.
    """
    least = min_percent / 100
    for table in whole_groups(batches, "cell"):
        bounds = runs(table.column("cell").to_numpy())
        for at, to in zip(bounds[:-1], bounds[1:], strict=True):
            cell = table.slice(at, to - at).combine_chunks()
            rep, root, n, block = (cell.column(c).to_numpy() for c in ("rep", "root", "n", "block"))
            band, mixed = cell.column("band")[0].as_py(), cell.column("mixed")[0].as_py()
            bands = cell.column("bands").combine_chunks().flatten().to_numpy().reshape(len(rep), -1)
            signature = np.array([np.frombuffer(x.as_py(), np.uint16) for x in cell.column("signature")])
            sets, found = {}, []

            def shingles(i: int) -> np.ndarray:
                if i not in sets:
                    sets[i] = shingle_sets(cell.column("text").combine_chunks().slice(i, 1), words)[0]
                return sets[i]

            for i in range(len(rep)):
                other = (root != root[i]) & (np.arange(len(rep)) > i)
                other &= np.minimum(n, n[i]) * 100 >= np.maximum(n, n[i]) * min_percent
                if mixed:
                    other &= block != block[i]
                other = np.flatnonzero(other)
                other = other[(bands[other] == bands[i]).argmax(axis=1) == band] if len(other) else other
                if not len(other):
                    continue
                alike = (signature[other] == signature[i]).mean(axis=1)
                slack = 5 * np.sqrt(least * (1 - least) / np.minimum(BINS, np.minimum(n[other], n[i])))
                for j in other[np.argsort(-alike)][: (alike >= least - slack).sum()]:
                    if root[j] != root[i]:
                        both = _common(shingles(i), shingles(j))
                        if both * 100 >= (n[i] + n[j] - both) * min_percent:
                            found.append((rep[i], rep[j]))
                            root = np.where(root == root[j], root[i], root)
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    The text of a is sent once for every ``STAR_ROWS`` partners, so that a document with very many
    partners is spread over many tasks.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    ends = broadcast_if_small(materialize(ends, "ends"), 64 << 20)
    needed = materialize(texts.join(ends, "id").dropDuplicates(["id"]), "texts")
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("b"), F.col("parts")).cast("int")
    spokes = pairs.join(parts, "a").select(F.xxhash64("a", part).alias("star"), "a", F.col("b").alias("id"))
    hubs = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    hubs = hubs.select(F.xxhash64("a", "part").alias("star"), "a", F.col("a").alias("id"))
    sent = spokes.unionByName(hubs).join(needed, "id").repartition("star").sortWithinPartitions("star")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "star"):
            bounds = runs(table.column("star").to_numpy())
            for at, to in zip(bounds[:-1], bounds[1:], strict=True):
                star = table.slice(at, to - at)
                hub = star.column("a")[0].as_py()
                middle = int(np.flatnonzero(star.column("id").to_numpy() == hub)[0])
                centre = shingle_sets(star.column("text").slice(middle, 1), words)[0]
                for part in slices(star.to_batches(), "text", 1_000_000):
                    ids, sets = part.column("id").to_numpy(), shingle_sets(part.column("text"), words)
                    both = np.array([_common(centre, x) for x in sets])
                    union = np.array([len(centre) + len(x) for x in sets]) - both
                    hit = (both * 100 >= union * min_percent) & (ids != hub) & (both > 0)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(hit.sum(), hub)), pa.array(ids[hit])], names=["a", "b"])

    return sent.select("star", "a", "id", "text").mapInArrow(compare, "a long, b long")


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """The number of values in both sorted arrays of distinct values."""
    at = np.searchsorted(a, b)
    return int((a[np.minimum(at, len(a) - 1)] == b).sum()) if len(a) and len(b) else 0
