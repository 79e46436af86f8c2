"""Rank all documents for each search item by the weighted terms they share.

The items' terms are a small vocabulary, so every document shrinks to the few of its terms that any item
asks for. These impacts are laid out as dense tiles, documents by terms, and multiplied with item tiles,
terms by items, whose vocabulary holds only what the tile's items ask for. All values are whole numbers
and no partial sum reaches 2**53, so the products in double precision are exact and equal scores stay
equal. A task keeps the best documents of each item over all its tiles; only those are shuffled.

A document's score for an item is the sum over the item's terms, each counted once, of
``w * ((10**9 * tf) // (1000 * tf + 20 * m))``, with tf the term's occurrences in the document, w the
weight of the term, higher for rarer ones, and m a measure of the document's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetrail.llm.arrays import _LOWER, runs, slices, utf8, word_spans
from dosetrail.plans.storage import materialize

#: A term is a run of digits, letters a-z and characters beyond ASCII; A-Z are lower-cased first.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_APART = np.ones(256, bool)
_APART[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: The same ranking of the tables documents and benchmark in DuckDB's SQL, for tests.
RANKED_DOCUMENTS = Path(__file__).with_name("ranked_documents.sql").read_text()

#: No impact of a term in a document is as high as this.
MAX_IMPACT = 1_000_000
TILE_ITEMS = 32
TILE_DOCS = 2048


def terms_of(text: Column) -> Column:
    """All terms of a text, with repeats; none of a null text."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, block_terms: int = 1_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each item that score above 0.

    ``docs`` has doc_id (an integer) and text, ``items`` item_id and text; other columns are ignored.
    Equal scores are ranked by ascending doc_id. Items without terms, and items whose terms no document
    holds, get no rows. Rows that share an item_id are one item with the terms of all; repeated documents
    are ranked one by one, and documents without an id are left out.

    Items are handled in blocks of about ``block_terms`` terms, as many as a task can hold, and each
    block goes over all documents.
    """
    asked = items.select("item_id", F.explode(terms_of(F.col("text"))).alias("term")).distinct()
    blocks = max(1, math.ceil(asked.count() / block_terms))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_rank_block(docs, asked.where(block == i), top) for i in range(blocks)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id"))
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _rank_block(docs: DataFrame, asked: DataFrame, top: int) -> DataFrame:
    """The best documents of one block of items, as found by each task."""
    per_item = asked.groupBy("item_id").agg(F.collect_list("term").alias("terms")).toArrow().combine_chunks()
    terms = pc.list_flatten(per_item["terms"]).combine_chunks().dictionary_encode()
    known = terms.dictionary.cast(pa.large_binary())
    found = materialize(_impacts_needed(docs, known), "item-terms")

    n_docs, length = found.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = found.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders = np.zeros(len(known), np.int64)
    holders[holding["term"].to_numpy()] = holding["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(per_item["terms"]).to_numpy())])
    search = _Search(per_item["item_id"].combine_chunks(), bounds, terms.indices.to_numpy(), weights, n_docs, length, top)
    item_type = asked.schema["item_id"].dataType.simpleString()
    return found.mapInArrow(search.best, f"item_id {item_type}, doc_id long, score long")


def _impacts_needed(docs: DataFrame, known: pa.Array) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of documents with terms: which known terms each holds, how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            data = _LOWER[data]
            starts, ends, first = word_spans(data, offsets, _APART)
            n_terms = np.diff(first)
            # Terms and the gaps between them take turns, so one array of offsets describes both.
            edges = np.stack([starts, ends], axis=1).ravel()
            cut = pa.Array.from_buffers(pa.large_binary(), max(len(edges) - 1, 0), [None, pa.py_buffer(edges), pa.py_buffer(data)])
            slot = pc.fill_null(pc.index_in(cut, value_set=known), -1).to_numpy(zero_copy_only=False)[::2].astype(np.int64)
            doc = np.repeat(np.arange(len(n_terms)), n_terms)
            held, times = np.unique(doc[slot >= 0] * len(known) + slot[slot >= 0], return_counts=True)
            bounds = np.searchsorted(held, np.arange(len(n_terms) + 1) * len(known)).astype(np.int32)
            terms = pa.ListArray.from_arrays(bounds, pa.array((held % max(len(known), 1)).astype(np.int32)))
            counts = pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_terms, pa.int64()), terms, counts], names=["doc_id", "n_terms", "terms", "counts"]
            )
            yield out.filter(pa.array(n_terms > 0))

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


@dataclass
class _Search:
    """A block of items: item i asks for the terms ``terms[bounds[i]:bounds[i + 1]]``."""

    item_ids: pa.Array
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    n_docs: int
    length: int
    top: int

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of each item among all of ``batches``."""
        starts = range(0, len(self.item_ids), TILE_ITEMS)
        tiles = [_Tile(self, at, min(at + TILE_ITEMS, len(self.item_ids))) for at in starts]
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(at, TILE_DOCS)
                doc_ids = part.column("doc_id").to_numpy()
                n_terms, per_doc = part.column("n_terms").to_numpy(), pc.list_value_length(part.column("terms")).to_numpy()
                doc = np.repeat(np.arange(part.num_rows), per_doc)
                term = pc.list_flatten(part.column("terms")).to_numpy()
                tf = pc.list_flatten(part.column("counts")).to_numpy().astype(np.int64)
                m = 50 + 50 * n_terms * self.n_docs // self.length
                impact = 1_000_000_000 * tf // (1000 * tf + 20 * m[doc])
                for tile in tiles:
                    tile.add(doc_ids, doc, term, impact)
        for tile in tiles:
            items, ids, scores = tile.kept
            yield pa.RecordBatch.from_arrays(
                [self.item_ids.take(pa.array(items)), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"]
            )


class _Tile:
    """Some items, the terms that they ask for, and the best documents found for them so far."""

    def __init__(self, search: _Search, first: int, last: int) -> None:
        self.first, self.size, self.top = first, last - first, search.top
        asked = search.terms[search.bounds[first] : search.bounds[last]]
        vocabulary, at = np.unique(asked, return_inverse=True)
        self.column = np.full(len(search.weights), -1, np.int32)
        self.column[vocabulary] = np.arange(len(vocabulary))
        self.weights = np.zeros((len(vocabulary), self.size))
        item = np.repeat(np.arange(self.size), np.diff(search.bounds[first : last + 1]))
        self.weights[at, item] = search.weights[asked]
        # So many terms can be summed at once without a partial sum reaching 2**53.
        self.strip = max(1, (2**53 - 1) // (MAX_IMPACT * max(1, int(search.weights.max(initial=1)))))
        self.kept = np.zeros((3, 0), np.int64)
        self.least = np.ones(self.size, np.int64)

    def add(self, doc_ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        column = self.column[term]
        asked = column >= 0
        impacts = np.zeros((len(doc_ids), len(self.weights)))
        impacts[doc[asked], column[asked]] = impact[asked]
        scores = np.zeros((len(doc_ids), self.size), np.int64)
        for at in range(0, len(self.weights), self.strip):
            scores += (impacts[:, at : at + self.strip] @ self.weights[at : at + self.strip]).astype(np.int64)
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        new = np.stack([item + self.first, doc_ids[row], scores[row, item]])
        both = np.concatenate([self.kept, new], axis=1)
        both = both[:, np.lexsort((both[1], -both[2], both[0]))]
        bounds = runs(both[0])
        place = np.arange(both.shape[1]) - np.repeat(bounds[:-1], np.diff(bounds))
        self.kept = both[:, place < self.top]
        full = place == self.top - 1
        self.least[both[0, full] - self.first] = both[2, full]
