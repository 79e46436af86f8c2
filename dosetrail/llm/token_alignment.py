"""Align the tokens that two tokenizers cut one text into, and rate the links by how common they are.

Both sides' tokens are placed on the bytes of the text. An as-of merge, keyed by document, finds for each
token's start the token of the other side that covers it; the union of both directions holds every pair of
tokens that share a byte. Where tokens of both sides end together, a group ends. How many documents link a
pair of ids is counted over the whole corpus, and each document is described by its links' counts.

The first tokenizer is a byte-level BPE in a ``tokenizers`` JSON file, the second a ``sentencepiece`` BPE
with byte fallback that puts a space before the text; the first is given the text with that space too.
Neither joins anything across a space that follows another character and stands before a visible one,
so texts are cut there and each distinct piece is encoded once and remembered.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.llm.arrays import slices, utf8
from dosetrail.plans.storage import scratch_path

#: Distinct pieces of text whose ids a worker remembers.
REMEMBERED = 500_000
#: A space is a cut only before these bytes. Those left out can begin white space beyond ASCII.
_VISIBLE = np.ones(256, bool)
_VISIBLE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, pairs_at_once: int = 8_000_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the alignment of its tokens.

    n_a and n_b count the tokens of either side, n_groups the groups and n_links the pairs of overlapping
    tokens. groups_sha256 is the hash of the groups' ids, written ``a1,a2|b1;a3|b2,b3``. count_sum adds up,
    over the links, the number of documents that link the same two ids; n_best counts the links whose number
    is the highest of all links of their first id, ties included. A text that is null or empty, or that
    either side's tokens do not give back byte for byte, has no tokens: all figures are 0 and the hash is ''.
    Repeated rows are documents of their own; columns other than doc_id and text are ignored.

    Counts go to the tasks ``pairs_at_once`` at a time; with more distinct pairs than that, the stored
    links are gone over again for each further part. A text is handled whole by one task.
    """
    spark = docs.sparkSession
    with open(byte_tokenizer, "rb") as first, open(piece_tokenizer, "rb") as second:
        files = first.read(), second.read()
    aligned = _stored(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(_Aligner(*files).align, f"doc_id long, {ALIGNED}"))

    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = _stored(counts.withColumn("first_id", F.shiftright("pair", 32)))
    best = counts.groupBy("first_id").agg(F.max("docs").alias("most"))
    rated = _stored(counts.join(F.broadcast(best), "first_id").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")))
    parts = max(1, -(-rated.count() // pairs_at_once))
    out = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        table = rated.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow()
        out = out if part == 0 else _stored(out)
        out = out.mapInArrow(_Counts.of(table).add, out.schema.simpleString()[7:-1].replace(":", " "))
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared scratch folder, packed tightly, and read back."""
    path = scratch_path(rows.sparkSession, "tokens")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


@dataclass
class _Aligner:
    byte_tokenizer: bytes
    piece_tokenizer: bytes

    def align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _remembered(self.byte_tokenizer, self.piece_tokenizer)
        for batch in slices(batches, "text", 2_000_000):
            text = pc.fill_null(batch.column("text"), "")
            text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, ""))
            a, b = pieces.tokens(*utf8(text))
            n_docs = batch.num_rows
            count_a, count_b = np.bincount(a["doc"], minlength=n_docs), np.bincount(b["doc"], minlength=n_docs)
            links = _links(a, b)
            pairs, times, bounds = _distinct_pairs(links, n_docs)
            groups, hashes = _groups(pieces, a, b, n_docs)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(count_a), pa.array(count_b), pa.array(groups),
                    pa.array(np.bincount(links["doc"], minlength=n_docs)), pa.array(hashes, pa.string()),
                    pa.ListArray.from_arrays(bounds, pa.array(pairs)), pa.ListArray.from_arrays(bounds, pa.array(times)),
                ],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
            )


def _links(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """(doc, id_a, id_b) of all pairs of tokens that share a byte.

    Either one token starts inside the other, or both start together, which only one direction counts.
    Positions run on from one document to the next, so each document has positions of its own and its
    first tokens on both sides start together: the merge never looks beyond the document.
    """
    later = b[~np.isin(b["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)]
    starts_in_b = pd.merge_asof(a[["start", "doc", "id"]], b[["start", "id"]], on="start", suffixes=("_a", "_b"))
    starts_in_a = pd.merge_asof(later[["start", "doc", "id"]], a[["start", "id"]], on="start", suffixes=("_b", "_a"))
    return pd.concat([starts_in_b, starts_in_a], ignore_index=True)


def _distinct_pairs(links: pd.DataFrame, n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per document its distinct pairs ``id_a << 32 | id_b``, how often each occurs, and n + 1 offsets."""
    a, b, doc = (links[c].to_numpy().astype(np.int64) for c in ("id_a", "id_b", "doc"))
    span_a, span_b = (int(x.max(initial=0)) + 1 for x in (a, b))
    found, times = np.unique((doc * span_a + a) * span_b + b, return_counts=True)
    bounds = np.searchsorted(found, np.arange(n_docs + 1) * (span_a * span_b)).astype(np.int32)
    return found // span_b % span_a << 32 | found % span_b, times.astype(np.int32), bounds


def _groups(pieces: _Pieces, a: pd.DataFrame, b: pd.DataFrame, n_docs: int) -> tuple[np.ndarray, list[str]]:
    """Number of groups per document and the hash of its groups' ids."""
    ids_a, ids_b, written_a, written_b = a["id"].to_numpy(), b["id"].to_numpy(), pieces.a.written, pieces.b.written
    ends_a, ends_b = a["end"].to_numpy(), b["end"].to_numpy()
    last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
    groups = np.bincount(a["doc"].to_numpy()[last_a], minlength=n_docs)
    # Tokens of the first side stand after the other side's tokens of all earlier groups, and so on.
    closed_a, closed_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    written = np.empty(len(a) + len(b), object)
    written[np.arange(len(a)) + np.concatenate([[0], closed_b])[group_a]] = np.where(last_a, written_a["|"][ids_a], written_a[","][ids_a])
    written[np.arange(len(b)) + closed_a[group_b]] = np.where(last_b, written_b[";"][ids_b], written_b[","][ids_b])
    tokens = np.bincount(a["doc"], minlength=n_docs) + np.bincount(b["doc"], minlength=n_docs)
    bounds = np.concatenate([[0], np.cumsum(tokens)])
    texts = ("".join(written[x:y])[:-1] for x, y in zip(bounds[:-1], bounds[1:], strict=True))
    return groups, [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]


#: What a Python worker has encoded so far; its later tasks go on from there.
_PIECES: dict[tuple[bytes, bytes], _Pieces] = {}


def _remembered(byte_tokenizer: bytes, piece_tokenizer: bytes) -> _Pieces:
    key = byte_tokenizer, piece_tokenizer
    if key not in _PIECES:
        _PIECES.clear()
        _PIECES[key] = _Pieces(*key)
    return _PIECES[key]


def _inside(bounds: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all elements of ragged rows: those of row i lie from ``bounds[i]`` to ``bounds[i + 1]``.

    Also returns how many elements each of the rows ``slots`` has.
    """
    n = bounds[slots + 1] - bounds[slots]
    return np.arange(n.sum()) + np.repeat(bounds[slots] - np.cumsum(n) + n, n), n


class _Side:
    """Token ids of all remembered pieces, end to end; piece i has ``ids[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, token_bytes: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.byte_bounds = np.concatenate([[0], np.cumsum([len(x) for x in token_bytes])])
        self.lengths = np.diff(self.byte_bounds)
        self.ids, self.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)
        #: Decimal ids, followed by a comma, a bar or a semicolon.
        self.written = {end: np.array([f"{i}{end}" for i in range(len(token_bytes))], object) for end in ",|;"}

    def add(self, encoded: list[list[int]], pieces: list[bytes]) -> np.ndarray:
        """Remember the tokens of more pieces; returns which pieces they give back byte for byte."""
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        tokens = np.concatenate([[0], np.cumsum([len(x) for x in encoded], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + tokens[1:]])
        given = self.data[_inside(self.byte_bounds, ids)[0]]
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])[tokens]
        if (np.diff(ends) == [len(p) for p in pieces]).all() and given.tobytes() == b"".join(pieces):
            return np.ones(len(pieces), bool)
        return np.array([given[x:y].tobytes() == p for x, y, p in zip(ends[:-1], ends[1:], pieces, strict=True)])

    def tokens(self, slots: np.ndarray, doc: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        """All tokens (doc, start, end, id) of pieces that start at ``starts`` of the bytes."""
        at, n = _inside(self.bounds, slots)
        ids = self.ids[at]
        end = np.cumsum(self.lengths[ids])
        begun = np.concatenate([[0], end])[np.cumsum(n) - n]
        end += np.repeat(starts - begun, n)
        return pd.DataFrame({"doc": np.repeat(doc, n), "start": end - self.lengths[ids], "end": end, "id": ids})


class _Pieces:
    """Both sides' token ids of pieces of text, encoded once."""

    def __init__(self, byte_tokenizer: bytes, piece_tokenizer: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_buffer(byte_tokenizer)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_proto=piece_tokenizer)
        # Byte-level entries write a visible Latin-1 byte as itself, and the others from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        entries = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        first_bytes = [bytes(byte_of.get(c, 0) for c in entry) for entry in entries]
        second_bytes = [
            bytes([int(self.second.id_to_piece(i)[3:-1], 16)]) if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.second.vocab_size())
        ]
        self.a, self.b = _Side(first_bytes), _Side(second_bytes)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.bytes = 0
        self.exact = np.zeros(0, bool)
        for side in (self.a, self.b):
            side.ids, side.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Both sides' tokens of texts that begin with a space; none of texts that they don't give back."""
        space = data == 0x20
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[:-1] &= _VISIBLE[data[1:]]
        cut[-1:] = False
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(cut)
        edges = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        slots = self._known(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        doc = np.searchsorted(offsets, starts, "right") - 1
        whole = np.bincount(doc[~self.exact[slots]], minlength=len(offsets) - 1) == 0
        kept = whole[doc]
        return tuple(side.tokens(slots[kept], doc[kept], starts[kept]) for side in (self.a, self.b))

    def _known(self, pieces: list[bytes]) -> np.ndarray:
        if len(self.slots) > REMEMBERED or self.bytes > 32 * REMEMBERED:
            self._forget()
        new = [p for p in pieces if p not in self.slots]
        if new:
            texts = [p.decode() for p in new]
            first = [x.ids for x in self.first.encode_batch_fast(texts, add_special_tokens=False)]
            second = self.second.encode([t[1:] for t in texts], num_threads=1)  # it adds the first space itself
            self.slots |= zip(new, range(len(self.slots), len(self.slots) + len(new)))
            self.bytes += sum(map(len, new))
            self.exact = np.concatenate([self.exact, self.a.add(first, new) & self.b.add(second, new)])
        return np.fromiter(map(self.slots.__getitem__, pieces), np.int64, len(pieces))


@dataclass
class _Counts:
    """In how many documents each pair is linked, and whether that is the most of its first id."""

    pairs: np.ndarray
    docs: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Counts:
        pairs = table["pair"].to_numpy()
        order = np.argsort(pairs)
        return cls(pairs[order], table["docs"].to_numpy().astype(np.int64)[order], table["best"].to_numpy()[order])

    def add(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add these pairs' share to the columns n_best and count_sum."""
        for batch in batches:
            pairs, times = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("pairs", "times"))
            wanted, place = np.unique(pairs, return_inverse=True)
            at = np.minimum(np.searchsorted(self.pairs, wanted), max(len(self.pairs) - 1, 0))
            found = self.pairs[at] == wanted if len(self.pairs) else np.zeros(len(wanted), bool)
            docs, best = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
            docs[found], best[found] = self.docs[at[found]], self.best[at[found]]
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("pairs")).to_numpy())])
            for name, value in (("n_best", best), ("count_sum", docs)):
                total = np.concatenate([[0], np.cumsum(value[place] * times)])[bounds]
                i = batch.schema.get_field_index(name)
                batch = batch.set_column(i, name, pa.array(batch.column(i).to_numpy() + np.diff(total)))
            yield batch
