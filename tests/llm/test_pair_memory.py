"""What a task of the language model holds for its pairs of words."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from dosetrail.llm.pitman_yor import DISHES, _opened, _packed, _training_pairs


def test_pairs_are_not_held_several_times():
    words = np.random.default_rng(1).integers(0, 50_000, (4_000, 100)).astype(str)
    batches = pa.table({"text": [" ".join(text) for text in words]}).to_batches(max_chunksize=100)
    dishes = np.arange(DISHES, dtype=np.uint64)
    tracemalloc.start()
    try:
        blocks = list(_training_pairs(iter(batches), dishes, np.ones(DISHES + 1, np.int64), 4))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(len(x) // 8 for block in blocks for x in block.column("_words").to_pylist()) > 390_000
    assert peak < 100 * words.size  # a pair takes 18 bytes


def test_pairs_are_sent_in_half_the_bytes_and_arrive_whole():
    words = np.random.default_rng(2).zipf(1.3, (2_000, 100)).astype(str)
    batches = pa.table({"text": [" ".join(text) for text in words]}).to_batches(max_chunksize=100)
    (blocks,) = _training_pairs(iter(batches), np.zeros(0, np.uint64), np.ones(DISHES + 1, np.int64), 4)
    hashes = np.unique(np.frombuffer(b"".join(blocks.column("_words").to_pylist()), np.uint64))
    asked = blocks.set_column(5, "_counts", pa.nulls(blocks.num_rows, pa.binary()))
    for head in (hashes, hashes[::2], hashes[:0]):
        for rows in (blocks, asked, blocks.slice(1, 2), blocks.slice(0, 0)):
            sent = _packed(rows, head)
            assert _opened(pa.table(sent), head).to_pylist() == rows.to_pylist()
            assert len(head) < len(hashes) or sent.nbytes <= rows.nbytes / 2 + 100
