"""Token alignment against brute force over whole texts. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import accumulate, count

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dosetrail.llm.token_alignment import align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = [
    " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u3000", "\u2028", "\u0085", "word", "Word's", "'ll", "\u00e9", "e\u0301", "日本",
    "\U0001f600", "12", "3.5", "...", "<|endoftext|>", "<s>", "<0x41>", "\x00", "_", "ß",
]


def _odd_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    return [*texts, None, "", " ", "   ", "\n", "a \u2581 b", "\u2581", texts[0], texts[0], "x" * 5000, "long text. " * 2000]


def _tokens() -> Callable:
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    decode = {c: b for b, c in enumerate(_byte_characters())}

    def spans(parts: list[bytes]) -> list[tuple[int, int]]:
        ends = list(accumulate(map(len, parts)))
        return [(end - len(part), end) for part, end in zip(parts, ends, strict=True)]

    def tokens(text: str | None) -> tuple[list, list, list, list]:
        """Ids and byte spans of both sides over the whole text, or nothing when the bytes differ."""
        ids_a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = second.encode(text or "")
        bytes_a = [bytes(decode[c] for c in first.id_to_token(i)) for i in ids_a]
        pieces = [(i, second.id_to_piece(i)) for i in ids_b]
        bytes_b = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in pieces]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            return [], [], [], []
        return ids_a, spans(bytes_a), ids_b, spans(bytes_b)

    return tokens


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = count(256)
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def _expected(texts: list[str | None]) -> list[tuple]:
    tokens, per_doc, docs = _tokens(), [], Counter()
    for text in texts:
        ids_a, spans_a, ids_b, spans_b = tokens(text)
        links, j = [], 0
        for a, (x, y) in zip(ids_a, spans_a, strict=True):
            while j and spans_b[j - 1][1] > x:
                j -= 1
            while j < len(spans_b) and spans_b[j][0] < y:
                if spans_b[j][1] > x:
                    links.append((a, ids_b[j]))
                j += 1
        ends = sorted({y for _, y in spans_a} & {y for _, y in spans_b})
        groups, i, k = [], 0, 0
        for end in ends:
            sides = []
            for ids, spans, at in ((ids_a, spans_a, i), (ids_b, spans_b, k)):
                to = at
                while to < len(spans) and spans[to][1] <= end:
                    to += 1
                sides.append((ids[at:to], to))
            (left, i), (right, k) = sides
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        per_doc.append((len(ids_a), len(ids_b), len(groups), links, digest))
        docs.update(set(links))
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    return [
        (n_a, n_b, groups, len(links), sum(docs[x] == most[x[0]] for x in links), sum(docs[x] for x in links), digest)
        for n_a, n_b, groups, links, digest in per_doc
    ]


@pytest.mark.parametrize("pairs_at_once", [8_000_000, 400])
def test_alignment_matches_brute_force(spark, pairs_at_once):
    texts = _odd_texts()
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long, pairs string").repartition(4)
    got = sorted(tuple(r) for r in align_tokens(docs, *FILES, pairs_at_once).collect())
    want = [(i, *row) for i, row in enumerate(_expected(texts))]
    assert got == want
    assert sum(row[1] == 0 for row in want) >= 3 and sum(row[3] for row in want) > 1000


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, *FILES).count() == 0
