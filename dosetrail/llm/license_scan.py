"""Find licence texts in documents by patience alignment.

A text and a template are anchored on the words that occur once in each; the longest run of anchors
in the same order is kept, and the gaps between anchors are aligned in the same way. The share of
the template's words that find their place is its coverage. Each copy of a notice is aligned by itself.

A notice may lack a few words, so of any larger number of the template's words it has one at least.
Only stretches around such words are aligned. Versions and the names of licences must find their place,
whatever the coverage: they tell licences apart that are otherwise worded alike.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.llm.arrays import _LOWER, hash_spans, slices, utf8, word_spans

#: Words that make another licence of one with the same wording.
VARIANTS = "gnu lesser affero attribution noncommercial non-commercial sharealike share-alike noderivatives noderivs".split()


def license_notices(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per notice found: ``id_col``, license, template (its index), coverage, start, end.

    start and end are characters of the text. Where stretches of several templates overlap, the one
    with the most aligned words is given, then the one with the lower index. Words are compared
    without case and without punctuation at their edges; templates of fewer than three words are
    never found. Unless three words in a row agree, the aligned words must also make up
    ``min_coverage`` of the stretch they stand in. Null and empty texts have no notices.
    """
    names = [name for name, _ in templates]
    known = [_Template.of(name, text, min_coverage) for name, text in templates]
    every = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t.signs for t in known)]))
    variants = set(_words(pa.array([" ".join(VARIANTS)]))[0].tolist())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, starts, ends, first, letters, offsets = _words(batch.column("text"))
            at = np.minimum(np.searchsorted(every, words), max(len(every) - 1, 0))
            hits = np.flatnonzero(every[at] == words) if len(every) else np.zeros(0, int)
            bounds = np.searchsorted(hits, first)
            out = []
            for i in np.flatnonzero(np.diff(bounds)):
                own = hits[bounds[i] : bounds[i + 1]]
                for k, coverage, begin, end in _notices(words, own, first[i], first[i + 1], known, variants, min_coverage):
                    base = letters[offsets[i]]
                    out.append((int(i), names[k], k, coverage, int(letters[starts[begin]] - base), int(letters[ends[end]] - base)))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = (pa.string(), pa.int32(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(columns[0], pa.int64())), *map(pa.array, columns[1:], kinds)],
                names=["id", "license", "template", "coverage", "start", "end"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, license string, template int, coverage double, start int, end int"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def _words(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Word hashes, their starts and ends, each text's first word, letters before each byte, and offsets."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts, ends, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, first, letters, offsets
    plain = (data >= 128) | (data >= 97) & (data <= 122) | (data >= 48) & (data <= 57)
    # Drop punctuation at both edges of a word, as long as something is left.
    after = np.concatenate([np.where(plain, np.arange(len(data)), len(data)), [len(data)]])
    after = np.minimum.accumulate(after[::-1])[::-1]
    before = np.maximum.accumulate(np.where(plain, np.arange(len(data)), -1))
    low, high = after[starts], before[ends - 1] + 1
    good = low < high
    low, high = np.where(good & (low < ends), low, starts), np.where(good & (high > starts), high, ends)
    return hash_spans(data, low, high - low), low, high, first, letters, offsets


@dataclass
class _Template:
    """A template's words, the fewest a notice has, words of which it has one, and places it must have."""

    words: list[int]
    least: int
    signs: np.ndarray
    needed: set[int]

    @classmethod
    def of(cls, name: str, text: str, min_coverage: float) -> _Template:
        hashes, starts, ends, *_ = _words(pa.array([text], pa.string()))
        spelled = [text.encode()[a:b].decode().lower() for a, b in zip(starts, ends, strict=True)]
        least = math.ceil(min_coverage * len(spelled) - 1e-9)
        # Long words are rare ones.
        longest = sorted(dict(zip(hashes.tolist(), spelled, strict=True)).items(), key=lambda x: (-len(x[1]), x[1]))
        signs = [h for h, _ in longest[: len(spelled) - least + 1]] if len(spelled) > 2 else []
        parts = {*name.lower().split("-"), *VARIANTS}
        needed = {j for j, w in enumerate(spelled) if re.fullmatch(r"v?\d+(\.\d+)*", w) or w in parts or parts.issuperset(w.split("-"))}
        return cls(hashes.tolist(), least, np.array(signs, np.uint64), needed)


def _notices(words, hits, first, last, known, variants, min_coverage) -> list[tuple[int, float, int, int]]:
    """Template, coverage, first and last word of the notices of one document, without overlaps."""
    found = []
    for k, template in enumerate(known):
        own, n = hits[np.isin(words[hits], template.signs)], len(template.words)
        if not len(own):
            continue
        for part in np.split(own, np.flatnonzero(np.diff(own) > 2 * n) + 1):
            low, high = max(first, part[0] - 2 * n), min(last, part[-1] + 2 * n + 1)
            text, distinct = words[low:high].tolist(), set(template.words)
            if len(distinct.intersection(text)) < len(distinct) - (n - template.least):
                continue
            for begin, end in copies(text, template.words, template.least):
                pairs = patience(text[begin:end], template.words)
                if len(pairs) >= template.least and _is_notice(text[begin:end], pairs, template, variants, min_coverage):
                    at = int(low + begin)
                    found.append((-len(pairs), k, len(pairs) / n, at + pairs[0][0], at + pairs[-1][0]))
    kept: list[tuple[int, float, int, int]] = []
    for _, k, coverage, begin, end in sorted(found):
        if all(end < b or begin > e for _, _, b, e in kept):
            kept.append((k, coverage, begin, end))
    return sorted(kept, key=lambda x: x[2])


def _is_notice(text: list, pairs: list[tuple[int, int]], template: _Template, variants: set, min_coverage: float) -> bool:
    """Whether the aligned words stand close together and are those of this very licence."""
    begin, end = pairs[0][0], pairs[-1][0] + 1
    in_a_row = any(c[0] - a[0] == c[1] - a[1] == 2 for a, c in zip(pairs, pairs[2:], strict=False))
    if not in_a_row and len(pairs) < min_coverage * (end - begin):
        return False
    added = set(range(begin, end)).difference(i for i, _ in pairs)
    return template.needed.issubset(j for _, j in pairs) and not any(text[i] in variants for i in added)


def copies(text: list, template: list, least: float) -> Iterator[tuple[int, int]]:
    """Where each copy of the template begins and ends that has ``least`` of its words in their order.

    For every length of the template's beginning the best alignment so far is kept, as one number of
    its worth and its start. A later start is worth a little, so that no copy takes words of another.
    """
    n, unit = len(template), 1 << 31
    places: dict = {}
    for j, w in enumerate(template):
        places.setdefault(w, []).append(j)
    places = {w: np.array(js) for w, js in places.items()}
    t = begin = end = most = 0
    best = np.full(n + 1, -1)
    while t < len(text) or most >= least:
        if most >= least and (t == len(text) or most == n or t - end > n - most):
            yield begin, end
            t, most, best = end, 0, np.full(n + 1, -1)
            continue
        at = places.get(text[t])
        t += 1
        if at is None:
            continue
        best = np.maximum(best, 2 * (t - 1) * unit + t - 1)
        best[at + 1] = np.maximum(best[at + 1], best[at] + n * unit)
        best = np.maximum.accumulate(best)
        worth, start = divmod(int(best[-1]), unit)
        if (worth - 2 * start) // n > most:
            most, begin, end = (worth - 2 * start) // n, start, t


def patience(text: list, template: list) -> list[tuple[int, int]]:
    """Aligned positions (text, template), rising in both, of equal words."""
    out, stack = [], [(0, len(text), 0, len(template))]
    while stack:
        a, b, c, d = stack.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a >= b or c >= d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {w: j for j, w in enumerate(template[c:d], c) if in_template[w] == 1}
        anchors = _rising([(i, place[w]) for i, w in enumerate(text[a:b], a) if in_text[w] == 1 and w in place])
        for i, j in anchors:
            out.append((i, j))
            stack.append((a, i, c, j))
            a, c = i + 1, j + 1
        if anchors:
            stack.append((a, b, c, d))
    return sorted(out)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second positions rise."""
    tops: list[int] = []
    piles: list[int] = []
    below = []
    for k, (_, j) in enumerate(pairs):
        at = bisect.bisect_left(tops, j)
        below.append(piles[at - 1] if at else -1)
        tops[at : at + 1], piles[at : at + 1] = [j], [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = below[k]
    return out[::-1]
