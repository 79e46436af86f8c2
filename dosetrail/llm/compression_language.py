"""Tell the language of a text by how well it compresses with a sample of each language at hand.

Each language has a zstandard dictionary of raw text. A text is cut into pieces of similar size, every piece
is compressed with every dictionary, and the language with the smallest total wins. Only letters count:
they are lower-cased, and everything between words becomes one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Up to so many bytes of letters, a text is searched thoroughly for matches.
SHORT = 1000


@dataclass(frozen=True)
class LanguageSamples:
    """A sample of text per language, in the order of the languages' names."""

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]


def letters_of(text: Column) -> Column:
    """The words of a text in lower case, with single spaces between them; null without letters."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(words.rlike(r"\p{L}"), words)


def fit_languages(labelled: DataFrame, sample_bytes: int = 100_000, max_languages: int = 300) -> LanguageSamples:
    """Samples from ``labelled`` (text, lang), for ``classify_languages``.

    A language's sample has at most ``sample_bytes``: passages of up to 1,000 letters from texts chosen by
    hash over all its texts, equal passages once. Rows without a language or without letters teach nothing.
    More than ``max_languages`` languages are an error, as every text is held against all of them.
    """
    passage = 1000
    rows = labelled.where(F.col("lang").isNotNull()).select(F.col("lang").cast("string"), F.col("text").cast("string"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    sizes = rows.groupBy("lang").agg(F.sum(F.least(F.length("text"), F.lit(passage))).alias("size"))
    known = {r["lang"]: r["size"] for r in sizes.where("size > 0").limit(max_languages + 1).collect()}
    if len(known) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    # Twice the text that fits, so that copies and markup leave enough.
    shares = {lang: min(1.0, 2 * sample_bytes / size) for lang, size in known.items()}
    if not shares:
        return LanguageSamples((), ())
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    start = (F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - passage, F.lit(0)) + 1) + 1).cast("int")
    passages = rows.where(draw < share).select("lang", letters_of(F.substr("text", start, F.lit(passage))).alias("passage"))
    texts: dict[str, list[str]] = {}
    for row in passages.where("passage IS NOT NULL").distinct().orderBy(F.xxhash64("passage"), "passage").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["passage"])
    languages = tuple(sorted(texts))
    return LanguageSamples(languages, tuple(" ".join(texts[x]).encode()[:sample_bytes] for x in languages))


def classify_languages(docs: DataFrame, samples: LanguageSamples, min_margin: float = 0.02, piece_bytes: int = 4000) -> DataFrame:
    """``docs`` without text, with language, margin, accepted and certainty.

    language is the one whose dictionary leaves the whole text smallest, the first by name where several do.
    margin is the share of bytes that the next best language needs more; accepted is false where it is below
    ``min_margin``. certainty is the language's probability if each saved bit halves the odds of the others,
    for a piece of average size. A text that is null or has no letter, and any text when no language was
    learned, gives ``und`` with margin 0, certainty 0 and accepted false.
    """
    added = ("language", "margin", "accepted", "certainty")
    carried = [c for c in docs.columns if c != "text" and c not in added]
    rows = docs.select(*carried, letters_of(F.col("text").cast("string")).alias("_letters"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(samples, True), _compressors(samples, False)
        for batch in batches:
            found = [_sizes(text, *compressors, piece_bytes) for text in batch.column("_letters").to_pylist()]
            sizes = np.array(found, float).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *_decisions(sizes, samples.languages, min_margin)], names=[*batch.schema.names[:-1], *added]
            )

    return rows.mapInArrow(classify, f"{schema}, language string, margin double, accepted boolean, certainty double")


def _compressors(samples: LanguageSamples, thorough: bool) -> list:
    """A compressor per language; a thorough one finds matches in short texts that the other misses."""
    import zstandard

    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2 if thorough else zstandard.STRATEGY_LAZY2, search_log=4, min_match=4, target_length=32,
        window_log=18, chain_log=17, hash_log=17, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    found = []
    for sample in samples.samples:
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=params)
        found.append(zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary))
    return found


def _sizes(letters: str | None, thorough: list, quick: list, piece_bytes: int) -> list[float]:
    """Compressed bytes of the whole text per language; nothing for a text without letters."""
    data = (letters or "").encode()
    n = max(1, round(len(data) / piece_bytes))
    cuts = [len(data) * i // n for i in range(n + 1)]
    pieces = [data[x:y] for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
    compressors = thorough if len(data) <= SHORT else quick
    return [sum(len(c.compress(p)) for p in pieces) if data else np.nan for c in compressors]


def _decisions(sizes: np.ndarray, languages: tuple[str, ...], min_margin: float) -> list[pa.Array]:
    if not languages:
        sizes = np.full((len(sizes), 1), np.nan)
    known = ~np.isnan(sizes[:, 0])
    sizes = np.where(known[:, None], sizes, 1.0)
    best = sizes.argmin(axis=1)
    least = sizes.min(axis=1)
    second = np.partition(sizes, 1, axis=1)[:, 1] if sizes.shape[1] > 1 else 2 * least
    margin = np.where(known, (second - least) / least, 0.0)
    certainty = np.where(known, 1 / np.exp2(-np.minimum(8 * (sizes - least[:, None]), 1000)).sum(axis=1), 0.0)
    names = np.where(known, np.array([*languages, UNKNOWN], object)[np.where(known, best, -1)], UNKNOWN)
    return [pa.array(names, pa.string()), pa.array(margin), pa.array(known & (margin >= min_margin)), pa.array(certainty)]
