"""Language by compression, on texts made of invented words."""

from __future__ import annotations

import random

import pytest

from dosetrail.llm.compression_language import classify_languages, fit_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "ein", "ver"], "cc": ["éla", "oux", "ê", "tion"]}


def _text(lang: str, seed: int, words: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def samples(spark):
    rows = [(_text(lang, i, 80), lang) for lang in SYLLABLES for i in range(60)]
    rows += [(rows[0][0], "aa")] * 50 + [(None, "aa"), ("", "bb"), ("123 !", "dd"), ("kalo", None)]
    return fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample_bytes=20_000)


def test_held_out_texts(spark, samples):
    assert samples.languages == ("aa", "bb", "cc") and max(map(len, samples.samples)) <= 20_000
    rows = [(1000 * k + i, lang, _text(lang, 1000 + i, 5 + i * 9), 0.5) for k, lang in enumerate(SYLLABLES) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, margin double")
    got = classify_languages(docs, samples).collect()
    assert sum(r["language"] == r["lang"] for r in got) >= 0.98 * len(rows)
    assert all(0 <= r["certainty"] <= 1 and r["margin"] >= 0 for r in got)


def test_odd_texts(spark, samples):
    texts = [None, "", " \n", "12 + 3 = 15", "́", "KALO! MITU, 17 kalo mitu loka", _text("bb", 1, 60_000), "tion", "tion"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in classify_languages(docs, samples).collect()}
    assert [got[i]["language"] for i in range(7)] == ["und"] * 5 + ["aa", "bb"]
    assert all(got[i]["certainty"] == 0 and not got[i]["accepted"] for i in range(5))
    assert got[7]["language"] == got[8]["language"] and got[6]["accepted"]


def test_mixed_text_is_not_accepted(spark, samples):
    mixed = " ".join(_text(lang, 7, 300) for lang in ("aa", "bb", "aa", "bb"))
    docs = spark.createDataFrame([(0, mixed), (1, _text("aa", 9, 300))], "doc_id long, text string")
    margins = {r["doc_id"]: r["margin"] for r in classify_languages(docs, samples).collect()}
    clear = (margins[0] + margins[1]) / 2
    accepted = {r["doc_id"]: r["accepted"] for r in classify_languages(docs, samples, min_margin=clear).collect()}
    assert accepted == {0: False, 1: True}


def test_nothing_learned(spark):
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "kalo")], "doc_id long, text string")
    assert [r["language"] for r in classify_languages(docs, nothing).collect()] == ["und"]
    assert classify_languages(docs.limit(0), nothing).count() == 0


def test_too_many_languages(spark):
    rows = spark.createDataFrame([("text", f"l{i}") for i in range(5)], "text string, lang string")
    with pytest.raises(ValueError, match="more than 4"):
        fit_languages(rows, max_languages=4)
