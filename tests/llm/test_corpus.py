"""Corpus operators against brute force, exact round trips and planted cases. All texts are made up."""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import random
import re

import numpy as np
import pytest

from dosetrail.llm import pitman_yor, repeats
from dosetrail.llm.decontamination import contaminated
from dosetrail.llm.license_scan import license_notices, patience
from dosetrail.llm.license_texts import TEMPLATES
from dosetrail.llm.near_texts import near_duplicate_texts
from dosetrail.llm.near_vectors import near_duplicate_vectors
from dosetrail.llm.packing import pack, tokenize
from dosetrail.llm.pitman_yor import fit_language_model, score_texts
from dosetrail.llm.tool_calls import link_tool_calls
from dosetrail.llm.toxic_spans import fit_toxicity, score_toxicity
from dosetrail.llm.warc import page_records, read_archives, salvage, with_revisits, write_archives

WORDS = ["ba", "do", "ki", "lu", "mé", "no", "pa", "ru", "si", "tö"]


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, a shared passage, and odd rows; clashing extra columns."""
    passage = _text(1, 90)
    texts = [_text(i, 120) for i in range(2, 12)]
    texts += [texts[0], texts[0] + " end", f"{texts[3]} {passage}", f"{passage} {texts[4]}", "a" * 900, None, "", " \n", "one", "one"]
    texts.append(_text(50, 9000))
    return spark.createDataFrame(
        [(i, t, 1, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, n long, score string, block string"
    )


def _rows(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    near = base[rng.integers(0, 20, 150)] + rng.standard_normal((150, 16)) * 0.25
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), [0.0] * 16, None, [float("nan")] * 16, [None] * 16, []]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(rows, "vec_id", "embedding").collect()}
    units = np.array(vectors[:211]) / np.linalg.norm(vectors[:211], axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert len(got) == len(vectors) and links.sum() > 100
    assert [got[i]["n_links"] for i in range(211)] == links.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(211, len(vectors)))
    assert near_duplicate_vectors(rows.limit(0), "vec_id", "embedding").count() == 0


@pytest.mark.parametrize("words", [2, 5])
def test_near_texts_match_brute_force(docs, words):
    got, sets = _rows(near_duplicate_texts(docs, words)), {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicate_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2000, 1])
def test_repeats_match_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_CONTEXTS", block)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    seen: dict[bytes, int] = {}
    for t in texts.values():
        for i in range(len(t) - 399):
            seen[t[i : i + 400]] = seen.get(t[i : i + 400], 0) + 1
    got = _rows(repeats.remove_repeats(docs, 400))
    for k, t in texts.items():
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert (got[k]["n_removed"], got[k]["kept_sha256"]) == (gone.sum(), hashlib.sha256(kept).hexdigest())
    assert got[12]["n_removed"] > 400


def test_repeats_are_removed_to_their_last_byte(spark):
    a, b, c = (word * 20 for word in ("940 a", "ab1213 ", "ab1460 "))
    texts = [
        "yyy" + a[1:70] + "xyy0.1921", "xyx" + a[:82] + "xyx0.5894", "zyz" + a[1:62] + "yxx0.3301",
        "zyy" + b[3:74] + "yxy0.8241", "zzz" + b[:74] + "xyy0.7685", "xzy" + b[3:65] + "xyx0.3731",
        "xzx" + c[3:50] + "xyx0.3660", "xyx" + c[6:83] + "xyy0.6616", "yyz" + c[5:56] + "xxx0.2778",
    ]
    seen = [t[i : i + 40] for t in texts for i in range(len(t) - 39)]
    gone = [len({i + k for i in range(len(t) - 39) if seen.count(t[i : i + 40]) > 1 for k in range(40)}) for t in texts]
    got = _rows(repeats.remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), 40))
    assert [got[i]["n_removed"] for i in range(len(texts))] == gone


def test_benchmark_questions_are_found_with_other_figures(spark):
    item = "a train leaves the old station with Anna at 14 km per hour and comes back after 3 hours to the same place"
    other = item.replace("Anna", "Peter").replace("14", "99").replace("3 h", "7 h")
    rows = [(1, f"Well. {item}"), (2, f"so {other}, yes"), (3, "a train leaves the old station with Anna"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    got = _rows(contaminated(docs, items))
    assert {k: r["n_changed"] for k, r in got.items()} == {1: 0, 2: 3}
    assert contaminated(docs, items.limit(0)).count() == 0


def test_questions_that_share_a_template_or_a_text_are_all_found(spark):
    ask = "the old farmer sells {} sacks of grain and then buys {} young goats at the market in the valley"
    rows = [(i, ask.format(i + 2, i + 30)) for i in range(9)] + [(i, "one question that stands in the list again and again with all of its words") for i in (20, 21, 22, 23)]
    items = spark.createDataFrame(rows, "item_id long, text string")
    docs = spark.createDataFrame([(1, f"see {rows[4][1]}"), (2, f"see {rows[-1][1]}")], "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["n_changed"] for r in contaminated(docs, items).collect()}
    assert got == {(1, i): 2 * (i != 4) for i in range(9)} | {(2, i): 0 for i in (20, 21, 22, 23)}


def test_questions_full_of_figures_are_found_at_every_place(spark):
    item = "If Tom runs 12 km in 3 hours and 8 km in 2 hours, how far does he run?"
    figures = "Add 12 km 14 km 3 km 5 km and 99 km 7 km"
    items = spark.createDataFrame([(1, item), (2, figures)], "item_id long, text string")
    texts = ["so " * i + "it is. " + x for x in (item, item.replace("12", "15"), figures) for i in range(6)]
    docs = spark.createDataFrame([*enumerate(texts), (18, figures.replace("9", "6"))], "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["n_changed"] for r in contaminated(docs, items).collect()}
    assert set(got) == {(i, 1 + i // 12) for i in range(18)}


def test_questions_are_found_whatever_their_capitals(spark):
    question = "The train of Anna leaves the station of Berlin at 7 and meets the train of Peter after 12 km near Potsdam."
    other = "the train of her brother leaves the old station every day and meets nobody on its long way to the coast"
    texts = [question, question.lower(), question.upper(), f"before that {question.lower()} and after", other, None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = contaminated(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_changed"]) for r in got) == [(0, 0), (1, 0), (2, 0), (3, 0)]


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(tokenize(docs, file, 2), 1024).toPandas()
    whole = {k: b"".join(g.sort_values("start").ids) for k, g in pieces.groupby("doc_id")}
    encode = Tokenizer.from_file(file).encode
    for r in docs.collect():
        ids = [*encode(r["text"] or "", add_special_tokens=False).ids, 2]
        assert whole[r["doc_id"]] == np.array(ids, "<u4").tobytes()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    groups = ordered.groupby("sequence_id").length
    assert (groups.cumsum() - ordered.length == ordered.offset).all()
    assert all(n <= 1024 and n & (n - 1) == 0 for n in groups.sum())


def test_archives_round_trip_and_salvage(spark, tmp_path):
    html = ["<p>" + "é" * 200, "<p>" + "é" * 200, "short", "short", None, "WARC/1.1\r\n" * 30]
    pages = spark.createDataFrame([(i, f"http://a b/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(with_revisits(pages, "page_id", "html"), str(tmp_path / "w"), "page_id", "url")
    got = {r["page_id"]: r for r in page_records(read_archives(spark, str(tmp_path / "w"))).collect()}
    for i, h in enumerate(html):
        body = (h or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
    assert [got[i]["refers_to"] for i in range(6)] == [None, 0, None, None, None, None]

    # Records damaged on purpose: one byte of the second is changed.
    record = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{}>\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    members = [gzip.compress(record.format(i).encode()) for i in range(3)]
    broken = bytearray(members[1])
    broken[-6] ^= 1
    found = list(salvage(members[0] + bytes(broken) + members[2]))
    assert [r.get("record_id") for r in found] == ["urn:x:0", None, "urn:x:2"]
    assert found[1]["start"] == len(members[0]) and found[1]["length"] == len(broken)
    plain = [record.format(i) for i in range(3)]
    found = list(salvage((plain[0] + plain[1].replace("4", "9") + plain[2] + "cut").encode()))
    assert [r.get("record_id") for r in found] == ["urn:x:0", None, "urn:x:2", None]


def test_sound_records_of_a_damaged_member_are_kept():
    # Records damaged on purpose: a wrong length, a flipped bit near the end, and a missing end.
    head = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{}>\r\nWARC-Payload-Digest: sha256:{}\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    bodies = [_text(i, 300) for i in range(3)]
    bodies = [b.encode("ascii", "ignore").decode() for b in bodies]
    records = [head.format(i, hashlib.sha256(b.encode()).hexdigest(), len(b), b) for i, b in enumerate(bodies)]
    wrong = gzip.compress((records[0] + records[1].replace("Length: ", "Length: 9") + records[2]).encode())
    assert [r.get("record_id") for r in salvage(wrong)] == ["urn:x:0", None, "urn:x:2"]
    whole = gzip.compress("".join(records).encode())
    flipped = bytearray(whole)
    flipped[-40] ^= 16
    for damaged in (bytes(flipped), whole[:-40]):
        found = list(salvage(damaged + gzip.compress(records[2].encode())))
        assert [r.get("record_id") for r in found] == ["urn:x:0", "urn:x:1", None, "urn:x:2"]
        assert found[2]["length"] == len(damaged)


def test_licence_notices(spark, docs):
    mit = TEMPLATES[6][1].replace("free of charge", "at no charge")
    rows = spark.createDataFrame([(1, f"é {mit} more"), (2, "the licence of words"), (3, None)], "doc_id long, text string")
    got = license_notices(rows, TEMPLATES).collect()
    assert [(r["doc_id"], r["license"]) for r in got] == [(1, "MIT")]
    assert got[0]["start"] == 2 and 0.9 < got[0]["coverage"] < 1
    assert patience(list("xabcy"), list("abzc")) == [(1, 0), (2, 1), (3, 3)]
    assert license_notices(docs, TEMPLATES).count() == 0


def test_repeated_licence_notices_are_all_found(spark):
    mit, short = TEMPLATES[6][1], TEMPLATES[0][1]
    texts = [" ".join([x] * n) for x in (mit, short) for n in (1, 2, 3)]
    texts += [f"{mit} Copyright 2020 Some One {mit.replace('free of charge', 'at no charge')}", f"{mit[: len(mit) // 2]} {mit}"]
    got = license_notices(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), TEMPLATES).collect()
    assert [[r["license"] for r in got if r["doc_id"] == i] for i in range(8)] == [["MIT"] * n for n in (1, 2, 3, 1, 2, 3, 2, 1)]
    assert all(r["coverage"] > 0.9 for r in got)


def test_licences_with_much_wording_in_common_are_told_apart(spark):
    long = [(name, text) for name, text in TEMPLATES if len(text) > 150]
    got = license_notices(spark.createDataFrame([(i, f"Notice. {t} End.") for i, (_, t) in enumerate(long)], "doc_id long, text string"), TEMPLATES)
    assert sorted((r["doc_id"], r["license"]) for r in got.collect()) == [(i, name) for i, (name, _) in enumerate(long)]
    assert {"BSD-2-Clause", "BSD-3-Clause", "LGPL-3.0-or-later", "AGPL-3.0-or-later", "MPL-2.0"} <= {name for name, _ in long}


def test_short_licence_notices_are_found_and_told_apart(spark):
    gpl = "This work is licensed under the GNU {}General Public License, version {}."
    texts = {
        "Released under MIT License.": ["MIT"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], gpl.format("", 3): ["GPL-3.0"],
        "Licensed under CC BY 4.0.": [], gpl.format("", 2): [], gpl.format("Lesser ", 3): [], "Released under the BSD License.": [],
        "She worked under the dean at MIT and got a license.": [], TEMPLATES[9][1].replace("http:", "https:"): ["Apache-2.0"],
    }
    got = license_notices(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), TEMPLATES).collect()
    assert [[r["license"] for r in got if r["doc_id"] == i] for i in range(len(texts))] == [*texts.values()]


def test_language_model_is_a_distribution_and_beats_word_counts(spark, docs):
    model = fit_language_model(docs.where("doc_id < 8"))
    np.testing.assert_allclose((10**model.predictive).sum(axis=1), 1)
    got = _rows(score_texts(docs.drop("score"), model))
    assert len(got) == docs.count() and got[15]["n_tokens"] == got[16]["n_tokens"] == 1
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())
    assert score_texts(docs, fit_language_model(docs.limit(0))).count() == len(got)


def test_language_model_learns_pairs_of_rare_words(spark):
    texts = [f"left{i} right{i} and left{i + 1} right{i + 1}" for i in range(2000)]
    model = fit_language_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = [(i, f"left{i} right{i + 10 * (i % 2)}") for i in range(200, 400)]
    got = _rows(score_texts(spark.createDataFrame(asked, "doc_id long, text string"), model))
    paired, apart = (np.array([got[i]["score"] for i in range(at, 400, 2)]) for at in (200, 201))
    assert np.median(paired) > np.median(apart) + 1


def test_scores_do_not_depend_on_how_pairs_are_dealt(spark, docs, monkeypatch):
    def scores():
        model = fit_language_model(docs.where("doc_id < 16"))
        return np.array([r["score"] for _, r in sorted(_rows(score_texts(docs.drop("score"), model)).items())]), model

    whole, _ = scores()
    for name, size in (("HEAD", 100), ("BUCKET_TOKENS", 500), ("SPLIT_TOKENS", 5)):
        monkeypatch.setattr(pitman_yor, name, size)
    dealt, model = scores()
    assert model.buckets > 3 and model.parts.max() > 1 and len(model.head) < model.n_types
    np.testing.assert_allclose(dealt, whole, rtol=0.03)


def test_what_follows_a_word_adds_up_to_one(spark, docs):
    model = fit_language_model(docs.where("doc_id < 16"))
    rare, blocks = pitman_yor._other_scores(model), model.pairs.toArrow()
    pairs = pitman_yor._Pairs(blocks, 0, model, rare)
    context, word, _ = map(np.concatenate, zip(*map(pitman_yor._unpacked, blocks.to_pylist()), strict=True))
    ending = np.concatenate([pitman_yor._unpacked(b)[2] for b in blocks.to_pylist()])
    dish = pitman_yor._find(model.dishes, model.head, pitman_yor.DISHES)
    assert (dish == pitman_yor.DISHES).any()
    for i in range(0, len(word), 500):
        parent = 10 ** (model.predictive[ending[i], dish] + rare)
        new = 10 ** (model.predictive[ending[i], -1] + model.rare_scores(np.zeros(1))[0])
        left, share = pairs.look_up(np.full(len(dish), context[i]), model.head)
        assert np.sum(parent * 10 ** (left + share)) + new * 10 ** left[0] == pytest.approx(1)


def test_toxic_words_are_tagged_and_clean_texts_left_alone(spark):
    rows = [(i, _text(i, 40) + (" grobian flegel " if i % 4 == 0 else " ") + _text(-i, 20)) for i in range(1, 241)]
    docs = spark.createDataFrame([*rows, (0, None), (-1, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 161)] + [(5000, None)], "doc_id long, toxic int")
    got = _rows(score_toxicity(docs, fit_toxicity(docs, labels)))
    right = [(got[i]["toxicity"] >= 0.5) == (i % 4 == 0) for i in range(161, 241)]
    assert np.mean(right) > 0.95 and got[0]["toxicity"] < 0.5
    spans = [got[200]["text"][s["start"] : s["end"]] for s in got[200]["toxic_spans"]]
    assert "grobian" in spans and "flegel" in spans
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).where("toxicity > 0.5").count() == 0


def test_tool_calls_are_linked_in_order(spark):
    use = '{"q": {"$result": "%s"}}'
    calls = [
        (1, 1, "a", "find", '{"q": "x", "n": 2}'), (1, 1, "a", "find", '{"q": "x", "n": 2}'), (1, 2, "b", "find", use % "a"),
        (1, 3, "c", "find", use % "gone"), (1, 4, "d", "find", use % "d"), (1, 5, "e", "other", "no json"), (2, 1, None, "find", "{}"),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "a", '{"z":1,"y":2}'), (1, "b", "text")], "conv_id long, call_id string, content string")
    schema = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer", "maximum": 1}}}}
    got = {r["call_id"]: r for r in link_tool_calls(calls, results, schema).collect()}
    assert {k: r["depth"] for k, r in got.items()} == {"a": 0, "b": 1, "c": None, "d": None, "e": 0}
    assert got["a"]["problems"] == ["$.n is out of range"] and got["b"]["problems"] == []
    assert got["c"]["problems"] == ["no result", "waits for a missing call"] and got["d"]["problems"][-1] == "waits for itself"
    assert got["a"]["json"] == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":{"y":2,"z":1}}'
    assert json.loads(got["e"]["json"])["arguments"] == "no json"


def test_repeated_calls_and_results_without_a_call_are_reported(spark):
    # Calls and results are made up for the test.
    calls = [(1, 1, "a", "find", "{}"), (1, 2, "a", "find", '{"q":1}'), (1, 3, "b", "find", "{}"), (1, 3, "b", "find", "{}")]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string")
    results = [(1, "a", "x"), (1, "b", "x"), (1, "b", "y"), (1, "b", "y"), (1, "gone", "z"), (1, None, "v"), (1, None, "w")]
    results = spark.createDataFrame(results, "conv_id long, call_id string, content string")
    rows = link_tool_calls(calls, results, {"find": {}}).collect()
    got = sorted((r["call_id"] or "", r["turn"] or 0, r["depth"], r["problems"], json.loads(r["json"]).get("result")) for r in rows)
    assert got == [
        ("", 0, None, ["no call"], "v"), ("", 0, None, ["no call"], "w"),
        ("a", 1, 0, ["repeated call id"], "x"), ("a", 2, None, ["repeated call id"], None),
        ("b", 0, None, ["repeated result"], "y"), ("b", 3, 0, ["repeated result"], "x"), ("gone", 0, None, ["no call"], "z"),
    ]


def test_arguments_are_checked_by_every_rule_of_their_schema(spark):
    # Calls are made up for the test.
    rules = {
        "a": {"type": ["string", "null"], "maxLength": 2, "pattern": "^x"}, "b": {"type": "array", "minItems": 1, "items": {"type": "integer"}},
        "c": {"enum": [1, "y"]}, "d": {"type": "number", "exclusiveMinimum": 0},
    }
    cases = {
        '{"a":null,"b":[1.0],"c":1.0,"d":0.5}': [], '{"a":"xyz"}': ["$.a has a wrong length"], '{"a":"y"}': ["$.a does not match its pattern"],
        '{"a":1}': ["$.a is not of type string or null"], '{"b":[]}': ["$.b has a wrong number of items"],
        '{"b":[1.5,true]}': ["$.b[0] is not of type integer", "$.b[1] is not of type integer"], '{"c":true}': ["$.c is not an allowed value"],
        '{"d":0}': ["$.d is out of range"], '{"d":NaN}': ["arguments are not JSON"], '{"d":1e999}': ["arguments are not JSON"],
    }
    calls = [(1, i, str(i), "f", text) for i, text in enumerate(cases)]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, str(i), "-Infinity") for i in range(len(cases))], "conv_id long, call_id string, content string")
    got = {r["turn"]: r for r in link_tool_calls(calls, results, {"f": {"type": "object", "properties": rules}}).collect()}
    assert [got[i]["problems"] for i in range(len(cases))] == [*cases.values()]
    assert got[0]["json"] == '{"arguments":{"a":null,"b":[1],"c":1,"d":0.5},"id":"0","name":"f","result":"-Infinity"}'
    with pytest.raises(ValueError, match="oneOf"):
        link_tool_calls(calls, results, {"f": {"properties": {"q": {"oneOf": []}}}})
