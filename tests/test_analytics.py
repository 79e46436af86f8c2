"""Analytic queries checked against brute-force computations on collected rows."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dosetrail.functions.parse import clean_text, parse_datetime, parse_number
from dosetrail.plans import malfunctions, production
from dosetrail.plans.typed import typed_malfunction_events
from dosetrail.plans.zone import LogZone


@pytest.fixture(scope="module")
def zone(spark, sf001):
    return LogZone.from_tables(spark, sf001)


def test_parsers(spark):
    df = spark.createDataFrame(
        [("04.03.2024 05:09:16", "35,5", "  Druck̈  zu   hoch "),
         ("2024-03-04 05:09:16", "12.0", "Drück zu hoch"),
         ("31.02.2024 00:00:00", "1e5", ""),
         ("4.3.2024 5:09:16", "x", "a\tb")],
        "t string, n string, s string",
    )
    out = df.select(parse_datetime("t").alias("t"), parse_number("n").alias("n"), clean_text("s").alias("s")).collect()
    assert str(out[0].t) == "2024-03-04 05:09:16" and out[0].n == 35.5
    assert out[1].t == out[0].t and out[1].n == 12.0
    assert out[2].t is None and out[2].n is None and out[3].t is None
    assert out[0].s == unicodedata.normalize("NFC", "Druck̈ zu hoch") and out[3].s == "a b"


def test_cascades_are_components(zone):
    ev = typed_malfunction_events(zone).where(
        (F.col("message_type") == "fault") & F.col("event_time").isNotNull()
    ).select("line_number", "doser_number", "message_number", "event_time").distinct().collect()
    by_line = defaultdict(list)
    for r in ev:
        by_line[r.line_number].append(r)
    want = set()
    for line, nodes in by_line.items():
        parent = list(range(len(nodes)))

        def find(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i in range(len(nodes)):
            for j in range(i + 1, len(nodes)):
                if abs((nodes[i].event_time - nodes[j].event_time).total_seconds()) <= 120:
                    parent[find(i)] = find(j)
        groups = defaultdict(list)
        for i, n in enumerate(nodes):
            groups[find(i)].append(n)
        for g in groups.values():
            if len(g) >= 2:
                times = [n.event_time for n in g]
                want.add((line, min(times), max(times), len(g), len({n.doser_number for n in g})))
    got = {tuple(r) for r in malfunctions.fault_cascade_components(zone).collect()}
    assert got == want


def test_quantiles_within_rank_band(zone):
    dev = defaultdict(list)
    for r in production.seam_volume_deviation(zone).select("line_number", "deviation").collect():
        dev[r.line_number].append(r.deviation)
    for r in production.approx_seam_deviation_quantiles(zone).collect():
        vals = sorted(dev[r.line_number])
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < est for v in vals) / len(vals)
            hi = sum(v <= est for v in vals) / len(vals)
            assert lo - 0.01 <= q <= hi + 0.01


def test_heavy_hitters_exact(zone):
    texts = [r.t for r in typed_malfunction_events(zone).select(F.lower("message_text").alias("t")).collect()]
    n = len(texts)
    counts = Counter(texts)
    got = {r.text: r.est_count for r in malfunctions.approx_heavy_hitter_messages(zone).collect()}
    assert set(got) == {t for t, c in counts.items() if c > 0.02 * n}
    assert all(got[t] == counts[t] for t in got)


def test_sample_is_reproducible(zone):
    a = sorted(map(tuple, production.seam_sample_per_line(zone).collect()))
    b = sorted(map(tuple, production.seam_sample_per_line(zone).collect()))
    assert a == b
    total = zone.seam_table().count()
    assert abs(len(a) - 0.01 * total) <= 4 * (0.01 * 0.99 * total) ** 0.5


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = LogZone.from_tables(spark, sf001)
    spread = LogZone(base.lines.repartition(7), base.files.repartition(3))
    for fn in (lambda z: z.seam_table(), lambda z: z.malfunction_table(), production.rolling_nok_rate):
        assert Counter(map(tuple, fn(base).collect())) == Counter(map(tuple, fn(spread).collect()))


def test_sessions_do_not_depend_on_slices(zone):
    from dosetrail.operators.sessions import gap_sessions

    f = malfunctions.faults(zone).select("line_number", "doser_number", "event_time")
    keys = ["line_number", "doser_number"]
    for gap in (60, 900):
        fine = gap_sessions(f, keys, "event_time", gap, slices=50)
        whole = gap_sessions(f, keys, "event_time", gap, slices=1)
        assert Counter(map(tuple, fine.collect())) == Counter(map(tuple, whole.collect()))
