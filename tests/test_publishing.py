"""Repair, export in several formats, and the stand-in log. All odd texts here are made up for the tests."""

import datetime as dt
import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.operators.repair import repair_events
from cadence.operators.synthetic import event_arrivals, numbered_by_activity, rank_softmax_weights
from cadence.plans import jobs
from cadence.sources.export import FORMATS, export_event_table
from cadence.sources.store import TableStore
from cadence.sources.tables import EVENT_SCHEMA, LANDED_EVENT_SCHEMA, landed_events, vocabulary
from compare import table_root

UTC = dt.timezone.utc
ODD_TEXTS = [
    None, "", " ", "  a ", '"', '""', "a,b", "\\", '\\"', "a\\", "a\nb", "\n", "\r", "\r\n", "a\r\nb", "\t", "\u200b",
    "\ufeffx", "null", "NULL", "\\N", "#x", "\x00", "é漢😀", "\u2028", "\x85", '{"a":1}', ' "a" ', '"a\n', "x" * 32,
]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, database="publishing_tests", root=str(tmp_path))


def test_text_copies_are_compressed(spark, store, tmp_path):
    events = spark.createDataFrame([(1, "A", None, "t", "x")], EVENT_SCHEMA)
    export_event_table(events, store, ("json", "csv"))
    for name in ("json", "csv"):
        files = list(tmp_path.rglob(f"events_{name}/part-*"))
        assert files and all(f.suffix == ".gz" for f in files)


def test_every_format_reads_back_unchanged_in_any_time_zone(spark, store):
    start = dt.datetime(2024, 3, 31, 0, 59, 59, 999_999, tzinfo=UTC)
    rows = [(i, t, start + dt.timedelta(microseconds=i), t, t) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "x", None, None, ""), (5, None, dt.datetime(1970, 1, 1, tzinfo=UTC), "", None)] * 2
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    zones = ("Asia/Kolkata", "America/New_York")
    exact = ["storage_format", "event_id", "cluid", F.unix_micros("tst"), "event_type", "se_action"]
    want = Counter(tuple(r) for r in events.withColumn("storage_format", F.lit("x")).select(*exact).collect())
    try:
        for written, read in (zones, zones[::-1]):
            spark.conf.set("spark.sql.session.timeZone", written)
            copies = export_event_table(events, store)
            spark.conf.set("spark.sql.session.timeZone", read)
            got = copies.select(*exact).collect()
            for name in FORMATS:
                assert Counter(("x", *r[1:]) for r in got if r[0] == name) == want, name
            assert copies.drop("storage_format").schema == events.schema
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def invisible(c):
    return c.isspace() and c not in "\x1c\x1d\x1e\x1f" or unicodedata.category(c) == "Cf"


def trimmed(text):
    kept = [i for i, c in enumerate(text) if not invisible(c)]
    return text[kept[0] : kept[-1] + 1] if kept else ""


def plainly_repaired(row, names):
    cluid, action = row.cluid, row.se_action
    if cluid is not None:
        digits = "".join(str(ord(c) - 0xFF10) if "０" <= c <= "９" else c for c in trimmed(cluid))
        cluid = digits if len(digits) == 8 and digits.isascii() and digits.isdigit() else cluid
    if action is not None and action not in names and trimmed(action).lower() in names:
        action = trimmed(action).lower()
    at = row.tst and row.tst.astimezone(UTC)
    reasons = [
        reason
        for reason, hit in {
            "cluid_missing": cluid is None,
            "tst_missing": at is None,
            "tst_outside_log": at is not None and at.year != 2024,
            "cluid_too_long": len(cluid or "") > 32,
            "event_type_too_long": len(row.event_type or "") > 64,
            "se_action_too_long": len(action or "") > 64,
        }.items()
        if hit
    ]
    return (row.event_id, cluid, row.tst, row.event_type, action, row.loaded_at), reasons


def test_repair_equals_a_plain_version(spark, store):
    root = table_root("odd")
    names = {r.name for r in vocabulary(spark, root).collect() if r.kind == "se_action"}
    at = dt.datetime(2024, 5, 5, tzinfo=UTC)
    ids = ["\u200b０１２３4567 ", "\u00a012345678\ufeff\n", "1234567", "12 345678", "١٢٣٤٥٦٧٨", "\x1c12345678", " " * 40, "1" * 33]
    actions = [" Session_Started\u200d", "SESSION_STARTED", "session started", "\u2003inbox_opened", "x" * 65, "", None]
    made_up = [(-i, c, at, "t", a, at) for i, (c, a) in enumerate([(c, a) for c in ids for a in actions], 1)]
    made_up.append((-99, None, None, "t" * 65, "y" * 70, at))
    landed = landed_events(spark, root).unionByName(spark.createDataFrame(made_up, LANDED_EVENT_SCHEMA))
    usable, unusable = repair_events(landed, vocabulary(spark, root))
    want = {r.event_id: plainly_repaired(r, names) for r in landed.collect()}
    got = usable.collect()
    assert Counter(map(tuple, got)) == Counter(row for row, reasons in want.values() if not reasons)
    aside = {r.event_id: (tuple(r)[:-1], list(r.reasons)) for r in unusable.collect()}
    assert aside == {i: found for i, found in want.items() if found[1]} and len(aside[-99][1]) == 4
    again, none = repair_events(usable, vocabulary(spark, root))
    assert Counter(again.collect()) == Counter(got) and none.isEmpty()


def test_standin_log_is_as_busy_as_the_real_one(spark, store):
    root = table_root("sf0.001")
    log = jobs.standin_log_build(spark, root, store).collect()
    known = landed_events(spark, root).where("cluid IS NOT NULL")
    counts = sorted((-r["count"], r.cluid) for r in known.groupBy("cluid").count().collect())
    total = -sum(n for n, _ in counts)
    share = {(r.kind, r.name): r.probability for r in rank_softmax_weights(vocabulary(spark, root)).collect()}

    def near(count, expected):
        return abs(count - expected) <= 6 * math.sqrt(expected) + 6

    by_customer = Counter(r.cluid for r in log)
    assert all(near(by_customer[f"{i:08d}"], -n) for i, (n, _) in enumerate(counts))
    assert set(by_customer) <= {f"{i:08d}" for i in range(len(counts))}
    for key, names in ((lambda r: r.event_type, "event_type"), (lambda r: r.se_action, "se_action")):
        found = Counter(map(key, log))
        assert all(near(found[name], total * p) for (kind, name), p in share.items() if kind == names)
    dates = Counter(r.tst.astimezone(UTC).date() for r in log)
    assert all(near(dates[dt.date(2024, 1, 1) + dt.timedelta(days=i)], total / 365) for i in range(365)) and len(dates) <= 365
    assert all(near(n, total / 24) for n in Counter(r.tst.astimezone(UTC).hour for r in log).values())
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        assert Counter(jobs.standin_log_build(spark, root, store).collect()) == Counter(log)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_numbers_follow_activity_and_very_busy_days_keep_their_spread(spark):
    events = spark.range(500).select(F.explode(F.sequence(F.lit(0), F.col("id") % 7)), F.col("id").cast("string").alias("cluid"))
    got = numbered_by_activity(events.unionByName(events.limit(3).withColumn("cluid", F.lit(None).cast("string")))).collect()
    assert sorted(r.number for r in got) == list(range(500))
    assert [r.n_events for r in sorted(got, key=lambda r: r.number)] == sorted((i % 7 + 1 for i in range(500)), reverse=True)
    rates = spark.createDataFrame([("busy", 40_000.0)], "cluid string, rate double")
    days = event_arrivals(rates, dt.date(2024, 1, 1), dt.date(2024, 1, 31)).groupBy(F.to_date("tst"), F.hour("tst")).count()
    hours = [r["count"] for r in days.collect()]
    mean = 40_000 / 24
    variance = sum((h - mean) ** 2 for h in hours) / len(hours)
    assert len(hours) == 720 and abs(sum(hours) / 720 - mean) < 6 and 0.75 * mean < variance < 1.3 * mean


def test_arrivals_of_few_customers_are_drawn_in_many_tasks(spark):
    """One task would draw the whole log, because the rates of all customers fit into one."""
    rates = spark.createDataFrame([("a", 3.0), ("b", 120.0)], "cluid string, rate double").coalesce(1)
    events = event_arrivals(rates, dt.date(2024, 1, 1), dt.date(2025, 1, 1))
    per_task = events.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 4
    assert max(r["count"] for r in per_task) < events.count() / 2
