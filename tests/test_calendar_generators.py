"""Calendar tables, small catalog helpers and the distributed generators."""

import datetime as dt
import math
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from cadence.operators.calendar import calendar_dimension, date_spine, observation_dates
from cadence.operators.scoring import MONDAYS_2024
from cadence.operators.synthetic import customer_rates, event_arrivals
from cadence.sources.store import TableStore


def test_calendar_of_2024(spark):
    cal = calendar_dimension(date_spine(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31)))
    rows = {r.date_valid: r for r in cal.collect()}
    assert len(rows) == 366
    last = rows[dt.date(2024, 12, 31)]
    assert (last.year, last.week, last.dow) == (2024, 1, 3)
    assert rows[dt.date(2024, 1, 7)].dow == 1
    mondays = [r.observation_date for r in observation_dates(cal).orderBy("observation_date").collect()]
    assert mondays == MONDAYS_2024.dates() and len(mondays) == 53


def test_event_table_create_and_drop(spark):
    store = TableStore(spark, database=f"t_{uuid.uuid4().hex[:10]}", root=tempfile.mkdtemp(prefix="store-"))
    empty = store.create_event_table("events")
    assert empty.count() == 0 and empty.columns == ["event_id", "cluid", "tst", "event_type", "se_action"]
    store.drop_tables(["events"])
    store.drop_tables(["events"], if_exists=True)
    with pytest.raises(Exception):
        store.drop_tables(["events"])


def test_customer_rates_distribution(spark):
    rates = customer_rates(spark, n=4000, seed=3)
    rows = rates.collect()
    assert len(rows) == 4000 and len({r.cluid for r in rows}) == 4000
    assert all(len(r.cluid) == 8 and r.cluid.isdigit() for r in rows)
    assert [r.rate for r in rows] == sorted(r.rate for r in rows)
    logs = [math.log(r.rate) for r in rows]
    mean = sum(logs) / len(logs)
    sd = math.sqrt(sum((x - mean) ** 2 for x in logs) / (len(logs) - 1))
    assert abs(mean - 1.0) < 0.06 and abs(sd - 1.0) < 0.05
    again = customer_rates(spark, n=4000, seed=3).repartition(7).collect()
    assert sorted(rows) == sorted(again)


def test_event_arrivals_counts_and_times(spark):
    rates = spark.createDataFrame([("00000001", 3.0), ("00000002", 40.0), ("00000003", 1000.0)], "cluid string, rate double")
    start, end = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    days = (end - start).days
    events = event_arrivals(rates, start, end, seed=5)
    counts = {r.cluid: r.n for r in events.groupBy("cluid").agg(F.count(F.lit(1)).alias("n")).collect()}
    for cluid, rate in [("00000001", 3.0), ("00000002", 40.0), ("00000003", 1000.0)]:
        expected = rate * days
        assert abs(counts[cluid] - expected) <= 5 * math.sqrt(expected), cluid
    span = events.agg(F.min("tst").alias("a"), F.max("tst").alias("b")).first()
    assert span.a >= dt.datetime(2024, 1, 1, tzinfo=span.a.tzinfo) and span.b < dt.datetime(2024, 3, 1, tzinfo=span.b.tzinfo)
    assert sorted(events.collect()) == sorted(event_arrivals(rates.repartition(3), start, end, seed=5).collect())
