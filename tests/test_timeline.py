"""Features and scores of a hand-made timeline, in both readings."""

import pytest
from pyspark.sql import functions as F

from cadence.config import DEFAULT, LITERAL
from cadence.operators.features import enclosing_session, event_features
from cadence.operators.scoring import activity_scores
from cadence.operators.reports import observation_events, observation_grid
from fixtures import NO_SCORE, NULL_KEYS, SELECTED_SCORES, TIMELINE, events_df, tiers_df

LITERAL_CFG = DEFAULT.with_mode(LITERAL)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-12 * max(1.0, abs(b))


@pytest.mark.parametrize("literal", [False, True])
def test_timeline_features(spark, literal):
    cfg = LITERAL_CFG if literal else DEFAULT
    got = {r.event_id: r for r in event_features(events_df(spark, TIMELINE), cfg).collect()}
    assert len(got) == len(TIMELINE)
    for eid, _, _, _, n_lit, n_cor, gap, sg_lit, sg_cor in TIMELINE:
        r = got[eid]
        assert r.n_sessions_30d == (n_lit if literal else n_cor), eid
        assert _close(r.days_since_last_event, gap), eid
        assert _close(r.days_since_last_session, sg_lit if literal else sg_cor), eid


@pytest.mark.parametrize("literal", [False, True])
def test_timeline_scores(spark, literal):
    cfg = LITERAL_CFG if literal else DEFAULT
    scores = activity_scores(events_df(spark, TIMELINE), tiers_df(spark), cfg).collect()
    by_key = {(r.cluid, r.observation_date): r.score for r in scores}
    assert len(by_key) == 81
    assert sum(1 for v in by_key.values() if v is None) == (50 if literal else 0)
    for cluid, d, lit, cor in SELECTED_SCORES:
        assert _close(by_key[(cluid, d)], lit if literal else cor), (cluid, d)
    for key in NO_SCORE:
        assert key not in by_key


def test_timeline_observation_counts(spark):
    events = events_df(spark, TIMELINE)
    assert observation_grid(events).count() == 212
    assert observation_events(event_features(events, DEFAULT), DEFAULT).count() == 257


def test_enclosing_spans(spark):
    rows = enclosing_session(events_df(spark, TIMELINE), DEFAULT).where(F.col("span_start").isNotNull()).collect()
    assert sorted(r.event_id for r in rows) == [1, 2, 3, 18]


@pytest.mark.parametrize("literal", [False, True])
def test_null_keys(spark, literal):
    cfg = LITERAL_CFG if literal else DEFAULT
    events = events_df(spark, NULL_KEYS)
    got = {r.event_id: r for r in event_features(events, cfg).collect()}
    assert [got[i].n_sessions_30d for i in (1, 2, 3, 4)] == [None, None, None, 1]
    assert [got[i].days_since_last_event for i in (1, 2, 3, 4)] == [None, 1.0, None, None]
    assert all(got[i].days_since_last_session is None for i in (1, 2, 3, 4))
    scores = activity_scores(events, tiers_df(spark), cfg).where(F.col("observation_date") == "2024-01-08").collect()
    assert [(r.cluid, r.score) for r in scores] == [("E", None if literal else 20.0)]


def test_customer_without_times_has_only_empty_windows(spark):
    from cadence.operators.reports import observations_without_events

    rows = NULL_KEYS + [(5, "F", None, "other")]
    got = observations_without_events(events_df(spark, rows), DEFAULT).collect()
    by = {}
    for r in got:
        by.setdefault(r.cluid, []).append(r)
    assert len(by["F"]) == 53 and all(r.last_event_tst is None for r in by["F"])
    assert None not in by
    e_rows = {r.observation_date.isoformat(): r.last_event_tst for r in by["E"]}
    assert e_rows["2024-01-01"] is None
    assert "2024-01-08" not in e_rows and "2024-04-01" not in e_rows
    assert e_rows["2024-04-08"].isoformat().startswith("2024-01-02T00:00:00")
    assert len(e_rows) == 53 - 13


def test_requests_on_any_day_match_a_brute_force_fold(spark):
    import datetime as dt

    from cadence.operators.deltas import event_deltas
    from cadence.operators.scoring import chunk_frame, scores_for_dates, step_frame

    events, tiers = events_df(spark, TIMELINE), tiers_df(spark)
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(61)]
    customers = sorted({r[1] for r in TIMELINE})
    pairs = spark.createDataFrame([(c, d) for c in customers for d in days], "cluid string, observation_date date")
    chunks = chunk_frame(step_frame(events, tiers, DEFAULT), DEFAULT)
    got = {(r.cluid, r.observation_date): (r.n_events, r.score) for r in scores_for_dates(chunks, pairs, DEFAULT).collect()}
    steps = sorted(event_deltas(events, tiers, DEFAULT).collect(), key=lambda r: (r.cluid, r.tst, r.event_id))
    for c in customers:
        for d in days:
            end = dt.datetime.combine(d, dt.time(0))
            start = end - dt.timedelta(days=90)
            window = [r for r in steps if r.cluid == c and start <= r.tst.replace(tzinfo=None) <= end]
            if not window:
                assert (c, d) not in got
                continue
            x = 0.0
            for r in window:
                x = min(50.0, max(-50.0, x + r.delta))
            assert got[(c, d)] == (len(window), x), (c, d)
