"""Scores as known, outcomes and weight studies against plain recomputation."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from cadence.config import DEFAULT
from cadence.operators import returns
from cadence.operators.scoring import MONDAYS_2024, activity_scores
from cadence.sources.tables import LANDED_EVENT_SCHEMA, landed_events, signal_tiers
from compare import table_root

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def tables(spark):
    root = table_root("odd")
    return landed_events(spark, root), signal_tiers(spark, root)


@pytest.fixture(scope="module")
def outcomes(spark, tables):
    events, tiers = tables
    return returns.with_outcome(activity_scores(events, tiers, DEFAULT), events, DEFAULT).checkpoint()


def test_concordance_equals_a_count_over_all_pairs(outcomes):
    scores = defaultdict(lambda: ([], []))
    for r in outcomes.collect():
        scores[r.observation_date][r.returned].append(r.score)
    got = returns.score_return_backtest(outcomes, DEFAULT).collect()
    assert len(got) == len(scores)
    for r in got:
        lapsed, returned = map(np.array, scores[r.observation_date])
        assert (r.n_returned, r.n_lapsed) == (len(returned), len(lapsed))
        apart = returned[:, None] - lapsed[None, :]
        want = np.where(np.abs(apart) < 1e-6, 0.5, apart > 0).mean() if apart.size else None
        assert r.concordance == pytest.approx(want)


def test_ties_across_score_ranges(spark):
    day = dt.date(2024, 3, 4)
    scores = [0.1, 0.1 + 4e-7, 0.1 - 4e-7, 0.1 + 3e-6, 50.0, 50.0, -50.0, 0.0, 0.3 - 1e-9, 0.3]
    rows = [(day, s + shift, flag) for s in scores for shift, flag in ((0.0, True), (2e-7, False))]
    rows = [(d, min(s, 50.0), flag) for d, s, flag in rows]
    frame = spark.createDataFrame(rows, "observation_date date, score double, returned boolean")
    (got,) = returns.score_return_backtest(frame, DEFAULT).collect()
    pairs = [(a, b) for _, a, x in rows if x for _, b, y in rows if not y]
    assert got.concordance == pytest.approx(sum(0.5 if abs(a - b) < 1e-6 else a > b for a, b in pairs) / len(pairs))
    lonely = returns.score_return_backtest(frame.where("returned"), DEFAULT).collect()
    assert [(r.n_returned, r.n_lapsed, r.concordance) for r in lonely] == [(10, 0, None)]


def test_returned_within_thirty_days(spark):
    day = dt.date(2024, 3, 4)
    midnight = dt.datetime.combine(day, dt.time(0), UTC)
    starts = {"at": 0, "just after": 1, "last": 30 * 86_400, "too late": 30 * 86_400 + 1, "before": -5}
    rows = [(1, c, midnight + dt.timedelta(seconds=s), None, "session_started", midnight) for c, s in starts.items()]
    rows.append((2, "no session", midnight + dt.timedelta(days=1), None, "inbox_opened", midnight))
    scores = spark.createDataFrame([(c, day, 1.0) for _, c, *_ in rows], "cluid string, observation_date date, score double")
    got = returns.with_outcome(scores, spark.createDataFrame(rows, LANDED_EVENT_SCHEMA), DEFAULT).collect()
    assert {r.cluid for r in got if r.returned} == {"just after", "last"} and len(got) == 6
