"""Operators on an empty event log return empty (or all-zero) results instead of failing."""

from cadence.config import DEFAULT, LITERAL
from cadence.operators import approx, profiling, quality, reports
from cadence.operators.features import enclosing_session, event_features, session_lag
from cadence.operators.scoring import activity_scores
from cadence.sources.tables import LANDED_EVENT_SCHEMA
from fixtures import tiers_df


def test_empty_log(spark):
    events = spark.createDataFrame([], LANDED_EVENT_SCHEMA)
    tiers = tiers_df(spark)
    assert event_features(events, DEFAULT).count() == 0
    assert session_lag(events, DEFAULT).count() == 0
    assert enclosing_session(events, DEFAULT).count() == 0
    assert activity_scores(events, tiers, DEFAULT).count() == 0
    assert activity_scores(events, tiers, DEFAULT.with_mode(LITERAL)).count() == 0
    assert reports.score_trace(events, tiers, DEFAULT).count() == 0
    assert reports.observations_without_events(events, DEFAULT).count() == 0
    assert profiling.event_totals(events).first().n_events == 0
    assert [r.n_values for r in profiling.event_summary(events).collect()] == [0, 0, 0, 0]
    assert [r.n_rows for r in reports.stage_row_counts(events, DEFAULT).collect()] == [0, 0, 0]
    assert profiling.weekly_active_customers(events, reports.MONDAYS_2024).count() == 53
    assert all(r.n_rows == 0 for r in quality.event_quality_report(events).collect())
    assert approx.approx_top_actions(events).count() == 0
