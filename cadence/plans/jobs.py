"""Batch jobs over a data root: each reads the raw tables and returns a DataFrame.

The data root holds ``app_events``, ``late_app_events``, ``score_requests``, ``signal_tiers``
and ``vocabulary`` as Parquet. Jobs whose purpose is to store a table write it through a
``TableStore`` (by default under the cluster's shared folder) and return it read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import DEFAULT, LITERAL, ScoringConfig
from cadence.operators import approx, as_known, dedup, profiling, quality, reports, returns, synthetic, weight_study
from cadence.operators import deltas as deltas_op
from cadence.operators import features as features_op
from cadence.operators import scoring
from cadence.operators.repair import repair_events
from cadence.functions.timecols import day_number_long, micros, week_start_monday
from cadence.operators.scoring import MONDAYS_2024
from cadence.session import use_utc
from cadence.sources import tables
from cadence.sources.export import FORMATS, export_event_table
from cadence.sources.ingest import event_ingest as ingest_events
from cadence.sources.ingest import split_valid
from cadence.sources.store import TableStore

LITERAL_CFG = DEFAULT.with_mode(LITERAL)


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.landed_events(spark, root)


def _tiers(spark: SparkSession, root: str) -> DataFrame:
    return tables.signal_tiers(spark, root)


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore(spark)


# Event table, features and observations -------------------------------------------------


def event_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with the columns the scoring chain uses."""
    return tables.event_scan(_events(spark, root))


def event_ingest(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Loads the landed log into the typed event table; rows breaking declared lengths go to quarantine."""
    return ingest_events(_events(spark, root), _store(spark, store))


def event_repair(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Stores the log with one row per event and standard spellings; unusable events go to quarantine."""
    store = _store(spark, store)
    repaired, unusable = repair_events(_events(spark, root), tables.vocabulary(spark, root))
    store.replace(unusable, "events_repair_quarantine")
    return store.replace(repaired, "events_repaired")


def event_table_export(
    spark: SparkSession, root: str, store: TableStore | None = None, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Publishes the typed event table in each storage format and returns every copy read back."""
    valid, _ = split_valid(_events(spark, root))
    return export_event_table(valid, _store(spark, store), formats)


def standin_log_build(spark: SparkSession, root: str, store: TableStore | None = None, seed: int = 42) -> DataFrame:
    """Stores an invented log with as many customers as the real one, as busy, to share or test with."""
    log = synthetic.standin_log(_events(spark, root), tables.vocabulary(spark, root), seed=seed)
    return _store(spark, store).replace(log, "standin_events")


def event_features_build(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Stores the per-event feature table (corrected reading) and returns it."""
    feats = features_op.event_features(_events(spark, root), DEFAULT)
    return _store(spark, store).replace(feats, "event_features")


def event_features_literal(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Stores the per-event feature table as the first version of the scorer computed it, for parity checks."""
    feats = features_op.event_features(_events(spark, root), LITERAL_CFG)
    return _store(spark, store).replace(feats, "event_features_literal")


def observation_grid_build(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Stores every customer id of the log paired with every Monday of 2024."""
    grid = reports.observation_grid(_events(spark, root), MONDAYS_2024)
    return _store(spark, store).replace(grid, "observations")


def observation_events_build(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Stores each observation joined with its customer's events of the 90-day lookback."""
    feats = features_op.event_features(_events(spark, root), DEFAULT)
    obs = reports.observation_events(feats, DEFAULT, MONDAYS_2024)
    return _store(spark, store).replace(obs, "observation_events")


def session_lag(spark: SparkSession, root: str) -> DataFrame:
    """Each session start with the same customer's previous session start."""
    return features_op.session_lag(_events(spark, root), DEFAULT)


def enclosing_session(spark: SparkSession, root: str) -> DataFrame:
    """Each event with the span between consecutive session starts that holds it."""
    return features_op.enclosing_session(_events(spark, root), DEFAULT)


def session_delay(spark: SparkSession, root: str) -> DataFrame:
    """How late each session start is against the customer's recent rhythm, and its points."""
    return deltas_op.session_delay(_events(spark, root), DEFAULT)


def session_delay_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Session starts per week, delay band and whether an earlier session existed."""
    delays = deltas_op.session_delay(_events(spark, root), DEFAULT)
    day = day_number_long(micros(F.col("tst")))
    week = F.date_from_unix_date(week_start_monday(day).cast("int"))
    return (
        delays.withColumn("week_start", week)
        .withColumn("has_prior_session", F.col("delay").isNotNull())
        .groupBy("week_start", "points", "has_prior_session")
        .agg(F.count(F.lit(1)).alias("n_sessions"))
    )


def session_gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Session starts per week and class of gap since the customer's previous session start."""
    return reports.session_gap_histogram(deltas_op.session_delay(_events(spark, root), DEFAULT))


def signal_weights(spark: SparkSession, root: str) -> DataFrame:
    """The merged action weights under both readings of the tier list."""
    use_utc(spark)
    return deltas_op.signal_weights(_tiers(spark, root))


def event_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Each scorable event's score change and its decay, session and action parts."""
    return deltas_op.event_deltas(_events(spark, root), _tiers(spark, root), DEFAULT)


# Scores -------------------------------------------------------------------------------------


def activity_scores(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Corrected scores of every customer on every Monday of 2024, stored and read back."""
    scores = scoring.activity_scores(_events(spark, root), _tiers(spark, root), DEFAULT)
    return _store(spark, store).replace(scores, "activity_scores")


def activity_scores_literal(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Scores as the first version of the scorer computed them, stored and read back."""
    scores = scoring.activity_scores(_events(spark, root), _tiers(spark, root), LITERAL_CFG)
    return _store(spark, store).replace(scores, "activity_scores_literal")


def activity_scores_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Scores after removing repeated deliveries, so a re-sent event counts once."""
    once = replace(DEFAULT, count_repeats=False)
    return scoring.activity_scores(_events(spark, root), _tiers(spark, root), once)


def _scores(spark: SparkSession, root: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    return scoring.activity_scores(_events(spark, root), _tiers(spark, root), cfg)


def literal_corrected_score_diff(spark: SparkSession, root: str) -> DataFrame:
    """Both readings' scores side by side per observation, flagged where they differ."""
    return reports.literal_corrected_score_diff(_scores(spark, root, LITERAL_CFG), _scores(spark, root))


def score_trace(spark: SparkSession, root: str) -> DataFrame:
    """The running score after each event of each observation window."""
    trace = reports.score_trace(_events(spark, root), _tiers(spark, root), DEFAULT)
    return trace.select("cluid", "observation_date", "step", "event_id", "tst", "delta", "prior_score", "score")


def score_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each score explained by its window's decay, session and action totals and clamped steps."""
    return reports.score_attribution(_events(spark, root), _tiers(spark, root), DEFAULT)


def score_history(spark: SparkSession, root: str) -> DataFrame:
    """Scores ordered by customer and date, ready for export."""
    return _scores(spark, root).orderBy("cluid", "observation_date")


def customer_score_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's 53 weekly scores as one list in Monday order."""
    return reports.customer_score_trajectory(_scores(spark, root), MONDAYS_2024)


def customer_latest_score(spark: SparkSession, root: str) -> DataFrame:
    """Each scored customer's latest Monday with a score."""
    return reports.customer_latest_score(_scores(spark, root))


def score_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Each score with the same customer's score a week earlier and the change."""
    return reports.score_week_over_week(_scores(spark, root))


def score_band_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between score bands (high, mid, low, none) from one Monday to the next."""
    return reports.score_band_transitions(_scores(spark, root), MONDAYS_2024)


def score_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per Monday: score count, bound hits, mean, range and customers without a score."""
    events = _events(spark, root)
    scores = scoring.activity_scores(events, _tiers(spark, root), DEFAULT)
    return reports.score_weekly_summary(scores, reports.observation_grid(events), DEFAULT)


def observations_without_events(spark: SparkSession, root: str) -> DataFrame:
    """Customer-Mondays whose window is empty, with the customer's last earlier event."""
    return reports.observations_without_events(_events(spark, root), DEFAULT)


def observation_limit(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Scores of the first n observations in key order (customer NULL first, then date).

    Only the customers among those n observations are scored. The list of observations is found
    once and kept in the shared folder.
    """
    events = _events(spark, root)
    keys = reports.observation_grid(events).orderBy(F.asc_nulls_first("cluid"), "observation_date").limit(n)
    keys = _store(spark, None).staged(keys)
    customers = keys.select("cluid").where(F.col("cluid").isNotNull()).distinct()
    chosen = events.join(customers, "cluid", "left_semi")
    scores = scoring.activity_scores(chosen, _tiers(spark, root), DEFAULT)
    return scores.join(keys, ["cluid", "observation_date"], "left_semi")


def activity_scores_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Each score next to the one that the events known on its day would have given."""
    return as_known.activity_scores_as_known(_events(spark, root), _tiers(spark, root), DEFAULT)


def score_return_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per Monday, how often the higher score belongs to the customer who comes back within 30 days."""
    outcomes = returns.with_outcome(_scores(spark, root), _events(spark, root), DEFAULT)
    return returns.score_return_backtest(outcomes, DEFAULT)


def signal_weight_impact(spark: SparkSession, root: str) -> DataFrame:
    """For each weighted action, how far the scores would move without its weight."""
    return weight_study.signal_weight_impact(_events(spark, root), _tiers(spark, root), DEFAULT)


def signal_weight_fit(spark: SparkSession, root: str) -> DataFrame:
    """Each action's weight next to the one that best foretells a customer's return."""
    events, tiers = _events(spark, root), _tiers(spark, root)
    outcomes = returns.with_outcome(_scores(spark, root), events, DEFAULT)
    return weight_study.signal_weight_fit(events, tiers, outcomes, DEFAULT, returns.MONDAYS_WITH_OUTCOME)


def answer_requests(requests: DataFrame, events: DataFrame, tiers: DataFrame, store: TableStore) -> DataFrame:
    """Scores for ad-hoc (customer, date) requests, one row per request id.

    Only the requested customers' events between the earliest window start and the latest
    requested date are scored, older history reduced to each customer's last event and session:
    their features depend on nothing later, and other customers do not affect them.
    """
    requests = requests.dropDuplicates(["request_id"])
    pairs = (
        requests.where(F.col("cluid").isNotNull() & F.col("observation_date").isNotNull())
        .select("cluid", "observation_date")
        .distinct()
    )
    asked = pairs.select("cluid").distinct()
    # The log is read once for all later steps: their events are kept in the shared folder.
    events = store.staged(events.drop("loaded_at").join(asked, "cluid", "left_semi"))
    day = F.unix_date("observation_date")
    first, last = pairs.agg(F.min(day), F.max(day)).first()
    if first is not None:
        events = scoring.events_for_days(events, DEFAULT, first, last)
    chunks = scoring.chunk_frame(scoring.step_frame(events, tiers, DEFAULT), DEFAULT)
    answered = scoring.scores_for_dates(chunks, pairs, DEFAULT)
    return requests.join(answered, ["cluid", "observation_date"], "left").select(
        "request_id",
        "cluid",
        "observation_date",
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
        "score",
    )


def requested_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores for ad-hoc (customer, date) requests, one row per request id."""
    requests = tables.score_requests(spark, root)
    return answer_requests(requests, _events(spark, root), _tiers(spark, root), _store(spark, None))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the feature, observation and observation-event stages."""
    return reports.stage_row_counts(_events(spark, root), DEFAULT)


def feature_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The feature table in customer and time order, each customer's timeline."""
    events = _events(spark, root)
    timed = features_op.feature_frame(events, DEFAULT).select(*features_op.FEATURE_COLUMNS, "copy")
    untimed = features_op.event_features(events.where(F.col("tst").isNull()), DEFAULT).withColumn(
        "copy", F.lit(1).cast("bigint")
    )
    return (
        timed.unionByName(untimed)
        .orderBy(F.asc_nulls_first("cluid"), F.asc_nulls_first("tst"), "event_id", "copy")
        .select(*features_op.FEATURE_COLUMNS)
    )


# Profiles -----------------------------------------------------------------------------------


def event_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct customers of the log."""
    return profiling.event_totals(_events(spark, root))


def events_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows per event type, largest first."""
    return profiling.events_by(_events(spark, root), "event_type")


def events_by_action(spark: SparkSession, root: str) -> DataFrame:
    """Rows per action, largest first."""
    return profiling.events_by(_events(spark, root), "se_action")


def customer_event_rate(spark: SparkSession, root: str) -> DataFrame:
    """Rows per customer over a fixed 365-day year, capped at 20 per day, largest first."""
    return profiling.customer_event_rate(_events(spark, root)).orderBy(F.desc("avg_events_per_day"))


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per UTC date with its weekday."""
    return profiling.daily_event_counts(_events(spark, root))


def distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer ids as stored."""
    return profiling.distinct_customers(_events(spark, root))


def rate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the per-customer rates."""
    return profiling.rate_summary(profiling.customer_event_rate(_events(spark, root)))


def event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per column: non-NULL and distinct counts, the most frequent value, and the time span."""
    return profiling.event_summary(_events(spark, root))


def event_type_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and customers per (event type, action) pair."""
    return profiling.event_type_action_counts(_events(spark, root))


def daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active and session-starting customers per UTC date."""
    return profiling.daily_active_customers(_events(spark, root))


def customer_session_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: events, sessions, active days, time span and mean session gap."""
    return profiling.customer_session_stats(_events(spark, root))


def weekly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per Monday: customers active in the week before and in the 90-day window."""
    return profiling.weekly_active_customers(_events(spark, root), MONDAYS_2024)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event day of 2024: how long rows took to land, in four delay classes."""
    return profiling.late_arrival_report(_events(spark, root))


# Quality ------------------------------------------------------------------------------------


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each quality check of the landed log."""
    return quality.event_quality_report(_events(spark, root))


def request_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Score requests failing each quality check."""
    events = _events(spark, root)
    return quality.request_quality_report(tables.score_requests(spark, root), events)


def unknown_action_report(spark: SparkSession, root: str) -> DataFrame:
    """Actions that earn no weight, with the nearest weighted name within two edits."""
    events = _events(spark, root)
    return quality.unknown_action_report(events, _tiers(spark, root), tables.vocabulary(spark, root))


def unused_weight_report(spark: SparkSession, root: str) -> DataFrame:
    """Weighted actions that never occur in the log."""
    return quality.unused_weight_report(_events(spark, root), _tiers(spark, root))


def event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id."""
    return dedup.event_dedup(_events(spark, root))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once, with their number of copies."""
    return dedup.duplicate_event_report(_events(spark, root))


def event_batches_union(spark: SparkSession, root: str) -> DataFrame:
    """The on-time log and the late delivery together, every row kept."""
    late = tables.landed_events(spark, root, "late_app_events")
    return dedup.event_batches_union(_events(spark, root), late)


# Approximate summaries and generated data -------------------------------------------------


def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per day (exact on small days)."""
    return approx.approx_distinct_customers_daily(_events(spark, root))


def approx_rate_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated quartiles of the per-customer rates."""
    return approx.approx_rate_quartiles(profiling.customer_event_rate(_events(spark, root)))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 10th, 50th and 90th score percentiles per Monday."""
    return approx.approx_score_quantiles(_scores(spark, root))


def approx_top_actions(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent actions, and any others above 2% of the rows, with their counts."""
    return approx.approx_top_actions(_events(spark, root))


def rank_softmax_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each vocabulary name's design probability from its frequency rank."""
    use_utc(spark)
    return synthetic.rank_softmax_weights(tables.vocabulary(spark, root))


def weighted_category_assign(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A stand-in action per event id, drawn repeatably with the design probabilities."""
    events = _events(spark, root)
    return synthetic.weighted_category_assign(events, tables.vocabulary(spark, root), seed)

