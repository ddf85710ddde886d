"""Properties of the scoring chain on the given tables, and its physical plan."""

import datetime as dt

from pyspark.sql import functions as F

from cadence.config import DEFAULT, ScoringConfig
from cadence.operators.features import event_features
from cadence.operators.scoring import activity_scores
from cadence.sources.tables import landed_events, signal_tiers
from compare import assert_same_rows, table_root


def _inputs(spark, name="odd"):
    root = table_root(name)
    return landed_events(spark, root), signal_tiers(spark, root)


def test_scores_in_bounds_and_never_null(spark):
    events, tiers = _inputs(spark)
    agg = activity_scores(events, tiers, DEFAULT).agg(
        F.count(F.lit(1)).alias("n"), F.count("score").alias("nn"), F.min("score").alias("lo"), F.max("score").alias("hi")
    ).first()
    assert agg.n == agg.nn > 0
    assert -50.0 <= agg.lo and agg.hi <= 50.0


def test_features_keep_row_count(spark):
    events, _ = _inputs(spark)
    assert event_features(events, DEFAULT).count() == events.count()


def test_independent_of_partitioning_and_slicing(spark):
    events, tiers = _inputs(spark, "sf0.01")
    base = activity_scores(events, tiers, DEFAULT).collect()
    shuffled = events.repartition(13, "event_id")
    hourly = ScoringConfig(bucket_seconds=3600)
    refined = ScoringConfig(slice_target_events=2)
    assert_same_rows(activity_scores(shuffled, tiers, DEFAULT).collect(), base)
    assert_same_rows(activity_scores(shuffled, tiers, hourly).collect(), base)
    assert_same_rows(activity_scores(shuffled, tiers, refined).collect(), base)


def test_only_busy_customers_have_daily_slices(spark):
    from cadence.operators.features import asof_frame

    days = spark.range(60).select(F.timestamp_seconds((F.col("id") + 19_712) * 86_400 + 9).alias("tst"), F.col("id").alias("event_id"))
    copies = F.when(F.col("cluid") == "busy", 3).otherwise(1)
    events = days.select(
        "*", F.explode(F.array(F.lit("busy"), F.lit("quiet"))).alias("cluid"), F.lit("t").alias("event_type"), F.lit("x").alias("se_action")
    ).withColumn("copy_", F.explode(F.sequence(F.lit(1), copies)))
    slices = asof_frame(events, ScoringConfig(slice_target_events=100)).groupBy("cluid").agg(F.countDistinct("slice").alias("n"))
    assert {r.cluid: r.n for r in slices.collect()} == {"busy": 60, "quiet": 1}


def test_busy_days_get_finer_slices(spark):
    from cadence.operators.features import _keyed
    from cadence.operators.slicing import refined_days

    events, _ = _inputs(spark, "sf0.01")
    timed = _keyed(events).withColumn("t", F.unix_micros("tst")).where(F.col("t").isNotNull())
    cfg = ScoringConfig(slice_target_events=10)
    rows = refined_days(timed, cfg).collect()
    assert rows and all(r.width_us < cfg.bucket_micros for r in rows)
    assert "00700007" in {r.k for r in rows}
    assert refined_days(timed, DEFAULT).count() == 0


def test_later_events_do_not_change_earlier_scores(spark):
    events, tiers = _inputs(spark, "sf0.01")
    cut = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    early = events.where(F.col("tst") < F.lit(cut))
    keep = F.col("observation_date") < F.lit(dt.date(2024, 7, 1))
    full = activity_scores(events, tiers, DEFAULT).where(keep).collect()
    part = activity_scores(early, tiers, DEFAULT).where(keep).collect()
    assert_same_rows(part, full)


def test_repeats_do_not_change_deduplicated_scores(spark):
    from cadence.operators.dedup import event_dedup

    events, tiers = _inputs(spark)
    once = activity_scores(event_dedup(events), tiers, DEFAULT).collect()
    twice = activity_scores(event_dedup(events.unionByName(events)), tiers, DEFAULT).collect()
    assert_same_rows(twice, once)


def test_flagship_plan_stays_in_the_jvm(spark):
    events, tiers = _inputs(spark, "sf0.001")
    plan = activity_scores(events, tiers, DEFAULT)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("loaded_at" not in line for line in scans)


def test_single_monday_equals_full_year(spark):
    from cadence.operators.scoring import WeeklyCalendar

    events, tiers = _inputs(spark, "odd")
    full = activity_scores(events, tiers, DEFAULT)
    for day in (dt.date(2024, 7, 1), dt.date(2024, 12, 30), dt.date(2024, 1, 1)):
        want = full.where(F.col("observation_date") == F.lit(day)).collect()
        got = activity_scores(events, tiers, DEFAULT, WeeklyCalendar(day, day)).collect()
        assert_same_rows(got, want)


def test_observation_days_may_fall_on_any_weekday(spark):
    """A Wednesday's scores equal those of a one-day calendar, and miss no customer with events."""
    from cadence.operators.scoring import WeeklyCalendar

    events, tiers = _inputs(spark, "sf0.01")
    day = dt.date(2024, 7, 3)
    one = activity_scores(events, tiers, DEFAULT, WeeklyCalendar(day, day))
    weeks = WeeklyCalendar(day - dt.timedelta(days=14), day + dt.timedelta(days=14))
    several = activity_scores(events, tiers, DEFAULT, weeks)
    assert_same_rows(several.where(F.col("observation_date") == F.lit(day)).collect(), one.collect())
    start = dt.datetime(2024, 7, 3, tzinfo=dt.timezone.utc) - dt.timedelta(days=90)
    inside = (F.col("tst") >= F.lit(start)) & (F.col("tst") <= F.lit(start + dt.timedelta(days=90)))
    assert one.count() == events.where(F.col("cluid").isNotNull() & inside).select("cluid").distinct().count()


def test_one_slice_of_several_thousand_events(spark):
    """A made-up customer's busy day folds to the same score as a plain loop over its events."""
    start = dt.datetime(2024, 3, 4, 1, tzinfo=dt.timezone.utc)
    _, tiers = _inputs(spark, "sf0.001")
    names = [r.se_action for r in tiers.orderBy("se_action").limit(5).collect()]
    rows = [(i, "busy", start + dt.timedelta(seconds=11 * i), "x", names[i % 5]) for i in range(5000)]
    events = spark.createDataFrame(rows, "event_id long, cluid string, tst timestamp, event_type string, se_action string")
    from cadence.operators.deltas import event_deltas

    score = 0.0
    for r in event_deltas(events, tiers, DEFAULT).orderBy("tst").collect():
        score = min(50.0, max(-50.0, score + r.delta))
    got = activity_scores(events, tiers, DEFAULT).where("observation_date = '2024-03-11'").first().score
    assert abs(got - score) < 1e-9


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _quiet_log(spark):
    """Invented events of one customer, one on every tenth day of two and a half years."""
    return spark.range(90).select(
        F.col("id").alias("event_id"),
        F.lit("quiet").alias("cluid"),
        F.timestamp_seconds((F.col("id") * 10 + 19_500) * 86_400 + 9).alias("tst"),
        F.lit("t").alias("event_type"),
        F.lit("session_started").alias("se_action"),
    )


def test_a_quiet_customers_whole_history_is_one_slice(spark):
    from cadence.operators.features import asof_frame

    assert asof_frame(_quiet_log(spark), DEFAULT).select("slice").distinct().count() == 1


def test_session_starts_are_shuffled_once(spark):
    """Without busy customers no summary of slices is computed beside the windows."""
    from cadence.operators.features import session_lag

    plan = _plan(session_lag(_quiet_log(spark), DEFAULT))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_windows_are_folded_without_copying_their_steps(spark):
    """A customer's folded days are listed once for all Mondays, not once for each."""
    from cadence.operators.scoring import MONDAYS_2024, chunk_frame, scores_from_chunks, step_frame
    from fixtures import tiers_df

    chunks = chunk_frame(step_frame(_quiet_log(spark), tiers_df(spark), DEFAULT), DEFAULT).localCheckpoint()
    plan = _plan(scores_from_chunks(chunks, DEFAULT, MONDAYS_2024))
    assert plan.index("Generate explode") < plan.index("collect_list")


def test_event_times_are_dealt_out_before_they_are_counted(spark):
    from cadence.operators.profiling import event_summary

    plan = _plan(event_summary(_quiet_log(spark)))
    assert "REPARTITION_BY_NUM" in plan


def test_scoring_sorts_the_events_once(spark):
    from cadence.operators.scoring import step_frame
    from fixtures import tiers_df

    steps = step_frame(_quiet_log(spark), tiers_df(spark), DEFAULT).select("k", "slice", "t", "delta")
    assert _plan(steps).count("- Sort [k#") == 1
