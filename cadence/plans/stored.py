"""Jobs that maintain stored tables: refresh, publish, late merge, rescoring, weekly runs.

Every job is safe to rerun: tables are replaced in full, whole partitions are replaced, or
rows are added only for keys the table does not hold yet. Data read from a table that is
about to be rewritten is first materialised in the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import DEFAULT
from cadence.functions.timecols import date_micros, micros
from cadence.operators import changes, dedup, reports, scoring
from cadence.operators import features as features_op
from cadence.operators.scoring import MONDAYS_2024, WeeklyCalendar
from cadence.plans.jobs import _events, _tiers, answer_requests
from cadence.sources import tables
from cadence.sources.store import TableStore

SCORE_SCHEMA_DDL = "cluid string, score double, observation_date date"


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore(spark)


def _by_date(scores: DataFrame) -> DataFrame:
    """Score rows in the column order of a date-partitioned table (partition column last)."""
    return scores.select("cluid", "score", "observation_date")


def activity_score_refresh(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Rebuilds the scoring chain from the raw log, storing each stage in full.

    Features, the observation grid, observation events and scores are each written with
    replace semantics; the scores are computed from the stored feature table, so the chain
    restarts from stored stages rather than from a long lineage.
    """
    store = _store(spark, store)
    events = _events(spark, root)
    feats = store.replace(features_op.event_features(events, DEFAULT), "refresh_event_features")
    store.replace(reports.observation_grid(events, MONDAYS_2024), "refresh_observations")
    store.replace(reports.observation_events(feats, DEFAULT, MONDAYS_2024), "refresh_observation_events")
    scores = scoring.scores_from_feature_table(feats, _tiers(spark, root), DEFAULT, MONDAYS_2024)
    return store.replace(scores, "refresh_activity_scores")


def stored_stage_row_counts(store: TableStore, prefix: str = "refresh_") -> DataFrame:
    """Row counts of the three stored stages of the last refresh."""
    parts = []
    for stage, table in [
        ("features", "event_features"),
        ("observations", "observations"),
        ("observation_events", "observation_events"),
    ]:
        parts.append(store.read(prefix + table).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("stage", F.lit(stage)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", "n_rows")


def table_publish(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publishes the activity scores as a named table, replacing its previous content."""
    scores = scoring.activity_scores(_events(spark, root), _tiers(spark, root), DEFAULT)
    return _store(spark, store).replace(scores, "published_activity_scores")


def publish_partitions(store: TableStore, scores: DataFrame, table: str) -> None:
    """Replaces the observation-date partitions present in scores; others stay untouched."""
    store.ensure_partitioned(table, SCORE_SCHEMA_DDL, "observation_date")
    store.overwrite_partitions(_by_date(scores), table)


def scores_partitioned_publish(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Writes the scores into an empty date-partitioned table and reads it back."""
    store = _store(spark, store)
    table = "activity_scores_by_date"
    scores = scoring.activity_scores(_events(spark, root), _tiers(spark, root), DEFAULT)
    store.replace(_by_date(scores).limit(0), table, partition_by=["observation_date"])
    publish_partitions(store, scores, table)
    return store.read(table).select("cluid", "observation_date", "score")


def merge_late_batch(store: TableStore, table: str, batch: DataFrame) -> DataFrame:
    """Adds to a stored event table the batch's event ids it does not hold yet.

    The new rows are materialised before they are appended, because they were found by
    reading the same table. Merging the same batch again adds nothing.
    """
    new = store.staged(dedup.new_events(store.read(table), batch))
    store.append(new, table)
    return new


def late_batch_merge(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The event log with the late delivery merged in by event id."""
    store = _store(spark, store)
    table = "merged_event_log"
    store.replace(_events(spark, root), table)
    merge_late_batch(store, table, tables.landed_events(spark, root, "late_app_events"))
    return store.read(table)


def late_event_rescore(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Scores that the late delivery changed or created; the stored score table is updated.

    The stored scores start from the on-time log, and so do the folded steps of each customer's days. After the
    merge only the days that a new event changes are folded again, and only the observation days whose window
    holds one of them are scored. Their scores are compared with the stored ones, and only dates with a
    change are rewritten, keeping the other rows of those dates.
    """
    store = _store(spark, store)
    tiers = _tiers(spark, root)
    log, chunk_table, scores_table = "rescore_event_log", "rescore_day_steps", "rescored_activity_scores"
    store.replace(_events(spark, root), log)
    events = scoring.relevant_events(store.read(log), DEFAULT, MONDAYS_2024)
    steps = scoring.step_frame(events, tiers, DEFAULT)
    chunks = store.replace(scoring.chunk_frame(steps, DEFAULT), chunk_table)
    old = store.replace(
        _by_date(scoring.scores_from_chunks(chunks, DEFAULT, MONDAYS_2024)), scores_table, partition_by=["observation_date"]
    )
    added = merge_late_batch(store, log, tables.landed_events(spark, root, "late_app_events"))
    new_days = changes.customer_days(added.where(F.col("cluid").isNotNull()), DEFAULT)
    merged = store.read(log)
    days = store.staged(changes.affected_days(changes.customer_days(merged, DEFAULT), new_days, DEFAULT))
    needed = store.replace(changes.rows_needed(merged, days, DEFAULT), "rescore_needed_events")
    fresh = changes.changed_chunks(needed, tiers, days, DEFAULT)
    kept_chunks = chunks.join(days.where("changed").select("cluid", "day"), ["cluid", "day"], "left_anti")
    new = store.staged(changes.changed_scores(kept_chunks.unionByName(fresh), days, DEFAULT, MONDAYS_2024))
    joined = new.withColumnRenamed("score", "new_score").join(
        old.withColumnRenamed("score", "old_score"), ["cluid", "observation_date"], "left"
    )
    changed = store.staged(
        joined.where(F.col("old_score").isNull() | reports.differs(F.col("old_score"), F.col("new_score"))).select(
            "cluid", "observation_date", "old_score", "new_score"
        )
    )
    dates = changed.select("observation_date").distinct()
    kept = old.join(dates, "observation_date", "left_semi").join(new, ["cluid", "observation_date"], "left_anti")
    rescored = new.join(dates, "observation_date", "left_semi")
    store.overwrite_partitions(store.staged(_by_date(kept).unionByName(_by_date(rescored))), scores_table)
    return changed


#: Answers to requests that differ by no more are the same.
SAME_ANSWER = 1e-6


def correct_answers(
    store: TableStore, log: str, answers: str, batch: DataFrame, requests: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Merges a late batch into a stored log and corrects the stored answers that it reaches.

    An event changes a customer's scores only on days from its own on. So only requests for such a day are
    answered again and replaced by their id. Returns the requests whose score changed or appeared. A batch
    that the log already holds changes nothing. The log takes the batch last, so a run that is stopped can be
    repeated.
    """
    added = store.staged(dedup.new_events(store.read(log), batch))
    since = (
        added.where(F.col("cluid").isNotNull() & F.col("tst").isNotNull())
        .groupBy("cluid")
        .agg(F.min(micros(F.col("tst"))).alias("since"))
    )
    reached = (
        requests.dropDuplicates(["request_id"])
        .join(since, "cluid")
        .where(date_micros(F.col("observation_date")) >= F.col("since"))
        .select(*requests.columns)
    )
    merged = store.read(log).unionByName(added)
    new = store.staged(answer_requests(store.staged(reached), merged, tiers, store))
    old = store.read(answers).select("request_id", F.col("score").alias("old_score"))
    both = new.withColumnRenamed("score", "new_score").join(old, "request_id", "left")
    moved = F.abs(F.col("new_score") - F.col("old_score")) > SAME_ANSWER
    changed = store.staged(
        both.where((F.col("old_score").isNull() & F.col("new_score").isNotNull()) | moved).select(
            "request_id", "cluid", "observation_date", "old_score", "new_score"
        )
    )
    store.upsert(new, answers, "request_id")
    store.append(added, log)
    return changed


def requested_score_corrections(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Score requests whose answer the late delivery changed; the stored answers are corrected."""
    store = _store(spark, store)
    log, answers = "requested_event_log", "requested_answers"
    events, tiers, requests = _events(spark, root), _tiers(spark, root), tables.score_requests(spark, root)
    store.replace(events, log)
    store.replace_keyed(answer_requests(requests, events, tiers, store), answers, "request_id")
    return correct_answers(store, log, answers, tables.landed_events(spark, root, "late_app_events"), requests, tiers)


def weekly_score_run(
    spark: SparkSession,
    root: str,
    run_date: dt.date = dt.date(2024, 12, 30),
    store: TableStore | None = None,
) -> DataFrame:
    """Scores every customer for one Monday and makes that date's stored rows exactly these.

    Other dates are left as they are; a date without any score loses its partition.
    """
    store = _store(spark, store)
    table = "weekly_activity_scores"
    store.ensure_partitioned(table, SCORE_SCHEMA_DDL, "observation_date")
    calendar = WeeklyCalendar(run_date, run_date)
    scores = scoring.activity_scores(_events(spark, root), _tiers(spark, root), DEFAULT, calendar)
    staged = store.staged(_by_date(scores))
    if staged.isEmpty():
        store.drop_partition(table, "observation_date", f"DATE'{run_date.isoformat()}'")
    else:
        store.overwrite_partitions(staged, table)
    return staged.select("cluid", "observation_date", "score")
