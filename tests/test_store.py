"""Stored-table jobs: reruns leave the same tables, partition writes touch only their dates."""

import datetime as dt
import tempfile
import uuid

from pyspark.sql import functions as F

from cadence.plans import stored
from cadence.sources.store import TableStore
from compare import assert_same_rows, table_root


def _store(spark):
    return TableStore(spark, database=f"t_{uuid.uuid4().hex[:10]}", root=tempfile.mkdtemp(prefix="store-"))


def test_refresh_twice_same_tables(spark):
    store = _store(spark)
    root = table_root("sf0.001")
    first = stored.activity_score_refresh(spark, root, store).collect()
    counts = stored.stored_stage_row_counts(store).collect()
    second = stored.activity_score_refresh(spark, root, store).collect()
    assert_same_rows(second, first)
    assert sorted(stored.stored_stage_row_counts(store).collect()) == sorted(counts)


def test_partition_publish_keeps_other_dates(spark):
    store = _store(spark)
    table = "scores"
    rows = [("a", 1.0, dt.date(2024, 1, 1)), ("b", 2.0, dt.date(2024, 1, 8))]
    df = spark.createDataFrame(rows, "cluid string, score double, observation_date date")
    stored.publish_partitions(store, df, table)
    update = spark.createDataFrame([("c", 3.0, dt.date(2024, 1, 8))], df.schema)
    stored.publish_partitions(store, update, table)
    stored.publish_partitions(store, update, table)
    got = sorted((r.cluid, r.observation_date) for r in store.read(table).collect())
    assert got == [("a", dt.date(2024, 1, 1)), ("c", dt.date(2024, 1, 8))]


def test_late_merge_twice_adds_nothing(spark):
    store = _store(spark)
    root = table_root("odd")
    first = stored.late_batch_merge(spark, root, store).count()
    from cadence.sources.tables import landed_events

    stored.merge_late_batch(store, "merged_event_log", landed_events(spark, root, "late_app_events"))
    assert store.read("merged_event_log").count() == first


def test_weekly_run_twice_same_rows(spark):
    store = _store(spark)
    root = table_root("sf0.001")
    once = stored.weekly_score_run(spark, root, store=store).collect()
    stored.weekly_score_run(spark, root, store=store)
    table = store.read("weekly_activity_scores").where(F.col("observation_date") == dt.date(2024, 12, 30))
    assert_same_rows([(r.cluid, r.observation_date, r.score) for r in table.collect()], once)


def test_rescore_leaves_stored_table_equal_to_full_rescoring(spark):
    from cadence.config import DEFAULT
    from cadence.operators.dedup import late_batch_merge
    from cadence.operators.scoring import activity_scores
    from cadence.sources.tables import landed_events, signal_tiers

    store = _store(spark)
    root = table_root("sf0.01")
    stored.late_event_rescore(spark, root, store)
    merged = late_batch_merge(landed_events(spark, root), landed_events(spark, root, "late_app_events"))
    want = activity_scores(merged, signal_tiers(spark, root), DEFAULT).collect()
    got = store.read("rescored_activity_scores").select("cluid", "observation_date", "score").collect()
    assert_same_rows(got, want)


def test_deleted_rows_stay_deleted(spark):
    """Dropped partitions and tables do not come back when the table is registered again."""
    store, table = _store(spark), "scores"
    rows = [("a", 1.0, dt.date(2024, 1, 1)), ("b", 2.0, dt.date(2024, 1, 8))]
    df = spark.createDataFrame(rows, "cluid string, score double, observation_date date")
    stored.publish_partitions(store, df, table)
    store.drop_partition(table, "observation_date", "DATE'2024-01-08'")
    spark.sql(f"DROP TABLE {store.name(table)}")
    store.ensure_partitioned(table, stored.SCORE_SCHEMA_DDL, "observation_date")
    assert [r.cluid for r in store.read(table).collect()] == ["a"]
    store.drop_tables([table])
    store.ensure_partitioned(table, stored.SCORE_SCHEMA_DDL, "observation_date")
    assert store.read(table).count() == 0


def test_weekly_run_without_scores_empties_its_date(spark, tmp_path):
    store, day, root = _store(spark), dt.date(2024, 12, 30), table_root("sf0.001")
    assert stored.weekly_score_run(spark, root, day, store).count() > 0
    for name in ("app_events", "signal_tiers"):
        spark.read.parquet(f"{root}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert stored.weekly_score_run(spark, str(tmp_path), day, store).count() == 0
    assert store.read("weekly_activity_scores").count() == 0


def test_other_storage_format(spark):
    store = _store(spark)
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    assert store.replace(df, "as_orc", format="orc").collect() == df.collect()


def test_late_events_correct_the_answers_they_reach(spark, tmp_path):
    from cadence.plans import jobs, stored
    from cadence.sources import tables
    from compare import table_root

    root = table_root("odd")
    store = TableStore(spark, database="answers_tests", root=str(tmp_path))
    changed = {r.request_id: r for r in stored.requested_score_corrections(spark, root, store).collect()}
    requests, tiers = tables.score_requests(spark, root), tables.signal_tiers(spark, root)
    merged = stored.late_batch_merge(spark, root, store)
    new = {r.request_id: r for r in jobs.answer_requests(requests, merged, tiers, store).collect()}
    old = {r.request_id: r for r in jobs.requested_scores(spark, root).collect()}
    moved = {
        i
        for i, r in new.items()
        if r.score is not None and (old[i].score is None or abs(r.score - old[i].score) > 1e-6)
    }
    assert set(changed) == moved and moved
    assert all((r.old_score, r.new_score) == (old[i].score, new[i].score) for i, r in changed.items())

    def answers():
        return {r.request_id: tuple(r) for r in store.read("requested_answers").drop("bucket").collect()}

    def close(a, b):
        return a == b or (None not in (a, b) and abs(a - b) < 1e-9)

    after = answers()
    assert set(after) == set(new)
    assert all(r[1:4] == tuple(new[i])[1:4] and close(r[4], new[i].score) for i, r in after.items())
    late = tables.landed_events(spark, root, "late_app_events")
    again = stored.correct_answers(store, "requested_event_log", "requested_answers", late, requests, tiers)
    assert again.isEmpty()
    assert answers() == after
