"""Queries without reference SQL, against brute-force versions or their stated error bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cadence.config import DEFAULT
from cadence.functions import clamp
from cadence.functions.text import edit_candidates
from cadence.operators import approx
from cadence.plans import jobs
from compare import duck, table_root


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _check_trace_chains(spark, root, cfg=None):
    from cadence.config import DEFAULT
    from cadence.operators.reports import score_trace
    from cadence.operators.scoring import activity_scores
    from cadence.sources.tables import landed_events, signal_tiers

    cfg = cfg or DEFAULT
    events, tiers = landed_events(spark, root), signal_tiers(spark, root)
    trace = score_trace(events, tiers, cfg).collect()
    scores = {(r.cluid, r.observation_date): r.score for r in activity_scores(events, tiers, cfg).collect()}
    by_obs = defaultdict(list)
    for r in trace:
        by_obs[(r.cluid, r.observation_date)].append(r)
    assert set(by_obs) == set(scores)
    for key, rows in by_obs.items():
        rows.sort(key=lambda r: r.step)
        assert [r.step for r in rows] == list(range(1, len(rows) + 1))
        assert rows[0].prior_score == 0.0
        for prev, cur in zip(rows, rows[1:]):
            assert cur.prior_score == prev.score
        for r in rows:
            assert math.isclose(r.score, min(50.0, max(-50.0, r.prior_score + r.delta)), rel_tol=1e-9, abs_tol=1e-9)
        assert rows[-1].score == scores[key]


def test_score_trace_chains_to_scores(spark):
    _check_trace_chains(spark, table_root("odd"))


def test_score_attribution_matches_trace(spark):
    root = table_root("sf0.01")
    trace = jobs.score_trace(spark, root).collect()
    att = {(r.cluid, r.observation_date): r for r in jobs.score_attribution(spark, root).collect()}
    acc = defaultdict(lambda: [0, 0.0, 0])
    for r in trace:
        a = acc[(r.cluid, r.observation_date)]
        a[0] += 1
        a[1] += r.delta
        raw = r.prior_score + r.delta
        a[2] += raw < -50 or raw > 50
    assert set(acc) == set(att)
    for key, (n, total, clamped) in acc.items():
        row = att[key]
        assert row.n_events == n and row.n_clamped_steps == clamped
        assert math.isclose(row.unclamped_total, total, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(
            row.total_decay + row.total_session_points + row.total_signal_points, total, rel_tol=1e-9, abs_tol=1e-6
        )
        if clamped == 0:
            assert math.isclose(row.score, row.unclamped_total, rel_tol=1e-9, abs_tol=1e-6)


def test_cut_steps_are_counted_for_any_starting_score(spark):
    rng = random.Random(5)
    lists = [[rng.choice([-30.0, -8.5, -0.25, 0.0, 0.5, 6.0, 40.0, 130.0]) for _ in range(rng.randint(1, 40))] for _ in range(60)]
    rows = [(i, x, ds) for i, ds in enumerate(lists) for x in (-50.0, -49.5, -12.0, 0.0, 33.25, 50.0)]
    frame = spark.createDataFrame(rows, "i int, x double, ds array<double>")
    cuts = clamp.cut_counts(F.col("ds"), -50.0, 50.0)
    got = frame.withColumn("cuts", cuts).select("x", "ds", clamp.count_cuts(F.col("x"), F.col("cuts"), -50.0, 50.0).alias("n"))
    for x, ds, n in got.collect():
        expected = 0
        for d in ds:
            expected += not -50 <= x + d <= 50
            x = min(max(x + d, -50.0), 50.0)
        assert n == expected


@pytest.mark.parametrize(
    "job", [jobs.session_delay, jobs.session_gap_histogram, jobs.session_lag, jobs.session_delay_band_counts]
)
def test_features_keep_no_table_of_single_events(spark, job):
    """Grouping by event would hold every event of a task in memory twice."""
    plan = job(spark, table_root("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Aggregate [" in line and "event_id" in line for line in plan.splitlines())


def test_unknown_action_report_brute_force(spark):
    root = table_root("odd")
    got = {r.se_action: r for r in jobs.unknown_action_report(spark, root).collect()}
    con = duck(root)
    weighted = sorted({r[0] for r in con.execute("SELECT se_action FROM signal_tiers").fetchall()})
    vocab = {r[0] for r in con.execute("SELECT name FROM vocabulary WHERE kind = 'se_action'").fetchall()}
    rows = con.execute(
        "SELECT se_action, count(*), count(DISTINCT cluid) FROM app_events WHERE se_action IS NOT NULL GROUP BY 1"
    ).fetchall()
    want = {}
    for action, n, nc in rows:
        if action in weighted:
            continue
        near = min(((d, w) for w in weighted if (d := _levenshtein(action, w)) <= 2), default=(None, None))[1]
        want[action] = (n, nc, action in vocab, near)
    assert set(got) == set(want)
    for action, (n, nc, inv, near) in want.items():
        r = got[action]
        assert (r.n_events, r.n_customers, r.in_vocabulary, r.nearest_weighted) == (n, nc, inv, near), action


def test_approx_distinct_customers_daily_bounds(spark):
    root = table_root("sf0.01")
    got = {r.activity_date: r.approx_customers for r in jobs.approx_distinct_customers_daily(spark, root).collect()}
    exact = {r.activity_date: r.n_customers for r in jobs.daily_active_customers(spark, root).collect()}
    assert set(got) == set(exact)
    for d, c in exact.items():
        if c <= 100:
            assert got[d] == c
        else:
            assert math.floor(0.95 * c) <= got[d] <= math.ceil(1.05 * c)


def _rank_ok(values, value, p):
    values = sorted(values)
    n = len(values)
    target, tol = math.ceil(p * n), math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_quantiles_rank_error(spark):
    root = table_root("sf0.01")
    rates = [r.avg_events_per_day for r in jobs.customer_event_rate(spark, root).collect()]
    q = jobs.approx_rate_quartiles(spark, root).first()
    for value, p in [(q.approx_q25, 0.25), (q.approx_median, 0.5), (q.approx_q75, 0.75)]:
        assert _rank_ok(rates, value, p)
    scores = defaultdict(list)
    for r in jobs.activity_scores(spark, root).collect():
        scores[r.observation_date].append(r.score)
    got = jobs.approx_score_quantiles(spark, root).collect()
    assert {r.observation_date for r in got} == set(scores)
    for r in got:
        for value, p in [(r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)]:
            assert _rank_ok(scores[r.observation_date], value, p)


def test_approx_top_actions_bounds(spark):
    root = table_root("odd")
    got = {r.se_action: r.approx_count for r in jobs.approx_top_actions(spark, root).collect()}
    exact = Counter(dict(duck(root).execute(
        "SELECT se_action, count(*) FROM app_events WHERE se_action IS NOT NULL GROUP BY 1").fetchall()))
    n = sum(exact.values())
    assert len(got) <= 20
    assert all(a in got for a, c in exact.items() if c > 0.02 * n)
    assert all(abs(got[a] - exact[a]) <= 0.001 * n for a in got)
    smallest = min(got.values())
    assert all(c <= smallest + 0.001 * n for a, c in exact.items() if a not in got)


def test_every_frequent_action_is_returned(spark):
    counts = {f"often_{i:02}": 30 + i for i in range(25)} | {f"rare_{i}": 2 for i in range(9)} | {None: 500}
    rows = [(action,) for action, n in counts.items() for _ in range(n)]
    events = spark.createDataFrame(rows, "se_action string")
    got = {r.se_action: r.approx_count for r in approx.approx_top_actions(events).collect()}
    assert got == {a: n for a, n in counts.items() if a and a.startswith("often")}
    assert approx.approx_top_actions(events.limit(0)).count() == 0


def test_weighted_category_assign_repeatable_and_fitting(spark):
    root = table_root("sf0.01")
    first = jobs.weighted_category_assign(spark, root, seed=7)
    rows = first.collect()
    again = jobs.weighted_category_assign(spark, root, seed=7).repartition(5).collect()
    assert sorted(rows) == sorted(again)
    n_ids = duck(root).execute("SELECT count(DISTINCT event_id) FROM app_events").fetchone()[0]
    assert len(rows) == n_ids == len({r.event_id for r in rows})
    probs = {r.name: r.probability for r in jobs.rank_softmax_weights(spark, root).where(F.col("kind") == "se_action").collect()}
    counts = Counter(r.drawn_action for r in rows)
    assert set(counts) <= set(probs)
    for name, p in probs.items():
        e = n_ids * p
        if e >= 100:
            assert abs(counts[name] - e) <= 5 * math.sqrt(e), name


def test_softmax_endpoints(spark):
    rows = jobs.rank_softmax_weights(spark, table_root("sf0.01")).collect()
    by = {(r.kind, r.freq_rank): r.probability for r in rows}
    assert math.isclose(by[("se_action", 1)], 0.103592204, abs_tol=1e-9)
    assert math.isclose(by[("se_action", 122)], 0.000123250, abs_tol=1e-9)
    assert math.isclose(by[("event_type", 1)], 0.350677840, abs_tol=1e-9)
    assert math.isclose(by[("event_type", 16)], 0.004989438, abs_tol=1e-9)


def test_ordered_outputs(spark):
    root = table_root("odd")
    hist = [(r.cluid, r.observation_date) for r in jobs.score_history(spark, root).collect()]
    assert hist == sorted(hist)
    tl = [(r.cluid is not None, r.cluid or "", r.tst is not None, r.tst, r.event_id)
          for r in jobs.feature_timeline(spark, root).collect()]
    assert tl == sorted(tl, key=lambda x: (x[0], x[1], x[2], x[3] or 0, x[4]))
    daily = [r.date_valid for r in jobs.daily_event_counts(spark, root).collect()]
    assert daily[0] is None and daily[1:] == sorted(daily[1:])
    counts = [r.n_events for r in jobs.events_by_action(spark, root).collect()]
    assert counts == sorted(counts, reverse=True)


def test_edit_candidates_set_very_long_names_aside(spark):
    names = ["card_opened", "card_opend", "card_openedxy", "card_openedxyz", "x" * 5000, ""]
    left = spark.createDataFrame([(n,) for n in names], "a string")
    right = spark.createDataFrame([("card_opened",), (None,)], "b string")
    got = {r.a for r in edit_candidates(left, right, "a", "b", 2).collect()}
    assert got == {"card_opened", "card_opend", "card_openedxy"}
    assert edit_candidates(left, right.limit(0), "a", "b", 2).count() == 0


def test_requests_may_ask_for_any_date(spark, tmp_path):
    """Dates at both ends of the calendar find no events and do no harm to other requests."""
    import datetime as dt

    for name in ("app_events", "signal_tiers"):
        spark.read.parquet(f"{table_root('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    requests = spark.read.parquet(f"{table_root('sf0.001')}/score_requests.parquet").limit(20)
    customer = requests.where("cluid IS NOT NULL").first().cluid
    far = [(-i, customer, day, None) for i, day in enumerate([dt.date(1, 1, 5), dt.date(1900, 1, 1), dt.date(9999, 12, 31)], 1)]
    requests.unionByName(spark.createDataFrame(far, requests.schema)).write.parquet(f"{tmp_path}/score_requests.parquet")
    got = {r.request_id: r for r in jobs.requested_scores(spark, str(tmp_path)).collect()}
    assert [(got[-i].n_events, got[-i].score) for i in (1, 2, 3)] == [(0, None)] * 3
    want = {r.request_id: r for r in jobs.requested_scores(spark, table_root("sf0.001")).collect()}
    assert all(r == want[i] for i, r in got.items() if i > 0)


def test_a_request_is_not_listed_for_every_day_of_its_window(spark):
    """The requests may be broadcast, so they must stay about as small as they came."""
    from cadence.operators.scoring import request_spans

    dates = "explode(sequence(DATE'2023-12-01', DATE'2024-12-31')) AS observation_date"
    requests = spark.range(1).selectExpr("'a' AS cluid", dates)
    assert request_spans(requests, DEFAULT).count() <= 2 * requests.count()
