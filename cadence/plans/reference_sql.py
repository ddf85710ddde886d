"""Reference SQL (DuckDB dialect) for the feature and scoring chain.

These statements state the results independently of the Spark operators: the features come
from a row-numbered lag and correlated subqueries instead of sliced windows, and the score
from one sequential list fold per observation instead of chunked folds. Tests run them over
views named after the raw tables and compare.
"""

from __future__ import annotations

# Feature table of the corrected reading, one row per event row. rn fixes the order
# (tst NULL first, then event_id) that the gap and the fold both follow.
FEATURES_CORRECTED_CTE = """
e AS (
  SELECT event_id, cluid, tst, event_type, se_action, epoch_us(tst) AS t,
         row_number() OVER (PARTITION BY cluid ORDER BY epoch_us(tst) NULLS FIRST, event_id) AS rn
  FROM {source}
),
o AS (
  SELECT *, lag(t) OVER (PARTITION BY cluid ORDER BY rn) AS prev_t FROM e
),
s AS (
  SELECT cluid, t FROM e
  WHERE se_action = 'session_started' AND cluid IS NOT NULL AND t IS NOT NULL
),
f AS (
  SELECT o.event_id, o.cluid, o.tst, o.event_type, o.se_action, o.t, o.rn,
    CASE WHEN o.cluid IS NOT NULL AND o.t IS NOT NULL THEN
      (SELECT count(*) FROM s WHERE s.cluid = o.cluid AND s.t >= o.t - 2592000000000 AND s.t <= o.t)
    END AS n_sessions_30d,
    CAST((o.t - o.prev_t) // 1000000 AS DOUBLE) / 86400e0 AS days_since_last_event,
    CASE WHEN o.cluid IS NOT NULL AND o.t IS NOT NULL THEN
      CAST((o.t - (SELECT max(s.t) FROM s WHERE s.cluid = o.cluid AND s.t < o.t)) // 1000000 AS DOUBLE) / 86400e0
    END AS days_since_last_session
  FROM o
)
"""

# Feature table of the literal reading: the tie-multiplied count over the widened open
# window, and the gap from the start of the enclosing session interval.
FEATURES_LITERAL_CTE = """
e AS (
  SELECT event_id, cluid, tst, event_type, se_action, epoch_us(tst) AS t,
         row_number() OVER (PARTITION BY cluid ORDER BY epoch_us(tst) NULLS FIRST, event_id) AS rn
  FROM {source}
),
o AS (
  SELECT *, lag(t) OVER (PARTITION BY cluid ORDER BY rn) AS prev_t FROM e
),
s AS (
  SELECT cluid, t, rn FROM e
  WHERE se_action = 'session_started' AND cluid IS NOT NULL AND t IS NOT NULL
),
sl AS (
  SELECT cluid, t AS b, lag(t) OVER (PARTITION BY cluid ORDER BY rn) AS a FROM s
),
ties AS (
  SELECT cluid, t, count(*) AS m FROM e WHERE cluid IS NOT NULL AND t IS NOT NULL GROUP BY cluid, t
),
f AS (
  SELECT o.event_id, o.cluid, o.tst, o.event_type, o.se_action, o.t, o.rn,
    CASE WHEN o.cluid IS NOT NULL AND o.t IS NOT NULL THEN
      (SELECT m FROM ties WHERE ties.cluid = o.cluid AND ties.t = o.t) *
      (SELECT count(*) FROM s WHERE s.cluid = o.cluid
         AND s.t > o.t - 2592001000000 AND s.t < o.t + 1000000)
    END AS n_sessions_30d,
    CAST((o.t - o.prev_t) // 1000000 AS DOUBLE) / 86400e0 AS days_since_last_event,
    CASE WHEN o.cluid IS NOT NULL AND o.t IS NOT NULL THEN
      (SELECT CAST((o.t - sl.a) // 1000000 AS DOUBLE) / 86400e0 FROM sl
        WHERE sl.cluid = o.cluid AND sl.a IS NOT NULL AND o.t >= sl.a AND o.t < sl.b)
    END AS days_since_last_session
  FROM o
)
"""

FEATURE_SELECT = """
SELECT event_id, cluid, tst, event_type, se_action,
       CAST(n_sessions_30d AS BIGINT) AS n_sessions_30d, days_since_last_event, days_since_last_session
FROM f
"""

_BANDS = """CASE WHEN r < -0.2e0 THEN 5e0 WHEN r < 0.2e0 THEN 0e0 WHEN r < 0.35e0 THEN -5e0
                 WHEN r < 0.5e0 THEN -7.5e0 ELSE -10e0 END"""

DELTAS_CORRECTED_CTE = (
    """,
w AS (
  SELECT se_action, arg_max(weight, CASE WHEN tier = 'main' THEN 1 ELSE 0 END) AS weight
  FROM signal_tiers GROUP BY se_action
),
fr AS (
  SELECT f.*, days_since_last_session / (30e0 / CAST(n_sessions_30d + 1 AS DOUBLE)) - 1e0 AS r FROM f
),
d AS (
  SELECT fr.cluid, fr.event_id, fr.tst, fr.se_action, fr.t, fr.rn,
    CASE WHEN days_since_last_event IS NULL THEN 0e0 ELSE -5e0 * days_since_last_event END AS decay,
    CASE WHEN fr.se_action = 'session_started' AND days_since_last_session IS NOT NULL
         THEN """
    + _BANDS
    + """ ELSE 0e0 END AS session_points,
    coalesce(w.weight, 0e0) AS signal_points
  FROM fr LEFT JOIN w ON fr.se_action = w.se_action
  WHERE fr.cluid IS NOT NULL AND fr.t IS NOT NULL
),
dd AS (SELECT *, (decay + session_points) + signal_points AS delta FROM d)
"""
)

DELTAS_LITERAL_CTE = (
    """,
w AS (
  SELECT se_action,
         arg_max(CASE WHEN tier = 'minor' AND se_action IN
                   ('insight_open', 'local_use_case_selected', 'product_selection_displayed',
                    'spendings_tab_switched') THEN 0e0 ELSE weight END,
                 CASE WHEN tier = 'minor' THEN 1 ELSE 0 END) AS weight
  FROM signal_tiers GROUP BY se_action
  UNION ALL SELECT 'insight_openlocal_use_case_selected', 2e0
  UNION ALL SELECT 'product_selection_displayedspendings_tab_switched', 2e0
),
fr AS (
  SELECT f.*, days_since_last_session / (30e0 / CAST(n_sessions_30d + 1 AS DOUBLE)) - 1e0 AS r FROM f
),
d AS (
  SELECT fr.cluid, fr.event_id, fr.tst, fr.se_action, fr.t, fr.rn,
    -5e0 * days_since_last_event AS decay,
    CASE WHEN fr.se_action = 'session_started' AND days_since_last_session IS NOT NULL
              AND n_sessions_30d IS NOT NULL
         THEN """
    + _BANDS
    + """ ELSE 0e0 END AS session_points,
    coalesce(w.weight, 0e0) AS signal_points
  FROM fr LEFT JOIN w ON fr.se_action = w.se_action
  WHERE fr.cluid IS NOT NULL AND fr.t IS NOT NULL
),
dd AS (SELECT *, (decay + session_points) + signal_points AS delta FROM d)
"""
)

WINDOW_JOIN_CTE = """,
m AS (
  SELECT CAST(x AS DATE) AS observation_date
  FROM (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-30', INTERVAL 7 DAY)) AS x)
),
j AS (
  SELECT dd.*, m.observation_date
  FROM dd JOIN m
    ON dd.t >= epoch_us(CAST(m.observation_date AS TIMESTAMP)) - 7776000000000
   AND dd.t <= epoch_us(CAST(m.observation_date AS TIMESTAMP))
)
"""


_FOLD = "list_reduce(list(delta ORDER BY t, rn), lambda acc, x: least(greatest(acc + x, -50e0), 50e0), 0e0)"


def features_sql(source: str = "app_events", literal: bool = False) -> str:
    """The feature table over an event relation."""
    cte = FEATURES_LITERAL_CTE if literal else FEATURES_CORRECTED_CTE
    return "WITH " + cte.format(source=source) + FEATURE_SELECT


def deltas_prefix(source: str = "app_events", literal: bool = False) -> str:
    """WITH clause ending in dd: scorable events with t, rn and delta."""
    feats = FEATURES_LITERAL_CTE if literal else FEATURES_CORRECTED_CTE
    return "WITH " + feats.format(source=source) + (DELTAS_LITERAL_CTE if literal else DELTAS_CORRECTED_CTE)


def scores_sql(source: str = "app_events", literal: bool = False) -> str:
    """Activity scores of every customer on every Monday of 2024 with a non-empty window."""
    body = deltas_prefix(source, literal) + WINDOW_JOIN_CTE
    if literal:
        return body + f"""SELECT cluid, observation_date,
       CASE WHEN count(*) > count(delta) THEN NULL ELSE {_FOLD} END AS score
FROM j GROUP BY cluid, observation_date"""
    return body + f"SELECT cluid, observation_date, {_FOLD} AS score FROM j GROUP BY cluid, observation_date"


EVENT_FEATURES_SQL = features_sql()
EVENT_FEATURES_LITERAL_SQL = features_sql(literal=True)
EVENT_DELTAS_SQL = (
    deltas_prefix() + "SELECT cluid, event_id, tst, se_action, decay, session_points, signal_points, delta FROM dd"
)
ACTIVITY_SCORES_SQL = scores_sql()
ACTIVITY_SCORES_LITERAL_SQL = scores_sql(literal=True)
ACTIVITY_SCORES_DEDUPLICATED_SQL = scores_sql(source="(SELECT DISTINCT * FROM app_events)")

MONDAYS_CTE = """m AS (
  SELECT CAST(x AS DATE) AS observation_date, epoch_us(x) AS mt
  FROM (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-30', INTERVAL 7 DAY)) AS x)
)"""

SCORE_HISTORY_SQL = f"SELECT * FROM ({ACTIVITY_SCORES_SQL}) ORDER BY cluid, observation_date"

LITERAL_CORRECTED_SCORE_DIFF_SQL = f"""
WITH l AS ({ACTIVITY_SCORES_LITERAL_SQL}), c AS ({ACTIVITY_SCORES_SQL})
SELECT c.cluid, c.observation_date, l.score AS score_literal, c.score AS score_corrected,
       (l.score IS NULL OR abs(l.score - c.score) > 1e-9 * greatest(abs(l.score), abs(c.score))) AS differs
FROM c JOIN l ON c.cluid = l.cluid AND c.observation_date = l.observation_date
"""

CUSTOMER_SCORE_TRAJECTORY_SQL = f"""
WITH sc AS ({ACTIVITY_SCORES_SQL}), {MONDAYS_CTE},
g AS (SELECT c.cluid, m.observation_date FROM (SELECT DISTINCT cluid FROM sc) c CROSS JOIN m)
SELECT g.cluid, list(sc.score ORDER BY g.observation_date) AS weekly_scores, count(sc.score) AS n_scored
FROM g LEFT JOIN sc ON g.cluid = sc.cluid AND g.observation_date = sc.observation_date
GROUP BY g.cluid
"""

CUSTOMER_LATEST_SCORE_SQL = f"""
SELECT cluid, max(observation_date) AS latest_observation_date, arg_max(score, observation_date) AS score
FROM ({ACTIVITY_SCORES_SQL}) GROUP BY cluid
"""

SCORE_WEEK_OVER_WEEK_SQL = f"""
WITH sc AS ({ACTIVITY_SCORES_SQL})
SELECT a.cluid, a.observation_date, a.score, b.score AS prev_score, a.score - b.score AS score_change
FROM sc a LEFT JOIN sc b ON a.cluid = b.cluid AND b.observation_date = a.observation_date - INTERVAL 7 DAY
"""

SCORE_WEEKLY_SUMMARY_SQL = f"""
WITH sc AS ({ACTIVITY_SCORES_SQL})
SELECT observation_date, count(*) AS n_scores,
       count(*) FILTER (WHERE score = 50e0) AS n_at_upper, count(*) FILTER (WHERE score = -50e0) AS n_at_lower,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score,
       (SELECT count(DISTINCT cluid) FROM app_events) - count(*) AS n_without_score
FROM sc GROUP BY observation_date
"""

OBSERVATION_LIMIT_SQL = f"""
WITH sc AS ({ACTIVITY_SCORES_SQL}), {MONDAYS_CTE},
k AS (
  SELECT c.cluid, m.observation_date FROM (SELECT DISTINCT cluid FROM app_events) c CROSS JOIN m
  ORDER BY c.cluid NULLS FIRST, m.observation_date LIMIT 1000
)
SELECT sc.* FROM sc JOIN k ON sc.cluid = k.cluid AND sc.observation_date = k.observation_date
"""

WEEKLY_SCORE_RUN_SQL = f"SELECT * FROM ({ACTIVITY_SCORES_SQL}) WHERE observation_date = DATE '2024-12-30'"

_NEW_LATE = "(SELECT DISTINCT * FROM late_app_events WHERE event_id NOT IN (SELECT event_id FROM app_events))"
LATE_BATCH_MERGE_SQL = f"SELECT * FROM app_events UNION ALL SELECT * FROM {_NEW_LATE}"

LATE_EVENT_RESCORE_SQL = f"""
WITH o AS ({ACTIVITY_SCORES_SQL}),
n AS ({scores_sql(source="(SELECT * FROM app_events UNION ALL SELECT * FROM " + _NEW_LATE + ")")})
SELECT n.cluid, n.observation_date, o.score AS old_score, n.score AS new_score
FROM n LEFT JOIN o ON n.cluid = o.cluid AND n.observation_date = o.observation_date
WHERE o.score IS NULL OR abs(o.score - n.score) > 1e-9 * greatest(abs(o.score), abs(n.score))
"""

REQUESTED_SCORES_SQL = (
    deltas_prefix()
    + """,
r AS (SELECT DISTINCT * FROM score_requests),
j AS (
  SELECT r.request_id, dd.t, dd.rn, dd.delta FROM r JOIN dd
    ON dd.cluid = r.cluid
   AND dd.t >= epoch_us(CAST(r.observation_date AS TIMESTAMP)) - 7776000000000
   AND dd.t <= epoch_us(CAST(r.observation_date AS TIMESTAMP))
),
fo AS (SELECT request_id, count(*) AS n_events, """
    + _FOLD
    + """ AS score FROM j GROUP BY request_id)
SELECT r.request_id, r.cluid, r.observation_date, coalesce(fo.n_events, 0) AS n_events, fo.score
FROM r LEFT JOIN fo ON r.request_id = fo.request_id
"""
)

OBSERVATION_GRID_SQL = f"""
WITH {MONDAYS_CTE}
SELECT c.cluid, m.observation_date FROM (SELECT DISTINCT cluid FROM app_events) c CROSS JOIN m
"""

OBSERVATION_EVENTS_SQL = (
    "WITH "
    + FEATURES_CORRECTED_CTE.format(source="app_events")
    + ", "
    + MONDAYS_CTE
    + """
SELECT f.cluid, m.observation_date, f.event_id, f.tst, f.event_type, f.se_action,
       CAST(f.n_sessions_30d AS BIGINT) AS n_sessions_30d, f.days_since_last_event, f.days_since_last_session
FROM f JOIN m ON f.t >= m.mt - 7776000000000 AND f.t <= m.mt
WHERE f.cluid IS NOT NULL AND f.t IS NOT NULL
"""
)

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'features' AS stage, count(*) AS n_rows FROM app_events
UNION ALL SELECT 'observations', (SELECT count(*) FROM ({OBSERVATION_GRID_SQL}))
UNION ALL SELECT 'observation_events', (SELECT count(*) FROM ({OBSERVATION_EVENTS_SQL}))
"""

FEATURE_TIMELINE_SQL = f"SELECT * FROM ({EVENT_FEATURES_SQL}) ORDER BY cluid NULLS FIRST, tst NULLS FIRST, event_id"

SESSION_LAG_SQL = """
SELECT cluid, event_id, tst AS tst_session,
       lag(tst) OVER (PARTITION BY cluid ORDER BY epoch_us(tst) NULLS FIRST, event_id) AS tst_last_session
FROM app_events WHERE se_action = 'session_started'
"""

ENCLOSING_SESSION_SQL = f"""
WITH sl AS ({SESSION_LAG_SQL}),
sp AS (SELECT cluid, tst_last_session AS a, tst_session AS b FROM sl
       WHERE cluid IS NOT NULL AND tst_last_session IS NOT NULL AND tst_session IS NOT NULL)
SELECT e.cluid, e.event_id, e.tst, sp.a AS span_start, sp.b AS span_end
FROM app_events e LEFT JOIN sp ON e.cluid = sp.cluid AND e.tst >= sp.a AND e.tst < sp.b
"""

SESSION_DELAY_SQL = (
    "WITH "
    + FEATURES_CORRECTED_CTE.format(source="app_events")
    + """,
x AS (
  SELECT cluid, event_id, tst, CAST(n_sessions_30d AS BIGINT) AS n_sessions_30d, days_since_last_session,
         30e0 / CAST(n_sessions_30d + 1 AS DOUBLE) AS expected_gap_days,
         days_since_last_session / (30e0 / CAST(n_sessions_30d + 1 AS DOUBLE)) - 1e0 AS r
  FROM f WHERE se_action = 'session_started' AND cluid IS NOT NULL AND t IS NOT NULL
)
SELECT cluid, event_id, tst, n_sessions_30d, days_since_last_session, expected_gap_days, r AS delay,
       CASE WHEN r IS NULL THEN 0e0 ELSE """
    + _BANDS
    + """ END AS points
FROM x
"""
)

SESSION_DELAY_BAND_COUNTS_SQL = f"""
WITH s AS ({SESSION_DELAY_SQL}),
w AS (SELECT CAST(timezone('UTC', tst) AS DATE) AS d, points, delay FROM s)
SELECT CAST(d - (isodow(d) - 1) * INTERVAL 1 DAY AS DATE) AS week_start, points,
       delay IS NOT NULL AS has_prior_session, count(*) AS n_sessions
FROM w GROUP BY 1, 2, 3
"""

_FUSED = "('insight_open', 'local_use_case_selected', 'product_selection_displayed', 'spendings_tab_switched')"
SIGNAL_WEIGHTS_SQL = f"""
SELECT se_action,
  CAST(coalesce(max(CASE WHEN tier = 'minor' THEN CASE WHEN se_action IN {_FUSED} THEN 0e0 ELSE weight END END),
                max(CASE WHEN tier = 'main' THEN weight END)) AS DOUBLE) AS weight_literal,
  CAST(coalesce(max(CASE WHEN tier = 'main' THEN weight END),
                max(CASE WHEN tier = 'minor' THEN weight END)) AS DOUBLE) AS weight_corrected
FROM signal_tiers GROUP BY se_action
"""

_UTC_DATE = "CAST(timezone('UTC', tst) AS DATE)"

EVENT_SCAN_SQL = "SELECT cluid, tst, event_type, se_action, event_id FROM app_events"
EVENT_TOTALS_SQL = "SELECT count(*) AS n_events, count(DISTINCT cluid) AS n_cluid FROM app_events"
EVENTS_BY_TYPE_SQL = "SELECT event_type, count(*) AS n_events FROM app_events GROUP BY event_type ORDER BY n_events DESC"
EVENTS_BY_ACTION_SQL = "SELECT se_action, count(*) AS n_events FROM app_events GROUP BY se_action ORDER BY n_events DESC"
CUSTOMER_EVENT_RATE_SQL = (
    "SELECT cluid, least(count(*) / 365e0, 20e0) AS avg_events_per_day FROM app_events "
    "GROUP BY cluid ORDER BY avg_events_per_day DESC"
)
DAILY_EVENT_COUNTS_SQL = f"""
SELECT {_UTC_DATE} AS date_valid, CAST(dayofweek({_UTC_DATE}) + 1 AS INTEGER) AS dow, count(*) AS n_events
FROM app_events GROUP BY 1, 2 ORDER BY 1 NULLS FIRST
"""
DISTINCT_CUSTOMERS_SQL = "SELECT DISTINCT cluid FROM app_events"
RATE_SUMMARY_SQL = f"""
WITH r AS ({CUSTOMER_EVENT_RATE_SQL})
SELECT count(*) AS n_customers, avg(avg_events_per_day) AS mean_rate, stddev_samp(avg_events_per_day) AS std_rate,
       min(avg_events_per_day) AS min_rate, quantile_cont(avg_events_per_day, 0.25) AS q25_rate,
       quantile_cont(avg_events_per_day, 0.5) AS median_rate, quantile_cont(avg_events_per_day, 0.75) AS q75_rate,
       max(avg_events_per_day) AS max_rate
FROM r
"""
EVENT_SUMMARY_SQL = """
WITH v AS (
  SELECT 'cluid' AS column_name, cluid AS value FROM app_events
  UNION ALL SELECT 'tst', strftime(timezone('UTC', tst), '%Y-%m-%d %H:%M:%S.%f') FROM app_events
  UNION ALL SELECT 'event_type', event_type FROM app_events
  UNION ALL SELECT 'se_action', se_action FROM app_events
),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS k FROM c),
t AS (SELECT column_name, sum(n) AS n_values, count(*) AS n_unique FROM c GROUP BY 1)
SELECT t.column_name, CAST(t.n_values AS BIGINT) AS n_values, t.n_unique, r.value AS top_value, r.n AS top_count,
       CASE WHEN t.column_name = 'tst' THEN (SELECT min(tst) FROM app_events) END AS first_tst,
       CASE WHEN t.column_name = 'tst' THEN (SELECT max(tst) FROM app_events) END AS last_tst
FROM t JOIN r ON t.column_name = r.column_name AND r.k = 1
"""
EVENT_TYPE_ACTION_COUNTS_SQL = """
SELECT event_type, se_action, count(*) AS n_events, count(DISTINCT cluid) AS n_customers
FROM app_events GROUP BY event_type, se_action
"""
DAILY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT {_UTC_DATE} AS activity_date, count(DISTINCT cluid) AS n_customers,
       count(DISTINCT CASE WHEN se_action = 'session_started' THEN cluid END) AS n_session_customers,
       count(*) AS n_events
FROM app_events WHERE cluid IS NOT NULL AND tst IS NOT NULL GROUP BY 1
"""
CUSTOMER_SESSION_STATS_SQL = f"""
WITH e AS (SELECT * FROM app_events WHERE cluid IS NOT NULL AND tst IS NOT NULL),
s AS (
  SELECT cluid, epoch_us(tst) - lag(epoch_us(tst)) OVER (PARTITION BY cluid ORDER BY tst, event_id) AS g
  FROM e WHERE se_action = 'session_started'
),
g AS (SELECT cluid, avg(g / 86400000000e0) AS mean_session_gap_days FROM s GROUP BY cluid)
SELECT e.cluid, count(*) AS n_events, count(*) FILTER (WHERE se_action = 'session_started') AS n_sessions,
       count(DISTINCT {_UTC_DATE}) AS n_active_days, min(tst) AS first_tst, max(tst) AS last_tst,
       any_value(g.mean_session_gap_days) AS mean_session_gap_days
FROM e LEFT JOIN g ON e.cluid = g.cluid GROUP BY e.cluid
"""
WEEKLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {MONDAYS_CTE},
e AS (SELECT cluid, epoch_us(tst) AS t FROM app_events WHERE cluid IS NOT NULL AND tst IS NOT NULL)
SELECT m.observation_date,
  (SELECT count(DISTINCT cluid) FROM e WHERE e.t >= m.mt - 604800000000 AND e.t < m.mt) AS n_active_7d,
  (SELECT count(DISTINCT cluid) FROM e WHERE e.t >= m.mt - 7776000000000 AND e.t <= m.mt) AS n_active_90d
FROM m
"""
LATE_ARRIVAL_REPORT_SQL = f"""
WITH e AS (
  SELECT {_UTC_DATE} AS d, epoch_us(loaded_at) - epoch_us(tst) AS dl FROM app_events
  WHERE epoch_us(tst) >= 1704067200000000 AND epoch_us(tst) < 1735689600000000
)
SELECT d AS event_date, count(*) AS n_events,
       count(*) FILTER (WHERE dl <= 60000000) AS n_within_1m,
       count(*) FILTER (WHERE dl > 60000000 AND dl <= 3600000000) AS n_within_1h,
       count(*) FILTER (WHERE dl > 3600000000 AND dl <= 86400000000) AS n_within_1d,
       count(*) FILTER (WHERE dl > 86400000000) AS n_later,
       CAST(trunc(max(dl) / 1000000e0) AS BIGINT) AS max_delay_seconds
FROM e GROUP BY d
"""
EVENT_QUALITY_REPORT_SQL = """
SELECT 'null_cluid' AS check_name, count(*) FILTER (WHERE cluid IS NULL) AS n_rows FROM app_events
UNION ALL SELECT 'null_tst', count(*) FILTER (WHERE tst IS NULL) FROM app_events
UNION ALL SELECT 'null_event_type', count(*) FILTER (WHERE event_type IS NULL) FROM app_events
UNION ALL SELECT 'null_se_action', count(*) FILTER (WHERE se_action IS NULL) FROM app_events
UNION ALL SELECT 'cluid_too_long', count(*) FILTER (WHERE length(cluid) > 32) FROM app_events
UNION ALL SELECT 'text_too_long', count(*) FILTER (WHERE length(event_type) > 64 OR length(se_action) > 64) FROM app_events
UNION ALL SELECT 'cluid_not_8_digits', count(*) FILTER (WHERE cluid IS NOT NULL AND NOT regexp_full_match(cluid, '[0-9]{8}')) FROM app_events
UNION ALL SELECT 'tst_outside_2024', count(*) FILTER (WHERE epoch_us(tst) < 1704067200000000 OR epoch_us(tst) >= 1735689600000000) FROM app_events
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS c FROM app_events GROUP BY event_id, cluid, tst, event_type, se_action, loaded_at)
UNION ALL SELECT 'loaded_over_1_day_late', count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(tst) > 86400000000) FROM app_events
"""
REQUEST_QUALITY_REPORT_SQL = """
SELECT 'null_cluid' AS check_name, count(*) FILTER (WHERE cluid IS NULL) AS n_rows FROM score_requests
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE observation_date IS NULL) FROM score_requests
UNION ALL SELECT 'unknown_customer', count(*) FROM score_requests
  WHERE cluid IS NOT NULL AND cluid NOT IN (SELECT cluid FROM app_events WHERE cluid IS NOT NULL)
UNION ALL SELECT 'not_monday', count(*) FILTER (WHERE isodow(observation_date) <> 1) FROM score_requests
UNION ALL SELECT 'outside_2024', count(*) FILTER (WHERE year(observation_date) <> 2024) FROM score_requests
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS c FROM score_requests GROUP BY request_id, cluid, observation_date, requested_at)
UNION ALL SELECT 'repeated_question', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
  SELECT count(DISTINCT request_id) AS c FROM score_requests
  WHERE cluid IS NOT NULL AND observation_date IS NOT NULL GROUP BY cluid, observation_date)
"""
UNUSED_WEIGHT_REPORT_SQL = f"""
SELECT se_action, weight_corrected AS weight FROM ({SIGNAL_WEIGHTS_SQL})
WHERE se_action NOT IN (SELECT se_action FROM app_events WHERE se_action IS NOT NULL)
"""
EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM app_events"
DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, any_value(cluid) AS cluid, any_value(tst) AS tst, count(*) AS n_copies
FROM app_events GROUP BY event_id HAVING count(*) > 1
"""
EVENT_BATCHES_UNION_SQL = "SELECT * FROM app_events UNION ALL SELECT * FROM late_app_events"
EVENT_INGEST_SQL = """
SELECT event_id, cluid, tst, event_type, se_action FROM app_events
WHERE coalesce(length(cluid), 0) <= 32 AND coalesce(length(event_type), 0) <= 64 AND coalesce(length(se_action), 0) <= 64
"""
RANK_SOFTMAX_WEIGHTS_SQL = """
WITH v AS (
  SELECT name, kind, freq_rank,
         exp((count(*) OVER (PARTITION BY kind) + 2 - freq_rank) / CASE kind WHEN 'se_action' THEN 60e0 ELSE 10e0 END) AS z
  FROM vocabulary
)
SELECT name, kind, freq_rank, exp(z) / sum(exp(z)) OVER (PARTITION BY kind) AS probability FROM v
"""
OBSERVATIONS_WITHOUT_EVENTS_SQL = f"""
WITH {MONDAYS_CTE},
e AS (SELECT cluid, epoch_us(tst) AS t, tst FROM app_events WHERE cluid IS NOT NULL AND tst IS NOT NULL),
g AS (SELECT c.cluid, m.observation_date, m.mt FROM (SELECT DISTINCT cluid FROM app_events WHERE cluid IS NOT NULL) c CROSS JOIN m)
SELECT g.cluid, g.observation_date,
       (SELECT max(e.tst) FROM e WHERE e.cluid = g.cluid AND e.t < g.mt - 7776000000000) AS last_event_tst
FROM g
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.cluid = g.cluid AND e.t >= g.mt - 7776000000000 AND e.t <= g.mt)
"""
STREAMING_DAILY_COUNTS_SQL = f"""
SELECT {_UTC_DATE} AS event_date,
       count(*) FILTER (WHERE epoch_us(loaded_at) < (epoch_us(CAST({_UTC_DATE} AS TIMESTAMP)) + 3 * 86400000000)) AS n_events,
       count(*) FILTER (WHERE epoch_us(loaded_at) >= (epoch_us(CAST({_UTC_DATE} AS TIMESTAMP)) + 3 * 86400000000)) AS n_late_dropped
FROM app_events WHERE tst IS NOT NULL GROUP BY 1
"""
STREAMING_CUSTOMER_LAST_SEEN_SQL = """
SELECT cluid, count(*) AS n_events, min(tst) AS first_tst, max(tst) AS last_tst,
       max(CASE WHEN se_action = 'session_started' THEN tst END) AS last_session_tst, max(loaded_at) AS last_loaded_at
FROM app_events WHERE cluid IS NOT NULL GROUP BY cluid
"""

_BAND_SQL = "CASE WHEN {x} IS NULL THEN 'none' WHEN {x} > 25e0 THEN 'high' WHEN {x} >= -25e0 THEN 'mid' ELSE 'low' END"
SCORE_BAND_TRANSITIONS_SQL = f"""
WITH sc AS ({ACTIVITY_SCORES_SQL}), {MONDAYS_CTE},
c AS (SELECT DISTINCT cluid FROM sc),
g AS (SELECT c.cluid, m.observation_date FROM c CROSS JOIN m WHERE m.observation_date >= DATE '2024-01-08'),
p AS (
  SELECT g.observation_date, a.score AS prev, b.score AS cur
  FROM g
  LEFT JOIN sc a ON a.cluid = g.cluid AND a.observation_date = g.observation_date - INTERVAL 7 DAY
  LEFT JOIN sc b ON b.cluid = g.cluid AND b.observation_date = g.observation_date
  WHERE a.score IS NOT NULL OR b.score IS NOT NULL
)
SELECT observation_date, {_BAND_SQL.format(x="prev")} AS from_band, {_BAND_SQL.format(x="cur")} AS to_band,
       count(*) AS n_customers
FROM p GROUP BY 1, 2, 3
"""

SESSION_GAP_HISTOGRAM_SQL = f"""
WITH s AS ({SESSION_DELAY_SQL}),
w AS (
  SELECT CAST(timezone('UTC', tst) AS DATE) AS d, delay,
    CASE WHEN days_since_last_session IS NULL THEN 'first session'
         WHEN days_since_last_session <= 0e0 THEN 'same time'
         WHEN days_since_last_session <= 1e0 THEN 'up to 1 day'
         WHEN days_since_last_session <= 2e0 THEN '1-2 days'
         WHEN days_since_last_session <= 4e0 THEN '2-4 days'
         WHEN days_since_last_session <= 7e0 THEN '4-7 days'
         WHEN days_since_last_session <= 14e0 THEN '7-14 days'
         WHEN days_since_last_session <= 30e0 THEN '14-30 days'
         ELSE 'over 30 days' END AS gap_class
  FROM s
)
SELECT CAST(d - (isodow(d) - 1) * INTERVAL 1 DAY AS DATE) AS week_start, gap_class,
       count(*) AS n_sessions, avg(delay) AS mean_delay
FROM w GROUP BY 1, 2
"""
