"""Small event tables built by the tests, covering the edge cases of the scoring rules."""

import datetime as dt

from pyspark.sql import SparkSession

from cadence.sources.tables import EVENT_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


# (event_id, cluid, tst, se_action, n literal, n corrected, gap, session gap literal, corrected)
TIMELINE = [
    (1, "A", "2024-01-01 12:00:00", "session_started", 1, 1, None, 0.0, None),
    (2, "A", "2024-04-02 12:00:00", "session_started", 1, 1, 92.0, 0.0, 92.0),
    (3, "A", "2024-04-03 12:00:00", "portfolio_overview_displayed", 1, 1, 1.0, 1.0, 1.0),
    (4, "A", "2024-04-05 12:00:00", "session_started", 2, 2, 2.0, None, 3.0),
    (5, "A", "2024-04-08 00:00:00", "inbox_opened", 2, 2, 2.5, None, 2.5),
    (6, "A", "2024-04-08 06:00:00", "portfolio_overview_displayed", 2, 2, 0.25, None, 2.75),
    (7, "B", "2024-01-01 00:00:00", "other", 0, 0, None, None, None),
    (8, "B", "2024-04-02 00:00:00", "other", 0, 0, 92.0, None, None),
    (9, "B", "2024-04-03 00:00:00", "session_started", 2, 1, 1.0, None, None),
    (10, "B", "2024-04-03 00:00:00", "local_use_case_selected", 2, 1, 0.0, None, None),
    (11, "B", "2024-04-04 00:00:00", "bulk_recategorization_triggered", 1, 1, 1.0, None, 1.0),
    (12, "C", "2024-03-01 00:00:00.200000", "other", 1, 0, None, None, None),
    (13, "C", "2024-03-01 00:00:00.700000", "session_started", 1, 1, 0.0, None, None),
    (14, "C", "2024-03-31 00:00:01.600000", "other", 1, 0, 30.0, None, 30.0),
    (15, "C", "2024-03-31 00:00:01.700000", "other", 0, 0, 0.0, None, 2592001 / 86400),
    (16, "D", "2024-01-08 12:00:00", "other", 0, 0, None, None, None),
    (17, "D", "2024-01-09 00:00:00", "portfolio_overview_displayed", 0, 0, 0.5, None, None),
    (18, "D", "2024-01-09 06:00:00", "session_started", 1, 1, 0.25, 0.0, None),
    (19, "D", "2024-01-09 12:00:00", "session_started", 2, 2, 0.25, None, 0.25),
    (20, "D", "2024-01-11 12:00:00", "other", 2, 2, 2.0, None, 2.0),
]

# (cluid, observation_date, literal score, corrected score); None is a NULL score.
SELECTED_SCORES = [
    ("A", dt.date(2024, 1, 8), None, 20.0),
    ("A", dt.date(2024, 4, 8), -39.5, -34.5),
    ("A", dt.date(2024, 4, 15), -25.75, -20.75),
    ("B", dt.date(2024, 1, 1), None, 0.0),
    ("B", dt.date(2024, 4, 8), -38.0, -33.0),
    ("C", dt.date(2024, 4, 8), None, -50.0),
    ("D", dt.date(2024, 4, 8), 40.0, 40.0),
]
NO_SCORE = [("A", dt.date(2024, 1, 1)), ("D", dt.date(2024, 4, 15))]

# (event_id, cluid, tst, se_action): NULL customer and NULL time.
NULL_KEYS = [
    (1, None, "2024-01-02 00:00:00", "session_started"),
    (2, None, "2024-01-03 00:00:00", "other"),
    (3, "E", None, "session_started"),
    (4, "E", "2024-01-02 00:00:00", "session_started"),
]

# Weight tiers as the weight list gives them.
TIERS = [
    ("session_started", "main", 20.0, 1),
    ("securities_account_overview_displayed", "main", 15.0, 2),
    ("portfolio_overview_displayed", "main", 15.0, 3),
    ("product_selection_confirmed", "main", 7.5, 4),
    ("securities_orders_button_selected", "main", 7.5, 5),
    ("watchlist_menu_button_selected", "main", 7.5, 6),
    ("individual_recategorization_displayed", "main", 5.0, 7),
    ("bulk_recategorization_triggered", "main", 5.0, 8),
    ("individual_recategorization_triggered", "main", 5.0, 9),
    ("feedback_selected", "main", 5.0, 10),
    ("inbox_opened", "main", 3.0, 11),
    ("dashboard_item_visibility_changed", "minor", 2.0, 1),
    ("my_spendings_detail_displayed", "minor", 2.0, 2),
    ("spotlight_detail_displayed", "minor", 2.0, 3),
    ("insight_presented_on_overview", "minor", 2.0, 4),
    ("instant_cash_offer_selected", "minor", 2.0, 5),
    ("spending_budget_screen_displayed", "minor", 2.0, 6),
    ("bulk_recategorization_displayed", "minor", 2.0, 7),
    ("interval_changed", "minor", 2.0, 8),
    ("insight_open", "minor", 2.0, 9),
    ("local_use_case_selected", "minor", 2.0, 10),
    ("product_selection_displayed", "minor", 2.0, 11),
    ("spendings_tab_switched", "minor", 2.0, 12),
    ("transaction_screen_interval_changed", "minor", 2.0, 13),
    ("merchant_transactions_screen_displayed", "minor", 2.0, 14),
    ("bulk_recategorization_triggered", "minor", 2.0, 15),
    ("info_button_selected", "minor", 2.0, 16),
    ("statements_button_selected", "minor", 2.0, 17),
    ("store_landing_page_displayed", "minor", 2.0, 18),
]


def events_df(spark: SparkSession, rows):
    data = [(eid, c, ts(t) if t else None, "screen_view", a) for eid, c, t, a, *_ in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def tiers_df(spark: SparkSession):
    return spark.createDataFrame(TIERS, "se_action string, tier string, weight double, list_order int")
