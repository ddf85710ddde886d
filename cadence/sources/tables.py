"""Readers for the raw tables of the scoring chain.

Every table is one Parquet dataset under a data root: ``<root>/<name>.parquet``. Readers only
declare projections; Catalyst pushes them, and any later filter, into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_COLUMNS = ("event_id", "cluid", "tst", "event_type", "se_action")
LANDED_EVENT_COLUMNS = EVENT_COLUMNS + ("loaded_at",)

# The landed event log: what the app delivers, one row per delivery.
LANDED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("cluid", T.StringType()),
        T.StructField("tst", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("se_action", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The typed event table; text columns are declared as varchar(32), varchar(64), varchar(64).
EVENT_SCHEMA = T.StructType([f for f in LANDED_EVENT_SCHEMA.fields if f.name != "loaded_at"])
DECLARED_LENGTHS = {"cluid": 32, "event_type": 64, "se_action": 64}

SCORE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("cluid", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def landed_events(spark: SparkSession, root: str, name: str = "app_events") -> DataFrame:
    """The landed event log with its declared columns, in declared order."""
    df = read_table(spark, root, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDED_EVENT_SCHEMA])


def event_scan(events: DataFrame) -> DataFrame:
    """Project the columns the scoring chain uses: every row, nothing filtered."""
    return events.select("cluid", "tst", "event_type", "se_action", "event_id")


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "score_requests")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCORE_REQUEST_SCHEMA])


def signal_tiers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "signal_tiers").select("se_action", "tier", "weight", "list_order")


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vocabulary").select("name", "kind", "freq_rank")
