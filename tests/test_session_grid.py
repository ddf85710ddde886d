"""Session-delay points on and beside every band edge, for several session counts."""

import pytest
from pyspark.sql import functions as F

from cadence.config import DEFAULT
from cadence.functions.clamp import clamp
from cadence.operators.deltas import session_points

#: Delays just below, on and just above each edge, with the points they earn.
DELAYS = [
    (-1.0, 5.0), (-0.201, 5.0), (-0.199, 0.0), (0.0, 0.0), (0.199, 0.0), (0.201, -5.0),
    (0.349, -5.0), (0.351, -7.5), (0.499, -7.5), (0.501, -10.0), (40.0, -10.0),
]


@pytest.mark.parametrize("sessions", [0, 1, 4, 11])
def test_points_beside_each_edge(spark, sessions):
    expected_gap = 30 / (sessions + 1)
    rows = [("session_started", (1 + delay) * expected_gap, sessions, points) for delay, points in DELAYS]
    rows += [("card_opened", 3.0, sessions, 0.0), ("session_started", None, sessions, 0.0), ("session_started", 3.0, None, 0.0)]
    df = spark.createDataFrame(rows, "se_action string, gap double, n bigint, points double")
    got = df.select("*", session_points(F.col("se_action"), F.col("gap"), F.col("n"), DEFAULT).alias("p")).collect()
    assert [r.p for r in got] == [r.points for r in got]


def test_clamp_keeps_missing_values_missing(spark):
    df = spark.createDataFrame([(None,), (-60.0,), (7.0,), (60.0,)], "x double")
    assert [r[0] for r in df.select(clamp(F.col("x"), F.lit(-50.0), F.lit(50.0))).collect()] == [None, -50.0, 7.0, 50.0]
