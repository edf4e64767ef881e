"""The range-partitioned ordered scan against the same values from key windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from textlens.operators import chat
from textlens.operators.ordered import scan_in_order


def _rows():
    rng = random.Random(1)
    rows = []
    # Key 1 is hot (most rows, turn numbers with large gaps); key 3 has one row.
    for key, n in [(1, 60), (2, 3), (3, 1), (4, 20), (5, 2)]:
        for i in range(n):
            text = rng.choice([None, "a", "b", f"c{i}"])
            rows.append((key, i * 1_000_003, rng.choice(["user", "assistant", "system"]), text))
    return rows


def _by_window(df):
    w = Window.partitionBy("k").orderBy("t")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    user = F.when(F.col("role") == "user", F.struct(F.col("text").alias("v")))
    last_user = F.last(user, ignorenulls=True).over(earlier)
    return df.select(
        "k", "t",
        F.lead("text").over(w).alias("next_text"),
        F.lead("t").over(w).alias("next_t"),
        F.lag("role").over(w).alias("prev_role"),
        last_user["v"].alias("pu"),
        last_user.isNotNull().alias("pu_found"),
        F.row_number().over(w).alias("place"),
    )


@pytest.mark.parametrize("partitions", [1, 3, 7, 40])
def test_scan_matches_windows(spark, partitions):
    df = spark.createDataFrame(_rows(), "k long, t long, role string, text string")
    want = sorted(tuple(r) for r in _by_window(df).collect())
    got = scan_in_order(
        df.withColumn("is_user", F.col("role") == "user"), "k", ["t"],
        lead=("text", "t"), lag=("role",), carry=("is_user", "text", "pu"), number="place", partitions=partitions,
    )
    rows = sorted(tuple(r) for r in got.select("k", "t", "next_text", "next_t", "prev_role", "pu", "pu_found", "place").collect())
    assert rows == want


def test_latency_over_a_repeated_hour(spark):
    """01:30 comes twice on the night when New York sets its clocks back."""
    turns = spark.createDataFrame(
        [(1, 0, "user", "When?", 1793511000), (1, 1, "assistant", "Now.", 1793514600)],
        "conv_id long, turn long, role string, text string, at long",
    ).withColumn("sent_at", F.timestamp_seconds("at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = chat.answered_pairs(turns).selectExpr("latency_s", "unix_seconds(sent_at) at").first()
        assert (row.latency_s, row["at"]) == (3600.0, 1793511000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
