"""Releases of several tables: whole or invisible."""

import os

import pytest
from pyspark.sql import functions as F

from aerostream.plans import punctuality
from aerostream.sinks import releases as r

FLIGHTS = "flight string, airline string, scheduledArrivalGMT long, arrivalGMT long"


def _seen(spark, out):
    return {(str(x.day), x.table_name): x.rows for x in punctuality.released_rows(spark, out).collect()}


def test_days_are_replaced_whole(spark, scratch):
    out = os.path.join(scratch, "out")
    first = [("a", "X", 10, 700), ("b", None, 20, 620), ("c", "X", 30, -1), ("d", "Y", 86_400, None)]
    punctuality.publish_days(spark.createDataFrame(first, FLIGHTS), out)
    want = {("1970-01-01", "flights"): 3, ("1970-01-01", "disrupted"): 2, ("1970-01-01", "airlines"): 2,
            ("1970-01-02", "flights"): 1, ("1970-01-02", "disrupted"): 0, ("1970-01-02", "airlines"): 1}
    assert _seen(spark, out) == want
    punctuality.publish_days(spark.createDataFrame(first, FLIGHTS), out)
    assert _seen(spark, out) == want
    # A made-up failure: the second day's rows cannot be worked out.
    broken = spark.createDataFrame(first, FLIGHTS).withColumn("airline", F.when(F.col("flight") == "d", F.raise_error(F.lit("lost"))))
    with pytest.raises(Exception, match="lost"):
        punctuality.publish_days(broken, out)
    assert _seen(spark, out) == want
    punctuality.publish_days(spark.createDataFrame(first[:1], FLIGHTS), out)
    assert _seen(spark, out) == want | {("1970-01-01", "flights"): 1, ("1970-01-01", "disrupted"): 1, ("1970-01-01", "airlines"): 1}


def test_batches_show_with_their_commit(spark, scratch):
    out, version = os.path.join(scratch, "out"), r.new_version()
    names = spark.createDataFrame([("x",)], "release string")
    rows = lambda: sorted(x.id for x in r.read_released(spark, out, "t", "id long").collect())
    for batch in (0, 1, 1):
        r.stage(spark.range(10 * batch, 10 * batch + 2), out, "t", version, batch, "x")
        assert rows() == []
    r.commit(names, out, ["t"], version, 0)
    assert rows() == [0, 1]
    r.commit(names, out, ["t"], version, 1)
    assert rows() == [0, 1, 10, 11]
