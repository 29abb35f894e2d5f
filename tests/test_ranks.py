"""Running values over offset blocks and exact percentiles, against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from aerostream.operators.ranks import over_smaller_offsets, percentile, with_running_count


@pytest.mark.parametrize("aggregate,python", [(F.max, max), (F.sum, sum)])
def test_running_values_cross_block_borders(spark, aggregate, python):
    rng = random.Random(3)
    rows = [(log, offset, rng.randrange(100)) for log in "ab" for offset in sorted(rng.sample(range(200), 60))]
    shuffled = rng.sample(rows, len(rows))
    got = over_smaller_offsets(spark.createDataFrame(shuffled, "log string, offset long, v long"), ["log"], aggregate, F.col("v"), "before", block=16)
    for row in got.collect():
        earlier = [v for log, offset, v in rows if log == row.log and offset < row.offset]
        assert row.before == (python(earlier) if earlier else None)


def test_percentile_is_the_smallest_value_that_enough_rows_do_not_exceed(spark):
    counts = spark.createDataFrame([("a", v, 1) for v in range(1, 21)] + [("a", None, 50), ("b", None, 2), ("c", 7, 3)],
                                   "g string, v long, n long")
    rows = with_running_count(counts, ["g"], "v").groupBy("g").agg(percentile("v", 50).alias("half"), percentile("v", 95).alias("most"))
    assert {r.g: (r.half, r.most) for r in rows.collect()} == {"a": (10, 19), "b": (None, None), "c": (7, 7)}
