"""Batches of a stream that fails and starts again, as the batch log tells them."""

import os
import time

import pytest

from aerostream.streaming.batch_log import BatchLog, batches
from aerostream.streaming.runs import run, start_batches


def _told(spark, log, count):
    """The log's rows, once ``count`` are there: events reach listeners a little later."""
    for _ in range(60):
        rows = batches(spark, log).orderBy("batch", "outcome").collect()
        if len(rows) >= count:
            break
        time.sleep(0.5)
    return [(r.batch, r.outcome, r.records) for r in rows], rows


def test_failed_batches_show_and_restarts_repeat_no_row(spark, scratch):
    source, log, checkpoint = (os.path.join(scratch, n) for n in ("in", "log", "ck"))
    listener = BatchLog(spark, log)
    spark.streams.addListener(listener)
    try:
        def go(fail_at=None):
            def handler(batch, number):
                if number == fail_at:
                    raise ValueError("made-up failure of the test")
                batch.count()
            stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source)
            run(start_batches(stream, handler, checkpoint, name="counted"))

        for n in range(3):
            spark.range(10 * (n + 1)).coalesce(1).write.mode("append").parquet(source)
        with pytest.raises(Exception, match="made-up failure"):
            go(fail_at=1)
        seen, rows = _told(spark, log, 2)
        assert [s[:2] for s in seen] == [(0, "done"), (1, "failed")] and "made-up failure" in rows[1].error
        go()
        seen, rows = _told(spark, log, 4)
        assert [s[:2] for s in seen] == [(0, "done"), (1, "done"), (1, "failed"), (2, "done")]
        assert len({r.query for r in rows}) == 1 and rows[0].name == "counted" and rows[3].ended
        go()  # nothing new
        time.sleep(2)
        assert _told(spark, log, 4)[0] == seen
    finally:
        spark.streams.removeListener(listener)
