"""Streaming forms of the flight jobs.

The same transforms as the batch jobs run on record streams; outputs go to
the file sink, whose log lists only committed files, so a restarted job
resumes after its last commit and a reader never sees a partial batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostream.operators import flights as fl
from aerostream.operators.joins import enrich_with_weather
from aerostream.operators.skew import LEAST_ROWS, heavy_keys, part_table
from aerostream.schemas import ENRICHED_FLIGHT_DDL, EPOCH_FLIGHT_FIELDS
from aerostream.sinks.writers import conform_by_position, json_messages, read_published
from aerostream.sources.records import stream_distinct_records
from aerostream.sources.typed import typed_flights, typed_itineraries, typed_weather
from aerostream.streaming.runs import trigger_args

POSITION = ["topic", "partition", "offset"]


def _file_sink(df: DataFrame, output: str, checkpoint: str, fmt: str = "parquet",
               trigger: str | None = None) -> StreamingQuery:
    return (df.writeStream.format(fmt).option("path", output)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**trigger_args(trigger)).start())


def delay_report_stream(records: DataFrame, output: str, checkpoint: str,
                        late_seconds: int = fl.DEFAULT_LATE_SECONDS,
                        trigger: str | None = None) -> StreamingQuery:
    """Publish every late or cancelled flight as one JSON text message.

    Stateless apart from dropping replayed copies of a record; the messages
    are the rows of the batch report.
    """
    late = fl.filter_late_or_canceled(typed_flights(records, POSITION), late_seconds)
    report = fl.delay_report(stream_distinct_records(late))
    return _file_sink(json_messages(report), output, checkpoint, "text", trigger)


def typed_flights_stream(records: DataFrame, output: str, checkpoint: str,
                         trigger: str | None = None) -> StreamingQuery:
    """Land the flight topic as a typed table, one row per distinct valid record."""
    typed = typed_flights(records, [*POSITION, "timestamp"])
    rows = stream_distinct_records(typed).select("partition", "offset", "timestamp",
                                                 *EPOCH_FLIGHT_FIELDS)
    return _file_sink(rows, output, checkpoint, trigger=trigger)


def lasting_parts(checkpoint: str, itineraries: DataFrame, weather: DataFrame,
                  tasks: int | None = None, least: int = LEAST_ROWS) -> DataFrame:
    """How a stream that joins ``itineraries`` with ``weather`` cuts frequent weather ids.

    Found from the given tables, such as what the topics hold so far, when the
    stream first starts.  Kept beside its checkpoint from then on, since the
    stream's saved state is laid out by it.
    """
    spark, path = itineraries.sparkSession, f"{checkpoint.rstrip('/')}-parts"
    columns = "heavy INT, left_parts INT, right_parts INT"
    kept = read_published(spark, path, f"parts ARRAY<STRUCT<{columns}>>").first()
    if kept is None:
        left, right = heavy_keys(itineraries, "weatherId", tasks, least), heavy_keys(weather, "id", tasks, least)
        parts = part_table(spark, left, right, "int").agg(F.collect_list(F.struct("heavy", "left_parts", "right_parts")).alias("parts"))
        parts.write.mode("overwrite").parquet(path)  # one row, so that no heavy ids differ from no answer yet
        kept = read_published(spark, path, f"parts ARRAY<STRUCT<{columns}>>").first()
    return spark.createDataFrame(kept["parts"], columns)


def weather_enrich_stream(itinerary_records: DataFrame, weather_records: DataFrame, output: str, checkpoint: str,
                          trigger: str | None = None, parts: DataFrame | None = None) -> StreamingQuery:
    """Join itinerary and weather streams on the weather id without a time bound.

    Either side may arrive first: both sides are kept in state (as the
    unbounded join requires), so the state grows with the distinct records.
    Rows are inserted into the declared fifteen-column sink by position.

    ``parts`` (see :func:`lasting_parts`) spreads weather ids that many
    records share over several state partitions.
    """
    joined = enrich_with_weather(typed_itineraries(itinerary_records), typed_weather(weather_records), parts=parts)
    return _file_sink(conform_by_position(joined, ENRICHED_FLIGHT_DDL), output, checkpoint, trigger=trigger)
