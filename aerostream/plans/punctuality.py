"""Which flights, airlines, airports and connections run late, over all known flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostream.functions.time import SECONDS_PER_DAY, ntz_seconds, parse_text_time
from aerostream.operators.flights import (CANCELED, DEFAULT_LATE_SECONDS, DEFAULT_THRESHOLD, NO_ARRIVAL,
                                          filter_late_or_canceled, normalize_arrivals)
from aerostream.operators.joins import latest_weather
from aerostream.operators.ranks import percentile, with_running_count
from aerostream.schemas import EPOCH_FLIGHT_FIELDS, EPOCH_FLIGHT_TEXT
from aerostream.session import new_work_dir
from aerostream.sinks.releases import commit, new_version, read_released, stage, visible
from aerostream.sources.boards import arrivals, board_quarantine
from aerostream.sources.files import elements, raw_schedule_flights
from aerostream.sources.records import read_table
from aerostream.sources.typed import flight_quarantine, typed_flights, typed_itineraries, typed_weather

FLIGHT = ["flight", "scheduledArrivalGMT"]
SEEN = ["seen", "source", "source_id", "source_position"]


# --- newest state of every flight --------------------------------------------

def newest_states(flights: DataFrame) -> DataFrame:
    """One row per flight and scheduled arrival: the one seen last.

    Merging is the same step: the newest states of a written table together
    with newly arrived rows are the new table, in whatever order rows come.
    """
    known = flights.where(F.col("flight").isNotNull() & F.col("scheduledArrivalGMT").isNotNull())
    rest = [c for c in flights.columns if c not in FLIGHT]
    newest = known.groupBy(*FLIGHT).agg(F.max_by(F.struct(*rest), F.struct(*SEEN)).alias("_f"))
    return newest.select(*FLIGHT, *[F.col(f"_f.{c}").alias(c) for c in rest])


def reported_flights(spark: SparkSession, base: str) -> DataFrame:
    """Every report of a flight from the topic, the airport boards and the landing files, with its origin."""
    def report(flights: DataFrame, source: str, source_id: str, position: str, seen: str) -> DataFrame:
        fields = [*FLIGHT, *[c for c in EPOCH_FLIGHT_FIELDS if c not in FLIGHT]]
        return flights.select(*fields, F.lit(source).alias("source"), F.col(source_id).cast("bigint").alias("source_id"),
                              F.col(position).cast("bigint").alias("source_position"), F.col(seen).alias("seen"))

    records = typed_flights(read_table(spark, base, "flight_records"))
    boards = normalize_arrivals(arrivals(read_table(spark, base, "airport_boards"), ["fetched_at"]), ["fetched_at"])
    raw = raw_schedule_flights(read_table(spark, base, "schedule_files"), keep=["modified_at"])
    seconds = {c: ntz_seconds(parse_text_time(F.col(c))) for c in EPOCH_FLIGHT_FIELDS if c not in EPOCH_FLIGHT_TEXT}
    seconds["arrivalGMT"] = F.when(F.col("arrivalGMT") == CANCELED, F.lit(NO_ARRIVAL)).otherwise(seconds["arrivalGMT"])
    return (report(records, "records", "partition", "offset", "timestamp")
            .union(report(boards, "boards", "board_id", "position", "fetched_at"))
            .union(report(raw.withColumns(seconds), "files", "file_id", "position", "modified_at")))


def current_flights(spark: SparkSession, base: str) -> DataFrame:
    """The newest known state of every flight over all three feeds."""
    return newest_states(reported_flights(spark, base))


def merged_flights(spark: SparkSession, base: str, written: str) -> DataFrame:
    """The table of current flights at ``written`` with newly arrived reports merged into it."""
    return newest_states(spark.read.parquet(written).unionByName(reported_flights(spark, base)))


def unreadable_reports(spark: SparkSession, base: str) -> DataFrame:
    """Where the three feeds hold input that gives no flight: ``source, source_id, source_position``."""
    none = F.lit(None).cast("bigint")
    records = flight_quarantine(read_table(spark, base, "flight_records"), ["partition", "offset"])
    boards = board_quarantine(read_table(spark, base, "airport_boards"))
    files = read_table(spark, base, "schedule_files").where(elements(F.col("content")).isNull())
    found = (records.select(F.lit("records").alias("source"), F.col("partition").cast("bigint").alias("source_id"),
                            F.col("offset").alias("source_position"))
             .union(boards.select(F.lit("boards"), "board_id", none))
             .union(files.select(F.lit("files"), "file_id", none)))
    return found.distinct()


# --- daily releases ----------------------------------------------------------

RELEASED = "flight STRING, scheduledArrivalGMT BIGINT, airline STRING, arrivalGMT BIGINT"


def publish_days(flights: DataFrame, output: str, late_seconds: int = DEFAULT_LATE_SECONDS) -> None:
    """Publish each day's flights, disrupted flights and airline totals as one release, replacing the day's last one.

    All three tables of all days are staged first and become visible together.
    """
    late = F.col("arrivalGMT") - F.col("scheduledArrivalGMT") > late_seconds
    disrupted = F.coalesce((F.col("arrivalGMT") == NO_ARRIVAL) | late, F.lit(False))
    day = F.date_add(F.lit("1970-01-01"), F.floor(F.col("scheduledArrivalGMT") / SECONDS_PER_DAY).cast("int"))
    version = new_version()
    stage(flights.withColumns({"release": day.cast("string"), "disrupted": disrupted}), output, "flights", version)
    # Read back, so that the other tables are made from the very rows of this one.
    staged = flights.sparkSession.read.parquet(f"{output}/tables/flights").where(F.col("version") == version)
    staged = staged.withColumn("release", F.col("release").cast("string")).drop("version", "batch")
    stage(staged.where("disrupted"), output, "disrupted", version)
    totals = staged.groupBy("release", "airline").agg(F.count(F.lit(1)).alias("flights"), F.count_if("disrupted").alias("disrupted"))
    stage(totals, output, "airlines", version)
    commit(staged, output, ["flights", "disrupted", "airlines"], version)


def released_rows(spark: SparkSession, output: str) -> DataFrame:
    """What readers see of all days: the number of rows in each table of each day."""
    tables = {"flights": RELEASED, "disrupted": RELEASED, "airlines": "airline STRING, flights BIGINT, disrupted BIGINT"}
    rows = None
    for name, columns in tables.items():
        counts = read_released(spark, output, name, columns).groupBy("release").count().withColumn("table_name", F.lit(name))
        rows = counts if rows is None else rows.unionByName(counts)
    return visible(spark, output).join(rows, ["release", "table_name"], "left").select(
        F.col("release").cast("date").alias("day"), "table_name", F.coalesce("count", F.lit(0)).alias("rows"))


def flight_day_releases(spark: SparkSession, base: str) -> DataFrame:
    """Publish every day of the current flights as a release and count what readers see."""
    output = f"{new_work_dir(spark, 'flight-days')}/out"
    publish_days(current_flights(spark, base), output)
    return released_rows(spark, output)


# --- airlines and airports ---------------------------------------------------

def airline_punctuality(spark: SparkSession, base: str, late_seconds: int = DEFAULT_LATE_SECONDS) -> DataFrame:
    """Flights, late and cancelled flights and exact delay percentiles per airline.

    Flights are first counted per airline and delay, so a large airline is as
    many rows as it has different delays.
    """
    canceled = F.coalesce(F.col("arrivalGMT") == NO_ARRIVAL, F.lit(False))
    delay = F.when(~canceled, F.col("arrivalGMT") - F.col("scheduledArrivalGMT"))
    counts = (current_flights(spark, base).groupBy("airline", canceled.alias("canceled"), delay.alias("delay"))
              .agg(F.count(F.lit(1)).alias("n")))

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return with_running_count(counts, ["airline"], "delay").groupBy("airline").agg(
        F.sum("n").alias("flights"), total(F.col("delay") > late_seconds).alias("late"),
        total(F.col("canceled")).alias("canceled"),
        (F.sum(F.col("delay") * F.col("n")) / F.first("_known")).alias("mean_delay"),
        percentile("delay", 50).alias("median_delay"), percentile("delay", 95).alias("p95_delay"))


def airport_delay_bursts(spark: SparkSession, base: str, window_seconds: int = 3600,
                         threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Periods in which an airport had more than ``threshold`` disrupted arrivals within the last window.

    Each disrupted flight counts from its scheduled arrival until one window
    later.  These changes are summed per airport and second before they are
    put in order, so an airport is at most as many rows as there are seconds.
    """
    boards = read_table(spark, base, "airport_boards")
    flights = normalize_arrivals(arrivals(boards, ["airport_code", "fetched_at"]), ["airport_code", "fetched_at"])
    newest = (flights.where(F.col("flight").isNotNull() & F.col("scheduledArrivalGMT").isNotNull())
              .groupBy("airport_code", *FLIGHT).agg(F.max_by("arrivalGMT", F.struct("fetched_at", "board_id", "position")).alias("arrivalGMT")))
    at = F.col("scheduledArrivalGMT")
    changes = filter_late_or_canceled(newest).select("airport_code", F.inline(F.array(
        F.struct(at.alias("t"), F.lit(1).alias("came"), F.lit(1).alias("change")),
        F.struct((at + window_seconds).alias("t"), F.lit(0).alias("came"), F.lit(-1).alias("change")))))
    order = Window.partitionBy("airport_code").orderBy("t")
    seconds = (changes.groupBy("airport_code", "t").agg(F.sum("came").alias("came"), F.sum("change").alias("change"))
               .select("airport_code", "t", "came", F.sum("change").over(order).alias("n"), F.lead("t").over(order).alias("until")))
    opens = (F.col("n") > threshold) & (F.coalesce(F.lag("n").over(order), F.lit(0)) <= threshold)
    bursts = (seconds.withColumn("opens", opens).withColumn("burst", F.count_if("opens").over(order))
              .where(F.col("n") > threshold))
    return bursts.groupBy("airport_code", "burst").agg(
        F.min("t").alias("burst_start"), F.max("until").alias("burst_end"), F.max("n").alias("peak"),
        F.sum(F.when(F.col("opens"), F.col("n")).otherwise(F.col("came"))).alias("flights")).drop("burst")


# --- itineraries -------------------------------------------------------------

def weather_delay_windows(spark: SparkSession, base: str, late_seconds: int = DEFAULT_LATE_SECONDS) -> DataFrame:
    """Flights and their delays per hour of departure and kind of weather.

    Itineraries are summed per weather id and hour before they meet the
    weather, so a weather id that many flights share is a few rows.
    """
    departure = F.col("departureDateTime")
    hour = departure - F.make_dt_interval(mins=F.minute(departure), secs=F.second(departure))
    delay = ntz_seconds(F.col("statusNewArrivalTime")) - ntz_seconds(F.col("arrivalDateTime"))
    flights = typed_itineraries(read_table(spark, base, "itinerary_records")).where(
        departure.isNotNull() & F.col("weatherId").isNotNull())
    sums = flights.select("weatherId", hour.alias("window_start"), delay.alias("delay")).groupBy("weatherId", "window_start").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("delay") > late_seconds).alias("delayed"),
        F.sum("delay").alias("seconds"), F.count("delay").alias("known"))
    weather = latest_weather(typed_weather(read_table(spark, base, "weather_records")))
    weather = weather.select(F.col("id").alias("weatherId"), F.col("main").alias("mainWeather"))
    return sums.join(weather, "weatherId").groupBy("window_start", "mainWeather").agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"),
        F.try_divide(F.sum("seconds"), F.sum("known")).alias("mean_delay"))


def missed_connections(spark: SparkSession, base: str, late_seconds: int = DEFAULT_LATE_SECONDS,
                       transfer_seconds: int = 45 * 60, longest_wait: int = 4 * 3600) -> DataFrame:
    """For each delayed flight, its onward flights and how many of them the delay makes unreachable.

    Both are differences of "departures before a time" at the arrival airport.
    That count is found once per airport and time that is asked for, so a
    flight never meets its onward flights and a busy airport makes no pairs.
    """
    every = typed_itineraries(read_table(spark, base, "itinerary_records")).withColumns(
        {"leaves": ntz_seconds(F.col("departureDateTime")), "due": ntz_seconds(F.col("arrivalDateTime")),
         "arrives": ntz_seconds(F.col("statusNewArrivalTime"))})
    first, end = F.col("due") + transfer_seconds, F.col("due") + longest_wait + 1
    reached = F.least(F.col("arrives") + transfer_seconds, end)
    own = F.coalesce((F.col("departureAirport") == F.col("arrivalAirport")) & (F.col("leaves") >= first), F.lit(False))
    shown = ["partition", "offset", "flightNumber", "arrivalAirport", "arrivalDateTime", "statusNewArrivalTime"]
    asked = every.where(F.col("arrives") - F.col("due") > late_seconds).select(
        *shown, (own & (F.col("leaves") < end)).cast("int").alias("own"), (own & (F.col("leaves") < reached)).cast("int").alias("own_missed"),
        F.inline(F.array(F.struct(first.alias("t"), F.lit(-1).alias("all"), F.lit(-1).alias("miss")),
                         F.struct(end.alias("t"), F.lit(1).alias("all"), F.lit(0).alias("miss")),
                         F.struct(reached.alias("t"), F.lit(0).alias("all"), F.lit(1).alias("miss")))))
    departures = every.where("departureAirport IS NOT NULL AND leaves IS NOT NULL").select(
        F.col("departureAirport").alias("arrivalAirport"), F.col("leaves").alias("t"), F.lit(1).alias("n"))
    times = departures.union(asked.where("arrivalAirport IS NOT NULL").select("arrivalAirport", "t", F.lit(0)))
    earlier = Window.partitionBy("arrivalAirport").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    before = times.groupBy("arrivalAirport", "t").agg(F.sum("n").alias("n")).select(
        "arrivalAirport", "t", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def difference(sign: str, own: str):
        return F.coalesce(F.sum(F.col(sign) * F.col("before")) - F.first(own), F.lit(0)).cast("bigint")

    return asked.join(before, ["arrivalAirport", "t"], "left").groupBy(*shown).agg(
        difference("all", "own").alias("connections"), difference("miss", "own_missed").alias("missed"))
