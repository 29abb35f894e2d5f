import json

from pyspark.sql import functions as F

from aerostream.operators import flights as fl
from aerostream.sources.boards import arrivals, board_quarantine
from aerostream.sources.files import schedule_flights
from aerostream.sources.typed import typed_flights, typed_itineraries


def _records(spark, values, topic="flights"):
    rows = [(None, v, topic, 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, "
                                       "offset bigint, timestamp timestamp")


def _flight(sched, arr, **extra):
    doc = {"flight": "AB1", "aircraft": "A1", "airline": "Air", "origin": "Somewhere",
           "status": "Landed", "scheduledDepartureGMT": sched - 3600,
           "scheduledArrivalGMT": sched, "arrivalGMT": arr}
    doc.update(extra)
    return json.dumps(doc)


def test_report_keeps_late_and_canceled_only(spark):
    base = 1_707_000_000
    # Made-up flight records for the test, including deliberately broken JSON.
    values = [_flight(base, base - 60), _flight(base, base), _flight(base, base + 600),
              _flight(base, base + 601), _flight(base, base + 90_000), _flight(base, -1),
              _flight(base, None), '{"flight": "X", "arrivalGMT": 12.5}', "{truncated", None,
              _flight(base, base + 700, extra_field=1),
              _flight(base, str(base + 700))]
    flights = typed_flights(_records(spark, values))
    report = fl.delay_report(fl.filter_late_or_canceled(flights)).collect()
    delays = sorted(r.Delay for r in report)
    assert delays == ["00:10:01", "00:11:40", "00:11:40", "01:00:00", "CANCELED"]
    canceled = [r for r in report if r.Delay == "CANCELED"][0]
    assert canceled.arrivalGMT == "CANCELED"
    assert canceled.scheduledArrivalGMT == "2024-02-03 22:40:00"


def _board(board_id, arrivals_list, offset=3600):
    data = []
    for state, real, est in arrivals_list:
        data.append({"flight": {
            "identification": {"number": {"default": "F1"}},
            "aircraft": {"model": {"text": "M"}}, "airline": None,
            "airport": {"origin": {"name": "O"}, "destination": {"timezone": {"offset": offset}}},
            "status": {"text": "t", "generic": {"status": {"text": state}}},
            "time": {"scheduled": {"departure": 100, "arrival": 1000},
                     "real": {"arrival": real}, "estimated": {"arrival": est}}}})
    return (board_id, "AAA", None, json.dumps({"airport": {"pluginData": {"schedule": {"arrivals": {"data": data}}}}}))


def test_normalize_chooses_arrival_by_state(spark):
    boards = spark.createDataFrame([
        _board(1, [("landed", 2000, 3000), ("estimated", 2000, 3000), (None, 2000, 3000),
                   ("canceled", 2000, 3000), ("landed", 0, 3000), ("estimated", 2000, None)], offset=-1800),
        _board(1, [("landed", 2000, 3000), ("estimated", 2000, 3000), (None, 2000, 3000),
                   ("canceled", 2000, 3000), ("landed", 0, 3000), ("estimated", 2000, None)], offset=-1800),
        _board(2, []),
        (3, "AAA", None, '{"airport": {"pluginData": '),  # made-up truncated document
    ], "board_id bigint, airport_code string, fetched_at timestamp, payload string")
    rows = fl.normalize_arrivals(arrivals(boards)).orderBy("board_id", "position").collect()
    assert [(r.position, r.arrivalGMT) for r in rows] == [(0, 200), (1, 1200), (2, 1200), (3, -1), (4, -1), (5, -1)]
    assert rows[0].scheduledArrivalGMT == -800 and rows[0].scheduledDepartureGMT == -1700
    assert rows[0].airline is None
    assert [r.board_id for r in board_quarantine(boards).collect()] == [3]


def test_hours_over_threshold_drops_exactly_threshold(spark):
    hours = spark.createDataFrame([(h,) for h in [1] * 5 + [2] * 6 + [3] * 9], "hour int")
    got = sorted(tuple(r) for r in fl.hours_over_threshold(hours, 5).collect())
    assert got == [(2, 6), (3, 9)]


def test_alert_expansion_in_small_chunks_matches_brute_force(spark):
    counts = spark.createDataFrame([(1, 0, 17), (2, 3, 5), (3, 4, 9), (4, 7, 12)],
                                   "hour int, before bigint, after bigint")
    got = sorted((r.hour, r["count"], r.message) for r in fl.expand_alerts(counts, 5, chunk=3).collect())
    want = sorted((h, c, f"Alert: {c} flights delayed in hour {h}")
                  for h, b, a in [(1, 0, 17), (2, 3, 5), (3, 4, 9), (4, 7, 12)]
                  for c in range(max(b, 5) + 1, a + 1))
    assert got == want


def test_delay_rule_sets_only_positive(spark):
    df = spark.createDataFrame([(1.5,), (0.0,), (-2.0,), (None,)], "delay double")
    got = [r.delay_minute for r in fl.apply_rule(df, F.col("delay") > 0, {"delay_minute": F.col("delay")}).collect()]
    assert got == [1.5, None, None, None]


def test_schedule_files_parse_times_and_keep_text(spark):
    content = json.dumps([
        {"flight": "A", "status": " Late", "scheduledArrivalGMT": "2024-02-23 15:10:00", "arrivalGMT": "CANCELED"},
        {"flight": "B", "status": "Late", "scheduledArrivalGMT": "2024-02-23T16:00:00", "arrivalGMT": None},
        {"flight": "C", "scheduledArrivalGMT": "bad", "arrivalGMT": "2024-02-23 17:00:01"},
    ])
    files = spark.createDataFrame([(7, "p", None, content), (8, "q", None, "[]")],
                                  "file_id bigint, path string, modified_at timestamp, content string")
    rows = schedule_flights(files).orderBy("position").collect()
    assert [(r.position, r.status, r.scheduledArrivalGMT is not None, r.arrivalGMT is not None)
            for r in rows] == [(0, " Late", True, False), (1, "Late", True, False), (2, None, False, True)]


def test_an_odd_element_costs_its_file_no_other_flight(spark):
    # Made-up landing files for the test; some hold things that are no flights.
    files = spark.createDataFrame([(1, '[{"flight": "A"}, 5, null, "x", [1], {"flight": {"no": 1}}, {"flight": "B"}]'),
                                   (2, "[]"), (3, '[{"flight": "C"}, {"fli'), (4, '{"flight": "D"}'), (5, None)],
                                  "file_id long, content string")
    rows = schedule_flights(files).orderBy("file_id", "position").collect()
    assert [(r.file_id, r.position, r.flight) for r in rows] == [
        (1, 0, "A"), (1, 1, None), (1, 2, None), (1, 3, None), (1, 4, None), (1, 5, '{"no":1}'), (1, 6, "B")]


def test_itinerary_flags_bad_ids(spark):
    # Made-up itinerary records for the test; the last one is deliberately broken.
    values = [json.dumps({"flightNumber": "A", "weatherId": "12", "aircraftCapacity": 100, "statusReason": ""}),
              json.dumps({"flightNumber": "B", "weatherId": "n/a"}),
              json.dumps({"flightNumber": "C", "weatherId": ""}),
              json.dumps({"flightNumber": "D", "weatherId": None, "departureDateTime": "2024-02-01 10:00:00"}),
              json.dumps({"flightNumber": "E", "aircraftCapacity": "180"}),
              "{bad"]
    rows = typed_itineraries(_records(spark, values, "itineraries")).orderBy("offset").collect()
    assert [(r.flightNumber, r.weatherId, r.valid) for r in rows] == [
        ("A", 12, True), ("B", None, False), ("C", None, False), ("D", None, True), ("E", None, True)]
    assert rows[0].statusReason == "" and rows[4].aircraftCapacity == 180


def test_landing_folder_files_are_read_in_parallel(spark, scratch):
    import os
    from aerostream.sources.files import read_landing_folder
    os.makedirs(os.path.join(scratch, "day=01"))
    docs = {"day=01/a.json": [{"flight": "A", "arrivalGMT": "CANCELED"}, {"flight": "B"}],
            "b.json": [], "c.json": [{"flight": "C", "scheduledArrivalGMT": "2024-02-23T16:00:00"}]}
    for name, content in docs.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(json.dumps(content, indent=2))
    with open(os.path.join(scratch, "notes.txt"), "w") as fh:
        fh.write("not a flight file")
    files = read_landing_folder(spark, scratch).withColumn("file_id", F.xxhash64("path"))
    rows = schedule_flights(files).collect()
    assert sorted((r.flight, r.position) for r in rows) == [("A", 0), ("B", 1), ("C", 0)]


def test_normalized_boards_feed_the_delay_report(spark, small):
    from aerostream.plans import flights as plans
    from aerostream.sinks.writers import json_messages
    from aerostream.schemas import EPOCH_FLIGHT_FIELDS
    normalized = plans.flight_schedule_normalize(spark, small)
    published = json_messages(normalized, EPOCH_FLIGHT_FIELDS, keep=["board_id", "position"])
    records = published.select(
        F.lit(None).cast("string").alias("key"), "value", F.lit("flights").alias("topic"),
        F.lit(0).alias("partition"), (F.col("board_id") * 1000 + F.col("position")).alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"))
    via_feed = fl.delay_report(fl.filter_late_or_canceled(typed_flights(records)))
    direct = plans.airport_board_delay_report(spark, small).drop("board_id", "position")
    assert sorted(map(tuple, via_feed.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
