import datetime

import pytest
from pyspark.sql import functions as F

from aerostream.functions.codec import decode_object, decode_strict, int32_big_endian, whole_number
from aerostream.functions.text import (split_ascii, split_space, split_unicode, utf16_length,
                                       lower_prefix, format_pair)
from aerostream.functions.time import (epoch_hour_of_day, format_duration_of_day, format_epoch,
                                       parse_text_time)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_split_ascii_follows_java_edge_rule(spark):
    got = _one(spark, ["", " a b. ", "...", "café", "a  b ", None, "x\n"], split_ascii(F.col("v")))
    assert got == [[""], ["", "a", "b"], [], ["caf"], ["a", "b"], None, ["x"]]


def test_split_unicode_keeps_letters_of_any_script(spark):
    got = _one(spark, ["café Straße λόγος 東京 😀x", "...", "", "_a1́b"], split_unicode(F.col("v")))
    assert got == [["café", "Straße", "λόγος", "東京", "x"], [], [""], ["_a1́b"]]


def test_split_space_keeps_punctuation_and_empty_tokens(spark):
    got = _one(spark, ["a  b", " a", "a\tb, c  ", "   ", ""], split_space(F.col("v")))
    assert got == [["a", "", "b"], ["", "a"], ["a\tb,", "c"], [], [""]]


def test_utf16_length_counts_surrogate_pairs(spark):
    got = _one(spark, ["", "abc", "a😀", "東京", None], utf16_length(F.col("v")))
    assert got == [0, 3, 3, 2, None]


def test_lower_prefix_counts_code_points(spark):
    got = _one(spark, ["ABc", "X", "", "😀Ab"], lower_prefix(F.col("v")))
    assert got == ["ab", "x", "", "😀a"]


def test_format_pair_prints_null_for_missing_side(spark):
    df = spark.createDataFrame([("L:a", None), (None, "R:b")], "l string, r string")
    got = [r[0] for r in df.select(format_pair(F.col("l"), F.col("r"))).collect()]
    assert got == ["left=L:a, right=null", "left=null, right=R:b"]


def test_format_epoch_is_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _one(spark, [0, 1706994169, None], format_epoch(F.col("v")), "v long")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["1970-01-01 00:00:00", "2024-02-03 21:02:49", None]


def test_duration_wraps_at_one_day(spark):
    got = _one(spark, [601, 90_000, 86_400, 3_599], format_duration_of_day(F.col("v")), "v long")
    assert got == ["00:10:01", "01:00:00", "00:00:00", "00:59:59"]


def test_epoch_hour_of_day(spark):
    assert _one(spark, [0, 3_599, 3_600, 86_399, -1], epoch_hour_of_day(F.col("v")), "v long") == [0, 0, 1, 23, 23]


def test_parse_text_time_accepts_space_or_t_only(spark):
    got = _one(spark, ["2024-02-06 10:32:09", "2024-02-06T10:32:09", "CANCELED", None,
                       "2024-02-06", " 2024-02-06 10:32:09", "2024-02-30 10:00:00"],
               parse_text_time(F.col("v")))
    ts = datetime.datetime(2024, 2, 6, 10, 32, 9)
    assert got == [ts, ts, None, None, None, None, None]


def test_whole_number_accepts_bare_or_quoted(spark):
    df = spark.createDataFrame([('{"t": 12}',), ('{"t": "12"}',), ('{"t": 1.5}',), ('{"t": "x"}',),
                                ('{"t": null}',)], "v string")
    got = [r[0] for r in df.select(whole_number(decode_object(F.col("v"), ["t"])["t"])).collect()]
    assert got == [12, 12, None, None, None]


def test_decode_object_rejects_non_objects(spark):
    # Made-up values for the test, including a deliberately truncated object.
    values = ['{"a": 1}', '{"a": 1', '[1, 2]', '"s"', '', None, '{}']
    got = _one(spark, values, decode_object(F.col("v"), ["a"]).isNotNull())
    assert got == [True, False, False, False, False, False, True]


def test_int32_big_endian(spark):
    rows = [(bytearray(b"\x00\x43\x54\x63"),), (bytearray(b"\xff\xff\xff\xfe"),),
            (bytearray(b"\x80\x00\x00\x00"),), (bytearray(b"\x01\x02\x03"),), (None,)]
    df = spark.createDataFrame(rows, "v binary")
    got = [r[0] for r in df.select(int32_big_endian(F.col("v"))).collect()]
    assert got == [4412515, -2, -2147483648, None, None]


def test_decode_strict_statuses(spark):
    # Made-up message payloads for the test, some deliberately malformed.
    payloads = [
        b'{"message": "hi", "version": "1.0"}',
        b'{"version": 1.0, "message": "caf\\u00e9"}',
        b'{"message": "x"}',
        b'{"message": "x", "version": "1", "sender": "s"}',
        b'{"message": {"a": 1}, "version": "1"}',
        b'{"message": "x", "version": ',
        b'[1]',
        None,
        b'{"message": null, "version": null}',
    ]
    df = spark.createDataFrame([(bytearray(p) if p is not None else None,) for p in payloads], "v binary")
    got = [tuple(r) for r in df.select(decode_strict(F.col("v"), ["message", "version"]).alias("m"))
           .select("m.message", "m.version", "m.status").collect()]
    assert got == [
        ("hi", "1.0", "ok"),
        ("café", "1.0", "ok"),
        ("x", None, "ok"),
        (None, None, "error"),
        (None, None, "error"),
        (None, None, "error"),
        (None, None, "error"),
        (None, None, "null"),
        (None, None, "ok"),
    ]


# Made-up messages: text after an object, two objects and single quotes are not one JSON object.
@pytest.mark.parametrize("value", ['{"a":"1"} trailing', '{"a":"1"}{"a":"2"}', '{"a":"1"},{"a":"2"}', "{'a':'1'}", '{"a":"1"}] x'])
def test_decoders_reject_anything_but_one_object(spark, value):
    row = spark.createDataFrame([(value,)], "v string").select(
        decode_object(F.col("v"), ["a"]).alias("lenient"), decode_strict(F.col("v"), ["a"]).alias("strict")).first()
    assert row.lenient is None
    assert row.strict.status == "error"


def test_long_runs_of_delimiters_split_in_linear_time(spark):
    text = F.concat(F.lit("a "), F.repeat(F.lit("\u8a9e"), 500_000), F.lit(" b"))
    row = spark.range(1).select(split_ascii(text).alias("ascii"), F.size(split_unicode(text)).alias("unicode")).first()
    assert row["ascii"] == ["a", "b"] and row.unicode == 3


def test_one_odd_number_leaves_the_rest_of_a_board(spark):
    from aerostream.sources.boards import arrivals, board_quarantine
    # Made-up board: one offset is quoted, one is a decimal, one is no number.
    flight = '{"flight":{"identification":{"number":{"default":"F%d"}},"airport":{"destination":{"timezone":{"offset":%s}}}}}'
    data = ",".join(flight % (i, o) for i, o in enumerate(['"3600"', "3600.0", '"soon"', "-60"]))
    board = '{"airport":{"pluginData":{"schedule":{"arrivals":{"data":[' + data + "]}}}}}"
    boards = spark.createDataFrame([(1, board)], "board_id long, payload string")
    assert {r.flight_number: r.tz_offset for r in arrivals(boards).collect()} == {"F0": 3600, "F1": 3600, "F2": None, "F3": -60}
    assert board_quarantine(boards).count() == 0


def test_boards_are_read_strictly_and_lose_single_fields(spark):
    from aerostream.sources.boards import arrivals, board_quarantine
    # Made-up boards: a good one, text after the document, single quotes, and an airline that is a text.
    def board(*flights):
        data = ", ".join('{"flight": %s}' % f for f in flights)
        return '{"airport": {"pluginData": {"schedule": {"arrivals": {"data": [%s]}}}}}' % data

    good, odd = '{"airline": {"short": "AA"}, "status": {"text": "x"}}', '{"airline": "AA", "status": {"text": "y"}}'
    payloads = [board(good, odd, "null", "5"), board(good) + " more", board(good).replace('"', "'"), board(good)[:-1], "[]", None, "{}"]
    boards = spark.createDataFrame(list(enumerate(payloads)), "board_id long, payload string")
    assert sorted(r.board_id for r in board_quarantine(boards).collect()) == [1, 2, 3, 4, 5]
    found = sorted((r.board_id, r.position, r.airline_short, r.status_text) for r in arrivals(boards).collect())
    assert found == [(0, 0, "AA", "x"), (0, 1, None, "y"), (0, 2, None, None), (0, 3, None, None)]


def test_text_after_a_number_or_time_makes_it_invalid(spark):
    from aerostream.functions.codec import whole_number
    from aerostream.functions.time import parse_text_time
    row = spark.createDataFrame([("9000\n", "2024-02-01 00:00:00\n", "9000", "2024-02-01T00:00:00")], "a string, b string, c string, d string").select(
        whole_number(F.col("a")), parse_text_time(F.col("b")), whole_number(F.col("c")), parse_text_time(F.col("d"))).first()
    assert row[0] is None and row[1] is None and row[2] == 9000 and row[3] is not None


def test_values_are_parsed_once(spark):
    from aerostream.functions.codec import decode_strict
    from aerostream.sources.typed import flight_quarantine
    records = spark.createDataFrame([("t", 0, 1, None, "{}")], "topic string, partition int, offset long, timestamp timestamp, value string")
    for df, parser in ((flight_quarantine(records), "from_json"), (records.select(decode_strict(F.col("value"), ["a", "b"]).alias("m")), "parseJson")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(parser) == 1, plan
