"""Strict message decoding and encoding checked on random messages."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerostream.functions.codec import decode_strict, encode_object

TEXT = st.lists(st.sampled_from(list('ab "\\\n/é😀{}[]:,') + ['"version": 1', "message"]),
                max_size=8).map("".join)
FIELD = st.one_of(st.none(), TEXT, st.sampled_from(["1.0", "2.10", "-3", "0"]).map(lambda s: ("num", s)))
MESSAGE = st.fixed_dictionaries({"message": FIELD, "version": FIELD, "swap": st.booleans(),
                                 "ascii": st.booleans(), "extra": st.booleans()})


def _payload(m):
    # Made-up messages for the test; numbers are written bare with their own text.
    parts = []
    for name in (["version", "message"] if m["swap"] else ["message", "version"]):
        value = m[name]
        text = value[1] if isinstance(value, tuple) else json.dumps(value, ensure_ascii=m["ascii"])
        parts.append(f'"{name}": {text}')
    if m["extra"]:
        parts.append('"sender": "x"')
    return ("{" + ", ".join(parts) + "}").encode("utf-8")


def _expected(value):
    return value[1] if isinstance(value, tuple) else value


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(messages=st.lists(MESSAGE, min_size=1, max_size=30))
def test_strict_decoding_and_encoding_round_trip(spark, messages):
    df = spark.createDataFrame([(bytearray(_payload(m)),) for m in messages], "v binary")
    decoded = df.select(decode_strict(F.col("v"), ["message", "version"]).alias("m")).select("m.*")
    rows = decoded.collect()
    for m, row in zip(messages, rows):
        if m["extra"]:
            assert (row.status, row.message, row.version) == ("error", None, None)
        else:
            assert (row.status, row.message, row.version) == ("ok", _expected(m["message"]), _expected(m["version"]))
    ok = decoded.where(F.col("status") == "ok")
    again = ok.select(F.encode(encode_object({"message": F.col("message"), "version": F.col("version")}),
                               "UTF-8").alias("p")).select(
        decode_strict(F.col("p"), ["message", "version"]).alias("m")).select("m.*")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, ok.collect()), key=str)
