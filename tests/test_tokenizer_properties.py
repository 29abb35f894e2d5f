"""Tokenizers checked against plain-Python versions on random text."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerostream.functions.text import split_ascii, split_space, split_unicode, utf16_length

ALPHABET = st.sampled_from(list("aZ_9 .,-\t\n") + ["é", "ß", "λ", "東", "😀", "́", "ﬁ", "İ", "‍"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def java_split(text, pattern):
    if text == "":
        return [""]
    parts = regex.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


ASCII = r"[^A-Za-z0-9_]+"
UNICODE = r"[^\p{L}\p{M}\p{Nd}\p{Pc}]+"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_tokenizers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(split_ascii(F.lower("v")).alias("a"), split_unicode(F.lower("v")).alias("u"),
                     split_space(F.col("v")).alias("s"), utf16_length(F.col("v")).alias("n")).collect()
    for text, row in zip(texts, rows):
        folded = text.lower()
        assert row.a == java_split(folded, ASCII), text
        assert row.u == java_split(folded, UNICODE), text
        assert row.s == java_split(text, r" "), text
        assert row.n == len(text.encode("utf-16-le")) // 2
