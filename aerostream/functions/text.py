"""Text functions: case folding, tokenizers, prefixes and UTF-16 lengths.

All are JVM-side Column expressions, so they stay inside whole-stage codegen.

The tokenizers follow the splitting rule of Java's ``String.split`` with a
limit of zero, which is how keyed-stream word counts are usually written: a
leading empty token is kept, trailing empty tokens are dropped, the empty
string yields one empty token, and a string made only of delimiters yields
no token at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter patterns of the three tokenizers (Java regular expressions).
ASCII_NON_WORD = r"\W+"          # anything outside [A-Za-z0-9_]
# anything that is not a letter, mark, decimal digit or connector punctuation
UNICODE_NON_WORD = r"[^\p{L}\p{M}\p{Nd}\p{Pc}]+"
SINGLE_SPACE = " "               # exactly one space; tabs stay inside tokens


def _at_end(delimiters: str) -> str:
    """A run of delimiters at the end, tried only where a run begins, so that long runs take linear time."""
    one = delimiters.removesuffix("+")
    return rf"(?<!{one}){one}+\z"


def _java_split(text: Column, delimiter: str, trailing: str) -> Column:
    stripped = F.regexp_replace(text, trailing, "")
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, delimiter)))


def split_ascii(text: Column) -> Column:
    """Split on runs of characters outside ``[A-Za-z0-9_]``: 'café' gives 'caf'."""
    return _java_split(text, ASCII_NON_WORD, _at_end(ASCII_NON_WORD))


def split_unicode(text: Column) -> Column:
    """Split on runs of non-word characters of any script: 'café' stays whole."""
    return _java_split(text, UNICODE_NON_WORD, _at_end(UNICODE_NON_WORD))


def split_space(text: Column) -> Column:
    """Split at every single space; a double or leading space gives an empty token."""
    return _java_split(text, SINGLE_SPACE, _at_end(SINGLE_SPACE))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")


def lower_prefix(text: Column, n: int = 2) -> Column:
    """The first ``n`` code points, lower-cased; shorter text gives all of it."""
    return F.lower(F.substring(text, 1, n))


def format_pair(left: Column, right: Column) -> Column:
    """``left=<l>, right=<r>`` with a missing side printed as ``null``."""
    return F.format_string("left=%s, right=%s", left, right)
