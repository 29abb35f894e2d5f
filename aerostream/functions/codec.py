"""JSON and binary codecs as Column expressions.

``decode_object`` is the lenient decoder of declared tables: every leaf is
read as text first (so a quoted ``"12"`` and a bare ``12`` look alike) and
typed afterwards, which lets a job tell a bad value from a missing one.
``decode_strict`` is the strict decoder of two-field messages, built on the
VARIANT type so the JSON type of every field is known exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
WHOLE_NUMBER = r"^-?[0-9]+\z"


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def text_schema(names: list[str]) -> T.StructType:
    """A struct of text leaves plus the corrupt-record slot."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names]
                        + [T.StructField(CORRUPT, T.StringType())])


def _wrapped(value: Column) -> Column:
    """The value as a JSON array.

    JSON readers stop at the end of the first value and ignore what follows.
    Inside brackets, text after an object or a second object is an error.
    """
    return F.concat(F.lit("["), value, F.lit("]"))


def _closed(value: Column) -> Column:
    """The value ends with an object's brace, so it cannot close the added bracket itself."""
    return value.rlike(r"\}\s*\z")


def _as_elements(value: Column, names: list[str]) -> Column:
    return F.from_json(_wrapped(value), T.ArrayType(text_schema(names)),
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def decode_object(value: Column, names: list[str]) -> Column:
    """Decode a JSON object into a struct of text leaves.

    The result is null when the value is not one JSON object (malformed,
    truncated, an array, a scalar, or followed by more text); otherwise missing fields are null and
    unknown fields are ignored.  Non-text leaves come back as their JSON text.
    """
    return bound(_as_elements(value, names), lambda parsed: F.when((F.size(parsed) == 1) & _closed(value), parsed[0]))


def decode_document(value: Column) -> Column:
    """One JSON object as a VARIANT; null for anything else, such as an object followed by more text."""
    return bound(F.try_parse_json(_wrapped(value)), lambda elements: F.when(
        F.try_variant_get(elements, "$[1]", "variant").isNull() & _closed(value)
        & F.schema_of_variant(F.try_variant_get(elements, "$[0]", "variant")).startswith("OBJECT"),
        F.try_variant_get(elements, "$[0]", "variant")))


def object_fields(value: Column, names: list[str]) -> Column:
    """Generator: the text leaves of a JSON object as columns, no row otherwise.

    Used in ``select`` it yields one row per value that is a JSON object and
    none for malformed, truncated or non-object values.  The value is parsed
    once: the parsed elements are wrapped in a one-element array that is
    emptied unless they are a single object before ``inline`` expands it, so
    predicates on the fields are not pushed below the parse and never repeat it.
    """
    parsed = _as_elements(value, names)
    kept = F.filter(F.array(parsed), lambda e: (F.size(e) == 1) & e[0].isNotNull() & _closed(value))
    return F.inline(F.flatten(kept))


def whole_number(text: Column, to: str = "bigint") -> Column:
    """A whole number written bare or quoted; other text gives null."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(to))


def encode_object(fields: dict[str, Column]) -> Column:
    """JSON text of one object with the fields in the given order; nulls written.

    Zone-less times print as ``yyyy-MM-dd HH:mm:ss``, the layout they are read in.
    """
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]),
                     {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})


def int32_big_endian(value: Column) -> Column:
    """A 4-byte big-endian two's-complement integer; other lengths give null."""
    unsigned = F.conv(F.hex(value), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(value) == 4, signed.cast("int"))


# Scalar JSON types that a lenient string reader accepts as text.
_SCALAR_OK = "^(STRING|BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT|BOOLEAN|VOID)$"


def decode_strict(payload: Column, names: list[str]) -> Column:
    """Strictly decode UTF-8 JSON into a struct of text fields plus ``status``.

    ``status`` is ``null`` for a null payload, ``ok`` for one JSON object whose
    field names are all among ``names`` and whose values are scalars, else
    ``error``.  Strings are decoded (escapes resolved); numbers keep the text
    they were written with.  An ``error`` row carries null fields.
    """
    text = payload.cast("string")
    return bound(decode_document(text), lambda variant: _strict_fields(payload, text, variant, names))


def _strict_fields(payload: Column, text: Column, variant: Column, names: list[str]) -> Column:
    keys = F.map_keys(F.try_variant_get(variant, "$", "map<string,variant>"))
    only_known = F.size(F.array_except(keys, F.array(*[F.lit(n) for n in names]))) == 0
    field_types = [F.schema_of_variant(F.variant_get(variant, f"$.{n}", "variant")) for n in names]
    scalars = F.lit(True)
    for t in field_types:
        scalars = scalars & (t.isNull() | t.rlike(_SCALAR_OK))
    ok = F.coalesce(variant.isNotNull() & only_known & scalars, F.lit(False))
    status = F.when(payload.isNull(), F.lit("null")).when(ok, F.lit("ok")).otherwise(F.lit("error"))
    fields = []
    for name, ftype in zip(names, field_types):
        decoded = F.try_variant_get(variant, f"$.{name}", "string")
        # A number keeps the text it was written with ('1.0' stays '1.0').
        written = F.nullif(F.regexp_extract(text, _number_token(name), 1), F.lit(""))
        numeric = ftype.rlike(_NUMERIC)
        value = F.when(numeric, F.coalesce(written, decoded)).otherwise(decoded)
        fields.append(F.when(ok, value).alias(name))
    return F.struct(*fields, status.alias("status"))


_NUMERIC = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"


def _number_token(name: str) -> str:
    """Pattern of a member ``"name": <number>`` outside any string value."""
    return r'(?<!\\)"' + name + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)'

