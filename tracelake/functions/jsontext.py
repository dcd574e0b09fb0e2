"""Column expressions for strict JSON checks and typed reads of JSON payloads.

Everything here is a built-in Spark expression evaluated in the JVM (no
Python UDF). Payloads are parsed once into a VARIANT and read from there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that JSON (RFC 8259) allows around a value.
JSON_WHITESPACE = " \t\n\r"

# Variant type names of JSON integers (numbers written without fraction or exponent).
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# ISO-8601 date-time: date, 'T', time, optional fraction, then 'Z' or a +hh:mm offset.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"

# Epoch milliseconds accepted as times: years 0001 to 9999.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def strip_ws(text: Column) -> Column:
    """Remove JSON white space from both ends of a string."""
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def parse_wrapped(text: Column) -> Column:
    """Parse `text` as the value of a one-member object; NULL when that is not valid JSON.

    Spark's parser stops after the first complete value, so wrapping the text
    in an object makes trailing junk after the value a parse error.
    """
    return F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))


def parses_as_array_item(text: Column) -> Column:
    """True when `text` is exactly one item of a JSON array (counted without building a value)."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def is_single_object(text: Column, wrapped: Column | None = None) -> Column:
    """True when `text` (already stripped) is exactly one JSON object.

    Rejects cut text, trailing junk, glued objects, scalars, arrays, repeated
    keys at any depth and bad escapes. The object wrapping rejects any suffix
    except one starting with ',' or '}'; inside an array a ',' suffix adds items
    and a '}' suffix is a syntax error, so requiring both leaves one value.
    """
    wrapped = parse_wrapped(text) if wrapped is None else wrapped
    return (
        F.coalesce(text.startswith("{"), F.lit(False))
        & wrapped.isNotNull()
        & parses_as_array_item(text)
    )


def unwrap(wrapped: Column) -> Column:
    """The parsed value inside a `parse_wrapped` result."""
    return F.try_variant_get(wrapped, "$.v", "variant")


def at(doc: Column, path: str) -> Column:
    """The variant at a JSON path, or NULL when it is missing."""
    return F.try_variant_get(doc, path, "variant")


def kind(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), OBJECT<..>, VOID, ..."""
    return F.schema_of_variant(value)


def json_string(doc: Column, path: str) -> Column:
    """The JSON string at `path`; '' when missing, null or of another type."""
    value = at(doc, path)
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string")).otherwise(F.lit(""))


def json_int(doc: Column, path: str) -> Column:
    """A JSON integer, or a string of ASCII digits read as that number; else 0."""
    value = at(doc, path)
    k = kind(value)
    text = F.try_variant_get(value, "$", "string")
    return F.coalesce(
        F.when(k.isin(*INTEGER_KINDS), F.try_variant_get(value, "$", "bigint"))
        .when((k == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("bigint")),
        F.lit(0).cast("bigint"),
    )


def number_as_written(text: Column, name: str) -> Column:
    """The text of the number in the top-level field `name` of a JSON object; parsing would turn 12.50 into 12.5.

    First everything goes that could look like the field: escapes, then all strings but the
    field's name, then nested objects and arrays from the inside out.
    """
    bare = F.regexp_replace(F.regexp_replace(text, r"(?s)\\.", ""), rf'("{name}"\s*:)|"[^"]*"', "$1")
    inside = F.substring(bare, F.lit(2), F.length(bare) - 2)
    depth = F.sequence(F.lit(0), F.regexp_count(inside, F.lit(r"[\[{]")))
    flat = F.aggregate(depth, inside, lambda left, _: F.regexp_replace(left, r"[\[{][^\[\]{}]*[\]}]", ""))
    return F.regexp_extract(flat, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)


def json_key_text(doc: Column, name: str, text: Column) -> Column:
    """Key text of the top-level field `name` of `doc`, parsed from `text`: a string as it is, a number as written, else ''."""
    value = at(doc, f"$.{name}")
    k = kind(value)
    whole = F.when(k.isin(*INTEGER_KINDS), F.try_variant_get(value, "$", "bigint"))
    is_other_number = k.isin(*INTEGER_KINDS, "FLOAT", "DOUBLE") | k.startswith("DECIMAL")
    return (
        F.when(k == "STRING", F.try_variant_get(value, "$", "string"))
        .when(whole != 0, whole.cast("string"))
        .when(is_other_number, F.coalesce(F.nullif(number_as_written(text, name), F.lit("")), F.to_json(value)))
        .otherwise(F.lit(""))
    )


def _millis_to_ts(ms: Column) -> Column:
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def json_timestamp(doc: Column, path: str) -> Column:
    """A time read from ISO-8601 text (in UTC) or from epoch milliseconds, cut to milliseconds."""
    value = at(doc, path)
    k = kind(value)
    text = F.try_variant_get(value, "$", "string")
    from_text = (
        F.when(text.rlike(ISO_DATETIME), F.date_trunc("millisecond", text.try_cast("timestamp")))
        .when(text.rlike("^[0-9]+$"), _millis_to_ts(text.try_cast("bigint")))
    )
    return (
        F.when(k == "STRING", from_text)
        .when(k.isin(*INTEGER_KINDS), _millis_to_ts(F.try_variant_get(value, "$", "bigint")))
        .cast("timestamp")
    )


def json_text_of_array(doc: Column, path: str) -> Column:
    """For a string at `path` the string, for an array its compact JSON (keys sorted), else ''."""
    value = at(doc, path)
    rendered = F.to_json(value)
    first = F.substring(rendered, 1, 1)
    return (
        F.when(first == '"', F.try_variant_get(value, "$", "string"))
        .when(first == "[", rendered)
        .otherwise(F.lit(""))
    )


def json_array(doc: Column, path: str) -> Column:
    """The array at `path` as array<variant>; NULL when it is not an array."""
    return F.try_variant_get(doc, path, "array<variant>")
