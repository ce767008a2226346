"""The reading topic: wire schema, decoding and encoding of JSON messages.

A message value is UTF-8 JSON of one reading.  Decoding repairs invalid
UTF-8 (bad bytes become U+FFFD) and parses with a declared schema, so it runs
as a native expression in both batch and streaming plans.  A missing, null or
wrongly typed field becomes null (a quoted number in a number field, a
number in a text field); extra keys are ignored; an empty, null or
unparseable value gives an all-null reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six fields of a wire reading, as the poller publishes them.
WIRE_SCHEMA = T.StructType([
    T.StructField("avenue", T.StringType()),
    T.StructField("coords", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("current_speed", T.DoubleType()),
    T.StructField("free_flow_speed", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
])
WIRE_FIELDS = tuple(f.name for f in WIRE_SCHEMA.fields)

# The subset the live forecaster reads.
SCORING_SCHEMA = T.StructType([WIRE_SCHEMA["avenue"], WIRE_SCHEMA["timestamp"],
                               WIRE_SCHEMA["current_speed"], WIRE_SCHEMA["free_flow_speed"]])

# Schema of messages as the speed layer serves them (wire reading plus
# derived columns).
SERVED_SCHEMA = T.StructType(WIRE_SCHEMA.fields + [
    T.StructField("congestion_index", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# Schema of the landed topic table.
TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# JSON proper: no NaN, bare or quoted, and no single quotes.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def value_text(value: str = "value") -> Column:
    """Message bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def complete_json(text: Column, item: T.DataType) -> Column:
    """Parse ``text`` within a wrapper whose end only a complete JSON value leaves readable (see :func:`sole_value`)."""
    wrapper = T.StructType([T.StructField("values", T.ArrayType(item)), T.StructField("end", T.BooleanType())])
    return F.from_json(F.concat(F.lit('{"values":['), text, F.lit('],"end":true}')), wrapper, JSON_OPTIONS)


def sole_value(parsed: Column) -> Column:
    """The value of a :func:`complete_json` column; null if the text was cut off, or more followed the value."""
    return F.when(parsed["end"] & (F.size(parsed["values"]) == 1), F.get(parsed["values"], F.lit(0)))


def _strict_text(value: Column) -> Column:
    """A JSON value kept as a variant, as text only when it is a JSON string."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.variant_get(value, "$", "string"))


def _loose(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.VariantType()) if f.dataType == T.StringType()
                         else f for f in schema.fields])


def parse_loose(value: str = "value", schema: T.StructType = WIRE_SCHEMA) -> Column:
    """Parse the message value; text fields stay variants (see :func:`typed_fields`)."""
    return complete_json(value_text(value), _loose(schema))


def typed_fields(parsed: Column, schema: T.StructType = WIRE_SCHEMA) -> Column:
    """The struct of ``schema`` from a :func:`parse_loose` column (never null).

    Text fields were read as variants, so a number or other non-string JSON
    value in a text field becomes null instead of its digits; number fields
    already come out null for a quoted number.  An unparseable value gives
    all-null fields.
    """
    parsed = sole_value(parsed)
    typed = F.struct(*[(_strict_text(parsed.getField(f.name)) if f.dataType == T.StringType()
                        else parsed.getField(f.name)).alias(f.name) for f in schema.fields])
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return F.when(parsed.isNotNull(), typed).otherwise(empty)


def decode_readings(messages: DataFrame, schema: T.StructType = WIRE_SCHEMA,
                    keep=("msg_partition", "msg_offset")) -> DataFrame:
    """Flatten each message into the fields of ``schema``, keeping ``keep`` columns.

    The value is parsed once into a column of its own; the typed fields are
    then expanded with ``inline`` over a one-element array.  That generator is
    a barrier for the optimizer: filters on the decoded fields stay above it
    instead of being pushed down with a copy of the parser per field
    reference, so each value is parsed exactly once.
    """
    kept = [c for c in keep if c in messages.columns]
    parsed = messages.select(*kept, parse_loose("value", schema).alias("_parsed"))
    return parsed.select(*kept, F.inline(F.array(typed_fields(F.col("_parsed"), schema))))


def encode_json(df: DataFrame, columns=None, alias: str = "value") -> Column:
    """One JSON object per row over ``columns`` (all by default); nulls omitted.

    Timestamps are written as UTC text to the microsecond, whatever the
    session time zone.
    """
    cols = list(columns) if columns else df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]),
                     {"ignoreNullFields": "true", "timeZone": "UTC",
                      "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias(alias)
