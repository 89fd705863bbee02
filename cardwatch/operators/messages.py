"""Transaction messages: shaping feature rows for the wire, encoding and decoding JSON.

A message is one UTF-8 JSON object per feature row: the feature-table columns
without ``TX_DATETIME``, then ``TX_DATETIME`` as integer epoch seconds.  Nulls
are written as JSON null, never dropped.

Decoding is tolerant: a message whose payload is not UTF-8 text of a JSON
object, or whose model features are missing, null, NaN or not numbers, is
marked invalid with a reason instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.time import epoch_seconds
from cardwatch.schema import (
    FEATURE_TABLE_NAMES,
    MODEL_FEATURES,
    TIME,
    TX_NAMES,
    WIRE_COLUMNS,
    WIRE_NAMES,
)

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def wire_projection(features: DataFrame) -> DataFrame:
    """Feature rows in wire order: ``TX_DATETIME`` moved last as whole epoch seconds."""
    return features.select(
        *[F.col(n) for n in FEATURE_TABLE_NAMES if n != TIME], epoch_seconds(TIME).alias(TIME)
    )


def json_payload(columns: list[str]) -> Column:
    """A JSON object of ``columns`` in the given order, nulls kept as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), _JSON_OPTIONS)


def encode_transactions(tx: DataFrame) -> DataFrame:
    """One JSON object per transaction row: the eight columns, then TX_DATETIME in epoch seconds."""
    shaped = tx.select(*[F.col(n) for n in TX_NAMES if n != TIME], epoch_seconds(TIME).alias(TIME))
    return shaped.select("TRANSACTION_ID", json_payload(shaped.columns).alias("payload"))


# Fields keep their wire types, so an integer field holding a fraction, a string or
# NaN reads as null.  Integer model features that read as null are parsed once more
# as doubles, only on those rows, to tell a non-integer number (still a number, so
# the message stays valid) from a missing or non-numeric value.
DECODE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in WIRE_COLUMNS] + [T.StructField("_corrupt", T.StringType(), True)]
)
_INTEGER_FEATURES = [n for n, t in WIRE_COLUMNS if n in MODEL_FEATURES and isinstance(t, T.LongType)]
_RELAXED_SCHEMA = T.StructType([T.StructField(n, T.DoubleType(), True) for n in _INTEGER_FEATURES])
_STRICT = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", **_STRICT}


# The parser also takes Infinity, and NaN or Infinity in quotes, for numbers.
_NOT_NUMBERS = r':\s*("[+-]?(NaN|INF|Infinity)"|[+-]?(INF|Infinity)\b)'
_DOUBLES = [n for n, t in WIRE_COLUMNS if isinstance(t, T.DoubleType)]


def _sum(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def parse_messages(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``parse_ok``, the typed wire fields (prefixed ``m_``), ``valid`` and ``reason``.

    ``parse_ok`` is true iff the payload is UTF-8 text of one JSON object (the
    bare token NaN counts as a number).  A typed field is null when its key is
    missing, its value is null or not a JSON number, or an integer field holds
    a non-integer.  A message is valid iff it parsed and each of the 15 model
    features is present under its exact key as a JSON number other than NaN;
    ``reason`` names the first problem of an invalid message.  The model
    features' numeric values, as doubles, are added as ``v_<name>``.
    """
    raw = F.col(payload_col)
    text = F.when(F.expr(f"is_valid_utf8(`{payload_col}`)"), raw.cast("string"))
    df = messages.withColumns({"__text": text, "__first": F.from_json(text, DECODE_SCHEMA, _PARSE_OPTIONS)})
    # A sum shows whether any number is NaN or infinite. Only such rows are cleaned and parsed again.
    total = _sum([F.coalesce(F.col(f"__first.{n}"), F.lit(0.0)) for n in _DOUBLES])
    cleaned = F.from_json(F.regexp_replace("__text", _NOT_NUMBERS, ": null"), DECODE_SCHEMA, _PARSE_OPTIONS)
    df = df.withColumn("__msg", F.when(F.isnan(total * 0.0), cleaned).otherwise(F.col("__first"))).drop("__first")
    df = df.withColumn("__trimmed", F.expr("trim(BOTH ' \t\n\r' FROM __text)"))
    # One object and nothing around it but white space (plain string functions, no regex).
    trimmed = F.col("__trimmed")
    looks_like_object = trimmed.startswith("{") & trimmed.endswith("}")
    # A single closing brace at the very end leaves room for one object only. Other rows, and
    # those the typed parse flagged, are parsed once more, generically, as a list around the text:
    # a value of the wrong type is still an object; two objects or trailing text are none.
    plain = F.col("__msg._corrupt").isNull() & (F.instr(trimmed, "}") == F.length(trimmed))
    listed = F.from_json(F.concat(F.lit("["), F.col("__text"), F.lit("]")), "array<map<string,string>>", _STRICT)
    object_ok = F.when(F.coalesce(plain, F.lit(False)), F.lit(True)).otherwise(F.size(listed) == 1)
    parse_ok = F.coalesce(F.col("__text").isNotNull() & looks_like_object & object_ok, F.lit(False))
    any_integer_missing = F.greatest(*[F.col(f"__msg.{name}").isNull() for name in _INTEGER_FEATURES])
    relaxed = F.when(
        F.col("parse_ok") & any_integer_missing,
        F.from_json(F.regexp_replace("__text", _NOT_NUMBERS, ": null"), _RELAXED_SCHEMA, {"mode": "PERMISSIVE", **_STRICT}),
    )
    df = df.withColumn("parse_ok", parse_ok).withColumn("__relaxed", relaxed)

    values = {}
    for name in MODEL_FEATURES:
        typed = F.col(f"__msg.{name}").cast("double")
        if name in _INTEGER_FEATURES:
            typed = F.coalesce(typed, F.col(f"__relaxed.{name}"))
        values[f"v_{name}"] = F.when(F.col("parse_ok"), typed)
    df = df.withColumns(values)

    # The sum is null or NaN if any feature is; only then it matters which one comes first.
    usable = F.coalesce(_sum([F.col(f"v_{name}") * 0.0 for name in MODEL_FEATURES]) == 0.0, F.lit(False))
    problems = [
        F.when(F.col(f"v_{name}").isNull(), F.lit(f"feature {name} is missing, null or not a number")).when(
            F.isnan(f"v_{name}"), F.lit(f"feature {name} is NaN")
        )
        for name in MODEL_FEATURES
    ]
    reason = F.when(F.col("__text").isNull(), F.lit("payload is not valid UTF-8")).when(
        ~F.col("parse_ok"), F.lit("payload is not a JSON object")
    )
    df = df.withColumn("reason", reason.when(~usable, F.coalesce(*problems)))
    df = df.withColumn("valid", F.col("reason").isNull())

    fields = {f"m_{name}": F.when(F.col("parse_ok"), F.col(f"__msg.{name}")) for name in WIRE_NAMES}
    return df.withColumns(fields).drop("__text", "__trimmed", "__msg", "__relaxed")


def decoded_fields() -> list[str]:
    """Names of the typed wire fields added by :func:`parse_messages`, in wire order."""
    return [f"m_{n}" for n in WIRE_NAMES]


def decoded_as_feature_rows(parsed: DataFrame, *keep: str) -> DataFrame:
    """The 23 feature-table columns from a parsed message, TX_DATETIME back to a timestamp, and the columns ``keep``."""
    cols = []
    for name in FEATURE_TABLE_NAMES:
        c = F.col(f"m_{name}")
        if name == TIME:
            c = F.timestamp_seconds(c)
        cols.append(c.alias(name))
    return parsed.select(*cols, *keep)
