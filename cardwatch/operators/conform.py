"""Typing raw transaction records to the fixed nine-column schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.schema import TX_COLUMNS


def _as_utc_timestamp(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        # A zone-less wall clock is read as UTC, whatever the session zone.
        micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")
        return F.timestamp_micros(micros)
    return c.cast("timestamp")


def conform_schema(df: DataFrame) -> DataFrame:
    """Select the nine transaction columns in declared order with declared types.

    Values pass unchanged, nulls included; other columns are dropped.  A
    missing column is an error naming it.
    """
    missing = [n for n, _ in TX_COLUMNS if n not in df.columns]
    if missing:
        raise ValueError(f"transaction records lack column(s): {', '.join(missing)}")
    cols = []
    for name, dtype in TX_COLUMNS:
        if isinstance(dtype, T.TimestampType):
            cols.append(_as_utc_timestamp(df, name).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)
