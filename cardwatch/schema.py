"""Column names, types and orders shared by every job.

Three column orders exist and all three matter: the transaction table, the
feature table (night before weekend, average before count) and the model
vector (weekend before night, count before average).  The message on the
wire is the feature table with ``TX_DATETIME`` moved last as epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction table: the nine typed columns, in declared order.
TX_COLUMNS: list[tuple[str, T.DataType]] = [
    ("TRANSACTION_ID", T.LongType()),
    ("TX_DATETIME", T.TimestampType()),
    ("CUSTOMER_ID", T.LongType()),
    ("TERMINAL_ID", T.LongType()),
    ("TX_AMOUNT", T.DoubleType()),
    ("TX_TIME_SECONDS", T.LongType()),
    ("TX_TIME_DAYS", T.LongType()),
    ("TX_FRAUD", T.LongType()),
    ("TX_FRAUD_SCENARIO", T.LongType()),
]
TX_NAMES: list[str] = [name for name, _ in TX_COLUMNS]
TX_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TX_COLUMNS])

# Decoded upload records also name the file they came from.
SOURCE_FILE = "source_file"
RAW_TX_SCHEMA = T.StructType(TX_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType(), True)])

# Trailing window lengths in seconds, keyed by their length in days.
WINDOW_DAYS: dict[int, int] = {1: 86400, 7: 604800, 30: 2592000}

CUSTOMER_KEY = "CUSTOMER_ID"
TERMINAL_KEY = "TERMINAL_ID"
AMOUNT = "TX_AMOUNT"
LABEL = "TX_FRAUD"
TIME = "TX_DATETIME"

NIGHT = "TX_DURING_NIGHT"
WEEKEND = "TX_DURING_WEEKEND"


def customer_avg_name(days: int) -> str:
    return f"CUSTOMER_ID_AVG_AMOUNT_{days}DAY_WINDOW"


def customer_count_name(days: int) -> str:
    return f"CUSTOMER_ID_NB_TX_{days}DAY_WINDOW"


def terminal_risk_name(days: int) -> str:
    return f"TERMINAL_ID_RISK_{days}DAY_WINDOW"


def terminal_count_name(days: int) -> str:
    return f"TERMINAL_ID_NB_TX_{days}DAY_WINDOW"


# The 14 derived columns in feature-table order.
FEATURE_COLUMNS: list[tuple[str, T.DataType]] = (
    [(NIGHT, T.LongType()), (WEEKEND, T.LongType())]
    + [
        col
        for d in WINDOW_DAYS
        for col in ((customer_avg_name(d), T.DoubleType()), (customer_count_name(d), T.LongType()))
    ]
    + [
        col
        for d in WINDOW_DAYS
        for col in ((terminal_risk_name(d), T.DoubleType()), (terminal_count_name(d), T.LongType()))
    ]
)
FEATURE_NAMES: list[str] = [n for n, _ in FEATURE_COLUMNS]

# The 23-column feature table.
FEATURE_TABLE_COLUMNS: list[tuple[str, T.DataType]] = TX_COLUMNS + FEATURE_COLUMNS
FEATURE_TABLE_NAMES: list[str] = [n for n, _ in FEATURE_TABLE_COLUMNS]
FEATURE_TABLE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEATURE_TABLE_COLUMNS])

# The 15 model inputs, in model order.
MODEL_FEATURES: list[str] = [
    "TX_AMOUNT",
    "TX_DURING_WEEKEND",
    "TX_DURING_NIGHT",
    "CUSTOMER_ID_NB_TX_1DAY_WINDOW",
    "CUSTOMER_ID_AVG_AMOUNT_1DAY_WINDOW",
    "CUSTOMER_ID_NB_TX_7DAY_WINDOW",
    "CUSTOMER_ID_AVG_AMOUNT_7DAY_WINDOW",
    "CUSTOMER_ID_NB_TX_30DAY_WINDOW",
    "CUSTOMER_ID_AVG_AMOUNT_30DAY_WINDOW",
    "TERMINAL_ID_NB_TX_1DAY_WINDOW",
    "TERMINAL_ID_RISK_1DAY_WINDOW",
    "TERMINAL_ID_NB_TX_7DAY_WINDOW",
    "TERMINAL_ID_RISK_7DAY_WINDOW",
    "TERMINAL_ID_NB_TX_30DAY_WINDOW",
    "TERMINAL_ID_RISK_30DAY_WINDOW",
]

# Wire order: the feature table without TX_DATETIME, then TX_DATETIME as epoch seconds.
WIRE_COLUMNS: list[tuple[str, T.DataType]] = [
    (n, t) for n, t in FEATURE_TABLE_COLUMNS if n != TIME
] + [(TIME, T.LongType())]
WIRE_NAMES: list[str] = [n for n, _ in WIRE_COLUMNS]

# A topic message as stored by the file-backed topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("payload", T.BinaryType(), True),
    ]
)

# A scoring endpoint reply.
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("replied_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

# Fraud when the probability of label 1 is at least this value.
FRAUD_THRESHOLD = 0.5

ROUTE_FRAUD = "fraud"
ROUTE_NORMAL = "normal"
ROUTE_ERROR = "error"
