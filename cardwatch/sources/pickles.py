"""Decoding pickled upload files into transaction records on the executors.

Each upload file holds one pickled pandas DataFrame.  Files are read with
Spark's ``binaryFile`` source and decoded by ``mapInPandas``, so decoding runs
in parallel on the executors and only Arrow batches cross into the JVM.
A file cannot be split, so one file must fit in one task's memory.

Unpickling can run code, so only classes from an allow-list of pandas and
NumPy internals and a few builtins may be loaded; anything else is rejected
before it runs.  These files must still come from a trusted uploader.
"""

from __future__ import annotations

import io
import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.schema import RAW_TX_SCHEMA, SOURCE_FILE, TX_COLUMNS, TX_NAMES

# Exactly the classes and functions that pickled pandas frames refer to, and no others of their modules.
_ALLOWED = {
    "__builtin__": {"slice"},
    "_codecs": {"encode"},
    "builtins": {"bytearray", "dict", "frozenset", "list", "set", "slice", "tuple"},
    "copyreg": {"_reconstructor"},
    "datetime": {"date", "datetime", "timedelta", "timezone"},
    "numpy": {"dtype", "ndarray"},
    "numpy.core.multiarray": {"_reconstruct", "scalar"},
    "numpy._core.multiarray": {"_reconstruct", "scalar"},
    "numpy.core.numeric": {"_frombuffer"},
    "numpy._core.numeric": {"_frombuffer"},
    "pandas._libs.arrays": {"__pyx_unpickle_NDArrayBacked"},
    "pandas._libs.internals": {"_unpickle_block"},
    "pandas._libs.missing": {"NA"},
    "pandas._libs.tslibs.nattype": {"_nat_unpickle"},
    "pandas._libs.tslibs.offsets": {"Day"},
    "pandas._libs.tslibs.timestamps": {"_unpickle_timestamp"},
    "pandas.core.arrays.boolean": {"BooleanArray", "BooleanDtype"},
    "pandas.core.arrays.categorical": {"Categorical"},
    "pandas.core.arrays.datetimes": {"DatetimeArray"},
    "pandas.core.arrays.floating": {"Float64Dtype", "FloatingArray"},
    "pandas.core.arrays.integer": {"Int64Dtype", "IntegerArray"},
    "pandas.core.arrays.string_": {"StringArray", "StringDtype"},
    "pandas.core.dtypes.dtypes": {"CategoricalDtype", "DatetimeTZDtype"},
    "pandas.core.frame": {"DataFrame"},
    "pandas.core.indexes.base": {"Index", "_new_Index"},
    "pandas.core.indexes.datetimes": {"DatetimeIndex", "_new_DatetimeIndex"},
    "pandas.core.indexes.range": {"RangeIndex"},
    "pandas.core.internals.managers": {"BlockManager"},
    "pytz": {"_UTC", "_p"},
    "zoneinfo": {"ZoneInfo"},
}


class RejectedPickle(pickle.UnpicklingError):
    """A pickle that names a class outside the allow-list."""


class _AllowListUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        if "." not in name and name in _ALLOWED.get(module, ()):
            return super().find_class(module, name)
        raise RejectedPickle(f"class {module}.{name} is not allowed in an upload file")


def load_frame(content: bytes) -> pd.DataFrame:
    """Unpickle one upload file's DataFrame with the allow-list in force; empty content is an empty frame."""
    if not content:
        return pd.DataFrame(columns=TX_NAMES)
    obj = _AllowListUnpickler(io.BytesIO(content)).load()
    if not isinstance(obj, pd.DataFrame):
        raise TypeError(f"an upload file must hold a pandas DataFrame, not {type(obj).__name__}")
    return obj


def _to_utc(series: pd.Series) -> pd.Series:
    as_text = series.map(lambda v: isinstance(v, str)).any()  # some with fractions of a second, others without
    s = pd.to_datetime(series, errors="raise", format="ISO8601" if as_text else None)
    if getattr(s.dt, "tz", None) is None:
        return s.dt.tz_localize("UTC")
    return s.dt.tz_convert("UTC")


def _whole_number(value: object) -> int:
    """A whole number given as a number or text. Digits don't pass through floating point, which holds 53 bits of them."""
    if isinstance(value, str) and not value.strip().lstrip("+-").isdigit():
        value = float(value)
    if value != value or (isinstance(value, float) and not value.is_integer()):
        raise ValueError(f"{value} is not a whole number")
    return int(value)


def _to_whole(series: pd.Series) -> pd.Series:
    if series.dtype != object and not isinstance(series.dtype, pd.StringDtype):
        return pd.to_numeric(series, errors="raise").astype("Int64")
    known = series[series.notna()].map(_whole_number).astype("int64")
    return known.astype("Int64").reindex(series.index)


def conform_frame(frame: pd.DataFrame, path: str) -> pd.DataFrame:
    """The nine typed columns of one decoded file, in schema order, tagged with its path."""
    missing = [c for c in TX_NAMES if c not in frame.columns]
    if missing:
        raise ValueError(f"upload file {path} lacks column {missing[0]}")
    out = pd.DataFrame(index=range(len(frame)))
    for name, dtype in TX_COLUMNS:
        col = frame[name].reset_index(drop=True)
        if name == "TX_DATETIME":
            out[name] = _to_utc(col)
        elif dtype.typeName() == "double":
            out[name] = pd.to_numeric(col, errors="raise").astype("float64")
        else:
            out[name] = _to_whole(col)
    out[SOURCE_FILE] = path
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                frame = load_frame(bytes(content) if content is not None else b"")
            except RejectedPickle as problem:
                raise RejectedPickle(f"upload file {path}: {problem}") from problem
            if len(frame):
                yield conform_frame(frame, path)


def decode_files(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per record of each file in ``files`` (``path``, ``content``), tagged with ``source_file``.

    Spark packs many small files into one scan task.  ``partitions`` spreads
    the files over that many tasks before decoding (a shuffle of their bytes),
    which pays off when decoding, not reading, is the slow part.
    """
    files = files.select("path", "content")
    if partitions:
        files = files.repartition(partitions, "path")
    return files.mapInPandas(_decode_batches, RAW_TX_SCHEMA)


def read_upload_files(spark: SparkSession, root: str, pattern: str, partitions: int | None = None) -> DataFrame:
    """Decode every file under ``root`` whose relative path matches the glob ``pattern``.

    File names are filtered while listing (``pathGlobFilter`` on the last path
    element), so other names are never opened; the rest of the glob is checked
    on the relative path.  Records name their file by that relative path.
    """
    from cardwatch.sources.files import glob_to_regex

    base = root.rstrip("/")
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern.rsplit("/", 1)[-1])
        .load(base)
    )
    prefix = base.split("://")[-1] + "/"
    raw = raw.withColumn("path", F.substring_index(F.col("path"), prefix, -1))
    return decode_files(raw.filter(F.col("path").rlike(glob_to_regex(pattern))), partitions)
