"""DataFrame → DataFrame operators used to clean and shape tables.

Each operator adds at most one projection or filter to the logical plan, so
any chain of them collapses into a single whole-stage-codegen stage with no
shuffle, and filters on source columns still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerlake.functions.columns import is_plain_decimal, utc_local_time


def replace_patterns(df: DataFrame, replacements: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Replace every match of a Java regular expression, per column.

    ``replacements`` maps a column to ``(pattern, replacement)``; the
    replacement may refer to groups as ``$1``. Matching is case-sensitive and
    works on characters, so non-ASCII text is kept intact. NULL stays NULL.
    Columns that are not in the frame are ignored.
    """
    changes = {
        c: F.regexp_replace(F.col(c), pattern, replacement)
        for c, (pattern, replacement) in replacements.items()
        if c in df.columns
    }
    return df.withColumns(changes) if changes else df


def format_dates(df: DataFrame, columns: Sequence[str], pattern: str) -> DataFrame:
    """Rewrite date-like columns as text in a datetime ``pattern``, in place.

    TIMESTAMP columns are written in UTC. Text and DATE columns are read as a
    local date-time first; text that is not a date becomes NULL instead of
    an error, and so does NULL.
    """
    types = dict(df.dtypes)
    changes: dict[str, Column] = {}
    for c in columns:
        if c not in types:
            continue
        if types[c] == "timestamp":
            local = utc_local_time(F.col(c))
        else:
            local = F.col(c).try_cast("timestamp_ntz")
        changes[c] = F.date_format(local, pattern)
    return df.withColumns(changes) if changes else df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in mapping order; names that are absent are ignored.

    Because renames apply in order, ``{a: x, x: y}`` turns ``a`` into ``y``.
    Column positions are kept.
    """
    return reduce(lambda frame, pair: frame.withColumnRenamed(*pair), mapping.items(), df)


def _safe_cast(column: Column, source_type: T.DataType, target: T.DataType) -> Column:
    numeric = (T.DecimalType, T.DoubleType, T.FloatType)
    if isinstance(source_type, T.StringType) and isinstance(target, numeric):
        return F.when(is_plain_decimal(column), F.trim(column).try_cast(target))
    return column.try_cast(target)


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Cast columns in place; a value that does not convert becomes NULL.

    Never an error, whatever ``spark.sql.ansi.enabled`` says. Text cast to a
    decimal or floating type must be a plain decimal number (optional sign,
    digits, optional '.' and digits) once surrounding spaces are ignored, so
    '$12.50', '12,50' and 'market price' become NULL.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    changes = {}
    for c, t in types.items():
        if c not in fields:
            continue
        target = T.DataType.fromDDL(t) if isinstance(t, str) else t
        changes[c] = _safe_cast(F.col(c), fields[c], target)
    return df.withColumns(changes) if changes else df


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only the listed columns, in the listed order."""
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*columns)


def stamp_load_date(df: DataFrame, load_date: str | Column, name: str = "load_date") -> DataFrame:
    """Append the schedule date as text, the audit column of every table."""
    value = F.lit(load_date) if isinstance(load_date, str) else load_date.cast("string")
    return df.withColumn(name, value)


def keys_present(keys: Sequence[str]) -> Column:
    """True when every key column is non-NULL."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key columns are all non-NULL."""
    return df.where(keys_present(keys))


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The complement of ``drop_null_keys``: rows with a NULL in any key."""
    return df.where(~keys_present(keys))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove rows identical in every column (NULLs compare equal).

    Spark plans this as a partial then final aggregation, so a group of many
    copies shrinks inside each map task before anything is shuffled.
    """
    return df.dropDuplicates()


def preview_rows(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest keys.

    Spark plans ``orderBy(...).limit(n)`` as a top-k per partition followed
    by a merge of those candidates, so nothing beyond n rows per partition
    is shuffled or sorted.
    """
    return df.orderBy(*keys).limit(n)
