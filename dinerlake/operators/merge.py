"""Keyed upsert of landing batches into a table, as DataFrame plans.

A merge updates target rows whose key matches a batch row and inserts the
rest; nothing is deleted and there is no recency check, so the batch applied
last wins. Before merging, exact copies in a batch collapse, rows with a NULL
key are set aside by the caller, and two *different* rows for one key in one
batch are an error.

Several dated batches can be merged in one pass. Because each batch replaces
whole rows (or a fixed set of columns), applying batches one after another
equals taking, per key, the row of its latest batch for the updated columns
and the row of its earliest batch for the columns only an insert sets. That
turns a replay of N batches into one sort and one join instead of N joins and
N table rewrites.

Plan shape (see ``merge_into``):

* rows are dealt by key once and sorted by batch, which serves all that follows.
* each row is compared with the one before it. Rows of one key and batch that
  differ are a conflict, which raises inside the same pass (``raise_error``),
  so no extra scan is needed and a failing merge never reaches the table swap.
* the last row of a key is its latest version and brings the first one along.
* target FULL OUTER JOIN batch on the key. When the target table is bucketed
  on the key, only the (small) batch side is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.operators.frames import drop_null_keys

CONFLICT_MARKER = "DINERLAKE_CONFLICTING_KEY"

_LATEST = "__latest"
_FIRST = "__first"
_IN_SOURCE = "__in_source"
_IN_TARGET = "__in_target"
_TARGET_PREFIX = "__t_"


class ConflictingKeyError(ValueError):
    """A batch holds two different rows for one key."""


def _conflict_message(keys: Sequence[str], order_by: str | None) -> Column:
    parts = [F.lit(f"{CONFLICT_MARKER}: different rows share key ")]
    parts.append(F.to_json(F.struct(*[F.col(k) for k in keys])))
    if order_by:
        parts += [F.lit(f" in batch {order_by}="), F.col(order_by).cast("string")]
    return F.concat(*parts)


def collapse_batches(
    source: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
    inserted: Sequence[str] = (),
) -> DataFrame:
    """One row per key: its latest version, and what its earliest one says of ``inserted``.

    ``source`` must hold no NULL keys. ``order_by`` names the column that
    orders batches (a landing date); without it the source is one batch.
    The result has the key columns, ``__latest`` (a struct of every non-key
    column), ``__in_source`` and, unless ``inserted`` is empty, ``__first`` (a
    struct of those columns). A conflict raises ``ConflictingKeyError`` when the
    plan runs.
    """
    row = F.struct(*[F.col(c) for c in source.columns if c not in keys])
    first = F.struct(*[F.col(f"{_LATEST}.{c}") for c in inserted])
    message = F.raise_error(_conflict_message(keys, order_by))
    # Conflicts are raised by a filter, not a projection: it runs even when a
    # consumer reads no value column (a count), because column pruning cannot
    # drop a predicate.
    if order_by:
        versions = Window.partitionBy(*keys).orderBy(order_by)
        rows = source.repartition(*keys).select(*keys, order_by, row.alias(_LATEST))
        looks = {"__before": F.lag(_LATEST).over(versions), "__more": F.lead(F.lit(True)).over(versions)}
        rows = rows.withColumns(looks | ({_FIRST: F.first(first).over(versions)} if inserted else {}))
        same_batch = F.col("__before").isNotNull() & F.col(f"__before.{order_by}").eqNullSafe(F.col(order_by))
        conflict = same_batch & ~F.col("__before").eqNullSafe(F.col(_LATEST))
        collapsed = rows.where(F.when(conflict, message).otherwise(F.col("__more").isNull()))
    else:
        copies = source.groupBy(*keys).agg(F.min(row).alias("__least"), F.max(row).alias(_LATEST))
        conflict = ~F.col("__least").eqNullSafe(F.col(_LATEST))
        collapsed = copies.where(F.when(conflict, message).otherwise(F.lit(True)))
        collapsed = collapsed.withColumn(_FIRST, first) if inserted else collapsed
    return collapsed.select(*keys, _LATEST, *([_FIRST] if inserted else []), F.lit(True).alias(_IN_SOURCE))


def merge_into(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str] | None,
    *,
    update_columns: Sequence[str] | None = None,
    add_new_columns: bool = False,
    order_by: str | None = None,
    keep_later: bool = False,
) -> DataFrame:
    """The rows of ``target`` after upserting ``source`` on ``keys``.

    * No keys: the result is ``source`` itself, copies and NULL keys kept.
    * Source rows with a NULL key are dropped (quarantine them first).
    * A matched key takes ``update_columns`` from the batch, or every batch
      column when that is empty or None; a batch NULL overwrites.
    * An unmatched batch row is inserted whole; unmatched target rows stay.
    * Batch-only columns are appended when ``add_new_columns`` is true and
      ignored otherwise. Target-only columns keep their value on update and
      are NULL on insert. Shared columns keep the target's type.
    * A missing target (None) counts as empty.
    * ``order_by`` lets ``source`` hold several batches, applied in that
      column's ascending order; it must not be NULL.
    * ``keep_later`` leaves a matched target row as it is if its ``order_by``
      is later than the batch's.
    """
    if not keys:
        return source
    keys = list(keys)
    missing = [k for k in keys if k not in source.columns]
    if missing:
        raise ValueError(f"merge keys {missing} are not columns of the batch")
    source_columns = [c for c in source.columns if c not in keys]
    updated = set(update_columns or source_columns)
    unknown = updated - set(source_columns)
    if unknown:
        raise ValueError(f"update columns {sorted(unknown)} are not columns of the batch")

    inserted = [c for c in source_columns if c not in updated]
    collapsed = collapse_batches(drop_null_keys(source, keys), keys, order_by, inserted)
    source_types = dict(source.dtypes)

    if target is None:
        target_columns: list[str] = []
        target_types: dict[str, str] = {}
        output_columns = list(source.columns)
    else:
        target_columns = [c for c in target.columns if c not in keys]
        target_types = dict(target.dtypes)
        new_columns = [c for c in source_columns if c not in target_columns]
        output_columns = list(target.columns) + (new_columns if add_new_columns else [])

    def source_value(c: str) -> Column:
        version = _LATEST if c in updated else _FIRST
        value = F.col(f"{version}.{c}")
        if c in target_types and target_types[c] != source_types[c]:
            value = value.try_cast(target_types[c])
        return value

    if target is None:
        return collapsed.select(*[F.col(c) if c in keys else source_value(c).alias(c) for c in output_columns])

    renamed = target.select(
        *keys,
        *[F.col(c).alias(_TARGET_PREFIX + c) for c in target_columns],
        F.lit(True).alias(_IN_TARGET),
    )
    joined = renamed.join(collapsed, on=keys, how="full_outer")
    in_source = F.col(_IN_SOURCE).isNotNull()
    in_target = F.col(_IN_TARGET).isNotNull()
    if keep_later and order_by in target_columns:
        later = F.col(_TARGET_PREFIX + order_by) > F.col(f"{_LATEST}.{order_by}")
        in_source = in_source & ~F.coalesce(later, F.lit(False))

    def output(c: str) -> Column:
        if c in keys:
            return F.col(c)
        old = F.col(_TARGET_PREFIX + c) if c in target_columns else None
        if c not in source_columns:
            return old.alias(c)
        new = source_value(c)
        if old is None:
            present = in_source if c in updated else in_source & ~in_target
            return F.when(present, new).alias(c)
        if c in updated:
            return F.when(in_source, new).otherwise(old).alias(c)
        return F.when(in_target, old).otherwise(new).alias(c)

    return joined.select(*[output(c) for c in output_columns])


def is_conflict_error(error: BaseException) -> bool:
    """True when a Spark failure was raised by a merge's conflict check."""
    return CONFLICT_MARKER in str(error)
