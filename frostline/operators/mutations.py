"""Table mutations as pure functions ``(target, source) -> new target``.

Plain Parquet tables cannot be updated in place, so every mutation computes
the whole new table state lazily; ``operators.tables`` then writes it as a new
version.  Each function is deterministic, so rerunning it on its own output
with the same source changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The source of an upsert holds the same key more than once."""


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def assert_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Fail when ``df`` has a key more than once (one distributed aggregate, one row back)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"duplicate source key {[dup[0][k] for k in keys]}")


def fail_on_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` unchanged, except that evaluating it fails when a key occurs twice.

    The check is a window count inside the same plan (partitioned like the
    join that follows), so it costs no extra pass over the source.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    dup = F.raise_error(F.concat(F.lit("duplicate source key: "), F.to_json(F.struct(*keys))))
    checked = df.withColumn("_n_key", n)
    return checked.where(F.when(F.col("_n_key") > 1, dup).isNull()).drop("_n_key")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], as_of,
                 update_cols: list[str] | None = None, created: str = "create_date",
                 updated: str = "last_update_date", check_unique: bool = True,
                 delete_unmatched: Column | None = None) -> DataFrame:
    """MERGE: update matched keys, insert new ones, keep the rest.

    * A matched row takes ``update_cols`` (default: every source column) from the
      source, nulls included, keeps its other columns and its ``created`` stamp,
      and gets ``updated = as_of``.
    * An inserted row takes the source values, other target columns null, and
      both stamps ``as_of``.
    * Keys match null-safely.  A duplicate source key fails the job.
    * With ``delete_unmatched`` (a condition on target columns), target rows
      that meet it and have no source row are removed: the source then
      replaces that slice of the table completely.

    One full outer join on the key with presence flags; no per-row Python.
    """
    if check_unique:
        source = fail_on_duplicate_keys(source, keys)
    stamps = {created, updated}
    src_cols = [c for c in source.columns if c not in keys and c not in stamps]
    cols = update_cols if update_cols is not None else src_cols
    out_cols = [c for c in target.columns]
    prune = F.coalesce(delete_unmatched, F.lit(False)) if delete_unmatched is not None else F.lit(False)
    t = target.withColumn("_in_t", F.lit(True)).withColumn("_prune", prune).alias("t")
    s = source.select(*keys, *cols).withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, null_safe_join_condition(t, s, keys), "full_outer")
    in_s = F.col("s._in_s").isNotNull()
    in_t = F.col("t._in_t").isNotNull()
    joined = joined.where(~(in_t & ~in_s & F.col("t._prune")))
    ts = F.lit(as_of).cast("timestamp_ntz")
    exprs = []
    for c in out_cols:
        if c in keys:
            exprs.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        elif c == created:
            exprs.append(F.when(in_t, F.col(f"t.{c}")).otherwise(ts).alias(c))
        elif c == updated:
            exprs.append(F.when(in_s, ts).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in cols:
            exprs.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            exprs.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.lit(None).cast(target.schema[c].dataType))
                         .alias(c))
    return joined.select(*exprs)


def stamp_new(df: DataFrame, as_of, created: str = "create_date", updated: str = "last_update_date",
              creator: tuple[str, str] | None = None) -> DataFrame:
    """Add creation and update stamps (and optional creator columns) to fresh rows."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    out = df.withColumn(created, ts).withColumn(updated, ts)
    if creator:
        name, value = creator
        out = out.withColumn(name, F.lit(value))
    return out


def replace_slice(target: DataFrame, source: DataFrame, in_slice: Column) -> DataFrame:
    """DELETE WHERE slice; INSERT source.  Rows outside the slice are carried over.

    ``in_slice`` is evaluated on target rows; a null result counts as outside.
    """
    kept = target.where(~F.coalesce(in_slice, F.lit(False)))
    return kept.unionByName(source.select(*target.columns))
