"""Typing of text columns with rejects, and audit stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_schema(df: DataFrame, schema: StructType | str, date_formats: dict[str, str] | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects): cast every column to ``schema``; a value that fails its type rejects the row.

    Text dates parse with the given formats.  Missing columns are null.
    Rejects keep the original text and the failing column names.
    """
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    fmts = date_formats or {}
    raw = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast("string").alias(f.name)
                      for f in target.fields])
    typed_cols = []
    for f in target.fields:
        c = F.col(f.name)
        if f.name in fmts and f.dataType.simpleString() == "date":
            typed_cols.append(F.try_to_date(c, fmts[f.name]).alias(f"_t_{f.name}"))
        elif f.name in fmts:
            typed_cols.append(F.try_to_timestamp(c, F.lit(fmts[f.name])).cast(f.dataType).alias(f"_t_{f.name}"))
        else:
            typed_cols.append(c.try_cast(f.dataType).alias(f"_t_{f.name}"))
    staged = raw.select("*", *typed_cols)
    failed = F.filter(F.array(*[F.when(F.col(f.name).isNotNull() & F.col(f"_t_{f.name}").isNull(), F.lit(f.name))
                                for f in target.fields]), lambda x: x.isNotNull())
    staged = staged.withColumn("_failed", failed)
    rows = staged.where(F.size("_failed") == 0).select(*[F.col(f"_t_{f.name}").alias(f.name) for f in target.fields])
    rejects = staged.where(F.size("_failed") > 0).select(*[f.name for f in target.fields],
                                                          F.col("_failed").alias("failed_columns"))
    return rows, rejects


def stamp_audit(df: DataFrame, as_of, created: str = "au_created_date", updated: str = "au_updated_date"
                ) -> DataFrame:
    """Stamp rows; where either stamp is missing both are set to ``as_of``."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    if created not in df.columns:
        df = df.withColumn(created, F.lit(None).cast("timestamp_ntz"))
    if updated not in df.columns:
        df = df.withColumn(updated, F.lit(None).cast("timestamp_ntz"))
    missing = F.col(created).isNull() | F.col(updated).isNull()
    return df.withColumns({created: F.when(missing, ts).otherwise(F.col(created)),
                           updated: F.when(missing, ts).otherwise(F.col(updated))})
