"""Typing and audit stamps on small tables built here (made-up names and values)."""

import datetime as dt

from frostline.operators import frames as fr


def test_conform_schema_rejects_bad_values(spark):
    df = spark.createDataFrame([("1", "20260101", "x"), ("two", "20260102", "y"), ("3", "bad", "z")],
                               "n string, d string, s string")
    rows, rejects = fr.conform_schema(df, "n int, d date, s string", {"d": "yyyyMMdd"})
    assert [tuple(r) for r in rows.collect()] == [(1, dt.date(2026, 1, 1), "x")]
    assert sorted(r.failed_columns[0] for r in rejects.collect()) == ["d", "n"]


def test_missing_stamps_are_set_together(spark):
    old, now = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = spark.createDataFrame([(1, old, None), (2, old, old)],
                                 "k int, au_created_date timestamp_ntz, au_updated_date timestamp_ntz")
    assert [tuple(r) for r in fr.stamp_audit(rows, now).orderBy("k").collect()] == [(1, now, now), (2, old, old)]
    assert tuple(fr.stamp_audit(rows.select("k"), now).first()) == (1, now, now)
