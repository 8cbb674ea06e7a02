"""Cluster sizing settings."""

from frostline.session import MAX_SHUFFLE_PARTITIONS, scale_settings


def test_scale_settings_bounds():
    big = scale_settings(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    small = scale_settings(10 * 1024 ** 3, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)
