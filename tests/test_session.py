"""Shared folders, run folders and concurrent submission."""

import pytest

from strata.session import OPEN_FILES_CONF, new_run_dir, run_together, shared_root, stable_root
from strata.sources import Lakehouse


def test_run_folders_live_under_the_shared_root_and_never_repeat(spark):
    root = shared_root(spark)
    first, second = new_run_dir(spark, "case"), new_run_dir(spark, "case")
    assert first != second
    assert first.startswith(root.rstrip("/")) and second.startswith(root.rstrip("/"))
    assert stable_root(spark).rstrip("/") in root


def test_run_together_keeps_order_and_raises_failures():
    assert run_together([lambda: 1, lambda: 2, lambda: 3]) == [1, 2, 3]

    def boom():
        raise ValueError("no")

    with pytest.raises(ValueError):
        run_together([lambda: 1, boom])


def test_tables_in_parts_are_written_without_sorting_their_rows(spark, tmp_path):
    before = spark.conf.get(OPEN_FILES_CONF)
    try:
        for own, used in (("0", "4"), ("7", "7")):
            spark.conf.set(OPEN_FILES_CONF, own)
            lake = Lakehouse(spark, f"{tmp_path}/{own}")
            lake.overwrite(spark.range(100).selectExpr("id", "id % 3 AS part").coalesce(1), "t", ["part"])
            assert spark.conf.get(OPEN_FILES_CONF) == used
            assert lake.read("t").where("part = 1").count() == 33
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)
