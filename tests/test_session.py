"""Intermediate tables written inside a scratch scope are removed with it, and nothing else is."""

import os

from ledgermatch.session import checkpoint_root, discard, materialize, scratch_scope, work_dir


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_scratch_scope_removes_only_its_own_tables(spark):
    outside = materialize(spark.range(5), "kept")
    with scratch_scope(spark, "batch") as root:
        inside = materialize(spark.range(7), "dropped")
        assert inside.count() == 7
        assert work_dir(spark, "x").startswith(root)
        assert os.path.isdir(_local(root))
    assert not os.path.exists(_local(root))
    assert outside.count() == 5
    assert work_dir(spark, "x").startswith(checkpoint_root(spark))


def test_discarded_tables_are_gone(spark, tmp_path):
    """Only folders that materialize wrote are deleted."""
    kept = str(tmp_path / "kept")
    spark.range(3).write.parquet(kept)
    table = materialize(spark.range(5), "discard_test")
    folder = os.path.dirname(_local(table.inputFiles()[0]).replace("//", ""))
    discard(table, table, spark.read.parquet(kept), table.where("id > 1"))
    assert not os.path.exists(folder) and spark.read.parquet(kept).count() == 3
