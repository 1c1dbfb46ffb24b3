"""Versioned tables and work folders."""

from billmesh.storage import VersionedTable, checkpoint_root, is_complete, new_workspace


def test_versions_are_immutable_and_latest_wins(spark):
    table = VersionedTable(spark, new_workspace(spark, "test_versions") + "/t")
    assert table.latest_path() is None and table.read_latest() is None
    first = table.publish(spark.range(3))
    second = table.publish(spark.range(5))
    assert first != second and table.versions() == [1, 2]
    assert table.read_latest().count() == 5
    assert spark.read.parquet(first).count() == 3
    assert is_complete(spark, second)


def test_workspaces_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
