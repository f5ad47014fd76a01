"""Versioned tables keep every committed row."""

import pytest

from strata.operators.versioning import CHANGE_FEED_PROPERTY, VersionedTable, VersionError
from strata.session import fresh_folder
from strata.sources.files import file_inventory


def rows(table):
    return sorted(r.n for r in table.read().collect())


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def test_two_handles_writing_in_turn_keep_all_rows(spark):
    root = fresh_folder(spark, "turns")
    first, second = VersionedTable(spark, root), VersionedTable(spark, root)
    first.create(numbers(spark, 1))
    second.append(numbers(spark, 2))
    first.append(numbers(spark, 3))
    assert rows(second) == [1, 2, 3]
    assert [v.version for v in first.history().collect()] == [2, 1, 0]


def test_similar_run_ids_share_no_folder_and_a_replay_adds_nothing(spark):
    table = VersionedTable(spark, fresh_folder(spark, "runs"))
    table.create(numbers(spark, 0), properties={"owner": "hr"})
    for run, value in (("run 1", 1), ("run_1", 2), ("run 1", 3)):
        table.append(numbers(spark, value), run_id=run)
    assert rows(table) == [0, 1, 2]
    table.create(numbers(spark, 9))
    assert table.latest().properties == {"owner": "hr"}


def test_a_clone_never_overwrites_a_table(spark):
    table = VersionedTable(spark, fresh_folder(spark, "source"))
    table.create(numbers(spark, 1))
    target = fresh_folder(spark, "clone")
    table.shallow_clone(target)
    for clone in (table.shallow_clone, table.deep_clone):
        with pytest.raises(VersionError):
            clone(target)


def test_published_views_follow_their_table_and_keep_partition_text(spark):
    table = VersionedTable(spark, fresh_folder(spark, "published"))
    table.create(spark.createDataFrame([(1, "007"), (2, "a+b %é/="), (3, None)], "n int, code string"), partition_by=["code"])
    table.publish("followed_table")
    spark.sql("CREATE OR REPLACE VIEW stored_over_followed AS SELECT n, code FROM followed_table")
    try:
        table.update({"n": "n + 10"}, "code = '007'")
        assert sorted(map(tuple, spark.table("stored_over_followed").collect())) == [(2, "a+b %é/="), (3, None), (11, "007")]
        spark.sql("CREATE OR REPLACE VIEW followed_table AS SELECT 0 AS n, '' AS code")
        table.append(spark.createDataFrame([(3, "9")], "n int, code string"))
        assert spark.table("followed_table").count() == 1  # no longer this table's view
    finally:
        spark.sql("DROP VIEW stored_over_followed")
        spark.sql("DROP VIEW followed_table")


def test_audit_names_the_files_each_version_adds_and_removes(spark):
    table = VersionedTable(spark, fresh_folder(spark, "audited"))
    table.create(numbers(spark, 1))
    table.append(numbers(spark, 2))
    table.delete("n = 1")
    audit = table.version_audit().where("path is not null").select("version", "action", "folder").distinct().collect()
    assert sorted((r.version, r.action) for r in audit) == [(0, "add"), (1, "add"), (2, "add"), (2, "remove"), (2, "remove")]


def test_inventory_lists_every_matching_file_below_a_folder(spark):
    folder = fresh_folder(spark, "listed")
    spark.range(6).selectExpr("id", "id % 3 AS part").repartition(1).write.partitionBy("part").parquet(folder)
    found = file_inventory(spark, folder, "*.parquet").collect()
    assert sorted(r.path.split("/")[-2] for r in found) == ["part=0", "part=1", "part=2"]
    assert all(r.length > 0 and r.modificationTime for r in found)
    assert file_inventory(spark, folder, "*.csv").count() == 0


def test_a_column_named_write_id_keeps_its_values(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/own")
    table.create(spark.createDataFrame([(1, "mine")], "id int, write_id string"))
    table.set_properties({CHANGE_FEED_PROPERTY: "true"})
    table.append(spark.createDataFrame([(2, "yours")], "id int, write_id string"))
    assert {tuple(r) for r in table.read().collect()} == {(1, "mine"), (2, "yours")}
    assert [r.write_id for r in table.changes(2).collect()] == ["yours"]


def test_merge_is_one_version_and_can_be_repeated(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/merged")
    table.create(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "id int, v string"), properties={CHANGE_FEED_PROPERTY: "true"})
    export = spark.createDataFrame([("B", 2), ("B", 2), (None, 1), ("new", 4)], "v string, id int")
    for version in (1, 2):
        table.merge(export, ["id"])
        assert sorted(tuple(r) for r in table.read().collect()) == [(1, None), (2, "B"), (3, None), (4, "new")]
        assert table.latest().version == version and table.latest().row_count == 4
    feed = {(r.id, r.v, r._change_type) for r in table.changes(1, 1).collect()}
    assert feed == {(1, "a", "update_preimage"), (1, None, "update_postimage"), (2, "b", "update_preimage"), (2, "B", "update_postimage"), (4, "new", "insert")}
    assert table.changes(2, 2).count() == 0 and table.read(0).count() == 4


def test_restore_reads_the_old_files(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/restored")
    table.create(spark.createDataFrame([(1,), (2,)], "id int"))
    table.delete("id = 1")
    table.restore(0)
    assert table.latest().version == 2 and table.latest().folders == table.version(0).folders
    assert sorted(r.id for r in table.read().collect()) == [1, 2] and table.read(1).count() == 1
    with pytest.raises(VersionError):
        table.restore(9)
    assert table.latest().version == 2


def by_region(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, region string")


def test_writes_leave_partitions_without_a_matching_row_alone(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/parts")
    table.create(by_region(spark, (1, "a+b %é/="), (2, "a+b %é/="), (3, "007"), (4, None)), partition_by=["region"], properties={CHANGE_FEED_PROPERTY: "true"})

    def files():
        return {r.path for r in table._files(table.latest().folders).collect()}

    first = files()
    table.update({"id": "id + 10"}, "id = 2")
    assert len(first & files()) == 2
    table.delete("region IS NULL")
    assert len(first & files()) == 1 and table.latest().row_count == 3
    assert {tuple(r) for r in table.read().collect()} == {(1, "a+b %é/="), (12, "a+b %é/="), (3, "007")}
    table.update({"region": "'moved'"}, "id = 3")
    assert {tuple(r) for r in table.read().collect()} == {(1, "a+b %é/="), (12, "a+b %é/="), (3, "moved")}
    before = files()
    table.delete("id = 99")
    assert before <= files() and table.latest().row_count == 3
    assert table.read(0).count() == 4 and table.read(1).count() == 4
    assert sorted((r.id, r._change_type) for r in table.changes(1).collect()) == [
        (2, "update_preimage"), (3, "update_postimage"), (3, "update_preimage"), (4, "delete"), (12, "update_postimage")]


def test_history_rows_hold_only_what_a_version_changes(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/small")
    for n in range(4):
        table.append(numbers(spark, n))
    assert [(len(r.added), len(r.removed)) for r in table.history().collect()] == [(1, 0)] * 4
    assert len(table.latest().folders) == 4 and len(table.version(1).folders) == 2


def test_a_history_that_cannot_be_read_is_no_new_table(spark, tmp_path):
    (tmp_path / "broken" / "history").mkdir(parents=True)
    (tmp_path / "broken" / "history" / "part-0.parquet").write_text("not a Parquet file, made up for the test")
    with pytest.raises(Exception):
        VersionedTable(spark, f"{tmp_path}/broken").create(numbers(spark, 1))


@pytest.mark.parametrize("partition_by", [[], ["region"]])
def test_compaction_joins_files_and_keeps_rows(spark, tmp_path, partition_by):
    table = VersionedTable(spark, f"{tmp_path}/compacted")
    for n in range(3):
        table.append(by_region(spark, (n, "x"), (n, "x"), (n, None)), partition_by=partition_by)
    table.append(by_region(spark, (9, "alone")))
    table.publish("compacted_table")
    try:
        before = sorted(table.read().collect(), key=str)
        table.compact()
        assert sorted(table.read().collect(), key=str) == before == sorted(spark.table("compacted_table").collect(), key=str)
        assert table._files(table.latest().folders).count() == (3 if partition_by else 1)
        assert table.compact().version == table.latest().version == 4  # nothing left to join
        assert sorted(table.read(3).collect(), key=str) == before
    finally:
        spark.sql("DROP VIEW compacted_table")
