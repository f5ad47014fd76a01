"""The employee versions, change feed, clones and views."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.versioning import VersionError, VersionedTable
from strata.plans import employees
from strata.session import fresh_folder
from tests.conftest import assert_same_rows, rows_of_spark

VERSION_QUERIES = [
    (employees.employees_create_table, employees.EMPLOYEES_V0_SQL),
    (employees.employees_add_title_column, employees.EMPLOYEES_V1_SQL),
    (employees.employees_update_all_titles, employees.EMPLOYEES_V2_SQL),
    (employees.employees_update_where, employees.EMPLOYEES_V5_SQL),
    (employees.employees_delete_where, employees.EMPLOYEES_V6_SQL),
    (employees.employees_read_version, employees.EMPLOYEES_V2_SQL),
    (employees.employees_read_timestamp, employees.EMPLOYEES_V3_SQL),
    (employees.employees_deep_clone, employees.EMPLOYEES_V3_SQL),
    (employees.employees_shallow_clone, employees.EMPLOYEES_V6_SQL),
    (employees.employees_title_scenario, employees.EMPLOYEES_V6_SQL),
    (employees.employee_title_counts, employees.EMPLOYEE_TITLE_COUNTS_SQL),
    (employees.employees_change_feed_versions, employees.CHANGE_FEED_5_6_SQL),
    (employees.employees_change_feed_timestamps, employees.CHANGE_FEED_5_6_SQL),
    (employees.employees_enable_change_feed, employees.ENABLE_CHANGE_FEED_SQL),
    (employees.group_membership_check, employees.GROUP_MEMBERSHIP_SQL),
    (employees.employee_name_masked_view, employees.MASKED_VIEW_SQL),
    (employees.employees_limited_view, employees.LIMITED_VIEW_SQL),
    (employees.employees_filter_by_group, employees.FILTER_BY_GROUP_SQL),
    (employees.employees_partitioned_create, employees.EMPLOYEES_V0_SQL),
]


@pytest.mark.parametrize("query,sql", VERSION_QUERIES, ids=[q.__name__ for q, _ in VERSION_QUERIES])
def test_employee_queries_match_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


@pytest.fixture(scope="module")
def scenario(spark, small):
    from strata.sources.tables import read_table
    return employees.run_title_scenario(spark, read_table(spark, small, "company_employees"),
                                        fresh_folder(spark, "employees"))


def test_history_has_seven_versions(scenario):
    rows = scenario.history().collect()
    assert [r.version for r in rows] == [6, 5, 4, 3, 2, 1, 0]
    assert rows[-1].timestamp == dt.datetime(2025, 10, 1, 0, 0)
    assert rows[0].row_count == scenario.read().count()


def test_previous_version_plus_feed_gives_next(scenario):
    """v4 minus pre-images plus post-images is v5; v5 minus deletes is v6 (as multisets)."""
    v4, v5, v6 = (Counter(rows_of_spark(scenario.read(v))) for v in (4, 5, 6))
    feed = scenario.changes(5, 6).collect()

    def image(kind, version):
        return Counter(tuple(r)[:5] for r in feed
                       if r._change_type == kind and r._commit_version == version)
    assert v4 - image("update_preimage", 5) + image("update_postimage", 5) == v5
    assert v5 - image("delete", 6) == v6


def test_old_versions_do_not_change(scenario):
    assert scenario.read(0).columns == ["employee_id", "employee_name", "department", "region"]
    assert scenario.read(1).where(F.col("employee_title").isNotNull()).count() == 0


def test_errors_are_clear(scenario):
    with pytest.raises(VersionError):
        scenario.read(99)
    with pytest.raises(VersionError):
        scenario.read(timestamp=dt.datetime(2025, 9, 30))
    with pytest.raises(VersionError):
        scenario.changes(3, 6)


def test_detail_counts_files(scenario):
    d = scenario.detail().first()
    assert d.format == "parquet" and d.partition_columns == []
    assert d.num_files > 0 and d.size_in_bytes > 0


def test_clones_are_independent(spark, scenario):
    deep = scenario.deep_clone(fresh_folder(spark, "deep"), version=3)
    shallow = scenario.shallow_clone(fresh_folder(spark, "shallow"))
    before = Counter(rows_of_spark(scenario.read()))
    shallow.delete("employee_id = 1")
    deep.update({"employee_title": "'X'"})
    assert Counter(rows_of_spark(scenario.read())) == before
    assert shallow.latest().version == 1 and deep.latest().version == 1
    assert all(f.startswith(shallow.root) for f in shallow.latest().folders)


def test_null_predicates_keep_rows(spark):
    # Made up for the test: a null id, a repeated row.
    df = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "employee_id bigint, employee_name string")
    t = VersionedTable(spark, fresh_folder(spark, "nulls"))
    t.create(df)
    t.set_properties({"delta.enableChangeDataFeed": "true"})
    t.update({"employee_name": "'z'"}, "employee_id = 1")
    t.delete("employee_id = 1")
    assert rows_of_spark(t.read()) == [(None, "a")]
    assert Counter(r._change_type for r in t.changes(2, 3).collect()) == {
        "update_preimage": 2, "update_postimage": 2, "delete": 2}
    t.delete("employee_id IS NULL")
    assert t.read().count() == 0 and t.read().columns == ["employee_id", "employee_name"]


def test_retried_append_is_a_no_op(spark):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    t = VersionedTable(spark, fresh_folder(spark, "appends"))
    t.create(df, partition_by=["v"])
    t.append(df, run_id="r1")
    t.append(df, run_id="r1")
    assert t.read().count() == 2 and t.latest().version == 1


def test_limit_rows_is_a_sub_multiset(spark, odd):
    from tests.conftest import rows_of_sql
    got = Counter(rows_of_spark(employees.employees_limit_rows(spark, odd)))
    source = Counter(rows_of_sql(odd, employees.EMPLOYEES_V0_SQL))
    assert sum(got.values()) == 9 and not (got - source)
