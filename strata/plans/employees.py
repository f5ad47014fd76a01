"""The employee table through its versions: titles, change feed, clones, views.

The job keeps the HR export as a versioned table on plain Parquet and
applies, in order:

====  =====================================================================
v0    create from the export, every row kept
v1    add a nullable ``employee_title`` column
v2    set the title to 'MGR' for ids 0 and 2, 'unknown' for everyone else
v3    set 'CEO' where the id is 1
v4    turn the change feed on (rows unchanged)
v5    set 'Supervisor' where the title is 'MGR'
v6    delete the rows of id 0
====  =====================================================================

Commit times are inputs: version k is committed at ``start + k hours``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.transforms import join_suffixed
from strata.operators.versioning import CHANGE_FEED_PROPERTY, VersionedTable
from strata.operators.views import (create_group_filter_view, create_masked_view,
                                    create_row_filter_view, group_membership, read_as)
from strata.session import fresh_folder, run_token
from strata.sources.tables import read_table

SCENARIO_START = dt.datetime(2025, 10, 1, 0, 0, 0)

# The statements of the scenario, in version order after v0.
TITLE_STEPS = [
    ("add_column", "employee_title", "string"),
    ("update", {"employee_title": "CASE WHEN employee_id IN (0, 2) THEN 'MGR' ELSE 'unknown' END"}, None),
    ("update", {"employee_title": "'CEO'"}, "employee_id = 1"),
    ("properties", {CHANGE_FEED_PROPERTY: "true"}, None),
    ("update", {"employee_title": "'Supervisor'"}, "employee_title = 'MGR'"),
    ("delete", None, "employee_id = 0"),
]

ADMIN_GROUP = "admins"
LIMITED_PREDICATE = "employee_title = 'unknown'"
READERS = ["user0000@corp.example", "guest@corp.example"]


def commit_time(version: int, start: dt.datetime = SCENARIO_START) -> dt.datetime:
    return start + dt.timedelta(hours=version)


def run_title_scenario(spark: SparkSession, employees: DataFrame, root: str,
                       last_version: int = 6, start: dt.datetime = SCENARIO_START) -> VersionedTable:
    """Create the versioned table and apply the steps up to ``last_version``."""
    table = VersionedTable(spark, root)
    table.create(employees, commit_time=commit_time(0, start))
    for number, step in enumerate(TITLE_STEPS[:last_version], start=1):
        kind, arg, predicate = step
        when = commit_time(number, start)
        if kind == "add_column":
            table.add_column(arg, predicate, commit_time=when)
        elif kind == "update":
            table.update(arg, predicate, commit_time=when)
        elif kind == "properties":
            table.set_properties(arg, commit_time=when)
        elif kind == "delete":
            table.delete(predicate, commit_time=when)
    return table


def _scenario(spark: SparkSession, data_dir: str, last_version: int = 6) -> VersionedTable:
    employees = read_table(spark, data_dir, "company_employees")
    return run_title_scenario(spark, employees, fresh_folder(spark, "employees"), last_version)


def _catalog(spark: SparkSession, data_dir: str, table: VersionedTable) -> tuple[str, str]:
    """Publish the table and the membership list in a fresh database."""
    db = f"hr_{run_token()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{table.root}/{db}.db'")
    table.publish(f"{db}.employees")
    (read_table(spark, data_dir, "group_members").write.mode("overwrite")
        .format("parquet").saveAsTable(f"{db}.group_members"))
    return f"{db}.employees", f"{db}.group_members"


# ------------------------------------------------------------------ queries

def employees_create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir, 0).read(0)


def employees_add_title_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir, 1).read(1)


def employees_update_all_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir, 2).read(2)


def employees_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir, 5).read(5)


def employees_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir, 6).read(6)


def employee_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    v3 = _scenario(spark, data_dir, 3).read(3)
    return v3.groupBy("employee_title").agg(F.count("employee_id").alias("employee_count_by_title"))


def employees_read_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir).read(version=2)


def employees_read_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir).read(timestamp=dt.datetime(2025, 10, 1, 3, 30, 0))


def employees_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir).history().select("version", "timestamp", "operation", "row_count")


def employees_table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir).detail()


def employees_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir).version_audit()


def employees_enable_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _scenario(spark, data_dir, 4)
    props = table.version(4).properties
    rows = [(k, v) for k, v in sorted(props.items())]
    return spark.createDataFrame(rows, "key string, value string")


def employees_change_feed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir).changes(5, 6)


def employees_change_feed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir).changes_between(dt.datetime(2025, 10, 1, 4, 30, 0),
                                                      dt.datetime(2025, 10, 1, 6, 0, 0))


def employees_deep_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _scenario(spark, data_dir)
    clone = table.deep_clone(f"{table.root}_deep_clone", version=3)
    return clone.read()


def employees_shallow_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _scenario(spark, data_dir)
    clone = table.shallow_clone(f"{table.root}_shallow_clone")
    return clone.read()


def employees_restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after version 3 was made current again."""
    table = _scenario(spark, data_dir)
    table.restore(3, commit_time=commit_time(7))
    return table.read()


def refreshed_clone(table: VersionedTable, name: str, timestamp: dt.datetime) -> VersionedTable:
    """Give the catalog name ``name`` to a new, independent copy of the table as of a time; an earlier copy loses it."""
    clone = table.deep_clone(fresh_folder(table.spark, "employees_clone"), timestamp=timestamp)
    table.spark.sql(f"DROP VIEW IF EXISTS {name}")
    clone.publish(name)
    return clone


def employees_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second copy of the employees table, read by the name that the first one had."""
    table = _scenario(spark, data_dir)
    database = f"hr_{run_token()}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{table.root}/{database}.db'")
    for hours in (2.5, 5.5):
        refreshed_clone(table, f"{database}.employees_clone", SCENARIO_START + dt.timedelta(hours=hours))
    return spark.table(f"{database}.employees_clone")


def merged_export(spark: SparkSession, employees: DataFrame, export: DataFrame) -> VersionedTable:
    """Create the employees table, then merge an export into it by employee number."""
    table = VersionedTable(spark, fresh_folder(spark, "employees"))
    table.create(employees)
    table.merge(export, ["employee_id"])
    return table


def employee_peer_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee row with the headcount of its department and region; missing ones count as a group of their own."""
    employees = read_table(spark, data_dir, "company_employees").select("employee_id", "employee_name", "department", "region")
    peers = employees.groupBy("department", "region").agg(F.count_distinct("employee_id").alias("headcount"))
    joined = join_suffixed(employees, peers, {"department": "department", "region": "region"}, "_of_peers", null_safe=True)
    return joined.select(*employees.columns, F.col("headcount_of_peers").alias("headcount"))


def employees_limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any nine rows of the export: the sample the table is first built from."""
    return read_table(spark, data_dir, "company_employees").limit(9)


def employees_partitioned_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """CREATE TABLE ... PARTITIONED BY (region) COMMENT ... AS SELECT, read back."""
    db = f"hr_{run_token()}"
    root = fresh_folder(spark, "employees_by_region")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}'")
    read_table(spark, data_dir, "company_employees").createOrReplaceTempView("_company_employees")
    spark.sql(f"CREATE TABLE {db}.employees USING parquet PARTITIONED BY (region) "
              f"COMMENT 'Employees from the HR export, split by region' "
              f"AS SELECT employee_id, employee_name, department, region FROM _company_employees")
    return spark.table(f"{db}.employees").select("employee_id", "employee_name", "department", "region")


def group_membership_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_membership(read_table(spark, data_dir, "group_members"), ADMIN_GROUP)


def employee_name_masked_view(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _scenario(spark, data_dir)
    employees, members = _catalog(spark, data_dir, table)
    view = employees.replace(".employees", ".employees_masked")
    create_masked_view(spark, view, employees, ["employee_name"], members, ADMIN_GROUP)
    return read_as(spark, READERS, lambda name, reader: create_masked_view(
        spark, name, employees, ["employee_name"], members, ADMIN_GROUP,
        reader_sql=reader, temporary=True))


def employees_limited_view(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _scenario(spark, data_dir)
    employees, _ = _catalog(spark, data_dir, table)
    view = employees.replace(".employees", ".employees_limited")
    create_row_filter_view(spark, view, employees, LIMITED_PREDICATE)
    return spark.table(view)


def employees_filter_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _scenario(spark, data_dir)
    employees, members = _catalog(spark, data_dir, table)
    view = employees.replace(".employees", ".employees_by_group")
    create_group_filter_view(spark, view, employees, LIMITED_PREDICATE, members, ADMIN_GROUP)
    return read_as(spark, READERS, lambda name, reader: create_group_filter_view(
        spark, name, employees, LIMITED_PREDICATE, members, ADMIN_GROUP,
        reader_sql=reader, temporary=True))


def employees_title_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole versioning job: versions 0 to 6, clones and restricted views."""
    table = _scenario(spark, data_dir)
    table.deep_clone(f"{table.root}_deep_clone", version=3)
    table.shallow_clone(f"{table.root}_shallow_clone")
    employees, members = _catalog(spark, data_dir, table)
    create_masked_view(spark, employees.replace(".employees", ".employees_masked"),
                       employees, ["employee_name"], members, ADMIN_GROUP)
    create_row_filter_view(spark, employees.replace(".employees", ".employees_limited"),
                           employees, LIMITED_PREDICATE)
    return table.read()


# ------------------------------------------------------------ reference SQL
# Each version of the scenario stated as plain SQL over the HR export.

EMPLOYEES_V0_SQL = "SELECT employee_id, employee_name, department, region FROM company_employees"
EMPLOYEES_V1_SQL = f"SELECT *, CAST(NULL AS VARCHAR) AS employee_title FROM ({EMPLOYEES_V0_SQL}) v0"
EMPLOYEES_V2_SQL = (f"SELECT employee_id, employee_name, department, region, "
                    f"CASE WHEN employee_id IN (0, 2) THEN 'MGR' ELSE 'unknown' END AS employee_title "
                    f"FROM ({EMPLOYEES_V0_SQL}) v0")
EMPLOYEES_V3_SQL = (f"SELECT employee_id, employee_name, department, region, "
                    f"CASE WHEN employee_id = 1 THEN 'CEO' ELSE employee_title END AS employee_title "
                    f"FROM ({EMPLOYEES_V2_SQL}) v2")
EMPLOYEES_V5_SQL = (f"SELECT employee_id, employee_name, department, region, "
                    f"CASE WHEN employee_title = 'MGR' THEN 'Supervisor' ELSE employee_title END AS employee_title "
                    f"FROM ({EMPLOYEES_V3_SQL}) v3")
EMPLOYEES_V6_SQL = f"SELECT * FROM ({EMPLOYEES_V5_SQL}) v5 WHERE NOT coalesce(employee_id = 0, false)"

EMPLOYEE_TITLE_COUNTS_SQL = (f"SELECT employee_title, count(employee_id) AS employee_count_by_title "
                             f"FROM ({EMPLOYEES_V3_SQL}) v3 GROUP BY employee_title")

CHANGE_FEED_5_6_SQL = f"""
SELECT employee_id, employee_name, department, region, employee_title, 'update_preimage' AS _change_type,
       CAST(5 AS BIGINT) AS _commit_version, TIMESTAMPTZ '2025-10-01 05:00:00+00' AS _commit_timestamp
FROM ({EMPLOYEES_V3_SQL}) v4 WHERE employee_title = 'MGR'
UNION ALL
SELECT employee_id, employee_name, department, region, 'Supervisor', 'update_postimage',
       CAST(5 AS BIGINT), TIMESTAMPTZ '2025-10-01 05:00:00+00'
FROM ({EMPLOYEES_V3_SQL}) v4 WHERE employee_title = 'MGR'
UNION ALL
SELECT employee_id, employee_name, department, region, employee_title, 'delete',
       CAST(6 AS BIGINT), TIMESTAMPTZ '2025-10-01 06:00:00+00'
FROM ({EMPLOYEES_V5_SQL}) v5 WHERE employee_id = 0
"""

ENABLE_CHANGE_FEED_SQL = "SELECT 'delta.enableChangeDataFeed' AS key, 'true' AS value"

GROUP_MEMBERSHIP_SQL = """
SELECT principal, coalesce(bool_or(group_name = 'admins'), false) AS is_admin
FROM group_members GROUP BY principal
"""

_IS_ADMIN = ("EXISTS (SELECT 1 FROM group_members m WHERE m.principal = r.reader "
             "AND m.group_name = 'admins')")
_READERS = "(SELECT 'user0000@corp.example' AS reader UNION ALL SELECT 'guest@corp.example') r"

MASKED_VIEW_SQL = f"""
SELECT r.reader, e.employee_id,
       CASE WHEN {_IS_ADMIN} THEN e.employee_name ELSE 'REDACTED' END AS employee_name,
       e.department, e.region, e.employee_title
FROM {_READERS}, ({EMPLOYEES_V6_SQL}) e
"""

LIMITED_VIEW_SQL = f"SELECT * FROM ({EMPLOYEES_V6_SQL}) e WHERE employee_title = 'unknown'"

FILTER_BY_GROUP_SQL = f"""
SELECT r.reader, e.* FROM {_READERS}, ({EMPLOYEES_V6_SQL}) e
WHERE {_IS_ADMIN} OR e.employee_title = 'unknown'
"""

EMPLOYEE_PEER_HEADCOUNT_SQL = """
WITH p AS (SELECT department, region, count(DISTINCT employee_id) AS headcount FROM company_employees GROUP BY ALL)
SELECT e.employee_id, e.employee_name, e.department, e.region, p.headcount FROM company_employees e
JOIN p ON e.department IS NOT DISTINCT FROM p.department AND e.region IS NOT DISTINCT FROM p.region
"""
