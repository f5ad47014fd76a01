"""Group membership, column masking and row filtering through SQL views.

Membership is a table of (principal, group_name) rows. A reader belongs to a
group when a row matches both exactly: case and surrounding spaces count.
The check is an uncorrelated ``EXISTS`` subquery, so Spark evaluates it once
per query and the masked table is scanned with no join. These views shape
results; they are not a security boundary, since stock Spark lets the same
user read the base table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reader identity used by stored views: the user running the query.
CURRENT_READER = "current_user()"

# Text shown in place of a masked value.
REDACTED = "REDACTED"


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_member_sql(members_table: str, group: str, reader_sql: str = CURRENT_READER) -> str:
    return (f"EXISTS (SELECT 1 FROM {members_table} m "
            f"WHERE m.principal = {reader_sql} AND m.group_name = {sql_text(group)})")


def group_membership(members: DataFrame, group: str) -> DataFrame:
    """One row per distinct principal: whether it is in ``group`` (exact match)."""
    return (members.groupBy("principal")
            .agg(F.coalesce(F.bool_or(F.col("group_name") == F.lit(group)), F.lit(False))
                 .alias("is_admin")))


def _create(spark: SparkSession, view: str, body: str, temporary: bool) -> None:
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {view} AS {body}")


def masked_view_sql(source: str, columns: list[str], masked: list[str], members_table: str,
                    group: str, reader_sql: str = CURRENT_READER, mask: str = REDACTED) -> str:
    member = is_member_sql(members_table, group, reader_sql)
    cols = [f"CASE WHEN {member} THEN `{c}` ELSE {sql_text(mask)} END AS `{c}`"
            if c in masked else f"`{c}`" for c in columns]
    return f"SELECT {', '.join(cols)} FROM {source}"


def create_masked_view(spark: SparkSession, view: str, source: str, masked: list[str],
                       members_table: str, group: str, *, reader_sql: str = CURRENT_READER,
                       temporary: bool = False) -> None:
    """A view showing ``masked`` columns only to members of ``group``."""
    columns = spark.table(source).columns
    _create(spark, view, masked_view_sql(source, columns, masked, members_table, group, reader_sql),
            temporary)


def create_row_filter_view(spark: SparkSession, view: str, source: str, predicate_sql: str,
                           *, temporary: bool = False) -> None:
    """A view showing only rows matching a fixed predicate."""
    _create(spark, view, f"SELECT * FROM {source} WHERE {predicate_sql}", temporary)


def create_group_filter_view(spark: SparkSession, view: str, source: str, predicate_sql: str,
                             members_table: str, group: str, *, reader_sql: str = CURRENT_READER,
                             temporary: bool = False) -> None:
    """A view showing every row to members of ``group`` and matching rows to others."""
    member = is_member_sql(members_table, group, reader_sql)
    _create(spark, view, f"SELECT * FROM {source} WHERE {member} OR ({predicate_sql})", temporary)


def read_as(spark: SparkSession, readers: list[str], make_view) -> DataFrame:
    """The rows each reader would see, tagged with a ``reader`` column.

    ``make_view(view_name, reader_sql)`` defines the view for one reader; the
    reader list is a parameter, and results are combined by name.
    """
    frames = []
    for i, reader in enumerate(readers):
        name = f"_read_as_{i}"
        make_view(name, sql_text(reader))
        frames.append(spark.table(name).select(F.lit(reader).alias("reader"), "*"))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
