"""Versioned tables on plain Parquet: history, time travel, change feed, clones.

A versioned table is a few ordinary Parquet datasets under one root folder:

``data/strata-write=<id>/``
    The output of one write job, never modified afterwards.
``history/``
    One row per version: its number, commit time, operation, schema, the
    data folders it added and removed, properties and row count.
``changes/strata-write=<id>/``
    The rows a write affected, tagged with ``_change_type``, written only
    while the change feed property is on.
``published/``
    Names of the catalog views that follow the table.

Data and change rows are written first and the history row last. Readers
follow history, so the output of a failed job is never seen, and a retried
job that passes the same ``run_id`` becomes a no-op. An update or delete
writes the new version as one job and its change rows as another; these come
from the operation's own predicate, so expressions must be deterministic. In a
partitioned table both leave the folders of partitions without a matching row
as they are. Every operation reads the history anew, so several handles may
write in turn; two writes at the same moment are not supported.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# Table property that turns the change feed on.
CHANGE_FEED_PROPERTY = "delta.enableChangeDataFeed"

# Data and change rows of a write lie in a folder of this name; Spark reads it as a column, which no table will have.
WRITE_FOLDER = "strata-write"

# Property of a published catalog view that names the table it belongs to.
VIEW_PROPERTY = "strata.root"

CHANGE_COLUMNS = ["_change_type", "_commit_version", "_commit_timestamp"]

# Size that compaction aims at for a data file.
FILE_BYTES = 256 << 20

HISTORY_SCHEMA = (
    "version bigint, timestamp timestamp, operation string, "
    "parameters map<string,string>, schema_json string, "
    "partition_columns array<string>, properties map<string,string>, "
    "added array<string>, removed array<string>, write_id string, has_changes boolean, "
    "row_count bigint, run_id string"
)


class VersionError(ValueError):
    """An unknown version or time, or a change range the feed does not cover."""


@dataclass
class Version:
    version: int
    timestamp: dt.datetime
    operation: str
    parameters: dict
    schema: StructType
    partition_columns: list
    properties: dict
    added: list
    removed: list
    write_id: str | None
    has_changes: bool
    row_count: int
    run_id: str | None
    table: VersionedTable = field(repr=False, compare=False)

    @cached_property
    def folders(self) -> list:
        """The data folders that make up the version."""
        return self.table._folders_at(self.version)

    @property
    def change_feed_on(self) -> bool:
        return str(self.properties.get(CHANGE_FEED_PROPERTY, "false")).lower() == "true"


def _as_column(expr: Column | str) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _naive_utc(ts: dt.datetime | None) -> dt.datetime:
    if ts is None:
        return _utc_now()
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def _below_write(folder: str) -> str:
    """A data folder's path from the folder of its write on, which no other folder shares."""
    return folder[folder.rindex(f"/{WRITE_FOLDER}=") + 1:]


def _innermost(path: Column | str) -> Column:
    """The folder of a data file, from the folder of its write on."""
    return F.regexp_extract(path, f".*/({WRITE_FOLDER}=.*)/[^/]*$", 1)


def _innermost_of_row() -> Column:
    """The innermost folder of the file that a row comes from, whose address is escaped."""
    return _innermost(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))


def _partition_text(column: str) -> str:
    """SQL for a partition value as written; the folder name escapes it, and the file's address escapes that name."""
    name = re.escape(column).replace("\\", "\\\\")
    text = f"regexp_extract(_metadata.file_path, '/{WRITE_FOLDER}=[^/]*/(?:.*/)?{name}=([^/]*)/', 1)"
    for _ in range(2):
        text = f"url_decode(replace({text}, '+', '%2B'))"
    return f"nullif({text}, '__HIVE_DEFAULT_PARTITION__')"


class VersionedTable:
    """A table whose every write makes a new, readable version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_dir = f"{self.root}/data"
        self.history_dir = f"{self.root}/history"
        self.changes_dir = f"{self.root}/changes"
        self.published_dir = f"{self.root}/published"

    # ------------------------------------------------------------ history

    def _stored(self, folder: str, schema: str) -> DataFrame:
        """Rows of a metadata folder; none where it does not exist yet."""
        try:
            return self.spark.read.schema(schema).parquet(folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema).limit(0)

    def _versions(self, where: Column | None = None, newest: int | None = None) -> list[Version]:
        """Committed versions as stored now, newest first; history is metadata with one row per version."""
        rows = self._stored(self.history_dir, HISTORY_SCHEMA)
        rows = (rows if where is None else rows.where(where)).orderBy(F.col("version").desc())
        return [Version(
            version=r.version, timestamp=_naive_utc(r.timestamp.astimezone(dt.timezone.utc)), operation=r.operation,
            parameters=dict(r.parameters or {}), schema=StructType.fromJson(json.loads(r.schema_json)),
            partition_columns=list(r.partition_columns or []), properties=dict(r.properties or {}),
            added=list(r.added), removed=list(r.removed), write_id=r.write_id, has_changes=bool(r.has_changes),
            row_count=r.row_count, run_id=r.run_id, table=self)
            for r in (rows if newest is None else rows.limit(newest)).collect()]

    def _newest(self, where: Column | None = None) -> Version | None:
        found = self._versions(where, 1)
        return found[0] if found else None

    def _folders_at(self, number: int) -> list[str]:
        """Data folders added up to a version and not removed since."""
        def moves(column: str, present: bool) -> Column:
            return F.transform(column, lambda folder: F.struct(folder.alias("folder"), F.lit(present).alias("present")))

        # A few small files: one task reads them without a shuffle.
        steps = self._stored(self.history_dir, HISTORY_SCHEMA).where(F.col("version") <= number).coalesce(1)
        steps = steps.select("version", F.inline(F.concat(moves("added", True), moves("removed", False))))
        present = steps.groupBy("folder").agg(F.max_by("present", "version").alias("present"))
        return sorted(r.folder for r in present.where("present").collect())

    def _seen_run(self, run_id: str | None) -> bool:
        return run_id is not None and self._newest(F.col("run_id") == run_id) is not None

    def exists(self) -> bool:
        return self._newest() is not None

    def latest(self) -> Version:
        found = self._newest()
        if found is None:
            raise VersionError(f"no versioned table at {self.root}")
        return found

    def version(self, number: int) -> Version:
        found = self._newest(F.col("version") == number)
        if found is None:
            raise VersionError(f"version {number} does not exist in {self.root}")
        return found

    def version_at(self, ts: dt.datetime) -> Version:
        """The newest version committed at or before ``ts``."""
        ts = _naive_utc(ts)
        found = self._newest(F.col("timestamp") <= F.lit(ts.replace(tzinfo=dt.timezone.utc)))
        if found is None:
            raise VersionError(f"no version of {self.root} was committed at or before {ts}")
        return found

    def _commit(self, prev: Version | None, *, operation: str, parameters: dict,
                schema: StructType, partition_columns: list, properties: dict,
                added: list, removed: list, write_id: str | None, has_changes: bool,
                row_count: int, run_id: str | None, commit_time) -> Version:
        number = 0 if prev is None else prev.version + 1
        ts = _naive_utc(commit_time)
        row = (number, ts.replace(tzinfo=dt.timezone.utc), operation, {k: str(v) for k, v in parameters.items()},
               schema.json(), partition_columns, {k: str(v) for k, v in properties.items()},
               added, removed, write_id, has_changes, row_count, run_id)
        (self.spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1)
             .write.mode("append").parquet(self.history_dir))
        committed = Version(version=number, timestamp=ts, operation=operation,
                            parameters={k: str(v) for k, v in parameters.items()}, schema=schema,
                            partition_columns=list(partition_columns),
                            properties={k: str(v) for k, v in properties.items()},
                            added=list(added), removed=list(removed), write_id=write_id, has_changes=has_changes,
                            row_count=row_count, run_id=run_id, table=self)
        for name in self._published():
            if self._owns_view(name):
                self._point_view(name, committed)
        return committed

    def history(self) -> DataFrame:
        """One row per version, newest first."""
        return (self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_dir)
                .select("version", "timestamp", "operation", "parameters",
                        "partition_columns", "properties", "added", "removed", "row_count", "run_id")
                .orderBy(F.col("version").desc()))

    # -------------------------------------------------------------- reads

    def _read_folders(self, folders: list, schema: StructType, *more: Column) -> DataFrame:
        """Rows of data folders, projected onto ``schema`` and ``more`` columns.

        Folders of one table share a ``data/`` parent, which is given as the
        base path so partition columns below the folders of writes are discovered; a
        shallow clone adds folders from another root, read on their own and
        combined by name.
        """
        if not folders:
            return self.spark.createDataFrame([], schema)
        by_parent: dict[str, list[str]] = {}
        for folder in folders:
            by_parent.setdefault(folder.removesuffix(f"/{_below_write(folder)}"), []).append(folder)
        frames = []
        for parent, group in by_parent.items():
            df = (self.spark.read.schema(schema).option("basePath", parent)
                  .parquet(*group).select(*schema.fieldNames(), *more))
            frames.append(df)
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df)
        return out

    def read(self, version: int | None = None, timestamp: dt.datetime | None = None) -> DataFrame:
        """The rows of a version (the latest by default), with that version's columns."""
        if version is not None and timestamp is not None:
            raise ValueError("give a version or a timestamp, not both")
        if version is not None:
            v = self.version(version)
        elif timestamp is not None:
            v = self.version_at(timestamp)
        else:
            v = self.latest()
        return self._read_folders(v.folders, v.schema)

    # ------------------------------------------------------------- writes

    def _new_write_id(self, number: int) -> str:
        """A folder name of its own for every write, retried ones included."""
        return f"v{number:06d}-{uuid.uuid4().hex[:8]}"

    def _write_data(self, df: DataFrame, write_id: str, partition_columns: list) -> str:
        folder = f"{self.data_dir}/{WRITE_FOLDER}={write_id}"
        writer = df.write.mode("overwrite")
        if partition_columns:
            writer = writer.partitionBy(*partition_columns)
        writer.parquet(folder)
        return folder

    def _count(self, folder: str, schema: StructType) -> int:
        return self._read_folders([folder], schema).count()

    def _write_changes(self, rows: DataFrame, write_id: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.changes_dir}/{WRITE_FOLDER}={write_id}")

    def create(self, df: DataFrame, *, partition_by: list | None = None,
               properties: dict | None = None, comment: str | None = None,
               commit_time=None, operation: str = "CREATE TABLE AS SELECT",
               run_id: str | None = None) -> Version:
        """Write ``df`` as a new version: version 0, or a replacement of every row that keeps the table's properties."""
        prev = self._newest()
        if prev is not None and self._seen_run(run_id):
            return prev
        number = 0 if prev is None else prev.version + 1
        parts = list(partition_by or [])
        write_id = self._new_write_id(number)
        folder = self._write_data(df, write_id, parts)
        props = {**(prev.properties if prev else {}), **(properties or {})}
        if comment is not None:
            props["comment"] = comment
        return self._commit(prev, operation=operation, parameters={"partitionBy": json.dumps(parts)},
                            schema=df.schema, partition_columns=parts, properties=props,
                            added=[folder], removed=prev.folders if prev else [], write_id=write_id, has_changes=False,
                            row_count=self._count(folder, df.schema), run_id=run_id,
                            commit_time=commit_time)

    def append(self, df: DataFrame, *, run_id: str | None = None, commit_time=None,
               operation: str = "WRITE", partition_by: list | None = None) -> Version:
        """Add rows as a new version. A ``run_id`` already in history makes this a no-op.

        ``partition_by`` counts for the first rows of a new table.
        """
        prev = self._newest()
        if prev is None:
            return self.create(df, partition_by=partition_by, commit_time=commit_time, operation=operation, run_id=run_id)
        if self._seen_run(run_id):
            return prev
        number = prev.version + 1
        schema = prev.schema
        aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        write_id = self._new_write_id(number)
        folder = self._write_data(aligned, write_id, prev.partition_columns)
        has_changes = False
        if prev.change_feed_on:
            inserted = self._read_folders([folder], schema)
            self._write_changes(self._tag(inserted, "insert", number, commit_time), write_id)
            has_changes = True
        added = self._count(folder, schema)
        return self._commit(prev, operation=operation, parameters={"mode": "Append"},
                            schema=schema, partition_columns=prev.partition_columns,
                            properties=prev.properties, added=[folder], removed=[],
                            write_id=write_id, has_changes=has_changes,
                            row_count=prev.row_count + added, run_id=run_id,
                            commit_time=commit_time)

    def add_column(self, name: str, data_type: str, *, commit_time=None) -> Version:
        """Add a nullable column; rows of earlier writes read null in it."""
        prev = self.latest()
        if name in prev.schema.fieldNames():
            raise ValueError(f"column {name} already exists")
        schema = StructType(prev.schema.fields + [StructField(name, _parse_datatype_string(data_type), True)])
        return self._commit(prev, operation="ADD COLUMNS",
                            parameters={"columns": f"{name} {data_type}"}, schema=schema,
                            partition_columns=prev.partition_columns, properties=prev.properties,
                            added=[], removed=[], write_id=None, has_changes=False,
                            row_count=prev.row_count, run_id=None, commit_time=commit_time)

    def set_properties(self, properties: dict, *, commit_time=None) -> Version:
        """Set table properties; this makes a version and leaves rows unchanged."""
        prev = self.latest()
        props = dict(prev.properties)
        props.update({k: str(v) for k, v in properties.items()})
        return self._commit(prev, operation="SET TBLPROPERTIES",
                            parameters={"properties": json.dumps(properties, sort_keys=True)},
                            schema=prev.schema, partition_columns=prev.partition_columns,
                            properties=props, added=[], removed=[], write_id=None,
                            has_changes=False, row_count=prev.row_count, run_id=None,
                            commit_time=commit_time)

    def _partition_folders(self, folders: list) -> DataFrame:
        """The innermost folders below data folders, with their partition, number of files and bytes; no file is opened."""
        return (self._files(folders).groupBy(_innermost("path").alias("leaf")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
                .withColumn("partition", F.regexp_replace("leaf", "^[^/]*/?", "")))

    def _cut_out(self, prev: Version, leaves: set[str]) -> tuple[list, list, list]:
        """Take innermost folders out of a version: their paths, the folders that it loses and those that it gains instead."""
        writes = {leaf.split("/")[0] for leaf in leaves}
        lost = [f for f in prev.folders if _below_write(f) in leaves or _below_write(f) in writes]
        parents = {_below_write(f).split("/")[0]: f.removesuffix(_below_write(f)) for f in lost}
        found = [r.leaf for r in self._partition_folders(lost).collect()] if lost else []
        paths = {leaf: parents[leaf.split("/")[0]] + leaf for leaf in found}
        return [p for leaf, p in paths.items() if leaf in leaves], lost, [p for leaf, p in paths.items() if leaf not in leaves]

    def _affected(self, prev: Version, matched: Column) -> tuple[list, list, list]:
        """What to rewrite for the rows where ``matched`` is true, as from ``_cut_out``: their partitions, or all of a table without any."""
        if not prev.partition_columns:
            return prev.folders, prev.folders, []
        rows = self._read_folders(prev.folders, prev.schema, _innermost_of_row().alias(WRITE_FOLDER))
        return self._cut_out(prev, {r[0] for r in rows.where(matched).select(F.col(f"`{WRITE_FOLDER}`")).distinct().collect()})

    def _tag(self, rows: DataFrame, change_type: str, number: int, commit_time) -> DataFrame:
        """Add the change type, commit version and commit time to change rows."""
        return self._tag_keep(rows.withColumn("_change_type", F.lit(change_type)), number, commit_time)

    def update(self, assignments: dict[str, Column | str], where: Column | str | None = None,
               *, commit_time=None, run_id: str | None = None) -> Version:
        """Set columns on rows where ``where`` is true; null or false rows are unchanged.

        All assignments and the predicate see the row as it was before the
        update, as in ``UPDATE t SET ... WHERE ...``.
        """
        prev = self._newest()
        if prev is None:
            raise VersionError(f"no versioned table at {self.root}")
        if self._seen_run(run_id):
            return prev
        number = prev.version + 1
        schema = prev.schema
        matched = F.lit(True) if where is None else F.coalesce(_as_column(where), F.lit(False))
        unknown = set(assignments) - set(schema.fieldNames())
        if unknown:
            raise ValueError(f"unknown columns {sorted(unknown)}")
        rewritten, lost, kept = self._affected(prev, matched)
        old = self._read_folders(rewritten, schema)
        new_values = {name: _as_column(expr).cast(schema[name].dataType) for name, expr in assignments.items()}
        updated = old.select(*[
            F.when(matched, new_values[f.name]).otherwise(F.col(f.name)).alias(f.name)
            if f.name in new_values else F.col(f.name)
            for f in schema.fields])
        write_id = self._new_write_id(number)
        folder = self._write_data(updated, write_id, prev.partition_columns)
        has_changes = False
        if prev.change_feed_on:
            pre = F.struct(*[F.col(f.name) for f in schema.fields], F.lit("update_preimage").alias("_change_type"))
            post = F.struct(*[new_values.get(f.name, F.col(f.name)).alias(f.name) for f in schema.fields],
                            F.lit("update_postimage").alias("_change_type"))
            # One scan of the matched rows yields both images of each row.
            pairs = old.where(matched).select(F.inline(F.array(pre, post)))
            self._write_changes(self._tag_keep(pairs, number, commit_time), write_id)
            has_changes = True
        return self._commit(prev, operation="UPDATE",
                            parameters={"predicate": str(where), "set": json.dumps(sorted(assignments))},
                            schema=schema, partition_columns=prev.partition_columns,
                            properties=prev.properties, added=[*kept, folder], removed=lost, write_id=write_id,
                            has_changes=has_changes, row_count=prev.row_count, run_id=run_id,
                            commit_time=commit_time)

    def _tag_keep(self, rows: DataFrame, number: int, commit_time) -> DataFrame:
        """Add commit version and time to change rows that already carry their type."""
        ts = _naive_utc(commit_time)
        return rows.withColumns({
            "_commit_version": F.lit(number).cast("bigint"),
            "_commit_timestamp": F.lit(ts.isoformat(sep=" ") + "+00:00").cast("timestamp"),
        })

    def delete(self, where: Column | str, *, commit_time=None, run_id: str | None = None) -> Version:
        """Remove rows where ``where`` is true; rows where it is null stay."""
        prev = self._newest()
        if prev is None:
            raise VersionError(f"no versioned table at {self.root}")
        if self._seen_run(run_id):
            return prev
        number = prev.version + 1
        schema = prev.schema
        matched = F.coalesce(_as_column(where), F.lit(False))
        rewritten, lost, kept = self._affected(prev, matched)
        old = self._read_folders(rewritten, schema)
        write_id = self._new_write_id(number)
        folder = self._write_data(old.where(~matched), write_id, prev.partition_columns)
        has_changes = False
        if prev.change_feed_on:
            self._write_changes(self._tag(old.where(matched), "delete", number, commit_time), write_id)
            has_changes = True
        return self._commit(prev, operation="DELETE", parameters={"predicate": str(where)},
                            schema=schema, partition_columns=prev.partition_columns,
                            properties=prev.properties, added=[*kept, folder], removed=lost, write_id=write_id,
                            has_changes=has_changes, row_count=prev.row_count - old.count() + self._count(folder, schema),
                            run_id=run_id, commit_time=commit_time)

    def compact(self, *, file_bytes: int = FILE_BYTES, commit_time=None) -> Version:
        """Join small data files into files of about ``file_bytes``, as a new version with the same rows.

        Only partitions that end up with fewer files are rewritten, and of these only the
        folders whose files are small on average. Readers see the old files or the
        new ones. Where nothing can be joined, no version is made.
        """
        prev = self.latest()
        aim = F.ceil(F.sum("bytes") / file_bytes).cast("int")
        small = self._partition_folders(prev.folders).where(F.col("bytes") < F.col("files") * file_bytes)
        plan = (small.groupBy("partition").agg(F.collect_list("leaf").alias("leaves"), F.sum("files").alias("files"), aim.alias("aim"))
                .where("files > aim").collect())
        if not plan:
            return prev
        rewritten, lost, kept = self._cut_out(prev, {leaf for r in plan for leaf in r.leaves})
        aims = self.spark.createDataFrame([(leaf, r.aim) for r in plan for leaf in r.leaves], "leaf string, aim int")
        place = F.struct(_innermost_of_row().alias("leaf"), F.col("_metadata.row_index").alias("row"))
        rows = self._read_folders(rewritten, prev.schema, place.alias(WRITE_FOLDER))
        place = F.col(f"`{WRITE_FOLDER}`")
        # All rows of a partition with the same number go to one task, so it gets at most as many files as it has numbers.
        spread = rows.join(aims, place["leaf"] == aims["leaf"]).withColumn(WRITE_FOLDER, F.pmod(place["row"], aims["aim"]))
        partitions = [rows[f"`{c}`"] for c in prev.partition_columns]
        spread = spread.repartition(sum(r.aim for r in plan), *partitions, place).select(*[rows[f"`{c}`"] for c in prev.schema.fieldNames()])
        write_id = self._new_write_id(prev.version + 1)
        folder = self._write_data(spread, write_id, prev.partition_columns)
        return self._commit(prev, operation="OPTIMIZE", parameters={"fileBytes": file_bytes}, schema=prev.schema,
                            partition_columns=prev.partition_columns, properties=prev.properties, added=[*kept, folder],
                            removed=lost, write_id=write_id, has_changes=False, row_count=prev.row_count, run_id=None,
                            commit_time=commit_time)

    def merge(self, source: DataFrame, on: list[str], *, commit_time=None, run_id: str | None = None) -> Version:
        """Update the rows whose keys ``source`` has, insert its other rows and keep the rest, as one new version.

        Rows that are equal in the key columns ``on`` count as copies and leave one row,
        on either side. Matched rows take all values of ``source``, nulls included.
        """
        prev = self.latest()
        if self._seen_run(run_id):
            return prev
        number, schema = prev.version + 1, prev.schema
        names = schema.fieldNames()

        def one_per_key(rows: DataFrame, side: str) -> DataFrame:
            row = F.min(F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))
            return rows.groupBy(*[F.col(c).alias(f"{side}_{c}") for c in on]).agg(row.alias(side))

        old, new = one_per_key(self._read_folders(prev.folders, schema), "old"), one_per_key(source, "new")
        same = [old[f"old_{c}"].eqNullSafe(new[f"new_{c}"]) for c in on]
        pairs = old.join(new, same, "full").select("old", "new")
        write_id = self._new_write_id(number)
        folder = self._write_data(pairs.select(F.coalesce("new", "old").alias("row")).select("row.*"), write_id, prev.partition_columns)
        if prev.change_feed_on:
            def image(side: str, kind: str) -> Column:
                return F.struct(*[F.col(side)[c].alias(c) for c in names], F.lit(kind).alias("_change_type"))
            images = F.when(F.col("old").isNull(), F.array(image("new", "insert"))).otherwise(F.array(image("old", "update_preimage"), image("new", "update_postimage")))
            changed = pairs.where(F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).select(F.inline(images))
            self._write_changes(self._tag_keep(changed, number, commit_time), write_id)
        return self._commit(prev, operation="MERGE", parameters={"on": json.dumps(on)}, schema=schema,
                            partition_columns=prev.partition_columns, properties=prev.properties, added=[folder], removed=prev.folders,
                            write_id=write_id, has_changes=prev.change_feed_on, row_count=self._count(folder, schema),
                            run_id=run_id, commit_time=commit_time)

    def restore(self, version: int, *, commit_time=None) -> Version:
        """Make the rows and columns of an earlier version current again, as a new version that reads its files; nothing is copied.

        With the change feed on, all rows replaced are recorded as deleted and those restored as inserted.
        """
        prev, past = self.latest(), self.version(version)
        number, write_id = prev.version + 1, None
        if prev.change_feed_on:
            write_id = self._new_write_id(number)
            gone = self._read_folders(prev.folders, prev.schema).withColumn("_change_type", F.lit("delete"))
            back = self._read_folders(past.folders, past.schema).withColumn("_change_type", F.lit("insert"))
            self._write_changes(self._tag_keep(gone.unionByName(back, allowMissingColumns=True), number, commit_time), write_id)
        return self._commit(prev, operation="RESTORE", parameters={"version": version}, schema=past.schema,
                            partition_columns=past.partition_columns, properties=prev.properties,
                            added=sorted(set(past.folders) - set(prev.folders)), removed=sorted(set(prev.folders) - set(past.folders)),
                            write_id=write_id, has_changes=prev.change_feed_on, row_count=past.row_count, run_id=None,
                            commit_time=commit_time)

    # ------------------------------------------------------- change feed

    def changes(self, start: int, end: int | None = None) -> DataFrame:
        """Change rows of versions ``start`` to ``end`` inclusive (``end`` defaults to latest)."""
        latest = self.latest()
        last = latest.version
        end = last if end is None else end
        if start < 0 or start > end or end > last:
            raise VersionError(f"change range {start}..{end} is outside versions 0..{last}")
        rows = self._versions(F.col("version").between(start, end))
        for v in rows:
            if not v.change_feed_on:
                raise VersionError(f"the change feed was off at version {v.version}")
        change_schema = StructType(latest.schema.fields + [
            StructField("_change_type", _parse_datatype_string("string")),
            StructField("_commit_version", _parse_datatype_string("bigint")),
            StructField("_commit_timestamp", _parse_datatype_string("timestamp"))])
        folders = [f"{self.changes_dir}/{WRITE_FOLDER}={v.write_id}" for v in rows if v.has_changes]
        return self._read_folders(folders, change_schema)

    def changes_between(self, start_time: dt.datetime, end_time: dt.datetime | None = None) -> DataFrame:
        """Change rows between two times: the first version at or after ``start_time``
        through the last version at or before ``end_time``."""
        start_time = _naive_utc(start_time)
        after = self._versions(F.col("timestamp") >= F.lit(start_time.replace(tzinfo=dt.timezone.utc)))
        if not after:
            raise VersionError(f"no version was committed at or after {start_time}")
        end = None if end_time is None else self.version_at(end_time).version
        return self.changes(after[-1].version, end)

    # ------------------------------------------------------ detail, audit

    def _files(self, folders: list) -> DataFrame:
        """Data files of the given folders with size and modification time (no content read)."""
        if not folders:
            return self.spark.createDataFrame([], "path string, length bigint, modificationTime timestamp")
        return (self.spark.read.format("binaryFile")
                .option("pathGlobFilter", "*.parquet")
                .option("recursiveFileLookup", "true")
                .load(list(folders))
                .select("path", "length", "modificationTime"))

    def files(self) -> DataFrame:
        """Data files of the latest version with size and modification time."""
        return self._files(self.latest().folders)

    def detail(self) -> DataFrame:
        """Format, location, partitioning, file count and size of the latest version."""
        v = self.latest()
        files = self._files(v.folders)
        return files.agg(
            F.lit("parquet").alias("format"),
            F.lit(self.root).alias("location"),
            F.array(*[F.lit(c) for c in v.partition_columns]).cast("array<string>").alias("partition_columns"),
            F.count(F.lit(1)).alias("num_files"),
            F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("size_in_bytes"))

    def version_audit(self) -> DataFrame:
        """Per version, the data folders it added and removed and their files.

        Each folder is joined to its files by the folder path. Where a write replaces
        some partitions of a folder, the folder is removed and its other partitions are added.
        """
        hist = self._stored(self.history_dir, HISTORY_SCHEMA)
        moves = [hist.select("version", "operation", F.lit(action).alias("action"), F.explode(c).alias("folder"))
                 for action, c in (("add", "added"), ("remove", "removed"))]
        changes = moves[0].union(moves[1])
        all_folders = [r.folder for r in changes.select("folder").distinct().collect()]
        writes = {f for f in all_folders if "/" not in _below_write(f)}
        single = [f for f in all_folders if f not in writes and f.removesuffix(_below_write(f)) + _below_write(f).split("/")[0] not in writes]
        # A file belongs to the folder of its write and to that of its partition.
        owners = F.array_distinct(F.array(_innermost("path"), F.substring_index(_innermost("path"), "/", 1)))
        files = self._files([*writes, *single]).select("path", "length", F.explode(owners).alias("folder_key"))
        keyed = changes.withColumn("folder_key", F.regexp_extract("folder", f".*/({WRITE_FOLDER}=.*)$", 1))
        return (keyed.join(files, "folder_key", "left")
                .select("version", "operation", "action", "folder", "path", "length")
                .orderBy("version", "action", "path"))

    # -------------------------------------------------------------- clones

    def _clone_target(self, target_root: str) -> "VersionedTable":
        target = VersionedTable(self.spark, target_root)
        if target.exists():
            raise VersionError(f"{target_root} already holds a versioned table")
        return target

    def deep_clone(self, target_root: str, version: int | None = None, *, timestamp: dt.datetime | None = None,
                   commit_time=None) -> "VersionedTable":
        """Copy the rows of a version, or as of a time, into an independent table whose history starts at 0.

        The target must not hold a versioned table yet.
        """
        if version is not None and timestamp is not None:
            raise ValueError("give a version or a timestamp, not both")
        src = self.version_at(timestamp) if timestamp is not None else self.latest() if version is None else self.version(version)
        target = self._clone_target(target_root)
        target.create(self._read_folders(src.folders, src.schema), partition_by=src.partition_columns,
                      properties=src.properties, commit_time=commit_time, operation="CLONE")
        return target

    def shallow_clone(self, target_root: str, version: int | None = None, *, commit_time=None) -> "VersionedTable":
        """Make a table whose version 0 reuses the source's data folders; no data is copied.

        Later writes to the clone go to its own folder. Removing the source's
        files breaks the clone, as with any metadata-only copy. The target must
        not hold a versioned table yet.
        """
        src = self.latest() if version is None else self.version(version)
        target = self._clone_target(target_root)
        target._commit(None, operation="SHALLOW CLONE", parameters={"source": self.root,
                                                                    "sourceVersion": str(src.version)},
                       schema=src.schema, partition_columns=src.partition_columns,
                       properties=src.properties, added=src.folders, removed=[], write_id=None,
                       has_changes=False, row_count=src.row_count, run_id=None,
                       commit_time=commit_time)
        return target

    # ------------------------------------------------------------- catalog

    def publish(self, name: str) -> None:
        """Make a catalog view that follows this table, so SQL and stored views can read it.

        Every later write through this library moves the view to the new version.
        """
        self._point_view(name, self.latest())
        if name not in self._published():
            self.spark.createDataFrame([(name,)], "name string").write.mode("append").parquet(self.published_dir)

    def _published(self) -> list[str]:
        """Names of the views that follow this table."""
        return [r.name for r in self._stored(self.published_dir, "name string").distinct().collect()]

    def _owns_view(self, name: str) -> bool:
        """Whether the catalog still has the view, and under this name no other table's."""
        if not self.spark.catalog.tableExists(name):
            return False
        found = self.spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == VIEW_PROPERTY).first()
        return found is not None and found.value == self.root

    def _point_view(self, name: str, v: Version) -> None:
        """Let the view read a version.

        Each data folder is read by path and projected onto the version's
        columns; a column added after a folder was written reads null. Partition
        text is taken from the file's path, as Spark would read ``007`` as a number.
        """
        selects = []
        for folder in v.folders:
            try:
                present = set(self.spark.read.parquet(folder).columns)
            except AnalysisException:
                present = set()
            cols = []
            for f in v.schema.fields:
                typ = f.dataType.simpleString()
                src = f"`{f.name}`" if f.name in present else "NULL"
                if f.name in v.partition_columns:
                    src = _partition_text(f.name)
                cols.append(f"CAST({src} AS {typ}) AS `{f.name}`")
            if present:
                selects.append(f"SELECT {', '.join(cols)} FROM parquet.`{folder}`")
        if not selects:
            cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in v.schema.fields)
            selects.append(f"SELECT {cols} WHERE false")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{VIEW_PROPERTY}' = '{self.root}') AS " + " UNION ALL ".join(selects))
