"""Catalog tables of the lake: scans, whole-table replaces and quarantine.

Tables are external Parquet tables named ``{database}.{table}`` and stored
under ``{base_uri}/data/{layer}/{database}/{table}/``. Each replace writes a
complete new version into its own sub-folder and only then points the
catalog name at it, so

* a table is never half-written: a job that dies mid-write leaves the
  previous version in place and an unreferenced folder behind;
* a job may read the table it replaces (an upsert reads its own target);
* others may read it at any moment, also while its name changes hands;
* earlier versions stay readable for rollback until ``remove_unused`` or the
  operator of the lake clears them.

Rejected rows are kept the same way, in one partitioned table per entity.

Silver tables are bucketed on their merge key, so the next upsert joins the
table without shuffling it; only the day's batch moves.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARANTINE_LAYER = "quarantine"
PART_COLUMN = "load_part"
READ_ATTEMPTS = 5
# Partition column of keyed silver tables: the month ('yyyy-MM') of a key's
# first load. It never changes for a key, so a merge rewrites only the
# partitions its keys live in. ``Lakehouse.read`` leaves storage columns out.
PARTITION_COLUMN = "first_load_month"
# Partition column of running counts: the first day of the period a group belongs to.
COUNT_DAY = "count_day"
_PARTITION_VALUE = re.compile(r"[0-9A-Za-z][0-9A-Za-z_-]*")


def _token() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


def _partition_clause(spec: str) -> str:
    """``column=value/...`` as SQL; values that are no plain words are an error."""
    pairs = [p.split("=", 1) for p in spec.split("/")]
    if not all(_PARTITION_VALUE.fullmatch(value) for _, value in pairs):
        raise ValueError(f"partition {spec!r} has a value that is not a plain word")
    return "PARTITION (" + ", ".join(f"`{column}` = '{value}'" for column, value in pairs) + ")"


def _path_only(uri: str) -> str:
    """A folder without scheme and host, which catalogs write in several ways."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", uri).rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder.rstrip("/")


class Lakehouse:
    """Where and how a deployment keeps its silver and gold tables.

    ``buckets`` fixes the bucket count of keyed tables; pick it so that one
    bucket of the largest table is a few hundred MB. By default it is the
    session's ``spark.sql.shuffle.partitions``.
    """

    def __init__(self, spark: SparkSession, base_uri: str, database: str = "dinerlake", buckets: int | None = None):
        self.spark = spark
        self.base_uri = base_uri.rstrip("/")
        self.database = database
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._made: list[str] = []  # version folders that this object wrote

    @classmethod
    def in_shared_folder(cls, spark: SparkSession, database: str | None = None, buckets: int | None = None) -> "Lakehouse":
        """A fresh lake inside the cluster's shared checkpoint folder."""
        token = _token()
        return cls(spark, f"{shared_folder(spark)}/lake_{token}", database or f"lake_{token}", buckets)

    def create_database(self) -> None:
        """Create the lake's database if it does not exist yet."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def table_root(self, layer: str, table: str) -> str:
        return f"{self.base_uri}/data/{layer}/{self.database}/{table}"

    def _current_name(self, table: str) -> str | None:
        """The catalog name that holds the table now, or None.

        While a replace is between its two renames, or was stopped there,
        that is the name under which the old version was set aside.
        """
        for _ in range(2):  # the new version may take the name between the two looks
            if self.spark.catalog.tableExists(self.name(table)):
                return self.name(table)
            aside = self._aside(table)
            if aside:
                return self.name(aside[-1])
        return None

    def exists(self, table: str) -> bool:
        """Whether the table exists. Changes nothing, so any reader may ask."""
        return self._current_name(table) is not None

    def _finish_replace(self, table: str) -> bool:
        """Undo a replace that was stopped between its renames; whether the table exists.

        Only the table's writer may call this.
        """
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        kept = self._aside(table)
        if kept:
            self.spark.sql(f"ALTER TABLE {self.name(kept[-1])} RENAME TO {self.name(table)}")
        return bool(kept)

    def _aside(self, table: str) -> list[str]:
        """Names under which earlier replaces set the table aside, oldest first."""
        if not self.spark.catalog.databaseExists(self.database):
            return []
        found = self.spark.sql(f"SHOW TABLES IN {self.database} LIKE '{table}__previous_*'").collect()
        return sorted(r.tableName for r in found)

    def bucketing(self, table: str) -> tuple[int, list[str]] | None:
        """The bucket count and columns that the catalog has for a table, if it is bucketed."""
        rows = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE FORMATTED {self.name(table)}").collect()}
        if "Num Buckets" not in rows:
            return None
        return int(rows["Num Buckets"]), re.findall(r"`([^`]+)`", rows["Bucket Columns"])

    def read(self, table: str, condition: str | None = None) -> DataFrame:
        """The whole table, or the rows that satisfy ``condition``.

        A condition on plain columns reaches the Parquet scan as a pushed
        filter. The storage partition column is left out.
        """
        df = self.stored(table)
        df = df.where(condition) if condition is not None else df
        return df.drop(PARTITION_COLUMN, COUNT_DAY)

    def stored(self, table: str) -> DataFrame:
        """The table as stored, partition column included."""
        for _ in range(READ_ATTEMPTS):
            name = self._current_name(table)
            try:
                return self.spark.table(name or self.name(table))
            except AnalysisException:
                if name is None:
                    raise
        return self.spark.table(self.name(table))  # renamed each time just after it was found

    def read_or_none(self, table: str) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def stored_or_none(self, table: str) -> DataFrame | None:
        return self.stored(table) if self.exists(table) else None

    def _write_staged(
        self,
        df: DataFrame,
        table: str,
        layer: str,
        bucket_by: Sequence[str] | None,
        partition_by: Sequence[str] | None,
        buckets: int | None = None,
        arranged: bool = False,
    ) -> tuple[str, str]:
        """Write ``df`` as a new version folder under a staging table name.

        Rows are arranged by bucket first, so each bucket is one file per
        partition however many tasks computed the rows. ``arranged`` says that
        a join or aggregation on the bucket columns has just done that.
        """
        self.create_database()
        token = _token()
        staged = self.name(f"{table}__staged_{token}")
        path = f"{self.table_root(layer, table)}/v_{token}"
        buckets = buckets or self.buckets
        if bucket_by and not (arranged and buckets == int(self.spark.conf.get("spark.sql.shuffle.partitions"))):
            df = df.repartition(buckets, *bucket_by)
        self._made.append(path)
        # Most bytes of a table are ids and hashes, which Spark's default codec hardly shrinks.
        writer = df.write.format("parquet").mode("errorifexists").options(path=path, compression="zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(buckets, *bucket_by)
        writer.saveAsTable(staged)
        return staged, path

    def replace(
        self,
        df: DataFrame,
        table: str,
        layer: str,
        bucket_by: Sequence[str] | None = None,
        partition_by: Sequence[str] | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Replace a table with ``df``, schema included, and return the new table.

        The database is created if missing. The rows are written as a new
        version folder under a staging name, then the staging table takes
        the table's name. ``df`` may read the table being replaced.

        The old table is set aside under another name until then, where reads
        find it. If a run stops in between, the next write gives it its name
        back, so it is never taken for an empty one.
        """
        staged, _ = self._write_staged(df, table, layer, bucket_by, partition_by, arranged=arranged)
        if self._finish_replace(table):
            for left in self._aside(table):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name(left)}")
            self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(f'{table}__previous_{_token()}')}")
        self.spark.sql(f"ALTER TABLE {staged} RENAME TO {self.name(table)}")
        for left in self._aside(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(left)}")
        return self.read(table)

    def replace_partitions(
        self, df: DataFrame, table: str, layer: str, emptied: Iterable[str] = (), arranged: bool = False
    ) -> DataFrame:
        """Replace only the partitions of a partitioned table that ``df`` holds.

        ``df`` must hold every row those partitions should keep. Its rows are
        written as a new version folder, then each partition it holds is
        pointed at its new folder (or added); other partitions are not read
        or written. ``emptied`` names partitions, as ``column=value/...``,
        that go if ``df`` has no row for them. Columns that the table lacks
        are added to it and are NULL in the partitions left alone.

        Each partition switches atomically; a run that stops between
        partitions leaves every partition whole, and re-running an
        idempotent merge finishes the job.

        The rows are bucketed as the table is, whatever the session's
        settings and the merge's keys are now.
        """
        self._finish_replace(table)
        name = self.name(table)
        existing = self.partitions(table)
        columns = self.partition_columns(table)
        buckets, bucket_by = self.bucketing(table) or (None, None)
        staged, path = self._write_staged(df, table, layer, bucket_by, columns, buckets, arranged)
        known = set(self.spark.table(name).columns)
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in known]
        if new:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
        held = [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {staged}").collect()]
        added = []
        for spec in held:
            place = f"{_partition_clause(spec)} LOCATION '{path}/{spec}'"
            if spec in existing:
                self.spark.sql(f"ALTER TABLE {name} {place.replace(' LOCATION', ' SET LOCATION')}")
            else:
                added.append(place)
        if added:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
        for spec in sorted(set(emptied) & existing - set(held)):
            self.spark.sql(f"ALTER TABLE {name} DROP {_partition_clause(spec)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {staged}")
        self.spark.sql(f"REFRESH TABLE {name}")
        return self.read(table)

    def partition_columns(self, table: str) -> list[str]:
        """The columns a table is partitioned by, outermost first."""
        return [c.name for c in self.spark.catalog.listColumns(self.name(table)) if c.isPartition]

    def partitions(self, table: str) -> set[str]:
        """The partitions of a partitioned table, as ``column=value/...``."""
        return {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}

    def write_quarantine(self, rows: DataFrame, entity: str, part: str = "batch", loaded: DataFrame | None = None) -> None:
        """Keep rejected rows unchanged, by entity, batch date and part.

        ``part`` names a load that brings only some of a day's rows, such as a
        micro-batch. Running a load again replaces its own rejected rows and
        leaves all others alone. ``loaded`` holds all rows of the load: a day
        it covers that has no rejected rows now loses its earlier ones.
        """
        table = f"{QUARANTINE_LAYER}_{entity}"
        rows = rows.withColumn(PART_COLUMN, F.lit(part))
        if not self.exists(table):
            self.replace(rows, table, QUARANTINE_LAYER, partition_by=["batch_date", PART_COLUMN])
            return
        # Only days that have rejected rows of this part need a look.
        suffix = f"/{PART_COLUMN}={part}"
        held = {s.removesuffix(suffix).removeprefix("batch_date="): s for s in self.partitions(table) if s.endswith(suffix)}
        again = loaded.where(F.col("batch_date").isin(list(held))).select("batch_date").distinct().collect() if loaded and held else []
        self.replace_partitions(rows, table, QUARANTINE_LAYER, emptied=[held[r[0]] for r in again])

    def read_quarantine(self, entity: str, schema: T.StructType) -> DataFrame:
        """The rejected rows of an entity, read with its raw schema.

        ``schema`` lists the raw columns and the batch date; an entity without
        rejected rows gives none.
        """
        rows = self.read_or_none(f"{QUARANTINE_LAYER}_{entity}")
        return self.spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())

    def _places_in_use(self) -> set[str]:
        """The folders from which the catalog's tables and partitions are read."""
        places = set()
        for table in self.spark.sql(f"SHOW TABLES IN {self.database}").collect():
            name = self.name(table.tableName)
            specs = self.partitions(table.tableName) if self.partition_columns(table.tableName) else [None]
            for spec in specs:
                rows = self.spark.sql(f"DESCRIBE FORMATTED {name} {_partition_clause(spec) if spec else ''}").collect()
                places.add(next(r.data_type for r in rows if r.col_name == "Location"))
        return {_path_only(p) for p in places}

    def remove_unused(self) -> list[str]:
        """Delete stored versions that no table is read from any more.

        Only folders that this object wrote are deleted. Those that other
        runs left behind are returned, for the operator of the lake to
        remove. No job may still be reading an earlier version.
        """
        used = self._places_in_use()
        made = {_path_only(p) for p in self._made}
        root = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base_uri}/data")
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        left, folders = [], [root] if files.exists(root) else []
        while folders:
            folder = folders.pop()
            inner = [s.getPath() for s in files.listStatus(folder) if s.isDirectory()]
            path = _path_only(folder.toString())
            version = re.match(r".*/v_[^/]+", path)
            if inner or version is None:
                folders += inner
            elif path not in used and version.group() in made:
                files.delete(folder, True)
            elif path not in used:
                left.append(folder.toString())
        return sorted(left)

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """``table_name``, ``row_count`` of each table, as one Spark job."""
        parts = [
            self.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
