"""Readers for raw landings.

A landing holds the dated batches of each entity. Two layouts are
supported, both read with the entity's declared schema (never inferred):

* ``DatedFolders``: ``{root}/{entity}/{yyyy-MM-dd}/`` folders of CSV, JSON
  or Parquet files, the layout an upstream extract writes. The batch date
  comes from the folder name, via the file path Spark records per row.
* ``BatchTable``: one Parquet table per entity holding every batch, with a
  ``batch_date`` column. Reading one date is a filter that Spark pushes into
  the Parquet scan, where row-group statistics skip other dates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_DATE = "batch_date"
FORMATS = ("csv", "json", "parquet")

# Options the loading jobs pass by default: CSV has a header line and both
# text formats may hold records spanning several lines. Callers override any
# of them per run (for example multiLine=false for JSON Lines files).
DEFAULT_OPTIONS: dict[str, dict[str, str]] = {
    "csv": {"header": "true", "multiLine": "true"},
    "json": {"multiLine": "true"},
    "parquet": {},
}


def normalize_format(file_format: str) -> str:
    """The lower-case format name; anything but csv, json or parquet is an error."""
    name = str(file_format).strip().lower()
    if name not in FORMATS:
        raise ValueError(f"unsupported file format {file_format!r}; use one of {FORMATS}")
    return name


def read_data(
    spark: SparkSession,
    path: str | list[str],
    file_format: str,
    schema: T.StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files with a fixed schema and pass-through reader options.

    CSV binds fields by position, JSON and Parquet by name. With the default
    permissive mode a field that does not fit its type reads as NULL.
    """
    name = normalize_format(file_format)
    merged = {**DEFAULT_OPTIONS[name], **{k: str(v) for k, v in (options or {}).items()}}
    return spark.read.format(name).schema(schema).options(**merged).load(path)


@dataclass(frozen=True)
class DatedFolders:
    """Batches stored as ``{root}/{entity}/{yyyy-MM-dd}/`` folders of files.

    ``folder_template`` changes the layout below ``root``; for example
    ``"{entity}/batch_date={date}"`` reads Hive-style date folders.
    """

    root: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    folder_template: str = "{entity}/{date}"

    def folder(self, entity: str, schedule_date: str) -> str:
        return f"{self.root.rstrip('/')}/{self.folder_template.format(entity=entity, date=schedule_date)}"

    def read_batch(
        self,
        spark: SparkSession,
        entity: str,
        schema: T.StructType,
        schedule_date: str,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Only the folder of one schedule date, plus ``batch_date``."""
        df = read_data(
            spark, self.folder(entity, schedule_date), self.file_format, schema, {**self.options, **(options or {})}
        )
        return df.withColumn(BATCH_DATE, F.lit(schedule_date))

    def read_all(
        self,
        spark: SparkSession,
        entity: str,
        schema: T.StructType,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Every dated folder, with ``batch_date`` taken from the folder name."""
        df = read_data(spark, self.folder(entity, "*"), self.file_format, schema, {**self.options, **(options or {})})
        folder_date = F.regexp_extract(F.col("_metadata.file_path"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)
        return df.withColumn(BATCH_DATE, folder_date)


@dataclass(frozen=True)
class BatchTable:
    """Batches stored together in one Parquet table per entity.

    ``path_template`` is formatted with ``entity``; the default finds
    ``{root}/bronze_{entity}.parquet``.
    """

    root: str
    path_template: str = "{root}/bronze_{entity}.parquet"

    def path(self, entity: str) -> str:
        return self.path_template.format(root=self.root.rstrip("/"), entity=entity)

    def read_all(
        self,
        spark: SparkSession,
        entity: str,
        schema: T.StructType,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_DATE, T.StringType())])
        return read_data(spark, self.path(entity), "parquet", full, options)

    def read_batch(
        self,
        spark: SparkSession,
        entity: str,
        schema: T.StructType,
        schedule_date: str,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Only the rows of one schedule date (a filter pushed to the scan)."""
        return self.read_all(spark, entity, schema, options).where(F.col(BATCH_DATE) == F.lit(schedule_date))


Landing = DatedFolders | BatchTable


def batch_dates(spark: SparkSession, landing: Landing, entity: str, schema: T.StructType) -> DataFrame:
    """The distinct batch dates of an entity, as a one-column DataFrame."""
    return landing.read_all(spark, entity, schema).select(BATCH_DATE).distinct()
