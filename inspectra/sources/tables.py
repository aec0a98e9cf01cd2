"""Typed readers for the input tables.

Each table is read with an explicit schema (never inferred). Parquet column
pruning and filter pushdown apply because callers select and filter lazily.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


class MissingColumnsError(ValueError):
    """Raised when an input table lacks columns a job requires."""


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the data folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail early, naming the missing columns, instead of producing NULLs."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def log_files(spark: SparkSession, path: str) -> DataFrame:
    """The log's files: (name, version), where the version changes with the file."""
    m = F.col("_metadata")
    return spark.read.schema(schemas.RAW_LOG).parquet(path).select(
        m["file_path"].alias("name"), F.concat_ws(" ", m["file_size"], m["file_modification_time"]).alias("version")
    ).distinct()


def read_inspection_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw scrape log with its all-string schema.

    The file schema is checked first (a metadata read), so a log missing a
    required column fails rather than silently reading NULLs. Where the
    session sets ``inspectra.log.partitions``, rows are dealt to that many
    partitions right after the scan, for a log kept in one small file.
    """
    require_columns(spark.read.parquet(path), schemas.RAW_REQUIRED, "inspection log")
    log = spark.read.schema(schemas.RAW_LOG).parquet(path)
    partitions = spark.conf.get("inspectra.log.partitions", None)
    return log.repartition(int(partitions)) if partitions else log


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def path(self, name: str) -> str:
        return table_path(self.base, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def inspection_log(self) -> DataFrame:
        return read_inspection_log(self.spark, self.path("inspection_log"))

    @property
    def violation_codes(self) -> DataFrame:
        return self.read("violation_codes").select(
            F.col("code").cast("string"), F.col("category").cast("string"),
            F.col("explanation").cast("string"))

    @property
    def establishment_dim(self) -> DataFrame:
        return self.read("establishment_dim")

    @property
    def geocode_cache(self) -> DataFrame:
        return self.read("geocode_cache").select(
            *[F.col(f.name).cast(f.dataType) for f in schemas.GEOCODE_CACHE.fields])

    @property
    def geocode_replies(self) -> DataFrame:
        return self.read("geocode_replies")

    @property
    def report_rows(self) -> DataFrame:
        return self.read("report_rows")

    @property
    def landed_files(self) -> DataFrame:
        return self.read("landed_files")

    @property
    def portal_pages(self) -> DataFrame:
        return self.read("portal_pages")

    @property
    def media_urls(self) -> DataFrame:
        return self.read("media_urls")

    @property
    def probe_points(self) -> DataFrame:
        return self.read("probe_points")

    @property
    def search_terms(self) -> DataFrame:
        return self.read("search_terms")

    @property
    def boundary_features(self) -> DataFrame:
        return self.read("boundary_features")


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder of part files."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def parquet_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of its files, with a fixed schema.

    A table stored as one file is streamed from its folder, restricted to
    that file's name; a folder table is streamed as new part files arrive.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
