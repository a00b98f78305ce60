"""Read the stored tables with their declared schemas, in batch or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of ``<root>/<name>.parquet`` with the declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<root>/<name>.parquet`` as a file source.

    The table may be one file or a folder of part files. New part files are
    picked up, and so are later drops beside it named ``<name>-<part>.parquet``;
    other tables in ``root`` are never read.
    """
    # A stream keeps the settings of its start, so messages with a repeated key must be allowed by then.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def landed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of everything that ``stream_table`` has to read so far."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}*.parquet")


def stream_folder(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a folder of Parquet files (for example a landing folder of topic dumps)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A CSV export with a header; types are inferred unless a schema is declared."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
