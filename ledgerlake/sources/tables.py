"""Reading named tables and checking their column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """The input's column list or types differ from what the job expects."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def stored_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """A Parquet table that a job keeps, or None before its first write.

    A table that is there but cannot be read is an error, never "nothing stored".
    """
    if not path_exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def require_columns(df: DataFrame, expected: list[str] | tuple[str, ...]) -> DataFrame:
    """Fail unless the column names equal ``expected`` in order."""
    if list(df.columns) != list(expected):
        raise SchemaMismatch(f"expected columns {list(expected)}, got {df.columns}")
    return df


def require_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Fail unless names and types equal ``expected`` in order (nullability ignored)."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"expected {want}, got {got}")
    return df


def conform(df: DataFrame, expected: StructType) -> DataFrame:
    """Select and cast to ``expected`` after checking the names match in order."""
    require_columns(df, [f.name for f in expected.fields])
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in expected.fields])
