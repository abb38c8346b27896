"""File sinks and sources: staged CSV and JSON exports, manifests, file hashes.

Outputs are written as generations: a run writes its files into a new
folder and writes the manifest last. Readers take the newest folder that has
a manifest, so a failed or partial write never replaces a good output.
"""

from __future__ import annotations

import json
import math
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # Null and empty text stay apart, and quotes, backslashes and line breaks survive.
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": "true",
}


def new_generation(root: str) -> str:
    """Path of a fresh generation folder under ``root`` (time-ordered names)."""
    return f"{root.rstrip('/')}/gen-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None, ranges: int | None = None) -> None:
    """Write CSV with a header, values untrimmed; ordered across part files when asked.

    ``ranges`` is the number of stretches that are sorted side by side, by default Spark's own choice.
    """
    out = df
    if order_by:
        out = df.repartitionByRange(ranges, *order_by).sortWithinPartitions(*order_by) if ranges \
            else df.orderBy(*order_by)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv``; the header must name the schema's columns."""
    return spark.read.options(**CSV_OPTIONS).option("emptyValue", "").option("enforceSchema", "false") \
        .option("mode", "FAILFAST").schema(schema).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read UTF-8 CSV files with a header as ``schema``; values are not trimmed.

    With ``enforceSchema`` off, Spark compares every file's header with the
    schema's column names as the file is read, and FAILFAST turns a differing
    column list (or a malformed line) into a failed job instead of nulls.
    """
    return read_csv(spark, path, schema)


def _check_finite(record: dict) -> None:
    for key, value in record.items():
        if isinstance(value, float) and not math.isfinite(value):
            raise ValueError(f"refusing to write non-finite value for {key}")


def write_json_records(spark: SparkSession, rows: list[dict], path: str) -> None:
    """Write small metadata records as JSON lines with explicit nulls; NaN is refused."""
    for r in rows:
        _check_finite(r)
    text = [json.dumps(r, sort_keys=True, ensure_ascii=False, default=str) for r in rows]
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1) \
        .write.mode("errorifexists").text(path)


def write_json_frame(df: DataFrame, path: str) -> None:
    """Write a DataFrame as JSON lines keeping null fields; NaN values are refused."""
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    if doubles:
        bad = df.where(F.greatest(*[F.isnan(F.col(c)) for c in doubles])).limit(1).count()
        if bad:
            raise ValueError("refusing to write NaN to JSON")
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str) -> list[dict]:
    """Read metadata records written by ``write_json_records`` (small by construction)."""
    return [json.loads(r["value"]) for r in spark.read.text(path).collect()]


def file_hashes(spark: SparkSession, path: str, parts: list[str] | None = None) -> DataFrame:
    """(file, bytes, sha256) of every data file below ``path`` (or its ``parts``), in one job.

    File names are relative to ``path``. Hidden and empty files are skipped,
    like Spark's own readers; files are bounded in size by the writers
    (``maxRecordsPerFile``).
    """
    base = path.rstrip("/")
    targets = [f"{base}/{p}" for p in parts] if parts else base
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(targets)
    return files.select(
        F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split(":", 1)[-1]) + "/?", "")
        .alias("file"),
        F.col("length").alias("bytes"), F.sha2(F.col("content"), 256).alias("sha256"))


def _escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c not in "/_-" else c for c in text)


def latest_committed(spark: SparkSession, root: str, manifest: str = "manifest") -> str | None:
    """Newest generation folder under ``root`` whose manifest was written, or None."""
    try:
        found = spark.read.text(f"{root.rstrip('/')}/gen-*/{manifest}") \
            .select(F.input_file_name().alias("f")).distinct().collect()
    except AnalysisException:  # no generation yet: the glob matches nothing
        return None
    gens = sorted({r["f"].rsplit(f"/{manifest}/", 1)[0] for r in found})
    return gens[-1] if gens else None
