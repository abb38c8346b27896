"""What every corpus job shares: session options and reading whole documents."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import table_job
from ledgerlake.sources.tables import read_table

#: Documents handed to a Python worker at a time. Texts can be long, so batches
#: are kept far smaller than for numeric columns.
DOCUMENTS_PER_BATCH = 1000


def corpus_job(func):
    """Mark a ``(spark, tables_dir, ...)`` job over whole texts: see ``table_job``; small Arrow batches."""

    @functools.wraps(func)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_PER_BATCH))
        return func(spark, tables_dir, *args, **kwargs)

    return table_job(run)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, text)`` of every document, a missing text read as empty."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
