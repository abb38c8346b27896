"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. The first four
return the columns of ``documents``; the last returns packed pieces.

1. quality: drop documents judged as junk
2. toxicity: drop documents judged as toxic
3. near_duplicates: keep the document with the smallest id of each group
4. secrets: replace credentials in the texts that remain
5. packing: lay the tokens of all documents out in training sequences
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import packing, quality, secret_scan, simhash, toxicity
from ledgerlake.llm.base import corpus_job
from ledgerlake.session import with_known_size, work_dir
from ledgerlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text and site speak for good quality."""
    scored = quality.judge_documents(docs, read_table(spark, tables_dir, "labels"))
    return scored.where(F.col("quality") >= quality.KEEP_FROM).select(docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the last classifier of the chain does not call toxic."""
    chain = toxicity.fit_document_chain(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_column(chain, F.col("text"))[1] < toxicity.TOXIC_FROM)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so that of repeated rows one stays, and a
    text that shares its id with a copy of something else is not lost.
    """
    row = ["doc_id", "_text_hash"]
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    found = simhash.near_duplicates(hashed, carry=("_text_hash",))
    rows = found.groupBy(*row, "group").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    kept = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), *row, "copies")).alias("first")) \
        .select("first.*")

    def among(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return left.join(right, left["doc_id"].eqNullSafe(right["doc_id"]) & (left["_text_hash"] == right["_text_hash"]), how)

    # Few rows go, whatever the corpus: with their number known, the texts stay where they are.
    gone = with_known_size(among(rows.select(*row), kept, "left_anti"), "near-duplicates")
    repeated = with_known_size(kept.where("copies > 1").select(*row), "repeated-rows")
    left = among(hashed, gone, "left_anti")
    if not repeated.isEmpty():
        once = among(left, repeated, "left_semi").dropDuplicates(row)
        left = among(left, repeated, "left_anti").unionByName(once)
    return left.select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, every credential in their texts replaced and ``n_chars`` counted anew."""
    found = secret_scan.find_secrets(docs, into="secrets")
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    changed = F.size("secrets") > 0
    return clean.withColumn("n_chars", F.when(changed, F.length("text").cast("long"))
                            .otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document with their places in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, end_id=1)


STAGES = [
    ("quality", corpus_job(keep_good)),
    ("toxicity", corpus_job(keep_civil)),
    ("near_duplicates", corpus_job(keep_first_copies)),
    ("secrets", corpus_job(redact_secrets)),
    ("packing", corpus_job(pack_sequences)),
]


@corpus_job
def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result of each is kept under the shared work folder."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
