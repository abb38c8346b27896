"""Language identification by compression.

A text compresses best next to text in its own language. For every language a
zstandard dictionary is made of raw labelled text; a document is compressed with
each of them and takes the language that leaves the fewest bytes. When the two
best are nearly equal the answer is marked as rejected. Case is ignored, and the
words of a dictionary are shuffled: a licence or quotation that happens to stand
in one of them would otherwise win every document that repeats it.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.base import corpus_job
from ledgerlake.sources.tables import read_table

#: The bounded sample behind each dictionary: documents per language and words drawn from each whole text.
DICTIONARY_DOCUMENTS = 60
DOCUMENT_WORDS = 150
LEVEL = 6
#: Long texts are compressed in blocks of this many bytes, so that each one leans on the dictionary.
BLOCK_BYTES = 16 << 10
#: A lead smaller than this share of the compressed size is no answer.
LEAST_MARGIN = 0.01
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")


def fit_dictionaries(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> dict[str, bytes]:
    """Raw dictionary content per language from a bounded sample of its documents."""
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")) \
        .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= DICTIONARY_DOCUMENTS)
    words = F.array_distinct(F.split(text_col, r"\s+"))
    drawn = F.slice(F.array_sort(F.transform(words, lambda w: F.struct(F.xxhash64(w).alias("order"), w.alias("word")))),
                    1, DOCUMENT_WORDS)
    texts = usable.select(F.col(id_col).alias("id"), F.col(text_col)).join(chosen, "id") \
        .select("lang", "nth", F.array_join(drawn["word"], " ").alias("text")).toPandas().sort_values(["lang", "nth"])
    return {lang: _shuffled_words(" ".join(own)) for lang, own in texts.groupby("lang")["text"]}


def _shuffled_words(text: str) -> bytes:
    words = text.lower().split()
    random.Random(0).shuffle(words)
    return " ".join(words).encode("utf-8", "replace")


class CompressionClassifier:
    """Compares the compressed sizes of a text under one dictionary per language."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = sorted(dictionaries)
        self._compressors = []
        for language in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self._compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, score, rejected)``; a text without letters is ``und`` with score 0.

        The score is the share of the best language in the odds that the sizes
        imply, one bit saved doubling them.
        """
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0, True
        octets = text.lower().encode("utf-8", "replace")
        blocks = [octets[i:i + BLOCK_BYTES] for i in range(0, len(octets), BLOCK_BYTES)]
        sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in self._compressors], dtype=np.float64)
        best = int(sizes.argmin())
        lead = np.delete(sizes, best).min() - sizes[best] if len(sizes) > 1 else sizes[best]
        score = 1.0 / np.exp2(-8.0 * np.minimum(sizes - sizes[best], 100.0)).sum()
        return self.languages[best], float(score), bool(lead < LEAST_MARGIN * sizes[best])


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` for every row, judged by its whole text alone.

    Null texts and texts without letters are ``und``. Repeated rows give
    repeated answers, an empty table none; other columns are not read.
    """
    content = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def classify(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(content.value)
        for frame in source:
            found = [classifier.classify(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"]}).join(
                pd.DataFrame(found, columns=["lang_pred", "score", "rejected"], index=frame.index))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(classify, "doc_id long, lang_pred string, score double, rejected boolean")


@corpus_job
def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from the dictionaries."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, fit_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
