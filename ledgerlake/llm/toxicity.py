"""Toxicity by a chain of linear classifiers, one per annotated category.

Categories are predicted one after the other; each model sees which telling
words a text holds and the probabilities that the models before it gave. While
fitting, those probabilities come from models that did not see the document
(out-of-fold), so later models learn how far earlier ones can be trusted.
Besides whole words the models read word beginnings, which stand for the many
forms that a stem takes and that no labelled document may show.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.base import corpus_job
from ledgerlake.llm.linear import fit_logistic, labelled_sample, predict
from ledgerlake.sources.tables import read_table

FOLDS = 4
#: Words per category whose presence the models read, those that most set it apart.
TELLING_WORDS = 200
#: A word counts only if it occurs in this many labelled documents of the category.
LEAST_DOCUMENTS = 3
TOXIC_FROM = 0.5
PENALTY = 0.05

#: Lengths of the word beginnings read; they are written with a closing hyphen.
STEM_LENGTHS = (4, 5, 6, 7, 8)

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and the beginnings of longer ones."""
    words = set(_WORD.findall((text or "").lower()))
    stems = {w[:n] + "-" for n in STEM_LENGTHS for w in words if len(w) > n}
    return words | stems


@dataclass
class ToxicityChain:
    """The categories in order, the words read, and one weight vector per category."""

    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray]

    def read(self, texts: list[str | None]) -> np.ndarray:
        found = np.zeros((len(texts), len(self.words)))
        for row, text in enumerate(texts):
            for word in words_of(text) & self.words.keys():
                found[row, self.words[word]] = 1.0
        return found

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One column per category, each computed with the ones before it."""
        inputs = self.read(texts)
        for weights in self.weights:
            inputs = np.column_stack([inputs, predict(inputs, weights)])
        return inputs[:, len(self.words):]


def _telling_words(sample: DataFrame, categories: list[str]) -> list[str]:
    """Words whose documents fall in a category far more often than chance, by a z-score of their counts."""

    def rows(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in source:
            found = [sorted(words_of(t)) for t in frame["text"]]
            yield pd.DataFrame({"word": found, "marks": frame["marks"]})

    marks = F.array(*[F.col(c).cast("int") for c in categories])
    seen = sample.select("text", marks.alias("marks")).mapInPandas(rows, "word array<string>, marks array<int>")
    totals = sample.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c)).alias(c) for c in categories]).first()
    counts = seen.select(F.explode("word").alias("word"), "marks").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col("marks")[i]).alias(c) for i, c in enumerate(categories)]).checkpoint()
    words: set[str] = set()
    for c in categories:
        share = (totals[c] or 0) / max(totals["n"], 1)
        excess = (F.col(c) - F.col("n") * share) / F.sqrt(F.col("n") * share + 1)
        best = counts.where(F.col(c) >= LEAST_DOCUMENTS).orderBy(excess.desc(), "word").limit(TELLING_WORDS)
        words.update(r["word"] for r in best.collect())
    return sorted(words)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], *, id_col: str = "doc_id",
              text_col: str = "text") -> ToxicityChain:
    """Fit on a bounded labelled sample (``linear.TRAINING_DOCUMENTS``); rows with a null label are left out."""
    sample = labelled_sample(docs, labels.select(id_col, *categories).dropna(),
                             id_col=id_col, text_col=text_col)
    words = _telling_words(sample, categories)
    chain = ToxicityChain(categories, {w: i for i, w in enumerate(words)}, [])

    def rows(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in source:
            found = [np.flatnonzero(x).astype(np.int32) for x in chain.read(frame["text"].tolist())]
            yield pd.DataFrame({id_col: frame[id_col], "found": found}).join(frame[categories])

    schema = f"{id_col} long, found array<int>, " + ", ".join(f"{c} double" for c in categories)
    data = sample.select(F.col(id_col).cast("long"), "text", *[F.col(c).cast("double") for c in categories]) \
        .mapInPandas(rows, schema).toPandas().sort_values(id_col, ignore_index=True)
    inputs = np.zeros((len(data), len(words)))
    for i, found in enumerate(data["found"]):
        inputs[i, found] = 1.0
    fold = np.arange(len(data)) % FOLDS
    for c in categories:
        target = data[c].to_numpy(dtype=np.float64)
        chain.weights.append(fit_logistic(inputs, target, PENALTY))
        unseen = np.zeros(len(data))
        for k in range(FOLDS):
            unseen[fold == k] = predict(inputs[fold == k],
                                        fit_logistic(inputs[fold != k], target[fold != k], PENALTY))
        inputs = np.column_stack([inputs, unseen])
    return chain


def toxicity_column(chain: ToxicityChain, text: Column) -> Column:
    """An array of the chain's probabilities, in the order of its categories; a null text is an empty one."""

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(list(chain.probabilities(texts.tolist())))

    return score(text)


def fit_document_chain(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """The chain over the annotated categories of ``labels``: junk text first, then toxicity."""
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return fit_chain(docs, marks, ["junk", "toxic"])


@corpus_job
def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probabilities of junk and toxicity, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    chain = fit_document_chain(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", toxicity_column(chain, F.col("text")).alias("p"))
    return scored.select("doc_id", F.col("p")[0].alias("p_junk"), F.col("p")[1].alias("p_toxic"),
                         (F.col("p")[1] >= TOXIC_FROM).alias("toxic"))
