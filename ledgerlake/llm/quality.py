"""Document quality with the help of the site a document comes from.

A linear classifier reads how a text is written. Its verdicts are pooled per
host and per path of a host, and each pool is shrunk towards the level above it
(path towards host, host towards the whole corpus) with a strength estimated
for each level from how much its pools really differ: a site with few documents
says little, one with many says what its documents have in common. The other
documents of its site give a document the odds to start with, which its own
evidence then moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.base import corpus_job
from ledgerlake.llm.linear import fit_logistic, labelled_sample, predict
from ledgerlake.session import with_known_size
from ledgerlake.sources.tables import read_table

KEEP_FROM = 0.5
#: Verdicts are kept away from 0 and 1 so that no single sign outweighs everything else.
LEAST_DOUBT = 1e-4

_KINDS = np.full(256, 7, dtype=np.uint8)  # beyond ASCII
_KINDS[:128] = 6  # other signs
for kind, characters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                   b"0123456789", b" \t\r", b"\n", b".,;:!?'\"()-")):
    _KINDS[list(characters)] = kind


def style_of(text: str) -> list[float]:
    """Numbers that tell prose from junk: kinds of characters, repeated and odd words."""
    octets = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    lower, upper, digits, _, lines, marks, signs, far = np.bincount(_KINDS[octets], minlength=8).tolist()
    words = text.split()
    n, size = max(len(words), 1), max(len(octets), 1)
    again = sum(map(str.__eq__, words, words[1:]))
    bare = words.count("|") + words.count("-") + words.count("*")
    shares = (upper / max(upper + lower + far, 1), digits / size, lines / n, marks / n, signs / n, again / n,
              bare / n, 1 - np.log1p(len(set(words))) / np.log1p(n), text.count("!") / n)
    return [np.log(s + 0.01) for s in shares] + [np.log1p(n), np.log1p(size / n)]


def _styles(texts: pd.Series) -> np.ndarray:
    return np.array([style_of(t or "") for t in texts], dtype=np.float64).reshape(len(texts), -1)


def fit_classifier(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> np.ndarray:
    """Weights over ``style_of`` from a bounded labelled sample (see ``linear.TRAINING_DOCUMENTS``)."""
    sample = labelled_sample(docs, labels.select(id_col, F.col(label_col).alias("good")).dropna(),
                             id_col=id_col, text_col=text_col)

    def rows(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in source:
            yield pd.DataFrame({"style": list(_styles(frame["text"])), "good": frame["good"]})

    found = sample.select("text", F.col("good").cast("double").alias("good")) \
        .mapInPandas(rows, "style array<double>, good double").toPandas()
    if found.empty:
        return fit_logistic(np.zeros((0, len(style_of("")))), np.zeros(0))
    return fit_logistic(np.stack(found["style"]), found["good"].to_numpy(), penalty=0.1)


def _logit(p: Column) -> Column:
    return F.ln(p / (1 - p))


def _strength(spread: float, pools: int, documents: int, chance: float) -> float:
    """How many documents the level above counts for: few if pools differ beyond what their sizes explain."""
    between = max((spread - pools * chance) / documents, chance * 1e-4)
    return max(chance / between - 1, 1.0)


def site_levels(verdicts: DataFrame) -> tuple[DataFrame, float, float, float]:
    """What the documents of each path and host say together, and how much that weighs.

    ``verdicts`` has host, path and verdict. Returns ``(host, path, n, good,
    host_n, host_good)``, one row per path, then the share of good documents
    overall and the strengths of shrinking a host towards it and a path towards
    its host. A null host or path is a site of its own.
    """
    paths = verdicts.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("verdict").alias("good"))
    paths = paths.checkpoint()
    hosts = paths.groupBy(F.col("host").alias("h")).agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"),
                                                        F.count(F.lit(1)).alias("paths"))
    levels = paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h")
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good"), F.count(F.lit(1)).alias("hosts"),
                      F.sum("paths").alias("paths")).first()
    if not total["n"]:
        return levels.drop("paths"), 0.5, 1.0, 1.0
    overall = min(max(total["good"] / total["n"], LEAST_DOUBT), 1 - LEAST_DOUBT)
    chance = overall * (1 - overall)
    host_share, path_share = F.col("host_good") / F.col("host_n"), F.col("good") / F.col("n")
    # A path's documents carry their host's deviation, so that hosts count by their documents here too.
    spread = levels.agg(F.sum(F.col("n") * F.pow(host_share - overall, 2)).alias("hosts"),
                        F.sum(F.col("n") * F.pow(path_share - host_share, 2)).alias("paths")).first()
    return (levels.drop("paths"), overall, _strength(spread["hosts"], total["hosts"], total["n"], chance),
            _strength(spread["paths"], total["paths"] - total["hosts"], total["n"], chance))


def score_quality(docs: DataFrame, weights: np.ndarray, *, text_col: str = "text",
                  host: Column | None = None, path: Column | None = None) -> DataFrame:
    """``docs`` with ``quality_text`` (the text's own verdict), ``quality_site`` and ``quality``, all from 0 to 1.

    ``host`` and ``path`` tell the site of a row; left out, all rows share one.
    A null text is judged as an empty one. Columns of these three names are
    replaced; all other columns and repeated rows stay as they are.
    """
    host = F.lit(None).cast("string") if host is None else host.cast("string")
    path = F.lit(None).cast("string") if path is None else path.cast("string")

    @F.pandas_udf("double")
    def verdict(texts: pd.Series) -> pd.Series:
        return pd.Series(np.clip(predict(_styles(texts), weights), LEAST_DOUBT, 1 - LEAST_DOUBT))

    text = F.coalesce(F.col(text_col), F.lit(""))
    levels, overall, host_strength, path_strength = site_levels(
        docs.select(host.alias("host"), path.alias("path"), verdict(text).alias("verdict")))
    own = [c for c in docs.columns if c not in ("quality_text", "quality_site", "quality")]
    rows = docs.select(F.struct(*own).alias("row"), host.alias("at_host"), path.alias("at_path"),
                       verdict(text).alias("quality_text"))
    # One row per path: with its size known, whole texts are not shuffled by site.
    joined = rows.join(with_known_size(levels, "site-levels"), F.col("at_host").eqNullSafe(F.col("host"))
                       & F.col("at_path").eqNullSafe(F.col("path")))

    def others(good: str, n: str, above: Column, strength: float) -> Column:
        return (F.col(good) - F.col("quality_text") + strength * above) / (F.col(n) - 1 + strength)

    site = others("good", "n", others("host_good", "host_n", F.lit(overall), host_strength), path_strength)
    odds = _logit(F.col("quality_text")) + _logit(F.col("quality_site")) - _logit(F.lit(overall))
    return joined.withColumn("quality_site", F.least(F.greatest(site, F.lit(LEAST_DOUBT)), F.lit(1 - LEAST_DOUBT))) \
        .select("row.*", "quality_text", "quality_site", (1 / (1 + F.exp(-odds))).alias("quality"))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score rows shaped like ``documents``: ``source`` is the host and its language section the path."""
    return score_quality(docs, fit_classifier(docs, labels), host=F.col("source"), path=F.col("lang"))


@corpus_job
def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    scored = judge_documents(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "source", "quality_text", "quality_site", "quality",
                         (F.col("quality") >= KEEP_FROM).alias("keep"))
