"""Each stage of the corpus pipeline on rows made up for the tests, odd ones included."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river ran past old stone houses while children carried bread to their neighbours every morning".split()
RNG = np.random.default_rng(3)
STAGES = dict(corpus_pipeline.STAGES)


def _prose(words=60):
    return ". ".join(" ".join(RNG.choice(WORDS, 12)).capitalize() for _ in range(words // 12)) + "."


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "site.example", None if t is None else len(t)) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A labels table: ids up to 99 are good, from 100 junk, from 200 toxic."""
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(n, 1, 0) for n in range(100)] + [(n, 0, 0) for n in range(100, 200)] + [(n, 1, 1) for n in range(200, 260)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus():
    junk = [(n, "$$$ !!! || 77 || buy || 77 $$$ " * 8) for n in range(100, 200)]
    toxic = [(n, _prose(24) + " you stupid worthless idiot") for n in range(200, 260)]
    return [(n, _prose()) for n in range(100)] + junk + toxic


def test_quality_drops_junk_only(spark, tables, corpus):
    left = {r.doc_id for r in STAGES["quality"](spark, _docs(spark, corpus), tables).collect()}
    assert not left & set(range(100, 200)) and len(left & set(range(100))) >= 95


def test_toxicity_drops_toxic_only(spark, tables, corpus):
    left = {r.doc_id for r in STAGES["toxicity"](spark, _docs(spark, corpus), tables).collect()}
    assert len(left & set(range(200, 260))) <= 3 and len(left & set(range(100))) >= 97


def test_one_row_of_each_group_stays(spark, tables):
    same, other = _prose(), _prose()
    rows = [(5, same), (3, same), (9, same), (3, same), (9, other), (7, _prose()), (7, _prose()), (None, other),
            (None, _prose()), (None, None), (11, "")]
    left = STAGES["near_duplicates"](spark, _docs(spark, rows), tables).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:9]) for r in left) == sorted(
        [(3, same[:9]), (9, other[:9]), (7, rows[5][1][:9]), (7, rows[6][1][:9]), (0, rows[8][1][:9]), (11, "")])


def test_secrets_are_replaced(spark, tables):
    key = "q7Zr2LmX9vKc4TbN8sWd"  # a made-up credential
    rows = [(1, f"password = {key} and more"), (2, "nothing here"), (2, "nothing here"), (None, None)]
    left = {(r.doc_id, r.text) for r in STAGES["secrets"](spark, _docs(spark, rows), tables).collect()}
    assert (2, "nothing here") in left and not any(t and key in t for _, t in left)


def test_packing_covers_every_document(spark, tables):
    rows = [(1, _prose()), (None, "one"), (None, None), (4, ""), (4, "")]
    pieces = STAGES["packing"](spark, _docs(spark, rows), tables).collect()
    whole = [p for p in pieces if p.start == 0]
    assert sorted(p.doc_id or 0 for p in whole) == [0, 0, 1, 4, 4]
    assert sum(p.doc_tokens for p in whole) == sum(p.length for p in pieces)


@pytest.mark.parametrize("name", list(STAGES))
def test_an_empty_table_stays_empty(spark, tables, name):
    assert STAGES[name](spark, _docs(spark, [(1, "x")]).limit(0), tables).count() == 0
