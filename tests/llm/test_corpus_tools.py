"""Corpus tools against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import (
    embeddings,
    language,
    packing,
    quality,
    secret_scan,
    sentencepiece_codec,
    simhash,
    token_files,
    toxicity,
    winnowing,
)

RNG = np.random.default_rng(7)
WORDS = ["river", "stone", "lantern", "market", "window", "autumn", "letter", "garden", "silver", "morning"]


def prose(n, words=WORDS):
    return " ".join(RNG.choice(words, n))


ODD_TEXTS = [None, "", " ", "one", "a  b\n c ", "日本語 テキスト 🎉", "▁ mark\x00", prose(9000), prose(40), "same text", "same text"]
SCHEMA = "text string, doc_id long, ids string, fingerprint double"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts under ids with gaps, beside columns whose names clash with those of results."""
    rows = [(t, 3 * i, "x", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(name, end):
    t = Tokenizer.from_file(tokenizer(name))
    t.encode_special_tokens = True
    return {3 * i: [*t.encode(x or "", add_special_tokens=False).ids, end] for i, x in enumerate(ODD_TEXTS)}


def test_packing_covers_every_token_once(odd, nothing):
    want = expected_ids("byte_bpe_50k.json", 1)
    rows = packing.pack_documents(odd, tokenizer("byte_bpe_50k.json"), end_id=1).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.CAPACITY
    assert packing.pack_documents(nothing, tokenizer("byte_bpe_50k.json"), end_id=1).count() == 0


def test_best_filling_is_the_closest_subset_sum():
    for _ in range(200):
        items = RNG.integers(1, 30, RNG.integers(1, 8)).tolist()
        room = int(RNG.integers(0, 60))
        sums = {sum(c) for n in range(len(items) + 1) for c in combinations(items, n)}
        total, used = packing.best_filling({x: items.count(x) for x in items}, room)
        assert total == max(s for s in sums if s <= room) == sum(k * n for k, n in used.items())
        assert all(n <= items.count(k) for k, n in used.items())


def test_places_are_whole_and_nearly_unpadded():
    for lengths in (RNG.integers(1, 5000, 400), np.full(300, 1500), np.array([1])):
        rows = packing.place_pieces(lengths.astype(np.int64))
        assert (rows[:, 0] == np.concatenate([[0], np.cumsum(rows[:, 1])])[:-1]).all()
        assert rows[:, 1].sum() == lengths.sum()
        fill = np.bincount(rows[:, 2], weights=rows[:, 1]).astype(int)
        padding = sum(packing.CAPACITY - f for f in fill if f & (f - 1))
        assert padding <= packing.MAX_SLACK * len(fill)


def test_token_files_round_trip(spark, odd, nothing, workdir):
    want = expected_ids("word_bpe_49k.json", 2)
    path = workdir + "/files"
    token_files.write_token_files(odd, path, tokenizer("word_bpe_49k.json"), end_id=2)
    rows = sorted(token_files.read_token_documents(spark, path).collect(), key=lambda r: r.doc_id)
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == want
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    flat = [i for k in sorted(want) for i in want[k]]
    assert token_files.read_token_range(spark, path, 5, 3000).tolist() == flat[5:3005]
    token_files.write_token_files(nothing, workdir + "/none", tokenizer("word_bpe_49k.json"), end_id=2)
    assert token_files.read_token_documents(spark, workdir + "/none").count() == 0


@pytest.mark.parametrize("width", [1, 3, 8, 13, 16, 17, 32])
def test_bit_packing_random_access(width):
    ids = RNG.integers(0, 1 << width, 1001, dtype=np.uint64).astype(np.uint32)
    payload = token_files.pack_ids(ids, width)
    assert len(payload) == -(-1001 * width // 8)
    assert (token_files.unpack_ids(payload, width, 0, 1001) == ids).all()
    assert (token_files.unpack_ids(payload, width, 333, 77) == ids[333:410]).all()


def test_sentencepiece_agrees_with_the_library(odd, nothing):
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentencepiece_codec.encode_documents(odd, path)
    got = encoded.select("doc_id", "ids", "text_crc32", sentencepiece_codec.decoded_text(encoded, path).alias("text")).collect()
    assert len(got) == len(ODD_TEXTS)
    for r in got:
        text = ODD_TEXTS[r.doc_id // 3] or ""
        assert r.ids == library.encode(text) and r.text == text.replace("▁", " ")
        assert r.text_crc32 == zlib.crc32(r.text.encode())
    assert sentencepiece_codec.encode_documents(nothing, path).count() == 0


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints_and_links(spark, odd, nothing):
    rows = simhash.near_duplicates(odd).collect()
    prints = {r.doc_id: r.fingerprint % (1 << 64) for r in rows}
    assert prints == {3 * i: slow_simhash(t) for i, t in enumerate(ODD_TEXTS)}
    group = {r.doc_id: r.component_id for r in rows}
    assert group[3] == group[6] == 0 and group[30] == 27
    assert simhash.near_duplicates(nothing).count() == 0
    base = int(RNG.integers(0, 1 << 62))
    values = {base} | {base ^ sum(1 << int(b) for b in RNG.choice(64, n, replace=False)) for n in (1, 1, 2, 2, 3, 4) * 20}
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    want = {(i, j) for i, j in combinations(range(len(values)), 2) if bin((values[i] ^ values[j]) % (1 << 64)).count("1") <= 2}
    assert {tuple(r) for r in simhash.fingerprint_links(frame).collect()} == want


def test_secrets_match_the_plain_patterns(spark, nothing):
    # Made-up credentials for the test.
    random_key = "q7" + hashlib.sha256(b"made up").hexdigest().upper()[:10] + "zR4kPw9XhT2mVb8LdY5sNc3GfJ6u"
    texts = ["🎉 Password = 'hunter2hunter2' AKIAABCDEFGHIJKLMN x", "token=secret: abcdefghijklmnop", None, "",
             "api_key:abcdefghijkl deadbeefdeadbeef00 AKIASHORT", f"see {random_key} here", "x" * 5000 + " secret=short"]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, secrets string")
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = secret_scan.find_secrets(frame)
    rows = found.withColumn("clean", secret_scan.redact(F.col("text"), F.col("secrets"))).collect()
    for r in rows:
        text = r.text or ""
        want = [("assign", *m.span()) for m in assign.finditer(text.replace("Password", "password")) if len(m[2]) >= 12]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [tuple(s) for s in r.secrets if s.kind != "random"] == \
            sorted(want, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))
    assert "hunter2" not in rows[0].clean and rows[0].clean.startswith("🎉 [secret]")
    assert rows[2].clean is None and rows[6].clean == texts[6]
    assert secret_scan.find_secrets(nothing).count() == 0


def test_hexadecimal_keys_in_capitals_are_secrets(spark):
    # Keys made up for the test.
    keys = [hashlib.sha256(b"made up %d" % i).hexdigest().upper()[:n] for i in range(20) for n in (20, 32, 40, 64)]
    frame = spark.createDataFrame([(f"see {k} here",) for k in keys], "text string").coalesce(1)
    found = secret_scan.find_secrets(frame).where(F.size("secrets") > 0).count()
    assert found >= 0.9 * len(keys)


def test_keys_of_small_letters_and_digits_are_secrets_beside_ordinary_strings(spark):
    # Keys made up for the test, among as many run-together words.
    rng = np.random.default_rng(5)
    keys = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), n)) for n in (40, 64) for _ in range(60)]
    plain = [("".join(rng.choice(WORDS, 12)))[:len(k) - 2] + "24" for k in keys]
    frame = spark.createDataFrame([(f"see {k} here", i < len(keys)) for i, k in enumerate(keys + plain)],
                                  "text string, is_key boolean").coalesce(1)
    found = secret_scan.find_secrets(frame).where(F.size("secrets") > 0).groupBy("is_key").count().collect()
    counts = {r["is_key"]: r["count"] for r in found}
    assert counts[True] >= 0.9 * len(keys) and counts.get(False, 0) <= 0.1 * len(plain)


def test_winnowing_finds_shared_passages_and_edits(odd, nothing):
    shared = prose(12)
    a, b = winnowing.winnow(prose(50) + shared + prose(50)), winnowing.winnow(prose(30) + shared)
    assert set(a[0].tolist()) & set(b[0].tolist())
    order = sorted(range(len(ODD_TEXTS)), reverse=True)
    rows = {r.doc_id: r for r in winnowing.compare_with_next(odd).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        text, other = ODD_TEXTS[i] or "", ODD_TEXTS[following] or ""
        cut = len(text) // 2
        edited = text[:len(text) - cut] + other[:cut]
        assert rows[3 * i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[27].fingerprint == rows[30].fingerprint and rows[30].near_next == 1.0
    assert winnowing.compare_with_next(nothing).count() == 0


def test_vectors_against_brute_force(spark):
    near = [RNG.standard_normal(16) for _ in range(40)]
    vectors = [v + RNG.standard_normal(16) * 0.05 for v in near for _ in range(5)] + [near[0]] * 3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd_rows = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<double>").repartition(4)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in embeddings.link_vectors(frame).collect()}
    assert len(got) == len(vectors) + 6
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in odd_rows)
    assert all(got[i].n_links <= n for i, n in enumerate(true))
    assert sum(got[i].n_links for i in range(len(vectors))) >= 0.9 * true.sum()
    assert embeddings.link_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("dim", [3, 64])
def test_barely_similar_vectors_meet_in_the_tables_of_millions(dim):
    rng = np.random.default_rng(3)
    first, aside = rng.standard_normal((2, 4000, dim))
    first /= np.linalg.norm(first, axis=1)[:, None]
    aside -= (first * aside).sum(axis=1)[:, None] * first
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    second = 0.9 * first + np.sqrt(1 - 0.9 ** 2) * aside
    tables = embeddings.learn_tables(first[:2000], 10_000_000)
    met = embeddings._keys(first[2000:], tables) == embeddings._keys(second[2000:], tables)
    assert met.any(axis=1).mean() >= 0.955


def test_language_by_held_out_texts(spark):
    tongues = {"xa": ["bralo", "kenti", "osmar", "dulfin", "areko"], "xb": ["shweg", "thorlin", "yrmouth", "wyndle", "ghast"]}
    rows = [(i, prose(60, tongues[t]), t) for i, t in enumerate(["xa", "xb"] * 30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language.fit_dictionaries(frame.where("doc_id < 30"))
    got = language.identify_languages(frame.where("doc_id >= 30"), known).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] and 0 <= r.score <= 1 for r in got)
    blank = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify_languages(blank, known).collect()} == {"und"}
    assert language.identify_languages(blank, {}).count() == 3


def test_toxicity_chain_on_unseen_documents(spark):
    # "grumblo..." stands for an insult that takes many forms.
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        text = prose(30) + (f" grumblo{'abcdefgh'[i // 4 % 8]} " if bad else " ") + prose(20)
        rows.append((i, text, 0, int(bad)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, junk int, toxic int")
    labels = frame.select("doc_id", "junk", "toxic")
    chain = toxicity.fit_chain(frame.select("doc_id", "text"), labels.where("doc_id < 300"), ["junk", "toxic"])
    p = chain.probabilities([r[1] for r in rows[300:]] + [None, ""])[:, 1]
    assert ((p[:100] >= 0.5) == np.array([r[3] == 1 for r in rows[300:]])).mean() > 0.97 and (p[100:] < 0.5).all()
    empty = toxicity.fit_chain(frame.limit(0), labels.limit(0), ["junk", "toxic"])
    assert empty.probabilities(["anything"]).shape == (1, 2)


def test_quality_leans_on_the_site(spark):
    rows = []
    for i in range(300):
        junk = i % 3 == 0
        text = " ".join(w + "&&&" for w in prose(40).split()) if junk else prose(40)
        rows.append((i, text, "bad" if junk else "good", int(not junk)))
    rows += [(900, None, None, None), (901, "", "good", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, host string, quality int")
    weights = quality.fit_classifier(frame, frame.select("doc_id", "quality").dropna())
    got = {r.doc_id: r for r in quality.score_quality(frame.drop("quality"), weights, host=F.col("host")).collect()}
    assert len(got) == 302 and all((got[i].quality >= 0.5) == (i % 3 != 0) for i in range(300))
    assert got[0].quality_site < 0.3 < 0.7 < got[1].quality_site
    assert quality.score_quality(frame.limit(0), weights).count() == 0


def test_checksums_are_those_of_little_endian_ids(odd):
    r = packing.pack_documents(odd, tokenizer("byte_bpe_50k.json"), end_id=1) \
        .select("ids", F.crc32("ids").alias("crc")).first()
    assert r.crc == zlib.crc32(bytes(r.ids))
