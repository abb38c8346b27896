"""Find credentials in text: known shapes, and strings that are too random to be words.

Three kinds have a known shape (``assign``: a value assigned to a name such as
password or api_key; ``access``: an AKIA access key id; ``hex``: a long run of
hexadecimal digits). A fourth, ``random``, is decided by a battery of
randomness tests on every other long unbroken string that mixes letters and
digits: its encoding (hexadecimal, base32 or base36 in either case,
base62, base64) is inferred from its characters, and three tests ask whether it could be random in that alphabet:

- chi-squared: are all characters of the alphabet equally likely?
- runs: does it switch between the lower and upper half as often as it should?
- serial correlation: does a character tell the next one?

Declaring a string ordinary means rejecting randomness. Benjamini and
Hochberg's procedure, run separately for each encoding and length class over
the whole corpus, keeps the share of real secrets among the strings so
cleared below ``max_missed``. What is not cleared is reported.

Everything runs as Spark SQL expressions inside one row; only counts per
encoding, length class and p-value bin are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.base import corpus_job, read_documents

KINDS = ("assign", "access", "hex", "random")
#: Group 1 of each pattern is the part whose length counts.
SHAPES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
CANDIDATE = r"([A-Za-z0-9+/_-]{20,}+={0,2})"
CANDIDATE_CHARS = 20
#: Share of real secrets allowed among the strings cleared as ordinary.
MAX_MISSED = 0.05
#: P-values are counted in bins of a tenth of a power of ten, up to 10^-30.
BINS_PER_POWER = 10
LAST_BIN = 300
#: Chance that two letters of ordinary text are equal; decides which lengths can be judged.
TEXT_COINCIDENCE = 0.065
CLEARING_Z = 3.0

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base32_lower": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "base36_lower": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
FOUND = "array<struct<kind:string,start:int,end:int,value:string>>"
PLACEHOLDER = "[secret]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, kind: str, least_chars: int) -> Column:
    """Leftmost non-overlapping matches whose group 1 has ``least_chars`` characters, with their places."""
    # Each match is taken together with the gap before it, so that places are running lengths.
    located = F.lit(r"(?s)\G(.*?)(" + pattern + ")")
    parts = F.arrays_zip(F.regexp_extract_all(text, located, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, located, F.lit(2)).alias("hit"),
                         F.regexp_extract_all(text, located, F.lit(3)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least_chars,
                                                F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(parts, nothing, add, lambda s: s["found"])) \
        .otherwise(F.array().cast(FOUND))


def _tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z`` (Borjesson and Sundberg's approximation)."""
    a = F.abs(z)
    upper = F.exp(-a * a / 2) / math.sqrt(2 * math.pi) / (0.661 * a + 0.339 * F.sqrt(a * a + 5.51))
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _battery(value: Column, encoding: Column) -> Column:
    """The smallest p-value of the three tests over the alphabet of ``encoding``, corrected for their number."""
    alphabet = F.element_at(F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair]), encoding)
    plain = F.translate(F.rtrim(value, F.lit("=")), "-_", "+/")
    plain = F.when(encoding == "hex", F.lower(plain)).otherwise(plain)
    n = F.length(plain).cast("double")

    def total(items: Column) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda s, x: s + x)

    def tests(codes: Column, size: Column) -> Column:
        chi = total(F.transform(F.sequence(F.lit(0), size - 1), lambda k: F.pow(
            F.size(F.filter(codes, lambda c: c == k)).cast("double"), F.lit(2.0)))) * size / n - n
        uniform = _tail((chi - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n))
        pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("x"),
                             F.slice(codes, F.lit(2), F.size(codes) - 1).alias("y"))
        upper = F.size(F.filter(codes, lambda c: c >= size / 2)).cast("double")
        expected = 2 * upper * (n - upper) / n + 1
        runs = F.size(F.filter(pairs, lambda p: (p["x"] >= size / 2) != (p["y"] >= size / 2))) + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        switching = F.when((upper > 0) & (upper < n), 2 * _tail(F.abs(runs - expected) / spread)) \
            .otherwise(F.pow(F.lit(2.0), 1 - n))
        mean = total(F.transform(codes, lambda c: c.cast("double"))) / n
        variance = total(F.transform(codes, lambda c: F.pow(c - mean, F.lit(2.0))))
        together = total(F.transform(pairs, lambda p: (p["x"] - mean) * (p["y"] - mean)))
        serial = F.when(variance > 0, 2 * _tail(F.abs(together / variance) * F.sqrt(n))).otherwise(F.lit(0.0))
        return F.least(F.lit(1.0), 3 * F.least(uniform, switching, serial))

    return _let(alphabet, lambda letters: _let(
        F.transform(F.split(plain, ""), lambda c: F.instr(letters, c) - 1), lambda codes: tests(codes, F.length(letters))))


def _shortest_judged(size: int) -> int:
    """The length from which the chi-squared test would clear ordinary text in an alphabet of ``size``."""
    gain = size * TEXT_COINCIDENCE - 1
    return max(CANDIDATE_CHARS, math.ceil(1 + CLEARING_Z * math.sqrt(2 * (size - 1)) / gain))


def _encoding(value: Column) -> Column:
    """The smallest alphabet that holds the characters and can tell ordinary text of this length.

    Ordinary words hardly ever consist of hexadecimal digits only, so these
    need no minimum; the alphabets from base36 on can judge every candidate.
    """
    base32 = F.length(value) >= _shortest_judged(32)
    return F.when(value.rlike("^[0-9a-fA-F]+$"), "hex") \
        .when(base32 & value.rlike("^[A-Z2-7]+=*$"), "base32") \
        .when(base32 & value.rlike("^[a-z2-7]+=*$"), "base32_lower") \
        .when(value.rlike("^[A-Z0-9]+=*$"), "base36").when(value.rlike("^[a-z0-9]+=*$"), "base36_lower") \
        .when(value.rlike("^[A-Za-z0-9]+=*$"), "base62").otherwise("base64")


def _judged(found: Column) -> Column:
    """Candidate spans with their test class (encoding and length class) and p-value bin."""
    def judge(span: Column) -> Column:
        value = span["value"]

        def bins(encoding: Column) -> Column:
            p = _battery(value, encoding)
            power = F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * BINS_PER_POWER)
            return F.struct(
                span["start"].alias("start"), span["end"].alias("end"),
                F.concat(encoding, F.lit(":"), F.floor(F.log2(F.length(value).cast("double")))).alias("class"),
                F.least(F.lit(LAST_BIN), power).cast("int").alias("bin"))
        return _let(_encoding(value), bins)

    usable = F.filter(found, lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    return F.transform(usable, judge)


def clearing_bins(judged: DataFrame, max_missed: float = MAX_MISSED) -> dict[str, int]:
    """Per test class the lowest p-value bin that is cleared as ordinary; ``judged`` has ``class`` and ``bin`` rows.

    There are seven encodings and at most 31 length classes, so the answer is
    small whatever the corpus.
    """
    counts = judged.groupBy("class", "bin").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("class")
    ranked = counts.select(
        "class", "bin", F.sum("n").over(whole).alias("m"),
        F.sum("n").over(whole.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
    largest = F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_POWER)
    cleared = ranked.where(F.col("m") * largest <= max_missed * F.col("upto"))
    return {r["class"]: r["bin"] for r in cleared.groupBy("class").agg(F.min("bin").alias("bin")).collect()}


def find_secrets(docs: DataFrame, *, text_col: str = "text", into: str = "secrets",
                 max_missed: float = MAX_MISSED) -> DataFrame:
    """``docs`` with a column of spans ``(kind, start, end)`` in code points, the end exclusive.

    Spans come in order of start, then kind as listed in ``KINDS``. ``random``
    spans never overlap the others. A null or empty text has no span; rows,
    repeated ones too, and other columns stay as they are, except that a
    column already named as ``into`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*[_matches(text, pattern, kind, chars) for kind, (pattern, chars) in SHAPES.items()])
    candidates = _matches(text, CANDIDATE, "random", CANDIDATE_CHARS)

    def outside(spans: Column) -> Column:
        return _judged(F.filter(candidates, lambda c: ~F.exists(
            spans, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))))

    limits = clearing_bins(docs.select(F.explode(_let(known, outside)).alias("c")).select("c.*"), max_missed)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else None

    def spans(found: Column) -> Column:
        survivors = outside(found)
        if limit is not None:
            survivors = F.filter(survivors, lambda c: c["bin"] < F.coalesce(
                F.try_element_at(limit, c["class"]), F.lit(LAST_BIN + 1)))
        numbered = F.concat(
            F.transform(found, lambda s: F.struct(
                s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("nth"),
                s["end"].alias("end"))),
            F.transform(survivors, lambda c: F.struct(
                c["start"].alias("start"), F.lit(len(KINDS)).cast("long").alias("nth"), c["end"].alias("end"))))
        return F.transform(F.array_sort(numbered), lambda s: F.struct(
            F.element_at(F.array(*map(F.lit, KINDS)), s["nth"].cast("int")).alias("kind"),
            s["start"].alias("start"), s["end"].alias("end")))

    return docs.withColumn(into, _let(known, spans))


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """``text`` with every span replaced; overlapping spans leave one placeholder."""
    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(before, F.lit(placeholder))))
                        .otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


@corpus_job
def secret_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of secrets by kind and where they are."""
    found = find_secrets(read_documents(spark, tables_dir))
    shaped = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(_listed(shaped), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
