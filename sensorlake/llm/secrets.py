"""Secret scans: known credential forms, and tokens that pass as random.

Three patterns find assignments (``token = "..."``), access keys and long hexadecimal
runs. A test battery looks at all other long tokens with letters. From its characters it
infers an encoding and then tests whether the token could be random text in it: a
chi-squared test of a uniform alphabet, a runs test of the kinds of characters, and a test
of serial correlation. Ordinary names fail: they prefer common letters, and keep letters
and digits apart.

Tokens that pass are reported. How strict the tests are is settled by the false discoveries
among the reports: random tokens spread evenly over all probabilities, so a surplus at low
ones is made up of ordinary names. The limit rises until that surplus is at most a
twentieth of the reports. Each encoding and class of length has a limit of its own, since
long tokens give the tests more to go by than short ones.

Everything is a Spark SQL expression over the rows in place: no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
#: Whole runs of 20 characters or more with a letter.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}"
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,kind:int,stop:int>>"
#: Share of ordinary names among the reported tokens.
FALSE_DISCOVERIES = 0.05
#: Below this probability a token is never reported.
LEAST_RANDOM = 0.001
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Texts that an encoding can give, and its alphabet; the last one holds the rest.
ENCODINGS = [
    ("^[0-9a-f]+$", DIGITS + "abcdef"), ("^[0-9A-F]+$", DIGITS + "ABCDEF"), ("^[a-z]+$", LOWER), ("^[A-Z]+$", UPPER),
    ("^[A-Z2-7]+$", UPPER + "234567"), ("^[0-9a-z]+$", DIGITS + LOWER), ("^[0-9A-Z]+$", DIGITS + UPPER), ("^[A-Za-z]+$", UPPER + LOWER),
    ("^[0-9A-Za-z]+$", DIGITS + UPPER + LOWER), ("", UPPER + LOWER + DIGITS + "+/"),
]
#: Letters that make up most of the text in languages with the Latin alphabet.
COMMON_LETTERS = "aeiounrstlhd"
#: Matches that are placed together; the lists of these blocks are joined at the end.
BLOCK = 200


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _found(text: Column, pattern: str, kind: int, valid) -> Column:
    """Spans of the matches of a pattern, in code points; ``valid`` filters the matched texts.

    The texts between the matches and the matches themselves add up to the positions.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.zip_with(between, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]
        end = begin + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("stop"))
        return F.struct(end.alias("at"), F.when(pair["hit"].isNotNull() & valid(pair["hit"]), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return _bound(F.aggregate(block, start, add), lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["blocks"], F.array(new["spans"])).alias("blocks")))

    blocks = _bound(pairs, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda k: F.slice(p, k, F.lit(BLOCK))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    return F.when(text.rlike(pattern), F.aggregate(blocks, start, add_block, lambda done: F.flatten(done["blocks"]))).otherwise(
        F.array().cast(SPANS))


def _by_encoding(token: Column, value: Callable[[str], Column]) -> Column:
    """``value`` of the smallest alphabet that holds the token."""
    bare = _bare(token)
    out = F.when(bare.rlike(ENCODINGS[0][0]), value(ENCODINGS[0][1]))
    for pattern, alphabet in ENCODINGS[1:-1]:
        out = out.when(bare.rlike(pattern), value(alphabet))
    return out.otherwise(value(ENCODINGS[-1][1]))


def _bare(token: Column) -> Column:
    return F.translate(F.rtrim(token, F.lit("=")), "-_", "+/")


def _randomness(token: Column) -> Column:
    """Probability that random text in the inferred encoding looks as uneven as this token."""
    bare = _bare(token)
    # Characters are counted in cells large enough for the test: common and other letters of either case, and the rest.
    common, other = COMMON_LETTERS, "".join(c for c in LOWER if c not in COMMON_LETTERS)
    cells = [common, other, common.upper(), other.upper(), DIGITS + "+/"]

    def of(characters: str) -> Column:
        return F.length(bare) - F.length(F.translate(bare, characters, ""))

    row = F.struct(
        _by_encoding(token, F.lit).alias("alphabet"), F.split(bare, "").alias("chars"), F.length(bare).cast("double").alias("n"),
        F.array(*(of(c).cast("double") for c in cells)).alias("seen"),
        _by_encoding(token, lambda a: F.array(*(F.lit(sum(c in a for c in cell) / len(a)) for cell in cells))).alias("share"),
        F.array(*(of(k).cast("double") for k in (LOWER, UPPER, DIGITS, "+/"))).alias("kinds"),
        F.regexp_count(bare, F.lit("[a-z]+|[A-Z]+|[0-9]+|[+/]+")).cast("double").alias("runs"))
    total = lambda items: F.aggregate(items, F.lit(0.0), lambda a, b: a + b)

    def tested(x: Column) -> Column:
        n, size = x["n"], F.length(x["alphabet"]).cast("double")
        uneven = total(F.zip_with(x["seen"], x["share"], lambda seen, share: F.when(share > 0, F.pow(seen - n * share, F.lit(2.0)) / (n * share))
                                  .otherwise(0.0)))
        cells = total(F.transform(x["share"], lambda share: (share > 0).cast("double"))) - 1
        squares, cubes = (total(F.transform(x["kinds"], power)) for power in (lambda k: k * k, lambda k: k * k * k))
        expected = (n * (n + 1) - squares) / n
        spread = (squares * (squares + n * (n + 1)) - 2 * n * cubes - n * n * n) / (n * n * (n - 1))
        mixed = spread > 1e-9
        runs = F.when(mixed, F.pow(x["runs"] - expected, F.lit(2.0)) / spread).otherwise(0.0)
        middle, variance = (size + 1) / 2, (size * size - 1) / 12
        values = F.transform(x["chars"], lambda c: F.instr(x["alphabet"], c) - middle)
        serial = _bound(values, lambda v: total(F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: a * b)))
        # The sum is read as chi-squared by the cube-root and logistic approximations.
        free = cells + mixed.cast("double") + 1
        score = uneven + runs + F.pow(serial / variance, F.lit(2.0)) / (n - 1)
        z = (F.pow(score / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))

    return _bound(row, tested)


def _group(token: Column) -> Column:
    """The token's encoding and class of length, as one number."""
    places = {alphabet: 100 * k for k, (_, alphabet) in enumerate(ENCODINGS)}
    length = F.least(F.floor(F.log2(F.length(token) / 20.0) * 2), F.lit(12)).cast("int")
    return _by_encoding(token, lambda alphabet: F.lit(places[alphabet])) + length


def limit_of(counted: list[tuple[float, int]]) -> float:
    """The probability above which tokens are reported, from pairs of a probability and how many
    tokens have it: the lowest one at which ordinary names are no more than FALSE_DISCOVERIES of
    the reports, beyond what chance explains."""
    random = 2 * sum(n for p, n in counted if p > 0.5)
    limit, reported = 0.5, sum(n for p, n in counted if p > 0.5)
    for p, n in sorted(((p, n) for p, n in counted if LEAST_RANDOM < p <= 0.5), reverse=True):
        reported += n
        if reported - (1 - p) * random <= FALSE_DISCOVERIES * reported + reported ** 0.5:
            limit = p * 0.999
    return limit


def random_limits(texts: DataFrame) -> dict[int, float]:
    """For each group of tokens (by encoding and length), the probability above which tokens are reported.

    Probabilities are counted in steps of a twentieth of a power of ten, so the table
    stays small for any corpus.
    """
    tokens = (texts.where(F.col("text").rlike(TOKEN))
              .select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("token"))
              .select(_group(F.col("token")).alias("group"),
                      F.floor(-20 * F.log10(F.greatest(_randomness(F.col("token")), F.lit(LEAST_RANDOM / 2)))).alias("step")))
    steps: dict[int, list[tuple[float, int]]] = {}
    for group, step, n in tokens.groupBy("group", "step").count().collect():
        steps.setdefault(group, []).append((10 ** (-(step + 1) / 20), n))
    return {group: limit_of(counted) for group, counted in steps.items()}


def _scan(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """row (a struct of the columns to keep), text and spans."""
    texts = docs.select(F.struct(*keep).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    limits, text = random_limits(texts), F.col("text")
    by_group = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else None

    def random(hit: Column) -> Column:
        limit = F.coalesce(by_group[_group(hit)], F.lit(1.0)) if limits else F.lit(1.0)
        return _randomness(hit) > limit

    known = F.concat(
        _found(text, ASSIGN, 0, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 1)) >= 6),
        _found(text, ACCESS, 1, lambda hit: F.length(hit) >= 20),
        _found(text, HEX, 2, lambda hit: F.lit(True)))
    return (texts.select("row", "text", known.alias("known"), _found(text, TOKEN, 3, random).alias("other"))
            .select("row", "text", F.array_sort(F.concat("known", F.filter("other", lambda s: ~F.exists(
                "known", lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"]))))).alias("spans")))


def scan_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns to keep, text and spans (start, kind, stop) of the secrets in each whole text.

    Positions count code points; stop is exclusive and kind is an index into KINDS.
    Spans are sorted by start and kind, and may overlap between the first three
    kinds; random tokens inside such spans are not listed again. A null text counts
    as empty. An assigned value needs 6 characters and an access key 20.
    """
    return _scan(docs, keep).select("row.*", "text", "spans")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns to keep and text, with each secret (overlapping ones as one) replaced by a mark."""
    text, spans = F.col("text"), F.col("spans")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        fresh = F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark)))
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"),
                        F.when((span["start"] >= done["at"]), fresh).otherwise(done["parts"]).alias("parts"))

    rest = F.aggregate(spans, start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return _scan(docs, keep).select("row", F.when(F.size(spans) > 0, rest).otherwise(text).alias("text")).select("row.*", "text")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by known form, a digest of those, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "spans")
    # A second parameter of the function would be an element's place in the list.
    of_kind = lambda k: F.filter("spans", lambda s: s["kind"] == k)
    count = [F.size(of_kind(k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *count, F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
