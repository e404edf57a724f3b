"""Secrets in texts: known shapes, and other tokens that are too random to be language.

Everything is a Spark expression. Shapes are found by patterns. Any other long token passes a battery of
randomness tests for the alphabet of its encoding; those that pass are kept as far as the expected share
of ordinary words among them stays small, judged among tokens of like length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Known shapes by kind: the pattern, the group whose length counts, and its least length.
SHAPES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Encodings from the narrowest: what a token is made of, and how many symbols there are.
ENCODINGS = {r"^[0-9]+$": 10, r"^([0-9a-f]+|[0-9A-F]+)$": 16, r"^[A-Z2-7]+=*$": 32, r"^([a-z0-9]+|[A-Z0-9]+)$": 36, r"^[A-Za-z0-9]+$": 62}
#: Standard deviations from a random token at which a test fails.
MOST_DEVIATION = 3.0
#: Expected share of ordinary tokens among those reported.
FALSE_DISCOVERIES = 0.01
#: How often ordinary text uses each symbol of a class. The remaining lower-case letters are rarer.
ORDINARY = {"etaoinshrdlu": 0.068, "bcfgjkmpqvwxyz": 0.0115, "ABCDEFGHIJKLMNOPQRSTUVWXYZ": 0.0007, "0123456789+/_=-": 0.0004}
_MOST_EVIDENCE = 40


def _spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches as ``(start, end, value)`` in code points, found from the lengths of what lies between them."""
    regex = F.lit(pattern)
    values = F.regexp_extract_all(text, regex, F.lit(group))
    matches = F.regexp_extract_all(text, regex, F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        long_enough = F.coalesce(F.char_length(part["value"]) >= max(least, 1), F.lit(False))
        return F.struct(end.alias("at"), F.when(long_enough, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(F.regexp_like(text, regex), found).otherwise(none)


def _named(kind: str, rank: int) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind"))


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def _count_of(token: Column, symbols: str) -> Column:
    return F.char_length(token) - F.char_length(F.translate(token, symbols, ""))


def looks_random(token: Column) -> Column:
    """Whether a token passes three tests for evenly and independently drawn symbols of its encoding.

    They are the chi-squared test of even use, the runs test of digits among other symbols, and the
    correlation of neighbouring symbols.
    """
    n = F.char_length(token).cast("double")
    alphabet = reduce(lambda other, e: F.when(token.rlike(e[0]), e[1]).otherwise(other), reversed(ENCODINGS.items()), F.lit(64)).cast("double")
    symbols = F.split(token, "")
    squares = F.aggregate(
        F.array_distinct(symbols), F.lit(0.0), lambda total, c: total + F.pow(n - F.char_length(F.replace(token, c, F.lit(""))), F.lit(2.0))
    )
    freedom = alphabet - 1
    uneven = (F.pow((squares * alphabet / n - n) / freedom, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))

    digits = _count_of(token, "0123456789").cast("double")
    runs = F.regexp_count(token, F.lit("[0-9]+")) + F.regexp_count(token, F.lit("[^0-9]+"))
    expected = 2 * digits * (n - digits) / n + 1
    clustered = _ratio(runs - expected, F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.0))))

    codes = F.transform(symbols, lambda c: F.ascii(c).cast("double"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    mean = total(codes) / n
    products = F.zip_with(codes, F.slice(codes, 2, F.size(codes)), lambda a, b: F.coalesce((a - mean) * (b - mean), F.lit(0.0)))
    spread = total(F.transform(codes, lambda c: F.pow(c - mean, F.lit(2.0))))
    correlated = _ratio(total(products), spread) * F.sqrt(n)
    return (uneven < MOST_DEVIATION) & (F.abs(clustered) < MOST_DEVIATION) & (F.abs(correlated) < MOST_DEVIATION) & (spread > 0)


def evidence_against_language(token: Column) -> Column:
    """Tenfolds by which even drawing explains a token better than ordinary text does, from 0 up.

    Ordinary text exceeds k with a chance of at most 10^-k, whatever the token's length.
    """
    alphabet = reduce(lambda other, e: F.when(token.rlike(e[0]), e[1]).otherwise(other), reversed(ENCODINGS.items()), F.lit(64))
    ordinary = sum(_count_of(token, symbols) * F.log10(F.lit(share)) for symbols, share in ORDINARY.items())
    return F.least(F.greatest(F.floor(-F.char_length(token) * F.log10(alphabet.cast("double")) - ordinary), F.lit(0)), F.lit(_MOST_EVIDENCE))


def _least_evidence(tokens: DataFrame) -> dict[int, int]:
    """For each length class the evidence from which few enough reported tokens are expected to be ordinary."""
    counts = tokens.groupBy("size", "evidence").agg(F.count("*").alias("all"), F.count_if("random").alias("random"))
    above = Window.partitionBy("size").orderBy(F.desc("evidence"))
    expected = F.sum("all").over(Window.partitionBy("size")) * F.pow(F.lit(10.0), -F.col("evidence"))
    ranked = counts.withColumn("few", expected <= FALSE_DISCOVERIES * F.sum("random").over(above))
    return {r["size"]: r["least"] for r in ranked.where("few").groupBy("size").agg(F.min("evidence").alias("least")).collect()}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Find secrets in whole texts: ``(id_col, *keep, spans)``.

    ``spans`` holds ``(start, rank, end, kind)`` in code points, ordered by start and then by kind: those
    of ``SHAPES`` first, then ``random`` for other tokens that pass the tests. A random token that
    overlaps a known shape is not reported again. A null or empty text has no spans; repeated rows get
    equal results, other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.select(id_col, *keep, *[_spans(text, *shape).alias(f"_{kind}") for kind, shape in SHAPES.items()], _spans(text, TOKEN).alias("_tokens"))
    shapes = F.concat(*[F.transform(f"_{kind}", _named(kind, rank)) for rank, kind in enumerate(SHAPES)])
    apart = F.filter("_tokens", lambda t: ~F.exists("_shapes", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    tested = F.transform(
        apart,
        lambda t: F.struct(
            t["start"],
            t["end"],
            F.floor(F.log2(F.char_length(t["value"]))).cast("int").alias("size"),
            evidence_against_language(t["value"]).cast("int").alias("evidence"),
            looks_random(t["value"]).alias("random"),
        ),
    )
    found = found.withColumn("_shapes", shapes).select(id_col, *keep, "_shapes", tested.alias("_tokens")).checkpoint()
    least = _least_evidence(found.select(F.inline("_tokens")))
    enough = lambda t: reduce(lambda met, e: met | ((t["size"] == e[0]) & (t["evidence"] >= e[1])), least.items(), F.lit(False))
    random = F.transform(F.filter("_tokens", lambda t: t["random"] & enough(t)), _named("random", len(SHAPES)))
    return found.select(id_col, *keep, F.array_sort(F.concat("_shapes", random)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret replaced by ``mark``; overlapping ones count as one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(a: Column, s: Column) -> Column:
        before = F.concat(a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))
        return F.struct(F.when(s["start"] >= a["at"], before).otherwise(a["done"]).alias("done"), F.greatest(a["at"], s["end"]).alias("at"))

    rest = lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
