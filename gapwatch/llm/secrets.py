"""Secrets in texts: known patterns, and strings that pass a battery of randomness tests and are unlike ordinary ones.

Everything is built from DataFrame functions. Offsets count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind of secret: its pattern, the group that is the secret, and that group's least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Strings that may be a key of an unknown format.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HEX = "0123456789abcdef"


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _before(values: Column, combine: Callable[[Column, Column], Column], rounds: int = 1, piece: int = 256) -> Column:
    """For each element, all elements before it put together by ``combine``, from zero.

    An array that grows in a fold is copied at each step, so only short pieces
    are folded; what all pieces before one come to is found in the same way.
    """
    zero = F.lit(0).cast("long")

    def fold(part: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(part, start, lambda a, x: F.struct(
            combine(a["at"], x).alias("at"), F.concat(a["out"], F.array(a["at"])).alias("out")), lambda a: a["out"])

    if not rounds:
        return fold(values, zero)

    def by_piece(all_: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / piece).cast("int")), lambda i: F.slice(all_, i * piece + 1, piece))

    def joined(pieces: Column) -> Column:
        firsts = _before(F.transform(pieces, lambda p: F.aggregate(p, zero, lambda a, x: combine(a, x))), combine, rounds - 1)
        return F.flatten(F.zip_with(pieces, firsts, fold))

    return _with(values, lambda all_: F.when(F.size(all_) > piece, _with(by_piece(all_), joined)).otherwise(fold(all_, zero)))


def _spans(text: Column, matches: Column, pattern: str, keep: Callable[[Column], Column], secret: Callable[[Column], Column], unit: Callable = F.length) -> Column:
    """Places of the matches to keep, from the lengths of all matches and the texts between them: start, end, and start of the secret part."""
    none = F.array().cast("array<struct<start:bigint,end:bigint,secret:bigint>>")
    lengths = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, m: F.struct(
        unit(gap).cast("long").alias("gap"), F.coalesce(unit(m), F.lit(0)).cast("long").alias("own"), F.coalesce(keep(m), F.lit(False)).alias("keep"),
        unit(secret(m)).cast("long").alias("secret")))

    def placed(rows: Column) -> Column:
        before = _before(F.transform(rows, lambda r: r["gap"] + r["own"]), lambda a, b: a + b)
        kept = F.filter(F.zip_with(rows, before, lambda r, at: F.struct(r["keep"], (at + r["gap"]).alias("start"), r["own"], r["secret"])), lambda r: r["keep"])
        return F.transform(kept, lambda r: F.struct(
            r["start"].alias("start"), (r["start"] + r["own"]).alias("end"), (r["start"] + r["own"] - r["secret"]).alias("secret")))

    return F.when(F.size(matches) > 0, _with(lengths, placed)).otherwise(none)


def _replaced(text: Column, spans: Column, fill: Callable[[Column, Column, Column], Column]) -> Column:
    """``text`` with ``fill(start, end, reach)`` for spans in order of start, counted in bytes; ``reach`` is the end of all spans before."""
    def rebuilt(x: Column) -> Column:
        reach = _before(F.transform(x["spans"], lambda s: s["end"]), F.greatest)
        parts = F.zip_with(x["spans"], reach, lambda s, r: F.concat(
            F.substring(x["raw"], (r + 1).cast("int"), F.greatest(s["start"] - r, F.lit(0)).cast("int")).cast("string"), fill(s["start"], s["end"], r)))
        end = F.array_max(F.transform(x["spans"], lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), F.substring(x["raw"], (end + 1).cast("int"), F.octet_length(x["raw"])).cast("string"))

    return F.when(F.size(spans) > 0, _with(F.struct(text.cast("binary").alias("raw"), spans.alias("spans")), rebuilt)).otherwise(text)


def _long_enough(kind: str) -> Callable[[Column], Column]:
    pattern, group, least = PATTERNS[kind]
    return lambda m: F.length(F.regexp_extract(m, pattern, group) if group else m) >= least


def _battery(m: Column) -> Column:
    """How far a string is from random, in standard deviations: the worst of three tests.

    The encoding is the smallest alphabet that holds the string. Tested are
    the letters' uniformity (chi-squared), the number of runs in the upper and
    lower half of the alphabet, and the correlation of neighbours.
    """
    bare = F.translate(F.rtrim(m, F.lit("=")), "-_", "+/")
    is_hex, is_32 = F.lower(bare).rlike("^[0-9a-f]+$"), bare.rlike("^[A-Z2-7]+$")
    own = F.when(is_hex, F.lower(bare)).otherwise(bare)
    alphabet = F.when(is_hex, HEX).when(is_32, BASE32).otherwise(BASE64)
    size = F.when(is_hex, 16.0).when(is_32, 32.0).otherwise(64.0)
    found = F.struct(own.alias("s"), alphabet.alias("alphabet"), size.alias("k"), F.length(own).cast("double").alias("n"))

    def tests(x: Column) -> Column:
        letters = F.split(x["s"], "")
        squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda a, c: a + F.pow(x["n"] - F.length(F.replace(x["s"], c, F.lit(""))), F.lit(2)))
        uniform = F.sqrt(F.greatest(F.lit(0.0), 2 * (x["k"] / x["n"] * squares - x["n"]))) - F.sqrt(2 * x["k"] - 3)
        values = F.transform(letters, lambda c: F.position(c, x["alphabet"]) - (x["k"] + 1) / 2)
        zero = F.struct(*(F.lit(0.0).alias(a) for a in ("last", "sum", "squares", "products", "turns", "high")), F.lit(True).alias("first"))
        total = F.aggregate(values, zero, lambda a, v: F.struct(
            v.alias("last"), (a["sum"] + v).alias("sum"), (a["squares"] + v * v).alias("squares"), (a["products"] + a["last"] * v).alias("products"),
            (a["turns"] + F.when(~a["first"] & ((a["last"] > 0) != (v > 0)), 1.0).otherwise(0.0)).alias("turns"),
            (a["high"] + F.when(v > 0, 1.0).otherwise(0.0)).alias("high"), F.lit(False).alias("first")))

        def judge(t: Column) -> Column:
            n, high = x["n"], t["high"]
            pairs = 2 * high * (n - high)
            spread = F.sqrt(F.greatest(F.lit(1e-9), pairs * (pairs - n) / (n * n * (n - 1))))
            runs = F.abs(t["turns"] - pairs / n) / spread
            mean = t["sum"] / n
            serial = F.abs(t["products"] - n * mean * mean) / F.greatest(F.lit(1e-9), t["squares"] - n * mean * mean) * F.sqrt(n)
            return F.greatest(uniform, runs, serial)

        return F.element_at(F.transform(F.array(total), judge), 1)

    return F.element_at(F.transform(F.array(found), tests), 1)


# Random keys of up to some hundred characters are within MOST_SIGMA in more than 99% of cases, but
# long ones of small letters and digits alone are not: they use half of the alphabet they are tested on.
# Ordinary strings in languages that the reference lacks reach up to about 7 bits.
MOST_SIGMA, LEAST_BITS, MOST_BITS = 4.0, 10, 200
# The fixed reference of ordinary strings: bits that each symbol costs after each other one, as
# hexadecimal digits. Symbols are a to z, any digit, anything else. Counted in 2.5 million letters of
# licenses, program code and messages in English, German, French, Spanish and Italian.
SYMBOLS, PAIRS = "abcdefghijklmnopqrstuvwxyz0123456789", (
    "a545a768597343a67343569877c54768288835a38949a4564aaa48a53a5939a24a558929a5845aaa9ac63896199a3aa78848a6685a9a8ab4"
    "67557668598463878335778688c44a87458a2aa69838a5755aaa79b4488929554a958457a456499aa8a439a919a93aa5764aa5747aaa8ad5"
    "554545599a845336854486a7a6d649661aaa898a9927a98a4aaa99b5488729595aa59648a754696a97c43886258a3aa48847a95558986ad5"
    "3498299a4aa85843a96759aa9ac5495436495a779648a943679a77d4865595797a854275a345466999c4376737885a849935a364499a57c6"
    "a9a9aaaaaaaaa888a8890aaa9ac6486527684a7755489554677a68c4595838864a8889559843598a69c3498838a33aa78947a4555a7a67d4"
    "5556366a5aa44375a34398a898b629aa19aa3aaa893aa79a78aaaaa639a729a42aa7a539a5695a78aac5583747984aa77984a8738a976974"
    "7978599a6aa85643a644898a98c339892aaa2a97896a9985396a94b6768576aa9a98998aa95989a49853454445664874545475345668779c"
)


def _surprise(m: Column) -> Column:
    """Bits by which a string is likelier as a random key than as an ordinary string.

    An ordinary string reaches b bits with a chance of at most 2 ** -b, whatever
    its length (Markov's inequality for the ratio of both likelihoods).
    """
    own = F.rtrim(m, F.lit("="))
    letter_bits = F.when(own.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 4.0).when(own.rlike("^[A-Z2-7]+$"), 5.0).otherwise(6.0)
    costs = F.split(F.lit(",".join(str(int(c, 16)) for c in PAIRS)), ",").cast("array<int>")

    def symbol(c: Column) -> Column:
        place = F.position(F.lower(c), F.lit(SYMBOLS))
        return F.struct(F.when(place == 0, 28).otherwise(F.least(place, F.lit(27))).alias("id"), (c.between("a", "z")).alias("small"))

    def step(a: Column, x: Column) -> Column:
        # Capitals are rare after small letters and as likely as not elsewhere.
        case = F.when(x["id"] > 26, 0.0).when(~a["small"], 1.0).when(x["small"], 0.2).otherwise(3.0)
        return F.struct(x["id"].alias("id"), x["small"].alias("small"), (a["bits"] + F.element_at(costs, 28 * (a["id"] - 1) + x["id"]) + case).alias("bits"))

    start = F.struct(F.lit(28).alias("id"), F.lit(False).alias("small"), F.lit(0.0).alias("bits"))
    ordinary = F.aggregate(F.transform(F.split(own, ""), symbol), start, step, lambda a: a["bits"])
    return ordinary - F.length(own) * letter_bits - 2  # 2 bits for the choice of the alphabet


def _has_letter(m: Column) -> Column:
    return m.rlike("[A-Za-z]")


def least_surprise(docs: DataFrame, false_share: float = 0.05) -> int | None:
    """The bits from which a string counts as a secret; None if no string does.

    Of all different strings that pass, at most ``false_share`` are expected to
    be ordinary ones (Benjamini-Hochberg). Repeats of a string count once. Only
    counts per bit reach the driver.
    """
    strings = docs.select(F.explode(_matches(F.col("text"), CANDIDATE)).alias("m")).where(_has_letter(F.col("m"))).distinct()
    bits = F.least(F.greatest(F.floor(_surprise(F.col("m"))), F.lit(0)), F.lit(MOST_BITS)).cast("int")
    tested = strings.select("m", bits.alias("bits"))
    passed = F.when(F.col("bits") < LEAST_BITS, 0).when(_battery(F.col("m")) < MOST_SIGMA, F.col("bits")).otherwise(0)
    counts = {r.bits: r.n for r in tested.select(passed.alias("bits")).groupBy("bits").agg(F.count(F.lit(1)).alias("n")).collect()}
    for least in range(LEAST_BITS, MOST_BITS + 1):
        if 0 < sum(counts.values()) * 2.0 ** -least <= false_share * sum(n for b, n in counts.items() if b >= least):
            return least
    return None


def _random(m: Column, least: int | None) -> Column:
    if least is None:
        return F.lit(False)
    return F.when(_has_letter(m) & (_surprise(m) >= least), _battery(m) < MOST_SIGMA).otherwise(False)


def _secret_part(kind: str) -> Callable[[Column], Column]:
    pattern, group, _ = PATTERNS[kind]
    return lambda m: F.regexp_extract(m, pattern, group) if group else m


def _with_spans(docs: DataFrame, least: int | None, unit: Callable = F.length) -> DataFrame:
    """Add ``_known``, the spans of known patterns, and ``_other``, those of random strings, as start, place of the kind, kind, end and secret.

    Random strings are looked for where no known secret is: in the text with
    blanks, as many, in place of those.
    """
    text = F.coalesce("text", F.lit(""))

    def placed(place: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["secret"].alias("secret")))

    def known(unit: Callable) -> Column:
        return F.concat(*(placed(i, kind, _spans(text, F.col(f"_{kind}"), pattern, _long_enough(kind), _secret_part(kind), unit))
                          for i, (kind, (pattern, _, _)) in enumerate(PATTERNS.items())))

    found = docs.withColumns({f"_{kind}": _matches(text, pattern) for kind, (pattern, _, _) in PATTERNS.items()})
    found = found.withColumn("_known", F.array_sort(known(F.octet_length)))
    found = found.withColumn("_rest", _replaced(text, F.col("_known"), lambda start, end, reach: F.repeat(F.lit(" "), F.greatest(end - F.greatest(start, reach), F.lit(0)).cast("int"))))
    if unit is not F.octet_length:
        found = found.withColumn("_known", known(unit))
    found = found.withColumn("_random", _matches(F.col("_rest"), CANDIDATE))
    other = _spans(F.col("_rest"), F.col("_random"), CANDIDATE, lambda m: _random(m, least), lambda m: m, unit)
    return found.withColumn("_other", placed(len(PATTERNS), "random", other)).drop(*(f"_{k}" for k in PATTERNS), "_rest", "_random")


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Add ``secrets`` to every document: spans of kind assign, access, hex or random, by start and then kind.

    Each is a struct of ``start``, ``place`` (of the kind), ``kind`` and ``end``;
    the end is exclusive. Random strings are what is left beside known patterns.
    NULL and empty texts have none; repeated rows stay, and a column that is
    already called ``secrets`` is replaced.
    """
    found = _with_spans(docs, least_surprise(docs, false_share))
    spans = F.transform(F.concat("_known", "_other"), lambda s: F.struct(*(s[c].alias(c) for c in ("start", "place", "kind", "end"))))
    return found.withColumn("secrets", F.array_sort(spans)).drop("_known", "_other")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", false_share: float = 0.05) -> DataFrame:
    """Replace the secrets that :func:`find_secrets` finds in ``text`` by ``mask``.

    Of assignments the name stays. Secrets that touch or overlap become one
    mask. Other columns and clean texts keep as they are.
    """
    found = _with_spans(docs, least_surprise(docs, false_share), F.octet_length)
    spans = F.transform(F.concat("_known", "_other"), lambda s: F.struct(s["secret"].alias("start"), s["end"].alias("end")))
    found = found.withColumn("_known", F.array_sort(spans))
    new = _replaced(F.col("text"), F.col("_known"), lambda start, end, reach: F.when((start > reach) | (reach == 0), F.lit(mask)).otherwise(F.lit("")))
    return found.withColumn("text", new).select(*docs.columns)
