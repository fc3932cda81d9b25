"""Secrets in texts: known shapes, and strings that look random.

Strings of letters and digits that fit an encoding (hexadecimal, capitals or
small letters with digits, or base 64) go through a battery of randomness
tests: a chi-squared test of how evenly they use the encoding's alphabet, a
runs test and a test of serial correlation. Ordinary names and paths fail it.
Each string gets the probability that a random one does as badly; which
strings are dismissed as ordinary is decided per encoding and length class by
the Benjamini-Hochberg rule, so that at most a chosen share of the dismissed
ones are really random. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.session import ensure_checkpoint_dir

#: Kind, pattern, group that must have a least length, and that length.
KNOWN_SHAPES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Strings of 20 characters or more with a digit and a letter among them.
RANDOM_KIND = "random"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
#: Alphabets by encoding; each is cut into bins of equal size for the tests.
ENCODINGS = {
    "hex": ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 8),
    "upper": ("^[0-9A-Z]+$", "0123456789abcdefghijklmnopqrstuvwxyz", 6),
    "lower": ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz", 6),
    "base64": (".", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_", 8),
}
#: Upper ends of the length classes; longer strings form the last one.
LENGTH_CLASSES = (24, 32, 48, 64, 128)
#: Steps per unit of the natural logarithm in which probabilities are ranked.
STEPS = 16


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Array of (start, end, kind, found) for a pattern's matches, left to right, in code points.

    A match counts if ``group`` has at least ``least`` characters.
    """
    none = F.expr("cast(array() as array<struct<start:int,end:int,kind:string,found:string>>)")
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),  # one more than matches
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["before"])
        end = begin + F.length(match["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), match["found"].alias("found"))
        kept = F.when(F.length(match["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    every = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), every).otherwise(none)


def _tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (logistic approximation)."""
    bounded = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.07056 * bounded * bounded * bounded))


def randomness(found: Column, encoding: str) -> Column:
    """Probability that a random string of the encoding does as badly in the worst of the three tests."""
    _, alphabet, bins = ENCODINGS[encoding]
    value = found if encoding == "base64" else F.lower(found)
    places = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(alphabet)).cast("double"))
    # An aggregate over one element evaluates the places once for all tests.
    return F.aggregate(F.array(places), F.lit(1.0), lambda _, x: _battery(x, len(alphabet), bins))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _battery(x: Column, size: int, bins: int) -> Column:
    """The three tests on the places, from 1 to ``size``, of a string's characters in its alphabet."""
    n, middle, free = F.size(x).cast("double"), (size + 1) / 2, bins - 1
    # Chi-squared over the bins, turned into a normal value by the cube-root rule.
    edges = [size * k // bins for k in range(bins + 1)]
    chi2 = F.lit(0.0)
    for low, high in zip(edges, edges[1:]):
        expected = n * (high - low) / size
        off = F.size(F.filter(x, lambda p: (p > low) & (p <= high))) - expected
        chi2 = chi2 + off * off / expected
    chi_z = (F.cbrt(chi2 / free) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5
    # Runs of characters from the same half of the alphabet.
    earlier, later = F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x))
    changes = _total(F.zip_with(earlier, later, lambda a, b: ((a > middle) != (b > middle)).cast("double")))
    upper = F.size(F.filter(x, lambda p: p > middle)) / n
    spread = F.greatest(2 * upper * (1 - upper), F.lit(0.01))
    runs_z = F.abs(changes - (n - 1) * spread) / F.sqrt((n - 1) * spread * (1 - spread))
    # Correlation of each character's place in the alphabet with the next one's.
    products = _total(F.zip_with(earlier, later, lambda a, b: (a - middle) * (b - middle)))
    serial_z = F.abs(products) / ((size * size - 1) / 12 * F.sqrt(n - 1))
    return F.least(F.lit(1.0), 3 * F.least(_tail(chi_z), 2 * _tail(runs_z), 2 * _tail(serial_z)))


def _scored(candidates: Column) -> Column:
    """Each candidate span with its test class and the rank step of its probability."""

    def score(span: Column) -> Column:
        encoding, chance = F.lit("base64"), randomness(span["found"], "base64")
        for name in ("lower", "upper", "hex"):
            fits = span["found"].rlike(ENCODINGS[name][0])
            encoding, chance = F.when(fits, F.lit(name)).otherwise(encoding), F.when(fits, randomness(span["found"], name)).otherwise(chance)
        length = F.lit(len(LENGTH_CLASSES))
        for k, longest in reversed([*enumerate(LENGTH_CLASSES)]):
            length = F.when(F.length(span["found"]) <= longest, F.lit(k)).otherwise(length)
        step = F.floor(-F.log(F.greatest(chance, F.lit(1e-12))) * STEPS).cast("int")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), F.concat_ws(":", encoding, length).alias("test"), step.alias("step"))

    return F.transform(candidates, score)


def dismissal_steps(candidates: DataFrame, false_dismissals: float) -> dict[str, int]:
    """For each test class, the step from which strings are dismissed as ordinary.

    ``candidates`` has ``test`` and ``step``. The rule needs only the number
    of strings at each step, a table of fixed size.
    """
    counts: dict[str, dict[int, int]] = {}
    for test, step, n in candidates.groupBy("test", "step").count().collect():
        counts.setdefault(test, {})[step] = n
    limits = {}
    for test, by_step in counts.items():
        m, seen = sum(by_step.values()), 0
        for step in sorted(by_step, reverse=True):  # from the least probable on
            seen += by_step[step]
            if 2.718281828 ** (-step / STEPS) <= false_dismissals * seen / m:
                limits[test] = step
    return limits


def _with_secrets(docs: DataFrame, text: str, false_dismissals: float, keep: list[str], with_text: bool) -> DataFrame:
    """``_row`` (a struct of the ``keep`` columns), ``_secrets`` and, if asked for, ``_text`` (never null)."""
    known = F.concat(*(spans(F.col("_text"), *shape) for shape in KNOWN_SHAPES))
    rows = docs.select(F.struct(*keep).alias("_row"), F.coalesce(docs[text], F.lit("")).alias("_text"))
    found = rows.withColumns({"_known": known, "_maybe": spans(F.col("_text"), RANDOM_KIND, CANDIDATE)})
    apart = F.filter("_maybe", lambda m: ~F.exists("_known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))
    scored = found.withColumn("_maybe", _scored(apart))
    if not with_text:  # then the spans are small, and the texts are read only once
        ensure_checkpoint_dir(docs.sparkSession)
        scored = scored.drop("_text").checkpoint()
    limits = dismissal_steps(scored.select(F.explode("_maybe").alias("m")).select("m.test", "m.step"), false_dismissals)
    random = F.col("_maybe")
    if limits:
        limit = F.create_map(*(F.lit(x) for item in limits.items() for x in item))
        random = F.filter("_maybe", lambda m: m["step"] < F.coalesce(F.try_element_at(limit, m["test"]), F.lit(1 << 30)))
    kinds = F.array(*(F.lit(k) for k, *_ in KNOWN_SHAPES), F.lit(RANDOM_KIND))

    def plain(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))

    secrets = F.array_sort(F.concat(F.transform("_known", plain), F.transform(random, plain)))
    return scored.withColumn("_secrets", secrets).drop("_known", "_maybe")


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", false_dismissals: float = 0.05) -> DataFrame:
    """Per row its key and ``secrets``, an array of structs with start, end and kind, by start and kind.

    All matches of the known shapes are listed. Random-looking strings are
    added where they overlap none of them. Offsets count code points, the end
    is exclusive. Null and empty texts have no secrets; repeated rows stay.
    """
    return _with_secrets(docs, text, false_dismissals, [key], with_text=False).select(F.col("_row")[key].alias(key), F.col("_secrets").alias("secrets"))


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>", false_dismissals: float = 0.05) -> DataFrame:
    """``docs`` with the same rows and columns, every secret in its texts replaced by ``mask``.

    Overlapping secrets are masked together. Texts without secrets, null ones
    included, stay as they are.
    """

    def cut(state: Column, secret: Column) -> Column:
        before = F.substring(F.col("_text"), state["at"] + 1, F.greatest(secret["start"] - state["at"], F.lit(0)))
        masked = F.concat(state["out"], before, F.lit(mask))
        return F.struct(
            F.greatest(state["at"], secret["end"]).alias("at"),
            F.when(secret["start"] >= state["at"], masked).otherwise(state["out"]).alias("out"),
        )

    clean = F.aggregate(
        "_secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        cut,
        lambda s: F.concat(s["out"], F.substring(F.col("_text"), s["at"] + 1, F.length("_text"))),
    )
    found = _with_secrets(docs, text, false_dismissals, docs.columns, with_text=True)
    redacted = F.when(F.size("_secrets") > 0, clean).otherwise(F.col("_row")[text])
    return found.select(*(redacted.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns))
