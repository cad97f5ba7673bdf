"""Finding secrets in texts: known forms, and strings that look randomly generated.

Three patterns give the base findings: values assigned to names such as ``password``, access
key ids, and long hexadecimal strings. Beyond these, long unbroken strings are tested for
randomness if they mix digits with letters, and have both cases where they hold other characters.
Their encoding (hexadecimal, base 32, 36 or 64) follows from the characters they use. Three
tests compare them with a uniform draw from that alphabet: chi-squared for the characters'
frequencies, runs above and below the alphabet's middle, and the correlation of neighbouring
characters. Together they give one p-value, small for words, names and numbering.

Thousands of true secrets would lose some to chance at a fixed p-value, and short strings
leave less evidence than long ones. The Benjamini-Hochberg rule therefore sets the threshold
for each class of lengths by itself: of the strings dismissed as not random, the expected
share of random ones stays below ``DISMISSED_IN_ERROR``. What is not dismissed is a finding.

Everything is built-in Spark SQL. Offsets are code points, the end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import documents
from orderlens.session import store

#: In the order in which findings with one start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
UNBROKEN = r"[A-Za-z0-9+/_-]{20,}"
ASSIGNED_CHARS = 6

DISMISSED_IN_ERROR = 0.01
#: P-values are counted in steps of a tenth of a power of ten, down to 1e-300.
STEPS, LAST_STEP = 10, 3000

# (name, pattern of its strings, alphabet in order of value). The patterns ask for letters
# and digits, so that words and numbers have no encoding.
_ENCODINGS = (
    ("hex", r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$|^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789abcdef"),
    ("base32", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$|^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)

_MATCH = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """The matches of ``pattern`` as an array of (start, end, value), ``value`` being that of
    ``group``. Offsets are summed up from the lengths of the matches and of what stands
    between them."""
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), F.get(between, i).alias("gap"), F.char_length(F.get(found, i)).alias("length"))
    )
    summed = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.array().cast(_MATCH).alias("found")),
        lambda done, part: F.struct(
            (done["at"] + part["gap"] + part["length"]).alias("at"),
            F.concat(done["found"], F.array(F.struct(
                (done["at"] + part["gap"]).alias("start"),
                (done["at"] + part["gap"] + part["length"]).alias("end"),
                part["value"].alias("value"),
            ))).alias("found"),
        ),
    )["found"]
    return F.when(text.rlike(pattern), summed).otherwise(F.array().cast(_MATCH))


def _as_findings(spans: Column, kind: str) -> Column:
    number = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(spans, lambda m: F.struct(m["start"], number, m["end"]))


def _count(findings: Column, kind: str) -> Column:
    return F.size(F.filter(findings, lambda f: f["kind"] == KINDS.index(kind))).cast("long")


def base_findings(text: Column) -> Column:
    """What the three patterns find, as a sorted array of (start, kind, end), ``kind`` being
    a position in ``KINDS``."""
    assigned = F.filter(matches(text, ASSIGN, 2), lambda m: F.char_length(m["value"]) >= ASSIGNED_CHARS)
    found = {"assign": assigned, "access": matches(text, ACCESS), "hex": matches(text, HEX)}
    return F.sort_array(F.concat(*(_as_findings(spans, kind) for kind, spans in found.items())))


def _erfc(x: Column) -> Column:
    """The complementary error function for x >= 0, to a relative 1.2e-7 (Chebyshev fit)."""
    t = 1 / (1 + x / 2)
    fit = F.lit(0.17087277)
    for c in (-0.82215223, 1.48851587, -1.13520398, 0.27886807, -0.18628806, 0.09678418, 0.37409196, 1.00002368, -1.26551223):
        fit = fit * t + c
    return t * F.exp(fit - x * x)


def randomness(strings: DataFrame) -> DataFrame:
    """``strings`` (with ``value``) that have an encoding, with ``p``: how often a random
    string of that encoding and length departs as far from a uniform draw."""
    name = F.coalesce(*(F.when(F.col("value").rlike(pattern), F.lit(i)) for i, (_, pattern, _) in enumerate(_ENCODINGS)))
    alphabets = F.array(*(F.lit(alphabet) for _, _, alphabet in _ENCODINGS))
    one_case = [i for i, (_, _, alphabet) in enumerate(_ENCODINGS) if alphabet.islower()]
    plain = F.when(name.isin(one_case), F.lower("value")).otherwise(F.translate("value", "-_", "+/"))
    n, k = F.col("n"), F.col("k")
    coded = strings.withColumn("encoding", name).filter("encoding is not null").withColumns({
        "plain": plain, "alphabet": F.get(alphabets, F.col("encoding")), "n": F.char_length("value").cast("double"),
    }).withColumn("k", F.char_length("alphabet").cast("double")).withColumn(
        "codes",
        # Split once: looking up a character by its place would count from the start each time.
        F.transform(F.split("plain", "", -1), lambda character: F.position(character, "alphabet") - 1),
    )
    middle = (k - 1) / 2
    squares = F.aggregate(
        F.transform(F.sequence(F.lit(1), F.char_length("alphabet")), lambda i: n - F.char_length(F.replace("plain", F.substring("alphabet", i, F.lit(1)), F.lit("")))),
        F.lit(0.0), lambda total, count: total + count * count,
    )
    sides = F.array_join(F.transform("codes", lambda code: F.when(code > middle, "h").otherwise("l")), "")
    following = F.slice("codes", 2, F.size("codes"))
    products = F.zip_with(following, F.slice("codes", F.lit(1), F.size("codes") - 1), lambda a, b: (a - middle) * (b - middle))
    measured = coded.withColumns({
        "squares": squares, "sides": sides, "products": F.aggregate(products, F.lit(0.0), lambda total, x: total + x),
    }).withColumns({
        "high": F.char_length(F.replace("sides", F.lit("l"), F.lit(""))).cast("double"),
        "runs": F.char_length(F.regexp_replace("sides", "h+|l+", "r")).cast("double"),
    })
    uniform = (k / n * F.col("squares") - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    both = 2 * F.col("high") * (n - F.col("high"))
    spread = both * (both - n) / (n * n * (n - 1))
    runs = F.when(spread > 0, (F.col("runs") - both / n - 1) / F.sqrt(spread)).otherwise(F.sqrt(n))
    serial = F.col("products") / ((k * k - 1) / 12) / F.sqrt(n - 1)
    scored = measured.withColumn("distance", F.greatest(uniform, F.lit(0.0)) ** 2 + runs**2 + serial**2)
    # The upper tail of the chi-squared distribution with three degrees of freedom.
    half = F.sqrt(F.col("distance") / 2)
    tail = _erfc(half) + 2 / math.sqrt(math.pi) * half * F.exp(-half * half)
    return scored.withColumn("root", half).select(*strings.columns, "n", tail.alias("p"))


def _step(p: Column) -> Column:
    return F.least(F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * STEPS), F.lit(LAST_STEP)).cast("int")


def dismissal_limits(tested: DataFrame, share: float = DISMISSED_IN_ERROR) -> DataFrame:
    """For each class of lengths the step of p-values from which strings are not random, by
    the Benjamini-Hochberg rule over all ``tested`` strings (``length_class``, ``step``)."""
    counts = tested.groupBy("length_class", "step").count()
    own = Window.partitionBy("length_class")
    ranked = counts.withColumns({
        "below": F.sum("count").over(own.orderBy(F.desc("step"))), "all": F.sum("count").over(own),
    })
    most_p = F.pow(F.lit(10.0), -F.col("step") / STEPS)
    return ranked.filter(most_p <= share * F.col("below") / F.col("all")).groupBy("length_class").agg(F.min("step").alias("limit"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added) of every document: the findings of the patterns, and those of the
    randomness tests that overlap none of them, as sorted arrays of (start, kind, end).
    A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    scanned = store(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", base_findings(text).alias("base"), matches(text, UNBROKEN).alias("strings")
    ))
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("string.end")) & (b["end"] > F.col("string.start")))
    strings = scanned.select("row", "base", F.explode("strings").alias("string")).filter(~overlaps)
    tested = store(randomness(strings.select("row", "string.*")).select(
        "row", "start", "end", F.floor(F.log2("n")).cast("int").alias("length_class"), _step(F.col("p")).alias("step")
    ))
    # One row for each power of two that a length can lie at.
    limits = F.broadcast(dismissal_limits(tested))
    random = tested.join(limits, "length_class", "left").filter("limit is null or step < limit")
    kind = F.lit(KINDS.index("random")).alias("kind")
    added = random.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", kind, "end"))).alias("added"))
    return scanned.join(added, "row", "left").select(
        "doc_id", "base", F.coalesce("added", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("added")
    )


def listed(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", F.get(kinds, f["kind"]), f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document."""
    found = find_secrets(documents(spark, source_dir))
    counts = [_count(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("base", "added"))).alias("spans"),
    )
