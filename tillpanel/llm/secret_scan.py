"""Secrets in texts: known forms, and long strings that pass tests of randomness.

Passwords and keys are found by their form.  Every other long run of letters
and digits is then held against a battery of tests.  For the encoding it seems
to be in, a chi-squared test compares how often each character occurs, a runs
test whether capitals, small letters and digits alternate as often as they
would by chance, and a serial test how far neighbours depend on each other.  Their combined p-values
are judged together for strings of similar length with Benjamini and
Hochberg's procedure: those it tells apart from random strings are ordinary
text, the rest are reported.  Everything is a column expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpanel.llm.text import read_documents
from tillpanel.sources.files import checkpoint_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Characters that an assigned value needs.
LEAST_ASSIGNED = 6
LONG = r"[A-Za-z0-9+/_-]{20,}"
#: Kinds in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "random")

#: Encodings from narrow to wide: a pattern and the characters in order.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Za-z+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_+/"),
)
#: p-values are counted in bins of a twentieth of a power of ten, down to 1e-20.
BINS, PER_POWER = 400, 20


def matches(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """An array of (kind, gap, size, value) for all matches: characters since the last match, own characters, and ``group``."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    all_pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), values.alias("value"))
    found = F.transform(
        F.filter(all_pieces, lambda x: x["match"].isNotNull()),
        lambda x: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"), x["value"].alias("value")
        ),
    )
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(F.array().cast("array<struct<kind:int,gap:int,size:int,value:string>>"))


def spans(found: DataFrame) -> DataFrame:
    """(row, begin, kind, end, value) of the exploded :func:`matches`, whose places are running sums."""
    before = Window.partitionBy("row", "kind").orderBy("pos")
    ends = found.select("row", F.posexplode("found").alias("pos", "match")).select("row", "pos", "match.*")
    ends = ends.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
    return ends.select("row", (F.col("end") - F.col("size")).alias("begin"), "kind", "end", "value")


def apart_from_known(found: DataFrame) -> DataFrame:
    """The long strings of ``found`` that overlap no known form, by one pass over the spans in either direction."""
    known = F.col("kind") < KINDS.index("random")
    before, after = Window.partitionBy("row").orderBy("begin"), Window.partitionBy("row").orderBy(F.desc("begin"))
    reached = F.coalesce(F.max(F.when(known, F.col("end"))).over(before) > F.col("begin"), F.lit(False))
    entered = F.coalesce(F.min(F.when(known, F.col("begin"))).over(after) < F.col("end"), F.lit(False))
    return found.withColumn("overlaps", reached | entered).where(~known & ~F.col("overlaps")).drop("overlaps")


def _tail(z: Column) -> Column:
    """The probability that a normal value lies above ``z``, to seven places."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    beyond = F.exp(-z * z / 2) / 2.5066282746310002 * series
    return F.when(z >= 0, beyond).otherwise(1 - beyond)


def _class(c: Column) -> Column:
    """Digits, capitals, small letters and other characters as 0 to 3."""
    return F.when(c.between("0", "9"), 0).when(c.between("A", "Z"), 1).when(c.between("a", "z"), 2).otherwise(3)


def _encoding(letters: str) -> Column:
    """An alphabet, the chance that neighbours of a random string differ in class, and how far that of one pair moves the next."""
    of = [sum(x in group for x in letters) / len(letters) for group in (string.digits, string.ascii_uppercase, string.ascii_lowercase, "-_+/")]
    change = 1 - sum(x * x for x in of)
    twice = sum(x * (1 - x) ** 2 for x in of) - change**2
    return F.struct(F.lit(letters).alias("alphabet"), F.lit(change).alias("change"), F.lit(twice).alias("twice"))


def randomness(strings: DataFrame) -> DataFrame:
    """``strings`` with ``p``, the chance that a random string of its encoding looks as ordered as ``value``."""
    encoding = _encoding(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        encoding = F.when(F.rlike("value", F.lit(pattern)), _encoding(letters)).otherwise(encoding)
    codes = F.transform(F.split("value", ""), lambda c: F.instr(F.col("alphabet"), c) - 1)
    columns = strings.columns
    strings = strings.withColumn("encoding", encoding).select(*columns, "encoding.*").withColumns(
        {"k": F.length("alphabet").cast("double"), "codes": F.filter(codes, lambda c: c >= 0)}
    )
    n = F.size("codes").cast("double")
    total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)
    squares = total(F.transform(F.array_distinct("codes"), lambda c: F.pow(F.size(F.filter("codes", lambda x: x == c)), F.lit(2.0))))
    freedom = F.col("k") - 1
    chi = squares * F.col("k") / n - n
    wilson = (F.cbrt(chi / freedom) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))
    next_to = F.arrays_zip(F.slice("codes", 1, F.size("codes") - 1).alias("a"), F.slice("codes", 2, F.size("codes") - 1).alias("b"))
    classes = F.transform(F.col("codes"), lambda c: _class(F.substr("alphabet", c + 1, F.lit(1))))
    strings = strings.withColumn("classes", classes)
    last = F.size("classes") - 1
    changes = F.size(F.filter(F.zip_with(F.slice("classes", 1, last), F.slice("classes", 2, last), lambda a, b: a != b), lambda x: x))
    mean, spread = (n - 1) * F.col("change"), (n - 1) * F.col("change") * (1 - F.col("change")) + 2 * (n - 2) * F.col("twice")
    runs = (mean - changes) / F.sqrt(spread)
    middle, variance = freedom / 2, (F.col("k") * F.col("k") - 1) / 12
    serial = F.abs(total(F.transform("pairs", lambda p: (p["a"] - middle) * (p["b"] - middle)))) / (variance * F.sqrt(n - 1))
    tests = strings.withColumn("pairs", next_to).select(
        *columns, _tail(wilson).alias("frequency"), _tail(runs).alias("changes"), (2 * _tail(serial)).alias("dependence")
    )
    return tests.withColumn("p", F.least(F.lit(1.0), 3 * F.least("frequency", "changes", "dependence")))


def _length_class() -> Column:
    """Strings whose lengths are within a factor of 1.5 are judged together."""
    return F.least(F.floor(F.log(F.length("value") / 20.0) / F.log(F.lit(1.5))), F.lit(12)).cast("int")


def _bin() -> Column:
    return F.greatest(F.lit(0), BINS - F.floor(-F.log10(F.greatest("p", F.lit(1e-30))) * PER_POWER)).cast("int")


def ordinary_below(tested: DataFrame, rate: float) -> dict[int, int]:
    """For each length class, the bin up to which strings are ordinary with a false-discovery rate of ``rate``."""
    counts = tested.groupBy(_length_class().alias("class"), _bin().alias("bin")).count().collect()  # 13 classes of 401 bins at most
    limits = {}
    for group in {r["class"] for r in counts}:
        own = sorted((r["bin"], r["count"]) for r in counts if r["class"] == group)
        number, so_far, limits[group] = sum(n for _, n in own), 0, -1
        for place, n in own:
            so_far += n
            if 10 ** ((place - BINS) / PER_POWER) <= rate * so_far / number:
                limits[group] = place
    return limits


def secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: (doc_id, found), all secrets of its text.

    ``found`` is an array of (begin, kind, end, value), in code points with
    the end exclusive, ordered by begin and kind.  Random-looking strings are
    added where they don't overlap a known form.  Null and empty texts have
    none.  An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    forms = [matches(text, ASSIGN, "assign", 2), matches(text, ACCESS, "access"), matches(text, HEX, "hex"), matches(text, LONG, "random")]
    rows = checkpoint_table(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*forms).alias("found")), "matches")
    found = spans(rows).where((F.col("kind") > 0) | (F.length("value") >= LEAST_ASSIGNED))
    found = checkpoint_table(found, "spans")
    tested = checkpoint_table(randomness(apart_from_known(found)), "tests")
    limits = F.create_map(*[F.lit(x) for item in ordinary_below(tested, rate).items() for x in item] or [F.lit(0), F.lit(0)])
    random = tested.where(_bin() > F.element_at(limits, _length_class())).select(*found.columns)
    own = found.where(F.col("kind") < KINDS.index("random")).union(random).groupBy("row")
    own = own.agg(F.sort_array(F.collect_list(F.struct("begin", "kind", "end", "value"))).alias("found"))
    none = F.array().cast(own.schema["found"].dataType)
    return rows.select("row", "doc_id").join(own, "row", "left").select("doc_id", F.coalesce("found", none).alias("found"))


def secret_digests(found: DataFrame) -> DataFrame:
    """The spans of :func:`secrets` as counts, text and a digest of the known forms."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(array: Column | str) -> Column:
        return F.array_join(F.transform(array, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["begin"], x["end"])), ",")

    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.filter("found", lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document."""
    return secret_digests(secrets(read_documents(spark, folder)))
