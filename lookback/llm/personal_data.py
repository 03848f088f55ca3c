"""Personal data in texts, found by patterns and by weakly supervised votes.

Addresses and numbers of a fixed form (e-mail, IP, payment card, phone) are
found by patterns and checks alone. Other candidates are judged by three
labelers that vote yes, no or nothing: a strict pattern, a gazetteer of known
prefixes and endings, and the words before the candidate. Expectation-maximisation
over the counts of vote patterns estimates how reliable each labeler is, and the
resulting probabilities train a classifier on the candidates' own features.

Everything runs as DataFrame expressions; the driver only sees counts per vote
pattern and per feature value, whose number is fixed.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.plans.storage import checkpointed

# Patterns that match what a plain reading of the kinds' forms matches, written
# so that long runs of characters neither recurse nor restart at every character.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
    r"[A-Za-z0-9.-]*?(?=\.\.|\.?(?![A-Za-z0-9.-]))"
)
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
# Kinds that only the labelers and the classifier find.
OTHER_KINDS = ("identity", "secret")

# What else may be personal: keys and tokens, local phone numbers, identity
# numbers, and addresses with the signs spelled out. Keys may have any length and
# hold the signs of base 64; = only pads their end, elsewhere it sets a value.
CANDIDATE = (
    r"(?<![A-Za-z0-9_+/-])(?:[A-Za-z0-9_+/-]{16,}+(?:={1,2}+(?![A-Za-z0-9_+/-]))?+"
    r"|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])|[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
    r"|[A-Za-z0-9._-]{1,40}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,40}+ ?[\[(]dot[\])] ?[A-Za-z]{2,10}+)"
)
STRICT = {
    "secret": r"^(?=.*[0-9])(?:[A-Z0-9]{16,}|[0-9a-f]{16,})$|^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9_-]{20,}={0,2}$"
    # With slashes it may be a path; those seldom have digits within words.
    r"|^(?=.*[A-Za-z][0-9]+[A-Za-z])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9_+/-]{20,}={0,2}$",
    "phone": r"^[2-9][0-9]{2}[ .-][2-9][0-9]{2}[ .-][0-9]{4}$",
    "identity": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "email": r"^[A-Za-z].*[A-Za-z]$",
}
GAZETTEER = r"^(?:AKIA|ASIA|ghp_|gho_|github_pat_|sk-|pk-|xox[abp]-|eyJ)|[\])] ?(?:com|org|net|edu|gov|io|de|fr|es|uk)$"
CUES = r"(?i)(?:token|secret|password|passwd|pwd|api.?key|access.?key|ssn|social|phone|tel|call|mobile|mail|contact)[^A-Za-z]{0,6}$"
CONTEXT = 24
LABELERS = ("pattern", "gazetteer", "context")
# Spans that are placed or compared together.
BLOCK = 128


# A text without this character has no match of the kind.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}


def matched(text: F.Column, kind: str, pattern: str) -> F.Column:
    """The matches of ``pattern`` (``values``) and the texts between them
    (``gaps``); null where the text cannot hold any."""
    both = F.struct(
        F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")
    )
    return F.when(F.contains(text, F.lit(NEEDS[kind])), both) if kind in NEEDS else both


def sized(found: F.Column) -> F.Column:
    """Each match with the length and the end of the text since the one before."""
    sizes = F.zip_with(
        found["gaps"],
        found["values"],
        lambda g, v: F.struct(F.char_length(g).alias("gap"), v.alias("value"), F.right(g, F.lit(CONTEXT)).alias("before")),
    )
    # The last gap has no match after it.
    return F.when(F.size(found["values"]) > 0, F.slice(sizes, F.lit(1), F.size(found["values"])))


def located(blocks: F.Column) -> F.Column:
    """The matches, left to right, as (start, stop, value, before) in code points, from
    ``sized`` ones in blocks: an array that grows match by match is copied for
    each of them, so no such array may become long."""
    length = lambda block: F.aggregate(block, F.lit(0), lambda n, m: n + m["gap"] + F.char_length(m["value"]))
    last = lambda values: F.get(values, F.size(values) - 1)
    begins = F.aggregate(blocks, F.array(F.lit(0)), lambda a, block: F.concat(a, F.array(last(a) + length(block))))
    none = F.array().cast("array<struct<start:int,stop:int,value:string,before:string>>")

    def placed(block: F.Column, begin: F.Column) -> F.Column:
        start = lambda spans, m: F.coalesce(last(spans)["stop"], begin) + m["gap"]
        span = lambda spans, m: F.struct(
            start(spans, m).alias("start"), (start(spans, m) + F.char_length(m["value"])).alias("stop"), m["value"], m["before"]
        )
        return F.aggregate(block, none, lambda spans, m: F.concat(spans, F.array(span(spans, m))))

    # There is one begin more than there are blocks.
    spans = F.flatten(F.zip_with(blocks, F.slice(begins, F.lit(1), F.size(blocks)), placed))
    return F.coalesce(spans, none)


def in_blocks(values: F.Column) -> F.Column:
    """A non-empty array as an array of arrays of at most ``BLOCK`` values. Give it
    a column, not an expression, which would be computed anew for every block."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    return F.when(F.size(values) > 0, F.transform(numbers, lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK))))


def _digits(value: F.Column) -> F.Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _checked(kind: str, spans: F.Column) -> F.Column:
    """The matches that pass their kind's check."""
    return F.filter(spans, lambda m: _valid(kind, m["value"]))


def _valid(kind: str, value: F.Column) -> F.Column:
    """The check a match of each kind must pass."""
    if kind == "ip":
        number = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
        small = lambda part: number(part) & (F.regexp_replace(part, "^0+(?=.)", "").cast("int") <= 255)
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _vote(candidate: F.Column) -> F.Column:
    """The three labelers' votes: 1 yes, -1 no, 0 nothing."""
    value, kind = candidate["value"], candidate["kind"]
    strict = F.lit(False)
    for name, pattern in STRICT.items():
        strict = strict | ((kind == name) & value.rlike(pattern))
    return F.struct(
        F.when(strict, 1).otherwise(-1).alias("pattern"),
        F.when(value.rlike(GAZETTEER), 1).otherwise(0).alias("gazetteer"),
        F.when(candidate["before"].rlike(CUES), 1).otherwise(0).alias("context"),
    )


def _features(candidate: F.Column) -> F.Column:
    """What the final classifier sees of a candidate, as texts."""
    value = candidate["value"]
    digits = F.length(_digits(value)) * 4 / F.length(value)
    return F.array(
        F.concat(F.lit("kind "), candidate["kind"]),
        F.concat(F.lit("length "), F.least(F.length(value) / 8, F.lit(6)).cast("int").cast("string")),
        F.concat(F.lit("digits "), digits.cast("int").cast("string")),
        F.concat(F.lit("capitals "), value.rlike("[A-Z]").cast("string")),
        F.concat(F.lit("small "), value.rlike("[a-z]").cast("string")),
        F.concat(F.lit("quoted "), candidate["before"].rlike("[\"'=:] ?$").cast("string")),
    )


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a candidate with each vote pattern is personal, by
    expectation-maximisation over the patterns' ``counts``. The first guess is
    the votes' sum."""
    believed = {v: 1 / (1 + math.exp(-1.5 * sum(v))) for v in counts}
    for _ in range(rounds):
        total = {True: 1.0, False: 1.0}
        votes = {(side, i, value): 0.5 for side, i, value in product((True, False), range(len(LABELERS)), (-1, 0, 1))}
        for pattern, n in counts.items():
            for side, share in ((True, believed[pattern]), (False, 1 - believed[pattern])):
                total[side] += n * share
                for i, value in enumerate(pattern):
                    votes[side, i, value] += n * share
        odds = lambda v: math.log(total[True] / total[False]) + sum(
            math.log(votes[True, i, x] / (total[True] + 0.5)) - math.log(votes[False, i, x] / (total[False] + 0.5))
            for i, x in enumerate(v)
        )
        believed = {v: 1 / (1 + math.exp(-max(-30, min(30, odds(v))))) for v in counts}
    return believed


def _map(values: dict[str, float]) -> F.Column:
    pairs = [F.lit(x) for item in values.items() for x in item]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")


def classifier(found: DataFrame) -> dict[str, float]:
    """Log-odds per feature value, learned from the labelers' combined votes on
    all ``candidates`` of ``found``; the entry "" is the prior."""
    each = found.select(F.explode("candidates").alias("c")).select(_vote(F.col("c")).alias("v"), _features(F.col("c")).alias("f"))
    each = each.groupBy("v", "f").agg(F.count("*").alias("n"))
    patterns = {tuple(r["v"]): r["n"] for r in each.groupBy("v").agg(F.sum("n").alias("n")).collect()}
    if not patterns:
        return {"": -30.0}
    believed = _map({" ".join(map(str, v)): p for v, p in reliabilities(patterns).items()})
    key = F.concat_ws(" ", *[F.col("v")[name].cast("string") for name in LABELERS])
    weighed = each.withColumn("p", F.element_at(believed, key)).select(
        F.explode(F.concat(F.array(F.lit("")), "f")).alias("feature"), "n", "p"
    )
    sums = weighed.groupBy("feature").agg(F.sum(F.expr("n * p")).alias("yes"), F.sum(F.expr("n * (1 - p)")).alias("no"))
    sums = {r["feature"]: (r["yes"] + 0.5, r["no"] + 0.5) for r in sums.collect()}
    yes, no = sums[""]
    prior = math.log(yes / no)
    return {f: math.log(a / b) - (prior if f else 0) for f, (a, b) in sums.items()}


def find(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, email, ip, card, phone, others`` per document: arrays of
    (start, stop, value), ``others`` with ``kind``, in code points.

    Null counts as empty; a text without personal data has empty arrays; an
    empty table gives an empty result; other columns are ignored; repeated rows
    each come back."""
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = KINDS | {"wide": CANDIDATE}
    value = lambda m: m["value"]
    kind_of = lambda m: (
        F.when(value(m).rlike(r"[\[(]at[\])]"), "email")
        .when(value(m).rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "identity")
        .when(value(m).rlike(r"^[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}$"), "phone")
        .otherwise("secret")
    )
    overlap = lambda a, b: (a["start"] < b["stop"]) & (b["start"] < a["stop"])
    # Sorted spans in blocks with their bounds, so that a candidate meets few of them.
    bounded = lambda block: F.struct(
        F.get(block, F.lit(0))["start"].alias("start"), F.array_max(F.transform(block, lambda b: b["stop"])).alias("stop"), block.alias("spans")
    )
    certain = F.array_sort(F.concat(*[F.transform(k, lambda b: F.struct(b["start"], b["stop"])) for k in KINDS]))
    # Two uses of the column keep Spark from computing it anew for each candidate.
    apart = lambda m: F.col("certain").isNull() | ~F.exists(
        "certain", lambda block: overlap(block, m) & F.exists(block["spans"], lambda b: overlap(b, m))
    )
    found = checkpointed(
        spark,
        docs.select("doc_id", text.alias("body"))
        .select("doc_id", "body", *[matched(F.col("body"), k, p).alias(k) for k, p in patterns.items()])
        .select("doc_id", "body", *[sized(F.col(k)).alias(k) for k in patterns])
        .select("doc_id", "body", *[in_blocks(F.col(k)).alias(k) for k in patterns])
        .select("doc_id", "body", *[_checked(k, located(F.col(k))).alias(k) for k in patterns])
        .withColumn("spans", F.when(F.size("wide") > 0, certain))
        .withColumn("certain", F.when(F.size("spans") > 0, F.transform(in_blocks(F.col("spans")), bounded)))
        .select(
            "doc_id",
            *[F.transform(k, lambda m: F.struct(m["start"], m["stop"], m["value"])).alias(k) for k in KINDS],
            F.transform(
                F.filter("wide", apart),
                lambda m: F.struct(m["start"], m["stop"], m["value"], kind_of(m).alias("kind"), m["before"]),
            ).alias("candidates"),
        ),
        "personal-data",
    )
    weights = classifier(found)
    table = _map(weights)
    score = lambda c: F.aggregate(
        _features(c), F.lit(weights[""]), lambda a, f: a + F.coalesce(F.try_element_at(table, f), F.lit(0.0))
    )
    others = F.transform(
        F.filter("candidates", lambda c: score(c) > 0), lambda c: F.struct(c["start"], c["stop"], c["value"], c["kind"])
    )
    return found.select("doc_id", *KINDS, others.alias("others"))
