"""Find personal data by weak supervision.

Regular expressions find candidate spans.  Three labelers then vote on each: a validity
check of its digits or domain, a gazetteer of known beginnings and endings, and the
words before it.  Expectation-maximisation estimates from all votes how reliable each
labeler is, and with that how likely each combination of votes is personal data.  These
likelihoods are the training labels of the final classifier, which judges the surface of
a span and the word before it.  Well-formed spans are always reported; the classifier
adds loosely written ones, such as ``ann (at) example.org``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..session import written
from .columns import free_names

KINDS = ("email", "ip", "card", "phone")
# Patterns of well-formed spans.  A match never starts inside a run that has already
# failed, and repetition gives nothing back, so long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns of loosely written spans, which the classifier judges.
LOOSE_PATTERNS = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[a-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]++)++",
    "phone": r"(?<![0-9+.()-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])",
}
#: What a text must hold for a pattern to be tried.
NEEDS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]"}
LOOSE_NEEDS = {"email": "(?i)[\\[(]at[\\])]", "phone": "[0-9][\\x20.-][0-9]"}
#: Endings of domains, first digits of card issuers and first digits of dialling codes.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|ch|at|it|nl|us|ca)$",
    "card": r"^[3-6]",
    "phone": r"^\+?(?:1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1-6]|9[0-8])",
}
#: Words before a span that speak for and against personal data.
CONTEXT_FOR = r"(?i)\b(?:e-?mail|mail|contact|write|call|phone|tel|mobile|fax|card|visa|payment|client|host|login|from)\b[^\n]*$"
CONTEXT_AGAINST = r"(?i)\b(?:version|release|isbn|order|invoice|ticket|page|section|figure|token|hash|part|serial)\b[^\n]*$"
#: Smallest classifier probability at which a loosely written span is reported.
ACCEPT = 0.9
CONTEXT_CHARS = 24

_SPAN = "struct<kind: string, start: int, end: int, strict: boolean, votes: string, surface: array<string>>"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def weighed(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weighed) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    """Whether the parts of a candidate can be what they look like."""
    n = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(n.between(13, 19), passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "+").when(no, "-").otherwise("0")


def _spans(text: Column, kind: str, pattern: str, needed: str, strict: bool) -> Column:
    """All matches of a pattern with their code point offsets, votes and surface features."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    nothing = F.array().cast("array<struct<start: int, value: string, before: string>>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["before"])
        span = F.struct(
            start.alias("start"),
            piece["value"].alias("value"),
            F.right(piece["before"], F.lit(CONTEXT_CHARS)).alias("before"),
        )
        found = F.when(piece["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span)))
        return F.struct((start + F.coalesce(F.length(piece["value"]), F.lit(0))).alias("at"), found.alias("spans"))

    located = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda done: done["spans"]
    )

    def judged(span: Column) -> Column:
        value, before = span["value"], span["before"]
        valid = _is_valid(kind, value)
        known = value.rlike(GAZETTEER[kind]) if kind in GAZETTEER else F.lit(None).cast("boolean")
        votes = F.concat(
            _vote(valid, ~valid), _vote(known, ~known), _vote(before.rlike(CONTEXT_FOR), before.rlike(CONTEXT_AGAINST))
        )
        surface = F.array(
            F.concat(F.lit("digits "), F.least(F.length(_digits(value)), F.lit(20)).cast("string")),
            F.concat(F.lit("marks "), F.least(F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")), F.lit(9)).cast("string")),
            F.concat(F.lit("word before "), F.when(before.rlike(CONTEXT_FOR), "for").when(before.rlike(CONTEXT_AGAINST), "against").otherwise("other")),
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            span["start"].alias("start"),
            (span["start"] + F.length(value)).alias("end"),
            (valid & F.lit(strict)).alias("strict"),
            votes.alias("votes"),
            surface.alias("surface"),
        )

    return F.when(text.rlike(needed), F.transform(located, judged)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def candidate_spans(text: Column) -> Column:
    """Every candidate of a text, well-formed and loosely written ones."""
    strict = [_spans(text, kind, PATTERNS[kind], NEEDS[kind], True) for kind in KINDS]
    loose = [_spans(text, kind, LOOSE_PATTERNS[kind], LOOSE_NEEDS[kind], False) for kind in LOOSE_PATTERNS]
    return F.coalesce(F.concat(*strict, *loose), F.array().cast(f"array<{_SPAN}>"))


def estimate_votes(counts: list[Row], rounds: int = 50) -> dict[tuple[str, str], float]:
    """Probability of personal data for each ``kind`` and combination of ``votes``, with
    their number of spans ``n``, by expectation-maximisation.  Each labeler has one rate
    of every vote for personal data and one for other text, and each kind its own share."""
    belief = {(r["kind"], r["votes"]): (1 + r["votes"].count("+")) / (2 + r["votes"].count("+") + r["votes"].count("-")) for r in counts}
    for _ in range(rounds):
        share: dict = defaultdict(lambda: [1.0, 1.0])
        rate: dict = defaultdict(lambda: [0.5, 0.5])
        for r in counts:
            likely = belief[r["kind"], r["votes"]]
            for k, part in enumerate((1 - likely, likely)):
                share[r["kind"]][k] += r["n"] * part
                for labeler, vote in enumerate(r["votes"]):
                    rate[labeler, vote][k] += r["n"] * part
                    rate[labeler, "all"][k] += r["n"] * part
        for kind, votes in belief:
            odds = math.log(share[kind][1] / share[kind][0])
            for labeler, vote in enumerate(votes):
                no, yes = (a / b for a, b in zip(rate[labeler, vote], rate[labeler, "all"]))
                odds += math.log(yes / no)
            belief[kind, votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def _looked_up(table: dict[str, float], key: Column, missing: float) -> Column:
    if not table:
        return F.lit(missing)
    pairs = F.create_map(*[F.lit(x) for pair in sorted(table.items()) for x in pair])
    return F.coalesce(F.try_element_at(pairs, key), F.lit(missing))


def train_classifier(spans: DataFrame) -> dict[str, float]:
    """Log odds that each surface feature, and each kind, gives to personal data.

    ``spans`` has one row per candidate.  Votes and features are counted in Spark; only
    one row per combination of votes and per feature reaches the driver.
    """
    belief = estimate_votes(spans.groupBy("kind", "votes").agg(F.count(F.lit(1)).alias("n")).collect())
    likely = _looked_up({f"{kind} {votes}": p for (kind, votes), p in belief.items()}, F.concat_ws(" ", "kind", "votes"), 0.5)
    features = F.explode(F.concat(F.array(F.lit("")), F.transform("surface", lambda f: F.concat_ws(" ", "kind", f)), F.array("kind")))
    sums = (
        spans.select(features.alias("feature"), likely.alias("likely"))
        .groupBy("feature")
        .agg(F.sum("likely").alias("yes"), F.sum(1 - F.col("likely")).alias("no"))
        .collect()
    )
    total = next(((r["yes"] + 1, r["no"] + 1) for r in sums if not r["feature"]), (1.0, 1.0))
    odds = {r["feature"]: math.log((r["yes"] + 0.5) / total[0]) - math.log((r["no"] + 0.5) / total[1]) for r in sums}
    return odds | {"": math.log(total[0] / total[1])}


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row: arrays of ``kind``, ``start``, ``end`` (code
    points, end exclusive) and ``strict``, sorted by kind and start.

    ``strict`` marks well-formed spans: an email address, an IP address with parts up to
    255, a card number of 13 to 19 digits with a valid check digit, or an international
    phone number of 9 to 15 digits.  The others were found by the classifier, and never
    overlap a well-formed one.  A missing or empty text has no spans.  Every input row
    comes back once.
    """
    found = written(docs.select(F.col(id_col).alias("doc_id"), candidate_spans(F.col(text_col)).alias("found")), "candidate-spans")
    odds = train_classifier(found.select(F.inline("found")))

    def accepted(span: Column) -> Column:
        features = [F.concat_ws(" ", span["kind"], span["surface"][i]) for i in range(3)] + [span["kind"]]
        logit = reduce(lambda total, f: total + _looked_up(odds, f, 0.0), features, F.lit(odds[""]))
        return logit >= math.log(ACCEPT / (1 - ACCEPT))

    strict = F.filter("found", lambda span: span["strict"])
    more, taken, spans = free_names(found, "more", "taken", "spans")
    order = F.array(*map(F.lit, KINDS))

    def free(span: Column) -> Column:
        return ~F.exists(taken, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))

    def placed(span: Column) -> Column:
        return F.struct(F.array_position(order, span["kind"]).alias("place"), span["start"], span["end"], span["kind"], span["strict"])

    return (
        found.withColumn(taken, strict)
        .withColumn(more, F.filter("found", lambda span: ~span["strict"] & accepted(span)))
        .withColumn(spans, F.array_sort(F.transform(F.concat(taken, F.filter(more, free)), placed)))
        .select("doc_id", F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"], s["strict"])).alias("spans"))
    )


def mask_personal_data(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets."""
    done = F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))),
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda done, s: F.when(s["start"] < done["at"], done).otherwise(
            F.struct(
                F.concat(
                    done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">")
                ).alias("out"),
                s["end"].alias("at"),
            )
        ),
    )
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
