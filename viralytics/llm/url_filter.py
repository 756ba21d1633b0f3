"""Judge URLs by a list of rules held in Bloom filter cascades.

A rule is a host with a path, such as ``example.org/es/``.  It fits the host and its
subdomains where the path starts with the rule's.  Every URL yields the few strings
that could be a rule for it, its keys.  The distinct keys of the whole corpus are the
universe.  Level 0 of a cascade is a Bloom filter of the listed keys; level 1 holds
the keys of the universe that level 0 takes for listed ones, level 2 the listed keys
that level 1 takes for those, and so on until no error is left.  Membership is then
exact for every key of the corpus, and judging URLs needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .columns import free_names

#: A level: number of hash functions, number of bits, and the bits in words of 64.
Level = tuple[int, int, list[int]]


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def rule_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Every string that could be a rule for this host and path, longest first: the host
    and its parent domains, each with the path's beginnings of the given ``lengths``."""
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."),
    )
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(set(lengths), reverse=True)]),
        lambda start: start.isNotNull(),
    )
    keys = F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))
    longest_first = F.array_sort(
        keys, lambda a, b: F.length(b) - F.length(a)
    )
    return F.when(host != "", longest_first).otherwise(F.array().cast("array<string>"))


def _positions(key: Column, level: int, hashes: int, bits: int) -> Column:
    """Bit positions of a key in a filter."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(level * 64 + i), key), F.lit(bits)) for i in range(hashes)])


def _build_level(keys: DataFrame, level: int, expected: int, false_share: float) -> Level:
    """A Bloom filter of the column ``key``, its words gathered by an aggregate."""
    false_share = min(max(false_share, 1e-9), 0.5)
    hashes = max(1, round(-math.log2(false_share)))
    bits = 64 * math.ceil(max(1, expected) * hashes / math.log(2) / 64)
    position = F.explode(_positions(F.col("key"), level, hashes, bits))
    words = (
        keys.select(position.alias("at"))
        .groupBy(F.floor(F.col("at") / 64).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("at") % 64).cast("int"))).alias("bits"))
    )
    filled = [0] * (bits // 64)
    for row in words.collect():
        filled[row["word"]] = row["bits"]
    return hashes, bits, filled


def _passes(key: Column, number: int, level: Level) -> Column:
    """Whether a Bloom filter takes the key for one of its own."""
    hashes, bits, filled = level
    words = F.split(F.lit(",".join(map(str, filled))), ",").cast("array<bigint>")
    test = F.lit(True)
    for i in range(hashes):
        at = F.pmod(F.xxhash64(F.lit(number * 64 + i), key), F.lit(bits))
        test &= F.getbit(F.get(words, F.floor(at / 64).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1
    return test


def build_cascade(universe: DataFrame, listed: Sequence[str]) -> list[Level]:
    """Filters that tell ``listed`` keys from all others in ``universe`` (column ``key``,
    distinct).  Their size follows the list: level 0 is made so strict that it lets
    through about as many other keys as are listed, and each later level halves the rest."""
    spark = universe.sparkSession
    if not listed:
        return []
    inside = spark.createDataFrame([(key,) for key in sorted(set(listed))], "key string")
    outside = universe.join(F.broadcast(inside), "key", "left_anti")
    false_share = len(set(listed)) / max(1, universe.count())
    levels: list[Level] = []
    members, others = inside, outside
    expected = len(set(listed))
    while expected:
        levels.append(_build_level(members, len(levels), expected, false_share))
        errors = written(others.where(_passes(F.col("key"), len(levels) - 1, levels[-1])), "cascade-errors")
        members, others = errors, members
        expected, false_share = errors.count(), 0.5
    return levels


def is_listed(key: Column, levels: Sequence[Level]) -> Column:
    """Exact membership of a key of the universe: it passes a level unless it belongs to
    the errors of that level, which the next one holds."""
    answer = F.lit(False)
    for number in range(len(levels) - 1, -1, -1):
        answer = _passes(key, number, levels[number]) & ~answer
    return answer


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add ``judgement`` to every row: ``host``, ``path``, the ``rule`` that fits and its
    ``verdict``.

    ``rules`` are pairs of a rule and ``allow`` or ``block``; a rule is a host followed by
    the beginning of a path.  The longest fitting rule wins, of equally long ones the one
    with the longer host.  A URL that no rule fits, a missing or malformed one too, has a
    null rule and the ``default`` verdict.  An existing column ``judgement`` is replaced.
    """
    pages = pages.drop("judgement")
    host_col, path_col, keys_col, rule_col = free_names(pages, "host", "path", "rule_keys", "rule")
    lengths = [len(rule) - rule.find("/") for rule, _ in rules if "/" in rule] + [0] * any("/" not in r for r, _ in rules)
    host, path = host_and_path(url_col)
    keyed = pages.withColumns({host_col: host, path_col: path}).withColumn(
        keys_col, rule_keys(F.col(host_col), F.col(path_col), lengths or [0])
    )
    universe = written(keyed.select(F.explode(keys_col).alias("key")).distinct(), "url-keys")
    cascades = {
        verdict: build_cascade(universe, [rule for rule, its in rules if its == verdict])
        for verdict in sorted({its for _, its in rules})
    }

    def verdict_of(key: Column) -> Column:
        cases = [F.when(is_listed(key, levels), F.lit(verdict)) for verdict, levels in cascades.items()]
        return F.coalesce(*cases, F.lit(None).cast("string"))

    fitting = F.get(F.filter(keys_col, lambda key: verdict_of(key).isNotNull()), F.lit(0))
    return keyed.withColumn(rule_col, fitting).withColumn(
        "judgement",
        F.struct(
            F.col(host_col).alias("host"),
            F.col(path_col).alias("path"),
            F.col(rule_col).alias("rule"),
            F.coalesce(F.when(F.col(rule_col).isNotNull(), verdict_of(F.col(rule_col))), F.lit(default)).alias("verdict"),
        ),
    ).drop(host_col, path_col, keys_col, rule_col)
