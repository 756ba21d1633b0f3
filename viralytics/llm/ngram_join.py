"""Find texts that share most of their word n-grams.

Two texts are linked when the Jaccard similarity of their n-gram sets reaches a bar.
Such sets must share an n-gram among the first few of each, in whatever order all
n-grams are put.  One order finds the texts that can meet at all; texts that meet are
compared in full only if they also share a first n-gram under every other order.  All
orders put n-grams that many texts hold last, so that a common passage brings no
strangers together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from .columns import text_batches
from .components import connected_components

#: Multipliers that shuffle n-gram codes into the further orders; the first order is the code itself.
ORDERS = (0x1B873593CC9E2D51, 0x2545F4914F6CDD1D)
#: An n-gram is common if this share of all texts hold it, and at least so many texts.
#: This only sets the orders; all texts are compared by all their n-grams.
COMMON_SHARE = 0.0003
COMMON_TEXTS = 3
#: Texts that one task compares with as many others at once.
BLOCK = 256

_BITS = 47
_COMMON = np.int64(1 << _BITS)
_CHUNK_CHARS = 500_000
_COLUMNS = 4096


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _codes_of_chunk(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    words = [text.encode("utf-8", "replace").lower().split() if text else [] for text in texts]
    flat = np.array([word for each in words for word in each] + [b""] * n, dtype=object)
    hashes = _mixed(hash_array(flat))
    grams = hashes[: len(flat) - n + 1].copy()
    for k in range(1, n):
        grams = _mixed(grams) + hashes[k : len(flat) - n + 1 + k]
    grams = (_mixed(grams) >> np.uint64(64 - _BITS)).astype(np.int64)
    at = 0
    for each in words:
        if len(each) >= n:
            yield np.unique(grams[at : at + len(each) - n + 1])
        elif each:
            whole = _mixed(hashes[at : at + len(each)] + np.arange(len(each), dtype=np.uint64)).sum()
            yield (_mixed(np.array([whole + np.uint64(len(each))])) >> np.uint64(64 - _BITS)).astype(np.int64)
        else:
            yield np.empty(0, dtype=np.int64)
        at += len(each)


def ngram_codes(texts: pd.Series, n: int) -> Iterator[np.ndarray]:
    """Sorted codes of the distinct word ``n``-grams of every whole text.

    Words are separated by ASCII white space, with A-Z lower-cased.  A text with fewer
    words is one n-gram; a missing or empty text has none.
    """
    chunk: list[str | None] = []
    size = 0
    for text in texts:
        chunk.append(text)
        size += len(text or "")
        if size >= _CHUNK_CHARS:
            yield from _codes_of_chunk(chunk, n)
            chunk, size = [], 0
    yield from _codes_of_chunk(chunk, n)


def marked_common(codes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The codes, those in the sorted array ``common`` behind all others; sorted."""
    if not len(common) or not len(codes):
        return codes
    known = common[np.minimum(np.searchsorted(common, codes), len(common) - 1)] == codes
    return np.concatenate([codes[~known], codes[known] | _COMMON])


def first_size(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many first n-grams of a set of ``n`` a similar set must touch."""
    return n - (n * percent + 99) // 100 + 1


def _common_codes(docs: DataFrame, n: int, percent: int) -> np.ndarray:
    """Codes of n-grams that many of all texts hold among their first ones.

    Each text counts with twice as many codes as it is looked up by, so that those which
    take the place of common ones are known too.  Later ones need no other place.  As each
    common code takes a share of all texts, their number doesn't grow with the texts.
    """

    @F.pandas_udf("array<bigint>")
    def early_codes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([codes[: 2 * first_size(len(codes), percent)] for codes in ngram_codes(texts, n)], dtype=object)

    least = max(COMMON_TEXTS, math.ceil(COMMON_SHARE * docs.count()))
    counts = docs.select(F.explode(early_codes("text")).alias("code")).groupBy("code").count()
    return np.sort(np.array([row["code"] for row in counts.where(F.col("count") >= least).select("code").collect()], dtype=np.int64))


def _overlaps(rows: np.ndarray, codes: np.ndarray, n_rows: int) -> np.ndarray:
    """Number of codes that each two sets have in common."""
    _, column, count = np.unique(codes, return_inverse=True, return_counts=True)
    shared = count > 1
    column, rows = (np.cumsum(shared) - 1)[column[shared[column]]], rows[shared[column]]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    total = np.zeros((n_rows, n_rows), dtype=np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        present = np.zeros((n_rows, min(_COLUMNS, int(shared.sum()) - start)), dtype=np.float32)
        present[rows[a:b], column[a:b] - start] = 1
        total += present @ present.T
    return total


def linked_sets(sizes: np.ndarray, codes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets are similar, as a square matrix.  ``codes`` holds the sets one after the
    other, each sorted; ``sizes`` their sizes."""
    n = len(sizes)
    rows = np.repeat(np.arange(n), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = place < np.repeat(first_size(sizes, percent), sizes)
    near = _overlaps(rows[first], codes[first], n) > 0
    for factor in ORDERS:
        # Products wrap around; the mask keeps them below the mark of common n-grams.
        other = ((codes * np.int64(factor)) >> np.int64(8)) & (_COMMON - 1) | (codes & _COMMON)
        order = np.lexsort((codes, other, rows))
        near &= _overlaps(rows[first], codes[order][first], n) > 0
    np.fill_diagonal(near, False)
    some = np.flatnonzero(near.any(axis=1))
    if len(some):
        wanted = np.isin(rows, some)
        both = _overlaps(np.searchsorted(some, rows[wanted]), codes[wanted], len(some))
        union = sizes[some][:, None] + sizes[some] - both
        near[np.ix_(some, some)] &= 100 * both >= percent * union
    return near


def possible_links(sizes: np.ndarray, lists: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets can still be similar, given the first n-grams of each, as a square matrix.

    Up to the place where the shorter of two beginnings ends, both sets are known.  What
    they have in common there, plus all the smaller rest, is the most they can share.
    """
    n = len(sizes)
    ends = np.array([each[-1] for each in lists])
    known = np.stack([np.searchsorted(each, ends) for each in lists])
    # Shortened codes can repeat in a list; the second one then only matches another second one.
    numbered = [each * 65536 + np.arange(len(each)) - np.searchsorted(each, each) for each in lists]
    shared = _overlaps(np.repeat(np.arange(n), list(map(len, lists))), np.concatenate(numbered), n)
    rest = sizes[:, None] - known
    most = shared + np.minimum(rest, rest.T)
    near = 100 * most >= percent * (sizes[:, None] + sizes - most)
    np.fill_diagonal(near, False)
    return near & (shared > 0)


def packed(codes: np.ndarray) -> bytes:
    """The upper 40 bits of each code, which tell the n-grams of a few texts apart."""
    return (codes >> (_BITS - 39)).astype(">i8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The codes that :func:`packed` has shortened, in the same order."""
    wide = np.zeros((len(data) // 5, 8), dtype=np.uint8)
    wide[:, 3:] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 5)
    return wide.view(">i8").ravel().astype(np.int64) << (_BITS - 39)


def connected_to(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it is connected with."""
    label, before = np.arange(len(near)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
    return label


def _groups(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[pa.Scalar]]]:
    """Every group in a table of several: the row of its smallest id, ids in order, sizes and code lists."""
    at, low, high, ids, sizes = (table[name].to_numpy() for name in ("at", "low", "high", "id", "size"))
    codes = table["codes"]
    order = np.lexsort((ids, high, low, at))
    keys = np.stack([at, low, high])[:, order]
    for rows in np.split(order, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1):
        if len(rows) > 1:
            yield rows[0], ids[rows], sizes[rows], [codes[int(row)] for row in rows]


def _still_possible(percent: int):
    """Function for a table of groups: the texts that can still have a similar one in theirs.

    They meet again at the smallest id that such pairs connect them with.  Texts that share
    several n-grams, each with other strangers, thus meet once and not in every group.  The
    blocks of a large group go on meeting where they did, as each two blocks see only a part.
    """

    def possible(table: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        at, whole = table["at"].to_numpy(), table["whole"].to_numpy()
        for row, ids, sizes, lists in _groups(table):
            firsts = [each.values.to_numpy().astype(np.int64) for each in lists]
            near = possible_links(sizes, firsts, percent)
            kept = near.any(axis=1)
            found.append((ids[connected_to(near)][kept] if whole[row] else np.full(kept.sum(), at[row]), ids[kept]))
        at, ids = map(np.concatenate, zip(*found))
        return pa.table({"at": at, "id": ids})

    return possible


def _connecting_links(percent: int):
    """Function for a table of groups: pairs that connect all linked texts of each."""

    def links(table: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for _, ids, sizes, lists in _groups(table):
            near = linked_sets(sizes, np.concatenate([unpacked(each.as_py()) for each in lists]), percent)
            label = connected_to(near)
            joined = label != np.arange(len(ids))
            found.append((ids[label[joined]], ids[joined]))
        a, b = map(np.concatenate, zip(*found))
        return pa.table({"a": a, "b": b})

    return links


def _in_blocks(meetings: DataFrame, lists: DataFrame) -> DataFrame:
    """Texts with their codes, dealt to tasks group by group.  Of a large group each two
    blocks of texts form a group of their own; small groups travel together and are ``whole``."""
    sizes = meetings.groupBy("at").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    large = written(sizes.where("blocks > 1"), "large-groups")
    blocks = F.coalesce("blocks", F.lit(1).cast("bigint"))
    mine = F.pmod(F.xxhash64("id"), blocks)
    dealt = meetings.join(large, "at", "left").select(
        "at", "id", (blocks == 1).alias("whole"), mine.alias("mine"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"),
    )
    bins = max(1, meetings.count() // BLOCK)
    low, high = F.least("mine", "other"), F.greatest("mine", "other")
    return dealt.select(
        "at", "id", "whole", low.alias("low"), high.alias("high"),
        F.pmod(F.xxhash64("at", low, high), F.lit(bins)).alias("bin"),
    ).join(lists, "id")


def similar_groups(
    docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The similarity groups of all texts: ``doc_id``, ``n_shingles`` (distinct ``n``-grams)
    and ``component_id``, the smallest id that the row reaches over links.

    Two texts link when they have at least ``percent`` percent of their distinct n-grams
    in common.  Missing and empty texts link with nothing.  Every input row comes back
    once, repeated rows too.  Rows without an id are counted but link with nothing and
    have no component.  Ids should name one text each; if one names several, all of
    their links count for it where it is the smallest id of its copies.

    Texts with equal n-grams are compared once.  The others meet at the smallest id that
    shares a first n-gram with them.  Most texts that only meet by chance are ruled out by
    their first n-grams alone, so whole sets are made for few.  A large group is compared
    in blocks, each two blocks apart from the others, and gives links that connect it,
    never all its pairs.
    """
    with text_batches(docs.sparkSession):
        rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
        common = docs.sparkSession.sparkContext.broadcast(_common_codes(rows, n, percent))

        @F.pandas_udf("size bigint, set binary, first array<bigint>")
        def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                found = []
                for codes in ngram_codes(texts, n):
                    first = marked_common(codes, common.value)[: first_size(len(codes), percent) if len(codes) else 0]
                    found.append((len(codes), blake2b(codes.tobytes(), digest_size=16).digest(), first))
                yield pd.DataFrame(found, columns=["size", "set", "first"])

        @F.pandas_udf("binary")
        def ordered_codes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([packed(marked_common(codes, common.value)) for codes in ngram_codes(texts, n)], dtype=object)

        known = written(rows.select("id", described("text").alias("d")).select("id", "d.*"), "ngram-sets")
        usable = known.where(F.col("id").isNotNull() & (F.col("size") > 0))
        classes = written(usable.groupBy("set").agg(F.min("id").alias("one")), "equal-sets")
        firsts = usable.select("id", F.explode("first").alias("code"))
        met = written(
            firsts.groupBy("code").agg(F.min("id").alias("at"), F.max("id").alias("last")).where("at < last").select("code", "at"),
            "shared-ngrams",
        )
        ones = classes.select(F.col("one").alias("id"))
        meetings = written(firsts.join(met, "code").select("at", "id").distinct().join(ones, "id", "left_semi"), "meetings")

        # Two bytes of a code keep its place in the order and are enough to rule pairs out.
        brief = F.transform("first", lambda code: F.least(F.shiftright(code, _BITS - 16), F.lit(32767)).cast("smallint"))
        possible = _in_blocks(meetings, usable.select("id", "size", brief.alias("codes")))
        possible = possible.groupBy("bin").applyInArrow(_still_possible(percent), "at bigint, id bigint")
        possible = written(possible.distinct(), "possible-links")

        wanted = written(possible.select("id").distinct(), "compared-texts")
        codes = rows.join(wanted, "id", "left_semi").select("id", ordered_codes("text").alias("codes"))
        size = (F.length("codes") / 5).cast("bigint")
        # Filtered only after writing: Spark would push a filter, and the shingling, below the join.
        sets = written(codes.withColumn("size", size), "compared-sets").where("size > 0")
        links = _in_blocks(possible, sets).groupBy("bin").applyInArrow(_connecting_links(percent), "a bigint, b bigint")
        roots = connected_components(links)
    found = classes.join(roots, F.col("one") == F.col("node"), "left").select("set", F.coalesce("root", "one").alias("group"))
    return known.join(found, "set", "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.col("group")).otherwise(F.col("id")).alias("component_id"),
    )


def one_of_each_group(
    docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The row of ``docs`` with the smallest id of each similarity group.

    Of rows that repeat an id one stays.  Rows without an id belong to no group and stay,
    as do missing and empty texts.
    """
    groups = similar_groups(docs, n, percent, id_col, text_col)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(written(first, "kept-documents"), id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
