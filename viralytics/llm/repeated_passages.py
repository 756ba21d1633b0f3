"""Remove every passage that also occurs somewhere else, down to the byte.

A window is a string of ``min_bytes`` bytes of one document.  Each task puts its documents
into shards and sorts the suffixes of a shard (Larsson and Sadakane's refinement); common
prefixes of neighbours (Kasai's method) then show which windows the shard repeats.

Windows that a shard shares with other shards are found from samples.  Every window has an
anchor, the 40 bytes in it with the smallest hash, so equal windows have equal anchors.
The consecutive windows of one anchor make a stretch.  Stretches with an anchor of their own
are unique, equal stretches are repeats, and where stretches agree only in part, their
windows are divided into ever smaller blocks until each block agrees wholly or not at all.
Only hashes are grouped, so a passage may have any number of copies.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from .columns import free_names, text_batches

MIN_BYTES = 200
#: Text in one suffix array.  Longer documents are cut into overlapping pieces.
SHARD_BYTES = 1 << 20
#: Windows in one block while stretches are compared, from step to step.
BLOCKS = (16, 4, 1)

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_STEP_BACK = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_STRETCH = pa.struct([(name, pa.int64()) for name in ("shard", "anchor", "whole", "at", "first", "last")])
_CUT = pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(_SPAN)), ("kept", pa.binary())])
_CUT_DDL = "struct<n_bytes: bigint, removed: array<struct<start: bigint, end: bigint>>, kept: binary>"
_FOUND = pa.schema([("key", pa.binary()), ("repeats", pa.list_(_SPAN)), ("stretches", pa.list_(_STRETCH))])
_FOUND_DDL = (
    "key binary, repeats array<struct<start: bigint, end: bigint>>, stretches array<struct<shard: bigint, "
    "anchor: bigint, whole: bigint, at: bigint, first: bigint, last: bigint>>"
)


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position of ``text`` on as one number; zeros follow the end."""
    words = np.zeros(len(text) + 7, np.uint64)
    words[: len(text)] = text
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    return words


def suffix_array(words: np.ndarray, depth_noted: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the order of the text from there on, and which of them have a
    predecessor that agrees in at least about half of ``depth_noted`` bytes.

    Positions are sorted by eight bytes first.  Those that still tie are sorted by the rank
    of the position ``depth`` bytes on, which doubles the bytes compared every time.  These
    keys carry their place in the low bits, so plain sorting orders them; the text must be
    shorter than 2 MB for that.
    """
    n, depth = len(words), 8
    bits = np.uint64(n.bit_length())
    low = np.uint64((1 << n.bit_length()) - 1)
    order = np.argsort(words)
    keys = words[order]
    head = np.ones(n, bool)
    head[1:] = keys[1:] != keys[:-1]
    slots, rank, close = np.arange(n), np.empty(n, np.int64), np.zeros(n, bool)
    rank[order] = np.maximum.accumulate(np.where(head, slots, 0))
    while True:
        tied = ~(head & np.append(head[1:], True))
        slots = slots[tied]
        if depth <= depth_noted:
            close[:] = False
            close[slots] = True
        if not len(slots):
            return order, close
        at = order[slots]
        onward = at + depth
        # Past the end, the shorter suffix comes first.
        second = np.where(onward < n, rank[np.minimum(onward, n - 1)] + n, 2 * n - 1 - onward)
        keys = ((rank[at] * (2 * n) + second).astype(np.uint64) << bits) | np.arange(len(at), dtype=np.uint64)
        keys.sort()
        at = at[(keys & low).astype(np.int64)]
        order[slots] = at
        head = np.ones(len(at), bool)
        head[1:] = (keys[1:] ^ keys[:-1]) > low
        rank[at] = np.maximum.accumulate(np.where(head, slots, 0))
        depth *= 2


def common_prefixes(words: np.ndarray, order: np.ndarray, wanted: np.ndarray, most: int) -> np.ndarray:
    """For the ``wanted`` slots of the suffix array, the bytes shared with the slot before, up to ``most``.

    The text is passed from left to right.  A position shares at most one byte less with its
    neighbour than the position before it did, so nothing is compared twice.  Many
    stretches of 16 positions advance side by side.
    """
    n, lane = len(order), 16
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared, asked = np.zeros(n, np.int64), np.zeros(n, bool)
    asked[order[wanted]] = True
    lanes = np.unique(np.flatnonzero(asked) // lane) * lane
    known = np.zeros(len(lanes), np.int64)
    for step in range(lane):
        at = np.minimum(lanes + step, n - 1)
        other = before[at]
        known = np.where(other < 0, 0, np.maximum(known - 1, 0))
        active = np.flatnonzero((other >= 0) & (known < most))
        while len(active):
            a, b = at[active] + known[active], other[active] + known[active]
            inside = np.maximum(a, b) < n
            active, a, b = active[inside], a[inside], b[inside]
            differ = words[a] ^ words[b]
            same = np.full(len(active), 8)
            for width in range(8):
                same -= differ >= np.uint64(1 << (8 * width))
            known[active] += same
            active = active[(same == 8) & (known[active] < most)]
        # The zeros after the end of the text are not part of it.
        known = np.minimum(known, n - np.maximum(at, other))
        shared[at] = known
    return np.minimum(shared[order], most)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of ``width`` values from each position on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shard_repeats(text: np.ndarray, may_start: np.ndarray, min_bytes: int) -> tuple[np.ndarray, dict]:
    """Starts of windows that occur twice in ``text``, and its stretches.

    ``may_start`` marks the positions where a window lies within one document.  A window
    that occurs several times belongs to a stretch only where it comes first.
    """
    n, words = len(text), words_at(text)
    order, close = suffix_array(words, min_bytes)
    linked = np.zeros(n, bool)
    slots = np.flatnonzero(close)
    linked[slots] = common_prefixes(words, order, slots, min_bytes)[slots] >= min_bytes
    groups = np.flatnonzero(~linked)
    starts = may_start[order]
    members = np.add.reduceat(starts.astype(np.int64), groups)
    firsts = np.minimum.reduceat(np.where(starts, order, n), groups)
    group = np.cumsum(~linked) - 1
    repeated = order[starts & (members[group] > 1)]
    sampled = may_start.copy()
    sampled[repeated] = False
    sampled[firsts[firsts < n]] = True
    return np.sort(repeated), _stretches(words, np.flatnonzero(sampled), min_bytes)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    both = []
    for base in (_STEP, _STEP_BACK):
        powers = np.full(n, base)
        powers[0] = 1
        both.append(np.cumprod(powers))
    return both[0], both[1]


def _stretches(words: np.ndarray, starts: np.ndarray, min_bytes: int) -> dict:
    """Runs of consecutive window ``starts`` with the same anchor, and the hashes of both."""
    if not len(starts):
        return {name: starts for name in ("anchor", "whole", "at", "first", "last")}
    size = max(min_bytes // 5 // 8, 1) * 8
    n = len(words) - size + 1
    # A sum of all words times powers of an odd number hashes any part of the text, once the
    # part is shifted back to its start.
    powers, back = (values[: len(words)] for values in _powers(max(len(words), SHARD_BYTES)))
    sums = np.append(np.uint64(0), np.cumsum(_mixed(words) * powers))
    hashes = _mixed((sums[size - 7 : size - 7 + n] - sums[:n]) * back[:n])
    # With the position in the low bits, the first of equal anchors is the smallest.
    low = np.uint64((1 << n.bit_length()) - 1)
    smallest = _sliding_min((hashes & ~low) | np.arange(n, dtype=np.uint64), min_bytes - size + 1)
    at = (smallest[starts] & low).astype(np.int64)
    cut = np.flatnonzero((np.diff(starts) != 1) | (np.diff(at) != 0))
    first, last = starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]
    at = at[np.append(0, cut + 1)]
    whole = (sums[last + min_bytes - 7] - sums[first]) * back[first]
    for distance in (at - first, at - last):
        whole = _mixed(whole + distance.astype(np.uint64) * _MIX)
    return {"anchor": hashes[at].view(np.int64), "whole": whole.view(np.int64), "at": at, "first": first, "last": last}


def _shards(bounds: np.ndarray, overlap: int) -> Iterator[list[tuple[int, int, int]]]:
    """Pieces (document, start, end) of about ``SHARD_BYTES`` together; ``bounds`` are the
    document borders."""
    shard, size = [], 0
    for row in range(len(bounds) - 1):
        start, end = int(bounds[row]), int(bounds[row + 1])
        while end - start > overlap:
            if size and size + min(end - start, SHARD_BYTES) > SHARD_BYTES:
                yield shard
                shard, size = [], 0
            stop = min(end, start + SHARD_BYTES)
            shard.append((row, start, stop))
            size += stop - start
            if stop == end:
                break
            start = stop - overlap
    if shard:
        yield shard


def _lists(rows: np.ndarray, count: int, columns: list[np.ndarray], kind: pa.StructType) -> pa.ListArray:
    """One list of structs per row from columns that are sorted by row."""
    offsets = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind))
    return pa.ListArray.from_arrays(offsets, values)


def find_in_shards(min_bytes: int):
    """Function for ``mapInArrow``: repeats and stretches of (key, text) batches."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            spans, stretches = [], []
            for pieces in _shards(bounds, min_bytes - 1):
                text = np.concatenate([data[start:end] for _, start, end in pieces])
                row = np.array([row for row, _, _ in pieces])
                begin = np.cumsum([0] + [end - start for _, start, end in pieces])
                # From a place in the shard to one in the document.
                shift = np.array([start - int(bounds[row]) for row, start, _ in pieces]) - begin[:-1]
                may_start = np.ones(len(text), bool)
                for end in begin[1:]:
                    may_start[end - min_bytes + 1 : end] = False
                repeated, found = shard_repeats(text, may_start, min_bytes)
                piece = np.searchsorted(begin, repeated, "right") - 1
                cut = np.flatnonzero((np.diff(repeated) > min_bytes) | (np.diff(piece) != 0))
                if len(repeated):
                    head, tail = np.append(0, cut + 1), np.append(cut, len(repeated) - 1)
                    to_doc = shift[piece[head]]
                    spans.append((row[piece[head]], repeated[head] + to_doc, repeated[tail] + to_doc + min_bytes))
                piece = np.searchsorted(begin, found["first"], "right") - 1
                name = int.from_bytes(os.urandom(8), "big", signed=True)
                shard = np.full(len(piece), name)
                places = [found[name] + shift[piece] for name in ("at", "first", "last")]
                stretches.append((row[piece], shard, found["anchor"], found["whole"], *places))
            columns = []
            for found, kind in ((spans, _SPAN), (stretches, _STRETCH)):
                rows, *values = map(np.concatenate, zip(*found)) if found else [np.zeros(0, int)] * (len(kind) + 1)
                columns.append(_lists(rows, batch.num_rows, values, kind))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], schema=_FOUND)

    return find


def _shared_stretches(texts: DataFrame, stretches: DataFrame, min_bytes: int) -> DataFrame:
    """``key, start, end`` of what stretches have in common with other shards."""
    shared = stretches.groupBy("anchor").agg(
        F.min("shard").alias("lowest"), F.max("shard").alias("highest"), (F.min("whole") == F.max("whole")).alias("wholly")
    ).where("lowest != highest")
    known = written(stretches.join(shared.select("anchor", "wholly"), "anchor"), "shared-stretches")
    variants = written(
        known.where("not wholly").groupBy("anchor", "whole").agg(
            F.min("shard").alias("low"), F.max("shard").alias("high"), F.min(F.struct("key", "at", "first", "last")).alias("one")
        ),
        "stretch-variants",
    )
    equal = variants.where("low != high").select("anchor", "whole")
    whole_spans = known.where("wholly").unionByName(known.where("not wholly").join(equal, ["anchor", "whole"], "left_semi"))
    spans = whole_spans.select("key", F.col("first").alias("start"), (F.col("last") + min_bytes).alias("end"))

    asked = variants.groupBy("one.key").agg(
        F.collect_list(F.struct("anchor", "low", "high", "one.at", "one.first", "one.last")).alias("asked")
    )
    # Copies of a text have the same key, and one of them is enough.
    found = texts.groupBy("key").agg(F.first("text").alias("text")).join(asked, "key")
    found = found.select("key", F.encode("text", "UTF-8").alias("text"), F.explode("asked").alias("s")).select("key", "text", "s.*")
    # Windows are named by how far before the anchor they start, from ``near`` to ``far``.
    items = written(
        found.select(
            F.monotonically_increasing_id().alias("item"), "key", "anchor", "low", "high", "at", F.col("first").alias("origin"),
            F.col("text").substr((F.col("first") + 1).cast("int"), (F.col("last") - F.col("first") + min_bytes).cast("int")).alias("bytes"),
            (F.col("at") - F.col("last")).alias("near"), (F.col("at") - F.col("first")).alias("far"),
        ),
        "partly-equal",
    )

    def hashed(far: str, near: str) -> str:
        """Hash of what lies between the start of the window ``far`` and the end of the window ``near``."""
        return f"xxhash64(substring(bytes, cast(at - ({far}) - origin + 1 as int), cast(({far}) - ({near}) + {min_bytes} as int)))"

    left = items
    for width in BLOCKS:
        blocks = left.withColumn("block", F.explode(F.expr(f"sequence(near div {width}, far div {width})"))).withColumns({
            "near": F.expr(f"greatest(near, block * {width})"),
            "far": F.expr(f"least(far, block * {width} + {width - 1})"),
        }).select(
            "item", "key", "anchor", "low", "high", "at", "block", "near", "far",
            # All windows of the block, of this stretch or another one, have the core in common.
            F.expr(hashed(f"block * {width}", f"block * {width} + {width - 1}")).alias("core"),
            F.expr(f"xxhash64({hashed('far', 'near')}, near, far)").alias("extent"),
        )
        groups = ["anchor", "block", "core"]
        agree = blocks.groupBy(groups).agg(
            F.min("low").alias("lowest"), F.max("high").alias("highest"), (F.min("extent") == F.max("extent")).alias("wholly")
        ).where("lowest != highest").select(*groups, "wholly")
        compared = written(
            blocks.join(agree, groups).select("item", "key", "at", "near", "far", (F.col("low") == F.col("high")).alias("open"), "wholly"),
            "compared-blocks",
        )
        spans = spans.unionByName(
            compared.where("wholly and open").select(
                "key", (F.col("at") - F.col("far")).alias("start"), (F.col("at") - F.col("near") + min_bytes).alias("end")
            )
        )
        left = items.drop("near", "far").join(compared.where("not wholly").select("item", "near", "far"), "item")
    return spans


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge the spans of each text and take them out."""
    found = []
    for text, listed in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        text, merged, kept, at = text or b"", [], [], 0
        for start, end in sorted((span["start"], span["end"]) for span in listed or []):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        for span in merged:
            kept.append(text[at : span["start"]])
            at = span["end"]
        found.append({"n_bytes": len(text), "removed": merged, "kept": b"".join([*kept, text[at:]])})
    return pa.array(found, _CUT)


def drop_repeated_passages(docs: DataFrame, text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add ``passages`` to every row of ``docs``: the ``n_bytes`` of its text in UTF-8, the
    byte spans ``removed`` (end exclusive, neither overlapping nor touching) and the ``kept``
    bytes, which may begin or end within a character.

    A byte is removed if it lies in a string of ``min_bytes`` (16 or more) bytes that also starts
    anywhere else, in the same document or another one.  All copies go, the first included.
    Matches end with their document.  A missing text counts as an empty one; repeated rows
    repeat each other's text.  An existing column ``passages`` is replaced.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    docs = docs.drop("passages")
    key, spans = free_names(docs, "key", "spans")
    # What goes from a text depends on its content alone, so texts are known by their hash.
    docs = docs.withColumn(key, F.unhex(F.md5(F.col(text_col))))
    texts = docs.where(F.octet_length(text_col) >= min_bytes).select(F.col(key).alias("key"), F.col(text_col).alias("text"))
    with text_batches(docs.sparkSession, 2000):
        found = written(texts.mapInArrow(find_in_shards(min_bytes), _FOUND_DDL), "repeats-in-shards")
        stretches = found.select("key", F.explode("stretches").alias("s")).select("key", "s.*")
        own = found.select("key", F.explode("repeats").alias("s")).select("key", "s.*")
        # Copies find the same spans.
        removed = _shared_stretches(texts, stretches, min_bytes).unionByName(own).distinct().groupBy(F.col("key").alias(key))
        removed = written(removed.agg(F.collect_list(F.struct("start", "end")).alias(spans)), "repeated-spans")
    cut = docs.join(removed, key, "left").withColumn("passages", F.arrow_udf(_cut, _CUT_DDL)(text_col, spans))
    return cut.drop(key, spans)
