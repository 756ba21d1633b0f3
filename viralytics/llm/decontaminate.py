"""Find passages of test sets inside documents.

Test items are cut into windows of ten consecutive words.  All windows go into
one Aho-Corasick automaton, and each document is scanned once, from its first
word to its last.  The automaton works on word codes: every distinct word of the
test items is one character, any other word is a character that no window holds.
A match position is therefore a word position, and the words' places in the
original text turn it back into character offsets.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from .columns import free_names

WINDOW_WORDS = 10
#: Test text held by one automaton.  Larger test sets are scanned in several passes.
PART_CHARS = 2_000_000
#: Different words that one automaton can tell apart, as each of them is one character.
MOST_WORDS = 1_000_000

# A word is a run of ASCII letters and digits and of anything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_FOUND = (
    "n_words bigint, hits array<struct<first_word: int, last_word: int, start: int, end: int>>, "
    "items array<string>"
)


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text`` in order, with A-Z lower-cased; none for a missing text."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


def _word_code(index: int) -> str:
    """The ``index``-th usable character after the one kept for unknown words."""
    return chr(index + 1 if index + 1 < 0xD800 else index + 0x801)


class WindowFinder:
    """The automaton over all word windows of ``items``, pairs of (item id, text)."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.codes: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item_id, text in items:
            words = words_of(text)
            for word in words:
                if word not in self.codes:
                    self.codes[word] = _word_code(len(self.codes))
            coded = "".join(map(self.codes.__getitem__, words))
            for at in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault(coded[at : at + window], set()).update([] if item_id is None else [item_id])
        self.automaton = ahocorasick.Automaton()
        for coded, ids in owners.items():
            self.automaton.add_word(coded, (len(coded), ids))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: str | None, hits: list, items: list) -> tuple[int, list[dict], list[str]]:
        """Word count, merged runs of hit words and ids of the items found, together
        with the ``hits`` and ``items`` that earlier scans of the same text gave."""
        words, found = words_of(text), set(items)
        spans = [(hit["first_word"], hit["last_word"]) for hit in hits]
        before = len(spans)
        if words and not self.empty:
            code = self.codes.get
            for last, (length, ids) in self.automaton.iter("".join([code(word, "\0") for word in words])):
                spans.append((last - length + 1, last))
                found |= ids
        if len(spans) == before:
            return len(words), list(hits), sorted(found)
        runs: list[list[int]] = []
        for first, last in sorted(spans):
            if runs and first <= runs[-1][1] + 1:
                runs[-1][1] = max(runs[-1][1], last)
            else:
                runs.append([first, last])
        places = [match.span() for match in WORD.finditer(text)]
        merged = [
            {"first_word": a, "last_word": b, "start": places[a][0], "end": places[b][1]} for a, b in runs
        ]
        return len(words), merged, sorted(found)


def finders_of(items: list[tuple[str | None, str | None]], window: int, most_words: int) -> list[WindowFinder]:
    """Automata that together hold the windows of ``items``, each with at most
    ``most_words`` different words (or one window, if that has more)."""
    size = max(most_words, window)
    groups: list[tuple[list, set[bytes]]] = []
    for item_id, text in items:
        words = words_of(text)
        # Pieces of a long item overlap, so every window lies in one of them.
        for at in range(0, max(len(words) - window + 1, 1), size - window + 1):
            piece = words[at : at + size]
            if not groups or len(groups[-1][1]) + len(set(piece) - groups[-1][1]) > most_words:
                groups.append(([], set()))
            groups[-1][0].append((item_id, b" ".join(piece).decode("utf-8", "replace")))
            groups[-1][1].update(piece)
    return [WindowFinder(group, window) for group, _ in groups]


_KEPT: dict[str, list[WindowFinder]] = {}


def _kept_finders(name: str, items: Broadcast, window: int, most_words: int) -> list[WindowFinder]:
    """The automata of the part ``name``, built once in each Python worker."""
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = finders_of(items.value, window, most_words)
    return _KEPT[name]


def find_test_passages(
    docs: DataFrame,
    tests: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    part_chars: int = PART_CHARS,
    most_words: int = MOST_WORDS,
) -> DataFrame:
    """Add ``contamination`` to every row of ``docs``: its ``n_words``, the ``hits``
    (runs of words inside an occurring window, as word positions and as character
    offsets, end exclusive) and the ids of the ``items`` found, sorted as strings.

    A test item with fewer than ``window`` words is one window; one without words
    is ignored.  An item without an id marks words but is not listed.  A missing or
    empty text has no words.  Every input row comes back once, repeated rows too.
    An existing column named ``contamination`` is replaced.

    One automaton holds at most about ``part_chars`` characters of test text, so a
    task's memory is bounded.  A larger test set is split by hash and the documents
    are scanned once per part, written between the parts.  So is a part with more than
    ``most_words`` different words, but within the same pass.
    """
    tests = tests.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // part_chars) or 1
    spark = docs.sparkSession
    (earlier,) = free_names(docs, "earlier")
    out = docs.drop("contamination").withColumn(
        earlier, F.from_json(F.lit('{"n_words": 0, "hits": [], "items": []}'), _FOUND)
    )
    for part in range(parts):
        mine = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        items = spark.sparkContext.broadcast([tuple(row) for row in mine.distinct().collect()])
        name = uuid.uuid4().hex

        @F.pandas_udf(_FOUND)
        def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
            finders = _kept_finders(name, items, window, most_words)
            for texts, found in batches:
                rows = []
                for text, hits, ids in zip(texts, found["hits"], found["items"]):
                    n_words = len(words_of(text)) if not finders else 0
                    for finder in finders:
                        n_words, hits, ids = finder.scan(text, hits, ids)
                    rows.append((n_words, hits, ids))
                yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

        if part:
            out = written(out, "test-passages")
        out = out.withColumn(earlier, scan(F.col(text_col), F.col(earlier)))
    return out.withColumnRenamed(earlier, "contamination")


def hit_words(contamination: str = "contamination"):
    """Number of words inside an occurring window."""
    return F.aggregate(
        f"{contamination}.hits",
        F.lit(0).cast("bigint"),
        lambda total, hit: total + hit["last_word"] - hit["first_word"] + 1,
    )


def without_test_passages(docs: DataFrame, tests: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of any test item, with their own columns."""
    (found,) = free_names(docs, "contamination")
    kept = docs if "contamination" not in docs.columns else docs.withColumnRenamed("contamination", found)
    clean = find_test_passages(kept, tests, text_col).where(F.size("contamination.hits") == 0).drop("contamination")
    return clean.withColumnsRenamed({found: "contamination"} if found != "contamination" else {}).select(docs.columns)
