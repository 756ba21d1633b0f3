"""Exact removal of repeated passages against a count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from viralytics.llm import repeated_passages
from viralytics.llm.repeated_passages import common_prefixes, drop_repeated_passages, suffix_array, words_at

SCHEMA = "doc_id bigint, text string, key string, spans int, row int"


def plain_passages(texts, size):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(text[at : at + size] for text in texts for at in range(len(text) - size + 1))
    found = []
    for text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - size + 1):
            if counts[text[at : at + size]] > 1:
                gone[at : at + size] = [True] * size
        runs = sum(now and not before for now, before in zip(gone, [False, *gone]))
        found.append((len(text), runs, bytes(byte for byte, out in zip(text, gone) if not out)))
    return found


def test_suffixes_and_common_prefixes():
    pick = random.Random(1)
    for _ in range(60):
        text = bytes(pick.choice(b"ab\0") for _ in range(pick.randrange(1, 200)))
        words = words_at(np.frombuffer(text, np.uint8))
        order, _ = suffix_array(words)
        assert list(order) == sorted(range(len(text)), key=lambda at: text[at:])
        shared = common_prefixes(words, order, np.arange(len(text)), 20)
        for slot in range(1, len(text)):
            one, other = text[order[slot] :], text[order[slot - 1] :]
            same = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
            assert shared[slot] == min(same, 20)


@pytest.mark.parametrize("partitions", [1, 12])
def test_passages_in_one_and_in_many_shards(spark, partitions):
    pick = random.Random(partitions)
    common = ["".join(pick.choices("abcdé ", k=90)) for _ in range(4)]

    def own():
        return "".join(pick.choices("abcdefghijk é", k=pick.randrange(60)))

    texts = [own() + pick.choice(common)[pick.randrange(50) :] + own() for _ in range(120)]
    texts += [own() + common[0][:40] + own() + common[0][10:55] + common[1] for _ in range(20)]
    texts += ["copy " * 20] * 30 + ["a" * 300, "ab" * 90, None, "", "short", "é" * 12, "é" * 11]
    rows = [(i % 50, text, "k", 1, 2) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    found = drop_repeated_passages(docs, min_bytes=24)
    assert found.columns == ["doc_id", "text", "key", "spans", "row", "passages"]
    found = sorted((row.passages.n_bytes, len(row.passages.removed), bytes(row.passages.kept)) for row in found.collect())
    assert found == sorted(plain_passages(texts, 24))


def test_every_window_of_a_long_document_starts_in_one_piece(monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 100)
    bounds, size = np.array([0, 30, 530, 540, 700]), 24
    starts = Counter(
        (row, at)
        for shard in repeated_passages._shards(bounds, size - 1)
        for row, start, end in shard
        for at in range(start, end - size + 1)
    )
    assert starts == Counter(
        (row, at) for row in range(4) for at in range(bounds[row], bounds[row + 1] - size + 1)
    )


def test_no_rows(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
