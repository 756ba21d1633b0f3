"""Language identification by compression.

For each language a sample of labelled text becomes a zstandard raw-content
dictionary.  A text is encoded with every dictionary, and the language whose
dictionary makes it smallest wins: text compresses best after text like it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bytes of normalised text in one language's dictionary.
DICTIONARY_BYTES = 96 * 1024
#: Labelled rows read for one dictionary; all of them have an equal share in it.
SAMPLE_ROWS = 200
#: Texts are encoded in blocks of this size, so that the dictionary counts in each.
BLOCK_BYTES = 8 * 1024
#: A guess is accepted when the runner-up needs at least this share more bytes.
MIN_MARGIN = 0.01
#: Texts are encoded fast; where the runner-up is this close, they are encoded again with care.
LEVEL = 3
CAREFUL_LEVEL = 12
CLOSE_MARGIN = 0.05

_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normalised(text: str) -> bytes:
    """Lower-cased words of ``text`` with single spaces, without ASCII digits and marks."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def learn_dictionaries(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rows: int = SAMPLE_ROWS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Dictionary content per language of ``labelled``, the most frequent language first.

    It is fitted on at most ``rows`` texts per language, those with the smallest
    hash, and takes a piece from a place in each that depends on the hash, too.  Rows
    without text or language are left out.  The different texts are first thinned by hash to a few times
    that number, so no task ranks a whole language.
    """
    labelled = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0)
    )
    order = F.xxhash64("text")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(order).alias("texts")).collect()
    counts = {row["lang"]: row["rows"] for row in sizes}
    if not counts:
        return {}
    share = F.element_at(
        F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, 4.0 * rows / row["texts"]))]),
        F.col("lang"),
    )
    piece = max(dictionary_bytes // rows, 1)
    start = 1 + F.pmod(F.shiftright(order, 20), F.greatest(F.length("text") - piece + 1, F.lit(1)))
    thinned = labelled.where(F.pmod(order, F.lit(1_000_000)) < share * 1_000_000).select(
        "lang", F.col("text").substr(start.cast("int"), F.lit(piece)).alias("text"), order.alias("order")
    )
    ranked = thinned.dropDuplicates(["lang", "order"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    )
    samples: dict[str, list[bytes]] = {lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))}
    for row in ranked.where(F.col("rank") <= rows).orderBy("lang", "rank").collect():
        # Letters beyond ASCII take several bytes each.
        samples[row["lang"]].append(normalised(row["text"])[:piece])
    return {lang: b" ".join(texts) for lang, texts in samples.items()}


def _encoders(dictionaries: dict[str, bytes], level: int) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in dictionaries.values():
        known = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=level)
        made.append(zstandard.ZstdCompressor(dict_data=known, level=level, write_dict_id=False))
    return made


class Encoders:
    """The languages' zstandard encoders, fast and careful ones."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.langs = list(dictionaries)
        self.fast = _encoders(dictionaries, LEVEL)
        self.careful = _encoders(dictionaries, CAREFUL_LEVEL)

    def guess(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and margin of ``text``."""
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        plain = normalised(text)
        blocks = [plain[at : at + BLOCK_BYTES] for at in range(0, len(plain), BLOCK_BYTES)] or [b""]
        for encoders in (self.fast, self.careful):
            sizes = [sum(len(encoder.compress(block)) for block in blocks) for encoder in encoders]
            least, *others = sorted(sizes)
            margin = others[0] / least - 1 if others else 1.0
            if margin >= CLOSE_MARGIN:
                break
        weight = sum(math.exp(-50 * (size / least - 1)) for size in others)
        return self.langs[sizes.index(least)], 1 / (1 + weight), margin


def guess_language(text: str, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang``, ``score`` and ``margin`` for the text column ``text``.

    ``lang`` is the language with the smallest encoding (ties: the first of ``dictionaries``), or
    ``und`` for a missing text or one without a letter, with score and margin 0.
    ``score`` lies between 0 and 1; ``margin`` is the share by which the runner-up's
    encoding is larger.  Whole texts are encoded, block by block.
    """
    known = dictionaries

    @F.pandas_udf("lang string, score double, margin double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = Encoders(known)
        for texts in batches:
            yield pd.DataFrame([encoders.guess(t) for t in texts], columns=["lang", "score", "margin"])

    return guess(F.col(text))


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``language`` to every row: the guess of :func:`guess_language` and
    ``accepted``, false where the margin is under ``min_margin`` and the guess should
    not be relied on.  An existing column of that name is replaced."""
    return docs.withColumn("language", guess_language(text_col, dictionaries)).withColumn(
        "language",
        F.col("language").withField(
            "accepted", (F.col("language.lang") != UNKNOWN) & (F.col("language.margin") >= min_margin)
        ),
    )
