"""Find the licence of every file of a source tree.

Licence files, and the lines of other files that speak of a licence, are compared with
templates by the cosine of their TF-IDF vectors.  A file without a licence of its own
inherits from the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import hashlib
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written

# Notices by which files state their licence, with SPDX identifiers.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under the Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal license"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
#: Names of files that hold the licence of their directory.
LICENSE_FILE = r"(?i)(?:^|/)(?:licen[sc]e|copying|unlicense)(?:[.-][^/]*)?$"
#: Lines that may state a licence.
NOTICE = r"(?i)licen[sc]e|creative commons|public domain|permission is hereby granted|redistribution\W+and\W+use\W+in\W+source"
#: Words by which a file that speaks of no licence reserves all rights, and the name for that.
RESERVED = r"(?i)\ball\W+rights\W+reserved\b"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
#: The conditions of a BSD licence, which files hold in full and without naming the licence.
CONDITIONS = r"(?is)redistribution\W+and\W+use\W+in\W+source.{1,4000}?possibility\W+of\W+such\W+damage"
#: Smallest cosine at which a notice counts as its nearest template.
MIN_COSINE = 0.6
#: The same for full licence texts, which resemble each other much more than short notices.
MIN_TEXT_COSINE = 0.92


@cache
def full_texts() -> tuple[tuple[str, str], ...]:
    """The full licence texts to compare with, each with its SPDX identifier."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return tuple((file.stem, file.read_text(encoding="utf-8")) for file in files)


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _phrase(text: Column) -> Column:
    """The terms of a text in order, whatever its line breaks and marks."""
    return F.concat(F.lit(" "), F.array_join(_terms(text), " "), F.lit(" "))


def _key(notice: Column) -> Column:
    """A short stand-in for a notice, which can be a long licence text."""
    return F.md5(notice.cast("binary")).alias("key")


def match_templates(notices: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The nearest template of each notice, if near enough: ``key``, ``license``, ``cosine``,
    whether the notice is a ``full`` licence text, and else the licences whose full text it
    is a ``part_of``.  Ties go to the first licence by name.  ``notices`` are pairs of a ``key``
    and the ``notice`` it stands for; a notice that many files hold is compared once.

    Term weights follow from how many notices and templates hold a term.  The terms are
    joined with those of the templates, a fixed short table.
    """
    spark = notices.sparkSession
    templates = spark.createDataFrame([*TEMPLATES, *full_texts()], "license string, text string")
    full = F.col("template").isin([hashlib.md5(text.encode()).hexdigest() for _, text in full_texts()])
    texts = notices.where(F.col("notice").isNotNull()).dropDuplicates(["key"])
    both = texts.select("key", "notice", F.lit("").alias("license")).unionAll(
        templates.select(_key(F.col("text")), F.col("text").alias("notice"), "license")
    )
    terms = written(
        both.select("key", "license", F.explode(_terms(F.col("notice"))).alias("term"))
        .groupBy("key", "license", "term")
        .agg(F.count(F.lit(1)).alias("n")),
        "notice-terms",
    )
    n_texts = terms.select("key", "license").distinct().count()
    weights = terms.groupBy("term").agg((F.log(F.lit(n_texts + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("idf"))
    vectors = terms.join(weights, "term").withColumn("weight", F.col("n") * F.col("idf"))
    lengths = vectors.groupBy("key", "license").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    vectors = written(
        vectors.join(lengths, ["key", "license"]).select(
            "key", "license", "term", (F.col("weight") / F.col("length")).alias("weight")
        ),
        "notice-vectors",
    )
    known = vectors.where(F.col("license") != "").select(
        F.col("key").alias("template"), F.col("license").alias("named"), "term", F.col("weight").alias("with")
    )
    cosines = (
        vectors.where(F.col("license") == "")
        .join(F.broadcast(known), "term")
        .groupBy("key", "template", "named")
        .agg(F.sum(F.col("weight") * F.col("with")).alias("cosine"))
        .withColumn("full", full)
        .where(F.col("cosine") >= F.when(F.col("full"), max(min_cosine, MIN_TEXT_COSINE)).otherwise(min_cosine))
    )
    best = cosines.groupBy("key").agg(F.min(F.struct((-F.round("cosine", 9)).alias("far"), "named", "full")).alias("best"))
    best = written(
        best.select("key", F.col("best.named").alias("license"), (-F.col("best.far")).alias("cosine"), "best.full"), "nearest-templates"
    )
    wholes = spark.createDataFrame(list(full_texts()), "whole string, text string").select("whole", _phrase(F.col("text")).alias("words"))
    parts = (
        texts.join(best.where(~F.col("full")).select("key"), "key")
        .select("key", _phrase(F.col("notice")).alias("phrase"))
        .join(F.broadcast(wholes), F.col("words").contains(F.col("phrase")))
        .groupBy("key")
        .agg(F.collect_set("whole").alias("part_of"))
    )
    return best.join(parts, "key", "left").withColumn("part_of", F.coalesce("part_of", F.array().cast("array<string>")))


def scan_licenses(
    files: DataFrame, path_col: str = "path", text_col: str = "text", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """One row per distinct path: ``path``, its ``licenses`` (sorted, null if none is known)
    and ``inherited_from``, the directory whose licence file gave them, else null.

    A file's own notices count before those of a directory.  A directory's licences are
    those of all licence files in it; the top directory is the empty string.  Rows that
    repeat a path count as one file.  Files without a path are left out, and a missing
    or empty text has no notices.  A file that reserves all rights and speaks of no licence
    inherits none; many licence texts hold these words too, and there they count for nothing.
    """
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).where(F.col(path_col).isNotNull())
    lines = F.filter(F.transform(F.split("text", r"\R"), F.trim), lambda line: line.rlike(NOTICE))
    lines = F.array_union(lines, F.regexp_extract_all("text", F.lit(CONDITIONS), F.lit(0)))
    stated = F.when(F.col("path").rlike(LICENSE_FILE), F.array_union(F.array("text"), lines)).when(F.col("text").rlike(NOTICE), lines)
    reserved = F.col("text").rlike(RESERVED) & ~F.col("text").rlike(NOTICE)
    # Only notices leave the scan, never whole ordinary files.
    notices = written(
        rows.select("path", reserved.alias("reserved"), F.explode_outer(stated).alias("notice")).select(
            "path", "reserved", _key(F.col("notice")), "notice"
        ),
        "notices",
    )
    matched = written(match_templates(notices, min_cosine), "matched-notices")
    license_ = F.coalesce("license", F.when(F.col("reserved"), F.lit(ALL_RIGHTS_RESERVED)))
    found = (
        notices.select("path", "reserved", "key")
        .join(matched, "key", "left")
        .where(license_.isNotNull())
        .groupBy("path")
        .agg(F.collect_set(F.struct(license_.alias("license"), "full", "part_of")).alias("found"))
    )
    # Licence texts name other licences; lines of a text that the file holds in full say nothing more.
    held = F.transform(F.filter("found", lambda one: F.coalesce(one["full"], F.lit(False))), lambda one: one["license"])
    said = F.filter("found", lambda one: ~F.coalesce(F.arrays_overlap(one["part_of"], "held"), F.lit(False)))
    licenses = F.array_distinct(F.array_union("held", F.transform(said, lambda one: one["license"])))
    own = written(found.withColumn("held", held).select("path", F.sort_array(licenses).alias("own")), "own-licenses")

    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    given = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(directory.alias("above")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("own")))).alias("given")
    )
    folders = notices.select(directory.alias("folder")).distinct()
    steps = F.split("folder", "/")
    upwards = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(upwards)).alias("above"))
        .join(given, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))
    )
    nearest = written(nearest, "nearest-licenses")
    paths = notices.select("path").distinct().withColumn("folder", directory)
    inherited = F.col("own").isNull()
    return paths.join(own, "path", "left").join(nearest, "folder", "left").select(
        "path",
        F.coalesce("own", "nearest.given").alias("licenses"),
        F.when(inherited, F.col("nearest.above")).alias("inherited_from"),
    )
