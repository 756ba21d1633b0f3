"""Corpus operators against plain Python on small rows made up for these tests."""

import random
import re
from itertools import combinations

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viralytics.llm.components import connected_components
from viralytics.llm.decontaminate import find_test_passages, hit_words, without_test_passages
from viralytics.llm.inner_products import top_inner_products
from viralytics.llm.language_id import identify_languages, learn_dictionaries
from viralytics.llm.licenses import full_texts, scan_licenses
from viralytics.llm.line_dedup import drop_boilerplate
from viralytics.llm.mixing import cycled_weights, mix_sources, repeated_documents
from viralytics.llm import ngram_join
from viralytics.llm.ngram_join import one_of_each_group, similar_groups
from viralytics.llm.personal_data import find_personal_data, mask_personal_data
from viralytics.llm.quality import keep_good
from viralytics.llm.url_filter import judge_urls

DOCS = "doc_id bigint, text string, source string, spare string"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, None) for i, t in enumerate(texts)], DOCS)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}, 200: 150}


def test_similar_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "one two", "ONE two", "  "]
    for length in (8, 30, 60, 200):
        base = words(rng, length)
        for edits in range(8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(length)] = "edit%d" % rng.randrange(99)
            texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 50)) for _ in range(30)]

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [grams(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = similar_groups(documents(spark, texts), n=4, percent=85).collect()
    assert {tuple(r) for r in found} == {(i, len(s), root[i]) for i, s in enumerate(sets)}
    assert len(found) == len(texts)


def test_possible_copies_meet_once_however_many_groups_they_share():
    # Texts 7 and 9 are alike and meet twice, each time with another stranger.
    alike, strange = list(range(10, 26)), list(range(500, 516))
    rows = [(at, id, alike if id in (7, 9) else [at, *strange]) for at in (1, 2) for id in (at, 7, 9)]
    at, ids, lists = zip(*rows)
    table = {"at": at, "id": ids, "low": [0] * 6, "high": [0] * 6, "size": [100] * 6}
    lists = pa.array(lists, pa.list_(pa.int16()))
    whole = ngram_join._still_possible(85)(pa.table(table | {"whole": [True] * 6, "codes": lists}))
    assert {tuple(r.values()) for r in whole.to_pylist()} == {(7, 7), (7, 9)}
    # Two blocks of a larger group see only a part of it, so its texts still meet where they did.
    parts = ngram_join._still_possible(85)(pa.table(table | {"whole": [False] * 6, "codes": lists}))
    assert {tuple(r.values()) for r in parts.to_pylist()} == {(1, 7), (1, 9), (2, 7), (2, 9)}


def test_one_of_each_group_keeps_columns_and_rows_without_id(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(5, text, "a", None), (2, text, "b", None), (2, text, "b", None), (None, text, "c", None), (7, None, None, None)]
    kept = one_of_each_group(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "source", "spare"]
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "7", "None"]


@pytest.mark.parametrize("width", [3, 12])
def test_inner_products_match_brute_force(spark, width):
    rng = random.Random(width)
    vectors = [[rng.gauss(0, 1 + i % 5) for _ in range(width)] for i in range(300)]
    vectors[20:24] = [vectors[19]] * 4
    rows = list(enumerate(vectors)) + [(900, None), (901, [1.0] * (width - 1) + [float("nan")]), (902, [None] * width)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = top_inner_products(table, table.where("vec_id % 50 = 0"), k=10, query_block=4)
    whole = [[int(1024 * x // 1) for x in v] for v in vectors]
    expected = set()
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:10])}
    assert {tuple(r) for r in found.collect()} == expected


def test_personal_data_matches_plain_patterns(spark):
    # Addresses and numbers are made up for this test.
    texts = [
        "mail ann@example.org, bob.b@x-1.example.com. or 10.0.0.255 and 1.2.3.256",
        "é👍 card 4111 1111 1111 1111 phone +49 (30) 1234-5678; 1234567890123",
        "ann@@b.c%d@e.f 1.2.3.4.5.6.7.8 ++1 2345678", "7" * 30000, "a" * 30000, None, "",
    ]
    found = find_personal_data(documents(spark, texts)).join(documents(spark, texts), "doc_id").orderBy("doc_id")
    rows = found.withColumn("masked", mask_personal_data(F.col("text"), F.col("spans"))).collect()
    spans = [[(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["spans"] if s["strict"]] for r in rows]
    assert spans[0] == [("email", "ann@example.org"), ("email", "bob.b@x-1.example.com"), ("ip", "10.0.0.255")]
    assert spans[1] == [("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678")]
    plain = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[2])
    assert spans[2] == [("email", m.group()) for m in plain] + [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert spans[3:] == [[], [], [], []]
    assert rows[1]["masked"].startswith("é👍 card <card> phone <phone>;")


def test_licenses_are_stated_or_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/LICENSE.txt", "SPDX-License-Identifier: Apache-2.0"),
        ("a/b/c/y.py", "# This work is licensed under the GNU General Public License, version 3."), ("a/z.py", None),
        ("other/x.py", "no licence is given here"), ("top.py", ""), (None, "Released under the MIT License."), ("a/z.py", None),
    ]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r["path"]: (r["licenses"], r["inherited_from"]) for r in found.collect()} == {
        "a/LICENSE": (["MIT"], None), "a/b/LICENSE.txt": (["Apache-2.0"], None), "a/b/c/x.py": (["Apache-2.0"], "a/b"),
        "a/b/c/y.py": (["GPL-3.0"], None), "a/z.py": (["MIT"], "a"), "other/x.py": (None, None), "top.py": (None, None),
    }


def test_reserved_rights_block_inheritance(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a.py", "# Copyright Example Ltd. All rights reserved.\ncode"), ("b.py", "code"),
        ("c.py", "All rights reserved.\nUse of this source code is governed by a BSD-style license"), ("own/COPYING", "All Rights Reserved"), ("own/d.py", ""),
    ]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"))
    reserved = ["LicenseRef-All-Rights-Reserved"]
    assert {r["path"]: (r["licenses"], r["inherited_from"]) for r in found.collect()} == {
        "LICENSE": (["MIT"], None), "a.py": (reserved, None), "b.py": (["MIT"], ""), "c.py": (["BSD-3-Clause"], None),
        "own/COPYING": (reserved, None), "own/d.py": (reserved, "own"),
    }


def test_full_licence_texts_are_known(spark):
    texts = dict(full_texts())
    bsd = texts["BSD-3-Clause"].replace("<copyright holder>", "Example Ltd").replace("copyright holder nor", "Example Ltd nor")
    bsd = bsd[bsd.index("Copyright") :]
    files = [(f"{name}/LICENSE", text) for name, text in texts.items()] + [
        ("bsd/LICENSE", bsd), ("bsd/a.c", "code"), ("head.c", "\n".join(f" * {line}" for line in bsd.splitlines()) + "\ncode"),
        ("both/LICENSE", texts["Apache-2.0"] + "\n\n" + texts["MIT"]),
    ]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r["path"]: r["licenses"] for r in found.collect()} == {f"{name}/LICENSE": [name] for name in texts} | {
        "bsd/LICENSE": ["BSD-3-Clause"], "bsd/a.c": ["BSD-3-Clause"], "head.c": ["BSD-3-Clause"], "both/LICENSE": ["Apache-2.0", "MIT"],
    }


def test_url_rules_match_a_plain_search(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    urls = ["http://A.Example.org/es/1", "https://example.org/en?x", "http://b.com/de/", "http://b.com/DE/", "b.com/de/", None, "x://", "ftp://notorg/"]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert [(r["judgement"]["rule"], r["judgement"]["verdict"]) for r in found] == [
        ("example.org/es/", "block"), ("org/", "allow"), ("com/de/", "block"), *[(None, "allow")] * 5
    ]


def test_boilerplate_goes_and_other_lines_stay(spark):
    texts = [f"Menu\nline {i}\n  own {i}" for i in range(20)] + [None, ""]
    rows = {r["doc_id"]: r for r in drop_boilerplate(documents(spark, texts)).collect()}
    assert [rows[i]["text"] for i in range(20)] == [f"line {i}\n  own {i}" for i in range(20)]
    assert rows[20]["text"] is None and rows[21]["text"] == "" and rows[3]["dropped_lines"] == 1


def test_boilerplate_on_few_of_the_pages_goes(spark):
    own = [f"first {i}\nsecond {i}" for i in range(300)]
    texts = [f"{t}\nSubscribe" if i < 9 else f"{t}\nTwice" if i < 11 else t for i, t in enumerate(own)]
    rows = {r["doc_id"]: r["text"] for r in drop_boilerplate(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(300)] == own[:9] + texts[9:]


def test_one_of_near_copies_keeps_what_they_share(spark):
    rng = random.Random(5)
    article = [" ".join(words(rng, 12)) for _ in range(10)]
    copies = ["\n".join([*article[: i % 10], f"changed {i}", *article[i % 10 + 1 :]]) for i in range(60)]
    menu = "Home\nNews\nImprint\n"
    others = [menu + "\n".join(" ".join(words(rng, 12)) for _ in range(5)) for _ in range(60)]
    rows = {r["doc_id"]: r["text"] for r in drop_boilerplate(documents(spark, copies + others)).collect()}
    assert [rows[60 + i] for i in range(60)] == [t.removeprefix(menu) for t in others]
    left = [line for i in range(60) for line in rows[i].split("\n")]
    assert sorted(left) == sorted([*article, *[f"changed {i}" for i in range(60)]])


def test_thin_pages_lose_their_menu_and_survive(spark):
    rng = random.Random(6)
    menu = [f"Menu entry {c}" for c in "abcdefghijkl"]
    own = [" ".join(words(rng, 4, 5000)) for _ in range(300)]
    pages = drop_boilerplate(documents(spark, ["\n".join([*menu, line]) for line in own])).drop("dropped_lines")
    rows = {r["doc_id"]: r["text"].split("\n") for r in one_of_each_group(pages).collect()}
    assert [rows[i][-1] for i in range(300)] == own
    assert sorted(line for lines in rows.values() for line in lines[:-1]) == menu


def test_code_keeps_its_brackets_and_keywords(spark):
    texts = [f"open({i}) {{\n  do\n    run{i}()\n  done\n  do\n    stop{i}()\n  done\n}}\n---" for i in range(300)]
    rows = {r["doc_id"]: r["text"] for r in drop_boilerplate(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(300)] == texts


def test_test_passages_are_found_with_offsets(spark):
    item = [f"t{i}" for i in range(14)]
    texts = ["É before, " + " ".join(item[2:13]).upper() + "! after", " ".join(item[:9]), "short Answer", None, ""]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, "short answer"), (3, None), (4, "...")], "item_id int, text string")
    rows = find_test_passages(documents(spark, texts), tests).orderBy("doc_id").collect()
    hit = rows[0]["contamination"]["hits"][0]
    assert texts[0][hit["start"] : hit["end"]] == " ".join(item[2:13]).upper()
    assert [r["contamination"]["items"] for r in rows] == [["1"], [], ["2"], [], []]
    assert sorted(r["doc_id"] for r in without_test_passages(documents(spark, texts), tests).collect()) == [1, 3, 4]


def test_test_passages_match_brute_force_in_parts_of_few_words(spark):
    rng = random.Random(8)
    items = [" ".join(words(rng, rng.randrange(1, 60), 90)) for _ in range(40)] + [None, "!"]
    texts = []
    for _ in range(80):
        text = words(rng, 30, 90)
        for item in rng.choices(items[:40], k=2):
            text += item.split()[rng.randrange(4) :][: rng.randrange(8, 30)] + words(rng, 5, 90)
        texts.append(" ".join(text))

    def windows(item):
        w = (item or "").replace("!", "").split()
        return {tuple(w[i : i + 10]) for i in range(max(1, len(w) - 9))} if w else set()

    expected = []
    for text in texts:
        w, hit, found = text.split(), set(), set()
        for number, item in enumerate(items):
            for window in windows(item):
                places = [i for i in range(len(w) - len(window) + 1) if tuple(w[i : i + len(window)]) == window]
                hit |= {i + k for i in places for k in range(len(window))}
                found |= {str(number)} if places else set()
        expected.append((len(w), len(hit), sorted(found)))
    tests = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    for limits in ({}, {"most_words": 25}, {"part_chars": 1500, "most_words": 12}):
        rows = find_test_passages(documents(spark, texts), tests, **limits).withColumn("n_hit", hit_words())
        found = [(r["contamination"]["n_words"], r["n_hit"], r["contamination"]["items"]) for r in rows.orderBy("doc_id").collect()]
        assert found == expected


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    docs = documents(spark, [" ".join(words(rng, rng.randrange(1, 60))) for _ in range(400)] + [None, ""])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 7 > 0, F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b")))
    mixed = mix_sources(docs, cycled_weights(docs, (3, 1, 2))).select("source", "mix.*")
    sums = mixed.groupBy("source").agg(F.sum("taken"), F.first("target"), F.first("source_size"), F.sum("size")).collect()
    assert sum(r[2] for r in sums) == pytest.approx(1.5 * sum(r[3] for r in sums))
    for _, taken, target, size, own in sums:
        assert own == size and target <= 2 * size + 1e-6 and abs(taken - target) <= 2
    assert mixed.where("taken > 2 * size").count() == 0
    out = repeated_documents(mix_sources(docs, cycled_weights(docs, (3, 1, 2))))
    assert out.select(F.sum(F.size(F.split("text", " ")))).first()[0] == sum(r[1] for r in sums)


def test_languages_and_quality_are_learned(spark):
    rng = random.Random(9)
    sounds = {"x": ["ka", "to", "mi", "ra"], "y": ["schl", "oer", "unk", "eit"]}
    rows = []
    for i in range(120):
        lang = "xy"[i % 2]
        text = " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(60))
        rows.append((i, text if i % 4 < 2 else text.upper() + "!!! ###" * 20, lang))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = learn_dictionaries(docs.where("doc_id < 60"))
    guessed = identify_languages(docs.where("doc_id >= 60"), known).collect()
    assert sum(r["language"]["lang"] == r["lang"] for r in guessed) >= 58
    labels = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 4 < 2).cast("int").alias("quality"))
    kept = {r["doc_id"] for r in keep_good(docs, labels).collect()}
    assert len(kept ^ {i for i in range(120) if i % 4 < 2}) <= 3


def test_a_language_of_few_texts_copied_often_is_learned(spark):
    rows = [(f"{lang} text", lang) for lang in ("ka", "to", "mi", "ra") for _ in range(1000)]
    known = learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"), rows=2)
    assert known == {lang: f"{lang} text".encode() for lang in ("ka", "to", "mi", "ra")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    tests = spark.createDataFrame([], "item_id int, text string")
    files = spark.createDataFrame([], "path string, text string")
    results = [
        similar_groups(none), one_of_each_group(none), find_personal_data(none), scan_licenses(files), drop_boilerplate(none),
        without_test_passages(none, tests), mix_sources(none, cycled_weights(none, (1.0,))),
        judge_urls(none.withColumnRenamed("text", "url"), [("org/", "allow")]),
        keep_good(none, spark.createDataFrame([], "doc_id bigint, quality int")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_common_ngrams_are_counted_over_all_texts(spark):
    # 19,000 texts of one n-gram each: one stands in six of them, another in five.
    place = F.when(F.col("id") < 6, "six times in all").when(F.col("id") < 11, "five times in all").otherwise(F.concat(F.lit("only once "), "id"))
    texts = spark.range(19_000).select("id", place.alias("text"))
    six = [int(codes[0]) for codes in ngram_join.ngram_codes(pd.Series(["six times in all"]), 4)]
    assert ngram_join._common_codes(texts, 4, 80).tolist() == six
