"""The stages of the corpus pipeline on small rows made up for these tests."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _tables(spark, folder):
    rng = random.Random(4)

    def prose(n):
        return " ".join("".join(rng.choices("etaoinshr", k=rng.randrange(2, 8))) for _ in range(n))

    passage = prose(12)
    texts = {i: "Menu and imprint\n" + prose(80) for i in range(60)}
    texts |= {i: "\n".join("#$%& 77 X! " * 12 for _ in range(3)) for i in range(60, 90)}
    texts |= {90: texts[5], 91: texts[5] + " end", 92: prose(40) + " " + passage, 93: prose(20_000), 94: None, 95: ""}
    rows = [(i, t, "en", None if i % 9 == 0 else "big" if i % 3 else "small", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows + [rows[7]], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(90)] + [(94, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_what_it_is_for(spark, tmp_path):
    _tables(spark, tmp_path)
    ids = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text").collect()}
    assert not set(range(60, 90)) & set(ids), "junk stays"
    assert not {90, 91, 92} & set(ids), "copies or test passages stay"
    assert set(range(60)) | {93} == set(ids) - {94, 95}, "clean documents go"
    assert sum("Menu and imprint" in (t or "") for i, t in ids.items() if i % 9) == 0


def test_stages_keep_columns_with_names_they_use_themselves(spark, tmp_path):
    _tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    names = ["contamination", "statistics", "boilerplate", "dropped_lines", "id", "size", "set", "label"]
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert out.select(*names).distinct().collect() == [tuple(f"own {name}" for name in names)]
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    last = corpus_pipeline.STAGES[-1][1]
    assert last(spark, docs, str(tmp_path)).count() > 0 and last(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_the_mix_holds_whole_documents(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(20, 60))) for _ in range(6000)]
    rows = [(i, t, "en", "abc"[i % 3], len(t)) for i, t in enumerate(texts)]
    mixed = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path))
    found = mixed.select("doc_id", "text", "source", "mix.target").collect()
    assert all(r["text"] == texts[r["doc_id"]] for r in found)
    for source in "abc":
        own = [r for r in found if r["source"] == source]
        assert abs(sum(len(r["text"].split()) for r in own) / own[0]["target"] - 1) < 0.01
