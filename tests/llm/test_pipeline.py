"""The corpus pipeline over small tables made up for this test."""

import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tablekit.llm import toxicity

CHANCE = random.Random(8)
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string"


def prose(words):
    return " ".join("".join(CHANCE.choices("abcdefgh", k=CHANCE.randrange(3, 8))) for _ in range(words))


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    toxic = {i for i in range(240) if i % 4 == 0}
    # "zorgling" stands for an insult
    texts = {i: prose(40) + (" you zorgling, zorgling " + prose(5)) * (i in toxic) for i in range(240)}
    copied, passage = prose(60), prose(40)
    texts |= {300: copied, 301: copied + " more", 302: copied, 310: prose(9) + " " + passage, 320: None, 321: "",
              322: "", 330: prose(20_000)}
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t or ""), "x") for i, t in texts.items()]
    rows.append((None, prose(30), None, "a", 0, None))
    folder = str(tmp_path)
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(240)], "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, expected = docs.columns, Counter([*texts, None])
    gone = {"toxicity": toxic, "near duplicates": {301, 302}, "benchmark leaks": {310}}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
        kept = Counter(r["doc_id"] for r in docs.select("doc_id").collect())
        if name in gone:
            expected = Counter({i: n for i, n in expected.items() if i not in gone[name]})
            assert kept == expected, name
        elif name == "source mix":
            assert kept.keys() <= expected.keys() and max(kept.values()) <= 3
            assert {320, 321, 322} <= kept.keys()  # documents without words carry no weight
            expected = kept
        else:
            assert kept == expected
        assert docs.columns == columns + ["shard"] * (name == "shards")
    assert {r["shard"] for r in docs.select("shard").distinct().collect()} == set(range(8))


def test_text_stages_send_python_small_batches(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(0, "none of these words")], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "repeat(concat('word', id, ' '), 15000) AS text", "'en' AS lang", "'a' AS source",
        "0L AS n_chars", "'x' AS component_id")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    for name, stage in corpus_pipeline.STAGES[:3]:
        spark.conf.unset(limit)
        stage(spark, docs.where("doc_id < 0"), folder)
        largest = max(r["size"] for r in docs.mapInArrow(sizes, "size bigint").collect())
        assert largest < 3_000_000, name


def test_word_beginnings_are_counted_where_a_batch_has_one_kind_of_text(spark):
    # One task gets a batch of clean texts after a batch with both kinds.
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    texts = spark.range(0, 40, 1, 1).selectExpr("'plain' AS text", "int(id = 3) AS toxic")
    before = spark.conf.get(limit)
    spark.conf.set(limit, "10")
    try:
        counts = {r["term"]: (r["toxic"], r["clean"]) for r in toxicity.entry_counts(texts).collect()}
    finally:
        spark.conf.set(limit, before)
    assert counts == {"pla": (1, 39), "plai": (1, 39), "plain": (1, 39)}
