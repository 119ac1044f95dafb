"""Benchmark leaks against plain searches, and the mix of documents with any column names."""

import random

from pyspark.sql import functions as F

from tablekit.llm import decontaminate, mixing, personal_data

CHANCE = random.Random(12)


def prose(words):
    return " ".join("".join(CHANCE.choices("abcdefghijklmnop", k=CHANCE.randrange(2, 9))) for _ in range(words))


def test_each_document_and_item_give_one_row(spark, monkeypatch):
    long, short, tiny = prose(2500), "Twenty bytes or so", "tiny"
    bench = spark.createDataFrame([(1, long), (1, long), (2, short), (3, tiny), (4, None), (None, long), (5, "")],
                                  "item_id int, text string")
    texts = {1: prose(30) + " " + long + prose(20), 2: f"a {short.upper()} b", 3: prose(9) + tiny, 4: None, 5: "",
             6: long[5000:5100], 7: short[1:]}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "y")],
                                 "doc_id int, text string, item_id string")
    rows = {(r["doc_id"], r["item_id"]): r for r in decontaminate.benchmark_leaks(docs, bench).collect()}
    assert sorted(rows) == [(1, 1), (2, 2), (6, 1)]
    whole = rows[1, 1]
    start = texts[1].index(long)
    assert abs(whole["start"] - start) <= 4 and abs(whole["stop"] - start - len(long)) <= 4
    assert decontaminate.benchmark_leaks(docs, bench).count() == 3
    assert sorted(r["item_id"] or 0 for r in decontaminate.unsearched_items(bench).collect()) == [0, 3, 4, 5]
    assert decontaminate.benchmark_leaks(docs.limit(0), bench).collect() == []
    assert decontaminate.benchmark_leaks(docs, bench.limit(0)).collect() == []


def edits_to_find(passage, text):
    """Fewest edits between a passage and any stretch of a text, by the plain recurrence."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_match_brute_force(spark):
    items = [prose(25)[:CHANCE.randrange(80, 110)] for _ in range(4)]
    docs = []
    for i in range(40):
        passage = list(items[i % 4])
        for _ in range(i // 4):
            passage[CHANCE.randrange(len(passage))] = CHANCE.choice(["", "z", "zz"])
        docs.append((i, prose(4) + "".join(passage) + prose(3)))
    found = decontaminate.benchmark_leaks(spark.createDataFrame(docs, "doc_id int, text string"),
                                          spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    size, most = decontaminate.PROBE, decontaminate.EDITS
    expected = {(d, i) for d, text in docs for i, item in enumerate(items)
                if any(edits_to_find(item[s:s + size], text) <= most for s in range(len(item) - size + 1))}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_mix_takes_documents_with_any_columns(spark):
    docs = spark.range(60).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some words "), F.col("id")).alias("text"),
        F.when(F.col("id") % 3 > 0, (F.col("id") % 3).cast("string")).alias("source"),
        *[F.lit(7).alias(c) for c in ("mix_source", "mix_times", "mix_epochs", "mix_last", "mix_copy", "doc", "a b")])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    # sources weigh 1, 2 and 3 (the one without a name last) and hold 60 words each
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes == {"1": 10, "2": 20, None: 30}


def test_long_schemes_are_found_whole():
    # made-up address with a login
    text = "see 9-" + "very.long+scheme" * 3 + "://user:pass1234@host.example/x"
    assert ("url", 6) in {(kind, start) for start, kind, _ in personal_data.find_personal_data(text)}
