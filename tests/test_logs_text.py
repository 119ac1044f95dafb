import re
from collections import Counter

import pytest

from tablekit.plans import logs as LG
from tablekit.plans import text as TX

from .oracle import assert_same_rows

JOBS = [
    (LG.run_requests_per_client, LG.REQUESTS_PER_CLIENT_SQL, False),
    (LG.run_requests_per_numeric_client, LG.REQUESTS_PER_NUMERIC_CLIENT_SQL, False),
    (LG.run_requests_per_leading_ipv4, LG.REQUESTS_PER_LEADING_IPV4_SQL, False),
    (LG.run_ipv4_occurrences, LG.IPV4_OCCURRENCES_SQL, False),
    (LG.run_drop_blank_log_lines, LG.DROP_BLANK_LOG_LINES_SQL, False),
    (TX.run_word_count, TX.WORD_COUNT_SQL, False),
    (TX.run_most_common_words, TX.MOST_COMMON_WORDS_SQL, True),
    (TX.run_average_word_length, TX.AVERAGE_WORD_LENGTH_SQL, False),
    (TX.run_word_document_counts, TX.WORD_DOCUMENT_COUNTS_SQL, False),
    (TX.run_inverted_index, TX.INVERTED_INDEX_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql, ordered=ordered)


def test_client_rules_on_odd_lines(spark):
    # made-up log lines for the test
    lines = spark.createDataFrame(
        [("1.2.3.4 - - x",), ("  5.6.7.8 - y",), (" \t ",), ("",), ("host.example - z",),
         ("- - -",), ("1.2.3.4\tq 9.9.9.9, 1.2.3.4",), ("1.2.3.4.5 a",), ("12.3.4.5x",)], "line string")
    per = lambda rule: {r[0]: r[1] for r in LG.requests_per_client(lines, rule).collect()}
    assert per("first_token") == {"1.2.3.4": 2, "5.6.7.8": 1, "host.example": 1, "-": 1,
                                  "1.2.3.4.5": 1, "12.3.4.5x": 1}
    assert per("numeric") == {"1.2.3.4": 2, "5.6.7.8": 1, "1.2.3.4.5": 1, "12.3.4.5x": 1}
    assert per("leading_ipv4") == {"1.2.3.4": 2}
    occ = {r[0]: r[1] for r in LG.ipv4_occurrences(lines).collect()}
    assert occ == {"1.2.3.4": 3, "5.6.7.8": 1, "9.9.9.9": 1, "12.3.4.5": 1}


def test_tokens_split_on_unicode_space(spark):
    docs = spark.createDataFrame([(1, "a b  a\tA."), (2, None), (3, "   ")], "doc_id long, text string")
    counts = {r[0]: r[1] for r in TX.word_count(docs).collect()}
    assert counts == {"a": 2, "b": 1, "A.": 1}
    idx = {r[0]: list(r[1]) for r in TX.inverted_index(docs).collect()}
    assert idx["a"] == [1, 1]
    assert TX.average_word_length(docs.where("doc_id = 2")).first()[0] == 0.0


def test_documents_are_counted_where_their_texts_are(spark, tmp_path, monkeypatch):
    rows = [(i, f"a b{i % 7}  a\tc") for i in range(200)]
    # ids that repeat or are missing, and texts without words
    rows += [(3, "a a"), (3, None), (None, "a"), (None, "a d"), (500, ""), (501, " \n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    size = sum(len(text or "") for _, text in rows)
    each = size // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(TX, "COUNTED_TEXT_BYTES", each)
    got = TX.run_word_document_counts(spark, str(tmp_path))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert re.search(rf"hashpartitioning\(doc_id#\d+L, {-(-size // each)}\)", plan)
    want = Counter((word, doc) for doc, text in rows for word in (text or "").split())
    assert {(r.word, r.doc_id): r.occurrences for r in got.collect()} == want
    assert got.count() == len(want)


def test_index_shuffles_no_pairs_of_word_and_document(spark, tmp_path):
    # ids that repeat or are missing, and texts without words
    rows = [(2, "b a  a"), (1, "a"), (2, "a"), (None, "a b"), (None, "a"), (3, None), (4, " ")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = TX.run_inverted_index(spark, str(tmp_path))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, \d+\)", plan) == ["word", "doc_id"]
    assert plan.count("Exchange") == 2
    assert {r.word: r.doc_ids for r in got.collect()} == {
        "a": [None, None, 1, 2, 2, 2], "b": [None, 2]}
