"""Corpus operators against brute force on small texts made up for these tests: nulls,
empty and long texts, ties, repeated rows, empty tables and extra columns."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import (components, decontaminate, licenses, mixing, near_duplicates,
                          personal_data, repeats, shards, tokens, top_k, toxicity)

RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdeé "), 6)).strip() or "x" for _ in range(400)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


LONG = prose(6000, 1)
PASSAGE = prose(60, 2)
TEXTS = [None, "", " ", "Hi", "Hi", LONG, LONG + " end", prose(90, 3) + PASSAGE + prose(80, 4),
         PASSAGE + prose(50, 5), prose(40, 6) + PASSAGE, "For " * 300, "\t\n", prose(200, 7),
         prose(200, 7).replace(" ", "  ", 3), prose(200, 7) + " one more"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 2], ["b", "a", None][i % 3], i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, size int, component_id string"
    ).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def check_repeats(texts, docs):
    seen, got = set(), by_id(repeats.remove_repeats(docs))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = [True] * 100
            seen.add(data[s:s + 100])
        runs = sum(g and not gone[k - 1:k][0:1] == [True] for k, g in enumerate(gone))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == \
            (len(data), sum(gone), runs), i
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g)


def test_repeats_match_brute_force(docs):
    check_repeats(TEXTS, docs)


def test_frequent_phrases_are_never_gathered_whole(spark, monkeypatch):
    search = repeats.repeat_groups

    def few(pieces, counts):
        assert len(pieces) <= 20
        return search(pieces, counts)

    monkeypatch.setattr(repeats, "GROUP", 20, raising=False)
    monkeypatch.setattr(repeats, "repeat_groups", few)
    # a phrase shorter than a repeat and a longer one, each in ever-changing surroundings
    texts = [prose(9 + i % 7, 1000 + i) + PASSAGE[:(70, 150)[i % 2]] + prose(20, 2000 + i)
             for i in range(120)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    check_repeats(texts, df.repartition(5))


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    name = list(range(len(sets)))
    for _ in sets:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    name[i] = min(name[i], name[j])
    got = by_id(near_duplicates.near_duplicates(docs))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(sets))] == \
        [(len(s), n) for s, n in zip(sets, name)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a int, b int")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 130)}


def test_top_k_matches_brute_force_with_ties(spark):
    rows = [(i, [int(x) for x in RNG.integers(-3, 4, 5)]) for i in range(700)]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = top_k.top_k_by_product(df.where("vec_id % 50 = 0"), df, 9).collect()
    want = {(q, rank, i, s) for q, v in rows if q % 50 == 0 for rank, (s, i) in enumerate(sorted(
        ((sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q),
        key=lambda x: (-x[0], x[1]))[:9], 1)}
    assert {tuple(r) for r in got} == want


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in top_k.whole_vectors(df).collect()] == [(1, [32, -1])]


def test_personal_data_spans():
    # made-up addresses and numbers
    text = "me@x.org 1.2.3.4 300.1.1.1, 4111 1111 1111 1111 +1 (555) 010-2345 a@b"
    found = [(k, text[a:b]) for a, k, b in personal_data.find_personal_data(text)]
    assert found == [("email", "me@x.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-2345")]
    assert personal_data.find_personal_data("") == []


def test_accounts_end_where_their_country_says():
    # well-known sample account numbers, none of a real person
    german, norwegian = "DE89 3704 0044 0532 0130 00", "NO9386011117947"
    for account in (german, norwegian):
        for behind in ("", " BIC COBADEFF", " 2024 10 EUR", ", thanks", " and so on"):
            text = f"IBAN: {account}{behind}"
            assert [text[a:b] for a, k, b in personal_data.find_personal_data(text)
                    if k == "account"] == [account], text
    for text in (f"IBAN: {german}7", "IBAN: DE89 3704 0044 0532 0130 01 BIC", "IBAN: DE89 3704 0044 05"):
        assert "account" not in [k for _, k, _ in personal_data.find_personal_data(text)]


def test_license_places_and_labels(spark):
    texts = ["Under the MIT License. Apache License, Version 2.0; under the mit-license", None,
             "CC BY-NC 4.0", "GNU General Public License, version 3", "permit license"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = by_id(licenses.license_notices(df))
    assert [tuple(p) for p in got[0]["phrases"]] == [("mit", 2, 0, 9), ("apache-2", 1, 4, 4)]
    assert got[1]["phrases"] == [] and not got[1]["notices"]
    assert [p["label"] for p in got[2]["phrases"]] == ["cc-by-nc"]
    assert {n["label"] for n in got[3]["notices"]} == {"gpl-3"}
    assert got[4]["phrases"] == [] and not got[4]["notices"]


def license_labels(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = by_id(licenses.license_notices(df))
    return [{n["label"] for n in got[i]["notices"] or ()} for i in range(len(texts))]


def test_names_without_the_word_license_are_found(spark):
    texts = {"Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc",
             "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
             "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
             "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
             "MIT No Attribution": "mit-0", "a public-domain dedication": "public-domain",
             "public\ndomain\ndedication": "public-domain", "the PSF License": "python-2",
             "Apache\n2.0": "apache-2", "BSD-3-Clause": "bsd-3", "CC0": "cc0", "CC\nBY-ND": "cc-by-nd"}
    assert license_labels(spark, texts) == [{label} for label in texts.values()]


def test_short_names_in_tags_and_behind_verbs(spark):
    tags = {
        "Apache-2.0": "apache-2", "Apache-1.1": "apache-1.1", "AGPL-3.0-only": "agpl-3",
        "AGPL-1.0-only": "agpl", "LGPL-2.1": "lgpl-2.1", "LGPL-3.0-or-later": "lgpl-3",
        "LGPL-2.0-only": "lgpl-2", "GPL-3.0-only": "gpl-3", "GPL-2.0+": "gpl-2",
        "GPL-1.0-or-later": "gpl-1", "GFDL-1.3-only": "gfdl-1.3", "GFDL-1.2-only": "gfdl-1.2",
        "GFDL-1.1-only": "gfdl", "MPL-2.0": "mpl-2", "MPL-1.1": "mpl-1.1", "MPL-1.0": "mpl",
        "EPL-2.0": "epl-2", "EPL-1.0": "epl-1", "CDDL-1.0": "cddl-1", "CPL-1.0": "cpl-1",
        "EUPL-1.2": "eupl-1.2", "EUPL-1.1": "eupl", "BSD-2-Clause": "bsd-2",
        "BSD-3-Clause": "bsd-3", "BSD-4-Clause": "bsd-4", "MIT": "mit", "MIT-0": "mit-0",
        "ISC": "isc", "Zlib": "zlib", "X11": "x11", "NCSA": "ncsa", "BSL-1.0": "boost-1",
        "Unlicense": "unlicense", "WTFPL": "wtfpl", "Artistic-2.0": "artistic-2",
        "Artistic-1.0-Perl": "artistic-1", "AFL-3.0": "afl-3", "OSL-3.0": "osl-3",
        "ECL-2.0": "ecl-2", "MS-PL": "ms-pl", "MS-RL": "ms-rl", "UPL-1.0": "upl-1",
        "OFL-1.1": "ofl-1.1", "Python-2.0": "python-2", "PHP-3.01": "php-3", "Ruby": "ruby",
        "OpenSSL": "openssl", "PostgreSQL": "postgresql", "LPPL-1.3c": "lppl", "ODbL-1.0": "odbl-1",
        "ODC-By-1.0": "odc-by", "OGL-UK-3.0": "ogl-3", "CC0-1.0": "cc0",
        "CC-BY-NC-SA-4.0": "cc-by-nc-sa", "CC-BY-NC-ND-4.0": "cc-by-nc-nd",
        "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-ND-4.0": "cc-by-nd",
        "CC-BY-4.0": "cc-by"}
    texts = {f"// SPDX-License-Identifier: {tag}\nint x;": {label} for tag, label in tags.items()}
    texts |= {"released under GPLv3": {"gpl-3"}, "Licensed under MIT.": {"mit"},
              "distributed under\nthe GNU LGPL v2.1": {"lgpl-2.1"}, "available under the GPL": {"gpl"},
              "licensed under the BSD": {"bsd"}, "published under EPL": {"epl"},
              "SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC": {"mit", "apache-2", "isc"},
              "studied under MIT staff": set(), "we submit ruby and zlib": set()}
    assert dict(zip(texts, license_labels(spark, texts))) == texts
    assert set(tags.values()) | {"apache", "gpl", "lgpl", "epl", "bsd", "public-domain"} == \
        {rule[0] for rule in licenses.signature_rules()}


def test_every_name_holds_its_keyword_and_a_cue():
    def spellings(pattern):  # all texts that a pattern of groups, choices and options fits
        pattern = re.sub(r"\[([a-z0-9])[^]]*\]\*?", r"\1", pattern)
        pattern = re.sub(r"([a-z ])\?", r"(?:\1)?", pattern)
        done, left = set(), {pattern}
        while left:
            text = left.pop()
            if group := re.search(r"\(\?:([^()]*)\)(\?)?", text):
                for part in group[1].split("|") + [""] * bool(group[2]):
                    left.add(text[:group.start()] + part + text[group.end():])
            else:
                done.add(text)
        return done

    for keyword, names in licenses.LICENSES.values():
        for name in spellings(f"(?:{names})"):
            assert keyword in name, name
            assert any(cue in name for cue in licenses.cues()), name


def test_token_counts_equal_whole_text_encoding(docs):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = by_id(tokens.count_document_tokens(docs, "byte_bpe_50k.json", 512))
    odd = ["a  b", " x", "x ", "a \n b  c", "it's <|endoftext|> ok", "\x1c a"]
    assert tokens.counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count(odd) \
        == [len(model.encode(t, add_special_tokens=False)) for t in odd]
    for i, text in enumerate(TEXTS):
        assert got[i]["n_tokens"] == len(model.encode(text or "", add_special_tokens=False))


def test_mix_meets_its_targets(spark):
    rows = [(i, [None, "a", "b", "c"][i % 4], 1 + i % 9 if i % 4 != 2 else 1) for i in range(800)]
    got = mixing.mixed_sizes(spark.createDataFrame(rows, "doc_id int, source string, size int")).collect()
    total = {r["source"]: (r["target"], 0) for r in got}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        total[r["source"]] = (r["target"], total[r["source"]][1] + r["taken"])
    assert all(abs(t - n) <= 1 for t, n in total.values())
    assert abs(sum(t for t, _ in total.values()) - sum(r[2] for r in rows)) < 1e-6


def test_hilbert_curve_takes_unit_steps(spark):
    cells = spark.range(512).selectExpr("CAST(id % 8 AS int) x", "CAST(id DIV 8 % 8 AS int) y",
                                        "CAST(id DIV 64 AS int) z")
    points = cells.withColumn("at", shards.hilbert_index([F.col(c) for c in "xyz"], 3)).collect()
    points.sort(key=lambda p: p["at"])
    assert [p["at"] for p in points] == list(range(512))
    assert all(sum(abs(p[c] - q[c]) for c in "xyz") == 1 for p, q in zip(points, points[1:]))


def test_shards_differ_by_one_row_at_most(docs):
    got = shards.curve_shards(docs, 4).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} <= {len(TEXTS) // 4, len(TEXTS) // 4 + 1}
    assert shards.shard_documents(docs, 4).count() == len(TEXTS)


def test_benchmark_leaks_with_edits(spark, docs):
    item = PASSAGE[:200]
    leak = item[:50].upper() + item[51:120] + "zz" + item[120:]
    df = docs.select("doc_id", "text").union(spark.createDataFrame([(99, prose(50, 8) + leak)]))
    bench = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id bigint, text string")
    found = decontaminate.benchmark_leaks(df, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(7, 1), (8, 1), (9, 1), (99, 1)}
    assert decontaminate.without_leaks(docs, bench).count() == len(TEXTS) - 3


def test_passages_from_anywhere_in_a_benchmark_text_leak():
    item = prose(60, 31)[:240]
    search = decontaminate.Passages([(1, item)])
    size = len(item.encode())
    for start in range(0, size - 80, 3):
        part = item.encode()[start:start + 80]
        for copy in (part, part[:30] + b"#" + part[31:50] + part[51:] + b"."):
            text = prose(30, 32).encode() + copy + prose(30, 33).encode()
            found = search.leaks(decontaminate.FOLD[np.frombuffer(text, np.uint8)])
            assert [f[0] for f in found] == [1], start


def test_short_ends_of_long_benchmark_texts_are_no_passages(spark):
    item = LONG[:2 * decontaminate.PIECE + 40]
    bench = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    rows = [(1, prose(40, 34) + item[-40:] + prose(40, 35)), (2, prose(40, 36) + item[-90:]),
            (3, item[decontaminate.PIECE - 40:decontaminate.PIECE + 40])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r["doc_id"] for r in decontaminate.benchmark_leaks(df, bench).collect()} == {2, 3}


def test_lexicon_sees_through_disguise(spark):
    # made-up insult "zorblat"; half of the texts hold it
    rows = [(i, prose(30, 50 + i) + (" zorblat" if i % 2 else ""), i % 2) for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    lexicon = toxicity.learn_lexicon(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    tried = spark.createDataFrame([(0, "you Z0rbl4t"), (1, "a nice day"), (2, None), (3, "")],
                                  "doc_id int, text string")
    got = by_id(tried.select("doc_id", toxicity.toxicity(F.col("text"), lexicon).alias("s")))
    assert got[0]["s"] > 0.5 > max(got[i]["s"] for i in (1, 2, 3))


def test_empty_tables(docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert shards.curve_shards(none).count() == 0
    assert mixing.mixed_sizes(none.select("doc_id", "source", "size")).count() == 0
    assert personal_data.personal_data_spans(none).count() == 0
