"""Scans for personal data and licenses, and the shares of a mix, against plain searches."""

import random
import re

from tablekit.llm import licenses, mixing, personal_data

CHANCE = random.Random(31)


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_personal_data(text):
    """The four common kinds by one search of the whole text for each."""
    found = []
    for kind, pattern, fits in (
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+",
             lambda s: 14 <= len(n := re.sub("[ -]", "", s)) <= 19 and luhn(n)),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if fits(m[0])]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[1])))


def test_personal_data_matches_plain_patterns(spark):
    # Made-up pieces of addresses and numbers; the card numbers are the well-known test ones.
    pieces = ["a.b", "@", "@@", "x-1", ".", "..", "com", " ", "-", "+", "+4", "(0)", "10", "255", "256", "007",
              "1.2.3.4", "4111 1111 1111 1111", "5500-0000-0000-0004", "30 123 456 78", "é", "٣", "\n", "://", "%"]
    texts = ["".join(CHANCE.choices(pieces, k=CHANCE.randrange(1, 25))) for _ in range(4000)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kinds = set()
    for row in personal_data.personal_data_spans(docs).collect():
        expected = plain_personal_data(texts[row["doc_id"]] or "")
        assert [tuple(s) for s in row["found"] if s["kind"] in personal_data.BASE_KINDS] == expected, \
            texts[row["doc_id"]]
        kinds |= {kind for _, kind, _ in expected}
    assert kinds == set(personal_data.BASE_KINDS)


def test_license_phrases_match_a_walk_over_the_words(spark):
    phrases = {tuple(p.split()): label for p, label in licenses.PHRASES.items()}
    pieces = [*[w for p in phrases for w in p], *[" ".join(p) for p in phrases], "BY-NC", "Mit", "mité", "2.0"]
    texts = ["".join(CHANCE.choice(pieces) + CHANCE.choice([" ", "-", "\n", ", ", "_"])
                     for _ in range(CHANCE.randrange(1, 30))) for _ in range(300)] + [None, "", "..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in licenses.license_notices(docs).collect():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = {}
        for phrase, label in phrases.items():
            if at := [i for i in range(len(words)) if tuple(words[i:i + len(phrase)]) == phrase]:
                places[label] = (len(at), at[0], at[-1])
        assert row["n_words"] == len(words)
        assert {p["label"]: (p["n"], p["first"], p["last"]) for p in row["phrases"]} == places


def plain_targets(sizes, most=3):
    """Targets by handing out what is left again and again, one capped source at a time."""
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, spare, out = dict(sizes), sum(sizes.values()), {}
    while left:
        level = spare / sum(weights[s] for s in left)
        first = min(left, key=lambda s: most * sizes[s] / weights[s])
        if most * sizes[first] > level * weights[first]:
            return out | {s: level * weights[s] for s in left}
        out[first] = most * sizes[first]
        spare -= out[first]
        del left[first]
    return out


def test_targets_match_step_by_step_sharing(spark):
    for sizes in ({"a": 5, "b": 900, "c": 1, None: 40, "é": 7, "Z": 300}, {None: 3}, {"a": 0, "b": 10},
                  {str(i): CHANCE.randrange(1, 10 ** CHANCE.randrange(1, 6)) for i in range(25)}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
        got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
        expected = plain_targets(sizes)
        assert got.keys() == expected.keys()
        assert all(abs(got[s] - expected[s]) < 1e-6 * (1 + expected[s]) for s in got), sizes
