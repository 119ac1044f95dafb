"""Personal data in whole texts, found from anchors and checked by local parsers."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.tables import load

# Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "url", "secret", "account")
BASE_KINDS = KINDS[:4]
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# An address that carries a user name, such as scheme://name:word@host.
LOGIN_URL = re.compile(r"://[^\s/@:]+(:[^\s/@]*)?@[A-Za-z0-9.-]+[^\s\"'<>]*")
SCHEME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+.-")
SECRET = re.compile(r"[\x20]?[:=][\x20]?[\"']?([A-Za-z0-9+/_.-]{12,})")
ACCOUNT = re.compile(r"[\x20:#]{1,3}([A-Z]{2}[0-9]{2}(?:[\x20]?[A-Z0-9]){11,30})")
SECRET_CUES = ("token", "secret", "password", "api_key", "apikey")
ACCOUNT_CUES = ("iban", "account")
# Characters of an account number by its country; text may follow it after a blank.
ACCOUNT_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


@functools.cache
def anchors() -> ahocorasick.Automaton:
    """Finds at-signs, plus signs, digits, schemes and words that announce an identifier."""
    found = ahocorasick.Automaton()
    for cue, kind in [("@", "email"), ("+", "phone"), ("://", "url"),
                      *[(d, "digit") for d in "0123456789"]]:
        found.add_word(cue, kind)
    for words, kind in ((SECRET_CUES, "secret"), (ACCOUNT_CUES, "account")):
        for word in words:
            for form in (word, word.capitalize(), word.upper()):
                found.add_word(form, kind)
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def passes_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def account_end(text: str, start: int, stop: int) -> int:
    """Where the account number at ``start`` ends if the capitals, digits and blanks up to
    ``stop`` hold a valid one, else -1."""
    left = ACCOUNT_SIZES.get(text[start:start + 2])
    end = stop
    if left:
        end = start
        while left and end < stop:
            left -= text[end] != " "
            end += 1
        if left or end < stop and text[end] != " ":
            return -1
    return end if passes_iban(text[start:end]) else -1


def find_personal_data(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of each item, in code points, ordered by start and kind.

    Within a kind, items are the leftmost that don't overlap; an item that fails its
    check is dropped, and the search goes on behind it.
    """
    found = []
    ends = dict.fromkeys(KINDS, 0)
    digit = -2  # last digit seen
    for last, cue in anchors().iter(text):
        if cue == "digit":
            if last >= ends["card"] and (m := CARD.match(text, last)):
                ends["card"] = m.end()
                number = re.sub("[ -]", "", m[0]) if m.end() - last >= 14 else ""
                if 14 <= len(number) <= 19 and passes_luhn(number):
                    found.append((last, "card", m.end()))
            if last != digit + 1 and last >= ends["ip"] and (m := IP.match(text, last)):
                ends["ip"] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                    found.append((last, "ip", m.end()))
            digit = last
        elif cue == "email":
            start = last
            while start > ends["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                ends["email"] = m.end()
                found.append((start, "email", m.end()))
        elif cue == "phone":
            if last >= ends["phone"] and (m := PHONE.match(text, last)):
                ends["phone"] = m.end()
                if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append((last, "phone", m.end()))
        elif cue == "url":
            colon = last - 2
            start = colon
            while start > ends["url"] and text[start - 1] in SCHEME:
                start -= 1
            while start < colon and not text[start].isalpha():
                start += 1  # a scheme starts with a letter
            if start < colon and colon >= ends["url"] and (m := LOGIN_URL.match(text, colon)):
                ends["url"] = m.end()
                found.append((start, "url", m.end()))
        else:
            rule = SECRET if cue == "secret" else ACCOUNT
            if last >= ends[cue] and (m := rule.match(text, last + 1)):
                end = m.end(1) if cue == "secret" else account_end(text, *m.span(1))
                if end >= 0:
                    ends[cue] = end
                    found.append((m.start(1), cue, end))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, its items as (start, kind, end).

    NULL and empty texts have none. Texts are searched whole, in one pass each.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    items = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()),
                                ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("start", "kind", "end"), s))
                     for s in find_personal_data(t.as_py() or "")] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, items)],
                                             ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {ids}, found array<struct<start:bigint,kind:string,end:bigint>>")


def run_personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the four common kinds, all spans as
    ``kind:start:end``, and a digest of the common ones for comparing two scans."""
    def listed(items):
        return F.array_join(F.transform(items, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    spans = personal_data_spans(load(spark, folder, "documents", "doc_id", "text"))
    common = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return spans.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(common), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
