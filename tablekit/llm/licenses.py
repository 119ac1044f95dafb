"""License notices in whole texts, found by ordered signature rules."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.tables import load

# Words are runs of letters, digits and non-ASCII characters.
WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
GAP = r"[^0-9A-Za-z\x80-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that settle a license by themselves, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
           "cc by nc": "cc-by-nc"}

# label: keyword that all its names hold, then the names as a pattern over lower-case words.
# Names with a version come before the same name without one.
LICENSES = {
    "apache-2": ("apache", "apache (?:software )?(?:license )?(?:version |v)?2(?: 0)?"),
    "apache-1.1": ("apache", "apache (?:software )?(?:license )?(?:version )?1 1"),
    "apache": ("apache", "apache (?:software )?license"),
    "agpl-3": ("affero", "(?:gnu )?affero general public license (?:version |v)?3"),
    "agpl": ("affero", "(?:gnu )?affero general public license"),
    "lgpl-2.1": ("lesser", "(?:gnu )?lesser general public license (?:version |v)?2 1"),
    "lgpl-3": ("lesser", "(?:gnu )?lesser general public license (?:version |v)?3"),
    "lgpl-2": ("library", "(?:gnu )?library general public license (?:version |v)?2"),
    "lgpl": ("lesser", "(?:gnu )?lesser general public license"),
    "gpl-3": ("general public", "(?:gnu )?general public license (?:version |v)?3"),
    "gpl-2": ("general public", "(?:gnu )?general public license (?:version |v)?2"),
    "gpl-1": ("general public", "(?:gnu )?general public license (?:version |v)?1"),
    "gpl": ("general public", "(?:gnu )?general public license"),
    "gfdl-1.3": ("documentation", "(?:gnu )?free documentation license (?:version )?1 3"),
    "gfdl-1.2": ("documentation", "(?:gnu )?free documentation license (?:version )?1 2"),
    "gfdl": ("documentation", "(?:gnu )?free documentation license"),
    "mpl-2": ("mozilla", "mozilla public license (?:version |v)?2(?: 0)?"),
    "mpl-1.1": ("mozilla", "mozilla public license (?:version |v)?1 1"),
    "mpl": ("mozilla", "mozilla public license"),
    "epl-2": ("eclipse", "eclipse public license (?:version |v)?2(?: 0)?"),
    "epl-1": ("eclipse", "eclipse public license (?:version |v)?1(?: 0)?"),
    "epl": ("eclipse", "eclipse public license"),
    "cddl-1": ("distribution", "common development and distribution license"),
    "cpl-1": ("common public", "common public license"),
    "eupl-1.2": ("european", "european union public license?(?: version| v)? ?1 2"),
    "eupl": ("european", "european union public licen[cs]e"),
    "bsd-2": ("bsd", "(?:2|two) clause bsd(?: license)?|bsd (?:2|two) clause(?: license)?"),
    "bsd-3": ("bsd", "(?:3|three) clause bsd(?: license)?|bsd (?:3|three) clause(?: license)?"),
    "bsd-4": ("bsd", "(?:4|four) clause bsd(?: license)?|bsd (?:4|four) clause(?: license)?"),
    "bsd": ("bsd", "bsd license"),
    "mit": ("mit", "mit license"),
    "mit-0": ("attribution", "mit no attribution(?: license)?"),
    "isc": ("isc", "isc license"),
    "zlib": ("zlib", "zlib (?:libpng )?license"),
    "x11": ("x11", "x11 license"),
    "ncsa": ("ncsa", "(?:university of illinois )?ncsa open source license"),
    "boost-1": ("boost", "boost software license(?: version 1 0)?"),
    "unlicense": ("unlicense", "(?:the )?unlicense"),
    "wtfpl": ("what the", "do what the f[a-z]* you want to public license"),
    "artistic-2": ("artistic", "artistic license (?:version )?2(?: 0)?"),
    "artistic-1": ("artistic", "artistic license"),
    "afl-3": ("academic", "academic free license(?: (?:version |v)?3(?: 0)?)?"),
    "osl-3": ("open software", "open software license(?: (?:version |v)?3(?: 0)?)?"),
    "ecl-2": ("educational", "educational community license(?: version 2(?: 0)?)?"),
    "ms-pl": ("microsoft", "microsoft public license"),
    "ms-rl": ("microsoft", "microsoft reciprocal license"),
    "upl-1": ("universal", "universal permissive license"),
    "ofl-1.1": ("font", "(?:sil )?open font license(?: version 1 1)?"),
    "python-2": ("license", "python software foundation license|psf license"),
    "php-3": ("php", "php license"),
    "ruby": ("ruby", "ruby license"),
    "openssl": ("openssl", "openssl license"),
    "postgresql": ("postgresql", "postgresql license"),
    "lppl": ("latex", "latex project public license"),
    "odbl-1": ("database", "open database license"),
    "odc-by": ("data commons", "open data commons attribution license"),
    "ogl-3": ("government", "open government licen[cs]e"),
    "cc0": ("cc0", "cc0(?: 1 0)?(?: universal)?"),
    "cc-by-nc-sa": ("cc by", "cc by nc sa(?: [234](?: [05])?)?"),
    "cc-by-nc-nd": ("cc by", "cc by nc nd(?: [234](?: [05])?)?"),
    "cc-by-nc": ("cc by", "cc by nc(?: [234](?: [05])?)?"),
    "cc-by-sa": ("cc by", "cc by sa(?: [234](?: [05])?)?"),
    "cc-by-nd": ("cc by", "cc by nd(?: [234](?: [05])?)?"),
    "cc-by": ("cc by", "cc by(?: [234](?: [05])?)?"),
    "cc-by-nc-sa-long": ("attribution",
                         "creative commons attribution non ?commercial share ?alike"),
    "cc-by-nc-nd-long": ("attribution",
                         "creative commons attribution non ?commercial no ?deriv[a-z]*"),
    "cc-by-nc-long": ("attribution", "creative commons attribution non ?commercial"),
    "cc-by-sa-long": ("attribution", "creative commons attribution share ?alike"),
    "public-domain": ("dedication", "public domain dedication"),
}
# label: short names, which count only where a license is due: in an SPDX tag or behind a
# licensing verb.
LATER = "(?: only| or later)?"
SHORT = {
    "apache-2": "apache ?v?2(?: 0)?", "apache-1.1": "apache 1 1",
    "agpl-3": f"agpl ?v?3(?: 0)?{LATER}", "agpl": f"agpl(?: ?v?1(?: 0)?{LATER})?",
    "lgpl-2.1": f"lgpl ?v?2 1{LATER}", "lgpl-3": f"lgpl ?v?3(?: 0)?{LATER}",
    "lgpl-2": f"lgpl ?v?2(?: 0)?{LATER}", "lgpl": "lgpl",
    "gpl-3": f"gpl ?v?3(?: 0)?{LATER}", "gpl-2": f"gpl ?v?2(?: 0)?{LATER}",
    "gpl-1": f"gpl ?v?1(?: 0)?{LATER}", "gpl": "gpl",
    "gfdl-1.3": f"gfdl ?v?1 3{LATER}", "gfdl-1.2": f"gfdl ?v?1 2{LATER}",
    "gfdl": f"gfdl(?: ?v?1 1{LATER})?",
    "mpl-2": "mpl ?v?2(?: 0)?(?: no copyleft exception)?", "mpl-1.1": "mpl ?v?1 1",
    "mpl": "mpl(?: ?v?1 0)?", "epl-2": "epl ?v?2(?: 0)?", "epl-1": "epl ?v?1(?: 0)?", "epl": "epl",
    "cddl-1": "cddl(?: ?v?1(?: [01])?)?", "cpl-1": "cpl(?: ?v?1(?: 0)?)?",
    "eupl-1.2": "eupl ?v?1 2", "eupl": "eupl(?: ?v?1 [01])?",
    "bsd-2": "bsd 2 clause", "bsd-3": "bsd 3 clause", "bsd-4": "bsd 4 clause", "bsd": "bsd",
    "mit": "mit", "mit-0": "mit 0", "isc": "isc", "zlib": "zlib", "ncsa": "ncsa",
    "unlicense": "unlicense", "wtfpl": "wtfpl", "artistic-2": "artistic 2 0",
    "artistic-1": "artistic 1 0(?: perl| cl8)?", "afl-3": "afl 3 0", "osl-3": "osl 3 0",
    "ecl-2": "ecl 2 0", "ms-pl": "ms pl", "ms-rl": "ms rl", "upl-1": "upl 1 0",
    "ofl-1.1": "ofl 1 1(?: no rfn| rfn)?", "lppl": "lppl(?: 1 [0-3][ac]?)?",
    "odbl-1": "odbl(?: 1 0)?", "odc-by": "odc by 1 0", "ogl-3": "ogl uk 3 0",
    "cc0": "cc0(?: 1 0)?",
    **{label: names for label, (keyword, names) in LICENSES.items() if keyword == "cc by"},
}
# Short names that mean something else outside of SPDX tags.
TAGS = {"x11": "x11", "boost-1": "bsl 1 0", "python-2": "python 2 0(?: 1)?|psf 2 0",
        "php-3": "php 3 0 ?1?|php 3 01", "ruby": "ruby", "openssl": "openssl",
        "postgresql": "postgresql"}
UNDER = ("(?:licensed|released|distributed|available|published|provided|redistributed)"
         " under (?:the |a |terms of the )*+(?:gnu )?")
# Forms of a notice around a name, the surest first, with the trust put in each.
FORMS = (("spdx license identifier (?:{})", 1.0),
         ("(?:licensed|released|distributed|available|published|provided|redistributed)"
          " under (?:the |a |terms of the )*(?:{})", 1.0),
         ("(?:license|terms|subject to) (?:is |of |are |the )*(?:{})", 0.8),
         ("(?:{})", 0.5))


def cues() -> set[str]:
    """Words of which a text holds one, in any spelling of the gaps, if any phrase or name
    occurs: "licen" where a name can't do without it, else its keyword."""
    out = {"spdx"}
    for keyword, names in [*((p, p) for p in PHRASES), *LICENSES.values()]:
        more = True
        while more:  # leave out what is optional
            names, more = re.subn(r"\(\?:[^()]*\)\?", "", names)
        out.add("licen" if all("licen" in name for name in names.split("|")) else keyword)
    return out


def has_cue(low: str) -> Column:
    """Whether the lower-case text in column ``low`` can hold a notice."""
    found = F.lit(False)
    for cue in sorted(cues()):
        first, *more = cue.split()
        held = F.contains(low, F.lit(first))
        found = found | (held & F.col(low).rlike(GAP.join([first, *more])) if more else held)
    under = f"{UNDER}(?:{'|'.join(SHORT.values())})".replace(" ", f"(?:{GAP})")
    return found | (F.contains(low, F.lit("under")) & F.col(low).rlike(under))


def signature_rules() -> list[tuple[str, str, str, int, float]]:
    """(label, keyword, pattern, priority, trust); a smaller priority wins."""
    rules = []
    for label, names in [*SHORT.items(), *TAGS.items()]:
        # Behind the tag stands one name, or several with "or" or "and" before the last.
        rules.append((label, "spdx", f"(?<= )(?:{names})(?= )(?<= spdx license identifier "
                      f"(?:[0-9a-z ]{{1,60}} (?:or|and) )?(?:{names}))", len(rules), 1.0))
    for label, names in SHORT.items():
        rules.append((label, " under ", f"(?<= ){UNDER}(?:{names})(?= )", len(rules), 1.0))
    first = len(rules)
    for form, (around, trust) in enumerate(FORMS):
        for i, (label, (keyword, names)) in enumerate(LICENSES.items()):
            rules.append((label.removesuffix("-long"), keyword,
                          f"(?<= ){around.format(names)}(?= )", first + form * len(LICENSES) + i, trust))
    return rules


# All places of the rules whose keyword occurs in ``words``, as (start, stop, ...).
PLACES = """
flatten(transform(filter(rules, r -> contains(words, r.keyword)), r -> aggregate(
  zip_with(split(words, r.pattern, -1), regexp_extract_all(words, r.pattern, 0),
           (gap, hit) -> struct(length(gap) AS gap, length(hit) AS hit)),
  struct(0 AS at, CAST(array() AS array<struct<start:int,stop:int,priority:int,label:string,
                                               trust:double>>) AS places),
  (a, x) -> IF(x.hit IS NULL, a, struct(a.at + x.gap + x.hit AS at, concat(a.places, array(
      struct(a.at + x.gap AS start, a.at + x.gap + x.hit AS stop, r.priority AS priority,
             r.label AS label, r.trust AS trust))) AS places)),
  a -> a.places)))
"""
# A place inside another one gives way if its rule ranks lower, or to a longer place of
# the same rank, whatever their labels.
KEPT = """
filter(places, p -> NOT exists(places, o -> o.start <= p.start AND o.stop >= p.stop AND (
  o.stop - o.start > p.stop - p.start OR o.priority < p.priority)))
"""


def license_notices(docs: DataFrame) -> DataFrame:
    """License notices of every document: ``n_words``, ``phrases`` (count, first and last
    word of each of :data:`PHRASES`) and ``notices`` (label, trust and place of each
    detection that no other suppresses, in characters of the joined words).

    Most documents hold no cue word and are only counted. In the others each rule runs
    only if its keyword occurs. NULL and empty texts have no words and no notices.
    """
    rules = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("keyword"),
                               F.lit(c).alias("pattern"), F.lit(d).alias("priority"),
                               F.lit(e).alias("trust")) for a, b, c, d, e in signature_rules()])
    joined = F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(
        F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0)), " "), F.lit(" "))
    cued = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("low", F.lower("text"))
            .select("doc_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
                    F.when(has_cue("low"), joined).alias("words")))

    def words_in(part):
        return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit(""))) - 1

    def places(phrase):
        parts = F.split("words", f"(?<= ){phrase}(?= )", -1)
        return F.transform(F.array(parts), lambda p: F.struct(
            F.lit(PHRASES[phrase]).alias("label"), (F.size(p) - 1).cast("long").alias("n"),
            words_in(F.element_at(p, 1)).cast("long").alias("first"),
            (F.col("n_words") - len(phrase.split()) - words_in(F.element_at(p, -1)))
            .cast("long").alias("last")))[0]

    none = "array<struct<label:string,n:bigint,first:bigint,last:bigint>>"
    found = F.when(F.col("words").isNotNull(), F.filter(
        F.array(*[places(p) for p in PHRASES]), lambda p: p["n"] > 0))
    return (cued.select("doc_id", "n_words", "words", rules.alias("rules"),
                        F.coalesce(found, F.array().cast(none)).alias("phrases"))
            .withColumn("places", F.when(F.col("words").isNotNull(), F.expr(PLACES)))
            .select("doc_id", "n_words", "phrases", F.expr(KEPT).alias("notices")))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names, with the places of the three set phrases."""
    scan = license_notices(load(spark, folder, "documents", "doc_id", "text"))
    phrases = F.transform("phrases", lambda p: p["label"])
    notices = F.coalesce(F.transform("notices", lambda p: p["label"]), F.array().cast("array<string>"))
    trust = F.greatest(
        F.when(F.size("phrases") > 0, 1.0).otherwise(0.0),
        F.coalesce(F.array_max(F.transform("notices", lambda p: p["trust"])), F.lit(0.0)))

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan.select(
        "doc_id", "n_words",
        F.aggregate("phrases", F.lit(0).cast("long"), lambda a, p: a + p["n"]).alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["last"])).alias("last_word"),
        listed(phrases).alias("base_labels"), listed(F.concat(phrases, notices)).alias("labels"),
        trust.alias("score"))
