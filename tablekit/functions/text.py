"""Tokens, patterns and addresses in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, written out so that Java regexes (which miss the
# no-break space in a plain \s) and other engines agree on one class: tab to carriage
# return, space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CHARS = (
    r"\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE = f"[{WHITESPACE_CHARS}]"
NON_WHITESPACE = f"[^{WHITESPACE_CHARS}]"

# The same characters split in two: the non-ASCII ones, which tokenizing first maps
# to a plain space with a (regex-free) character translation, and the ASCII ones,
# which a simple regex class then splits on. Both steps together are markedly faster
# than one regex over the full Unicode class.
UNICODE_SPACES = "".join(chr(c) for c in (0x0085, 0x00A0, 0x1680, *range(0x2000, 0x200B),
                                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
ASCII_WHITESPACE = r"[\t\n\x0B\f\r ]"

# A dotted quad: four runs of 1 to 3 ASCII digits joined by dots (octets unchecked).
IPV4 = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: str | Column, mode: str = "whitespace") -> Column:
    """Split text into an array of tokens.

    ``whitespace``: maximal runs of non-white-space characters; no empty tokens.
    ``space``: pieces between single space characters; empty pieces are kept and
    tabs or no-break spaces stay inside tokens. NULL text gives NULL.
    """
    if mode == "whitespace":
        return F.array_remove(whitespace_pieces(text), "")
    if mode == "space":
        return F.split(_col(text), " ", -1)
    raise ValueError(f"unknown tokenize mode {mode!r}")


def whitespace_pieces(text: str | Column) -> Column:
    """Text split at runs of Unicode white space; the first and last piece are empty
    when the text starts or ends with white space (callers drop empty pieces)."""
    plain = F.translate(_col(text), UNICODE_SPACES, " " * len(UNICODE_SPACES))
    return F.split(plain, f"{ASCII_WHITESPACE}+", -1)


def is_blank(text: str | Column) -> Column:
    """True for NULL, empty and white-space-only text."""
    return F.coalesce(~_col(text).rlike(NON_WHITESPACE), F.lit(True))


def matches(text: str | Column, pattern: str) -> Column:
    """Regex search (Java syntax) anywhere in the text."""
    return _col(text).rlike(pattern)


def first_token(text: str | Column) -> Column:
    """Text before the first white space, after leading white space is skipped."""
    return F.regexp_extract(_col(text), f"^{WHITESPACE}*({NON_WHITESPACE}+)", 1)


def leading_ipv4(text: str | Column) -> Column:
    """The dotted quad that starts the text at its first character and is followed by
    white space or the end; empty string when there is none."""
    return F.regexp_extract(_col(text), f"^({IPV4})({WHITESPACE}|$)", 1)


def all_ipv4(text: str | Column) -> Column:
    """Every dotted quad in the text, left to right, that is neither preceded nor
    followed by a digit or a dot.

    Such a match is exactly a maximal run of digits and dots that is itself a dotted
    quad, so the runs are extracted and filtered; no look-around is needed.
    """
    runs = F.regexp_extract_all(_col(text), F.lit(r"[0-9.]+"), 0)
    return F.filter(runs, lambda run: run.rlike(f"^{IPV4}$"))


def join_strings(sep: str, *cols: str | Column) -> Column:
    """Concatenate with a separator; NULL when any part is NULL (unlike concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def extract_ipv4(text: str | Column, anchored: bool = True) -> Column:
    """Client address by dotted quad: with ``anchored`` the quad that starts the line
    (empty string when none), otherwise the array of every quad in the line."""
    return leading_ipv4(text) if anchored else all_ipv4(text)
