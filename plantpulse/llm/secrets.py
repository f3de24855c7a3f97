"""Secret scan: token patterns, and weaker parts that only count together."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Kinds in reporting order; the first three are reported wherever they occur.
KINDS = ("assign", "access", "hex", "token", "endpoint", "identifier")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Parts too common to report alone: long mixed tokens, addresses of services, and names of
# accounts, either after a keyword or in the capitals and digits of key numbers.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}")
_ENDPOINT = re.compile(r"[a-z][a-z0-9+.]{1,15}://[^\s\"'<>]+")
_ACCOUNT = re.compile(r"""(?<![a-z0-9])(?:user_?name|user_?id|login|account_?id|client_?id|key_?id|access_?key_?id)["']?\x20*[:=]"""
                      r"""\x20*["']?[a-z0-9_.@+-]{3,}+(?!://)""", re.IGNORECASE | re.ASCII)
_KEY_NUMBER = re.compile(r"(?<![A-Za-z0-9+/])(?=[0-9]*[A-Z])(?=[A-Z]*[0-9])[A-Z0-9]{16,}+(?![a-z+/])")

# What each kind contributes to a credential.
_ROLES = ("secret", "identifier", "secret", "secret", "endpoint", "identifier")

_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                               StructField("end", IntegerType())]))
MASK = "[removed]"


def _strong_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` that are secrets by their own form."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _weak_spans(text: str) -> list[tuple[int, int, int]]:
    """Parts of credentials by their form, not yet known to belong to one."""
    spans = [(m.start(), 3, m.end()) for m in _TOKEN.finditer(text)
             if re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0])]
    if "://" in text:
        spans += [(m.start(), 4, m.end()) for m in _ENDPOINT.finditer(text)]
    if ":" in text or "=" in text:
        spans += [(m.start(), 5, m.end()) for m in _ACCOUNT.finditer(text)]
    return spans + [(m.start(), 5, m.end()) for m in _KEY_NUMBER.finditer(text)]


def _overlapping(spans: list[tuple[int, int, int]], others: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each span shares a character with one of the others."""
    others = sorted(others)
    starts, reach = [s for s, _, _ in others], list(accumulate((e for _, _, e in others), max))
    before = [bisect_left(starts, end) for _, _, end in spans]
    return [n > 0 and reach[n - 1] > start for n, (start, _, _) in zip(before, spans)]


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """All reported spans ``(start, kind, end)`` of a text, in order of start and kind.

    A scope is a paragraph: the text between blank lines. A weak span is reported
    only if its scope also holds a span with another role, strong or weak, that it
    does not overlap, and one of the two is a secret: an address next to a password or to
    a mixed token, but not next to the name of an account.
    Weak spans inside strong ones add nothing and are left out. What an address
    holds belongs to that address, so it makes no credential with another address.
    """
    if not text:
        return []
    strong = sorted(_strong_spans(text))
    weak = _weak_spans(text)
    if not weak or len(strong) + len(weak) < 2:
        return strong
    borders = [m.end() for m in re.finditer(r"\n[ \t\r]*\n", text)]
    in_address = [inside and kind != 4 for inside, (_, kind, _) in
                  zip(_overlapping(weak, [span for span in weak if span[1] == 4]), weak)]
    # Per scope and role, the first end and the last start: a span of that role lies
    # beside another span exactly if one of the two does.
    edges: dict[int, dict[str, tuple[int, int]]] = {}
    for start, kind, end in strong + [span for span, inside in zip(weak, in_address) if not inside]:
        roles = edges.setdefault(bisect_right(borders, start), {})
        first, last = roles.get(_ROLES[kind], (end, start))
        roles[_ROLES[kind]] = min(first, end), max(last, start)
    linked = []
    for (start, kind, end), inside, covered in zip(weak, in_address, _overlapping(weak, strong)):
        own = {_ROLES[kind], "endpoint"} if inside else {_ROLES[kind]}
        if _ROLES[kind] != "secret":
            own |= {"endpoint", "identifier"}
        if not covered and any(first <= start or last >= end for role, (first, last)
                               in edges.get(bisect_right(borders, start), {}).items() if role not in own):
            linked.append((start, kind, end))
    return sorted(strong + linked)


@F.pandas_udf(_SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """Spans of secrets as an array of (kind, start, end), in code points, end exclusive.

    Null and empty texts give an empty array.
    """
    return pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t)] for t in texts])


@F.pandas_udf(StringType())
def without_secrets(texts: pd.Series) -> pd.Series:
    """The texts with every reported span replaced by a mask; null stays null."""
    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for start, _, end in find_secrets(text):
            if end > at:
                if start >= at:
                    parts += [text[at:start], MASK]
                at = end
        return "".join([*parts, text[at:]]) if at else text
    return texts.map(masked, na_action="ignore")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its spans and a digest of those found by form alone.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``. The digest
    covers ``kind:start:end`` of the first three kinds, joined by commas; ``spans``
    lists all kinds the same way. One pass over the texts without a shuffle; each
    row is judged alone, so repeated rows and other columns do not matter.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col)).alias("found"))
    counts = [F.expr(f"CAST(size(filter(found, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}")
              for kind in KINDS[:3]]
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(found, s -> s.kind IN ('assign', 'access', 'hex'))"
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"),
                        F.expr(listed.format("found")).alias("spans"))
