"""Secret spans against a plain statement of the patterns. All credentials are made up."""

from __future__ import annotations

import hashlib
import re

from plantpulse.llm.secrets import KINDS, find_secrets, secret_report, without_secrets

KEY = "AKIA" + "Q7" * 8
MIXED = "aB3" * 12

TEXTS = [
    None, "", "nothing here", f"id {KEY} key {MIXED} at https://files.example.org/x",
    f"key {MIXED} alone", "see https://files.example.org/x only", f"{KEY}\n\nkey {MIXED}",
    "password=abc", "PassWord : 'hunter22xyz'", "token=api_key=abcdefgh", "secret=token: abcdefgh",
    "apı_key=abcdefgh ſecret=abcdefgh", "api-key=abcdefgh api_key\" = \"a.b.c.d.e", "\U0001f600 passwd=é secret=123456",
    "0123456789abcdef" * 2, "0123456789abcdef0123456", "AKIA" + "A" * 15, "xAKIA" + "A" * 16 + "b",
    ("word " * 9000) + f"secret:{'9f' * 20} " + "tail " * 9000,
]


def base_spans(text):
    text = text or ""
    value = r"[A-Za-z0-9+/_.=-]+"
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n)
                     for n in ("password", "passwd", "secret", "token", "api_?key"))
    found = [(m.start(), 0, m.end()) for m in re.finditer(rf"""({names})["']?\x20*[:=]\x20*["']?({value})""", text)
             if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(found)]


def test_spans_and_digest(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, spans string")
    rows = {r.doc_id: r for r in secret_report(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want, row = base_spans(text), rows[i]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex")]
        assert set(want) <= set(filter(None, row.spans.split(",")))
    assert "token:" in rows[3].spans and "endpoint:" in rows[3].spans
    assert rows[4].spans == rows[5].spans == "" and "token" not in rows[6].spans


def test_weak_parts_complete_each_other():
    """Without any strong span, parts of different roles in one paragraph make a credential."""
    def kinds(text):
        return [KINDS[kind] for _, kind, _ in find_secrets(text)]

    address = "https://files.example.org/x"
    assert kinds(f"key {MIXED} at {address}") == ["token", "endpoint"]
    assert kinds(f"client_id: robot-7 then {MIXED}") == ["identifier", "token"]
    assert kinds(f"ASIA{'Q7' * 8} with {MIXED}") == ["identifier", "token"]
    assert kinds(f"{MIXED}\n\n{address}") == kinds(f"{MIXED} {MIXED}") == kinds(f"{address} {address}") == []
    assert kinds(f"{address}/{MIXED}") == kinds(f"{address}/{MIXED} or {address}") == kinds(f"login: {address}") == []
    assert kinds(f"see {address} and user_id: robot-7") == kinds(f"{KEY[4:]} at {address}") == []


def test_empty_table(spark):
    assert secret_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_masking(spark):
    docs = spark.createDataFrame([(t,) for t in ("a secret=123456 b", None, "", "plain")], "text string")
    assert [r[0] for r in docs.select(without_secrets("text")).collect()] == ["a [removed] b", None, "", "plain"]
