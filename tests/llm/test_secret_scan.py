"""Credential search against plain patterns. All keys and tokens are made up for the tests."""

import random
import re

from cohortlens.llm.secret_scan import secrets

RNG = random.Random(2)
PLAIN = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}
PARTS = ["token", "API_KEY", "apikey", "Secret", "passwd", "=", ":", " ", '"', "'", "\n", "é", "😀", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "abcdef", "word", "x=="]
TEXTS = [None, "", "none here", "token=secret:abcdefghijklmnop", *["".join(RNG.choice(PARTS) for _ in range(RNG.randrange(80))) for _ in range(200)]]


def plain(text: str) -> list[tuple[int, str, int]]:
    return [(m.start(), kind, m.end()) for kind, (pattern, long_enough) in PLAIN.items() for m in pattern.finditer(text or "") if long_enough(m)]


def test_named_and_shaped_secrets_match_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "a", "x") for i, t in enumerate([*TEXTS, TEXTS[9]])], "doc_id long, text string, source string, value string")
    rows = secrets(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS) + 1))
    order = list(PLAIN)
    for r in rows:
        text = TEXTS[r.doc_id] if r.doc_id < len(TEXTS) else TEXTS[9]
        want = sorted(plain(text), key=lambda s: (s[0], order.index(s[1])))
        assert [(s.start, s.kind, s.end) for s in r.secrets if s.kind != "bare"] == want
    assert secrets(docs.limit(0)).count() == 0


def test_values_of_many_owners_are_examples(spark):
    sample, own, loose = "Sample0Key0For0All0Manuals", "Live9Key9Of9One9Owner99", "Loose7Value7Without7Name77"
    rows = [(i, f"use {sample} or token={sample}", f"s{i}") for i in range(3)]
    rows += [(3, f"token={own}", None), (4, f"é {loose}", "s1"), (4, f"é {loose}", "s1"), (5, f"{loose}!", "s1")]
    got = {r.doc_id: r.secrets for r in secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for i in range(3):
        assert [(s.kind, s.owners, s.repositories, s.example) for s in got[i]] == [("assign", 3, 3, True)]
    assert [(s.kind, s.owners, s.example) for s in got[3]] == [("assign", 1, False)]
    assert [(s.kind, s.start, s.end, s.owners, s.repositories) for s in got[4]] == [("bare", 2, 2 + len(loose), 1, 2)]
