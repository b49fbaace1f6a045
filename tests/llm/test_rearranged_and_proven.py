"""Gap-filling texts and the hash tree against plain versions on small rows. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import fill_in_middle as fim
from cohortlens.llm import manifest as tree

RNG = random.Random(11)
UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
ALPHABET = "abzAZ@[`{ \n\té漢😀09<>"
TEXTS = [None, "", "a", "é", "has <S> inside", "  ", "x" * 300 + "é" * 50, "A<P", *["".join(RNG.choice(ALPHABET) for _ in range(RNG.randrange(90))) for _ in range(150)]]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("size", [8, 64, fim.BLOCK])
def test_cuts_fall_between_units_whatever_the_block(size):
    a, b = (np.array([RNG.getrandbits(32) for _ in TEXTS]) for _ in range(2))
    found = zip(*fim.cut_texts(pa.array(TEXTS), a, b, size))
    for text, x, y, got in zip(TEXTS, a, b, found, strict=True):
        units = UNIT.findall(text or "")
        low, high = sorted((x % (len(units) + 1), y % (len(units) + 1)))
        assert got == (len(units), len("".join(units[:low])), len("".join(units[low:high])))


def test_middles_are_moved_and_put_back(spark):
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, TEXTS[-1]])] + [(None, "no id here", "kept"), (3, TEXTS[3], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string")
    moved = fim.fill_in_middle(docs)
    assert moved.columns == docs.columns
    got = moved.select("doc_id", "text", "fim.*", fim.restored(F.col("fim.output"), F.col("fim.form")).alias("back")).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = r.text or ""
        assert r.back == text
        key = sha(f"1:{'' if r.doc_id is None else r.doc_id}")
        h = [int(key[8 * i : 8 * i + 8], 16) for i in range(4)]
        n = len(UNIT.findall(text))
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        assert (r.units, r.form) == (n, form)
        if form == "plain":
            assert (r.output, r.prefix_chars, r.middle_chars) == (text, None, None)
            continue
        low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        units = UNIT.findall(text)
        prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, low), (low, high), (high, n)))
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The last hash of a tree and each leaf's siblings, level by level."""
    proofs, nodes = [[] for _ in leaves], [(h, [i]) for i, h in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for run in runs:
            for h, below in run:
                for i in below:
                    proofs[i].append("".join(other for other, b in run if b is not below))
        nodes = [(sha("".join(h for h, _ in run)), sum((b for _, b in run), [])) for run in runs]
    return nodes[0][0], proofs


@pytest.mark.parametrize("levels", [1, 3, 8])
def test_hash_tree_matches_a_plain_one(spark, monkeypatch, levels):
    monkeypatch.setattr(tree, "LEVELS", levels)
    monkeypatch.setattr(tree, "BLOCK", 1 << levels)
    langs = [None] * 5 + [""] + ["en"] * 37 + ["é"] * 8 + ["de"] * 9
    rows = [(i, lang, f"text {i}" if i % 4 else None, i) for i, lang in enumerate(langs)]
    rows += [rows[7], rows[7]]
    RNG.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root long")
    got = tree.manifest(docs, ["doc_id", "lang", "text"], keep=("text",)).withColumn("back", tree.folded(F.col("leaf"), F.col("steps"))).withColumn("proof", tree.proof_hash(F.col("steps"))).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for doc_id, lang, text, _ in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(lang, []).append((doc_id, sha(field(doc_id) + field(lang) + field(text))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [plain_tree([h for _, h in groups[lang]]) for lang in order]
    root, above = plain_tree([top for top, _ in trees])
    want = []
    for lang, (top, proofs), rest in zip(order, trees, above):
        want += [(doc_id, h, top, root, sha("".join(proof + rest))) for (doc_id, h), proof in zip(groups[lang], proofs)]
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got) == sorted(want)
    assert all(r.back == root for r in got)


def test_hash_tree_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(None, None, "")], "doc_id long, lang string, text string")
    (row,) = tree.manifest(docs, ["doc_id", "text"]).collect()
    assert row.leaf == row.subroot == row.root == sha("-0:") and row.steps == []
    assert tree.manifest(docs.limit(0), ["doc_id", "text"]).count() == 0


def test_any_changed_value_breaks_the_proof(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.concat(F.lit("t"), "id").alias("text"))
    rows = tree.manifest(docs, ["doc_id", "text"], keep=("text",))
    changed = tree.row_hash(F.col("doc_id"), F.concat("text", F.when(F.col("doc_id") < 3, "!").otherwise("")))
    assert {r.doc_id for r in rows.where(tree.folded(changed, F.col("steps")) != F.col("root")).collect()} == {0, 1, 2}
