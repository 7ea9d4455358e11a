"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from reelstats.llm.merkle import fold, manifest, proof_digest, row_digest


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _top(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def _siblings(nodes: list[str], at: int, fanout: int) -> str:
    out = ""
    while len(nodes) > 1:
        first = at - at % fanout
        out += "".join(n for i, n in enumerate(nodes[first : first + fanout], first) if i != at)
        nodes = [_sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        at //= fanout
    return out


@pytest.mark.parametrize("fanout", [2, 8])
def test_every_proof_leads_to_the_root(spark, fanout):
    sizes = {None: 1, "": 9, "de": 17, "en": 70, "é": 8}
    rows = [(i, name, f"text {i}" if i % 5 else None, "x") for i, name in enumerate(n for n, s in sizes.items() for _ in range(s))]
    df = spark.createDataFrame(rows, "id long, lang string, text string, root string")
    leaf = row_digest(F.col("id"), F.col("text"))
    damaged = row_digest(F.col("id"), F.upper("text"))
    made = manifest(df.withColumns({"leaf": leaf, "damaged": damaged}), "lang", ["id"], fanout=fanout)
    found = {
        r.id: r
        for r in made.withColumns({
            "sha": proof_digest(F.col("proof")),
            "folded": fold(F.col("leaf"), F.col("proof")),
            "other": fold(F.col("damaged"), F.col("proof")),
        }).collect()
    }
    assert len(found) == len(rows)
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = [
        [_sha(part(i) + part(text)) for i, _, text, _ in group]
        for _, group in groupby(sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])), key=lambda r: r[1])
    ]
    tops = [_top(t, fanout) for t in trees]
    root = _top(tops, fanout)
    ids = iter(range(len(rows)))
    for number, tree in enumerate(trees):
        for at, digest in enumerate(tree):
            r = found[next(ids)]
            assert (r.leaf, r.subroot, r.root, r.folded) == (digest, tops[number], root, root)
            assert r.sha == _sha(_siblings(tree, at, fanout) + _siblings(tops, number, fanout))
            assert (r.other == root) == (r.text is None)


def test_single_repeated_and_no_rows(spark):
    schema = "id long, lang string, leaf string"
    alone = manifest(spark.createDataFrame([(1, None, "a")], schema), "lang", ["id"]).first()
    assert (alone.subroot, alone.root, alone.proof) == ("a", "a", [])
    twice = manifest(spark.createDataFrame([(None, "x", "a")] * 2, schema), "lang", ["id"]).collect()
    assert [r.root for r in twice] == [_sha("aa")] * 2
    assert sorted((p.before, p.after) for r in twice for p in r.proof) == [("", "a"), ("a", "")]
    assert manifest(spark.createDataFrame([], schema), "lang", ["id"]).count() == 0
