"""The Merkle manifest on small rows made up for the tests, against a direct computation."""

import hashlib

import pytest
from martforge.llm.merkle import as_text, folded_root, merkle_manifest, proof_digest, verify
from pyspark.sql import functions as F

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree int, path int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def top(level, arity):
    while len(level) > 1:
        level = [sha(*level[at : at + arity]) for at in range(0, len(level), arity)]
    return level[0]


def made_up(sizes):
    rows = []
    for source, size in sizes.items():
        start = len(rows)
        rows += [((start + i) * 7 % 1009, source, None if i % 5 else "en", i, [None, "", "é\n漢", "a" * 5000][i % 4], "x", 1, 2) for i in range(size)]
    return rows


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_roots_and_paths(spark, arity):
    rows = made_up({None: 3, "": 1, "hot": 70, "é": 10, "z": 9, "a": 1, "b": 2})
    manifest = merkle_manifest(spark.createDataFrame(rows, SCHEMA), arity=arity)
    found = {
        r.doc_id: r
        for r in manifest.select(
            "doc_id", as_text("leaf").alias("leaf"), as_text("subroot").alias("subroot"), as_text("root").alias("root"),
            folded_root("leaf", "path").alias("folded"), proof_digest("path").alias("proof"),
        ).collect()
    }
    assert len(found) == len(rows)
    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {g: top([record(r) for r in sorted(r for r in rows if r[1] == g)], arity) for g in groups}
    root = top([subroots[g] for g in groups], arity)
    for row in rows:
        got = found[row[0]]
        assert (got.leaf, got.subroot, got.root, got.folded) == (record(row), subroots[row[1]], root, root)


def test_changed_missing_and_repeated_records(spark):
    rows = made_up({"hot": 20, None: 2})
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle_manifest(docs)
    changed = docs.where("doc_id != 7").withColumn("text", F.when(F.col("doc_id") == 14, "other").otherwise(F.col("text")))
    assert {r.doc_id for r in verify(changed, manifest).where("not verified").collect()} == {7, 14}
    twice = merkle_manifest(docs.union(docs))
    assert twice.count() == 2 * len(rows)
    assert twice.where(folded_root("leaf", "path") != as_text("root")).count() == 0


def test_empty_and_single_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle_manifest(empty).count() == 0
    one = spark.createDataFrame([(None, None, None, None, None, None, None, None)], SCHEMA)
    row = merkle_manifest(one).select(as_text("leaf").alias("leaf"), as_text("root").alias("root"), F.size("path").alias("steps")).first()
    assert (row.leaf, row.root, row.steps) == (sha("-----"), sha("-----"), 0)
