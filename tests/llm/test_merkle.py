import hashlib

import pytest
from pyspark.sql import functions as F

from rowvet.llm.merkle import fold, merkle_manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, hash string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The top of a tree, and for each leaf the siblings of every level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, under = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for j in range(len(run)):
                for i in below[start + j]:
                    proofs[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
            upper.append(digest(*run))
            under.append(sum(below[start : start + 16], []))
        nodes, below = upper, under
    return nodes[0], proofs


def test_manifest_agrees_with_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "a": 17, "b": 300, "é": 257, "z": 16}
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 7
            rows.append((i * 37 % 9973, source, None if i % 5 else "en", i, None if i % 11 == 0 else "tëxt " * (i % 4), "clash"))
    got = {r.doc_id: r for r in merkle_manifest(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)

    trees = []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        group = sorted(r for r in rows if r[1] == source)
        trees.append((group, *climb([leaf(r) for r in group])))
    root, above = climb([t[1] for t in trees])
    for (group, subroot, proofs), upper in zip(trees, above):
        for row, proof in zip(group, proofs):
            found = got[row[0]]
            assert (found.leaf, found.subroot, found.root) == (leaf(row), subroot, root)
            assert [tuple(step) for step in found.proof] == proof + upper


def test_proofs_tell_changed_rows(spark):
    rows = [(i, "s", "en", 4, f"text {i}", "") for i in range(40)]
    proofs = merkle_manifest(spark.createDataFrame(rows, SCHEMA))
    changed = F.when(F.col("doc_id") % 2 == 0, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    fits = proofs.select("doc_id", (fold(changed, F.col("proof")) == F.col("root")).alias("fits"))
    assert {r.doc_id: r.fits for r in fits.collect()} == {i: i % 2 == 1 for i in range(40)}


def test_single_repeated_and_null_ids(spark):
    one = merkle_manifest(spark.createDataFrame([(1, "s", None, None, "", "")], SCHEMA))
    row = one.withColumn("digest", proof_digest(F.col("proof"))).first()
    assert row.root == row.subroot == row.leaf and row.proof == [] and row.digest == digest("")
    rows = [(None, "s", None, 1, "x", ""), (5, "s", None, 1, "x", ""), (5, "s", None, 1, "x", ""), (5, "s", None, 1, "y", "")]
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "root", fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(str(r.doc_id) for r in got) == ["5", "5", "5", "None"]
    assert {r[1] for r in got} == {r[2] for r in got} and len({r[1] for r in got}) == 1


@pytest.mark.parametrize("carry", [(), ("hash",)])
def test_empty_table(spark, carry):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), carry=carry).collect() == []
