"""The Merkle manifest against a tree built in plain Python, on made-up rows."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from branchlens.llm.manifest import as_text, build_manifest, check_rows, digest_of

ROWS = "doc_id long, source string, text string, proof string, node string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and for each leaf the siblings before and after it on every level."""
    ways, nodes = [[] for _ in leaves], [(digest, [i]) for i, digest in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    ways[i].append(([d for d, _ in run[:k]], [d for d, _ in run[k + 1 :]]))
        nodes = [(sha(*(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], ways


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i, source, f"line\n{i}" if i % 5 else None, "x", "x") for source, n in [("é", 1), ("z", 2), ("a", 31), (None, 10), ("Z", 4)] for i in range(n)]
    docs = spark.createDataFrame(rows, ROWS)
    changed = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    made = docs.withColumn("leaf", digest_of("doc_id", "source", "text")).withColumn("claimed", digest_of("doc_id", "source", changed))
    manifest = build_manifest(made, "source", "doc_id", "leaf")
    found = {(r.source, r.doc_id): r for r in check_rows(manifest, "claimed").withColumn("leaf", as_text("leaf")).collect()}
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row[:3])
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(*row) for row in groups[name]]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    assert manifest.root == root and len(found) == len(rows)
    for name, (subroot, ways), top in zip(names, trees, above):
        for (i, source, text), way in zip(groups[name], ways):
            own, tampered = found[source, i], text is not None and i % 2 == 0
            folded = leaf(i, source, text.replace("\n", "") if tampered else text)
            for before, after in way + top:
                folded = sha(*before, folded, *after)
            assert (own.leaf, own.subroot, own.folded_root, own.verified) == (leaf(i, source, text), subroot, folded, not tampered)
            assert own.proof == "".join(d for before, after in way + top for d in before + after)


def test_one_row_and_no_row(spark):
    made = spark.createDataFrame([(1, "a", "text", "x", "x")], ROWS).withColumn("leaf", digest_of("text"))
    one = build_manifest(made, "source", "doc_id", "leaf")
    row = check_rows(one, "leaf").first()
    assert one.root == row.folded_root == leaf("text") and row.verified and row.proof == ""
    none = build_manifest(made.limit(0), "source", "doc_id", "leaf")
    assert none.root is None and check_rows(none, "leaf").count() == 0


def test_repeated_rows_keep_their_own_proofs(spark):
    made = spark.createDataFrame([(1, "a", "same", "x", "x")] * 5, ROWS).withColumn("leaf", digest_of("text"))
    assert [r.verified for r in check_rows(build_manifest(made, "source", "doc_id", "leaf"), "leaf").collect()] == [True] * 5
