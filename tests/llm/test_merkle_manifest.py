"""The stored tree against one built directly, and proofs of changed rows, on made-up rows."""

import hashlib

from pyspark.sql import functions as F

from cauce.llm.merkle_manifest import build, folded, leaf_digest, proof_digest, proofs


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def direct_tree(leaves):
    """The root, and for each leaf the digests beside its way up."""
    siblings, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 8 * 8
            siblings[i] += [n for j, n in enumerate(nodes[run:run + 8], run) if j != place]
            at[i] = place // 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_roots_and_proofs_match_a_direct_tree(spark):
    sizes = {None: 1, "": 8, "a": 9, "b": 513, "é": 700, "z": 64}
    rows = [(i, lang, f"text é {i}" if i % 7 else None) for i, lang in enumerate(l for l, n in sizes.items() for _ in range(n))]
    rows += [rows[20], rows[20], (None, "a", "no key")]
    table = spark.createDataFrame(rows, "id long, lang string, text string").repartition(5)
    table = table.withColumn("leaf", leaf_digest("id", "lang", "text")).withColumn("place", F.lit("clash")).withColumn("tree", F.lit(1))
    manifest = build(table.drop("text"), "id", "lang", "leaf")
    found = [r.asDict(recursive=True) for r in proofs(manifest).withColumns(
        {"proof": proof_digest(F.col("steps")), "top": folded(F.col("node"), F.col("steps")), "bad": folded(F.sha2(F.lit("x"), 256), F.col("steps"))}).collect()]
    assert len(found) == len(rows)

    groups = {}
    for i, lang, text in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, digest(field(i) + field(lang) + field(text))))
    order = sorted(groups, key=lambda l: (l is not None, (l or "").encode()))
    trees = {l: (leaves := [x[2] for x in sorted(groups[l])], *direct_tree(leaves)) for l in order}
    root, above = direct_tree([trees[l][1] for l in order])
    want = sorted((leaf, digest("".join(beside + above[n]))) for n, l in enumerate(order) for leaf, beside in zip(trees[l][0], trees[l][2]))
    assert sorted((r["node"], r["proof"]) for r in found) == want
    assert {r["top"] for r in found} == {root} and all(r["bad"] != root for r in found)
    assert {(r.subroot, r.root) for r in manifest.roots().collect()} == {(trees[l][1], root) for l in order}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, "ab")], "id long, lang string, leaf string")
    assert [(r.node, r.steps) for r in proofs(build(one, "id", "lang", "leaf")).collect()] == [("ab", [])]
    nothing = build(one.limit(0), "id", "lang", "leaf")
    assert proofs(nothing).count() == 0 and nothing.roots().count() == 0
