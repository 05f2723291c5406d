"""The Merkle manifest against a tree built level by level."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lakeline.llm import dataset_manifest as M
from tests.llm.rows import documents, frame


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digest_of(values: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and each leaf's siblings before and behind it, level by level."""
    paths, own, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, at in enumerate(own):
            run = at - at % 16
            paths[k].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])))
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
        own = [at // 16 for at in own]
    return nodes[0], paths


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 300, 4095, 4096])
def test_nodes_lie_where_their_position_says(leaves):
    digests = [sha(str(k)) for k in range(leaves)]
    top, paths = tree_of(digests)
    log = list(M.append_nodes(digests, M.levels_above(leaves, alone=True)))
    assert log[-1] == top and [log[M.position(0, k, leaves)] for k in range(leaves)] == digests
    assert list(M.block_paths("".join(log), leaves)) == paths


def test_every_row_is_proved_and_changes_are_found(spark, scratch_dir):
    draw = random.Random(5)
    # One group holds most rows and takes several blocks; others have one row, and one has no name.
    rows = [(k if k % 50 else None, "big" if k % 9 else draw.choice(["é", "Z", "a", None]), f"text {k % 4000}") for k in range(10_000)]
    rows += [(1, f"one{k}", None) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("place", F.lit(1))
    changed = F.when(F.col("text").endswith("7"), M.row_digest(F.col("doc_id"), F.lit("x")))
    M.write_manifest(docs, f"{scratch_dir}/m", M.row_digest(F.col("doc_id"), F.col("text")), claim=changed)
    got = sorted((r.id is not None, r.id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in M.prove_rows(spark, f"{scratch_dir}/m").collect())

    groups: dict = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, digest_of((doc_id, text)), text))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([r[2] for r in sorted(groups[s], key=lambda r: r[:3])]) for s in names}
    root, above = tree_of([trees[s][0] for s in names])
    expected = []
    for source, higher in zip(names, above, strict=True):
        for (known, doc_id, leaf, text), path in zip(sorted(groups[source], key=lambda r: r[:3]), trees[source][1], strict=True):
            proof = sha("".join(before + after for before, after in path + higher))
            expected.append((known, doc_id if known else None, leaf, trees[source][0], root, proof, not (text or "").endswith("7")))
    assert got == sorted(expected)


def test_odd_and_no_rows(spark, scratch_dir):
    docs = frame(spark, documents())
    digest = M.row_digest(*[F.col(c) for c in ("doc_id", "text")])
    M.write_manifest(docs, f"{scratch_dir}/odd", digest)
    got = M.prove_rows(spark, f"{scratch_dir}/odd").collect()
    assert {r.id: r.leaf for r in got} == {r[0]: digest_of(r[:2]) for r in documents()} and all(r.verified for r in got)
    M.write_manifest(docs.limit(0), f"{scratch_dir}/none", digest)
    none = M.prove_rows(spark, f"{scratch_dir}/none")
    assert none.count() == 0 and none.columns == M.prove_rows(spark, f"{scratch_dir}/odd").columns
