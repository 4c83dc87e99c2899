"""The dataset manifest against a tree built node by node.  Texts are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from vitrine.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf string, tree int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of a tree and the siblings on every leaf's way to it."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        groups = range(0, len(nodes), 3)
        for k in groups:
            run = nodes[k:k + 3]
            for j, owners in enumerate(members[k:k + 3]):
                for i in owners:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1:])))
        members = [sum(members[k:k + 3], []) for k in groups]
        nodes = [sha("".join(nodes[k:k + 3])) for k in groups]
    return nodes[0], paths


def leaf_of(*fields) -> str:
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = []
    for source in sources:
        own = sorted(((r[0] is not None, r[0] or 0, leaf_of(*r[:5])), r) for r in rows if r[1] == source)
        parts.append((own, *tree([key[2] for key, _ in own])))
    root, onward = tree([top for _, top, _ in parts])
    found = []
    for (own, top, paths), last in zip(parts, onward, strict=True):
        for (key, r), path in zip(own, paths, strict=True):
            node = leaf_of(*r[:4], r[5])
            for left, right in path + last:
                node = sha(left + node + right)
            found.append((r[0], key[2], top, root, sha("".join(a + b for a, b in path + last)), node, node == root))
    return found


def rows_of_sources() -> list[tuple]:
    """One large source, small ones, a null one, null fields, a repeated row and an id that occurs twice."""
    rows = [(i, "large", "en", i, f"text é {i}\n", f"text é {i}" if i % 7 == 0 else f"text é {i}\n", "x", 1) for i in range(200)]
    rows += [(500 + i, s, None, None, None, None, None, None) for i, s in enumerate(["", "a", "a", "B", "é", "z", None, None, "one"])]
    return rows + [(3, "large", "en", 0, "other", "changed", "x", 1), (501, "a", None, None, None, None, None, None),
                   (None, "a", "en", 4, "", "", "x", 1), (900, "z", "en", 2, "long " * 50_000, "long " * 50_000, "x", 1)]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_tree_built_node_by_node(spark, monkeypatch, levels):
    # Small blocks need several rounds of blocks of blocks.
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    rows = rows_of_sources()
    got = manifest.audit_copies(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected(rows), key=repr)


def test_manifest_of_few_rows(spark):
    one = [(1, "a", "en", 1, "x", "x", None, None)]
    assert tuple(manifest.audit_copies(spark.createDataFrame(one, COLUMNS)).first()) == expected(one)[0]
    assert manifest.audit_copies(spark.createDataFrame([], COLUMNS)).count() == 0
