"""The Merkle manifest against a tree built and folded in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from cargolake.llm.merkle_manifest import Parent, manifest_of_documents, resumed


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values: object) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> list[list[str]]:
    grown = [nodes]
    while len(grown[-1]) > 1:
        grown.append([digest(*grown[-1][at : at + 16]) for at in range(0, len(grown[-1]), 16)])
    return grown


def by_brute_force(rows: list[tuple]) -> list[tuple]:
    groups: dict[str | None, list[tuple]] = {}
    for doc_id, source, lang, n_chars, text, received in rows:
        leaves = leaf(doc_id, source, lang, n_chars, text), leaf(doc_id, source, lang, n_chars, received)
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, *leaves, doc_id))
    ordered = [sorted(groups[s]) for s in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))]
    trees = [tree([row[2] for row in group]) for group in ordered]
    top = tree([grown[-1][0] for grown in trees])
    root = top[-1][0]
    found = []
    for number, (group, grown) in enumerate(zip(ordered, trees)):
        for place, (_, _, original, folded, doc_id) in enumerate(group):
            siblings: list[str] = []
            for levels, at in ((grown, place), (top, number)):
                for level in levels[:-1]:
                    run = at // 16 * 16
                    left, right = level[run:at], level[at + 1 : run + 16]
                    siblings += left + right
                    folded, at = digest(*left, folded, *right), at // 16
            found.append((doc_id, original, grown[-1][0], root, digest(*siblings), folded, folded == root))
    return sorted(found, key=str)


def rows_of(source: str | None, n: int) -> list[tuple]:
    """Rows made up for the test; every fifth copy differs from its original."""
    texts = [None if i % 11 == 0 else f"Text {i} é" for i in range(n)]
    return [(i, source, "en" if i % 3 else None, i, t, t if i % 5 else "changed") for i, t in enumerate(texts)]


SHAPES = {
    "deep and shallow trees": rows_of("b", 4200) + rows_of("B", 1) + rows_of(None, 17) + rows_of("é", 16) + rows_of("", 257),
    "more sources than a run holds": [row for i in range(20) for row in rows_of(f"s{i}", 2)],
    "repeated rows and null ids": rows_of("a", 3) * 2 + [(None, "a", None, None, None, None)] * 2,
    "one row": rows_of("a", 1),
    "no row": [],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_manifest_matches_brute_force(spark, shape):
    rows = [(*row, "clash") for row in SHAPES[shape]]
    columns = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree string"
    got = manifest_of_documents(spark.createDataFrame(rows, columns).repartition(3), "received_text").collect()
    assert sorted(map(tuple, got), key=str) == (by_brute_force(SHAPES[shape]) if rows else [])


def test_a_kept_state_goes_on_with_another_child():
    children = [digest(str(i)) for i in range(5)]
    parent = Parent(children)
    for slot in range(5):
        changed = [*children[:slot], digest("new"), *children[slot + 1 :]]
        assert resumed(parent.before[slot], digest("new"), parent.siblings(slot)[1]) == digest(*changed)
