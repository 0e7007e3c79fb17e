"""Fingerprints and groups against a plain all-pairs version."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from scorewright.llm import simhash
from scorewright.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], max_bits: int) -> dict[int, int]:
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= max_bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_equal_all_pairs(spark):
    near = prose(3, 400)
    texts = [*ODD_TEXTS, (9, near), (8, near.replace("And", "but", 1)), (10, near), (11, "two words"), (12, "one")]
    got = simhash.document_groups(documents(spark, texts)).collect()
    prints = [plain_fingerprint(text) for _, text in texts]
    groups = plain_groups(prints, 2)
    first = {}
    for (doc_id, _), p in zip(texts, prints):
        if doc_id is not None:
            first[groups[p]] = min(doc_id, first.get(groups[p], doc_id))
    expected = [(i, f"{p:016x}", first.get(groups[p])) for (i, _), p in zip(texts, prints)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_trie_walk_finds_every_close_pair():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 1 << 63, 300, np.uint64)
    flipped = prints[:150] ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64))
    prints = np.unique(np.concatenate([prints, flipped]))
    for max_bits in (0, 1, 2, 5):
        found = {
            (i, j) for a, b in simhash.near_pairs(prints, prints, 0, 0, max_bits) for i, j in zip(a.tolist(), b.tolist())
        }
        near = np.bitwise_count(prints[:, None] ^ prints) <= max_bits
        assert found == {(i, j) for i, j in np.argwhere(near).tolist() if i < j}


def test_close_fingerprints_meet_in_a_trie_however_deep(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_FINGERPRINTS", 0.0001)
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 60, np.uint64)
    for _ in range(2):
        prints = np.concatenate([prints, prints[:60] ^ (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64))])
    values = sorted(set(prints.view(np.int64).tolist()))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    assert simhash.in_tries(table.toDF("print"), [0, 21, 42]).count() == 3 * len(values)
    groups = {r["fingerprint"]: r["group"] for r in simhash.near_copy_groups(table, 2).collect()}
    expected = plain_groups([v % (1 << 64) for v in values], 2)
    same = {(groups[v], expected[v % (1 << 64)]) for v in values}
    assert len(same) == len({g for g, _ in same}) == len({e for _, e in same})


def test_full_nodes_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_LIMIT", 3)
    values = [(v,) for v in (0, 1, 3, 7, 1 << 40, (1 << 40) + 8, -1, -2, 1 << 62, 12345)]
    groups = simhash.near_copy_groups(spark.createDataFrame(values, "fingerprint long"), 1).collect()
    members: dict[int, set[int]] = {}
    for row in groups:
        members.setdefault(row["group"], set()).add(row["fingerprint"])
    assert sorted(map(sorted, members.values())) == sorted(
        [[0, 1, 3, 7, 1 << 40, (1 << 40) + 8, 1 << 62], [-2, -1], [12345]]
    )


def test_one_document_of_each_group_stays_with_its_columns(spark):
    table = documents(spark, [*ODD_TEXTS, (20, prose(2)), (21, prose(5))])
    kept = simhash.one_per_group(table)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 21, 4, 5, None]
    assert simhash.one_per_group(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark, scratch_dir):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5), (None, 3)], "u long, v long")
    roots = {r["node"]: r["root"] for r in connected_components(links, scratch_dir).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 91: 90}
