"""Near-duplicate documents by SimHash, with a self-join of a binary trie.

Every document gets a 64-bit fingerprint; documents whose fingerprints differ
in at most ``max_bits`` bits are linked, and links chain into groups.

The fingerprints form a binary trie. The join walks pairs of its nodes
together from the root, adds up the bits in which their prefixes differ and
leaves a pair as soon as that exceeds the allowance. There is one trie more than
bits may differ, each reading the 64 bits from another starting point. Close
fingerprints agree in all of the first bits of at least one trie, so each
fingerprint goes to one node of every trie, whatever the table's size, and a task
finishes the walk below one node. Nodes with too many fingerprints are divided
into pairs of nodes further levels down before that. Copies share a
fingerprint and enter the trie once, and a task returns a spanning forest of
its links, so a large group of copies costs no more than its distinct
fingerprints.

Null and blank texts have fingerprint zero and are linked like any others.
Repeated rows keep one result each; a null ``doc_id`` never names a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.components import connected_components
from scorewright.sources.tables import read_table
from scorewright.workspace import run_dir, write_and_read

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Trie levels taken at once hold about this many fingerprints per node.
NODE_FINGERPRINTS = 8_192
# A node with more is divided further before a task joins it.
NODE_LIMIT = 262_144
# Levels by which a full node is divided.
MORE_LEVELS = 4
# Node pairs with at most this many fingerprint pairs are compared directly.
LEAF_PAIRS = 64
# Node pairs that one step of the walk holds in memory.
WALK_PAIRS = 1 << 18
# Hashes whose bits are counted at once.
COUNTED_HASHES = 1 << 15


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, COUNTED_HASHES):
        octets = hashes[i : i + COUNTED_HASHES].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text, as the signed long with the same bits."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        prints = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return of_texts(text)


def near_pairs(
    a: np.ndarray, b: np.ndarray, depth: int, errors: int, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of fingerprints ``a[i]``, ``b[j]`` within ``max_bits`` bits.

    ``a`` and ``b`` are sorted and each lies below one trie node of ``depth``
    bits; the two prefixes differ in ``errors`` bits. If ``b is a``, each pair
    comes once.
    """
    same = b is a
    start = [np.array([x]) for x in (0, len(a), 0, len(b), errors)]
    stack = [(depth, start)]
    while stack:
        depth, (a0, a1, b0, b1, errors) = stack.pop()
        sizes = (a1 - a0) * (b1 - b0)
        leaf = sizes <= LEAF_PAIRS
        if leaf.any():
            n = sizes[leaf]
            of = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            width = (b1 - b0)[leaf][of]
            i, j = a0[leaf][of] + at // width, b0[leaf][of] + at % width
            near = np.bitwise_count(a[i] ^ b[j]) <= max_bits
            if same:
                near &= i < j
            if near.any():
                yield i[near], j[near]
        if leaf.all():
            continue
        a0, a1, b0, b1, errors = (x[~leaf] for x in (a0, a1, b0, b1, errors))
        a_mid, b_mid = _ones_begin(a, a0, depth), _ones_begin(b, b0, depth)
        children = [
            np.concatenate(x)
            for x in zip(
                (a0, a_mid, b0, b_mid, errors),
                (a_mid, a1, b_mid, b1, errors),
                (a0, a_mid, b_mid, b1, errors + 1),
                (a_mid, a1, b0, b_mid, errors + 1),
            )
        ]
        a0, a1, b0, b1, errors = children
        alive = (a0 < a1) & (b0 < b1) & (errors <= max_bits)
        if same:
            alive &= a0 <= b0
        children = [x[alive] for x in children]
        for k in range(0, len(children[0]), WALK_PAIRS):
            stack.append((depth + 1, [x[k : k + WALK_PAIRS] for x in children]))


def _ones_begin(prints: np.ndarray, first: np.ndarray, depth: int) -> np.ndarray:
    """Where, below the node that begins at ``first``, the next bit turns to 1."""
    below = np.uint64((1 << (64 - depth)) - 1)
    next_bit = np.uint64(1 << (63 - depth))
    return np.searchsorted(prints, (prints[first] & ~below) | next_bit)


def spanning_links(prints: np.ndarray, depth: int, difference: int, max_bits: int) -> pd.DataFrame:
    """A spanning forest of the links below one pair of trie nodes.

    ``difference`` has the bits in which the two nodes' prefixes differ.
    """
    prints = np.unique(prints.view(np.uint64))
    nodes = prints >> np.uint64(64 - depth) if depth else np.zeros_like(prints)
    cut = len(prints) if difference == 0 else int(np.searchsorted(nodes, nodes[0], side="right"))
    a = prints[:cut]
    b = a if difference == 0 else prints[cut:]
    shift = 0 if difference == 0 else cut
    parent = list(range(len(prints)))
    links = []
    if len(b):
        for i, j in near_pairs(a, b, depth, difference.bit_count(), max_bits):
            for u, v in zip(i.tolist(), (j + shift).tolist()):
                x, y = u, v
                while parent[x] != x:
                    parent[x] = x = parent[parent[x]]
                while parent[y] != y:
                    parent[y] = y = parent[parent[y]]
                if x != y:
                    parent[y] = x
                    links.append((u, v))
    ends = prints.view(np.int64)[np.array(links, np.int64).reshape(-1, 2)]
    return pd.DataFrame({"u": ends[:, 0], "v": ends[:, 1]})


def _turned(prints: np.ndarray, left: int) -> np.ndarray:
    """Fingerprints with their bits turned ``left`` places round."""
    bits = prints.view(np.uint64)
    return (bits << np.uint64(left) | bits >> np.uint64(64 - left)).view(np.int64) if left % 64 else prints


def _descend(rows: DataFrame, depth: int, levels: int, max_bits: int) -> DataFrame:
    """Send each fingerprint ``levels`` deeper, to every node pair within ``max_bits``.

    A pair is known by its lower node and by the bits in which the two differ.
    """
    steps = F.array(*(F.lit(m) for m in range(1 << levels) if m.bit_count() <= max_bits))
    own = F.shiftrightunsigned("print", 64 - depth - levels)
    deeper = rows.select(
        "trie",
        "print",
        F.explode(
            F.transform(steps, lambda m: F.shiftleft("difference", levels).bitwiseOR(m.cast("long")))
        ).alias("difference"),
    ).where(F.bit_count("difference") <= max_bits)
    return deeper.withColumn("node", F.least(own, own.bitwiseXOR(F.col("difference"))))


def _pair_join(depth: int, max_bits: int, starts: list[int]) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def join_pair(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        links = spanning_links(rows["print"].to_numpy(), depth, int(key[2]), max_bits)
        back = 64 - starts[int(key[0])]
        return pd.DataFrame({end: _turned(links[end].to_numpy(), back) for end in ("u", "v")})

    return join_pair


def in_tries(prints: DataFrame, starts: list[int]) -> DataFrame:
    """Each ``print`` once for every trie, turned so that the trie's first bit leads."""
    turned = [
        F.struct(
            F.lit(trie).alias("trie"),
            F.shiftleft("print", left).bitwiseOR(F.shiftrightunsigned("print", 64 - left)).alias("print"),
        )
        for trie, left in enumerate(starts)
    ]
    return prints.select(F.inline(F.array(*turned)))


def trie_links(prints: DataFrame, n_prints: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct ``print`` values within ``max_bits``."""
    tries = max_bits + 1
    starts = [64 * trie // tries for trie in range(tries)]
    depth = min(64 // tries, max(6, math.ceil(math.log2(max(n_prints, 1) / NODE_FINGERPRINTS))))
    turned = in_tries(prints, starts)
    node = F.shiftrightunsigned("print", 64 - depth)
    rows = turned.select("trie", "print", F.lit(0).cast("long").alias("difference"), node.alias("node"))
    links = None
    while True:
        node = F.shiftrightunsigned("print", 64 - depth)
        full = []
        if depth + MORE_LEVELS < 56:  # deeper nodes hold few fingerprints, and a node's number takes in its trie
            sizes = turned.groupBy((node * tries + F.col("trie")).alias("node")).count()
            # At most tries * n_prints / NODE_LIMIT nodes are full.
            full = [r["node"] for r in sizes.where(F.col("count") > NODE_LIMIT).collect()]
        other = node.bitwiseXOR(F.col("difference"))
        is_full = (node * tries + F.col("trie")).isin(full) | (other * tries + F.col("trie")).isin(full)
        ready = rows.where(~is_full) if full else rows
        found = ready.groupBy("trie", "node", "difference").applyInPandas(
            _pair_join(depth, max_bits, starts), "u long, v long"
        )
        links = found if links is None else links.unionByName(found)
        if not full:
            return links
        rows = _descend(rows.where(is_full), depth, MORE_LEVELS, max_bits)
        depth += MORE_LEVELS


def near_copy_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per distinct ``fingerprint``: the ``group`` it belongs to.

    A group is named by one of its fingerprints.
    """
    spark = fingerprints.sparkSession
    folder = run_dir(spark, "near_copies")
    prints = write_and_read(
        fingerprints.select(F.col("fingerprint").alias("print")).distinct(), f"{folder}/prints"
    )
    links = write_and_read(trie_links(prints, prints.count(), max_bits), f"{folder}/links")
    groups = connected_components(links, folder)
    return prints.join(groups, F.col("print") == F.col("node"), "left").select(
        F.col("print").alias("fingerprint"), F.coalesce("root", "print").alias("group")
    )


def document_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Each document's fingerprint (hex) and the smallest ``doc_id`` its links reach."""
    spark = documents.sparkSession
    rows = write_and_read(
        documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
        f"{run_dir(spark, 'fingerprints')}/documents",
    )
    groups = near_copy_groups(rows, max_bits)
    first = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    members = groups.join(first, "fingerprint")
    named = members.groupBy("group").agg(F.min("first").alias("component_id"))
    by_print = members.join(named, "group").select("fingerprint", "component_id")
    return rows.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``documents`` with one row of every near-duplicate group, all columns kept.

    The row with the smallest ``doc_id`` stays; of repeated rows, the first.
    """
    spark = documents.sparkSession
    stored = write_and_read(
        documents.select(
            F.struct("*").alias("document"),
            F.monotonically_increasing_id().alias("row"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        ),
        f"{run_dir(spark, 'fingerprints')}/documents",
    )
    rows = stored.select("row", "fingerprint", F.col("document.doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    by_print = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    stays = (
        by_print.join(near_copy_groups(rows, max_bits), "fingerprint")
        .groupBy("group")
        .agg(F.min("first").alias("first"))
        .select(F.col("first.row").alias("row"))
    )
    return stored.join(stays, "row", "left_semi").select("document.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return document_groups(read_table(spark, data_dir, "documents"))
