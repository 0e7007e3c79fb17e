"""Targets, draws, quotas and pieces of the mix against plain versions and exact totals."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorewright.llm import source_mixing

SCHEMA = "doc_id long, text string, source string, size string, shard int"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, source, "x", 7) for i, text, source in rows], SCHEMA)


def many(n_docs=300):
    """Documents of a large source, small ones, one without a name and one without words."""
    sources = ["big"] * 6 + ["a", "", None]
    rows = [(i, "\n".join(f"w{i}-{j}" for j in range(i * 37 % 50)), sources[i % 9]) for i in range(n_docs)]
    return rows + [(n_docs, None, "blank"), (n_docs + 1, " \t", "blank"), (3, "again and again", "a"), (3, "again and again", "a")]


def plain_targets(sizes):
    """Share by weight, cap, and share what is over again until nothing is."""
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    rest, open_, target = 1.5 * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        level = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level > 2 * sizes[i]}
        for i in full or open_:
            target[i] = 2.0 * sizes[i] if full else weights[i] * level
        if not full:
            break
        rest -= sum(target[i] for i in full)
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [[10, 500, 90, 3, 0, 77, 1], [5], [0, 0], [1, 1000, 1000, 1], [100] * 8])
def test_targets(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    found = [r.target for r in source_mixing.source_targets(table).orderBy("source").collect()]
    assert found == pytest.approx(plain_targets(sizes))


def test_hypergeometric_draws_invert_the_distribution(spark):
    rows = []
    for marked, total, draws in [(5, 12, 6), (0, 9, 4), (9, 9, 4), (3, 40, 39), (30, 100, 50), (7, 20, 0), (1, 1, 1)]:
        chances = [math.comb(marked, k) * math.comb(total - marked, draws - k) for k in range(min(marked, draws) + 1)]
        for chance in (0.0, 0.05, 0.31, 0.5, 0.77, 0.999):
            below, k = 0, 0
            while below + chances[k] <= chance * math.comb(total, draws):
                below, k = below + chances[k], k + 1
            rows.append((marked, total, draws, chance, k))
    table = spark.createDataFrame(rows, "marked long, total long, draws long, chance double, expected long")
    drawn = source_mixing.hypergeometric(*map(F.col, ("marked", "total", "draws", "chance")))
    assert table.where(drawn != F.col("expected")).count() == 0


def test_every_block_goes_to_one_shard(spark):
    blocks = [(0, 1000), (1, 57), (2, 1), (3, 0), (4, 300)]
    table = spark.createDataFrame(blocks, "source_no long, of long")
    quotas = source_mixing.shard_quotas(table, shard_blocks=100).collect()
    per_shard = Counter()
    for number, of in blocks:
        runs = sorted((q.first, q.blocks) for q in quotas if q.source_no == number)
        assert [first for first, _ in runs] == [sum(n for _, n in runs[:i]) for i in range(len(runs))]
        assert sum(n for _, n in runs) == of
    for q in quotas:
        per_shard[q.shard] += q.blocks
    assert len(per_shard) == 14 and max(per_shard.values()) - min(per_shard.values()) <= 4
    share = [q.blocks / per_shard[q.shard] for q in quotas if q.source_no == 0]
    assert 0.5 < min(share) and max(share) < 0.95


def test_pieces_make_up_the_targets(spark, scratch_dir):
    table = documents(spark, many())
    placed = source_mixing.place_documents(table, f"{scratch_dir}/a")
    mixed = source_mixing.mix_documents(placed, f"{scratch_dir}/a", block_words=64, shard_blocks=10).cache()
    assert mixed.select("shard").distinct().count() > 5
    assert mixed.groupBy("shard").agg((F.max("place") + 1 - F.count("*")).alias("gap")).where("gap <> 0").count() == 0
    taken = mixed.groupBy("row").agg(F.sum("words").alias("taken"))
    rows = placed.join(taken, "row", "left").fillna(0, ["taken"]).collect()
    assert len(rows) == len(many())
    for source in {r.source for r in rows}:
        members = [r for r in rows if r.source == source]
        assert sum(r.size for r in members) == members[0].source_size
        assert abs(sum(r.taken for r in members) - members[0].target) <= 0.5
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    words = Counter()
    for r in mixed.collect():
        words.update((r.row, i) for i in range(r.start_word, r.start_word + r.words))
    for r in rows:
        counts = {words[r.row, i] for i in range(r.size)}
        assert not counts or max(counts) - min(counts) <= 1


def test_reruns_agree_however_the_table_is_split(spark, scratch_dir):
    runs = []
    for i, parts in enumerate((1, 7)):
        placed = source_mixing.place_documents(documents(spark, many()).repartition(parts), f"{scratch_dir}/{i}")
        mixed = source_mixing.mix_documents(placed, f"{scratch_dir}/{i}", block_words=64, shard_blocks=10)
        runs.append(sorted(map(tuple, mixed.drop("row").collect())))
    assert runs[0] == runs[1]


def test_texts_of_pieces(spark, scratch_dir):
    rows = [(i, text, source) for i, text, source in many() if i != 3]
    table = documents(spark, rows)
    placed = source_mixing.place_documents(table, scratch_dir)
    mixed = source_mixing.mix_documents(placed, scratch_dir, block_words=64, shard_blocks=10)
    texts = {(r.shard, r.place): r.text for r in source_mixing.mixed_texts(mixed, table).collect()}
    originals = {i: text for i, text, _ in rows}
    for r in mixed.collect():
        expected = re.findall(r"\s*\S+", originals[r.doc_id])[r.start_word : r.start_word + r.words]
        assert texts.pop((r.shard, r.place)) == "".join(expected)
    assert not texts


def test_table_of_results(spark, scratch_dir):
    documents(spark, many()).write.parquet(f"{scratch_dir}/full/documents.parquet")
    found = source_mixing.mixed_documents(spark, f"{scratch_dir}/full").collect()
    assert sorted((r.doc_id, r.size) for r in found) == sorted((i, len((t or "").split())) for i, t, _ in many())
    documents(spark, []).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert source_mixing.mixed_documents(spark, f"{scratch_dir}/none").count() == 0
