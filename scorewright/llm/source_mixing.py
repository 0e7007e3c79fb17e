"""Mix the sources of a corpus to target weights, as shards of equal composition.

Each source's documents are put in random order and read as one stream of
words, from the start again where the mix wants more words than the source has.
The words wanted are cut into blocks, so every source brings an exact quota of
blocks. A splitting tree hands the quotas out: at each node the blocks are dealt
to the two halves of its shards by a multivariate hypergeometric draw, as if
they were shuffled and cut, down to single shards. A shard then takes the next
blocks of every source in permuted order, so no block is drawn twice, and
shuffles the pieces of documents in them.

All steps are DataFrame and SQL functions. Sources are ordered by code point,
null last; an empty source is one of its own. Documents without words, null
texts included, are never drawn. Repeated rows and ids are separate documents.
The same table and seed always give the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.sources.tables import read_table
from scorewright.workspace import run_dir, write_and_read

# Weights of the sources in order, repeated.
WEIGHTS = (5, 2, 1)
# Words of the mix for each word of the corpus, and at most for each of one source.
MIX_SIZE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 8_192
SHARD_BLOCKS = 1_024
SEED = 42
# Documents of a source are ordered within this many random buckets.
BUCKET_BITS = 16
# Multiplies block numbers to permute them; a prime, so it shares no factor with their count.
STRIDE = (1 << 61) - 1
# Draws further from their mean than this many deviations are left out: their chance is below 1e-20.
REACH = 10

_SPACE = r"\x20\x09-\x0D"
_QUOTA = "array<struct<source_no:long,of:long,first:long,blocks:long>>"
_SPLIT = "array<struct<source_no:long,of:long,first:long,blocks:long,left:long>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, mix_size: float = MIX_SIZE, repeats: float = MOST_REPEATS
) -> DataFrame:
    """``sizes(source, source_size)`` with each source's number and ``target`` words.

    Targets share the mix by weight, but stop at ``repeats`` times the source's
    size; what is over is shared again. With sources in the order in which they
    reach their limits, one running sum finds the level at which that ends.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long") - 1
    weight = F.element_at(F.array(*map(F.lit, weights)).cast("array<double>"), (F.col("source_no") % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("source_no", number).withColumn("_weight", weight)
    rows = rows.withColumn("_limit", F.col("source_size") * F.lit(float(repeats)))
    rows = rows.withColumn("_full_at", F.col("_limit") / F.col("_weight"))
    later = Window.orderBy("_full_at", "source_no").rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    over = F.lit(mix_size) * F.sum("source_size").over(everywhere) - F.sum("_limit").over(everywhere)
    rows = rows.withColumn("_level", (over + F.sum("_limit").over(later)) / F.sum("_weight").over(later))
    level = F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everywhere)
    target = F.least(F.col("_limit"), F.coalesce(level, F.lit(float("inf"))) * F.col("_weight"))
    return rows.select("source", "source_no", "source_size", target.alias("target"))


def place_documents(documents: DataFrame, folder: str, seed: int = SEED, **mix: float) -> DataFrame:
    """Every document's size, its place in its source's random order, and the source's target.

    Running sums are taken within small random buckets of a source and over
    the buckets' totals, so a source of any size is spread over many tasks.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")
    rows = documents.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("_order"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    rows = write_and_read(rows, f"{folder}/sizes")
    rows = rows.withColumn("_bucket", F.shiftrightunsigned("_order", 64 - BUCKET_BITS))
    buckets = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("_words").alias("source_size")), **mix)
    targets = targets.withColumnRenamed("source", "_of")
    before = Window.partitionBy("source_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.join(targets, F.col("source").eqNullSafe(F.col("_of"))).select(
        "source_no",
        "source_size",
        "target",
        F.col("source").alias("_source"),
        F.col("_bucket").alias("_in"),
        F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_first"),
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_in"))
    inside = Window.partitionBy("source_no", "_bucket").orderBy("_order", "doc_id", "size", "row")
    earlier = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    placed = rows.join(buckets, same).withColumn("start", F.col("_first") + F.coalesce(earlier, F.lit(0)))
    columns = ["row", "doc_id", "source", "source_no", "size", "source_size", "target", "start"]
    return write_and_read(placed.select(*columns), f"{folder}/placed")


def hypergeometric(marked: Column, total: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` out of ``total`` are among ``marked``, for a uniform ``chance`` in [0, 1).

    Walks the likely counts upwards by the ratio of neighbouring probabilities,
    once to add them up and once to stop at ``chance``.
    """
    n = F.greatest(total, F.lit(1)).cast("double")
    mean = draws * marked / n
    deviation = F.sqrt(mean * (1 - marked / n) * (n - draws) / F.greatest(n - 1, F.lit(1.0)))
    reach = REACH * deviation + REACH
    least = F.greatest(F.lit(0), draws + marked - total, F.floor(mean - reach)).cast("long")
    most = F.least(draws, marked, F.ceil(mean + reach)).cast("long")

    def following(weight: Column, count: Column) -> Column:
        rest = (total - marked - draws + count + 1).cast("double")
        return weight * (marked - count) * (draws - count) / ((count + 1) * rest)

    def stop(span: Column) -> Column:
        counts = F.sequence(span["least"], span["most"])
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"))

        def walk(goal: Column) -> Column:
            return F.aggregate(
                counts,
                start,
                lambda s, count: F.struct(
                    following(s["weight"], count).alias("weight"),
                    (s["sum"] + s["weight"]).alias("sum"),
                    (s["below"] + (s["sum"] + s["weight"] <= goal).cast("long")).alias("below"),
                ),
            )

        found = _let(chance * walk(F.lit(0.0))["sum"], lambda goal: walk(goal)["below"])
        return F.least(span["most"], span["least"] + found)

    return _let(F.struct(least.alias("least"), most.alias("most")), stop)


def _split_node(nodes: DataFrame, seed: int) -> DataFrame:
    """Deal every node's blocks to the two halves of its shards; a single shard passes unchanged."""
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["blocks"])
    half = F.floor(F.col("shards") / 2)
    nodes = nodes.select("*", half.alias("half"), total.alias("total"))
    start = F.struct(
        F.col("total").alias("total"),
        F.floor(F.col("total") * F.col("half") / F.col("shards")).alias("draws"),
        F.array().cast(_SPLIT).alias("quotas"),
    )

    def draw(state: Column, quota: Column) -> Column:
        bits = F.xxhash64(F.lit(seed), F.col("shard"), F.col("shards"), quota["source_no"])
        chance = F.shiftrightunsigned(bits, 11) * F.lit(2.0**-53)
        left = hypergeometric(quota["blocks"], state["total"], state["draws"], chance)
        return _let(
            left,
            lambda n: F.struct(
                (state["total"] - quota["blocks"]).alias("total"),
                (state["draws"] - n).alias("draws"),
                F.concat(state["quotas"], F.array(quota.withField("left", n))).alias("quotas"),
            ),
        )

    split = nodes.select("shard", "shards", "half", F.aggregate("quotas", start, draw)["quotas"].alias("split"))

    def part(first: Callable[[Column], Column], blocks: Callable[[Column], Column]) -> Column:
        quotas = F.transform(
            "split",
            lambda q: F.struct(
                q["source_no"].alias("source_no"), q["of"].alias("of"), first(q).alias("first"), blocks(q).alias("blocks")
            ),
        )
        return F.filter(quotas, lambda q: q["blocks"] > 0).alias("quotas")

    halves = F.array(
        F.struct("shard", F.col("half").alias("shards"), part(lambda q: q["first"], lambda q: q["left"])),
        F.struct(
            (F.col("shard") + F.col("half")).alias("shard"),
            (F.col("shards") - F.col("half")).alias("shards"),
            part(lambda q: q["first"] + q["left"], lambda q: q["blocks"] - q["left"]),
        ),
    )
    return split.select(F.explode(halves).alias("node")).select("node.*").where("shards > 0")


def shard_quotas(blocks: DataFrame, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """``(shard, source_no, of, first, blocks)``: which run of each source's ``blocks(source_no, of)`` a shard gets."""
    total = blocks.agg(F.sum("of")).first()[0] or 0
    shards = max(1, math.ceil(total / shard_blocks))
    quota = F.struct("source_no", "of", F.lit(0).cast("long").alias("first"), F.col("of").alias("blocks"))
    quotas = F.sort_array(F.collect_list(quota)).cast(_QUOTA)
    nodes = blocks.where("of > 0").agg(quotas.alias("quotas"))
    nodes = nodes.select(F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("shards"), "quotas")
    for _ in range(math.ceil(math.log2(shards))):
        nodes = _split_node(nodes, seed)
    return nodes.select("shard", F.explode("quotas").alias("quota")).select("shard", "quota.*")


def mix_documents(
    placed: DataFrame, folder: str, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED
) -> DataFrame:
    """The mix of documents placed by :func:`place_documents`, as pieces of documents in order.

    Returns ``shard``, ``place`` in it from 0, ``row`` and ``doc_id`` of the
    document, and the ``start_word`` and ``words`` of the piece.
    """
    wanted = F.round("target").cast("long")
    of = F.ceil(wanted / F.lit(block_words))
    sources = placed.groupBy("source_no").agg(F.max(of).alias("of"))
    quotas = write_and_read(shard_quotas(sources, shard_blocks, seed), f"{folder}/quotas")
    turn = F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1))
    drawn = quotas.select("shard", "source_no", "of", turn.alias("turn"))
    shift = F.pmod(F.xxhash64(F.lit(seed), "source_no"), "of")
    block = (F.col("turn") * (F.lit(STRIDE) % F.col("of")) + shift) % F.col("of")
    drawn = drawn.select("shard", F.col("source_no").alias("_source_no"), block.alias("_block"))

    words = placed.where("size > 0 and target > 0").withColumn("wanted", wanted)
    last_round = F.ceil(F.col("wanted") / F.col("source_size")) - 1
    passes = words.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(last_round, F.lit(0)))).alias("round"))
    passes = passes.withColumn("start", F.col("start") + F.col("round") * F.col("source_size"))
    passes = passes.withColumn("end", F.least(F.col("start") + F.col("size"), "wanted")).where("start < end")
    number = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))
    pieces = passes.select("*", F.explode(number).alias("block"))
    first = F.greatest("start", F.col("block") * block_words)
    pieces = pieces.select(
        "row",
        "doc_id",
        "source_no",
        "round",
        "block",
        (first - F.col("start")).alias("start_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - first).alias("words"),
    )
    same = (F.col("source_no") == F.col("_source_no")) & (F.col("block") == F.col("_block"))
    shuffled = F.xxhash64(F.lit(seed), "shard", "doc_id", "round", "start_word")
    place = F.row_number().over(Window.partitionBy("shard").orderBy(shuffled, "doc_id", "round", "start_word", "row"))
    mixed = pieces.join(drawn, same).withColumn("place", place.cast("long") - 1)
    return mixed.select("shard", "place", "row", "doc_id", "start_word", "words")


def mixed_texts(mixed: DataFrame, documents: DataFrame) -> DataFrame:
    """The mix with the text of every piece, one partition per shard or more; ids must be unique.

    A piece keeps the white space before its words.
    """
    words = F.regexp_extract_all("text", F.lit(f"[{_SPACE}]*[^{_SPACE}]+"), F.lit(0))
    piece = F.array_join(F.slice(words, (F.col("start_word") + 1).cast("int"), F.col("words").cast("int")), "")
    texts = mixed.join(documents.select("doc_id", "text"), "doc_id").select("shard", "place", "doc_id", piece.alias("text"))
    return texts.repartition("shard").sortWithinPartitions("shard", "place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    folder = run_dir(spark, "source_mixing")
    placed = place_documents(read_table(spark, data_dir, "documents"), folder)
    taken = mix_documents(placed, folder).groupBy("row").agg(F.sum("words").alias("taken"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )
