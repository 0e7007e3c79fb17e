"""Best-fit packing of documents into token sequences, by a grouping genetic algorithm.

Every document is encoded, closed with an end id and, only if it is longer than
a sequence, cut into pieces of the full length. Pieces are dealt by hash into
blocks of bounded size. For each block several islands evolve packings: a child
takes whole well-filled sequences from one parent, drops the other parent's
sequences that share a piece with them, and best-fits the displaced pieces.
After each epoch every island sends its best packing to the next one. A block
is finished early when a packing reaches the lower bound on sequences.

Null texts count as empty and take one id, the end id. Repeated rows are
packed like separate documents.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.token_ids import load_token_ids, tokenizer_file
from scorewright.sources.tables import read_table
from scorewright.workspace import run_dir, write_and_read

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces that are packed together.
BLOCK_PIECES = 4_096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CHILDREN_PER_EPOCH = 6
# Share of a parent's best-filled sequences that a child takes over.
INJECTED_SHARE = 0.3

PIECE_SCHEMA = "row long, doc_id long, piece int, start long, length int, ids_crc32 long"

Packing = list[list[int]]  # the pieces of every sequence


def document_pieces(
    documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Length and checksum of every document's pieces of at most ``sequence_tokens`` ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_token_ids(tokenizer_path)
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text or ""), END_ID).astype("<u4")
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    rows.append((row, doc_id, start // sequence_tokens, start, len(piece), zlib.crc32(piece)))
            out = pd.DataFrame(rows, columns=["row", "doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(cut, PIECE_SCHEMA)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound: by total length, and by pieces of which no two fit together."""
    return max(math.ceil(int(lengths.sum()) / capacity), int((2 * lengths > capacity).sum()))


def best_fit(packing: Packing, pieces: list[int], lengths: list[int], capacity: int) -> Packing:
    """Put each of ``pieces`` where it leaves the least room; open a sequence if none has room."""
    room = sorted((capacity - sum(lengths[p] for p in members), k) for k, members in enumerate(packing))
    for piece in pieces:
        at = bisect_left(room, (lengths[piece], -1))
        if at == len(room):
            free, k = capacity, len(packing)
            packing.append([])
        else:
            free, k = room.pop(at)
        packing[k].append(piece)
        if free > lengths[piece]:
            insort(room, (free - lengths[piece], k))
    return packing


def cross(first: Packing, second: Packing, lengths: list[int], capacity: int, rng: np.random.Generator) -> Packing:
    """A child of ``first`` that takes over well-filled sequences of ``second``."""
    by_fill = sorted(second, key=lambda members: -sum(lengths[p] for p in members))
    well_filled = by_fill[: max(1, len(by_fill) // 2)]
    take = rng.random(len(well_filled)) < 2 * INJECTED_SHARE
    injected = [list(members) for members, taken in zip(well_filled, take) if taken]
    inside = {p for members in injected for p in members}
    kept, displaced = injected, []
    for members in first:
        if inside.isdisjoint(members):
            kept.append(list(members))
        else:
            displaced += [p for p in members if p not in inside]
    return best_fit(kept, sorted(displaced, key=lambda p: -lengths[p]), lengths, capacity)


def evolve(
    lengths: np.ndarray, capacity: int, seed: int, arrivals: list[np.ndarray], children: int = CHILDREN_PER_EPOCH
) -> np.ndarray:
    """The best packing of one island after an epoch, as the sequence number of each piece."""
    sizes = lengths.tolist()
    bound = fewest_sequences(lengths, capacity)
    rng = np.random.default_rng(seed)

    def cost(packing: Packing) -> tuple[int, int]:
        return len(packing), -sum(sum(sizes[p] for p in members) ** 2 for members in packing)

    population = [_sequences(numbers) for numbers in arrivals]
    noise = 0.0
    while len(population) < POPULATION and not any(len(p) <= bound for p in population):
        order = np.argsort(-lengths * (1 + noise * rng.random(len(lengths))), kind="stable")
        population.append(best_fit([], order.tolist(), sizes, capacity))
        noise += 0.05
    population.sort(key=cost)
    for _ in range(children):
        if len(population[0]) <= bound or len(population) < 2:
            break
        first, second = rng.choice(len(population), 2, replace=False)
        population.append(cross(population[first], population[second], sizes, capacity, rng))
        population = sorted(population, key=cost)[:POPULATION]
    numbers = np.empty(len(lengths), np.int32)
    for k, members in enumerate(population[0]):
        numbers[members] = k
    return numbers


def _sequences(numbers: np.ndarray) -> Packing:
    packing: Packing = [[] for _ in range(int(max(numbers, default=-1)) + 1)]
    for piece, k in enumerate(numbers):
        packing[k].append(piece)
    return packing


def pack_pieces(pieces: DataFrame, folder: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one lies.

    ``pieces`` is a written table; packings of each epoch are written to ``folder``.
    """
    n_blocks = max(1, math.ceil(pieces.count() / BLOCK_PIECES))
    block = F.pmod(F.xxhash64("row", "piece"), F.lit(n_blocks)).alias("block")
    members = F.struct("row", "piece", "doc_id", "start", "length", "ids_crc32")
    blocks = write_and_read(
        pieces.groupBy(block).agg(F.array_sort(F.collect_list(members)).alias("pieces")), f"{folder}/blocks"
    )

    @F.pandas_udf("array<int>")
    def run_epoch(lengths: pd.Series, seeds: pd.Series, own: pd.Series, arrived: pd.Series) -> pd.Series:
        return pd.Series(
            [
                evolve(sizes, capacity, seed, [x for x in packings if x is not None])
                for sizes, seed, *packings in zip(lengths, seeds, own, arrived)
            ]
        )

    @F.pandas_udf("array<int>")
    def offsets(lengths: pd.Series, packings: pd.Series) -> pd.Series:
        return pd.Series([sequence_offsets(*pair) for pair in zip(lengths, packings)])

    none = F.lit(None).cast("array<int>")
    lengths = F.col("pieces.length")
    islands = blocks.select(
        "block",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        lengths.alias("lengths"),
        none.alias("packing"),
        none.alias("arrived"),
    )
    for epoch in range(EPOCHS):
        seed = F.abs(F.hash("block", "island", F.lit(epoch)).cast("long"))
        evolved = write_and_read(
            # One task per few blocks, however small they are stored.
            islands.repartition(n_blocks * ISLANDS, "block", "island").select(
                "block", "island", "lengths", run_epoch("lengths", seed, "packing", "arrived").alias("packing")
            ),
            f"{folder}/epoch={epoch}",
        )
        travelling = evolved.select(
            "block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("packing").alias("arrived")
        )
        islands = evolved.join(travelling, ["block", "island"])
    best = evolved.groupBy("block").agg(F.min_by("packing", F.struct(F.array_max("packing"), "island")).alias("packing"))
    placed = blocks.join(best, "block").select(
        "block",
        F.explode(
            F.arrays_zip("pieces", F.col("packing"), offsets(lengths, "packing").alias("offset"))
        ).alias("at"),
    )
    sequence_id = F.col("block") * F.lit(1 << 31) + F.col("at.packing")
    return placed.select(
        "at.pieces.*", sequence_id.alias("sequence_id"), F.col("at.offset").cast("long").alias("offset")
    )


def sequence_offsets(lengths: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Where each piece begins in its sequence, when pieces follow each other in order."""
    order = np.argsort(numbers, kind="stable")
    ends = np.cumsum(lengths[order])
    begins = ends - lengths[order]
    first = np.searchsorted(numbers[order], numbers[order])
    offsets = np.empty(len(lengths), np.int32)
    offsets[order] = begins - begins[first] if len(lengths) else begins
    return offsets


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place of every piece of ``documents`` in sequences of at most ``capacity`` ids."""
    folder = run_dir(documents.sparkSession, "packing")
    pieces = write_and_read(document_pieces(documents, tokenizer_path, capacity), f"{folder}/pieces")
    return pack_pieces(pieces, folder, capacity).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
