"""Benchmark decontamination: find test questions and answers inside documents.

Benchmark items are normalised to words; every 13 consecutive words of an item
are a window, and a shorter item is one window. Any window of 13 words holds one
of the item's neighbouring pieces of 7 words in full, so only these pieces and
the short items go into one Aho-Corasick automaton: about one node for each word
of the benchmark. Every known word has a code of three characters in it, so a
document is scanned once for all items and a match's position gives a word
position. From a piece that matches, text and item are compared both ways to find
how far they agree. Word positions map back to character offsets in the original
text.

A document is contaminated when at least 5 % of its words lie in matches.
Null and blank texts have no words and are clean; items without words match
nothing; words of items without an id count, but such items are not listed;
repeated items count once.

Items are streamed to the driver and scanned for in blocks of at most half a million
words, so a benchmark of any length works; one block holds all but the largest.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.sources.tables import read_table

WINDOW_WORDS = 13
# One automaton holds items of at most this many words, or a single longer item.
BLOCK_WORDS = 500_000
# A document is contaminated from this share of its words: one in ...
CONTAMINATED_ONE_IN = 20

# ASCII letters and digits and all other alphabets make words; A-Z is lower-cased.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# A word's code is its number in this base, with other characters for each digit, so codes match only as a whole.
# Nodes of the automaton search their branches in turn, and the base bounds these.
CODE_CHARS, CODE_BASE = 3, 84
_UNKNOWN = "\0" * CODE_CHARS
_RANGES = "{} array<struct<start:int,end:int>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


class ItemMatcher:
    """Finds the windows of benchmark items in word sequences."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int = WINDOW_WORDS):
        self._codes: dict[bytes, str] = {}
        self._window_words = window_words
        owners: dict[str, set[str]] = {}
        for item_id, text in items:
            codes = "".join(map(self._code, normal_words(text)))
            owners.setdefault(codes, set()).update([] if item_id is None else [item_id])
        owners.pop("", None)
        self._items = list(owners.items())
        places: dict[str, list[tuple[int, int]]] = {}
        piece = (window_words + 1) // 2
        for number, (codes, _) in enumerate(self._items):
            n = len(codes) // CODE_CHARS
            if n < window_words:
                places.setdefault(codes, []).append((number, 0))
            else:
                for start in range(0, n - piece + 1, piece):
                    places.setdefault(_words(codes, start, start + piece), []).append((number, start))
        self._automaton = ahocorasick.Automaton()
        for codes, where in places.items():
            self._automaton.add_word(codes, (len(codes) // CODE_CHARS, where))
        self._automaton.make_automaton()

    def _code(self, word: bytes) -> str:
        if word not in self._codes:
            rest, code = len(self._codes), ""
            for digit in range(CODE_CHARS):
                # The last digit takes what is left, however large.
                value = rest if digit == CODE_CHARS - 1 else rest % CODE_BASE
                code += chr(1 + digit * CODE_BASE + value)
                rest //= CODE_BASE
            self._codes[word] = code
        return self._codes[word]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges inside matches, and the ids of the matched items."""
        ranges: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self._items or not words:
            return ranges, found
        text = "".join([self._codes.get(word, _UNKNOWN) for word in words])
        # Where the text last agreed with an item at a given shift, so that its other pieces are not compared again.
        agreed: dict[tuple[int, int], int] = {}
        for last, (length, where) in self._automaton.iter(text):
            after = (last + 1) // CODE_CHARS
            first = after - length
            for number, start in where:
                item, ids = self._items[number]
                shift = first - start
                if first < agreed.get((number, shift), 0):
                    continue
                begin, end = _agreement(text, item, shift, first, after)
                agreed[number, shift] = end
                if end - begin >= min(len(item) // CODE_CHARS, self._window_words):
                    ranges.append((begin, end))
                    found |= ids
        return merge_ranges(ranges), found


def _words(codes: str, start: int, end: int) -> str:
    return codes[start * CODE_CHARS : end * CODE_CHARS]


def _agreement(text: str, item: str, shift: int, begin: int, end: int) -> tuple[int, int]:
    """The widest range of words around ``begin`` to ``end`` in which ``text`` equals ``item`` moved by ``shift``."""
    stop = min(len(text) // CODE_CHARS, shift + len(item) // CODE_CHARS)
    while begin > max(shift, 0) and _words(text, begin - 1, begin) == _words(item, begin - 1 - shift, begin - shift):
        begin -= 1
    while end < stop and _words(text, end, end + 1) == _words(item, end - shift, end + 1 - shift):
        end += 1
    return begin, end


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def character_ranges(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in ``text`` of ranges of its words."""
    if not ranges:
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    return [(words[start][0], words[end - 1][1]) for start, end in ranges]


# The automaton a Python worker built last, by the name of its block.
_MATCHERS: dict[str, ItemMatcher] = {}


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """Items in blocks of about ``BLOCK_WORDS`` words; at least one block, maybe empty."""
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    block, size = [], 0
    for item_id, text in rows.toLocalIterator():
        words = len(normal_words(text))
        if block and size + words > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += words
    yield block


def _block_scan(items: Broadcast, name: str) -> Callable[[Column, Column], Column]:
    """Scan texts for one block of items and add what earlier blocks have matched."""

    @F.pandas_udf(f"n_words long, {_RANGES.format('words')}, {_RANGES.format('passages')}, items array<string>")
    def scan(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        if name not in _MATCHERS:
            _MATCHERS.clear()
            _MATCHERS[name] = ItemMatcher(items.value)
        rows = []
        for value, ranges, ids in zip(texts, earlier["words"], earlier["items"]):
            words = normal_words(value)
            here, found = _MATCHERS[name].find(words)
            if len(ranges):
                here = merge_ranges(here + [(r["start"], r["end"]) for r in ranges])
            passages = character_ranges(value or "", here)
            rows.append((len(words), _structs(here), _structs(passages), sorted(found.union(ids))))
        return pd.DataFrame(rows, columns=["n_words", "words", "passages", "items"])

    return scan


def benchmark_matches(text: Column, benchmark: DataFrame) -> Column:
    """Struct of each text's ``n_words``, matched word and character ranges, and item ids."""
    sc = benchmark.sparkSession.sparkContext
    matches = F.struct(
        F.array().cast("array<struct<start:int,end:int>>").alias("words"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in _item_blocks(benchmark):
        # The earlier result is named once, so that the plan grows by one step a block.
        matches = _block_scan(sc.broadcast(block), uuid.uuid4().hex)(text, matches)
    return matches


def _structs(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    return [{"start": start, "end": end} for start, end in ranges]


def judge_matches(matches: DataFrame) -> DataFrame:
    """Turn the ``found`` column of :func:`benchmark_matches` into counts and a verdict."""
    n_hit = F.aggregate("found.words", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return matches.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("found.n_words"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without contaminated ones; every column is kept as it is."""
    rows = documents.select(F.struct("*").alias("document"), benchmark_matches(F.col("text"), benchmark).alias("found"))
    return judge_matches(rows).where(~F.col("contaminated")).select("document.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark matches and verdict of every document."""
    documents = read_table(spark, data_dir, "documents")
    found = benchmark_matches(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return judge_matches(documents.select("doc_id", found.alias("found"))).select(
        "doc_id",
        "found.n_words",
        "n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        "contaminated",
        "found.passages",
    )
