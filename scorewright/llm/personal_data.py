"""Personal data: e-mail and network addresses, payment cards and phone numbers.

Patterns find the well-formed cases. A character tagger (see
:mod:`scorewright.llm.char_tagger`), trained from labelled spans, adds those
written otherwise, such as phone numbers without a country code. Neighbours of one kind
may be tagged as one run, which is then split at its separators. The tagger reads
overlapping windows; where windows overlap their label scores are blended, and
one decoding runs over each whole stretch, so a span is never cut by a window.

Every kind of personal data here has a digit or an ``@``. Windows further than
a window from any such character cannot hold a part of one and are not read.

Null texts count as empty. Repeated rows keep one result each.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.char_tagger import Tagger, char_signs, decode, label_scores, train
from scorewright.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
WINDOW_CHARS = 64
STRIDE_CHARS = 32
# Of a card number, the longest of all kinds.
MOST_DIGITS = 19
# Windows that are read at once.
READ_WINDOWS = 1024
# Training: texts around the spans come from at most this many documents, and this many characters of each.
CARRIER_DOCUMENTS = 100
CARRIER_CHARS = 5_000
TRAINING_WINDOWS = 4_000
TRAINING_STEPS = 250

# Each pattern takes in a whole run of its first characters, so no run is searched twice.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNAL = re.compile(r"[0-9@]")
# Card numbers of 13 to 15 digits, by the issuers that have them.
_SHORT_CARD = re.compile(r"4[0-9]{12}|3[0689][0-9]{12}|(?:3[47][0-9]{2}|2131|1800)[0-9]{11}")

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    parts = [(p.isdigit(), p.lstrip("0")) for p in text.split(".")]
    return len(parts) == 4 and all(digits and len(p) <= 3 and int(p or "0") <= 255 for digits, p in parts)


def _is_card(text: str) -> bool:
    return 16 <= len(_digits(text)) <= 19 and luhn(_digits(text))


def _is_any_card(text: str) -> bool:
    digits = _digits(text)
    return _is_card(text) or _SHORT_CARD.fullmatch(digits) is not None and luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and start."""
    spans: list[Span] = []
    if "@" in text:
        spans += [(0, *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if m[1] and _is_ip(m[0])]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if len(m[0]) >= 16 and _is_card(m[0])]
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


# What a tagged span must be to count, by kind.
_CONFIRMED: tuple[Callable[[str], bool], ...] = (
    lambda s: re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+(?:\.[^\s@.]+)+", s) is not None,
    _is_ip,
    _is_any_card,
    lambda s: 10 <= len(_digits(s)) <= 15 and re.fullmatch(r"[+(]?[0-9][\x20()./0-9-]+[0-9]", s) is not None,
)


def confirmed_parts(run: str, kind: int) -> list[tuple[int, int]]:
    """Start and end of the personal data in a tagged run: all of it, or else parts between separators.

    Of all ways to split, the one counts whose parts of the right length cover
    most, so a wrong card number does not shift the borders of the one beside it.
    """
    if _CONFIRMED[kind](run):
        return [(0, len(run))]
    is_card = KINDS[kind] == "card"
    words = [m.span() for m in re.finditer(r"[0-9]+" if is_card else r"[^\s,;]+", run)]
    # For the words from each on: characters in parts, in confirmed parts, fewest parts; end of the first part, if confirmed.
    best: list[tuple[int, int, int]] = [(0, 0, 0)] * (len(words) + 1)
    taken: list[tuple[int, bool]] = [(0, False)] * len(words)
    for i in range(len(words) - 1, -1, -1):
        best[i], taken[i] = best[i + 1], (i + 1, False)
        for j in range(i + 1, min(i + MOST_DIGITS, len(words)) + 1):
            part = run[words[i][0] : words[j - 1][1]]
            good = _CONFIRMED[kind](part)
            if good or is_card and 13 <= len(_digits(part)) <= MOST_DIGITS:
                covered, confirmed, fewer = best[j]
                value = (covered + len(_digits(part) if is_card else part), confirmed + good * len(part), fewer - 1)
                if value > best[i]:
                    best[i], taken[i] = value, (j, good)
    parts, i = [], 0
    while i < len(words):
        j, good = taken[i]
        if good:
            parts.append((words[i][0], words[j - 1][1]))
        i = j
    return parts


def _stretches(text: str) -> list[tuple[int, int]]:
    """First and last window, counted by strides, of every stretch that may hold personal data."""
    last = max(0, -(-(len(text) - WINDOW_CHARS) // STRIDE_CHARS))
    reach = WINDOW_CHARS // STRIDE_CHARS
    found: list[tuple[int, int]] = []
    for match in _SIGNAL.finditer(text):
        at = match.start() // STRIDE_CHARS
        first, end = max(0, min(at - reach, last)), min(at + 1, last)
        if found and first <= found[-1][1] + 1:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((first, end))
    return found


def tagged_spans(text: str, tagger: Tagger) -> list[Span]:
    """Spans that the tagger finds and that look like their kind."""
    spans: list[Span] = []
    signs = None
    # The middle of a window knows both sides best.
    weights = 1.0 + np.minimum(np.arange(WINDOW_CHARS), np.arange(WINDOW_CHARS)[::-1])[:, None]
    for first, last in _stretches(text):
        if signs is None:
            blank = np.zeros(WINDOW_CHARS, np.int64)
            signs = np.concatenate([char_signs(text), blank])
        begin, end = first * STRIDE_CHARS, last * STRIDE_CHARS + WINDOW_CHARS
        blended = np.zeros((end - begin, len(KINDS) + 1), np.float32)
        for k in range(first, last + 1, READ_WINDOWS):
            starts = np.arange(k, min(k + READ_WINDOWS, last + 1)) * STRIDE_CHARS
            scores = label_scores(signs[starts[:, None] + np.arange(WINDOW_CHARS)], tagger)
            for start, window in zip(starts - begin, scores):
                blended[start : start + WINDOW_CHARS] += window * weights
        total = np.zeros((end - begin, 1), np.float32)
        for start in range(0, end - begin - WINDOW_CHARS + 1, STRIDE_CHARS):
            total[start : start + WINDOW_CHARS] += weights
        labels = decode(blended / total, tagger.transitions)[: len(text) - begin]
        edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
        for a, b in zip(edges, edges[1:]):
            part = text[begin + a : begin + b]
            start = begin + int(a) + len(part) - len(part.lstrip(" \n.,;:"))
            part = part.strip(" \n.,;:")
            if labels[a]:
                kind = int(labels[a]) - 1
                spans += [(kind, start + i, start + j) for i, j in confirmed_parts(part, kind)]
    return spans


def all_spans(text: str, tagger: Tagger) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those with the tagger's that overlap none of them."""
    if not _SIGNAL.search(text):
        return [], []
    base = pattern_spans(text)
    return base, sorted(base + _apart(tagged_spans(text, tagger), base))


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that overlap none of ``others``."""
    others = sorted(others, key=lambda s: s[1])
    starts = [start for _, start, _ in others]
    furthest = list(accumulate((end for _, _, end in others), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or furthest[before - 1] <= start

    return [s for s in spans if free(s[1], s[2])]


def _made_up(kind: int, words: list[str], rng: np.random.Generator) -> str:
    """Invented personal data of one kind; kind -1 gives numbers that are none."""

    def number(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def pick(*choices: str) -> str:
        return choices[rng.integers(len(choices))]

    name, host = (re.sub(r"\W", "", words[rng.integers(len(words))]).lower() or "a" for _ in range(2))
    if kind == 0:
        return f"{name}{pick('.', '_', '')}{number(rng.integers(0, 4))}@{host}{pick('', '.mail', '.example')}.{pick('com', 'org', 'net')}"
    if kind == 1:
        return ".".join(str(x) for x in rng.integers(0, 256, 4))
    if kind == 2:
        return pick(" ", "-", "").join(map(number, (4, 6, 5) if rng.random() < 0.2 else (4, 4, 4, 4)))
    if kind == 3:
        area, line = number(3), number(3) + pick("-", " ", ".") + number(4)
        return pick("+1 ", "+49 ", "", "") + pick(f"({area}) {line}", f"{area}-{line}", f"{area} {line}")
    return pick(
        number(rng.integers(1, 7)), f"{number(2)}.{number(1)}", f"{number(4)}-{number(2)}-{number(2)}",
        f'"{rng.bytes(16).hex()}"', f"@{name}", f"{number(1)},{number(3)}", number(20),
    )


def training_windows(carriers: list[str], n: int = TRAINING_WINDOWS) -> tuple[np.ndarray, np.ndarray]:
    """Windows of real text with invented data written into them, and their labels."""
    rng = np.random.default_rng(7)
    words = [w for text in carriers for w in text.split()] or ["word"]
    signs, labels = np.zeros((2, n, WINDOW_CHARS), np.int64)
    for row in range(n):
        start = int(rng.integers(len(words)))
        around = " ".join(words[start : start + 60]).ljust(WINDOW_CHARS)
        at = around.find(" ", int(rng.integers(WINDOW_CHARS))) + 1
        kind = int(rng.integers(-1, len(KINDS)))
        data = _made_up(kind, words, rng)
        text = f"{around[:at]}{data} {around[at:]}"
        marks = np.zeros(len(text), np.int64)
        marks[at : at + len(data)] = kind + 1
        cut = max(0, at - int(rng.integers(WINDOW_CHARS)))
        piece = text[cut : cut + WINDOW_CHARS]
        signs[row, : len(piece)] = char_signs(piece)
        labels[row, : len(piece)] = marks[cut : cut + WINDOW_CHARS]
    return signs, labels


def train_tagger(documents: DataFrame, carriers: int = CARRIER_DOCUMENTS, chars: int = CARRIER_CHARS) -> Tagger:
    """Train on spans written into text of at most ``carriers`` documents.

    A document lends at most ``chars`` characters in a row, from a place that depends on its id.
    """
    start = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.length("text") - chars + 1, F.lit(1))) + 1
    ids = documents.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(carriers)
    rows = (
        documents.where("text is not null")
        .join(F.broadcast(ids.distinct()), "doc_id")
        .select("doc_id", F.substring("text", start, F.lit(chars)).alias("text"))
        .orderBy("doc_id", "text")
        .limit(carriers)
        .collect()
    )
    signs, labels = training_windows([_SIGNAL.sub("", row["text"]) for row in rows])
    return train(signs, labels, len(KINDS) + 1, TRAINING_STEPS)


def personal_data(text: Column, tagger: Tagger) -> Column:
    """Struct of each text's pattern spans, by number and as a digest, and of all spans."""
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)

    def listed(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)

    @F.pandas_udf(f"{counts}, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            base, spans = all_spans(value or "", tagger)
            numbers = [sum(s[0] == kind for s in base) for kind in range(len(KINDS))]
            rows.append((*numbers, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return find(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = read_table(spark, data_dir, "documents")
    found = personal_data(F.col("text"), train_tagger(documents))
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.*")
