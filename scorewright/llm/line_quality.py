"""Quality rules: label every line content or boilerplate, keep texts that are mostly content.

A linear-chain conditional random field reads a text as its sequence of lines.
Each line is described by the make-up of its characters and words; transition
scores say how readily content and boilerplate follow each other, and Viterbi
decoding finds the best labelling of the whole sequence. The share of a text's
characters that stand in content lines decides whether it is kept. Texts of
few words or with many repeated word windows go whatever their lines are.

The field is trained on labelled documents, every other one with some lines of the
other kind put in, so that it marks boilerplate inside good texts too. Null and blank texts have no words and are not kept. Without
labelled documents of both kinds, every line counts as content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.sources.tables import read_table

MIN_WORDS = 10
# A text fails when over this percentage of its words lies in repeated windows.
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
# Texts keep their place when at least this share of characters is content.
MIN_CONTENT_SHARE = 0.5
# The field is trained on at most this many documents of each label ...
TRAINING_DOCUMENTS = 600
# ... in runs of at most this many lines.
TRAINING_RUN_LINES = 40
TRAINING_STEPS = 200

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SMALL = b"abcdefghijklmnopqrstuvwxyz"
_DIGITS = b"0123456789"
_ENDS = (b".", b"?", b"!", b":", b'"')
N_FEATURES = 11


@dataclass(frozen=True)
class LineField:
    """Scores of a linear-chain field with labels 0 (content) and 1 (boilerplate)."""

    weights: np.ndarray  # N_FEATURES: what speaks for boilerplate
    transitions: np.ndarray  # 2 x 2: from label, to label


@dataclass(frozen=True)
class TextCounts:
    """What the rules count in a text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words in windows of ``width`` words that occur twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    keys = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):  # a polynomial of the words' hashes, modulo 2**64
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + keys[k : k + n]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    twice = np.isin(windows, again)
    inside = np.zeros(len(words), bool)
    for k in range(width):
        inside[k : k + n] |= twice
    return int(inside.sum())


def count_text(text: str) -> TextCounts:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - _count(data, _SPACE),
        n_symbols=_count(data, _SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_window_words(words),
    )


def _count(data: bytes, kinds: bytes) -> int:
    return len(data) - len(data.translate(None, kinds))


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line with words, and the lines' lengths in bytes."""
    rows, lengths, seen = [], [], set()
    for line in text.encode().split(b"\n"):
        words = line.split()
        if not words:
            continue
        size = len(line)
        small, capital = _count(line, _SMALL), _count(line, _CAPITALS)
        rows.append(
            (
                1.0,
                min(1.0, 4 * _count(line, _SYMBOLS) / size),
                capital / (small + capital + 1),
                _count(line, _DIGITS) / size,
                min(1.0, line.count(b"!") / len(words)),
                min(1.0, 2 * words.count(b"|") / len(words)),
                1 - len(set(words)) / len(words),
                min(1.0, size / len(words) / 20),
                min(1.0, len(words) / 30),
                float(line.endswith(_ENDS)),
                float(line in seen),
            )
        )
        lengths.append(size)
        seen.add(line)
    return np.array(rows).reshape(-1, N_FEATURES), np.array(lengths, np.int64)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """The best label of each line, given the lines' scores for boilerplate."""
    (stay0, to1), (to0, stay1) = transitions.tolist()
    content, boiler, back = 0.0, 0.0, []
    for i, score in enumerate(scores.tolist()):
        if i:
            from0, from1 = content + to1 > boiler + stay1, content + stay0 >= boiler + to0
            back.append((0 if from1 else 1, 0 if from0 else 1))
            content, boiler = max(content + stay0, boiler + to0), max(content + to1, boiler + stay1)
        boiler += score
    label = int(boiler > content)
    labels = [label]
    for steps in reversed(back):
        label = steps[label]
        labels.append(label)
    return labels[::-1]


def content_share(text: str, field: LineField | None) -> float:
    """Share of a text's characters in lines labelled content."""
    features, lengths = line_features(text)
    if not len(lengths):
        return 0.0
    if field is None:
        return 1.0
    labels = np.array(viterbi(features @ field.weights, field.transitions))
    return float(lengths[labels == 0].sum() / lengths.sum())


def _mixed(host: np.ndarray, guest: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines of ``host`` with some of ``guest`` put in at ``at``, and which lines these are."""
    guest = guest[: max(1, len(host) // 2)]
    inside = np.zeros(len(host) + len(guest), bool)
    inside[at : at + len(guest)] = True
    return np.concatenate([host[:at], guest, host[at:]]), inside


def training_runs(texts: list[str], boilerplate: list[bool]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Runs of lines with their labels, every other one with lines of the other kind put in.

    Only whole texts are labelled. The mixed runs show the field how content
    and boilerplate follow each other within one text.
    """
    by_label: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    for text, label in zip(texts, boilerplate):
        lines = line_features(text)[0]
        by_label[label].extend(lines[i : i + TRAINING_RUN_LINES] for i in range(0, len(lines), TRAINING_RUN_LINES))
    runs, labels = [], []
    for label, hosts in enumerate(by_label):
        guests = by_label[1 - label]
        for k, host in enumerate(hosts):
            if k % 2 and guests:
                lines, inside = _mixed(host, guests[k % len(guests)], k // 2 % (len(host) + 1))
                runs.append(lines[:TRAINING_RUN_LINES])
                labels.append(np.where(inside, 1 - label, label)[:TRAINING_RUN_LINES])
            else:
                runs.append(host)
                labels.append(np.full(len(host), label))
    return runs, labels


def train_field(texts: list[str], boilerplate: list[bool]) -> LineField | None:
    """Fit the field to texts that are all content or all boilerplate; None without both."""
    if len(set(boilerplate)) < 2:
        return None
    runs, labels = training_runs(texts, boilerplate)
    longest = max(map(len, runs), default=1)
    x = np.zeros((len(runs), longest, N_FEATURES))
    y = np.zeros((len(runs), longest), np.int64)
    there = np.zeros((len(runs), longest), bool)
    for k, (lines, kinds) in enumerate(zip(runs, labels)):
        x[k, : len(lines)], y[k, : len(lines)], there[k, : len(lines)] = lines, kinds, True
    mostly = (y.sum(axis=1) * 2 > there.sum(axis=1)).astype(int)
    share = np.bincount(mostly, minlength=2) / max(len(y), 1)
    importance = (0.5 / np.maximum(share, 1e-9)[mostly])[:, None]  # both kinds of run weigh the same
    pairs_seen = np.zeros((2, 2))
    np.add.at(pairs_seen, (y[:, :-1], y[:, 1:]), importance * there[:, 1:])

    parameters = np.zeros(N_FEATURES + 4)
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, TRAINING_STEPS + 1):
        transitions = parameters[N_FEATURES:].reshape(2, 2)
        single, pairs = _marginals(x @ parameters[:N_FEATURES], there, transitions)
        wrong = (single - y) * there * importance
        slope = np.concatenate(
            [
                np.einsum("rl,rlf->f", wrong, x),
                ((pairs * importance[:, :, None, None]).sum(axis=(0, 1)) - pairs_seen).ravel(),
            ]
        )
        slope = slope / (there * importance).sum() + 1e-3 * parameters
        mean = 0.9 * mean + 0.1 * slope  # Adam
        spread = 0.99 * spread + 0.01 * slope**2
        rate = 0.2 / (1 - 0.9**step)
        parameters -= rate * mean / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(parameters[:N_FEATURES].copy(), parameters[N_FEATURES:].reshape(2, 2).copy())


def _marginals(scores: np.ndarray, there: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of boilerplate per line, and of each label pair per step, by forward-backward."""
    runs, longest = scores.shape
    local = np.stack([np.zeros_like(scores), scores], axis=2)
    ahead, behind = np.zeros((runs, longest, 2)), np.zeros((runs, longest, 2))
    ahead[:, 0] = local[:, 0]
    for i in range(1, longest):
        step = np.logaddexp.reduce(ahead[:, i - 1, :, None] + transitions, axis=1) + local[:, i]
        ahead[:, i] = np.where(there[:, i, None], step, ahead[:, i - 1])
    for i in range(longest - 2, -1, -1):
        step = np.logaddexp.reduce(transitions + (local[:, i + 1] + behind[:, i + 1])[:, None, :], axis=2)
        behind[:, i] = np.where(there[:, i + 1, None], step, 0.0)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
    single = np.exp(ahead + behind - total)[:, :, 1]
    pairs = np.exp(
        ahead[:, :-1, :, None] + transitions + (local + behind)[:, 1:, None, :] - total[..., None]
    ) * there[:, 1:, None, None]
    return single, pairs


def fit_line_field(documents: DataFrame, labels: DataFrame, per_label: int = TRAINING_DOCUMENTS) -> LineField | None:
    """Train on at most ``per_label`` documents of quality 0 and as many of quality 1."""
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)").distinct()
    chosen = None
    for quality in (0, 1):
        some = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = some if chosen is None else chosen.union(some)
    rows = (
        documents.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most 2 * per_label rows
        .dropDuplicates(["doc_id"])
        .select("text", "quality")
        .orderBy("doc_id")
        .collect()
    )
    return train_field([r["text"] for r in rows], [r["quality"] == 0 for r in rows])


def text_quality(text: Column, field: LineField | None) -> Column:
    """Struct of the rules' counts, ``base_failed``, ``content_share`` and ``kept`` of each text."""

    @F.pandas_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, content_share double"
    )
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            value = value or ""
            counts = count_text(value)
            failed = (
                counts.n_words < MIN_WORDS
                or 100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
            )
            share = content_share(value, field)
            kept = not failed and share >= MIN_CONTENT_SHARE
            rows.append((*vars(counts).values(), failed, kept, share))
        return pd.DataFrame(rows, columns=[f.name for f in judge.returnType.fields])

    return judge(text)


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that fail the rules; every column is kept as it is."""
    field = fit_line_field(documents, labels)
    return documents.where(text_quality(F.col("text"), field)["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    documents = read_table(spark, data_dir, "documents")
    field = fit_line_field(documents, read_table(spark, data_dir, "labels"))
    quality = text_quality(F.col("text"), field)
    return documents.select("doc_id", quality.alias("quality")).select("doc_id", "quality.*")
