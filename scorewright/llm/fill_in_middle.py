"""Fill-in-the-middle training texts: move a middle part of a text behind the rest.

A text is cut at two token borders into prefix, middle and suffix, and these are
written in another order behind marks, so a model learns to fill gaps. A token
is a run of ASCII letters or any other single character.

Cuts are kept in code points, texts are cut in bytes. Nearly all characters of
a text take one byte, where both agree. An index lists only the others, with
their places and extra bytes; a binary search in it converts a cut either way.

A text that holds a mark, an empty or null text and a fixed share of all others
stay plain. A document's choices depend on its id alone: documents with the
same id are cut alike, and a null id counts as the text ``null``. Other columns
stay as they are; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = "<[PSM]>"
# Per cent of texts left plain, and of the others written suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


class WideCharacters:
    """Places of the characters of a UTF-8 text that take more than one byte."""

    def __init__(self, text: np.ndarray):
        self._bytes = np.flatnonzero(text >= 0xC0)
        lead = text[self._bytes]
        extra = np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)
        self._extra = np.concatenate([[0], extra])
        self._chars = self._bytes - self._extra[:-1]

    def to_chars(self, byte_cut: int) -> int:
        """Code points before a cut that is given in bytes."""
        return int(byte_cut - self._extra[np.searchsorted(self._bytes, byte_cut)])

    def to_bytes(self, char_cut: int) -> int:
        """Bytes before a cut that is given in code points."""
        return int(char_cut + self._extra[np.searchsorted(self._chars, char_cut)])


def token_starts(text: np.ndarray) -> np.ndarray:
    """Byte offsets at which the tokens of a UTF-8 text start."""
    lower = text | 0x20
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    inside = (text & 0xC0) == 0x80
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def arrange(text: bytes, form: str, prefix_chars: int, middle_chars: int, wide: WideCharacters) -> bytes:
    """The training text of a form, from cuts in code points."""
    first, second = wide.to_bytes(prefix_chars), wide.to_bytes(prefix_chars + middle_chars)
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))


def transform(text: bytes, h1: int, h2: int, h3: int, h4: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Token count, form, prefix and middle length in code points, and training text."""
    codes = np.frombuffer(text, np.uint8)
    starts = token_starts(codes)
    n = len(starts)
    if not text or h3 % 100 >= 100 - PLAIN_PERCENT or PREFIX in text or SUFFIX in text or MIDDLE in text:
        return n, "plain", None, None, text
    form = "spm" if h4 % 100 < SUFFIX_FIRST_PERCENT else "psm"
    wide = WideCharacters(codes)
    cuts = sorted((h1 % (n + 1), h2 % (n + 1)))
    first, second = (wide.to_chars(starts[cut] if cut < n else len(text)) for cut in cuts)
    return n, form, first, second - first, arrange(text, form, first, second - first, wide)


def _choices(doc_id: Column) -> list[Column]:
    """Four 32-bit numbers that depend on the document's id alone."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(doc_id.cast("string"), F.lit("null"))), 256)
    return [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def fill_in_middle(documents: DataFrame) -> DataFrame:
    """``documents`` with ``fim``: token count, form, cuts in code points and the training text."""

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def transformed(text: pd.Series, h1: pd.Series, h2: pd.Series, h3: pd.Series, h4: pd.Series) -> pd.DataFrame:
        rows = [transform(bytes(t), *h) for t, *h in zip(text, h1, h2, h3, h4)]
        made = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    fim = transformed(F.coalesce(F.col("text"), F.lit("")).cast("binary"), *_choices(F.col("doc_id")))
    kept = [F.col(f"`{c}`") for c in documents.columns if c != "fim"]
    return documents.select(*kept, fim.alias("fim")).withColumn(
        "fim", F.col("fim").withField("output", F.col("fim.output").cast("string"))
    )


def original_text(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    parts = F.split(output, MARK, -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's training text, and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        "fim.n",
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"),
    )
