"""Training texts against a version that works on tokens and code points."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from scorewright.llm import fill_in_middle
from tests.llm.rows import ODD_TEXTS, documents, prose


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_row(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'null' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(tokens)
    if not text or re.search("<P>|<S>|<M>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, sha256(text), sha256(text)
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:first], tokens[first:second], tokens[second:]))
    if h4 % 100 < 20:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), sha256(output), sha256(text)


TEXTS = ODD_TEXTS + [(i, prose(i, i % 9 + 1)) for i in range(10, 80)]
TEXTS += [(i, "aé\U0001f600<ßz<P" * (i % 5 + 1) + "\x00 \r\n") for i in range(80, 140)]
TEXTS += [(140, "a<S>b"), (141, "<M>"), (142, "日本語" * 50_000), (143, "word " * 300_000), (144, "$1 \\1 <<")]


def test_rows_equal_the_plain_version(spark, scratch_dir):
    documents(spark, TEXTS).write.parquet(f"{scratch_dir}/documents.parquet")
    found = [tuple(r) for r in fill_in_middle.document_gaps(spark, scratch_dir).collect()]
    expected = [plain_row(i, text) for i, text in TEXTS]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}


def test_other_columns_stay(spark):
    table = documents(spark, [(1, "one two three")]).withColumn("form", F.lit("mine")).withColumn("a.b", F.lit(5))
    made = fill_in_middle.fill_in_middle(table)
    assert made.drop("fim").collect() == table.collect()
    assert fill_in_middle.fill_in_middle(documents(spark, [])).count() == 0


def test_cuts_convert_both_ways():
    text = "aé日\U0001f600b" * 3 + "plain"
    wide = fill_in_middle.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    for cut in range(len(text) + 1):
        in_bytes = len(text[:cut].encode())
        assert wide.to_bytes(cut) == in_bytes
        assert wide.to_chars(in_bytes) == cut
