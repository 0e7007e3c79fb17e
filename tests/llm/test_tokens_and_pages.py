"""Token ids, record files, packing, URL rules and page languages."""

from __future__ import annotations

import io
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorewright.llm import packing, page_language, token_records, url_filter
from scorewright.llm.token_ids import load_token_ids, tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, prose

SPACES = ["a   b", "a\n  b", "a \n\tb", "  x", "x  ", "\n a", "a\t \nb", "a\x00b c", "", "a\nb\n\nc", "\n\nx", "a\n b"]
SCRIPTS = ["ΟΔΟΣ ΟΔΟΣ, don't I'll", "é é́", "İstanbul", "<|endoftext|> a", "“q” 12 345 a1b2 _x_ ﬁ", "日本語 テ", "😀 😀😀"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizers(name):
    path = tokenizer_file(name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    for text in [*SPACES, *SCRIPTS, prose(1), prose(2).title()]:
        assert load_token_ids(path).encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_records_round_trip_in_document_order(spark, scratch_dir):
    path = tokenizer_file("byte_bpe_50k.json")
    encoder = load_token_ids(path)
    index = token_records.write_records(documents(spark, ODD_TEXTS), path, scratch_dir)
    got = token_records.read_records(index, encoder.dtype.str).orderBy("start").collect()
    at = 0
    for row, (doc_id, text) in zip(got, sorted(ODD_TEXTS, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*encoder.encode(text or "").tolist(), 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, at, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        at += len(ids)
    some = token_records.read_records_at(index.where("doc_id = 5"), encoder.dtype.str).collect()
    assert [r["ids"] for r in some] == [[*encoder.encode("é" * 3000).tolist(), 0]]


def test_damaged_record_is_noticed():
    record = bytearray(token_records.frame(3, np.array([1, 2, 3], "<u2")))
    assert token_records.read_frame(io.BytesIO(record), "<u2")[1].tolist() == [1, 2, 3]
    record[-6] ^= 1
    with pytest.raises(token_records.CorruptRecord):
        token_records.read_frame(io.BytesIO(record), "<u2")


def test_packing_fills_sequences_without_gaps(spark):
    texts = [*ODD_TEXTS, *((i, prose(i, 20 + 37 * i % 500)) for i in range(100, 200))]
    got = packing.pack(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), 512).toPandas()
    assert got.length.sum() == got[got.piece == 0].shape[0] + sum(
        len(load_token_ids(tokenizer_file("word_bpe_49k.json")).encode(t or "")) for _, t in texts
    )
    for _, members in got.sort_values("offset").groupby("sequence_id"):
        assert members.offset.tolist() == [0, *members.length.cumsum()][:-1] and members.length.sum() <= 512
    assert got.sequence_id.nunique() <= 1.01 * packing.fewest_sequences(got.length.to_numpy(), 512) + 1


def test_islands_never_lose_a_piece_and_never_get_worse():
    lengths = np.random.default_rng(3).integers(1, 700, 400)
    first = packing.evolve(lengths, 1000, 1, [], children=0)
    later = packing.evolve(lengths, 1000, 2, [first], children=10)
    assert later.max() <= first.max()
    assert np.bincount(later, lengths).max() <= 1000


def test_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame(
        [*url_filter.DEFAULT_RULES, ("example.com", "/en/pri", "allow"), (None, "/", "block")], url_filter.RULE_SCHEMA
    )
    cases = {
        "http://Blog.Example.com/en/x?q": ("blog.example.com", "/en/x", "example.com/en/", "block"),
        "http://example.com/en/private": ("example.com", "/en/private", "example.com/en/pri", "allow"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://notexample.com/en/#f": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/es": ("a.net", "/es", None, "allow"),
        "x://com": ("com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u,) for u in cases], "url string").select(
        url_filter.url_host("url").alias("host"), url_filter.url_path("url").alias("path")
    )
    got = {tuple(r) for r in url_filter.judge_urls(urls, rules).collect()}
    assert got == set(cases.values())


def test_host_and_markup_settle_pages_without_text(spark):
    german, english = "der die und ist nicht ein schön über ", "the and is not a with from they "
    sample = [("de", german * 9), ("en", english * 9)]
    rows = [(i, "http://a.de/x", f'<html lang="de"><p>{german * 3}') for i in range(5)]
    rows += [(9, "http://a.de/y", None), (10, "http://b.uk/", f"<html lang=en><script>{german}</script>{english * 3}"), (11, None, None)]
    got = {r["page_id"]: r["language"] for r in page_language.identify(
        spark.createDataFrame(rows, "page_id long, url string, html string"), sample).collect()}
    assert len(got) == 8 and got[9] == "de" and got[10] == "en"


def test_rules_of_any_depth_equal_trying_each_rule(spark):
    rules = [("com", "", "block"), ("a.com", "/x", "allow"), ("a.com", "/x/y/z", "block"), ("b.a.com", "/x/", "allow")]
    rules += [("", "/x", "block"), ("a.com", "/x/y/", "allow"), ("a.com", None, "block")]
    hosts = ["com", "a.com", "b.a.com", "c.b.a.com", "xa.com", "com.org", "", "a.com."]
    paths = ["", "/", "/x", "/xy", "/x/", "/x/y", "/x/y/", "/x/y/z", "/x/y/zz/u", "/x//y", "x/y"]
    table = spark.createDataFrame([(h, p) for h in hosts for p in paths], "host string, path string")
    got = url_filter.judge_urls(table, spark.createDataFrame(rules, url_filter.RULE_SCHEMA)).collect()
    assert len(got) == len(hosts) * len(paths)
    for row in got:
        fits = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if p is not None and (row.host == h or row.host.endswith("." + h)) and row.path.startswith(p)
        ]
        assert (row.rule, row.verdict) == (max(fits)[3:1:-1] if fits else (None, "allow")), row


def test_very_long_addresses_and_pages_take_linear_time(spark):
    # Each would take minutes if a part of it were read again for every folder or mark.
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, url_filter.RULE_SCHEMA)
    long = spark.createDataFrame([("a." * 250_000 + "net", "/es/" + "a/" * 250_000)], "host string, path string")
    begin = time.monotonic()
    assert url_filter.judge_urls(long, rules).first()["rule"] == "net/es/"
    for part in ("<", "<a ", "<html ", "<!-", "<script"):
        assert len(page_language.visible_text(part * 200_000)) <= 600_001
    page = spark.createDataFrame([("<html " * 150_000,)], "html string")
    assert page.select(F.regexp_extract("html", page_language.DECLARED, 1)).first()[0] == ""
    assert time.monotonic() - begin < 30


def test_language_sample_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(page_language, "TRAINING_LANGUAGES", 2)
    monkeypatch.setattr(page_language, "TRAINING_CHARS", 10)
    rows = [(i, f"{i} " * 50, lang) for i, lang in enumerate(["de"] * 5 + ["fr"] * 4 + ["xx", None])] + [(0, None, "de")]
    sample = page_language.language_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 3)
    assert sorted(lang for lang, _ in sample) == ["de"] * 3 + ["fr"] * 3
    assert all(len(text) == 10 for _, text in sample)
    assert page_language.language_sample(spark.createDataFrame([], "doc_id long, text string, lang string")) == []
