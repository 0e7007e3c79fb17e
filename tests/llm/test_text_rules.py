"""Quality rules, decontamination, secrets, licences and personal data on small invented texts."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from scorewright.llm import char_tagger, decontamination, licences, line_quality, personal_data, secrets
from scorewright.workspace import table_dir
from tests.llm.rows import ODD_TEXTS, documents, prose


def menu(seed: int) -> str:
    return " | ".join(prose(seed).replace("\n", " ").split())


def test_counts_of_a_small_text():
    text = "a b c d e f\na b c d e f\n#é $\n\n#é $"
    counts = line_quality.count_text(text)
    assert vars(counts) == {"n_words": 16, "word_chars": 18, "n_symbols": 4, "n_dup_lines": 2, "n_repeat_words": 12}


def test_trained_field_separates_held_out_texts():
    texts = [prose(i) for i in range(40)] + [menu(i) for i in range(40)]
    field = line_quality.train_field(texts, [False] * 40 + [True] * 40)
    assert all(line_quality.content_share(prose(i), field) > 0.9 for i in range(100, 130))
    assert all(line_quality.content_share(menu(i), field) < 0.1 for i in range(100, 130))


def test_boilerplate_lines_inside_a_good_text_are_marked():
    field = line_quality.train_field([prose(i) for i in range(60)] + [menu(i) for i in range(60)], [False] * 60 + [True] * 60)
    for i in range(200, 220):
        before, inside, after = (text.split("\n") for text in (prose(i), menu(i), prose(i + 50)))
        features, _ = line_quality.line_features("\n".join([*before, *inside, *after]))
        labels = line_quality.viterbi(features @ field.weights, field.transitions)
        assert labels == [0] * len(before) + [1] * len(inside) + [0] * len(after)


def test_viterbi_equals_trying_all_labellings():
    rng = np.random.default_rng(1)
    for _ in range(20):
        scores, transitions = rng.normal(size=6), rng.normal(size=(2, 2))

        def value(labels):
            return scores @ labels + sum(transitions[a, b] for a, b in zip(labels, labels[1:]))

        every = [[n >> k & 1 for k in range(6)] for n in range(64)]
        assert np.isclose(value(line_quality.viterbi(scores, transitions)), max(map(value, every)))


def test_quality_stage_keeps_rows_and_columns(spark):
    table = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = line_quality.keep_good_documents(table, labels)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [4, 4, None]


def test_contaminated_documents_are_found_in_any_number_of_blocks(spark, monkeypatch):
    question, answer = prose(50, 40), "Short Answer, twelve"
    items = spark.createDataFrame(
        [(1, question), (2, answer), (2, answer), (None, "some words"), (3, None)], "item_id long, text string"
    )
    texts = [*ODD_TEXTS, (30, f"{prose(8)} {question.upper()}"), (31, "x short--ANSWER twelve"), (32, prose(9))]
    table = documents(spark, texts)
    for block_words in (1, 100_000):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        kept = decontamination.drop_contaminated(table, items)
        assert kept.columns == table.columns
        assert kept.count() == len(texts) - 2
        assert kept.where("doc_id in (30, 31)").count() == 0


def plain_matches(text, items, window_words):
    """Word places inside any window of any item, and the items with one, by comparing all places."""
    words, hit, found = text.split(), set(), set()
    for item_id, item in items:
        own = item.split()
        size = min(len(own), window_words)
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    return hit, found


def test_matches_equal_a_search_for_every_window():
    rng = random.Random(3)
    for window_words in (1, 2, 5, 13):
        for _ in range(60):
            items = [(str(i), " ".join(rng.choices("abc", k=rng.randint(0, 30)))) for i in range(6)]
            text = " ".join(rng.choices("abcd", [5, 5, 5, 1], k=80) + items[0][1].split() + ["a"] * 20)
            ranges, found = decontamination.ItemMatcher(items, window_words).find(decontamination.normal_words(text))
            hit, expected = plain_matches(text, items, window_words)
            assert found == expected
            assert {i for start, end in ranges for i in range(start, end)} == hit


def test_a_large_benchmark_is_planned_and_scanned(spark):
    question = prose(50, 40)
    items = spark.range(12_000).select(
        "id", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.hex(F.xxhash64("id", i) % 100_000)), " ").alias("text")
    )
    items = items.union(spark.createDataFrame([(-1, question)], "id long, text string")).withColumnRenamed("id", "item_id")
    table = documents(spark, [(1, f"{prose(8)} {question}"), (2, prose(9))]).coalesce(1)
    assert [r.doc_id for r in decontamination.drop_contaminated(table, items).collect()] == [2]


def test_items_without_id_contaminate_but_are_not_listed(spark):
    items = spark.createDataFrame([(None, "nameless question here"), (4, "other answer")], "item_id long, text string")
    table = documents(spark, [(1, "A nameless question here."), (2, "Nameless question here, other answer"), (3, "clean")])
    found = table.select("doc_id", decontamination.benchmark_matches(table.text, items).alias("found"))
    got = {r["doc_id"]: (r["n_hit"], r["found"]["items"], r["contaminated"]) for r in decontamination.judge_matches(found).collect()}
    assert got == {1: (3, [], True), 2: (5, ["4"], True), 3: (0, [], False)}


def test_passages_map_to_the_original_text():
    matcher = decontamination.ItemMatcher([("7", "the answer is")])
    text = "Well -- THE, answer: is 3"
    ranges, items = matcher.find(decontamination.normal_words(text))
    assert items == {"7"}
    assert [text[a:b] for a, b in decontamination.character_ranges(text, ranges)] == ["THE, answer: is"]


def test_ledger_scans_only_unseen_content_and_rules(spark, scratch_dir):
    # The token is made up for this test.
    token = 'api_key = "abcdefgh12345678"'
    table = documents(spark, [*ODD_TEXTS, (40, f"é {token} end"), (41, f"é {token} end")])
    path = f"{scratch_dir}/ledger"
    rules = secrets.BASE_RULES
    first = secrets.update_ledger(table, path, rules[:1])
    n = first.count()
    assert secrets.scan_unseen(table, first, rules[:1]).count() == 0
    more = documents(spark, [(42, "new text")])
    assert secrets.scan_unseen(more, first, rules[:1]).count() == 1
    due = secrets.scan_unseen(table, first, rules).select("rules").distinct().collect()
    assert n == 6 and [r["rules"] for r in due] == [[rule.version for rule in rules[1:]]]
    spans = secrets.ledger_spans(secrets.update_ledger(table, path, rules), rules).collect()
    assert [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in spans] == [[("assign", 2, 2 + len(token) - 1)]]


def test_redaction_changes_only_secrets(spark, scratch_dir):
    # The digest and the token are made up for this test.
    digest = hashlib.sha256(b"invented").hexdigest()
    texts = [*ODD_TEXTS, (50, f"a {digest} b token={digest} c"), (51, "token: short")]
    table = documents(spark, texts)
    after = secrets.redact_secrets(table, f"{scratch_dir}/ledger")
    assert after.columns == table.columns
    expected = [text for _, text in ODD_TEXTS] + ["a [secret] b [secret] c", "token: short"]
    assert sorted((r["text"] for r in after.collect()), key=str) == sorted(expected, key=str)


def test_no_part_of_a_private_key_survives(spark, scratch_dir):
    # The keys are made up for this test: random bytes between the usual lines.
    body = base64.b64encode(np.random.default_rng(5).bytes(1000)).decode()
    lines = [body[i : i + 64] for i in range(0, len(body), 64)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    keys = [
        "\n".join([begin, *lines, end]),
        "\r\n".join([begin, *lines, end]),
        "\\n".join([begin, *lines, end]),
        "\n".join([begin, *lines]),
        "\\n".join([begin, *lines]),
        " ".join([begin, *lines]),
        "\n    ".join([begin, *lines]),
        f"{begin}\n{fields}" + "\n".join(lines),
        "\n".join(["-----BEGIN PGP PRIVATE KEY BLOCK-----", "Version: 1", "", *lines, "=aB3d", "-----END PGP PRIVATE KEY BLOCK-----"]),
        "\n".join([begin, *lines * 2000, end]),
        "\n".join([begin, *lines * 2000]),
    ]
    texts = [(i, f"Before it.\n{key}\n\nAfter it, more words.") for i, key in enumerate(keys)]
    texts.append((99, f"The line {begin} opens a key.\nNo key here."))
    after = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(documents(spark, texts), f"{scratch_dir}/ledger").collect()}
    assert after.pop(99) == "The line [secret] opens a key.\nNo key here."
    assert after == {i: "Before it.\n[secret]\n\nAfter it, more words." for i in range(len(keys))}


def test_licences_need_a_notice(spark):
    texts = [(i, prose(i)) for i in range(60, 90)]
    texts += [(1, f"{prose(91)}\nReleased under the MIT License."), (2, "Rights of all licensed versions"), (3, None)]
    table = documents(spark, texts)
    found = {r["doc_id"]: r for r in licences.find_licences(table, *licences.train_classifier(table)).collect()}
    assert found[1]["licences"] == "mit" and found[1]["n_paragraphs"] == 3
    assert len(found) == len(texts) and all(r["licences"] == "" for i, r in found.items() if i != 1)


def test_wrapped_notices_and_identifiers_are_licences(spark):
    gpl = (
        "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n"
        "# (at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:"
    )
    cases = {
        1: (gpl, "gpl"),
        2: (f"{prose(92)}\n{gpl}\n#\n{prose(93)}", "gpl"),
        3: (bsd, "bsd"),
        4: ("// SPDX-License-Identifier: MIT", "mit"),
        5: ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl"),
        6: ("SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
        7: ("SPDX-License-Identifier: MPL-2.0", "mpl-2.0"),
        10: ("SPDX-License-Identifier: EUPL-1.2", ""),
        8: ("All of the words\nhave rights but\nare reserved", ""),
        9: (gpl.replace("\n", "\n\n"), ""),
    }
    texts = [(i, prose(i)) for i in range(60, 90)] + [(i, text) for i, (text, _) in cases.items()]
    table = documents(spark, texts)
    found = {r["doc_id"]: r for r in licences.find_licences(table, *licences.train_classifier(table)).collect()}
    assert {i: found[i]["licences"] for i in cases} == {i: licence for i, (_, licence) in cases.items()}
    assert [found[i]["n_licence_paragraphs"] for i in (1, 2, 3, 4)] == [1, 1, 1, 1]


def test_tagger_slopes_equal_differences():
    rng = np.random.default_rng(2)
    tagger = char_tagger.Tagger(*(x.astype(np.float64) for x in vars(char_tagger.Tagger.random(3, rng)).values()))
    signs, labels = rng.integers(0, 97, (2, 5)), rng.integers(0, 3, (2, 5))

    def loss() -> float:
        scores = char_tagger.label_scores(signs, tagger).astype(np.float64)
        total = 0.0
        for s, y in zip(scores, labels):
            ways = np.array(np.meshgrid(*[range(3)] * 5)).reshape(5, -1).T
            values = s[np.arange(5), ways].sum(1) + tagger.transitions[ways[:, :-1], ways[:, 1:]].sum(1)
            own = s[np.arange(5), y].sum() + tagger.transitions[y[:-1], y[1:]].sum()
            total += np.log(np.exp(values).sum()) - own
        return total / signs.size

    slope = char_tagger.slopes(signs, labels, tagger)
    for name, at in (("inputs", (0, signs[0, 1], 5)), ("inputs", (1, signs[1, 3], 30)), ("recurrent", (1, 2, 20)),
                     ("output", (3, 1)), ("transitions", (0, 2))):
        values = getattr(tagger, name)
        before = values[at]
        values[at] = before + 1e-2
        up = loss()
        values[at] = before - 1e-2
        down = loss()
        values[at] = before
        assert np.isclose((up - down) / 2e-2, getattr(slope, name)[at], rtol=0.05, atol=1e-4)


def test_long_and_crowded_numbers():
    # Addresses are made up for this test.
    assert personal_data.pattern_spans("0" * 5_000 + "1.2.3.4") == [(1, 0, 5_007)]
    rng = random.Random(4)
    for _ in range(200):
        spans, others = ([(0, a := rng.randrange(60), a + rng.randint(1, 9)) for _ in range(n)] for n in (9, rng.randrange(6)))
        apart = [s for s in spans if all(s[2] <= o[1] or o[2] <= s[1] for o in others)]
        assert personal_data._apart(spans, others) == apart


def test_neighbouring_data_is_split():
    # Card and phone numbers are made up for this test or are the issuers' public test numbers.
    def parts(run: str, kind: str) -> list[str]:
        return [run[a:b] for a, b in personal_data.confirmed_parts(run, personal_data.KINDS.index(kind))]

    visa, other, short, wrong = "4111 1111 1111 1111", "5555-5555-5555-4444", "3782 822463 10005", "4111 1111 1111 1112"
    assert parts(f"{visa} {other}", "card") == [visa, other]
    assert parts(f"{wrong} {visa}", "card") == parts(f"{visa} {wrong}", "card") == [visa]
    assert parts(f"{short} {visa}", "card") == [short, visa] and parts(short, "card") == [short]
    assert parts("212 555 0147 212 555 0148", "phone") == ["212 555 0147", "212 555 0148"]
    assert parts("10.0.0.1, 10.0.0.2", "ip") == ["10.0.0.1", "10.0.0.2"]
    signs, labels = personal_data.training_windows([prose(i, 300) for i in range(20)])
    tagger = char_tagger.train(signs, labels, 5, personal_data.TRAINING_STEPS)
    text = f"{prose(72, 100)} {visa} 5555 5555 5555 4444 {prose(73, 100)} {short} {prose(74, 100)}"
    base, spans = personal_data.all_spans(text, tagger)
    assert base == [] and [text[a:b] for _, a, b in spans] == [visa, "5555 5555 5555 4444", short]


def test_tagger_learns_held_out_spans_and_leaves_prose_alone():
    signs, labels = personal_data.training_windows([prose(i, 300) for i in range(20)])
    tagger = char_tagger.train(signs[:3000], labels[:3000], 5, 200)
    scores = char_tagger.label_scores(signs[3000:], tagger)
    guessed = np.array([char_tagger.decode(s, tagger.transitions) for s in scores])
    assert (guessed == labels[3000:]).mean() > 0.95
    # The phone number and the address are made up for this test.
    text = f"{prose(70, 300)} call (212) 555-0147 now, or +1 (212) 555-0148, a.b@mail.example.com"
    base, spans = personal_data.all_spans(text, tagger)
    assert [text[a:b] for _, a, b in base] == ["a.b@mail.example.com", "+1 (212) 555-0148"]
    assert "(212) 555-0147" in [text[a:b] for _, a, b in spans]
    assert personal_data.all_spans(prose(71, 500), tagger) == ([], [])


def test_related_licences_are_told_apart(spark):
    """Wordings that are in no list of notices."""
    cases = {
        "Distributed under the GNU Lesser General Public License, version 2.1.": "lgpl",
        "Distributed under the GNU Affero General Public License, version 3.": "agpl",
        "This code is licensed under the GNU General Public License, version 2.": "gpl",
        "The text is licensed under a Creative Commons Attribution-ShareAlike 3.0 International License.": "cc-by-sa",
        "The images are licensed under a Creative Commons Attribution 3.0 International License.": "cc-by",
        "Content is licensed under CC BY-SA 3.0.": "cc-by-sa",
        "The module is licensed under the Mozilla Public License 2.0.": "mpl-2.0",
        "It is released under the ISC license.": "isc",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "SPDX-License-Identifier: AGPL-3.0-only": "agpl",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby"
        " granted": "isc",
        "This is free and unencumbered\nsoftware released\ninto the\npublic domain.": "unlicense",
    }
    texts = [(i, f"{prose(i)}\n\n{notice}\n\n{prose(i + 50)}") for i, notice in enumerate(cases)]
    table = documents(spark, texts + [(100 + i, prose(200 + i)) for i in range(60)])
    found = {r.doc_id: r.licences for r in licences.find_licences(table, *licences.train_classifier(table)).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
    assert not any(found[100 + i] for i in range(60))


def test_every_text_takes_part_in_training(spark):
    """Far more texts than notices; each has one line of its own, so leaving any out changes the counts."""
    texts = [(i, f"{prose(i % 7)}\nIts number {i} is free of charge") for i in range(1000)]
    terms = PipelineModel(stages=licences._term_stages())
    counts = licences._ordinary_terms(documents(spark, texts), terms).agg(F.sum(F.expr("n_train + n_held_out"))).first()
    lines = {line for _, text in texts for line in text.split("\n") if line.strip()}
    assert counts[0] == len(lines) > 1000


def test_second_run_scans_nothing_and_agrees(spark, scratch_dir):
    # Invented texts with an invented key and password.
    odd = [(i, text) for i, text in ODD_TEXTS if i is not None]
    texts = [*odd, (6, f"see AKIA{'Q7' * 8} there"), (7, "password = invented-1234"), (8, "password = invented-1234")]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    first = sorted(secrets.document_secrets(spark, scratch_dir).collect())
    assert sum(r.n_access for r in first) == 1 and sum(r.n_assign for r in first) == 2
    ledger = spark.read.option("recursiveFileLookup", "true").parquet(table_dir(spark, "tables", "secret_ledger"))
    before = ledger.count()
    assert sorted(secrets.document_secrets(spark, scratch_dir).collect()) == first
    ledger = spark.read.option("recursiveFileLookup", "true").parquet(table_dir(spark, "tables", "secret_ledger"))
    assert ledger.count() == before > 0


def test_due_texts_are_found_without_broadcast(spark, monkeypatch):
    table = documents(spark, [*ODD_TEXTS, (9, "token: invented-5678")])
    nothing = spark.createDataFrame([], secrets.LEDGER_SCHEMA)
    small = sorted(r.blob for r in secrets.scan_unseen(table, nothing).collect())
    monkeypatch.setattr(secrets, "fits_broadcast", lambda due: False)
    assert sorted(r.blob for r in secrets.scan_unseen(table, nothing).collect()) == small
    assert len(small) == 6  # null and empty texts share one address, and equal texts do
