"""Licence scanning with a trained paragraph classifier.

Of every paragraph (line) of a text the words and word pairs that notices have
are taken, and a multinomial logistic regression names its licence family or
``unknown``. A family counts only above a probability that is calibrated on
held-out ordinary paragraphs, and only if the paragraph holds most words of one
of the family's notices. The model is trained on the notices below and on
all ordinary paragraphs of the texts. All steps are DataFrame and MLlib
operations.

Notices are often wrapped, so neighbouring lines without a blank line between
them are also read as one. These must hold most word pairs of a notice as well,
as long text holds the words of a short notice by chance. A wrapped notice
counts as one paragraph, and not at all where one of its lines counts already.

Null and blank texts have no paragraphs and no licence; repeated rows keep one
result each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.sources.tables import read_table

# Licence family -> wordings of its notices.
NOTICES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the AGPL v3 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or (at"
        " your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "SPDX-License-Identifier: AGPL",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "This file is distributed under the terms of the Apache License 2.0.",
        "You may not use this file except in compliance with the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License.",
        "SPDX-License-Identifier: Apache",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met.",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution license.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial license.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike license.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it under the terms of the GNU General Public License.",
        "Licensed under the GPL v3 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the LGPL v3 or later.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation; either version 2.1 of the License, or"
        " (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "SPDX-License-Identifier: LGPL",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl-2.0": (
        "Licensed under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at the Mozilla site.",
        "SPDX-License-Identifier: MPL",
    ),
    "reserved": (
        "All rights reserved.",
        "Copyright by the authors. All rights reserved. No part may be reproduced without permission.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source"
        " code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "SPDX-License-Identifier: Unlicense",
    ),
}
FAMILIES = tuple(NOTICES)
UNKNOWN = len(FAMILIES)  # the class of ordinary paragraphs

# At most this share of held-out ordinary paragraphs may pass for a licence.
FALSE_SHARE = 0.001
# Lowest probability of a family, whatever the calibration says.
LEAST_PROBABILITY = 0.5
# The calibrated probability is rounded up to a multiple of one over this.
CHANCE_STEPS = 10_000
# Share of a notice's words that a paragraph must hold.
NOTICE_SHARE = 0.8
# Share of a notice's word pairs that joined lines must hold.
PAIR_SHARE = 0.6
# Numbers of lines that are joined; sixteen hold the longest notice down to 18 characters a line.
JOINED_LINES = (2, 3, 4, 6, 8, 12, 16)
# Every notice has one of these words; lines are joined around them.
_NOTICE_WORD = r"(?i)licen[sc]|permi(?:ssion|tted)|rights|public domain|free to copy"


def paragraphs(documents: DataFrame, *keep: str) -> DataFrame:
    """One row per line with words of every text; a text without any gives one null row."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda line: line.rlike(r"\S"))
    return documents.select(*keep, F.explode_outer(lines).alias("paragraph"))


def _candidates(documents: DataFrame, *keep: str) -> DataFrame:
    """:func:`paragraphs` and joined lines, with the numbers of their ``first`` and ``last`` line."""
    lines, n_lines = F.col("lines"), F.size("lines")

    def spans_around(at: Column) -> Column:
        spans = [
            F.struct((at - before).alias("first"), (at - before + n - 1).alias("last"))
            for n in JOINED_LINES
            for before in range(n)
        ]
        return F.filter(F.array(*spans), lambda s: (s["first"] >= 0) & (s["last"] < n_lines))

    def part(span: Column) -> Column:
        return F.slice(lines, span["first"] + 1, span["last"] - span["first"] + 1)

    numbered = F.transform(lines, lambda line, i: F.struct(line.alias("paragraph"), i.alias("first"), i.alias("last")))
    around = F.filter(numbered, lambda line: line["paragraph"].rlike(_NOTICE_WORD))
    spans = F.array_distinct(F.flatten(F.transform(around, lambda line: spans_around(line["first"]))))
    unbroken = F.filter(spans, lambda s: F.forall(part(s), lambda line: line.rlike(r"[\p{L}\p{N}]")))
    joined = F.transform(
        unbroken, lambda s: F.struct(F.array_join(part(s), " ").alias("paragraph"), s["first"], s["last"])
    )
    single = F.filter(numbered, lambda line: line["paragraph"].rlike(r"\S"))
    texts = documents.select(*keep, F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    return texts.select(*keep, F.inline_outer(F.concat(single, joined)))


def _words(text: str) -> list[str]:
    return [w for w in "".join(c if c.isalnum() else " " for c in text.lower()).split()]


def _holds_notice(words: Column, notice: str) -> Column:
    own = sorted(set(_words(notice)))
    shared = F.size(F.array_intersect(words, F.array(*map(F.lit, own))))
    return shared >= NOTICE_SHARE * len(own)


def _holds_family(words: Column, family: str) -> Column:
    return reduce(lambda a, b: a | b, (_holds_notice(words, notice) for notice in NOTICES[family]))


def _confirmed(family: Column, joined: Column) -> Column:
    """Whether ``words``, and ``pairs`` of joined lines, hold a notice of the family with this number."""

    def known(notice: str) -> Column:
        words = _words(notice)
        pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
        return F.struct(
            F.array(*map(F.lit, sorted(set(words)))).alias("words"), F.array(*map(F.lit, pairs)).alias("pairs")
        )

    def holds(notice: Column) -> Column:
        def share(own: str) -> Column:
            return F.size(F.array_intersect(own, notice[own])) / F.size(notice[own])

        return (share("words") >= NOTICE_SHARE) & (~joined | (share("pairs") >= PAIR_SHARE))

    notices = F.array(*(F.array(*map(known, NOTICES[name])) for name in FAMILIES))
    return F.exists(F.get(notices, family), holds)


def _count_notices(found: Column) -> Column:
    """Single lines in ``found``, and groups of overlapping joined lines without any of them."""

    def add(seen: Column, x: Column) -> Column:
        new = (seen["family"] != x["family"]) | (x["first"] > seen["last"])
        single = x["first"] == x["last"]
        return F.struct(
            (seen["n"] + single.cast("long") + (new & ~seen["single"]).cast("long")).alias("n"),
            x["family"].alias("family"),
            F.when(new, x["last"]).otherwise(F.greatest(seen["last"], x["last"])).alias("last"),
            (single | (~new & seen["single"])).alias("single"),
        )

    none = F.struct(
        F.lit(0).cast("long").alias("n"), F.lit(-1).alias("family"), F.lit(-1).alias("last"), F.lit(True).alias("single")
    )
    return F.aggregate(F.array_sort(found), none, add, lambda seen: seen["n"] + (~seen["single"]).cast("long"))


def _vocabulary() -> list[str]:
    """Every word and word pair of the notices."""
    texts = [_words(notice) for notices in NOTICES.values() for notice in notices]
    return sorted({w for words in texts for w in words} | {f"{a} {b}" for words in texts for a, b in zip(words, words[1:])})


def _term_stages() -> list[Transformer]:
    """From ``paragraph`` to its ``words``, ``pairs`` and, as ``features``, which notice terms it has."""
    counter = CountVectorizerModel.from_vocabulary(_vocabulary(), inputCol="terms", outputCol="features")
    return [
        RegexTokenizer(inputCol="paragraph", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        counter.setBinary(True),
    ]


def _ordinary_terms(documents: DataFrame, terms: PipelineModel) -> DataFrame:
    """``features`` of all different paragraphs that hold no notice, with how many train and are held out.

    Most paragraphs share their few notice terms with many others, so this is
    far smaller than the texts, which are not shuffled.
    """
    lines = terms.transform(paragraphs(documents).where("paragraph is not null"))
    own = F.array(*map(F.lit, sorted({w for term in _vocabulary() for w in term.split()})))
    digest = F.xxhash64("paragraph").alias("digest")
    different = lines.select("features", F.array_sort(F.array_intersect("words", own)).alias("words"), digest).distinct()
    held_out = F.pmod("digest", F.lit(5)) == 0
    counted = different.groupBy("features", "words").agg(
        F.count_if(~held_out).alias("n_train"), F.count_if(held_out).alias("n_held_out")
    )
    # Counts are set to zero, as Spark would move a filter on ``words`` down to every line.
    notice = reduce(lambda a, b: a | b, (_holds_family(F.col("words"), family) for family in FAMILIES))
    return counted.select("features", *(F.when(notice, 0).otherwise(F.col(n)).alias(n) for n in ("n_train", "n_held_out")))


def _least_probability(chances: DataFrame) -> float:
    """The least probability that at most ``FALSE_SHARE`` of the held-out paragraphs exceed."""
    steps = F.ceil(F.col("chance") * CHANCE_STEPS).cast("int")
    above = F.when(F.col("chance") > LEAST_PROBABILITY, steps).otherwise(0)
    counts = {r.step: r.n for r in chances.groupBy(above.alias("step")).agg(F.sum("n_held_out").alias("n")).collect()}
    allowed = FALSE_SHARE * sum(counts.values())
    for step in sorted(counts, reverse=True):
        allowed -= counts[step]
        if allowed < 0:
            return max(LEAST_PROBABILITY, step / CHANCE_STEPS)
    return LEAST_PROBABILITY


def train_classifier(documents: DataFrame) -> tuple[PipelineModel, float]:
    """The fitted classifier and the least probability at which a family counts.

    Every paragraph of the texts takes part: four fifths train the model, the
    others set the probability. All notices together weigh as much as all
    ordinary paragraphs, however many there are.
    """
    spark = documents.sparkSession
    terms = PipelineModel(stages=_term_stages())
    ordinary = _ordinary_terms(documents, terms).persist()
    notices = [
        F.struct(F.lit(notice).alias("paragraph"), F.lit(float(k)).alias("label"))
        for k, family in enumerate(FAMILIES)
        for notice in NOTICES[family]
    ]
    known = terms.transform(spark.range(1).select(F.inline(F.array(*notices)))).select("features", "label")
    n_train = ordinary.agg(F.sum("n_train")).first()[0] or 0
    # Weights are scaled to a mean near one a notice, as regularization is relative to them.
    share = len(notices) / max(n_train, 1)
    rows = known.withColumn("weight", F.lit(1.0)).unionByName(
        ordinary.where("n_train > 0").select(
            "features", F.lit(float(UNKNOWN)).alias("label"), (F.col("n_train") * share).alias("weight")
        )
    )
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30, family="multinomial").fit(rows)
    held_out = regression.transform(ordinary.where("n_held_out > 0"))
    least = _least_probability(held_out.select(_best_family()[0].alias("chance"), "n_held_out"))
    ordinary.unpersist()
    return PipelineModel(stages=[*terms.stages, regression]), least


def _best_family() -> tuple[Column, Column]:
    """Probability and number of the likeliest family, ``unknown`` left out."""
    chances = F.slice(vector_to_array("probability"), 1, len(FAMILIES))
    best = F.array_max(chances)
    return best, F.array_position(chances, best) - 1


def find_licences(documents: DataFrame, model: PipelineModel, least: float) -> DataFrame:
    """Per document: its ``licences``, paragraphs, and those of unconfirmed families."""
    rows = _candidates(
        documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "row", "doc_id"
    ).withColumn("has_words", F.col("paragraph").isNotNull())
    scored = model.transform(rows.fillna("", ["paragraph"]))
    chance, family = _best_family()
    joined = F.col("first") < F.col("last")
    named = scored.select(
        "row", "doc_id", "has_words", "words", "pairs", "first", "last",
        F.when(F.col("has_words") & (chance > least), family.cast("int")).alias("family"),
    )
    notice = F.when(
        F.col("family").isNotNull() & _confirmed(F.col("family"), joined), F.struct("family", "first", "last")
    )
    found = named.select("row", "doc_id", "has_words", "family", joined.alias("joined"), notice.alias("notice"))
    per_text = found.groupBy("row", "doc_id").agg(
        F.count_if(F.col("has_words") & ~F.col("joined")).alias("n_paragraphs"),
        F.count_if(F.col("family").isNotNull() & F.col("notice").isNull() & ~F.col("joined")).alias("n_unconfirmed"),
        F.collect_list("notice").alias("found"),
    )
    families = F.array_sort(F.array_distinct("found.family"))
    names = F.transform(families, lambda k: F.get(F.array(*map(F.lit, FAMILIES)), k))
    return per_text.select(
        "doc_id",
        F.array_join(names, ",").alias("licences"),
        "n_paragraphs",
        _count_notices(F.col("found")).alias("n_licence_paragraphs"),
        "n_unconfirmed",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families named in every document."""
    documents = read_table(spark, data_dir, "documents")
    return find_licences(documents, *train_classifier(documents))
