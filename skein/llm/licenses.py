"""Licence notices in documents, by a trained classifier of paragraphs.

A sparse logistic regression over the word pairs of a paragraph tells the families of
licences apart from each other and from other text.  It is trained on the labelled
paragraphs below, so a notice it gets wrong is mended by adding a row.  How sure it
must be is calibrated by leaving out each labelled paragraph in turn.  A family is
reported only if the paragraph also resembles one of its templates; otherwise a notice
is of an unknown family.

Consecutive lines of wrapped text are judged together, and each of them alone as well,
since a notice may stand between lines of other text.

Training takes a moment on a table of fixed size; scoring is column expressions that
each task applies to its rows.  Only the notices found are shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.corpus import stored
from skein.sources.messages import evaluate_once

OTHER, UNKNOWN = "other", "unknown"

#: Labelled paragraphs.  Those of a family also serve as its templates.
LABELLED_PARAGRAPHS = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License."),
    ("apache", "This project is released under the Apache License 2.0."),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("mit", "Released under the MIT License."),
    ("mit", "This software is licensed under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation."),
    ("gpl", "Licensed under the GNU GPL version 2 or later."),
    ("gpl", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met."),
    ("bsd", "Released under the BSD License."),
    ("bsd", "Licensed under the BSD 3-Clause License."),
    ("bsd", "SPDX-License-Identifier: BSD-3-Clause"),
    ("creative-commons", "Licensed under CC BY-NC 4.0."),
    ("creative-commons", "Licensed under CC BY-SA 4.0."),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("creative-commons", "Text is available under the Creative Commons Attribution-ShareAlike License."),
    (OTHER, "The driver lost his license after the accident and had to take the test again."),
    (OTHER, "He was released under the condition that he would not leave the city."),
    (OTHER, "The students at the university wrote a version of the program in the first week."),
    (OTHER, "This is the first time that the public could see the work of the painter."),
    (OTHER, "A person who is free to choose may not want to use the same thing twice."),
    (OTHER, "The terms of the agreement are the following, and they are met by all of us."),
    (OTHER, "The software company published the results of the last year on its site."),
    (OTHER, "In the general case the source of the error is not known to the user."),
    (OTHER, "It is one of the oldest buildings in the town and it stands by the river."),
    (OTHER, "You can take the bus to the station or walk along the road for an hour."),
]
#: Words that a notice of any licence has next to each other, for notices of families
#: without labelled paragraphs.
NOTICE = r" (?:licen[sc]ed under|released under the \S+(?: \S+)? licen[sc]e|spdx licen[sc]e) "
#: The same for a whole paragraph, where the name of the licence may come later.
WHOLE_NOTICE = r" (?:(?:distributed|released|published|available) under|terms of) (?:\S+ ){1,6}?licen[sc]e "
#: Least share of a template's word pairs that a paragraph must have.
LEAST_RESEMBLANCE = 0.5
#: Longest line of wrapped text.  A longer one is a paragraph of its own.
WIDTH = 120
#: Steps of the training, their size, and the weight decay.
ROUNDS, RATE, DECAY = 300, 0.5, 0.002

_WORDS = r"[^\p{L}\p{N}]+"


def _pairs(text: str) -> frozenset[str]:
    """Neighbouring words, each pair with the blanks around it."""
    words = re.findall(r"[^\W_]+", text.lower())
    return frozenset(f" {a} {b} " for a, b in zip(words, words[1:]))


def _probabilities(found: frozenset[str], weights: dict[str, dict[str, float]], names: list[str]) -> dict[str, float]:
    scores = {name: sum(weights[f].get(name, 0.0) for f in found if f in weights) for name in names}
    if OTHER in scores:
        scores[OTHER] += 1.0  # text without any known pair is no notice
    top = max(scores.values())
    raised = {name: math.exp(s - top) for name, s in scores.items()}
    return {name: r / sum(raised.values()) for name, r in raised.items()}


def train(rows: list[tuple[str, frozenset[str]]]) -> dict[str, dict[str, float]]:
    """Weights by word pair and family of a logistic regression over all families."""
    names = sorted({name for name, _ in rows})
    weights: dict[str, dict[str, float]] = defaultdict(lambda: dict.fromkeys(names, 0.0))
    for _ in range(ROUNDS):
        for label, found in rows:
            chance = _probabilities(found, weights, names)
            for pair in found:
                for name in names:
                    step = (name == label) - chance[name]
                    weights[pair][name] += RATE * (step / len(found) - DECAY * weights[pair][name])
    return dict(weights)


@cache
def _model() -> tuple[dict[str, dict[str, float]], float]:
    """The weights, and the least probability at which a family counts as known.

    The limit is the lowest at which no paragraph of another family or of none passes
    for a family when the model has not seen it.
    """
    rows = [(name, _pairs(text)) for name, text in LABELLED_PARAGRAPHS]
    names, wrong = sorted({name for name, _ in rows}), [0.5]
    for i, (label, found) in enumerate(rows):
        chance = _probabilities(found, train(rows[:i] + rows[i + 1:]), names)
        wrong += [p for name, p in chance.items() if name not in (label, OTHER)]
    return train(rows), min(max(wrong), 0.9)


def _paragraphs(docs: DataFrame) -> DataFrame:
    """The paragraphs of each text: ``doc_id``, the number ``at`` of the first line, and ``lines``."""
    lines = evaluate_once(docs.select("doc_id", F.split("text", "\n").alias("lines")))
    # 0 for a blank line, 1 for one that may be wrapped, 2 for a longer one
    kinds = evaluate_once(lines.select("*", F.transform("lines", lambda line: F.when(~line.rlike(r"[^ \t-\r]"), 0)
                                       .when(F.length(line) <= WIDTH, 1).otherwise(2)).alias("kinds")))

    def edges(step: int) -> Column:
        return F.expr(f"""filter(transform(kinds, (kind, i) -> if(
            kind = 2 or kind = 1 and coalesce(get(kinds, i + {step}), 0) <> 1, i, null)), i -> i is not null)""")

    ranges = evaluate_once(kinds.select("doc_id", "lines", edges(-1).alias("first"), edges(1).alias("last")))
    return ranges.select("doc_id", F.explode(F.expr(
        "zip_with(first, last, (a, b) -> struct(a as at, slice(lines, a + 1, b - a + 1) as lines))")).alias("p")).select(
        "doc_id", "p.*")


def _spread(text: Column) -> Column:
    """The words of a text in lower case, each between blanks."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), _WORDS, " ")


def license_notices(docs: DataFrame) -> DataFrame:
    """The licence notices in whole texts, one row for each line or paragraph that is one.

    Takes ``doc_id, text``.  A paragraph whose family one of its lines shows alone is
    not repeated.  Returns ``doc_id, paragraph``, the line on which the notice starts
    (from 0), ``family``, ``probability``, ``resemblance`` to the closest template and the
    ``notice`` itself.  ``family`` is ``unknown`` for a notice that the model is not
    sure of or that resembles no template.  Null and empty texts have no notices;
    repeated rows repeat theirs.
    """
    weights, limit = _model()
    names = sorted({name for name, _ in LABELLED_PARAGRAPHS})
    templates = [(name, _pairs(text)) for name, text in LABELLED_PARAGRAPHS if name != OTHER]
    known = F.array(*[F.struct(F.lit(pair).alias("pair"), F.array(*[F.lit(float(w[n])) for n in names]).alias("w"))
                      for pair, w in sorted(weights.items())])
    hashes = F.array(*[F.xxhash64(*map(F.lit, pair.split())) for pair in sorted(weights)])
    joined = evaluate_once(_paragraphs(docs).withColumn("notice", F.array_join("lines", "\n")))
    joined = evaluate_once(joined.withColumn("_words", _spread(F.col("notice"))))
    split = evaluate_once(joined.withColumn("_split", F.split(F.trim("_words"), " ")))
    paired = F.expr("transform(sequence(1, greatest(size(_split) - 1, 1)), i -> xxhash64(_split[i - 1], get(_split, i)))")
    places = F.transform(F.array_intersect(hashes, paired), lambda h: F.array_position(hashes, h).cast("int") - 1)
    joined = evaluate_once(split.withColumn("_found", F.transform(places, lambda i: F.get(known, i))).drop("_split"))
    # a line has no other pairs than its paragraph, and without one that speaks for a family it is none of it
    other = names.index(OTHER)
    telling = F.exists("_found", lambda f: F.array_max(f["w"]) > f["w"][other])
    parts = evaluate_once(joined.where(telling | F.col("_words").rlike("licen[sc]e")).select(
        "doc_id", F.col("at").alias("_start"), F.xxhash64("notice").alias("_hash"), "_found", F.expr("""concat(
            array(struct(at as paragraph, notice, _words as words, true as whole)),
            if(size(lines) = 1, array(), transform(lines, (line, i) ->
                struct(at + i as paragraph, line as notice, string(null) as words, false as whole))))""").alias("_parts")))
    parts = parts.select("doc_id", "_start", "_hash", "_found", F.explode("_parts").alias("p"))
    parts = evaluate_once(parts.select("doc_id", "_start", "_hash", "_found", "p.paragraph", "p.notice", "p.whole",
                                       F.coalesce("p.words", _spread(F.col("p.notice"))).alias("_words")))
    found = evaluate_once(parts.withColumn("_found", F.filter("_found", lambda f: F.contains("_words", f["pair"]))))

    def score(k: int) -> Column:
        return F.aggregate("_found", F.lit(1.0 if names[k] == OTHER else 0.0), lambda total, f: total + f["w"][k])

    scored = found.where(F.size("_found") > 0).withColumn("_scores", F.array(*map(score, range(len(names)))))
    family = F.get(F.array(*map(F.lit, names)), F.array_position("_scores", F.array_max("_scores")).cast("int") - 1)
    total = F.aggregate("_scores", F.lit(0.0), lambda t, s: t + F.exp(s - F.array_max("_scores")))
    judged = scored.select(
        "doc_id", "_start", "_hash", "whole", "paragraph", "notice", "_words", family.alias("_family"),
        (1 / total).alias("probability"), F.transform("_found", lambda f: f["pair"]).alias("_pairs"))
    taken = (F.col("_family") != OTHER) & (F.col("probability") >= limit)
    alike = F.greatest(F.lit(0.0), *[
        F.when(F.col("_family") == name, F.size(F.array_intersect("_pairs", F.array(*map(F.lit, sorted(pairs))))) / len(pairs))
        for name, pairs in templates])
    sure = taken & (F.col("resemblance") >= LEAST_RESEMBLANCE)
    # a line of a wrapped notice says too little to be an unknown one by itself
    notices = judged.withColumn("resemblance", alike).where(
        sure | F.col("_words").rlike(NOTICE) | F.col("whole") & (taken | F.col("_words").rlike(WHOLE_NOTICE))).withColumn(
        "family", F.when(sure, F.col("_family")).otherwise(UNKNOWN))
    alone = F.collect_set(F.when(~F.col("whole"), F.col("family"))).over(Window.partitionBy("doc_id", "_start", "_hash"))
    shown = F.array_contains("_alone", F.col("family")) | (F.col("family") == UNKNOWN) & (F.size("_alone") > 0)
    return notices.withColumn("_alone", alone).where(~F.col("whole") | ~shown).select(
        "doc_id", "paragraph", "family", "probability", "resemblance", "notice")


def stored_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in the stored documents."""
    return license_notices(stored(spark, data_dir, "documents"))
