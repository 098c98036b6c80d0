"""Find licence notices in documents, with DataFrame functions only.

Four phrases are counted wherever their words stand in a row. Beyond those, a
positional index finds notices by template, also where some words were changed.
It holds, for each template, its rarest words over all documents (by IDF) with
their positions. A word of a document that is in the index votes for the place
where the template would start; enough weight on one place is a match, if the
template's key phrase stands in the document too.

Only documents with an indexed word leave the first scan, as narrow rows of
such words, so common words and long texts never reach a shuffle.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import read_table, texts
from tributary.operators.records import evaluate_once
from tributary.session import materialize

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Notices by template: (label, key phrase that must stand in the document, words of the notice).
TEMPLATES = [
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without "
                                      "modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "free software foundation", "it under the terms of the gnu general public license as published by the "
                                        "free software foundation"),
    ("gpl-3.0", "general public license version 3", "licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify", "permission to use copy modify and or distribute this software for any "
                                             "purpose with or without fee is hereby granted"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person "
                                                           "obtaining a copy of this software"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
]
# Words indexed for each template, and the share of their weight that a match needs.
RAREST_WORDS, LEAST_SHARE = 6, 0.6

# Everything in ASCII but digits and lower-case letters. Splitting takes linear time; extracting
# all matches copies the text for each one.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The only characters beyond ASCII whose lower case has an ASCII letter: the Kelvin sign and I with a dot.
_LOWERED_TO_ASCII = ("\u212a", "\u0130")


def _words(text: Column) -> Column:
    """The words of a text in lower case; none becomes an ASCII word that wasn't one before."""
    for character in _LOWERED_TO_ASCII:
        text = F.replace(text, F.lit(character), F.lit("\u00df"))
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def _has_words_of(phrases) -> Column:
    """Whether ``known``, the distinct known words of a document, holds all words of one of the phrases."""
    return reduce(or_, (reduce(and_, (F.array_contains("known", w) for w in p.split())) for p in phrases))


def _starts(words: Column, phrase: str) -> Column:
    """Positions (from 0) where the phrase's words stand in a row."""
    first, *rest = phrase.split()

    def here(word: Column, at: Column) -> Column:
        same = word == first
        for i, other in enumerate(rest, 1):
            same = same & (F.get(words, at + i) == other)
        return F.when(same, at)

    return F.filter(F.transform(words, here), lambda at: at.isNotNull())


def _places(phrase: str, label: str) -> Column:
    """Every place of the phrase in ``words``, as (label, word position)."""
    return F.transform(_starts(F.col("words"), phrase),
                       lambda at: F.struct(F.lit(label).alias("label"), at.cast("long").alias("at")))


def scan_words(documents: DataFrame) -> DataFrame:
    """The one pass over the texts, written as a narrow table.

    Returns row (a number of its own for each row, as a doc_id may repeat),
    doc_id, n_words, base (an array of phrase label and word position),
    known (the templates' words that the document has) and words (all of them,
    but only where a template's key phrase may stand).
    """
    keys = {key for _, key, _ in TEMPLATES}
    vocabulary = sorted({w for notice in [*PHRASES, *keys, *(t[2] for t in TEMPLATES)] for w in notice.split()})
    split = evaluate_once(texts(documents).select(
        "doc_id", _words(F.coalesce("text", F.lit(""))).alias("words")))
    split = evaluate_once(split.withColumn("known", F.array_intersect("words", F.array(*map(F.lit, vocabulary)))))
    places = F.concat(*(_places(phrase, label) for phrase, label in PHRASES.items()))
    return materialize(split.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"), F.when(_has_words_of(PHRASES), places).alias("base"),
        "known", F.when(_has_words_of(keys), F.col("words")).alias("words")))


def template_index(scanned: DataFrame) -> DataFrame:
    """The rarest words of each template: label, key phrase, word, place and share of the template's weight.

    Weights are the words' IDF over all documents. The result has at most
    ``RAREST_WORDS`` rows a template.
    """
    n = scanned.count()
    having = dict(scanned.select(F.explode("known").alias("word")).groupBy("word").count().collect())  # known words only
    rows = []
    for label, key, notice in TEMPLATES:
        weighed = [(math.log((n + 1) / (having.get(w, 0) + 1)) + 1, place, w) for place, w in enumerate(notice.split())]
        rarest = sorted(weighed, key=lambda x: (-x[0], x[1]))[:RAREST_WORDS]
        total = sum(x[0] for x in rarest)
        rows += [F.struct(F.lit(label).alias("label"), F.lit(key).alias("key"), F.lit(w).alias("word"),
                          F.lit(place).alias("place"), F.lit(idf / total).alias("share")) for idf, place, w in rarest]
    return scanned.sparkSession.range(1).select(F.inline(F.array(*rows)))


def template_matches(scanned: DataFrame, index: DataFrame) -> DataFrame:
    """row, labels and share of the best match, for rows that match a template."""
    keys = F.array(*map(F.lit, sorted({key for _, key, _ in TEMPLATES})))
    spaced = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    near = scanned.where("words is not null").withColumn("keys", F.filter(
        keys, lambda key: F.contains(spaced, F.concat(F.lit(" "), key, F.lit(" ")))))
    votes = near.select("row", "keys", F.posexplode("words").alias("at", "word")).join(F.broadcast(index), "word")
    return (votes.where(F.array_contains("keys", F.col("key")))
            .groupBy("row", "label", (F.col("at") - F.col("place")).alias("start")).agg(F.sum("share").alias("share"))
            .where(F.col("share") >= LEAST_SHARE)
            .groupBy("row").agg(F.collect_set("label").alias("labels"), F.max("share").alias("share")))


def license_report(documents: DataFrame) -> DataFrame:
    """Licence notices of every document.

    Returns doc_id, n_words, n_base (places of the four phrases), first_word
    and last_word (their lowest and highest start, else null), base_labels,
    labels (those and the templates', distinct, sorted and comma-joined) and
    score: 1 with a phrase, else the share of the best template's weight that
    was found, else 0. Null texts have no words. Repeated rows are judged
    and reported each by itself, with or without a doc_id.
    """
    scanned = scan_words(documents)
    matches = template_matches(scanned, template_index(scanned))
    base = F.coalesce(F.col("base"), F.expr("cast(array() as array<struct<label: string, at: bigint>>)"))
    joined = scanned.select("row", "doc_id", "n_words", base.alias("base")).join(matches, "row", "left")
    own = F.array_sort(F.array_distinct(F.col("base")["label"]))
    every = F.array_sort(F.array_union(own, F.coalesce("labels", F.array().cast("array<string>"))))
    return joined.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["at"]).alias("first_word"), F.array_max(F.col("base")["at"]).alias("last_word"),
        F.array_join(own, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce("share", F.lit(0.0)))).alias("score"))


def license_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document of the folder."""
    return license_report(read_table(spark, folder, "documents"))
