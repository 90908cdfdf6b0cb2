"""Licence notices in texts, by a positional index of rare licence words.

The templates below are indexed by word and position. Each text is reduced to
its licence words with their places. Of each template's key phrase, the words
that occur in the fewest documents are looked up. Where they agree on the place
at which the template would start, it is a candidate, which counts once all
words of the key phrase stand at their places.

Everything is built-in Spark functions, and only licence words are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import stage

# The phrases that name a licence, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Sentences of public licence notices: label, sentence, and the phrase in it that must be there.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with "
               "the license", "licensed under the apache license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation", "terms of the gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
             "lesser general public license", "gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", "permission to use copy modify and or distribute this software"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software released into the public domain"),
    ("cc-by", "this work is licensed under a creative commons attribution", "creative commons attribution"),
)
# Words too common in any text to be worth a place in the index.
COMMON = frozenset("a and any are as by can for in is it may not of or that the this to use with you".split())
LOOKUPS = 2  # words of each template's key phrase
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_words(templates: Sequence[tuple[str, str, str]] = TEMPLATES) -> list[tuple[int, str, int, str, bool, str | None]]:
    """The index: template, label, position, word, whether the word belongs to
    the key phrase, and the common words that lead to it from the phrase's word
    before in the index."""
    out = []
    for number, (label, sentence, phrase) in enumerate(templates):
        words, first = sentence.split(), len(sentence[:re.search(rf"\b{phrase}\b", sentence).start()].split())
        key = range(first, first + len(phrase.split()))
        if COMMON & {words[key[0]], words[key[-1]]}:
            raise ValueError(f"the key phrase must start and end with a rarer word: {phrase}")
        last = first
        for i, word in enumerate(words):
            if word not in COMMON:
                out.append((number, label, i, word, i in key, " ".join(words[last + 1:i]) if i in key[1:] else None))
                last = i
    return out


def phrase_places(places: Column, phrase: str) -> Column:
    """Word numbers at which ``phrase`` starts, from licence words sorted by
    place; all its words are licence words."""
    words = phrase.split()

    def starts(p: Column, i: Column) -> Column:
        here = p["word"] == words[0]
        for k, word in enumerate(words[1:], 1):
            later = F.get(places, i + k)
            here = here & F.coalesce((later["word"] == word) & (later["at"] == p["at"] + k), F.lit(False))
        return here

    return F.transform(F.filter(places, starts), lambda p: p["at"])


def license_report(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   templates: Sequence[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_base`` (places of the
    phrases that name a licence), ``first_word`` and ``last_word`` (the first
    and last such place), ``base_labels``, ``labels`` (with the templates
    found) and ``score``: 1 with a naming phrase, else the greatest share of a
    found template's words that stand at their places, else 0.

    ``templates`` can hold whole licence texts: label, lower-case words, and the
    phrase among them that must stand in a text word for word.

    Words are lower-case runs of letters, digits and non-ASCII characters. A
    NULL text counts as empty; repeated rows are reported once each."""
    spark = docs.sparkSession
    index = template_words(templates)
    vocabulary = sorted({row[3] for row in index} | {word for p in PHRASES for word in p.split()})
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS), "")
    # Common words are not indexed: a word brings those between it and the indexed one before.
    reach = max((len(row[5].split()) for row in index if row[5]), default=0)

    def before(i: Column) -> Column:
        return F.array_join(F.slice("words", F.greatest(i + 1 - reach, F.lit(1)), F.least(i, F.lit(reach))), " ")

    places = F.filter(F.transform(F.col("words"), lambda w, i: F.when(
        w.isin(vocabulary), F.struct(i.cast("long").alias("at"), w.alias("word"), before(i).alias("before")))), lambda p: p.isNotNull())
    # Row numbers are kept in the staged table, so they stay what they are.
    found = stage(docs.select(F.col(key), words.alias("words")).select(
        key, F.size("words").cast("long").alias("n_words"), places.alias("places"),
        F.monotonically_increasing_id().alias("row")), "licences")

    # How many documents hold each licence word: a row for each word of the vocabulary at most.
    frequency = dict(found.select(F.explode(F.array_distinct(F.transform("places", lambda p: p["word"]))).alias("w"))
                     .groupBy("w").count().collect())
    rarest: dict[int, list] = {}
    for template, _, position, word, is_key, _ in sorted(index, key=lambda row: (frequency.get(row[3], 0), row[2])):
        if is_key and len(rarest.setdefault(template, [])) < LOOKUPS:
            rarest[template].append((template, position, word))
    lookups = spark.createDataFrame([x for found in rarest.values() for x in found], "template int, position long, word string")
    postings = spark.createDataFrame(index, "template int, label string, position long, word string, is_key boolean, lead string")

    spots = found.where(F.size("places") > 0).select("row", F.explode("places").alias("p")).select("row", "p.*")
    candidates = spots.join(lookups, "word").groupBy(
        "row", "template", (F.col("at") - F.col("position")).alias("start")).agg(F.count("*").alias("votes"))
    expected = candidates.where(F.col("votes") == LOOKUPS).join(postings, "template").select(
        "row", "template", "start", "label", "word", "is_key", "lead", (F.col("start") + F.col("position")).alias("at"))
    led = F.col("lead").isNull() | (F.col("lead") == "") | F.endswith(F.concat(F.lit(" "), "before"), F.concat(F.lit(" "), "lead"))
    stands = spots.withColumn("stands", F.lit(1))
    checked = expected.join(stands, ["row", "at", "word"], "left").groupBy("row", "template", "start", "label").agg(
        (F.count("stands") / F.count("*")).alias("share"),
        F.min(F.when(F.col("is_key"), (F.col("stands").isNotNull() & led).cast("int"))).alias("has_key")).where("has_key = 1")
    matched = checked.groupBy("row").agg(F.collect_set("label").alias("found_labels"), F.max("share").alias("share"))

    starts = {label: phrase_places(F.col("places"), phrase) for phrase, label in PHRASES.items()}
    named = found.select(key, "n_words", "row", F.flatten(F.array(*starts.values())).alias("starts"), F.filter(
        F.array(*(F.when(F.size(at) > 0, F.lit(label)) for label, at in starts.items())),
        lambda label: label.isNotNull()).alias("base"))
    labels = F.array_union("base", F.coalesce("found_labels", F.array().cast("array<string>")))
    return named.join(matched, "row", "left").select(
        key, "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
