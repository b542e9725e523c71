"""Licence scan by a positional index of rare licence words."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Labels and the phrases that always give them.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@dataclass(frozen=True)
class Notice:
    """A licence notice as lower-case words, and phrases without which a text doesn't hold it."""

    label: str
    text: str
    required: tuple[str, ...]


NOTICES = (
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("gnu general public license",)),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", ("lesser general public license",)),
    Notice("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", ("affero general public license",)),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ("in compliance with the license you may obtain a copy",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted free of charge",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms with or without modification",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee is hereby granted",)),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", ("mozilla public license",)),
    Notice("cc-by", "this work is licensed under a creative commons attribution international license", ("creative commons attribution",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered software",)),
    Notice("all-rights-reserved", "all rights reserved", ("all rights reserved",)),
)


def licence_words(text_col: str) -> Column:
    """Words of a text with A-Z lower-cased: runs of digits, letters and characters beyond ASCII."""
    folded = F.translate(F.coalesce(text_col, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(folded, WORD_BREAK), "")


def word_rarity(words: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency of every licence word, counted over all rows' ``words``."""
    vocabulary = sorted({word for notice in notices for word in notice.text.split()})
    held = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = {row[0]: row[1] for row in held.groupBy("word").count().collect()}
    total = words.count()
    return {word: math.log((total + 1) / (counts.get(word, 0) + 0.5)) for word in vocabulary}


def _share_in_place(notice: Notice, rarity: Mapping[str, float], index_words: int, found: Column) -> Column:
    """Share of the rarest words of the notice in a text, weighted by rarity, that stand at the notice's own distances.

    ``found`` has the places of licence words in the text, which chooses its rarest words among those it holds. Each
    occurrence votes for the place where the notice would start; the votes for one start are summed in a single pass
    over the sorted votes.
    """
    by_rarity = sorted(set(notice.text.split()), key=lambda word: (-rarity[word], word))
    held = F.array_intersect(F.array(*map(F.lit, by_rarity)), F.transform(found, lambda hit: hit["word"]))
    rarest = F.slice(held, 1, index_words)
    places = F.array(*[
        F.struct(F.lit(word).alias("word"), F.lit(place).alias("place"), F.lit(rarity[word]).alias("weight"))
        for place, word in enumerate(notice.text.split())
    ])
    postings = F.filter(places, lambda posting: F.array_contains(rarest, posting["word"]))

    def votes_of(posting: Column) -> Column:
        hits = F.filter(found, lambda hit: hit["word"] == posting["word"])
        return F.transform(hits, lambda hit: F.struct((hit["place"] - posting["place"]).alias("start"), posting["weight"].alias("weight")))

    nothing = F.struct(F.lit(None).cast("int").alias("start"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def count(state: Column, vote: Column) -> Column:
        total = F.when(state["start"] == vote["start"], state["sum"]).otherwise(0.0) + vote["weight"]
        return F.struct(vote["start"].alias("start"), total.alias("sum"), F.greatest(state["best"], total).alias("best"))

    best = F.aggregate(F.array_sort(F.flatten(F.transform(postings, votes_of))), nothing, count, lambda state: state["best"])
    return F.least(best / F.aggregate(postings, F.lit(0.0), lambda total, posting: total + posting["weight"]), F.lit(1.0))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licences(
    docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: Mapping[str, str] = PHRASES, index_words: int = 6,
    min_share: float = 0.6, text_col: str = "text",
) -> DataFrame:
    """``docs`` with the licences that each text names or quotes.

    Adds ``n_words``; ``n_phrases``, ``first_word`` and ``last_word``, the number of places where one of ``phrases``
    stands and the first and last of their starts, in words from zero; ``phrase_labels`` and ``labels``, sorted arrays
    of distinct labels, the second with those of quoted notices too; and ``licence_score``, the highest share of a
    labelled notice, or one where a phrase stands.

    Each text looks up the ``index_words`` rarest words of a notice that it holds itself, so a part of a notice is found
    too. It quotes the notice if at least ``min_share`` of them, weighted by rarity, stand at the right distances from
    each other, and all required phrases of the notice stand in the text. Rarity is counted over all rows. Texts without
    the required phrases of any notice are passed over after one look.

    A null text has no words and no labels. Repeated rows stay; columns that have the new names are replaced.
    """
    added = ["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "licence_score"]
    docs = docs.drop(*added)
    rarity = word_rarity(docs.select(licence_words(text_col).alias("words")), notices)
    index = F.array(*map(F.lit, rarity))

    words = docs.withColumn("_words", licence_words(text_col))
    places = F.transform("_words", lambda word, place: F.struct(place.alias("place"), word.alias("word")))
    found = F.filter(places, lambda hit: F.array_contains(index, hit["word"]))
    words = words.withColumn("_spaced", F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" ")))
    text = F.col("_spaced")
    complete = [reduce(and_, [text.contains(f" {phrase} ") for phrase in notice.required], F.lit(True)) for notice in notices]
    read = words.select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"), "_spaced",
        F.when(reduce(or_, complete, F.lit(False)), found).alias("_found"),
    )

    counts, firsts, lasts, named = [], [], [], []
    for phrase, label in phrases.items():
        held = text.contains(f" {phrase} ")
        counts.append(F.when(held, F.regexp_count(text, F.lit(f"(?<= ){phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(held, _spaces(F.substring_index(text, f" {phrase} ", 1))))
        after = _spaces(F.substring_index(text, f" {phrase} ", -1))
        lasts.append(F.when(held, F.col("n_words") - after - len(phrase.split())))
        named.append(F.when(held, F.lit(label)))
    quoted, shares = [], []
    for notice, required in zip(notices, complete):
        share = F.when(F.col("_found").isNotNull() & required, _share_in_place(notice, rarity, index_words, F.col("_found")))
        shares.append(F.when(share >= min_share, share).otherwise(0.0))
        quoted.append(F.when(share >= min_share, F.lit(notice.label)))
    phrase_labels = F.sort_array(F.array_distinct(F.array_compact(F.array(*named))))
    labels = F.sort_array(F.array_distinct(F.array_compact(F.array(*named, *quoted))))
    scanned = read.select(
        *docs.columns, "n_words", sum(counts).cast("long").alias("n_phrases"), F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"), phrase_labels.alias("phrase_labels"), labels.alias("labels"),
        F.greatest(*shares).alias("_share"),
    )
    score = F.when(F.size("phrase_labels") > 0, 1.0).otherwise(F.col("_share"))
    return scanned.withColumn("licence_score", score).drop("_share")
