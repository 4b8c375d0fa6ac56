"""Find licence notices in texts with a positional index of rare licence words.

The words of known notices form a small vocabulary.  Counting in how many documents
each of them occurs gives its weight (IDF) over the whole corpus.  A notice comes into
question for a text that has the rarest words of the notice's key phrase.  Each of
their places, less the word's place in the notice, says where the notice would start.
Starts on which these words agree are candidates, and a candidate counts if the whole
key phrase stands exactly where it should.  Everything is an expression over one row:
no join, no shuffle of texts.

Fixed phrases are reported on their own, with all their places.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.sources.tables import table_path

#: What stands between words: all ASCII characters but digits and small letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that state a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Notice:
    """A licence notice as words, with the phrase that must stand in it."""

    label: str
    text: str
    key: str


#: The header that the GNU licences ask for in every source file; it names the version after the publisher.
_GNU_KEY = "gnu {}general public license as published by the free software foundation either version {}"
_GNU_HEADER = f"free software you can redistribute it and or modify it under the terms of the {_GNU_KEY} of the license or at your option any later version"

#: Opening or central sentences of common licences, as their stewards publish them.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "granted free of charge to any person obtaining a copy"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("gpl-2", "under the terms of the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", _GNU_HEADER.format("", 2), _GNU_KEY.format("", 2)),
    Notice("gpl-3", _GNU_HEADER.format("", 3), _GNU_KEY.format("", 3)),
    Notice("agpl-3", _GNU_HEADER.format("affero ", 3), _GNU_KEY.format("affero ", 3)),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license version 3"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)

AGREEING_WORDS = 2


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _words(docs: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    # A gap at either end of a text leaves an empty word, which is none.
    words = F.array_remove(F.split(text, GAP), "")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))


def licence_word_weights(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """The IDF of every word of the notices over all documents."""
    vocabulary = sorted({w for n in notices for w in n.text.split()})
    found = _words(docs).select(F.explode(F.array_append(F.array_intersect("words", _strings(vocabulary)), "")).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    total = counts.pop("", 0)
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) + 1e-6 for w in vocabulary}


def _places(phrase: list[str]) -> Column:
    """All places where the words of a phrase stand consecutively; none as an empty array."""
    words, rarest = F.col("words"), max(phrase, key=len)
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - len(phrase)),
        lambda i: F.slice(words, i + 1, len(phrase)) == _strings(phrase),
    )
    present = F.array_contains(words, rarest) & (F.size(words) >= len(phrase))
    return F.when(present, starts).otherwise(F.array().cast("array<int>"))


def _notice_score(notice: Notice, weights: dict[str, float]) -> Column:
    """The share of a notice's word weight found at its best verified start, else null."""
    words, text, key = F.col("words"), notice.text.split(), notice.key.split()
    key_at = next(i for i in range(len(text)) if text[i : i + len(key)] == key)
    # The key phrase must stand there anyway, so its rarest words miss no notice, not even a shortened one.
    rare = sorted(set(key), key=lambda w: (-weights[w], w))[:AGREEING_WORDS]

    def starts(word: str) -> Column:
        """Starts of the notice that this word's places imply, for each place it has in the notice."""
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i) == word)
        offsets = F.array(*(F.lit(i) for i, w in enumerate(text) if w == word))
        return F.flatten(F.transform(places, lambda p: F.transform(offsets, lambda o: p - o)))

    agreed = reduce(F.array_intersect, map(starts, rare))
    verified = F.filter(agreed, lambda a: F.slice(words, F.greatest(a + key_at + 1, F.lit(1)), len(key)) == _strings(key))
    total = sum(weights[w] for w in text)

    def coverage(start: Column) -> Column:
        parts = [
            F.when((start + i >= 0) & (F.get(words, F.greatest(start + i, F.lit(0))) == w), weights[w] / total).otherwise(0.0)
            for i, w in enumerate(text)
        ]
        return reduce(Column.__add__, parts)

    looked_up = reduce(Column.__and__, (F.array_contains("licence_words", w) for w in rare))
    return F.when(looked_up, F.array_max(F.transform(verified, coverage)))


def scan_licences(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence phrases and notices of every whole text, one row per input row.

    ``n_base`` counts all places of the fixed phrases, ``first_word`` and ``last_word``
    are the smallest and largest of them (null without any).  ``labels`` adds the
    notices found.  ``score`` is 1 for a fixed phrase, else the best notice's share of
    found word weight, else 0.  A null or empty text has no words and no labels;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    weights = licence_word_weights(docs, notices)
    found = _words(docs).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.struct(*(_places(p.split()).alias(f"p{i}") for i, p in enumerate(phrases))).alias("places"),
        "words",
        F.array_intersect(_strings(sorted(weights)), F.col("words")).alias("licence_words"),
    )
    found = found.select(
        "doc_id",
        "n_words",
        F.concat(*(F.col(f"places.p{i}") for i in range(len(phrases)))).alias("at"),
        F.array_compact(F.array(*(F.when(F.size(f"places.p{i}") > 0, label) for i, label in enumerate(phrases.values())))).alias("base"),
        F.array_compact(
            F.array(*(F.struct(_notice_score(n, weights).alias("score"), F.lit(n.label).alias("label")) for n in notices))
        ).alias("notices"),
    ).withColumn("notices", F.filter("notices", lambda n: n["score"].isNotNull()))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("at").cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.col("notices.label"))).alias("labels"),
        F.when(F.size("at") > 0, 1.0)
        .otherwise(F.least(F.coalesce(F.array_max(F.col("notices.score")), F.lit(0.0)), F.lit(1.0)))
        .alias("score"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for licence phrases and notices."""
    return scan_licences(spark.read.parquet(table_path(data_dir, "documents")))
