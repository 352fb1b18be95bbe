"""Find licenses in texts: by their names, and by notices that hold most of a template's words.

The second part is an exact set-similarity join of text blocks with license
templates. Blocks are lines, and all runs of consecutive words a little longer
than the template, as notices are mostly wrapped over several lines. A block matches a template if it holds at least four fifths
of its distinct words. The template's words are put in order of how many
documents hold them, rarest first. A matching block must hold one of the first
fifth (its prefix), needs enough words at all (length), and enough of the
template's words from the first one found on (position). Only blocks that pass
are compared in full.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import table_path

#: Names of licenses by label, in words.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Sentences of the licenses, or of the notices that they ask for, by label.
TEMPLATES = [
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc", "licensed under cc by 4 0"),
    ("cc", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
#: Words without which a text has no license of that label, however much of a notice it shares with others.
OWN_WORDS = {"agpl": "affero", "lgpl": "lesser"}
#: Share of a template's distinct words that a block must hold, in percent.
CONTAINED = 80
#: Length of a run of words, in percent of the template's: leaves room for marks and names put in between.
RUN_LENGTH = 125

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MARK = "\x01"


def words_in(text: Column) -> Column:
    """Words of a lower-case text; a first or last one can be empty."""
    return F.split(text, GAP)


def word_count(text: Column) -> Column:
    """Number of words of a lower-case text."""
    words = words_in(text)
    return F.size(words) - (F.element_at(words, 1) == "").cast("int") - ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")


def by_rarity(low: DataFrame, templates: list[tuple[str, str]]) -> list[tuple[str, list[str]]]:
    """Each template's distinct words, those in the fewest documents first."""
    known = sorted({word for _, template in templates for word in template.split()})
    held = F.array_intersect(words_in(F.col("low")), F.array(*[F.lit(w) for w in known]))
    # At most one row for each word of the templates.
    counts = dict(map(tuple, low.select(F.explode(held).alias("word")).groupBy("word").count().collect()))
    return [(label, sorted(set(template.split()), key=lambda w: (counts.get(w, 0), w))) for label, template in templates]


def needed(words: list[str]) -> int:
    """How many of a template's distinct words a block must hold."""
    return -(-CONTAINED * len(words) // 100)


def word_runs(text_words: Column, words: list[str], length: int) -> Column:
    """All runs of so many consecutive words that start with one of the template's; none if the text lacks too many of them."""
    every = F.array(*[F.lit(w) for w in words])
    starts = F.filter(F.sequence(F.lit(1), F.size(text_words)), lambda i: F.array_contains(every, F.element_at(text_words, i)))
    runs = F.transform(starts, lambda i: F.slice(text_words, i, length))
    return F.when(F.size(F.array_intersect(every, text_words)) >= needed(words), runs).otherwise(F.array().cast("array<array<string>>"))


def containment(blocks: Column, words: list[str]) -> Column:
    """The largest share of the template's words in one of the blocks, if large enough, else 0."""
    need = needed(words)
    prefix = F.array(*[F.lit(w) for w in words[: len(words) - need + 1]])
    every = F.array(*[F.lit(w) for w in words])

    def share(block: Column) -> Column:
        first = F.array_position(every, F.element_at(F.array_intersect(prefix, block), 1))
        enough = F.arrays_overlap(block, prefix) & (F.size(block) >= need) & (len(words) - first + 1 >= need)
        held = F.size(F.array_intersect(every, block))
        return F.when(enough, F.when(held >= need, held / len(words))).otherwise(F.lit(0.0))

    return F.coalesce(F.array_max(F.transform(blocks, share)), F.lit(0.0))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License names and notices in every text.

    Returns doc_id, n_words, n_base (places where a license's name stands),
    first_word and last_word (the first and last of them, counted in words from
    0; else null), base_labels, labels (with those of notices) and score: 1
    where a name stands, else the largest share of a template found, or 0.
    Null and empty texts have no words; repeated rows each give a row. Labels
    name a family of licenses: all of Creative Commons are ``cc``, and what holds
    for the GPL's notice also holds for those of the LGPL and AGPL.
    """
    low = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.translate(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), MARK, " ").alias("low")
    )
    ordered = by_rarity(low, templates)
    lengths = [-(-RUN_LENGTH * len(template.split()) // 100) for _, template in templates]
    phrase = "(?<![0-9a-z\\x{80}-\\x{10FFFF}])(" + "|".join(p.replace(" ", GAP) for p in PHRASES.values()) + ")(?![0-9a-z\\x{80}-\\x{10FFFF}])"
    rare = F.array(*[F.lit(w) for w in sorted({w for _, words in ordered for w in words[: len(words) + -(-CONTAINED * len(words) // -100) + 1]})])
    words = low.withColumn("words", words_in(F.col("low")))
    parts = F.when(F.contains("low", F.lit("license")), F.split(F.regexp_replace("low", phrase, f"{MARK}$1"), MARK))
    edges = (F.element_at("words", 1) == "").cast("int") + ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    marked = words.select(
        "doc_id",
        (F.size("words") - edges).cast("long").alias("n_words"),
        F.coalesce(parts, F.array(F.lit(""))).alias("parts"),
        F.when(F.arrays_overlap("words", rare), F.transform(F.split("low", "\n"), words_in)).alias("lines"),
        F.when(F.arrays_overlap("words", rare), F.col("words")).alias("words"),
    )
    named = F.size("parts") > 1

    def stands(name: str) -> Column:
        return F.exists(F.slice("parts", 2, F.size("parts")), lambda part: F.startswith(part, F.lit(name.split()[0])))

    def found(label: str, own: list[str], length: int) -> Column:
        must = OWN_WORDS.get(label)
        blocks = F.concat("lines", word_runs(F.col("words"), own, length))
        if must:
            blocks = F.filter(blocks, lambda block: F.array_contains(block, must))
        return F.when(F.col("lines").isNotNull(), containment(blocks, own)).otherwise(F.lit(0.0))

    shares = marked.select(
        "*",
        *[found(label, own, length).alias(f"share_{i}") for i, ((label, own), length) in enumerate(zip(ordered, lengths))],
        F.array_compact(F.array(*[F.when(stands(name), F.lit(label)) for label, name in PHRASES.items()])).alias("names"),
    )
    notices = F.array_compact(F.array(*[F.when(F.col(f"share_{i}") > 0, F.lit(label)) for i, (label, _) in enumerate(ordered)]))
    return shares.select(
        "doc_id",
        "n_words",
        (F.size("parts") - 1).cast("long").alias("n_base"),
        F.when(named, word_count(F.element_at("parts", 1))).cast("long").alias("first_word"),
        F.when(named, F.col("n_words") - word_count(F.element_at("parts", -1))).cast("long").alias("last_word"),
        F.array_join(F.array_sort("names"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("names", notices)), ",").alias("labels"),
        F.when(named, F.lit(1.0)).otherwise(F.greatest(*[F.col(f"share_{i}") for i in range(len(ordered))])).alias("score"),
    )


def licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses in all ``documents``."""
    return find_licenses(spark.read.parquet(table_path(tables, "documents")))
