"""Licence notice detection using an exact set containment join between text blocks and templates.

A block matches a template if it contains at least a given fraction of the template's distinct words, in any order, so
reworded and rewrapped notices are detected as well. Only built-in Spark expressions are used.

Words are maximal runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillroll.llm.rows import constant_table, row_key
from tillroll.operators.frames import named_struct
from tillroll.operators.joins import Lookup, lookup_join
from tillroll.runtime.scratch import write_and_reload

CONTAINMENT_THRESHOLD = 0.85

# (label, licence name) pairs. Names are matched as exact word sequences.
LICENSE_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

# (label, template) pairs with the standard wording of public licence notices.
NOTICE_TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_BLOCK_DELIMITERS = {"line": "\n", "paragraph": r"\n\s*\n"}

LicenseTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LicenseTexts = NOTICE_TEMPLATES,
    names: LicenseTexts = LICENSE_NAMES,
    threshold: float = CONTAINMENT_THRESHOLD,
    block: str = "line",
) -> DataFrame:
    """Scan each row for licences, returning ``doc_id``, ``n_words``, ``mentions`` and ``notices``.

    ``mentions`` lists every occurrence of a licence name, with its zero-based ``word`` offset and ``label``. ``notices``
    lists every ``block`` (a zero-based ``line`` or ``paragraph`` index) containing at least ``threshold`` of a template's
    words, with the ``label`` and ``containment`` score; tied templates are all listed. Both arrays are sorted.

    A null or empty text has zero words and empty arrays. Texts are never truncated. Rows with a null or duplicate
    ``doc_id`` are each matched on their own text, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1")
    word_sets = [sorted(set(_tokenize_literal(text))) for _, text in templates]
    vocabulary = sorted(set().union(*word_sets))
    templates_df = constant_table(
        docs.sparkSession,
        [
            (
                template_id,
                label,
                words,
                math.ceil(Fraction(str(threshold)) * len(words)),
            )
            for template_id, ((label, _), words) in enumerate(
                zip(templates, word_sets, strict=True)
            )
        ],
        "template int, label string, wording array<string>, needed int",
    )

    # Words outside the template vocabulary cannot contribute to an overlap, so drop them in the single scan of the text.
    blocks = transform(
        split(coalesce("text", lit("")), _BLOCK_DELIMITERS[block]), _tokenize_column
    )
    filtered_blocks = transform(
        "blocks",
        lambda words: array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        ),
    )
    scanned = write_and_reload(
        docs.select("doc_id", row_key().alias("row_key"), blocks.alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            "doc_id",
            "row_key",
            size("words").cast("long").alias("n_words"),
            _find_mentions(col("words"), names).alias("mentions"),
            filtered_blocks.alias("blocks"),
        ),
        "license-blocks",
    )
    notices = (
        _containment_join(
            scanned.select("row_key", posexplode("blocks").alias("block", "words")),
            templates_df,
        )
        .groupBy("row_key")
        .agg(
            sort_array(collect_set(struct("block", "label", "containment"))).alias(
                "notices"
            )
        )
    )
    return lookup_join(scanned.drop("blocks"), notices, ["row_key"], "left").select(
        "doc_id", "n_words", "mentions", coalesce("notices", array()).alias("notices")
    )


def _containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the blocks that contain at least ``needed`` words of a template, once per shared prefix word.

    Uses prefix filtering, with the words on both sides sorted by ascending block frequency. A matching pair's first
    shared word must leave room for ``needed`` words on both sides; only pairs with such a word are compared.
    """
    # Safe to collect: at most one entry per template word, regardless of corpus size.
    frequencies = (
        blocks.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
        .agg(
            map_from_entries(sort_array(collect_list(struct("word", "count")))).alias(
                "of"
            )
        )
        .first()["of"]
    )
    words_by_frequency = lit(
        sorted(frequencies, key=lambda word: (-frequencies[word], word))
    ).cast("array<string>")

    def to_frequency_ranks(words_col: str) -> Column:
        """Map words to frequency ranks (1 is the most common), rarest first, dropping words absent from the corpus."""
        ranks = transform(
            words_col, lambda word: array_position(words_by_frequency, word)
        )
        return sort_array(array_remove(ranks, 0), asc=False)

    # Template words absent from the corpus would sort first and never match; dropping them shortens the prefix.
    prefix_entries = (
        templates.select(
            "label",
            "needed",
            size("wording").alias("size"),
            to_frequency_ranks("wording").alias("wanted"),
        )
        .select("*", posexplode("wanted").alias("place", "rank"))
        .filter(size("wanted") - col("place") >= col("needed"))
    )
    template = struct("label", "needed", "size", "wanted")
    prefix_index = Lookup(
        prefix_entries.groupBy("rank").agg(collect_list(template).alias("templates")),
        ["rank"],
    )
    min_overlap = templates.agg(F.min("needed")).first()[0] or 1
    probes = (
        blocks.filter(size("words") >= min_overlap)
        .select("row_key", "block", to_frequency_ranks("words").alias("ranks"))
        .select(
            "*",
            posexplode(F.slice("ranks", 1, size("ranks") - min_overlap + 1)).alias(
                "place", "rank"
            ),
        )
    )
    length_filter = size("ranks") >= col("needed")
    positional_filter = size("ranks") - col("place") >= col("needed")
    overlap = size(array_intersect("ranks", "wanted"))
    return (
        prefix_index.join(probes)
        .select("row_key", "block", "ranks", "place", inline("templates"))
        .filter(length_filter & positional_filter & (overlap >= col("needed")))
        .select(
            "row_key", "block", "label", (overlap / col("size")).alias("containment")
        )
    )


def _tokenize_column(text: Column) -> Column:
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _tokenize_literal(text: str) -> list[str]:
    words = re.findall(f"[^{re.escape(_SEPARATORS)}]+", text.encode().lower().decode())
    if not words:
        raise ValueError(
            f"A licence name or template needs at least one word: {text!r}"
        )
    return words


def _find_mentions(words: Column, names: LicenseTexts) -> Column:
    def find_occurrences(label: str, phrase: list[str]) -> Column:
        starts = F.filter(
            sequence(lit(0), size(words) - 1),
            lambda start: F.slice(words, start + 1, len(phrase)) == lit(phrase),
        )
        mentions = transform(
            starts, lambda start: named_struct(word=start.cast("long"), label=label)
        )
        return when(array_contains(words, max(phrase, key=len)), mentions).otherwise(
            array()
        )

    empty_mentions = array().cast("array<struct<word: long, label: string>>")
    return sort_array(
        concat(
            empty_mentions,
            *[
                find_occurrences(label, _tokenize_literal(name))
                for label, name in names
            ],
        )
    )
