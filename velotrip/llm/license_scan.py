"""License scan: which licences a document names or quotes.

Licence wordings are indexed by their rarest words: each of a wording's few
words of highest inverse document frequency has a posting with its offset.
A document's words are looked up in that index; postings of one wording that
agree on where it would begin are added up, and the wording is reported
where they carry enough of its weight, its mandatory key phrase stands at
the right place, and the text around it reads nearly the same.  Short
licence names are wordings whose key phrase is all of them.  All of it runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrip.session import stored
from velotrip.llm.word_places import LOOKUP_MAX_ROWS, document_words, lookup_places, rarest_words, word_counts

# Names that state a licence by themselves: words and label.
LICENSE_NAMES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

# Notices by which works are put under a licence: their words, the key phrase
# that must stand in its place, and the label.
LICENSE_WORDINGS = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction",
     "permission is hereby granted free of charge", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge to any person", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
     "license", "apache license version 2 0", "apache-2.0"),
    ("licensed under the apache license version 2 0", "apache license version 2 0", "apache-2.0"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license as published by the free "
     "software foundation either version 2 of the license or at your option any later version",
     "either version 2 of the license", "gpl-2.0"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license as published by the free "
     "software foundation either version 3 of the license or at your option any later version",
     "either version 3 of the license", "gpl-3.0"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license",
     "gnu general public license", "gpl"),
    ("licensed under the gnu general public license version 2", "general public license version 2", "gpl-2.0"),
    ("licensed under the gnu general public license version 3", "general public license version 3", "gpl-3.0"),
    ("under the terms of the gnu lesser general public license", "lesser general public license", "lgpl"),
    ("gnu affero general public license", "affero general public license", "agpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "source and binary forms with or without modification", "bsd"),
    ("subject to the terms of the mozilla public license v 2 0", "mozilla public license", "mpl"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "permission to use copy modify", "isc"),
    ("this is free and unencumbered software released into the public domain",
     "free and unencumbered software", "unlicense"),
    ("licensed under cc by 4 0", "cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0", "cc-by"),
    ("licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike 4 0", "cc-by-sa"),
    ("licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial 4 0", "cc-by-nc"),
)


def license_wordings(spark: SparkSession, names=LICENSE_NAMES, wordings=LICENSE_WORDINGS) -> DataFrame:
    """``phrase_id``, ``phrase``, ``key_phrase``, ``key_offset``, ``label``, ``is_name``."""
    rows = []
    for words, key, label, is_name in [(w, w, x, True) for w, x in names] + [(*x, False) for x in wordings]:
        phrase, needed = words.split(), key.split()
        offset = next(i for i in range(len(phrase)) if phrase[i : i + len(needed)] == needed)
        rows.append((len(rows), phrase, needed, offset, label, is_name))
    return spark.createDataFrame(
        rows,
        "phrase_id int, phrase array<string>, key_phrase array<string>, key_offset int, label string, is_name boolean",
    )


def scan_licenses(
    docs: DataFrame,
    wordings: DataFrame | None = None,
    rare_words: int = 4,
    min_score: float = 0.6,
    min_agreement: float = 0.8,
    max_rows: int = LOOKUP_MAX_ROWS,
) -> DataFrame:
    """Licences of each document of ``docs`` (``doc_id``, ``text``).

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_base``
    (places where a licence name stands), ``first_word`` and ``last_word``
    (their smallest and largest start, null without one), ``base_labels`` and
    ``labels`` (distinct, sorted, joined by commas; the latter with those
    that wordings add) and ``score``: the largest share of a reported
    wording's rare-word weight found in place, 1 for a name, 0 for nothing.
    A wording needs ``min_score`` of that weight, its whole key phrase, and no
    more edits than leave ``min_agreement`` of its letters.  ``wordings`` (see
    ``license_wordings``) may as well hold whole licence texts.

    A null or empty text has no words and no licence.  Other columns are
    ignored.  Rows that share a ``doc_id`` share their findings.
    """
    wordings = license_wordings(docs.sparkSession) if wordings is None else wordings
    n_docs = docs.count()
    counts = stored(word_counts(docs, wordings.select(F.explode("phrase").alias("word")), max_rows), "license-words")
    weighted = rarest_words(wordings.select("phrase_id", "phrase"), counts, rare_words).withColumn(
        "weight", F.log1p(F.lit(float(n_docs)) / (F.col("occurrences") + 1))
    )
    totals = weighted.groupBy("phrase_id").agg(F.sum("weight").alias("total"))
    lookup = (
        weighted.where(F.col("occurrences") > 0)
        .join(totals, "phrase_id")
        .join(wordings.drop("phrase"), "phrase_id")
        .select("word", "offset", "phrase", "phrase_id", "label", "is_name", "key_phrase", "key_offset",
                (F.col("weight") / F.col("total")).alias("share"))
    )
    key_stands = (
        F.slice(F.col("words"), F.col("start") + F.col("key_offset") + 1, F.size("key_phrase")) == F.col("key_phrase")
    )
    # Letter by letter, and only where the key phrase stands.  Functions that
    # call back for each word would copy a document's words for every posting.
    written = F.array_join(F.slice(F.col("words"), F.col("start") + 1, F.size("phrase")), " ")
    wording = F.array_join("phrase", " ")
    agrees = key_stands & (F.levenshtein(written, wording) <= F.lit(1 - min_agreement) * F.char_length(wording))
    found = (
        lookup_places(docs, stored(lookup, "license-postings"), agrees, max_rows)
        .select("doc_id", "start", "phrase_id", "label", "is_name", "word", "share")
        .distinct()
        .groupBy("doc_id", "start", "phrase_id", "label", "is_name")
        .agg(F.least(F.sum("share"), F.lit(1.0)).alias("score"))
        .withColumn("score", F.when(F.col("is_name"), 1.0).otherwise(F.col("score")))
        .where(F.col("score") >= min_score)
    )
    name_start = F.when(F.col("is_name"), F.col("start"))
    per_doc = found.groupBy("doc_id").agg(
        F.count(name_start).alias("n_base"),
        F.min(name_start).cast("long").alias("first_word"),
        F.max(name_start).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("is_name"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    return (
        document_words(docs)
        .select("doc_id", F.size("words").cast("long").alias("n_words"))
        .join(per_doc, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            "first_word",
            "last_word",
            F.coalesce("base_labels", F.lit("")).alias("base_labels"),
            F.coalesce("labels", F.lit("")).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
