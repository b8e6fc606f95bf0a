"""Recognising licences in texts by their sentences, with DataFrame functions alone.

Texts are normalised and searched for the known sentences of licence notices and texts. Those found in
a text, in order, are then matched against rules: a rule is an ordered list of sentences that together
state one licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentences that state licences, as published by their authors or in common use.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-full": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-condition": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-spdx": "SPDX-License-Identifier: Apache-2.0",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-spdx": "SPDX-License-Identifier: MIT",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        ' files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,'
        " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software"
        " is furnished to do so, subject to the following conditions"
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided"
        " that the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
        " in the documentation and/or other materials provided with the distribution"
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission"
    ),
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-spdx": "SPDX-License-Identifier: GPL-3.0-only",
    "gpl-grant-3": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ),
    "gpl-grant-2": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"
    ),
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-nc-full": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-full": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-sa-full": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}

# Each rule: the SPDX identifier of the licence, and the sentences that state it, in order.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-notice-full"]),
    ("Apache-2.0", ["apache-notice-full", "apache-condition", "apache-copy"]),
    ("Apache-2.0", ["apache-spdx"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-spdx"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-only", ["gpl3-spdx"]),
    ("GPL-3.0-or-later", ["gpl-grant-3"]),
    ("GPL-2.0-or-later", ["gpl-grant-2"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-full"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-full"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-full"]),
]

# A sentence ends at a stop, colon or semicolon before white space. Line ends inside running text do not
# end it, but an empty line does, and so does a line end before a capital, a digit or a list mark.
SENTENCE_END = r"(?<=[.;:!?])\s+|\n(?=\s*[\nA-Z0-9*#/-])"
# Stands where a sentence begins, once a text is normalised.
BEGIN = "\x01"
# The start of a text (announced by a zero character) or of a later sentence, with a list mark like "a)".
SENTENCE_BEGIN = rf"(?:\A\x00|{SENTENCE_END})(?:[ \t*#/-]*\(?[0-9A-Za-z]\)[ \t]+)?"


def normalised(wording: str) -> str:
    """Lower case, with one space for anything between letters and digits, and no list number in front."""
    return re.sub("[^a-z0-9]+", " ", re.sub(r"^\s*\(?[0-9a-z][.)]\s+", "", wording.lower())).strip()


def normalised_text(text: Column) -> Column:
    """A text like a known wording, with ``BEGIN`` before each of its sentences."""
    begun = F.regexp_replace(F.concat(F.lit("\x00"), F.translate(text, BEGIN, "_")), SENTENCE_BEGIN, BEGIN)
    return F.regexp_replace(F.lower(begun), f"[^a-z0-9{BEGIN}]+", " ")


def any_of(wordings: list[str]) -> str:
    """A pattern for whole known sentences in a normalised text, the longest first.

    A known sentence may hold stops and colons, and be wrapped before capitals or comment marks. So ends
    of sentences may lie inside it, but it begins and ends with one.
    """
    known = sorted({w for w in wordings if w}, key=lambda w: (-len(w), w))
    return f"{BEGIN} ?(?:{'|'.join(w.replace(' ', f'[ {BEGIN}]+') for w in known)})(?= ?(?:{BEGIN}|\\z))"


def begins_in(part: Column) -> Column:
    """How many sentences begin in a part of a normalised text."""
    return F.length(part) - F.length(F.translate(part, BEGIN, ""))


def find_licences(
    docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES,
    id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Licences stated in each text: one row per place where a rule's sentences follow each other.

    Columns: the document's id, ``licence``, ``first_sentence`` (number from 0 of the sentence where the
    statement begins) and ``n_sentences``. Where several rules begin at one place, the longest wins. Unknown
    sentences between those of a rule, such as copyright lines, do not matter, nor do line ends and
    comment marks inside a sentence.

    Null and empty texts and texts without known sentences give no rows. Equal rows count once, and other
    rows that repeat an id are read on their own. Null ids come back as null. Other columns are left out.
    """
    wordings = {name: normalised(wording) for name, wording in sentences.items()}
    ruled = docs.sparkSession.createDataFrame(
        [(licence, [wordings[name] for name in rule]) for licence, rule in rules], "licence string, rule array<string>"
    )
    known = any_of(list(wordings.values()))
    read = docs.select(docs[id].alias("id"), F.xxhash64(docs[text]).alias("which"), normalised_text(docs[text]).alias("text"))
    # Known sentences, each with the number of sentences that begin in it and between it and the one before.
    hits = F.zip_with(
        F.split("text", known), F.regexp_extract_all("text", F.lit(known), F.lit(0)),
        lambda between, hit: F.struct(
            begins_in(between).alias("between"), begins_in(hit).alias("inside"),
            F.trim(F.regexp_replace(hit, f"[ {BEGIN}]+", " ")).alias("sentence"),
        ),
    )
    found = read.where(F.rlike("text", F.lit(known))).select("id", "which", hits.alias("hits"))
    each = found.groupBy("id", "which").agg(F.first("hits").alias("hits")).select("id", "which", F.posexplode("hits").alias("at", "hit"))
    before = Window.partitionBy("id", "which").orderBy("at")
    after = before.rowsBetween(0, max(len(rule) for _, rule in rules) - 1)
    placed = each.where("hit.sentence is not null").select(
        "id", "which", (F.sum(F.col("hit.between") + F.col("hit.inside")).over(before) - F.col("hit.inside")).alias("place"),
        F.col("hit.sentence").alias("begins"), F.collect_list("hit.sentence").over(after).alias("sequence"),
    )
    # The rules are the fixed list given above, not data.
    stated = placed.join(F.broadcast(ruled.withColumn("begins", F.col("rule")[0])), "begins").where("slice(sequence, 1, size(rule)) = rule")
    return (
        stated.groupBy("id", "which", F.col("place").alias("first_sentence"))
        .agg(F.max(F.struct(F.size("rule").alias("n_sentences"), "licence")).alias("best"))
        .select(F.col("id").alias(id), "best.licence", F.col("first_sentence").cast("long").alias("first_sentence"), F.col("best.n_sentences").cast("long").alias("n_sentences"))
    )
