"""Licence notices in documents, found with a positional index of rare licence words.

Built from DataFrame operations only. Each notice is looked up by the word of it that is rarest in
the corpus; the word's place in the notice gives the place where the notice would begin, and its
other words must stand at the same distance as in the notice.

Longer texts, such as file headers and licence bodies, are rarely copied word for word. They are
templates: several rare words of one must stand at nearly the distances they have in it, and then
its key phrases must stand there exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.llm.corpus import table
from shopmarts.llm.phrases import phrase_places, with_places, word_counts, words

# Key phrases of the licences, with their labels.
KEY_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Longer notices name a version or variant; each begins with the key phrase of its licence.
NOTICES = {
    "gnu general public license version 2": "gpl-2.0", "gnu general public license version 3": "gpl-3.0",
    "apache license version 2 0": "apache-2.0", "cc by 4 0": "cc-by-4.0", "cc by sa 4 0": "cc-by-sa-4.0", "cc by nc 4 0": "cc-by-nc-4.0",
}

_GNU = """{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by
the Free Software Foundation, either version {2} of the License, or (at your option) any later version."""
_CC = "This work is licensed under a Creative Commons {0} 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/"

# Licence texts with their label and the key phrases that must stand in them.
TEMPLATES = [
    *((_GNU.format("This program", "", v), f"gpl-{v}.0", ["gnu general public license", f"version {v} of the license"]) for v in (2, 3)),
    *((_GNU.format("This library", "Lesser ", v), f"lgpl-{v}", ["gnu lesser general public license", f"version {w} of the license"]) for v, w in (("2.1", "2 1"), ("3.0", "3"))),
    (_GNU.format("This program", "Affero ", 3), "agpl-3.0", ["gnu affero general public license", "version 3 of the license"]),
    ("""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
     You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""", "apache-2.0", ["apache license", "licenses license 2 0"]),
    ("""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
     (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
     publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
     subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
     substantial portions of the Software.""", "mit", ["to any person obtaining a copy", "to deal in the software without restriction"]),
    ("""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions
     are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
     Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
     documentation and/or other materials provided with the distribution.""", "bsd", ["redistribution and use in source and binary forms"]),
    ("""Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
     this software without specific prior written permission.""", "bsd-3-clause", ["endorse or promote products derived from this software"]),
    ("""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
     the above copyright notice and this permission notice appear in all copies.""", "isc", ["with or without fee is hereby granted"]),
    ("""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with
     this file, You can obtain one at https://mozilla.org/MPL/2.0/.""", "mpl-2.0", ["mozilla public license v 2 0"]),
    ("""Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying
     documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software""",
     "bsl-1.0", ["to any person or organization obtaining a copy"]),
    ("""Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
     redistribute it freely, subject to the following restrictions""", "zlib", ["permission is granted to anyone to use this software"]),
    ("""This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell,
     or distribute this software""", "unlicense", ["free and unencumbered software"]),
    *((_CC.format(name), label, [f"creative commons {name.lower().replace('-', ' ')} 4 0"]) for name, label in (
        ("Attribution", "cc-by-4.0"), ("Attribution-ShareAlike", "cc-by-sa-4.0"), ("Attribution-NonCommercial", "cc-by-nc-4.0"))),
]

RARE_WORDS = 8  # of each template, looked up in the documents
ENOUGH_WORDS = 5  # of them, at nearly the right distances
TOLERANCE = 10  # words that may be missing or added between them


def template_places(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Where documents may hold a template: doc_id, text_key, start and the templates' columns.

    ``templates`` has distinct word arrays in ``phrase``. Each word found says where the template would
    begin; enough different words must agree on that within the tolerance. One place can give several rows.
    """
    spread = templates.select("phrase", F.posexplode("phrase").alias("at", "word")).join(F.broadcast(word_counts(documents, templates)), "word", "left")
    rarity = Window.partitionBy("phrase").orderBy(F.coalesce("n", F.lit(0)), "word")
    index = spread.withColumn("rank", F.dense_rank().over(rarity)).where(F.col("rank") <= RARE_WORDS).select("phrase", "word", "at")
    named = templates.withColumn("template", F.xxhash64("phrase"))
    index = index.select(F.xxhash64("phrase").alias("template"), "word", "at")
    hits = (documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode_outer(words("text")).alias("place", "word"))
            .join(F.broadcast(index), "word").select("doc_id", "text_key", "template", "word", (F.col("place") - F.col("at")).alias("start")))
    near = Window.partitionBy("doc_id", "text_key", "template").orderBy("start").rangeBetween(0, TOLERANCE)
    found = hits.withColumn("agreeing", F.size(F.collect_set("word").over(near))).where(F.col("agreeing") >= ENOUGH_WORDS)
    return found.select("doc_id", "text_key", "template", "start").distinct().join(F.broadcast(named), "template").drop("template")


def licenses(documents: DataFrame, key_phrases: dict[str, str] = KEY_PHRASES, notices: dict[str, str] = NOTICES,
             templates: list[tuple[str, str, list[str]]] = TEMPLATES) -> DataFrame:
    """Licences named in each document.

    Returns doc_id, n_words, n_base (places of key phrases), first_word and last_word (the smallest
    and largest start of one, null without any), base_labels, labels (with those of notices and
    templates) and score: 0 without a licence, 0.5 for key phrases alone, 1 with a notice or template.
    Null and empty texts have no words and no licence; every row gives one row.
    """
    spark = documents.sparkSession
    labels = notices | key_phrases
    required = {k for _, _, keys in templates for k in keys}
    rows = [(p.split(), p if p in required else None, labels.get(p), p in key_phrases) for p in sorted(labels.keys() | required)]
    phrases = spark.createDataFrame(rows, "phrase array<string>, key string, label string, base boolean")
    rows = [(re.findall("[0-9a-z]+", text.lower()), label, keys) for text, label, keys in templates]
    texts = spark.createDataFrame(rows, "phrase array<string>, label string, keys array<string>")
    whole = template_places(documents, texts).select("doc_id", "text_key", F.struct("start", F.size("phrase").alias("length"), "label", "keys").alias("template"))
    base = F.col("base")
    found = phrase_places(documents, phrases).unionByName(whole, allowMissingColumns=True).groupBy("doc_id", "text_key").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"), F.collect_set(F.when(~base, F.col("label"))).alias("notices"),
        F.collect_set(F.when(F.col("key").isNotNull(), F.struct("key", "start"))).alias("keys"), F.collect_set("template").alias("templates"))
    inside = lambda place, t: place["start"].between(t["start"] - TOLERANCE, t["start"] + t["length"] + TOLERANCE)
    complete = F.filter("templates", lambda t: F.forall(t["keys"], lambda k: F.exists("keys", lambda place: (place["key"] == k) & inside(place, t))))
    found = found.withColumn("notices", F.array_union("notices", F.transform(complete, lambda t: t["label"])))
    found = found.withColumn("labels", F.array_union("base_labels", "notices")).drop("keys", "templates")
    joined = lambda name: F.concat_ws(",", F.array_sort(name)).alias(name)
    score = F.when(F.size("notices") > 0, 1.0).when(F.size("labels") > 0, 0.5).otherwise(0.0)
    return with_places(documents, found).select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
                                                joined("base_labels"), joined("labels"), score.alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licenses(table(spark, data_dir, "documents"))
