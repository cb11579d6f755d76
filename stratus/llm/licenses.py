"""Licence notices in documents.

Texts are cut into stretches: sentences, whatever lines they are wrapped over,
that end with their paragraph at the latest. Every stretch that speaks of a
licence or permission is classified by a logistic regression over its words and
word pairs. The classifier is trained on notice templates, alone and amid
other text, against what surrounds notices in all such stretches and notices of
further licences, which form the class of unknown text; how sure it must be is
read off the same surroundings. A predicted family only counts when the stretch also
matches one of that family's templates, in the terms that set the family apart
as well.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import read_corpus_table

UNKNOWN = "unknown"
# Usual wordings of each family's notices.
TEMPLATES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation."],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Licensed under the BSD 3-Clause License.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "creative-commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "epl": ["Licensed under the Eclipse Public License, version 2.0.",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "Released under the GNU GPL, version 2 or later.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation."],
    "isc": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License, version 2.0."],
    "zlib": ["Released under the Zlib License.",
             "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely."],
}
# Notices of further licences and sentences about licences: unknown text to the classifier.
OTHERS = ["Licensed under the Boost Software License, Version 1.0.", "Released under the Artistic License 2.0.",
          "Licensed under the Universal Permissive License.", "Use of this software requires a commercial license.",
          "No part of this work may be copied without written permission.", "You need a license to drive a car.",
          "See the License for the specific language governing permissions and limitations under the License."]
# A word that every notice has.
NOTICE = r"(?i)\b(?:licen[sc]|permi|redistribut|GPL\b|terms of)"
# Where stretches end: at a line without letters and digits, or after a sentence ("v. 2.0" goes on).
ENDS = r"\n[^\p{L}\p{N}\n]*+\n|(?<=[.!?])\s++(?!\d)"
# Longer stretches are judged in windows of twice so many words, which overlap by half.
STEP = 30
FEATURES = 1 << 14
SHARED_TERMS = 0.6
OWN_TERMS = 0.5


def words(text: Column) -> Column:
    """The lower-case words of a text."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_pairs(found: Column) -> Column:
    """Words and their pairs of adjacent words."""
    return F.concat(found, F.transform(found, lambda w, i: F.concat_ws(" ", w, F.get(found, i + 1))))


def terms(text: Column) -> Column:
    # The array of one element keeps Spark from cutting the words again for each use.
    return F.transform(F.array(words(text)), with_pairs)[0]


def windows(text: Column) -> Column:
    """The terms of every window of a stretch; one window for most."""
    return F.flatten(F.transform(F.array(words(text)), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - 1 - STEP, F.lit(0)), F.lit(STEP)),
        lambda start: with_pairs(F.slice(w, start + 1, 2 * STEP)))))


def candidates(docs: DataFrame) -> DataFrame:
    """Every window of every stretch that has a word of notices: ``doc_id``,
    the number of the ``stretch`` in its text (from 0) and ``terms``."""
    cut = F.transform(F.split("text", ENDS), lambda s, i: F.struct(i.alias("stretch"), s.alias("said")))
    cut = F.filter(cut, lambda s: s["said"].rlike(NOTICE))
    each = F.flatten(F.transform(cut, lambda s: F.transform(
        windows(s["said"]), lambda t: F.struct(s["stretch"].alias("stretch"), t.alias("terms")))))
    # The outer form keeps Spark from adding a filter that would cut the texts twice.
    return docs.where(F.col("text").rlike(NOTICE)).select("doc_id", F.inline_outer(each)).where("terms is not null")


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(family, text) for family, wordings in {**TEMPLATES, UNKNOWN: OTHERS}.items() for text in wordings]
    return spark.createDataFrame(rows, "family string, template string")


def _wanted(spark: SparkSession) -> DataFrame:
    """Per template its distinct terms (``wanted``) and those that no other
    family has (``own``)."""
    rows = [(r["family"], set(r["terms"])) for r in _templates(spark).select("family", terms(F.col("template")).alias("terms")).collect()]
    families = defaultdict(set)
    for family, held in rows:
        for term in held:
            families[term].add(family)
    return spark.createDataFrame([(family, sorted(held), sorted(t for t in held if len(families[t]) == 1))
                                  for family, held in rows if family != UNKNOWN],
                                 "family string, wanted array<string>, own array<string>")


def _hashed(df: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(df)


def surroundings(found: DataFrame) -> DataFrame:
    """The terms (``around``) of every window of ``candidates`` that no wording has, and a hash (``turn``)."""
    known = sorted({t for r in _templates(found.sparkSession).select(terms(F.col("template")).alias("terms")).collect() for t in r["terms"]})
    return found.select(F.array_except("terms", F.array(*map(F.lit, known))).alias("around"),
                        F.xxhash64("doc_id", "stretch", "terms").alias("turn"))


def train_classifier(found: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the least probability at which a family counts.

    It learns from all ``candidates``: what surrounds the terms of notices there
    stands for unknown text. Half of it trains, alone and with a template amid it, and
    the other half sets the probability that such text hardly ever reaches.
    """
    labels = [UNKNOWN, *sorted(TEMPLATES)]
    number = F.array_position(F.array(*map(F.lit, labels)), F.col("family")).cast("double") - 1
    templates = _templates(found.sparkSession).select(number.alias("label"), terms(F.col("template")).alias("terms"))
    wordings = F.array(*(F.struct(F.lit(float(r["label"])).alias("label"), F.array(*map(F.lit, r["terms"])).alias("terms"))
                         for r in templates.collect()))
    text = surroundings(found).persist()
    amid = F.get(wordings, F.pmod(F.xxhash64("turn"), F.size(wordings)).cast("int"))
    rows = F.array(F.struct(F.lit(0.0).alias("label"), F.col("around").alias("terms")),
                   F.struct(amid["label"].alias("label"), F.concat("around", amid["terms"]).alias("terms")))
    training = (templates.withColumn("weight", F.lit(50.0))
                .unionByName(text.where("turn % 2 = 0").select(F.inline(rows)).withColumn("weight", F.lit(1.0))))
    training = _hashed(training).select("label", "weight", "features").persist()
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=30, weightCol="weight").fit(training)
    training.unpersist()
    other = model.transform(_hashed(text.where("turn % 2 != 0").withColumnRenamed("around", "terms"))).select(
        F.array_max(F.slice(vector_to_array("probability"), 2, len(labels) - 1)).alias("p"))
    # Rounded up, so that few distinct values are counted however long the corpus is.
    reached = other.agg(F.percentile(F.ceil(F.col("p") * 10_000) / 10_000, F.lit(0.999))).first()[0]
    text.unpersist()
    return model, max(0.5, reached or 0.0)


def find_notices(docs: DataFrame) -> DataFrame:
    """Licence notices: ``doc_id``, ``stretch`` (its number in the text),
    ``family``, ``probability`` and ``shared``, the part of the template's terms
    that the stretch holds.

    Null and empty texts have none. Rows with the same ``doc_id`` count as one
    document: a notice at the same place in several of them is found once.
    """
    found = candidates(docs)
    model, least = train_classifier(found)
    labels = [UNKNOWN, *sorted(TEMPLATES)]
    # Only the probabilities, made once a window: as rows of their own, no later filter makes them again.
    model = model.setRawPredictionCol("").setPredictionCol("")
    each = F.struct(vector_to_array("probability").alias("each"))
    scored = (model.transform(_hashed(found)).select("doc_id", "stretch", "terms", F.inline_outer(F.array(each)))
              .withColumn("probability", F.array_max("each"))
              .withColumn("family", F.get(F.array(*map(F.lit, labels)), F.array_position("each", F.col("probability")).cast("int") - 1))
              .where((F.col("family") != UNKNOWN) & (F.col("probability") >= least)))
    held = lambda wanted: F.size(F.array_intersect("terms", wanted)) / F.size(wanted)
    # A few wordings, fixed in this module: safe to send to every task.
    return (scored.join(F.broadcast(_wanted(docs.sparkSession)), "family").withColumn("shared", held("wanted"))
            .where((F.col("shared") >= SHARED_TERMS) & (held("own") >= OWN_TERMS))
            .groupBy("doc_id", "stretch", "family").agg(F.max("probability").alias("probability"), F.max("shared").alias("shared")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licence families of its notices and their number."""
    docs = read_corpus_table(spark, data_dir, "documents")
    found = find_notices(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("family")).alias("families"), F.count("*").alias("n_notices"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce(F.array_join("families", ","), F.lit("")).alias("families"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"))
