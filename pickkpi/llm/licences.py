"""Licence notices in documents: a paragraph classifier, confirmed against licence templates.

Training and scoring run in Spark's own machine-learning library and SQL
functions. A paragraph is a line of text, and is judged sentence by sentence.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices and opening sentences of public licences, by family.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation.",
        "Released under the BSD License.",
        "This work is licensed under the 3-Clause BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "SPDX-License-Identifier: LGPL-3.0-only",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
}
UNKNOWN = "unknown"
#: Made-up sentences about licences that grant none of these.
NO_LICENCE = (
    "The city raised the licence fee for street traders this year.",
    "Please keep your driving license with you under all conditions.",
    "All rights reserved. No part of this work may be copied without permission.",
    "Read the terms of use and the privacy notice.",
    "The software is distributed to all offices in version 2.0.",
    "SPDX-License-Identifier: ISC",
    "SPDX-License-Identifier: Zlib",
    "SPDX-License-Identifier: EPL-2.0",
)
#: Longer sentences are also judged in parts of so many words, which overlap by half.
PART_WORDS = 16
BUCKETS = 1 << 14
#: Share of unknown paragraphs that may score above the threshold.
FALSE_ALARMS = 0.0005
#: Share of a sentence's words and word pairs that one template of the family must hold.
CONFIRMED = 0.6
#: Or share of one template's words and word pairs that the sentence must hold, whatever else it says.
STATED = 0.8


def grams(text: Column) -> Column:
    """The distinct lower-case words and word pairs of a paragraph."""
    words = F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    pairs = lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    both = F.transform(F.array(words), lambda w: F.concat(w, F.filter(pairs(w), lambda p: p.isNotNull())))[0]
    return F.array_distinct(both)


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines with a letter of every whole text, numbered from 0."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("paragraph", "line"))
    return lines.where(F.col("line").rlike("\\p{L}"))


def sentences(lines: DataFrame) -> DataFrame:
    """The sentences of every line, as ``line``; ``at`` is the same for those of one line."""
    parts = F.split("line", "(?<=[.!?])\\s+(?=[^\\p{Ll}\\p{N}])")
    single = lines.withColumn("at", F.monotonically_increasing_id()).withColumn("line", F.explode(parts))
    return single.where(F.col("line").rlike("\\p{L}"))


def with_parts(single: DataFrame) -> DataFrame:
    """All sentences, and the parts of long ones."""
    words, half = F.split("line", "\\s+"), PART_WORDS // 2
    begins = F.sequence(F.lit(1), F.greatest(F.size(words) - half, F.lit(1)), F.lit(half))
    windows = F.transform(begins, lambda i: F.array_join(F.slice(words, i, PART_WORDS), " "))
    long = F.size(words) > PART_WORDS
    return single.withColumn("line", F.explode(F.when(long, F.concat(F.array("line"), windows)).otherwise(F.array("line"))))


class LicenceModel:
    """A fitted classifier, its labels, and the probability from which a family is believed."""

    def __init__(self, model: PipelineModel, labels: list[str], threshold: float):
        self.model, self.labels, self.threshold = model, labels, threshold

    def score(self, lines: DataFrame) -> DataFrame:
        """Add the most probable ``licence`` family of every line and its ``probability``."""
        scored = self.model.transform(lines.withColumn("grams", grams(F.col("line"))))
        chances = vector_to_array("probability")
        families = F.array(*[F.struct(chances[i].alias("p"), F.lit(x).alias("family")) for i, x in enumerate(self.labels) if x != UNKNOWN])
        best = scored.withColumn("_best", F.array_max(families))
        return best.select(*lines.columns, "grams", F.col("_best.family").alias("licence"), F.col("_best.p").alias("probability"))


def train(lines: DataFrame) -> LicenceModel:
    """Fit the classifier on the templates and on every ordinary line of the corpus.

    Ordinary lines have none of the words licences are named by. Those of even
    hash teach the unknown class; the threshold is where only ``FALSE_ALARMS``
    of the others would pass.
    """
    spark = lines.sparkSession
    labels = [UNKNOWN, *TEMPLATES]
    known = [(float(labels.index(x)), t, 1.0 / len(texts)) for x, texts in TEMPLATES.items() for t in texts]
    known += [(0.0, t, 0.2) for t in NO_LICENCE]
    ordinary = lines.where(~F.lower("line").rlike("licen[cs]|copyright|permission|redistribut|warrant")).select("line")
    even = F.xxhash64("line") % 2 == 0
    taught, held_out = ordinary.where(even), ordinary.where(~even)
    n_taught, n_held_out = ordinary.agg(F.count_if(even), F.count_if(~even)).first()
    data = spark.createDataFrame(known, "label double, line string, weight double").coalesce(1)
    if n_taught:
        # Equal lines teach as one of their joint weight.
        background = taught.groupBy("line").agg((F.count(F.lit(1)) / n_taught).alias("weight"))
        data = data.unionByName(background.withColumn("label", F.lit(0.0)))
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
        LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-4, elasticNetParam=0.5, maxIter=100),
    ]
    fitted = Pipeline(stages=stages).fit(data.withColumn("grams", grams(F.col("line"))))
    model = LicenceModel(fitted, labels, 0.5)
    # The highest score that may not pass; few lines score above one half at all.
    passing = model.score(held_out).where(F.col("probability") > model.threshold).select("probability")
    limit = passing.orderBy(F.desc("probability")).offset(int(n_held_out * FALSE_ALARMS)).limit(1).first()
    if limit:
        model.threshold = math.nextafter(limit[0], 2.0)
    return model


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line that states a known licence: ``id_col``, paragraph, licence, probability, confirmed_share.

    The classifier names the family of each sentence; it is kept if a template
    of that family also holds most of its words and word pairs, or it most of
    the template's. A line that states several families has a row for each.
    Texts without a notice have no row.
    """
    lines = sentences(paragraphs(docs, id_col, text_col))
    model = train(lines)
    likely = model.score(with_parts(lines)).where(F.col("probability") >= model.threshold)
    share = F.lit(0.0)
    for family, texts in TEMPLATES.items():
        shares = []
        for t in texts:
            common, template = F.size(F.array_intersect("grams", grams(F.lit(t)))), grams(F.lit(t))
            stated = common / F.size(template)
            shares += [common / F.size("grams"), F.when(stated >= STATED, stated).otherwise(0.0)]
        share = F.when(F.col("licence") == family, F.greatest(*shares)).otherwise(share)
    confirmed = likely.withColumn("confirmed_share", share).where(F.col("confirmed_share") >= CONFIRMED)
    best = F.max(F.struct("probability", "confirmed_share")).alias("best")
    by_line = confirmed.groupBy("at", "id", "paragraph", "licence").agg(best)
    return by_line.select(F.col("id").alias(id_col), "paragraph", "licence", "best.probability", "best.confirmed_share")
