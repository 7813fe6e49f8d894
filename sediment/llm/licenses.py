"""Licence notices in documents, on one line or wrapped over several.

Passages that end with the name or the opening words of a licence are sorted by
a multinomial logistic regression on hashed word n-grams into licence families
or ``unknown``: "released under the MIT License" is a notice, "a book about the
MIT License" is not.  A prediction counts only if its probability passes the
calibrated threshold and the passage ends with a template of that same family.
All of it runs as DataFrame operations in the JVM, and the work grows in
proportion to the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Names of common licences.  Case, punctuation and line ends between words do not count.
NAMES = {
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0",
                   "Apache 2.0 License", "Apache-2.0", "Apache License"),
    "mit": ("MIT License", "License: MIT", "License-Identifier: MIT", "licensed under MIT"),
    "isc": ("ISC License", "License: ISC", "License-Identifier: ISC"),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD 2-Clause License", "BSD 3-Clause License",
            "2-Clause BSD License", "3-Clause BSD License", "New BSD License", "Simplified BSD License"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0",
            "GNU General Public License as published by the Free Software Foundation"),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL",
             "LGPL", "LGPLv2", "LGPLv3", "LGPL-2.1", "LGPL-3.0",
             "GNU Lesser General Public License as published by the Free Software Foundation"),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3", "AGPL-3.0",
             "GNU Affero General Public License as published by the Free Software Foundation"),
    "mpl": ("Mozilla Public License", "MPL-2.0", "MPL 1.1"),
    "epl": ("Eclipse Public License", "EPL-2.0", "EPL-1.0"),
    "cc-by": ("CC BY", "Creative Commons Attribution"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-Share Alike"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-No Derivatives",
                 "Creative Commons Attribution-No Derivs"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-Non Commercial"),
    "cc-by-nc-sa": ("CC BY-NC-SA", "Creative Commons Attribution-Non Commercial-Share Alike"),
    "cc-by-nc-nd": ("CC BY-NC-ND", "Creative Commons Attribution-Non Commercial-No Derivatives",
                    "Creative Commons Attribution-Non Commercial-No Derivs"),
    "public-domain": ("CC0", "CC0 1.0 Universal", "Unlicense"),
}
# Opening words of licence texts and dedications, which are notices wherever they stand.
TEXTS = {
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy",),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose",
            "Permission to use, copy, modify, and distribute this software for any purpose"),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification",),
    "public-domain": ("dedicated to the public domain", "released into the public domain",
                      "placed in the public domain"),
}
# Words before a licence's name that put a work under it.
GRANTS = (
    "", "licensed under the", "released under the", "this work is licensed under a", "licensed under",
    "distributed under the terms of the", "made available under the", "subject to the terms of the",
    "modify it under the terms of the", "this project is under the", "published under a",
    "dual licensed under the", "covered by the", "provided under", "use is governed by the",
    "available under the", "shared under", "or the", "and the", "spdx license identifier", "license",
    "the code is under the", "content is available under", "this file is part of x under the",
)
# Words before a licence's name that only speak of it.
MENTIONS = (
    "see the", "received a copy of the", "compatible with the", "unlike the", "the text of the",
    "the history of the", "differs from the", "instead of the", "a book about the", "debate over the",
    "questions about the", "violations of the", "a summary of the", "compared with the",
    "an article about the", "the authors of the", "critics of the", "he explained the",
    "a lecture on the", "the popularity of the", "what is the", "they discussed the",
    "a copy of the", "read about the",
)
_WORD, _OTHER = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}\n]"
# A licence text within this many lines below its title belongs to that title.
_TITLE_LINES = 6


def squashed(text: str) -> str:
    """Lower-cased letters and digits, with one spelling of "license"."""
    return re.sub(r"[\W_]+", "", text.lower()).replace("licence", "license")


def _templates() -> list[tuple[str, str]]:
    """All (template, family) pairs, the longest first."""
    pairs = [(text, family) for table in (NAMES, TEXTS) for family, texts in table.items() for text in texts]
    return sorted(pairs, key=lambda pair: -len(squashed(pair[0])))


def template_pattern() -> str:
    """Regular expression for any template as whole words, the longest that fits.

    Between two words may stand a few other characters and one line end, but no
    blank line.
    """
    gap = rf"{_OTHER}{{0,9}}+(?:\n{_OTHER}{{0,9}}+)?"
    choices = (gap.join(re.findall(r"[^\W_]+", text)) for text, _ in _templates())
    either = "|".join(choices).replace("License", "Licen[cs]e").replace("license", "licen[cs]e")
    return rf"(?<!{_WORD})(?i:{either})(?!{_WORD})"


def _lowered(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def ngrams(text: Column) -> Column:
    """All lower-cased words and all pairs of neighbouring words."""
    words = F.filter(F.split(_lowered(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def template_family(passage: Column) -> Column:
    """Family of the longest template that a passage ends with."""
    plain = F.regexp_replace(_lowered(passage), r"[^\p{L}\p{N}]+", "")
    return F.coalesce(*[F.when(plain.endswith(squashed(text)), family) for text, family in _templates()])


def is_text(passage: Column) -> Column:
    """Whether a passage ends with the opening words of a licence text."""
    plain = F.regexp_replace(_lowered(passage), r"[^\p{L}\p{N}]+", "")
    return reduce(Column.__or__, [plain.endswith(squashed(t)) for texts in TEXTS.values() for t in texts])


def passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             words_before: int = 5) -> DataFrame:
    """Every place where a template stands: document id, number of its first
    line (from 0), the ``passage`` (the template with up to ``words_before``
    words before it on its line), and its whole lines as ``notice``.

    A title that stands just above the text of its licence is left out.
    """
    template = template_pattern()
    lines = rf"(?md)^[^\n]*?{template}[^\n]*"
    passage = rf"(?<!{_WORD})(?:{_WORD}++{_OTHER}{{1,9}}+){{0,{words_before}}}?{template}"

    def line_ends(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))

    named = documents.where(F.col(text_col).rlike(template)) \
        .select(F.col(id_col), F.col(text_col), F.monotonically_increasing_id().alias("source"))
    found = F.arrays_zip(
        F.regexp_extract_all(text_col, F.lit(lines), F.lit(0)).alias("notice"),
        F.transform(F.split(text_col, lines), line_ends).alias("skipped"))
    held = named.select(id_col, "source", F.posexplode(found).alias("place", "found")) \
        .where(F.col("found.notice").isNotNull())
    before = Window.partitionBy("source").orderBy("place")
    placed = held.select(id_col, "source", "place", "found.*").withColumn(
        "paragraph", F.sum(F.col("skipped") + line_ends(F.col("notice"))).over(before) - line_ends(F.col("notice")))
    single = placed.select(id_col, "source", "place", "paragraph", "notice", F.posexplode(
        F.regexp_extract_all("notice", F.lit(passage), F.lit(0))).alias("turn", "passage")) \
        .withColumn("template", template_family(F.col("passage"))).withColumn("is_text", is_text(F.col("passage")))
    after = Window.partitionBy("source").orderBy("place", "turn")
    title = (~F.col("is_text") & F.lead("is_text").over(after) & (F.lead("template").over(after) == F.col("template"))
             & (F.lead("paragraph").over(after) - F.col("paragraph") <= _TITLE_LINES))
    return single.withColumn("title", F.coalesce(title, F.lit(False))).where(~F.col("title")) \
        .select(id_col, "paragraph", "passage", "template", "notice")


@dataclass(frozen=True)
class LicenseModel:
    """The fitted pipeline, its families by class number, and the threshold."""

    pipeline: PipelineModel
    families: tuple[str, ...]
    threshold: float

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """Adds the likeliest ``family`` of every ``passage`` and its probability."""
        chances = vector_to_array("probability")
        best = F.array_max(chances)
        return self.pipeline.transform(rows.withColumn("terms", ngrams(F.col("passage")))) \
            .withColumn("confidence", best).withColumn(
                "family", F.element_at(F.array(*map(F.lit, self.families)),
                                       F.array_position(chances, best).cast("int"))) \
            .drop("terms", "counts", "rawPrediction", "probability", "prediction")


def _spellings(name: str) -> set[str]:
    """A name as it is given and with "Non Commercial" and its like in one word."""
    return {name, re.sub(r"(Non|No|Share) (?=[A-Z])", r"\1", name)}


def _examples(held_out: bool) -> list[tuple[float, str]]:
    """Class number and passage: every template after every phrase.  Each fourth
    phrase is held out."""
    families = (UNKNOWN, *NAMES)
    rows = [(float(families.index(family)), text) for family, texts in TEXTS.items()
            for text in texts for _ in GRANTS]
    for phrases, granted in ((GRANTS, True), (MENTIONS, False)):
        chosen = [phrase for k, phrase in enumerate(phrases) if (k % 4 == 3) == held_out]
        rows += [(float(families.index(family)) if granted else 0.0, f"{phrase} {spelling}")
                 for family, names in NAMES.items() for name in names
                 for spelling in sorted(_spellings(name)) for phrase in chosen]
    return rows


def fit(spark: SparkSession, false_alarms: float = 0.05, slots: int = 1 << 14) -> LicenseModel:
    """Train on the templates after phrases that grant or only mention a licence.

    The threshold is calibrated on phrases kept out of training: at most
    ``false_alarms`` of the mere mentions may reach it with a licence family.
    """
    shape = "label double, passage string"
    known = spark.createDataFrame(_examples(False), shape).coalesce(1).withColumn("terms", ngrams(F.col("passage")))
    stages = [HashingTF(inputCol="terms", outputCol="counts", numFeatures=slots, binary=True),
              LogisticRegression(featuresCol="counts", family="multinomial", regParam=1e-3, maxIter=60)]
    model = LicenseModel(Pipeline(stages=stages).fit(known), (UNKNOWN, *NAMES), 0.0)
    alarms = model.probabilities(spark.createDataFrame(_examples(True), shape).where("label = 0")) \
        .select(F.when(F.col("family") == UNKNOWN, 0.0).otherwise(F.col("confidence")).alias("alarm")) \
        .agg(F.percentile("alarm", 1 - false_alarms)).head()[0]
    return LicenseModel(model.pipeline, model.families, max(0.5, alarms))


def scan(documents: DataFrame, model: LicenseModel | None = None, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Every licence notice: document id, number of its first line, family,
    confidence, and its whole lines.

    NULL and blank texts have no notices.  Repeated notices are all returned,
    and a line that grants several licences has a row for each.
    """
    model = model or fit(documents.sparkSession)
    return model.probabilities(passages(documents, id_col, text_col)) \
        .where((F.col("family") == F.col("template")) & (F.col("confidence") >= model.threshold)) \
        .select(id_col, "paragraph", "family", "confidence", "notice")
