"""Licence texts and notices in documents, by Dice coefficient over word bigrams.

Texts are normalised to small letters, digits and single spaces, so line
breaks do not matter.  Stretches of a document are compared with whole licence
texts and with the sentences by which texts grant a licence.  Two sets with a
Dice coefficient of d share at least d / (2 - d) of either one's bigrams, so a
document is compared only with those templates of which it holds so many, and
only where they lie close enough together.  Everything is a DataFrame
expression.
"""

from __future__ import annotations

import math
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licences and the sentences by which texts grant them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


#: In long texts, stretches begin at every n-th shared bigram, n being one in so many of those needed.
STEPS = 50


def templates() -> list[tuple[str, str]]:
    """Licences with their notices and whole texts."""
    texts = [f for f in files("laneqc.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return NOTICES + sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in texts)


def bigrams(text: Column) -> Column:
    """The pairs of neighbouring words of a text, without case and punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    # As an array of one, the words are split once and not again wherever they are used.
    return F.transform(F.array(words), lambda w: F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.concat_ws(" ", a, b)
    ))[0]


def _strings(values: list[str]) -> Column:
    """A constant array of normalised strings, as one literal however many there are."""
    return F.split(F.lit("|".join(values)), r"\|")


def _occurrences(pairs: Column) -> Column:
    """Each bigram with its place and the place of the same one before it (-1 if there is none)."""
    placed = F.array_sort(F.transform(pairs, lambda pair, i: F.struct(pair.alias("pair"), i.alias("at"))))
    before = lambda x: F.concat(F.array(F.lit(None).cast("struct<pair:string,at:int>")), F.slice(x, 1, F.size(x) - 1))
    chained = F.transform(F.array(placed), lambda x: F.zip_with(x, before(x), lambda own, last: F.struct(
        own["at"].alias("at"), F.when(own["pair"] == last["pair"], last["at"]).otherwise(-1).alias("before"), own["pair"].alias("pair"))))[0]
    return F.array_sort(chained)


def _stretches(places: Column, template: Column, least: float) -> Column:
    """Where a text is similar enough to a template: its licence, the similarity, its gain and the place.

    The gain is what a stretch shares beyond the least similarity.  It grows
    with the length of what was recognised, so a whole text gains more than a
    sentence of it.  From each begin, the distinct bigrams and the shared ones
    are counted on, bigram by bigram, and the end with the highest gain is
    kept.  A bigram counts if the one before it lies outside the stretch.
    """
    known, need, step = template["pairs"], template["need"], template["step"]
    marked = F.transform(places, lambda x: F.struct(x["at"].alias("at"), x["before"].alias("before"), F.array_contains(known, x["pair"]).alias("shared")))
    zero = F.lit(0)
    start = F.struct(zero.alias("common"), zero.alias("own"), F.lit(-1.0e9).alias("gain"), F.lit(0.0).alias("similarity"), F.lit(-1).alias("end"))

    def longest(marks: Column, begin: Column) -> Column:
        def count(state: Column, x: Column) -> Column:
            new = x["before"] < begin
            common, own = state["common"] + (new & x["shared"]).cast("int"), state["own"] + new.cast("int")
            gain = 2 * common - least * (own + F.size(known))
            better = x["shared"] & (gain > state["gain"])
            return F.struct(
                common.alias("common"), own.alias("own"), F.when(better, gain).otherwise(state["gain"]).alias("gain"),
                F.when(better, 2 * common / (own + F.size(known))).otherwise(state["similarity"]).alias("similarity"),
                F.when(better, x["at"]).otherwise(state["end"]).alias("end"))

        return F.aggregate(F.slice(marks, begin + 1, template["longest"]), start, count, lambda x: F.struct(
            x["gain"].alias("gain"), x["similarity"].alias("similarity"), template["licence"].alias("licence"),
            begin.alias("start"), x["end"].alias("end")))

    def around(marks: Column) -> Column:
        at = F.transform(F.filter(marks, lambda x: x["shared"]), lambda x: x["at"])
        begins = lambda at: F.filter(at, lambda x, i: (i % step == 0) & (F.get(at, i + need - 1) - x < template["longest"]))
        return F.flatten(F.transform(F.array(at), lambda at: F.transform(begins(at), lambda begin: longest(marks, begin))))

    return F.filter(F.flatten(F.transform(F.array(marked), around)), lambda x: x["similarity"] >= least)


def licence_notices(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """One row ``(id_col, licence, similarity, n_notices)`` for each document and licence it names.

    A notice is a stretch of words with a Dice coefficient of ``least`` or more
    to a licence text or a sentence of ``NOTICES``, wherever it stands.  Where
    such stretches overlap, the one that shares most counts (the first in the
    alphabet of equals).  ``similarity`` is the highest; for long texts, whose
    stretches begin at some of their bigrams only, it is exact to less than
    one part in ``STEPS``.  Texts without notices, null and empty
    ones give no row; rows of equal id count together.
    """
    spark = df.sparkSession
    table = spark.createDataFrame(templates(), "licence string, text string").select("licence", bigrams(F.col("text")).alias("pairs")).collect()
    known, anchors = [], set()
    for row in table:
        pairs = sorted(set(row.pairs), key=lambda pair: (-len(pair), pair))
        need = math.ceil(len(pairs) * least / (2 - least) - 1e-9)
        # One of these at least is in every similar text; long ones are rare in others.
        anchors.update(pairs[: len(pairs) - need + 1])
        known.append(F.struct(
            F.lit(row.licence).alias("licence"), F.lit(need).alias("need"), F.lit(max(need // STEPS, 1)).alias("step"),
            F.lit(math.ceil(len(row.pairs) * (2 - least) / least)).alias("longest"), _strings(pairs).alias("pairs"),
        ))

    # Exploded from an array of one, the bigrams are made once; an inner explode would make its array again to see whether it is empty.
    texts = df.select(id_col, F.explode_outer(F.array(bigrams(F.col(text_col)))).alias("pairs")).where(F.arrays_overlap("pairs", _strings(sorted(anchors))))
    near = F.filter(F.array(*known), lambda t: (F.size("pairs") >= t["need"]) & (F.size(F.array_intersect(t["pairs"], F.col("pairs"))) >= t["need"]))
    texts = texts.withColumn("near", near).where("size(near) > 0")
    texts = texts.select(id_col, "near", F.explode_outer(F.array(_occurrences(F.col("pairs")))).alias("places"))
    stretches = F.flatten(F.transform("near", lambda t: _stretches(F.col("places"), t, least)))
    # The highest gain first, then the first name and place.
    ranked = F.array_sort(F.transform(stretches, lambda x: F.struct(
        (-F.round(x["gain"], 6)).alias("rank"), (-x["similarity"]).alias("unlike"), x["licence"].alias("licence"), x["start"].alias("start"), x["end"].alias("end")
    )))
    none = F.array().cast("array<struct<rank:double,unlike:double,licence:string,start:int,end:int>>")
    size = lambda x: x["end"] - x["start"] + 1
    shared = lambda a, b: F.least(a["end"], b["end"]) - F.greatest(a["start"], b["start"]) + 1
    # A long text may seem to begin some words early, in the one before it.
    apart = F.aggregate(ranked, none, lambda kept, x: F.when(
        F.exists(kept, lambda k: STEPS * shared(k, x) > F.least(size(k), size(x))), kept
    ).otherwise(F.concat(kept, F.array(x))))
    found = texts.select(id_col, F.explode_outer(apart).alias("best")).where("best is not null")
    return found.groupBy(id_col, F.col("best.licence").alias("licence")).agg(
        F.max(-F.col("best.unlike")).alias("similarity"), F.count("*").alias("n_notices")
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document of the corpus and licence it names."""
    return licence_notices(spark.read.parquet(f"{root}/documents.parquet"))
