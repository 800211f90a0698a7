"""Find licence notices in texts and name their families."""

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import bind

# Labelled paragraphs: notices of each family, and other texts.
NOTICES = {
    "mit": """You can use it under the MIT License.
Licensed under the MIT License.
This project is licensed under the terms of the MIT license.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.
Distributed under the MIT licence, see the LICENSE file.
MIT License
Permission is granted to deal in the Software without restriction, with the rights to merge, publish, sublicense and sell copies of it.
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "apache": """This library uses the Apache License, Version 2.0.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
This software is released under the Apache 2.0 license.
Released under the Apache License, Version 2.0.
Apache License Version 2.0, January 2004
Available under the Apache licence 2.0.""",
    "gpl": """This package is distributed under the GNU General Public License, version 2.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.
Licensed under the GNU GPL version 3 or later.
Released under the GNU General Public License v2.
GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007
Distributed under the terms of the GNU Lesser General Public License.""",
    "creative_commons": """All photos are licensed under CC BY-NC-SA 3.0.
This work is licensed under a Creative Commons Attribution 4.0 International License.
Text is available under the Creative Commons Attribution-ShareAlike License.
Released under CC BY-SA 3.0.
Licensed under CC BY 4.0.
Content licensed under CC BY-ND 4.0 unless noted.""",
    "bsd": """Released under the BSD License.
Redistribution and use in source and binary forms, with or without modification, are permitted.
Licensed under the 3-Clause BSD License.
Use of this source code is governed by a BSD-style license.
This code is distributed under the BSD 2-Clause license.
BSD 3-Clause License""",
    "mozilla": """Licensed under the Mozilla Public License 2.0.
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
Released under the Mozilla Public License, version 2.0.
If a copy of the MPL was not distributed with this file, you can obtain one at http://mozilla.org/MPL/2.0/.
Licensed under the MPL 2.0.
Mozilla Public License Version 2.0""",
    "isc": """Released under the ISC License.
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
Licensed under the ISC license.
Distributed under the ISC licence, see the LICENSE file.
This project is available under the terms of the ISC license.
ISC License""",
    "eclipse": """Licensed under the Eclipse Public License 2.0.
This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.
Released under the Eclipse Public License, version 1.0.
Distributed under the EPL 2.0.
Available under the Eclipse Distribution License.
Eclipse Public License - v 2.0""",
    "public_domain": """Released into the public domain under the Unlicense.
This is free and unencumbered software released into the public domain.
This work is dedicated to the public domain under CC0 1.0 Universal.
To the extent possible under law, the author has waived all copyright and related rights to this work.
Licensed under the Unlicense.
The author has placed this work in the public domain.""",
    "boost": """Distributed under the Boost Software License, Version 1.0.
Licensed under the Boost Software License 1.0.
Boost Software License - Version 1.0 - August 17th, 2003""",
    "zlib": """Released under the zlib License.
This software is provided 'as-is', without any express or implied warranty.
Licensed under the zlib/libpng license.""",
    "open_font": """Licensed under the SIL Open Font License, Version 1.1.
This Font Software is licensed under the SIL Open Font License.
SIL OPEN FONT LICENSE Version 1.1""",
    "artistic": """Released under the Artistic License 2.0.
This is free software under the same terms as Perl itself, the Artistic License.
Licensed under the Artistic License.""",
    "unknown": """Licensed under the terms of its own license, see the file LICENSE.
Use of this software is subject to the license agreement of the vendor.
This work is licensed under a custom license.
You may copy and distribute this document freely, provided that this notice is preserved.
This data set is released under an open data licence.
Permission is granted to reproduce this text for non-commercial purposes.""",
    "reserved": """All rights reserved worldwide.
Copyright 2020 Example Corp. All rights reserved.
No part of this publication may be reproduced without prior written permission of the publisher.
All rights are reserved by the author.
Copyright by the publisher, all rights reserved.
Unauthorised copying of this text is prohibited, all rights reserved.""",
    "none": """The meeting starts at nine and ends before noon.
She lost her driving licence in the city last summer.
This version of the story was released under pressure.
A new version 3 of the game is available from Monday.
The general public was free to use the park.
He reserved all rooms of the hotel for the guests.
The software copies files to another folder.
Permission to build was granted by the council.
The source of the river lies in the mountains.
Les enfants jouent dans le jardin avec le chien.
Der Zug nach Berlin ist heute nicht von hier abgefahren.
La casa de la playa tiene una puerta azul.
Apache helicopters flew over the valley.
Work on the bridge is under way and costs 4.0 million.
In common use, the word has another meaning.
The terms of the deal were not published.
Students at the institute wrote the program in 2004.
The and of to in is it that was for on are with as.
Right after the break all players were back.
Home
Of.
The following people have written to us: all of them.""",
}

# A notice that no example confirms must hold one of these, in lower case.
TERMS = r"licen[cs]|lizenz|copyright|©|public domain|permission|redistribut|rights? reserved"


CANDIDATES = 3  # families that are compared with their examples

# A line of usual width that ends inside a sentence, and its line end, if text follows on the next line.
WRAPPED = (r"(?m)^([^\n]{40,120}+)(?<=[\p{IsLatin}\p{IsGreek}\p{IsCyrillic}0-9,;)\"”-][ \t\r]{0,3})\n"
           r"(?=[^\n\p{L}\p{N}]*+[\p{L}\p{N}])")


def grams(text: Column) -> Column:
    """Lower-case words and word pairs of a text, each once."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return bind(words, lambda w: F.array_distinct(F.concat(w, F.transform(
        w, lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1))))))


def notices(labelled: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Those of ``paragraphs`` (with ``grams``) that are licence notices, by the examples in ``labelled`` (text, family), with
    their likeliest ``families``, the best first, and ``probability``.

    A logistic regression over sparse words and word pairs is trained on two thirds of the labelled rows. On the last
    third, which it has not seen, a second one learns how far its best licence score can be trusted. Notices
    have a probability of one half or more.
    """
    families = sorted(r.family for r in labelled.select("family").distinct().collect())
    rows = labelled.select(
        grams(F.col("text")).alias("grams"), F.array_position(F.lit(families), F.col("family")).cast("double").alias("n"),
        (F.col("family") != "none").cast("double").alias("known"), "nth").withColumn("label", F.col("n") - 1).coalesce(1)
    rows.persist()
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(rows)
    seen = vocabulary.transform(rows)
    model = LogisticRegression(regParam=0.01, maxIter=60).fit(seen.where("nth % 3 != 0"))

    scores, none = vector_to_array("rawPrediction"), families.index("none")

    def scored(table: DataFrame) -> DataFrame:
        """The score of the best licence family above that of no licence."""
        best = F.greatest(*[F.col("scores")[i] for i in range(len(families)) if i != none])
        plain = model.transform(table).withColumn("scores", scores).withColumn("score", best - F.col("scores")[none])
        return VectorAssembler(inputCols=["score"], outputCol="margin").transform(
            plain.drop("features", "rawPrediction", "probability", "prediction"))

    trust = LogisticRegression(featuresCol="margin", labelCol="known", regParam=0.01).fit(scored(seen.where("nth % 3 = 0")))
    rows.unpersist()
    weight, start = float(trust.coefficients[0]), float(trust.intercept)
    sure = 1 / (1 + F.exp(-(F.col("score") * weight + start)))
    ranked = F.sort_array(F.filter(F.zip_with("scores", F.lit(families), lambda s, f: F.struct(
        s.alias("score"), f.alias("family"))), lambda x: x.family != "none"), asc=False)
    return scored(vocabulary.transform(paragraphs)).withColumn("probability", sure).where("probability >= 0.5").withColumn(
        "families", F.transform(F.slice(ranked, 1, CANDIDATES), lambda x: x.family)).drop("scores", "score", "margin")


def find_licences(docs: DataFrame, examples: dict[str, str] | None = None, min_common: float = 0.6) -> DataFrame:
    """Paragraphs of all documents that are licence notices. A paragraph is a line, or several that one text is wrapped to.

    A trained classifier names the likeliest families of each paragraph or says that there is none. The first one that a
    comparison with its examples confirms counts: one of them must share ``min_common`` of its words and word pairs with the
    paragraph, and one that no other family has. Other paragraphs that the classifier takes for notices, and that hold one of the
    :data:`TERMS`, are of the family ``unknown``.

    Returns (doc_id, paragraph, family, probability, common), one row per notice; ``paragraph`` counts from 0, empty
    lines included. Null and empty texts have none. Repeated rows give repeated results.
    """
    examples = examples or NOTICES
    spark = docs.sparkSession
    labelled = spark.createDataFrame([(text, family, i) for family, texts in examples.items()
                                      for i, text in enumerate(texts.split("\n"))], "text string, family string, nth int")
    joined = F.regexp_replace("text", WRAPPED, "$1 ")
    paragraphs = docs.select("doc_id", F.posexplode(F.split(joined, "\n")).alias("paragraph", "line")) \
        .where(F.trim("line") != "").select("doc_id", "paragraph", grams(F.col("line")).alias("grams"),
                                            F.lower("line").rlike(TERMS).alias("has_term"))
    known = labelled.where("family not in ('none', 'unknown')").select("family", grams(F.col("text")).alias("grams")).collect()
    held = {family: {x for r in known if r.family == family for x in r.grams} for family in {r.family for r in known}}
    by_family = {family: [{"grams": r.grams, "own": [x for x in r.grams if not any(x in held[f] for f in held if f != family)]}
                          for r in known if r.family == family] for family in held}
    templates = F.from_json(F.lit(json.dumps(by_family)), "map<string, array<struct<grams:array<string>, own:array<string>>>>")

    def common(family: Column) -> Column:
        """The largest share that an example of the family has in common with the paragraph."""
        return F.coalesce(F.array_max(F.transform(templates[family], lambda t: F.when(
            F.arrays_overlap(t.own, "grams"), F.size(F.array_intersect(t.grams, F.col("grams"))) / F.size(t.grams)))), F.lit(0.0))

    compared = F.transform("families", lambda f: F.struct(f.alias("family"), common(f).alias("common")))
    return notices(labelled, paragraphs).withColumn("compared", compared).withColumn(
        "confirmed", F.get(F.filter("compared", lambda x: x.common >= min_common), F.lit(0))) \
        .where(F.col("confirmed").isNotNull() | F.col("has_term")).select(
        "doc_id", "paragraph", F.coalesce("confirmed.family", F.lit("unknown")).alias("family"), "probability",
        F.coalesce("confirmed.common", F.col("compared")[0].common).alias("common"))
