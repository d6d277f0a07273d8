"""Licence notices in documents, by Dice coefficient over word bigrams, in DataFrame operations only.

Texts are normalised to words in lower case and compared with licence templates, in
windows as long as the template, wherever in a line, sentence or comment they lie. A
window can only reach the threshold if it holds one of a few bigrams of the template,
so only windows around those are compared, and texts without any are skipped.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import bind, text_or_empty

LEAST_DICE = 0.8
# Words that one row holds while windows are cut from them, besides those on both sides.
CHUNK = 1000

# SPDX identifiers and the names that notices use.
LICENCE_NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}
NOTICE_FORMS = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the {}.",
    "This work is licensed under {}.",
    "This work is licensed under the {}.",
    "This project is licensed under the {}.",
    "This project is licensed under the terms of the {}.",
]
GNU_GRANT = "{0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."
BSD_CONDITIONS = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
CC_NOTICE = "This work is licensed under a Creative Commons {} 4.0 International License."
# Opening grants and standard file headers, as the licences state them.
GRANTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-2.0": GNU_GRANT.format("This program", ";", "General Public License", ";", "2"),
    "GPL-3.0": GNU_GRANT.format("This program", ":", "General Public License", ",", "3"),
    "AGPL-3.0": GNU_GRANT.format("This program", ":", "Affero General Public License", ",", "3"),
    "LGPL-2.1": GNU_GRANT.format("This library", ";", "Lesser General Public License", ";", "2.1"),
    "LGPL-3.0": GNU_GRANT.format("This program", ":", "Lesser General Public License", ",", "3"),
    "BSD-2-Clause": BSD_CONDITIONS,
    "BSD-3-Clause": f"{BSD_CONDITIONS} 3. {BSD_NAMES}",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "CC-BY-4.0": CC_NOTICE.format("Attribution"),
    "CC-BY-NC-4.0": CC_NOTICE.format("Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": CC_NOTICE.format("Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": CC_NOTICE.format("Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": CC_NOTICE.format("Attribution-ShareAlike"),
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}


def licence_templates() -> list[tuple[str, str]]:
    """``(licence, text)``: every notice form with every name, and the grants and file headers."""
    notices = [(spdx, form.format(name)) for spdx, name in LICENCE_NAMES.items() for form in NOTICE_FORMS]
    return notices + list(GRANTS.items())


def bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def anchors(templates: list[list[str]], least: float) -> list[tuple[int, int, str]]:
    """``(template, offset, bigram)`` for the bigrams of which a similar window must hold one.

    A window with as many bigrams as the template lacks at most ``1 - least`` of them, so one more than
    that is enough. Those in the fewest templates come first, as they are rare in texts too.
    """
    held = Counter(gram for grams in templates for gram in set(grams))
    chosen = []
    for k, grams in enumerate(templates):
        distinct = sorted(set(grams), key=lambda gram: (held[gram], gram))
        # A window that repeats words has fewer distinct bigrams, and may lack more.
        rare = set(distinct[: math.floor((2 - 2 * least) / (2 - least) * len(distinct) + 1e-9) + 1])
        chosen += [(k, offset, gram) for offset, gram in enumerate(grams) if gram in rare]
    return chosen


def words_of(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " ")), " ")


def bigrams_of(words: Column) -> Column:
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), rest), F.slice(words, F.lit(2), rest), lambda a, b: F.concat_ws(" ", a, b))


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """``(doc_id, licence, score, places)``: each licence found in a document, its best score and how many places.

    Of windows that overlap, one counts if no other has more bigrams in common with its template at
    its middle word; on ties the higher score counts, then the last name. Rows that repeat a
    ``doc_id`` add up their places. Null texts and texts of under two words match nothing.
    """
    known = [(spdx, bigrams(text)) for spdx, text in templates or licence_templates()]
    points = anchors([grams for _, grams in known], least)
    longest = max(len(grams) for _, grams in known)
    spark = docs.sparkSession
    # The templates are a fixed list, small enough for every task.
    forms = F.broadcast(spark.createDataFrame([(k, spdx, len(grams), sorted(set(grams))) for k, (spdx, grams) in enumerate(known)], "template int, licence string, length int, grams array<string>"))
    offsets = F.broadcast(spark.createDataFrame(points, "template int, offset int, gram string"))
    rare = sorted({gram for _, _, gram in points})
    # Texts without both words of any such bigram side by side end here.
    grams = bind(words_of(text_or_empty()), bigrams_of).alias("grams")
    texts = docs.select("doc_id", grams).filter(F.arrays_overlap("grams", F.array(*map(F.lit, rare)))).withColumn("row", F.monotonically_increasing_id())
    chunks = texts.select("doc_id", "row", "grams", F.explode(F.sequence(F.lit(0), F.size("grams") - 1, F.lit(CHUNK))).alias("begin"))
    first = F.greatest(F.col("begin") - longest, F.lit(0))
    chunks = chunks.select("doc_id", "row", "begin", first.alias("first"), F.slice("grams", first + 1, F.lit(CHUNK + 2 * longest)).alias("near"))
    inside = F.slice("near", F.col("begin") - F.col("first") + 1, F.lit(CHUNK))
    places = F.filter(F.transform(inside, lambda gram, i: F.when(gram.isin(rare), F.struct(gram.alias("gram"), (i + F.col("begin")).alias("at")))), lambda hit: hit.isNotNull())
    hits = chunks.select("doc_id", "row", "first", "near", F.explode(places).alias("hit")).select("doc_id", "row", "first", "near", "hit.*")
    windows = hits.join(offsets, "gram").join(forms, "template").withColumn("start", F.col("at") - F.col("offset"))
    # A window may begin before its text, which then has fewer bigrams there.
    skipped = F.greatest(-F.col("start"), F.lit(0))
    window = F.array_distinct(F.slice("near", F.col("start") + skipped - F.col("first") + 1, F.col("length") - skipped))
    shared = bind(window, lambda w: F.struct(F.size(w).alias("size"), F.size(F.array_intersect(w, F.col("grams"))).alias("common")))
    scored = windows.select("doc_id", "row", "template", "licence", "start", "length", F.size("grams").alias("template_size"), shared.alias("shared"))
    score = 2 * F.col("shared.common") / (F.col("shared.size") + F.col("template_size"))
    scored = scored.select("doc_id", "row", "start", "length", F.struct(F.col("shared.common").alias("common"), score.alias("score"), "licence", "template", "start").alias("match"))
    scored = scored.filter(F.col("match.score") >= least).distinct()
    middle = F.col("start") + F.floor(F.col("length") / 2)
    covered = scored.select("doc_id", "row", "match", middle.alias("middle"), F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("at"))
    best = covered.groupBy("doc_id", "row", "at").agg(F.max(F.struct("match", "middle")).alias("best")).filter("at = best.middle")
    return best.groupBy("doc_id", F.col("best.match.licence").alias("licence")).agg(F.max("best.match.score").alias("score"), F.count("*").alias("places"))
