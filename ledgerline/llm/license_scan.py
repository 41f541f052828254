"""Licence notices in texts, found by similarity to known notices.

A text is normalised to lower-case words, across line breaks. From each pair of words that
a notice holds too, runs of about the notice's size are compared to it by the Dice
coefficient of their word bigrams. Texts without any telling word of a notice are left
out before. All work is done by Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.quality_rules import let

#: Notices as authors put them into files and pages, by SPDX name or by family; see ``full_name``.
NOTICES: list[tuple[str, str]] = [
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "Licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache", "under the Apache License 2.0"),
    ("EPL", "Licensed under the Eclipse Public License 2.0."),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("CC0", "This work is licensed under a Creative Commons Zero 1.0 Universal License."),
    ("CC0", "Creative Commons Zero 1.0 Universal"),
    ("CC0", "CC0 1.0 Universal Public Domain Dedication"),
    ("Apache", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("BSD", "SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL", "SPDX-License-Identifier: GPL-3.0"),
    ("GPL", "SPDX-License-Identifier: LGPL-3.0"),
    ("GPL", "SPDX-License-Identifier: AGPL-3.0"),
    ("CC-BY", "SPDX-License-Identifier: CC-BY-4.0"),
    ("CC0", "SPDX-License-Identifier: CC0-1.0"),
    ("MPL", "SPDX-License-Identifier: MPL-2.0"),
    ("EPL", "SPDX-License-Identifier: EPL-2.0"),
    ("Unlicense", "SPDX-License-Identifier: Unlicense"),
]

#: What a text must say, besides being similar, to be a notice of its family.
DISTINCTIVE = {
    "Apache": r"apache\W+license|identifier\W+apache",
    "MIT": r"\bmit\b|hereby granted, free of charge",
    "ISC": r"\bisc\b|permission to use, copy",
    "BSD": r"\bbsd\b|redistribution",
    "GPL": r"general\W+public|gpl\b",
    "CC-BY": r"attribution|\bcc\W+by\b",
    "CC0": r"\bzero\b|\bcc0\b",
    "MPL": r"mozilla|\bmpl\b",
    "EPL": r"eclipse|\bepl\b",
    "Unlicense": r"unencumbered|unlicense",
}


#: Families whose notices name a version, and words that tell their members apart. These words
#: aren't compared, so that every member is found, but read from the text found.
VERSIONED = ["Apache", "CC-BY", "CC0", "EPL", "GPL", "MPL"]
VARIANTS = (
    "affero lesser library noncommercial non commercial sharealike share alike noderivatives noderivs no derivatives derivs "
    "nc nd sa international unported generic v v1 v2 v3 v4 0 1 2 3 4 5"
).split()

#: Words that most texts hold; the search for texts worth a look does without them.
COMMON = set("a all and any are be by for from in is it may not of on or that the this to under with work you your".split())


def parts(text: Column) -> Column:
    """``text`` cut before each run of letters and digits."""
    return F.split(text, r"(?<=[^\p{L}\p{N}])(?=[\p{L}\p{N}])")


def normal_words(parts: Column) -> Column:
    """The lower-case word of each part; empty if it has none."""
    return F.transform(parts, lambda p: F.lower(F.regexp_replace(p, r"[^\p{L}\p{N}]+$", "")))


def places(words: Column) -> Column:
    """Where the words stand that are compared."""
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda k: ~F.get(words, k).isin("", *VARIANTS))


def bigrams(words: Column, places: Column) -> Column:
    """Hashes of neighbours among the words at ``places``."""
    firsts = F.slice(places, 1, F.greatest(F.size(places) - 1, F.lit(0)))
    return F.transform(firsts, lambda p, k: F.xxhash64(F.get(words, p), F.get(words, F.get(places, k + 1))))


def full_name(family: Column, notice: Column) -> Column:
    """The SPDX name of a family's member, by the version, variant or clauses in ``notice``.

    A notice that names no version gives a name without one."""
    says = lambda pattern: notice.rlike("(?i)" + pattern)
    add = lambda pattern, text: F.when(says(pattern), text).otherwise("")
    number = r"(?i)(?:(?<!\p{L})v(?:ersion)?[^\p{L}\p{N}]*|\p{L}[\s-]+)([0-9]+)(?:\.([0-9]+))?"
    major, minor = F.regexp_extract(notice, number, 1), F.regexp_extract(notice, number, 2)
    version = F.when(major == "", "").otherwise(F.concat(F.lit("-"), major, F.lit("."), F.when(minor == "", "0").otherwise(minor)))
    kind = F.when(says("affero|agpl"), "AGPL").when(says("lesser|library|lgpl"), "LGPL").otherwise("GPL")
    terms = [add(r"non-?\s*commercial|\bnc\b", "-NC"), add(r"share-?\s*alike|\bsa\b", "-SA"), add(r"no-?\s*deriv|\bnd\b", "-ND")]
    clauses = F.when(says("advertising materials"), "BSD-4-Clause").when(says("endorse"), "BSD-3-Clause")
    clauses = clauses.when(says("binary form must"), "BSD-2-Clause").otherwise("BSD")
    short = F.regexp_extract(notice, r"(?i)bsd-([0-4])-clause", 1)
    clauses = F.when(short != "", F.concat(F.lit("BSD-"), short, F.lit("-Clause"))).otherwise(clauses)
    return (
        F.when(family == "GPL", F.concat(kind, version))
        .when(family == "CC-BY", F.concat(family, *terms, version))
        .when(family == "BSD", clauses)
        .when(family.isin(VERSIONED), F.concat(family, version))
        .otherwise(family)
    )


def known_notices(spark: SparkSession, notices: list[tuple[str, str]]) -> list[tuple[str, list[int], list[str]]]:
    """Each notice's name, distinct bigrams and compared words."""
    frame = spark.createDataFrame(notices, "name string, notice string").withColumn("w", normal_words(parts(F.col("notice"))))
    grams = let(F.col("w"), lambda w: let(places(w), lambda at: F.array_distinct(bigrams(w, at))))
    words = let(F.col("w"), lambda w: F.transform(places(w), lambda k: F.get(w, k)))
    return [tuple(r) for r in frame.select("name", grams, words).collect() if r[1]]


def telling_words(words: list[str], percent: int) -> set[str]:
    """Words of which every text similar to a notice of these ``words`` has at least one."""
    pairs = set(zip(words, words[1:]))
    spare = len(pairs) - len(pairs) * percent / (200 - percent)
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda w: (w in COMMON, -len(w), w)):
        if sum(not chosen.isdisjoint(p) for p in pairs) > spare:
            break
        chosen.add(word)
    return chosen


def license_scan(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, percent: int = 80) -> DataFrame:
    """The notices in ``docs(doc_id, text)`` with a Dice coefficient of ``percent`` / 100 or more.

    One row per document and licence: ``doc_id``, ``license``, ``dice`` (the best),
    ``n_notices`` (places that match) and ``notice``, the best one's text (the first in
    code-point order among equals). Where matches overlap, the one that shares most with its
    notice counts. Documents without a notice, null and empty texts give no row; repeated
    rows count together under their id. A notice that lacks the ``DISTINCTIVE`` words of its family, as
    one of an unknown licence may, is none."""
    known = known_notices(docs.sparkSession, notices)
    telling = sorted(set().union(*(telling_words(words, percent) for _, _, words in known)))
    hint = r"(?iu)(?<![\p{L}\p{N}])(?:" + "|".join(telling) + r")(?![\p{L}\p{N}])"
    every = sorted({g for _, grams, _ in known for g in grams})

    def windows(mine: Column, start: Column, name: str, grams: list[int]) -> Column:
        """The best run of bigrams from ``start``, if any can be similar enough."""
        n, notice = len(grams), F.array(*map(F.lit, grams))
        shared = lambda run: F.size(F.array_intersect(run, notice))

        def scored(run: Column, size: Column) -> Column:
            same = shared(run)
            return F.struct((-2.0 * same / (F.size(F.array_distinct(run)) + n)).alias("rank"), size.alias("size"), (-same).alias("shared"))

        def longest(run: Column) -> Column:
            sizes = lambda most: F.transform(F.sequence(most, F.size(run)), lambda k: let(F.slice(run, 1, k), lambda r: scored(r, k)))
            return let(shared(run), lambda most: F.when(200.0 * most / (most + n) >= percent, F.array_min(sizes(most))))

        def match(best: Column) -> Column:
            fields = [best["shared"].alias("shared"), best["rank"].alias("rank"), start.alias("start"), best["size"].alias("size")]
            return F.when(best["rank"] * -100 >= percent, F.struct(*fields, F.lit(name).alias("license")))

        run = F.slice(mine, start + 1, n * (200 - percent) // percent + 1)
        return F.when(F.get(mine, start).isin(grams), let(let(run, longest), match))

    def apart(matches: Column) -> Column:
        """The best of the matches that overlap."""
        meets = lambda a, b: (a["start"] <= b["start"] + b["size"]) & (b["start"] <= a["start"] + a["size"])
        add = lambda kept, m: F.when(F.exists(kept, lambda k: meets(k, m)), kept).otherwise(F.concat(kept, F.array(m)))
        return F.aggregate(F.array_sort(matches), F.filter(matches, lambda m: F.lit(False)), add)

    def found(mine: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(mine)), lambda k: F.get(mine, k).isin(every))
        each = F.flatten(F.transform(starts, lambda k: F.array(*[windows(mine, k, name, grams) for name, grams, _ in known])))
        return let(F.filter(each, lambda m: m.isNotNull()), apart)

    def notices_in(parts: Column, words: Column, at: Column) -> Column:
        def notice(m: Column) -> Column:
            first, last = F.get(at, m["start"]), F.get(at, m["start"] + m["size"])
            # The version may follow the last word compared.
            after = F.coalesce(F.get(at, m["start"] + m["size"] + 1), F.size(words)) - 1
            last = F.when(m["license"].isin(VERSIONED), after).otherwise(last)
            text = F.array_join(F.slice(parts, first + 1, last - first + 1), "")
            text = F.rtrim(F.regexp_replace(text, r"\n[^\p{L}\p{N}]*$", ""))
            return F.struct(m["rank"].alias("rank"), text.alias("notice"), m["license"].alias("license"))

        return F.transform(let(bigrams(words, at), found), notice)

    in_text = let(parts(F.col("text")), lambda p: let(normal_words(p), lambda w: let(places(w), lambda at: notices_in(p, w, at))))
    matches = docs.where(F.col("text").rlike(hint)).select("doc_id", F.explode(in_text).alias("m")).select("doc_id", "m.*")
    for family, words in DISTINCTIVE.items():
        matches = matches.where((F.col("license") != family) | F.col("notice").rlike("(?i)" + words))
    matches = matches.withColumn("license", full_name(F.col("license"), F.col("notice")))
    top = F.min(F.struct("rank", "notice")).alias("top")
    best = matches.groupBy("doc_id", "license").agg(F.count("*").alias("n_notices"), top)
    return best.select("doc_id", "license", (-F.col("top.rank")).alias("dice"), "n_notices", "top.notice")


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
