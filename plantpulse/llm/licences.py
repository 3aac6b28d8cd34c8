"""Find licence notices in texts with prioritised patterns over plain words.

Texts are reduced to lower-case words with one space between them. A family's
patterns are only tried where its keyword occurs. Of overlapping detections, one
that lies inside another of higher priority, or inside a longer one of the same
priority, is suppressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.common import let, one_spaced, spaces, word_count
from plantpulse.sources.tables import read_table

# Words are runs of ASCII digits, ASCII letters and anything beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that are always reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, keyword, name as a pattern over plain words, and versions.
FAMILIES = (
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e", ("1 0", "3 0")),
    ("apache", "apache", "apache(?: software)?(?: licen[cs]e)?", ("1 0", "1 1", "2 0")),
    ("apsl", "apple public", "apple public source licen[cs]e", ("1 0", "1 1", "1 2", "2 0")),
    ("artistic", "artistic lic", "artistic licen[cs]e", ("1 0", "2 0")),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?", ()),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)(?: licen[cs]e)?", ()),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd|old bsd)(?: licen[cs]e)?", ()),
    ("bsl", "boost", "boost software licen[cs]e", ("1 0",)),
    ("busl", "business source", "business source licen[cs]e", ("1 0", "1 1")),
    ("cc-by", "cc by", "cc by", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "creative commons", "creative commons(?: by| attribution)", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "cc by nc", "cc by nc", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "cc by nd", "cc by nd", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "cc by sa", "cc by sa", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc0", "cc0", "cc0", ("1 0",)),
    ("cddl", "common development", "common development and distribution licen[cs]e", ("1 0", "1 1")),
    ("cecill", "cecill", "cecill(?: [bc])?", ("1 0", "2 0", "2 1")),
    ("cpl", "common public", "common public licen[cs]e", ("1 0",)),
    ("ecl", "educational community", "educational community licen[cs]e", ("1 0", "2 0")),
    ("efl", "eiffel", "eiffel forum licen[cs]e", ("1 0", "2 0")),
    ("epl", "eclipse", "eclipse public licen[cs]e", ("1 0", "2 0")),
    ("eupl", "european union", "european union public licen[cs]e", ("1 0", "1 1", "1 2")),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[cs]e", ("1 1", "1 2", "1 3")),
    ("gpl", "public license", "(?:gnu )?general public license", ("1", "2", "3")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1", "2", "3")),
    ("isc", "isc lic", "isc licen[cs]e", ()),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public licen[cs]e", ("2", "2 1", "3")),
    ("lgpl", "library general", "(?:gnu )?library general public licen[cs]e", ("2", "2 1", "3")),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2", "2 1", "3")),
    ("lppl", "latex", "latex project public licen[cs]e", ("1 0", "1 1", "1 2", "1 3")),
    ("mit", "mit lic", "mit licen[cs]e", ()),
    ("mit", "mit x11", "mit x11 licen[cs]e", ()),
    ("mit", "expat", "expat licen[cs]e", ()),
    ("mpl", "mozilla", "mozilla public licen[cs]e", ("1 0", "1 1", "2 0")),
    ("ms-pl", "microsoft public", "microsoft public licen[cs]e", ()),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[cs]e", ()),
    ("mulan", "mulan", "mulan(?: permissive software)? licen[cs]e", ("1", "2")),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[cs]e", ()),
    ("odbl", "open database", "open(?: data commons)?(?: open)? database licen[cs]e", ("1 0",)),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e", ("1 0", "1 1")),
    ("openssl", "openssl", "openssl licen[cs]e", ()),
    ("osl", "open software", "open software licen[cs]e", ("1 0", "2 0", "2 1", "3 0")),
    ("php", "php", "php licen[cs]e", ("3 0", "3 01")),
    ("postgresql", "postgresql", "postgresql licen[cs]e", ()),
    ("psf", "python", "python(?: software foundation)? licen[cs]e", ("2",)),
    ("sspl", "server side", "server side public licen[cs]e", ("1",)),
    ("unlicense", "unlicense", "(?:the )?unlicense", ()),
    ("upl", "universal permissive", "universal permissive licen[cs]e", ("1 0",)),
    ("wtfpl", "wtfpl", "wtfpl", ("1", "2")),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", ()),
    ("zpl", "zope", "zope public licen[cs]e", ("1 1", "2 0", "2 1")),
)

# What stands between the first words of a licence of the BSD family and the end of its second clause.
BSD = "redistribution and use in source and binary forms with or without modification are permitted"
BSD_CLAUSES = BSD + "(?: [^ ]+){0,120}? provided with the distribution "
PERSON = "permission is hereby granted free of charge to any person obtaining a copy"
FEE = "permission to use copy modify and(?: or)? distribute this software"

# Label, keyword and words that only this licence has: texts often do not name themselves.
PASSAGES = (
    ("0bsd", "permission to use", FEE + " for any purpose with or without fee is hereby granted the software is provided"),
    ("agpl-3", "affero", "the gnu affero general public license is a free copyleft license"),
    ("apache-1.1", "source and binary", BSD_CLAUSES + "(?:3 )?the end user documentation included with the redistribution"),
    ("beerware", "buy me a beer", "you think this stuff is worth it you can buy me a beer(?: in return)?"),
    ("bsd", "source and binary", BSD),
    ("bsd-2-clause", "source and binary", BSD_CLAUSES + "this software is provided"),
    ("bsd-3-clause", "source and binary", BSD_CLAUSES + "(?:3 )?neither the name"),
    ("bsd-4-clause", "source and binary", BSD_CLAUSES + "(?:3 )?all advertising materials mentioning features"),
    ("bsl-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("gpl-2", "public license", "by contrast the gnu general public license is intended to guarantee your freedom"),
    ("gpl-3", "public license", "the gnu general public license is a free copyleft license"),
    ("hpnd", "permission to use", FEE + " and its documentation for any purpose and without fee is hereby granted"),
    ("isc", "permission to use", FEE + " for any purpose with or without fee(?: is hereby granted provided that)?"),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("mit", "hereby granted", PERSON),
    ("mit-0", "hereby granted", PERSON + "(?: [^ ]+){0,60}? software is furnished to do so the software is provided"),
    ("ms-pl", "accept this license", "this license governs use of the accompanying software if you use the software you accept this license"),
    ("ncsa", "hereby granted", PERSON + " of this software and associated documentation files the software to deal with the software"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("postgresql", "permission to use", FEE + " and its documentation for any purpose without fee and without a written agreement"),
    ("proprietary", "rights reserved", "all rights reserved"),
    ("proprietary", "confidential", "(?:confidential and proprietary|proprietary and confidential)"),
    ("public-domain", "public domain", "(?:dedicated|released|placed) (?:to|into|in) the public domain"),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", "you just do what the fuck you want to"),
    ("zlib", "express or implied", "this software is provided as is without any express or implied warranty in no event will the authors"),
)

# Licences whose notices often allow later versions too: label, keyword, name, versions.
LATER = (
    ("agpl", "affero", "affero general public license", ("3",)),
    ("gfdl", "free documentation", "free documentation license", ("1 1", "1 2", "1 3")),
    ("gpl", "general public", "general public license", ("1", "2", "3")),
    ("lgpl", "general public", "(?:lesser|library) general public license", ("2", "2 1", "3")),
)
LATER_VERSION = "(?: as published by the free software foundation)?(?: either)?(?: version| v)? {}(?: of the license)? or(?: at your option)? any later version"
# A claim that most open licences open with: it only counts where nothing else is found.
CLAIM = "proprietary"
GRANT = (
    "(?:licen[cs]ed|released|distributed|published|available|provided|covered) (?:under|by)"
    "(?: the)?(?: terms of)?(?: the)? "
)
NAME, VERSION, NOTICE = 0, 1, 2


def signature_rules() -> list[tuple[str, str, str, int, str]]:
    """All rules as (keyword, rule, label, priority, pattern); several hundred, built from the families."""
    rules = [(phrase, phrase, label, NAME, phrase) for phrase, label in PHRASES.items()]
    for label, keyword, name, versions in FAMILIES:
        rules.append((keyword, f"{label} name", label, NAME, name))
        rules.append((keyword, f"{label} notice", label, NOTICE, GRANT + name))
        for version in versions:
            full = f"{label}-{version.replace(' ', '.')}"
            number = f"{name}(?: version| v)? {version}"
            rules.append((keyword, f"{full} name", full, VERSION, number))
            rules.append((keyword, f"{full} notice", full, NOTICE, GRANT + number))
            # A line that names the licence for machines, such as SPDX-License-Identifier: GPL-2.0-only.
            identifier = f"spdx license identifier {label.replace('-', ' ')} {version}(?: 0)?(?: only)?"
            rules.append(("spdx license", f"{full} identifier", full, NOTICE, identifier))
    for label, keyword, name, versions in LATER:
        for version in versions:
            full = f"{label}-{version.replace(' ', '.')}-or-later"
            rules.append((keyword, f"{full} notice", full, NOTICE, f"(?:gnu )?{name}" + LATER_VERSION.format(version)))
            identifier = f"spdx license identifier {label} {version}(?: 0)? or later"
            rules.append(("spdx license", f"{full} identifier", full, NOTICE, identifier))
    return rules + [(keyword, f"{label} text {number}", label, NOTICE, words) for number, (label, keyword, words) in enumerate(PASSAGES)]


def _rule_groups() -> Column:
    groups: dict[str, list[Column]] = {}
    for keyword, rule, label, priority, pattern in signature_rules():
        groups.setdefault(keyword, []).append(
            F.struct(
                F.lit(rule).alias("rule"), F.lit(label).alias("label"), F.lit(priority).alias("priority"),
                F.lit(f"(?<= ){pattern}(?= )").alias("pattern"),
            )
        )
    return F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*rules).alias("rules")) for k, rules in groups.items()])


def _key() -> list[Column]:
    return [F.coalesce("doc_id", F.lit(-1)).alias("key_id"), F.xxhash64("doc_id", "text").alias("key_hash")]


def find_licences(docs: DataFrame) -> DataFrame:
    """Detections in ``docs`` (doc_id, text), one row each.

    Returns key_id and key_hash (the document), rule, label, priority,
    first_word, end_word (exclusive; words count from 0) and kept, which is
    false where another detection suppresses it. Repeated rows are searched as
    one document. Null, empty and wordless texts give no rows.
    """
    plain = F.concat(F.lit(" "), one_spaced(F.lower("text"), GAP), F.lit(" "))

    def tries(words: Column) -> Column:
        groups = F.filter(_rule_groups(), lambda group: F.contains(words, group["keyword"]))
        rules = F.flatten(F.transform(groups, lambda group: group["rules"]))
        return F.transform(rules, lambda rule: F.struct(words.alias("words"), rule.alias("by")))

    # The outer form: the plain one adds a filter that computes the array again.
    tried = docs.select(*_key(), F.inline_outer(let(plain, tries))).where("by is not null")
    found = tried.select(
        "*", F.regexp_extract_all("words", F.col("by.pattern"), F.lit(0)).alias("matches")
    ).where("size(matches) > 0")
    gaps = F.transform(F.split("words", F.col("by.pattern")), spaces)
    places = found.select(
        "key_id", "key_hash", "by.rule", "by.label", "by.priority",
        F.posexplode_outer(F.arrays_zip(gaps.alias("before"), F.transform("matches", spaces).alias("inside"))).alias("place", "spaces"),
    )
    places = places.where("spaces.inside is not null").dropDuplicates(["key_id", "key_hash", "rule", "place"])
    so_far = Window.partitionBy("key_id", "key_hash", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    passed = F.sum(F.col("spaces.before") + F.col("spaces.inside")).over(so_far)
    spans = places.select(
        "key_id", "key_hash", "rule", "label", "priority",
        (passed - F.col("spaces.inside") - 1).alias("first_word"), passed.alias("end_word"),
    )
    # In this order, whatever contains a detection comes before it.
    earlier = (
        Window.partitionBy("key_id", "key_hash")
        .orderBy("first_word", F.desc("end_word"), F.desc("priority"), "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reach = [
        F.when(F.col("priority") <= level, F.max(F.when(F.col("priority") == level, F.col("end_word"))).over(earlier))
        for level in (NAME, VERSION, NOTICE)
    ]
    contained = F.coalesce(F.greatest(*reach) >= F.col("end_word"), F.lit(False))
    return spans.withColumn("kept", ~contained)


def licence_report(docs: DataFrame) -> DataFrame:
    """Licences of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of the fixed phrases), first_word and
    last_word (where the first and last of them start, else null), base_labels,
    labels (those and the labels of detections that were kept; a mere claim of
    rights counts only where no licence is found) and score, the
    strength of the best evidence: 1 for a notice or licence text, less for a
    name, 0 for nothing. Null and empty texts have no words and no labels.
    """
    base = F.col("rule").isin(*PHRASES)
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    certain = F.collect_set(F.when(base | (F.col("kept") & (F.col("label") != CLAIM)), F.col("label")))
    claimed = F.collect_set(F.when(F.col("kept") & (F.col("label") == CLAIM), F.col("label")))
    found = find_licences(docs).groupBy("key_id", "key_hash").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        joined(F.when(F.size(certain) > 0, certain).otherwise(claimed)).alias("labels"),
        F.max((F.col("priority") + 1) / (NOTICE + 1)).alias("score"),
    )
    n_words = word_count(F.col("text"), GAP).alias("n_words")
    return docs.select("doc_id", *_key(), n_words).join(found, ["key_id", "key_hash"], "left").select(
        "doc_id", "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return licence_report(read_table(spark, folder, "documents"))
