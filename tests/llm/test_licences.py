from __future__ import annotations

import re
from collections import Counter

from plantpulse.llm.licences import PHRASES, find_licences, licence_report, signature_rules

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, text string, label string"


def base(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places}))


def test_phrases_equal_a_plain_search(spark, data_root):
    rows = [
        (1, "MIT License mit license"), (2, None), (3, ""), (4, "... The GNU General Public License, version 3"), (5, "xmit license"),
        (6, "\u212a mit\nlicense \u0130 É"), (6, "mit licenses"), (7, "mit-license, " * 5000), (4, "... The GNU General Public License, version 3"),
    ]
    rows += [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").where("text like '%icen%'").collect()]
    got = licence_report(spark.createDataFrame([(*r, "clash") for r in rows], COLUMNS)).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter((i, *base(text)) for i, text in rows)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_wider_and_stronger_detections_suppress_what_they_contain(spark):
    text = "Released under the Apache License, Version 2.0. Not the MIT license. Creative Commons Attribution 4.0"
    docs = spark.createDataFrame([(1, text, ""), (2, "nothing here", "")], COLUMNS)
    kept = {(r.rule, r.first_word, r.end_word) for r in find_licences(docs).where("kept").collect()}
    assert ("apache-2.0 notice", 0, 8) in kept and ("cc-by-4.0 name", 12, 17) in kept
    assert not any(rule.startswith("apache") and rule != "apache-2.0 notice" for rule, _, _ in kept)
    labels = licence_report(docs).where("doc_id = 1").first().labels
    assert labels == "apache,apache-2.0,cc-by-4.0,mit"


def test_there_are_hundreds_of_distinct_rules():
    patterns = {pattern for *_, pattern in signature_rules()}
    assert len(patterns) > 200 and all(re.compile(pattern) for pattern in patterns)


BSD_START = """Copyright (c) 2020, A. All rights reserved.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution. """
MIT_START = """Copyright 2020 A. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal {} the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
to whom the Software is furnished to do so"""
USE = "Permission to use, copy, modify, and{} distribute this software{} for any purpose {} fee"
END = ' THE SOFTWARE IS PROVIDED "AS IS", without warranty.'
FSF = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
NOTICES = {
    "bsd-2-clause": BSD_START + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR",
    "bsd-3-clause": BSD_START + "3. Neither the name of A nor the names of its contributors may be used",
    "bsd-4-clause": BSD_START + "3. All advertising materials mentioning features or use of this software must display",
    "apache-1.1": BSD_START + "3. The end-user documentation included with the redistribution, if any, must include",
    "mit": MIT_START.format("in") + ", subject to the following conditions: The above copyright notice shall be included." + END,
    "mit-0": MIT_START.format("in") + "." + END,
    "ncsa": MIT_START.format("with") + ", subject to the following conditions: Redistributions of source code must retain",
    "bsl-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software",
    "isc": USE.format("/or", "", "with or without") + " is hereby granted, provided that the above copyright notice appear." + END,
    "0bsd": USE.format("/or", "", "with or without") + " is hereby granted." + END,
    "hpnd": USE.format("", " and its documentation", "and without") + " is hereby granted, provided",
    "postgresql": USE.format("", " and its documentation", "without") + ", and without a written agreement is hereby granted",
    "lgpl-2.1-or-later": "/* SPDX-License-Identifier: LGPL-2.1-or-later */",
    "mpl-2.0": "// SPDX-License-Identifier: MPL-2.0",
    "gpl-2": "# SPDX-License-Identifier: GPL-2.0-only",
    "gpl,gpl-2-or-later": FSF.format("", 2),
    "agpl-3-or-later,gpl": FSF.format("Affero ", 3),
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable",
    "beerware": "If we meet some day, and you think this stuff is worth it, you can buy me a beer in return.",
    "proprietary": "Copyright 2020 A. All rights reserved.",
    "": "They reserved all rights of way, and permission was granted.",
}


def test_texts_that_do_not_name_themselves_get_their_own_label(spark):
    docs = spark.createDataFrame([(n, text, "") for n, text in enumerate(NOTICES.values())], COLUMNS)
    got = {r.doc_id: r.labels for r in licence_report(docs).collect()}
    assert [got[n] for n in range(len(NOTICES))] == list(NOTICES)
    assert licence_report(docs.limit(0)).count() == 0
