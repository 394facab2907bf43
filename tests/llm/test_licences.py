"""Licences of made-up files: notices, headers and whole texts, against TF-IDF cosines in plain Python."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

from churnwise.llm.licence_texts import TEMPLATES
from churnwise.llm.licences import COMMON, TERM, find_licences, stated_licences

SCHEMA = "path string, text string"


def commented(text, mark):
    return "\n".join(mark + line for line in textwrap.wrap(text, 70))


def test_licences_are_stated_or_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "import os"), ("a/b/LICENSE", "Nothing here"),
             ("a/y.py", "Some words. This work is licensed under the GNU General Public License, version 3.\nMore"),
             ("z.py", None), ("d/COPYING.txt", "Licensed under the Apache License, Version 2.0."), ("d/e.c", ""), (None, "MIT License"),
             ("d/e.c", ""), ("a/y.py", "no notice in this row")]
    found = find_licences(spark.createDataFrame(files, SCHEMA)).collect()
    assert len(found) == 7 and {r.path: (r.licence, r.stated_in) for r in found} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("MIT", "a/LICENSE"), "a/b/LICENSE": ("MIT", "a/LICENSE"),
        "a/y.py": ("GPL-3.0", "a/y.py"), "z.py": (None, None), "d/COPYING.txt": ("Apache-2.0", "d/COPYING.txt"),
        "d/e.c": ("Apache-2.0", "d/COPYING.txt")}
    assert find_licences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_relatives_and_untitled_texts_are_told_apart(spark):
    code = "\nint main() { return 0; }" * 200
    holder = "Copyright (c) 2020 Jane Roe. All rights reserved.\n\n"
    files = {
        "AGPL-3.0 notice": "Licensed under the GNU Affero General Public License, version 3",
        "LGPL-2.1 notice": "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "LGPL-2.1 header": "/*\n" + commented(
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
            "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", " * ") + "\n */" + code,
        "GPL-2.0 title": "        GNU GENERAL PUBLIC LICENSE\n           Version 2, June 1991\n\nPreamble\n",
        "MIT text": textwrap.fill(holder + TEMPLATES["MIT"][-1], 70),
        "BSD-2-Clause text": textwrap.fill(holder + TEMPLATES["BSD-2-Clause"][-1], 70),
        "BSD-3-Clause header": commented(holder + TEMPLATES["BSD-3-Clause"][-1], "// ") + code,
        "MIT identifier": "# SPDX-License-Identifier: MIT\nimport os",
        "None driving": "You need a driving license to drive, and a permission to park.",
        "None own": "Licensed under the Frobnicator Commercial License, version 3",
    }
    found = {r.path: r.licence for r in find_licences(spark.createDataFrame(list(files.items()), SCHEMA)).collect()}
    assert found == {path: None if path.startswith("None") else path.split()[0] for path in files}


def test_similarity_is_the_cosine_over_all_notices(spark):
    templates = {"A": ["licensed under terms of alpha"], "B": ["licensed under terms of beta beta"]}
    texts = ["licensed under the terms of alpha", "licensed under beta terms", "license of gamma", "licensed under terms of beta or alpha"]
    wordings = [(name, text) for name, own in templates.items() for text in (*own, f"spdx-license-identifier: {name.lower()}")]
    counts = {text: Counter(re.findall(TERM, text)) for text in [*texts, *(text for _, text in wordings)]}
    holders = Counter(term for own in counts.values() for term in own)
    idf = {term: math.log(1 + (len(counts) / n if n >= COMMON * len(counts) else 1 / COMMON)) for term, n in holders.items()}
    vectors = {text: {term: (1 + math.log(n)) * idf[term] for term, n in own.items()} for text, own in counts.items()}

    def cosine(a, b):
        return sum(a[t] * b.get(t, 0) for t in a) / math.hypot(*a.values()) / math.hypot(*b.values())

    files = spark.createDataFrame([(t, t) for t in texts] * 3, SCHEMA)
    found = {r.path: (r.similarity, r.licence) for r in stated_licences(files, templates, threshold=0.0).collect()}
    assert found == {t: max((round(cosine(vectors[t], vectors[text]), 6), name) for name, text in wordings) for t in texts}
