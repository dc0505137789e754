import random
import re

import pytest

from factloom.llm import licenses
from factloom.llm.license_passages import PASSAGES, Passage, plain

#: Statements as they stand in files, made up from the usual forms, and the license that each one names.
STATED = [
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file", "Apache-2.0"),
    ("Released under the MIT License.", "MIT"),
    ("This work is licensed under the GNU General Public License, version 3", "GPL-3.0-only"),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0-only"),
    ("This work is licensed under the GNU General Public License, version 2.0 or later", "GPL-2.0-or-later"),
    ("distributed under the terms of the GNU Lesser General Public License, version 2.1", "LGPL-2.1-only"),
    ("You can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, "
     "either version 3 of the License, or (at your option) any later version.", "GPL-3.0-or-later"),
    ("it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3.", "AGPL-3.0-only"),
    ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
    ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
    ("licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "CC-BY-SA-3.0"),
    ("GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc.,\n 51 Franklin Street, "
     "Fifth Floor, Boston, MA 02110-1301 USA\n Everyone is permitted to copy and distribute verbatim copies\n of this license document, "
     "but changing it is not allowed.", "GPL-2.0"),
    ("2. Redistributions in binary form must reproduce the above copyright\n   notice, this list of conditions and the following disclaimer "
     "in the\n   documentation and/or other materials provided with the distribution.\n3. Neither the name of the University", "BSD-3-Clause"),
    ("* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
     "the documentation and/or other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY", "BSD-2-Clause"),
    ("The MIT License is short, and many prefer the Apache License, Version 2.0.", None),
    ("Licensed under the BSD 3-Clause Clear License", None),
]


def test_each_license_is_told_from_similar_ones(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["the", "license", "of", "version", "general", "public", "work", "x", "Größe,"]) for _ in range(n))
    rows = [(k, text if k < len(STATED) else f"{prose(k)} .\n{text.upper()} . x y {prose(40)}") for k, (text, _) in enumerate(STATED * 4)]
    rows += [(900, None), (901, ""), (902, "license"), (903, prose(30_000)), (0, STATED[0][0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as license")
    found = sorted((r.doc_id, r.license) for r in licenses.license_matches(docs).collect())
    wanted = [(k, name) for k, (_, name) in enumerate(STATED * 4) if name]
    assert found == sorted([*wanted, (0, "Apache-2.0")])


def test_equal_to_a_search_of_all_windows(spark):
    rng = random.Random(5)
    passages = rng.sample(PASSAGES, 30)
    pieces = [p.wording.split() for p in passages]

    def text():
        words = []
        for piece in rng.choices(pieces, k=6):
            words += rng.choice([["under", "the"], ["under"], ["or"]]) + [w for w in piece if rng.random() > 0.03]
            words += rng.choices(["the", "of", "public", "license", "2.0"], k=rng.randint(0, 20))
        return " ".join(words)

    rows = [(k, text()) for k in range(60)]
    wanted = set()
    for passage in passages:
        own = plain(passage.wording).split()
        length, own = licenses.window_length(len(own) - 1), set(zip(own, own[1:]))
        step = (length + 1) // 2
        for k, t in rows:
            words = plain(t).split()
            pairs = list(zip(words, words[1:]))
            for s in range(0, len(pairs), step):
                first = max(s - licenses.BESIDE, 0)
                said = " ".join(words[first : first + length + step + 1 + 2 * licenses.BESIDE])
                if len(own & set(pairs[s : s + length + step])) >= licenses.HELD * len(own) and re.search(passage.tells, said):
                    wanted.add((k, passage.license))
    found = licenses.license_matches(spark.createDataFrame(rows, "doc_id long, text string"), passages).collect()
    assert len(wanted) > 50 and {(r.doc_id, r.license) for r in found} == wanted


def test_no_documents_and_bad_passages(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.license_matches(docs).count() == 0
    with pytest.raises(ValueError):
        licenses.license_matches(docs, [Passage("x", "word", "word")])
