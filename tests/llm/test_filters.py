"""Toxicity, secrets, licences and benchmark passages."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sightline.llm import decontaminate, licenses, secrets, toxicity

ODD = [(None, None), (1, None), (2, ""), (3, "x"), (3, "x"), (4, "word " * 30_000)]


def test_held_out_texts_are_graded(spark, data_root):
    """Fitted on half of the labelled texts, the model tells the other half apart."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = toxicity.fit_severity(docs, labels.filter("doc_id % 2 = 0"))
    scored = toxicity.with_severity(docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model)
    right = F.avg(((F.col("severity") >= toxicity.TOXIC_FROM) == (F.col("toxic") == 1)).cast("int"))
    assert scored.agg(right).first()[0] >= 0.95


def test_toxicity_of_odd_rows_and_no_labels(spark, documents):
    docs = documents(ODD)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(ODD)
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def expected_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGNED, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secret_formats_equal_plain_matching(documents):
    # Credentials made up for the test.
    texts = [
        'é😀 Token="abc123def" token=token: abcdefgh', "AKIA" + "Z9" * 8 + " AKIAshort AKIA" + "Q" * 30, "0123456789abcdef" * 2 + "g",
        "password=short api_key : 'aaaaaaaaaaaaaaaaaaaaaaaaaaaa'", "secret=x", None, "",
    ]
    found = secrets.with_secrets(documents(enumerate(texts)), [0.0] * 4900).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["base"]] for r in found} == {i: expected_spans(t or "") for i, t in enumerate(texts)}
    assert all(r["secrets"] == r["base"] for r in found)


def test_random_strings_are_told_from_identifiers(documents):
    # Credentials made up for the test.
    words = "internationalization_support configuration_manager_factory " * 3
    docs = documents([(i, f"{words} token=q7Zk2Xv9Lw4Rt8Bn{i} password=J3hG6fD1sA5pO0iU{i}") for i in range(30)])
    ratios = secrets.train(docs)
    text = "configuration_support_manager then Zk9Xv2Rt7Lw4Bn8Q3hG6f"
    (row,) = secrets.with_secrets(documents([(1, text)]), ratios).collect()
    assert [text[s["start"] : s["end"]] for s in row["secrets"]] == ["Zk9Xv2Rt7Lw4Bn8Q3hG6f"]
    assert secrets.train(docs.limit(0)) == [0.0] * 68**2


def test_licences_are_named_by_their_sentences(documents):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software. The above copyright notice "
        'and this permission notice shall be included in all copies.\n\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY.'
    )
    rows = [(1, mit), (2, "Licensed under the Apache License, Version 2.0.\nReleased under the MIT License."), (3, "No licence here."), *ODD[:3]]
    found = {r["text"]: r["licenses"] for r in licenses.with_licenses(documents(rows)).collect()}
    assert found[mit] == ["MIT"] and found[rows[1][1]] == ["Apache-2.0", "MIT (notice)"]
    assert found[rows[2][1]] == found[None] == found[""] == []


BSD = (
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
    "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n\n{}THIS SOFTWARE IS PROVIDED BY "
    'THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS\nOR IMPLIED WARRANTIES ARE DISCLAIMED.'
)
ENDORSE = "3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to {} products.\n\n"
GNU = (
    "This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as "
    "published by\n# the Free Software Foundation{} version {}, or\n# (at your option) any later version."
)
#: What the licences' own texts and headers say, by the name to find.
STANDARD = [
    ("BSD-2-Clause", BSD.format("")),
    ("BSD-3-Clause", BSD.format(ENDORSE.format("endorse or promote"))),
    ("BSD-3-Clause", BSD.format(ENDORSE.format("promote"))),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.\n\n"
        'THE SOFTWARE IS PROVIDED "AS\nIS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.',
    ),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with it.'),
    ("GPL-2.0", GNU.format(";", "", ";\n# either", "2 of the License")),
    ("GPL-2.0", GNU.format(";", "", "; either", "2")),
    ("GPL-2.0", GNU.format(";", "", ";", "2 of the License")),
    ("GPL-3.0", GNU.format(";", "", "; either", "3 of the License")),
    ("GPL-3.0", GNU.format(":", "", ", either", "3 of the License")),
    ("LGPL", GNU.format(";", "Lesser ", "; either", "2.1 of the License")),
    ("AGPL-3.0", GNU.format(":", "Affero ", ", either", "3 of the License")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy was not distributed, get one."),
    ("CC-BY-NC-SA", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has applied Creative Commons\nZero to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public\ndomain."),
]


def test_standard_texts_are_named(documents):
    found = licenses.with_licenses(documents(enumerate(text for _, text in STANDARD))).collect()
    assert {r["doc_id"]: r["licenses"] for r in found} == {i: [name] for i, (name, _) in enumerate(STANDARD)}
    (two,) = licenses.with_licenses(documents([(1, "Released under the MIT License; parts are licensed under CC BY 4.0.")])).collect()
    assert two["licenses"] == ["MIT (notice)", "CC-BY"]


ITEM = "the quick brown fox jumps over the lazy dog while seven wise owls watch from a tall old oak tree near the river"


def test_passages_with_test_items_are_found(spark, documents):
    near = ITEM.replace("river", "lake")
    half = " ".join(ITEM.split()[:11])
    filler = "some other words about nothing in particular and then more of them " * 40
    docs = documents([(1, filler + ITEM.upper() + filler), (2, near), (3, half + " " + filler), (4, filler), *ODD])
    items = spark.createDataFrame(
        [(10, ITEM, None), (11, "what is it", "an unseen answer"), (12, None, None), (13, "", ""), (14, ITEM, "forty two it is")],
        "item_id long, question string, answer string",
    )
    found = decontaminate.with_test_items(docs, items).filter(F.size("test_items") > 0)
    assert {r["doc_id"]: r["test_items"] for r in found.collect()} == {1: [10], 2: [10]}
    assert decontaminate.with_test_items(docs, items.limit(0)).filter(F.size("test_items") > 0).count() == 0


def test_retrieval_loses_no_item(data_root, spark):
    """The index returns every item that scores 1 or more by plain addition."""
    texts = [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").collect()]
    items = decontaminate.TestItems((i, t, None) for i, t in enumerate(texts))
    passages = [decontaminate.words_of(a + " " + b) for a, b in zip(texts, texts[1:])]
    for index in items.indexes:
        for passage in passages:
            scores = [
                sum(x for w in {*passage} for at, x in zip(index.items.get(w, ()), index.weights.get(w, ())) if at == i)
                for i in range(len(index.entries))
            ]
            assert {i for i, x in enumerate(scores) if x >= 1 + 1e-9} <= set(index.retrieve(passage))


#: A licence's own text, shortened: its title, and a sentence that names others.
OWN_TEXTS = [
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nUse the GNU Lesser General Public License instead of this License."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nUse the GNU Lesser General Public License instead."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999\n\nIt is the GNU General Public License, version 2, made lesser."),
    ("MPL-2.0", "Mozilla Public License Version 2.0\n=====\n\n\"Secondary License\" means the GNU General Public License, Version 2.0 or Version 3.0."),
]


def test_a_licences_own_text_gives_only_its_name(documents):
    rows = [(i, f"# x\n\n{text}\n\n{extra}") for i, (_, text) in enumerate(OWN_TEXTS) for extra in ("", "Released under the MIT License.")]
    found = {r["text"]: r["licenses"] for r in licenses.with_licenses(documents(rows)).collect()}
    for i, text in rows:
        assert found[text] == [OWN_TEXTS[i][0], *["MIT (notice)"] * ("MIT" in text)]
