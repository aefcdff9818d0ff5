"""Licence notices among ordinary lines."""

from pickkpi.llm import licences

from .rows import SCHEMA, ODD, prose


def test_notices_are_found_and_ordinary_lines_are_not(spark):
    # Made-up documents: prose with one notice, and prose that only speaks of licences.
    notices = {
        100: ("Released under the MIT License.", "mit"),
        101: ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
        102: ("This file is licensed under the Apache License, Version 2.0.", "apache-2.0"),
        103: ("This work is licensed under the GNU General Public License, version 3.", "gpl"),
        104: ("Redistribution and use in source and binary forms, with or without modification, are permitted.", "bsd"),
    }
    rows = [(i, f"{prose(i, 60)}\n{n}\n{prose(i + 50, 40)}", "x", "y", None) for i, (n, _) in notices.items()]
    rows += [(i, prose(i, 80) + "\nThe licence of the pub was renewed under new terms.", "x", "y", None) for i in range(200, 230)]
    rows += [(i, t, "x", "y", None) for i, t in ODD]
    got = licences.licence_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(i, family) for i, (_, family) in notices.items()}
    assert all(0.5 <= r.probability <= 1 for r in got)


def test_no_documents(spark):
    assert licences.licence_notices(spark.createDataFrame([], SCHEMA)).count() == 0


def test_notices_with_other_text_on_their_line(spark):
    # Made-up lines: a notice after other sentences or inside one, short tags, and a tag of another licence.
    text = prose(300, 400).replace("\n", " ")
    notices = {
        1: ("Copyright (c) 2021 Jane Doe. Released under the MIT License.", {"mit"}),
        2: ("SPDX-License-Identifier: MIT", {"mit"}),
        3: ("# SPDX-License-Identifier: Apache-2.0", {"apache-2.0"}),
        4: (f"{text}. Licensed under CC BY-SA 4.0.", {"cc-by-sa"}),
        5: (f"{text.replace('.', '')} released under the MIT License", {"mit"}),
        6: ("The code is released under the MIT License. The text is licensed under CC BY 4.0.", {"mit", "cc-by"}),
        7: ("SPDX-License-Identifier: ISC", set()),
    }
    rows = [(i, n, "x", "y", None) for i, (n, _) in notices.items()]
    rows += [(i, prose(i, 80), "x", "y", None) for i in range(200, 260)]
    got = {}
    for r in licences.licence_notices(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault(r.doc_id, set()).add(r.licence)
    assert got == {i: families for i, (_, families) in notices.items() if families}


def test_every_ordinary_line_is_learnt_from(spark, monkeypatch):
    # Made-up lines; more of them than any fixed number of examples would take.
    lines = spark.range(12000).selectExpr("concat('Plain words of line ', id) AS line")
    rows = []
    fit = licences.Pipeline.fit
    monkeypatch.setattr(licences.Pipeline, "fit", lambda self, data: rows.append(data.count()) or fit(self, data))
    licences.train(lines)
    even = lines.where("xxhash64(line) % 2 = 0").count()
    known = sum(len(texts) for texts in licences.TEMPLATES.values()) + len(licences.NO_LICENCE)
    assert rows == [even + known] and even > 5000
