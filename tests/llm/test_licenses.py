import textwrap

from ledgersync.llm.licenses import WORDINGS, find_licenses, identify, notices


def test_versions_are_told_apart():
    assert identify("This work is licensed under the GNU General Public License, version 2.")[0] == "GPL-2.0"
    assert identify("This work is licensed under the GNU General Public License, version 3.")[0] == "GPL-3.0"
    assert identify("Licensed under CC BY-NC 4.0")[0] == "CC-BY-NC-4.0"
    assert identify("Licensed under CC BY-SA 4.0")[0] == "CC-BY-SA-4.0"
    assert identify("Licensed under CC BY-NC 3.0") is None
    assert identify("She got her driving license at last.") is None


def test_notices_in_their_usual_form():
    # The files and their author are made up for the test.
    for name, wording in WORDINGS:
        for width in (40, 72):
            lines = textwrap.indent(textwrap.fill(wording, width), " * ")
            text = f"/*\n * Copyright 2020 A. Writer\n{lines}\n */\nint main() {{ return 0; }}"
            found = list(notices(text))
            assert [n[0] for n in found] == [name], (name, wording, found)
            assert text[found[0][1] : found[0][2]].split()[-1].strip(".") in wording
    gpl = "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 2 of the License, or\n"
    assert [n[0] for n in notices(f"This file is free software; you can redistribute it and/or modify\n{gpl}(at your option) any later version.")] == ["GPL-2.0"]
    for name, title, version in (("LGPL-2.0", "Library", "2"), ("LGPL-2.1", "Lesser", "2.1")):
        lesser = gpl.replace("General", f"{title} General").replace("version 2", f"version {version}")
        assert [n[0] for n in notices(f"This library is free software; you can redistribute it and/or modify\n{lesser}(at your option) any later version.")] == [name]
    assert identify("Licensed under the GNU Affero General Public License, version 2") is None


def test_places_and_odd_texts(spark):
    notice = "Released under the MIT License."
    rows = [(1, f"Ünï text. {notice}\nAll rights reserved"), (2, None), (3, ""), (4, "licensed fishing"), (1, notice)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, license int")
    got = sorted((r.doc_id, r.start, r.end, r.license) for r in find_licenses(docs).collect())
    assert got == [(1, 0, 31, "MIT"), (1, 10, 41, "MIT"), (1, 42, 61, "proprietary")]
    assert find_licenses(docs.limit(0)).count() == 0
