from lotwise.llm.licenses import NoticeFinder, TEMPLATES, find_licenses


def names(text):
    return [n.license for n in NoticeFinder(TEMPLATES).find(text)]


def test_wording_decides():
    lead = "Some words that stand before the notice and after it. " * 3
    for name, _, text in TEMPLATES:
        assert names(lead + text + " " + lead) == [name], text
    assert names("the code is licensed under the terms of the MIT License") == ["MIT"]
    assert names("licensed under the GNU Lesser General Public License, version 3") == ["LGPL-3.0"]
    assert names("Licensed under the Apache License, Version 1.1.") == []
    assert names("she renewed her driving license") == names("") == names(None) == []
    assert sorted(names("Released under the MIT License. " + lead + "All rights reserved.")) == ["All rights reserved", "MIT"]


def test_all_notices_of_a_block():
    assert sorted(names("Released under the MIT License or the GNU General Public License, version 2.")) == ["GPL-2.0", "MIT"]
    text = "This program is licensed under the GNU General Public License, version 3. All rights reserved."
    assert sorted(names(text)) == ["All rights reserved", "GPL-3.0"]


def test_usual_headers_are_recognised():
    assert names("# SPDX-License-Identifier: MIT") == ["MIT"]
    assert names("// SPDX-License-Identifier: GPL-2.0-or-later") == ["GPL-2.0"]
    assert names("BSD 3-Clause License") == ["BSD"]
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
              "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")
    assert names(header) == ["GPL-2.0"]
    assert names("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.") == ["CC-BY-SA-4.0"]


def test_rows(documents):
    found = find_licenses(documents([(1, "a\nReleased under the MIT License."), (1, "a\nReleased under the MIT License."),
                                     (None, "All rights reserved."), (2, None), (3, ""), (4, "x " * 100000)])).collect()
    assert sorted((r.doc_id or 0, r.license) for r in found) == [(0, "All rights reserved"), (1, "MIT"), (1, "MIT")]
    assert find_licenses(documents([])).count() == 0
