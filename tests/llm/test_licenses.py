"""Licence notices in made-up texts."""

import pytest

from immolake.llm import licenses


@pytest.fixture(scope="module")
def templates():
    return licenses._templates(licenses.NOTICES)


@pytest.mark.parametrize("text, found", [
    (None, []),
    ("", []),
    ("A licence to thrill and a dog license.", []),
    ("# # Released under the MIT License. # #", ["MIT"]),
    ("Licensed under the Apache\n * License,\n * Version 2.0 (the rest)", ["Apache-2.0"]),
    ("Licensed under CC BY-NC-SA 4.0.\nLicensed under CC BY 3.0.\nLicensed under CC BY-ND 2.5", ["CC-BY-NC-SA-4.0", "CC-BY-3.0", "CC-BY-ND-2.5"]),
    ("Licensed under the GNU Lesser General Public License, version 3", ["LGPL-3"]),
    ("Licensed under the GNU Affero General Public License, version 3", ["AGPL-3"]),
    ("Released under the Elvis License.", []),
])
def test_notices(templates, text, found):
    assert [n.license for n in licenses.find_notices(text, templates)] == found


@pytest.mark.parametrize("text, found", [
    ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    ("Licensed under the Apache License, Version 2.0. Released under the MIT License.", ["Apache-2.0", "MIT"]),
    ("Licensed under the MIT License or the Apache License, Version 2.0, as you like.", ["MIT", "Apache-2.0"]),
    ("Licensed under the Apache License, Version 2.0 or the MIT License.", ["Apache-2.0", "MIT"]),
    ("Released under the MIT License. Released under the MIT License.", ["MIT", "MIT"]),
    ("Licensed under the Apache License 2.0. Licensed under the Apache License, Version 2.0", ["Apache-2.0", "Apache-2.0"]),
])
def test_neighbouring_notices(templates, text, found):
    assert [n.license for n in licenses.find_notices(text, templates)] == found


@pytest.mark.parametrize("text, found", [
    ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
    ("It is licensed under the terms of the MIT license.", ["MIT"]),
    ("Distributed under the terms of the MIT licence", ["MIT"]),
    ("Licensed under the GNU GPL, version 3", ["GPL-3"]),
    ("Licensed under the GPL v3", ["GPL-3"]),
    ("licensed under the Mozilla Public License 2.0", ["MPL-2.0"]),
    ("// SPDX-License-Identifier: GPL-2.0-or-later\nint x;", ["GPL-2.0-or-later"]),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause */", ["MIT", "Apache-2.0", "BSD-3-Clause"]),
    ("# SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note", ["GPL-2.0"]),
    ("GNU Lesser General Public License, version 3", ["LGPL-3"]),
    ("the GNU Lesser General Public License v2.1", ["LGPL-2.1"]),
    ("dual licensed under the MIT and Apache 2.0 licenses", ["MIT", "Apache-2.0"]),
    ("License: MIT", ["MIT"]),
    ("This package is MIT licensed.", ["MIT"]),
    ("BSD 3-Clause License", ["BSD-3-Clause"]),
    ("ISC license", ["ISC"]),
    ("Eclipse Public License 2.0", ["EPL-2.0"]),
    ("Not licensed under the MIT License", []),
    ("Licensed under the Apache License", []),
    ("Licensed under the Open Elvis License 2.0", []),
    ("Licensed under the Elvis Public License, version 2", []),
    ("We licensed a tune from MIT.", []),
    ("Licensed under CC0 1.0", []),
])
def test_wordings(templates, text, found):
    assert [n.license for n in licenses.find_notices(text, templates)] == found


def test_every_template_is_found_in_other_text(templates):
    for name, notice in licenses.NOTICES:
        text = f"Some words of the page stand before it. {notice.replace('#', '4.1')}. And some more of them come after it."
        assert [n.license for n in licenses.find_notices(text, templates)] == [name.replace("#", "4.1")], notice


def test_tables(spark):
    notice = "Released under the MIT License"
    rows = [(1, f"x {notice}.", "old"), (1, f"x {notice}.", "old"), (None, "word " * 300_000 + notice, None), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = sorted((r.doc_id or 0, r.start, r.notice) for r in licenses.scan(docs).collect())
    assert found == [(0, 1_500_000, notice), (1, 2, notice), (1, 2, notice)]
    assert licenses.scan(docs.limit(0)).collect() == []
