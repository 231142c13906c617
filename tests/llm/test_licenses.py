"""Licence notices and their inheritance along directories, on a small invented file tree."""

from __future__ import annotations

from giftgrid.llm.licenses import BSD_DISCLAIMER, BSD_NAMES, BSD_TERMS, scan_licenses

SCHEMA = "doc_id long, path string, text string, license string"
PROSE = "The river ran past the old mill. "


def test_own_and_inherited(spark):
    files = [
        (1, "a/LICENSE", "Licensed under the Apache License, Version 2.0.", None),
        (2, "a/b/c/x.txt", PROSE, None),
        (3, "a/b/LICENSE.md", PROSE * 30 + "\nLicensed under CC BY-NC 4.0.\n" + PROSE, None),
        (4, "a/y.txt", "This work is licensed under the GNU General Public License, version 3.\n" + PROSE * 900, None),
        (5, "other/z.txt", "The licence of this version is public.", None),
        (6, None, None, None),
        (7, "a/b2/w", None, None),
        (8, "top", "", None),
    ]
    rows = scan_licenses(spark.createDataFrame(files + files[1:2], SCHEMA)).collect()
    found = {r.doc_id: (r.license, r.basis, r.license_dir) for r in rows}
    assert found == {
        1: ("Apache-2.0", "own", None),
        2: ("CC-BY-NC-4.0", "inherited", "a/b"),
        3: ("CC-BY-NC-4.0", "own", None),
        4: ("GPL-3.0", "own", None),
        5: (None, None, None),
        6: (None, None, None),
        7: ("Apache-2.0", "inherited", "a"),
        8: (None, None, None),
    }


def test_notices_in_other_words(spark):
    gpl = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n"
    bsd = BSD_TERMS.replace(". ", ".\n\n")
    files = {
        "mit/a.txt": (PROSE + "\nReleased under the MIT License.\n" + PROSE, "MIT"),
        "mit/LICENSE": ("MIT License\n\nCopyright (c) 2020 Some Body\n", "MIT"),
        "mit/sub/b.txt": (PROSE, "MIT"),
        "gpl/COPYING": (gpl + "Everyone is permitted to copy this document.\n" + PROSE * 50, "GPL-3.0"),
        "gpl/c.txt": (PROSE, "GPL-3.0"),
        "x/gpl2.c": ("/*\n * Released under the terms of the GNU\n * General Public License, version 2.\n */\n", "GPL-2.0"),
        "x/lgpl": ("The library is distributed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        "x/agpl": ("GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3", "AGPL-3.0"),
        "x/apache": ("Copyright 2020 Some Body. Released under the Apache License,\nversion 2.0.", "Apache-2.0"),
        "x/mpl": ("Mozilla Public License Version 2.0\n=====", "MPL-2.0"),
        "x/by": ("This text is licensed under CC BY 4.0", "CC-BY-4.0"),
        "x/nc": ("Released under a Creative Commons Attribution-NonCommercial 4.0 License", "CC-BY-NC-4.0"),
        "x/sa": ("Published under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        "bsd2/LICENSE": ("Copyright 2020 Some Body\n\n" + bsd + BSD_DISCLAIMER, "BSD-2-Clause"),
        "bsd3/LICENSE": ("Copyright 2020 Some Body\n\n" + bsd + BSD_NAMES.replace("the copyright holder", "Some Body") + "\n\n" + BSD_DISCLAIMER, "BSD-3-Clause"),
        "y/prose": ("Er kam mit.\nmit\nThe general public has no license.", None),
    }
    rows = [(i, path, text, None) for i, (path, (text, _)) in enumerate(files.items())]
    rows += [(100 + i, f"z/{i}", PROSE + "Wir gehen mit dem Hund in the park of this town, by and under the bridge.", None) for i in range(200)]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {path: found[path] for path in files} == {path: license for path, (_, license) in files.items()}


def test_identifiers_and_denials(spark):
    files = {
        "a/1": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        "a/2": ("# License: GPL-3.0-or-later\n", "GPL-3.0"),
        "a/3": ("This tool is new.\nMIT licensed\n", "MIT"),
        "a/4": ("SPDX-License-Identifier: CC0-1.0", "CC0-1.0"),
        "a/5": ("Released under the ISC License.", "ISC"),
        "a/6": ("This is not released under the MIT License.", None),
        "a/7": ("The parts are no longer available under the terms of the Apache License, Version 2.0.", None),
        "a/8": ("license" + "\n" * 1_000_000 + "Released under the MIT License.", "MIT"),
    }
    rows = [(i, path, text, None) for i, (path, (text, _)) in enumerate(files.items())]
    rows += [(100 + i, f"z/{i}", PROSE, None) for i in range(100)]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {path: found[path] for path in files} == {path: license for path, (_, license) in files.items()}


def test_no_files(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
