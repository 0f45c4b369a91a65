"""Licence recognition: full texts, notices in comments, gaps and odd rows."""

import os
import re
import textwrap

from pyspark.sql import functions as F

from listingforge.llm import licenses, queries
from tests.llm.frames import documents

S = licenses.SENTENCES


def found(spark, texts):
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    return [(r.licenses, r.n_matches) for r in rows]


def test_full_texts_and_notices(spark):
    wrapped = "\n".join("# " + line for part in ("mit_grant", "mit_notice", "mit_as_is")
                        for line in [*textwrap.wrap(S[part], 60), ""])
    apache = (S["apache_grant"] + "\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0"
              "\n\n" + S["apache_as_is"])
    bsd = f"{S['bsd_grant']}\n1. {S['bsd_source']}\n2. {S['bsd_binary']}"
    assert found(spark, [
        "def f(): pass\n" + wrapped, apache, bsd, f"{bsd}\n3. {S['bsd_names']}",
        "no full stop\nReleased under the MIT License.\nmore", "released  UNDER the\nMIT license!",
        "Released under the MIT License. " * 3 + S["cc_by"],
    ]) == [(["MIT"], 1), (["Apache-2.0"], 1), (["BSD-2-Clause"], 1), (["BSD-3-Clause"], 1),
           (["MIT"], 1), (["MIT"], 1), (["MIT", "CC-BY-4.0"], 4)]


def test_notices_are_found_whatever_stands_around_them(spark):
    assert found(spark, [
        "# Released under the MIT License\nimport os", "(c) 2020 Foo, released under the MIT License.",
        "/* Foo is released under the MIT License, see LICENSE */ int x;",
        "Foo, released under the\n * MIT License and written by Bar", "Released under the MIT License\n" * 2,
    ]) == [(["MIT"], 1)] * 4 + [(["MIT"], 2)]


def test_common_licences_are_known(spark):
    lesser = ("This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU "
              "Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of "
              "the License, or (at your option) any later version.")
    notices = {
        "Licensed under the MIT License.": "MIT", "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": "GPL-2.0-or-later",
        lesser: "LGPL-2.1-or-later", "Distributed under the GNU AGPLv3+.": "AGPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 3 or later.": "GPL-3.0-or-later",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        "made available under the terms of the Eclipse Public License 2.0 which is": "EPL-2.0",
        "Released under CC BY-SA 4.0": "CC-BY-SA-4.0", "CC0 1.0 Universal\n\nStatement of Purpose": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        f"{S['bsd_grant']}\n1. {S['bsd_source']}\n2. {S['bsd_binary']}\n3. "
        + S["bsd_names"].replace("the copyright holder", "Foo Inc."): "BSD-3-Clause",
        "License: ISC": "ISC", "   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org": "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n" + "Terms. " * 9 + "\n\n<one line to give the program's "
        "name and a brief idea of what it does.>\nCopyright (C) <year>\n\n" + S["gpl3_or_later"]: "GPL-3.0-only",
    }
    assert found(spark, list(notices)) == [([spdx], 1) for spdx in notices.values()]


def test_choices_of_licences_and_older_versions(spark):
    advertising = (f"{S['bsd_grant']}\n1. {S['bsd_source']}\n2. {S['bsd_binary']}\n3. {S['bsd_advertising']}\nThis product "
                   f"includes software developed by Foo.\n4. {S['bsd_names']}")
    notices = {
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "Dual-licensed under MIT and Apache-2.0.": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "# SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause) AND ISC\nimport os": ["GPL-2.0-only", "BSD-3-Clause", "ISC"],
        advertising: ["BSD-4-Clause"], "Licensed under CC BY 2.5.": ["CC-BY-2.5"],
        "Licensed under the Mozilla Public License, Version 1.1": ["MPL-1.1"], "Released under the CDDL 1.0.": ["CDDL-1.0"],
        "This font is licensed under the SIL Open Font License, Version 1.1.": ["OFL-1.1"],
        "and MIT or ISC are schools. Licensed under the terms of a treaty, MIT and Apache tribes traded.": [],
    }
    assert found(spark, list(notices)) == [(names, len(names)) for names in notices.values()]


def test_odd_tables(spark):
    docs = documents(spark, ["Licensed under the MIT License."] * 2).withColumn("licenses", F.lit(1))
    rows = licenses.scan_licenses(docs.unionByName(docs)).collect()
    assert [r.licenses for r in rows] == [["MIT"]] * 4
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def test_parts_alone_and_far_apart_do_not_match(spark):
    far = f"{S['bsd_grant']}\n\n{'Other. ' * 9}{S['bsd_source']} {S['bsd_binary']}"
    assert found(spark, [S["mit_notice"], far, None, "", "He is released under the MIT License plan.", "x" * 200_000]) == [
        ([], 0)] * 6


def test_every_notice_of_a_table_is_found(spark, medium_dir):
    notices = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Released under the MIT License.": "MIT",
               "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
               "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only"}
    texts = {r.doc_id: r.text for r in
             spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).collect()}
    want = {i: [notices[n] for n in re.findall("|".join(map(re.escape, notices)), t)] for i, t in texts.items()}
    rows = queries.document_licenses(spark, medium_dir).collect()
    assert sum(map(bool, want.values())) > 5
    assert {r.doc_id: (r.licenses, r.n_matches) for r in rows} == {
        i: (list(dict.fromkeys(w)), len(w)) for i, w in want.items()}
