"""Licence recognition: known sentences in a known order.

A text is split into sentences, each is normalised and looked up among the known
licence sentences, and the sequence of their names is matched against rules. A
longer rule goes before the shorter ones inside it, so a full licence text is not
reported as the fragments it has in common with others.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingforge.llm.tables import whole_text

#: Sentences of licence texts and notices, by a short name.
SENTENCES = {
    "mit_grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software '
                 'and associated documentation files (the "Software"), to deal in the Software without restriction, '
                 'including without limitation the rights to use, copy, modify, merge, publish, distribute, '
                 'sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is '
                 'furnished to do so, subject to the following conditions:',
    "mit_notice": 'The above copyright notice and this permission notice shall be included in all copies or '
                  'substantial portions of the Software.',
    "mit_as_is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
                 'NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND '
                 'NONINFRINGEMENT.',
    "mit_name": "Released under the MIT License.",
    "mit_file": "This file is licensed under the MIT License.",
    "apache_grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                    'in compliance with the License.',
    "apache_as_is": 'Unless required by applicable law or agreed to in writing, software distributed under the '
                    'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
                    'express or implied.',
    "apache_name": "Licensed under the Apache License, Version 2.0.",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd_source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd_advertising": "All advertising materials mentioning features or use of this software must display the "
                       "following acknowledgement:",
    "bsd_names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                 "or promote products derived from this software without specific prior written permission.",
    "gpl2_or_later": "This program is free software; you can redistribute it and/or modify it under the terms of the "
                     "GNU General Public License as published by the Free Software Foundation; either version 2 of "
                     "the License, or (at your option) any later version.",
    "gpl3_or_later": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                     "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                     "the License, or (at your option) any later version.",
    "gnu_example": "one line to give the program's name and a brief idea of what it does.",
    "cc_by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc_by_nc_name": "Licensed under CC BY-NC 4.0.",
}

#: Titles and key sentences that show a licence (SPDX identifier) by themselves.
KEY_SENTENCES = {
    "Apache License Version 2.0, January 2004": "Apache-2.0",
    "GNU General Public License Version 2, June 1991": "GPL-2.0-only",
    "GNU General Public License Version 3, 29 June 2007": "GPL-3.0-only",
    "GNU Lesser General Public License Version 2.1, February 1999": "LGPL-2.1-only",
    "GNU Lesser General Public License Version 3, 29 June 2007": "LGPL-3.0-only",
    "GNU Affero General Public License Version 3, 19 November 2007": "AGPL-3.0-only",
    "Mozilla Public License Version 2.0": "MPL-2.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
    "Eclipse Public License - v 1.0": "EPL-1.0",
    "Eclipse Public License - v 2.0": "EPL-2.0",
    "Boost Software License - Version 1.0 - August 17th, 2003": "BSL-1.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted.": "0BSD",
    "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original "
    "software.": "Zlib",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "CC0 1.0 Universal": "CC0-1.0",
    "has waived all copyright and related or neighboring rights": "CC0-1.0",
}

#: What notices such as "licensed under the ..." call a licence.
NAMES = {
    "MIT": ["MIT License", "MIT", "Expat License", "MIT/X11 License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License v2",
                   "Apache 2.0 License", "Apache 2.0", "Apache-2.0", "Apache 2 License", "Apache Software License 2.0",
                   "Apache Software License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause", "2-Clause BSD License", "Simplified BSD License",
                     'BSD 2-Clause "Simplified" License', "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause", "3-Clause BSD License", "New BSD License",
                     "Modified BSD License", "Revised BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "BSD-4-Clause": ["BSD 4-Clause License", "BSD-4-Clause", "4-Clause BSD License", "Original BSD License",
                     'BSD 4-Clause "Original" or "Old" License'],
    "0BSD": ["0BSD", "Zero-Clause BSD License", "BSD Zero Clause License"],
    "ISC": ["ISC License", "ISC"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "SIL OFL 1.1", "OFL-1.1"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "Zlib": ["zlib License", "zlib"],
    "Unlicense": ["Unlicense", "Unlicense License"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal",
                "Creative Commons CC0 1.0 Universal", "Creative Commons Zero License"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic-2.0"],
} | {f"MPL-{v}": [f"Mozilla Public License{by}{v}" for by in (", Version ", " ", ", v. ", " v")] + [
        f"MPL {v}", f"MPL v{v}", f"MPLv{v.removesuffix('.0')}"] for v in ("1.0", "1.1", "2.0")
} | {f"CDDL-{v}": [f"{name}{by}{v}" for by in (", Version ", " ", " v") for name in (
        "Common Development and Distribution License", "Common Development and Distribution License (CDDL)", "CDDL")]
     for v in ("1.0", "1.1")
} | {f"EPL-{v}": [f"Eclipse Public License {v}", f"Eclipse Public License v{v}", f"Eclipse Public License v. {v}",
                  f"Eclipse Public License, Version {v}", f"EPL {v}", f"EPL v{v}"] for v in ("1.0", "2.0")
} | {f"CC-{short}-{v}": [f"CC {short} {v}", f"Creative Commons {long} {v}", *(
        f"Creative Commons {long} {v} {place}{end}" for place in ("International", "Unported", "Generic")
        for end in ("", " License", " Public License")), f"Creative Commons {long} {v} License"]
     for short, long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                         "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                         "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
     for v in ("1.0", "2.0", "2.5", "3.0", "4.0")}

for _short, _long, _versions in (("GPL", "General", ("2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
                                 ("AGPL", "Affero General", ("3.0",))):
    for _v in _versions:
        _plain = _v.removesuffix(".0")
        _called = [f"{name}{v}" for name in (f"GNU {_long} Public License", f"GNU {_short}", _short)
                   for n in {_v, _plain} for v in (f" version {n}", f" v{n}", f" {n}", f"v{n}")]
        _published = f"GNU {_long} Public License as published by the Free Software Foundation"
        NAMES[f"{_short}-{_v}-only"] = [*_called, f"{_short}-{_v}-only", f"{_published}, version {_plain}",
                                        f"{_published}; version {_plain} of the License"]
        NAMES[f"{_short}-{_v}-or-later"] = [
            *(f"{name} {later}" for name in _called
              for later in ("or later", "or any later version", "or (at your option) any later version")),
            f"{_published}; either version {_plain} of the License, or (at your option) any later version"]

#: Sequences of sentences that make a licence (SPDX identifiers).
RULES = [
    (("mit_grant", "mit_notice", "mit_as_is"), "MIT"),
    (("mit_name",), "MIT"),
    (("mit_file",), "MIT"),
    (("apache_grant", "apache_as_is"), "Apache-2.0"),
    (("apache_grant",), "Apache-2.0"),
    (("apache_name",), "Apache-2.0"),
    (("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_names"), "BSD-4-Clause"),
    (("bsd_grant", "bsd_source", "bsd_binary", "bsd_names"), "BSD-3-Clause"),
    (("bsd_grant", "bsd_source", "bsd_binary"), "BSD-2-Clause"),
    (("gpl2_or_later",), "GPL-2.0-or-later"),
    (("gpl3_or_later",), "GPL-3.0-or-later"),
    (("cc_by",), "CC-BY-4.0"),
    (("cc_by_nc_name",), "CC-BY-NC-4.0"),
]

RULES += [((f"is_{spdx}",), spdx) for spdx in sorted({*KEY_SENTENCES.values(), *NAMES})]
# The GNU licences end with a notice to copy; it says nothing about the text around it.
RULES += [(("gnu_example", name), "") for name in
          ("gpl2_or_later", "gpl3_or_later", "is_LGPL-2.1-or-later", "is_AGPL-3.0-or-later")]

#: Sentences that may stand between two of a rule, such as list numbers and addresses.
MAX_GAP = 3

_BREAK, _KNOWN = "\u2029", "\u2028"
_LEADER = r"[\s#*/;>-]*"
#: Words that may follow a notice on its line.
_FOLLOWING = ("and|or|but|by|with|without|as|see|for|which|that|in|at|on|to|from|unless|except|while|where|if|is|are|"
              "was|has|have|can|may|it|you|we|this|these|the|a|an|all|copyright|c")


def _normal_python(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


#: The words of a notice before the name of the licence.
_UNDER = (r"(?:(?:licen[sc]ed|released|distributed|available|published|provided|redistribute it and or modify it) under "
          r"(?:the )?(?:terms (?:and conditions )?of )?(?:either (?:of )?|both )?(?:the |an )?|spdx license identifier "
          r"|license )")
#: The words between two licences of one notice.
_OR = r"(?:(?:and or|or|and) )?(?:(?:under )?(?:the |an ))?"


def _known_sentences() -> dict[str, str]:
    """The name of each known sentence by its normal form; notices begin with "under"."""
    # The clause usually names an organisation; the words after it are the same.
    any_holder = SENTENCES["bsd_names"].partition("copyright holder ")[2]
    return ({_normal_python(s): name for name, s in SENTENCES.items()} | {_normal_python(any_holder): "bsd_names"}
            | {_normal_python(s): f"is_{spdx}" for s, spdx in KEY_SENTENCES.items()}
            | {"under " + _normal_python(n): f"is_{spdx}" for spdx, names in NAMES.items() for n in names})


def _known_pattern() -> str:
    """Matches the words of any known sentence, whatever signs are between them.

    No word may follow on the same line that could belong to the last one, as in
    "the MIT License plan"; a word such as "and" may. Another licence right behind a
    notice, as in "the MIT License or the ISC License", is a notice too.
    """
    by_first: dict[str, list[str]] = {}
    gap = "[^A-Za-z0-9]++"
    for words in sorted((s.split() for s in _known_sentences()), key=len, reverse=True):
        by_first.setdefault(words[0], []).append("".join(gap + w for w in words[1:]))
    names = "|".join(rest.removeprefix(gap) for rest in by_first.pop("under"))
    known = "|".join(f"{first}(?:{'|'.join(rests)})" for first, rests in by_first.items())
    known += f"|{_UNDER.replace(' ', gap)}(?:{names})"
    another = rf"(?!\A)\G{gap}{_OR.replace(' ', gap)}(?:{names})"
    return rf"(?i)(?:(?<![a-z0-9])(?:{known})|{another})(?![a-z0-9]|\.[0-9]|[ \t]+(?!(?:{_FOLLOWING})\b)[a-z0-9])"


def sentences(text: Column) -> Column:
    """The sentences of a text; known ones begin with a mark and are in normal form.

    A full stop or a blank line ends a sentence, but not inside a known one, which
    stands for itself inside a line or next to one without a full stop.
    """
    later = F.regexp_replace(text, r"(?i)(GPL[ -]?v?\d(?:\.\d)?)\+", "$1 or later")
    pieces = F.split(F.regexp_replace(later, _known_pattern(), f"{_BREAK}{_KNOWN}$0{_BREAK}"), _BREAK)
    apart = F.flatten(F.transform(pieces, lambda p: F.when(p.startswith(_KNOWN), F.array(F.concat(
        F.lit(_KNOWN), F.trim(F.regexp_replace(F.lower(p), "[^a-z0-9]+", " "))))).otherwise(
        F.split(p, rf"\n{_LEADER}\n|(?<=[.!?])\s+"))))
    return F.filter(apart, lambda s: s.rlike("[A-Za-z0-9]"))


def found_sentences(text: Column, max_gap: int = MAX_GAP) -> Column:
    """The names of the known sentences in reading order, each followed by a space;
    a bar stands where more than ``max_gap`` other sentences lie between two."""
    names = _known_sentences()
    lookup = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    hits = F.filter(F.transform(sentences(text), lambda s, i: F.struct(i.alias("at"), s.alias("sentence"))),
                    lambda h: h["sentence"].startswith(_KNOWN))
    hits = F.transform(hits, lambda h: F.struct(h["at"].alias("at"), F.substr(h["sentence"], F.lit(2)).alias("sentence")))
    named = F.filter(F.transform(hits, lambda h: F.struct(h["at"].alias("at"), F.coalesce(
        lookup[h["sentence"]], lookup[F.regexp_replace(h["sentence"], "^" + _UNDER, "under ")],
        lookup[F.regexp_replace(h["sentence"], "^" + _OR, "under ")]).alias("name"))),
        lambda h: h["name"].isNotNull())
    earlier = F.concat(F.array(F.lit(None).cast("int")), F.transform(named, lambda h: h["at"]))
    return F.array_join(F.zip_with(named, earlier, lambda h, last: F.when(h.isNotNull(), F.concat(
        F.when(h["at"] - last - 1 > max_gap, "| ").otherwise(""), h["name"], F.lit(" ")))), "")


def matched_licenses(found: Column) -> Column:
    """The licences whose rules match a sequence of sentence names, in order."""
    rules = sorted(((" ".join(names) + " ", spdx) for names, spdx in RULES), key=lambda r: -r[0].count(" "))
    lookup = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    pattern = r"\b(?:" + "|".join(re.escape(rule) for rule, _ in rules) + ")"
    return F.filter(F.transform(F.regexp_extract_all(found, F.lit(pattern), F.lit(0)), lambda rule: lookup[rule]),
                    lambda spdx: spdx != "")


def scan_licenses(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the licences in every whole text.

    Returns one row per input row: ``doc_id``, ``licenses`` (SPDX identifiers in
    order of first appearance, each once), ``n_matches`` (rules matched, repeats
    included) and ``sentences`` (the known sentences found). A null or empty text
    has none. Other columns are ignored, and an empty table gives an empty result.
    """
    found = documents.select(F.col(id_column).alias("doc_id"),
                             found_sentences(whole_text(text_column)).alias("sentences"))
    return (found.withColumn("matches", matched_licenses(F.col("sentences")))
            .select("doc_id", F.array_distinct("matches").alias("licenses"),
                    F.size("matches").alias("n_matches"), F.trim("sentences").alias("sentences")))
