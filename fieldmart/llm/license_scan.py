"""Licences recognised by their sentences.

Licence texts differ in layout, names and years, but their sentences are fixed.  A text is
reduced to its running words (lower case, letters and digits only), so that neither line breaks
nor comment signs part a sentence.  Known sentences are looked up in them and become
identifiers.  The identifiers of a text, in order, are then matched against licence rules: each rule is a sequence of identifiers, and where several fit at one place the
longest wins, so a full licence text is not taken for the shorter one that it contains.

A notice names its licence after a few fixed words (``licensed under``, ``License:``), and may name more
than one.  A denial (``not released under``) states nothing.

Everything is an expression over one row, so a scan needs no shuffle.

Defined cases: a NULL or empty text has no licences; words between known sentences are
skipped and do not interrupt a sequence; a licence stated twice is listed twice in ``found`` and once
in ``licenses``; a text may be of any length; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmart.plans.inputs import read_input

# What leads to a licence's name in a notice, whatever the subject is called.
UNDER = (
    r"(?:licen[sc]ed|released|(?:re)?distributed?|available|published|provided|shared|covered|modify|use)"
    r"(?: (?!(?:not|never) )\S+){0,4}? under(?: the)?(?: terms(?: and conditions)? of)?(?: either| both)?(?: of)?"
    r"(?: the| an?)?"
)
# ``SPDX-License-Identifier: MIT``, and ``License: MIT`` as ``running_words`` puts it.
TAGGED = "spdx license identifier|license stated as"
DENIED = r"(?:not|never|no longer|(?:is|are|was|were)n? t)(?: (?:be|been|being|yet|currently|itself)){0,2}"
# Between two licences of one notice.
JOINED = r"(?: licen[sc]es?)?(?: at your option)? (?:and or|and|or)(?: at your option)?(?: under)?(?: the| an?)?"
LATER = r"(?: of the licen[sc]e)? or(?: at your option)?(?: any)? (?:later|newer)(?: version)?"
PUBLISHED = r"(?: as published by the free software foundation)?(?: either)?"
# A holder's name in a sentence that is fixed otherwise.
NAME = r"(?: \S+){1,30}?"


def _version(number: str) -> str:
    """``number`` as in ``version 2.0``, ``v2`` or ``2``, but not the start of a longer one."""
    digits = number.replace(".", " ").removesuffix(" 0")
    return rf"(?: version| v|v)? ?{digits}(?: 0)?(?! [1-9](?!\S))"


def _gnu_names() -> dict[str, str]:
    """The GNU licences by version, those with later versions first."""
    families = {
        "AGPL": (r"(?:gnu )?(?:affero general public licen[sc]e|agpl)", ["3.0"]),
        "LGPL": (r"(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)", ["2.0", "2.1", "3.0"]),
        "GPL": (r"(?:gnu )?(?:general public licen[sc]e|gpl)", ["1.0", "2.0", "3.0"]),
    }
    names = {}
    for ending, suffix in (("or-later", LATER), ("only", "(?: only)?")):
        for family, (name, numbers) in families.items():
            name = rf"{name}(?: a?l?gpl)?"
            for number in numbers:
                digits = number.replace(".", " ").removesuffix(" 0")
                names[f"{family}-{number}-{ending}"] = (
                    rf"(?:{name}{PUBLISHED}{_version(number)}{suffix}"
                    rf"|version {digits}(?: 0)?{suffix} of the {name})"
                )
    return names


def _creative_commons() -> dict[str, str]:
    parts = {
        "BY": "", "BY-SA": " (?:sa|share ?alike)", "BY-ND": " (?:nd|no ?deriv(?:ative)?s)",
        "BY-NC": " (?:nc|non ?commercial)",
        "BY-NC-SA": " (?:nc|non ?commercial) (?:sa|share ?alike)",
        "BY-NC-ND": " (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s)",
    }
    return {
        f"CC-{part}-{number}":
            rf"(?:cc|creative commons) (?:by|attribution){words}(?: licen[sc]e)?{_version(number)}"
        for part, words in parts.items()
        for number in ("2.0", "2.5", "3.0", "4.0")
    }


# What notices call a licence, by SPDX identifier.
LICENSE_NAMES = {
    "Apache-2.0": rf"apache(?: software)?(?: licen[sc]e)?{_version('2.0')}",
    "MIT": r"(?:mit|expat)(?: x11)?(?: licen[sc]e)?",
    "ISC": r"isc(?: licen[sc]e)?",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[sc]e)?",
    "BSL-1.0": rf"(?:boost(?: software)?(?: licen[sc]e)?|bsl){_version('1.0')}",
    "Zlib": r"zlib(?: licen[sc]e)?",
    "MPL-2.0": rf"(?:mozilla public licen[sc]e|mpl){_version('2.0')}",
    "EPL-1.0": rf"(?:eclipse public licen[sc]e|epl){_version('1.0')}",
    "EPL-2.0": rf"(?:eclipse public licen[sc]e|epl){_version('2.0')}",
    "Unlicense": "unlicense",
    "CC0-1.0": rf"(?:cc0|creative commons zero)(?: licen[sc]e)?(?:{_version('1.0')})?",
    **_gnu_names(),
    **_creative_commons(),
}

# Sentences that state a licence on their own.
STATEMENTS = {
    "mpl-notice": ("subject to the terms of the mozilla public license v 2 0", "MPL-2.0"),
    "unlicense-text": ("this is free and unencumbered software released into the public domain", "Unlicense"),
    "cc0-waiver": (
        rf"to the extent possible under law{NAME} waived all copyright and related or neighboring rights to{NAME}",
        "CC0-1.0",
    ),
}

# Sentences of licence texts in running words, by identifier.
SENTENCES = {
    "apache-text": "apache license version 2 0 january 2004",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-basis": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-conditions": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorsement": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "boost-text": "boost software license version 1 0 august 17th 2003",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "zlib-liability": "in no event will the authors be held liable for any damages arising from the use of this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "agpl-3-text": "gnu affero general public license version 3 19 november 2007",
    "lgpl-2-text": "gnu library general public license version 2 june 1991",
    "lgpl-2.1-text": "gnu lesser general public license version 2 1 february 1999",
    "lgpl-3-text": "gnu lesser general public license version 3 29 june 2007",
    "gpl-1-text": "gnu general public license version 1 february 1989",
    "gpl-2-text": "gnu general public license version 2 june 1991",
    "gpl-3-text": "gnu general public license version 3 29 june 2007",
    "gpl-3-combined": "combine any covered work with a work licensed under version 3 of the gnu general public license",
    "mpl-2-text": "mozilla public license version 2 0 1 definitions",
    "epl-1-text": "eclipse public license v 1 0 the accompanying program is provided under the terms of this eclipse public license",
    "epl-2-text": "eclipse public license v 2 0 the accompanying program is provided under the terms of this eclipse public license",
    "cc0-text": "cc0 1 0 universal",
}
# Wording that differs between copies of a sentence, and what may stand in its place.
VARIANTS = {
    "use this file except": r"use (?:this|these) \S+ except",
    "permission notice shall": "permission notice(?: including the next paragraph)? shall",
    "modify and or distribute": "modify and(?: or)? distribute",
    "redistribution and use in": "redistribution and use(?: of this software)? in",
    "neither the name of the copyright holder nor the names of its contributors may":
        rf"(?:neither )?the names?(?: of)?{NAME} may(?: not)?",
    "without specific prior": "without(?: specific)? prior",
    "the gnu general public license": "the gnu (?:affero )?general public license",
}


def _pattern(sentence: str) -> str:
    for wording, variants in VARIANTS.items():
        sentence = sentence.replace(wording, variants)
    return sentence


PATTERNS = {name: _pattern(sentence) for name, sentence in SENTENCES.items()} | {
    name: pattern for name, (pattern, _) in STATEMENTS.items()
}

# Ordered sentences that state a licence, with its SPDX identifier.  The full GNU, Apache and
# Mozilla texts end with a model notice, which belongs to the text.
TEXT_RULES = [
    (["Apache-2.0", "apache-compliance", "apache-basis"], "Apache-2.0"),
    (["Apache-2.0", "apache-compliance"], "Apache-2.0"),
    (["apache-text"], "Apache-2.0"),
    (["apache-text", "Apache-2.0", "apache-compliance", "apache-basis"], "Apache-2.0"),
    (["mit-grant", "mit-keep-notice"], "MIT"),
    (["isc-grant"], "ISC"),
    (["bsd-conditions", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorsement"], "BSD-3-Clause"),
    (["boost-text"], "BSL-1.0"),
    (["boost-grant"], "BSL-1.0"),
    (["boost-text", "boost-grant"], "BSL-1.0"),
    (["zlib-liability", "zlib-grant"], "Zlib"),
    (["agpl-3-text"], "AGPL-3.0-only"),
    (["agpl-3-text", "gpl-3-combined", "AGPL-3.0-or-later"], "AGPL-3.0-only"),
    (["lgpl-2-text"], "LGPL-2.0-only"),
    (["lgpl-2-text", "LGPL-2.0-or-later"], "LGPL-2.0-only"),
    (["lgpl-2.1-text"], "LGPL-2.1-only"),
    (["lgpl-2.1-text", "LGPL-2.1-or-later"], "LGPL-2.1-only"),
    (["lgpl-3-text"], "LGPL-3.0-only"),
    (["gpl-1-text"], "GPL-1.0-only"),
    (["gpl-1-text", "GPL-1.0-or-later"], "GPL-1.0-only"),
    (["gpl-2-text"], "GPL-2.0-only"),
    (["gpl-2-text", "GPL-2.0-or-later"], "GPL-2.0-only"),
    (["gpl-3-text"], "GPL-3.0-only"),
    (["gpl-3-text", "gpl-3-combined", "GPL-3.0-or-later"], "GPL-3.0-only"),
    (["mpl-2-text"], "MPL-2.0"),
    (["mpl-2-text", "MPL-2.0"], "MPL-2.0"),
    (["epl-1-text"], "EPL-1.0"),
    (["epl-2-text"], "EPL-2.0"),
    (["cc0-text"], "CC0-1.0"),
    (["cc0-text", "CC0-1.0"], "CC0-1.0"),
]

# A notice states a licence by its name, and so does a statement.  A text under the name of its licence
# is one statement with it.
RULES = (
    [([spdx], spdx) for spdx in LICENSE_NAMES]
    + [([name], spdx) for name, (_, spdx) in STATEMENTS.items()]
    + [([spdx, *names], spdx) for names, spdx in TEXT_RULES if names[0] != spdx]
    + TEXT_RULES
)

# Every known sentence has one of these; other texts need no search.
HINT = (
    r"licen[sc]e|permission|redistribution|copyright|unencumbered|gpl|apache|creative|cc0"
    r"|under[^\p{L}]+(?:the\W+)?(?:mit|isc|zlib|boost)\b|\b(?:mpl|epl|cc\W+by)\b"
)
# Comment signs that are words; all others go with the punctuation.
COMMENT_WORDS = r"(?m)^[ \t]*(?:dnl|rem)\b"
# Where a licence is filled in: ``License: MIT``, ``"license" = "MIT"``, or a heading with a line of its own.
LICENSE_FIELD = r"(?m)\blicen[sc]es?[\"']?[ \t]*[:=]|^[#* \t]*licen[sc]e[ \t]*\n[-=]*[ \t]*\n"
# Links to a licence's text beside its name.
LINKS = r"\([^()]*(?:://|licen[sc]e-)[^()]*\)"


def running_words(text: Column) -> Column:
    """The lower-cased words of a text with single spaces between them."""
    plain = F.regexp_replace(F.lower(text), COMMENT_WORDS, " ")
    # ``GPLv2+`` means later versions too.
    plain = F.regexp_replace(plain, r"(?<=gpl[ v-]{0,3}\d(?:\.\d)?)\+", " or later")
    plain = F.regexp_replace(F.regexp_replace(plain, LINKS, " "), LICENSE_FIELD, " license stated as ")
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))


def _letters() -> dict[str, str]:
    """One character for each sentence identifier, so that a sequence is a string."""
    return {name: chr(0x4E00 + i) for i, name in enumerate([*PATTERNS, *LICENSE_NAMES])}


def _lookup(entries: dict[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for e in entries.items() for x in e]), key)


def _any_sentence() -> str:
    """A known sentence, a notice or a further licence of the notice before it, or a denial."""
    names = "|".join(LICENSE_NAMES.values())
    # A title or a list item has to say that it names a licence.
    titled = rf"(?:{names})(?<=licen[sc]e| \d)"
    return (
        rf"(?<!\S)(?:{'|'.join(PATTERNS.values())}"
        rf"|{DENIED} {UNDER} (?:{names})(?:{JOINED} (?:{names}))*"
        rf"|(?:{UNDER}|{TAGGED}) (?:{names})|^(?:the )?{titled})(?!\S)"
        rf"|(?!^)\G(?:{JOINED} (?:{names})| {titled})(?!\S)"
    )


def _identified(sentence: Column, letters: dict[str, str]) -> Column:
    """The letter of the first known sentence that ``sentence`` is, NULL for a denial."""
    lead = rf"(?:(?:{UNDER}|{TAGGED}|the|{JOINED}) | )?"
    whole = PATTERNS | {spdx: lead + name for spdx, name in LICENSE_NAMES.items()}
    return F.coalesce(*[F.when(sentence.rlike(f"^(?:{whole[name]})$"), c) for name, c in letters.items()])


def find_licenses(text: Column | str) -> Column:
    """The SPDX identifiers of the licences that a text states, in order, with repeats."""
    letters = _letters()
    rules = {"".join(letters[name] for name in names): spdx for names, spdx in RULES}
    text = F.col(text) if isinstance(text, str) else text
    sentences = F.when(
        F.lower(text).rlike(HINT),
        F.regexp_extract_all(running_words(text), F.lit(_any_sentence()), F.lit(0)),
    )
    sequence = F.array_join(F.transform(sentences, lambda s: _identified(s, letters)), "")
    longest_first = "|".join(sorted(rules, key=len, reverse=True))
    stated = F.regexp_extract_all(sequence, F.lit(longest_first), F.lit(0))
    return F.transform(F.coalesce(stated, F.array()), lambda s: _lookup(rules, s))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in every document of ``documents``."""
    docs = read_input(spark, tables_dir, "documents")
    return docs.select("doc_id", find_licenses("text").alias("found")).select(
        "doc_id",
        F.size("found").cast("bigint").alias("n_found"),
        F.array_join(F.array_sort(F.array_distinct("found")), ",").alias("licenses"),
    )
