"""Licence scan by sentences: known sentences get identifiers, and ordered rules over these name the licence.

Everything is column expressions. A text is cut into sentences; each is
reduced to lower-case words and digits and looked up among known licence
sentences. The identifiers found, in text order, are matched against the
rules: a rule names its sentences in order, with anything in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a notice puts a work under a licence: the words before the licence's name.
_UNDER = (
    r"((licen[sc]ed|released|distributed|published|available|licen[sc]es this \w+ to you) under|subject to|governed by"
    r"|(under|subject to|governed by) (the )?terms( and conditions)? of( version \d( \d)? of)?) ((a|an|the) )?"
)
# A tag that names licences: "SPDX-License-Identifier: A OR B" or "License: A".
_TAG = r"licen[sc]e( identifier)? field( [^.]{1,60} (or|and))?( gnu| the)?"
_GPL = r"(gnu )?(general public licen[sc]e|gpl)( gpl)?"
_LATER = r"( 0)?( of the licen[sc]e)?( as published by the free software foundation)? or (at your option )?(any )?(later|newer|higher)"
_CC_BY = rf"{_UNDER}(creative commons (cc )?(attribution|by)|cc (attribution|by))"
_NC, _SA, _ND = r" (nc|non ?commercial)", r" (sa|share ?alike)", r" (nd|no ?deriv\w*)"


def _gpl(version: int) -> str:
    """A notice that names this version of the GPL, before or after the licence's name."""
    after = rf"{_UNDER}{_GPL}( as published by the free software foundation)? ?(version |v ?)?{version}"
    return rf"({after}|under the terms of version {version}( 0)? of the {_GPL})"


# Normalised licence sentences by identifier: regular expressions over lower-case words parted by single spaces.
SENTENCES = {
    "mit-by-name": rf"{_UNDER}(mit|expat) licen[sc]e",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc-by-name": rf"{_UNDER}isc licen[sc]e",
    "isc-grant": r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted",
    "as-is": r"(the|this) software is provided (by .{0,80})?as is",
    "apache-2-by-name": rf"{_UNDER}apache (software )?(licen[sc]e )?(version |v ?)?2( |$)",
    "apache-2-compliance": r"you may not use this file except in compliance with the licen[sc]e",
    "gpl-3-by-name": rf"{_gpl(3)}(?!{_LATER})( |$)",
    "gpl-2-by-name": rf"{_gpl(2)}(?!{_LATER})( |$)",
    "gpl-3-or-later-by-name": rf"{_gpl(3)}{_LATER}",
    "gpl-2-or-later-by-name": rf"{_gpl(2)}{_LATER}",
    "lgpl-by-name": rf"{_UNDER}(gnu )?((lesser|library) (general public licen[sc]e|gpl)|lgpl)",
    "agpl-by-name": rf"{_UNDER}(gnu )?(affero (general public licen[sc]e|gpl)|agpl)",
    "gpl-redistribute": r"you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e",
    "gpl-3-or-later": r"either version 3 of the licen[sc]e or (at your option )?any later version",
    "gpl-2-or-later": r"either version 2 of the licen[sc]e or (at your option )?any later version",
    "bsd-redistribution": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-endorsement": r"may be used to endorse or promote products derived from this software",
    "bsd-by-name": rf"{_UNDER}((new|modified|revised|simplified|[23] clause) )?bsd( style)?( [23] clause)?( new or revised| simplified)? licen[sc]e",
    "mpl-2": rf"{_UNDER}(mozilla public licen[sc]e|mpl)( mpl)? ?(version |v ?)?2( |$)",
    "cc-by-nc-sa": rf"{_CC_BY}{_NC}{_SA}( |$)",
    "cc-by-nc-nd": rf"{_CC_BY}({_NC}{_ND}|{_ND}{_NC})( |$)",
    "cc-by-nc": rf"{_CC_BY}{_NC}(?!{_SA}|{_ND})( |$)",
    "cc-by-sa": rf"{_CC_BY}{_SA}( |$)",
    "cc-by-nd": rf"{_CC_BY}{_ND}(?!{_NC})( |$)",
    "cc-by": rf"{_CC_BY}(?!{_NC}|{_SA}|{_ND})( |$)",
    "cc0": rf"(dedicated to the public domain|(waived|dedicated) all copyright and related (or|and) neighbou?ring rights|{_UNDER}(creative commons )?(cc0|zero)|marked (with )?cc0|cc0 1 0 universal)",
    "unlicense": rf"(this is free and unencumbered software released into the public domain|{_UNDER}unlicen[sc]e)",
    "epl-2": rf"{_UNDER}(eclipse public licen[sc]e|epl) ?(version |v ?)?2( |$)",
    "epl-1": rf"{_UNDER}(eclipse public licen[sc]e|epl) ?(version |v ?)?1( |$)",
    "boost": rf"{_UNDER}boost software licen[sc]e",
    "zlib-by-name": rf"{_UNDER}zlib( libpng)? licen[sc]e",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications",
    "rights-reserved": r"all rights reserved",
}

# How tags name each licence, after normalising.
TAGS = {
    "MIT": r"(mit|expat)",
    "ISC": r"isc",
    "Apache-2.0": r"(apache|asl)( software)?( licen[sc]e)?( version)? v?2( 0)?",
    "GPL-3.0-only": r"gpl ?v?3( 0)?( only)?(?! 0| only| or later)",
    "GPL-2.0-only": r"gpl ?v?2( 0)?( only)?(?! 0| only| or later)",
    "GPL-3.0-or-later": r"gpl ?v?3( 0)? or later",
    "GPL-2.0-or-later": r"gpl ?v?2( 0)? or later",
    "LGPL": r"lgpl\w*",
    "AGPL": r"agpl\w*",
    "BSD-3-Clause": r"(bsd 3 clause|3 clause bsd)",
    "BSD-2-Clause": r"(bsd 2 clause|2 clause bsd)",
    "MPL-2.0": r"mpl ?v?2( 0)?",
    "EPL-2.0": r"epl ?v?2( 0)?",
    "EPL-1.0": r"epl ?v?1( 0)?",
    "BSL-1.0": r"(bsl 1 0|boost)",
    "Zlib": r"zlib",
    "CC0-1.0": r"cc0",
    "Unlicense": r"unlicense",
}
SENTENCES |= {f"tag-{licence.lower()}": rf"{_TAG} {name}( |$)" for licence, name in TAGS.items()}

# Licences and the sentences that show them, in this order; a licence may have several rules.
RULES = (
    ("MIT", ("mit-by-name",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-by-name",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-2-by-name",)),
    ("GPL-3.0-only", ("gpl-3-by-name",)),
    ("GPL-2.0-only", ("gpl-2-by-name",)),
    ("GPL-3.0-or-later", ("gpl-3-or-later-by-name",)),
    ("GPL-2.0-or-later", ("gpl-2-or-later-by-name",)),
    ("GPL-3.0-or-later", ("gpl-redistribute", "gpl-3-or-later")),
    ("GPL-2.0-or-later", ("gpl-redistribute", "gpl-2-or-later")),
    ("LGPL", ("lgpl-by-name",)),
    ("AGPL", ("agpl-by-name",)),
    ("BSD-3-Clause", ("bsd-redistribution", "bsd-endorsement", "as-is")),
    ("BSD-2-Clause", ("bsd-redistribution", "as-is")),
    ("BSD", ("bsd-by-name",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY-ND", ("cc-by-nd",)),
    ("CC-BY", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
    ("Unlicense", ("unlicense",)),
    ("EPL-2.0", ("epl-2",)),
    ("EPL-1.0", ("epl-1",)),
    ("BSL-1.0", ("boost",)),
    ("Zlib", ("zlib-by-name",)),
    ("Zlib", ("zlib-grant",)),
    *((licence, (f"tag-{licence.lower()}",)) for licence in TAGS),
)
# A shorter rule is not reported where a longer one of the same family holds.
OVERRIDES = {"BSD-2-Clause": "BSD-3-Clause"}

# Every known sentence holds one of these words, so that other texts and sentences are passed over quickly.
_HINT = r"(?i)licen[sc]e|permi|software|domain|cc0|rights|redistribut|version|gpl|apache|\bmpl|creative commons|\bcc\b"
# Sentence ends. The full stop of "v. 2.0" is none, nor is the semicolon in "Free Software Foundation; version 2".
_END = r"(?i)[.!?;](?=\s)(?!(?<=\b(v|ver)\.)[^\p{L}\p{N}]+\d)(?<!foundation;)|\n\s*\n"


# A work that is "not licensed under" something; "not only" is no denial.
_DENIED = r"(\b(not|never|no longer)|n t)( (?!only )\w+)? (licen[sc]ed under|released under|distributed under|published under|available under|subject to|governed by)"


def _normalised(sentence: Column) -> Column:
    # The plus of "GPLv3+" is a word, later versions too, and so is the colon of "License: MIT".
    spelled = F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", " or later ")
    spelled = F.regexp_replace(spelled, r"(?<=licen[sc]e|license-identifier)\s?[:=]", " field ")
    words = F.trim(F.regexp_replace(spelled, r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, _DENIED, "not")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order; an empty array for NULL.

    Sentences end at a full stop, question or exclamation mark or semicolon
    before white space, and at an empty line, but not inside a version such as
    "v. 2.0". A single line break does not end
    one, since licence texts are wrapped; comment marks at line starts are
    dropped with the other punctuation.
    """
    sentences = F.filter(F.split(text, _END), lambda s: s.rlike(_HINT))

    def known(sentence: Column) -> Column:
        return F.array_compact(F.array(*[F.when(sentence.rlike(rf"(^| ){pattern}"), F.lit(name)) for name, pattern in SENTENCES.items()]))

    found = F.flatten(F.transform(F.transform(sentences, _normalised), known))
    return F.when(text.rlike(_HINT), found).otherwise(F.array().cast("array<string>"))


def licenses_of(ids: Column) -> Column:
    """Sorted names of the licences whose rules match a sequence of sentence identifiers."""
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    names = F.array_distinct(
        F.array_compact(F.array(*[F.when(line.rlike(".*".join(f" {name} " for name in rule)), F.lit(licence)) for licence, rule in RULES]))
    )
    for shorter, longer in OVERRIDES.items():
        names = F.when(F.array_contains(names, longer), F.array_remove(names, shorter)).otherwise(names)
    return F.array_sort(names)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``(doc_id, sentences, licenses)`` for every document: licence sentences in text order, and the licences they make up.

    Both arrays are empty for texts that are NULL, empty or name no licence;
    ``licenses`` is empty too where sentences match no rule. Whole texts are
    searched. Repeated rows stay.
    """
    return documents.select("doc_id", F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>")).alias("sentences")).select(
        "doc_id", "sentences", licenses_of(F.col("sentences")).alias("licenses")
    )
