"""Licences recognised from their sentences, as DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterpulse.llm.common import prepare, read_corpus

#: Sentences of licence texts, as patterns over lower-case words without punctuation.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit0-grant": "sublicense and or sell copies of the software and to permit persons to whom the software is furnished "
                  "to do so$",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "mit-notice-next": "the above copyright notice and this permission notice including the next paragraph shall be "
                       "included in all copies or substantial portions of the software",
    "apache-use": "you may not use this file except in compliance with the license",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee "
                 "is hereby granted provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "0bsd-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without "
                  "fee is hereby granted$",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and "
                  "the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advert": "all advertising materials mentioning features or use of this software must display the following "
                  "acknowledge?ment",
    "bsd-endorse": "used to endorse or promote products derived from this software without specific prior written "
                   "permission",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
}

LICENCE = "licen[sc]es?"
FREE = {"gpl": "(?<!lesser |library |affero )general public licen[sc]e|gpl", "lgpl": "(?:lesser|library) general public licen[sc]e|lgpl",
        "agpl": "affero general public licen[sc]e|agpl"}
#: What the letters of a Creative Commons licence stand for.
COMMONS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s",
           "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
           "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s"}


def _free(family: str, version: str) -> str:
    """The ways to name a version of a GNU licence, before or after its title."""
    title, version = f"(?:gnu )?(?:{FREE[family]})", f"(?:version )?{version}"
    return (f"{version} (?:or(?: any)? later )?of the {title}|{title}(?: a?l?gpl)?(?: as published by the free software "
            f"foundation(?: inc)?)?(?: either)? {version}(?: of the licen[sc]e)?"
            "(?: only| or later| or newer| or(?: at your option)? any later version)?")


def _commons(kind: str, version: str) -> str:
    version = version.replace(".", " ")
    return (f"(?:cc {kind.replace('-', ' ')}|(?:creative commons|cc) {COMMONS[kind]}) (?:version )?{version}"
            f"|(?:creative commons|cc) {COMMONS[kind]} (?:international |unported |generic )?{LICENCE} (?:version )?{version}")


#: Licences with the sentence identifier and the pattern of their names in notices.
NAMES = {
    "mit-name": ("MIT", "(?:mit|expat)(?: x11)?"),
    "apache-name": ("Apache-2.0", f"(?:apache(?: software)?(?: {LICENCE})?|asl) (?:version )?2(?: 0)?"),
    "isc-name": ("ISC", "isc"),
    "bsd2-name": ("BSD-2-Clause", "bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd"),
    "bsd3-name": ("BSD-3-Clause", "bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd"),
    "mpl11-name": ("MPL-1.1", "(?:mozilla public licen[sc]e|mpl) (?:version )?1 1"),
    "mpl2-name": ("MPL-2.0", "(?:mozilla public licen[sc]e|mpl) (?:version )?2(?: 0)?"),
    "epl1-name": ("EPL-1.0", "(?:eclipse public licen[sc]e|epl) (?:version )?1(?: 0)?"),
    "epl2-name": ("EPL-2.0", "(?:eclipse public licen[sc]e|epl) (?:version )?2(?: 0)?"),
    "bsl-name": ("BSL-1.0", "(?:boost software licen[sc]e|bsl) (?:version )?1(?: 0)?"),
    "gpl2-name": ("GPL-2.0", _free("gpl", "2(?: 0)?")),
    "gpl3-name": ("GPL-3.0", _free("gpl", "3(?: 0)?")),
    "lgpl2-name": ("LGPL-2.0", _free("lgpl", "2(?! 1)(?: 0)?")),
    "lgpl21-name": ("LGPL-2.1", _free("lgpl", "2 1")),
    "lgpl3-name": ("LGPL-3.0", _free("lgpl", "3(?: 0)?")),
    "agpl3-name": ("AGPL-3.0", _free("agpl", "3(?: 0)?")),
    "cc0-name": ("CC0-1.0", "(?:cc0|creative commons zero|cc zero)(?: (?:version )?1 0)?"),
    "unlicense-name": ("Unlicense", "unlicense"),
} | {f"cc{kind.replace('-', '')}{'' if version == '4.0' else version.replace('.0', '').replace('.', '')}-name":
     (f"CC-{kind.upper()}-{version}", _commons(kind, version))
     for kind in COMMONS for version in ("4.0", "3.0", "2.5", "2.0", "1.0")}

_NAME = (f"(?:{'|'.join(pattern for _, pattern in NAMES.values())})(?![^ ])"
         f"(?: (?:international|unported|generic|universal))?(?: public)?(?: {LICENCE})?")
_NAMED = f"((?>{_NAME}(?:(?: and| or){{1,2}}(?: the)? {_NAME})*+))"
#: Up to forty words that neither deny nor doubt what follows.
_SUBJECT = r"(?:(?!(?:not|never|no|nor|if|unless|whether|was|were) )[^ ]+ ){0,40}?"
#: A sentence that puts something under the licences in its group. What follows may not go on about the licence itself.
NOTICE = (f"^(?:declared licence |{_SUBJECT}(?:(?:licen[sc]ed|released|distributed|published|available|provided|offered|"
          "shared|covered|governed|bound|subject|redistribute|modify|use)(?: it| them)? (?:under|by|to) )"
          "(?:either |both |one of |any of |of |the |a |an |this |terms |and |conditions ){0,20})" + _NAMED +
          "(?! (?:style|like|is|are|was|were|can|could|must|should|would|has|have|does|do|allows?|requires?|permits?|will) )")
#: The title of a licence text: its name alone or with a date.
TITLE = (f"^(?=.*licen[sc]e)(?:the )?{_NAMED}(?= mit$| isc$| copyright "
         "| (?:[0-9]+ )?[a-z]+ (?:[0-9]+th )?(?:19|20)[0-9][0-9](?: |$)|$)")

#: Sentences that must follow one another, other text between them allowed, for each licence, and
#: sentences that may stand neither between them nor next.
RULES = (
    ("MIT", ("mit-grant", "mit-notice(?:-next)?"), ()),
    ("MIT-0", ("mit0-grant",), ()),
    ("ISC", ("isc-grant",), ()),
    ("0BSD", ("0bsd-grant",), ()),
    ("BSD-2-Clause", ("bsd-grant", "bsd-binary"), ("bsd-advert", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse"), ("bsd-advert",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-advert"), ()),
    ("Unlicense", ("unlicense-grant",), ()),
    *((licence, (name,), ()) for name, (licence, _) in NAMES.items()),
)

#: What a text, and each sentence of interest in it, has at least one of.
HINT = (r"(?i)licen[sc]e|permi[st]|gpl|public domain|creative commons|\bcc[ -]?(?:by|0)|endorse|redistribut|advertising"
        r"|under\s+(?:the\s+)?(?:terms|mit|apache|bsd|isc|mpl|epl)\b")


def sentence_ids(text: Column) -> Column:
    """Identifiers of a text's licence sentences, in order. Other sentences are left out."""
    # A line that begins with a capital letter and puts something "under" terms is a sentence of its own.
    text_lower = F.lower(F.regexp_replace(text, r"\n(?=\p{Lu}[^\n]{0,80}? under )", "\n\n"))
    for pattern, plain in (
            # A declared licence ends with its line.
            (r"(?m)(?:spdx-license-identifier|^[^\p{L}0-9\n]*licen[sc]e):[ \t]*([^\n]*)", "\n\ndeclared licence $1\n\n"),
            (r"(?<=gpl|[^\p{L}0-9])v(?:er(?:sion)?)?\.?\s*(?=[0-9])", " version "),
            (r"foundation(?:, inc\.)?;(?=[^\p{L}0-9]*either)", "foundation")):
        text_lower = F.regexp_replace(text_lower, pattern, plain)
    # Line breaks also wrap sentences, so they end one only after a full stop or around a line without words.
    parts = F.split(text_lower, r"[.:;]+(?=\s|$)|\n[^\p{L}0-9\n]*(?=\n)")
    plain = F.transform(parts, lambda x: F.trim(F.regexp_replace(x, r"[^\p{L}0-9]+", " ")))
    likely = F.transform(F.filter(plain, lambda x: x.rlike(HINT)), lambda x: F.struct(
        x.alias("sentence"),
        F.concat_ws(" ", F.regexp_extract(x, NOTICE, 1), F.regexp_extract(x, TITLE, 1)).alias("named")))
    found = F.flatten(F.transform(likely, lambda x: F.array_compact(F.array(
        *(F.when(x.named.rlike(rf"(?<![^ ])(?:{pattern})(?![^ ])"), name) for name, (_, pattern) in NAMES.items()),
        *(F.when(x.sentence.rlike(rf"(?<![^ ]){pattern}(?![^ ])"), name) for name, pattern in SENTENCES.items())))))
    return F.when(text.rlike(HINT), found).otherwise(F.array().cast("array<string>"))


def _rule(sentences: tuple[str, ...], without: tuple[str, ...]) -> str:
    """A pattern for ``sentences`` in order, each the next of its kind, with none of ``without`` between or after them."""
    def other(*names: str) -> str:
        return f"(?!(?:{'|'.join(names)}) )" if names else ""

    found = " " + sentences[0]
    for sentence in sentences[1:]:
        # Possessive, as the matcher would call itself for each sentence passed over.
        found += f" (?:{other(*without, sentence)}[^ ]+ )*+{sentence}"
    return f"{found} {other(*without)}"


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` (sorted names) and ``sentences`` (identifiers in order) of every document.

    A licence is reported when the sentences of one of its rules occur in order. Null
    and empty texts have none; repeated rows repeat; other columns are ignored.
    """
    prepare(docs.sparkSession)
    found = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>")).alias("sentences"))
    line = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    names = [F.when(line.rlike(_rule(*rule)), name) for name, *rule in RULES]
    return found.select("doc_id", F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))).alias("licences"),
                        "sentences")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in the whole ``documents`` table."""
    return scan_licences(read_corpus(spark, data_dir, "documents"))
