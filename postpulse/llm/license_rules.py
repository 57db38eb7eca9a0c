"""License notices found by ordered signature rules.

A rule is a regular expression with keywords, a priority and a confidence.  A text is
searched only for the rules of which it holds a keyword as a whole word.  Of overlapping
detections, one that lies inside a detection of the same or a higher priority is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.text_arrays import LOWER_BYTE_CODES, RollingHash, find_words, text_blocks
from postpulse.llm.toxicity import WORD_BYTES

#: Label, keywords, name and identifiers of each license.  Patterns see lower-case text; a blank stands for
#: any white space and comment signs.  Identifiers are those of the SPDX list and common short forms.
LICENSES = [
    ("agpl-3.0", "affero agpl agplv3", r"(?:gnu )?affero general public licen[cs]e(?:,? (?:version|v\.?) ?3(?:\.0)?)?", r"agpl(?:-3\.0(?:-only|-or-later|\+)?|v3\+?)"),
    ("lgpl-2.0", "lgpl library", r"gnu library general public licen[cs]e(?:,? (?:version|v\.?) ?2(?:\.0)?)?", r"lgpl-2\.0(?:-only|-or-later|\+)?"),
    ("lgpl-2.1", "lesser lgpl lgplv2", r"gnu lesser general public licen[cs]e,? (?:version|v\.?) ?2\.1", r"lgpl(?:-|v)2\.1(?:-only|-or-later|\+)?"),
    ("lgpl-3.0", "lesser lgpl lgplv3", r"gnu lesser general public licen[cs]e,? (?:version|v\.?) ?3(?:\.0)?", r"lgpl(?:-3\.0(?:-only|-or-later|\+)?|v3\+?)"),
    ("lgpl", "lesser lgpl", r"(?:gnu )?lesser general public licen[cs]e|gnu lgpl", r"lgpl"),
    ("gpl-1.0", "gpl general", r"gnu general public licen[cs]e,? (?:version|v\.?) ?1(?:\.0)?", r"gpl-1\.0(?:-only|-or-later|\+)?"),
    ("gpl-2.0", "gpl gplv2 general", r"(?:gnu )?general public licen[cs]e,? (?:version|v\.?) ?2(?:\.0)?", r"gpl(?:-2\.0(?:-only|-or-later|\+)?|v2\+?)"),
    ("gpl-3.0", "gpl gplv3 general", r"(?:gnu )?general public licen[cs]e,? (?:version|v\.?) ?3(?:\.0)?", r"gpl(?:-3\.0(?:-only|-or-later|\+)?|v3\+?)"),
    ("gpl", "gpl general", r"gnu general public licen[cs]e|gnu gpl", r"gpl"),
    ("gfdl", "gfdl documentation", r"gnu free documentation licen[cs]e(?:,? (?:version|v\.?) ?1\.[1-3])?", r"gfdl(?:-1\.[1-3](?:-only|-or-later)?)?"),
    ("apache-1.0", "apache", r"apache (?:software )?licen[cs]e,? (?:version |v)?1\.0", r"apache-1\.0"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e,? (?:version |v)?1\.1", r"apache-1\.1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[cs]e,? (?:version |v)?2(?:\.0)?", r"apache[- ]2(?:\.0)?"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", r"apache"),
    ("mit-0", "mit", r"mit no attribution(?: licen[cs]e)?", r"mit-0"),
    ("mit", "mit expat", r"(?:mit|expat)(?:/x11)? licen[cs]e", r"mit|expat"),
    ("x11", "x11", r"x11 licen[cs]e", r"x11"),
    ("bsd-1-clause", "bsd", r"(?:1|one)-clause bsd licen[cs]e", r"bsd[- ]1-clause"),
    ("bsd-2-clause", "bsd freebsd", r"(?:(?:2-clause|two-clause|simplified) bsd|freebsd) licen[cs]e", r"bsd[- ]2-clause(?:-patent|-views)?"),
    ("bsd-3-clause", "bsd", r"(?:3-clause|three-clause|new|modified|revised) bsd licen[cs]e", r"bsd[- ]3-clause(?:-clear|-lbnl|-attribution)?"),
    ("bsd-4-clause", "bsd", r"(?:4-clause|four-clause|original|old) bsd licen[cs]e", r"bsd[- ]4-clause(?:-uc)?"),
    ("0bsd", "0bsd bsd", r"(?:zero-clause bsd|bsd zero clause)(?: licen[cs]e)?", r"0bsd"),
    ("bsd", "bsd", r"bsd(?:-style)? licen[cs]e", r"bsd"),
    ("mpl-1.0", "mozilla mpl", r"mozilla public licen[cs]e,? (?:version |v\.? ?)?1\.0", r"mpl-1\.0"),
    ("mpl-1.1", "mozilla mpl", r"mozilla public licen[cs]e,? (?:version |v\.? ?)?1\.1", r"mpl[- ]1\.1"),
    ("mpl-2.0", "mozilla mpl", r"mozilla public licen[cs]e,? (?:version |v\.? ?)?2(?:\.0)?", r"mpl[- ]2\.0(?:-no-copyleft-exception)?"),
    ("mpl", "mozilla mpl", r"mozilla public licen[cs]e", r"mpl"),
    ("epl-1.0", "eclipse epl", r"eclipse public licen[cs]e,? (?:version |- )?v? ?1\.0", r"epl-1\.0"),
    ("epl-2.0", "eclipse epl", r"eclipse public licen[cs]e,? (?:version |- )?v? ?2\.0", r"epl-2\.0"),
    ("epl", "eclipse epl", r"eclipse public licen[cs]e", r"epl"),
    ("edl-1.0", "eclipse edl", r"eclipse distribution licen[cs]e", r"edl-1\.0"),
    ("cddl-1.0", "cddl distribution", r"common development and distribution licen[cs]e(?:,? (?:version )?1\.0)?", r"cddl-1\.0|cddl"),
    ("cddl-1.1", "cddl distribution", r"common development and distribution licen[cs]e,? (?:version )?1\.1", r"cddl-1\.1"),
    ("cpl-1.0", "cpl common", r"common public licen[cs]e(?: (?:version )?1\.0)?", r"cpl-1\.0"),
    ("cpal-1.0", "cpal attribution", r"common public attribution licen[cs]e(?: (?:version )?1\.0)?", r"cpal-1\.0"),
    ("ipl-1.0", "ibm ipl", r"ibm public licen[cs]e", r"ipl-1\.0"),
    ("isc", "isc", r"isc licen[cs]e", r"isc"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e", r"zlib(?:-acknowledgement)?"),
    ("libpng", "libpng", r"libpng licen[cs]e", r"libpng(?:-2\.0)?"),
    ("bsl-1.0", "boost bsl", r"boost software licen[cs]e(?:,? (?:- )?(?:version )?1\.0)?", r"bsl-1\.0"),
    ("busl-1.1", "busl business", r"business source licen[cs]e(?: 1\.1)?", r"busl-1\.1"),
    ("sspl-1.0", "sspl server", r"server side public licen[cs]e", r"sspl-1\.0"),
    ("elastic-2.0", "elastic", r"elastic licen[cs]e(?: 2\.0)?", r"elastic-2\.0"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e,? (?:version )?1\.0", r"artistic-1\.0(?:-perl|-cl8)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e,? (?:version )?2\.0", r"artistic-2\.0"),
    ("artistic", "artistic", r"artistic licen[cs]e", r"artistic"),
    ("afl-3.0", "academic afl", r"academic free licen[cs]e(?:,? (?:version |v\. ?)?3\.0)?", r"afl-3\.0"),
    ("osl-3.0", "osl open", r"open software licen[cs]e(?:,? (?:version |v\. ?)?3\.0)?", r"osl-3\.0"),
    ("eupl-1.1", "eupl", r"eupl,? (?:version |v\.? ?)1\.1", r"eupl-1\.1"),
    ("eupl-1.2", "european eupl", r"european union public licen[cs]e", r"eupl-1\.2|eupl"),
    ("ms-pl", "microsoft pl", r"microsoft public licen[cs]e", r"ms-pl"),
    ("ms-rl", "microsoft rl", r"microsoft reciprocal licen[cs]e", r"ms-rl"),
    ("ofl-1.1", "ofl font", r"(?:sil )?open font licen[cs]e(?:,? (?:version )?1\.1)?", r"ofl-1\.1(?:-rfn|-no-rfn)?"),
    ("ubuntu-font-1.0", "ubuntu", r"ubuntu font licen[cs]e", r"ubuntu-font-1\.0"),
    ("odbl-1.0", "odbl database", r"open (?:data commons open )?database licen[cs]e", r"odbl-1\.0|odbl"),
    ("odc-by-1.0", "odc commons", r"open data commons attribution licen[cs]e", r"odc-by-1\.0|odc-by"),
    ("pddl-1.0", "pddl dedication", r"public domain dedication and licen[cs]e", r"pddl-1\.0|pddl"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense"),
    ("wtfpl", "wtfpl want", r"do what the f\w{1,9} you want to public licen[cs]e", r"wtfpl"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"postgresql"),
    ("python-2.0", "python psf", r"python software foundation licen[cs]e|psf licen[cs]e", r"python-2\.0(?:\.1)?|psf-2\.0"),
    ("php-3.01", "php", r"php licen[cs]e(?:,? (?:version |v)?3\.01)?", r"php-3\.0?1?"),
    ("ruby", "ruby", r"ruby licen[cs]e", r"ruby"),
    ("perl", "perl", r"same terms as perl(?: itself)?", r"perl"),
    ("openssl", "openssl", r"openssl(?:/ssleay)? licen[cs]e", r"openssl(?:-standalone)?"),
    ("curl", "curl", r"curl licen[cs]e", r"curl"),
    ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa open source licen[cs]e", r"ncsa"),
    ("upl-1.0", "permissive upl", r"universal permissive licen[cs]e", r"upl-1\.0"),
    ("mulan-1.0", "mulan mulanpsl", r"mulan permissive software licen[cs]e,? (?:version |v)1", r"mulanpsl-1\.0"),
    ("mulan-2.0", "mulan mulanpsl", r"mulan permissive software licen[cs]e(?:,? (?:version |v)2)?", r"mulanpsl-2\.0"),
    ("cecill-2.1", "cecill", r"cecill free software licen[cs]e|cecill licen[cs]e", r"cecill-2\.[01]"),
    ("cecill-b", "cecill", r"cecill-b (?:free software )?licen[cs]e", r"cecill-b"),
    ("cecill-c", "cecill", r"cecill-c (?:free software )?licen[cs]e", r"cecill-c"),
    ("vim", "vim", r"vim licen[cs]e", r"vim"),
    ("w3c", "w3c", r"w3c software (?:notice and )?licen[cs]e", r"w3c(?:-\d{8})?"),
    ("unicode-dfs", "unicode", r"unicode licen[cs]e(?: agreement)?", r"unicode-dfs-201[56]|unicode-3\.0"),
    ("icu", "icu", r"icu licen[cs]e", r"icu"),
    ("json", "json", r"json licen[cs]e", r"json"),
    ("ftl", "freetype ftl", r"freetype (?:project )?licen[cs]e", r"ftl"),
    ("ijg", "ijg jpeg", r"independent jpeg group licen[cs]e", r"ijg"),
    ("tcl", "tcl", r"tcl(?:/tk)? licen[cs]e", r"tcl"),
    ("sleepycat", "sleepycat", r"sleepycat licen[cs]e", r"sleepycat"),
    ("qpl-1.0", "qpl q", r"q public licen[cs]e|qpl licen[cs]e", r"qpl-1\.0"),
    ("lppl-1.3c", "lppl latex", r"latex project public licen[cs]e", r"lppl-1\.3[ac]|lppl"),
    ("npl-1.1", "netscape npl", r"netscape public licen[cs]e", r"npl-1\.[01]"),
    ("apsl-2.0", "apsl apple", r"apple public source licen[cs]e|apsl licen[cs]e", r"apsl-2\.0"),
    ("rpl-1.5", "reciprocal rpl", r"reciprocal public licen[cs]e", r"rpl-1\.[15]"),
    ("blueoak-1.0.0", "blueoak oak", r"blue oak model licen[cs]e", r"blueoak-1\.0\.0"),
    ("polyform", "polyform", r"polyform (?:noncommercial|small business|shield|strict) licen[cs]e", r"polyform-(?:noncommercial|small-business)-1\.0\.0"),
    ("openrail", "openrail rail", r"(?:bigscience |creativeml )?open ?rail(?:-m)? licen[cs]e", r"openrail(?:\+\+|-m)?"),
    ("ogl-uk-3.0", "ogl government", r"open government licen[cs]e(?: v?3\.0)?", r"ogl-uk-3\.0"),
    ("etalab-2.0", "etalab ouverte", r"licence ouverte(?: open licence)?(?: etalab)?", r"etalab-2\.0"),
    ("cc0-1.0", "cc0", r"cc0(?: 1\.0)?(?: universal)?", r"cc0-1\.0|cc0"),
    ("cc-by-nc-nd", "cc creative", r"creative commons attribution[- ]non-?commercial[- ]no-?deriv(?:ative)?s(?: \d\.\d)?", r"cc[- ]by-nc-nd(?:[- ]\d\.\d)?"),
    ("cc-by-nc-sa", "cc creative", r"creative commons attribution[- ]non-?commercial[- ]share-?alike(?: \d\.\d)?", r"cc[- ]by-nc-sa(?:[- ]\d\.\d)?"),
    ("cc-by-nc", "cc creative", r"creative commons attribution[- ]non-?commercial(?: \d\.\d)?", r"cc[- ]by-nc(?:[- ]\d\.\d)?"),
    ("cc-by-nd", "cc creative", r"creative commons attribution[- ]no-?deriv(?:ative)?s(?: \d\.\d)?", r"cc[- ]by-nd(?:[- ]\d\.\d)?"),
    ("cc-by-sa", "cc creative", r"creative commons attribution[- ]share-?alike(?: \d\.\d)?", r"cc[- ]by-sa(?:[- ]\d\.\d)?"),
    ("cc-by", "cc creative", r"creative commons attribution(?: \d\.\d)?", r"cc[- ]by(?:[- ]\d\.\d)?"),
    ("cc", "creative", r"creative commons licen[cs]e", r"creative commons"),
]

#: Sentences of license texts and notices that name no license: priority, confidence, label, keyword, pattern.
SENTENCES = [
    (2, 0.9, "mit", "granted", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    (3, 0.8, "mit", "copies", r"the above copyright notice and this permission notice shall be included in all copies"),
    (2, 0.9, "isc", "fee", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee"),
    (2, 0.9, "bsd", "redistribution", r"redistribution and use in source and binary forms, with or without modification"),
    (3, 0.8, "bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    (3, 0.8, "bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software"),
    (3, 0.8, "bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    (2, 0.9, "gpl", "redistribute", r"redistribute it and/or modify it under the terms of the gnu general public licen[cs]e"),
    (2, 0.9, "lgpl", "redistribute", r"redistribute it and/or modify it under the terms of the gnu lesser general public licen[cs]e"),
    (2, 0.9, "agpl-3.0", "redistribute", r"redistribute it and/or modify it under the terms of the gnu affero general public licen[cs]e"),
    (2, 0.9, "apache-2.0", "compliance", r"you may not use this file except in compliance with the licen[cs]e"),
    (3, 0.9, "apache-2.0", "apache", r"www\.apache\.org/licenses/license-2\.0"),
    (2, 0.9, "mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public licen[cs]e,? v\. ?2\.0"),
    (3, 0.9, "mpl-2.0", "mozilla", r"mozilla\.org/mpl/2\.0"),
    (2, 0.9, "zlib", "warranty", r"this software is provided 'as-is', without any express or implied warranty"),
    (2, 0.9, "unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    (2, 0.9, "bsl-1.0", "execute", r"to use, reproduce, display, distribute, execute, and transmit the software"),
    (3, 0.9, "gpl", "gnu", r"gnu\.org/licenses/gpl"),
    (3, 0.9, "lgpl", "gnu", r"gnu\.org/licenses/lgpl"),
    (3, 0.9, "agpl-3.0", "gnu", r"gnu\.org/licenses/agpl"),
    (3, 0.9, "mit", "opensource", r"opensource\.org/licenses/mit"),
    (3, 0.9, "bsd", "opensource", r"opensource\.org/licenses/bsd"),
    (3, 0.9, "cc0-1.0", "creativecommons", r"creativecommons\.org/publicdomain/zero/1\.0"),
    (3, 0.9, "cc-by-nc-nd", "creativecommons", r"creativecommons\.org/licenses/by-nc-nd/\d\.\d"),
    (3, 0.9, "cc-by-nc-sa", "creativecommons", r"creativecommons\.org/licenses/by-nc-sa/\d\.\d"),
    (3, 0.9, "cc-by-nc", "creativecommons", r"creativecommons\.org/licenses/by-nc/\d\.\d"),
    (3, 0.9, "cc-by-nd", "creativecommons", r"creativecommons\.org/licenses/by-nd/\d\.\d"),
    (3, 0.9, "cc-by-sa", "creativecommons", r"creativecommons\.org/licenses/by-sa/\d\.\d"),
    (3, 0.9, "cc-by", "creativecommons", r"creativecommons\.org/licenses/by/\d\.\d"),
    (3, 0.8, "public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    (5, 0.5, "all-rights-reserved", "reserved", r"all rights reserved"),
    (5, 0.4, "proprietary", "proprietary", r"proprietary and confidential"),
]

#: How a notice leads to a license: priority, confidence, and the pattern before its name or identifier.
GRANT = r"(?:(?:re)?licen[cs]ed|released|distributed|published|available|provided|covered|governed) (?:under|by) (?:the )?(?:terms of )?(?:the )?"
TAG = r"spdx-license-identifier: ?[^\n]{0,200}?"
FIELD = r"\blicen[cs]e['\"]? ?[:=] ?['\"]?"
#: Identifiers with a digit or hyphen are telling by themselves; words such as "ruby" are not.
TELLING = re.compile(r"\d|-")


@dataclass(frozen=True)
class Rule:
    priority: int
    confidence: float
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern


def _compiled(pattern: str, before: str = "") -> re.Pattern:
    """Group 1 is what the notice spans; blanks match line ends with comment signs too."""
    whole = rf"{before}(?<![\w-])({pattern})(?![\w+-]|\.\d)".replace("[- ]", "(?:-| )")
    return re.compile(re.sub(r" (\?)?", lambda m: r"[\s*#/]*" if m[1] else r"[\s*#/]+", whole))


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All rules: names and identifiers of each license, alone and in notices, and the sentences."""
    made = [Rule(p, c, label, (keyword,), _compiled(pattern)) for p, c, label, keyword, pattern in SENTENCES]
    for label, keywords, name, identifier in LICENSES:
        words = tuple(keywords.split(" "))
        made.append(Rule(1, 1.0, label, words, _compiled(f"{name}|{identifier}", TAG)))
        made.append(Rule(2, 0.95, label, words, _compiled(f"{GRANT}(?:{name}|{identifier})")))
        made.append(Rule(3, 0.9, label, words, _compiled(identifier, FIELD)))
        made.append(Rule(4, 0.6, label, words, _compiled(name)))
        telling = "|".join(form for form in re.split(r"\|(?![^(]*\))", identifier) if TELLING.search(form))
        if telling:
            made.append(Rule(4, 0.6, label, words, _compiled(telling)))
    return tuple(made)


@lru_cache(maxsize=1)
def rules_by_keyword() -> dict[str, list[int]]:
    found: dict[str, list[int]] = {}
    for number, rule in enumerate(rules()):
        for keyword in rule.keywords:
            found.setdefault(keyword, []).append(number)
    return found


def detect(text: str, keywords: Iterable[str]) -> list[tuple[str, int, int, float]]:
    """Label, start, end and confidence of each notice, in text order; ``keywords`` are those in the text."""
    lower, by_keyword, every = text.translate(_LOWER), rules_by_keyword(), rules()
    found = []
    for number in sorted({n for keyword in keywords for n in by_keyword[keyword]}):
        rule = every[number]
        found += [(m.start(1), -m.end(1), rule.priority, number) for m in rule.pattern.finditer(lower)]
    kept, reach = [], [0] * 6
    for start, minus_end, priority, number in sorted(found):
        if max(reach[: priority + 1]) < -minus_end:
            kept.append((every[number].label, start, -minus_end, every[number].confidence))
            reach[priority] = -minus_end
    return kept


_LOWER = {c: c + 32 for c in range(65, 91)}


def _word_hash(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return RollingHash(data).ranges(np.array([0]), np.array([len(data)]))[0]


def scan_licenses(docs: DataFrame, phrases: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices of every text, and where given word phrases stand.

    ``phrases`` maps a phrase of lower-case words to its label.  Returned per row:
    the id column, ``n_words``, ``phrase_words`` (word numbers at which phrases
    start, from 0), ``phrase_labels`` and ``notices`` (structs of ``label``, ``start``
    and ``end`` in characters, ``confidence``).  Words are runs of ASCII letters,
    digits and non-ASCII characters.  A null text counts as empty; other columns
    are ignored.
    """
    notice = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("confidence", pa.float64())]))
    wanted = []
    for phrase, label in phrases.items():
        wanted.append((label, [_word_hash(w) for w in phrase.split(" ")]))
    keywords = sorted(rules_by_keyword(), key=_word_hash)
    keyword_hashes = np.array([_word_hash(k) for k in keywords])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = find_words(block, WORD_BYTES)
                hashes = RollingHash(block.data, LOWER_BYTE_CODES).ranges(words.starts, words.ends)
                row_ends = np.repeat(words.row_starts[1:], np.diff(words.row_starts))
                places, labels = ([[] for _ in range(len(block))] for _ in range(2))
                for label, phrase in wanted:
                    at = np.flatnonzero(hashes == phrase[0])
                    at = at[at + len(phrase) <= row_ends[at]]
                    for k, word in enumerate(phrase[1:], 1):
                        at = at[hashes[at + k] == word]
                    for place, row in zip(at.tolist(), (np.searchsorted(words.row_starts, at, "right") - 1).tolist(), strict=True):
                        places[row].append(place - int(words.row_starts[row]))
                        labels[row].append(label)
                held: dict[int, set[str]] = {}
                at = np.flatnonzero(np.isin(hashes, keyword_hashes))
                rows = np.searchsorted(words.row_starts, at, "right") - 1
                for row, keyword in zip(rows.tolist(), np.searchsorted(keyword_hashes, hashes[at]).tolist(), strict=True):
                    held.setdefault(row, set()).add(keywords[keyword])
                notices = [[] for _ in range(len(block))]
                for row, present in held.items():
                    text = batch.column(1)[block.first + row].as_py()
                    notices[row] = [dict(zip(("label", "start", "end", "confidence"), d, strict=True)) for d in detect(text, present)]
                yield pa.record_batch({
                    id_col: batch.column(0)[block.first : block.last],
                    "n_words": pa.array(np.diff(words.row_starts), pa.int64()),
                    "phrase_words": pa.array([sorted(p) for p in places], pa.list_(pa.int64())),
                    "phrase_labels": pa.array([sorted(set(x)) for x in labels], pa.list_(pa.string())),
                    "notices": pa.array(notices, notice),
                })

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    added = (
        "n_words long, phrase_words array<long>, phrase_labels array<string>, "
        "notices array<struct<label: string, start: long, end: long, confidence: double>>"
    )
    return texts.mapInArrow(scan, T.StructType([texts.schema[0], *T.StructType.fromDDL(added)]))
