"""Licence notices found by ordered signature rules.

Every rule is a pattern over a text's lower-case words with a label, a
priority and a keyword that must occur for the pattern to be tried. A finding
inside the words of a finding of higher priority (or of a longer one of the
same priority) is suppressed, so "GNU Lesser General Public License" is not
also reported under its shorter names. Base phrases are counted at every
place and keep their labels.

A word is a run of digits, letters and characters beyond ASCII. Texts are
read whole, in one pass with no shuffle. A null or empty text has no words,
no finding, empty labels and score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.session import ship_package

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Names of licences as words (a pattern), each with its label and the word
# that must occur.
TITLES = [
    (r"apache licen[sc]e(?: version)? 2(?: 0)?", "apache-2.0", "apache"),
    (r"apache licen[sc]e(?: version)? 1 1", "apache-1.1", "apache"),
    (r"apache licen[sc]e", "apache", "apache"),
    (r"mit licen[sc]e", "mit", "mit"),
    (r"x11 licen[sc]e", "x11", "x11"),
    (r"isc licen[sc]e", "isc", "isc"),
    (r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?", "bsd-2-clause", "bsd"),
    (r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[sc]e)?", "bsd-3-clause", "bsd"),
    (r"bsd licen[sc]e", "bsd", "bsd"),
    (r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?2 1", "lgpl-2.1", "lesser"),
    (r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?3", "lgpl-3.0", "lesser"),
    (r"(?:gnu )?(?:lesser|library) general public licen[sc]e", "lgpl", "general"),
    (r"(?:gnu )?affero general public licen[sc]e", "agpl", "affero"),
    (r"(?:gnu )?general public licen[sc]e(?: version| v)? ?2", "gpl-2.0", "general"),
    (r"(?:gnu )?general public licen[sc]e(?: version| v)? ?3", "gpl-3.0", "general"),
    (r"gnu general public licen[sc]e", "gpl", "gnu"),
    (r"gnu free documentation licen[sc]e", "gfdl", "documentation"),
    (r"mozilla public licen[sc]e(?: version| v)? ?1 1", "mpl-1.1", "mozilla"),
    (r"mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?", "mpl-2.0", "mozilla"),
    (r"mozilla public licen[sc]e", "mpl", "mozilla"),
    (r"eclipse public licen[sc]e", "epl", "eclipse"),
    (r"common public licen[sc]e", "cpl", "common"),
    (r"common development and distribution licen[sc]e", "cddl", "development"),
    (r"european union public licen[sc]e", "eupl", "european"),
    (r"artistic licen[sc]e", "artistic", "artistic"),
    (r"boost software licen[sc]e", "bsl-1.0", "boost"),
    (r"python software foundation licen[sc]e", "psf", "python"),
    (r"zlib licen[sc]e", "zlib", "zlib"),
    (r"academic free licen[sc]e", "afl", "academic"),
    (r"open software licen[sc]e", "osl", "open"),
    (r"microsoft public licen[sc]e", "ms-pl", "microsoft"),
    (r"sil open font licen[sc]e", "ofl", "font"),
    (r"open database licen[sc]e", "odbl", "database"),
    (r"do what the fuck you want to public licen[sc]e", "wtfpl", "want"),
    (r"the unlicense", "unlicense", "unlicense"),
    (r"(?:creative commons|cc) (?:attribution|by) (?:non ?commercial|nc) (?:no ?deriv(?:ative)?s|nd)", "cc-by-nc-nd", "c"),
    (r"(?:creative commons|cc) (?:attribution|by) (?:non ?commercial|nc) (?:share ?alike|sa)", "cc-by-nc-sa", "c"),
    (r"(?:creative commons|cc) (?:attribution|by) (?:non ?commercial|nc)", "cc-by-nc", "c"),
    (r"(?:creative commons|cc) (?:attribution|by) (?:share ?alike|sa)", "cc-by-sa", "c"),
    (r"(?:creative commons|cc) (?:attribution|by) (?:no ?deriv(?:ative)?s|nd)", "cc-by-nd", "c"),
    (r"creative commons attribution", "cc-by", "commons"),
    (r"(?:creative commons zero|cc0)", "cc0", "c"),
]
# Short names that tell a licence only after a phrase such as "licensed under".
SHORT_TITLES = [
    (r"(?:gnu )?agpl(?: ?(?:version |v ?)?3(?: 0)?)?", "agpl", "agpl"),
    (r"(?:gnu )?lgpl ?(?:version |v ?)?2 1", "lgpl-2.1", "lgpl"),
    (r"(?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?", "lgpl-3.0", "lgpl"),
    (r"(?:gnu )?lgpl", "lgpl", "lgpl"),
    (r"(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?", "gpl-2.0", "gpl"),
    (r"(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?", "gpl-3.0", "gpl"),
    (r"(?:gnu )?gpl", "gpl", "gpl"),
    (r"apache ?(?:version |v ?)?2(?: 0)?", "apache-2.0", "apache"),
    (r"mpl ?(?:version |v ?)?2(?: 0)?", "mpl-2.0", "mpl"),
    (r"mit", "mit", "mit"),
    (r"bsd", "bsd", "bsd"),
]
# Short ids as they stand after "SPDX-License-Identifier:".
SPDX_IDS = """
0BSD AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0
Artistic-1.0 Artistic-1.0-Perl Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent
BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1 bzip2-1.0.6 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0
CC-BY-4.0 CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0
CC-BY-NC-ND-4.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-2.0 CC-BY-ND-2.5
CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1
CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0 curl ECL-2.0 EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1
EUPL-1.2 FSFAP FTL GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ICU IJG IPL-1.0 ISC JSON LGPL-2.0 LGPL-2.1
LGPL-3.0 Libpng libtiff LPL-1.02 LPPL-1.3c MirOS MIT MIT-0 MIT-CMU MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA
NTP ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OLDAP-2.8 OpenSSL OSL-1.0 OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01
PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby SSPL-1.0 SISSL Sleepycat TCL Unicode-3.0 Unicode-DFS-2016 Unlicense UPL-1.0
Vim W3C WTFPL X11 Xnet Zend-2.0 Zlib ZPL-2.0 ZPL-2.1
""".split()
# A notice that denies a licence hides the title in it and gives no label.
_DENIED = r"not (?:be )?(?:(?:licen[sc]ed|released|distributed|published|available) )?under (?:the )?(?:terms of (?:the )?)?{}"
# How a text names a licence, the most telling way first: each form takes
# every title. The last is the bare title.
NOTICES = [
    (r"(?:licen[sc]ed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?{}", 0.95),
    (r"(?:subject to|governed by|under) (?:the )?(?:terms of (?:the )?)?{}", 0.85),
    (r"(?:see|read) (?:the )?{} for (?:more )?details", 0.8),
    (r"{}", 0.6),
]
# Notices that name no licence.
OTHER = [
    (r"copyright (?:(?:c|©) )?(?:19|20)[0-9]{2}", "copyright", "copyright", 0.5),
    (r"© (?:copyright )?(?:19|20)[0-9]{2}", "copyright", "©", 0.5),
    (r"this (?:program|library|file|package|software) is free software (?:and )?you (?:can|may) redistribute it", "gpl", "redistribute", 0.8),
    (r"(?:the|this) (?:software|program|library|material) is provided (?:by [^ ]+(?: [^ ]+){0,8} )?as is", "warranty-disclaimer", "provided", 0.7),
    (r"permission is hereby granted free of charge", "mit", "permission", 0.9),
    (r"redistribution and use in source and binary forms", "bsd", "redistribution", 0.9),
    (r"permission to use copy modify and or distribute this software", "isc", "permission", 0.9),
    (r"(?:dedicated to|released into|in) the public domain", "public-domain", "domain", 0.7),
    (r"no part of this (?:publication|book|work) may be reproduced", "reserved", "reproduced", 0.9),
    (r"for personal use only", "personal-use", "personal", 0.6),
]

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    pattern: re.Pattern
    label: str
    keyword: bytes
    priority: int
    confidence: float


def _rule(pattern: str, label: str, keyword: str, priority: int, confidence: float) -> Rule:
    return Rule(re.compile(rf"(?<= ){pattern}(?= )".encode()), label, keyword.encode(), priority, confidence)


def _spdx_rules() -> list[Rule]:
    """A rule for each short id, alone or within an expression such as
    ``(MIT OR Apache-2.0)``. The finding is the id itself, so the ids of one
    expression do not suppress each other; longer ids go first."""
    words = {i: re.sub("[^a-z0-9]+", " ", i.lower()) + "(?: only| or later)?" for i in sorted(SPDX_IDS, key=len, reverse=True)}
    before = rf"(?:(?:{'|'.join(words.values())})(?: with(?: [a-z0-9]+){{1,6}}?)? (?:or|and) ){{0,9}}"
    labels = {label for _, label, _ in TITLES}
    rules = []
    for priority, (name, pattern) in enumerate(reversed(words.items()), 1):
        family = re.sub(r"-[0-9]+(?:\.[0-9]+)+$", "", name.lower())
        label = family if name.lower() not in labels and family in labels else name.lower()
        rules.append(_rule(f"spdx license identifier {before}({pattern})", label, "spdx", priority, 0.99))
    return rules


def signature_rules() -> list[Rule]:
    """The short ids, every form of notice with every title, then the other
    notices; earlier forms and, within a form, earlier titles have the higher
    priority."""
    titles = TITLES + SHORT_TITLES
    # A short title alone is an ordinary word, so the last form takes full titles only.
    rules = [_rule(form.format(title), label if confidence else "", keyword, -len(titles) * i - j, confidence)
             for i, (form, confidence) in enumerate([(_DENIED, 0.0), *NOTICES])
             for j, (title, label, keyword) in enumerate(titles if i < len(NOTICES) else TITLES)]
    return _spdx_rules() + rules + [_rule(p, label, keyword, -10_000 - i, c) for i, (p, label, keyword, c) in enumerate(OTHER)]


def _unsuppressed(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Findings not inside another of higher priority (or an equal, longer one).

    A tree over the findings' begins (Fenwick's) gives the furthest end of all
    kept ones that begin no later, so a text of many notices takes hardly
    longer for each than one with few."""
    begins = {begin: i for i, begin in enumerate(sorted({f[0] for f in found}), 1)}
    furthest, kept = [0] * (len(begins) + 1), []
    for begin, end, rule in sorted(found, key=lambda f: (-f[2].priority, f[0] - f[1])):
        i, reach = begins[begin], 0
        while i:
            reach, i = max(reach, furthest[i]), i & (i - 1)
        if reach < end:
            kept.append((begin, end, rule))
            i = begins[begin]
            while i <= len(begins):
                furthest[i] = max(furthest[i], end)
                i += i & -i
    return kept


class Scanner:
    """Applies the rules to single texts."""

    def __init__(self, base: dict[str, str]):
        self.base = [_rule(re.escape(p), label, max(p.split(), key=len), 0, 0.6) for p, label in base.items()]
        self.rules = signature_rules()
        self.keywords = {r.keyword for r in self.rules}
        # A text without any of these words has no finding.
        self.gate = sorted({r.keyword for r in self.base} | {b"licen", b"copyright", b"spdx", b"permission", b"domain",
                           b"redistribution", b"redistribute", b"reproduced", b"provided", b"personal", b"commons", b"cc", b"bsd", b"gpl",
                           "©".encode()})

    def scan(self, text: str | None) -> tuple:
        raw = (text or "").encode("utf-8", "surrogatepass").lower()
        if not any(word in raw for word in self.gate):
            return 0, None, None, "", "", 0.0
        words = b" " + b" ".join(_WORD.findall(raw)) + b" "
        spots = [(m.start(), m.end(), r) for r in self.base if r.keyword in words for m in r.pattern.finditer(words)]
        present = {k for k in self.keywords if k in words}
        found = [(*m.span(m.lastindex or 0), r) for r in self.rules if r.keyword in present for m in r.pattern.finditer(words)]
        kept = [f for f in _unsuppressed(found) if f[2].label]
        starts = [b for b, _, _ in spots]
        place = [words.count(b" ", 0, b) - 1 for b in (min(starts), max(starts))] if starts else [None, None]
        base = {r.label for _, _, r in spots}
        score = max([r.confidence for _, _, r in spots + kept], default=0.0)
        return (len(spots), *place, ",".join(sorted(base)), ",".join(sorted(base | {r.label for _, _, r in kept})), score)


_FINDINGS = "n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(texts: DataFrame, text: str, base: dict[str, str] = BASE_PHRASES,
                  out: str = "licenses") -> DataFrame:
    """``texts`` with a struct column ``out``: ``n_words``; ``n_base``,
    ``first_word``, ``last_word`` and ``base_labels`` for the ``base``
    phrases; ``labels`` with those of the rules too; and ``score``, the
    confidence of the surest finding."""
    ship_package(texts.sparkSession)

    @F.pandas_udf(_FINDINGS)
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(base)
        for part in parts:
            rows = pd.DataFrame([scanner.scan(t) for t in part], columns=[c.split()[0] for c in _FINDINGS.split(", ")])
            yield rows.astype({"n_base": np.int64, "first_word": "Int64", "last_word": "Int64"})

    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = texts.withColumn(out, scan(body))
    return found.withColumn(out, F.col(out).withField("n_words", F.regexp_count(body, F.lit(_WORD_ANY_CASE)).cast("long")))
