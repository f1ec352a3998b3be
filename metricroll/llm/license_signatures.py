"""Signatures for license detection. Each pairs a label, usually a lowercase SPDX identifier, with a regex.

Regexes run on text normalized to lowercase words separated by single spaces: "CC BY-NC 4.0" becomes ``cc by nc 4 0``.
They match whole words. A regex's keywords are its literal words outside any group or character class, and it must have
at least one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Priorities, lowest first: a generic rights statement, one of the four most common license names on its own, any other
# license name, a name with its version or variant, and a sentence from the license text.
HINT, COMMON_NAME, NAME, VERSION, WORDING = range(5)
CONFIDENCE = {HINT: 0.4, COMMON_NAME: 0.7, NAME: 0.7, VERSION: 0.9, WORDING: 1.0}


@dataclass(frozen=True)
class Signature:
    """A license detection rule."""

    label: str
    pattern: str
    priority: int

    def keywords(self) -> list[str]:
        """Return the words that every match must contain, longest first."""
        masked = re.sub(r"\[[^]]*]", "~", self.pattern)
        # An optional group that starts or ends with a space preserves the adjacent word boundaries.
        while (
            group := re.search(
                r"\((\?<?[:!=])?([^()]*)\)(?:[?*+]|\{[\d,]+})?\??", masked
            )
        ) is not None:
            alternatives = group[2].split("|")
            prefix = (
                " "
                if all(alternative.startswith(" ") for alternative in alternatives)
                else ""
            )
            suffix = (
                " "
                if all(alternative.endswith(" ") for alternative in alternatives)
                else ""
            )
            masked = (
                f"{masked[: group.start()]}{prefix}~{suffix}{masked[group.end() :]}"
            )
        words = {
            word
            for word in masked.split()
            if re.fullmatch(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", word)
        }
        if not words or "|" in masked:
            raise ValueError(
                f"the signature {self.pattern!r} has no word that every match must have"
            )
        return sorted(words, key=lambda word: (-len(word), word))


# Regex fragments shared by many signatures.
_PATTERN_MACROS = {
    "<license>": "licen[sc]e",
    "<v>": "(?:version |ver |v ?)?",
    "<fsf>": "(?: as published by the free software foundation)?(?: either)?",
    "<later>": "(?: of the licen[sc]e)? or(?: at your option)?(?: any)? (?:later|newer|higher)(?: version)?",
    "<gap>": "(?: [^ ]+){0,6}?",
    "<nc>": "(?:noncommercial|non commercial)",
    "<sa>": "(?:sharealike|share alike)",
    "<nd>": "(?:noderivatives|noderivs|no derivatives|no derivs|no derivative works)",
}

_WORDING_PATTERNS = """
mit                  permission is hereby granted free of charge to any person obtaining a copy of this software
mit                  the above copyright notice and this permission notice shall be included in all copies
apache-2.0           licensed to the apache software foundation(?: asf)? under one or more contributor license
apache-2.0           license shall mean the terms and conditions for use reproduction and distribution as defined by
bsd                  redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause         neither the name of<gap> nor the names of(?: its)? contributors may be used to endorse or promote
bsd-4-clause         all advertising materials mentioning features or use of this software must display
isc                  distribute this software for any purpose with or without fee is hereby granted provided that
0bsd                 distribute this software for any purpose with or without fee is hereby granted the software
zlib                 altered source versions must be plainly marked as such
zlib                 the origin of this software must not be misrepresented
bsl-1.0              permission is hereby granted free of charge to any person or organization obtaining a copy
unlicense            this is free and unencumbered software released into the public domain
x11                  except as contained in this notice the name of the x consortium shall not be used
ncsa                 to deal with the software without restriction including without limitation
postgresql           for any purpose without fee and without a written agreement is hereby granted
hpnd                 that both that copyright notice and this permission notice appear in supporting documentation
json                 the software shall be used for good not evil
beerware             you think this stuff is worth it you can buy me a beer
fsfap                with or without modification are permitted in any medium without royalty provided the copyright
blessing             the author disclaims copyright to this source code in place of a legal notice here is a blessing
gpl-3.0              the gnu general public <license> is a free copyleft <license> for software and other kinds of works
agpl-3.0             specifically designed to ensure cooperation with the community in the case of network server
lgpl-2.1             this license the lesser general public license applies to some specially designated software
gfdl                 with no invariant sections(?: with)? no front cover texts and(?: with)? no back cover texts
mpl-2.0              if a copy of the mpl was not distributed with this file
epl                  the accompanying program is provided under the terms of this eclipse public license
ofl-1.1              neither the font software nor any of its individual components<gap> may be sold by itself
cc0-1.0              has waived all copyright and related or neighbou?ring rights
cc-pdm               this work has been identified as being free of known restrictions under copyright law
ms-pl                this license governs use of the accompanying software if you use the software you accept
elastic-2.0          you may not provide the software to third parties as a hosted or managed service
commons-clause       the license does not grant to you the right to sell the software
artistic             redistribute it and or modify it under the same terms as perl itself
classpath-exception  give you permission to link this library with independent modules to produce an executable
"""

_VERSION_PATTERNS = """
gpl-3.0-or-later     gnu general public <license>(?: gpl)?<fsf> <v>3(?: 0)?<later>
gpl-2.0-or-later     gnu general public <license>(?: gpl)?<fsf> <v>2(?: 0)?<later>
gpl-3.0              gnu general public <license>(?: gpl)?<fsf> <v>3(?: 0)?
gpl-2.0              gnu general public <license>(?: gpl)?<fsf> <v>2(?: 0)?
gpl-1.0              gnu general public <license>(?: gpl)?<fsf> version 1
gpl-3.0              version 3 of the gnu general public <license>
gpl-2.0              version 2 of the gnu general public <license>
gpl-3.0-or-later     gpl <v>3(?: 0)?<later>
gpl-2.0-or-later     gpl <v>2(?: 0)?<later>
gpl-3.0-or-later     gplv3<later>
gpl-2.0-or-later     gplv2<later>
gpl-3.0              gpl <v>3(?: 0)?
gpl-2.0              gpl <v>2(?: 0)?
gpl-3.0              gplv3
gpl-2.0              gplv2
lgpl-3.0-or-later    lesser general public <license>(?: lgpl)?<fsf> <v>3(?: 0)?<later>
lgpl-2.1-or-later    lesser general public <license>(?: lgpl)?<fsf> <v>2 1<later>
lgpl-3.0             lesser general public <license>(?: lgpl)?<fsf> <v>3(?: 0)?
lgpl-2.1             lesser general public <license>(?: lgpl)?<fsf> <v>2 1
lgpl-2.0             library general public <license><fsf> <v>2(?: 0)?
lgpl-3.0-or-later    lgpl <v>3(?: 0)?<later>
lgpl-2.1-or-later    lgpl <v>2 1<later>
lgpl-3.0             lgpl <v>3(?: 0)?
lgpl-2.1             lgpl <v>2 1
lgpl-3.0             lgplv3
lgpl-2.1             lgplv2 1
agpl-3.0-or-later    affero general public <license>(?: agpl)?<fsf> <v>3(?: 0)?<later>
agpl-3.0             affero general public <license>(?: agpl)?<fsf> <v>3(?: 0)?
agpl-3.0-or-later    agpl <v>3(?: 0)?<later>
agpl-3.0             agpl <v>3(?: 0)?
agpl-3.0             agplv3
gfdl-1.3             free documentation <license> <v>1 3
gfdl-1.2             free documentation <license> <v>1 2
gfdl-1.3             gfdl <v>1 3
gfdl-1.2             gfdl <v>1 2
apache-2.0           apache(?: software)?(?: <license>)? <v>2 0
apache-2.0           apache <v>2 <license>
apache-2.0           apache org licenses license 2 0
apache-1.1           apache(?: software)? <license> <v>1 1
mpl-2.0              mozilla public <license>(?: mpl)? <v>2(?: 0)?
mpl-1.1              mozilla public <license>(?: mpl)? <v>1 1
mpl-2.0              mpl <v>2 0
mpl-1.1              mpl <v>1 1
epl-2.0              eclipse public <license>(?: epl)? <v>2 0
epl-1.0              eclipse public <license>(?: epl)? <v>1 0
epl-2.0              epl 2 0
epl-1.0              epl (?:1 0|v10)
cddl-1.1             common development and distribution <license>(?: cddl)? <v>1 1
cddl-1.0             common development and distribution <license>(?: cddl)? <v>1 0
cddl-1.1             cddl <v>1 1
cddl-1.0             cddl <v>1 0
eupl-1.2             european union public <license>(?: eupl)? <v>1 2
eupl-1.2             eupl <v>1 2
eupl-1.1             eupl <v>1 1
bsd-2-clause         bsd (?:2|two) clause
bsd-2-clause         (?:2|two) clause bsd
bsd-2-clause         simplified bsd <license>
bsd-2-clause         freebsd <license>
bsd-3-clause         bsd (?:3|three) clause
bsd-3-clause         (?:3|three) clause bsd
bsd-3-clause         (?:new|revised|modified) bsd <license>
bsd-3-clause-clear   bsd 3 clause clear
bsd-4-clause         bsd (?:4|four) clause
bsd-4-clause         original bsd <license>
0bsd                 (?:0|zero) clause bsd
0bsd                 bsd zero clause
0bsd                 0bsd
mit-0                mit no attribution
mit-0                spdx license identifier mit 0
mit                  spdx license identifier mit
mit                  opensource org licenses? mit
isc                  spdx license identifier isc
zlib                 spdx license identifier zlib
artistic-2.0         artistic(?: <license>)? <v>2 0
artistic-1.0         artistic(?: <license>)? <v>1 0
afl-3.0              academic free <license>(?: afl)? <v>3 0
osl-3.0              open software <license>(?: osl)? <v>3 0
bsl-1.0              boost software <license> <v>1 0
bsl-1.0              boost org license 1 0 txt
busl-1.1             business source <license> <v>1 1
busl-1.1             busl 1 1
elastic-2.0          elastic(?: <license>)? <v>2 0
ofl-1.1              open font <license>(?: ofl)? <v>1 1
ofl-1.1              ofl 1 1
lppl-1.3             latex project public <license>(?: either)? <v>1 3[abc]?
php-3.01             php <license> <v>3 01
zpl-2.1              zope public <license>(?: zpl)? <v>2 1
ecl-2.0              educational community <license> <v>2 0
cecill-2.1           cecill(?: <license>)? <v>2 1
cecill-b             cecill b
cecill-c             cecill c
mulanpsl-2.0         mulan psl <v>2
ogl-uk-3.0           open government <license> <v>3(?: 0)?
ogl-uk-2.0           open government <license> <v>2(?: 0)?
ogl-canada           open government <license> canada
dl-de-by-2.0         datenlizenz deutschland namensnennung
dl-de-zero-2.0       datenlizenz deutschland zero
cdla-permissive      cdla permissive
cdla-sharing         cdla sharing
cdla-permissive      community data <license> agreement permissive
cdla-sharing         community data <license> agreement sharing
cc0-1.0              cc0 <v>1 0
cc0-1.0              creativecommons org publicdomain zero
cc-pdm               creativecommons org publicdomain mark
odbl                 opendatacommons org licenses odbl
polyform-nc          polyform <nc>
polyform-shield      polyform shield
"""

_NAME_PATTERNS = """
gpl                  gnu general public licence
gpl                  gnu (?:gpl|public <license>)
gpl                  under(?: the)?(?: terms of the)? gpl
gpl                  licence publique générale gnu
gpl                  licencia pública general(?: de)? gnu
lgpl                 (?:lesser|library) general public <license>
lgpl                 lesser gnu(?: general)? public <license>
lgpl                 lgpl
agpl                 affero(?: gnu)? (?:gpl|general public <license>)
agpl                 agpl
gfdl                 gnu free documentation <license>
gfdl                 gnu lizenz für freie dokumentation
gfdl                 gfdl
apache               apache (?:licence|software <license>)
mit                  mit (?:licence|licensed|style <license>)
mit                  (?:licence|licencia|licenza|licença) mit
mit                  unter der mit lizenz
mit                  expat <license>
x11                  x11 <license>
bsd                  bsd(?: style)? licen[sc]ed?
isc                  isc licen[sc]ed?
zlib                 zlib(?: libpng)? <license>
mpl                  mozilla public <license>
npl                  netscape public <license>
epl                  eclipse public <license>
edl                  eclipse distribution <license>
cpl                  common public <license>
cpal                 common public attribution <license>
cddl                 common development and distribution <license>
eupl                 european union public <license>
artistic             (?:perl|under the) artistic <license>
afl                  academic free <license>
osl                  open software <license>
bsl-1.0              boost software <license>
busl                 business source <license>
sspl                 server side public <license>
upl                  universal permissive <license>
apsl                 apple public source <license>
ipl                  ibm public <license>
qpl                  q public <license>
ms-pl                microsoft public <license>
ms-rl                microsoft reciprocal <license>
psf                  python software foundation <license>
ruby                 ruby <license>
postgresql           postgresql <license>
openssl              openssl <license>
oldap                openldap public <license>
sleepycat            sleepycat <license>
ncsa                 ncsa open source <license>
nasa                 nasa open source agreement
w3c                  w3c (?:software|document)(?: notice and| and document)? <license>
unicode              unicode(?: inc)? <license>
lppl                 latex project public <license>
ofl                  open font <license>
ufl                  ubuntu font <license>
cecill               cecill
blueoak              blue oak model <license>
hippocratic          hippocratic <license>
cern-ohl             cern open hardware <license>
openrail             openrail
openrail             open rail m
wtfpl                wtfpl
beerware             beer ware <license>
beerware             beerware
unlicense            (?:the|identifier|license) unlicense
unlicense            unlicense org
commons-clause       commons clause <license> condition
classpath-exception  classpath exception
llvm-exception       llvm exceptions?
gcc-exception        gcc runtime library exception
odbl                 open database <license>
odbl                 odbl
odc-by               open data commons attribution
odc-by               odc by
pddl                 public domain dedication and <license>
ogl                  open government <license>
opl-uk               open parliament <license>
opl                  open publication <license>
ogl-games            open game <license>
etalab               licence ouverte
nlod                 norwegian <license> for open government data
lal                  free art <license>
lal                  licence art libre
cc0-1.0              cc0
cc0-1.0              (?:cc|creative commons) zero
cc-pdm               public domain mark
cc-by-sa             namensnennung weitergabe unter gleichen bedingungen
cc-by-nc             namensnennung nicht kommerziell
cc-by-nd             namensnennung keine bearbeitung(?:en)?
cc-by-sa             attribution partage dans les mêmes conditions
cc-by-nc             attribution pas (?:d utilisation|d’utilisation) commerciale
cc-by-nd             attribution pas de modifications?
cc-by-sa             (?:atribución|reconocimiento) compartirigual
cc-by-nc             (?:atribución|reconocimiento) nocomercial
cc-by-nd             (?:atribución|reconocimiento) sinderivadas
"""

_COMMON_NAME_PATTERNS = """
gpl                  gnu general public license
apache               apache license
cc-by                cc by
mit                  mit license
"""

_HINT_PATTERNS = """
all-rights-reserved  all rights(?: are)? reserved
all-rights-reserved  alle rechte vorbehalten
all-rights-reserved  tous droits r[ée]serv[ée]s
all-rights-reserved  todos los derechos reservados
all-rights-reserved  todos os direitos reservados
all-rights-reserved  tutti i diritti(?: sono)? riservati
all-rights-reserved  alle rechten voorbehouden
all-rights-reserved  wszelkie prawa zastrzeżone
proprietary          proprietary and confidential
proprietary          confidential and proprietary
proprietary          unauthori[sz]ed (?:copying|reproduction|distribution)<gap> is(?: strictly)? prohibited
proprietary          no part of this<gap> may be reproduced
proprietary          may not be (?:copied|reproduced|republished)<gap> without<gap> (?:permission|consent)
eula                 end user <license> agreement
non-commercial       for(?: personal(?: and| or)?)? <nc> (?:use|purposes) only
research-only        for (?:academic|research|educational) (?:use|purposes) only
no-ai-training       (?:may|must|shall) not be used (?:to train|for training)<gap> (?:ai|models?|machine learning)
no-ai-training       including(?: those| rights)? for text and data mining
public-domain        (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain        this (?:work|file|code|text|book|image) is in the public domain
public-domain        work of the (?:united states|u s|us)(?: federal)? government
gutenberg            project gutenberg(?: tm)? license
creative-commons     creative commons
creative-commons     some rights reserved
dual-license         dual licen[sc]ed under
copyright            copyright(?: c| ©)? (?:19|20)[0-9]{2}
copyright            © (?:19|20)[0-9]{2}
"""

# Each Creative Commons license has three forms (abbreviation, URL and full name), with an optional version.
_CC_TERMS = {"by": "attribution", "nc": "<nc>", "sa": "<sa>", "nd": "<nd>"}
_CC_LICENSES = ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")
_CC_VERSIONS = ("4 0", "3 0", "2 5", "2 0", "1 0")


def _build_signature(label: str, pattern: str, priority: int) -> Signature:
    return Signature(
        label,
        re.sub(
            "|".join(_PATTERN_MACROS), lambda match: _PATTERN_MACROS[match[0]], pattern
        ),
        priority,
    )


def _parse_signatures(table: str, priority: int) -> list[Signature]:
    return [
        _build_signature(*line.split(maxsplit=1), priority)
        for line in table.strip().splitlines()
    ]


def _build_cc_signatures() -> list[Signature]:
    signatures = []
    for terms in _CC_LICENSES:
        label = f"cc {terms}".replace(" ", "-")
        expanded_terms = " ".join(map(_CC_TERMS.get, terms.split()))
        for name in (
            f"cc {terms}",
            f"creativecommons org licenses {terms}",
            f"creative commons {expanded_terms}",
        ):
            for version in _CC_VERSIONS:
                signatures.append(
                    _build_signature(
                        f"{label}-{version.replace(' ', '.')}",
                        f"{name} <v>{version}",
                        VERSION,
                    )
                )
            signatures.append(_build_signature(label, name, NAME))
    return signatures


SIGNATURES = (
    *_parse_signatures(_WORDING_PATTERNS, WORDING),
    *_parse_signatures(_VERSION_PATTERNS, VERSION),
    *_build_cc_signatures(),
    *_parse_signatures(_NAME_PATTERNS, NAME),
    *_parse_signatures(_COMMON_NAME_PATTERNS, COMMON_NAME),
    *_parse_signatures(_HINT_PATTERNS, HINT),
)
