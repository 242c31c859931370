r"""Signature rules for detecting license notices.

Patterns match whole words in normalized text: lowercased, with each run of ASCII punctuation and whitespace replaced
by a single space, so ``GPL-2.0+`` becomes ``gpl 2 0``. Every match must contain one of the rule's keywords. Labels are
lowercase SPDX identifiers where the text is specific enough, and otherwise name a license family or statement type.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseSignature(NamedTuple):
    """A detection rule. Higher ``priority`` takes precedence on overlap; ``confidence`` (0 to 1) sets the score."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def _build_signatures(
    priority: int, confidence: float, rules: list[tuple[str, str, str]]
) -> list[LicenseSignature]:
    return [
        LicenseSignature(label, tuple(keywords.split()), pattern, priority, confidence)
        for label, keywords, pattern in rules
    ]


LICENSE = "licen[cs]e"
VERSION = "(?:version |ver |v ?)?"
GRANTED = "(?:licen[cs]ed|released|distributed|published|available|provided|offered)"
OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
PUBLISHED_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"

# Rights statements that do not name a specific license.
GENERIC_STATEMENTS = [
    (
        "unknown-license",
        "under",
        rf"{GRANTED} under (?:the terms of )?(?:the|an?) (?:\S+ ){{1,5}}{LICENSE}",
    ),
    (
        "license-file",
        "license licence copying",
        rf"see (?:the )?(?:file )?(?:{LICENSE}|copying) (?:file|txt|md|for)",
    ),
    ("dual-license", "dual dually", r"dual(?:ly)? licen[cs](?:ed?|ing)"),
    ("copyright", "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
    ("copyright", "©", r"© (?:19|20)\d\d"),
    ("copyright", "copyright", r"protected by (?:international )?copyright"),
    ("copyright", "urheberrechtlich", r"urheberrechtlich geschützt"),
    ("all-rights-reserved", "reserved", r"all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", r"alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", r"tous droits r[eé]serv[eé]s"),
    ("all-rights-reserved", "derechos", r"todos los derechos reservados"),
    ("all-rights-reserved", "direitos", r"todos os direitos reservados"),
    ("all-rights-reserved", "diritti", r"tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", r"alle rechten voorbehouden"),
    ("some-rights-reserved", "reserved", r"some rights reserved"),
    (
        "proprietary",
        "proprietary",
        r"(?:proprietary and confidential|confidential and proprietary)",
    ),
    (
        "proprietary",
        "copying",
        r"unauthori[sz]ed copying of this (?:file|software|work|document)",
    ),
    (
        "proprietary",
        "reproduced",
        r"no part of this (?:publication|book|work|document) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        r"may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "written",
        r"without (?:the )?(?:express|prior) written (?:permission|consent)",
    ),
    ("proprietary", "agreement", rf"end user {LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        r"for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "research academic",
        r"for (?:academic|research) (?:use|purposes) only",
    ),
    (
        "no-data-mining",
        "mining",
        r"(?:text and )?data mining (?:is |are |rights )?(?:prohibited|reserved)",
    ),
    (
        "no-data-mining",
        "train training",
        r"(?:may|must) not be used (?:to train|for training)",
    ),
    (
        "public-domain",
        "domain",
        r"(?:released|placed|dedicated|put|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", r"ist gemeinfrei"),
    ("public-domain", "restrictions", r"no known copyright restrictions"),
]

# Literal phrases for the four most common notices.
PLAIN_PHRASES = [
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit", "mit license"),
]

# License names and abbreviations.
LICENSE_NAMES = [
    ("gpl", "gpl", rf"(?:gnu gpl|gpl {LICENSE}d?|under (?:the )?gpl)"),
    ("gpl", "general", rf"general public {LICENSE}"),
    ("gpl", "publique", r"licence publique g[eé]n[eé]rale"),
    ("gpl", "licencia", r"licencia p[uú]blica general"),
    (
        "lgpl",
        "lesser library",
        rf"(?:gnu )?(?:lesser|library) general public {LICENSE}",
    ),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("agpl", "affero", rf"(?:gnu )?affero (?:general public {LICENSE}|gpl)"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("gfdl", "documentation", rf"gnu free documentation {LICENSE}"),
    ("gfdl", "gfdl fdl", r"(?:gfdl|gnu fdl)"),
    ("apache", "apache", rf"apache (?:software {LICENSE}|licence|licensed)"),
    ("apache-1.0", "apache", rf"apache (?:software )?{LICENSE} {VERSION}1 0"),
    ("apache-1.1", "apache", rf"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-2.0", "apache", rf"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    (
        "apache-2.0",
        "apache",
        rf"(?:apache {VERSION}2(?: 0)? {LICENSE}|under (?:the )?apache {VERSION}2(?: 0)?)",
    ),
    ("mit", "licence licensed", r"mit (?:licence|licensed)"),
    ("mit", "lizenz", r"unter der mit lizenz"),
    ("mit", "licence licencia", r"(?:sous|la) licenc(?:e|ia) mit"),
    ("mit", "expat", rf"expat {LICENSE}"),
    ("mit-0", "attribution", rf"mit no attribution(?: {LICENSE})?"),
    ("x11", "x11", rf"x11 {LICENSE}"),
    ("bsd", "bsd", rf"bsd (?:style |like )?{LICENSE}d?"),
    ("0bsd", "0bsd bsd", rf"(?:0bsd|zero clause bsd|bsd zero clause)(?: {LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd",
        rf"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", rf"freebsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        rf"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", rf"(?:new|revised|modified) bsd {LICENSE}"),
    ("bsd-3-clause-clear", "bsd", rf"clear bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        rf"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE})",
    ),
    ("isc", "isc", rf"isc {LICENSE}"),
    ("zlib", "zlib", rf"zlib (?:libpng )?{LICENSE}"),
    ("libpng", "libpng", rf"libpng {LICENSE}"),
    ("bsl-1.0", "boost", rf"boost software {LICENSE}(?: {VERSION}1 0)?"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("beerware", "beerware beer", rf"beer ?ware {LICENSE}"),
    ("blueoak-1.0.0", "oak", rf"blue oak model {LICENSE}"),
    ("mpl", "mozilla", rf"mozilla public {LICENSE}"),
    ("mpl-1.1", "mozilla mpl", rf"(?:mozilla public {LICENSE}|mpl) {VERSION}1 1"),
    ("mpl-2.0", "mozilla mpl", rf"(?:mozilla public {LICENSE}|mpl) {VERSION}2 0"),
    ("npl", "netscape", rf"netscape public {LICENSE}"),
    ("epl", "eclipse", rf"eclipse public {LICENSE}"),
    ("epl-1.0", "eclipse epl", rf"(?:eclipse public {LICENSE}|epl) {VERSION}1 0"),
    ("epl-2.0", "eclipse epl", rf"(?:eclipse public {LICENSE}|epl) {VERSION}2 0"),
    ("edl", "eclipse", rf"eclipse distribution {LICENSE}"),
    ("cddl", "distribution", rf"common development and distribution {LICENSE}"),
    ("cddl", "cddl", r"cddl"),
    ("cpl-1.0", "common", rf"common public {LICENSE}"),
    ("cpal-1.0", "attribution", rf"common public attribution {LICENSE}"),
    ("ipl-1.0", "ibm", rf"ibm public {LICENSE}"),
    ("eupl", "eupl union", rf"(?:european union public {LICENSE}|eupl)"),
    (
        "eupl-1.1",
        "eupl union",
        rf"(?:european union public {LICENSE}|eupl) {VERSION}1 1",
    ),
    (
        "eupl-1.2",
        "eupl union",
        rf"(?:european union public {LICENSE}|eupl) {VERSION}1 2",
    ),
    ("cecill", "cecill", r"cecill"),
    ("cecill-b", "cecill", r"cecill b"),
    ("cecill-c", "cecill", r"cecill c"),
    (
        "artistic",
        "artistic",
        rf"(?:perl )?artistic {LICENSE} {VERSION}1 0|perl artistic {LICENSE}",
    ),
    ("artistic-2.0", "artistic", rf"artistic {LICENSE} {VERSION}2 0"),
    ("perl", "perl", r"under the same terms as perl(?: 5)? itself"),
    ("psf-2.0", "python psf", rf"(?:python software foundation|psf) {LICENSE}"),
    ("php", "php", rf"php {LICENSE}"),
    ("ruby", "ruby", rf"ruby (?:s )?{LICENSE}"),
    ("postgresql", "postgresql", rf"postgresql {LICENSE}"),
    ("openssl", "openssl ssleay", rf"(?:openssl|ssleay) {LICENSE}"),
    ("oldap", "openldap", rf"openldap public {LICENSE}"),
    ("curl", "curl", rf"curl {LICENSE}"),
    ("vim", "vim", rf"vim {LICENSE}"),
    ("zpl", "zope", rf"zope public {LICENSE}"),
    ("ncsa", "ncsa", rf"ncsa (?:open source )?{LICENSE}"),
    ("afl", "academic", rf"academic free {LICENSE}"),
    ("osl", "software", rf"open software {LICENSE}"),
    ("ecl", "educational", rf"educational community {LICENSE}"),
    ("upl-1.0", "permissive", rf"universal permissive {LICENSE}"),
    ("ms-pl", "microsoft", rf"microsoft public {LICENSE}"),
    ("ms-rl", "reciprocal", rf"microsoft reciprocal {LICENSE}"),
    ("rpl", "reciprocal", rf"reciprocal public {LICENSE}"),
    ("apsl", "apple", rf"apple public source {LICENSE}"),
    ("sleepycat", "sleepycat", rf"sleepycat (?:public )?{LICENSE}"),
    ("nasa-1.3", "nasa", r"nasa open source agreement"),
    ("mulanpsl", "mulan", rf"mulan (?:psl|permissive software {LICENSE})"),
    ("lppl", "latex lppl", rf"(?:latex project public {LICENSE}|lppl)"),
    ("ofl", "font", rf"(?:sil )?open font {LICENSE}"),
    ("ftl", "freetype", rf"freetype (?:project )?{LICENSE}"),
    ("unicode", "unicode", rf"unicode (?:inc )?{LICENSE}"),
    (
        "w3c",
        "w3c",
        rf"w3c (?:software|document) (?:and document )?(?:notice and )?{LICENSE}",
    ),
    ("cpol", "project", rf"code project open {LICENSE}"),
    ("sspl-1.0", "server sspl", rf"(?:server side public {LICENSE}|sspl)"),
    ("busl-1.1", "business", rf"business source {LICENSE}"),
    ("elastic", "elastic", rf"elastic {LICENSE}"),
    ("fsl", "functional", rf"functional source {LICENSE}"),
    ("commons-clause", "clause", r"commons clause"),
    (
        "polyform",
        "polyform",
        r"polyform (?:noncommercial|small business|shield|strict|perimeter|free trial)",
    ),
    ("hippocratic", "hippocratic", rf"hippocratic {LICENSE}"),
    ("openrail", "openrail rail", r"(?:openrail|open rail m)"),
    ("odbl-1.0", "database odbl", rf"(?:open database {LICENSE}|odbl)"),
    (
        "odc-by-1.0",
        "commons odc",
        rf"(?:open data commons attribution {LICENSE}|odc by)",
    ),
    ("pddl-1.0", "dedication", rf"public domain dedication and {LICENSE}"),
    (
        "cdla",
        "agreement cdla",
        rf"(?:community data {LICENSE} agreement|cdla (?:permissive|sharing))",
    ),
    ("ogl", "government", rf"open government {LICENSE}"),
    ("etalab", "ouverte", r"licence ouverte"),
    ("dl-de", "datenlizenz", r"datenlizenz deutschland"),
    ("opubl-1.0", "publication", rf"open publication {LICENSE}"),
    ("lal", "art", rf"(?:free art {LICENSE}|licence art libre)"),
    ("creative-commons", "commons", r"creative commons"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "zero", r"(?:creative commons|cc) zero"),
    ("cc-pdm-1.0", "domain", r"public domain mark"),
]

# GNU licenses as (label, full name pattern, keyword from the name, versions).
_GNU_LICENSES = [
    ("gpl", f"general public {LICENSE}", "general", ["1.0", "2.0", "3.0"]),
    (
        "lgpl",
        f"(?:lesser|library) general public {LICENSE}",
        "general",
        ["2.0", "2.1", "3.0"],
    ),
    ("agpl", f"affero general public {LICENSE}", "affero", ["1.0", "3.0"]),
    ("gfdl", f"free documentation {LICENSE}", "documentation", ["1.1", "1.2", "1.3"]),
]

# Creative Commons license elements in English, German, French and Spanish, and their valid combinations.
_CC_ELEMENTS = {
    "by": "(?:attribution|namensnennung|paternité|atribución|reconocimiento)",
    "nc": "(?:non ?commercial|nicht ?kommerziell|pas d.?utilisation commerciale|no ?comercial)",
    "sa": "(?:share ?alike|weitergabe unter gleichen bedingungen|partage dans les mêmes conditions|compartir ?igual)",
    "nd": "(?:no ?deriv(?:s|atives?)(?: works)?|keine bearbeitung(?:en)?|pas de modification|sin ?derivadas)",
}
_CC_LICENSES = ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def _build_gnu_rules() -> list[tuple[str, str, str]]:
    rules = []
    for label, name, keyword, versions in _GNU_LICENSES:
        for version in versions:
            major, minor = version.split(".")
            version_pattern = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"
            pattern = f"(?:gnu )?(?:{name} {PUBLISHED_BY_FSF}{VERSION}|{label} ?{VERSION}){version_pattern}"
            keywords = f"{keyword} {label} {label}{major} {label}v{major} {label}v {label}ver {label}version"
            rules.append((f"{label}-{version}", keywords, pattern))
            rules.append(
                (
                    f"{label}-{version}-or-later",
                    keywords,
                    f"{pattern} (?:of the {LICENSE} )?{OR_LATER}",
                )
            )
    return rules


def _build_cc_rules() -> list[tuple[str, str, str]]:
    rules = []
    for code in _CC_LICENSES:
        short_name = code.replace("-", " ")
        long_name = " ".join(_CC_ELEMENTS[element] for element in code.split("-"))
        pattern = f"(?:cc {short_name}|creative commons (?:{long_name}|{short_name})|creativecommons org licenses {short_name})"
        for suffix in ["", *(f"-{version}" for version in _CC_VERSIONS)]:
            version_pattern = suffix.replace("-", " ").replace(".", " ")
            rules.append(
                (
                    f"cc-{code}{suffix}",
                    "cc commons creativecommons",
                    pattern + version_pattern,
                )
            )
    return rules


# Excerpts from license texts, and the URLs where those texts are published.
LICENSE_TEXTS = [
    (
        "mit",
        "hereby",
        r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        r"this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "isc",
        "hereby",
        r"distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        r"redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the name of (?:\S+ ){1,12}contributors may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        r"all advertising materials mentioning features or use of this software must",
    ),
    (
        "zlib",
        "misrepresented",
        r"the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "hereby",
        r"hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl",
        "hereby",
        r"hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "postgresql",
        "hereby",
        r"for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        r"free and unencumbered software released into the public domain",
    ),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("blessing", "blessing", r"in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        r"are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "apache-2.0",
        "asf",
        r"licensed to the apache software foundation asf under one or more contributor",
    ),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file"),
    ("gfdl", "invariant", r"with no invariant sections no front cover texts"),
    (
        "cc0-1.0",
        "waived",
        r"ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    ("apache-2.0", "apache", r"apache org licenses license 2 0"),
    ("mit", "opensource", r"opensource org licenses? mit"),
    ("bsd-2-clause", "opensource", r"opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", r"opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla", r"mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", r"eclipse org legal epl v10"),
    ("bsl-1.0", "boost", r"boost org license 1 0"),
    ("unlicense", "unlicense", r"unlicense org"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "creativecommons", r"creativecommons org publicdomain mark"),
    ("odbl-1.0", "opendatacommons", r"opendatacommons org licenses odbl"),
]

# Identifiers that are too short to match reliably unless preceded by an SPDX tag.
_SPDX_IDS = "mit mit-0 isc zlib x11 unlicense apache-1.1 apache-2.0 bsl-1.0 busl-1.1 ms-pl ofl-1.1 psf-2.0 upl-1.0"
SPDX_TAGS = [
    (
        label,
        "spdx",
        "spdx license identifier " + label.replace("-", " ").replace(".", " "),
    )
    for label in _SPDX_IDS.split()
]

SIGNATURES = [
    *_build_signatures(4, 1.0, SPDX_TAGS),
    *_build_signatures(3, 0.95, LICENSE_TEXTS),
    *_build_signatures(2, 0.8, PLAIN_PHRASES + LICENSE_NAMES),
    *_build_signatures(2, 0.9, _build_gnu_rules() + _build_cc_rules()),
    *_build_signatures(1, 0.5, GENERIC_STATEMENTS),
]
