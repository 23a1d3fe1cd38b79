"""Regex rules for license detection.

Patterns run on normalised text: lower-case words separated by single spaces, without punctuation,
so ``GPL-2.0`` becomes ``gpl 2 0``. They match whole words, and every match contains the rule's
keyword as a word. Labels are lower-case SPDX identifiers where available.
"""

from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """The type of evidence a rule detects, ordered from highest to lowest priority."""

    VETO = 0
    WORDING = 1
    ADDRESS = 2
    VERSION = 3
    NAME = 4
    BASE = 5
    HINT = 6

    @property
    def confidence(self) -> float:
        """Confidence that the license applies to the text, given a match of this type."""
        return (0.0, 1.0, 0.95, 0.9, 0.75, 0.6, 0.4)[self]


class Rule(NamedTuple):
    """A license detection rule. Rules without a label only suppress overlapping matches."""

    evidence: Evidence
    label: str | None
    keyword: str
    pattern: str


_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSE = "licen[cs]e"
_GRANTED = "(?:licen[cs]ed|released|distributed|available|published|covered)"
_NOT_UNDER = f"not {_GRANTED} under (?:the |an? )?"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_GPL = f"general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}"
_OR_LATER = f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?later"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

# Each entry is a (label, keyword, pattern) tuple.
_VETO_PATTERNS = (
    (None, "not", f"{_NOT_UNDER}(?:mit|apache|bsd|isc|zlib) {_LICENSE}"),
    (None, "not", f"{_NOT_UNDER}gnu (?:lesser |affero )?general public {_LICENSE}"),
    (None, "not", f"{_NOT_UNDER}(?:gnu )?(?:[al]?gpl|cc by|creative commons)"),
    (None, "domain", "not (?:yet )?in the public domain"),
    (
        None,
        "incompatible",
        f"incompatible with the (?:gnu )?(?:general public {_LICENSE}|gpl)",
    ),
    (None, "plate", f"(?:mit|apache|bsd|isc) {_LICENSE} plate"),
    (None, "cc", "cc by (?:e ?mail|mail|fax|post|mistake|accident|default)"),
    (None, "artistic", f"(?:took|takes?|taking|some|much|of) artistic {_LICENSE}"),
)

_LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    (
        "gpl",
        "gnu",
        f"you should have received a copy of the gnu general public {_LICENSE}",
    ),
    (
        "lgpl",
        "gnu",
        "you should have received a copy of the gnu (?:lesser|library) general public",
    ),
    (
        "agpl",
        "affero",
        "you should have received a copy of the gnu affero general public",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "gnu general public license is a free copyleft license for software",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "cooperation with the community in the case of network server",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    ("cddl", "cddl", "when distributing covered code include this cddl header"),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "(?:has|have) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "public-domain",
        "restrictions",
        "(?:is|being) free of known (?:copyright )?restrictions",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "openssl",
        "openssl",
        "product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement",
    ),
    ("artistic", "perl", "under the same terms as (?:the )?perl(?: 5)?(?: itself)?"),
    ("ruby", "ruby", "under the same terms (?:as|of) ruby"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2.0",
        "hosted",
        "the software to third parties as a hosted or managed service",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this file via any medium is strictly",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|work) may be reproduced",
    ),
)

_URL_PATTERNS = (
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)"),
    ("agpl", "gnu", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
    ("lppl", "lppl", "latex project org lppl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit-0", "spdx", "spdx license identifier mit 0"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("apache-2.0", "spdx", "spdx license identifier apache 2 0"),
    ("bsl-1.0", "spdx", "spdx license identifier bsl 1 0"),
    ("unlicense", "spdx", "spdx license identifier unlicense"),
)

_VERSIONED_NAME_PATTERNS = (
    ("gpl-3.0-or-later", "gnu", f"gnu {_GPL}3(?: 0)?{_OR_LATER}"),
    ("gpl-2.0-or-later", "gnu", f"gnu {_GPL}2(?: 0)?{_OR_LATER}"),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?{_OR_LATER}"),
    ("gpl-3.0", "gnu", f"gnu {_GPL}3(?: 0)?"),
    ("gpl-2.0", "gnu", f"gnu {_GPL}2(?: 0)?"),
    ("gpl-1.0", "gnu", f"gnu {_GPL}1(?: 0)?"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("lgpl-3.0-or-later", "lesser", f"lesser {_GPL}3(?: 0)?{_OR_LATER}"),
    ("lgpl-2.1-or-later", "lesser", f"lesser {_GPL}2 1{_OR_LATER}"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL}3(?: 0)?"),
    ("lgpl-2.1", "lesser", f"lesser {_GPL}2 1"),
    ("lgpl-2.0", "gnu", f"gnu library {_GPL}2(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("agpl-3.0-or-later", "affero", f"affero {_GPL}3(?: 0)?{_OR_LATER}"),
    ("agpl-3.0", "affero", f"affero {_GPL}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("gfdl-1.3", "gnu", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", "gnu", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{_LICENSE}|under(?: the)?) apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl-2.0", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd)"),
    ("bsd-2-clause", "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("0bsd", "bsd", "(?:bsd zero clause|zero clause bsd)"),
    ("mit-0", "attribution", "mit no attribution"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("osl-3.0", "osl", f"osl {_VERSION_PREFIX}3 0"),
    ("cecill-2.1", "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("lppl-1.3c", "lppl", f"lppl {_VERSION_PREFIX}1 3c"),
    ("ofl-1.1", "font", f"open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("busl-1.1", "busl", f"busl {_VERSION_PREFIX}1 1"),
    ("cdla-permissive-2.0", "cdla", f"cdla permissive {_VERSION_PREFIX}2 0"),
    ("cdla-sharing-1.0", "cdla", f"cdla sharing {_VERSION_PREFIX}1 0"),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland namensnennung {_VERSION_PREFIX}2 0",
    ),
    ("cc0-1.0", "cc0", "cc0 1 0"),
    ("cc-by-4.0", "cc", "cc by 4 0"),
    ("cc-by-3.0", "cc", "cc by 3 0"),
    ("cc-by-2.0", "cc", "cc by 2 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    ("cc-by-nd-4.0", "cc", "cc by nd 4 0"),
    ("cc-by-nc-4.0", "cc", "cc by nc 4 0"),
    ("cc-by-nc-3.0", "cc", "cc by nc 3 0"),
    ("cc-by-nc-sa-4.0", "cc", "cc by nc sa 4 0"),
    ("cc-by-nc-sa-3.0", "cc", "cc by nc sa 3 0"),
    ("cc-by-nc-nd-4.0", "cc", "cc by nc nd 4 0"),
    ("cc-by-nc-nd-3.0", "cc", "cc by nc nd 3 0"),
    ("cc-by-4.0", "commons", f"{_CC} 4 0"),
    ("cc-by-3.0", "commons", f"{_CC} 3 0"),
    ("cc-by-sa-4.0", "commons", f"{_CC} {_SA} 4 0"),
    ("cc-by-sa-3.0", "commons", f"{_CC} {_SA} 3 0"),
    ("cc-by-nd-4.0", "commons", f"{_CC} {_ND} 4 0"),
    ("cc-by-nc-4.0", "commons", f"{_CC} {_NC} 4 0"),
    ("cc-by-nc-sa-4.0", "commons", f"{_CC} {_NC} {_SA} 4 0"),
    ("cc-by-nc-nd-4.0", "commons", f"{_CC} {_NC} {_ND} 4 0"),
)

_NAME_PATTERNS = (
    ("gpl", "gnu", f"gnu (?:general public licence|public {_LICENSE}|gpl)"),
    ("gpl", "gnu", "licence publique générale (?:de )?gnu"),
    ("gpl", "gnu", "licencia pública general (?:de )?gnu"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:general public {_LICENSE}|gpl)"),
    ("lgpl", "gnu", f"gnu library general public {_LICENSE}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)"),
    ("gfdl", "gnu", f"gnu (?:free documentation {_LICENSE}|fdl)"),
    ("gfdl", "gnu", "gnu lizenz für freie dokumentation"),
    ("apache", "apache", f"apache (?:(?:software|public) {_LICENSE}|licence|lizenz)"),
    ("apache", "apache", "(?:sous licence|licencia) apache"),
    (
        "mit",
        "mit",
        f"{_GRANTED} under (?:the |an )?(?:terms of the )?mit(?: {_LICENSE})?",
    ),
    ("mit", "mit", f"mit (?:licence|licen[cs]ed|style {_LICENSE})"),
    ("mit", "mit", "(?:(?:sous licence|licencia) mit|unter der mit lizenz)"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("0bsd", "0bsd", "0bsd"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("artistic", "artistic", f"(?:under the|perl) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:notice and |and document )?|document ){_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("cecill", "cecill", f"(?:cecill {_LICENSE}|licence cecill)"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", f"beer ware {_LICENSE}"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail", "openrail(?: m)?"),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab-2.0", "ouverte", "licence ouverte"),
    ("cc0-1.0", "cc0", "cc0"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "commons", _CC),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|paternité|atribución|reconocimiento)",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
)

_BASE_PHRASE_PATTERNS = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit", "mit license"),
)

_HINT_PATTERNS = (
    ("gpl", "gpl", f"(?:under (?:the )?gpl|gpl {_LICENSE}d?)"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("odbl-1.0", "odbl", "odbl"),
    ("sspl-1.0", "sspl", "sspl"),
    ("cc", "commons", f"creative commons (?:{_LICENSE}|lizenz)"),
    ("cc", "reserved", "some rights reserved"),
    (
        "public-domain",
        "domain",
        "(?:work|file|code|text|image) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio público"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits réservés"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

RULES = tuple(
    Rule(evidence, *entry)
    for evidence, entries in {
        Evidence.VETO: _VETO_PATTERNS,
        Evidence.WORDING: _LICENSE_TEXT_PATTERNS,
        Evidence.ADDRESS: _URL_PATTERNS,
        Evidence.VERSION: _VERSIONED_NAME_PATTERNS,
        Evidence.NAME: _NAME_PATTERNS,
        Evidence.BASE: _BASE_PHRASE_PATTERNS,
        Evidence.HINT: _HINT_PATTERNS,
    }.items()
    for entry in entries
)
