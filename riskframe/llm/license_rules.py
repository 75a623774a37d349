"""Signature rules of the license scan."""

from __future__ import annotations

import re
from typing import NamedTuple

#: Label | versions | names.  A version becomes part of the label.  A name that ends in * counts only with a version, one
#: that ends in + only with a version written out, such as 2.0.
NAMES = """
agpl|3.0 1.0|gnu affero general public license;affero general public license;affero gpl;gnu agpl;agpl
lgpl|2.1 3.0 2.0|gnu lesser general public license;gnu library general public license;lesser general public license;library general public license;lesser gpl;gnu lgpl;lgpl
gfdl|1.1 1.2 1.3|gnu free documentation license;gfdl
gpl|3.0 2.0 1.0|gnu general public license;gnu gpl;licensed under the gpl;general public license*;gpl*
apache|2.0 1.1 1.0|apache license;apache software license;apache org licenses license*;apache+
cc0||cc0;creative commons zero;cc zero
cc-by-nc-nd||cc by nc nd;creative commons attribution non ?commercial no ?deriv(?:ative)?s?;attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-nc-sa||cc by nc sa;creative commons attribution non ?commercial share ?alike;attribution non ?commercial share ?alike
cc-by-nc||cc by nc;creative commons attribution non ?commercial;attribution non ?commercial
cc-by-nd||cc by nd;creative commons attribution no ?deriv(?:ative)?s?
cc-by-sa||cc by sa;creative commons attribution share ?alike
cc-by||cc by;creative commons attribution
creative-commons||creative commons;creativecommons org licenses
mit||mit license;licensed under mit;licensed under the mit;expat license;x11 license;permission is hereby granted free of charge to any person obtaining a copy
mit-0||mit no attribution;mit 0 license
isc||isc license;permission to use copy modify and or distribute this software for any purpose
bsd-4-clause||bsd 4 clause;4 clause bsd;original bsd license;all advertising materials mentioning features
bsd-3-clause||bsd 3 clause;3 clause bsd;new bsd license;modified bsd license;revised bsd license;neither the name of(?: \\S+){1,10} may be used to endorse
bsd-2-clause||bsd 2 clause;2 clause bsd;simplified bsd license;freebsd license
bsd-1-clause||bsd 1 clause;1 clause bsd
0bsd||0bsd;zero clause bsd
bsd||bsd license;bsd style license;redistribution and use in source and binary forms
mpl|2.0 1.1 1.0|mozilla public license;mpl+
epl|2.0 1.0|eclipse public license;epl+
edl|1.0|eclipse distribution license
cddl|1.1 1.0|common development and distribution license;cddl
eupl|1.1 1.2 1.0|european union public license;eupl
cpl|1.0|common public license
cpal|1.0|common public attribution license;cpal+
ipl|1.0|ibm public license
artistic|2.0 1.0|artistic license
clartistic||clarified artistic license
python|2.0|python software foundation license;psf license
cnri-python||cnri python license
boost|1.0|boost software license
zlib||zlib license;zlib libpng license;this software is provided as is without any express or implied warranty in no event will the authors
libpng|2.0|libpng license;png reference library license
unlicense||the unlicense;unlicense org;this is free and unencumbered software released into the public domain
wtfpl||wtfpl;do what the fuck you want to public license
ofl|1.1 1.0|sil open font license;open font license
odbl|1.0|open database license;odbl
odc-by|1.0|open data commons attribution license;odc by
pddl|1.0|public domain dedication and license;pddl
public-domain||(?:released |dedicated |placed )?(?:in|into|to) the public domain;public domain work;public domain dedication;public domain mark
postgresql||postgresql license
php|3.01 3.0|php license
openssl||openssl license
ssleay||ssleay license
ms-pl||microsoft public license
ms-rl||microsoft reciprocal license
ms-lpl||microsoft limited public license
bsl|1.1 1.0|business source license
sspl|1.0|server side public license
elastic|2.0 1.0|elastic license
commons-clause||commons clause
polyform-noncommercial|1.0|polyform non ?commercial license
polyform-small-business|1.0|polyform small business license
polyform-shield|1.0|polyform shield license
polyform-perimeter|1.0|polyform perimeter license
polyform-strict|1.0|polyform strict license
prosperity|3.0 2.0|prosperity public license
parity|7.0 6.0|parity public license
blueoak|1.0|blue oak model license
fsl|1.1 1.0|functional source license
fair-source|0.9|fair source license
confluent||confluent community license
timescale||timescale license
redis-sal|2.0 1.0|redis source available license
openrail||openrail;open rail;bigscience open ?rail;big science open ?rail;bigscience rail license;creative ml open ?rail
llama|3.3 3.2 3.1 3.0 2.0|llama community license;meta llama community license
gemma||gemma terms of use
falcon||falcon llm license
apsl|2.0 1.2 1.1 1.0|apple public source license
aml||apple mit license
afl|3.0 2.1 2.0 1.2 1.1|academic free license
osl|3.0 2.1 2.0 1.1 1.0|open software license
nosl|1.0|netizen open source license
nposl|3.0|non profit open software license
ecl|2.0 1.0|educational community license
efl|2.0 1.0|eiffel forum license
entessa||entessa public license
eudatagrid||eu datagrid software license
fair||fair license
frameworx|1.0|frameworx open license
gust-font||gust font license
hpnd||historical permission notice and disclaimer
icu||icu license
unicode|3.0|unicode license;unicode license agreement
unicode-tou||unicode terms of use
ijg||independent jpeg group license
imagemagick||imagemagick license
intel||intel open source license
ipa||ipa font license
jasper|2.0|jasper license
json||json license;the software shall be used for good not evil
latex|1.3 1.2 1.1 1.0|latex project public license;lppl+
liliq-p|1.1|licence libre du québec permissive
lucent|1.02 1.0|lucent public license
mirros||miros license
motosoto||motosoto license
mulanpsl|2.0 1.0|mulan permissive software license;mulanpsl
multics||multics license
nasa|1.3|nasa open source agreement
naumen||naumen public license
ncsa||ncsa open source license;university of illinois ncsa open source license
netcdf||netcdf license
ngpl||nethack general public license
nokia||nokia open source license
npl|1.1 1.0|netscape public license
ntp||ntp license
oclc|2.0|oclc research public license
ogc||ogc software license
ogl-uk|3.0 2.0 1.0|open government license
ogtsl||open group test suite license
openldap|2.8|openldap public license
opl|1.0|open public license
opubl|1.0|open publication license
oset-pl|2.1|oset public license
phorum||phorum license
qpl|1.0|q public license
rpl|1.5 1.1|reciprocal public license
rpsl|1.0|realnetworks public source license
rscpl||ricoh source code public license
ruby||ruby license
sax-pd||sax public domain notice
sgi-b|2.0 1.1 1.0|sgi free software license b
simpl|2.0|simple public license
sissl|1.2 1.1|sun industry standards source license
sleepycat||sleepycat license
spl|1.0|sun public license
sugarcrm|1.1|sugarcrm public license
tcl||tcl tk license;tcl license
torque|1.1|torque software license
tosl||trusster open source license
upl|1.0|universal permissive license
vim||vim license
vostrom||vostrom public license
vsl|1.0|vovida software license
w3c||w3c software notice and license;w3c software and document license;w3c license
watcom|1.0|sybase open watcom public license
xfree86|1.1|xfree86 license
xinetd||xinetd license
xnet||x net license
ypl|1.1 1.0|yahoo public license
zed||zed license
zend|2.0|zend license
zimbra|1.4 1.3|zimbra public license
zpl|2.1 2.0 1.1|zope public license
abstyles||abstyles license
adsl||amazon digital services license
aladdin||aladdin free public license
antlr-pd||antlr software rights notice
beerware||beerware license;beer ware license
bittorrent|1.1 1.0|bittorrent open source license
bzip2||bzip2 license
caldera||caldera license
catosl|1.1|computer associates trusted open source license
cdla-permissive|2.0 1.0|community data license agreement permissive
cdla-sharing|1.0|community data license agreement sharing
cecill|2.1 2.0 1.1 1.0|cecill free software license agreement;cecill license;cecill+
cecill-b||cecill b
cecill-c||cecill c
cern-ohl|2.0 1.2 1.1|cern open hardware license
condor|1.1|condor public license
cua-opl|1.0|cua office public license
curl||curl license
d-fsl|1.0|deutsche freie software lizenz
dl-de-by|2.0|datenlizenz deutschland namensnennung
drl|1.1 1.0|detection rule license
erlpl|1.1|erlang public license
etalab|2.0|etalab open license;licence ouverte
fal|1.3|free art license;licence art libre
freetype||freetype project license;freetype license
giftware||giftware license
glide||3dfx glide license
hippocratic|2.1|hippocratic license
interbase|1.0|interbase public license
info-zip||info zip license
leptonica||leptonica license
mpich2||mpich2 license
nlod|2.0 1.0|norwegian license for open government data
oracle-bcl||oracle binary code license
otn||oracle technology network license
sun-bcl||sun binary code license
taplr|1.0|tapr open hardware license
solderpad|2.1 0.51 0.5|solderpad hardware license
nvidia||nvidia software license;nvidia source code license
intel-simplified||intel simplified software license
proprietary||proprietary and confidential;unauthorized copying of this (?:file|document) is (?:strictly )?prohibited
all-rights-reserved||all rights reserved
"""


class Rule(NamedTuple):
    label: str
    pattern: str
    #: What every match holds.
    keyword: str


def _spaced(pattern: str) -> str:
    """Words in the scanned text have two spaces between them, so that neighbours never share one."""
    return "(?:  )?".join(part.replace(" ", "  ") for part in pattern.split(" ?"))


def _keyword(name: str) -> str:
    """The longest piece of the name that begins with a word and has no optional part or choice."""
    fixed = re.sub(r"\(.*?\)(?:\?|\{.*?\})?|\\S\+| \?\w+|\w\?", "\n", name)
    return _spaced(max((piece.strip() for piece in fixed.split("\n")), key=len))


def _version(version: str, written_out: bool) -> str:
    major, minor = version.split(".")
    end = f" {minor}" if minor != "0" or written_out else "(?: 0)?"
    return rf"(?: as published by the free software foundation)?(?: either)?(?: v(?:ersion)?)? ?{major}{end}"


def signature_rules() -> list[Rule]:
    """All rules, those of higher priority first: longer names, then names with a version."""
    found = []
    for line in NAMES.strip().splitlines():
        label, versions, names = line.replace("licence", "license").split("|", 2)
        for name in (*names.split(";"), "spdx license identifier " + re.sub(r"\W", " ", label)):
            plain = name.rstrip("*+") if name[-1] in "*+" else name
            words = len(plain.split())
            for version in versions.split():
                pattern = plain + _version(version, name[-1] == "+")
                found.append((-words, version.endswith(".0"), Rule(f"{label}-{version}", _spaced(pattern), _keyword(plain))))
            if name == plain:
                found.append((-words, 2, Rule(label, _spaced(plain), _keyword(plain))))
    return [rule for *_, rule in sorted(found, key=lambda f: f[:2])]


def gate_words(rules: list[Rule]) -> list[str]:
    """Few strings of which every rule's keyword holds one."""
    chosen = ["licen"]
    for keyword in sorted({r.keyword for r in rules}, key=len):
        if not any(c in f" {keyword}" for c in chosen):
            chosen.append(f" {keyword}")
    return chosen
