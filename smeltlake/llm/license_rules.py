"""Detection rules for licenses and rights notices.

Patterns match whole words in normalised text: ASCII letters are lowercased, and runs of ASCII
punctuation and whitespace become single spaces, so "GPL-2.0+" becomes `gpl 2 0`. Each table row
contains a label, a prefilter keyword that must be present for the pattern to run, and the pattern.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A license detection rule. When matches overlap, the higher priority takes precedence."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    is_base: bool = False


# Phrases that are always reported, even when another rule's match takes precedence.
BASE_PHRASES = """
cc-by     cc        cc by
gpl       license   general public license
reserved  reserved  all rights reserved
"""

# License names and short rights notices.
NAMES = r"""
gpl               gpl            (?:gnu )?gpl
gpl               general        gnu general public licen[cs]e
lgpl              lgpl           (?:gnu )?lgpl
lgpl              lesser         (?:gnu )?lesser (?:gnu )?general public licen[cs]e
lgpl              library        (?:gnu )?library general public licen[cs]e
agpl              agpl           (?:gnu )?agpl
agpl              affero         (?:gnu )?affero (?:general public licen[cs]e|gpl)
gfdl              gfdl           gfdl
gfdl              documentation  gnu free documentation licen[cs]e
apache            apache         apache (?:software )?licen[cs]e
mit               mit            mit licen[cs]ed?
mit               expat          expat licen[cs]e
mit-0             mit            mit no attribution
x11               x11            x11 licen[cs]e
bsd               bsd            bsd (?:style |like )?licen[cs]ed?
bsd-2-clause      freebsd        freebsd licen[cs]e
isc               isc            isc licen[cs]e
mpl               mozilla        mozilla public licen[cs]e
epl               eclipse        eclipse public licen[cs]e
edl               eclipse        eclipse distribution licen[cs]e
cddl              development    common development and distribution licen[cs]e
cpl               common         common public licen[cs]e
cpal              attribution    common public attribution licen[cs]e
eupl              european       european union public licen[cs]e
cecill            cecill         cecill(?: [bc])? licen[cs]e|licence cecill
artistic          artistic       (?:perl )?artistic licen[cs]e
zlib              zlib           zlib (?:libpng )?licen[cs]e
bsl-1.0           boost          boost software licen[cs]e
unlicense         unlicense      the unlicense
wtfpl             wtfpl          wtfpl
beerware          ware           beer ware licen[cs]e
psf               python         python software foundation licen[cs]e
php               php            php licen[cs]e
ruby              ruby           ruby licen[cs]e
postgresql        postgresql     postgresql licen[cs]e
openssl           openssl        openssl licen[cs]e
openldap          openldap       openldap public licen[cs]e
ncsa              ncsa           (?:university of illinois )?ncsa (?:open source )?licen[cs]e
vim               vim            vim licen[cs]e
w3c               w3c            w3c (?:software (?:and document |notice and )?|document )licen[cs]e
unicode           unicode        unicode (?:inc )?licen[cs]e(?: agreement)?
ofl               font           (?:sil )?open font licen[cs]e
lppl              latex          latex project public licen[cs]e
afl               academic       academic free licen[cs]e
osl               software       open software licen[cs]e
ecl               educational    educational community licen[cs]e
upl               permissive     universal permissive licen[cs]e
ms-pl             microsoft      microsoft public licen[cs]e
ms-rl             reciprocal     microsoft reciprocal licen[cs]e
apsl              apple          apple public source licen[cs]e
zpl               zope           zope public licen[cs]e
mulan             mulan          mulan (?:permissive software licen[cs]e|psl)
blueoak           oak            blue oak model licen[cs]e
sspl              server         server side public licen[cs]e
busl              business       business source licen[cs]e
elastic           elastic        elastic licen[cs]e
polyform          polyform       polyform (?:noncommercial|shield|small business|strict|perimeter) licen[cs]e
commons-clause    clause         commons clause
hippocratic       hippocratic    hippocratic licen[cs]e
openrail          openrail       (?:creativeml |bigscience )?openrail(?: m)?
odbl              database       open database licen[cs]e
odbl              odbl           odbl
odc-by            commons        open data commons attribution licen[cs]e
pddl              dedication     public domain dedication and licen[cs]e
cdla              community      community data licen[cs]e agreement
ogl               government     open government licen[cs]e
etalab            ouverte        licence ouverte
dl-de             datenlizenz    datenlizenz deutschland
free-art          art            free art licen[cs]e|licence art libre
opl               publication    open publication licen[cs]e
cc                commons        creative commons (?:licen[cs]e|lizenz)|licen(?:ce|cia) creative commons
cc-by             attribution    creative commons attribution
cc-by-sa          cc             cc by sa
cc-by-nd          cc             cc by nd
cc-by-nc          cc             cc by nc
cc-by-nc-sa       cc             cc by nc sa
cc-by-nc-nd       cc             cc by nc nd
cc-by-sa          attribution    (?:creative commons )?attribution share ?alike
cc-by-nd          attribution    (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-nc          attribution    (?:creative commons )?attribution non ?commercial
cc-by-nc-sa       attribution    (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd       attribution    (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by             namensnennung  creative commons namensnennung
cc-by-sa          namensnennung  (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc          namensnennung  (?:creative commons )?namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa          partage        (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc          commerciale    (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by             atribución     creative commons atribución
cc-by-sa          atribución     (?:creative commons )?atribución compartir ?igual
cc-by-nc          atribución     (?:creative commons )?atribución no ?comercial
cc0               cc0            cc0
cc0               zero           (?:creative commons|cc) zero
public-domain     domain         (?:is|are|placed|released) in(?:to)? the public domain
public-domain     gemeinfrei     gemeinfrei
public-domain     domaine        dans le domaine public
public-domain     dominio        (?:de|en el) dominio público
copyright         copyright      copyright (?:c |© ?)?(?:19|20)\d\d
copyright         ©              © (?:19|20)\d\d
copyright         protected      protected by (?:international )?copyright
copyright         geschützt      urheberrechtlich geschützt
some-reserved     reserved       some rights reserved
reserved          vorbehalten    alle rechte vorbehalten
reserved          réservés       tous droits réservés
reserved          reservados     todos los derechos reservados|reservados todos los derechos
reserved          direitos       todos os direitos reservados
reserved          riservati      tutti i diritti (?:sono )?riservati
reserved          voorbehouden   alle rechten voorbehouden
reserved          zastrzeżone    wszelkie prawa zastrzeżone
reserved          förbehållna    alla rättigheter förbehållna
reserved          защищены       [Вв]се права защищены
"""

# Clauses from license bodies and file headers that grant or restrict rights.
LICENSE_TEXTS = r"""
mit               hereby           permission is hereby granted free of charge to any person obtaining a copy
mit               substantial      shall be included in all copies or substantial portions of the software
mit               mit              (?:released|licensed|distributed) under (?:the terms of )?the mit licen[cs]e
bsd               redistribution   redistribution and use in source and binary forms
bsd               redistributions  redistributions of source code must retain the above copyright notice
bsd-3-clause      endorse          may be used to endorse or promote products derived from this software
bsd-4-clause      advertising      all advertising materials mentioning features or use of this software
isc               fee              distribute this software for any purpose with or without fee is hereby granted
zlib              misrepresented   the origin of this software must not be misrepresented
bsl-1.0           organization     free of charge to any person or organization obtaining a copy
apache-2.0        asf              licensed to the apache software foundation asf under one or more
gpl               redistribute     redistribute it and or modify it under the terms of the gnu general public licen[cs]e
gpl               received         received a copy of the gnu general public licen[cs]e
lgpl              received         received a copy of the gnu (?:lesser|library) general public licen[cs]e
agpl              affero           received a copy of the gnu affero general public licen[cs]e
gfdl              invariant        with no invariant sections
mpl-2.0           mpl              if a copy of the mpl was not distributed with this file
artistic          perl             under the same terms as perl itself
json              evil             the software shall be used for good not evil
unlicense         unencumbered     free and unencumbered software released into the public domain
cc0               waived           has waived all copyright and related or neighbou?ring rights
classpath         exception        (?:with the |subject to the )classpath exception
public-domain     government       (?:is )?a work of the (?:u s|us|united states) (?:federal )?government
public-domain     dedicate         dedicate (?:\S+ ){1,8}to the public domain
proprietary       proprietary      proprietary and confidential|confidential and proprietary
proprietary       prohibited       unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:\S+ ){0,10}prohibited
proprietary       reproduced       no part of this (?:\S+ ){1,3}may be reproduced
proprietary       rewritten        may not be published broadcast rewritten or redistributed
proprietary       written          without (?:the )?(?:express |prior ){1,2}written (?:permission|consent)
proprietary       agreement        end user licen[cs]e agreement
proprietary       sold             is licensed not sold
proprietary       nachdruck        nachdruck (?:\S+ ){0,3}(?:verboten|nur mit genehmigung)
proprietary       interdite        reproduction (?:\S+ ){0,5}interdite
proprietary       prohibida        prohibida (?:su|la) reproducción
noncommercial     only             for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
noncommercial     commercial       (?:may )?not (?:be used )?for commercial (?:use|purposes)
research-only     research         for (?:academic )?research (?:use|purposes) only
no-training       mining           text and data mining (?:\S+ ){0,8}(?:reserved|prohibited)
no-training       train            (?:may|must) not be used to train (?:ai|artificial intelligence|machine learning)
"""

# License names that include a version.
VERSIONS = r"""
gpl-1.0           general       general public licen[cs]e (?:version |v ?)1
gpl-2.0           general       general public licen[cs]e (?:version |v ?)2
gpl-3.0           general       general public licen[cs]e (?:version |v ?)3
gpl-2.0           either        gnu general public licen[cs]e as published by (?:\S+ ){4}either version 2
gpl-3.0           either        gnu general public licen[cs]e as published by (?:\S+ ){4}either version 3
gpl-2.0           gpl           gpl (?:version |v ?)?2
gpl-3.0           gpl           gpl (?:version |v ?)?3
gpl-2.0           gplv2         gplv2
gpl-3.0           gplv3         gplv3
lgpl-2.0          general       (?:lesser|library) general public licen[cs]e (?:version |v ?)2
lgpl-2.1          lesser        lesser general public licen[cs]e (?:as published by (?:\S+ ){5})?(?:version |v ?)2 1
lgpl-3.0          lesser        lesser general public licen[cs]e (?:as published by (?:\S+ ){5})?(?:version |v ?)3
lgpl-2.1          lgpl          lgpl (?:version |v ?)?2 1
lgpl-3.0          lgpl          lgpl (?:version |v ?)?3
lgpl-2.1          lgplv2        lgplv2 1
lgpl-3.0          lgplv3        lgplv3
agpl-3.0          affero        affero general public licen[cs]e (?:as published by (?:\S+ ){5})?(?:version |v ?)3
agpl-3.0          agpl          agpl (?:version |v ?)?3
agpl-3.0          agplv3        agplv3
gfdl-1.2          gnu           gnu free documentation licen[cs]e (?:version |v ?)?1 2
gfdl-1.3          gnu           gnu free documentation licen[cs]e (?:version |v ?)?1 3
apache-1.1        apache        apache (?:software )?licen[cs]e (?:version |v ?)?1 1
apache-2.0        apache        apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
apache-2.0        apache        apache v?2(?: 0)? licen[cs]ed?
mpl-1.1           mozilla       mozilla public licen[cs]e (?:version |v ?)?1 1
mpl-2.0           mozilla       mozilla public licen[cs]e (?:version |v ?)?2 0
mpl-2.0           mpl           mpl v?2 0
epl-1.0           eclipse       eclipse public licen[cs]e (?:version |v ?)?1 0
epl-2.0           eclipse       eclipse public licen[cs]e (?:version |v ?)?2 0
eupl-1.1          eupl          eupl (?:version |v ?)?1 1
eupl-1.2          eupl          eupl (?:version |v ?)?1 2
cddl-1.0          cddl          cddl (?:version |v ?)?1 0
cddl-1.1          cddl          cddl (?:version |v ?)?1 1
artistic-2.0      artistic      artistic licen[cs]e (?:version |v ?)?2 0
ofl-1.1           font          open font licen[cs]e (?:version |v ?)?1 1
afl-3.0           academic      academic free licen[cs]e (?:version |v ?)?3 0
osl-3.0           software      open software licen[cs]e (?:version |v ?)?3 0
elastic-2.0       elastic       elastic licen[cs]e (?:version |v ?)?2(?: 0)?
0bsd              bsd           (?:zero|0) clause bsd|bsd zero clause
bsd-2-clause      bsd           bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd
bsd-3-clause      bsd           bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd licen[cs]e
bsd-4-clause      bsd           bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd licen[cs]e
"""

# Machine-readable SPDX identifiers and license URLs.
SPDX_TAGS = r"""
mit               spdx             spdx license identifier mit
mit-0             spdx             spdx license identifier mit 0
isc               spdx             spdx license identifier isc
zlib              spdx             spdx license identifier zlib
0bsd              spdx             spdx license identifier 0bsd
bsd-2-clause      spdx             spdx license identifier bsd 2 clause
bsd-3-clause      spdx             spdx license identifier bsd 3 clause
apache-2.0        spdx             spdx license identifier apache 2 0
gpl-2.0           spdx             spdx license identifier gpl 2 0
gpl-3.0           spdx             spdx license identifier gpl 3 0
lgpl-2.1          spdx             spdx license identifier lgpl 2 1
lgpl-3.0          spdx             spdx license identifier lgpl 3 0
agpl-3.0          spdx             spdx license identifier agpl 3 0
mpl-2.0           spdx             spdx license identifier mpl 2 0
epl-2.0           spdx             spdx license identifier epl 2 0
bsl-1.0           spdx             spdx license identifier bsl 1 0
busl              spdx             spdx license identifier busl 1 1
cc0               spdx             spdx license identifier cc0 1 0
unlicense         spdx             spdx license identifier unlicense
proprietary       spdx             spdx license identifier unlicensed
cc-by             creativecommons  creativecommons org licenses by
cc-by-sa          creativecommons  creativecommons org licenses by sa
cc-by-nd          creativecommons  creativecommons org licenses by nd
cc-by-nc          creativecommons  creativecommons org licenses by nc
cc-by-nc-sa       creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd       creativecommons  creativecommons org licenses by nc nd
cc0               creativecommons  creativecommons org publicdomain zero
public-domain     creativecommons  creativecommons org publicdomain mark
apache-2.0        apache           apache org licenses license 2 0
gpl-2.0           gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0           gnu              gnu org licenses gpl 3 0
gfdl              gnu              gnu org (?:licenses|copyleft) fdl
mpl-2.0           mozilla          mozilla org mpl 2 0
epl-1.0           eclipse          eclipse org legal epl v10
epl-2.0           eclipse          eclipse org legal epl 2 0
mit               opensource       opensource org licenses? mit
bsl-1.0           boost            boost org license 1 0
odbl              opendatacommons  opendatacommons org licenses odbl
unlicense         unlicense        unlicense org
"""

# Phrases that mention a license without applying it. They have no label and only suppress other matches.
NEGATIONS = r"""
-  under         (?:not|no longer|never) (?:licensed|released|distributed|available) under (?:the |an? )?\S+
-  compatible    (?:l|a)?gpl compatible|compatible with the (?:gnu )?(?:l|a)?gpl
-  incompatible  incompatible with the (?:gnu )?(?:(?:l|a)?gpl|general public licen[cs]e)
-  artistic      (?:takes?|took|taken|taking|bit of|some) artistic licen[cs]e
-  domain        not in the public domain
"""


def _rules(
    table: str, priority: int, confidence: float, is_base: bool = False
) -> list[Rule]:
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Rule(label.strip("-") or None, *rest, priority, confidence, is_base)
        for label, *rest in rows
    ]


# Order matters: when rules of equal priority match the same span, the earlier rule takes precedence.
RULES = (
    *_rules(NEGATIONS, priority=5, confidence=0.0),
    *_rules(SPDX_TAGS, priority=4, confidence=1.0),
    *_rules(VERSIONS, priority=3, confidence=0.9),
    *_rules(LICENSE_TEXTS, priority=2, confidence=0.85),
    *_rules(NAMES, priority=1, confidence=0.7),
    *_rules(BASE_PHRASES, priority=1, confidence=0.6, is_base=True),
)
