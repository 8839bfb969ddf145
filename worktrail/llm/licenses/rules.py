"""License detection rules, in order of precedence.

Each line has a label, the keywords required to run the rule, and a regular expression. Rules run on
lowercased text with non-alphanumeric characters replaced by spaces, so punctuation, comment markers
and line breaks are ignored: "GPL-2.0" becomes "gpl 2 0". A space in an expression matches one or
more spaces, and matches start and end at word boundaries. A keyword is a word prefix that must
appear in every match; multiple keywords are joined by "+".
"""

import re
from typing import NamedTuple

# Label for phrases that mention a license without applying it. They only suppress other matches.
NO_LICENSE = "-"

# Macros expanded in the regular expressions.
_PATTERN_MACROS = {
    "LIC": "licen[sc]e",
    "VER": "(?:version |ver |v ?)?",
    "FSF": "(?:as published by the free software foundation )?(?:either )?",
    "LATER": "(?:of the licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "UNDER": "(?:licen[sc]ed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?",
    "SPDX": "spdx license identifier",
    "CC": "creative ?commons",
    "NONCOM": "non ?commercial",
    "NODERIV": "no ?deriv(?:s|atives|ative works)",
}

_DISCLAIMERS = r"""
-                   not+under           not UNDER(?:\w+ ){1,4}?LIC(?: VER\d(?: \d)?)?
-                   longer+under        no longer UNDER(?:\w+ ){1,4}?LIC(?: VER\d(?: \d)?)?
-                   compatible          compatible with the (?:\w+ ){1,4}?LIC(?: VER\d(?: \d)?)?
-                   incompatible        incompatible with the (?:\w+ ){1,4}?LIC(?: VER\d(?: \d)?)?
-                   domain              (?:not|never) (?:been )?(?:placed |released )?in(?:to)? the public domain
"""

_SPDX_TAGS = r"""
mit                 spdx                SPDX mit
mit-0               spdx                SPDX mit 0
apache-2.0          spdx                SPDX apache 2 0
isc                 spdx                SPDX isc
zlib                spdx                SPDX zlib
unlicense           spdx                SPDX unlicense
x11                 spdx                SPDX x11
curl                spdx                SPDX curl
ruby                spdx                SPDX ruby
vim                 spdx                SPDX vim
json                spdx                SPDX json
ncsa                spdx                SPDX ncsa
openssl             spdx                SPDX openssl
postgresql          spdx                SPDX postgresql
w3c                 spdx                SPDX w3c
proprietary         licenseref          licenseref (?:\w+ )?(?:proprietary|commercial)
"""

_LICENSE_TEXTS = r"""
mit                 hereby+obtaining    permission is hereby granted free of charge to any person obtaining a copy
mit                 substantial         this permission notice shall be included in all copies or substantial portions
bsl-1.0             charge+organization free of charge to any person or organization obtaining a copy of the software
ofl-1.1             hereby+font         permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode             hereby+unicode      permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
ncsa                deal+restriction    to deal with the software without restriction
json                evil                shall be used for good not evil
x11                 consortium          name of the x consortium shall not be used in advertising
isc                 hereby+fee          for any purpose with or without fee is hereby granted provided that
0bsd                hereby+fee          for any purpose with or without fee is hereby granted the software is provided
hpnd                hereby+fee          documentation for any purpose (?:and without fee is hereby granted|is hereby granted without fee)
postgresql          hereby+agreement    without fee and without a written agreement is hereby granted
bsd                 redistribution      redistribution and use in source and binary forms
bsd-3-clause        neither+endorse     neither the names? of (?:\w+ ){1,20}?may be used to endorse or promote
bsd-4-clause        advertising         all advertising materials mentioning features or use of this software
bsd-3-clause-clear  patent+implied      no express or implied licenses to any party s patent rights are granted
apache-2.0          compliance          you may not use this file except in compliance with the LIC you may obtain a copy of the LIC at https? www apache org licenses license 2 0
apache-2.0          apache+contributor  licensed to the apache software foundation (?:asf )?under one or more contributor
apache-1.1          apache+developed    includes software developed by the apache group
gpl                 redistribute        you can redistribute it and or modify it under the terms of the(?= gnu general)
mpl-2.0             mpl                 if a copy of the mpl was not distributed with this file
mpl-2.0             secondary           this source code form is incompatible with secondary licenses
cddl                cddl                include this cddl header in each file
zlib                misrepresented      the origin of this software must not be misrepresented
unlicense           unencumbered        free and unencumbered software released into the public domain
wtfpl               want+public         do what the \w+ you want to public LIC
beerware            beer                you can buy me a beer in return
openssl             openssl             includes software developed by the openssl project
artistic-or-gpl     perl                under the same terms as perl(?: 5)? itself
ruby                ruby                under the same (?:terms|LIC) as ruby
fsfap               royalty             are permitted in any medium without royalty provided the copyright notice
fsful               unlimited           gives unlimited permission to copy (?:and or )?distribute
cc0-1.0             waived              has waived all copyright and related or neighbou?ring rights
gfdl                invariant           with no invariant sections
ofl-1.1             reserved+font       with reserved font names?
busl-1.1            additional+grant    the licensor may make an additional use grant
elastic-2.0         hosted+managed      may not provide the software to third parties as a hosted or managed service
commons-clause      commons+clause      commons clause LIC condition
classpath-exception classpath           (?:subject to the |with (?:the )?)?classpath exception
gcc-exception       gcc                 gcc runtime library exception
llvm-exception      llvm                llvm exceptions?
public-domain       disclaims           the authors? disclaims copyright to this
us-government-work  government          (?:is a )?work of the (?:united states|u s|us) (?:federal )?government
"""

_LICENSE_URLS = r"""
apache-2.0          apache+org          apache org licenses license 2 0
mit                 opensource          opensource org licenses? mit(?: license)?
bsd-2-clause        opensource          opensource org licenses? bsd 2 clause
bsd-3-clause        opensource          opensource org licenses? bsd 3 clause
isc                 opensource          opensource org licenses? isc
mpl-2.0             mozilla+org         mozilla org (?:en us )?mpl 2 0
epl-1.0             eclipse+org         eclipse org legal epl v10
epl-2.0             eclipse+org         eclipse org legal epl (?:2 0|v20)
bsl-1.0             boost+org           boost org license 1 0
unlicense           unlicense           unlicense org
ofl-1.1             sil+ofl             scripts sil org ofl
cc-by               creativecommons     creativecommons org licenses by
cc-by-sa            creativecommons     creativecommons org licenses by sa
cc-by-nd            creativecommons     creativecommons org licenses by nd
cc-by-nc            creativecommons     creativecommons org licenses by nc
cc-by-nc-sa         creativecommons     creativecommons org licenses by nc sa
cc-by-nc-nd         creativecommons     creativecommons org licenses by (?:nc nd|nd nc)
cc0-1.0             creativecommons     creativecommons org publicdomain zero
public-domain       creativecommons     creativecommons org (?:publicdomain mark|licenses publicdomain)
odbl-1.0            opendatacommons     opendatacommons org licenses odbl
odc-by-1.0          opendatacommons     opendatacommons org licenses by
pddl-1.0            opendatacommons     opendatacommons org licenses pddl
dl-de-by-2.0        govdata             govdata de dl de by 2 0
"""

_EXACT_NAMES = r"""
apache-2.0          apache              apache (?:software |public )?(?:LIC )?VER2(?: 0)?(?: LIC)(?: 2 0)?|apache (?:software )?LIC VER2(?: 0)?|apache v?2 0(?! \d)
apache-1.1          apache+licen        apache (?:software )?LIC VER1 1
apache-1.0          apache+licen        apache (?:software )?LIC VER1 0
mit-0               mit+attribution     mit no attribution(?: LIC)?
gpl-3.0-or-later    general+public      (?:gnu )?general public LIC (?:gpl )?FSFVER3(?: 0)? LATER
gpl-2.0-or-later    general+public      (?:gnu )?general public LIC (?:gpl )?FSFVER2(?: 0)? LATER
gpl-1.0-or-later    general+public      (?:gnu )?general public LIC (?:gpl )?FSFVER1(?: 0)? LATER
gpl-3.0             general+public      (?:gnu )?general public LIC (?:gpl )?FSFVER3(?: 0)?
gpl-2.0             general+public      (?:gnu )?general public LIC (?:gpl )?FSFVER2(?: 0)?
gpl-1.0             general+public      (?:gnu )?general public LIC (?:gpl )?FSFVER1(?: 0)?
gpl-3.0             general+public      version 3 of the gnu general public LIC
gpl-2.0             general+public      version 2 of the gnu general public LIC
gpl-3.0-or-later    gpl                 (?:gnu )?gpl ?VER3(?: 0)? LATER
gpl-2.0-or-later    gpl                 (?:gnu )?gpl ?VER2(?: 0)? LATER
gpl-3.0             gpl                 (?:gnu )?gpl ?VER3(?: 0)?(?: only)?
gpl-2.0             gpl                 (?:gnu )?gpl ?VER2(?: 0)?(?: only)?
lgpl-3.0-or-later   lesser              (?:gnu )?lesser general public LIC (?:lgpl )?FSFVER3(?: 0)? LATER
lgpl-2.1-or-later   lesser              (?:gnu )?lesser general public LIC (?:lgpl )?FSFVER2 1 LATER
lgpl-2.0-or-later   library+general     (?:gnu )?library general public LIC (?:lgpl )?FSFVER2(?: 0)? LATER
lgpl-3.0            lesser              (?:gnu )?lesser general public LIC (?:lgpl )?FSFVER3(?: 0)?
lgpl-2.1            lesser              (?:gnu )?lesser general public LIC (?:lgpl )?FSFVER2 1
lgpl-2.0            library+general     (?:gnu )?library general public LIC (?:lgpl )?FSFVER2(?: 0)?
lgpl-3.0-or-later   lgpl                (?:gnu )?lgpl ?VER3(?: 0)? LATER
lgpl-2.1-or-later   lgpl                (?:gnu )?lgpl ?VER2 1 LATER
lgpl-3.0            lgpl                (?:gnu )?lgpl ?VER3(?: 0)?(?: only)?
lgpl-2.1            lgpl                (?:gnu )?lgpl ?VER2 1(?: only)?
lgpl-2.0            lgpl                (?:gnu )?lgpl ?VER2(?: 0)?(?: only)?
agpl-3.0-or-later   affero              (?:gnu )?affero general public LIC (?:agpl )?FSFVER3(?: 0)? LATER
agpl-3.0            affero              (?:gnu )?affero (?:general public LIC|gpl) (?:agpl )?FSFVER3(?: 0)?
agpl-1.0            affero              affero general public LIC VER1(?: 0)?
agpl-3.0-or-later   agpl                (?:gnu )?agpl ?VER3(?: 0)? LATER
agpl-3.0            agpl                (?:gnu )?agpl ?VER3(?: 0)?(?: only)?
gfdl-1.3            documentation       (?:gnu )?free documentation LIC VER1 3
gfdl-1.2            documentation       (?:gnu )?free documentation LIC VER1 2
gfdl-1.1            documentation       (?:gnu )?free documentation LIC VER1 1
gfdl-1.3            gfdl                gfdl ?VER1 3
bsd-2-clause        bsd                 (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: simplified)?(?: LIC)?
bsd-2-clause        simplified+bsd      simplified bsd(?: LIC)?
bsd-2-clause        freebsd             freebsd LIC
bsd-2-clause-patent bsd+patent          bsd (?:2 clause )?(?:plus )?patent(?: LIC)?
bsd-3-clause        bsd                 (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: new or revised)?(?: LIC)?
bsd-3-clause        bsd                 (?:new|modified|revised) bsd LIC
bsd-3-clause-clear  bsd+clear           clear bsd LIC|bsd 3 clause clear(?: LIC)?
bsd-4-clause        bsd                 (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: LIC)?|(?:original|old) bsd LIC
0bsd                bsd+clause          (?:zero clause bsd|bsd zero clause)(?: LIC)?
0bsd                0bsd                0bsd
mpl-2.0             mozilla             mozilla public LIC (?:mpl )?VER2(?: 0)?
mpl-1.1             mozilla             mozilla public LIC (?:mpl )?VER1 1
mpl-1.0             mozilla             mozilla public LIC (?:mpl )?VER1 0
mpl-2.0             mpl                 mpl ?VER2 0|mplv2
mpl-1.1             mpl                 mpl ?VER1 1
epl-2.0             eclipse             eclipse public LIC (?:epl )?VER2(?: 0)?
epl-1.0             eclipse             eclipse public LIC (?:epl )?VER1(?: 0)?
epl-2.0             epl                 epl VER2 0
epl-1.0             epl                 epl VER1 0
cddl-1.1            development+common  common development and distribution LIC (?:cddl )?VER1 1
cddl-1.0            development+common  common development and distribution LIC (?:cddl )?VER1 0
cddl-1.1            cddl                cddl ?VER1 1
cddl-1.0            cddl                cddl ?VER1 0
eupl-1.2            european+public     european union public LIC (?:eupl )?VER1 2
eupl-1.1            european+public     european union public LIC (?:eupl )?VER1 1
eupl-1.2            eupl                eupl ?VER1 2
eupl-1.1            eupl                eupl ?VER1 1
artistic-2.0        artistic            artistic (?:LIC )?VER2 0
artistic-1.0        artistic            artistic (?:LIC )?VER1 0
afl-3.0             academic            academic free LIC (?:afl )?VER3 0
afl-2.1             academic            academic free LIC (?:afl )?VER2 1
osl-3.0             open+software       open software LIC (?:osl )?VER3 0
lppl-1.3            latex               latex project public LIC (?:either )?VER1 3[abc]?
php-3.01            php                 php LIC VER3 01|version 3 01 of the php LIC
zpl-2.1             zope                zope public LIC (?:zpl )?VER2 1
cecill-2.1          cecill              cecill (?:LIC )?VER2 1
cecill-b            cecill              cecill b
cecill-c            cecill              cecill c
bsl-1.0             boost               boost software LIC(?: VER1 0)?
bsl-1.0             bsl                 bsl 1 0
busl-1.1            business+source     business source LIC(?: VER1 1)?
busl-1.1            busl                busl 1 1
sspl-1.0            server+side         server side public LIC
sspl-1.0            sspl                sspl ?VER1(?: 0)?
elastic-2.0         elastic             elastic LIC VER2(?: 0)?
ofl-1.1             font+licen          (?:sil )?open font LIC(?: VER1 1)?
ofl-1.1             ofl                 ofl 1 1|sil ofl(?: 1 1)?
upl-1.0             universal           universal permissive LIC
blueoak-1.0.0       blue+oak            blue oak model LIC
mulanpsl-2.0        mulan               mulan ?(?:permissive software LIC|psl) ?VER2(?: 0)?
ecl-2.0             educational         educational community LIC VER2 0
cc0-1.0             cc0                 cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0             creative            CC (?:zero|cc0)(?: VER1 0)?(?: universal)?
cc-by               creative            CC (?:attribution|by)
cc-by-sa            creative            CC (?:attribution share ?alike|by sa)
cc-by-nd            creative            CC (?:attribution NODERIV|by nd)
cc-by-nc            creative            CC (?:attribution NONCOM|by nc)
cc-by-nc-sa         creative            CC (?:attribution NONCOM share ?alike|by nc sa)
cc-by-nc-nd         creative            CC (?:attribution NONCOM NODERIV|by nc nd)
cc-by               cc                  cc by(?= [1-4] [05]| LIC)|under (?:a |the )?cc by(?! (?:nc|nd|sa)\b)
cc-by-sa            cc                  cc by sa
cc-by-nd            cc                  cc by nd
cc-by-nc            cc                  cc by nc
cc-by-nc-sa         cc                  cc by nc sa
cc-by-nc-nd         cc                  cc by nc nd
cc-by               namensnennung       CC (?:lizenz )?namensnennung
cc-by-sa            namensnennung       (?:CC (?:lizenz )?)?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc            namensnennung       (?:CC (?:lizenz )?)?namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-nd            namensnennung       (?:CC (?:lizenz )?)?namensnennung keine bearbeitung(?:en)?
cc-by-sa            partage             (?:CC )?(?:attribution|paternité) partage (?:dans les mêmes conditions|à l identique)
cc-by-nc            commerciale         (?:CC )?(?:attribution|paternité) pas d utilisation commerciale
cc-by-nd            pas+modification    (?:CC )?(?:attribution|paternité) pas de modification
cc-by               creative            CC (?:atribución|reconocimiento|paternité)
cc-by-sa            compartir           (?:CC )?(?:atribución|reconocimiento) compartir ?igual
cc-by-nc            creative            CC (?:atribución|reconocimiento) no ?comercial
odbl-1.0            database+licen      (?:open data commons )?open database LIC
odbl-1.0            odbl                odbl
odc-by-1.0          data+commons        open data commons attribution LIC
pddl-1.0            dedication          public domain dedication and LIC
cdla-permissive     community+data      community data LIC agreement permissive
cdla-sharing        community+data      community data LIC agreement sharing
ogl-uk-3.0          government+licen    open government LIC VER3(?: 0)?
ogl-canada          government+canada   open government LIC canada
etalab-2.0          ouverte             licence ouverte(?: open licence)?(?: VER2 0)?
dl-de-by-2.0        datenlizenz         datenlizenz deutschland namensnennung
dl-de-zero-2.0      datenlizenz         datenlizenz deutschland zero
polyform-nc         polyform            polyform NONCOM
polyform-shield     polyform            polyform shield
"""

_FAMILY_NAMES = r"""
mit                 mit+licen           mit (?:style |x11 |open source )?licen[sc]ed?
mit                 mit+under           UNDERmit(?! no attribution| 0)
mit                 mit+licen           LIC mit(?! no attribution| 0)
mit                 expat               expat LIC
mit                 mit+lizenz          unter der mit lizenz
mit                 mit+licencia        licencia mit
apache              apache              apache (?:software )?licen[sc]ed?
apache              apache              apache lizenz|licen(?:ce|cia) apache
gpl                 general+public      (?:gnu )?general public LIC
gpl                 gpl                 gnu gpl|gpl licen[sc]ed?|UNDERgpl
gpl                 gnu                 gnu public LIC
gpl                 publique+gnu        licence publique générale gnu
gpl                 pública+gnu         licencia pública general (?:de )?gnu
lgpl                general+public      (?:gnu )?(?:lesser|library) (?:gnu )?general public LIC
lgpl                lgpl                lgpl
agpl                affero              (?:gnu )?affero (?:gnu )?(?:general public LIC|gpl)
agpl                agpl                agpl
gfdl                documentation       gnu free documentation LIC
gfdl                gfdl                gfdl
gfdl                dokumentation       gnu lizenz für freie dokumentation
bsd                 bsd                 bsd (?:style |like )?licen[sc]ed?|UNDERbsd
isc                 isc                 isc LIC|UNDERisc
zlib                zlib                zlib (?:libpng )?LIC
x11                 x11                 x11 LIC
unlicense           unlicense           the unlicense
wtfpl               wtfpl               wtfpl
beerware            beer+licen          beer ?ware LIC
mpl                 mozilla             mozilla public LIC
npl                 netscape            netscape public LIC
epl                 eclipse             eclipse public LIC
edl-1.0             eclipse             eclipse distribution LIC
cpl-1.0             common+public       common public LIC
cpal-1.0            common+public       common public attribution LIC
cddl                development+common  common development and distribution LIC
eupl                european+public     european union public LIC
artistic            artistic            (?:perl )?artistic LIC(?= or| and the| as)|under the (?:perl )?artistic LIC
afl                 academic            academic free LIC
osl                 open+software       open software LIC
lppl                latex               latex project public LIC
ms-pl               microsoft           microsoft (?:public|permissive) LIC
ms-rl               microsoft           microsoft reciprocal LIC
apsl                apple+source        apple public source LIC
ipl-1.0             ibm                 ibm public LIC
python              python              python (?:software foundation )?LIC
php                 php                 php LIC
postgresql          postgresql          postgresql LIC
openssl             openssl             openssl LIC
openldap            openldap            openldap public LIC
ncsa                ncsa                ncsa open source LIC
nasa-1.3            nasa                nasa open source agreement
sleepycat           sleepycat           sleepycat (?:public )?LIC
w3c                 w3c                 w3c (?:software )?(?:and document |notice and |document )?LIC
unicode             unicode             unicode (?:inc )?LIC
zpl                 zope                zope public LIC
cecill              cecill              cecill
cern-ohl            cern                cern (?:open hardware LIC|ohl)
openrail            openrail            openrail(?: m)?
free-art            art+licen           free art LIC|licence art libre
ogl                 government+licen    open government LIC
open-game           game+licen          open game LIC
creative-commons    creative            CC
"""

_STATEMENTS = r"""
public-domain       domain              (?:released|placed|dedicated|put|is|are) (?:hereby )?(?:in|into|to) the public domain
public-domain       gemeinfrei          (?:ist|sind) gemeinfrei
public-domain       domaine             (?:est|sont|placée?) dans le domaine public
public-domain       dominio             (?:es de|está en el) dominio público
proprietary         proprietary         proprietary and confidential|confidential and proprietary
proprietary         unauthori           unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:\w+ ){0,10}?is (?:strictly )?prohibited
proprietary         user+agreement      end user LIC agreement
proprietary         trade+secret        contains (?:\w+ ){0,4}?trade secrets of
no-redistribution   reproduced          no part of this \w+ may be reproduced
no-redistribution   redistributed       may not be (?:\w+ ){0,5}?redistributed
no-redistribution   nachdruck           nachdruck (?:\w+ ){0,3}?(?:verboten|nur mit genehmigung)
no-redistribution   interdite           reproduction (?:\w+ ){0,5}?interdite
no-redistribution   prohibida           prohibida (?:su|la) reproducción
non-commercial      only+non            for (?:personal (?:and )?)?NONCOM (?:use|purposes) only
research-only       only+purposes       for (?:academic|research|educational) (?:(?:and|or) \w+ )?purposes only
no-text-mining      mining              (?:rights (?:are )?reserved including (?:those )?for|no) text and data mining
all-rights-reserved rights+reserved     all rights (?:are )?reserved
all-rights-reserved vorbehalten         alle rechte vorbehalten
all-rights-reserved droits              tous droits r[ée]serv[ée]s
all-rights-reserved derechos            todos los derechos reservados|reservados todos los derechos
all-rights-reserved diritti             tutti i diritti (?:sono )?riservati
all-rights-reserved direitos            todos os direitos reservados
all-rights-reserved voorbehouden        alle rechten voorbehouden
all-rights-reserved защищены            все права защищены
"""

_HINTS = r"""
some-rights-reserved rights+reserved    some rights reserved
dual-licensed       dual+licen          dual licen[sc]ed
license-file        see+file            see (?:the )?(?:accompanying )?(?:(?:LIC|copying)(?: txt| md)? file|file (?:LIC|copying))
license-file        found+licen         can be found in the LIC file
copyright           copyright           copyright (?:c )?(?:19|20)\d\d
"""


class Rule(NamedTuple):
    """A license detection rule. ``priority`` (0 to 100) also indicates match confidence."""

    label: str
    priority: int
    keywords: frozenset[str]
    pattern: re.Pattern


def parse_rules(table: str, priority: int) -> list[Rule]:
    """Parse and compile a rule table in the format described in the module docstring."""
    rules = []
    for line in table.strip().splitlines():
        label, keywords, expression = line.split(maxsplit=2)
        expression = re.sub(
            "|".join(_PATTERN_MACROS),
            lambda match: _PATTERN_MACROS[match[0]],
            expression,
        )
        expression = re.sub(
            r" (\?)?", lambda match: " *+" if match[1] else " ++", expression
        )
        pattern = re.compile(rf"\b(?:{expression})\b")
        rules.append(Rule(label, priority, frozenset(keywords.split("+")), pattern))
    return rules


RULES = (
    *parse_rules(_DISCLAIMERS, 100),
    *parse_rules(_SPDX_TAGS, 100),
    *parse_rules(_LICENSE_TEXTS, 95),
    *parse_rules(_LICENSE_URLS, 90),
    *parse_rules(_EXACT_NAMES, 85),
    *parse_rules(_FAMILY_NAMES, 70),
    *parse_rules(_STATEMENTS, 50),
    *parse_rules(_HINTS, 20),
)
