"""Detection rules for licenses and rights statements, in order of precedence.

Rules match normalized text: lowercase words separated by single spaces, so "GPL-3.0" becomes `gpl 3 0`.
Each line holds a label, a keyword that every match must contain, and a regular expression, separated by
two or more spaces. In the expressions, `~` expands to an optional "version" or "v", `...` matches up to
eight words, and `license` also matches "licence".
"""

import re
from dataclasses import dataclass

# Label for statements that mention a license without granting it. They only suppress other detections.
MENTION = "mention"
# Rule kind for the three baseline phrases, which reports count even when a higher-priority rule suppresses them.
BASE = "base"

_MENTION_RULES = r"""
mention  not  not (?:licensed|released|distributed|available|covered) (?:under|by) (?:the |an? )?(?:gnu )?(?:[al]?gpl\w*|mit|bsd|apache|cc by|general public)
mention  no longer  no longer (?:licensed |released |available )?under (?:the |an? )?(?:gnu )?(?:[al]?gpl\w*|mit|bsd|apache|cc by|general public)
mention  compatible with  (?:in)?compatible with (?:the )?(?:gnu )?(?:[al]?gpl\w*|mit|bsd|apache|cc by|general public)
mention  gpl  [al]?gpl\w* (?:in)?compatible
"""

_IDENTIFIER_RULES = r"""
mit  spdx  spdx license identifier mit(?! 0 )
isc  spdx  spdx license identifier isc
zlib  spdx  spdx license identifier zlib
x11  spdx  spdx license identifier x11
curl  spdx  spdx license identifier curl
ncsa  spdx  spdx license identifier ncsa
ruby  spdx  spdx license identifier ruby
vim  spdx  spdx license identifier vim
w3c  spdx  spdx license identifier w3c
icu  spdx  spdx license identifier icu
json  spdx  spdx license identifier json
openssl  spdx  spdx license identifier openssl
postgresql  spdx  spdx license identifier postgresql
python-2.0  spdx  spdx license identifier (?:python|psf) 2 0
php-3.01  spdx  spdx license identifier php 3 01
apache-1.1  spdx  spdx license identifier apache 1 1
apache-2.0  spdx  spdx license identifier apache 2 0
artistic-2.0  spdx  spdx license identifier artistic 2 0
custom  spdx  spdx license identifier licenseref
"""

_TEXT_RULES = r"""
json  not evil  the software shall be used for good not evil
mit  free of charge  permission is hereby granted free of charge to any person obtaining a copy of this software
mit  substantial portions  this permission notice shall be included in all copies or substantial portions of the software
bsl-1.0  or organization obtaining  permission is hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1  font software  permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode  unicode data files  to any person obtaining a copy of the unicode data files
ncsa  deal with the software  to deal with the software without restriction
x11  x consortium  the name of the x consortium shall not be used in advertising
isc  with or without fee  permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided
0bsd  with or without fee  distribute this software for any purpose with or without fee is hereby granted the software is provided
postgresql  without a written agreement  for any purpose without fee and without a written agreement is hereby granted
hpnd  and without fee  its documentation for any purpose and without fee is hereby granted
bsd  source and binary forms  redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause  endorse or promote  neither the names? of ... nor the names of (?:its|their) contributors may be used to endorse or promote
bsd-4-clause  advertising materials  all advertising materials mentioning features or use of this software must display
bsd-3-clause-clear  patent rights are granted  no express or implied licenses to any party s patent rights are granted
zlib  must not be misrepresented  the origin of this software must not be misrepresented
openssl  openssl project  this product includes software developed by the openssl project
apache-2.0  apache software foundation  licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0  use reproduction and  terms and conditions for use reproduction and distribution
gpl-2.0-or-later  either version 2  gnu general public license as published by the free software foundation either version 2
gpl-3.0-or-later  either version 3  gnu general public license as published by the free software foundation either version 3
gpl-2.0  foundation version 2  gnu general public license as published by the free software foundation version 2
gpl-3.0  foundation version 3  gnu general public license as published by the free software foundation version 3
lgpl-2.0-or-later  either version 2  (?:gnu )?library general public license as published by the free software foundation either version 2
lgpl-2.1-or-later  either version 2  (?:gnu )?lesser general public license as published by the free software foundation either version 2 1
lgpl-3.0-or-later  either version 3  (?:gnu )?lesser general public license as published by the free software foundation either version 3
agpl-3.0-or-later  either version 3  (?:gnu )?affero general public license as published by the free software foundation either version 3
gfdl  invariant sections  with no invariant sections (?:with )?no front cover texts
classpath-exception  independent modules  give you permission to link this library with independent modules
fsfap  without royalty  copying and distribution of this file with or without modification are permitted in any medium without royalty
fsful  unlimited permission  gives unlimited permission to copy (?:and or )?distribute
mpl-2.0  copy of the mpl  if a copy of the mpl was not distributed with this file
unlicense  unencumbered software  this is free and unencumbered software released into the public domain
cc0-1.0  neighboring rights  (?:waived|dedicated) all copyright and related (?:or|and) neighboring rights
beerware  buy me a beer  you can buy me a beer in return
artistic-1.0-perl  perl itself  under the same terms as perl itself
ruby  as ruby  under the same (?:terms|license) as ruby
blessing  here is a blessing  in place of a legal notice here is a blessing
commons-clause  right to sell  the license does not grant to you the right to sell the software
elastic-2.0  managed service  you may not provide the software to third parties as a hosted or managed service
busl-1.1  additional use grant  the licensor may make an additional use grant
fair  instrument is retained  usage of the works is permitted provided that this instrument is retained
"""

_LINK_RULES = r"""
apache-2.0  apache org  apache org licenses license 2 0
mit  opensource org  opensource org licenses? mit
mit  mit licen  mit license org
isc  opensource org  opensource org licenses? isc
bsd-2-clause  opensource org  opensource org licenses? bsd 2 clause
bsd-3-clause  opensource org  opensource org licenses? bsd 3 clause
gpl-2.0  gnu org  gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0  gnu org  gnu org licenses gpl 3 0
lgpl-2.1  gnu org  gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0  gnu org  gnu org licenses lgpl 3 0
agpl-3.0  gnu org  gnu org licenses agpl
gfdl  gnu org  gnu org (?:licenses|copyleft) fdl
mpl-2.0  mozilla org  mozilla org (?:en us )?mpl 2 0
epl-1.0  eclipse org  eclipse org legal epl v10
epl-2.0  eclipse org  eclipse org legal epl (?:2 0|v20)
bsl-1.0  boost org  boost org license 1 0
unlicense  unlicen  unlicense org
ofl-1.1  sil org  scripts sil org ofl
php-3.01  php net  php net license 3 01
odbl-1.0  opendatacommons  opendatacommons org licenses odbl
odc-by-1.0  opendatacommons  opendatacommons org licenses by
pddl-1.0  opendatacommons  opendatacommons org licenses pddl
cc-by  creativecommons  creativecommons org licenses by
cc-by-sa  creativecommons  creativecommons org licenses by sa
cc-by-nd  creativecommons  creativecommons org licenses by nd
cc-by-nc  creativecommons  creativecommons org licenses by nc
cc-by-nc-sa  creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd  creativecommons  creativecommons org licenses by (?:nc nd|nd nc)
cc0-1.0  creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
"""

_VERSION_RULES = r"""
apache-1.0  apache  apache (?:software )?license ~1 0
apache-1.1  apache  apache (?:software )?license ~1 1
apache-2.0  apache  apache (?:software |public )?license ~2(?: 0)?
apache-2.0  apache  apache ?~2(?: 0)? licensed?
apache-2.0  apache  (?:license|under(?: the)?) apache ?~2(?: 0)?
gpl-1.0  general public  (?:gnu )?general public license (?:gpl )?~1(?: 0)?
gpl-2.0  general public  (?:gnu )?general public license (?:gpl )?~2(?: 0)?
gpl-3.0  general public  (?:gnu )?general public license (?:gpl )?~3(?: 0)?
gpl-2.0-or-later  general public  (?:gnu )?general public license ~2(?: 0)? or (?:at your option )?(?:any )?later
gpl-3.0-or-later  general public  (?:gnu )?general public license ~3(?: 0)? or (?:at your option )?(?:any )?later
gpl-2.0  general public  version 2 of the gnu general public license
gpl-3.0  general public  version 3 of the gnu general public license
gpl-2.0  gpl  (?:gnu )?gpl ?~2(?: 0)?
gpl-3.0  gpl  (?:gnu )?gpl ?~3(?: 0)?
gpl-2.0-or-later  gpl  (?:gnu )?gpl ?~2(?: 0)? or (?:any )?(?:later|newer|higher)
gpl-3.0-or-later  gpl  (?:gnu )?gpl ?~3(?: 0)? or (?:any )?(?:later|newer|higher)
lgpl-2.0  library general  (?:gnu )?library general public license ~2(?: 0)?
lgpl-2.1  lesser general  (?:gnu )?lesser general public license (?:lgpl )?~2(?: 1)?
lgpl-3.0  lesser general  (?:gnu )?lesser general public license (?:lgpl )?~3(?: 0)?
lgpl-3.0-or-later  lesser general  (?:gnu )?lesser general public license ~3(?: 0)? or (?:at your option )?(?:any )?later
lgpl-2.0  lgpl  lgpl ?~2(?: 0)?
lgpl-2.1  lgpl  lgpl ?~2 1
lgpl-3.0  lgpl  lgpl ?~3(?: 0)?
lgpl-2.1-or-later  lgpl  lgpl ?~2 1 or (?:any )?later
lgpl-3.0-or-later  lgpl  lgpl ?~3(?: 0)? or (?:any )?later
agpl-1.0  affero  affero general public license ~1(?: 0)?
agpl-3.0  affero  (?:gnu )?affero (?:general public license|gpl) (?:agpl )?~3(?: 0)?
agpl-3.0-or-later  affero  (?:gnu )?affero general public license ~3(?: 0)? or (?:at your option )?(?:any )?later
agpl-3.0  agpl  agpl ?~3(?: 0)?
agpl-3.0-or-later  agpl  agpl ?~3(?: 0)? or (?:any )?later
gfdl-1.1  free documentation  (?:gnu )?free documentation license ~1 1
gfdl-1.2  free documentation  (?:gnu )?free documentation license ~1 2
gfdl-1.3  free documentation  (?:gnu )?free documentation license ~1 3
gfdl-1.3  gfdl  gfdl ?~1 3
mpl-1.0  mozilla public  mozilla public license ~1 0
mpl-1.1  mozilla public  mozilla public license ~1 1
mpl-2.0  mozilla public  mozilla public license (?:mpl )?~2(?: 0)?
mpl-1.1  mpl 1  mpl 1 1
mpl-2.0  mpl 2  mpl 2 0
mpl-2.0  mplv2  mplv2
epl-1.0  eclipse public  eclipse public license ~1(?: 0)?
epl-2.0  eclipse public  eclipse public license ~2(?: 0)?
epl-1.0  epl 1  epl 1 0
epl-2.0  epl 2  epl 2 0
eupl-1.1  union public  european union public license (?:eupl )?~1 1
eupl-1.2  union public  european union public license (?:eupl )?~1 2
eupl-1.1  eupl  eupl ?~1 1
eupl-1.2  eupl  eupl ?~1 2
cddl-1.0  cddl  cddl ?~1 0
cddl-1.1  cddl  cddl ?~1 1
bsd-2-clause  bsd  bsd (?:2|two) clause
bsd-2-clause  bsd  (?:(?:2|two) clause|simplified) bsd
bsd-2-clause  freebsd  freebsd license
bsd-2-clause-patent  bsd  bsd 2 clause (?:plus )?patent
bsd-3-clause  bsd  bsd (?:3|three) clause
bsd-3-clause  bsd  (?:3|three) clause bsd
bsd-3-clause  bsd  (?:new|modified|revised) bsd license
bsd-3-clause-clear  bsd  (?:clear bsd license|bsd 3 clause clear)
bsd-4-clause  bsd  bsd (?:4|four) clause
bsd-4-clause  bsd  (?:(?:4|four) clause|original|old) bsd license
0bsd  bsd  (?:0bsd|zero clause bsd|bsd zero clause)
mit-0  mit no attribution  mit no attribution
mit-0  mit 0  (?:identifier|under(?: the)?) mit 0
cc-by-sa  cc by  cc by sa
cc-by-nd  cc by  cc by nd
cc-by-nc  cc by  cc by nc
cc-by-nc-sa  cc by  cc by (?:nc sa|sa nc)
cc-by-nc-nd  cc by  cc by (?:nc nd|nd nc)
cc-by  cc by  cc by [1-4] [05]
cc-by  creative commons  creative commons (?:attribution|by)
cc-by-sa  creative commons  creative commons (?:attribution share ?alike|by sa)
cc-by-nd  creative commons  creative commons (?:attribution no ?deriv(?:s|atives|ative works)|by nd)
cc-by-nc  creative commons  creative commons (?:attribution non ?commercial|by nc)
cc-by-nc-sa  creative commons  creative commons (?:attribution non ?commercial share ?alike|by nc sa)
cc-by-nc-nd  creative commons  creative commons (?:attribution non ?commercial no ?deriv(?:s|atives|ative works)|by nc nd)
cc-by  namensnennung  creative commons (?:lizenz )?namensnennung
cc-by-sa  namensnennung  (?:creative commons (?:lizenz )?)?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc  namensnennung  (?:creative commons (?:lizenz )?)?namensnennung nicht ?kommerziell
cc-by-sa  partage dans  (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc  utilisation commerciale  (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by  creative commons  creative commons (?:atribución|reconocimiento)
cc-by-sa  compartir  (?:creative commons )?(?:atribución|reconocimiento) compartir ?igual
cc-by-nc  comercial  (?:creative commons )?(?:atribución|reconocimiento) no ?comercial
cc0-1.0  cc0  cc0 (?:1 0|universal|public domain|license)
cc0-1.0  creative commons  creative commons (?:zero|cc0)
artistic-1.0  artistic licen  artistic license ~1(?: 0)?
artistic-2.0  artistic licen  artistic license ~2(?: 0)?
afl-2.1  academic free  academic free license ~2 1
afl-3.0  academic free  academic free license ~3(?: 0)?
osl-2.1  open software  open software license ~2 1
osl-3.0  open software  open software license (?:osl )?~3(?: 0)?
bsl-1.0  boost software  boost software license ~1(?: 0)?
bsl-1.0  bsl 1  bsl 1 0
busl-1.1  busl  busl 1 1
ofl-1.1  open font  (?:sil )?open font license ~1 1
ofl-1.1  ofl 1  ofl 1 1
lppl-1.3  latex project  latex project public license (?:either )?~1 3[a-c]?
php-3.01  php licen  (?:php license ~3 01|version 3 01 of the php license)
zpl-2.1  zope public  zope public license (?:zpl )?~2 1
apsl-2.0  apple public  apple public source license ~2(?: 0)?
ecl-2.0  educational community  educational community license ~2(?: 0)?
elastic-2.0  elastic licen  elastic license ~2(?: 0)?
cecill-2.1  cecill  cecill (?:license )?~2 1
cecill-b  cecill  cecill b
cecill-c  cecill  cecill c
ogl-uk-3.0  open government  open government license ~3(?: 0)?
ogl-canada  open government  open government license canada
cdla-permissive  cdla  cdla permissive
cdla-sharing  cdla  cdla sharing
polyform-noncommercial  polyform  polyform noncommercial
polyform-shield  polyform  polyform shield
polyform-small-business  polyform  polyform small business
dl-de-by-2.0  datenlizenz  datenlizenz deutschland (?:– )?namensnennung
dl-de-zero-2.0  datenlizenz  datenlizenz deutschland (?:– )?zero
"""

_NAME_RULES = r"""
mit  licen  (?:mit|expat)(?: x11| style)? licensed?
mit  mit lizenz  unter der mit lizenz
mit  licen  (?:license|licencia|licensed under(?: the)?) mit
apache  apache  apache (?:software )?license
bsd  bsd  bsd (?:style |like )?licensed?
isc  isc licen  isc license
zlib  zlib  zlib (?:libpng )?license
gpl  gnu general  gnu general public license
gpl  gpl  (?:gnu gpl|under (?:the )?gpl|gpl licensed?)
gpl  publique générale  license publique générale gnu
gpl  pública general  licencia pública general (?:de )?gnu
lgpl  general public  (?:gnu )?(?:lesser|library) general public license
lgpl  lgpl  (?:gnu lgpl|under (?:the )?lgpl|lgpl licensed?)
agpl  affero  (?:gnu )?affero (?:general public license|gpl)
agpl  agpl  (?:gnu agpl|under (?:the )?agpl|agpl licensed?)
gfdl  free documentation  (?:gnu )?free documentation license
mpl  mozilla public  mozilla public license
epl  eclipse public  eclipse public license
edl-1.0  eclipse distribution  eclipse distribution license
eupl  union public  european union public license
cddl  common development  common development and distribution license
cpl-1.0  common public  common public license
cpal-1.0  common public  common public attribution license
ipl-1.0  ibm public  ibm public license
npl  netscape public  netscape public license
spl-1.0  sun public  sun public license
qpl-1.0  q public  q public license
lpl  lucent public  lucent public license
ms-pl  microsoft p  microsoft (?:public|permissive) license
ms-rl  microsoft reciprocal  microsoft reciprocal license
rpl  reciprocal public  reciprocal public license
upl-1.0  universal permissive  universal permissive license
artistic  artistic licen  (?:perl |clarified |under the )artistic license
afl  academic free  academic free license
osl  open software  open software license
bsl-1.0  boost software  boost software license
ofl  open font  (?:sil )?open font license
lppl  latex project  latex project public license
python-2.0  python software  python software foundation license
postgresql  postgresql licen  postgresql license
openssl  openssl licen  openssl license
oldap  openldap  openldap public license
ncsa  ncsa  (?:university of illinois )?ncsa open source license
nasa-1.3  nasa open  nasa open source agreement
w3c  w3c  w3c (?:software|document) (?:and document )?(?:notice and )?license
sleepycat  sleepycat  sleepycat (?:public )?license
blueoak-1.0.0  blue oak  blue oak model license
mulanpsl  mulan  mulan ?(?:psl|permissive software license)
cecill  cecill  cecill (?:free software )?license
wtfpl  wtfpl  wtfpl
beerware  ware licen  beer ?ware license
unlicense  unlicen  the unlicense
hippocratic  hippocratic licen  hippocratic license
sspl-1.0  server side public  server side public license
busl-1.1  business source  business source license
fsl  functional source  functional source license
commons-clause  commons clause  commons clause (?:license|restriction)
odbl-1.0  open database  open database license
odc-by-1.0  open data commons  open data commons attribution license
pddl-1.0  dedication and  public domain dedication and license
cdla  community data  community data license agreement
ogl  open government  open government license
etalab  ouverte  license ouverte
lal  art li  (?:free art license|license art libre)
openrail  rail  (?:creativeml|bigscience|bigcode) open ?rail
creative-commons  creative commons  (?:creative commons (?:license|lizenz)|(?:license|licencia) creative commons)
llvm-exception  llvm exception  with llvm exceptions?
classpath-exception  classpath exception  classpath exception
gcc-exception  gcc runtime  gcc runtime library exception
"""

_NOTICE_RULES = r"""
public-domain  public domain  (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain  public domain  this (?:work|file|code|text|image|software) is in the public domain
public-domain  gemeinfrei  (?:werk|text|datei) ist gemeinfrei
reserved  rechte vorbehalten  alle rechte vorbehalten
reserved  tous droits  tous droits r[ée]serv[ée]s
reserved  derechos reservados  todos los derechos reservados
reserved  direitos reservados  todos os direitos reservados
reserved  diritti  tutti i diritti (?:sono )?riservati
reserved  rechten voorbehouden  alle rechten voorbehouden
some-rights-reserved  some rights  some rights reserved
proprietary  confidential  (?:proprietary and confidential|confidential and proprietary)
proprietary  prohibited  unauthori[sz]ed (?:copying|reproduction|distribution) ... (?:strictly )?prohibited
proprietary  may be reproduced  no part of this \w+ may be reproduced
proprietary  may not be  may not be (?:copied|reproduced|republished|published|redistributed) ... without ... (?:permission|consent)
eula  end user  end user license agreement
non-commercial  commercial  for (?:personal (?:and |or )?)?non ?commercial (?:use|purposes) only
research-only  only  for (?:academic|research|educational) (?:use|purposes) only
no-machine-learning  not be used  (?:may|must|shall) not be used (?:to train|for training) ... (?:ai|artificial intelligence|machine learning|language models?)
no-machine-learning  data mining  (?:including those|rights are reserved) for text and data mining
crown-copyright  crown copyright  crown copyright
copyright  copyright  copyright (?:c |© ?)?(?:19|20)\d\d
copyright  ©  © ?(?:19|20)\d\d
"""

_BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
_PATTERN_MACROS = {
    "~": "(?:version |ver |v ?)?",
    " ... ": r" (?:[^ ]+ ){0,8}?",
    "license": "licen[cs]e",
}


@dataclass(frozen=True)
class Rule:
    """A license detection rule. Its `priority`, from 0 to 100, also serves as the confidence of a match."""

    label: str
    kind: str
    priority: int
    keyword: str
    pattern: str


def _parse_rules(kind: str, priority: int, table: str) -> list[Rule]:
    rules = []
    for line in table.strip().splitlines():
        label, keyword, pattern = re.split(" {2,}", line)
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        rules.append(Rule(label, kind, priority, keyword, pattern))
    return rules


RULES = (
    *_parse_rules(MENTION, 100, _MENTION_RULES),
    *_parse_rules("identifier", 99, _IDENTIFIER_RULES),
    *_parse_rules("text", 95, _TEXT_RULES),
    *_parse_rules("link", 90, _LINK_RULES),
    *_parse_rules("edition", 85, _VERSION_RULES),
    *_parse_rules("name", 75, _NAME_RULES),
    *(Rule(label, BASE, 60, phrase, phrase) for phrase, label in _BASE_PHRASES.items()),
    *_parse_rules("notice", 50, _NOTICE_RULES),
)
