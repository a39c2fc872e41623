"""License signatures: what the license scan looks for.

Patterns run over the lower-case words of a text with one space between them,
so "Apache License, Version 2.0" reads ``apache license version 2 0``. ``(\\S+ ){0,9}``
skips up to nine words. No signature spans more than 60 words. Each line holds
a label, the word without which the text can't match, and one pattern. Earlier
lines win over later ones where two signatures claim the same words.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


# Phrases that are always reported, also inside a longer signature.
PHRASES = r"""
cc-by     | cc     | cc by
gpl       | general | general public license
reserved  | rights | all rights reserved
"""

# Sentences that only a license text or its notice contains.
CLAUSES = r"""
mit           | charge       | permission is hereby granted free of charge to any person obtaining a copy
mit           | noninfringement | fitness for a particular purpose and noninfringement
mit-0         | charge       | permission is hereby granted free of charge (\S+ ){0,6}without restriction (\S+ ){0,20}without attribution
bsd-2-clause  | redistributions | redistributions in binary form must reproduce the above copyright notice
bsd-3-clause  | endorse      | may be used to endorse or promote products derived from this software
bsd-4-clause  | advertising  | all advertising materials mentioning features or use of this software
isc           | hereby       | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
apache-2.0    | apache       | you may not use this file except in compliance with the license (\S+ ){0,13}apache
apache-2.0    | apache       | licensed under the apache license version 2 0
apache-1.1    | apache       | this product includes software developed by the apache software foundation
gpl-2.0-or-later | redistribute | redistribute it and or modify it under the terms of the gnu general public license (\S+ ){0,15}version 2 (\S+ ){0,10}any later version
gpl-3.0-or-later | redistribute | redistribute it and or modify it under the terms of the gnu general public license (\S+ ){0,15}version 3 (\S+ ){0,10}any later version
lgpl-2.1-or-later | redistribute | redistribute it and or modify it under the terms of the gnu lesser general public license (\S+ ){0,15}version 2 1 (\S+ ){0,10}any later version
agpl-3.0-or-later | redistribute | redistribute it and or modify it under the terms of the gnu affero general public license (\S+ ){0,15}version 3
mpl-2.0       | mozilla      | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1       | mozilla      | the contents of this file are subject to the mozilla public license version 1 1
epl-2.0       | eclipse      | made available under the terms of the eclipse public license (v )?2 0
epl-1.0       | eclipse      | made available under the terms of the eclipse public license v1 0
unlicense     | unencumbered | this is free and unencumbered software released into the public domain
zlib          | misrepresented | the origin of this software must not be misrepresented
bsl-1.0       | boost        | distributed under the boost software license version 1 0
wtfpl         | fuck         | do what the fuck you want to
cc0-1.0       | waived       | has waived all copyright and related( or| and) neighboring rights
openssl       | openssl      | this product includes software developed by the openssl project
php-3.01      | php          | this product includes php software freely available from
ofl-1.1       | font         | this font software is licensed under the sil open font license
ncsa          | illinois     | university of illinois ncsa open source license
postgresql    | postgresql   | permission to use copy modify and distribute this software (\S+ ){0,23}postgresql
python-2.0    | python       | python software foundation license version 2
artistic-2.0  | artistic     | everyone is permitted to copy (\S+ ){0,10}the artistic license 2 0
proprietary   | prior        | may not be (reproduced|copied|distributed) (\S+ ){0,10}without( the)?( express)? prior (written )?permission
proprietary   | unauthorized | unauthorized (copying|reproduction|distribution|use) of this
proprietary   | confidential | confidential and proprietary
"""

# Addresses, read as words.
ADDRESSES = r"""
apache-2.0     | apache          | apache org licenses license 2 0
apache-1.1     | apache          | apache org licenses license 1 1
gpl-2.0        | gnu             | gnu org licenses( old licenses)? gpl 2 0
gpl-3.0        | gnu             | gnu org licenses gpl 3 0
lgpl-2.1       | gnu             | gnu org licenses( old licenses)? lgpl 2 1
lgpl-3.0       | gnu             | gnu org licenses lgpl 3 0
agpl-3.0       | gnu             | gnu org licenses agpl 3 0
gpl            | gnu             | gnu org licenses gpl
lgpl           | gnu             | gnu org licenses lgpl
gfdl-1.3       | gnu             | gnu org licenses fdl 1 3
gfdl           | gnu             | gnu org licenses fdl
mit            | opensource      | opensource org licenses mit
bsd-2-clause   | opensource      | opensource org licenses bsd 2 clause
bsd-3-clause   | opensource      | opensource org licenses bsd 3 clause
isc            | opensource      | opensource org licenses isc
artistic-2.0   | opensource      | opensource org licenses artistic 2 0
mpl-2.0        | mozilla         | mozilla org mpl 2 0
mpl-1.1        | mozilla         | mozilla org mpl 1 1
mpl            | mozilla         | mozilla org mpl
epl-2.0        | eclipse         | eclipse org legal epl 2 0
epl-1.0        | eclipse         | eclipse org legal epl v10
bsl-1.0        | boost           | boost org license 1 0
unlicense      | unlicense       | unlicense org
wtfpl          | wtfpl           | wtfpl net
ofl-1.1        | sil             | scripts sil org ofl
cc0-1.0        | creativecommons | creativecommons org publicdomain zero 1 0
cc-pdm-1.0     | creativecommons | creativecommons org publicdomain mark 1 0
cc-by-4.0      | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0      | creativecommons | creativecommons org licenses by 3 0
cc-by-2.5      | creativecommons | creativecommons org licenses by 2 5
cc-by-2.0      | creativecommons | creativecommons org licenses by 2 0
cc-by-sa-4.0   | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa-3.0   | creativecommons | creativecommons org licenses by sa 3 0
cc-by-sa-2.5   | creativecommons | creativecommons org licenses by sa 2 5
cc-by-sa-2.0   | creativecommons | creativecommons org licenses by sa 2 0
cc-by-nc-4.0   | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nc-3.0   | creativecommons | creativecommons org licenses by nc 3 0
cc-by-nd-4.0   | creativecommons | creativecommons org licenses by nd 4 0
cc-by-nd-3.0   | creativecommons | creativecommons org licenses by nd 3 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 | creativecommons | creativecommons org licenses by nc sa 3 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 | creativecommons | creativecommons org licenses by nc nd 3 0
odbl-1.0       | opendatacommons | opendatacommons org licenses odbl
odc-by-1.0     | opendatacommons | opendatacommons org licenses by
pddl-1.0       | opendatacommons | opendatacommons org licenses pddl
ogl-uk-3.0     | nationalarchives | nationalarchives gov uk doc open government licence version 3
etalab-2.0     | etalab          | etalab gouv fr licence ouverte
"""

# Names, most specific first.
NAMES = r"""
apache-2.0       | apache    | apache( software)? licen[cs]e( version| v)? 2( 0)?
apache-2.0       | apache2   | apache2 licen[cs]e
apache-1.1       | apache    | apache( software)? licen[cs]e( version| v)? 1 1
apache-1.0       | apache    | apache( software)? licen[cs]e( version| v)? 1 0
apache           | apache    | apache( software)? licen[cs]e
agpl-3.0         | affero    | (gnu )?affero general public licen[cs]e( version| v)? (3|v3)( 0)?
agpl-3.0         | agplv3    | (gnu )?agplv3
agpl-1.0         | affero    | affero general public licen[cs]e( version| v)? (1|v1)( 0)?
agpl             | affero    | (gnu )?affero general public licen[cs]e
lgpl-3.0         | lesser    | (gnu )?lesser general public licen[cs]e( version| v)? (3|v3)( 0)?
lgpl-2.1         | lesser    | (gnu )?lesser general public licen[cs]e( version| v)? (2|v2) 1
lgpl-2.0         | library   | (gnu )?library general public licen[cs]e( version| v)? (2|v2)( 0)?
lgpl-3.0         | lgplv3    | (gnu )?lgplv3
lgpl             | lesser    | (gnu )?lesser general public licen[cs]e
lgpl             | library   | (gnu )?library general public licen[cs]e
lgpl             | lgpl      | (gnu )?lgpl
gpl-3.0          | general   | (gnu )?general public licen[cs]e( version| v)? (3|v3)( 0)?
gpl-2.0          | general   | (gnu )?general public licen[cs]e( version| v)? (2|v2)( 0)?
gpl-1.0          | general   | (gnu )?general public licen[cs]e( version| v)? (1|v1)( 0)?
gpl-3.0          | gplv3     | (gnu )?gplv3
gpl-2.0          | gplv2     | (gnu )?gplv2
gpl-3.0          | gpl       | (gnu )?gpl( version| v)? 3
gpl-2.0          | gpl       | (gnu )?gpl( version| v)? 2
gpl              | gnu       | gnu general public licen[cs]e
gpl              | gnu       | gnu gpl
gfdl-1.3         | documentation | (gnu )?free documentation licen[cs]e( version| v)? 1 3
gfdl-1.2         | documentation | (gnu )?free documentation licen[cs]e( version| v)? 1 2
gfdl             | documentation | (gnu )?free documentation licen[cs]e
mit-0            | attribution | mit no attribution
mit              | mit       | (the )?mit licen[cs]e
mit              | mit       | (licensed|released|available|distributed) under( the)?( terms of)?( the)? mit
x11              | x11       | x11 licen[cs]e
expat            | expat     | expat licen[cs]e
bsd-3-clause     | bsd       | (3|three) clause bsd( licen[cs]e)?
bsd-2-clause     | bsd       | (2|two) clause bsd( licen[cs]e)?
bsd-4-clause     | bsd       | (4|four) clause bsd( licen[cs]e)?
bsd-3-clause     | bsd       | bsd (3|three) clause( licen[cs]e)?
bsd-2-clause     | bsd       | bsd (2|two) clause( licen[cs]e)?
bsd-3-clause     | bsd       | (new|revised|modified) bsd licen[cs]e
bsd-2-clause     | bsd       | (simplified|freebsd) bsd licen[cs]e
0bsd             | bsd       | zero clause bsd( licen[cs]e)?
bsd              | bsd       | bsd( style)? licen[cs]e
isc              | isc       | isc licen[cs]e
mpl-2.0          | mozilla   | mozilla public licen[cs]e( version| v)? (2|v2)( 0)?
mpl-1.1          | mozilla   | mozilla public licen[cs]e( version| v)? (1|v1) 1
mpl-1.0          | mozilla   | mozilla public licen[cs]e( version| v)? (1|v1) 0
mpl              | mozilla   | mozilla public licen[cs]e
epl-2.0          | eclipse   | eclipse public licen[cs]e( version| v)? (2|v2)( 0)?
epl-1.0          | eclipse   | eclipse public licen[cs]e( version| v)? (1|v1)( 0)?
epl              | eclipse   | eclipse public licen[cs]e
edl-1.0          | eclipse   | eclipse distribution licen[cs]e
cddl-1.1         | distribution | common development and distribution licen[cs]e( version| v)? 1 1
cddl-1.0         | distribution | common development and distribution licen[cs]e
cpl-1.0          | common    | common public licen[cs]e
cpal-1.0         | common    | common public attribution licen[cs]e
ipl-1.0          | ibm       | ibm public licen[cs]e
eupl-1.2         | european  | european union public licen[cs]e( version| v)? 1 2
eupl-1.1         | european  | european union public licen[cs]e( version| v)? 1 1
eupl             | european  | european union public licen[cs]e
cecill-2.1       | cecill    | cecill( free software)?( licen[cs]e)?( agreement)?( version| v)? 2 1
cecill-b         | cecill    | cecill b
cecill-c         | cecill    | cecill c
cecill           | cecill    | cecill( free software)? licen[cs]e
artistic-2.0     | artistic  | artistic licen[cs]e( version| v)? 2( 0)?
artistic-1.0     | artistic  | artistic licen[cs]e( version| v)? 1( 0)?
artistic         | artistic  | artistic licen[cs]e
bsl-1.0          | boost     | boost software licen[cs]e
busl-1.1         | business  | business source licen[cs]e
sspl-1.0         | server    | server side public licen[cs]e
elastic-2.0      | elastic   | elastic licen[cs]e( version| v)? 2( 0)?
elastic          | elastic   | elastic licen[cs]e
zlib             | zlib      | zlib( libpng)? licen[cs]e
libpng-2.0       | libpng    | libpng licen[cs]e
openssl          | openssl   | openssl licen[cs]e
psf-2.0          | python    | python software foundation licen[cs]e
php-3.01         | php       | php licen[cs]e( version| v)? 3 01
php              | php       | php licen[cs]e
ruby             | ruby      | ruby licen[cs]e
perl             | perl      | same terms as perl itself
w3c              | w3c       | w3c software( notice and)?( and document)? licen[cs]e
unicode-dfs-2016 | unicode   | unicode( inc)? licen[cs]e agreement
unicode-3.0      | unicode   | unicode licen[cs]e v3
icu              | icu       | icu licen[cs]e
ncsa             | ncsa      | ncsa( open source)? licen[cs]e
postgresql       | postgresql | postgresql licen[cs]e
sleepycat        | sleepycat | sleepycat licen[cs]e
vim              | vim       | vim licen[cs]e
curl             | curl      | curl licen[cs]e
ijg              | jpeg      | independent jpeg group( s)?( licen[cs]e)?
ftl              | freetype  | freetype( project)? licen[cs]e
ofl-1.1          | font      | (sil )?open font licen[cs]e( version| v)?( 1 1)?
qpl-1.0          | q         | q public licen[cs]e
apsl-2.0         | apple     | apple public source licen[cs]e
aslr             | academic  | academic free licen[cs]e
osl-3.0          | open      | open software licen[cs]e( version| v)?( 3 0)?
ms-pl            | microsoft | microsoft public licen[cs]e
ms-rl            | microsoft | microsoft reciprocal licen[cs]e
oracle-bcl       | oracle    | oracle binary code licen[cs]e
lppl-1.3c        | latex     | latex project public licen[cs]e
mulanpsl-2.0     | mulan     | mulan (psl|permissive software licen[cs]e)( v2)?
beerware         | beerware  | beerware licen[cs]e
wtfpl            | wtfpl     | wtfpl
unlicense        | unlicense | (the )?unlicense
json             | json      | json licen[cs]e
hpnd             | historical | historical permission notice and disclaimer
odbl-1.0         | database  | open database licen[cs]e
odc-by-1.0       | commons   | open data commons attribution
pddl-1.0         | dedication | public domain dedication and licen[cs]e
ogl-uk-3.0       | government | open government licen[cs]e( version| v)?( 3 0)?
etalab-2.0       | ouverte   | licence ouverte
cdla-permissive-2.0 | community | community data licen[cs]e agreement permissive( version)?( 2 0)?
cdla-sharing-1.0 | community | community data licen[cs]e agreement sharing
openrail         | openrail  | (creativeml |bigscience )?(openrail|open rail)( m)?
llama            | llama     | llama( (2|3|3 1|3 2|4))? community licen[cs]e
cc0-1.0          | cc0       | cc0( 1 0)?( universal)?
cc-by-nc-nd-4.0  | cc        | cc by nc nd 4 0
cc-by-nc-nd      | cc        | cc by nc nd
cc-by-nc-sa-4.0  | cc        | cc by nc sa 4 0
cc-by-nc-sa-3.0  | cc        | cc by nc sa 3 0
cc-by-nc-sa      | cc        | cc by nc sa
cc-by-nc-4.0     | cc        | cc by nc 4 0
cc-by-nc         | cc        | cc by nc
cc-by-nd-4.0     | cc        | cc by nd 4 0
cc-by-nd         | cc        | cc by nd
cc-by-sa-4.0     | cc        | cc by sa 4 0
cc-by-sa-3.0     | cc        | cc by sa 3 0
cc-by-sa-2.0     | cc        | cc by sa 2 0
cc-by-sa         | cc        | cc by sa
cc-by-4.0        | cc        | cc by 4 0
cc-by-3.0        | cc        | cc by 3 0
cc-by-2.0        | cc        | cc by 2 0
cc-by-nc-nd      | creative  | creative commons attribution non ?commercial no ?derivatives
cc-by-nc-nd      | creative  | creative commons attribution non ?commercial no ?derivs
cc-by-nc-sa      | creative  | creative commons attribution non ?commercial share ?alike
cc-by-sa         | creative  | creative commons attribution share ?alike
cc-by-sa         | creative  | creative commons attribution share alike
cc-by-nc         | creative  | creative commons attribution noncommercial
cc-by-nd         | creative  | creative commons attribution noderivatives
cc-by-4.0        | creative  | creative commons attribution( international)?( licen[cs]e)?( version| v)? 4 0
cc-by            | creative  | creative commons attribution( licen[cs]e)?
creative-commons | creative  | creative commons( public)? licen[cs]e
public-domain    | domain    | (in|into|to) the public domain
public-domain    | domain    | public domain dedication
copyright        | copyright | copyright( c)? (19|20)\d\d
copyright        | copyrighted | copyrighted( material)?
proprietary      | proprietary | proprietary licen[cs]e
proprietary      | reproduced | no part of this (\S+ ){0,10}may be reproduced
"""

# Identifiers that follow "SPDX-License-Identifier:"; the label is the identifier.
IDENTIFIERS = """
0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 APSL-2.0 Artistic-2.0 BlueOak-1.0.0
BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC0-1.0 CDDL-1.0
CDDL-1.1 CECILL-2.1 CPL-1.0 ECL-2.0 EFL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.3-only GPL-2.0-only
GPL-2.0-or-later GPL-2.0 GPL-3.0-only GPL-3.0-or-later GPL-3.0 ISC LGPL-2.1-only LGPL-2.1-or-later LGPL-2.1
LGPL-3.0-only LGPL-3.0-or-later LGPL-3.0 LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA
OFL-1.1 OpenSSL OSL-3.0 PostgreSQL PSF-2.0 Python-2.0 SSPL-1.0 Unicode-3.0 Unlicense UPL-1.0 Vim W3C WTFPL
X11 Zlib ZPL-2.1
"""


def _rules(table: str, confidence: float) -> list[Rule]:
    lines = [[part.strip() for part in line.split("|", 2)] for line in table.strip().splitlines()]
    return [Rule(*line, confidence) for line in lines]


def _identifier_rules() -> list[Rule]:
    words = {name.lower(): name.lower().replace("-", " ").replace(".", " ") for name in IDENTIFIERS.split()}
    longest_first = sorted(words, key=lambda label: -len(words[label]))
    return [Rule(label, "spdx", f"spdx licen[cs]e identifier {words[label]}", 1.0) for label in longest_first]


PHRASE_RULES = _rules(PHRASES, 0.5)
SIGNATURES = [
    *_identifier_rules(),
    *_rules(CLAUSES, 0.95),
    *_rules(ADDRESSES, 0.9),
    *_rules(NAMES, 0.8),
]
