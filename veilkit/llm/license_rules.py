"""Signatures of licences, as text is written about and within them.

A line holds a keyword, a label and a pattern over lower-case words with
single spaces between them (punctuation is gone: "GPL-2.0" reads "gpl 2 0").
The keyword is a word that every match holds. A heading names the kind of the
lines below it: how sure a match is, and its rank. A match that lies within one
of a higher rank doesn't count.
"""

from __future__ import annotations

from dataclasses import dataclass

#: Rank and certainty of each kind.
KINDS = {"phrase": (0, 0.5), "name": (1, 0.6), "title": (2, 0.8), "address": (3, 0.85), "text": (4, 0.95), "tag": (5, 1.0)}

#: What every text with a match holds, in small letters.
STEMS = ("licen", "spdx", "gpl", "permission", "redistribut", "public domain", "creative", "cc by", "cc0", "dedicat",
         "mozilla org", "eclipse org", "sil org", "altered source", "advertising materials")

SIGNATURES = r"""
[phrase]
mit | mit | mit license
apache | apache | apache license
public | gpl | general public license

[name]
expat | mit | expat licen[sc]e
x11 | mit | (?:mit )?x11 licen[sc]e
mit | mit | mit style licen[sc]e
mit | mit | licensed under(?: the)?(?: terms of)?(?: the)? mit
mit | mit | mit licensed
apache | apache | licensed under(?: the)?(?: terms of)?(?: the)? apache
apache | apache | apache licensed
apache | apache | apache software licen[sc]e
gpl | gpl | (?:under|of|by) the(?: gnu)? gpl
gpl | gpl | gpl licensed
gpl | gpl | licensed under(?: the)?(?: gnu)? gpl
lgpl | lgpl | (?:under|of|by) the(?: gnu)? lgpl
lgpl | lgpl | licensed under(?: the)?(?: gnu)? lgpl
agpl | agpl | (?:under|of|by) the(?: gnu)? agpl
agpl | agpl | licensed under(?: the)?(?: gnu)? agpl
gnu | gpl | gnu public licen[sc]e
gnu | gpl | gnu general public licen[sc]es?
lesser | lgpl | lesser general public licen[sc]e
library | lgpl | library general public licen[sc]e
affero | agpl | affero general public licen[sc]e
free | gfdl | (?:gnu )?free documentation licen[sc]e
bsd | bsd | bsd(?: style| like)? licen[sc]e
bsd | bsd | bsd licensed
bsd | bsd | licensed under(?: the)?(?: terms of the)? bsd
isc | isc | isc licen[sc]e
isc | isc | internet (?:systems|software) consortium isc licen[sc]e
mozilla | mpl | mozilla public licen[sc]e
mpl | mpl | licensed under(?: the)? mpl
eclipse | epl | eclipse public licen[sc]e
eclipse | edl | eclipse distribution licen[sc]e
common | cpl | common public licen[sc]e
cddl | cddl | cddl licen[sc]e
development | cddl | common development and distribution licen[sc]e
european | eupl | european union public licen[sc]e
boost | bsl-1.0 | boost software licen[sc]e
business | busl | business source licen[sc]e
server | sspl | server side public licen[sc]e
elastic | elastic | elastic licen[sc]e
commons | commons-clause | commons clause licen[sc]e condition
artistic | artistic | artistic licen[sc]e
clarified | clartistic | clarified artistic licen[sc]e
python | python | python software foundation licen[sc]e
psf | python | psf licen[sc]e
zlib | zlib | zlib licen[sc]e
libpng | libpng | libpng licen[sc]e
zlib | zlib | zlib libpng licen[sc]e
openssl | openssl | openssl licen[sc]e
php | php | php licen[sc]e
ruby | ruby | ruby licen[sc]e
vim | vim | vim licen[sc]e
zope | zpl | zope public licen[sc]e
academic | afl | academic free licen[sc]e
open | osl | open software licen[sc]e
microsoft | ms-pl | microsoft public licen[sc]e
microsoft | ms-rl | microsoft reciprocal licen[sc]e
ibm | ipl | ibm public licen[sc]e
sun | sunpl | sun public licen[sc]e
sun | sissl | sun industry standards source licen[sc]e
apple | apsl | apple public source licen[sc]e
netscape | npl | netscape public licen[sc]e
q | qpl | q public licen[sc]e
qpl | qpl | qpl licen[sc]e
university | ncsa | university of illinois(?: ncsa)? open source licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
unicode | unicode | unicode(?: inc)? licen[sc]e(?: agreement)?
w3c | w3c | w3c(?: software)?(?: notice and)? licen[sc]e
sil | ofl | sil open font licen[sc]e
font | ofl | open font licen[sc]e
latex | lppl | latex project public licen[sc]e
beerware | beerware | beerware licen[sc]e
beer | beerware | the beer ware licen[sc]e
fuck | wtfpl | do what the fuck you want to public licen[sc]e
wtfpl | wtfpl | wtfpl licen[sc]e
unlicense | unlicense | the unlicense
blue | blueoak | blue oak model licen[sc]e
mulan | mulan | mulan(?: permissive software| psl)? licen[sc]e
upl | upl | universal permissive licen[sc]e upl
universal | upl | universal permissive licen[sc]e
open | odbl | open (?:data commons )?(?:open )?database licen[sc]e
attribution | odc-by | open data commons attribution licen[sc]e
commons | pddl | open data commons public domain dedication(?: and licen[sc]e)?
government | ogl | open government licen[sc]e
creative | cc | creative commons licen[sc]e
creative | cc | licensed under(?: a| the)? creative commons
cc | cc | licensed under(?: a| the)? cc
public | public-domain | (?:in|into|to) the public domain
public | public-domain | public domain dedication
cern | cern-ohl | cern open hardware licen[sc]e
hippocratic | hippocratic | hippocratic licen[sc]e
llama | llama | llama(?: [0-9]+)* community licen[sc]e
rail | openrail | (?:bigscience )?(?:open )?rail(?: m)? licen[sc]e
openrail | openrail | (?:creativeml )?openrail(?: m)? licen[sc]e
responsible | openrail | responsible ai licen[sc]e
proprietary | proprietary | proprietary licen[sc]e

[title]
apache | apache-2.0 | apache(?: software)? licen[sc]e(?: version| v)? (?:2|v2)(?: 0)?
apache | apache-1.1 | apache(?: software)? licen[sc]e(?: version| v)? 1 1
apache | apache-1.0 | apache(?: software)? licen[sc]e(?: version| v)? 1 0
gnu | gpl-3.0 | gnu general public licen[sc]e(?: version| v)? (?:3|v3)(?: 0)?
gnu | gpl-2.0 | gnu general public licen[sc]e(?: version| v)? (?:2|v2)(?: 0)?
gnu | gpl-1.0 | gnu general public licen[sc]e(?: version| v)? (?:1|v1)(?: 0)?
gnu | gpl | gnu general public licen[sc]e
gnu | gpl-3.0 | version 3 of the gnu general public licen[sc]e
gnu | gpl-2.0 | version 2 of the gnu general public licen[sc]e
gplv3 | gpl-3.0 | gplv3
gplv2 | gpl-2.0 | gplv2
lesser | lgpl-3.0 | gnu lesser general public licen[sc]e(?: version| v)? (?:3|v3)(?: 0)?
lesser | lgpl-2.1 | gnu lesser general public licen[sc]e(?: version| v)? 2 1
lesser | lgpl-2.1 | version 2 1 of the gnu lesser general public licen[sc]e
lesser | lgpl-3.0 | version 3 of the gnu lesser general public licen[sc]e
lesser | lgpl | gnu lesser general public licen[sc]e
library | lgpl-2.0 | gnu library general public licen[sc]e(?: version| v)? (?:2|v2)(?: 0)?
library | lgpl | gnu library general public licen[sc]e
lgplv3 | lgpl-3.0 | lgplv3
affero | agpl-3.0 | gnu affero general public licen[sc]e(?: version| v)? (?:3|v3)(?: 0)?
affero | agpl | gnu affero general public licen[sc]e
agplv3 | agpl-3.0 | agplv3
documentation | gfdl-1.3 | gnu free documentation licen[sc]e(?: version| v)? 1 3
documentation | gfdl-1.2 | gnu free documentation licen[sc]e(?: version| v)? 1 2
bsd | bsd-2-clause | (?:simplified |freebsd |2 clause |two clause )bsd licen[sc]e
bsd | bsd-3-clause | (?:modified |revised |new |3 clause |three clause )bsd licen[sc]e
bsd | bsd-4-clause | (?:original |old |4 clause |four clause )bsd licen[sc]e
bsd | bsd-2-clause | bsd 2 clause(?: simplified)? licen[sc]e
bsd | bsd-3-clause | bsd 3 clause(?: new or revised)? licen[sc]e
bsd | 0bsd | (?:zero clause |0 clause )bsd licen[sc]e
mozilla | mpl-2.0 | mozilla public licen[sc]e(?: version| v)? (?:2|v2)(?: 0)?
mozilla | mpl-1.1 | mozilla public licen[sc]e(?: version| v)? 1 1
eclipse | epl-2.0 | eclipse public licen[sc]e(?: version| v)? (?:2|v2)(?: 0)?
eclipse | epl-1.0 | eclipse public licen[sc]e(?: version| v)? (?:1|v1)(?: 0)?
common | cddl-1.0 | common development and distribution licen[sc]e(?: cddl)?(?: version| v)? 1 0
common | cddl-1.1 | common development and distribution licen[sc]e(?: cddl)?(?: version| v)? 1 1
european | eupl-1.2 | european union public licen[sc]e(?: version| v)? 1 2
boost | bsl-1.0 | boost software licen[sc]e(?: version| v)? 1 0
business | busl-1.1 | business source licen[sc]e(?: version| v)? 1 1
artistic | artistic-2.0 | artistic licen[sc]e(?: version| v)? 2(?: 0)?
artistic | artistic-1.0 | artistic licen[sc]e(?: version| v)? 1(?: 0)?
academic | afl-3.0 | academic free licen[sc]e(?: version| v)? 3 0
open | osl-3.0 | open software licen[sc]e(?: version| v)? 3 0
sil | ofl-1.1 | sil open font licen[sc]e(?: version| v)? 1 1
latex | lppl-1.3c | latex project public licen[sc]e(?: version| v)? 1 3c?
zero | cc0-1.0 | creative commons zero(?: v1 0| 1 0)?(?: universal)?(?: licen[sc]e)?
cc0 | cc0-1.0 | cc0(?: 1 0)?(?: universal)?
cc | cc-by-nc-nd | cc by nc nd
cc | cc-by-nc-sa | cc by nc sa
cc | cc-by-nc | cc by nc(?! nd| sa)
cc | cc-by-nd | cc by nd
cc | cc-by-sa | cc by sa
cc | cc-by | cc by(?! nc| nd| sa)
cc | cc-by-nc-nd-4.0 | cc by nc nd 4 0
cc | cc-by-nc-sa-4.0 | cc by nc sa 4 0
cc | cc-by-nc-4.0 | cc by nc 4 0
cc | cc-by-nd-4.0 | cc by nd 4 0
cc | cc-by-sa-4.0 | cc by sa 4 0
cc | cc-by-4.0 | cc by 4 0
cc | cc-by-sa-3.0 | cc by sa 3 0
cc | cc-by-3.0 | cc by 3 0
attribution | cc-by-nc-nd | creative commons attribution non ?commercial no ?deriv(?:ative)?s
attribution | cc-by-nc-sa | creative commons attribution non ?commercial share ?alike
attribution | cc-by-nc | creative commons attribution non ?commercial(?! no| share)
creative | cc-by-nd | creative commons attribution no ?deriv(?:ative)?s
creative | cc-by-sa | creative commons attribution share ?alike
creative | cc-by | creative commons attribution(?! non| no| share)

[address]
apache | apache-2.0 | apache org licenses license 2 0
opensource | mit | opensource org licenses mit(?: license)?
opensource | bsd-3-clause | opensource org licenses bsd 3 clause
opensource | bsd-2-clause | opensource org licenses bsd 2 clause
opensource | isc | opensource org licenses isc
gnu | gpl-3.0 | gnu org licenses gpl 3 0
gnu | gpl-2.0 | gnu org licenses (?:old licenses )?gpl 2 0
gnu | gpl | gnu org licenses gpl(?! 2| 3)
gnu | lgpl | gnu org licenses lgpl
gnu | agpl | gnu org licenses agpl
gnu | gfdl | gnu org licenses fdl
mozilla | mpl-2.0 | mozilla org(?: en us)? mpl 2 0
eclipse | epl-2.0 | eclipse org legal epl 2 0
eclipse | epl-1.0 | eclipse org legal epl v10
boost | bsl-1.0 | boost org license 1 0
scripts | ofl-1.1 | scripts sil org ofl
unlicense | unlicense | unlicense org
creativecommons | cc0-1.0 | creativecommons org publicdomain zero 1 0
creativecommons | cc-by-nc-nd | creativecommons org licenses by nc nd
creativecommons | cc-by-nc-sa | creativecommons org licenses by nc sa
creativecommons | cc-by-nc | creativecommons org licenses by nc(?! nd| sa)
creativecommons | cc-by-nd | creativecommons org licenses by nd
creativecommons | cc-by-sa | creativecommons org licenses by sa
creativecommons | cc-by | creativecommons org licenses by(?! nc| nd| sa)

[text]
permission | mit | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
permission | isc | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
permission | bsl-1.0 | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
permission | ofl-1.1 | permission is hereby granted free of charge to any person obtaining a copy of the font software
permission | postgresql | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
redistribution | bsd | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
endorse | bsd-3-clause | neither the name of(?: [^ #]+){1,12}? (?:may|nor the names of its contributors may) be used to endorse or promote products derived from this software(?: without specific prior written permission)
advertising | bsd-4-clause | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache | apache-2.0 | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
redistribute | gpl | (?:you can|you may) redistribute it and or modify it under the terms of the gnu general public license
redistribute | lgpl | (?:you can|you may) redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
redistribute | agpl | (?:you can|you may) redistribute it and or modify it under the terms of the gnu affero general public license
mozilla | mpl-2.0 | this source code form is subject to the terms of the mozilla public license v 2 0
altered | zlib | altered source versions must be plainly marked as such(?: [^ #]+){1,14}? this notice may not be removed or altered from any source distribution
eclipse | epl | this program and the accompanying materials are made available under the terms of the eclipse public license
unencumbered | unlicense | this is free and unencumbered software released into the public domain
waives | cc0-1.0 | (?:affirmer|the author) hereby (?:overtly fully permanently irrevocably and unconditionally )?waives(?: [^ #]+){1,30}? (?:dedicate|licen[sc]e)s?
proprietary | proprietary | (?:this (?:software|document) is )?proprietary and confidential(?: [^ #]+){0,8}? (?:permission|licen[sc]e)
rights | all-rights-reserved | all rights reserved(?: [^ #]+){0,12}? without(?: the)?(?: prior| express)*(?: written)? permission
redistribution | non-redistributable | redistribution(?: in any form)? is (?:strictly )?(?:prohibited|not permitted|forbidden)
licensed | non-commercial | licensed for non ?commercial use only
research | research-only | licensed for research (?:use|purposes) only
"""

#: Licences that a line "SPDX-License-Identifier: ..." may name.
TAGS = """
MIT MIT-0 Apache-1.1 Apache-2.0 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 GFDL-1.2 GFDL-1.3
BSD-2-Clause BSD-3-Clause BSD-4-Clause 0BSD ISC MPL-1.1 MPL-2.0 EPL-1.0 EPL-2.0 CDDL-1.0 CDDL-1.1 EUPL-1.2 BSL-1.0
BUSL-1.1 SSPL-1.0 Elastic-2.0 Artistic-1.0 Artistic-2.0 PSF-2.0 Zlib OpenSSL PHP-3.01 ZPL-2.1 AFL-3.0 OSL-3.0 MS-PL
MS-RL NCSA PostgreSQL Unicode-3.0 W3C OFL-1.1 LPPL-1.3c Beerware WTFPL Unlicense BlueOak-1.0.0 UPL-1.0 ODbL-1.0
ODC-By-1.0 PDDL-1.0 CC0-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-ND-4.0 CC-BY-NC-4.0 CC-BY-NC-SA-4.0
CC-BY-NC-ND-4.0
"""


@dataclass(frozen=True)
class Rule:
    kind: str
    keyword: str
    label: str
    pattern: str


def rules() -> list[Rule]:
    """All rules: the signatures above, and one for each tag."""
    out, kind = [], ""
    for line in filter(None, map(str.strip, SIGNATURES.splitlines())):
        if line.startswith("["):
            kind = line.strip("[]")
        else:
            out.append(Rule(kind, *line.split(" | ")))
    for tag in TAGS.lower().split():
        words = tag.replace("-", " ").replace(".", " ")
        out.append(Rule("tag", "spdx", tag, rf"spdx license identifier(?: [^ #]+){{0,8}}? {words}"))
    return out
