"""License notice detection rules, in priority order.

Each line is a label and a regular expression matched against normalized text: lowercase words
joined by single spaces without punctuation, so ``CC BY-NC 4.0`` becomes ``cc by nc 4 0``. ``@``
marks the keyword, a whole word that every match contains. ``<L>`` expands to either spelling of
"license", ``<V>`` to an optional "version" or "v", and ``<UNDER>`` to a phrase like "released
under the".
"""

import re
from collections.abc import Iterator
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A regex ``pattern`` that is evaluated only on texts containing the word ``keyword``."""

    label: str
    keyword: str
    pattern: str
    confidence: float


_PATTERN_MACROS = {
    "<L>": "licen[cs]e",
    "<V>": "(?:version |ver |v ?)?",
    "<UNDER>": (
        "(?:licen[cs]ed|released|distributed|available|published|provided) under"
        "(?: the terms of)?(?: the| an?)?"
    ),
    "@": "",
}

_LICENSE_TAG_RULES = """
agpl-3.0        @spdx license identifier agpl 3 0(?: only| or later)?
lgpl-2.1        @spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0        @spdx license identifier lgpl 3 0(?: only| or later)?
gpl-2.0         @spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0         @spdx license identifier gpl 3 0(?: only| or later)?
apache-2.0      @spdx license identifier apache 2 0
mit-0           @spdx license identifier mit 0
mit             @spdx license identifier mit
bsd-2-clause    @spdx license identifier bsd 2 clause
bsd-3-clause    @spdx license identifier bsd 3 clause
isc             @spdx license identifier isc
mpl-2.0         @spdx license identifier mpl 2 0
bsl-1.0         @spdx license identifier bsl 1 0
zlib            @spdx license identifier zlib
unlicense       @spdx license identifier unlicense
cc-by-nc-nd     @creativecommons org licenses by (?:nc nd|nd nc)
cc-by-nc-sa     @creativecommons org licenses by nc sa
cc-by-nc        @creativecommons org licenses by nc
cc-by-nd        @creativecommons org licenses by nd
cc-by-sa        @creativecommons org licenses by sa
cc-by           @creativecommons org licenses by
cc0             @creativecommons org publicdomain zero
public-domain   @creativecommons org publicdomain mark
apache-2.0      @apache org licenses license 2 0
agpl            @gnu org licenses agpl
lgpl            @gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)
gpl             @gnu org (?:licenses|copyleft) (?:old licenses )?gpl
gfdl            @gnu org (?:licenses|copyleft) fdl
mit             @opensource org licenses? mit
bsd-2-clause    @opensource org licenses? bsd 2 clause
bsd-3-clause    @opensource org licenses? bsd 3 clause
mpl-2.0         @mozilla org mpl 2 0
epl-1.0         @eclipse org legal epl v10
epl-2.0         @eclipse org legal epl (?:2 0|v20)
bsl-1.0         @boost org license 1 0 txt
odbl            @opendatacommons org licenses odbl
odc-by          @opendatacommons org licenses by
pddl            @opendatacommons org licenses pddl
ofl             scripts @sil org ofl
"""

_LICENSE_TEXT_RULES = """
gpl-2.0         @gnu general public <L> as published by the free software foundation (?:either )?version 2
gpl-3.0         @gnu general public <L> as published by the free software foundation (?:either )?version 3
lgpl-2.1        @lesser general public <L> as published by the free software foundation (?:either )?version 2 1
lgpl-3.0        @lesser general public <L> as published by the free software foundation (?:either )?version 3
agpl-3.0        @affero general public <L> as published by the free software foundation (?:either )?version 3
gfdl            with no @invariant sections no front cover texts
mit             permission is @hereby granted free of charge to any person obtaining a copy of this software
mit             permission notice shall be included in all copies or @substantial portions
bsl-1.0         permission is @hereby granted free of charge to any person or organization obtaining
ofl             permission is @hereby granted free of charge to any person obtaining a copy of the font software
isc             distribute this software for any purpose with or without fee is @hereby granted
hpnd            its documentation for any purpose and without fee is @hereby granted
bsd-4-clause    all @advertising materials mentioning features or use of this software
bsd-3-clause    may (?:not )?be used to @endorse or promote products derived from this software
bsd             @redistribution and use in source and binary forms with or without modification
apache-2.0      you may not use this file except in @compliance with the <L>
apache-2.0      licensed to the @apache software foundation asf under one or more
mpl-2.0         if a copy of the @mpl was not distributed with this file
zlib            the origin of this software must not be @misrepresented
unlicense       free and @unencumbered software released into the public domain
cc0             (?:has|have) @waived all copyright and related or neighbou?ring rights
json            the software shall be used for good not @evil
beerware        you can buy (?:me|us) a @beer in return
fsfap           are permitted in any medium without @royalty provided the copyright notice
postgresql      without fee and without a written agreement is @hereby granted
openssl         software developed by the @openssl project for use in the openssl toolkit
ogl-uk          contains public @sector information licensed under the open government <L>
"""

_FULL_NAMES = """
agpl-3.0        (?:gnu )?@affero (?:general public <L>|gpl) <V>3(?: 0)?
agpl            (?:gnu )?@affero (?:general public <L>|gpl)
lgpl-2.0        (?:gnu )?@library general public <L> <V>2(?: 0)?
lgpl-2.1        (?:gnu )?@lesser (?:general public <L>|gpl) <V>2 1
lgpl-3.0        (?:gnu )?@lesser (?:general public <L>|gpl) <V>3(?: 0)?
lgpl            (?:gnu )?(?:lesser|library) @general public <L>
gpl-1.0         (?:gnu )?@general public <L> (?:gpl )?<V>1(?: 0)?
gpl-2.0         (?:gnu )?@general public <L> (?:gpl )?<V>2(?: 0)?
gpl-3.0         (?:gnu )?@general public <L> (?:gpl )?<V>3(?: 0)?
gpl             @gnu (?:(?:general )?public <L>|gpl)
gpl             licence publique générale @gnu
gpl             licencia pública general (?:de )?@gnu
gfdl            (?:gnu )?free @documentation <L>
gfdl            @gnu lizenz für freie dokumentation
gfdl            licence de documentation libre @gnu
gfdl            licencia de documentación libre (?:de )?@gnu
apache-1.1      @apache (?:software )?<L> <V>1 1
apache-2.0      @apache (?:software )?<L> <V>2(?: 0)?
apache-2.0      <UNDER> @apache <V>2(?: 0)?
apache          @apache (?:software )?<L>
mit-0           @mit no attribution
mit             @mit (?:style )?licen[cs]ed?
mit             <UNDER> @mit
mit             @expat <L>
x11             @x11 <L>
bsd-2-clause    (?:simplified|2 clause|two clause) @bsd(?: <L>)?
bsd-2-clause    @freebsd <L>
bsd-3-clause    (?:new|revised|modified|3 clause|three clause) @bsd(?: <L>)?
bsd-4-clause    (?:original|4 clause|four clause) @bsd(?: <L>)?
0bsd            zero clause @bsd(?: <L>)?
bsd             @bsd (?:style )?licen[cs]ed?
isc             @isc licen[cs]ed?
mpl-1.1         @mozilla public <L> <V>1 1
mpl-2.0         @mozilla public <L> <V>2(?: 0)?
mpl             @mozilla public <L>
epl-1.0         @eclipse public <L> <V>1(?: 0)?
epl-2.0         @eclipse public <L> <V>2(?: 0)?
epl             @eclipse public <L>
bsd-3-clause    @eclipse distribution <L>
cpl             @common public <L>
cpal            common public @attribution <L>
cddl            common development and @distribution <L>
eupl            @european union public <L>
eupl            licence publique de l union @européenne
artistic-2.0    @artistic <L> <V>2(?: 0)?
artistic        @artistic <L>
artistic        under the same terms as @perl itself
bsl-1.0         @boost software <L>
zlib            @zlib (?:libpng )?<L>
python          @python software foundation <L>
php             @php <L> <V>3(?: 01?)?
ruby            under the same terms as @ruby
postgresql      @postgresql <L>
openssl         @openssl <L>
ncsa            university of illinois @ncsa open source <L>
afl             @academic free <L>
osl             open @software <L> <V>[123](?: [01])?
ecl             @educational community <L>
ms-pl           @microsoft public <L>
ms-rl           @microsoft reciprocal <L>
apsl            @apple public source <L>
ipl             @ibm public <L>
npl             @netscape public <L>
zpl             @zope public <L>
lppl            @latex project public <L>
upl             universal @permissive <L>
mulanpsl        @mulan (?:permissive software <L>|psl)
blueoak         blue @oak model <L>
w3c             @w3c (?:software (?:and document )?|document )(?:notice and )?<L>
unicode         @unicode (?:inc )?<L> (?:agreement|v3)
nosa            @nasa open source agreement
sleepycat       @sleepycat (?:public )?<L>
ofl             (?:sil )?open @font <L>
ufl             @ubuntu font <L>
sspl            @server side public <L>
busl            @business source <L>
elastic         @elastic <L>
fsl             @functional source <L>
commons-clause  @commons clause(?: <L> condition)?
polyform        @polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)
hippocratic     @hippocratic <L>
openrail        (?:creativeml|bigscience|bigcode) open @rail(?: m)?
openrail        @responsible ai <L>
odbl            open @database <L>
odc-by          open data @commons attribution <L>
pddl            public domain @dedication and <L>
cdla            @community data <L> agreement
ogl-uk          open @government <L>
etalab          licence @ouverte
dl-de           @datenlizenz deutschland
fal             free @art <L>
fal             licence art @libre
opl             open @publication <L>
cc-by-nc-nd     @attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa     @attribution non ?commercial share ?alike
cc-by-nc        @attribution non ?commercial
cc-by-nd        @attribution no ?deriv(?:s|atives|ative works)
cc-by-sa        @attribution share ?alike
cc-by-nc-nd     @namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung) keine bearbeitung(?:en)?
cc-by-nc-sa     @namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung) weitergabe unter gleichen
cc-by-nc        @namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-nd        @namensnennung keine bearbeitung(?:en)?
cc-by-sa        @namensnennung weitergabe unter gleichen bedingungen
cc-by-nc-nd     @attribution pas d[ ’]utilisation commerciale pas de modification
cc-by-nc-sa     @attribution pas d[ ’]utilisation commerciale partage dans les mêmes conditions
cc-by-nc        @attribution pas d[ ’]utilisation commerciale
cc-by-nd        @attribution pas de modification
cc-by-sa        @attribution partage dans les mêmes conditions
cc-by-nc-nd     (?:atribución|reconocimiento) @nocomercial sin(?:derivadas|obraderivada)
cc-by-nc-sa     (?:atribución|reconocimiento) @nocomercial compartirigual
cc-by-nc        (?:atribución|reconocimiento) @nocomercial
cc-by-nd        (?:atribución|reconocimiento) @sinderivadas
cc-by-sa        (?:atribución|reconocimiento) @compartirigual
cc-by           creative @commons (?:attribution|namensnennung|atribución|reconocimiento)
cc0             creative @commons (?:zero|cc0)
"""

_SHORT_NAMES = """
cc-by-nc-nd     @cc by (?:nc nd|nd nc)
cc-by-nc-sa     @cc by (?:nc sa|sa nc)
cc-by-nc        @cc by nc
cc-by-nd        @cc by nd
cc-by-sa        @cc by sa
cc-by           @cc by [1-4] [05]
cc0             @cc0(?: 1 0)?(?: universal)?
agpl-3.0        @agpl <V>3(?: 0)?
agpl-3.0        @agplv3
lgpl-2.1        @lgpl <V>2 1
lgpl-2.1        @lgplv2 1
lgpl-3.0        @lgpl <V>3(?: 0)?
lgpl-3.0        @lgplv3
gpl-2.0         (?:gnu )?@gpl <V>2(?: 0)?
gpl-2.0         @gplv2
gpl-3.0         (?:gnu )?@gpl <V>3(?: 0)?
gpl-3.0         @gplv3
gfdl            @gfdl(?: <V>1 [123])?
apache-2.0      @apache 2 0 licen[cs]ed?
bsd-2-clause    @bsd (?:2|two) clause
bsd-3-clause    @bsd (?:3|three) clause
bsd-4-clause    @bsd (?:4|four) clause
0bsd            @0bsd
mpl-1.1         @mpl <V>1 1
mpl-2.0         @mpl <V>2 0
epl-1.0         @epl <V>1 0
epl-2.0         @epl <V>2 0
cddl            @cddl <V>1 [01]
eupl            @eupl <V>1 [012]
cecill          @cecill(?: [bc]| <V>2(?: [01])?)?
odbl            @odbl(?: <V>1 0)?
ofl             @ofl <V>1 [01]
sspl            @sspl <V>1(?: 0)?
wtfpl           @wtfpl
unlicense       the @unlicense
openrail        @openrail(?: m)?
"""

_RIGHTS_RESERVED_NOTICES = """
reserved        all rights @reserved
reserved        alle rechte @vorbehalten
reserved        tous droits @réservés
reserved        todos los derechos (?:están )?@reservados
reserved        todos os direitos @reservados
reserved        tutti i diritti (?:sono )?@riservati
reserved        alle rechten @voorbehouden
reserved        wszelkie prawa @zastrzeżone
reserved        no part of this [^ ]+ may be @reproduced
reserved        may not be (?:published broadcast rewritten or )?@redistributed
proprietary     @proprietary and confidential
proprietary     confidential and @proprietary
proprietary     unauthori[sz]ed (?:copying|reproduction|distribution)(?: [^ ]+){0,8} is (?:strictly )?@prohibited
eula            end user <L> @agreement
non-commercial  for (?:personal (?:and )?)?non @commercial (?:use|purposes) only
research-only   for (?:academic )?@research (?:use|purposes) only
no-mining       (?:reserved|prohibited) including (?:those )?for text and data @mining
no-mining       may not be used (?:to train|for training) (?:ai|machine learning|language) @models
crown           @crown copyright
"""

_MENTIONS = """
cc-by           @cc by
gpl             @general public license
gpl             <UNDER> @gpl
lgpl            <UNDER> (?:gnu )?@lgpl
agpl            <UNDER> (?:gnu )?@agpl
cc              creative @commons(?: <L>)?
cc              some rights @reserved
public-domain   (?:dedicated to|released into|placed in|is in) the public @domain
public-domain   no known @copyright restrictions
public-domain   (?:ist|sind) @gemeinfrei
public-domain   (?:est|sont) dans le @domaine public
public-domain   (?:es de|está en el) @dominio público
copyright       @copyright (?:c |© ?)?(?:19|20)[0-9]{2}
copyright       @© (?:19|20)[0-9]{2}
"""


def _parse_rules(table: str, confidence: float) -> Iterator[LicenseRule]:
    for line in table.strip().splitlines():
        label, signature = line.split(maxsplit=1)
        pattern = re.sub(
            "|".join(_PATTERN_MACROS),
            lambda match: _PATTERN_MACROS[match[0]],
            signature,
        )
        yield LicenseRule(
            label, re.search(r"@([^ (]+)", signature)[1], pattern, confidence
        )


RULES = (
    *_parse_rules(_LICENSE_TAG_RULES, 1.0),
    *_parse_rules(_LICENSE_TEXT_RULES, 0.95),
    *_parse_rules(_FULL_NAMES, 0.9),
    *_parse_rules(_SHORT_NAMES, 0.8),
    *_parse_rules(_RIGHTS_RESERVED_NOTICES, 0.7),
    *_parse_rules(_MENTIONS, 0.6),
)
