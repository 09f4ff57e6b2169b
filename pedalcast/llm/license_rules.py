"""Detection rules for licenses and rights statements, in descending order of confidence.

Each line has a label, keywords (a match must contain at least one) and a regular expression. The
expression matches whole words in normalised text, where A-Z is lowercased and ASCII punctuation is
replaced by single spaces, so "GPL-2.0" becomes ``gpl 2 0``. The macro ``<l>`` matches either
spelling of "license", and ``<v>`` matches an optional version prefix.
"""

from typing import NamedTuple

_PATTERN_MACROS = {"<l>": "licen[sc]e", "<v>": "(?:version |ver |v ?)?"}

# License names with a version or variant.
_IDENTIFIER_RULES = r"""
agpl-3.0          affero             (?:gnu )?affero general public <l> (?:agpl )?<v>3(?: 0)?
agpl-3.0          agpl,agplv3        agpl(?:v| <v>)3(?: 0)?
agpl-1.0          agpl,agplv1        agpl(?:v| <v>)1(?: 0)?
lgpl-3.0          lesser             (?:gnu )?lesser general public <l> (?:lgpl )?<v>3(?: 0)?
lgpl-2.1          lesser             (?:gnu )?lesser general public <l> (?:lgpl )?<v>2 1
lgpl-2.0          library            (?:gnu )?library general public <l> <v>2(?: 0)?
lgpl-3.0          lgpl,lgplv3        lgpl(?:v| <v>)3(?: 0)?
lgpl-2.1          lgpl,lgplv2        lgpl(?:v| <v>)2 1
lgpl-2.0          lgpl,lgplv2        lgpl(?:v| <v>)2(?: 0)?
gpl-3.0-or-later  later              gpl(?:v| <v>)3(?: 0)? or (?:any )?later
gpl-2.0-or-later  later              gpl(?:v| <v>)2(?: 0)? or (?:any )?later
gpl-3.0-or-later  gnu                gnu general public <l> as published (?:\S+ ){5}either version 3
gpl-2.0-or-later  gnu                gnu general public <l> as published (?:\S+ ){5}either version 2
gpl-2.0-classpath classpath          gpl(?:v| <v>)2(?: 0)? (?:only )?with (?:the )?classpath
gpl-3.0           general            (?:gnu )?general public <l> (?:gpl )?<v>3(?: 0)?
gpl-2.0           general            (?:gnu )?general public <l> (?:gpl )?<v>2(?: 0)?
gpl-1.0           general            (?:gnu )?general public <l> (?:gpl )?<v>1(?: 0)?
gpl-3.0           gnu                version 3 of the gnu (?:general public <l>|gpl)
gpl-2.0           gnu                version 2 of the gnu (?:general public <l>|gpl)
gpl-3.0           gpl,gplv3          gpl(?:v| <v>)3(?: 0)?
gpl-2.0           gpl,gplv2          gpl(?:v| <v>)2(?: 0)?
gfdl-1.3          gfdl,documentation (?:gfdl|(?:gnu )?free documentation <l>) <v>1 3
gfdl-1.2          gfdl,documentation (?:gfdl|(?:gnu )?free documentation <l>) <v>1 2
gfdl-1.1          gfdl,documentation (?:gfdl|(?:gnu )?free documentation <l>) <v>1 1
cc-by-nc-nd       cc,licenses        (?:cc|creativecommons org licenses) by nc nd(?: [1-4] [05])?
cc-by-nc-sa       cc,licenses        (?:cc|creativecommons org licenses) by nc sa(?: [1-4] [05])?
cc-by-nc          cc,licenses        (?:cc|creativecommons org licenses) by nc(?: [1-4] [05])?
cc-by-nd          cc,licenses        (?:cc|creativecommons org licenses) by nd(?: [1-4] [05])?
cc-by-sa          cc,licenses        (?:cc|creativecommons org licenses) by sa(?: [1-4] [05])?
cc-by             cc,licenses        (?:cc|creativecommons org licenses) by [1-4] [05]
cc-by-nc-nd       attribution        (?:commons )?attribution non ?commercial no ?deriv[a-z]*
cc-by-nc-sa       attribution        (?:commons )?attribution non ?commercial share ?alike
cc-by-nc          attribution        (?:commons )?attribution non ?commercial
cc-by-nd          attribution        (?:commons )?attribution no ?deriv[a-z]*
cc-by-sa          attribution        (?:commons )?attribution share ?alike
cc-by             attribution        commons attribution
cc-by-nc          namensnennung      namensnennung nicht ?kommerziell
cc-by-nd          namensnennung      namensnennung keine ?bearbeitung(?:en)?
cc-by-sa          namensnennung      namensnennung weitergabe unter gleichen bedingungen
cc-by-nc          attribution        (?:commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nd          attribution        (?:commons )?attribution pas de modification
cc-by-sa          attribution        (?:commons )?attribution partage dans les mêmes conditions
cc-by-nc          atribución         atribución no ?comercial
cc-by-nd          atribución         atribución sin ?derivadas
cc-by-sa          atribución         atribución compartir ?igual
cc0               cc0                cc0(?: 1 0)?(?: universal)?
cc0               publicdomain       creativecommons org publicdomain zero
cc0               zero               (?:creative commons|cc) zero
cc-pdm            mark               public ?domain mark(?: 1 0)?
apache-2.0        apache             apache (?:software )?(?:<l> )?<v>2(?: 0)?(?! [0-9] )
apache-2.0        apache             apache org licenses license 2 0
apache-1.1        apache             apache (?:software )?(?:<l> )?<v>1 1
apache-1.0        apache             apache (?:software )?(?:<l> )?<v>1 0
mit-0             mit                mit (?:0 <l>|no attribution)
mit               spdx               spdx license identifier mit
mit               opensource         opensource org licenses? mit
bsd-0-clause      0bsd,bsd           0bsd|(?:zero clause bsd|bsd zero clause)(?: <l>)?
bsd-1-clause      bsd                bsd 1 clause
bsd-2-patent      bsd                bsd (?:2 clause )?(?:plus )?patent
bsd-2-clause      bsd                bsd 2 clause|(?:(?:2|two) clause|simplified) bsd(?: <l>)?
bsd-3-clear       bsd                bsd 3 clause clear|clear bsd <l>
bsd-3-clause      bsd                bsd 3 clause|(?:3|three) clause bsd(?: <l>)?
bsd-3-clause      bsd                (?:new|revised|modified) bsd <l>
bsd-4-clause      bsd                bsd 4 clause|(?:(?:4|four) clause|original) bsd <l>
mpl-2.0           mozilla,mpl        (?:mozilla public <l>|mpl) <v>2 0
mpl-1.1           mozilla,mpl        (?:mozilla public <l>|mpl) <v>1 1
mpl-1.0           mozilla,mpl        (?:mozilla public <l>|mpl) <v>1 0
epl-2.0           eclipse,epl        (?:eclipse public <l>|epl) <v>2 0
epl-1.0           eclipse,epl        (?:eclipse public <l>|epl) <v>1 ?0
cddl-1.1          cddl               cddl <v>1 1
cddl-1.0          cddl               cddl <v>1 0
eupl-1.2          eupl               eupl <v>1 2
eupl-1.1          eupl               eupl <v>1 1
artistic-2.0      artistic           artistic (?:<l> )?<v>2 0
artistic-1.0      artistic           artistic (?:<l> )?<v>1 0
afl-3.0           academic,afl       (?:academic free <l>|afl) <v>3 0
osl-3.0           software,osl       (?:open software <l>|osl) <v>3 0
ofl-1.1           font,ofl           (?:(?:sil )?open font <l>|ofl) <v>1 1
lppl-1.3          latex,lppl         (?:latex project public <l>|lppl) <v>1 3[a-c]?
cecill-b          cecill             cecill b
cecill-c          cecill             cecill c
cecill-2.1        cecill             cecill <v>2 1
busl-1.1          business,busl      (?:business source <l>|busl) <v>1 1
elastic-2.0       elastic            elastic <l> <v>2(?: 0)?
mulan-2.0         mulan,mulanpsl     mulan ?psl <v>2(?: 0)?
ecl-2.0           educational,ecl    (?:educational community <l>|ecl) <v>2 0
cdla-permissive   cdla,agreement     (?:cdla|community data <l> agreement) permissive
cdla-sharing      cdla,agreement     (?:cdla|community data <l> agreement) sharing
cern-ohl-s        cern               cern ohl s(?: <v>2)?
cern-ohl-w        cern               cern ohl w(?: <v>2)?
cern-ohl-p        cern               cern ohl p(?: <v>2)?
polyform-nc       polyform           polyform non ?commercial
polyform-shield   polyform           polyform shield
polyform-strict   polyform           polyform strict
dl-de-by          datenlizenz        datenlizenz deutschland (?:– )?namensnennung
dl-de-zero        datenlizenz        datenlizenz deutschland (?:– )?zero
"""

# Phrases unique to the text of one license.
_LICENSE_TEXT_RULES = r"""
mit               hereby             permission is hereby granted free of charge to any person
bsd               redistribution     redistribution and use in source and binary forms
bsd-3-clause      endorse            may be used to endorse or promote products derived from this
bsd-4-clause      advertising        all advertising materials mentioning features or use of this
isc               fee                distribute this software for any purpose with or without fee
zlib              misrepresented     the origin of this software must not be misrepresented
unlicense         unencumbered       unencumbered software released into the public domain
boost             organization       permission is hereby granted (?:\S+ ){6}or organization
beerware          beer               you can buy me a beer in return
json              evil               the software shall be used for good not evil
sqlite-blessing   blessing           in place of a legal notice here is a blessing
fsf-permissive    royalty            are permitted in any medium without royalty
fsf-unlimited     unlimited          gives unlimited permission to copy (?:and or )?distribute
gfdl              invariant          with no invariant sections no front cover texts
mpl-2.0           mpl                if a copy of the mpl was not distributed with this file
cc0               waived             has waived all copyright and related or neighbou?ring rights
ofl               font               with reserved font names?
postgresql        agreement          without fee and without a written agreement is hereby granted
"""

# License names without a version.
_NAME_RULES = r"""
agpl              affero             (?:gnu )?affero (?:general public <l>|gpl)
agpl              agpl               (?:gnu )?agpl
lgpl              lesser,library     (?:gnu )?(?:lesser|library) (?:general public <l>|gpl)
lgpl              lgpl               (?:gnu )?lgpl
gpl               gnu                gnu (?:general public <l>|public <l>|gpl)
gpl               gpl                under the gpl|gpl <l>d?
gpl               générale           licence publique générale gnu
gpl               pública            licencia pública general (?:de )?gnu
gfdl              gfdl,documentation gfdl|(?:gnu )?free documentation <l>
mit               mit,expat          (?:mit|expat) (?:style )?<l>d?
mit               mit                mit lizenz|(?:<l>|licencia) mit
apache            apache             apache (?:software )?<l>d?
bsd               bsd                bsd (?:style )?<l>d?
bsd-2-clause      freebsd            freebsd <l>
isc               isc                isc <l>|license identifier isc
x11               x11                x11 <l>
zlib              zlib               zlib (?:libpng )?<l>
libpng            libpng             libpng <l>
boost             boost,bsl          boost software <l>|bsl 1 0
unlicense         unlicense          unlicense
wtfpl             wtfpl              wtfpl
beerware          beerware,ware      beer ?ware <l>
mpl               mozilla            mozilla public <l>
npl               netscape           netscape public <l>
epl               eclipse            eclipse public <l>
edl               eclipse            eclipse distribution <l>
cpl               common             common public <l>
cpal              attribution        common public attribution <l>
cddl              distribution       common development and distribution <l>
eupl              european           european union public <l>
ipl               ibm                ibm public <l>
spl               sun                sun public <l>
sissl             sun                sun industry standards source <l>
apsl              apple              apple public source <l>
ms-pl             microsoft          microsoft public <l>
ms-rl             microsoft          microsoft reciprocal <l>
rpl               reciprocal         reciprocal public <l>
qpl               q                  q public <l>
lpl               lucent             lucent public <l>
zpl               zope               zope public <l>
erlpl             erlang             erlang public <l>
openldap          openldap           openldap public <l>
lppl              latex              latex project public <l>
sspl              server,sspl        server side public <l>|sspl <v>1
upl               permissive         universal permissive <l>
afl               academic           academic free <l>
osl               software           open software <l>
artistic          artistic           (?:perl|clarified|under the) artistic <l>
perl              perl               under the same terms as perl itself
psf               python,psf         (?:python software foundation|psf) <l>
php               php                php <l>
ruby              ruby               ruby <l>
vim               vim                vim <l>
curl              curl               curl <l>
openssl           openssl,ssleay     (?:openssl|ssleay) <l>
postgresql        postgresql         postgresql <l>
sleepycat         sleepycat          sleepycat (?:public )?<l>
ncsa              ncsa               ncsa (?:open source )?<l>
nasa              nasa               nasa open source agreement
w3c               w3c                w3c (?:software|document) (?:and document |notice and )?<l>
unicode           unicode            unicode (?:inc )?<l>
icu               icu                icu <l>
freetype          freetype           freetype (?:project )?<l>
imagemagick       imagemagick        imagemagick <l>
wxwindows         wxwindows          wxwindows (?:library )?<l>
blueoak           oak,blueoak        blue ?oak (?:model <l>|1 0 0)
hippocratic       hippocratic        hippocratic <l>
cecill            cecill             cecill
busl              business           business source <l>
fsl               functional         functional source <l>
elastic           elastic            elastic <l>
commons-clause    clause             commons clause
ofl               font               (?:sil )?open font <l>
ufl               ubuntu             ubuntu font <l>
ipa               ipa                ipa font <l>
odbl              odbl,database      odbl|open database <l>
odc-by            odc,attribution    odc by|open data commons attribution
pddl              pddl,dedication    pddl|public domain dedication (?:and )?<l>
ogl               government         open government <l>
etalab            ouverte            licence ouverte
nlod              nlod,norwegian     nlod|norwegian <l> for open government data
iodl              italian            italian open data <l>
free-art          art                free art <l>|licence art libre
open-game         game,gaming        open gam(?:e|ing) <l>
open-publication  publication        open publication <l>
cern-ohl          cern               cern (?:ohl|open hardware <l>)
tapr-ohl          tapr               tapr open hardware <l>
solderpad         solderpad          solderpad hardware <l>
openrail          openrail,ai        openrail|responsible ai <l>
"""

# Phrases whose match positions are always reported, even when other matches overlap them.
_BASE_RULES = r"""
cc-by             cc                 cc by
gpl               general            general public license
reserved          reserved           all rights reserved
"""

# Statements that grant or withhold rights without naming a license.
_STATEMENT_RULES = r"""
reserved          vorbehalten        alle rechte vorbehalten
reserved          droits             tous droits r[ée]serv[ée]s
reserved          derechos           todos los derechos reservados|reservados todos los derechos
reserved          diritti            tutti i diritti (?:sono )?riservati
reserved          direitos           todos os direitos reservados
reserved          voorbehouden       alle rechten voorbehouden
reserved          prawa              wszelkie prawa zastrze[żz]one
reserved          права              [Вв]се права защищены
some-reserved     reserved           some rights reserved
public-domain     reserved           no rights reserved
public-domain     domain             (?:released|placed|dedicated) (?:in|to|into) the public domain
public-domain     domain             (?:work|file|text|image|code) is in the public domain
public-domain     gemeinfrei         ist gemeinfrei
public-domain     domaine            est dans le domaine public
public-domain     dominio            (?:es de|está en el) dominio público
public-domain     restrictions       no known copyright restrictions
us-government     government         a work of the (?:united states|u s) (?:federal )?government
proprietary       proprietary        proprietary and confidential|confidential and proprietary
proprietary       internal           for internal use only
eula              agreement          end user <l> agreement
no-copying        copying            unauthori[sz]ed copying (?:\S+ ){0,8}?prohibited
no-copying        reproduced         no part of this \S+ may be reproduced
no-copying        redistributed      may not be (?:\S+ ){0,5}?redistributed
no-copying        written            without (?:the )?(?:prior|express) written (?:permission|consent)
non-commercial    only               non ?commercial (?:use|purposes) only
non-commercial    commercial         not for commercial use|commercial use is (?:not \S+|prohibited)
personal-use      personal           for personal use only
research-only     only               for (?:research|academic|educational) (?:use|purposes) only
no-training       train,training     not be used (?:to train|for training) (?:ai|machine learning)
no-training       noai,noimageai     no(?:image)?ai
no-mining         mining             text and data mining (?:\S+ ){0,6}?(?:reserved|prohibited)
"""

# Hints that license terms exist but are stated elsewhere.
_HINT_RULES = r"""
creative-commons  commons            creative commons
spdx              spdx               spdx license identifier
copyleft          copyleft           copyleft
free-software     redistribute       is free software you can redistribute it
dual-licensed     dual               dual <l>d
used-by-leave     permission         (?:reprinted|reproduced|used) (?:with|by) (?:kind )?permission
see-license-file  see                see (?:the )?(?:file )?(?:<l>|copying) (?:file|txt|md|for)
copyright-notice  copyright          copyright (?:c |© ?)?(?:19|20)[0-9]{2}
copyright-notice  ©                  © (?:19|20)[0-9]{2}
"""


class Rule(NamedTuple):
    """A detection rule. ``confidence`` is how likely a match is to state the document's terms."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    base: bool = False


def _parse_rules(table: str, confidence: float, base: bool = False) -> list[Rule]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Rule(label, tuple(keywords.split(",")), pattern, confidence, base)
        for label, keywords, pattern in lines
    ]


RULES = (
    *_parse_rules(_IDENTIFIER_RULES, 1.0),
    *_parse_rules(_LICENSE_TEXT_RULES, 0.95),
    *_parse_rules(_NAME_RULES, 0.85),
    *_parse_rules(_BASE_RULES, 0.7, base=True),
    *_parse_rules(_STATEMENT_RULES, 0.6),
    *_parse_rules(_HINT_RULES, 0.3),
)
