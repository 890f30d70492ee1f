"""Templates for license names, notices and terms, written in ``license_markup`` syntax."""

from typing import NamedTuple

# Score for each kind of match: a license name, the opening of its terms with the rest missing or modified, a notice
# that applies the license, or its complete terms.
SCORES_BY_KIND = {"name": 0.5, "opening": 0.7, "notice": 0.8, "terms": 1.0}


class Template(NamedTuple):
    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;match="{"|".join(alternatives)}">>'


def _terms(label: str, opening: str, rest: str) -> tuple[Template, Template]:
    return Template(label, "opening", opening), Template(
        label, "terms", f"{opening} {rest}"
    )


_HOLDER = '<<var;name="holder";words="1,12">>'
_BULLET = '<<var;name="bullet";words="0,1">>'
_WORK = '<<var;name="work";words="1,6">>'
# The tokenizer keeps curly quotes as part of the adjacent word.
_AS_IS = _one_of("as is", "“as is”", "‘as is’")
_HTTP = _one_of("http", "https")
_SOFTWARE = _one_of(
    "software", "materials", "work", "“software”", "“materials”", "“work”"
)
_LICENSED_UNDER = (
    f"{_one_of('licensed', 'released', 'distributed', 'available', 'published')} under"
    f" {_optional('the terms of')} {_optional(_one_of('the', 'a'))}"
)
_LICENSE = _one_of("license", "licence")
_SPDX = "SPDX-License-Identifier:"
_CC_VERSION = _one_of("1.0", "2.0", "2.5", "3.0", "4.0", "license", "licence")

# Text common to the BSD licenses and to the GNU notices, as officially published.
_BSD = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: {_BULLET} Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. {_BULLET} Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_DISCLAIMER = f"""
    {_optional('by ' + _HOLDER)} {_AS_IS} and any {_one_of('express', 'expressed')} or implied warranties, including,
    but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.
    In no event shall {_HOLDER} be liable for any direct, indirect, incidental, special, exemplary, or consequential
    damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits;
    or business interruption) however caused and on any theory of liability, whether in contract, strict liability, or
    tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""
_GNU = "is free software: you can redistribute it and/or modify it under the terms of the GNU"
_GNU_PUBLISHED_BY = f"General Public License {_optional('version ' + _one_of('2', '2.1', '3'))} as published by"
_GNU_VERSION = f"version {_one_of('1', '2', '2.1', '3')} {_optional('of the License')}"
_GNU_DISCLAIMER = f"""
    {_optional(_optional('either') + _GNU_VERSION + _optional('or (at your option) any later version'))}. {_WORK} is
    distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of
    merchantability or fitness for a particular purpose."""
_GNU_VARIANTS = {"gpl": "", "lgpl": _one_of("Lesser", "Library"), "agpl": "Affero"}

# Maps each label to the license name used in notices and its SPDX identifier without the version.
_LICENSE_NAMES = {
    "mit": (f"MIT {_LICENSE}", "MIT"),
    "apache": (
        f"Apache {_optional('Software')} {_optional('2.0')} {_LICENSE}",
        "Apache",
    ),
    "gpl": (
        f"{_optional('GNU')} {_one_of('General Public License', 'GPL', 'GPLv2', 'GPLv3')}",
        "GPL",
    ),
    "lgpl": (
        f"{_optional('GNU')} {_one_of('Lesser General Public License', 'LGPL', 'LGPLv3')}",
        "LGPL",
    ),
    "agpl": (
        f"{_optional('GNU')} {_one_of('Affero General Public License', 'AGPL', 'AGPLv3')}",
        "AGPL",
    ),
    "mpl": (_one_of("Mozilla Public License", "MPL"), "MPL"),
    "isc": (f"ISC {_LICENSE}", "ISC"),
    "bsd-2-clause": (
        _one_of("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
        "BSD-2-Clause",
    ),
    "bsd-3-clause": (
        _one_of("BSD 3-Clause", "3-Clause BSD", "New BSD"),
        "BSD-3-Clause",
    ),
    "cc0": (_one_of("CC0", "Creative Commons Zero"), "CC0"),
    "unlicense": ("Unlicense", "Unlicense"),
}
# Maps each Creative Commons short name to the conditions that follow "Attribution" in its full name.
_CREATIVE_COMMONS = {
    "cc-by": "",
    "cc-by-sa": "ShareAlike",
    "cc-by-nd": _one_of("NoDerivatives", "NoDerivs"),
    "cc-by-nc": "NonCommercial",
    "cc-by-nc-sa": "NonCommercial-ShareAlike",
    "cc-by-nc-nd": "NonCommercial " + _one_of("NoDerivatives", "NoDerivs"),
}

TEMPLATES = (
    Template("mit", "name", "MIT License"),
    Template("apache", "name", "Apache License"),
    Template("gpl", "name", "General Public License"),
    *(
        Template(label, "notice", f"{_LICENSED_UNDER} {name}")
        for label, (name, _) in _LICENSE_NAMES.items()
    ),
    *(
        Template(label, "notice", f"{_SPDX} {identifier}")
        for label, (_, identifier) in _LICENSE_NAMES.items()
    ),
    *(
        Template(label, "notice", f"{label} {_CC_VERSION}")
        for label in _CREATIVE_COMMONS
    ),
    *(
        Template(
            label, "notice", f"Creative Commons Attribution {conditions} {_CC_VERSION}"
        )
        for label, conditions in _CREATIVE_COMMONS.items()
    ),
    Template(
        "all-rights-reserved", "notice", f"All rights {_optional('are')} reserved"
    ),
    *_terms(
        "mit",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this {_SOFTWARE}
        {_optional('and associated documentation files')} {_optional('(the ' + _SOFTWARE + ')')}, to deal in the
        {_SOFTWARE} without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the {_SOFTWARE}""",
        f"""and to permit persons to whom the {_SOFTWARE} {_one_of('is', 'are')} furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice
        {_optional('(including the next paragraph)')} shall be included in all copies or substantial portions of the
        {_SOFTWARE}. The {_SOFTWARE} {_one_of('is', 'are')} provided {_AS_IS}, without warranty of any kind, express or
        implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
        {_one_of('noninfringement', 'non-infringement')}. In no event shall {_HOLDER} be liable for any claim, damages
        or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection
        with the {_SOFTWARE} or the use or other dealings in the {_SOFTWARE}.""",
    ),
    *_terms(
        "apache",
        f"""Licensed under the Apache License, Version 2.0 {_optional('(the License)')}; you may not use
        <<var;name="work";words="1,4">> except in compliance with the License""",
        f"""You may obtain a copy of the License at {_HTTP}://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an {_AS_IS}
        basis, without warranties or conditions of any kind, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
    ),
    *(
        template
        for label, variant in _GNU_VARIANTS.items()
        for template in _terms(
            label,
            f"{_GNU} {variant} {_GNU_PUBLISHED_BY} the Free Software Foundation",
            f"{_GNU_DISCLAIMER} See the GNU {variant} General Public License for more details.",
        )
    ),
    *_terms(
        "mpl",
        "Source Code Form is subject to the terms of the Mozilla Public License",
        f"""v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        {_HTTP}://{_optional('www.')}mozilla.org/MPL/2.0/.""",
    ),
    *_terms("bsd-2-clause", f"{_BSD} This software is provided", _BSD_DISCLAIMER),
    *_terms(
        "bsd-3-clause",
        f"""{_BSD} {_BULLET} Neither the name of {_HOLDER} nor the names of {_one_of('its', 'the', 'their')} contributors
        may be used to endorse or promote products derived from this software""",
        f"without specific prior written permission. This software is provided {_BSD_DISCLAIMER}",
    ),
    *_terms(
        "isc",
        f"""Permission to use, copy, modify, and {_optional('/or')} distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear""",
        f"""in all copies. The software is provided {_AS_IS} and {_HOLDER} {_one_of('disclaims', 'disclaim')} all
        warranties with regard to this software including all implied warranties of merchantability and fitness. In no
        event shall {_HOLDER} be liable for any special, direct, indirect, or consequential damages or any damages
        whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other
        tortious action, arising out of or in connection with the use or performance of this software.""",
    ),
    *_terms(
        "unlicense",
        "free and unencumbered software released into the public domain",
        f"""Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In
        jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
        copyright interest in the software to the public domain. We make this dedication for the benefit of the public
        at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
        relinquishment in perpetuity of all present and future rights to this software under copyright law. The software
        is provided {_AS_IS}, without warranty of any kind, express or implied, including but not limited to the
        warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the
        authors be liable for any claim, damages or other liability, whether in an action of contract, tort or
        otherwise, arising from, out of or in connection with the software or the use or other dealings in the software.
        {_optional('For more information, please refer to ' + _HTTP + '://unlicense.org/')}""",
    ),
)
