"""Text templates for common licenses and the notices that refer to them.

Matching ignores case, punctuation and line breaks. Braces mark required phrases that distinguish
one license from another: a match must contain all of them, with no gaps within a phrase.
"""

import re
from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license, labelled with its SPDX identifier."""

    license: str
    text: str


# Published texts of short licenses, excluding their copyright lines.
_MIT = """
    Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software {without
    restriction}, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
_MIT_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, {are
    permitted} provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions {in binary form} must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ADVERTISING_CLAUSE = """
    All {advertising materials} mentioning features or use of this software must display the
    following acknowledgement: This product includes software developed by the organization.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    {endorse or promote} products derived from this software without specific prior written
    permission.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose {with or
    without fee} is hereby granted, provided that the above copyright notice and this permission
    notice {appear in all copies}.
"""
_ZERO_CLAUSE_BSD = """
    Permission to use, copy, modify, and/or distribute this software for any purpose {with or
    without fee} is hereby {granted. THE SOFTWARE IS PROVIDED} "AS IS" AND THE AUTHOR DISCLAIMS ALL
    WARRANTIES WITH REGARD TO THIS SOFTWARE
"""
_ZLIB = """
    Permission is granted to anyone to use this software for any purpose, {including commercial}
    applications, and to alter it and redistribute it freely, subject to the following restrictions:
    The origin of this software must {not be misrepresented}; you must not claim that you wrote the
    original software.
"""
_BOOST = """
    Permission is hereby granted, {free of charge}, to any {person or organization} obtaining a copy
    of the software and accompanying documentation covered by this license (the "Software") to use,
    reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative
    works of the Software
"""
_UNLICENSE = """
    This is {free and unencumbered} software released into the public domain. Anyone is free to
    copy, modify, publish, use, compile, sell, or distribute this software, either in source code
    form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# Standard notices that longer licenses ask authors to include in their files.
_APACHE_NOTICE = """
    Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.
"""
_MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a
    copy of the MPL was not distributed with this file, You can obtain one at
    http://mozilla.org/MPL/2.0/.
"""
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {%s} as published by the Free Software Foundation, either {version %s} of the License
"""

# Opening words of the full texts of long licenses.
_LICENSE_HEADERS = {
    "AGPL-3.0": "{GNU Affero General Public License Version 3}, 19 November 2007",
    "Apache-2.0": "{Apache License Version 2.0}, January {2004}",
    "Artistic-1.0": "The {Artistic License Preamble} The intent of this document is to state",
    "CC0-1.0": "Creative Commons Legal Code {CC0 1.0} Universal",
    "EPL-1.0": "{Eclipse Public License v 1.0} The accompanying program is provided",
    "EPL-2.0": "{Eclipse Public License v 2.0} The accompanying program is provided",
    "GFDL-1.2": "{GNU Free Documentation License Version 1.2}, November 2002",
    "GFDL-1.3": "{GNU Free Documentation License Version 1.3}, 3 November 2008",
    "GPL-1.0": "{GNU General Public License Version 1}, February 1989",
    "GPL-2.0": "{GNU General Public License Version 2}, June 1991",
    "GPL-3.0": "{GNU General Public License Version 3}, 29 June 2007",
    "LGPL-2.0": "{GNU Library General Public License Version 2}, June 1991",
    "LGPL-2.1": "{GNU Lesser General Public License Version 2.1}, February 1999",
    "LGPL-3.0": "{GNU Lesser General Public License Version 3}, 29 June 2007",
    "MPL-1.1": "{Mozilla Public License Version 1.1} 1. {Definitions}",
    "MPL-2.0": "{Mozilla Public License Version 2.0} 1. {Definitions}",
}

# License names as they appear in prose.
_NAMES = {
    "MIT": ["{MIT License}"],
    "Apache-2.0": ["{Apache} License, Version {2.0}", "{Apache 2.0} License"],
    "BSD-2-Clause": ["{BSD 2-Clause} License", "{2-Clause BSD} License"],
    "BSD-3-Clause": ["{BSD 3-Clause} License", "{3-Clause BSD} License"],
    "ISC": ["{ISC License}"],
    "MPL-2.0": ["{Mozilla Public License}, version {2.0}"],
    "Unlicense": ["{Unlicense}"],
    "CC0-1.0": ["{CC0 1.0}"],
}
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")
_STATEMENT_PREFIXES = (
    "This work is licensed under",
    "Licensed under",
    "Released under",
    "under",
)


def common_templates() -> list[Template]:
    """Return built-in templates: license texts or headers, notices, one-line statements and SPDX tags."""
    templates = [
        Template("MIT", _MIT),
        Template("MIT", _MIT + _MIT_DISCLAIMER),
        Template("BSD-2-Clause", _BSD),
        Template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE),
        Template("BSD-4-Clause", _BSD + _BSD_ADVERTISING_CLAUSE + _BSD_THIRD_CLAUSE),
        Template("ISC", _ISC),
        Template("0BSD", _ZERO_CLAUSE_BSD),
        Template("Zlib", _ZLIB),
        Template("BSL-1.0", _BOOST),
        Template("Unlicense", _UNLICENSE),
        Template("Apache-2.0", _APACHE_NOTICE),
        Template("MPL-2.0", _MOZILLA_NOTICE),
        Template("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
        *map(Template._make, _LICENSE_HEADERS.items()),
    ]
    names = {
        spdx: [f"the {name}" for name in aliases] for spdx, aliases in _NAMES.items()
    }
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            spdx = f"{family}-{float(version)}"
            templates.append(Template(spdx, _GNU_NOTICE % (name, version)))
            names[spdx] = [
                f"the {{{name}}}, version {{{version}}}",
                f"the {{{family}v{version}}}",
            ]
    for abbreviation, terms in _CREATIVE_COMMONS_TERMS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            full_name = f"a {{Creative Commons {terms} {version}}}"
            names[f"CC-{abbreviation}-{version}"] = [
                f"{{CC {abbreviation} {version}}}",
                full_name,
            ]
    for spdx, aliases in names.items():
        templates.append(Template(spdx, f"{{SPDX-License-Identifier: {spdx}}}"))
        templates += [
            Template(spdx, f"{prefix} {name}")
            for name in aliases
            for prefix in _STATEMENT_PREFIXES
        ]
    return templates


def read_templates(folder: str) -> list[Template]:
    """Load one template per `<license>.txt` file in a local folder, such as the SPDX license list.

    Braces in these files are treated as punctuation, so the templates have no required phrases.
    """
    return [
        Template(
            path.stem, re.sub("[{}]", " ", path.read_text("utf-8", errors="replace"))
        )
        for path in sorted(Path(folder).iterdir())
        if path.suffix == ".txt"
    ]
