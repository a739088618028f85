"""Common licences: their full texts, file headers and the wordings by which they are named.

Names follow SPDX. A family's bare name, such as ``GPL``, stands for a mention without a version,
in a text that names no version of it elsewhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from importlib.resources import files

_FULL = ("Apache-2.0", "CC0-1.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0")

_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
    " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless"
    " required by applicable law or agreed to in writing, software distributed under the License is distributed on"
    ' an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License'
    " for the specific language governing permissions and limitations under the License."
)
_MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
    " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including without'
    " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
    " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
    " conditions: The above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the Software."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution. "
)
_BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement: This product includes software developed by the copyright holder. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission. "
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,'
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
    " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,"
    " INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF"
    " SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY"
    " THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING"
    " IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# The AGPL is the GPL with these two passages of its own and another name.
_AGPL_PREAMBLE = """
The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically
designed to ensure cooperation with the community in the case of network server software. The licenses for most
software and other practical works are designed to take away your freedom to share and change the works. By contrast,
our General Public Licenses are intended to guarantee your freedom to share and change all versions of a program--to
make sure it remains free software for all its users. When we speak of free software, we are referring to freedom, not
price. Our General Public Licenses are designed to make sure that you have the freedom to distribute copies of free
software (and charge for them if you wish), that you receive source code or can get it if you want it, that you can
change the software or use pieces of it in new free programs, and that you know you can do these things. Developers
that use our General Public Licenses protect your rights with two steps: (1) assert copyright on the software, and (2)
offer you this License which gives you legal permission to copy, distribute and/or modify the software. A secondary
benefit of defending all users' freedom is that improvements made in alternate versions of the program, if they receive
widespread use, become available for other developers to incorporate.
"""
_AGPL_NETWORK = """
13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this
License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely
through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding
Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software.
"""

_GNU = {
    "GPL": ("General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.0", "2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
}
_LATER = ("or later", "or newer", "or any later version", "or at your option any later version")
_CREATIVE_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution Share Alike"),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC": ("Attribution-NonCommercial", "Attribution Non-Commercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution Non-Commercial Share Alike"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
}


def _versioned(names: Iterable[str], version: str) -> Iterator[str]:
    """The usual ways to write a version after a name, or before it."""
    for name in names:
        for number in {version, version.removesuffix(".0")}:
            for between in (" ", "-", " v", "-v", " v ", " version ", " ver "):
                yield f"{name}{between}{number}"
            yield f"version {number} of the {name}"


def _gnu_header(work: str, name: str, version: str, later: bool) -> str:
    terms = f"either version {version} of the License, or (at your option) any later version" if later else (
        f"version {version} of the License"
    )
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as"
        f" published by the Free Software Foundation, {terms}. This {work} is distributed in the hope that it will be"
        " useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A"
        f" PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of the GNU {name}"
        f" along with this {work}."
    )


def _gnu(found: defaultdict[str, list[str]]) -> None:
    for short, (name, versions) in _GNU.items():
        names = [f"GNU {name}", f"GNU {name} ({short})", f"GNU {short}", short]
        if short == "LGPL":
            names += ["GNU Library General Public License", "GNU Lesser GPL"]
        if short == "AGPL":
            names += ["GNU Affero GPL", "Affero General Public License"]
        found[short] += names
        published = f"GNU {name} as published by the Free Software Foundation"
        for version in versions:
            number = version.removesuffix(".0")
            wordings = [*_versioned([*names, published, f"{published} either"], version), f"{short}v{number}", f"{short}{number}"]
            found[f"{short}-{version}"] += wordings
            found[f"{short}-{version}-only"] += [f"{short}-{version}-only", *(f"{w} only" for w in wordings)]
            found[f"{short}-{version}-or-later"] += [f"{short}-{version}-or-later", *(f"{w}+" for w in wordings)]
            found[f"{short}-{version}-or-later"] += [
                f"{w}{of} {later}" for w in wordings for of in ("", " of the License") for later in _LATER
            ]
            for work in ("program", "library"):
                found[f"{short}-{version}-only"].append(_gnu_header(work, name, number, later=False))
                found[f"{short}-{version}-or-later"].append(_gnu_header(work, name, number, later=True))


def _creative_commons(found: defaultdict[str, list[str]]) -> None:
    for code, titles in _CREATIVE_COMMONS.items():
        names = [f"CC {code}", f"CC-{code}", f"CC {code.replace('-', ' ')}"]
        names += [f"Creative Commons {end}" for t in titles for end in (t, f"{t} License", f"{t} International License")]
        found[f"CC-{code}"] += names
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{code}-{version}"] += [
                *_versioned(names, version),
                *(f"{t} {version} {area}" for t in titles for area in ("International", "Unported", "Generic")),
                *_addresses(f"creativecommons.org/licenses/{code.lower()}/{version}"),
            ]


def _addresses(page: str) -> list[str]:
    return [f"{start}{page}{end}" for start in ("", "http://", "https://", "https://www.") for end in ("", "/legalcode", "/deed.en")]


def _agpl(gpl: str) -> str:
    before, _, rest = gpl.partition("The GNU General Public License is a free")
    _, _, terms = rest.partition("The precise terms and conditions")
    first, _, rest = terms.partition("13. Use with the GNU Affero General Public License.")
    _, _, last = rest.partition("14. Revised Versions")
    parts = [before, _AGPL_PREAMBLE, "The precise terms and conditions", first]
    renamed = [p.replace("GNU General Public License", "GNU Affero General Public License") for p in (*parts, last)]
    return "".join([*renamed[:-1], _AGPL_NETWORK, "14. Revised Versions", renamed[-1]])


def _licenses() -> dict[str, list[str]]:
    found: defaultdict[str, list[str]] = defaultdict(list)
    for name in _FULL:
        found[name].append(files(__package__).joinpath("license_files", f"{name}.txt").read_text("utf-8"))
    found["AGPL-3.0"].append(_agpl(found["GPL-3.0"][0]))
    _gnu(found)
    _creative_commons(found)

    apache = ["Apache License", "Apache Software License", "Apache Public License"]
    found["Apache"] += apache
    found["Apache-2.0"] += [_APACHE_HEADER, *_versioned(apache, "2.0"), "Apache-2.0", "Apache 2.0 License", "Apache 2 License"]
    found["Apache-2.0"] += ["under Apache 2.0", *_addresses("www.apache.org/licenses/LICENSE-2.0")]
    mozilla = ["Mozilla Public License", "Mozilla Public License (MPL)", "MPL"]
    found["MPL"] += mozilla[:2]
    found["MPL-1.1"] += _versioned(mozilla, "1.1")
    found["MPL-2.0"] += [_MPL_HEADER, *_versioned(mozilla, "2.0"), "MPLv2", "MPL2"]
    found["MIT"] += [_MIT, "MIT License", "MIT/X11 License", "Expat License", "MIT licensed", "MIT-licensed"]
    found["MIT"] += ["License: MIT", "SPDX-License-Identifier: MIT", "under MIT"]
    found["ISC"] += [_ISC, "ISC License", "License: ISC", "SPDX-License-Identifier: ISC"]
    found["CC0-1.0"] += ["CC0 1.0", "CC0-1.0", "CC0 License", "under CC0", "Creative Commons Zero", "Creative Commons CC0"]
    found["CC0-1.0"] += _addresses("creativecommons.org/publicdomain/zero/1.0")

    found["BSD"] += ["BSD License", "BSD-style license", "BSD licensed", "BSD-licensed"]
    found["BSD-2-Clause"] += [_BSD_START + _BSD_END, "Simplified BSD License", "FreeBSD License"]
    found["BSD-3-Clause"] += [_BSD_START + "3. " + _BSD_NAMES + _BSD_END]
    found["BSD-3-Clause"] += [f"{kind} BSD License" for kind in ("New", "Modified", "Revised")]
    found["BSD-4-Clause"] += [_BSD_START + _BSD_ADVERTISING + "4. " + _BSD_NAMES + _BSD_END, "Original BSD License"]
    for number, word in ((2, "two"), (3, "three"), (4, "four")):
        for n in (number, word):
            names = [f"BSD-{n}-Clause", f"BSD {n}-Clause", f"BSD {n} Clause", f"{n}-Clause BSD", f"{n} Clause BSD"]
            found[f"BSD-{number}-Clause"] += [*names, *(f"{name} License" for name in names)]
    return dict(found)


LICENSES = _licenses()
