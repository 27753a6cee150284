"""Text templates for common public licenses and their notices."""

from importlib.resources import files

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The
software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the software or the use or other dealings in the software."""
_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. The software is provided "as is" and the author disclaims all
warranties with regard to this software including all implied warranties of merchantability and
fitness. In no event shall the author be liable for any special, direct, indirect, or consequential
damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action
of contract, negligence or other tortious action, arising out of or in connection with the use or
performance of this software."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_APACHE_FOUNDATION_HEADER = f"""Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements. See the NOTICE file distributed with this work for additional
information regarding copyright ownership. The ASF licenses this file to You
{_APACHE_HEADER.removeprefix("Licensed")}"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""
_AFFERO_PREAMBLE = """Developers that use our General Public Licenses protect your rights with two
steps: (1) assert copyright on the software, and (2) offer you this License which gives you legal
permission to copy, distribute and/or modify the software. A secondary benefit of defending all
users' freedom is that improvements made in alternate versions of the program, if they receive
widespread use, become available for other developers to incorporate. Many developers of free
software are heartened and encouraged by the resulting cooperation. However, in the case of software
used on network servers, this result may fail to come about. The GNU General Public License permits
making a modified version and letting the public access it on a server without ever releasing its
source code to the public. The GNU Affero General Public License is designed specifically to ensure
that, in such cases, the modified source code becomes available to the community. It requires the
operator of a network server to provide the source code of the modified version running there to the
users of that server. Therefore, public use of a modified version, on a publicly accessible server,
gives the public access to the source code of the modified version. An older license, called the
Affero General Public License and published by Affero, was designed to accomplish similar goals.
This is a different license, not a version of the Affero GPL, but Affero has released a new version
of the Affero GPL which permits relicensing under this license."""
_AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network (if
your version supports such interaction) an opportunity to receive the Corresponding Source of your
version by providing access to the Corresponding Source from a network server at no charge, through
some standard or customary means of facilitating copying of software. This Corresponding Source
shall include the Corresponding Source for any work covered by version 3 of the GNU General Public
License that is incorporated pursuant to the following paragraph. Notwithstanding any other
provision of this License, you have permission to link or combine any covered work with a work
licensed under version 3 of the GNU General Public License into a single combined work, and to
convey the resulting work. The terms of this License will continue to apply to the part which is the
covered work, but the work with which it is combined will remain governed by version 3 of the GNU
General Public License."""

# Headings of the long licenses, keyed by SPDX identifier.
_HEADINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "PSF-2.0": "Python Software Foundation License Version 2",
}
# License names as they appear in notices, keyed by SPDX identifier.
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)


def _build_agpl_text() -> str:
    """Approximate AGPL-3.0 by replacing the name, date, preamble and section 13 of GPL-3.0."""
    text = " ".join(_read_full_text("GPL-3.0").split()).replace(
        "29 June", "19 November"
    )
    text = text.replace("GNU GENERAL", "GNU AFFERO GENERAL")
    text = text.replace("GNU General", "GNU Affero General")
    for start_marker, end_marker, replacement in (
        ("To protect your rights", "The precise terms", _AFFERO_PREAMBLE),
        ("13. Use with", "14. Revised Versions", _AFFERO_SECTION),
    ):
        text = f"{text[: text.index(start_marker)]}{replacement} {text[text.index(end_marker) :]}"
    return text


def _read_full_text(spdx: str) -> str:
    if spdx == "AGPL-3.0":
        return _build_agpl_text()
    return (files("tidytill.llm") / "license_texts" / f"{spdx}.txt").read_text(
        encoding="utf-8"
    )


FULL_TEXTS = {spdx: _read_full_text(spdx) for spdx in _HEADINGS}

# (SPDX identifier, template text) pairs. A license can have multiple templates.
TEMPLATES = (
    ("MIT", MIT_TEXT),
    ("MIT", MIT_TEXT.partition(":")[0]),
    ("ISC", _ISC_TEXT),
    ("ISC", _ISC_TEXT.partition(".")[0]),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", _APACHE_FOUNDATION_HEADER),
    ("MPL-2.0", _MOZILLA_HEADER),
    ("GPL-1.0", _GNU_HEADER.format("General", "1")),
    ("GPL-2.0", _GNU_HEADER.format("General", "2")),
    ("GPL-3.0", _GNU_HEADER.format("General", "3")),
    ("LGPL-2.0", _GNU_HEADER.format("Library General", "2")),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", "3")),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", "3")),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *FULL_TEXTS.items(),
    *_HEADINGS.items(),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES | _HEADINGS),
    *(
        (spdx, f"{prefix} {name}")
        for spdx, names in _NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)
