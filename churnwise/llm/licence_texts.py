"""Wordings by which files state common licences, by SPDX identifier: notices, standard headers, titles and short full texts."""

from __future__ import annotations


def _notices(*names: str) -> list[str]:
    return [f"{opening} {name}" for name in names for opening in (
        "Licensed under", "Released under", "This work is licensed under", "This project is licensed under")]


def _gnu(title: str, version: str, date: str) -> list[str]:
    """Notice, title and standard header of a licence of the GNU family, for one version or for later ones too."""
    terms = f"under the terms of the {title} as published by the Free Software Foundation"
    return [
        *_notices(f"the {title}, version {version}", f"the {title} v{version}"),
        f"{title} Version {version}, {date}",
        f"This program is free software: you can redistribute it and/or modify it {terms}, either version {version} of the License, "
        "or (at your option) any later version.",
        f"This program is free software; you can redistribute it and/or modify it {terms}; version {version} of the License.",
    ]


_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
    "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.")
_NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission.")
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
    "the following conditions:")
_MIT_REST = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
    "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
    "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")

TEMPLATES = {
    "MIT": [*_notices("the MIT License"), "The MIT License (MIT)", "MIT License", _MIT_GRANT, f"{_MIT_GRANT} {_MIT_REST}"],
    "ISC": [*_notices("the ISC License"),
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies."],
    "BSD-2-Clause": [*_notices("the BSD 2-Clause License", "the Simplified BSD License"), f"{_BSD} {_AS_IS}"],
    "BSD-3-Clause": [*_notices("the BSD 3-Clause License", "the New BSD License"), f"{_BSD} {_NO_ENDORSEMENT} {_AS_IS}"],
    "Apache-2.0": [*_notices("the Apache License, Version 2.0"), "Apache License Version 2.0, January 2004",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
                   "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MPL-2.0": [*_notices("the Mozilla Public License, version 2.0"), "Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                "with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "MPL-1.1": [*_notices("the Mozilla Public License, version 1.1"), "Mozilla Public License Version 1.1"],
    "GPL-1.0": _gnu("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": _gnu("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": _gnu("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3", "19 November 2007"),
    "CC-BY-4.0": _notices("CC BY 4.0", "the Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": _notices("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": _notices("CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ["Released into the public domain under the CC0 1.0 License", "CC0 1.0 Universal",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
