"""Licence texts and the notices that name a licence, in their usual wording."""

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
    " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
    " to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
_MIT_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE'
    " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR"
    " COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR"
    " OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
    " provided that the above copyright notice and this permission notice appear in all copies."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:"
)
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
    " disclaimer in the documentation and/or other materials provided with the distribution."
)


def _gnu_header(work: str, licence: str, version: str) -> str:
    """The notice that the GNU licences ask for at the head of each file."""
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {licence} as published"
        f" by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


#: Pairs of words that name a licence or its version: a text without them is not of that licence.
NAMING_PAIRS = (
    r"^(gnu|lesser|affero|mit|isc|bsd|apache|mozilla|attribution|noncommercial|sharealike|cc|nc|sa) |^library general| \w*\d\w*$"
)

LICENCE_TEXTS = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        _PERMISSION,
        _MIT_WARRANTY,
        f"{_PERMISSION} {_MIT_NOTICE} {_MIT_WARRANTY}",
    ],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"'
        " BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License v2.",
        "GNU General Public License Version 2, June 1991",
        _gnu_header("program", "General Public License", "2"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " version 2 as published by the Free Software Foundation.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v3.",
        "GNU General Public License Version 3, 29 June 2007",
        _gnu_header("program", "General Public License", "3"),
    ],
    "LGPL-2.0": [
        "GNU Library General Public License Version 2, June 1991",
        _gnu_header("library", "Library General Public License", "2"),
        _gnu_header("library", "Lesser General Public License", "2"),
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU Lesser General Public License Version 2.1, February 1999",
        _gnu_header("library", "Lesser General Public License", "2.1"),
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        _gnu_header("library", "Lesser General Public License", "3"),
    ],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License Version 3, 19 November 2007",
        _gnu_header("program", "Affero General Public License", "3"),
    ],
    "BSD": ["Released under the BSD License.", "Licensed under the BSD 3-Clause License.", _BSD, _BSD_CONDITIONS],
    "ISC": ["Released under the ISC License.", _ISC],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
}
