"""Public licence notices and whole licence texts to look for.

Notices of one family often differ in a word or two, a version or a variant.
Such words are named as deciding ones: without them a text gets at most the
label of the family.
"""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    label: str
    text: str
    #: Phrases of the text that must all be there, each in one piece.
    deciding: tuple[str, ...] = ()


_NO_WARRANTY = (
    " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO"
    " THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"
)

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
    " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
    " Software, and to permit persons to whom the Software is furnished to do so"
)

_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies"
)

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met"
)

#: Whole licence texts.
TEXTS = [
    Notice(
        "mit",
        _MIT_GRANT + ", subject to the following conditions: The above copyright notice and this permission notice shall be"
        " included in all copies or substantial portions of the Software." + _NO_WARRANTY + " AUTHORS OR COPYRIGHT HOLDERS"
        " BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING"
        " FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        ("permission notice shall be included",),
    ),
    Notice(
        "isc",
        _ISC_GRANT + ". THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS"
        " SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE"
        " FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,"
        " DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN"
        " CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
        ("provided that the above copyright notice",),
    ),
    Notice(
        "bsd-3-clause",
        _BSD_GRANT + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and"
        " the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
        " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission.",
        ("neither the name of", "endorse or promote products"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
        " use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any"
        " purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author"
        " or authors of this software dedicate any and all copyright interest in the software to the public domain. We make"
        " this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend"
        " this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this"
        " software under copyright law." + _NO_WARRANTY + " AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,"
        " WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR"
        " THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        ("released into the public domain",),
    ),
    Notice(
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held"
        " liable for any damages arising from the use of this software. Permission is granted to anyone to use this software"
        " for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the"
        " following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote"
        " the original software. If you use this software in a product, an acknowledgment in the product documentation would"
        " be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be"
        " misrepresented as being the original software. 3. This notice may not be removed or altered from any source"
        " distribution.",
        ("must not be misrepresented",),
    ),
]

#: Notices by which files name their licence.
NOTICES = [
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2",)),
    Notice(
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
        ("apache org licenses license 2",),
    ),
    Notice("mit", "under the MIT License", ("the mit license",)),
    Notice("mit", _MIT_GRANT),
    Notice("bsd", _BSD_GRANT),
    Notice("isc", _ISC_GRANT, ("provided that the above copyright notice",)),
    Notice(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
        " Free Software Foundation",
        ("gnu general public license",),
    ),
    Notice("lgpl", "GNU Lesser General Public License", ("lesser general public license",)),
    Notice("mpl", "Mozilla Public License", ("mozilla public license",)),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2 0",)),
    Notice("mpl-1.1", "subject to the Mozilla Public License Version 1.1", ("mozilla public license version 1 1",)),
    Notice("cc0", "has waived all copyright and related or neighboring rights to this work", ("waived all copyright",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("released into the public domain",)),
]


def _versions(label: str, name: str, versions: tuple[str, ...]) -> list[Notice]:
    """The usual ways to name a version of a licence of the Free Software Foundation."""
    notices = []
    for version in versions:
        notices += [
            Notice(f"{label}-{version}.0", f"{name}, version {version}", (f"{name} version {version}",)),
            Notice(f"{label}-{version}.0", f"{name} v{version}", (f"{name} v{version}",)),
            Notice(
                f"{label}-{version}.0",
                f"under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
                (name, f"version {version} of the license"),
            ),
        ]
    return notices


def _creative_commons() -> list[Notice]:
    """Long and short names of the attribution licences; the whole name decides."""
    variants = {
        "by": "Attribution",
        "by-sa": "Attribution-ShareAlike",
        "by-nd": "Attribution-NoDerivatives",
        "by-nc": "Attribution-NonCommercial",
        "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
        "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    }
    notices = []
    for code, name in variants.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            for text in (f"Creative Commons {name} {version}", f"CC {code} {version}"):
                notices.append(Notice(f"cc-{code}", text, (text,)))
    return notices


TEMPLATES = [
    *TEXTS,
    *NOTICES,
    *_versions("gpl", "GNU General Public License", ("2", "3")),
    *_versions("lgpl", "GNU Lesser General Public License", ("3",)),
    *_creative_commons(),
]
