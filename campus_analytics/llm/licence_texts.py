"""Wordings of common licences, and the phrases that each of them must hold.

Case, punctuation and line breaks don't matter. Licences that are known by name
and version are made by rule from their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """A licence text or notice: its name, the family it belongs to, its words, and the phrases it can't do without."""

    name: str
    label: str
    wording: str
    key_phrases: tuple[str, ...]


_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
_BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_KEY = "Redistribution and use in source and binary forms"

FULL_TEXTS = (
    Template("MIT", "mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _AS_IS, ("Permission is hereby granted, free of charge",)),
    Template("BSL-1.0", "bsl", """
Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
and transmit the Software, and to prepare derivative works of the Software.
""" + _AS_IS, ("Permission is hereby granted, free of charge", "any person or organization obtaining a copy of the software")),
    Template("BSD-2-Clause", "bsd", _BSD_2, (_BSD_KEY,)),
    Template("BSD-3-Clause", "bsd", _BSD_2 + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
""", (_BSD_KEY, "to endorse or promote products derived from this software")),
    Template("0BSD", "0bsd", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
""", ("distribute this software for any purpose with or without fee is hereby granted",)),
    Template("ISC", "isc", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
""", ("distribute this software for any purpose with or without fee is hereby granted",
      "this permission notice appear in all copies")),
    Template("Zlib", "zlib", """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. 2. Altered source versions must be plainly marked as such. 3. This notice may not be removed or altered from
any source distribution.
""", ("alter it and redistribute it freely", "the origin of this software must not be misrepresented")),
    Template("Unlicense", "unlicense", """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
""", ("free and unencumbered software released into the public domain",)),
    Template("Apache-2.0", "apache", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
""", ("Apache License, Version 2.0", "you may not use this file except in compliance with the License")),
    Template("MPL-2.0", "mpl", """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
""", ("subject to the terms of the Mozilla Public License, v. 2.0",)),
)

# Name, identifier, family, versions.
NAMED = (
    ("GNU General Public License", "GPL", "gpl", ("1.0", "2.0", "3.0")),
    ("GNU Lesser General Public License", "LGPL", "lgpl", ("2.1", "3.0")),
    ("GNU Affero General Public License", "AGPL", "agpl", ("3.0",)),
    ("Apache License", "Apache", "apache", ("1.1", "2.0")),
    ("Mozilla Public License", "MPL", "mpl", ("1.1", "2.0")),
    ("Eclipse Public License", "EPL", "epl", ("1.0", "2.0")),
    ("Boost Software License", "BSL", "bsl", ("1.0",)),
    ("Artistic License", "Artistic", "artistic", ("1.0", "2.0")),
    ("MIT License", "MIT", "mit", ()),
    ("ISC License", "ISC", "isc", ()),
    ("zlib License", "Zlib", "zlib", ()),
    ("BSD License", "BSD", "bsd", ()),
)
# Identifiers that only stand in tags, with their families.
TAGGED = {"BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "0BSD": "0bsd", "Unlicense": "unlicense", "CC0-1.0": "cc0"}

CREATIVE_COMMONS_TERMS = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
CREATIVE_COMMONS_LICENCES = ("BY", "BY-NC", "BY-ND", "BY-SA", "BY-NC-ND", "BY-NC-SA")
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _tags(name: str, label: str) -> Iterator[Template]:
    """An identifier in the tag of a source file, or anywhere if it has several words."""
    yield _phrase(name, label, f"SPDX-License-Identifier: {name}")
    if "-" in name:
        yield _phrase(name, label, name)


def _phrase(name: str, label: str, phrase: str) -> Template:
    return Template(name, label, phrase, (phrase,))


def _named_licences() -> Iterator[Template]:
    for full_name, short, label, versions in NAMED:
        yield _phrase(short, label, full_name)
        if not versions:
            yield from _tags(short, label)
        for version in versions:
            name = f"{short}-{version}"
            yield from _tags(name, label)
            for number in {version, version.removesuffix(".0")}:
                yield from (_phrase(name, label, f"{full_name} {v}{number}") for v in ("", "v", "v. ", "version "))
                if label.endswith("gpl"):
                    published = f"{full_name} as published by the Free Software Foundation"
                    notice = f"you can redistribute it and/or modify it under the terms of the {published}, version {number} of the License"
                    yield Template(name, label, notice, (published, f"version {number} of the License"))


def _creative_commons() -> Iterator[Template]:
    for code in CREATIVE_COMMONS_LICENCES:
        terms = "-".join(["Attribution", *(CREATIVE_COMMONS_TERMS[term] for term in code.split("-")[1:])])
        name, label = f"CC-{code}", f"cc-{code.lower()}"
        yield _phrase(name, label, f"Creative Commons {terms}")
        yield _phrase(name, label, f"CC {code}" if "-" in code else f"CC {code} license")
        for version in CREATIVE_COMMONS_VERSIONS:
            for form in (f"CC {code}", f"Creative Commons {terms}", f"creativecommons.org/licenses/{code}/"):
                yield _phrase(f"{name}-{version}", label, f"{form} {version}")


TEMPLATES = (
    *FULL_TEXTS,
    *_named_licences(),
    *_creative_commons(),
    *(template for name, label in TAGGED.items() for template in _tags(name, label)),
)
