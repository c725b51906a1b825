"""Names, notices and texts by which common licenses are recognized.

A wording is ``(license, wording, marks)``. The marks are the phrases of the wording
that tell its license and version from others. Licenses go by their SPDX names; a
notice without a version has the name of the family, such as ``GPL``.
"""

from __future__ import annotations

from importlib.resources import files

Wording = tuple[str, str, list[str]]

# Phrases that tell each text in the folder license_texts from others; one of them is enough,
# so that a text with a changed title or paragraph is still found.
TEXT_MARKS = {
    "Apache-2.0": ["Version 2.0, January 2004", "Grant of Patent License", "Submission of Contributions. Unless"],
    "Artistic-1.0-Perl": ["The Artistic License", "some semblance of artistic"],
    "BSD-2-Clause": ["Redistributions in binary form", "Redistributions of source code"],
    "BSD-3-Clause": ["Neither the name", "endorse or promote"],
    "BSD-4-Clause": ["All advertising materials", "display the following acknowledgement"],
    "CC0-1.0": ["CC0 1.0 Universal", "Affirmer's Copyright and Related Rights"],
    "GFDL-1.2": ["Version 1.2, November 2002", "GNU Free Documentation License"],
    "GFDL-1.3": ["Version 1.3, 3 November 2008", "Massive Multiauthor Collaboration"],
    "GPL-1.0": ["Version 1, February 1989", "GNU General Public License"],
    "GPL-2.0": ["Version 2, June 1991", "GNU General Public License"],
    "GPL-3.0": ["with the GNU Affero", "Version 3, 29 June 2007", "designed to deny users access", "concerning interaction through a network",
                "use the GNU General Public License for most"],
    "LGPL-2.0": ["Version 2, June 1991", "GNU Library General Public License"],
    "LGPL-2.1": ["Version 2.1, February 1999", "GNU Lesser General Public License"],
    "LGPL-3.0": ["Version 3, 29 June 2007", "Incorporating Material from Library"],
    "MIT": ["subject to the following conditions", "substantial portions of the Software"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "Initial Developer hereby grants"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Incompatible With Secondary Licenses"],
}

NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", ["Apache License, Version 2.0"]),
    ("Apache-2.0", "you may not use this file except in compliance with the License", ["in compliance with the License"]),
    ("MIT", "Released under the MIT License", ["the MIT License"]),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
     ["to any person obtaining"]),
    ("MIT-0", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED \"AS IS\"", ["to do so. THE SOFTWARE"]),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted",
     ["in source and binary forms"]),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies",
     ["this permission notice appear in all copies"]),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted. THE SOFTWARE IS PROVIDED \"AS IS\"", ["hereby granted. THE SOFTWARE"]),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
     "alter it and redistribute it freely, subject to the following restrictions", ["alter it and redistribute it freely"]),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
     "and accompanying documentation covered by this license", ["any person or organization obtaining"]),
    ("Unlicense", "This is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["Public License, v. 2.0"]),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", ["Public License Version 1.1"]),
    ("AGPL-3.0", "Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of "
     "this License, if you modify the Program, your modified version must prominently offer all users interacting with it "
     "remotely through a computer network", ["Remote Network Interaction"]),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3", ["GNU General Public License, version 3"]),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", ["CC BY-NC 4.0"]),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     ["Creative Commons Attribution-ShareAlike 4.0"]),
    ("proprietary", "All rights reserved", ["All rights reserved"]),
]

# Short names that stand for a license wherever they occur.
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "MIT": ["the MIT License", "under MIT License"],
    "ISC": ["the ISC License", "under ISC License"],
    "BSD": ["the BSD License", "under BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD"],
    "BSL-1.0": ["Boost Software License"],
    "CC0-1.0": ["CC0 1.0", "publicdomain/zero/1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License - v 1.0",
                "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License - v 2.0",
                "Eclipse Public License, Version 2.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "Mozilla Public License, v. 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0"],
}
GNU = [
    ("GPL", "GNU General Public License", ["1", "2", "3"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
    ("GFDL", "GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
]
CREATIVE_COMMONS = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
ELEMENTS = [{"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"},
            {"BY": "Attribution", "SA": "Share Alike", "NC": "Non-Commercial", "ND": "No Derivatives"},
            {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivs"}]


def _gnu() -> list[Wording]:
    out = []
    for short, name, versions in GNU:
        out += [(short, name, [name]), (short, f"under the {short} license", [f"under the {short} license"])]
        for v in versions:
            spdx = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            phrases = [f"{name} version {v}", f"{name} v{v}", f"{name} {v}", f"{name} ({short}) version {v}", f"{name} ({short}) v{v}",
                       f"version {v} of the {name}", f"GNU {short} version {v}", f"GNU {short} v{v}", f"under the {short}v{v}",
                       f"under the {short} v{v}", f"under the {short} version {v}"]
            out += [(spdx, p, [p]) for p in phrases]
            out += [(spdx, f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} "
                     f"as published by the Free Software Foundation, {version}", [name, mark])
                    for version, mark in [(f"either version {v} of the License, or (at your option) any later version",
                                           f"version {v} of the License"), (f"version {v}", f"Foundation, version {v}")]]
            out.append((spdx, f"SPDX-License-Identifier: {spdx}", [f"License-Identifier: {spdx}"]))
    return out


def _creative_commons() -> list[Wording]:
    out = []
    for kind in CREATIVE_COMMONS:
        names = {"-".join(words[e] for e in kind.split("-")) for words in ELEMENTS}
        for v in ["1.0", "2.0", "2.5", "3.0", "4.0"]:
            phrases = [f"CC {kind} {v}", f"licenses/{kind}/{v}", *(f"Creative Commons {n}{word} {v}" for n in sorted(names)
                                                                  for word in ["", " License"])]
            out += [(f"CC-{kind}-{v}", p, [p]) for p in phrases]
    return out


def common_wordings() -> list[Wording]:
    """Names, notices and full texts of the common licenses."""
    folder = files("llm") / "license_texts"
    texts = [(name, (folder / f"{name}.txt").read_text("utf-8"), [mark])
             for name, marks in TEXT_MARKS.items() for mark in marks]
    names = [(name, phrase, [phrase]) for name, phrases in NAMES.items() for phrase in phrases]
    tags = [(name, f"SPDX-License-Identifier: {name}", [f"License-Identifier: {name}"])
            for name in sorted({*NAMES, *TEXT_MARKS, *(n for n, _, _ in NOTICES)} - {"BSD", "proprietary"})
            if "GPL" not in name and "GFDL" not in name and not name.startswith("CC-")]
    return NOTICES + names + tags + _gnu() + _creative_commons() + texts
