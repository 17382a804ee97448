"""Sentences of public licences and of the notices that refer to them, and the rules that tell licences by them."""

from __future__ import annotations

# Names by which notices call a licence, and its SPDX identifiers.
NAMES = {
    "MIT": (("the MIT License",), ("MIT",)),
    "Apache-2.0": (("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"), ("Apache-2.0",)),
    "BSD-3-Clause": (("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"), ("BSD-3-Clause",)),
    "BSD-2-Clause": (("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"), ("BSD-2-Clause",)),
    "MPL-2.0": (("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"), ("MPL-2.0",)),
    "ISC": (("the ISC License",), ("ISC",)),
    "0BSD": (("the BSD Zero Clause License", "the Zero-Clause BSD License"), ("0BSD",)),
    "Unlicense": (("the Unlicense",), ("Unlicense",)),
    "Zlib": (("the zlib License",), ("Zlib",)),
    "BSL-1.0": (("the Boost Software License, Version 1.0", "the Boost Software License 1.0"), ("BSL-1.0",)),
    "CC0-1.0": (("CC0 1.0", "CC0 1.0 Universal", "the Creative Commons CC0 1.0 Universal License"), ("CC0-1.0",)),
} | {
    f"EPL-{v}": (tuple(f"the Eclipse Public License{v_}" for v_ in (f", version {v}", f" {v}", f" v{v}")), (f"EPL-{v}",)) for v in ("1.0", "2.0")
}
GNU = {
    "GPL-3.0": ("General Public License", "3"), "GPL-2.0": ("General Public License", "2"),
    "LGPL-3.0": ("Lesser General Public License", "3"), "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
for _name, (_title, _v) in GNU.items():
    _versions = dict.fromkeys((_v, _name.split("-")[1]))
    _called = [f"the GNU {_title}{x}{v}" for v in _versions for x in (", version ", " version ", " v", " ")] + [
        f"the {_name.split('-')[0]}{x}{v}" for v in _versions for x in ("v", " v", " ", "-")]
    NAMES[_name] = ((*_called, *(f"{c} or later" for c in _called)), (_name, f"{_name}-only", f"{_name}-or-later"))
for _code, _terms in (("BY-NC", "Attribution-NonCommercial"), ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _v, _scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        NAMES[f"CC-{_code}-{_v}"] = ((f"CC {_code} {_v}", f"CC-{_code}-{_v}", *(f"{a} Creative Commons {_terms} {_v} {x}License"
                                      for a in ("a", "the") for x in ("", f"{_scope} "))), (f"CC-{_code}-{_v}",))
# Sentences that end in this may go on, as in "... the MIT License - see the LICENSE file for details".
GOES_ON = "…"
NOTICES = ("Licensed under {}…", "Released under {}…", "Distributed under {}…", "This work is licensed under {}…", "This project is licensed under {}…",
           "This software is licensed under {}…", "This software is released under {}…")


def _notice_id(name: str) -> str:
    return name.lower().removesuffix(".0").replace(".", "-") + "-notice"


def _gnu_grants(title: str, version: str) -> tuple[str, ...]:
    start = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU " + title
    ends = (f" as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            f" as published by the Free Software Foundation, version {version} of the License.",
            f" as published by the Free Software Foundation, version {version}.",
            f" version {version} as published by the Free Software Foundation.")
    return tuple(start.format(what) + end for what in GNU_WORKS for end in ends)


GNU_WORKS = ("program", "library", "software", "file", "package")

# Known sentences by identifier.
SENTENCES = {
    "mit-grant": ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
                  'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
                  'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and '
                  'to permit persons to whom the Software is furnished to do so, subject to the following conditions:',),
    "mit-condition": ("The above copyright notice and this permission notice shall be included in all copies or substantial "
                      "portions of the Software.",),
    "apache-2-grant": ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                       'compliance with the License.',),
    # No full stop follows the address, so in rewrapped text the next sentence runs on from it.
    "apache-2-copy": tuple(f"You may obtain a copy of the License at {scheme}://www.apache.org/licenses/LICENSE-2.0{rest}"
                           for scheme in ("http", "https") for rest in ("", (
                               ' Unless required by applicable law or agreed to in writing, software distributed under the License is '
                               'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'))),
    "bsd-grant": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                  "following conditions are met:",),
    "bsd-source": ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                   "disclaimer.",),
    "bsd-binary": ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                   "following disclaimer in the documentation and/or other materials provided with the distribution.",),
    "bsd-names": ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                  "products derived from this software without specific prior written permission.",),
    "gpl-warranty": tuple(
        f"This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE." for what in GNU_WORKS),
    "mpl-2-grant": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "isc-grant": tuple(f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby "
                       "granted, provided that the above copyright notice and this permission notice appear in all copies."
                       for both in ("and/or", "and")),
    "0bsd-grant": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",),
    "unlicense-grant": ("This is free and unencumbered software released into the public domain.",),
    "zlib-grant": ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
                   "it and redistribute it freely, subject to the following restrictions:",),
    "bsl-1-grant": ('Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and '
                    'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, '
                    'and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the '
                    'Software is furnished to do so, all subject to the following:',),
    "cc0-1-grant": tuple(f"To the extent possible under law, the {who} dedicated all copyright and related and neighboring rights to this "
                         "software to the public domain worldwide." for who in ("author(s) have", "author has", "authors have")),
} | {
    "gpl-grant" if name == "GPL-3.0" else _notice_id(name).replace("notice", "grant"): _gnu_grants(*GNU[name]) for name in GNU
} | {
    _notice_id(name): (*(n.format(c) for c in called for n in NOTICES), *(f"SPDX-License-Identifier: {x}" for x in spdx),
                       *(f"License: {x}" for x in (*spdx, *(c.removeprefix("the ") for c in called))))
    for name, (called, spdx) in NAMES.items()
}
# Licences by the sentences that must follow each other, whatever known sentences stand between them.
RULES = (
    *((name, (_notice_id(name),)) for name in NAMES),
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("apache-2-grant", "apache-2-copy")),
    ("GPL-3.0", ("gpl-grant", "gpl-warranty")),
    *((name, (_notice_id(name).replace("notice", "grant"), "gpl-warranty")) for name in GNU if name != "GPL-3.0"),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MPL-2.0", ("mpl-2-grant",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("bsl-1-grant",)),
    ("CC0-1.0", ("cc0-1-grant",)),
)
