"""URL rules and licence scans, on rows made up for the test."""

import re
import textwrap

from contrail.llm import licences, url_rules

PREFIXES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
            ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _brute(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in PREFIXES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


URLS = [None, "", "example.org/es/1", "http://example.org", "http://example.org/", "HTTP://WWW.Example.ORG/es/1", "http://a.example.org/ES/1",
        "http://example.org/en/12?x=http://b.com/de/", "http://example.org/en/2", "http://badexample.org/es/", "http://x.com/fr/1", "http://x.com/de/#a",
        "http://x.com/frx", "x://org/", "://com/de/", "http://casino.com/fr/", "http://my-casino.net/1", "http://casinos.net/1", "http://x.net/free-bets",
        "http://x.net/free/2/bets", "http://x.net/a\n/casino", "http://x.net/" + "a/" * 20000, "http://x.com/de/" + "é" * 100]


def test_prefix_rules_equal_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 3)], "page_id long, url string, verdict string")
    rules = [*(url_rules.prefix_rule(*p) for p in PREFIXES), *url_rules.UNWANTED]
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(URLS) * 3
    names = {h + p for h, p, _ in PREFIXES}
    for r in got:
        host, path, rule, verdict = _brute(r.url)
        assert (r.host, r.path) == (host, path)
        if rule:
            assert (r.rule, r.verdict) == (rule, verdict), r.url
        else:
            assert r.rule not in names
    verdicts = {r.url: r.verdict for r in got}
    assert verdicts["http://my-casino.net/1"] == verdicts["http://x.net/free-bets"] == verdicts["http://x.net/a\n/casino"] == "block"
    assert verdicts["http://casinos.net/1"] == verdicts["http://x.net/free/2/bets"] == verdicts[None] == "allow"
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_every_known_sentence_has_a_sign():
    assert all(re.search(licences.SIGN, s) for group in licences.SENTENCES.values() for s in group)


def test_licences(spark):
    mit = " ".join(licences.SENTENCES["mit-grant"] + licences.SENTENCES["mit-condition"])
    bsd = [licences.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = {
        "Some prose.\nReleased under the MIT License.\nMore prose.": ["MIT"],
        "He said it was not released under the MIT License at all.": [],
        mit: ["MIT"], "Contact\n\n" + textwrap.fill(mit, 72): ["MIT"], mit.upper().replace(" ", "  "): ["MIT"], licences.SENTENCES["mit-condition"][0]: [],
        "\n".join(bsd): ["BSD-3-Clause"], "\n* ".join(bsd[:3]): ["BSD-2-Clause"], "\n".join(reversed(bsd)): [],
        "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "CC-BY-NC-4.0"],
        "": [], "word " * 50_000 + "end.\nLicensed under CC BY 4.0.": ["CC-BY-4.0"],
    }
    rows = [(t, "clash") for t in texts] + [(None, "clash")]
    got = licences.find_licences(spark.createDataFrame(rows, "text string, licences string")).collect()
    assert {r.text: sorted(r.licences) for r in got} == texts | {None: []}
    assert licences.find_licences(spark.createDataFrame(rows, "text string, x string").limit(0)).count() == 0


APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
GPL_3_NOTICE = """\
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""


def _found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [sorted(r.licences) for r in licences.find_licences(rows).orderBy("doc_id").collect()]


def test_wrapped_headers_plain_and_in_comments(spark):
    for header, name in ((APACHE_HEADER, "Apache-2.0"), (GPL_3_NOTICE, "GPL-3.0")):
        in_comments = [textwrap.indent(header, mark, lambda line: True) for mark in ("# ", " * ", "// ")]
        texts = [header, *in_comments, f"/*\n{in_comments[1]} */\nint main() {{}}", header.replace("\n", "\r\n"), textwrap.fill(header, 50)]
        assert _found(spark, texts) == [[name]] * len(texts)


def test_all_licences_of_a_text_are_found(spark):
    mit = textwrap.fill(" ".join(licences.SENTENCES["mit-grant"] + licences.SENTENCES["mit-condition"]), 72)
    bsd = [licences.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    two, three = "\n".join(bsd[:3]), "\n".join(bsd)
    texts = {
        f"SPDX-License-Identifier: Apache-2.0\n\n{mit}": ["Apache-2.0", "MIT"],
        f"SPDX-License-Identifier: Apache-2.0\nLicensed under CC BY 4.0.\n\n{mit}": ["Apache-2.0", "CC-BY-4.0", "MIT"],
        f"{two}\n\n{three}": ["BSD-2-Clause", "BSD-3-Clause"], f"{three}\n\n{two}": ["BSD-2-Clause", "BSD-3-Clause"],
        f"{three}\n\n{three}": ["BSD-3-Clause"], f"{two}\n\n{mit}\n\n{two}": ["BSD-2-Clause", "MIT"],
        f"{two}\n" * 3000: ["BSD-2-Clause"],
    }
    assert _found(spark, texts) == list(texts.values())


def test_other_common_licences(spark):
    gpl_2 = GPL_3_NOTICE.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")
    texts = {
        gpl_2: ["GPL-2.0"], gpl_2.replace("General", "Lesser General", 1).replace("program", "library").replace("version 2", "version 2.1"): ["LGPL-2.1"],
        GPL_3_NOTICE.replace("General", "Affero General", 1): ["AGPL-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed": ["MPL-2.0"],
        textwrap.fill(licences.SENTENCES["isc-grant"][0], 72): ["ISC"], "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Released under CC0 1.0.": ["CC0-1.0"], "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "# SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note": ["GPL-2.0"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND LGPL-2.1-or-later": ["Apache-2.0", "LGPL-2.1", "MIT"],
        "Licensed under the GNU General Public License v2.0 or later.": ["GPL-2.0"],
    }
    assert _found(spark, texts) == list(texts.values())


def test_bsd_licence_of_any_holder_and_notices_that_go_on(spark):
    bsd = "\n".join(licences.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"))
    # Company and project names are made up for the test.
    holders = ["Example Inc.", "the University", "Example, Ltd. and Sons", "the copyright holders"]
    named = [textwrap.fill(bsd.replace("the copyright holder nor", f"{h} nor"), width) for h in holders for width in (60, 75)]
    assert _found(spark, named) == [["BSD-3-Clause"]] * len(named)
    assert _found(spark, [
        "This project is licensed under the MIT License - see the LICENSE file for details.", "License: MIT", "## License\n\nApache-2.0\n",
        "Licensed under the GPL v2 or later, see COPYING", "License: MITRE", "Driving license: Apache-2.0 helicopters",
        "SPDX-License-Identifier: MIT-0"]) == [["MIT"], ["MIT"], ["Apache-2.0"], ["GPL-2.0"], [], [], []]
