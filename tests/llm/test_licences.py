"""Licence search: rewordings that count as equal, embedded texts and odd rows."""

import re
import textwrap

from loomstat.llm import licences


def find(spark, texts):
    docs = spark.createDataFrame([(n, t, "x") for n, t in texts], "doc_id long, text string, license_id string")
    rows = licences.find_licences(docs, licences.known_licences(spark)).collect()
    return {(r.doc_id, r.scope, r.license_id): r.matches for r in rows}


def test_equal_wordings(spark):
    mit = licences.LICENCE_TEXTS["MIT"]
    reworded = ("Copyright (c) 2020 Someone\nAll rights reserved.\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence")
                .replace(". ", ".\n * "))
    inside = f"Some code.\n\n{mit.replace(', ', ',' + chr(10))}\n\nMore code."
    found = find(spark, [(1, reworded), (2, inside), (3, mit.replace("free of charge", "for a fee")),
                         (4, "x\nReleased under the MIT Licence\nLicensed under the Apache License, Version 2.0.\n"
                             "released under the mit license!"),
                         (5, "This work is licensed under the GNU General Public License, version 3."),
                         (6, "SPDX-License-Identifier: BSD-3-Clause"), (7, "Released under pressure.")])
    assert found == {(1, "document", "MIT"): 1, (1, "paragraph", "MIT"): 1, (2, "paragraph", "MIT"): 1, (4, "line", "MIT"): 2,
                     (4, "line", "Apache-2.0"): 1, (5, "document", "GPL-3.0"): 1,
                     (6, "document", "BSD-3-Clause"): 1}


def test_texts_over_several_paragraphs(spark):
    mit = licences.LICENCE_TEXTS["MIT"].replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    apache = licences.LICENCE_TEXTS["Apache-2.0"].replace("at http", "at\n\n    http").replace("2.0 Unless", "2.0\n\nUnless")
    bsd = re.sub(r"\d\. ", "\n\n* ", licences.LICENCE_TEXTS["BSD-3-Clause"])
    titled = f"MIT License\n\nCopyright (c) 2020 Someone\n\n{mit}\n"
    commented = "\n".join(f"# {line}" for line in textwrap.fill(apache, 60, replace_whitespace=False).split("\n"))
    found = find(spark, [(1, titled), (2, f"# Tool\n\nWhat it does.\n\n{mit}\n\nThanks!\n\n{mit}"), (3, f"{commented}\nimport os\n"),
                         (4, f"Copyright The Authors\n\n{bsd}"), (5, mit.replace("free of charge", "for a fee")), (6, f"So: {mit} Bye.")])
    assert found == {(1, "document", "MIT"): 1, (2, "passage", "MIT"): 2, (3, "passage", "Apache-2.0"): 1,
                     (4, "document", "BSD-3-Clause"): 1, (6, "passage", "MIT"): 1}


def test_owners_of_bsd_licences(spark):
    bsd = licences.LICENCE_TEXTS["BSD-3-Clause"]
    named = (bsd.replace("name of the copyright holder nor", "name of Example Works, Inc. nor")
             .replace("BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "BY EXAMPLE WORKS").replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"))
    named = textwrap.fill(named, 72)
    titled = f"The BSD 3-Clause License\n\nCopyright (c) 2020, Example Works\n\n{named}"
    other = named.replace("Neither", "Unless paid, neither")
    assert find(spark, [(1, titled), (2, f"Intro text.\n\n{named}\n\nMore."), (3, other)]) == {
        (1, "document", "BSD-3-Clause"): 1, (1, "paragraph", "BSD-3-Clause"): 1, (2, "paragraph", "BSD-3-Clause"): 1}


def test_long_licences_in_any_line_width(spark):
    texts = dict(licences._long_texts()[:8])
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} < set(texts)
    names = [(name, width) for name in texts for width in (50, 72, 79, 100)]
    docs = [(n, "Terms\n\n" + "\n\n".join(textwrap.fill(p, width) for p in texts[name].split("\n\n")))
            for n, (name, width) in enumerate(names)]
    assert find(spark, docs) == {(n, "passage", name): 1 for n, (name, _) in enumerate(names)}


def test_every_notice_of_the_sample_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    wanted = {(d.doc_id, n) for d in docs for n, line in enumerate((d.text or "").split("\n"))
              if re.search(r"(licensed|released) under", line, re.I)}
    rows = licences.document_licences_from(spark, sf_dir).collect()
    assert wanted and sum(r.matches for r in rows) == len(wanted)
    assert {r.doc_id for r in rows} == {d for d, _ in wanted}


def test_odd_rows(spark, monkeypatch):
    notice = "Licensed under CC BY-NC 4.0."
    texts = [(1, None), (2, ""), (3, " \n\n \n"), (None, notice), (5, notice), (5, notice), (6, f"{notice}\n" * 30000)]
    want = {(None, "document", "CC-BY-NC-4.0"): 1, (5, "document", "CC-BY-NC-4.0"): 2, (6, "line", "CC-BY-NC-4.0"): 30000}
    assert find(spark, texts) == want
    monkeypatch.setattr(licences, "BROADCAST_DIGESTS", 0)
    assert find(spark, texts) == want
