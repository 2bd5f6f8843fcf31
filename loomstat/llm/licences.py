"""Licence texts and notices in documents, found by digests of their normalised text.

Whole documents, paragraphs and single lines are normalised the same way as known licence
texts: titles, copyright lines, owners' names, letter case, punctuation and equivalent spellings no
longer matter.
Equal text then means equal digest, so one hash join finds every licence, however many are
known.

Longer texts are also found amid other text and over any number of paragraphs. A join on their
longest words gives the documents that may hold them, and a search for the whole text decides.
"""

from __future__ import annotations

import re
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.sources.tables import read_table

BROADCAST_DIGESTS = 100_000
"""Up to this many known texts are sent to every task; more are joined by a shuffle."""
NOTICE_CHARACTERS = 150
"""Shorter texts are notices, which must fill a line, a paragraph or a document."""
TEXTS_PER_PASS = 1_000
"""Longer texts searched for in one scan of the documents; this bounds what each task holds."""

_NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
    "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
    "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
    "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE "
    "AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE "
    "OF THIS SOFTWARE.")
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission. ")
_BSD_AUTHOR = (
    "3. The name of the author may not be used to endorse or promote products derived from this software without "
    "specific prior written permission. ")
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR '
    "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
    "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, "
    "DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER "
    "IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF "
    "THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

LICENCE_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this "
        "permission notice shall be included in all copies or substantial portions of the Software. "
        + _NO_WARRANTY),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies. " + _ISC_WARRANTY),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted. " + _ISC_WARRANTY),
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_WARRANTY,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_THIRD + _BSD_WARRANTY,
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
}
"""Short licences and file headers, without their title and copyright lines."""

_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "{name}General Public License as published by the Free Software Foundation, either version {version} "
    "of the License, or (at your option) any later version.")
_GNU_NAMES = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"),
              "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
_TERMS_FOLDER = Path(__file__).parent / "licence_texts"
"""One file for each long licence: its terms, without title, preamble and appendix."""

LICENCE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, Version 2", "GPL 2", "GNU GPL 2"],
    "GPL-3.0": ["GNU General Public License, Version 3", "GPL 3", "GNU GPL 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, Version 2.1", "LGPL 2.1", "GNU LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, Version 3", "LGPL 3", "GNU LGPL 3"],
    "AGPL-3.0": ["GNU Affero General Public License, Version 3", "AGPL 3", "GNU AGPL 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
"""Names by which one-line notices ("Licensed under ...") refer to a licence."""

_COPYRIGHT_SIGNS = ["copyright", "(c)", "©", "rights reserved"]
_RUNNING_TEXT = ("notices?|holders?|owners?|ownership|and|or|laws?|licen[cs]es?|permission|interest|on|in|treaty|statement|"
                 "disclaimer|if|doctrines|are|patent|line|also|protection|those|including|resulting|the software")
_COPYRIGHT_LINE = (rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:copyright\b(?=[^\n]*[\p{{L}}\p{{N}}])(?![^\p{{L}}\p{{N}}\n]*(?:{_RUNNING_TEXT})\b)"
                   r"|\(c\)(?=[^\p{L}\n]*(?:copyright|\d{4}))|©)[^\n]*$|(?:\ball )?\brights reserved\b")
"""Lines that name an owner; a licence's own sentences may also start a line with these words."""
_PARAGRAPH_END = r"\n[ \n]*\n"
_SAME_WORDS = {"licence": "license", "https": "http", "organisation": "organization"}
"""Spellings that mean the same in a licence."""
_OWNER = re.sub(" ", r"\\s+", r"\b(?:names? of|provided by|event shall) (?:\S+ ){1,15}?"
                r"(nor the names of|may not be used to endorse|as is and any|be liable for any direct)")
"""Where BSD licences name their owner; all owners count as equal."""
_TITLE = r"\A\s*(?:(?:\S+ +){0,6}license(?: +\S+){0,4} *\n\s*)"
"""A short first line with the name of a licence."""
_NOTICE_WORDS = [
    (r"^(?:this|the) (?:\w+ ){1,3}is ", ""),
    (r"^(?:released|distributed|available|published|provided) under ", "licensed under "),
    (r"^licensed under (?:the )?(?:terms of (?:the )?)?", "licensed under "),
    (r" (?:version |v ?)(\d)", " $1"),
    (r"( \d)(?: 0)?(?: (?:international )?license)?$", "$1"),
    (r" license$", ""),
]
"""Wordings of one-line notices that mean the same, applied in this order."""


def _plain_text(texts: DataFrame) -> DataFrame:
    """Column ``text`` in lower-case words and line breaks, without copyright lines.

    The steps are separate projections, so that no step is computed more than once per text.
    """
    signed = F.lit(False)
    for sign in _COPYRIGHT_SIGNS:
        signed = signed | F.col("text").contains(sign)
    plain = F.regexp_replace("text", r"[^\p{L}\p{N}\n]+", " ")
    for word, same in _SAME_WORDS.items():
        plain = F.replace(plain, F.lit(word), F.lit(same))
    owned = F.regexp_replace("text", _OWNER, "holder $1")
    return (texts.withColumn("text", F.lower("text"))
            .withColumn("text", F.when(signed, F.regexp_replace("text", _COPYRIGHT_LINE, " ")).otherwise(F.col("text")))
            .withColumn("text", plain)
            .withColumn("text", F.when(F.col("text").contains("contributors"), owned).otherwise(F.col("text"))))


def _untitled(text: Column) -> Column:
    """A plain text without the title of a licence at its start."""
    return F.regexp_replace(text, _TITLE, "")


def _digest(body: Column) -> Column:
    """Digest of a plain text's letters and digits, one-line notices in their common wording."""
    notice = F.trim(body)
    for pattern, word in _NOTICE_WORDS:
        notice = F.regexp_replace(notice, pattern, word)
    short = F.length(F.trim(body)) < NOTICE_CHARACTERS
    worded = F.when(short & body.contains(" under ") & ~body.contains("\n"), notice).otherwise(body)
    return F.when(F.trim(body) != "", F.sha2(_letters(worded), 256))


def _letters(body: Column) -> Column:
    return F.replace(F.replace(body, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))


def _long_texts() -> list[tuple[str, str]]:
    """Terms of the long licences, GNU file headers, and further forms of the BSD conditions."""
    terms = [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(_TERMS_FOLDER.glob("*.txt"))]
    headers = [(key, _GNU_HEADER.format(work=work, name=name, version=version))
               for key, (name, version) in _GNU_NAMES.items() for work in ("program", "library")]
    bsd = [("BSD-2-Clause", LICENCE_TEXTS["BSD-2-Clause"]), ("BSD-3-Clause", LICENCE_TEXTS["BSD-3-Clause"]),
           ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_AUTHOR + _BSD_WARRANTY)]
    return terms + headers + bsd[2:] + [(key, re.sub(r"\b\d\. ", "", text)) for key, text in bsd]


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts and notices: ``license_id`` and ``text``."""
    rows = [*LICENCE_TEXTS.items(), *_long_texts(), *((key, f"SPDX-License-Identifier: {key}") for key in LICENCE_NAMES),
            *((key, f"Licensed under {name}") for key, names in LICENCE_NAMES.items() for name in names)]
    return spark.createDataFrame(rows, "license_id string, text string")


def _parts(text: Column) -> Column:
    """A plain text's parts that may each be a licence: all of it, its paragraphs, its lines."""
    def part(scope: str, body: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), body.alias("body"))

    paragraphs = F.filter(F.split(text, _PARAGRAPH_END), lambda p: p.contains("\n"))
    none = F.array().cast("array<struct<scope:string,body:string>>")
    return F.concat(
        F.array(part("document", _untitled(text))),
        F.when(text.rlike(_PARAGRAPH_END), F.transform(paragraphs, lambda p: part("paragraph", p))).otherwise(none),
        F.when(text.contains("\n"), F.transform(F.split(text, "\n"), lambda x: part("line", x))).otherwise(none))


def _passages(text: Column, wanted: Column) -> Column:
    """How often the letters ``wanted`` occur in a plain text, besides parts that equal them."""
    def others(parts: Column, is_part) -> Column:
        return F.array_join(F.transform(parts, lambda p: F.when(is_part(p) & (_letters(p) == wanted), "|").otherwise(p)), "\n\n")

    rest = others(F.split(text, _PARAGRAPH_END), lambda p: p.contains("\n"))
    rest = _letters(others(F.split(rest, "\n"), lambda p: F.lit(True)))
    count = (F.length(rest) - F.length(F.replace(rest, wanted, F.lit("")))) / F.length(wanted)
    return F.when(_letters(_untitled(text)) == wanted, 0).otherwise(count).cast("long")


def _find_passages(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Long ``known`` texts in plain ``texts``, wherever they begin and end.

    Texts must never be null, or the join's null filter would compute each plain text twice.
    A text's three longest words stand for it in the join, so one of them may be spelt apart.
    """
    def words(body: Column) -> Column:
        return F.split(F.translate(body, "\n", " "), " ")

    longest = F.slice(F.array_sort(F.transform(F.array_distinct(words(F.col("text"))), lambda w: F.struct((-F.length(w)).alias("size"), w.alias("word")))), 1, 3)
    sought = (known.where(F.length(F.trim("text")) >= NOTICE_CHARACTERS)
              .select("license_id", _letters(F.col("text")).alias("wanted"), longest["word"].alias("signs")).distinct())
    parts = max(1, -(-sought.count() // TEXTS_PER_PASS))

    def search(part: int) -> DataFrame:
        mine = sought.where(F.pmod(F.xxhash64("wanted"), F.lit(parts)) == part).select("*", F.explode("signs").alias("word"))
        signs = F.array(*(F.lit(r.word) for r in mine.select("word").distinct().collect())).cast("array<string>")
        # explode_outer, as explode would filter by the words and so compute them twice.
        found = (texts.withColumn("held", F.array_intersect(signs, words(F.col("text"))))
                 .select("*", F.explode_outer("held").alias("word")))
        # A document with several of a text's words is searched once, for the first of them.
        return (found.join(F.broadcast(mine), "word")
                .where((F.element_at(F.array_intersect("signs", "held"), 1) == F.col("word"))
                       & _letters(F.col("text")).contains(F.col("wanted")))
                .select("id", F.lit("passage").alias("scope"), "license_id", _passages(F.col("text"), F.col("wanted")).alias("matches"))
                .where("matches > 0"))

    return reduce(DataFrame.union, map(search, range(parts)))


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Documents that are, or contain, one of the ``known`` licence texts (``license_id``, ``text``).

    Returns the id, ``scope`` (``document``, ``paragraph``, ``line`` or ``passage``), ``license_id`` and
    ``matches``, the number of such parts; each scope counts for itself. A part must equal the known text entirely after
    normalisation. A passage is a text of at least ``NOTICE_CHARACTERS`` that runs over several paragraphs or stands
    amid other text; a file header quoted inside a licence counts too. Null and empty texts match nothing; rows with the same id, repeated ones
    included, add up; rows without an id are reported under a null id.
    """
    known = _plain_text(known.select("license_id", "text"))
    digests = (known
               .select("license_id", _digest(F.col("text")).alias("digest")).dropna().distinct())
    if digests.count() <= BROADCAST_DIGESTS:
        digests = F.broadcast(digests)
    texts = _plain_text(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")))
    parts = (texts.select("id", F.explode(_parts(F.col("text"))).alias("part"))
             .select("id", "part.scope", "part.body")
             .select("id", "scope", _digest(F.col("body")).alias("digest")))
    equal = parts.join(digests, "digest").select("id", "scope", "license_id", F.lit(1).cast("long").alias("matches"))
    return (equal.union(_find_passages(texts, known)).groupBy("id", "scope", "license_id")
            .agg(F.sum("matches").alias("matches")).withColumnRenamed("id", id_col))


def document_licences_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence texts and notices in all ``documents``."""
    return find_licences(read_table(spark, base_dir, "documents"), known_licences(spark))
