"""Licence detection by digest lookup of normalised texts.

A licence is recognised when a run of whole lines says the same, whatever its
case, punctuation, line breaks, copyright line or spelling.  A run may be one
line or the whole document, so notices inside pages and source headers are
found as well as files that hold nothing but a licence.  Only runs that start
like a known text and are as long are looked up.
"""

from __future__ import annotations

import json
import pkgutil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petromart.llm.columns import let

# Notices and licences by SPDX id; full texts and standard headers are in the table beside this file.
KNOWN_LICENSES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Copyright (c) <year> <owner>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *((row["license_id"], row["text"]) for row in map(json.loads, pkgutil.get_data(__name__, "known_licenses.jsonl").splitlines())),
]

# A run is looked up when its first words are those of a known text.
_START_WORDS = 3

# Spellings that mean the same, after case and punctuation are gone; single words, as a line may break between two.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicense": "sub license", "organisation": "organization",
    "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "noninfringement": "non infringement",
    "owner": "holder", "https": "http",
}


def normalised_lines(text: Column) -> Column:
    """The non-empty lines of ``text`` in lower case, without punctuation and copyright lines, in one spelling."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n©]+", " ")
    plain = F.regexp_replace(plain, r"(?m)^ ?(?:copyright (?:c |© ?|\d)|©|c \d|all rights reserved ?$).*$", "")
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.array_remove(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), "")


def _start(text: Column) -> Column:
    return F.substring_index(text, " ", _START_WORDS)


def known_digests(spark: SparkSession, known: list[tuple[str, str]] = KNOWN_LICENSES) -> DataFrame:
    """(license_id, digest, start, length) of licence texts (of three words or more) as they read when normalised."""
    table = spark.createDataFrame(known, "license_id string, text string")
    text = F.array_join(normalised_lines(F.col("text")), " ")
    return table.select("license_id", F.md5(text).alias("digest"), _start(text).alias("start"), F.length(text).alias("length")).distinct()


def _run_digests(lines: Column, lengths: dict[str, list[int]]) -> Column:
    """Digests of the runs of ``lines`` that start with a key of ``lengths`` and have one of its lengths."""
    by_start = F.create_map(*(F.lit(x) for start, n in lengths.items() for x in (start, n)))
    starts = F.filter(F.transform(lines, lambda _, i: F.struct(
        i.alias("at"), _start(F.array_join(F.slice(lines, i + 1, _START_WORDS), " ")).alias("start"))), lambda x: x["start"].isin(*lengths))

    def digests(run: Column) -> Column:
        # A line and its break take two characters or more.
        rest = F.array_join(F.slice(lines, run["at"] + 1, (F.array_max(run["lengths"]) / 2).cast("int") + 1), "\n")
        return let(rest, lambda rest: F.transform(
            F.filter(run["lengths"], lambda n: (n <= F.length(rest)) & F.substring(rest, n + 1, F.lit(1)).isin("", "\n")),
            lambda n: F.md5(F.translate(F.left(rest, n), "\n", " "))))

    return F.flatten(F.transform(F.transform(starts, lambda x: F.struct(
        x["at"].alias("at"), F.try_element_at(by_start, x["start"]).alias("lengths"))), digests))


def scan_licenses(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(doc_id, license_ids): the sorted licence ids found in every document, an empty list for none.

    ``known`` is a table as ``known_digests`` makes it.  A NULL or empty text
    holds no licence.  Rows that share a doc_id share what is found in any of
    them; other columns are ignored.
    """
    known = known if known is not None else known_digests(documents.sparkSession)
    lengths = {r["start"]: r["lengths"] for r in known.groupBy("start").agg(F.collect_set("length").alias("lengths")).collect()}
    digests = let(normalised_lines(F.col("text")), lambda lines: _run_digests(lines, lengths))
    found = (documents.where("length(text) > 0").select("doc_id", F.explode(F.array_distinct(digests)).alias("digest"))
             .join(known.select("license_id", "digest"), "digest").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.sort_array(F.collect_set("license_id")).alias("license_ids")))
    ids = documents.select("doc_id")
    return (ids.join(found, ids["doc_id"].eqNullSafe(found["_id"]), "left")
            .select("doc_id", F.coalesce("license_ids", F.array().cast("array<string>")).alias("license_ids")))
