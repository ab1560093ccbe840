"""Recognise licence texts and notices by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, the
copyright line and spelling ("licence", "organisation").  The canonical form
takes these away, so equal licences have equal digests and a hash join with
the known ones finds them.  A document matches as a whole, and so does each of
its lines, as notices such as "Released under the MIT License." stand alone.
"""

from __future__ import annotations

import json
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.text import ascii_lower, let, whole
from offerlake.sources.feeds import read_table

#: Spellings that count as equal; the first becomes the second.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "organisation": "organization", "authorisation": "authorization",
    "authorised": "authorized", "recognised": "recognized", "favour": "favor", "behaviour": "behavior", "honour": "honor", "fulfil ": "fulfill ",
    "copyright owner": "copyright holder", "https": "http", "merchantibility": "merchantability", "wilful": "willful", "whilst": "while",
}

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""


def full_texts() -> list[tuple[str, str]]:
    """Licence and text of each full licence in ``license_texts.jsonl``.

    A line there has the terms (``text``), the title lines that may stand
    before them (``heads``) and the appendices that may follow (``tails``).
    An empty one means that the terms also occur without.
    """
    lines = resources.files("offerlake.llm").joinpath("license_texts.jsonl").read_text("utf-8").splitlines()
    entries = map(json.loads, lines)
    return [(e["license"], "\n".join((head, e["text"], tail))) for e in entries for head in e["heads"] for tail in e["tails"]]


#: Known texts by licence.
KNOWN = (
    *full_texts(),
    ("Apache-2.0", _APACHE_NOTICE),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


def canonical(text: Column) -> Column:
    """The text without case, copyright lines, punctuation, white space runs and spelling variants."""
    no_notice = F.regexp_replace(ascii_lower(text), r"(?m)^[^\p{L}\n]*(?:copyright(?=[^\n]*(?:\(c\)|©|[0-9]{4}))|\(c\)|©)[^\n]*$|all rights reserved\.?", " ")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(no_notice, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    spelled = reduce(lambda t, s: F.replace(t, F.lit(s[0]), F.lit(s[1])), SPELLINGS.items(), plain)
    return F.trim(F.regexp_replace(spelled, "neither the name of .{1,200}? nor the names of", "neither the name of the copyright holder nor the names of"))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def find_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``key``, ``line``, ``license``: what each document matches.

    Every document, also a null or empty one, has a row with ``line`` 0 for
    its whole text; the licence is null there unless that is a known text.
    Each line that is a known text by itself adds a row with its number.
    ``known`` has columns ``license`` and ``text``; of texts whose canonical
    forms are equal, the first licence by name counts, and texts without
    letters or digits match nothing.  The digests of ``known`` are sent to
    every task.  Repeated rows match one by one.
    """
    forms = known.select("license", canonical(F.col("text")).alias("form")).where("form != ''")
    digests = forms.groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("license").alias("license"))

    def parts(t: Column) -> Column:
        lines = F.transform(F.split(t, "\n"), lambda x, i: F.struct((i + 1).alias("line"), x.alias("text")))
        filled = F.filter(lines, lambda x: F.trim(x["text"]) != "")
        both = F.concat(F.array(F.struct(F.lit(0).alias("line"), t.alias("text"))), F.when(F.size(lines) > 1, filled).otherwise(F.slice(filled, F.lit(1), F.lit(0))))
        return F.transform(both, lambda x: F.struct(x["line"].alias("line"), digest(x["text"]).alias("digest")))

    rows = docs.select(F.col(key), F.explode(let(whole(text), parts)).alias("part")).select(key, "part.*")
    matched = rows.join(F.broadcast(digests), "digest", "left")
    return matched.select(key, "line", "license").where("license IS NOT NULL OR line = 0")


def documents_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the licence whose text it is (``text_license``), and those
    that single lines of it name (``notices``)."""
    matches = find_licenses(read_table(spark, base, "documents"), spark.createDataFrame(KNOWN, "license string, text string"))
    return matches.groupBy("doc_id").agg(
        F.max(F.when(F.col("line") == 0, F.col("license"))).alias("text_license"),
        F.array_sort(F.collect_set(F.when(F.col("line") > 0, F.col("license")))).alias("notices"),
    )
