"""Recognise texts that are a known licence, whatever their layout and spelling."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence, after punctuation has gone, and the one kept.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "sub licence": "sublicense",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "per cent": "percent",
    "favour": "favor",
    "organisation": "organization",
    "merchantability and fitness": "merchantability fitness",
}

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)

#: Licence texts and the notices that grant a licence by name, under their SPDX identifiers.
KNOWN_LICENSES = [
    (
        "MIT",
        "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n\n"
        + _WARRANTY,
    ),
    (
        "ISC",
        "ISC License\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _ISC_WARRANTY,
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n" + _ISC_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]


def canonical_text(text: Column) -> Column:
    """The text without copyright lines, in lower case, as words joined by one space, each in one spelling."""
    text = F.regexp_replace(text, r"(?im)^[\W_]*(copyright\b|\(c\)|©)(?=.*(\d{4}|©|\(c\)|<year>)).*$", " ")
    text = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    others = "|".join(sorted(EQUIVALENT_SPELLINGS, key=len, reverse=True))

    def respelled(plain: Column) -> Column:
        out = plain
        for other, kept in EQUIVALENT_SPELLINGS.items():
            out = F.regexp_replace(out, rf"\b{other}\b", kept)
        return F.when(plain.rlike(rf"\b({others})\b"), out).otherwise(plain)

    return _once(text, respelled)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value worked out once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def license_digest(text: Column) -> Column:
    """SHA-256 of the canonical text; null for a text without letters and digits."""
    return _once(canonical_text(text), lambda t: F.when(F.length(t) > 0, F.sha2(t, 256)))


def full_licenses() -> list[tuple[str, str]]:
    """The longer licences in full, from the files named after their SPDX identifiers."""
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files("adrlens.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    # BSD licences often keep this line of the copyright notice.
    return texts + [(name, "All rights reserved.\n" + text) for name, text in texts if name.startswith("BSD-")]


def known_licenses(spark: SparkSession) -> DataFrame:
    """``digest`` and ``license`` of the licences above and of those in full."""
    texts = spark.createDataFrame(KNOWN_LICENSES + full_licenses(), "license string, text string")
    return texts.select(license_digest(F.col("text")).alias("digest"), "license").distinct()


def match_licenses(texts: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``texts`` with ``digest`` and ``license`` added (or replaced): the licence that a row's entire ``text`` is.

    ``known`` has a ``digest`` (see ``license_digest``) and a ``license`` per
    row; of several licences with one digest the first by name counts. Null
    and empty texts have neither digest nor licence, other texts that are no
    known licence a digest only.
    """
    known = known_licenses(texts.sparkSession) if known is None else known
    one_each = known.groupBy("digest").agg(F.min("license").alias("license"))
    return texts.drop("license").withColumn("digest", license_digest(F.col("text"))).join(one_each, "digest", "left").select(
        *[c for c in texts.columns if c not in ("digest", "license")], "digest", "license"
    )


def document_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``digest``, ``license`` and ``notices``.

    ``license`` is the licence that the document as a whole is. ``notices``
    are those that a line of it is, in order of their names; null if none.
    Lines are texts of their own: each is matched whole, like a document.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    whole = match_licenses(docs.select("doc_id", "text"), known).drop("text")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("text")).where("doc_id IS NOT NULL AND text <> ''")
    notices = match_licenses(lines, known).where("license IS NOT NULL").groupBy("doc_id").agg(F.array_sort(F.collect_set("license")).alias("notices"))
    return whole.join(notices, "doc_id", "left")
