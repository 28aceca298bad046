"""Recognise licence texts and notices by the digest of their canonical form."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.callers import columns_aside

_WARRANTY_MIT = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_WARRANTY_ISC = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licence identifiers with short full texts and with notices that stand for them; longer texts are in ``licence_texts``.
KNOWN = (
    ("MIT", f"""MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{_WARRANTY_MIT}"""),
    ("ISC", f"""ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies.
{_WARRANTY_ISC}"""),
    ("0BSD", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
{_WARRANTY_ISC}"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
)

#: Titles that short licences go by.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "Expat License"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"),
}

#: Lines that name a holder of rights. A sentence's line may begin with "copyright" too, in small letters or capitals.
_HOLDERS = r"(?m)^[^\p{L}\p{N}\n]*(Copyright\b|(?i:copyright\s*(\(c\)|©|\d)|\(c\)[^\n]*\d{4}|all rights reserved\W*$)|©)[^\n]*$"

#: Spellings that count as the same word.
SPELLINGS = (("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"), ("sub license", "sublicense"),
             ("non infringement", "noninfringement"), ("non commercial", "noncommercial"), ("merchantibility", "merchantability"),
             ("copyright owner", "copyright holder"), ("copyright owners", "copyright holders"), ("v 2 0", "version 2 0"),
             ("https", "http"))


def canonical(text: Column) -> Column:
    """Text without case, punctuation, copyright lines and differences of spelling; null: empty."""
    value = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), _HOLDERS, " "))
    value = F.concat(F.lit(" "), F.regexp_replace(value, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for other, usual in SPELLINGS:
        value = F.replace(value, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(value)


def _forms(name: str, text: str) -> Iterator[str]:
    """A full text as it is passed on: with each of its titles or none, with or without list numbers and what follows its terms."""
    head, _, body = text.strip().partition("\n" if name in ("MIT", "ISC") else "\n\n")
    if name == "0BSD":
        head, body = "", text
    for terms in {body, re.split(r"(?<=END OF TERMS AND CONDITIONS)", body)[0]}:
        for listed in {terms, re.sub(r"(?m)^\s*\d\.\s", "", terms)}:
            yield from (f"{title}\n\n{listed}" for title in {head, "", *TITLES.get(name, ())})


def licence_digests(spark: SparkSession) -> DataFrame:
    """The digest of each form of the known licence texts and notices: ``digest``, ``license``."""
    known = [(name, form) for name, text in KNOWN for form in (_forms(name, text) if "\n" in text else [text])]
    for file in sorted((f for f in files("scorebook.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name):
        name = file.name.removesuffix(".txt").partition("_")[0]
        known += [(name, form) for form in _forms(name, file.read_text(encoding="utf-8"))]
    return (spark.createDataFrame(known, "license string, text string")
            .select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").dropDuplicates(["digest"]))


@columns_aside("text")
def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of documents: all columns but ``text``, with ``license``, ``scope`` and ``line``.

    Scope ``text``: the whole document is the licence (``line`` is null).
    Scope ``notice``: that line of the document, from 0, is a whole licence
    notice. Documents without either, null and empty ones among them, have no
    row; equal rows have a row each. Nothing is shuffled: the known digests
    are a list of fixed length, joined by broadcast.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("part")))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), text.alias("part")))
    parts = (documents.select("*", F.explode(F.concat(whole, F.filter(lines, lambda x: x["part"] != ""))).alias("_part")).drop("text"))
    digested = parts.withColumn("digest", F.sha2(canonical(F.col("_part.part")), 256))
    scope = F.when(F.col("_part.line").isNull(), "text").otherwise("notice")
    return (digested.join(F.broadcast(known), "digest").withColumns({"scope": scope, "line": F.col("_part.line")})
            .drop("_part", "digest"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in the documents table."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_licences(documents, licence_digests(spark)).select("doc_id", "license", "scope", "line")
