"""Licence scan: whole texts and whole lines are looked up by a digest of their canonical form.

The canonical form has no spaces, punctuation or copyright lines, A-Z in lower case, and one
spelling for words that licences spell in several ways.  Texts with the same canonical form as
a known licence are that licence.  Licences are known with and without their heading, preamble
and appendix, as they are often copied without them.
"""

from __future__ import annotations

import re
import string
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.rows import KEY, keyed

#: Spellings that licences use for the same word, without spaces.
SPELLINGS = {"licenc": "licens", "copyrightowner": "copyrightholder", "https": "http"}
IGNORED = "".join(chr(c) for c in range(128) if not chr(c).isalnum()) + "\u00a0“”‘’«»–—…•"
COPYRIGHT = r"(?i)^\W*(?:copyright\W+)*(?:\(c\)|©|copyright\W+[0-9]{4})"

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE.")
_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE.")

#: Known licence texts and one-line notices: SPDX identifier (or a plain name) and wording.
KNOWN = [
    ("MIT", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software without '
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
            "to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice "
            "shall be included in all copies or substantial portions of the Software.\n\n" + _WARRANTY),
    ("ISC", "ISC License\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission notice appear "
            "in all copies.\n\n" + _AS_IS),
    ("0BSD", "BSD Zero Clause License\n\nPermission to use, copy, modify, and/or distribute this software for any "
             "purpose with or without fee is hereby granted.\n\n" + _AS_IS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]


#: Other headings under which a text is known.
HEADINGS = {
    "MIT": ["The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["The BSD 2-Clause License", "BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["The BSD 3-Clause License", "BSD License", "New BSD License"],
}
#: Where a text may begin if its heading or preamble is left out, and end if its appendix is.
BEGINNINGS = re.compile(
    r"^\s*(?:Permission (?:is hereby granted|to use, copy)|Redistribution and use in|All rights reserved\.$|Preamble$|"
    r"0\. PREAMBLE|1\. Definitions|TERMS AND CONDITIONS|Statement of Purpose|This version of the GNU Lesser)", re.M)
ENDINGS = re.compile(
    r"^\s*(?:END OF TERMS AND CONDITIONS$|(?:Appendix: )?How to apply |ADDENDUM: How to use|Exhibit A -)", re.M | re.I)


def licence_texts() -> list[tuple[str, str]]:
    """(name, text) of ``KNOWN`` and of the stored texts, in all forms in which they are known."""
    stored = [(f.name.removesuffix(".txt"), f.read_text("utf-8"))
              for f in files("tickerlake.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    found = set(KNOWN)
    for name, text in KNOWN + stored:
        begins = [m.start() for m in BEGINNINGS.finditer(text) if m.start() < len(text) // 2]
        ends = [m.start() for m in ENDINGS.finditer(text) if m.start() > len(text) // 2]
        forms = {text[i:j] for i in [0, *begins] for j in [len(text), *ends] if text[i:j].count(" ") > 50}
        if name.startswith("BSD"):
            forms |= {re.sub(r"(?m)^All rights reserved\.$", "", form) for form in forms}
            forms |= {re.sub(r"(?m)^[0-9]\. ", "* ", form) for form in forms}
        bare = [form for form in forms if begins and not form.startswith(text[:begins[0]] or " ")]
        found |= {(name, form) for form in forms}
        found |= {(name, f"{heading}\n\n{form}") for heading in HEADINGS.get(name, ()) for form in bare}
    return sorted(found)


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line of a text; copyright lines and lines without words are empty."""
    def form(line: Column) -> Column:
        plain = F.translate(line, string.ascii_uppercase + IGNORED, string.ascii_lowercase)
        for spelling, usual in SPELLINGS.items():
            plain = F.replace(plain, F.lit(spelling), F.lit(usual))
        return plain

    plain = F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("line"), form(x).alias("form")))
    return F.transform(plain, lambda x: F.when(
        x["form"].substr(1, 1).isin("c", "©") & x["line"].rlike(COPYRIGHT), "").otherwise(x["form"]))


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """licence, digest of (name, text) pairs, ``licence_texts`` unless given."""
    rows = spark.createDataFrame(licence_texts() if texts is None else texts, "licence string, wording string")
    forms = rows.select("licence", F.array_join(canonical_lines(F.col("wording")), "").alias("form"))
    return forms.where("form != ''").select("licence", F.sha2("form", 256).alias("digest")).distinct()


def scan_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of each row of ``documents`` (doc_id, text) among ``known`` (licence, digest).

    Returns doc_id, licence (what the whole text is, else null; the first name if several share a
    wording) and notices (the sorted names that whole lines of the text state), one row per input
    row.  Null and empty texts have neither.
    """
    rows = keyed(documents)
    forms = rows.where("text is not null").select(*KEY, canonical_lines(F.col("text")).alias("lines"))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.array_join("lines", "").alias("form")))
    parts = forms.select(*KEY, F.explode(F.concat(whole, F.transform(
        F.array_distinct("lines"), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("form"))))).alias("p"))
    found = parts.where("p.form != ''").select(*KEY, "p.whole", F.sha2("p.form", 256).alias("digest")).join(known, "digest")
    named = found.groupBy(*KEY).agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))
    return rows.select("doc_id", *KEY).join(named, KEY, "left").select(
        "doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
