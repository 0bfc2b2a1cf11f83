"""Recognise licence texts by a digest that ignores how they are typed.

A text is brought to a canonical form: lower case, without copyright lines,
one spelling for words that have several, and only letters and digits with
single blanks. Its digest is then joined to those of known texts. The whole
document is looked up, and so is each of its lines and sentences, as documents often carry
a short licence notice, alone on its line, within one or over several. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.joins import broadcast_if_small

# Spellings that count as equal, from the matching guidelines for licence texts.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "sub licence": "sublicense", "acknowledgement": "acknowledgment",
    "analogue": "analog", "authorisation": "authorization", "authorised": "authorized", "favour": "favor",
    "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment",
    "modelling": "modeling", "non infringement": "noninfringement", "non commercial": "noncommercial",
    "organisation": "organization", "organise": "organize", "percent": "per cent", "programme": "program",
    "recognised": "recognized", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}
# Names by which a line refers to a licence.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["2-Clause BSD License", "BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "BSD 3-Clause License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 License", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal License", "Creative Commons Zero v1.0 Universal"],
} | {
    f"{short}-{version}": [f"{long}, version {version.removesuffix('.0')}", f"{long} version {version}", f"{long} v{version}",
                           f"{long} v{version.removesuffix('.0')}", f"{short}v{version.removesuffix('.0')}", f"{short} {version}"]
    for short, long, versions in (("GPL", "GNU General Public License", ("2.0", "3.0")), ("AGPL", "GNU Affero General Public License", ("3.0",)),
                                  ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0"))) for version in versions
}
OTHER_NOTICES = {
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "proprietary": ["All rights reserved."],
}
_OPENINGS = [f"{who}{verb} under {article}" for article in ("", "a ", "the ", "the terms of the ") for who, verb in (
    *(("", x) for x in ("licensed", "released", "distributed", "published", "available")),
    *((f"this {x} is ", "licensed") for x in ("work", "document", "article", "text", "software", "project")))]


def _file_headers() -> list[tuple[str, str]]:
    """First sentences of the notices that licences recommend for the head of a file."""
    apache = 'the Apache License, Version 2.0 (the "License")'
    found = [("Apache-2.0", f"{opening} {apache}{rest}") for rest in ("", "; you may not use this file except in compliance with the License.")
             for opening in ("Licensed under", "The ASF licenses this file to you under", "The ASF licenses this file to You under")]
    found.append(("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."))
    for name, license, version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
                                   ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3")):
        found += [(name, f"{work} is free software: you can redistribute it and/or modify it under the terms of the GNU {license} Public License "
                         f"as published by the Free Software Foundation, {which}")
                  for work in ("This program", "This library", "This software", "This file", "It")
                  for which in (f"either version {version} of the License, or (at your option) any later version.", f"version {version} of the License.")]
    return found


def _creative_commons() -> dict[str, list[str]]:
    """Short and long names of the six licences with attribution, in all versions."""
    names = {}
    for kind, terms in {"BY": [""], "BY-SA": ["-ShareAlike", "-Share Alike"], "BY-ND": ["-NoDerivatives", "-NoDerivs"], "BY-NC": ["-NonCommercial"],
                        "BY-NC-SA": ["-NonCommercial-ShareAlike", "-NonCommercial-Share Alike"],
                        "BY-NC-ND": ["-NonCommercial-NoDerivatives", "-NonCommercial-NoDerivs"]}.items():
        for version, scope in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
            short = f"CC {kind} {version}"
            long = [f"Creative Commons Attribution{t} {version}{s}" for t in terms for s in ("", f" {scope}")]
            names[f"CC-{kind}-{version}"] = [short, f"{short} License", f"{short} {scope}", *long, *(f"{x} License" for x in long),
                                             *(f"{x} License ({short})" for x in long)]
    return names


def notices() -> list[tuple[str, str]]:
    """Licence and wording of the known notices of one sentence."""
    commons = _creative_commons()
    found = [(own, opening + name) for own, names in (NAMES | commons).items() for name in names for opening in _OPENINGS]
    # A Creative Commons name says enough by itself; other names also stand above the full text.
    found += [(own, name) for own, names in commons.items() for name in names]
    found += [(own, f"SPDX-License-Identifier: {own}") for own in NAMES | commons]
    return found + _file_headers() + [(own, notice) for own, listed in OTHER_NOTICES.items() for notice in listed]


# Words behind "copyright" in running text, where a line may happen to start with it; any other word is a holder.
_LEGAL = ("(?:notice|owner|holder|statement|law|licen[sc]e|interest|assignment|doctrine)s?|ownership|treaty|status|information|permission|protection|"
          "and|or|on|in|the|are|is|if|of|to|for|resulting|retained|disclaimer|claims?|infringement|rights?|act")
_HOLDER = (r"(?m)^[^\w\n]*(?:copyright\b(?:[^\w\n]*(?:\(c\)|©|\d{4})|[ \t:]+[<\[{(]?(?!(?:" + _LEGAL + r")\b)[\p{L}\p{N}])|©|\(c\)[^\w\n]*(?:copyright\b|\d{4}))[^\n]*$"
           r"(?:\n[^\w\n]*all rights reserved[^\w\n]*$)?")
_ENDORSED = "neither the name of the copyright holder nor the names of its contributors"

# Further titles of texts; each file starts with the usual one.
TITLES = {
    "MIT": ["The MIT License (MIT)", "The MIT License"],
    "ISC": ["The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["The 2-Clause BSD License", "BSD License"],
    "BSD-3-Clause": ["The 3-Clause BSD License", "BSD License", "New BSD License"],
}
# Wordings that stand for each other in copies of one licence.
WORDINGS = [
    ("and/or distribute this", "and distribute this"),
    ("AND THE AUTHOR DISCLAIMS", "AND THE COPYRIGHT HOLDER DISCLAIMS", "AND ISC DISCLAIMS"),
    ("https://", "http://"),
    ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
     "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"),
    ("BY THE COPYRIGHT HOLDERS AND", "BY THE REGENTS AND", "BY THE AUTHOR AND"),
    ("SHALL THE COPYRIGHT HOLDER OR", "SHALL THE COPYRIGHT OWNER OR", "SHALL THE COPYRIGHT HOLDERS OR", "SHALL THE REGENTS OR", "SHALL THE AUTHOR OR"),
]


def _copies(name: str, text: str) -> set[str]:
    """The forms in which a licence text is found: with and without title and appendix, and in other wordings."""
    title, body = re.sub("[ \t]+", " ", text).split("\n\n", 1)
    terms, end, _ = body.partition("END OF TERMS AND CONDITIONS")
    bodies = {body, terms, terms + end}
    if name.startswith("BSD"):
        bodies |= {re.sub(r"(?m)^ ?\d\. ", "", x) for x in bodies}
    for first, *others in WORDINGS:
        bodies |= {x.replace(first, other) for x in bodies for other in others}
    # Holders may stand in the title's paragraph, so its lines are kept apart.
    return {f"{x}\n\n{y}" for x in ("", title, *TITLES.get(name, [])) for y in bodies}


# Every known notice holds one of these words; most texts hold none.
_MENTION = r"(?i)licen[sc]|\bcc\W|\bcc0|creative\W+commons|\b[al]?gpl|\bgnu\b|rights\W+reserved"
# Where a sentence ends, but for the stop of "v. 2.0"; a line without words ends one too.
_SENTENCE_END = r"""(?<=[.!?]|[.!?]["')\]])(?<!\b[vV]\.)\s+|\n[^\w\n]*\n"""


def canonical(text: Column) -> Column:
    """The canonical form of a licence text; empty if nothing is left."""
    form = F.regexp_replace(F.lower(text), _HOLDER, " ")
    form = F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "))
    spelled = F.regexp_replace(form, r"\bneither the name of .{1,100}? nor the names of (its|any|the) contributors\b", _ENDORSED)
    for other, word in SPELLINGS.items():
        spelled = F.regexp_replace(spelled, rf"\b{other}\b", word)
    # Few texts hold such a word: one test saves the others the replacements.
    return F.when(form.rlike(rf"\b({'|'.join(SPELLINGS)}|neither the name of)\b"), spelled).otherwise(form)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Names and digests of the known licence texts and notices."""
    files = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    texts = [(p.stem, copy) for p in files for copy in sorted(_copies(p.stem, p.read_text()))]
    known = spark.createDataFrame(texts + notices(), "license string, text string").select(
        "license", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()
    # Some thousand short rows, made once: each use would canonise all texts anew.
    return spark.createDataFrame(known.collect(), known.schema)


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences of each document of ``docs``.

    Returns doc_id, digest (of the whole canonical text), license (of the whole
    text, else null) and notices (sorted names of licences that a line or sentence states).
    ``known`` has license and digest. A null text counts as empty and has no
    licence; rows that repeat an id share their notices. Texts are read whole, however long they are.
    """
    mention = F.col("text").rlike(_MENTION) if known is None else F.lit(True)
    known = broadcast_if_small(known if known is not None else known_licenses(docs.sparkSession))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.where(mention).select("doc_id", F.explode(F.concat(F.split("text", r"\r?\n"), F.split("text", _SENTENCE_END))).alias("text"))
    notices = parts.where((F.col("text") != "") & mention).select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("digest")).join(
        known, "digest").groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    whole = texts.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("digest")).join(
        known.groupBy("digest").agg(F.min("license").alias("license")), "digest", "left")
    return whole.join(notices, "doc_id", "left").select(
        "doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
