"""Find the licences that documents name, by their sentences."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventide.llm.common import read_table, text_bytes

#: The notice of the GNU licences, whose program may have any name.
GNU = {
    "Later": "free software you can redistribute it and or modify it under the terms of the {} public license as published by the free software foundation either version $ of the license or at your option any later version",
    "Only": "free software you can redistribute it and or modify it under the terms of the {} public license as published by the free software foundation version $",
    "OnlyOf": "free software you can redistribute it and or modify it under the terms of the {} public license as published by the free software foundation version $ of the license",
    "See": "see the {} public license for more details",
    "Copy": "you should have received a copy of the {} public license along with this program",
    "CopyLibrary": "you should have received a copy of the {} public license along with this library",
    "URL": "if not see https www gnu org licenses",
}
#: Creative Commons licences, as their notices spell them out.
COMMONS = {
    "BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial", "BY-ND": "attribution noderivatives",
    "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives",
}
#: Identifiers of licence sentences, and the sentences after normalising; "$" takes a version.
SENTENCES = {
    "Apache": "licensed under the apache license version $",
    "ApacheNoUse": "you may not use this file except in compliance with the license",
    "ApacheObtain": "you may obtain a copy of the license at",
    "AsIs": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    "MITName": "released under the mit license",
    "MITGrant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
    "MITNotice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "GPL": "licensed under the gnu general public license version $",
    "GPLWrong": "licensed under the gnu general public license",
    "GPLFree": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "GPLOrLater": "either version $ of the license or at your option any later version",
    "LGPL": "licensed under the gnu lesser general public license version $",
    "MPL": "this source code form is subject to the terms of the mozilla public license v $",
    "BSDGrant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "BSDEndorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "ApacheFile": "licensed under the apache license version $ the license",
    "ApacheURL": "http www apache org licenses license $",
    "ApacheURLs": "https www apache org licenses license $",
    "ApacheObtainURL": "you may obtain a copy of the license at http www apache org licenses license $",
    "ApacheObtainURLs": "you may obtain a copy of the license at https www apache org licenses license $",
    "AsIsWhole": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "ApacheSee": "see the license for the specific language governing permissions and limitations under the license",
    "MITWhole": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "MITHead": "mit license",
    "MITHeadThe": "the mit license mit",
    "BSDSource": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "BSDBinary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    **{kind + name: text.format(full) for kind, full in (("GPL", "gnu general"), ("LGPL", "gnu lesser general"), ("AGPL", "gnu affero general")) for name, text in GNU.items()},
    "GNUAddress": "if not write to the free software foundation inc $ franklin street fifth floor boston ma $ $ usa",
    "ApacheASF": "the asf licenses this file to you under the apache license version $ the license",
    "ApacheMembers": "licensed to the apache software foundation asf under one or more contributor license agreements",
    "ISC": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "ISCOld": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "EPL": "this program and the accompanying materials are made available under the terms of the eclipse public license $ which is available at https www eclipse org legal epl $",
    "EPLHttp": "this program and the accompanying materials are made available under the terms of the eclipse public license $ which is available at http www eclipse org legal epl $",
    "EPLVersion": "this program and the accompanying materials are made available under the terms of the eclipse public license v $ which is available at http www eclipse org legal epl $",
    "EPL1": "this program and the accompanying materials are made available under the terms of the eclipse public license v1 $ which accompanies this distribution and is available at http www eclipse org legal epl v10 html",
    "Boost": "distributed under the boost software license version $",
    "BoostCopy": "see accompanying file license 1 0 txt or copy at http www boost org license 1 0 txt",
    "BoostCopies": "see accompanying file license 1 0 txt or copy at https www boost org license 1 0 txt",
    "Unlicense": "this is free and unencumbered software released into the public domain",
    **{f"{article}-{area}-{name}": f"licensed under {article} creative commons {words} $ {area} license" for article in ("a", "the") for area in ("international", "unported", "generic") for name, words in COMMONS.items()},
    "CC-BY": "licensed under cc by $",
    "CC-BY-SA": "licensed under cc by sa $",
    "CC-BY-NC": "licensed under cc by nc $",
    "CC-BY-ND": "licensed under cc by nd $",
}
#: Licences by the sentences that make them, in order; "{}" takes the version of the first. Longer rules come first.
RULES = [
    *(((kind + name,), kind + end) for kind in ("GPL", "LGPL", "AGPL") for name, end in (("Later", "-{}-or-later"), ("Only", "-{}"), ("OnlyOf", "-{}"))),
    (("ApacheFile",), "Apache-{}"), (("MITWhole", "MITNotice"), "MIT"), (("MITWhole",), "MIT"), (("MITHead",), "MIT"), (("MITHeadThe",), "MIT"),
    (("GPLFree", "GPLOrLater"), "GPL-{}-or-later"), (("BSDGrant", "BSDEndorse"), "BSD-3-Clause"), (("MITGrant", "MITNotice"), "MIT"),
    (("Apache", "ApacheNoUse", "ApacheObtain", "AsIs"), "Apache-{}"), (("Apache",), "Apache-{}"), (("MITName",), "MIT"), (("MITGrant",), "MIT"),
    (("GPL",), "GPL-{}"), (("GPLFree",), "GPL"), (("GPLWrong",), "GPL"), (("LGPL",), "LGPL-{}"), (("MPL",), "MPL-{}"), (("BSDGrant",), "BSD-2-Clause"),
    (("ApacheASF",), "Apache-{}"), (("ISC",), "ISC"), (("ISCOld",), "ISC"), (("EPL",), "EPL-{}"), (("EPLHttp",), "EPL-{}"), (("EPLVersion",), "EPL-{}"), (("EPL1",), "EPL-1.{}"),
    (("Boost",), "BSL-{}"), (("Unlicense",), "Unlicense"),
    *(((f"{article}-{area}-{name}",), f"CC-{name}-{{}}") for article in ("a", "the") for area in ("international", "unported", "generic") for name in COMMONS),
    (("CC-BY",), "CC-BY-{}"), (("CC-BY-SA",), "CC-BY-SA-{}"), (("CC-BY-NC",), "CC-BY-NC-{}"), (("CC-BY-ND",), "CC-BY-ND-{}"),
]
#: Sentences that go with a licence but don't name one.
ASIDE = {"ApacheURL", "ApacheURLs", "ApacheObtainURL", "ApacheObtainURLs", "AsIsWhole", "ApacheSee", "BSDSource", "BSDBinary", "GNUAddress", "ApacheMembers", "BoostCopy", "BoostCopies",
         *(kind + name for kind in ("GPL", "LGPL", "AGPL") for name in ("See", "Copy", "CopyLibrary", "URL"))}
LEAD = re.compile(r"^(this (work|file|software|program|library|document|project) is |(it|all content) is |source code )")
VERSION = re.compile(r"\b\d+(?:\.\d+)*\b")
HOLDER = re.compile(r"^neither the name of .{1,200}? nor\b")
#: Beginnings that may still become a known sentence: a lead, or a holder's name.
OPEN = re.compile(r"(this|it|all|source)( \w+){0,2}|neither the name of .{1,200}")
CUT = re.compile(rb"(?<=[.:;!?])\s+|\n\s*\n|\n(?=[\s#*/]*[A-Z])")
SPDX = re.compile(rb"(SPDX-License-Identifier:[ \t]*[(\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(\w.+-]+\)*)*)")
HINT = re.compile(rb"licen[sc]e|permission|redistribut|endorse|free software|unencumbered|any later version", re.I)
FOUND = "struct<licenses: array<string>, sentences: array<string>, n_unknown: int>"


def _plain(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+|\$", VERSION.sub(" $ ", text.lower())))


KNOWN = {LEAD.sub("", text): name for name, text in SENTENCES.items()}
#: Every beginning of a known sentence, in whole words.
STARTS = {" ".join(words[:n]) for text in KNOWN for words in [text.split()] for n in range(1, len(words) + 1)}


def sentence_at(pieces: list[bytes], i: int) -> tuple[str | None, str, int]:
    """The longest licence sentence that starts with piece ``i``, or None, the version it names, and the piece after it."""
    name, version, end, text = None, "", i + 1, ""
    for j in range(i, len(pieces)):
        text += " " + pieces[j].decode()
        plain = LEAD.sub("", HOLDER.sub("neither the name of the copyright holder nor", _plain(text)))
        if plain in KNOWN:
            name, version, end = KNOWN[plain], next(iter(VERSION.findall(text)), ""), j + 1
        if plain not in STARTS and not OPEN.fullmatch(plain):
            break
    return name, version, end


def spdx_licences(expression: str) -> list[str]:
    """The licences of an SPDX expression, written as those of sentences are."""
    names = re.findall(r"[A-Za-z0-9][\w.+-]*", re.sub(r"\bWITH\s+\S+|\b(AND|OR)\b", " ", expression))
    return [re.sub(r"^([AL]?GPL-\d)\.0", r"\1", re.sub(r"\+$", "-or-later", n.rstrip(".")).removesuffix("-only")) for n in names]


def recognise(text: bytes) -> tuple[list[str], list[str], int]:
    """Licences of a text, its known licence sentences, and the number of unknown sentences that speak of a licence."""
    if not HINT.search(text):
        return [], [], 0
    found, unknown, i = [], 0, 0
    pieces = [p for part in SPDX.split(text) for p in ([part] if SPDX.fullmatch(part) else CUT.split(part))]
    hints = [bool(HINT.search(p)) for p in pieces] + [False]
    while i < len(pieces):
        name, version, end = None, "", i + 1
        if SPDX.fullmatch(pieces[i]):
            name, version = "SPDX", pieces[i].split(b":", 1)[1].decode()
        elif hints[i] or hints[i + 1]:  # a line may end before the word that tells
            name, version, end = sentence_at(pieces, i)
            unknown += name is None and hints[i]
        if name:
            found.append((name, version))
        i = end
    out, i = [], 0
    sentences = [n for n, _ in found]
    found = [f for f in found if f[0] not in ASIDE]
    names = [n for n, _ in found]
    while i < len(names):
        if names[i] == "SPDX":
            out += spdx_licences(found[i][1])
            i += 1
            continue
        for rule, licence in RULES:
            if tuple(names[i:i + len(rule)]) == rule:
                version = next((v for _, v in found[i:i + len(rule)] if v), "")
                out.append(licence.format(version))
                i += len(rule)
                break
        else:
            i += 1
    return list(dict.fromkeys(out)), sentences, unknown


def licenses(text: str):
    """Column of :func:`recognise` for each text, which is read whole however long; nothing is found in a null or empty one."""
    @arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = [recognise(t) for t in text_bytes(texts)]
        return pa.array([{"licenses": a, "sentences": b, "n_unknown": n} for a, b, n in rows], pa.struct(
            {"licenses": pa.list_(pa.string()), "sentences": pa.list_(pa.string()), "n_unknown": pa.int32()}))

    return scan(text)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licences it names, its licence sentences in order, and how many are unknown."""
    return read_table(spark, folder, "documents").select("doc_id", licenses("text").alias("found")).select("doc_id", "found.*")
