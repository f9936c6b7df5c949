"""Mixing, resampling and licence scans on small rows made up for the test."""

import random

import numpy as np
import pytest

from eventide.llm.licenses import licenses, recognise
from eventide.llm.mixing import fit_rates, mix, mixed_documents, rate_column
from eventide.llm.resampling import nth_largest, resample

LETTERS = {"en": "thewasing ", "de": "dßüicher ", "fr": "éèauxle "}


def text(rng, lang, n=300):
    return "".join(rng.choices(LETTERS[lang], k=n))


def test_expected_tokens_meet_targets(spark):
    rng = random.Random(8)
    rows = [(i, text(rng, lang), lang) for i in range(900) for lang in [rng.choice(["en"] * 7 + ["de", "de", "fr"])]]
    rows += [(1000, text(rng, "en", 3000) + "\n" + text(rng, "fr", 3000), None), (1001, None, "en"), (1002, "", None), (None, text(rng, "de"), "de"), rows[0]]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, lang string, rate int").repartition(3)
    want = {"en": 0.4, "de": 0.3, "fr": 0.3, "xx": 0.5}
    out = mix(docs, want)
    assert out.columns == ["doc_id", "text", "lang", "tokens", "shares", "rate", "copies"]
    got = out.collect()
    assert len(got) == len(rows) and all(r.rate >= 0 for r in got)
    total = sum(r.tokens for r in got)
    for k, lang in enumerate(("de", "en", "fr")):
        assert sum(r.rate * r.tokens * r.shares[k] for r in got) / total == pytest.approx(want[lang], abs=2e-3)
        assert sum(r.copies * r.tokens * r.shares[k] for r in got) / total == pytest.approx(want[lang], abs=0.05)
    both = next(r for r in got if r.doc_id == 1000)
    english, french = (len(x.encode()) for x in rows[900][1].split("\n"))
    assert both.shares[1] == pytest.approx(english / (english + french), abs=0.01) and sum(both.shares) == pytest.approx(1)
    assert {(r.rate, r.copies) for r in got if not r.tokens} == {(1.0, 1)}
    copied = mixed_documents(docs, want)
    assert copied.columns == docs.columns and copied.count() == sum(r.copies for r in got)


def test_tokens_are_words(spark):
    texts = ["\n", "a b\n", "\t a\x0bb \r\n c", "", None, "one", "\u00a0 x"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.tokens for r in mix(docs).collect()}
    assert got == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}


def test_unreachable_targets_end_as_near_as_can_be(spark):
    rows = spark.createDataFrame([(10, [0.5, 0.5])] * 4, "tokens long, shares array<double>")
    steps = fit_rates(rows, np.array([0.9, 0.1]))
    rate = rows.select(rate_column("shares", steps)).first()[0]
    assert rate == pytest.approx(1, abs=1e-3)
    mixed = spark.createDataFrame([(10, [0.9, 0.1]), (10, [0.4, 0.6])], "tokens long, shares array<double>")
    with pytest.raises(RuntimeError, match="allow more"):
        fit_rates(mixed, np.array([0.5, 0.5]), max_steps=0)


def test_mixing_without_rows_or_labels(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
    assert mix(spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")).first().copies == 1


def test_resampling_prefers_what_is_like_the_target(spark):
    rng = random.Random(9)
    good, bad = [f"g{i}" for i in range(80)], [f"b{i}" for i in range(80)]
    rows = [(i, " ".join(rng.choices(good if i % 3 else bad, k=50))) for i in range(600)] + [(900, None), (None, "g1 g2"), (901, ""), (1, "g1 " * 30), (1, "g1 " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i,) for i in range(0, 300) if i % 3] + [(None,)], "doc_id long")
    out = resample(docs, labels, 0.6).collect()
    assert len(out) == len(rows) and abs(sum(r.kept for r in out) - 0.6 * len(rows)) <= 1.5
    assert not any(r.kept for r in out if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0)
    assert resample(docs.limit(0), labels, 0.6).collect() == []


def test_nth_largest(spark):
    values = [float(x * x % 97) for x in range(500)] + [1e9, -1e9]
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    for share in (0.01, 0.3, 0.77, 1.0):
        assert nth_largest(rows, "v", share, 16) == sorted(values, reverse=True)[round(share * len(values)) - 1]


def test_licences(spark):
    cases = [
        ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]), ("x y.\nThis work is licensed under the GNU General Public License, version 3.\nz", ["GPL-3"]),
        ("Some words. Licensed under CC BY-NC 4.0. More", ["CC-BY-NC-4.0"]), ("Released under the MIT License.\n" * 3, ["MIT"]), (None, []), ("", []),
        ("a license to ill " * 9000, []), ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
         "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", ["BSD-3-Clause"]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")
    for r in docs.select("doc_id", licenses("text").alias("f")).collect():
        assert r.f.licenses == cases[r.doc_id][1], cases[r.doc_id][0][:80]


APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
"""
MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.

    You should have received a copy of the GNU General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
LGPL = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 *
 * This library is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
 * Lesser General Public License for more details.
 *
 * You should have received a copy of the GNU Lesser General Public
 * License along with this library; if not, write to the Free Software
 * Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA  02110-1301  USA
"""
MEMBERS = """# Licensed to the Apache Software Foundation (ASF) under one
# or more contributor license agreements.  See the NOTICE file
# distributed with this work for additional information
# regarding copyright ownership.  The ASF licenses this file
# to you under the Apache License, Version 2.0 (the
# "License"); you may not use this file except in compliance
# with the License.  You may obtain a copy of the License at
#
#   http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing,
# software distributed under the License is distributed on an
# "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
# KIND, either express or implied.  See the License for the
# specific language governing permissions and limitations
# under the License.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
EPL = """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0/
"""
BOOST = """// Distributed under the Boost Software License, Version 1.0.
// (See accompanying file LICENSE_1_0.txt or copy at
// http://www.boost.org/LICENSE_1_0.txt)
"""
ENDORSE = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


@pytest.mark.parametrize("notice, names", [
    (APACHE, ["Apache-2.0"]), (MIT, ["MIT"]), (MIT.partition("\n\n")[2], ["MIT"]), (GPL, ["GPL-3-or-later"]), (MPL, ["MPL-2.0"]), (BSD, ["BSD-2-Clause"]),
    (BSD + ENDORSE, ["BSD-3-Clause"]), (BSD + ENDORSE.replace("the copyright holder", "Some University"), ["BSD-3-Clause"]),
    (GPL.replace("software:", "software;").replace("version 3", "version 2"), ["GPL-2-or-later"]), (GPL.replace("GNU General", "GNU Lesser General"), ["LGPL-3-or-later"]),
    (LGPL, ["LGPL-2.1-or-later"]), (MEMBERS, ["Apache-2.0"]), (ISC, ["ISC"]), (ISC.replace("and/or", "and"), ["ISC"]), (EPL, ["EPL-2.0"]), (BOOST, ["BSL-1.0"]),
    ("This is free and unencumbered software released into the public domain.\n", ["Unlicense"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0\nInternational License.", ["CC-BY-NC-SA-4.0"]),
    ("This work is licensed under the Creative Commons Attribution 3.0 Unported License.", ["CC-BY-3.0"]),
    ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint x;", ["GPL-2", "MIT"]), ("# SPDX-License-Identifier: Apache-2.0\nimport os", ["Apache-2.0"]),
])
def test_standard_notices(notice, names):
    for text in (notice, "\n\n".join(" ".join(p.replace("#", " ").split()) for p in notice.replace("#\n", "\n").split("\n\n"))):
        found, _, unknown = recognise(text.encode())
        assert (found, unknown) == (names, 0), text
