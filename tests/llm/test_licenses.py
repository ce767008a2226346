"""Licence notices against a plain search over all runs of word pairs, and in the places where real texts hold them."""
import re

import pytest

from roadpulse.llm import licenses


def plain(text, match=0.8):
    """(line, license, dice) of every notice, from the definition."""
    found = [(w, k) for k, line in enumerate((text or "").split("\n")) for w in re.findall(r"[^\W_]+", line.lower())]
    pairs = [f"{a} {b}" for (a, _), (b, _) in zip(found, found[1:])]
    runs = []
    for license, notice in licenses.TEMPLATES:
        known = set(licenses.word_pairs(notice))
        own = [p in known for p in pairs] + [False]
        for start in [i for i, hit in enumerate(own) if hit and not (i and own[i - 1])]:
            options = []
            for end in [j for j in range(start, len(pairs)) if own[j] and not own[j + 1]]:
                shared, other = len(set(pairs[start:end + 1]) & known), own[start:end + 1].count(False)
                dice = 2 * shared / (shared + other + len(known))
                if dice >= match - 1e-12:
                    options.append((other + len(known) - 2 * shared, -dice, license, start, end, found[start][1]))
            runs += [min(options)] if options else []
    kept = []
    for run in sorted(runs):
        if all(run[4] < k[3] or k[4] < run[3] for k in kept):
            kept.append(run)
    return sorted((r[5], r[2], round(-r[1], 9)) for r in kept)


def notices(spark, texts):
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [sorted((r.line, r.license, round(r.dice, 9)) for r in rows if r.doc_id == k) for k in range(len(texts))]


def test_notices_equal_plain_search(spark):
    known = [notice for _, notice in licenses.TEMPLATES]
    texts = [None, "", "\n\n", "License", "under the under the under the MIT License", "the software " * 200, *known,
             *(f"Some prose before.\n{n.upper()}\nand after it" for n in known),
             *(" ".join(w for k, w in enumerate(n.split()) if k % 9 != 5) for n in known),
             "Licensed under the new Apache License Version 2 0", "© 2020 all RIGHTS  reserved\nAll rights reserved",
             " ".join(known)]
    got = notices(spark, texts)
    assert got == [plain(t) for t in texts]
    for k, (license, _) in enumerate(licenses.TEMPLATES):
        assert [(r[1], r[2]) for r in got[6 + k]] == [(license, 1.0)]


@pytest.mark.parametrize("text, want", [
    ("Copyright (c) 2024 Example Ltd. All rights reserved.", [(0, "All-Rights-Reserved")]),
    ("Prose that goes on for a while. This library is released under the MIT License. And more prose after it, too.",
     [(0, "MIT")]),
    ("Intro\nThis work is licensed under the GNU\nGeneral Public License, version 3.\nEnd", [(1, "GPL-3.0")]),
    ("This program is licensed under the GNU General Public License, version 3.", [(0, "GPL-3.0")]),
    ("MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
     "of this software and associated documentation files (the \"Software\"), to deal\n"
     "in the Software without restriction, including without limitation the rights\n"
     "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
     "copies of the Software, and to permit persons to whom the Software is\n"
     "furnished to do so, subject to the following conditions:\n", [(2, "MIT")]),
    ("# you may not use this file except in compliance with the License.\n# You may obtain a copy of the License at\n#\n"
     "#     http://www.apache.org/licenses/LICENSE-2.0\n#\n# Unless required by applicable law or agreed to in writing, software\n"
     "# distributed under the License is distributed on an \"AS IS\" BASIS,\n# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
     "either express or implied.\n# See the License for the specific language governing permissions and\n"
     "# limitations under the License.", [(0, "Apache-2.0")]),
    ("The licence of this software permits copying, and the author keeps all other rights.", []),
])
def test_notices_in_real_places(spark, text, want):
    assert [r[:2] for r in notices(spark, [text])[0]] == want


def test_rows_without_or_with_equal_ids_are_judged_apart(spark):
    rows = [(None, "All rights"), (None, "reserved."), (1, "All rights reserved."), (1, "All rights reserved.")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, "All-Rights-Reserved")] * 2


def test_every_match_holds_an_anchor():
    known = [["a bb", "bb ccc", "ccc dd", "dd a"], ["all rights", "rights reserved"], ["xx yy"]]
    chosen = set(licenses.anchors(known, 0.8))
    for pairs in known:
        without = [p for p in pairs if not set(p.split()) & chosen]
        # Even a line with exactly these pairs and nothing else stays below the threshold.
        assert 2 * len(without) / (len(without) + len(pairs)) < 0.8
