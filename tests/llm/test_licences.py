import random
import textwrap

from courtside.llm.licences import TEXTS, ordinary_paragraphs, scan_licences, train_licences
from tests.llm.documents import ODD_TEXTS, frame, prose

# Wordings that the classifier is not trained on, made up for the test
NOTICES = {
    "This project is licensed under the Apache License, Version 2.0, see the website.": "Apache-2.0",
    "All code here is released under the MIT License.": "MIT",
    "Text available under the Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA",
    "Distributed under the GNU General Public License, version 2 or later.": "GPL",
    "Licensed under the Pinewood Source License.": "unknown",
}


def test_notices_are_found_where_they_stand(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for i in range(200):
        lines = [prose(rng, "aa", rng.randint(3, 30)) for _ in range(rng.randint(0, 5))]
        if i % 4 == 0:
            notice = rng.choice(list(NOTICES))
            place = rng.randint(0, len(lines))
            lines.insert(place, notice)
            want[i] = (place, NOTICES[notice], notice)
        rows.append((i, "\n".join(lines), None, None))
    docs = frame(spark, rows)
    model = train_licences(ordinary_paragraphs(docs))
    found = scan_licences(docs, model).collect()
    assert {r.doc_id: (r.paragraph, r.family, r.notice) for r in found} == want
    assert len(found) == len(want)


def test_odd_rows(spark):
    rows = [(i, t, None, None) for i, t in enumerate(ODD_TEXTS)]
    odd = frame(spark, rows + [(50, "\n\nMIT License terms\n", None, None)] * 2)
    model = train_licences(ordinary_paragraphs(odd))
    assert [(r.doc_id, r.paragraph) for r in scan_licences(odd, model).collect()] == [(50, 2)] * 2
    assert scan_licences(odd.limit(0), train_licences([])).collect() == []


def test_notices_inside_long_lines(spark):
    rng = random.Random(6)
    plain = [prose(rng, "aa", 100) for _ in range(60)]
    rows = [(i, f"{plain[i]} {notice} {plain[i + 20]}", None, None) for i, notice in enumerate(NOTICES)]
    rows += [(10, f"{plain[10]} Released under the MIT License.", None, None),
             (11, f"Released under the MIT License. {plain[11]} Data licensed under CC BY 4.0.", None, None),
             (12, " ".join(plain), None, None)]
    found = scan_licences(frame(spark, rows), train_licences(plain)).collect()
    want = [(i, family) for i, family in enumerate(NOTICES.values())]
    assert sorted((r.doc_id, r.family) for r in found) == want + [(10, "MIT"), (11, "CC-BY"), (11, "MIT")]
    assert [r.notice for r in found if r.doc_id == 10] == ["Released under the MIT License"]


def test_standard_texts_are_found_however_they_are_wrapped(spark):
    rng = random.Random(7)
    plain = [prose(rng, "aa", 40) for _ in range(60)]
    rows, want = [], []
    for i, family in enumerate(TEXTS):
        for j, width in enumerate([10_000, 76, 40]):
            lines = textwrap.wrap(TEXTS[family][0], width)
            if j == 2:  # as a comment in code
                lines = [f" * {line}" for line in lines]
            rows.append((3 * i + j, "\n".join(["Copyright (c) 2020 the authors", "", *lines, "", *plain[:2]]), None, None))
            want.append((3 * i + j, family))
    found = scan_licences(frame(spark, rows), train_licences(plain)).collect()
    assert sorted({(r.doc_id, r.family) for r in found}) == want
    assert all(r.paragraph >= 2 for r in found)


def test_talk_about_licences_is_no_notice(spark):
    # sentences made up for the test
    talk = ["His fishing licence was only valid until the end of the month.", "The band sold the rights to its first record.",
            "Open source licenses differ in what they ask of those who copy the code.",
            "The museum gave permission to photograph the paintings, but the copyright stays with the heirs.",
            "Drivers without a license must pay a fine\nand may lose the right to drive."]
    rng = random.Random(8)
    docs = frame(spark, [(i, t, None, None) for i, t in enumerate(talk)])
    assert scan_licences(docs, train_licences([prose(rng, "aa", 30) for _ in range(50)])).collect() == []
