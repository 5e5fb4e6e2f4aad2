from __future__ import annotations

import random

from fleetcast.llm.line_templates import drop_recurring_lines


def test_boilerplate_goes_and_content_stays(spark):
    rng = random.Random(6)
    prose = lambda: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}{'xyz'[rng.randrange(3)]}" for _ in range(rng.randint(9, 30)))
    names = ["ann", "bo", "cy", "dee", "eve", "flo", "gus", "hal"]
    passage = prose() + " " + prose()
    rows, content = [], {}
    for i in range(40):
        own = [prose() for _ in range(4)]
        content[i] = own
        shared = [f"Posted on 2024-01-{i:02d} by the site editor named {names[i % 8]} in the news section", passage, "All rights reserved."]
        rows.append((i, "\n".join([own[0], shared[0], own[1], "", shared[1], *own[2:], shared[2] if i % 2 else "ok"]), i))
    copy = "\n".join(prose() for _ in range(5))
    rows += [(100 + i, copy, 0) for i in range(6)] + [(200, None, 0), (201, "", 0), (None, f"{passage}\nmine alone it is", 0)]
    rows += [rows[5], (202, "x" * 200_000, 0), (203, passage, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int").repartition(3)
    got = drop_recurring_lines(docs).collect()
    assert len(got) == len(rows)
    text = {r.doc_id: r.text for r in got}
    for i, own in content.items():
        assert [line for line in text[i].split("\n") if line in own] == own
    # the first of each template stays
    assert sum(passage in (t or "") for t in text.values()) == 1 and passage in text[0]
    assert sum("Posted on" in (t or "") for t in text.values()) == 1
    assert sum("All rights" in (t or "") for t in text.values()) == 1
    assert all(text[100 + i] == copy for i in range(6))
    assert (text[200], text[201], text[None], text[202], text[203]) == (None, "", "mine alone it is", "x" * 200_000, "")
    assert [r.dropped_lines for r in got if r.doc_id == 5] == [3, 3]
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def _prose(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(words))


def test_short_lines_and_lines_without_spaces_count(spark):
    rng = random.Random(7)
    notice = "版权所有未经许可不得转载第"
    own = [f"{_prose(rng, 20)}\n2024年{_prose(rng, 9).replace(' ', '')}" for _ in range(6)]
    docs = spark.createDataFrame([(i, f"{x}\n\nRead more\n\r\n{notice}{i}页") for i, x in enumerate(own)], "doc_id long, text string")
    text = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert text == {i: f"{x}\n\nRead more\n\r\n{notice}0页" if i == 0 else f"{x}\n\n\r" for i, x in enumerate(own)}


def test_notice_goes_from_short_pages_but_copies_stay(spark):
    rng = random.Random(8)
    notice, own = _prose(rng, 60), [_prose(rng, 20) for _ in range(12)]
    article = [_prose(rng, 60) for _ in range(6)]
    copies = ["\n".join([*article[:i], f"{article[i]} edited", *article[i + 1 :]]) for i in range(5)]
    rows = [(i, f"{x}\n{notice}") for i, x in enumerate(own)] + [(100 + i, x) for i, x in enumerate(copies)]
    text = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [text[i] for i in range(12)] == [f"{own[0]}\n{notice}", *own[1:]]
    assert [text[100 + i] for i in range(5)] == copies


def test_template_is_found_among_many_lines_with_its_opening(spark):
    rng = random.Random(9)
    thanks = [f"Thanks to our reader {_prose(rng, 1)} for sending in this picture" for _ in range(40)]
    others = [f"Thanks to our {_prose(rng, 7)}" for _ in range(400)]
    rows = [(i, f"{_prose(rng, 20)}\n{line}") for i, line in enumerate(thanks + others)]
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.dropped_lines} == set(range(1, 40))
