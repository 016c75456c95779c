"""Unusual input for the text operators: broken tags, long runs, disguises, ties, short items and long codes."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<p class="a"">Hello</p><p>World</p>', "Hello\n\nWorld"),
        ("<p title=it's>Hello</p>", "Hello"),
        ('<a href="x>y" title = \'a"b\'>Hello</a> <b x==">" y>z</b>', 'Hello " y>z'),
        ("a<!-->b<!--->c<!-- no -->d<!-- no --!>e<!-- to the end", "abcde"),
        ("<dialog>shut</dialog><dialog open>Open</dialog>", "Open"),
        ("<ruby>字<rp>(</rp><rt>ji</rt><rp>)</rp></ruby>", "字ji"),
        ("<div style='visibility:hidden'>no<b style='visibility: visible'>Yes<i>too</i></b><ul><li>no</ul></div>after", "Yestoo\n\nafter"),
        ("<button>Go</button> <input type=submit value='Send it'> <input type=submit> <input type=hidden value=no><input value=typed>", "Go Send it Submit typed"),
    ],
)
def test_pages_show_what_a_browser_shows(html, text):
    from adspark.llm.page_text import render

    assert render(html) == text


def test_broken_pages_take_linear_time():
    from adspark.llm.page_text import render

    start = time.monotonic()
    for part in ("<a =", '<a x="', "<a x= ", "<!--", "<", "='"):
        render(part * 100_000)
    assert time.monotonic() - start < 60


def plain_by_pattern(text):
    """The patterns of plain personal data as they are defined, failing matches dropped afterwards."""
    found = [("email", m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
        if 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append(("card", m.start(), m.end()))
    found += [("phone", m.start(), m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_plain_personal_data_equals_the_patterns():
    from adspark.llm.personal_data import find_spans

    rng = random.Random(8)
    # Made-up fragments, put together at random.
    parts = ["a", "b.c", "@", "x.org", ".", "-", " ", "  ", "12", "255", "256", "0", "4111 1111", "4111-1111-", "+49", "+", "(", ")", "é", "٣", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert sorted(s[:3] for s in find_spans(text) if not s[3]) == plain_by_pattern(text), text


def test_disguised_addresses_are_redacted_whole(spark):
    from adspark.llm.personal_data import find_spans, personal_data

    # The first address has a Cyrillic letter. All are made up.
    texts = ["to jаne@example.com now", "to john dot doe@example.com now", "to jane (at) example.com now", "jane@example.com"]
    rows = personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), redact=True).collect()
    assert [r.text for r in rows] == ["to [email] now"] * 3 + ["[email]"]
    assert ("email", 5, 19, False) in find_spans(texts[0]) and ("email", 3, 19, True) in find_spans(texts[0])


def test_long_runs_take_linear_time():
    from adspark.llm.personal_data import find_spans

    start = time.monotonic()
    for run in (" ", "( ", " at ", " dot ", "1 ", "1.", "a.", "+", "@"):
        find_spans("(x " + run * (1_000_000 // len(run)) + " y) zero")
    assert time.monotonic() - start < 90


def test_repairs_are_the_same_wherever_a_conversation_is_cut():
    from adspark.llm import chat

    rng = random.Random(9)
    for _ in range(3000):
        turns = [rng.randrange(4) for _ in range(rng.randrange(2, 12))]
        at = sorted(rng.sample(range(1, len(turns)), min(2, len(turns) - 1)))
        parts = [turns[a:b] for a, b in zip([0, *at], [*at, len(turns)], strict=True)]
        ends = chat.join_stretches([(i, 5, chat.through(part)) for i, part in enumerate(parts)])
        pieces = [chat.repair(part, *ends[i][:2]) for i, part in enumerate(parts)]
        assert sum(pieces, []) == chat.repair(turns)


def test_short_items_are_found_with_other_numbers(spark):
    from adspark.llm.contamination import benchmark_matches

    items = ["What is 5 plus 7 apples?", "Who was Ada?", "add 3 to 3 and then stop"]
    texts = ["So: What is 8 plus 9 apples? Many.", "Who was Bob? And who was Ada?", "add 4 to 5 and then stop. add 6 to 6 and then stop.", "Who was Bob?", "add 4 to 5 and then stop"]
    frame = lambda rows, key: spark.createDataFrame(list(enumerate(rows)), f"{key} bigint, text string")
    found = benchmark_matches(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [(0, 0, False), (1, 1, True), (2, 2, False)]


def test_codes_of_long_vectors_use_every_component(spark):
    from adspark.llm.code_search import nearest_codes, sign_codes

    rng = np.random.default_rng(4)
    made = rng.normal(size=(200, 150)).round(3)
    made[:, :64] = 1.0  # only later components tell them apart
    rows = [(i, v) for i, v in enumerate(made.tolist())] + [(900, None), (901, [])]
    codes = sign_codes(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = nearest_codes(codes, codes.where("vec_id % 20 = 0 and vec_id < 200"), 5).orderBy("query_id", "rank").collect()
    signs = np.vstack([made > 0, np.zeros((1, 150), bool)])
    expected = []
    for q in range(0, 200, 20):
        distances = (signs != signs[q]).sum(1).tolist()
        near = sorted((d, 901 if i == 200 else i) for i, d in enumerate(distances) if i != q)[:5]
        expected += [(q, n, i, d) for n, (d, i) in enumerate(near, 1)]
    assert [tuple(r) for r in found] == expected


def test_encoding_by_pieces_equals_the_library_on_whole_texts():
    from adspark.llm.token_archive import LibraryEncoder

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = LibraryEncoder(file.read())
    rng = random.Random(4)
    parts = ["a", "Word", "é", "日本", " ", " ", " ", "  ", "\n", "\n\n", " \n", "\t", ".", "!!", "'s", "'", "9", "12", "<|endoftext|>", "-", "\x00", "\x1c", "　", "😀"]
    texts = ["", " ", "a ", "a\nb c\nd. e"] + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)]
    assert encoder.by_piece and encoder.encode(texts) == encoder._ids(texts) and encoder.encode([]) == []
