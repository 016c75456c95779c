"""The text operators against brute force, exact round trips and the tokenizers library, on small rows with odd ones."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

ODD = [None, "", " ", "one", "a\x00b", "🎉 ½ é\r\n\t x", "word " * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    parts = ["a", "the", " ", "  ", "\n", ",", ".\nThe", "don't", "'s", "12", "é", "日", "\x85", "<|endoftext|>", "\t", " word"]
    return ODD + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(4)


def test_byte_pairs_match_the_library_and_decode(spark, vocabulary, library, texts):
    from adspark.llm.bpe import decode_texts, encode_texts

    rows = decode_texts(encode_texts(docs(spark, texts), vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)
    clashing = docs(spark, texts[:9]).selectExpr("*", "1 as ids", "2 as decoded")
    once = encode_texts(clashing, vocabulary, decoded_col="decoded").select("doc_id", "ids", F.col("decoded").alias("text"))
    assert sorted(once.collect()) == sorted(r for r in rows if r.doc_id < 9)


def test_remembered_values_stay_within_their_memory():
    from adspark.llm.pieces import Remembered

    made = []
    squares = Remembered(lambda i: made.append(i) or i * i, most_bytes=40_000)
    assert all(squares[i % 7 if i % 2 else i] == (i % 7 if i % 2 else i) ** 2 for i in range(5000))
    assert len(squares) + len(squares.older) < 400 and made.count(3) == 1


def test_archive_gives_back_every_document(spark, vocabulary, library, texts, tmp_path):
    from adspark.llm.token_archive import read_token_archive, write_token_archive

    files = write_token_archive(docs(spark, texts), vocabulary, str(tmp_path), end_id=0)
    start = 0
    for r in sorted(read_token_archive(files, str(tmp_path)).collect()):
        ids = [*library.encode(texts[r.id] or "", add_special_tokens=False).ids, 0]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert [r.id for r in read_token_archive(files, str(tmp_path), [7]).collect()] == [7]
    assert read_token_archive(write_token_archive(docs(spark, texts).limit(0), vocabulary, str(tmp_path)), str(tmp_path)).count() == 0


def test_frames_are_read_apart_and_damage_is_found():
    import io

    import zstandard

    from adspark.llm.token_archive import FRAME_BYTES, ArchiveReader, ArchiveWriter

    class Stream(io.BytesIO):
        size = lambda self: len(self.getvalue())
        close = lambda self: None

    stream, long = Stream(), os.urandom(2 * FRAME_BYTES + 400)
    writer = ArchiveWriter(stream)
    for i, ids in enumerate([b"", long, b"\1\0\0\0"]):
        writer.add(i, ids)
    writer.close()
    reader = ArchiveReader(stream)
    assert [reader.tokens(i) for i in range(3)] == [b"", long, b"\1\0\0\0"]
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(stream.getvalue()), read_across_frames=True).read()
    assert plain == long + b"\1\0\0\0"
    # Damaged on purpose for the test.
    data = bytearray(stream.getvalue())
    data[100] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        ArchiveReader(Stream(data)).tokens(1)


def test_piece_counts_match_greedy_matching():
    from adspark.llm.word_pieces import PieceCounter

    rng = random.Random(2)
    for _ in range(60):
        begin, inside = ({"".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(rng.randrange(1, 9))} for _ in range(2))
        counter = PieceCounter(begin, inside)
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randrange(1, 12)))
            at = n = 0
            while at < len(word):
                size = next((k for k in range(len(word) - at, 0, -1) if word[at : at + k] in (inside if at else begin)), 0)
                if not size:
                    n = 1
                    break
                at, n = at + size, n + 1
            assert counter.count(word) == n, (begin, inside, word)


def test_near_duplicates_match_all_pairs(spark):
    from adspark.llm.near_duplicates import near_duplicates

    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    bases = [rng.choices(words, k=rng.choice([6, 40, 200])) for _ in range(12)]
    common = rng.choices(words, k=60)
    texts = list(ODD) + ["A b\tC d", "a B c D", "a b c d e"]
    for _ in range(260):
        own = list(rng.choice(bases))
        for _ in range(rng.randrange(6)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own + common * (rng.random() < 0.3)))
    texts += texts[20:30]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs(spark, texts)).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert near_duplicates(docs(spark, texts).limit(0)).count() == 0


def _components(texts):
    """Component of each text by comparing all pairs, and whether any two are similar."""
    sets = []
    for t in texts:
        w = t.split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)})
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    return label


def test_near_duplicates_among_parts_and_versions_of_one_text(spark):
    from adspark.llm.near_duplicates import near_duplicates

    rng = random.Random(31)
    whole = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(300):
        start, size = rng.randrange(60), rng.randrange(60, 151)
        own = whole[start : start + size]
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = f"x{rng.randrange(4)}"
        texts.append(" ".join(own))
    found = {r.doc_id: r.component_id for r in near_duplicates(docs(spark, texts)).collect()}
    assert found == dict(enumerate(_components(texts)))


def test_texts_from_one_template_are_not_compared_with_each_other(spark, monkeypatch):
    from adspark.llm import near_duplicates as module

    kept = []
    search = module.further_pairs
    monkeypatch.setattr(module, "further_pairs", lambda *args: kept.append(search(*args)) or kept[-1])
    template = [f"t{i}" for i in range(100)]
    for size in (100, 200):
        texts = [" ".join(template + [f"own{i}x{k}" for k in range(14)]) for i in range(size)]
        rows = module.near_duplicates(docs(spark, texts)).collect()
        assert all(r.doc_id == r.component_id for r in rows)
        assert kept[-1].count() == 0


def test_plain_and_disguised_personal_data(spark):
    from adspark.llm.personal_data import personal_data

    # All identifiers are made up for the test.
    texts = [
        "a@b.co, 10.0.0.1 and 300.1.1.1", "call +1 (202) 555-0100 now", "4111 1111 1111 1111 or 4111 1111 1111 1112",
        "jane (at) example (dot) com", "jаne＠example.com", "ten dot ten; look at the dot on top", "10 dot 0 dot 0 dot 1", None, "",
    ]
    rows = {r.doc_id: r for r in personal_data(docs(spark, texts), redact=True).collect()}
    got = [[(s.kind, texts[i][s.start : s.end], s.disguised) for s in rows[i].spans] for i in range(len(texts))]
    assert got == [
        [("email", "a@b.co", False), ("ip", "10.0.0.1", False)], [("phone", "+1 (202) 555-0100", False)], [("card", "4111 1111 1111 1111", False)],
        [("email", texts[3], True)], [("email", texts[4], True)], [], [("ip", texts[6], True)], [], [],
    ]
    assert rows[0].text == "[email], [ip] and 300.1.1.1" and rows[7].text is None


def test_each_disguise_is_found_without_other_signs():
    from adspark.llm.personal_data import find_spans

    # All identifiers are made up for the test.
    bold = "".join(chr(0x1D41A + ord(c) - 97) for c in "jane")
    for kind, text in [
        ("email", f"{bold}@example.com"), ("phone", "plus 49 151 23456789"), ("phone", "+49 151 two 3456789"), ("phone", "+49 151 two three 456789"),
        ("phone", "+49 151 \u09e8\u09e9\u09ea\u09eb\u09ec\u09ed\u09ee"), ("phone", "+\u0e54\u0e59 151 2345678"), ("ip", "10.0.0.f\u0131ve"),
    ]:
        assert find_spans(f"so {text}, yes") == [(kind, 3, 3 + len(text), True)], text


def test_spelled_addresses_of_all_countries_are_found_but_not_prose():
    from adspark.llm.personal_data import find_spans

    # All addresses are made up for the test.
    for text in ["jane at example dot ca", "jane at example dot ch", "jane7 at example dot it", "jane at my-example dot no", "jane dot doe at example dot at"]:
        assert [s[0] for s in find_spans(f"Ask {text}, please")] == ["email"], text
    for text in ["Look at the dot in the middle", "We stared at one dot to the left", "Point at that dot. No, at this dot is best"]:
        assert find_spans(text) == [], text


def test_page_text_lays_out_blocks_lists_and_tables():
    from adspark.llm.page_text import render

    html = "<title>t</title>Hi<b> you</b><p>One<p>Two<ul><li>a<li>b</ul><table><tr><td>long cell<td>1<tr><td>x<td>2</table><p hidden>no<script>1<2</script>"
    assert render(html) == "Hi you\n\nOne\n\nTwo\n\n- a\n- b\n\nlong cell  1\nx          2"
    assert render("") == "" and render("<div>" * 20000 + "x") == "x"


def test_page_text_has_formulas_drawings_and_form_contents():
    from adspark.llm.page_text import render

    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>\\frac</annotation></semantics></math>"
    assert render(f"So {formula}.") == "So x=1 2."
    drawing = "<svg><title>no</title><defs/><desc>no</desc><path d='M0'/><defs><text>no</text></defs><text>North</text><text>So<tspan>uth</tspan></text></svg>"
    assert render(f"<p>Map: {drawing} end") == "Map: North South end"
    assert render("<p>Note: <textarea>a &lt; b\n  c</textarea> end<textarea></textarea>") == "Note: a < b\n  c end"
    assert render("<p>In <select><option>May<option selected>June<option>July</select> only") == "In June only"
    assert render("<p>In <select><option disabled>Month<option>May</option><option>June</select> only") == "In May only"
    assert render("<select multiple><option>May<option>June</select>") == "May\nJune"


def test_benchmark_items_are_found_with_other_numbers(spark):
    from adspark.llm.contamination import benchmark_matches, without_benchmark

    item = "Tom has 5 apples and gives 3 apples to Ann each day before 5 people leave the big room now"
    texts = [f"So. {item}.", "So. " + item.replace("5", "7"), "So. " + item.replace("5", "7", 1), "nothing of the kind in this text at all", None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id bigint, text string")
    found = {r.doc_id: r.verbatim for r in benchmark_matches(docs(spark, texts), benchmark).collect()}
    assert found == {0: True, 1: False}
    assert sorted(r.doc_id for r in without_benchmark(docs(spark, texts), benchmark).collect()) == [2, 3, 4, 5]


def test_short_items_and_items_of_numbers_or_names_are_found_word_for_word(spark):
    from adspark.llm.contamination import benchmark_matches

    items = ["What is the capital of France?", "1 1 2 3 5 8 13 21 34 55 89", "THE OLD MAN AND THE SEA BY ERNEST HEMINGWAY", "7 + 5 = 12"]
    texts = [f"So: {item} And more words follow here." for item in items]
    texts += [items[0], "What is the capital of Spain?", "So: 1 1 2 3 5 8 13 22 35 57 92 and more", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = benchmark_matches(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.verbatim) for r in found) == [(0, 0, 1.0, True), (1, 1, 1.0, True), (2, 2, 1.0, True), (3, 3, 1.0, True), (4, 0, 1.0, True)]


def test_code_search_matches_brute_force(spark):
    from adspark.llm.code_search import nearest_codes

    rng = np.random.default_rng(3)
    codes = np.r_[rng.integers(-(2**63), 2**63 - 1, 300), np.full(40, 5), [0, -1]]
    df = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(None, 1), (999, None)], "vec_id bigint, code bigint")
    found = nearest_codes(df, df.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, len(codes), 20):
        distance = np.bitwise_count((codes ^ codes[q]).view(np.uint64)).astype(int)
        expected += [(q, n + 1, i, d) for n, (d, i) in enumerate(sorted((d, i) for i, d in enumerate(distance.tolist()) if i != q)[:7])]
    assert [tuple(r) for r in found] == expected


def test_chats_are_repaired_at_least_cost(spark):
    from adspark.llm import chat

    def cost(roles, path):
        return sum(chat.STEPS[r][a][b][0] for r, (a, _, b) in zip(roles, path, strict=True)) + chat.LAST[path[-1][2]]

    for roles in itertools.product(range(4), repeat=4):
        best = min(
            sum(chat.STEPS[r][a][b][0] for r, a, b in zip(roles, (0, *way), way, strict=False)) + chat.LAST[way[-1]]
            for way in itertools.product(range(1, 4), repeat=4)
        )
        assert cost(roles, chat.repair(list(roles))) == best
    # Turns made up for the test; the long conversation spans several partitions.
    turns = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", None), (2, 0, "assistant", "yes"), (None, None, None, "x")]
    turns += [(3, i, "assistant" if i % 2 else "user", str(i)) for i in range(2000)]
    rows = chat.format_chats(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).orderBy("place").collect()
    text = lambda c: "".join(r.piece for r in rows if r.conv_id == c)
    assert len(rows) == len(turns)
    assert text(1) == "<|im_start|>user\nhi\nthere<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert text(3) == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for _, _, r, t in turns[5:])


def test_toxic_terms_are_learnt_and_held_out_texts_recognised(spark):
    from adspark.llm.toxicity import fit_examples, score_toxicity

    # Invented words stand for insults.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=6))
    make = lambda bad: " ".join([word() for _ in range(30)] + ["zzgrr", "qqbah"] * bad)
    rows = [(i, make(i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    # Copies, rows that share an ID, and rows without an ID or a label.
    rows += [(1000 + i, rows[0][1], 1) for i in range(50)] + [rows[1], (1, "other text", 0), (None, "x", 1), (2000, "x", None)]
    labelled = spark.createDataFrame(rows, "id bigint, text string, toxic int")
    model = fit_examples(labelled.select("id", "text"), labelled.select("id", "toxic"))
    # Every different text counts once; ID 1 has two.
    assert sorted(model.ids.tolist()) == sorted([*range(400), 1])
    new = [make(True), make(False), None, ""]
    scores = {r.doc_id: r.score for r in score_toxicity(docs(spark, new), model).collect()}
    assert scores[0] > 0.8 and max(scores[i] for i in (1, 2, 3)) < 0.2
    none = fit_examples(labelled.select("id", "text").limit(0), labelled.select("id", "toxic").limit(0))
    assert score_toxicity(docs(spark, new), none).count() == 4


def test_neighbours_equal_those_of_a_full_comparison():
    from adspark.llm import toxicity

    rng = np.random.default_rng(6)
    terms, size = 3000, 900
    index = {str(i): i for i in range(terms)}

    def made(topic):
        at = np.unique(np.r_[rng.integers(0, 300, 40), rng.integers(300, terms, 5), 300 + topic * 250 + rng.integers(0, 250, 30)]).astype(np.int32)
        weights = rng.random(len(at)).astype(np.float32) + 0.1
        return at, weights / np.linalg.norm(weights)

    vectors = [made(i % 10) for i in range(size)] + [(np.zeros(0, np.int32), np.zeros(0, np.float32))]
    model = toxicity.Examples.build(index, np.ones(terms), np.arange(size + 1), np.zeros(size + 1), vectors, 15)
    asked = [made(i % 10) for i in range(130)] + vectors[:20] + vectors[-1:]
    skipped = 0
    for (at, weights), quick, full in zip(asked, model.cosines(asked), model.cosines(asked, True), strict=True):
        query = np.zeros(terms)
        query[at] = weights
        plain = np.array([query[a] @ w for a, w in vectors])
        assert np.allclose(plain[model.ids], full, atol=1e-6)
        assert model.nearest(quick)[0].tolist() == model.nearest(full)[0].tolist()
        skipped += not np.allclose(quick, full)
    assert skipped > 50


def test_index_of_examples_grows_with_their_words_only():
    from adspark.llm import toxicity

    size, own = 2000, 20
    # Each example has words that no other one has; blocks without them take no room.
    vectors = [(np.arange(own, dtype=np.int32) + i * own, np.full(own, own**-0.5, np.float32)) for i in range(size)]
    index = {str(i): i for i in range(size * own)}
    model = toxicity.Examples.build(index, np.ones(size * own), np.arange(size), np.zeros(size), vectors, 15)
    made = set(vars(model)) - {f.name for f in toxicity.fields(model)}
    assert sum(getattr(model, name).nbytes for name in made) < 20 * size * own
    assert [int(np.argmax(c)) for c in model.cosines(vectors[-3:])] == [int(np.flatnonzero(model.ids == i)[0]) for i in range(size - 3, size)]


def test_copies_of_toxic_examples_are_found_by_rare_words(spark):
    from adspark.llm.toxicity import fit_examples, score_toxicity

    # Invented words; no two texts share one, so none is linked to the label.
    rng = random.Random(6)
    rows = [(i, " ".join("".join(rng.choices("aeioulmnrst", k=12)) for _ in range(30)), int(i % 10 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(rows, "id bigint, text string, toxic int")
    model = fit_examples(labelled.select("id", "text"), labelled.select("id", "toxic"))
    found = {r.doc_id: r for r in score_toxicity(docs(spark, [rows[i][1] for i in range(20)]), model).collect()}
    assert all(found[i].near_ids[0] == i and found[i].near_cosines[0] > 0.999 for i in found)
    assert all((found[i].score > 0.8) == (i % 10 == 0) for i in found)


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    from corpus_pipeline import keep_one_of_each_group

    copy, other, alone = ("one two three four five six seven", "a b c d e f g h", "red green blue white black brown")
    rows = [(1, copy), (1, copy), (2, copy), (None, copy), (None, other), (None, other), (None, alone), (1, "same ID but another text here"), (None, None), (3, "")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", "", copy, other, alone, "same ID but another text here"])


def test_shingles_of_a_large_batch_are_packed_in_slices():
    import pyarrow as pa

    from adspark.llm import near_duplicates

    size = 2 * near_duplicates.TEXTS + 1
    batch = pa.RecordBatch.from_pydict({"id": list(range(size)), "text": [f"one two three four five {i}" for i in range(size)]})
    made = list(near_duplicates._hashed(5, 4)([batch]))
    assert max(len(near_duplicates._unpack([b.filter(b["tokens"].is_valid())])[0]) for b in made) <= 2 * near_duplicates.TEXTS
    assert sorted(i for b in made for i in b["id"].to_pylist() if i is not None) == list(range(size))


def test_packed_shingles_take_few_bytes_and_come_back_whole():
    import numpy as np
    import pyarrow as pa

    from adspark.llm import near_duplicates
    from adspark.llm.shingles import shingle_set

    texts = [" ".join(f"w{i}x{k}" for k in range(200)) for i in range(1000)] + ["one word", "a b c d e f"]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    packed = [b.filter(b["tokens"].is_valid()) for b in near_duplicates._hashed(5, 4)([batch])]
    tokens, sets, sizes, _ = near_duplicates._unpack(packed)
    found = {i: (np.sort(tokens[sets == i]).tolist(), set(sizes[sets == i].tolist())) for i in set(sets.tolist())}
    expected = [shingle_set(np.frombuffer(t.encode(), np.uint8), 5) for t in texts]
    assert found == {near_duplicates._set_id(s): (s.tolist(), {len(s)}) for s in expected}
    stored = sum(len(v or b"") for b in packed for k in ("tokens", "owners", "sets", "sizes") for v in b[k].to_pylist())
    assert stored < 9.5 * len(tokens)
