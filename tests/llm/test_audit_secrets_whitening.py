"""Source audit, secret scan and whitening against plain versions, on small rows with odd ones."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest


def expected_divergence(rows, min_docs, top):
    """The definition, term by term and pair by pair."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        groups = {s: {t: c[t] for t in kept} for s, c in groups.items()}
        price = lambda c, n, kept=kept: 1 + 10**9 * (n + 5) // (sum(c.values()) + 5 * len(kept))
        whole = {t: sum(c[t] for c in groups.values()) for t in kept}
        for s, c in groups.items():
            pairs = [(sum(abs(price(c, c[t]) - price(d, d[t])) for t in kept), o) for o, d in groups.items() if o != s]
            words = [(price(c, c[t]) - price(whole, whole[t]), t) for t in kept if c[t] and price(c, c[t]) > price(whole, whole[t])]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", words, top)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


def test_source_divergence_equals_its_definition(spark):
    from adspark.llm.source_audit import source_divergence

    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Da", "él", "日", "zu") for b in "abcdefghij"]
    rows = [(" ".join(rng.choices(vocabulary[rng.randrange(20) :], k=rng.randrange(40))), rng.choice(["en", "de", None]), rng.choice("pqrst")) for _ in range(400)]
    rows += [(None, "en", "silent"), ("", "fr", None), ("one two", "fr", "x"), ("a_b-c\x00d\x7fe", None, "p"), ("lone", "it", "only")] + rows[:50]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5).selectExpr("*", "1 as term")
    got = [tuple(r) for r in source_divergence(docs, min_docs=8, top=7).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_divergence(rows, 8, 7)
    assert source_divergence(docs.limit(0)).count() == 0


def test_joint_products_equal_plain_sums_also_over_many_tiles(monkeypatch):
    from adspark.llm import source_audit

    monkeypatch.setattr(source_audit, "TILE", 20)
    rng = np.random.default_rng(1)
    levels = rng.poisson(4, (300, 9)).astype(np.int64)
    prices = levels * np.arange(3, 12) * 10**7 + 1
    assert (source_audit.joint_distances(levels, prices) == np.abs(prices[:, :, None] - prices[:, None, :]).sum(0)).all()


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def base_spans(text):
    """Each pattern as it is defined, with failing matches dropped afterwards."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def test_secrets_keep_every_pattern_match(ranks):
    from adspark.llm.secret_scan import find_secrets

    table, rng = open(ranks, encoding="ascii").read(), random.Random(5)
    # Made-up fragments, put together at random.
    parts = ["token", "Secret", "API_KEY", "=", ": ", " ", '"', "'", "AKIA", "AKIAAKIA", "ABCDEFGH01234567", "0a1b2c3d4e5f", "deadbeef", "x.y", "é", "ſecret=", "\n", "passwd"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert [s for s in find_secrets(text, table) if s[0] != "random"] == base_spans(text), text


def test_random_strings_are_found_and_known_forms_are_not(spark, ranks):
    from adspark.llm.secret_scan import secrets

    # All keys are made up for this test.
    texts = [
        None, "", "key qT7vLx93KdPzW2mRfB8nYs4H here", "see internationalization_of_the_web", "md5 9E107D9D372BB6826BD81D3542A419D6", "id 123e4567-e89b-12d3-a456-426614174000",
        "card 4111-1111-1111-1111-1111", "password=qT7vLx93KdPzW2mRfB8nYs4H", "=" * 100_000, "word " * 50_000 + "qT7vLx93KdPzW2mRfB8nYs4H", "2024-01-01T00-00-00_copy_of_db",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").selectExpr("*", "1 as secrets")
    rows = {r.id: r for r in secrets(docs, ranks, redact=True).collect()}
    assert {i: [tuple(s) for s in r.secrets] for i, r in rows.items() if r.secrets} == {2: [("random", 4, 28)], 7: [("assign", 0, 33)], 9: [("random", 250_000, 250_024)]}
    assert rows[2].text == "key [secret] here" and rows[0].text is None and rows[5].text == texts[5]
    assert secrets(docs.limit(0), ranks).count() == 0


def test_whitening_equals_a_full_decomposition(spark):
    from adspark.llm.whitening import fit_whitening, whiten, whole_vectors

    rng = np.random.default_rng(2)
    made = (rng.normal(size=(400, 40)) * np.linspace(1, 3, 40)).round(3).tolist()
    odd = [None, [], [1.0], [float("nan")] * 40, [None] + [1.0] * 39, [float("inf")] * 40]
    vectors = spark.createDataFrame([(i, v, "y") for i, v in enumerate(made + made[:30] + odd)], "vec_id bigint, embedding array<float>, x string").repartition(3)
    whole = whole_vectors(vectors)
    rows = whiten(whole, fit_whitening(whole)).collect()
    assert len(rows) == 430 * 16 and {r.n for r in rows} == {400}

    x = np.floor(np.array(made, np.float32).astype(float) * 64).astype(int) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(x.T - 1e6, bias=True))
    plain = (x - x.mean(0)) @ directions[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    got = np.zeros((430, 16))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id % 400], x.sum(0), strict=True))
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    assert np.allclose(np.abs(got[:400]), np.abs(plain), atol=1e-8) and (got[400:] == got[:30]).all()


def test_whitening_of_few_or_equal_vectors(spark):
    from adspark.llm.whitening import fit_whitening, whiten, whole_vectors

    table = lambda rows: whole_vectors(spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>"))
    for rows, components in (([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 5.0]], 1)):
        whole = table(rows)
        assert whiten(whole, fit_whitening(whole)).count() == components * len(rows)
