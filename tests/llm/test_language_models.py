"""Character language models: a probability for every character, held-out accuracy, and odd rows."""

import random

import numpy as np
import pytest

from estate_analytics.llm import language_models

WORDS = {
    "en": "the of river and stone green walks to a in bright window",
    "de": "der die und fluss stein grün läuft zu ein im helles fenster",
    "el": "και το ποτάμι πράσινο παράθυρο πέτρα στο περπατά φωτεινό ένα",
}


def text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_probabilities_of_all_characters_sum_to_one():
    """Two small languages over an alphabet of five; the rest of the probability belongs to unseen characters."""
    rng = np.random.default_rng(2)
    order = language_models.ORDER
    counts = [(np.unique(rng.integers(97, 102, (size, order)), axis=0).astype(np.uint32), None) for size in (150, 60)]
    counts = [(grams, rng.integers(1, 4, len(grams))) for grams, _ in counts]
    levels = language_models.fit(counts)
    for context in ([97, 98, 99], [101, 101, 97], [120, 97, 98], [120, 121, 122]):
        seen = np.array([[*context, c] for c in range(97, 102)], np.uint32)
        unseen = np.array([[*context, 5000]], np.uint32)
        p = np.exp(language_models.look_up(levels, seen.ravel(), order)).sum(0)
        p += np.exp(language_models.look_up(levels, unseen.ravel(), order))[0] * (0x110000 - 5)
        assert np.allclose(p, 1, atol=1e-4)


def test_kneser_ney_by_hand():
    """Of three bigrams in one language, two begin with ``a``; each count loses half."""
    order, before = language_models.ORDER, [1] * (language_models.ORDER - 2)
    grams = np.array([[*before, 97, 98], [*before, 97, 99], [*before, 98, 98]], np.uint32)
    (level, *_), n = language_models.fit([(grams, np.array([2, 3, 3]))]), 3
    # Different characters before: two for b, one for c.
    (b, c) = (np.exp(language_models.look_up([level], np.array([x], np.uint32), 1)[0, 0]) for x in (98, 99))
    discount = 1 / 3
    assert b == pytest.approx((2 - discount) / n + discount * 2 / n / 0x110000, rel=1e-4)
    assert c == pytest.approx((1 - discount) / n + discount * 2 / n / 0x110000, rel=1e-4)
    assert order == 4


def test_languages_of_held_out_texts(spark):
    """``lang`` is wrong in held-out rows, so it can't be what is returned."""
    rng = random.Random(1)
    rows, truth = [], {}
    for i in range(600):
        truth[i] = lang = ("en", "de", "el")[i % 3]
        rows.append((i, text(rng, lang, rng.randint(8, 60)), lang, i, True))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, has_letter boolean")
    wrong = docs.selectExpr("doc_id", "text", "if(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, 'xx', lang) AS lang", "n", "has_letter")
    got = language_models.identify_languages(wrong).collect()
    assert len(got) == 600 and any(r.held_out for r in got)
    assert all(r.lang_pred == truth[r.doc_id] and 0 <= r.score <= 1 for r in got)


def test_odd_rows_have_defined_results(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, "en", 40), "en") for i in range(60)] + [(i, text(rng, "de", 40), "de") for i in range(60, 120)]
    rows += [(200, None, "en"), (201, "", "en"), (202, "12 :-) 34\n", "en"), (203, text(rng, "de", 60_000), None), (204, "z\x00 q" * 200, None), (5, rows[5][1], "en"), (None, rows[6][1], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_models.identify_languages(docs).collect()
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in got}
    assert len(got) == len(rows)
    assert found[200] == found[201] == found[202] == ("und", True)
    assert found[203] == ("de", False) and found[204][1] and found[None] == ("en", False)
    assert language_models.identify_languages(docs.limit(0)).count() == 0
    untaught = language_models.identify_languages(docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)}
