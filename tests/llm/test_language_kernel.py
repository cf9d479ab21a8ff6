"""Kernel values against sets of n-grams, and accuracy on held-out texts.  All texts are made up for the tests."""

import math
import random

import pytest

from eventloom.llm.language_kernel import fit_language_kernel, grams, identify_languages

SCHEMA = "doc_id long, text string, lang string, score int, lettered string, _hash int"
SYLLABLES = {"aa": "ka to ri mu ne so", "bb": "sch ung ein ver ich ö", "cc": "тор ива нов ска", "dd": "的 一 是 不 了"}


def text_in(lang, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(words))


def gram_set(text):
    """Runs of 1 to 3 characters, after lower-casing letters and making one space of everything else."""
    plain = " "
    for c in text:
        c = c.lower() if c.isalpha() else " "
        plain += "" if c == " " and plain[-1] == " " else c
    return {plain[i:i + n] for n in (1, 2, 3) for i in range(len(plain) - n + 1)}


@pytest.fixture(scope="module")
def rows():
    """One language has most of the rows, one has only long texts."""
    rng, out = random.Random(3), []
    for i in range(500):
        lang = rng.choice(["aa"] * 7 + ["bb", "cc", "dd"])
        out.append((i, text_in(lang, rng, 1500 if lang == "dd" else rng.randint(3, 60)), lang))
    return out


@pytest.fixture(scope="module")
def model(spark, rows):
    odd = [(900, None, "aa"), (901, "no language", None), (902, "12 !", "bb"), (903, "", "zz")]
    return fit_language_kernel(spark.createDataFrame([(*r, 1, "x", 1) for r in rows[:250] + odd], SCHEMA), per_language=40, landmarks=20)


def test_kernel_is_the_share_of_common_ngrams(model):
    a, b = "Straße, 12 Øl!! ver-ein", "ein Verein.\n\nka"
    assert len(grams(a)) == len(gram_set(a)) and grams("x" * 3_000_000).size == len(gram_set("xxxx"))
    assert len(set(grams(a).tolist()) & set(grams(b).tolist())) == len(gram_set(a) & gram_set(b))
    values, own = model.kernel([a, b, None]), grams(b)
    for column in range(model.landmarks.shape[1]):
        landmark = set(model.vocabulary[model.landmarks[:, column] > 0].tolist())
        assert math.isclose(values[1, column], len(landmark & set(own.tolist())) / math.sqrt(len(landmark) * len(own)), rel_tol=1e-4, abs_tol=1e-6)
    assert not values[2].any()


def test_held_out_texts_get_their_language(spark, rows, model):
    assert model.languages == ["aa", "bb", "cc", "dd"]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame([(*r, 1, "x", 1) for r in rows], SCHEMA), model).collect()}
    held_out = rows[250:]
    assert sum(found[i].lang_pred == lang for i, _, lang in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_texts_without_letters_and_empty_tables(spark, model):
    rows = [(1, None), (2, ""), (3, "12 — !?\n"), (None, "ka to"), (4, "ka to"), (4, "ka to")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in identify_languages(docs, model).collect()), key=str)
    assert [r[:2] for r in found] == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa"), (None, "aa")]
    nothing = fit_language_kernel(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).collect() == []
