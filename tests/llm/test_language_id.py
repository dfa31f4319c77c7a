"""Language profiles are learned from whole texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import language_id
from contrail.llm.language_id import learn_languages, profiles


def test_letters_late_in_a_text_are_learned(spark):
    numbers = "1 2 3 " * 4000
    english, german = "the river runs through the green valley " * 20, "der Fluss fließt durch das grüne Tal und weiter " * 20
    rows = [(1, numbers + english, "en"), (2, numbers + german, "de")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    guesses = model.predict(pa.array([english, german])).to_pylist()
    assert [g["lang"] for g in guesses] == ["en", "de"] and min(g["score"] for g in guesses) > 0.99


def test_accents_alone_are_no_letters():
    _, known = profiles(["́̈ ̀", "é", "123", None])
    assert known.tolist() == [False, True, False, False]


def plain_profile(text: str) -> np.ndarray:
    """The sum over a text's runs of three letters, one run at a time."""
    text = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in f"  {text.lower()}")
    vector = {c: language_id._letter_vectors(np.array([ord(c)]))[0] for c in set(text)}
    out = np.zeros(language_id.DIMENSIONS)
    for run in zip(text, text[1:], text[2:]):
        if run.count(" ") < 2:
            out += np.roll(vector[run[0]], 2) * np.roll(vector[run[1]], 1) * vector[run[2]]
    return out


def test_predictions_match_plain_computation():
    samples = {"en": ["the cat sat on the mat", "where is the other one"], "fr": ["où est le chat", "il était une fois, là-bas"], "el": ["η γάτα είναι εδώ"]}
    texts = ["the other cat", "le chat était là", "ΕΔΏ η γάτα", "", None, "1 2 3", "x", "the chat, là 99"]
    model = language_id.LanguageProfiles(
        language_id.profiles([t for ts in samples.values() for t in ts])[0], [lang for lang, ts in samples.items() for _ in ts]
    )
    unit = lambda v: v / max(np.linalg.norm(v), 1e-9)  # a single letter has no runs
    languages = {lang: unit(sum(unit(plain_profile(t)) for t in ts)) for lang, ts in samples.items()}
    found = model.predict(pa.array(texts, pa.string())).to_pylist()
    for text, guess in zip(texts, found):
        if not any(map(str.isalpha, text or "")):
            assert guess == {"lang": "und", "score": 0}
            continue
        cosine = {lang: float(unit(plain_profile(text)) @ rows) for lang, rows in sorted(languages.items())}
        assert guess["lang"] == max(cosine, key=cosine.get)
        assert guess["score"] == pytest.approx(max(0, *cosine.values()), abs=1e-4)
