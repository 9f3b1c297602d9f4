"""Features of single words, with and without signs in them."""

from __future__ import annotations

import itertools

import pytest

from lantern.llm import toxicity


def _by_patterns(word: str, lexicon: dict[str, float]) -> tuple[float, ...]:
    inner = toxicity._EDGES.sub("", word)
    disguised = bool(toxicity._INNER.search(inner))
    plain = (inner.translate(toxicity.DISGUISE) if disguised else inner).lower()
    capitals = len(word) > 2 and word.isupper()
    signs = sum(not c.isalnum() for c in word)
    return word != "", lexicon.get(plain, 0.0), plain in toxicity.ADDRESS, capitals, signs, disguised


def test_word_values_follow_the_patterns():
    """All words, made up for the test, of up to four of these characters, empty and odd ones too."""
    signs = "aÉß你4²½_@$'-.\r\u0301\u0660"
    lexicon = {"a": 1.5, "aa": 2.0, "aéa": 2.5, "你": 3.0}
    for length in range(5):
        for word in map("".join, itertools.product(signs, repeat=length)):
            assert toxicity._word_values(word, lexicon) == _by_patterns(word, lexicon), repr(word)
    for word in ("you", "YOU!", "y0u", "(Sie)", "tú", "don't", "1st"):
        assert toxicity._word_values(word, lexicon) == _by_patterns(word, lexicon)


@pytest.mark.parametrize("word", ["plain", "LOUD", "größer"])
def test_no_pattern_is_searched_in_words_of_letters(monkeypatch, word):
    expected = _by_patterns(word, {word.lower(): 2.0})
    monkeypatch.setattr(toxicity, "_EDGES", None)
    monkeypatch.setattr(toxicity, "_INNER", None)
    assert toxicity._word_values(word, {word.lower(): 2.0}) == expected
