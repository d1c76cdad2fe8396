"""Disguised words are folded to plain ones, and exception phrases excuse only the words inside them."""

from __future__ import annotations

import random

import pytest

from goldlake.llm import toxicity

TABLE = toxicity.folding_table()


@pytest.mark.parametrize("disguised", [
    "clown", "CLOWN", "ｃｌｏｗｎ", "𝐜𝐥𝐨𝐰𝐧", "𝕮𝖑𝖔𝖜𝖓", "ⓒⓛⓞⓦⓝ", "сlоwn", "cl0wn", "ᴄʟᴏᴡɴ", "clo\u200bwn", "cl\u00adown", "--clown!--", "clοԝո",
])
def test_disguises_of_a_word(disguised):
    assert toxicity.fold(disguised, TABLE) == " clown "


def test_signs_stand_for_letters_only_within_words():
    assert toxicity.fold("a$$ets, cla$s, $illy, b@d", TABLE) == " assets class silly bad "
    assert toxicity.fold("@clown pays $ 20", TABLE) == " clown pays 2o "
    assert toxicity.fold("naïve Straße", TABLE) == " naïve straße "
    assert toxicity.fold(None, TABLE) == toxicity.fold(" \n", TABLE) == "  "


def test_exception_phrases_excuse_their_own_words():
    found = toxicity._automaton({" clown ": 2.0, " tras": 3.0}, toxicity.EXCEPTIONS)

    def weight(text):
        return toxicity.hit_weight(toxicity.fold(text, TABLE), found)

    assert [weight(t) for t in ("a clown fish", "Clown-Fish!", "you clown", "a clown fish, you clown")] == [0, 0, 2, 2]
    assert [weight(t) for t in ("the trash can", "trash canned", "trashy clown", "", None)] == [0, 3, 5, 0, 0]


def test_hits_equal_a_search_word_by_word():
    rng = random.Random(3)
    lexicon = {" ab": 1.0, " abba ": 4.0, " ba": 2.0, " bab": 3.0, " a ": 0.5}
    exceptions = ("ab ba", "abba a")
    found = toxicity._automaton(lexicon, exceptions)
    for _ in range(500):
        words = ["".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(rng.randint(0, 8))]
        excused = {i + k for i in range(len(words) - 1) if " ".join(words[i:i + 2]) in exceptions for k in (0, 1)}
        want = sum(max((w for e, w in lexicon.items() if f" {word} ".startswith(e)), default=0) for i, word in enumerate(words) if i not in excused)
        assert toxicity.hit_weight(toxicity.fold(" ".join(words), TABLE), found) == pytest.approx(want)
