"""Word hashes: equal for equal words wherever they stand, different for all others."""

import random
import re

import numpy as np

from fleetlake.llm.word_hashes import BLOCK, word_hashes


def test_hashes_depend_on_the_word_alone():
    draw = random.Random(1)
    words = ["".join(draw.choices("abé", k=draw.choice([1, 2, 3, 63, 64, 65, 200]))) for _ in range(3000)]
    texts = ["".join(w + draw.choice([" ", "\n", " \t "]) for w in draw.choices(words, k=n)) for n in (0, 1, 5, 5000, 60_000)] + [None, " x"]
    assert len(texts[4].encode()) > BLOCK  # this one is cut
    seen = {}
    for text, hashes in zip(texts, word_hashes(texts)):
        split = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert len(split) == len(hashes)
        for word, value in zip(split, hashes.tolist()):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_words_crafted_to_collide_have_different_hashes():
    """Words in the order of the Thue-Morse sequence cancel out in polynomials modulo powers of two."""
    for unit in (1, 64):
        bits = [i.bit_count() % 2 for i in range(2048)]
        one, two = ("".join("ab"[b ^ flip] * unit for b in bits) for flip in (0, 1))
        (a,), (b,) = word_hashes([one, two])
        assert a != b


def test_letters_can_be_folded():
    upper, lower = word_hashes(["ÀB Cd", "Àb cd"], fold_case=True)
    assert np.array_equal(upper, lower)
