"""Check word hashing against a plain regex tokenizer."""

from __future__ import annotations

import re
from itertools import pairwise

from clickloom.llm.words import hash_words
from tests.llm.made_up import LONG_TEXT


def test_hashes_match_iff_words_or_stems_match():
    texts = [
        "",
        "Straße, STRAßE_straßen İ ½ 𠀡🎯x",
        "?!",
        LONG_TEXT,
        "z" * 300_000,
        "x",
    ]
    tokenized = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    hashes, offsets = hash_words(texts, [None, 3])
    assert [stop - start for start, stop in pairwise(offsets)] == list(
        map(len, tokenized)
    )
    for stem_hashes, stem_length in zip(hashes.tolist(), [None, 3]):
        stems = [word[:stem_length] for words in tokenized for word in words]
        assert (
            len(set(zip(stems, stem_hashes)))
            == len(set(stems))
            == len(set(stem_hashes))
        )
    assert hash_words([""])[0].shape == (1, 0)
