"""Tests for encoding by distinct word against full-text encoding with the tokenizers library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfmart.llm.queries import WORD_TOKENIZER
from shelfmart.llm.tables import get_tokenizer_path
from shelfmart.llm.word_encoder import WordEncoder
from tests.llm.corpus import generate_text

TEXT_FRAGMENTS = [
    *"aJIéİΣß中7.,!'<😀̌ \x1c",
    "'S",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.mark.parametrize("more", [" \n", " \0"])
def test_per_word_encoding_matches_full_text_encoding(more):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, *more * 4], k=rng.randrange(40)))
        for _ in range(2000)
    ]
    texts += [
        generate_text(5000).title(),
        " ".join(f"a{chr(code)}" for code in range(1, 0x3100)),
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoder = WordEncoder(tokenizer.to_str())
    assert encoder.by_word(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
    assert encoder.by_word(pa.array(["", " "])).to_pylist() == [[], []]
