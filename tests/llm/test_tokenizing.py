import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from millbook.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    PlainWordEncoder,
    WordwiseTokenizer,
    tokenizer_file,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_text


def load(name):
    return Tokenizer.from_file(str(tokenizer_file(name)))


def assert_token_ids_match_library(reference_tokenizer, texts):
    packed_ids = (
        WordwiseTokenizer(reference_tokenizer.to_str())
        .encode(pa.array(texts, pa.string()))
        .to_pylist()
    )
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in packed_ids
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_alphabetic_scripts_match_reference_at_any_position_in_a_word(name):
    texts = [
        f"a {char} {char}b\nC{char}\n\n{char}{char} d{char}e\n"
        for char in map(chr, range(0x2000))
    ]
    assert_token_ids_match_library(
        load(name),
        [
            *texts,
            *EDGE_CASE_TEXTS,
            generate_random_text(random.Random(25), 3000, "aÉßŸıЖỹ"),
        ],
    )


@pytest.mark.parametrize("n_words", [0, 1, 255, 256, 257, 512])
def test_plain_words_match_reference_at_batch_boundaries(n_words):
    words = (" " + f"{i:b}".replace("0", "o").replace("1", "L") for i in range(n_words))
    assert_token_ids_match_library(load("word_bpe_49k.json"), ["".join(words)])


def test_incompatible_tokenizers_skip_plain_word_fast_path():
    cased_tokenizer = load("word_bpe_49k.json")
    extended_tokenizer = load("word_bpe_49k.json")
    assert PlainWordEncoder.suits(cased_tokenizer)
    cased_tokenizer.normalizer = normalizers.NFC()
    extended_tokenizer.add_tokens(["illboo"])
    for tokenizer in (cased_tokenizer, extended_tokenizer, load("byte_bpe_50k.json")):
        assert not PlainWordEncoder.suits(tokenizer)
        assert_token_ids_match_library(tokenizer, ["The Millbook\nÉcole"])
