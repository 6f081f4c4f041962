import hashlib
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millbook.llm.bpe_transducer import (
    BpeMerger,
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    sufficient_lookahead,
)
from millbook.llm.queries import bpe_round_trip
from millbook.llm.streaming_bpe import decode_tokens, encode_texts
from millbook.llm.tokenizing import TOKEN_ID_DTYPE, WordwiseTokenizer, tokenizer_file
from millbook.llm.word_splitting import character_kinds, word_starts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_random_text,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\0\x1c\x85\u00a0\u2003'sl!.=<|1é語🙂Σ\u0301",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|endof",
]
TEXTS = st.lists(
    st.tuples(
        st.sampled_from(FRAGMENTS) | st.text(max_size=3),
        st.sampled_from([1, 1, 1, 2, 25]),
    )
).map(lambda runs: "".join(fragment * repeats for fragment, repeats in runs))
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))


@pytest.fixture(scope="module")
def vocabulary(library):
    return Vocabulary(library.to_str())


@pytest.fixture(scope="module")
def merger(vocabulary):
    return BpeMerger(vocabulary.ids, vocabulary.merges)


@pytest.fixture(scope="module")
def encoder(vocabulary, merger):
    return StreamEncoder(merger, vocabulary.specials, character_kinds())


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return StreamDecoder(vocabulary.spellings())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def wordwise_and_whole(request):
    tokenizer_json = tokenizer_file(request.param).read_text(encoding="utf-8")
    return WordwiseTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(TEXTS, st.integers(1, 40))
@HYPOTHESIS_SETTINGS
def test_streaming_encoder_matches_reference_for_any_chunk_size(
    encoder, library, text, chunk_size
):
    data = text.encode()
    emitted_ids = [
        encoder.feed(data[start : start + chunk_size])[0]
        for start in range(0, len(data), chunk_size)
    ]
    assert (
        np.concatenate([*emitted_ids, encoder.feed(b"", [0])[0]]).tolist()
        == library.encode(text).ids
    )


@given(TEXTS, st.lists(st.integers(0, 40), max_size=5))
@HYPOTHESIS_SETTINGS
def test_tokens_do_not_cross_document_boundaries(
    encoder, library, full_text, boundaries
):
    texts = [
        full_text[start:end] for start, end in pairwise([0, *sorted(boundaries), None])
    ]
    ids, end_offsets = encoder.feed(
        full_text.encode(), np.cumsum([len(text.encode()) for text in texts])
    )
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, end_offsets)] == [
        *(library.encode(text).ids for text in texts),
        [],
    ]


@given(st.lists(st.integers(90, 255) | st.integers(0, 50_300) | st.just(50_256)))
@HYPOTHESIS_SETTINGS
def test_token_by_token_decoding_matches_reference(decoder, library, ids):
    text = "".join(
        decoder.feed(np.array([token_id])) for token_id in ids
    ) + decoder.feed(np.array([], int), final=True)
    assert text == library.decode(ids, skip_special_tokens=False)


@given(st.lists(TEXTS | st.none(), max_size=4))
@HYPOTHESIS_SETTINGS
def test_wordwise_tokenization_matches_full_text_tokenization(
    wordwise_and_whole, texts
):
    wordwise_tokenizer, reference_tokenizer = wordwise_and_whole
    packed_ids = wordwise_tokenizer.encode(
        pa.array(["before", *texts], pa.string())[1:]
    ).to_pylist()
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in packed_ids] == [
        reference_tokenizer.encode(text or "").ids for text in texts
    ]


@pytest.mark.parametrize("alphabet", ["a", "etaoin", "=-", "0123", " \n", "語é"])
def test_long_word_is_encoded_with_bounded_buffer(encoder, merger, library, alphabet):
    text = "".join(random.Random(21).choices(alphabet, k=8000))
    emitted_ids = []
    for start in range(0, len(text.encode()), 100):
        emitted_ids += encoder.feed(text.encode()[start : start + 100])[0].tolist()
        assert len(encoder.held) < merger.window + 30 < len(text) / 4
    assert emitted_ids + encoder.feed(b"", [0])[0].tolist() == library.encode(text).ids


def test_merge_chain_requires_lookahead_of_its_full_length():
    assert (
        sufficient_lookahead([(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")])
        == 4
    )
    assert (
        sufficient_lookahead([(b"a", b"b"), (b"b", b"c"), (b"c", b"d"), (b"d", b"e")])
        == 1
    )
    with pytest.raises(ValueError):
        sufficient_lookahead([(b"ab", b"c"), (b"a", b"b")])


@pytest.mark.parametrize("seed", range(12))
def test_lookahead_is_sufficient_for_any_continuation(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 6:
        left, right = rng.choices(tokens[:5], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    id_to_token = [*(bytes([byte]) for byte in range(256)), *tokens[3:]]
    merger = BpeMerger(
        {token: token_id for token_id, token in enumerate(id_to_token)}, merges
    )
    for word in map(bytes, rng.sample(list(product(b"abc", repeat=10)), 500)):
        prefix_ids = merger.merge(word[:8])
        n_stable = (
            np.cumsum([len(id_to_token[token_id]) for token_id in prefix_ids])
            <= 8 - merger.lookahead
        ).sum()
        assert merger.merge(word)[:n_stable] == prefix_ids[:n_stable]


def test_pre_tokenization_matches_reference_for_all_unicode(library):
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    expected = [len(word) for word, _ in library.pre_tokenizer.pre_tokenize_str(text)]
    start_mask = word_starts(
        np.frombuffer(text.encode(), np.uint8), [], character_kinds()
    )
    assert np.diff(np.flatnonzero(start_mask)).tolist() == expected


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        Vocabulary(tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8"))


def test_digests_match_reference_for_edge_case_and_long_texts(spark, library, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|>b",
        generate_random_text(random.Random(22), 30_000),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        by_id(bpe_round_trip(spark, str(tmp_path))), texts, strict=True
    ):
        ids = library.encode(text or "").ids
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text or "")
        ]
        assert list(row.values())[1:] == [len(ids), *digests]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, ["é 語🙂"] * 3, [1, 1, None]), "token_ids", "decoded"
    ).coalesce(1)
    rows = by_id(decode_tokens(encode_texts(docs, step=1), step=1))
    assert [(row["decoded"], row["row"]) for row in rows] == [("é 語🙂", "mine")] * 3
    assert by_id(decode_tokens(encode_texts(documents(spark, [])))) == []


def test_decoding_handles_nulls_unknown_ids_and_incomplete_utf8(spark):
    rows = [(0, None), (1, [64, None, -5, 10**6, 65]), (2, [127])]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert [row["decoded"] for row in by_id(decode_tokens(tokens_df.coalesce(1)))] == [
        "",
        "ab",
        "\ufffd",
    ]
