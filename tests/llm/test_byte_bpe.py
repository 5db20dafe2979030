import base64
import itertools
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm import byte_bpe
from pricelens.llm.long_words import encode_long_words
from pricelens.llm.tokenizing import vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)


def load_reference_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.load_ranks(spark, vocabulary_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids():
    return load_reference_encoder(vocabulary_file("byte_bpe_multi_50k.tiktoken"))


def test_edge_cases_match_tiktoken_and_round_trip(spark, ranks, expected_ids):
    rng = random.Random(10)
    long_words = [
        "a" * 255,
        "a" * 257,
        "ab" * 50_000,
        " " * 3000 + "x",
        "".join(rng.choices("etaoinsé", k=30_000)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_words,
        generate_text(rng, 100_000, "de"),
        generate_text(rng, 500, "ru"),
    ]
    rows = [*enumerate(texts), *[(None, "twice over")] * 2]
    decoded_df = byte_bpe.decode_ids(
        byte_bpe.encode_texts(with_clashing_columns(documents(spark, rows)), ranks),
        ranks,
    )
    assert get_physical_plan(decoded_df).count(
        "bpe_encode("
    ) == 1 and "Exchange" not in get_physical_plan(decoded_df)
    actual = decoded_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row.ids == expected_ids(row.text or "")
            and row.decoded == (row.text or "").encode()
        )
    assert_clashing_columns_preserved(actual, "ids", "decoded")


@settings(max_examples=60, deadline=None)
@given(
    texts=st.lists(st.text() | st.text(" \n\xa0\x1c'stae1.é"), min_size=1, max_size=20)
)
def test_arbitrary_text_matches_tiktoken(ranks, expected_ids, texts):
    assert byte_bpe._get_codec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def assert_matches_reference_encoder(spark, folder, tokens, texts):
    path = folder / "made_up.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    actual = byte_bpe._get_codec(byte_bpe.load_ranks(spark, path)).encode(
        pa.array(texts)
    )
    assert actual.to_pylist() == list(map(load_reference_encoder(path), texts))


@pytest.mark.parametrize("direction", [1, -1])
def test_long_word_merges_cascade_across_chunk_boundaries(spark, tmp_path, direction):
    letters = [chr(0x4E00 + offset) for offset in range(150)]
    prefixes = sorted({letter.encode()[:2] for letter in letters})
    pairs = list(map("".join, itertools.pairwise(letters)))[::direction]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *prefixes,
        *map(str.encode, letters + pairs),
    ]
    texts = ["".join(letters[start:stop]) for start in (0, 1) for stop in (149, 150)]
    assert_matches_reference_encoder(spark, tmp_path, tokens, texts)


@pytest.mark.parametrize("unit", ["a", "abc", "=", " ", "語", "7"])
def test_long_repetitive_word_encodes_only_a_few_short_chunks(
    ranks, expected_ids, unit
):
    codec = byte_bpe._get_codec(ranks)
    word = " " + unit * 20_000
    seen_chunks = []

    def encode_spy(chunks):
        seen_chunks.extend(chunks)
        return codec._contract_stretches(chunks)

    assert list(encode_long_words([word.encode()], encode_spy, codec._token_bytes)) == [
        expected_ids(word)
    ]
    assert sum(map(len, seen_chunks)) < 4000


def test_shuffled_merge_ranks_match_tiktoken(spark, tmp_path):
    rng = random.Random(11)
    merged = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(80)}
    )
    tokens = rng.sample(
        [bytes([byte]) for byte in range(256)] + merged, 256 + len(merged)
    )
    texts = [
        *map(bytes.decode, merged),
        *("".join(rng.choices("abc", k=length)) for length in range(1, 400, 7)),
    ]
    assert_matches_reference_encoder(spark, tmp_path, tokens, texts)


def test_decode_preserves_partial_utf8_and_returns_null_for_invalid_ids(spark, ranks):
    lead_id = ranks.value["vocabulary"][0][b"\xc3"]
    ids_df = documents(
        spark,
        [
            ([lead_id],),
            ([],),
            (None,),
            ([lead_id, None],),
            ([lead_id, 10**6],),
            ([-1],),
        ],
        "ids array<long>",
    )
    assert [row.decoded for row in byte_bpe.decode_ids(ids_df, ranks).collect()] == [
        b"\xc3",
        b"",
        *[None] * 4,
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        byte_bpe.decode_ids(
            byte_bpe.encode_texts(documents(spark, []), ranks), ranks
        ).collect()
        == []
    )
