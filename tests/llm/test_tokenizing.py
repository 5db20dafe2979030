import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pricelens.llm.jobs import word_tokenizer
from pricelens.llm.tokenizing import load_tokenizer, vocabulary_file
from pricelens.llm.words import WordEncoder, sanitize_text, split_words

TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t\xa0\x1c\u0301\u030c'`Σİ.1aJs", "<|endoftext|>", "'ll"]
) | st.text(max_size=3)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return word_tokenizer(spark)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        load_tokenizer(
            spark, vocabulary_file("byte_bpe_50k.json"), end_id=0, by_word=True
        )


@pytest.mark.parametrize(
    "max_bytes, expected", [(1000, ["a", "bb", "ccc"]), (0, ["a", "bb", "bb", "ccc"])]
)
def test_word_cache_respects_size_limit(max_bytes, expected):
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    encoder = WordEncoder(encode_as_lengths, max_bytes)
    actual = [
        encoder(split_words(pa.array([text]))).to_pylist()
        for text in ("a bb a", " bb ccc ")
    ]
    assert actual == [[[1, 2, 1]], [[2, 3]]] and cache_misses == expected


def test_invalid_utf8_bytes_are_replaced(spark):
    corrupted_df = spark.range(1).select(
        lit(b"a\xffb").cast("string").alias("text")
    )  # Deliberately invalid UTF-8
    assert corrupted_df.select(sanitize_text()).first()[0] == "a\ufffdb"
