import io
import random
import struct

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from pricelens.llm.jobs import word_tokenizer
from pricelens.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from pricelens.llm.token_files import read_token_files, write_token_files
from pricelens.llm.tokenizing import load_tokenizer, vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def make_token_file(id_bytes, *docs):
    writer = TokenFileWriter(stream := io.BytesIO(), id_bytes)
    for doc_id, ids in docs:
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def test_edge_cases_round_trip_in_order_across_multiple_files(
    spark, tmp_path, plain_ids
):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        "x" * 20_000,
        *(generate_text(rng, n, "fr") for n in range(60)),
    ]
    rows = [
        *zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts),
        *[(5, "twice"), (None, "no id")] * 2,
    ]
    path = str(tmp_path / "odd folder %20")
    manifest_df = write_token_files(
        with_clashing_columns(documents(spark, rows)), word_tokenizer(spark), path, 10
    )
    (tmp_path / "odd folder %20" / "tokens" / "left-by-a-lost-task.zst").write_bytes(
        b"half"
    )

    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    assert [(row.doc_id, unpack_token_ids(row)) for row in actual] == [
        (doc_id, plain_ids(text)) for doc_id, text in expected
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual]
    )[:-1].tolist()
    assert manifest_df.count() >= 8
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), word_tokenizer(spark), path)


def test_read_decompresses_only_requested_frames(spark, tmp_path, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = str(tmp_path / "ids")
    vocab_path = vocabulary_file("byte_bpe_50k.json")
    docs_df = documents(spark, [(n, f"Text  {n}\n" * n) for n in range(100)][::-1])
    first_entry = (
        write_token_files(
            docs_df, load_tokenizer(spark, vocab_path, end_id=70_000), path
        )
        .orderBy("start")
        .first()
    )
    with open(tmp_path / "ids" / "tokens" / first_entry.file, "r+b") as stream:
        stream.write(b"damage")  # Deliberately corrupt the frame for document 0

    expected = [
        Tokenizer.from_file(str(vocab_path)).encode(f"Text  {n}\n" * n).ids + [70_000]
        for n in (1, 77)
    ]
    assert [
        unpack_token_ids(row)
        for row in sorted(read_token_files(spark, path, [1, 77, 500]).collect())
    ] == expected
    with pytest.raises(Exception, match="Frame 0"):
        read_token_files(spark, path, [0]).collect()


def test_empty_input_returns_empty_manifest(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), word_tokenizer(spark), str(tmp_path / "ids")
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []


def test_token_file_is_valid_zstandard_with_seek_table():
    content = make_token_file(2, (1, [5, 6, 7]), (2, [65_535]))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert decompressed == struct.pack("<4H", 5, 6, 7, 65_535)
    assert content[-9:] == bytes.fromhex("03000000 80 b1ea928f")


def test_detects_corrupt_and_truncated_files():
    content = make_token_file(4, (1, [0x11223344]))
    with pytest.raises(CorruptFileError, match="checksum"):
        TokenFileReader(io.BytesIO(content.replace(b"\x44\x33", b"\x45\x33"))).ids(0)
    for truncated in (content[:-1], content[-9:], b""):
        with pytest.raises(CorruptFileError):
            TokenFileReader(io.BytesIO(truncated))
