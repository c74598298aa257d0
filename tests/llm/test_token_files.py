"""Token IDs match the `tokenizers` library and round-trip losslessly through token files."""

import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cartload.errors import MissingDataError
from cartload.llm import addressable_codes as codes
from cartload.llm import queries, token_files
from cartload.llm.tokenizing import Encoder
from cartload.session import overridden
from tests.comparison import collect_sorted_tuples
from tests.llm.corpora import (
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    write_tables,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

CHARACTERS = "ab Z9  \n\t.,'-_<=é×÷Σσςİя你😀̸́  \x85\x00"
FRAGMENTS = [*CHARACTERS, "'s", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)
VALUES = st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)))


def encode_texts(encoder, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return [
        ids.tolist()
        for tokens in encoder.encode([batch])
        for ids in np.split(tokens.ids, tokens.offsets[1:-1])
    ]


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def named_encoder(spark, request):
    return request.param, Encoder.load(spark, request.param, end_id=7)


@given(texts=TEXTS)
@settings(deadline=None, max_examples=400, derandomize=True)
def test_per_word_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    assert encode_texts(encoder, texts) == [
        reference_token_ids(name, text, 7) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTE_BPE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "own.json").write_text(json.dumps(config))
    texts = ["one,two.\nthree", "", " four"]
    reference_encodings = Tokenizer.from_file(str(tmp_path / "own.json")).encode_batch(
        texts
    )
    encoder = Encoder.load(spark, "own.json", 0, str(tmp_path))
    assert encode_texts(encoder, texts) == [
        [*encoding.ids, 0] for encoding in reference_encodings
    ]


@given(
    VALUES,
    st.integers(1, 40),
    st.sampled_from([codes.CHUNK_BITS, (1, 1, 2, 4, 8, 8, 8)]),
)
@settings(deadline=None, derandomize=True)
def test_codes_round_trip_with_bulk_and_random_access_decoding(
    values, repeats, chunk_bits
):
    values = np.array(values * repeats, np.uint32)
    levels = codes.encode(values, chunk_bits)
    positions = np.random.default_rng(0).permutation(len(values))
    assert codes.decode(levels).tolist() == values.tolist()
    assert codes.decode_at(levels, positions).tolist() == values[positions].tolist()


def test_smaller_values_use_fewer_chunks():
    first, second, third = codes.encode(np.array([0x05, 0x123, 0xABCD], np.uint32))
    assert (first.chunks, second.chunks, third.chunks) == (
        b"\x05\x23\xcd",
        b"\xb1",
        b"\x0a",
    )
    assert (first.continues[0], second.continues[0], third.continues) == (
        0b110,
        0b10,
        b"",
    )


def test_random_access_reads_only_the_target_block():
    values = np.random.default_rng(1).integers(0, 50_000, 5000).astype(np.uint32)
    first_level, *higher_levels = codes.encode(values)
    # Deliberately corrupted: all chunks and continuation bits before the last block are zeroed.
    corrupted_level = first_level._replace(
        chunks=bytes(4608) + first_level.chunks[4608:],
        continues=bytes(576) + first_level.continues[576:],
    )
    assert (
        codes.decode_at(
            [corrupted_level, *higher_levels], np.arange(4608, 5000)
        ).tolist()
        == values[4608:].tolist()
    )


def test_documents_and_single_tokens_round_trip_across_shards(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        *((n * 7 % 300 - 9, generate_text(n, n)) for n in range(300)),
    ]
    data_dir = write_tables(tmp_path, documents=rows)
    output_path = str(tmp_path / "tokens")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        summary = (
            queries.addressable_tokens(spark, data_dir, output_path)
            .orderBy("start")
            .collect()
        )
    stored_rows = (
        token_files.read_documents(spark, output_path).orderBy("start").collect()
    )
    documents = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    token_stream = [token for _, ids in documents for token in ids]

    assert spark.read.parquet(f"{output_path}/shards").count() > 4
    expected = [
        (doc_id, reference_token_ids(BYTE_BPE, text, 2)) for doc_id, text in rows
    ]
    assert sorted(documents, key=str) == sorted(expected, key=str)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, *non_null_doc_ids]
    start = 0
    for row, (doc_id, ids) in zip(summary, documents, strict=True):
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)

    valid_positions = sorted(
        {
            *range(0, len(token_stream), 997),
            *(row.start for row in stored_rows),
            len(token_stream) - 1,
        }
    )
    positions = [*valid_positions, 0, -1, len(token_stream), None]
    positions_df = spark.createDataFrame(
        [(position,) for position in positions], "position long"
    )
    assert collect_sorted_tuples(
        token_files.lookup_tokens(positions_df, output_path)
    ) == [(p, token_stream[p]) for p in valid_positions]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        queries.addressable_tokens(spark, data_dir, output_path)


def test_rejects_incomplete_files_and_invalid_chunk_bits(spark, tmp_path):
    with pytest.raises(MissingDataError):
        token_files.read_documents(spark, str(tmp_path))
    with pytest.raises(ValueError, match="add up to 32"):
        codes.check_chunk_bits((8, 8))
