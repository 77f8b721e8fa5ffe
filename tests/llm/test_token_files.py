"""Tests for token ids stored as directly addressable codes, checked against the tokenizer. All texts are synthetic."""

from __future__ import annotations

import os
import random
import zlib
from itertools import accumulate, chain, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowgauge.llm import tokenizing
from rowgauge.llm.addressable_codes import (
    AddressableCodeReader,
    find_optimal_widths,
    encode,
)
from rowgauge.llm.queries import token_checksums
from rowgauge.llm.token_files import Shard, TokenReader, write_token_files
from rowgauge.llm.tokenizing import Encoder
from tests.llm.corpora import documents, sort_rows, prose, with_clashing_columns

FRAGMENTS = [*"aZ1.,'é字😀 \n\t\r\0\x1c\x85\xa0\u1680\u2003\u3000\u0301"]
FRAGMENTS += [" ", "  ", "'s", "'ll", "the", " misunderstand", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def make_skewed_tokens(count):
    return (2 ** np.random.default_rng(1).uniform(0, 16, count)).astype(np.uint32)


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))),
    st.integers(1, 40),
    st.sampled_from([None, [32], [8] * 4, [1] * 32, [31, 1], [3, 29]]),
)
def test_values_round_trip_through_random_access_and_range_reads(
    values, repeats, widths
):
    values = np.array(values * repeats, np.uint32)
    reader = AddressableCodeReader(encode(values, widths))
    positions = np.random.default_rng(0).permutation(len(values))
    assert (
        len(reader) == len(values)
        and reader.take(positions).tolist() == values[positions].tolist()
    )
    for start, end in [
        (0, len(values)),
        (len(values) // 3, len(values) // 2),
        (len(values), len(values)),
    ]:
        assert reader.run(start, end).tolist() == values[start:end].tolist()


@pytest.mark.parametrize("width", range(1, 33))
def test_chunks_are_bit_packed_without_padding(width):
    values = np.random.default_rng(width).integers(0, 2**width, 2**16 + 13)
    expected = np.packbits(
        values[:, None] >> np.arange(width) & 1, bitorder="little"
    ).tobytes()
    assert encode(values, [width])[24:].rstrip(b"\0") == expected.rstrip(b"\0")


def test_small_input_has_expected_binary_layout():
    header = [2, 4, 3, 4, 1]
    low_chunks = [0x7B5, 0]
    bitmap = [0b010, 0, 0, 0]
    high_chunks = [0xA, 0]
    words = np.frombuffer(encode(np.array([0x5, 0xAB, 0x7]), [4, 4]), "<u8")
    assert words.tolist() == [
        *header,
        *low_chunks,
        *bitmap,
        0x01010100 << 32,
        *high_chunks,
    ]


def test_decoding_one_value_depends_on_at_most_four_data_words():
    values = np.append(make_skewed_tokens(3000), 2**16 - 1)
    words = np.frombuffer(encode(values, [8, 8]), "<u8")

    def decodes_with_zeroed_word(word_index):
        corrupted = words.copy()
        corrupted[word_index] = 0
        return AddressableCodeReader(corrupted.tobytes()).take([3000]) == 2**16 - 1

    assert (
        sum(
            not decodes_with_zeroed_word(word_index)
            for word_index in range(5, len(words))
        )
        <= 4
    )


def test_optimal_widths_minimize_encoded_size():
    values = make_skewed_tokens(20_000)
    candidates = [
        np.diff([0, *splits, 16]).tolist()
        for count in range(3)
        for splits in combinations(range(1, 16), count)
    ]
    assert sum(find_optimal_widths(values)) == 16
    assert (
        len(encode(values))
        <= min(len(encode(values, widths)) for widths in candidates) + 64
        < 0.85 * 2 * len(values)
    )


def test_rejects_invalid_data_and_out_of_range_positions():
    encoded = encode(make_skewed_tokens(100))
    with pytest.raises(ValueError, match="cut off"):
        AddressableCodeReader(encoded[:-8])
    with pytest.raises(ValueError, match="no shard"):
        Shard(encoded)
    with pytest.raises(ValueError, match="too narrow"):
        encode(np.array([16]), [4])
    for position in (-1, 100):
        with pytest.raises(IndexError):
            AddressableCodeReader(encoded).take([position])
        with pytest.raises(IndexError):
            AddressableCodeReader(encoded).run(position, position + 1)


@pytest.mark.parametrize(
    ("name", "literal"),
    [("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
)
def test_piecewise_encoding_matches_full_text_tokenization(
    vocabulary, monkeypatch, name, literal
):
    tokenizer_json = vocabulary.with_stem(name).read_text(encoding="utf-8")
    rng = random.Random(3)
    encoder = Encoder(tokenizer_json, literal)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = literal
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 8)
    for batch_size in [1, 1, 2, *[500] * 20]:
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(9) * (batch_size > 1)))
            for _ in range(batch_size)
        ]
        ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected


def test_edge_case_rows_round_trip_in_order_and_support_random_access_without_spark(
    spark, tmp_path, vocabulary, plain_ids, as_if_large
):
    rows = [(n * 11 % 301 - 100, prose(n, n % 40)) for n in range(300)] + [
        (500, "same")
    ] * 150
    rows += [
        (None, "no id"),
        (400, None),
        (401, ""),
        (402, prose(1, 60_000)),
        (403, "b"),
        (403, "a"),
        (404, "\n\0😀"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).repartition(5)
    files = write_token_files(
        docs, str(tmp_path / "ids [1]"), vocabulary, shard_tokens=500
    )
    results = files.documents().orderBy("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in results) == sort_rows(
        (n, plain_ids(text)) for n, text in rows
    )
    assert [row.doc_id for row in results] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]
    assert [row.start for row in results] == list(
        accumulate((row.n_tokens for row in results[:-1]), initial=0)
    )
    shards = files.index().orderBy("start").collect()
    assert len(shards) > 20 and (shards[0].first_doc_id, shards[-1].last_doc_id) == (
        -100,
        2**63 - 1,
    )

    tokens = list(chain.from_iterable(row.ids for row in results))
    reader = TokenReader(files.folder)
    positions = [0, len(tokens) - 1, *random.Random(1).sample(range(len(tokens)), 3000)]
    assert len(reader) == len(tokens) and reader.take(positions).tolist() == [
        tokens[pos] for pos in positions
    ]
    assert all(
        reader.document(doc_id).tolist() == plain_ids(text)
        for doc_id, text in rows[:301]
    )
    with pytest.raises(KeyError):
        reader.document(399)

    token_doc_ids = [row.doc_id for row in results for _ in row.ids]
    positions_df = spark.range(-2, len(tokens) + 2).toDF("position")
    assert sorted(files.take(positions_df).collect()) == list(
        zip(range(len(tokens)), token_doc_ids, tokens)
    )


def test_spark_reads_only_shards_containing_requested_tokens(
    spark, tmp_path, vocabulary, plain_ids
):
    rows = [(n, prose(n, 50)) for n in range(12)]
    files = write_token_files(
        documents(spark, rows), str(tmp_path), vocabulary, shard_tokens=1
    )
    second_doc_start = len(plain_ids(rows[0][1]))
    lookup_rows = [
        (second_doc_start - 1, "x"),
        (None, "x"),
        (-1, "x"),
        (2**31 - 1, "x"),
        *[(second_doc_start, "y")] * 500,
    ]
    result_df = files.take(
        spark.createDataFrame(lookup_rows, "position int, start string")
    )
    assert sorted(result_df.collect()) == [
        (second_doc_start - 1, 0, 0),
        (second_doc_start, 1, plain_ids(rows[1][1])[0]),
    ]
    assert (
        sum("/shards/" in path for path in result_df.inputFiles())
        == 2
        < files.index().count()
    )


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, tmp_path, vocabulary
):
    files = write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert (
        files.checksums().collect()
        == files.take(spark.range(1).toDF("position")).collect()
        == []
    )
    assert len(TokenReader(tmp_path)) == 0
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path), vocabulary)


def test_query_matches_reference_tokenizer(spark, data_root, plain_ids):
    data_dir = data_root / "sf0.01"
    expected = []
    start = 0
    for row in (
        pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = plain_ids(row["text"])
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)),
            )
        )
        start += len(ids)
    assert sorted(token_checksums(spark, str(data_dir)).collect()) == expected
