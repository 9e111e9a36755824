"""Lossless round-trip tests for the range coder and token store."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm.datasets import DOCUMENTS
from orderlake.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from orderlake.llm.token_store import (
    default_tokenizer,
    read_token_store,
    write_token_store,
)
from orderlake.llm.tokenizing import TextEncoder
from orderlake.session import with_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df,
    with_clashing_columns,
)
from tests.support import sample_dir

TEXT_FRAGMENTS = [
    *"ab Z1.,!?:'\n\t\r\x1c\x85   　 é漢🙂",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_cached_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_blocks_round_trip_individually_and_in_batches():
    rng = np.random.default_rng(1)
    sizes = [1, 2, 63, 64, 65, 1000, MAX_BLOCK_IDS - 1, MAX_BLOCK_IDS]
    blocks = [
        rng.integers(0, vocab_size, size)
        for size in sizes
        for vocab_size in (1, 2, 300, 250_000)
    ]
    blocks += [np.arange(MAX_BLOCK_IDS), np.append(np.zeros(MAX_BLOCK_IDS - 1, int), 9)]
    encoded = encode_blocks(blocks)
    assert all(map(np.array_equal, decode_blocks(encoded[::-1]), blocks[::-1]))
    for i in (0, 18, 22):
        assert encode_blocks([blocks[i]]) == [encoded[i]] and np.array_equal(
            decode_blocks([encoded[i]])[0], blocks[i]
        )


def test_each_context_order_compresses_patterns_lower_orders_miss():
    rng = np.random.default_rng(2)
    skewed = rng.choice(16, MAX_BLOCK_IDS, p=[0.85] + [0.01] * 15)
    order1_ids = np.arange(MAX_BLOCK_IDS) % 16
    # Any other ID can follow a given ID, but the previous two IDs determine the next one.
    order2_ids = np.resize(
        [step * n % 17 for step in range(1, 17) for n in range(17)], MAX_BLOCK_IDS
    )
    bits_per_id = [
        8 * len(block) / MAX_BLOCK_IDS
        for block in encode_blocks(
            [rng.choice(16, MAX_BLOCK_IDS), skewed, order1_ids, order2_ids]
        )
    ]
    assert (
        4 < bits_per_id[0] < 4.3
        and bits_per_id[1] < 1.5
        and bits_per_id[2] < 0.2
        and bits_per_id[3] < 1.5
    )


def test_decode_detects_corrupt_blocks():
    (block,) = encode_blocks([np.arange(100)])
    # The blocks are corrupted on purpose.
    bit_flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (*bit_flipped, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_blocks([corrupt_block])


def test_store_round_trips_token_ids_in_document_order(spark, tmp_path):
    rows = [
        (3 * row.doc_id, row.text)
        for row in DOCUMENTS.read(spark, sample_dir("sf0.001")).collect()
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, -20),
        (None, "no id"),
        (7, "b"),
        (7, "a"),
        (7, "a"),
        (50, "very long " * 150_000),
    ]
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows)),
            f"{tmp_path}/ids",
            default_tokenizer(),
            2,
        )

    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row)):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
                token_ids,
            )
        )
        offset += len(token_ids)
    assert (
        list(
            map(
                tuple,
                read_token_store(spark, f"{tmp_path}/ids").orderBy("start").collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_skewed_doc_id_is_split_across_partitions_in_order(spark, tmp_path, doc_id):
    texts = [f"{n % 50} {'the same words ' * 3}{n}" for n in range(1000)]
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        documents_df = make_df(spark, TEXT_SCHEMA, [(doc_id, text) for text in texts])
        write_token_store(documents_df, f"{tmp_path}/ids", default_tokenizer(), 2)

    part_sizes = [
        size
        for _, size in spark.read.parquet(f"{tmp_path}/ids")
        .groupBy("part")
        .sum("n_ids")
        .collect()
    ]
    assert max(part_sizes) < sum(part_sizes) / 4
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in sorted(texts)
    ]
    assert [
        row.ids
        for row in read_token_store(spark, f"{tmp_path}/ids").orderBy("start").collect()
    ] == expected
