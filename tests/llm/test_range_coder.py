import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendprint.llm import range_coder
from spendprint.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)


def bits_per_id(ids):
    block = encode_block(ids)
    np.testing.assert_array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, MAX_ID), max_size=60))
def test_arbitrary_ids_round_trip(ids):
    assert decode_block(encode_block(np.array(ids))).tolist() == ids


@pytest.mark.parametrize("count", [511, 512, 513, 4096 * 512 + 1])
def test_full_and_partial_lanes_round_trip(count):
    bits_per_id(np.random.default_rng(count).zipf(1.3, count) % 50_000)


def test_independent_ids_compress_close_to_entropy():
    probabilities = 1 / np.arange(1, 301)
    probabilities /= probabilities.sum()
    ids = np.random.default_rng(0).choice(300, 200_000, p=probabilities)
    assert bits_per_id(ids) == pytest.approx(
        -probabilities @ np.log2(probabilities), abs=0.25
    )


def test_ids_determined_by_order_1_context_compress_well():
    assert bits_per_id(np.tile(np.random.default_rng(1).permutation(999), 200)) < 0.5


def test_ids_determined_only_by_order_2_context_compress_well():
    ids = [0, 1]
    # The sequence has period 960, so each lane of 511 ids starts at a different offset in the cycle.
    while len(ids) < 391 * 511:
        ids.append((ids[-1] + 19 * ids[-2]) % 31)
    successors = {next_id for prev_id, next_id in zip(ids, ids[1:]) if prev_id == 1}
    assert len(successors) > 25 and bits_per_id(np.array(ids)) < 0.5


def test_carry_propagates_through_max_value_digits():
    lows = np.array(
        [0x00000007_FFFFFFFF, 0xFFFFFFFF_FFFFFFF0, 0x00000001_00000000], np.uint64
    )
    assert range_coder._extract_digits_with_carry(lows).tolist() == [8, 0, 1]


def test_detects_corruption_at_any_offset():
    # The blocks are corrupted on purpose.
    block = encode_block(np.arange(40) % 7)
    flipped_blocks = (
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupt_block in (*flipped_blocks, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)

    corrupt_payload = block[:8] + bytes(4) + block[12:-4]
    with pytest.raises(CorruptBlockError, match="decoded ids"):
        decode_block(
            corrupt_payload + zlib.crc32(corrupt_payload).to_bytes(4, "little")
        )


def test_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="must lie between"):
        encode_block(np.array([MAX_ID + 1]))
