"""Exact round trips of token ids, and damage that is noticed."""

import os
from zlib import compress as zlib_compress

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tidemark.llm import token_coder
from tidemark.llm.token_coder import compress, expand
from tidemark.llm.token_files import default_tokenizer


@pytest.mark.parametrize("n", [0, 1, 5, 4096, 4097, 20000])
@pytest.mark.parametrize("most", [3, 500, 65536, 1 << 32])
def test_round_trip(n, most):
    tokens = np.random.default_rng(n).zipf(1.3, n).astype(np.uint64) % np.uint64(most)
    assert (expand(compress(tokens.astype(np.int64))) == tokens.astype(np.int64)).all()


def test_predictable_ids_shrink_and_damage_is_noticed():
    data = compress(np.tile(np.arange(50), 400))
    assert len(data) < 3000
    with pytest.raises(ValueError, match="damaged"):
        expand(data[:-3] + b"abc")


def test_real_ids_shrink_more_than_with_zlib():
    texts = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).column("text").to_pylist()
    found = Tokenizer.from_file(default_tokenizer()).encode_batch([x or "" for x in texts], add_special_tokens=False)
    tokens = np.concatenate([np.array([*x.ids, 0], np.int64) for x in found])
    data = compress(tokens)
    assert (expand(data) == tokens).all()
    assert len(data) < 0.95 * len(zlib_compress(tokens.astype("<u2").tobytes()))


def test_blocks_stand_alone_in_every_group(monkeypatch):
    monkeypatch.setattr(token_coder, "LANES", 8)
    monkeypatch.setattr(token_coder, "BLOCK", 100)
    tokens = np.random.default_rng(1).integers(0, 70_000, 20 * 100 + 9)
    data = compress(tokens)
    assert (expand(data) == tokens).all()
    changed = tokens.copy()
    changed[:100] = changed[:100] // 2
    others = int(np.frombuffer(data, "<u4", 2 * 21, 24)[2::2].sum())
    assert compress(changed)[-others:] == data[-others:]  # a change in the first block leaves all others as they were


def test_a_long_block_learns_from_its_own_ids():
    tokens = np.random.default_rng(2).zipf(1.2, 600_000) % 50_000
    data = compress(tokens)
    assert (expand(data) == tokens).all()
    assert len(data) < 0.9 * len(zlib_compress(tokens.astype("<u2").tobytes()))
