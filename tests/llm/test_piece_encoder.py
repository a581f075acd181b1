"""Encoding by pieces against encoding whole texts."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm.piece_encoder import PieceEncoder
from tidemark.llm.token_files import default_tokenizer


def _definition() -> str:
    with open(default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def _encoded(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]


def test_pieces_give_the_ids_of_whole_texts():
    # Random mixtures made up for the test: spaces, line breaks, contractions, accents, wide characters, special tokens.
    parts = [*"ab zZ  19.,'\"-\n\t\r\x0b\x1c\x00\x7f\x85\xa0×÷éßñµª²", "'s", "'ll", " '", "\n\n", "  ", " \n", " ", "漢", "𝄞", "ж", "١", "…", "<|endoftext|>", "<|"]
    chosen = random.Random(5)
    texts = ["".join(chosen.choices(parts, k=chosen.randrange(25))) for _ in range(5000)] + ["", "long" * 50, " the end"]
    encoder, tokenizer = PieceEncoder(_definition()), Tokenizer.from_file(default_tokenizer())
    expected = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for size in (700, 5003):  # the second time, many pieces are known
        assert [ids for at in range(0, len(texts), size) for ids in _encoded(encoder, texts[at:at + size])] == expected
    assert _encoded(encoder, ["", ""]) == [[], []]


def test_a_piece_is_encoded_once(monkeypatch):
    encoder, asked = PieceEncoder(_definition()), []

    class Noting:
        def encode_batch_fast(self, pieces, tokenizer=encoder.tokenizer, **options):
            asked.extend(pieces)
            return tokenizer.encode_batch_fast(pieces, **options)

    monkeypatch.setattr(encoder, "tokenizer", Noting())
    first = _encoded(encoder, ["one two, two one two"] * 3)
    assert sorted(asked) == [" one", " two", ",", "one"]
    assert _encoded(encoder, ["one two, two one two"]) == first[:1] and len(asked) == 4
