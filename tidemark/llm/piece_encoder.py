"""Encode texts with a tokenizer, but each different piece of text only once."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

KNOWN_PIECES = 500_000  # pieces whose ids are remembered
LONGEST_KNOWN = 40  # characters of a piece that is remembered

OTHER, LETTER, DIGIT, SIGN, SPACE, BREAK = range(6)
KINDS = np.zeros(256, np.uint8)
KINDS[33:127] = SIGN
KINDS[np.r_[65:91, 97:123]] = LETTER
KINDS[48:58] = DIGIT
KINDS[32], KINDS[9:14] = SPACE, BREAK
# Between which kinds a byte-level tokenizer always begins a new part, as it joins only a space to what follows.
CUTS = np.zeros((6, 8), bool)
CUTS[LETTER:SIGN + 1, LETTER:BREAK + 1] = ~np.eye(3, 5, dtype=bool)
CUTS = CUTS.reshape(-1)


def _begins(data: np.ndarray) -> np.ndarray:
    """For every byte of UTF-8 text, whether it surely begins a new part.  Missing some only makes longer pieces."""
    kinds = KINDS.take(data)
    accented = data == 0xC3  # with the byte that follows, an accented Latin letter or one of two signs
    accented[:-1] &= (data[1:] != 0x97) & (data[1:] != 0xB7)
    kinds[accented] = LETTER
    kinds[1:][accented[:-1]] = LETTER
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = CUTS.take(kinds[:-1] << 3 | kinds[1:]) & (data[:-1] != ord("'"))  # 's and the like are parts
    return begins


class PieceEncoder:
    """Gives the ids of whole texts, as ``Tokenizer.encode`` does without special tokens added."""

    def __init__(self, definition: str):
        self.tokenizer, settings = Tokenizer.from_str(definition), json.loads(definition)
        rules = settings["pre_tokenizer"] or {}
        self.cuts = (rules.get("type") == "ByteLevel" and rules.get("use_regex", True) and not rules["add_prefix_space"]
                     and not any(settings[x] for x in ("normalizer", "truncation", "padding")))
        self.added = [token["content"].encode() for token in settings["added_tokens"]]
        self.known: dict[str, int] = {}
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts, and where each text's begin among them; empty texts have none."""
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        first, last = int(ends[0]), int(ends[-1])
        content = (texts.buffers()[2] or pa.py_buffer(b""))[first:last]
        ends = ends - first
        if self.cuts and last > first:
            begins = _begins(np.frombuffer(content, np.uint8))
            whole = content.to_pybytes()
            if any(token in whole for token in self.added):
                for start, end in zip(ends[:-1], ends[1:]):
                    if any(token in whole[start:end] for token in self.added):
                        begins[start:end] = False
        else:
            begins = np.zeros(last - first + 1, bool)
        begins[ends] = True
        places = np.flatnonzero(begins).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(places) - 1, [None, pa.py_buffer(places), content]), np.searchsorted(places, ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each.  No text may be null."""
        pieces, bounds = self._pieces(texts.cast(pa.string()))
        if not len(pieces):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.known.get, different, repeat(-1)), np.int64, len(different))
        missing = sorted(np.flatnonzero(numbers < 0).tolist(), key=lambda i: len(different[i]) > LONGEST_KNOWN)  # long ones last
        new = [different[i] for i in missing]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        numbers[missing] = np.arange(len(self.sizes), len(self.sizes) + len(new))
        sizes = np.r_[self.sizes, np.fromiter(map(len, found), np.int64, len(found))]
        ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.int32)]
        chosen = numbers[coded.indices.to_numpy()]
        counts = sizes[chosen]
        ends = np.r_[0, np.cumsum(counts)]
        places = np.repeat((np.cumsum(sizes) - sizes)[chosen] - ends[:-1], counts) + np.arange(ends[-1])
        kept = sum(len(piece) <= LONGEST_KNOWN for piece in new)
        if len(self.known) + kept <= KNOWN_PIECES:
            self.known.update(zip(new[:kept], range(len(self.sizes), len(self.sizes) + kept)))
            self.sizes = sizes[:len(self.sizes) + kept]
            self.ids = ids[:self.sizes.sum()]
        return ids[places], np.diff(ends[bounds])


@lru_cache(1)
def piece_encoder(definition: str) -> PieceEncoder:
    """The encoder that all tasks of a worker share, with the pieces it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(definition)
