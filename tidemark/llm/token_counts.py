"""Count the tokens of whole texts for a byte-pair vocabulary with word ends.

The tokenizer's own rules normalize a text and cut it into pre-tokens.  The
pre-tokens not met before are merged together, as ragged arrays of symbols:
each step applies to every sequence its pair of lowest rank, wherever it
stands.  What survives when no pair is left are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.arrays import slices
from tidemark.session import read_table

TOKEN_LIMIT = 2048
LONG_SEQUENCE = 1000
KNOWN_CHARS = 16 << 20  # characters of parts whose counts a task remembers
NO_RANK = np.iinfo(np.int64).max


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class PairMerges:
    """The merge rules of a byte-pair model, applied to many pre-tokens at once."""

    def __init__(self, model: dict):
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.inner, self.final = (self._alphabet(vocabulary, end) for end in ("", suffix))
        rules = [rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]]
        made = {left + right: rank for rank, (left, right) in enumerate(rules)}
        if any(max(made.get(left, -1), made.get(right, -1)) >= rank for rank, (left, right) in enumerate(rules)):
            raise ValueError("a rule makes a symbol that an earlier rule uses, so merging by rank would not be exact")
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[left] * self.size + vocabulary[right] for left, right in rules], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = np.r_[pairs[order], NO_RANK], np.r_[order, NO_RANK]
        self.merged = np.array([vocabulary[left + right] for left, right in rules], np.int64)

    @staticmethod
    def _alphabet(vocabulary: dict[str, int], end: str) -> np.ndarray:
        single = {ord(token[0]): i for token, i in vocabulary.items() if len(token) == 1 + len(end) and token.endswith(end)}
        table = np.full(max(single) + 1, -1)
        table[list(single)] = list(single.values())
        return table

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NO_RANK)

    def counts(self, pre_tokens: Sequence[str]) -> np.ndarray:
        """Number of tokens of each pre-token; none may be empty."""
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        codes = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        symbols, last = self.inner[codes], np.cumsum(sizes) - 1
        symbols[last] = self.final[codes[last]]
        for i in np.flatnonzero(sizes > LONG_SEQUENCE):
            sizes[i] = self._count_long(symbols[last[i] + 1 - sizes[i]:last[i] + 1])
        short = np.diff(last, prepend=-1) <= LONG_SEQUENCE
        owners = np.repeat(np.arange(len(sizes)), np.diff(last, prepend=-1))
        return self._merge_all(symbols[short[owners]], owners[short[owners]], sizes)

    def _merge_all(self, symbols: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``sizes`` after merging the symbols of each owner, all owners side by side."""
        while len(symbols) > 1:
            ranks = np.where(owners[1:] == owners[:-1], self._ranks(symbols[:-1], symbols[1:]), NO_RANK)
            ranks = np.r_[ranks, NO_RANK]
            begins = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            lengths = np.diff(np.r_[begins, len(owners)])
            lowest = np.minimum.reduceat(ranks, begins)
            sizes[owners[begins]] = lengths
            chosen = _every_other((ranks == np.repeat(lowest, lengths)) & (ranks != NO_RANK))
            symbols[chosen] = self.merged[ranks[chosen]]
            kept = np.repeat(lowest != NO_RANK, lengths)
            kept[np.flatnonzero(chosen) + 1] = False
            symbols, owners = symbols[kept], owners[kept]
        sizes[owners] = 1
        return sizes

    def _count_long(self, symbols: np.ndarray) -> int:
        """Tokens of one long sequence: the same steps, but each looks only at places where its pair may stand."""
        n = len(symbols)
        symbols, after, before, alive = symbols.copy(), np.arange(1, n + 1), np.arange(-1, n - 1), np.ones(n, bool)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def note(at: np.ndarray) -> None:
            ranks = self._ranks(symbols[at], symbols[after[at]])
            order = np.argsort(ranks, kind="stable")
            found, begins = np.unique(ranks[order], return_index=True)
            for rank, part in zip(found.tolist(), np.split(at[order], begins[1:])):
                if rank != NO_RANK:
                    if rank not in places:
                        heappush(waiting, rank)
                    places.setdefault(rank, []).append(part)

        note(np.arange(n - 1))
        while waiting:
            rank = heappop(waiting)
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[alive[at] & (after[at] < n)]
            at = at[self._ranks(symbols[at], symbols[after[at]]) == rank]
            if not len(at):
                continue
            # A place whose successor is also listed overlaps it: of such a chain, every other one merges.
            linked = np.r_[False, after[at[:-1]] == at[1:]]
            chain_starts = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - chain_starts) % 2 == 0]
            gone = after[at]
            alive[gone], symbols[at], after[at] = False, self.merged[rank], after[gone]
            followed = at[after[at] < n]
            before[after[followed]] = followed
            note(np.union1d(before[at[before[at] >= 0]], followed))
        return int(alive.sum())


def _every_other(flags: np.ndarray) -> np.ndarray:
    """Of each run of neighbouring flags, the first, third, fifth and so on."""
    at = np.arange(len(flags))
    run_starts = np.maximum.accumulate(np.where(flags & ~np.r_[False, flags[:-1]], at, 0))
    return flags & ((at - run_starts) % 2 == 0)


class TokenCounter:
    """Counts tokens as the tokenizer defined by ``definition`` (a JSON text) gives them.

    It serves byte-pair models with an end-of-word suffix whose pre-tokens
    never hold white space, so that each part between spaces stands alone.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self.normalize, self.cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.merges = PairMerges(settings["model"])
        added = sorted((token["content"] for token in settings["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.known: dict[str, int] = {"": 0}
        self.known_chars = 0

    def _pre_tokens(self, part: str) -> list[str]:
        return [found for piece in self.special.split(part) if piece for found, _ in self.cut(self.normalize(piece))]

    def _learn(self, parts: list[str]) -> None:
        pre_tokens = [self._pre_tokens(part) for part in parts]
        counts = self.merges.counts(list(chain.from_iterable(pre_tokens)))
        ends = np.cumsum([len(found) for found in pre_tokens])
        totals = np.diff(np.r_[0, np.cumsum(counts)][np.r_[0, ends]])
        self.known.update((part, total + len(self.special.findall(part))) for part, total in zip(parts, totals.tolist()))
        self.known_chars += sum(map(len, parts))

    def counts(self, texts: Sequence[str]) -> list[int]:
        """Number of tokens of each text."""
        if self.known_chars > KNOWN_CHARS:
            self.known, self.known_chars = {"": 0}, 0
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set(chain.from_iterable(parts)).difference(self.known))
        if new:
            self._learn(new)
        return [sum(map(self.known.__getitem__, found)) for found in parts]


def count_tokens(documents: DataFrame, tokenizer_file: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document, without begin or end tokens.

    Special tokens written out in a text count as one token each, as the
    tokenizer reads them.  Null texts count as empty, rows with null or
    repeated ids are counted like any others, and other columns are ignored.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition.value)
        for batch in slices(batches, "text"):
            sizes = pc.binary_length(batch.column("text")).cast(pa.int64())
            counts = np.array(counter.counts(batch.column("text").to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(counts), pa.array(counts > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
