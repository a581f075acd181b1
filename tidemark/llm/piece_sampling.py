"""Sample SentencePiece segmentations of texts, and turn pieces back into text."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.arrays import BYTE_VALUES, RollingHash, flat_texts, mixed, slices
from tidemark.session import read_table

SLICE_BYTES = 1 << 18
#: Log-probability of a single byte, for characters that no piece covers.
BYTE_SCORE = -20.0
SHARES = 1 << 30


class Pieces:
    """Pieces of a SentencePiece model as bytes, with a log-probability each.

    Scores of a unigram model are log-probabilities.  Those of a BPE model
    are ranks, so its pieces get probabilities in inverse proportion to rank.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_unknown(i) or model.is_control(i) or model.is_unused(i))]
        self.bytes = [b""] * n
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        for i in plain:
            self.bytes[i] = model.id_to_piece(i).replace("▁", " ").encode()
            if b" " in self.bytes[i].lstrip(b" "):
                raise ValueError("a piece spans several words")
        scores = np.array([model.get_score(i) for i in range(n)])
        if scores.min() < -1000:
            scores = -np.log(np.arange(n) + 2.0)
        by_length: dict[int, list[int]] = {}
        for i in plain:
            by_length.setdefault(len(self.bytes[i]), []).append(i)
        self.tables = []
        for length, ids in sorted(by_length.items()):
            raw = np.frombuffer(b"".join(self.bytes[i] for i in ids), np.uint8)
            hashes = RollingHash(BYTE_VALUES[raw]).of(np.arange(len(ids)) * length, np.arange(1, len(ids) + 1) * length)
            order = np.argsort(hashes)
            ids = np.array(ids, np.int32)[order]
            self.tables.append((length, hashes[order], ids, scores[ids]))
        #: For each length, whether any piece's hash begins with these 16 bits.
        self.likely = np.zeros((len(self.tables), 1 << 16), bool)
        for likely, (_, hashes, _, _) in zip(self.likely, self.tables):
            likely[hashes >> np.uint64(48)] = True

    def decode(self, ids: np.ndarray, firsts: np.ndarray) -> list[str]:
        """Text of each list of pieces ``ids[firsts[i]:firsts[i + 1]]``."""
        return [b"".join([self.bytes[i] for i in ids[a:b].tolist()]).decode() for a, b in zip(firsts, firsts[1:])]


class Lattice:
    """All segmentations of the distinct words in a batch, with forward probabilities.

    A node is a byte position where a piece may end.  ``begins`` are the
    words' first bytes in ``data``.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, begins: np.ndarray):
        ends = np.r_[begins[1:], len(data)]
        word = np.repeat(np.arange(len(begins)), ends - begins)
        values = RollingHash(BYTE_VALUES[data])
        lead = (data & 0xC0) != 0x80
        chars = np.flatnonzero(lead)
        sizes = np.diff(np.r_[chars, len(data)])
        char_size = np.repeat(sizes, sizes)
        bare = np.ones(len(data), bool)
        starts, stops, ids, scores = [], [], [], []
        room, open_starts = ends[word] - np.arange(len(data)), np.arange(len(data))
        for likely, (length, hashes, own_ids, own_scores) in zip(pieces.likely, pieces.tables):
            open_starts = open_starts[room[open_starts] >= length]  # lengths ascend, so the rest is done
            found = values.of(open_starts, open_starts + length)
            maybe = np.flatnonzero(likely[found >> np.uint64(48)])
            start, found = open_starts[maybe], found[maybe]
            at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            known = hashes[at] == found
            start, at = start[known], at[known]
            starts.append(start)
            stops.append(start + length - 1)
            ids.append(own_ids[at])
            scores.append(own_scores[at])
            bare[start[char_size[start] == length]] = False
        alone = np.flatnonzero(np.repeat(bare[chars], sizes))
        starts, stops = np.concatenate([*starts, alone]), np.concatenate([*stops, alone])
        ids, scores = np.concatenate([*ids, pieces.byte_ids[data[alone]]]), np.concatenate([*scores, np.full(len(alone), BYTE_SCORE)])
        depth = stops - begins[word[stops]]
        longest = pieces.tables[-1][0] + 1
        order = np.argsort((depth * len(data) + stops) * longest + stops - starts)  # no two edges are equal
        self.starts, self.ids, stops, scores, depth = starts[order], ids[order], stops[order], scores[order], depth[order]
        # One step for each distance from the word's begin, over all words at once.
        self.first_edge, self.shares = np.zeros(len(data), np.int64), np.zeros(len(order) + 1, np.int64)
        self.n_shares = np.zeros(len(data), np.int64)
        total = np.full(len(data) + 1, -np.inf)
        is_first = self.starts == begins[word[self.starts]]
        weights = np.zeros(len(order), np.int64)
        levels = np.flatnonzero(np.r_[True, np.diff(depth) > 0, True]) if len(depth) else []
        for a, b in zip(levels, levels[1:]):
            value = scores[a:b] + np.where(is_first[a:b], 0.0, total[self.starts[a:b] - 1])
            node = np.flatnonzero(np.r_[True, np.diff(stops[a:b]) > 0])
            counts = np.diff(np.r_[node, b - a])
            top = np.maximum.reduceat(value, node)
            top[np.isinf(top)] = 0
            part = np.exp(value - np.repeat(top, counts))
            summed = np.add.reduceat(part, node)
            with np.errstate(divide="ignore"):
                total[stops[a:b][node]] = top + np.log(summed)
            weights[a:b] = part / np.repeat(np.where(summed > 0, summed, 1), counts) * SHARES
            self.first_edge[stops[a:b][node]] = a + node
            self.n_shares[stops[a:b][node]] = np.add.reduceat(weights[a:b], node)
        np.cumsum(weights, out=self.shares[1:])

    def choose(self, nodes: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Draw the last piece before each node; ``chance`` lies in [0, 1)."""
        at = self.shares[self.first_edge[nodes]] + (chance * self.n_shares[nodes]).astype(np.int64)
        return np.searchsorted(self.shares, at, "right") - 1


def sample(pieces: Pieces, column: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts one after another, and each text's offset among them.

    Forward filtering sums the probability of every way to reach a position;
    backward sampling then draws the pieces from the end of each word.  The
    draws depend on the row's key and the position only.
    """
    data, offsets = flat_texts(column)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    space = data == 32
    opens = space & ~np.r_[False, space[:-1]]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    begins = np.flatnonzero(opens)
    ends = np.r_[begins[1:], len(data)]
    _, first, which = np.unique(RollingHash(BYTE_VALUES[data]).of(begins, ends), return_index=True, return_inverse=True)
    sizes = (ends - begins)[first]
    own_ends = np.cumsum(sizes)
    own_begins = own_ends - sizes
    lattice = Lattice(pieces, data[np.arange(own_ends[-1]) + np.repeat(begins[first] - own_begins, sizes)], own_begins)
    doc = np.searchsorted(offsets, begins, "right") - 1
    seeds, shift = mixed(keys.view(np.uint64) + np.uint64(1))[doc], begins - offsets[doc] - own_begins[which]
    live, node, drawn = np.arange(len(begins)), own_ends[which] - 1, []
    while len(live):
        chance = (mixed(seeds[live] + (node + shift[live]).astype(np.uint64)) >> np.uint64(11)) * 2.0**-53
        edge = lattice.choose(node, chance)
        drawn.append((live, lattice.ids[edge]))
        node = lattice.starts[edge] - 1
        more = node >= own_begins[which[live]]
        live, node = live[more], node[more]
    counts = np.zeros(len(begins), np.int64)
    for words, _ in drawn:
        counts[words] += 1
    last, ids = np.cumsum(counts), np.empty(int(counts.sum()), np.int32)
    for step, (words, found) in enumerate(drawn):
        ids[last[words] - 1 - step] = found
    return ids, np.r_[0, last][np.searchsorted(begins, offsets)]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(documents: DataFrame, model_file: str | None = None, decoded: bool = False) -> DataFrame:
    """``documents`` with a sampled segmentation of ``text`` in ``pieces`` (array of ids).

    The same doc_id and text always give the same pieces.  Spaces are part
    of pieces; a character outside the vocabulary becomes its bytes, so
    nothing is lost.  Null and empty texts have no pieces, null ids share
    one seed, and a column ``pieces`` is replaced.  With ``decoded``, ``text``
    becomes what the pieces decode to, in the same pass.
    """
    pieces = documents.sparkSession.sparkContext.broadcast(Pieces(model_file or default_model()))  # as large as the vocabulary
    documents = documents.drop("pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            keys = part.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy()
            ids, firsts = sample(pieces.value, part.column("text"), keys)
            found = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(ids))
            if decoded:
                where = part.schema.get_field_index("text")
                part = part.set_column(where, "text", pa.array(pieces.value.decode(ids, firsts), pa.string()))
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "pieces"])

    return documents.mapInArrow(run, documents.withColumn("pieces", F.array().cast("array<int>")).schema)


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` with ``text`` rebuilt from ``pieces``; null pieces give an empty text."""
    pieces = encoded.sparkSession.sparkContext.broadcast(Pieces(model_file or default_model()))
    rest = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces")
            firsts = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(np.int64)
            texts = pieces.value.decode(lists.flatten().to_numpy(), firsts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return rest.mapInArrow(run, rest.withColumn("text", F.lit("").cast("string")).schema)


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled pieces of every document, and whether they decode to its very text."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.xxhash64(text).alias("hash"))
    return encode(documents, decoded=True).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                                            (F.xxhash64("text") == F.col("hash")).alias("lossless"))
