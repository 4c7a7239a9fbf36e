"""Byte-level BPE encoding and decoding, with merges selected by segment trees.

A regex pre-tokenizer splits text into pieces, and each piece starts as single-byte tokens. A
segment tree over the byte positions holds the leftmost pair of lowest rank at its root. Merging
that pair updates three leaves, so a piece of n bytes takes O(n log n). A task encodes each distinct
piece of a batch once. Merges are vectorised across thousands of short pieces and run sequentially
for long ones.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from duecast.llm.batches import lengths_to_offsets, batch_slices
from duecast.llm.columns import text_or_empty
from duecast.llm.segment_trees import (
    NO_PAIR,
    VectorizedSegmentTrees,
    SequentialSegmentTrees,
)
from duecast.llm.splitting import PreTokenizer

# The pre-tokenizer pattern used by GPT-2 and related vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_BYTES_PER_STEP = 1 << 22
POSITIONS_PER_BATCH = 1 << 16
# One vectorised step costs about as much as this many sequential merges.
MIN_VECTORIZED_TREES = 12
GAP = -1


class BytePairTokenizer:
    """BPE column functions for a vocabulary in which a token's id is also its merge rank.

    Ids match those of the tiktoken library without special tokens. Null text is treated as empty
    and produces no ids, and invalid UTF-8 is encoded as U+FFFD. Texts and pieces are never
    truncated. Rows are independent, so there is no shuffle, duplicate rows get identical ids and
    empty input produces empty output.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._codec = _Codec(ranks, pattern)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairTokenizer":
        """Load one base64 token and its rank per line. Executors need no access to the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the text as an array of token ids."""
        return _map_texts(self._codec.encode, "array<int>", text)

    def count(self, text: Column | str) -> Column:
        """Count the tokens in the text."""
        codec = self._codec
        lengths = _map_texts(
            lambda texts: pc.list_value_length(codec.encode(texts)), "int", text
        )
        return lengths.cast("bigint")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null for a null list or a null or unknown id."""
        codec = self._codec

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return codec.decode(id_lists)

        return arrow_udf(decode_batch, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token ``ids`` and their ``decoded`` bytes, in one pass."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return _map_texts(
            encode_and_decode, "struct<ids:array<int>,decoded:binary>", text
        )


def _map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch in batch_slices(
                pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_STEP
            ):
                yield func(texts[batch])

    return arrow_udf(tokenize, return_type)(text_or_empty(text))


class _Codec:
    """Array-backed BPE encoder and decoder that processes Arrow arrays inside a task."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_id = {rank: token for token, rank in ranks.items()}
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # A sentinel key larger than all others keeps binary search results in bounds.
        self._pair_keys, self._pair_ranks = np.array(
            [*pairs, (1 << 62, NO_PAIR)]
        ).T.copy()
        self._tokens = pa.array(
            map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._splitter = PreTokenizer(pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        split_texts = [
            pa.array(matches, pa.string()) for matches in self._splitter.split(texts)
        ]
        pieces = pa.concat_arrays(split_texts).cast(pa.binary()).dictionary_encode()
        ids_by_piece = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        text_starts = lengths_to_offsets([len(text) for text in split_texts])
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(text_starts), ids_by_piece.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(GAP).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Look up pieces that are already tokens; merge the rest in batches of similar length."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(GAP).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        widths = np.where(vocab_ids == GAP, 1 << np.frexp(lengths)[1], 0)
        piece_indices = [np.flatnonzero(widths == 0)]
        encoded = [_drop_gaps(vocab_ids[piece_indices[0], None])]
        for width in np.unique(widths[widths > 0]):
            group_indices = np.flatnonzero(widths == width)
            for batch in batch_slices(widths[group_indices], POSITIONS_PER_BATCH):
                batch_indices = group_indices[batch]
                *_, data_buffer = pieces.take(batch_indices).buffers()
                piece_bytes = np.frombuffer(
                    data_buffer, np.uint8, lengths[batch_indices].sum()
                )
                ids = np.full((len(batch_indices), width), GAP)
                ids[np.arange(width) < lengths[batch_indices, None]] = self._byte_ids[
                    piece_bytes
                ]
                piece_indices.append(batch_indices)
                encoded.append(_drop_gaps(self._merge(ids)))
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(piece_indices)))

    def _merge(self, rows: np.ndarray) -> np.ndarray:
        """Merge byte ids in each row until no pair has a rank. Each row must end in ``GAP``."""
        positions = np.arange(rows.size).reshape(rows.shape)
        after, before = (np.roll(positions, shift, axis=1).ravel() for shift in (-1, 1))
        ids = rows.ravel()
        leaves = self._ranks(ids, ids[after]).reshape(rows.shape)
        if len(rows) >= MIN_VECTORIZED_TREES:
            _apply_merges(
                VectorizedSegmentTrees(leaves), self._ranks, ids, after, before
            )
        else:
            _apply_merges(
                SequentialSegmentTrees(leaves),
                self._rank,
                *map(memoryview, (ids, after, before))
            )
        return ids.reshape(rows.shape)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], NO_PAIR
        )

    def _rank(self, left: int, right: int) -> int:
        return self._rank_by_key.get(left << 32 | right, NO_PAIR)

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return dict(zip(self._pair_keys.tolist(), self._pair_ranks.tolist()))


def _apply_merges(
    trees: VectorizedSegmentTrees | SequentialSegmentTrees,
    get_rank: Callable,
    ids: np.ndarray | memoryview,
    after: np.ndarray | memoryview,
    before: np.ndarray | memoryview,
) -> None:
    """Merge ``ids`` in place; ``after`` and ``before`` form a doubly linked list of the tokens."""
    for merged_id, left in trees.minima():
        previous, right = before[left], after[left]
        following = after[right]
        ids[left], ids[right] = merged_id, GAP
        after[left], before[following] = following, left
        trees.update(right, NO_PAIR)
        trees.update(previous, get_rank(ids[previous], merged_id))
        trees.update(left, get_rank(merged_id, ids[following]))


def _drop_gaps(rows: np.ndarray) -> pa.ListArray:
    is_token = rows != GAP
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_token.sum(axis=1)), rows[is_token].astype(np.int32)
    )
