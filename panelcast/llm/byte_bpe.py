"""Byte-level BPE encoding and decoding using a token rank file.

The distinct pre-tokenized pieces in a batch are bucketed by length and padded into matrices. In
each iteration, every row merges its leftmost lowest-rank pair and shifts the remaining ids left.
Only the two pairs adjacent to a merge are looked up again in the hash table, and finished rows are
removed from the matrix.
"""

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import column, pack_row, unpack_row, utf8
from panelcast.llm.workers import prepare_text_workers

# Pre-tokenizer: contractions, words, numbers, symbols and whitespace are encoded as separate pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits the size of the broadcast vocabulary.
MAX_TOKENS = 2**19

_NO_TOKEN = np.int32(2**31 - 1)
_BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
_MAX_BATCH_BYTES = 2**21
_MAX_BATCH_IDS = 2**19


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, a merge table and a pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        single_bytes = [bytes([byte]) for byte in range(256)]
        if (
            not all(map(ranks.__contains__, single_bytes))
            or max(ranks.values()) >= MAX_TOKENS
        ):
            raise ValueError(
                f"a vocabulary needs every single byte, and ranks below {MAX_TOKENS}"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self.byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.pairs = _PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts as lists of token ids."""
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        pretokenized = [
            self.pattern.findall(text, concurrent=False) for text in decoded
        ]
        piece_offsets = np.cumsum([0, *map(len, pretokenized)])
        pieces = pa.array(
            list(chain.from_iterable(pretokenized)), pa.binary()
        ).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(piece_offsets), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of ids to bytes. A list that is null or has an unknown id yields null."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return pc.if_else(
            ids.is_valid(), pc.binary_join(_to_list_array(tokens, lengths), b""), None
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece, skipping the merge step for pieces that are already a single token."""
        token_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        buckets = np.where(token_ids >= 0, -1, np.searchsorted(_BUCKET_WIDTHS, lengths))
        matched_ids = token_ids[token_ids >= 0]
        parts = [_to_list_array(matched_ids, np.ones(len(matched_ids), int))]
        for bucket in np.flatnonzero(np.bincount(buckets[buckets >= 0])):
            indices = np.flatnonzero(buckets == bucket)
            buffer = pieces.take(indices).buffers()[2]
            sizes = lengths[indices]
            ids = self.byte_ids.take(np.frombuffer(buffer, np.uint8, sizes.sum()))
            if bucket < len(_BUCKET_WIDTHS):
                parts.append(_merge_matrix(ids, sizes, self.pairs))
            else:
                rows = np.split(ids, np.cumsum(sizes)[:-1])
                parts.append(
                    pa.array((_merge_long(r, self.pairs) for r in rows), parts[0].type)
                )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` to every row, without a shuffle. Special tokens are treated as plain text.

    Null or empty text yields no ids, and long text is never truncated. Rank ties are broken by
    merging the leftmost pair first. Duplicate rows are preserved, empty input yields empty output,
    and an existing ``token_ids`` column is replaced.
    """
    prepare_text_workers(documents.sparkSession)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        batches = _slice_by_size(texts, pc.binary_length(texts), _MAX_BATCH_BYTES)
        return pa.concat_arrays(
            [broadcast_vocab.value.encode(batch) for batch in batches]
        )

    # Mark the UDF nondeterministic, or Spark re-evaluates it for each Python UDF that reads the ids.
    return documents.withColumn("token_ids", encode.asNondeterministic()(utf8(text)))


def decode_ids(
    documents: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, replacing any existing one.

    The column is binary because a token sequence may end mid-character. An empty list yields empty
    bytes. A null list, or one with a null or unknown id, yields null. All rows are preserved, and
    no shuffle is needed.
    """
    prepare_text_workers(documents.sparkSession)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        batches = _slice_by_size(id_lists, id_lists.value_lengths(), _MAX_BATCH_IDS)
        return pa.concat_arrays(
            [broadcast_vocab.value.decode(batch) for batch in batches]
        )

    return documents.withColumn("decoded", decode(column(ids)))


def encode_and_verify(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one pass, returning digests instead of bytes.

    Adds ``token_ids``, ``ids_sha256`` (over the ids as little-endian 32-bit integers) and
    ``decoded_sha256``, which matches the digest of the text if the round trip is lossless.
    """
    prepare_text_workers(documents.sparkSession)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)
    field_names = ["token_ids", "ids_sha256", "decoded_sha256"]

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        ids = broadcast_vocab.value.encode(texts)
        id_buffers = (row_ids.values.to_numpy().astype("<u4") for row_ids in ids)
        digests = (
            _digests(x)
            for x in (id_buffers, broadcast_vocab.value.decode(ids).to_pylist())
        )
        return pa.StructArray.from_arrays([ids, *digests], field_names)

    @F.arrow_udf("token_ids array<int>, ids_sha256 string, decoded_sha256 string")
    def round_trip(texts: pa.Array) -> pa.Array:
        batches = _slice_by_size(texts, pc.binary_length(texts), _MAX_BATCH_BYTES)
        return pa.concat_arrays(list(map(round_trip_batch, batches)))

    encoded = documents.select(pack_row(), round_trip(utf8(text)).alias("encoded"))
    return unpack_row(encoded, {name: F.col("encoded")[name] for name in field_names})


class _PairTable:
    """An open-addressing hash table that maps a pair of adjacent token ids to their merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = (4 * len(merged) + 1).bit_length()
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._merged = np.full(2**self._bits, _NO_TOKEN)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merged id (also its rank), or ``_NO_TOKEN``. Inputs must be 1-D."""
        keys, slots = self._locate(left, right)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(pending):
            slots[pending] = self._next(slots[pending])
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
        return self._merged[slots]

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


def _merge_matrix(
    byte_ids: np.ndarray, lengths: np.ndarray, pairs: _PairTable
) -> pa.ListArray:
    """Apply vectorized BPE merges to similar-length pieces, each padded by at least one cell."""
    ids = np.full((len(lengths), lengths.max() + 1), _NO_TOKEN)
    ids[np.arange(ids.shape[1]) < lengths[:, None]] = byte_ids
    ranks = pairs.rank(ids.ravel(), np.roll(ids.ravel(), -1)).reshape(ids.shape)
    result, pieces = np.full_like(ids, _NO_TOKEN), np.arange(len(ids))
    while len(pieces):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(pieces)), pos]
        active = merged != _NO_TOKEN
        if not active.all():
            result[pieces[~active], : ids.shape[1]] = ids[~active]
            pieces, ids, ranks, pos, merged = (
                x[active] for x in (pieces, ids, ranks, pos, merged)
            )
        unshifted = np.arange(ids.shape[1] - 1) <= pos[:, None]
        ids, ranks = (np.where(unshifted, x[:, :-1], x[:, 1:]) for x in (ids, ranks))
        rows = np.arange(len(pieces))
        ids[rows, pos] = merged
        ranks[rows, pos] = pairs.rank(merged, ids[rows, pos + 1])
        ranks[rows, pos - 1] = pairs.rank(ids[rows, pos - 1], merged)
    is_token = result != _NO_TOKEN
    return _to_list_array(result[is_token], is_token.sum(axis=1))


def _merge_long(byte_ids: np.ndarray, pairs: _PairTable) -> list[int]:
    """Apply BPE merges to a piece too long for any bucket, using a heap to avoid quadratic time."""
    ids = [*byte_ids.tolist(), None]
    next_pos = list(range(1, len(ids) + 1))
    prev_pos = list(range(-1, len(ids) - 1))
    rank_cache, heap = {}, []

    def push_candidate(left: int) -> None:
        if ids[left] is not None and ids[next_pos[left]] is not None:
            pair = (ids[left], ids[next_pos[left]])
            if pair not in rank_cache:
                rank_cache[pair] = pairs.rank(*np.array(pair)[:, None]).item()
            if rank_cache[pair] != _NO_TOKEN:
                heapq.heappush(heap, (rank_cache[pair], left, pair))

    for pos in range(len(ids)):
        push_candidate(pos)
    while heap:
        merged, left, pair = heapq.heappop(heap)
        right = next_pos[left]
        if (ids[left], ids[right]) == pair:
            ids[left], ids[right] = merged, None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_candidate(prev_pos[left])
            push_candidate(left)
    return [token for token in ids if token is not None]


def _digests(buffers: Iterable[bytes | np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _slice_by_size(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split values into consecutive batches of roughly ``limit`` in size to bound worker memory."""
    batch_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // limit
    starts = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1)]
    return (values[start:end] for start, end in zip(starts, [*starts[1:], len(values)]))
