"""A byte-level BPE vocabulary with vectorized splitting, encoding and decoding of Arrow arrays."""

import base64
import heapq
import os
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagework.llm.arrays import (
    as_lists,
    list_offsets,
    lengths_to_offsets,
    get_utf8_buffers,
)
from passagework.llm.pretokens import Pretokenizer

_NO_MERGE = (1 << 31) - 1
_MAX_VECTORIZED_LENGTH = 64


class Vocabulary:
    """BPE tokens indexed by rank. The rank is the token id, and lower-ranked merges apply first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for byte {missing[0]}")
        self._pretokenizer = Pretokenizer()
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (1 << 62, _NO_MERGE)]).T.copy()

    @classmethod
    def read(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError("name the vocabulary's folder, or set TOKENIZER_DIR")
        fields = Path(folder, name).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens (pieces). Null text yields an empty list."""
        return self._pretokenizer.split(texts)

    def encode(self, pieces: pa.ListArray) -> pa.ListArray:
        """Encode each list of pieces as token ids, merging each distinct piece only once."""
        dict_encoded = pieces.flatten().cast(pa.binary()).dictionary_encode()
        distinct = dict_encoded.dictionary
        lookup_ids = pc.index_in(distinct, value_set=self._tokens)
        is_long = np.asarray(pc.binary_length(distinct)) > _MAX_VECTORIZED_LENGTH
        strategy = np.where(np.asarray(lookup_ids.is_valid()), 0, 1 + is_long)
        matched_ids = lookup_ids.drop_null()
        ids = pa.concat_arrays(
            [
                as_lists(matched_ids, np.arange(len(matched_ids) + 1)),
                self._merge_in_step(distinct.filter(strategy == 1)),
                pa.array(
                    map(
                        self._merge_by_heap, distinct.filter(strategy == 2).to_pylist()
                    ),
                    pa.list_(pa.int32()),
                ),
            ]
        )
        ids_by_piece = ids.take(
            strategy.argsort(kind="stable").argsort()[np.asarray(dict_encoded.indices)]
        )
        return as_lists(
            ids_by_piece.flatten(), list_offsets(ids_by_piece)[list_offsets(pieces)]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to concatenated raw bytes. A null list yields empty bytes."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        if tokens.null_count:
            raise ValueError(
                f"{flat_ids.filter(tokens.is_null())[0]} is not a token id"
            )
        return pc.binary_join(as_lists(tokens, list_offsets(ids)), b"")

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        return self._rank_of(self._byte_ids[:, None], self._byte_ids)

    @cached_property
    def _ranks_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))

    def _merge_in_step(self, pieces: pa.Array) -> pa.ListArray:
        """Run vectorized BPE on short pieces, applying each piece's lowest-ranked merge per pass."""
        data, offsets = get_utf8_buffers(pieces)
        tokens = self._byte_ids[data]
        positions = np.arange(len(data))
        lengths = np.diff(offsets)
        ranks = self._byte_pair_ranks[data, np.roll(data, -1)]
        ranks[offsets[1:] - 1] = _NO_MERGE
        output = tokens.astype(np.int32)
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            has_merge = best >> 32 != _NO_MERGE
            is_active = np.repeat(has_merge, lengths)
            best = best[has_merge]
            starts = starts[has_merge]
            lengths = lengths[has_merge]
            merge_idx = best & 0xFFFFFFFF
            merged_ids = best >> 32

            tokens[merge_idx] = output[positions[merge_idx]] = merged_ids
            (
                output[positions[merge_idx + 1]],
                is_active[merge_idx + 1],
                ranks[merge_idx],
            ) = (-1, False, _NO_MERGE)
            with_next = merge_idx[merge_idx + 2 < starts + lengths]
            with_prev = merge_idx[merge_idx > starts]
            ranks[with_next] = self._rank_of(tokens[with_next], tokens[with_next + 2])
            ranks[with_prev - 1] = self._rank_of(
                tokens[with_prev - 1], tokens[with_prev]
            )
            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            positions = positions[active]
            ranks = ranks[active]
            lengths = lengths - 1
        output_idx = np.flatnonzero(output >= 0)
        return as_lists(output[output_idx], output_idx.searchsorted(offsets))

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Run BPE on a single long piece in O(n log n) time using a min-heap."""
        tokens = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        end = len(piece)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_merge_rank(pos: int) -> int | None:
            if pos >= 0 and tokens[pos] >= 0 and next_pos[pos] < end:
                return self._ranks_by_pair.get(
                    tokens[pos] << 32 | tokens[next_pos[pos]]
                )
            return None

        heap = [
            (rank, pos)
            for pos in range(end)
            if (rank := get_merge_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_merge_rank(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = rank, -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_merge_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [token for token in tokens if token >= 0]
