"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two adjacent bytes that never occur together in a vocabulary token can never be merged, so the text
can be split between them before any merge is applied. Combined with the tokenizer's
pre-tokenization pattern, these splits yield short fragments that are encoded independently. The
fragments of a slice are deduplicated and encoded in a vectorised batch, and the results are
concatenated.
"""

import heapq
import json
import os
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.functions.binding import column_named
from tallymill.llm.arrays import (
    factorize,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    ragged_to_list_array,
)
from tallymill.llm.tasks import Columns, with_computed_columns, with_text_metrics
from tallymill.llm.texts import Parts, Texts
from tallymill.llm.word_pattern import find_literals, word_start_mask

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Larger slices contain more duplicate fragments, which are encoded only once.
ENCODING_SLICE_BYTES = 4 << 20
# Vectorised encoding takes one iteration per merge, so longer fragments use a heap instead.
SHORT_FRAGMENT_BYTES = 64

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int] | None = None,
    ):
        """``merges`` must be in priority order; ``special_tokens`` are matched first."""
        self.special = dict(special_tokens or {})
        id_to_token = {
            token_id: token for token, token_id in (*ids.items(), *self.special.items())
        }
        self.size = max(id_to_token) + 1
        tokens = [id_to_token.get(token_id, b"") for token_id in range(self.size + 1)]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)

        pairs = np.array(
            [ids[a] * self.size + ids[b] for a, b in merges] + [self.size**2]
        )
        self._ranks = np.argsort(pairs, kind="stable").astype(np.int32)
        self._pairs = pairs[self._ranks]
        self._merged = np.array([ids[a + b] for a, b in merges], np.int32)
        left_bytes, right_bytes = np.divmod(np.arange(1 << 16), 256)
        self._byte_pair_ranks = self._rank(
            self._byte_ids[left_bytes], self._byte_ids[right_bytes]
        )

        self._forced = np.ones(1 << 16, bool)
        self._forced[[a << 8 | b for token in ids for a, b in pairwise(token)]] = False

    @classmethod
    def load(cls, path: str | None = None, match_special: bool = True) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, by default from the TOKENIZER_DIR directory.

        If ``match_special`` is false, special tokens are encoded as ordinary text. Truncation and
        padding are ignored; other settings that would change the token ids raise an error.
        """
        spec = json.loads(
            Path(path or _default_tokenizer_path()).read_text(encoding="utf-8")
        )
        _validate_byte_level_spec(spec)
        byte_decoder = _build_byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        added_tokens = [
            t for t in spec["added_tokens"] if match_special or not t["special"]
        ]
        return cls(
            {
                to_bytes(token): token_id
                for token, token_id in spec["model"]["vocab"].items()
            },
            [(to_bytes(left), to_bytes(right)) for left, right in merges],
            {token["content"].encode(): token["id"] for token in added_tokens},
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        fragments = self.fragments(texts)
        codes, distinct = fragments.factorized
        ids, offsets = from_lists(self._encode_each(distinct).take(codes))
        return ids, offsets[fragments.offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids to texts. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        safe_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size).astype(
            np.int32
        )
        tokens = Texts.of(self._tokens.take(safe_ids))
        texts = Texts(tokens.data, tokens.offsets[offsets]).to_arrow()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def fragments(self, texts: Texts) -> Parts:
        """Split texts at special tokens, pre-tokenizer word boundaries and forced boundaries."""
        starts, ends = find_literals(texts, self.special)
        segments = Texts(
            texts.data, np.unique(np.concatenate([texts.offsets, starts, ends]))
        )
        is_boundary = word_start_mask(segments)
        is_boundary[1:] |= self._forced[_pack_byte_pairs(texts.data)]
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        return texts.cut_before(is_boundary)

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        lengths = np.diff(Texts.of(fragments).offsets)
        is_special = pc.is_in(
            fragments, pa.array(list(self.special), pa.large_binary())
        )
        is_unbatched = (lengths > SHORT_FRAGMENT_BYTES) | is_special.to_numpy(
            zero_copy_only=False
        )
        batched_ids = self._merge_side_by_side(
            Texts.of(fragments.filter(~is_unbatched))
        )
        unbatched_ids = [
            (
                [self.special[fragment]]
                if fragment in self.special
                else self._merge_by_heap(fragment)
            )
            for fragment in fragments.filter(is_unbatched).to_pylist()
        ]
        indices = (
            np.where(
                is_unbatched,
                len(batched_ids) + np.cumsum(is_unbatched),
                np.cumsum(~is_unbatched),
            )
            - 1
        )
        return pa.concat_arrays(
            [batched_ids, pa.array(unbatched_ids, batched_ids.type)]
        ).take(indices)

    def _merge_side_by_side(self, fragments: Texts) -> pa.Array:
        """Batch-encode fragments: each iteration applies each one's leftmost lowest-rank merge."""
        ids = self._byte_ids[fragments.data]
        lengths = np.diff(fragments.offsets)
        ranks = np.full(len(ids), _NO_MERGE, np.int32)
        ranks[:-1] = self._byte_pair_ranks[_pack_byte_pairs(fragments.data)]
        ranks[fragments.offsets[1:] - 1] = _NO_MERGE
        result = np.empty_like(ids)
        result_lengths = np.zeros_like(lengths)
        active = np.arange(len(lengths))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            merge_keys = ranks.astype(np.int64) << 32 | np.arange(len(ids))
            best_rank, best_pos = np.divmod(
                np.minimum.reduceat(merge_keys, offsets[:-1]), 1 << 32
            )
            can_merge = best_rank != _NO_MERGE
            keep = np.repeat(can_merge, lengths)
            result[
                concat_ranges(
                    fragments.offsets[active[~can_merge]], lengths[~can_merge]
                )
            ] = ids[~keep]
            result_lengths[active[~can_merge]] = lengths[~can_merge]

            pos = best_pos[can_merge]
            ids[pos], ranks[pos], keep[pos + 1] = (
                self._merged[best_rank[can_merge]],
                _NO_MERGE,
                False,
            )
            pos_with_prev = pos[pos > offsets[:-1][can_merge]]
            pos_with_next = pos[pos + 2 < offsets[1:][can_merge]]
            ranks[pos_with_prev - 1] = self._rank(
                ids[pos_with_prev - 1], ids[pos_with_prev]
            )
            ranks[pos_with_next] = self._rank(
                ids[pos_with_next], ids[pos_with_next + 2]
            )
            ids = ids[keep]
            ranks = ranks[keep]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
        result_idx = concat_ranges(fragments.offsets[:-1], result_lengths)
        return ragged_to_list_array(
            result[result_idx], lengths_to_offsets(result_lengths)
        )

    def _merge_by_heap(self, fragment: bytes) -> list[int]:
        """Encode one fragment in O(n log n), with the same merge order as the batch encoder."""
        rank_by_pair = self._rank_by_pair
        merged_ids = self._merged
        ids = [*self._byte_ids[np.frombuffer(fragment, np.uint8)].tolist(), None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))

        def rank_at(pos: int) -> int | None:
            if ids[pos] is None or ids[next_pos[pos]] is None:
                return None
            return rank_by_pair.get(ids[pos] * self.size + ids[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(len(fragment))
            if (rank := rank_at(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = int(merged_ids[rank]), None
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for pair_pos in (prev_pos[pos], pos):
                if (rank := rank_at(pair_pos)) is not None:
                    heapq.heappush(heap, (rank, pair_pos))
        return [token for token in ids if token is not None]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist(), strict=True))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes, distinct = factorize(left.astype(np.int64) * self.size + right)
        pairs = distinct.to_numpy()
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)[
            codes
        ]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, the untruncated token ids of each text. A null or empty text has no tokens.

    Rows are processed independently, so duplicates are kept and empty input gives empty output. An
    existing ``ids`` column is replaced. A task needs memory of about 25 times its longest text,
    and up to 150 times the longest run of a single letter.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: Texts) -> Columns:
        return [ragged_to_list_array(*broadcast_vocab.value.encode(texts))]

    return with_text_metrics(
        docs, text_col, encode_batch, "ids array<int>", ENCODING_SLICE_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's token ids, including special tokens.

    A null list decodes to an empty string; null and unknown ids are skipped. Rows are processed
    independently, so duplicates are kept and empty input gives empty output. An existing
    ``decoded`` column is replaced.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(column: pa.Array) -> Columns:
        return [broadcast_vocab.value.decode(*from_lists(column))]

    return with_computed_columns(df, column_named(ids), decode_batch, "decoded string")


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` then ``decode`` in one Python worker per task; chaining them needs two.

    A null text has no ids and decodes to an empty string. Duplicate rows, empty input, existing
    ``ids`` and ``decoded`` columns and very long texts are handled as in those functions.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: Texts) -> Columns:
        encoded = broadcast_vocab.value.encode(texts)
        return [ragged_to_list_array(*encoded), broadcast_vocab.value.decode(*encoded)]

    return with_text_metrics(
        docs, text_col, round_trip_batch, "ids array<int>, decoded string"
    )


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_byte_alphabet() -> dict[int, int]:
    """Map the placeholder code points in tokenizer files back to bytes.

    Visible Latin-1 bytes are stored as themselves; the rest are numbered in order from U+0100.
    """
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {0x100 + index: byte for index, byte in enumerate(non_printable)}


def _default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to {DEFAULT_TOKENIZER_FILE}'s folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
