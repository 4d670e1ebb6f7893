"""Batched byte-level BPE that produces the same token ids as the ``tokenizers`` library."""

import json
import re
from array import array
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from wavepool.llm.arrays import (
    KeyIndex,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    ranges,
    sums,
)
from wavepool.llm.texts import CharacterTable, Texts, build_byte_class_table

# Pre-tokens are deduplicated per block, so larger blocks are faster, but a block needs 20x its size in memory.
BLOCK_BYTES = 2 << 20

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Contraction suffixes that byte-level pre-tokenization splits off, including the apostrophe.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Bytes that map to themselves in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_TO_CODE_POINT = {
    byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}

# Longer pre-tokens are too rare to benefit from vectorized merging.
_MAX_VECTORIZED_LENGTH = 96


class ByteBpe:
    """A byte-level BPE tokenizer with a fast path for strings that encode to a single token.

    Vocabulary membership is not enough, since the merge rules may split a string differently.
    Every vocabulary entry is therefore encoded once at load time. Pre-tokens that match a verified
    single-token entry skip merging.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        _validate_byte_level_bpe(config, path)
        vocab = config["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.n_ids = max([*vocab.values(), *special_tokens.values()]) + 1
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._byte_ids = np.array(
            [vocab[chr(byte).translate(_BYTE_TO_CODE_POINT)] for byte in range(256)],
            np.int32,
        )
        self._pairs = KeyIndex(
            np.array([vocab[a] * self.n_ids + vocab[b] for a, b in merges], np.int64)
        )
        self._rank_of = None
        self._merged_ids = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._byte_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

        code_point_to_byte = {
            code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
        }
        vocab_bytes = pa.array(
            [
                token.translate(code_point_to_byte).encode("latin-1", "replace")
                for token in vocab
            ]
        )
        ids, counts = self._merge(vocab_bytes)
        is_single_token = counts == 1
        self.whole_tokens = pa.array(
            [*special_tokens, *vocab_bytes.filter(is_single_token).to_pylist()],
            pa.large_binary(),
        )
        self._whole_ids = np.array(
            [
                *special_tokens.values(),
                *ids[lengths_to_offsets(counts)[:-1][is_single_token]],
            ],
            np.int32,
        )

    def count(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and how many of those tokens needed no merging."""
        pre_tokens, indices, offsets = self._pre_tokens(texts)
        is_single_token = pc.is_in(pre_tokens, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(pre_tokens), np.int32)
        counts[~is_single_token] = self._merge(pre_tokens.filter(~is_single_token))[1]
        return sums(counts.take(indices), offsets), sums(
            is_single_token.take(indices), offsets
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text within them."""
        pre_tokens, indices, offsets = self._pre_tokens(texts)
        starts = (
            pc.index_in(pre_tokens, self.whole_tokens).fill_null(-1).to_numpy().copy()
        )
        needs_merge = starts < 0
        counts = np.ones(len(pre_tokens), np.int32)
        merged_ids, counts[needs_merge] = self._merge(pre_tokens.filter(needs_merge))
        starts[needs_merge] = (
            len(self._whole_ids) + lengths_to_offsets(counts[needs_merge])[:-1]
        )
        ids = np.concatenate([self._whole_ids, merged_ids]).take(ranges(starts, counts))
        ids, token_offsets = from_binary_array(
            to_binary_array(ids, lengths_to_offsets(counts)).take(indices), np.int32
        )
        return ids, token_offsets[offsets]

    def _pre_tokens(self, texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, the dictionary index of each occurrence, and the text offsets."""
        text_spans = (
            pairwise(texts.bounds.tolist()) if self._special.search(texts.data) else ()
        )
        special_spans = [
            match.span()
            for span in text_spans
            for match in self._special.finditer(texts.data, *span)
        ]
        starts, ends = np.array(special_spans, np.int64).reshape(-1, 2).T
        is_boundary = _find_pre_token_boundaries(
            texts._replace(bounds=np.concatenate([texts.bounds, starts, ends]))
        )
        is_boundary[ranges(starts + 1, ends - starts - 1)] = False
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(
            np.frombuffer(texts.data, np.uint8), boundaries
        ).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, texts.bounds),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or the total number of merges if no rule applies."""
        return self._pairs[left.astype(np.int64) * self.n_ids + right]

    def _merge(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the BPE merges and return the concatenated token ids and the token count per pre-token.

        Pre-tokens with the same number of symbols form the columns of a matrix. Each iteration applies
        the lowest-ranked merge in every column, then appends the pre-tokens that are one byte shorter.
        """
        data, offsets = from_binary_array(pre_tokens)
        lengths = np.diff(offsets)
        result = np.full(len(data), -1, np.int32)
        for i in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            ids = self._merge_alone(data[offsets[i] : offsets[i + 1]])
            result[offsets[i] :][: len(ids)] = ids
        max_length = lengths[lengths <= _MAX_VECTORIZED_LENGTH].max(initial=1)
        no_merge = len(self._pairs) * _MAX_VECTORIZED_LENGTH
        starts = offsets[:0]
        ids = np.empty((max_length, 0), np.int32)
        ranks = np.empty((max_length - 1, 0), np.int32)
        for length in range(max_length, 0, -1):
            rows = np.arange(length, dtype=np.int32)[:, None]
            new_starts = offsets[:-1][lengths == length]
            new_bytes = data.take(new_starts + rows).astype(np.intp)
            starts = np.concatenate([starts, new_starts])
            ids = np.hstack([ids, self._byte_ids.take(new_bytes)])
            ranks = np.hstack(
                [ranks, self._byte_ranks.take(new_bytes[:-1] * 256 + new_bytes[1:])]
            )
            best_merge = (ranks * _MAX_VECTORIZED_LENGTH + rows[:-1]).min(
                axis=0, initial=no_merge
            )
            is_done = best_merge == no_merge
            result[starts[is_done] + rows] = ids.compress(is_done, axis=1)
            active = np.flatnonzero(~is_done)
            starts, (rank, position) = starts[active], np.divmod(
                best_merge[active], _MAX_VECTORIZED_LENGTH
            )
            ids, ranks = self._merge_at(
                ids.take(active, axis=1), ranks.take(active, axis=1), position, rank
            )
        is_id = result >= 0
        return result[is_id], sums(is_id, offsets)

    def _merge_at(
        self, ids: np.ndarray, ranks: np.ndarray, position: np.ndarray, rank: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in each column and recompute the ranks of the two adjacent pairs."""
        if not len(position):
            return ids[1:], ranks[1:]
        is_before = np.arange(len(ids) - 1, dtype=np.int32)[:, None] < position
        ids = ids[1:] + is_before * (ids[:-1] - ids[1:])
        ranks = ranks[1:] + is_before[:-1] * (ranks[:-1] - ranks[1:])
        n_columns = len(position)
        merged_indices = position.astype(np.intp) * n_columns + np.arange(n_columns)
        ids.put(merged_indices, self._merged_ids.take(rank))
        adjacent = np.concatenate(
            [
                merged_indices[merged_indices >= n_columns] - n_columns,
                merged_indices[merged_indices < ranks.size],
            ]
        )
        ranks.put(
            adjacent, self._ranks(ids.take(adjacent), ids.take(adjacent + n_columns))
        )
        return ids, ranks

    def _merge_alone(self, pre_token: np.ndarray) -> list[int]:
        """Encode one long pre-token using a linked list of symbols and a min-heap of pairs ordered by rank."""
        pair_ranks = self._rank_of = self._rank_of or self._pairs.as_dict()
        # The sentinel marks both ends of the list and removed symbols. Any pair containing it has a negative key.
        size, sentinel = len(pre_token), -(self.n_ids**2)
        ids = array("q", [*self._byte_ids.take(pre_token).tolist(), sentinel])
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 1))
        next_pos.append(size)

        def get_rank(pos: int) -> int | None:
            return pair_ranks.get(ids[pos] * self.n_ids + ids[next_pos[pos]])

        heap = sorted(
            rank * size + pos
            for pos in range(size)
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if rank != get_rank(pos):
                continue
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = self._merged_ids[rank], sentinel
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heappush(heap, rank * size + changed_pos)
        return [token_id for token_id in ids if token_id != sentinel]

    def __getstate__(self) -> dict:
        return vars(self) | {"_rank_of": None}


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(key)
            for token in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            char_class
            for char_class, example in examples.items()
            if len(pre_tokenize(example + character)) == 1
        ),
        _SPACE,
    )


_ASCII_CLASSES = build_byte_class_table(
    lambda byte: _classify_character(byte.decode("latin-1"))
)
_CHARACTER_CLASSES = CharacterTable(_classify_character)


def _find_pre_token_boundaries(texts: Texts) -> np.ndarray:
    """Return a mask of the bytes that start a pre-token, with a trailing True for the end of the data.

    A pre-token is a run of characters of the same class. The last whitespace character before a run
    is split from the preceding whitespace, and becomes part of the run if it is an ASCII space.
    """
    data = np.frombuffer(texts.data, np.uint8)
    classes = texts.translate(_ASCII_CLASSES).copy()
    non_ascii = np.flatnonzero(data >= 0x80)
    is_lead_byte = data[non_ascii] >= 0xC0
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = _CHARACTER_CLASSES[code_points][np.cumsum(is_lead_byte) - 1]

    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.bounds] = True
    is_class_change = (classes[1:] != classes[:-1]) & ~is_text_boundary[1:-1]
    is_whitespace_end = is_class_change & (classes[:-1] == _SPACE)
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= is_class_change & (data[:-1] != ord(" "))
    is_boundary[:-2] |= is_whitespace_end & (data[:-1] < 0x80)
    lead_positions = non_ascii[is_lead_byte]
    is_boundary[
        lead_positions[
            np.searchsorted(
                lead_positions, np.flatnonzero(is_whitespace_end & (data[:-1] >= 0x80))
            )
            - 1
        ]
    ] = True

    starts, ends = (
        np.array([m.span() for m in _CONTRACTION.finditer(texts.data)], np.int64)
        .reshape(-1, 2)
        .T
    )
    is_contraction = (
        is_boundary[starts]
        & ~is_text_boundary[starts + 1]
        & ~is_text_boundary[ends - 1]
    )
    is_boundary[starts[is_contraction] + 1] = False
    is_boundary[ends[is_contraction]] = True
    return is_boundary
