"""Byte-level BPE using dynamic programming over prefixes, compatible with ``tokenizers`` tokenizer files.

Dropping the last token of an encoding gives the encoding of a shorter prefix, so only the last token of each
prefix is needed: ``count[i] = count[i - len(last[i])] + 1``. That token is initialized to the prefix's last
byte and extended while a merge rule combines it with a suffix of the preceding text.
Tokens never cross the boundaries of pre-tokenized pieces, so each distinct piece is encoded once.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pandas as pd
from tokenizers.pre_tokenizers import ByteLevel

from chalkline.llm.arrays import (
    UTF8_CONTINUATION,
    TextBuffer,
    lengths_to_offsets,
    concat_ranges,
)

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Contraction suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_MERGE_RANK = 1 << 30
# Below this many remaining pieces, a Python loop is faster than vectorized operations.
_SMALL_BATCH_PIECES = 64


@dataclass(frozen=True)
class _EncodedPieces:
    """Texts split into pieces at ``bounds``; ``rows`` holds each piece's offset in the deduplicated prefix tables."""

    bounds: np.ndarray
    rows: np.ndarray
    last: np.ndarray
    counts: np.ndarray
    tokens_before: np.ndarray
    resplit_ends: np.ndarray


class PrefixBpe:
    """BPE encoder matching the ``tokenizers`` defaults: special tokens in the text are recognized, none are added."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _require_plain_byte_level(spec)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        placeholders = map(chr, count(256))
        symbols = [
            chr(byte) if chr(byte).isprintable() and byte != 32 else next(placeholders)
            for byte in range(256)
        ]
        symbols += [left + right for left, right in merges]
        # Internally, tokens are identified by rank: bytes first, then merges in order, then special tokens.
        ranks = {symbol: rank for rank, symbol in enumerate(symbols)}
        pairs = [
            (ranks.get(left, _NO_MERGE_RANK), ranks.get(right, _NO_MERGE_RANK))
            for left, right in merges
        ]
        if len(ranks) < len(symbols) or any(
            max(pair) >= rank for rank, pair in enumerate(pairs, 256)
        ):
            raise ValueError(
                "Every token must come from exactly one merge of earlier tokens."
            )
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._merges = {
            left * _NO_MERGE_RANK + right: rank
            for rank, (left, right) in enumerate(pairs, 256)
        }
        self._merge_index = pd.Index(list(self._merges), dtype=np.int64)
        self._right_parts = np.array([-1] * 256 + [right for _, right in pairs])
        self._lengths = np.array([*map(len, symbols), *map(len, special_ids)])
        self._ids = np.array(
            [*map(spec["model"]["vocab"].get, symbols), *special_ids.values()],
            np.uint32,
        )
        self._special_ranks = {
            content: rank for rank, content in enumerate(special_ids, len(symbols))
        }
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_ids, key=len, reverse=True)))
            or b"(?!)"
        )

    def prefix_counts(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of the prefix ending at each code point, and per-text offsets into the counts."""
        encoded = self._solve(texts)
        sizes = np.diff(encoded.bounds)
        first_pieces = np.searchsorted(encoded.bounds, texts.offsets)
        base_counts = encoded.tokens_before[:-1] - np.repeat(
            encoded.tokens_before[first_pieces[:-1]], np.diff(first_pieces)
        )
        counts = encoded.counts[concat_ranges(encoded.rows, sizes)] + np.repeat(
            base_counts.astype(np.int32), sizes
        )

        # A few prefixes pre-tokenize differently from the full text at their tail, so re-encode those tails.
        ends = encoded.resplit_ends
        text_first_pieces = first_pieces[np.searchsorted(texts.offsets, ends) - 1]
        tail_first_pieces = np.maximum(
            np.searchsorted(encoded.bounds, ends) - 3, text_first_pieces
        )
        starts = encoded.bounds[tail_first_pieces]
        _, offsets = self.encode(
            TextBuffer(
                texts.data[concat_ranges(starts, ends - starts)],
                lengths_to_offsets(ends - starts),
            )
        )
        counts[ends - 1] = base_counts[tail_first_pieces] + np.diff(offsets)

        is_char_end = np.roll(~texts.where(UTF8_CONTINUATION), -1)
        return counts[is_char_end], texts.characters_before(texts.offsets)

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack through the prefix tables and return the flattened token ids and per-text offsets."""
        encoded = self._solve(texts)
        ids = np.empty(encoded.tokens_before[-1], np.uint32)
        rows = encoded.rows + np.diff(encoded.bounds) - 1
        positions = encoded.tokens_before[1:] - 1
        while len(rows):
            tokens = encoded.last[rows]
            remaining = np.flatnonzero(encoded.counts[rows] > 1)
            ids[positions] = self._ids[tokens]
            rows = rows[remaining] - self._lengths[tokens[remaining]]
            positions = positions[remaining] - 1
        return (
            ids,
            encoded.tokens_before[np.searchsorted(encoded.bounds, texts.offsets)],
        )

    def _solve(self, texts: TextBuffer) -> _EncodedPieces:
        data = texts.data.tobytes()
        special_matches = [
            match
            for span in pairwise(texts.offsets.tolist())
            for match in self._special.finditer(data, *span)
        ]
        bounds, resplit_ends = _pre_tokenize(
            texts,
            np.array([match.span() for match in special_matches], np.int64).reshape(
                -1, 2
            ),
        )
        dict_array = TextBuffer(texts.data, bounds).to_arrow().dictionary_encode()
        pieces = TextBuffer.of(dict_array.dictionary)
        rows = pieces.offsets[dict_array.indices.to_numpy()]
        last_tokens, counts = self._tables(pieces)
        for match in special_matches:
            row = rows[np.searchsorted(bounds, match.start())] + len(match[0]) - 1
            last_tokens[row], counts[row] = self._special_ranks[match[0]], 1
        return _EncodedPieces(
            bounds,
            rows,
            last_tokens,
            counts,
            lengths_to_offsets(counts[rows + np.diff(bounds) - 1]),
            resplit_ends,
        )

    def _tables(self, pieces: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Compute the last token and token count of every prefix, vectorized across pieces."""
        last_tokens = pieces.data.astype(np.int64)
        counts = np.ones(len(pieces.data), np.int32)
        starts = pieces.offsets[:-1]
        ends = pieces.offsets[1:]
        for byte_offset in count(1):
            remaining = np.flatnonzero(starts + byte_offset < ends)
            starts, ends = starts[remaining], ends[remaining]
            if len(starts) < _SMALL_BATCH_PIECES:
                break
            active_rows = starts + byte_offset
            while len(active_rows):
                prev_rows = active_rows - self._lengths[last_tokens[active_rows]]
                merged = self._first_merges(
                    last_tokens[prev_rows], last_tokens[active_rows]
                )
                counts[active_rows] = np.where(
                    merged == _NO_MERGE_RANK, counts[prev_rows] + 1, 1
                )
                mergeable = np.flatnonzero(merged < _NO_MERGE_RANK)
                active_rows = active_rows[mergeable]
                merged = merged[mergeable]
                last_tokens[active_rows] = merged
                active_rows = active_rows[self._lengths[merged] <= byte_offset]
        for start, end in zip(starts, ends):
            last_tokens[start:end], counts[start:end] = self._table_of_one(
                pieces.data[start:end].tolist()
            )
        return last_tokens, counts

    def _first_merges(
        self, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> np.ndarray:
        """Find the earliest merge of each right token with a left-token suffix that no earlier merge has consumed."""
        merged = np.full(len(left_tokens), _NO_MERGE_RANK)
        rank_limits = np.full(len(left_tokens), _NO_MERGE_RANK)
        positions = np.arange(len(left_tokens))
        while len(positions):
            ranks = (
                self._merge_index.get_indexer(
                    left_tokens * _NO_MERGE_RANK + right_tokens[positions]
                )
                + 256
            )
            applicable = np.flatnonzero((ranks >= 256) & (ranks < rank_limits))
            merged[positions[applicable]] = ranks[applicable]
            compound = np.flatnonzero(left_tokens >= 256)
            positions = positions[compound]
            rank_limits = left_tokens[compound]
            left_tokens = self._right_parts[rank_limits]
        return merged

    def _table_of_one(self, piece: list[int]) -> tuple[list[int], list[int]]:
        """Compute the same recurrence as :meth:`_tables` for a single long piece, without vectorization."""
        last_tokens, counts = [], []
        for token in piece:
            while (prev_row := len(last_tokens) - self._lengths.item(token)) >= 0:
                left = last_tokens[prev_row]
                merged = None
                rank_limit = _NO_MERGE_RANK
                while left >= 0:
                    if (
                        rank := self._merges.get(
                            left * _NO_MERGE_RANK + token, _NO_MERGE_RANK
                        )
                    ) < rank_limit:
                        merged = rank
                    left, rank_limit = self._right_parts.item(left), left
                if merged is None:
                    break
                token = merged
            last_tokens.append(token)
            counts.append(counts[prev_row] + 1 if prev_row >= 0 else 1)
        return last_tokens, counts


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers with the standard split and no normalizer are supported."
        )


def _pre_tokenize(
    texts: TextBuffer, special_spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return piece boundaries and the end offsets of prefixes whose trailing pieces differ from the full text's.

    A piece is a special token, a contraction, a whitespace run, or a run of letters, numbers or other characters
    with an optional leading space. To allow for that space, a preceding whitespace run's last character is split off.
    """
    data = texts.data
    char_classes = _classify_characters(texts)
    segment_bounds = np.union1d(texts.offsets, special_spans)
    special_interior = concat_ranges(
        special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
    )
    is_continuation = texts.where(UTF8_CONTINUATION)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_start[segment_bounds] = False
    after_space = np.flatnonzero(is_start[1:] & (char_classes == _SPACE)) + 1
    is_start[segment_bounds] = True

    last_space = after_space - 1
    while (is_mid_char := is_continuation[last_space]).any():
        last_space -= is_mid_char
    resplit_ends = [
        after_space[~is_start[last_space]],
        special_interior[~is_continuation[special_interior]],
    ]
    is_start[last_space] = True
    is_start[after_space] = data[last_space] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    remaining_bytes = (
        segment_bounds[np.searchsorted(segment_bounds, apostrophes, "right")]
        - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for offset, byte in enumerate(suffix, 1):
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        resplit_ends += [matches + offset for offset in range(2, len(suffix) + 1)]
    is_start[special_interior] = False
    return np.flatnonzero(is_start), np.concatenate(resplit_ends)


def _classify_characters(texts: TextBuffer) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(texts.data).translate(bytes(map(_classify_code_point, range(256)))),
        np.uint8,
    )
    non_ascii = np.flatnonzero(texts.data >= 0x80)
    code_points = np.frombuffer(
        texts.data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    inverse, uniques = pd.factorize(code_points)
    widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    char_classes[non_ascii] = np.repeat(
        np.array([*map(_classify_code_point, uniques.tolist())], np.uint8)[inverse],
        widths,
    )
    return char_classes


@lru_cache(maxsize=1 << 16)
def _classify_code_point(code_point: int) -> int:
    """Classify a code point with the ``tokenizers`` pre-tokenizer, so that both use the same Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return _SPACE
