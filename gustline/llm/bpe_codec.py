"""A backtracking BPE encoder and an offset-table decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is (van Antwerpen and
Neubeck, "So many tokens, so little time", 2024). The encoder therefore picks the longest token
that is compatible with the previous one, and backtracks when there is none.
"""

import json
import math
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex

from gustline.llm.arrays import build_list_array, lengths_to_offsets, run_bounds
from gustline.llm.bpe_words import word_starts

# Bytes that map to the same code point in a tokenizer file. The rest map to U+0100 and up.
_PRINTABLE_BYTES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))

_MAX_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_TOKENS = 16
_WORD_BATCH_SIZE = 2000
# This separator is outside the byte range, so no token can match across words.
_WORD_END = chr(256)
_NONE, _ENTERED = -1, -2


class Vocabulary(NamedTuple):
    """The token-to-id mapping, merge rules in rank order, and special tokens of a tokenizer."""

    tokens: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer are supported"
        )


def parse_vocabulary(text: str) -> Vocabulary:
    """Parse a vocabulary from the JSON format of the ``tokenizers`` library."""
    spec = json.loads(text)
    _validate_byte_level_spec(spec)
    unprintable = [
        byte for byte in range(256) if not any(byte in r for r in _PRINTABLE_BYTES)
    ]
    unicode_to_byte = dict(enumerate(unprintable, start=0x100))

    def to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = {
        to_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special
    }
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    return Vocabulary(
        tokens, [(to_bytes(left), to_bytes(right)) for left, right in pairs], special
    )


class Encoder:
    """Encodes texts as token ids in linear time."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.tokens
        if not vocabulary.merges or any(
            bytes([byte]) not in ids for byte in range(256)
        ):
            raise ValueError("the vocabulary needs merges, and a token for every byte")
        self._special = {
            text.encode(): array("i", [token]).tobytes()
            for text, token in vocabulary.special.items()
        }
        names = sorted(vocabulary.special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, names)) or '(?!)'})"
        )
        self._merge_rank = {
            (ids[a], ids[b]): r for r, (a, b) in enumerate(vocabulary.merges)
        }
        self._compatible: dict[int, bool] = {}
        self._known, self._misses = dict(self._special), 0

        # Map each token to the (rank, left, right) of the merge that produces it. A token that the
        # merges never produce from its own bytes is unreachable in any text, so it is excluded.
        self._origin = {
            ids[bytes([byte])]: (_NONE, _NONE, _NONE) for byte in range(256)
        }
        for rank, (a, b) in enumerate(vocabulary.merges):
            left, right = ids[a], ids[b]
            if (
                left in self._origin
                and right in self._origin
                and self._meet(left, right, rank)
            ):
                self._origin[ids[a + b]] = rank, left, right

        reachable = {
            data: token for data, token in ids.items() if token in self._origin
        }
        self._lengths, self._shorter = (
            array("i", [0]) * (max(ids.values()) + 1) for _ in range(2)
        )
        # Single-byte tokens match at every position, so they use a lookup table and the automaton
        # only holds multi-byte tokens.
        self._byte_tokens = np.array(
            [*(ids[bytes([byte])] for byte in range(256)), _NONE]
        )
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for data, token in reachable.items():
            if len(data) > 1:
                self._matcher.add_word(data[::-1].decode("latin-1"), token)
            self._lengths[token] = len(data)
            prefixes = (data[:size] for size in range(len(data) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), _NONE
            )
        self._matcher.make_automaton()

    def _meet(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether two tokens are compatible under the merges ranked below ``rank_limit``.

        They are compatible if those merges produce both tokens and none crosses their boundary.
        Repeatedly splitting the token that was merged last exposes every pair at the boundary.
        """
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origin[left]
            right_rank, right_prefix, _ = self._origin[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank != _NONE:
                # Merges of equal rank apply left to right, so the boundary merge wins a tie.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _enter_pair(self, left: int, right: int) -> bool:
        """Compute, cache and return whether two tokens are compatible."""
        if len(self._compatible) >= _MAX_CACHE_SIZE:
            self._compatible.clear()
        return self._compatible.setdefault(left << 32 | right, self._meet(left, right))

    def _longest_tokens(self, words: list[bytes]) -> list[int]:
        """Return the longest token starting at each byte, with ``_NONE`` after each word.

        The text is scanned in reverse, so the first match ending at a position is the longest
        token starting there in the original.
        """
        text = "".join(word.decode("latin-1") + _WORD_END for word in words)[::-1]
        longest = self._byte_tokens[np.frombuffer(text.encode("utf-16-le"), np.uint16)]
        matches = np.fromiter(chain.from_iterable(self._matcher.iter(text)), np.int32)
        ends, tokens = matches.reshape(-1, 2).T
        first_matches = run_bounds(ends)[:-1]
        longest[ends[first_matches]] = tokens[first_matches]
        return longest[::-1].tolist()

    def encode_words(self, words: list[bytes]) -> Iterator[array]:
        """Yield the token ids of each word.

        Only one sequence of compatible tokens reaches a position, so each is visited at most once.
        """
        longest, pos = self._longest_tokens(words), 0
        lengths = self._lengths
        prefix_token = self._shorter
        get_compatible = self._compatible.get
        for _ in words:
            tokens, token = array("i"), longest[pos]
            while token != _NONE:
                next_pos = pos + lengths[token]
                valid = longest[next_pos] != _ENTERED
                if (
                    valid
                    and tokens
                    and (valid := get_compatible(tokens[-1] << 32 | token)) is None
                ):
                    valid = self._enter_pair(tokens[-1], token)
                if valid:
                    tokens.append(token)
                    pos, token, longest[next_pos] = (
                        next_pos,
                        longest[next_pos],
                        _ENTERED,
                    )
                    continue
                while prefix_token[token] == _NONE:
                    token = tokens.pop()
                    pos -= lengths[token]
                token = prefix_token[token]
            pos += 1
            yield tokens

    def _packed_tokens(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids packed as bytes, using the word cache where possible.

        Frequent words tend to be cached early, so a full cache is only reset after many misses.
        """
        if self._misses > 8 * _MAX_CACHE_SIZE:
            self._known, self._misses = dict(self._special), 0
        packed = [*map(self._known.get, words)]
        miss_indices = [index for index, tokens in enumerate(packed) if tokens is None]
        self._misses += len(miss_indices)
        for start in range(0, len(miss_indices), _WORD_BATCH_SIZE):
            batch_indices = miss_indices[start : start + _WORD_BATCH_SIZE]
            encoded = self.encode_words([words[index] for index in batch_indices])
            for index, tokens in zip(batch_indices, encoded, strict=True):
                packed[index] = tokens.tobytes()
                if (
                    len(self._known) < _MAX_CACHE_SIZE
                    and len(tokens) <= _MAX_CACHED_WORD_TOKENS
                ):
                    self._known[words[index]] = packed[index]
        return packed

    def _words(self, texts: Iterable[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into a flat array of words and each text's offset into it.

        A special token counts as one word.
        """
        text_parts = [self._special_pattern.split(text) for text in texts]
        parts = [part.encode() for part in chain.from_iterable(text_parts)]
        data = b"".join(parts)
        offsets = lengths_to_offsets([*map(len, parts)])
        is_start = word_starts(data, offsets)
        for part, start in zip(parts, offsets[:-1].tolist(), strict=True):
            if part in self._special:
                is_start[start + 1 : start + len(part)] = False
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        return words, np.searchsorted(
            starts, offsets[lengths_to_offsets([*map(len, text_parts)])]
        )

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text, mapping special token strings to their ids."""
        words, text_offsets = self._words(texts)
        words = words.dictionary_encode()
        packed = self._packed_tokens(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        sizes = np.fromiter(map(len, packed), np.int32) // 4
        word_tokens = build_list_array(
            np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(sizes)
        )
        token_offsets = lengths_to_offsets(sizes[words.indices.to_numpy()])[
            text_offsets
        ]
        return build_list_array(
            word_tokens.take(words.indices).flatten(), token_offsets
        )


class Decoder:
    """Decodes token ids to text using a contiguous buffer of token bytes and an offset table."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        id_to_bytes = {token: data for data, token in vocabulary.tokens.items()}
        id_to_bytes |= {
            token: text.encode() for text, token in vocabulary.special.items()
        }
        # The last entry is an empty sentinel for unknown ids.
        tokens = [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 2)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = lengths_to_offsets([len(data) for data in tokens])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each slice of ``ids`` delimited by ``offsets``. Invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._offsets) - 2
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int64
        )
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        out_offsets = lengths_to_offsets(lengths)
        byte_indices = np.repeat(starts - out_offsets[:-1], lengths) + np.arange(
            out_offsets[-1]
        )
        data = self._bytes[byte_indices].tobytes()
        text_offsets = out_offsets[offsets].tolist()
        return [
            data[start:stop].decode(errors="replace")
            for start, stop in pairwise(text_offsets)
        ]
