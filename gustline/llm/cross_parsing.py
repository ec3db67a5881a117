"""Vectorized cross parsing: split texts into the longest phrases found in a reference text."""

from typing import NamedTuple

import numpy as np

from gustline.llm.arrays import lengths_to_offsets

# Texts are split into blocks of this size and parsed in lockstep. Phrases never span blocks.
BLOCK_BYTES = 512
# Pads the last block of a text. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"


def suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Build the minimal suffix automaton (Blumer et al., 1985) as per-state transition maps."""
    edges: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0

    def add_state(
        state_edges: dict[int, int], state_link: int, state_depth: int
    ) -> int:
        edges.append(state_edges)
        suffix_link.append(state_link)
        depth.append(state_depth)
        return len(edges) - 1

    for byte in reference:
        state = last
        last = add_state({}, 0, depth[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = edges[state][byte]
        if depth[target] == depth[state] + 1:
            suffix_link[last] = target
            continue
        clone = add_state(dict(edges[target]), suffix_link[target], depth[state] + 1)
        suffix_link[last] = suffix_link[target] = clone
        while state >= 0 and edges[state].get(byte) == target:
            edges[state][byte] = clone
            state = suffix_link[state]
    return edges


class Parser(NamedTuple):
    """A suffix automaton stored as a flattened transition table with one row per state.

    ``columns`` maps each byte to its table column. Each entry of ``steps`` is twice the offset of
    the next state's row, plus 1 if the byte starts a new phrase.
    """

    columns: np.ndarray
    steps: np.ndarray


def compile_parser(reference: bytes) -> Parser:
    """Compile the suffix automaton of ``reference`` so that a mismatch restarts from the root.

    Row 0 is a sentinel state with no matching transitions. Parsing starts there and returns there
    after any byte missing from the reference, so such a byte forms its own phrase. Column 0 handles
    these bytes, and column 1 handles padding, which is a no-op.
    """
    edges = [{}, *suffix_automaton(reference)]
    alphabet = sorted(set(reference))
    width = len(alphabet) + 2
    columns = np.zeros(256, np.int32)
    columns[[*_PADDING, *alphabet]] = np.arange(1, width)

    matches = [
        (src, byte, dst + 1)
        for src, out in enumerate(edges)
        for byte, dst in out.items()
    ]
    sources, symbols, targets = np.array(matches, np.int32).reshape(-1, 3).T
    transitions = np.ones((len(edges), width), np.int32)
    transitions[:, columns[symbols[sources == 1]]] += 2 * width * targets[sources == 1]
    transitions[sources, columns[symbols]] = 2 * width * targets
    transitions[:, 1] = 2 * width * np.arange(len(edges))
    return Parser(columns, transitions.ravel())


def count_phrases(texts: list[bytes], parsers: list[Parser]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per parser."""
    block_counts = [-(-len(text) // BLOCK_BYTES) for text in texts]
    padded = (text + _PADDING * (-len(text) % BLOCK_BYTES) for text in texts)
    bytes_by_position = (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
    )
    counts = []
    for columns, transitions in parsers:
        row_offsets, phrase_counts = np.zeros((2, bytes_by_position.shape[1]), np.int32)
        for next_bytes in bytes_by_position:
            transition = transitions.take(row_offsets + columns.take(next_bytes))
            phrase_counts += transition & 1
            row_offsets = transition >> 1
        counts.append(
            np.diff(lengths_to_offsets(phrase_counts)[lengths_to_offsets(block_counts)])
        )
    return np.stack(counts, axis=1)
