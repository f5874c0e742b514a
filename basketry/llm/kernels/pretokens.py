r"""Regex-free pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each character is assigned a class that includes lookahead, and an eight-state automaton consumes the classes.
Each class therefore defines a state transition function. Function composition is associative, so a prefix scan
computes the state at every character in a logarithmic number of vectorized steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.llm.kernels.arrays import flatten_bytes
from basketry.llm.kernels.texts import (
    SPACE,
    character_starts,
    build_character_table,
    code_points,
)

# Automaton states. A character class shares its ID with the state it leads to at the start of a pre-token.
_CLOSED, _LETTERS, _DIGITS, _OTHERS, _BLANKS, _LEADING_SPACE, _ONE_TO_GO, _TWO_TO_GO = (
    _STATES
) = range(8)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _next_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character and whether that character starts a pre-token."""
    if state in (_ONE_TO_GO, _TWO_TO_GO):
        return _CLOSED if state == _ONE_TO_GO else _ONE_TO_GO, False
    if char_class in (_ONE_TO_GO, _TWO_TO_GO) and state in (_OTHERS, _LEADING_SPACE):
        return _OTHERS, False
    if char_class in (_LETTERS, _DIGITS, _OTHERS, _BLANKS):
        return char_class, state not in (char_class, _LEADING_SPACE)
    return char_class, True


def _build_transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """Return the transition functions, closed under composition, and their composition table.

    Each function is a row of next states. Rows 0 to 7 are the character classes. Rows 8 to 15 are the same classes
    at the start of a text, where the previous state is ignored. Entry ``[i, j]`` of the composition table is the
    index of the function that applies ``i`` and then ``j``.
    """
    functions = [
        tuple(_next_state(state, char_class)[0] for state in _STATES)
        for char_class in _STATES
    ]
    functions += [(char_class,) * len(_STATES) for char_class in _STATES]
    while True:
        composed = [
            [tuple(second[state] for state in first) for second in functions]
            for first in functions
        ]
        unseen = {function for row in composed for function in row}.difference(
            functions
        )
        if not unseen:
            return np.array(functions, np.uint8), np.array(
                [list(map(functions.index, row)) for row in composed], "u2"
            )
        functions += sorted(unseen)


_FUNCTIONS, _COMPOSED = _build_transition_functions()
_STARTS_PIECE = np.array(
    [[_next_state(state, char_class)[1] for char_class in _STATES] for state in _STATES]
)


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, ignoring neighbouring characters."""
    is_space = build_character_table(pc.utf8_is_space)
    # Arrow treats the four ASCII separators as whitespace, but they lack the Unicode White_Space property.
    is_space[0x1C:0x20] = False
    masks = [
        build_character_table(pc.utf8_is_alpha),
        build_character_table(pc.utf8_is_numeric),
        is_space,
    ]
    return np.select(masks, [_LETTERS, _DIGITS, _BLANKS], _OTHERS).astype(np.uint8)


def find_piece_starts(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    """Return the byte offset of each pre-token in the concatenated texts, followed by the total byte length."""
    codepoints, offsets = code_points(texts)
    char_classes = _classify_code_points(codepoints, offsets, class_table)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    function_ids = char_classes.astype(np.uint16)
    function_ids[text_starts] += len(_STATES)
    prev_states = np.roll(_FUNCTIONS[:, _CLOSED].take(_prefix_scan(function_ids)), 1)
    prev_states[text_starts] = _CLOSED
    is_start = _STARTS_PIECE.take(prev_states * len(_STATES) + char_classes)
    return character_starts(flatten_bytes(texts)[0])[
        np.flatnonzero(np.append(is_start, True))
    ]


def _classify_code_points(
    codepoints: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    char_classes = class_table.take(codepoints)
    is_non_space = np.append(char_classes != _BLANKS, False)
    is_non_space[offsets] = False
    last_spaces = np.flatnonzero((char_classes == _BLANKS) & is_non_space[1:])
    char_classes[last_spaces] = np.where(
        codepoints[last_spaces] == SPACE, _LEADING_SPACE, _CLOSED
    )

    apostrophes = np.flatnonzero(codepoints == ord("'"))
    remaining_chars = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_chars > len(suffix)]
        for distance, letter in enumerate(suffix, start=1):
            matches = matches[codepoints[matches + distance] == ord(letter)]
        char_classes[matches] = _ONE_TO_GO if len(suffix) == 1 else _TWO_TO_GO
    return char_classes


def _prefix_scan(function_ids: np.ndarray) -> np.ndarray:
    """Compose every prefix by recursively scanning adjacent pairs, then filling in the even positions."""
    if len(function_ids) < 2:
        return function_ids
    scanned = function_ids.copy()
    scanned[1::2] = _prefix_scan(
        _COMPOSED.take(function_ids[:-1:2] * len(_COMPOSED) + function_ids[1::2])
    )
    scanned[2::2] = _COMPOSED.take(
        scanned[1:-1:2] * len(_COMPOSED) + function_ids[2::2]
    )
    return scanned
