"""Regex-free pre-tokenization: split text into the pre-tokens (slices) within which byte-level BPE applies merges.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
With its lookahead encoded in the character classes, that pattern is a finite automaton with eight states. Each
character is then a state transition function, and function composition is associative, so a parallel prefix scan
computes the state at every character in a logarithmic number of array operations.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from cohortvalue.llm.characters import (
    LETTER,
    OTHER,
    WHITE,
    character_offsets,
    class_table,
    decode_utf8,
)

# Character classes that need lookahead: whitespace before non-whitespace, and the apostrophe of a contraction.
LAST_SPACE, LAST_WHITE, APOSTROPHE_OF_ONE, APOSTROPHE_OF_TWO = range(4, 8)
# Automaton states. States 0-3 mean "inside a run of one character class" and reuse the ids of those classes.
CLOSED, AFTER_SPACE, ONE_LETTER_LEFT, TWO_LETTERS_LEFT = range(4, 8)

_CLASSES = _STATES = range(8)
# English contraction suffixes that form separate pre-tokens.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _next_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character, and whether that character starts a new pre-token."""
    if char_class == LETTER and state in (ONE_LETTER_LEFT, TWO_LETTERS_LEFT):
        return (CLOSED if state == ONE_LETTER_LEFT else ONE_LETTER_LEFT), False
    if char_class in (LAST_SPACE, LAST_WHITE):
        return (AFTER_SPACE if char_class == LAST_SPACE else CLOSED), True
    if char_class in (APOSTROPHE_OF_ONE, APOSTROPHE_OF_TWO):
        if state in (OTHER, AFTER_SPACE):
            return OTHER, False
        return (
            ONE_LETTER_LEFT if char_class == APOSTROPHE_OF_ONE else TWO_LETTERS_LEFT
        ), True
    return char_class, state not in (char_class, AFTER_SPACE)


class _TransitionTables(NamedTuple):
    """Lookup tables over all transition functions a text can produce, by id. Function ``s`` is the constant ``s``."""

    of_class: np.ndarray
    at_text_start: np.ndarray
    composed: np.ndarray
    opens: np.ndarray


@cache
def _build_transition_tables() -> _TransitionTables:
    def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    class_transitions = [
        tuple(_next_state(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    transitions = list(
        dict.fromkeys(
            [(state,) * len(_STATES) for state in _STATES] + class_transitions
        )
    )
    for transition in transitions:
        transitions.extend(
            {compose(transition, step) for step in class_transitions}.difference(
                transitions
            )
        )
    ids = {transition: index for index, transition in enumerate(transitions)}
    # Both tables are indexed by two adjacent bytes read as one little-endian integer.
    composed = np.zeros((256, 256), np.uint8)
    is_start = np.zeros((256, 256), bool)
    for second in transitions:
        composed[ids[second], : len(transitions)] = [
            ids[compose(first, second)] for first in transitions
        ]
    is_start[: len(_CLASSES), : len(_STATES)] = [
        [_next_state(state, char_class)[1] for state in _STATES]
        for char_class in _CLASSES
    ]
    return _TransitionTables(
        np.array([ids[transition] for transition in class_transitions], np.uint8),
        np.array([transition[CLOSED] for transition in class_transitions], np.uint8),
        composed.ravel(),
        is_start.ravel(),
    )


def _prefix_scan(transitions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Compose every prefix of ``transitions``: recursively scan adjacent pairs, then fill in the even positions."""
    size = len(transitions)
    if size < 2:
        return transitions
    prefixes = transitions.copy()
    prefixes[1::2] = _prefix_scan(
        composed.take(transitions[: size - size % 2].view("<u2")), composed
    )
    prefixes[2::2] = composed.take(prefixes[1 : size - 1 + size % 2].view("<u2"))
    return prefixes


def _classify_characters(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the class of each character. Lookahead never crosses a text boundary."""
    char_classes = class_table().take(code_points)
    is_whitespace = char_classes == WHITE
    is_run_end = is_whitespace & ~np.roll(is_whitespace, -1)
    is_run_end[text_offsets[1:] - 1] = False
    char_classes += is_run_end * (
        np.uint8(LAST_WHITE - WHITE) - (code_points == ord(" "))
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    remaining_chars = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")]
        - apostrophes
        - 1
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        char_classes[matches] = (
            APOSTROPHE_OF_ONE if len(suffix) == 1 else APOSTROPHE_OF_TWO
        )
    return char_classes


def slice_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each pre-token in a batch of UTF-8 texts, followed by the total byte count."""
    if not len(data):
        return np.zeros(1, np.int64)
    tables = _build_transition_tables()
    byte_offsets = character_offsets(data)
    text_char_offsets = np.searchsorted(byte_offsets, text_offsets)
    char_classes = _classify_characters(decode_utf8(data), text_char_offsets)
    text_starts = text_char_offsets[text_char_offsets < len(char_classes)]

    # Each text starts with a constant transition, so every prefix is also constant and its id equals the state.
    transitions = tables.of_class.take(char_classes)
    transitions[text_starts] = tables.at_text_start[char_classes[text_starts]]
    previous_states = np.roll(_prefix_scan(transitions, tables.composed), 1)
    previous_states[text_starts] = CLOSED
    is_start = tables.opens.take(char_classes.astype(np.uint16) << 8 | previous_states)
    return byte_offsets[np.flatnonzero(np.append(is_start, True))]
