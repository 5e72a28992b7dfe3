r"""Vectorised pretokenization for byte-level BPE.

Texts are split into pieces matching

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The pattern is implemented as a small finite automaton. Each character defines a state transition function. Function
composition is associative, so a prefix scan computes the state at every position without a per-character loop.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. Whitespace directly before non-whitespace is LEADING if it is a space, and LONE otherwise. An
# apostrophe that could start a contraction is QUOTE_1 or QUOTE_2, depending on the length of the suffix.
_CLASSES = _OTHER, _LETTER, _NUMBER, _WHITE, _LONE, _LEADING, _QUOTE_1, _QUOTE_2 = (
    range(8)
)
# States: inside a run of one of the first four classes (IN_*), after a complete piece (CLOSED), after a leading
# space (LED), or expecting one or two more letters of a contraction (OWED_*).
_STATES = (
    _IN_OTHER,
    _IN_LETTER,
    _IN_NUMBER,
    _IN_WHITE,
    _CLOSED,
    _LED,
    _OWED_1,
    _OWED_2,
) = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state in (_OWED_1, _OWED_2) and char_class == _LETTER:
        return (_OWED_1 if state == _OWED_2 else _CLOSED), False
    if char_class in (_QUOTE_1, _QUOTE_2):
        if state in (_IN_OTHER, _LED):
            return _IN_OTHER, False
        return (_OWED_1 if char_class == _QUOTE_1 else _OWED_2), True
    if char_class in (_LONE, _LEADING):
        return (_LED if char_class == _LEADING else _CLOSED), True
    run_state = {
        _OTHER: _IN_OTHER,
        _LETTER: _IN_LETTER,
        _NUMBER: _IN_NUMBER,
        _WHITE: _IN_WHITE,
    }[char_class]
    return run_state, state not in (run_state, _LED)


def _codepoint_classes() -> np.ndarray:
    codepoints = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(map(chr, codepoints.tolist()), pa.string())
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for predicate, char_class in (
        (pc.utf8_is_alpha, _LETTER),
        (pc.utf8_is_numeric, _NUMBER),
        (pc.utf8_is_space, _WHITE),
    ):
        classes[codepoints[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    # Arrow treats the four information separators as whitespace, but Unicode's White_Space property excludes them.
    classes[0x1C:0x20] = _OTHER
    return classes


class Pretokenizer:
    """Table-driven automaton with precomputed code point classes and transition function compositions."""

    def __init__(self) -> None:
        self._classes = _codepoint_classes()
        self._begins = np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CLASSES]
                for state in _STATES
            ]
        )
        # List the constant functions first so that each one's index equals the state it returns.
        transitions = [(state,) * len(_STATES) for state in _STATES]
        transitions += [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        for transition in transitions:
            for char_class in _CLASSES:
                if (
                    composed := tuple(
                        _transition(state, char_class)[0] for state in transition
                    )
                ) not in transitions:
                    transitions.append(composed)
        table = [
            [
                transitions.index(tuple(second[state] for state in first))
                for second in transitions
            ]
            for first in transitions
        ]
        self._composed = np.array(table, np.uint16)

    def piece_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each piece's starting byte offset, plus the final end offset, for flattened, valid UTF-8 texts."""
        if not len(data):
            return np.zeros(1, np.int64)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        text_starts = np.searchsorted(char_offsets, offsets[offsets < len(data)])
        classes = self._classify(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4"),
            text_starts,
        )

        transitions = classes.astype(np.uint16) + len(_STATES)
        transitions[text_starts] = self._composed[_CLOSED, transitions[text_starts]]
        stride = 1
        while transitions.max() >= len(_STATES):
            transitions[stride:] = self._composed.take(
                transitions[:-stride] * len(self._composed) + transitions[stride:]
            )
            stride *= 2
        prev_states = np.roll(transitions, 1)
        prev_states[text_starts] = _CLOSED
        return np.append(
            char_offsets.compress(
                self._begins.take(prev_states * len(_CLASSES) + classes)
            ),
            len(data),
        )

    def _classify(self, codepoints: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Classify each character using up to two characters of lookahead within the same text."""
        classes = self._classes.take(codepoints)
        continues_text = np.arange(len(codepoints) + 2) < len(codepoints)
        continues_text[text_starts] = False
        is_whitespace = classes == _WHITE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & continues_text[1:-2]
        )
        classes[last_whitespace] = np.where(
            codepoints[last_whitespace] == ord(" "), _LEADING, _LONE
        )
        quotes = np.flatnonzero(codepoints == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = quotes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    continues_text[matches + i]
                    & (codepoints.take(matches + i, mode="clip") == ord(letter))
                ]
            classes[matches] = _QUOTE_1 if len(suffix) == 1 else _QUOTE_2
        return classes
