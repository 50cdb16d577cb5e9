"""Cross-parsing (Ziv and Merhav, 1993): greedily split a text into the longest phrases found in a reference text."""

import numpy as np

# Pads the last block of a text. This byte never occurs in UTF-8.
PADDING = 0xFF


class PhraseCounter:
    """The suffix automaton of a reference text, stored as a transition table for vectorized parsing of many blocks.

    Each entry holds the row offset of the next state, with a lowest bit that flags the start of a new phrase.
    """

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference))
        unseen_column = len(alphabet)
        padding_column = len(alphabet) + 1
        width = len(alphabet) + 2
        self._columns = np.full(256, unseen_column, np.uint8)
        self._columns[alphabet] = range(len(alphabet))
        self._columns[PADDING] = padding_column

        transitions = _build_suffix_automaton(
            reference.translate(self._columns.tobytes())
        )
        # Extra state with no phrase in progress: used at the start and after a byte missing from the reference.
        self._between_phrases = len(transitions) * width
        default_row = [self._between_phrases << 1 | 1] * (width - 1) + [
            self._between_phrases << 1
        ]
        for column, state in transitions[0].items():
            default_row[column] = state * width << 1 | 1
        self._table = np.tile(np.array(default_row, np.int32), len(transitions) + 1)
        indices = [
            state * width + column
            for state, edges in enumerate(transitions)
            for column in edges
        ]
        self._table[indices] = [
            state * width << 1 for edges in transitions for state in edges.values()
        ]

    def count(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix. A byte missing from the reference counts as one phrase."""
        entries = np.full(blocks.shape[1], self._between_phrases << 1, np.int32)
        phrase_counts = np.zeros(blocks.shape[1], np.int32)
        for next_bytes in blocks:
            entries = self._table.take((entries >> 1) + self._columns.take(next_bytes))
            phrase_counts += entries & 1
        return phrase_counts


def _build_suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Build each state's transitions with the online algorithm of Blumer et al. (1985). The initial state is 0."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = transitions[state][symbol]
        if max_lengths[next_state] == max_lengths[state] + 1:
            suffix_links[last] = next_state
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[next_state]))
        suffix_links.append(suffix_links[next_state])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[next_state] = suffix_links[last] = clone
        while state >= 0 and transitions[state][symbol] == next_state:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions
