"""Build a suffix automaton from a sample text and greedily parse other texts against it."""

import numpy as np

from worktrail.llm.arrays import run_in_lanes

# Sentinel byte that never occurs in a text, so it always ends a phrase.
BORDER = 0


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build the automaton online (Blumer et al., 1985). State 0 is the empty string."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for symbol in text:
        state, new_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[last_state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = new_state
            state = suffix_links[state]
        if state >= 0:
            target = suffix_links[new_state] = transitions[state][symbol]
            if max_lengths[target] != max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[new_state] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]
        last_state = new_state
    return transitions


class SuffixAutomaton:
    """Accepts the substrings of ``sample``, with at most two states and three edges per byte."""

    def __init__(self, sample: bytes):
        self.sample_length = len(sample)
        alphabet = sorted(set(sample) - {BORDER})
        # Bytes that do not occur in the sample map to symbol 0.
        self._symbols = np.zeros(256, np.uint8)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1
        transitions = _build_transitions(sample.translate(self._symbols.tobytes()))
        self._n_states = len(transitions)
        edges = [
            (state, symbol, target)
            for state, targets in enumerate(transitions)
            for symbol, target in targets.items()
            if symbol
        ]
        self._edges = np.array(edges, np.int32).reshape(-1, 3)

    def _parser(self) -> np.ndarray:
        """Build a dense transition table in which a mismatch starts the next phrase.

        States are identified by their row offset. The first rows are auxiliary states, one per
        symbol, meaning "a phrase has just started with this symbol". The table is built on demand,
        so a task holds only one in memory at a time, regardless of the number of samples.
        """
        width = self._width
        states, symbols, targets = self._edges.T
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + self._n_states, 1)
        )
        table[width + states, symbols] = (width + targets) * width
        table[symbols[states == 0]] = table[width + targets[states == 0]]
        return table.ravel()

    def phrase_starts(self, lanes: np.ndarray) -> np.ndarray:
        """Return a mask of phrase starts from a greedy, left-to-right, longest-match parse.

        Each column of ``lanes`` holds consecutive bytes of the text. A byte that does not occur in
        the sample forms its own phrase.
        """
        table = self._parser()
        initial_states = np.zeros(lanes.shape[1], np.int32)
        symbols = self._symbols.take(lanes)
        states = run_in_lanes(
            lambda state, symbol: table.take(state + symbol), symbols, initial_states
        )
        return states < self._width**2
