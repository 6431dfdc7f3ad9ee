"""Suffix automaton over a reference text, used for greedy longest-match parsing of other texts."""

import numpy as np

# Sentinel bytes that never occur in valid UTF-8. _FREE marks an empty table slot, and PADDING matches nothing.
_FREE, PADDING = 0xFF, 0xFE

# Base offsets in the transition table of the dead state (no transitions) and the root state (empty match).
_DEAD, _ROOT = 0, 1


def build_automaton(reference: bytes) -> np.ndarray:
    """Build a packed transition table with about three entries per reference byte, regardless of alphabet size.

    A state is identified by its base offset. Its transition on a byte is stored at `base + byte`, encoded as
    `next_state << 8 | byte`. States are interleaved using row displacement (Tarjan and Yao, "Storing a sparse table",
    1979). Base offsets are unique, so the low byte is enough to check which state an entry belongs to.
    """
    transitions = _build_transitions(reference)
    bases, occupied, base = [], set(), _ROOT
    for outgoing in transitions:
        while any(base + byte in occupied for byte in outgoing):
            base += 1
        occupied.update(base + byte for byte in outgoing)
        bases.append(base)
        base += 1

    table = np.full(base + 256, _FREE, np.uint32)
    for base, outgoing in zip(bases, transitions):
        for byte, next_state in outgoing.items():
            table[base + byte] = bases[next_state] << 8 | byte
    return table


def count_phrases(table: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each column of bytes against the reference.

    A byte that is not in the reference counts as its own phrase. The parse is vectorised across columns.
    """
    root_entries = table[_ROOT : _ROOT + 256]
    restart_table = np.where(
        root_entries & 255 == np.arange(256), root_entries >> 8, _DEAD
    )
    states = np.full(segments.shape[1], _DEAD, np.uint32)
    phrase_counts = np.zeros(segments.shape[1], np.int32)
    for symbols, restart_states in zip(segments, restart_table[segments]):
        entries = table.take(states + symbols)
        is_mismatch = entries.astype(np.uint8) != symbols
        states = restart_states * is_mismatch + (entries >> 8) * ~is_mismatch
        phrase_counts += is_mismatch
    return phrase_counts


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build the transition map of each state.

    Uses the online construction of Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = transitions[state][byte]
        if lengths[next_state] == lengths[state] + 1:
            suffix_links[last] = next_state
            continue
        clone = len(transitions)
        transitions.append(transitions[next_state].copy())
        suffix_links.append(suffix_links[next_state])
        lengths.append(lengths[state] + 1)
        suffix_links[next_state] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == next_state:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions
