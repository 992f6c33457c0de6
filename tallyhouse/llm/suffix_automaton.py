"""Suffix automata over words (Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985)."""

from collections.abc import Hashable, Iterable, Sequence

Automaton = tuple[list[dict], list[int], list[int]]
"""Lists indexed by state: transitions, suffix link, and the length of the longest word sequence reaching the state."""


def build_automaton(passages: Iterable[Sequence[Hashable]]) -> Automaton:
    """Build a suffix automaton that accepts every contiguous word sequence within any of the `passages`."""
    transitions, links, lengths = [{}], [-1], [0]
    last = 0
    for passage in passages:
        for word in (*passage, None):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = links[last] = transitions[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
    return transitions, links, lengths


def matching_statistics(automaton: Automaton, words: Iterable[Hashable]) -> list[int]:
    """Return, for each word, the length of the longest accepted sequence ending at that word."""
    transitions, links, lengths = automaton
    state = length = 0
    match_lengths = []
    for word in words:
        while (target := transitions[state].get(word)) is None and state:
            state = links[state]
            length = lengths[state]
        if target is not None:
            state, length = target, length + 1
        match_lengths.append(length)
    return match_lengths
