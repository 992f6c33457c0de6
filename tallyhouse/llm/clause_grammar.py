"""A weighted finite-state grammar for scoring abusive clauses, composed of five transducers over word classes.

Each transition maps an input symbol to an output symbol and a weight. The first two transducers detect attacks
(insults and threats). The other three adjust their weights: negated and reported attacks are down-weighted, and
targeted attacks count double. A clause's score is the sum of its attack weights times the final weight, on `END`.
"""

from collections.abc import Callable, Hashable, Iterable
from functools import reduce

(
    OTHER,
    ABUSE,
    INTENSIFIER,
    INTENT,
    VIOLENCE,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    CONTRAST,
    END,
) = range(11)
ATTACKS = INSULT, THREAT = END + 1, END + 2

# English lexicon for each word class. Abusive words in other languages are learned from labels.
CLASS_WORDS = {
    ABUSE: """asshole assholes bastard bastards bitch clown clowns cretin disgusting dumb dumbass fool fools idiot
        idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash vermin
        worthless""",
    INTENSIFIER: "absolute bloody complete damn fucking total totally utter utterly",
    INTENT: "deserve deserves go going gonna i'll shall should wanna we'll will",
    VIOLENCE: "beat beaten die hurt kill killed lynch murder punch shoot shot stab strangle",
    TARGET: "he he's her him she she's them they they're u you you're your yourself yourselves",
    NEGATION: "ain't aren't don't isn't neither never no nobody nor not wasn't weren't won't wouldn't",
    REPORT: "accused alleged called claimed claims quoted reported said says shouted told writes wrote yelled",
    QUOTE: '" “ ” „ « »',
    CONTRAST: "but however yet",
}

REACH = 3
"""Scope of an intent or a negation, in words."""

INTENSIFIED = 1.5
THREATENING = 2.0
NEGATED = 0.1
REPORTED = 0.2
TARGETED = 2.0

Step = Callable[[Hashable, int], tuple[Hashable, int, float]]
"""Transition function: (state, input symbol) -> (next state, output symbol, weight). None is the start state."""

Table = list[list[tuple[int, int, float]]]


def insult(is_intensified: bool | None, symbol: int) -> tuple[bool, int, float]:
    if symbol == ABUSE:
        return False, INSULT, INTENSIFIED if is_intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def threat(
    state: tuple[int, int] | None, symbol: int
) -> tuple[tuple[int, int], int, float]:
    """Detect an intent or clause start closely followed by violence, then a target: "I will hurt you", "kill them"."""
    expected, words_left = state or (VIOLENCE, 1)
    if words_left and symbol == expected:
        return (
            ((TARGET, REACH), symbol, 1.0)
            if symbol == VIOLENCE
            else ((VIOLENCE, 0), THREAT, THREATENING)
        )
    return (
        (VIOLENCE, REACH) if symbol == INTENT else (expected, max(0, words_left - 1)),
        symbol,
        1.0,
    )


def negation(words_left: int | None, symbol: int) -> tuple[int, int, float]:
    weight = NEGATED if words_left and symbol in ATTACKS else 1.0
    if symbol == NEGATION or words_left and symbol in (INTENT, VIOLENCE):
        return REACH, symbol, weight
    return words_left - 1 if words_left and symbol != CONTRAST else 0, symbol, weight


def reported_speech(
    opened_by: int | None, symbol: int
) -> tuple[int | None, int, float]:
    """Down-weight attacks inside quotation marks, or after a reporting verb until the next contrast word."""
    if symbol == QUOTE:
        return None if opened_by == QUOTE else QUOTE, symbol, 1.0
    if opened_by != QUOTE and symbol in (REPORT, CONTRAST):
        return REPORT if symbol == REPORT else None, symbol, 1.0
    return opened_by, symbol, REPORTED if opened_by and symbol in ATTACKS else 1.0


def target(is_aimed: bool | None, symbol: int) -> tuple[bool, int, float]:
    return (
        is_aimed or symbol in (TARGET, THREAT),
        symbol,
        TARGETED if is_aimed and symbol == END else 1.0,
    )


def compose(first: Step, second: Step) -> Step:
    """Compose two transducers so `second` consumes the output of `first`, pairing states and multiplying weights."""

    def step(state: Hashable, symbol: int) -> tuple[Hashable, int, float]:
        first_state, second_state = state or (None, None)
        first_state, symbol, first_weight = first(first_state, symbol)
        second_state, symbol, second_weight = second(second_state, symbol)
        return (first_state, second_state), symbol, first_weight * second_weight

    return step


def build_transducer() -> Table:
    """Build the composed transition table, indexed by reachable state and input symbol. State 0 is the start state."""
    step = reduce(compose, [insult, threat, negation, reported_speech, target])
    states, state_ids, table = [None], {None: 0}, []
    for state in states:
        arcs = [step(state, symbol) for symbol in range(END + 1)]
        for next_state, _, _ in arcs:
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
        table.append(
            [
                (state_ids[next_state], output_symbol, weight)
                for next_state, output_symbol, weight in arcs
            ]
        )
    return table


def clause_score(table: Table, words: Iterable[tuple[int, float]]) -> float:
    """Score a clause given as (word class, word weight) pairs."""
    state, score = 0, 0.0
    for symbol, word_weight in words:
        state, output_symbol, weight = table[state][symbol]
        if output_symbol in ATTACKS:
            score += weight * word_weight
    return score * table[state][END][2]
