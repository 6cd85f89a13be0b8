"""Probabilistic automata inferred from example strings by state merging.

The examples form a prefix tree with counts. Going through it from the root,
each state is merged into an earlier one whose continuations are statistically
compatible with its own (the Hoeffding bound of the ALERGIA algorithm), which
turns repeated tails into loops. Strings are seen as character classes, so an
automaton describes a format and not the examples themselves.

Learning takes three steps, so that many examples can be counted in parts:
`count_prefixes` gives the tree, `merge_states` the states, and `count_steps`
how often the examples take each step between them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import blake2b

#: The end of a string, as a symbol.
END = ""
#: Stands in for transitions that no example took.
_UNSEEN = math.log(1e-4)
#: The number of the empty prefix.
ROOT = 0


def symbols(text: str) -> str:
    """Digits with a-f, other lower-case letters and capitals as one symbol each; other characters as they are."""
    return text.translate(_CLASSES)


_CLASSES = {c: "h" if chr(c) in "0123456789abcdef" else "l" if chr(c).islower() else "U" for c in range(128) if chr(c).isalnum()}


@dataclass
class Automaton:
    #: For each state, the next state and the log probability by symbol.
    steps: list[dict[str, tuple[int, float]]]

    def likelihood(self, text: str) -> float:
        """Mean log probability per symbol of the string and its end."""
        state, total = 0, 0.0
        word = symbols(text)
        for k, symbol in enumerate([*word, END]):
            step = self.steps[state].get(symbol)
            if step is None:
                return (total + (len(word) + 1 - k) * _UNSEEN) / (len(word) + 1)
            state, total = step[0], total + step[1]
        return total / (len(word) + 1)


def _longer(prefix: int, symbol: str) -> int:
    """The number of a prefix with one more symbol."""
    return int.from_bytes(blake2b(f"{prefix}{symbol}".encode(), digest_size=8).digest(), "little", signed=True)


def count_prefixes(examples: Iterable[str]) -> Counter[tuple[int, str]]:
    """How many examples go on from each prefix (its number) with each symbol."""
    found: Counter[tuple[int, str]] = Counter()
    for example in examples:
        prefix = ROOT
        for symbol in [*symbols(example), END]:
            found[prefix, symbol] += 1
            prefix = _longer(prefix, symbol)
    return found


def count_steps(states: list[dict[str, int]], examples: Iterable[str]) -> Counter[tuple[int, str]]:
    """How often the examples leave each state with each symbol."""
    found: Counter[tuple[int, str]] = Counter()
    for example in examples:
        state = 0
        for symbol in [*symbols(example), END]:
            found[state, symbol] += 1
            state = states[state].get(symbol, 0)
    return found


def weighted(states: list[dict[str, int]], steps: dict[tuple[int, str], int]) -> Automaton:
    """The automaton whose steps are as likely as they were counted."""
    totals: Counter[int] = Counter()
    for (state, _), n in steps.items():
        totals[state] += n
    found: list[dict[str, tuple[int, float]]] = [{} for _ in states]
    for (state, symbol), n in steps.items():
        found[state][symbol] = (states[state].get(symbol, 0), math.log(n / totals[state]))
    return Automaton(found)


def infer(examples: list[str], alpha: float = 0.05) -> Automaton:
    """Learn an automaton; `alpha` is the error allowed when two states are compared."""
    states = merge_states(count_prefixes(examples), alpha)
    return weighted(states, count_steps(states, examples))


def merge_states(prefixes: dict[tuple[int, str], int], alpha: float = 0.05) -> list[dict[str, int]]:
    """For each state, the next one by symbol.

    `prefixes` may leave out rare continuations. As too few examples take them
    to be told from any state, they lead to the first.
    """
    next_state: list[dict[str, int]] = [{}]
    counts: list[dict[str, int]] = [{}]
    below: dict[int, list[str]] = {}
    for prefix, symbol in prefixes:
        below.setdefault(prefix, []).append(symbol)
    open_prefixes = [(ROOT, 0)]
    while open_prefixes:
        prefix, state = open_prefixes.pop()
        for symbol in below.get(prefix, ()):
            counts[state][symbol] = prefixes[prefix, symbol]
            if symbol != END:
                next_state[state][symbol] = len(next_state)
                open_prefixes.append((_longer(prefix, symbol), len(next_state)))
                next_state.append({})
                counts.append({})
    margin = math.sqrt(math.log(2 / alpha) / 2)

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            m, n = sum(counts[a].values()), sum(counts[b].values())
            if m and n:
                bound = margin * (1 / math.sqrt(m) + 1 / math.sqrt(n))
                if any(abs(counts[a].get(s, 0) / m - counts[b].get(s, 0) / n) > bound for s in {*counts[a], *counts[b]}):
                    return False
                pairs += [(next_state[a][s], next_state[b][s]) for s in next_state[a].keys() & next_state[b].keys()]
        return True

    def fold(into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for symbol, n in counts[state].items():
                counts[into][symbol] = counts[into].get(symbol, 0) + n
            for symbol, target in next_state[state].items():
                if symbol in next_state[into]:
                    pairs.append((next_state[into][symbol], target))
                else:
                    next_state[into][symbol] = target

    kept = [0]
    # A merge can give any kept state new edges, so the next one is looked up each time.
    while edge := next(((k, s) for k in kept for s in sorted(next_state[k]) if next_state[k][s] not in kept), None):
        state = next_state[edge[0]][edge[1]]
        match = next((k for k in kept if compatible(k, state)), None)
        if match is None:
            kept.append(state)
        else:
            next_state[edge[0]][edge[1]] = match
            fold(match, state)
    number = {state: k for k, state in enumerate(kept)}
    return [{symbol: number[target] for symbol, target in next_state[state].items()} for state in kept]
