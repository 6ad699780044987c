"""Probabilistic automata learned by merging prefix-tree states (Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END = ""
# Additive smoothing for every state: the assumed alphabet size and the total pseudocount.
_SYMBOLS, _UNSEEN_WEIGHT = 70, 0.5


@dataclass(frozen=True)
class Automaton:
    """A probabilistic finite automaton.

    ``moves`` maps each state and symbol to a log-probability and next state. ``unseen`` holds each
    state's log-probability for unseen symbols.
    """

    moves: list[dict[str, tuple[float, int]]]
    unseen: list[float]

    def log_likelihood(self, string: str) -> float:
        """Return the log-likelihood of the string followed by the end marker.

        A symbol that was not observed in the current state leaves the state unchanged.
        """
        state, total = 0, 0.0
        for symbol in (*string, END):
            log_prob, state = self.moves[state].get(symbol) or (
                self.unseen[state],
                state,
            )
            total += log_prob
        return total


@dataclass(eq=False, slots=True)
class _State:
    visits: int = 0
    counts: Counter = field(default_factory=Counter)
    after: dict[str, "_State"] = field(default_factory=dict)

    def log_probability(self, symbol: str | None) -> float:
        smoothed_count = self.counts[symbol] + _UNSEEN_WEIGHT / _SYMBOLS
        return math.log(smoothed_count / (self.visits + _UNSEEN_WEIGHT))


def learn_automaton(strings: Iterable[str], significance: float = 0.01) -> Automaton:
    """Learn an automaton from sample strings using the ALERGIA algorithm.

    Frontier states of the prefix tree are processed most-visited first. Each is merged into a
    promoted state whose suffix distribution is compatible under a Hoeffding test, or is promoted
    itself if there is none. The parent is tried first, so sparse data produces a self-loop rather
    than a transition back into a fixed prefix.
    """
    promoted = {_build_prefix_tree(strings): 0}
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (parent, symbol, state)
        for parent in promoted
        for symbol, state in parent.after.items()
        if state not in promoted
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].visits)
        compatible = (
            target
            for target in (parent, *promoted)
            if _are_states_compatible(target, state, bound_factor)
        )
        merge_target = next(compatible, None)
        if merge_target is None:
            promoted[state] = len(promoted)
        else:
            parent.after[symbol] = merge_target
            _merge_states(merge_target, state)

    def get_transitions(state: _State) -> dict[str, tuple[float, int]]:
        return {
            symbol: (
                state.log_probability(symbol),
                promoted[state.after.get(symbol, state)],
            )
            for symbol in state.counts
        }

    return Automaton(
        list(map(get_transitions, promoted)),
        [state.log_probability(None) for state in promoted],
    )


def _build_prefix_tree(strings: Iterable[str]) -> _State:
    root = _State()
    for string in sorted(strings):
        state = root
        for symbol in (*string, END):
            state.visits += 1
            state.counts[symbol] += 1
            if symbol != END:
                state = state.after.get(symbol) or state.after.setdefault(
                    symbol, _State()
                )
    return root


def _are_states_compatible(target: _State, source: _State, bound_factor: float) -> bool:
    stack = [(target, source)]
    while stack:
        target, source = stack.pop()
        bound = bound_factor * (target.visits**-0.5 + source.visits**-0.5)
        if bound >= 1:
            continue
        for symbol in target.counts.keys() | source.counts.keys():
            if (
                abs(
                    target.counts[symbol] / target.visits
                    - source.counts[symbol] / source.visits
                )
                > bound
            ):
                return False
        stack += [
            (target.after[symbol], source.after[symbol])
            for symbol in source.after
            if symbol in target.after
        ]
    return True


def _merge_states(target: _State, source: _State) -> None:
    stack = [(target, source)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for symbol, child in source.after.items():
            if target.after.setdefault(symbol, child) is not child:
                stack.append((target.after[symbol], child))
