"""Deterministic weighted transducers with one output symbol per input symbol. Weights multiply along a path."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

# Maps (state, input symbol) to (next state, output symbol, weight).
TransitionFunction = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer with start state 0, where ``arcs[state][symbol]`` is ``(next state, output symbol, weight)``."""

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def from_rule(
        cls, start: Hashable, rule: TransitionFunction, alphabet: Iterable[int]
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``start``. Symbols must be numbered from 0."""
        states, state_ids, arcs, alphabet = [start], {start: 0}, [], list(alphabet)
        while len(arcs) < len(states):
            transitions = [rule(states[len(arcs)], symbol) for symbol in alphabet]
            for state, _, _ in transitions:
                if state not in state_ids:
                    state_ids[state] = len(states)
                    states.append(state)
            arcs.append(
                [
                    (state_ids[state], int(output), weight)
                    for state, output, weight in transitions
                ]
            )
        return cls(arcs)

    def then(self, second: "Transducer") -> "Transducer":
        """Compose two transducers into one that applies ``second`` to this transducer's output in a single pass."""

        def apply_transitions(
            states: tuple[int, int], symbol: int
        ) -> tuple[tuple[int, int], int, float]:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, output, second_weight = second.arcs[states[1]][
                intermediate_symbol
            ]
            return (first_state, second_state), output, first_weight * second_weight

        return self.from_rule((0, 0), apply_transitions, range(len(self.arcs[0])))
