"""Composable, deterministic weighted finite-state transducers that rewrite one tag at a time."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Transition function: (state, input tag) -> (output tag, weight, next state).
Rule = Callable[[Hashable, str], tuple[str, float, Hashable]]


class Arc(NamedTuple):
    output: str
    weight: float
    target: int


@dataclass(frozen=True)
class Transducer:
    """A transition table with one arc per state and input tag. The initial state is 0."""

    arcs: list[dict[str, Arc]]

    @classmethod
    def from_rule(
        cls, tags: Iterable[str], start: Hashable, rule: Rule
    ) -> "Transducer":
        """Build a transducer from the states reachable from ``start`` via ``rule``. That set must be finite."""
        tags = list(tags)
        states = [start]
        state_ids = {start: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for tag in tags:
                output, weight, next_state = rule(state, tag)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][tag] = Arc(output, weight, state_ids[next_state])
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, feeding it this transducer's output and multiplying the weights."""

        def composed_rule(
            states: tuple[int, int], tag: str
        ) -> tuple[str, float, tuple[int, int]]:
            first = self.arcs[states[0]][tag]
            second = other.arcs[states[1]][first.output]
            return (
                second.output,
                first.weight * second.weight,
                (first.target, second.target),
            )

        return Transducer.from_rule(self.arcs[0], (0, 0), composed_rule)

    def run(self, tags: Iterable[str]) -> Iterator[Arc]:
        """Yield the arc taken for each input tag."""
        state = 0
        for tag in tags:
            arc = self.arcs[state][tag]
            state = arc.target
            yield arc
