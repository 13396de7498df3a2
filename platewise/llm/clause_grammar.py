"""A weighted finite-state grammar that names the insults and threats of a clause.

Words arrive as symbols: i insult, h threat, t target, n negation, r report,
o other.  One transducer after the other settles some of the insults and
threats and passes the rest on: those reported as somebody else's words, the
negated, those aimed at somebody before or after them, and those that stand
alone.  The last one weighs every match.  All are composed into one machine,
which reads a clause once.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable

import numpy as np

SYMBOLS = "ihtnro"
FRAMES = ("reported", "negated", "aimed", "alone")
KINDS = [(symbol, frame) for symbol in "ih" for frame in FRAMES]
# Words between a negation and what it negates, and between a target and what is aimed at it.
NEGATION_REACH, REACH_BEFORE, REACH_AFTER = 2, 4, 3


class Transducer:
    """States with arcs that read a symbol, write symbols and carry a weight.

    ``step(state, symbol)`` gives (next state, symbols written, weight) and
    ``end(state)`` the (symbols, weight) of a clause that stops there.  Only
    states that can be reached are built.
    """

    def __init__(self, start: Hashable, reads: Iterable, step: Callable, end: Callable = lambda state: ((), 0)):
        self.reads, numbers, waiting = tuple(reads), {start: 0}, [start]
        self.arcs, self.ends = [], []
        for state in waiting:
            arcs = {}
            for symbol in self.reads:
                after, written, weight = step(state, symbol)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    waiting.append(after)
                arcs[symbol] = numbers[after], written, weight
            self.arcs.append(arcs)
            self.ends.append(end(state))

    def then(self, other: "Transducer") -> "Transducer":
        """The composition: ``other`` reads what this one writes, and weights add up."""

        def feed(state, written, weight):
            out = ()
            for symbol in written:
                state, more, extra = other.arcs[state][symbol]
                out, weight = out + more, weight + extra
            return state, out, weight

        def step(states, symbol):
            own, written, weight = self.arcs[states[0]][symbol]
            state, out, weight = feed(states[1], written, weight)
            return (own, state), out, weight

        def end(states):
            state, out, weight = feed(states[1], *self.ends[states[0]])
            more, extra = other.ends[state]
            return out + more, weight + extra

        return Transducer((0, 0), self.reads, step, end)

    def weigh(self, symbols: Iterable):
        """The weight of everything that is read."""
        state, total = 0, 0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            total = total + weight
        return total + self.ends[state][1]


def _reported(said, symbol):
    """A report holds for the rest of its clause."""
    found = (symbol, "reported") if said and symbol in "ih" else symbol
    return said or symbol == "r", (found,), 0


def _negated(since, symbol):
    """``since``: words after the last negation, or None."""
    if symbol in KINDS or symbol in ("i", "h"):
        return None, ((symbol, "negated") if since is not None and symbol in ("i", "h") else symbol,), 0
    if symbol == "n":
        return 0, (symbol,), 0
    return since + 1 if since is not None and since < NEGATION_REACH and symbol != "r" else None, (symbol,), 0


def _aimed_before(since, symbol):
    """``since``: words after the last target, or None."""
    if symbol in KINDS or symbol in ("i", "h"):
        return None, ((symbol, "aimed") if since is not None and symbol in ("i", "h") else symbol,), 0
    if symbol == "t":
        return 0, (symbol,), 0
    return since + 1 if since is not None and since < REACH_BEFORE else None, (symbol,), 0


def _aimed_after(waiting, symbol):
    """``waiting``: an insult or threat that may still find its target, and the words since."""
    alone = ((waiting[0], "alone"),) if waiting else ()
    if symbol in KINDS:
        return None, (*alone, symbol), 0
    if symbol in ("i", "h"):
        return (symbol, 0), alone, 0
    if waiting and symbol == "t":
        return None, ((waiting[0], "aimed"),), 0
    if waiting and waiting[1] < REACH_AFTER:
        return (waiting[0], waiting[1] + 1), (), 0
    return None, alone, 0


def grammar(weights: np.ndarray) -> Transducer:
    """The composed machine; ``weights`` holds one weight, or row of weights, for each of KINDS."""
    marked = [*SYMBOLS, *KINDS]
    return (
        Transducer(False, SYMBOLS, _reported)
        .then(Transducer(None, marked, _negated))
        .then(Transducer(None, marked, _aimed_before))
        .then(Transducer(None, marked, _aimed_after, lambda waiting: (((waiting[0], "alone"),) if waiting else (), 0)))
        .then(Transducer(None, KINDS, lambda state, kind: (None, (), weights[KINDS.index(kind)])))
    )


# Weighs a clause by how often each kind of match occurs in it.
COUNTS = grammar(np.eye(len(KINDS)))
