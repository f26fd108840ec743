"""A sorted vocabulary as a minimal acyclic transducer: terms in, their places in the order out.

Terms that share beginnings share states, and so do terms that share ends.  Every arc
carries the number of terms that sort before those behind it, so the sum along a term's path is its ordinal.
Whole columns of text run through it at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from os.path import commonprefix

import numpy as np

SEARCH = 256


@dataclass
class Transducer:
    """Arcs in one table: that of state `s` for byte `b` lies at `s + b`, where `label` is `b`.

    `target` is the next state, `before` the terms that sort before those behind the arc, `final`
    says where a term may end.  Terms never hold a zero byte, so a zero label is a free place.
    """

    root: int
    label: np.ndarray
    target: np.ndarray
    before: np.ndarray
    final: np.ndarray


def build(terms: list[bytes]) -> Transducer:
    """The transducer of terms without repeats, in byte order, none of them empty."""
    states, known, size = [], {}, []

    def settled(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The number of this state; states with the same future are one."""
        key = (final, tuple(arcs))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            size.append(final + sum(size[child] for _, child in arcs))
        return known[key]

    path, last = [[False, []]], b""

    def settle_below(depth: int) -> None:
        while len(path) > depth + 1:
            state = settled(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    for term in terms:
        shared = len(commonprefix([last, term]))
        settle_below(shared)
        path.extend([False, []] for _ in term[shared:])
        path[-1][0], last = True, term
    settle_below(0)
    root = settled(*path[0])
    return _laid_out(states, size, root)


def _laid_out(states: list, size: list[int], root: int) -> Transducer:
    """Give every state a place where its arcs fall on free slots."""
    room = 2 * sum(len(arcs) for _, arcs in states) + len(states) + 2 * (SEARCH + 256)
    taken, used = np.zeros(room, bool), np.zeros(room, bool)
    place, low = np.zeros(len(states), np.int64), 0
    for i, (_, arcs) in enumerate(states):
        labels = np.array([b for b, _ in arcs], dtype=np.int64)
        at = low
        while True:
            if at + SEARCH + 256 > len(taken):
                taken, used = (np.append(x, np.zeros(len(x), bool)) for x in (taken, used))
            starts = np.arange(at, at + SEARCH)
            fits = ~(used[starts] | taken[starts[:, None] + labels].any(axis=1))
            if fits.any():
                break
            at += SEARCH
        if at > low + 8 * SEARCH:
            low += SEARCH
        place[i] = at + int(np.argmax(fits))
        used[place[i]] = True
        taken[place[i] + labels] = True
    length = int(place.max()) + 256
    made = Transducer(int(place[root]), np.zeros(length, np.uint8), np.zeros(length, np.int32), np.zeros(length, np.int32), np.zeros(length, bool))
    for at, (final, arcs) in zip(place.tolist(), states):
        made.final[at], before = final, int(final)
        for byte, child in arcs:
            made.label[at + byte], made.target[at + byte], made.before[at + byte] = byte, place[child], before
            before += size[child]
    return made


def ordinals(t: Transducer, data: np.ndarray, start: np.ndarray, end: np.ndarray, root: np.ndarray | int | None = None) -> np.ndarray:
    """The ordinal of each term `data[start:end]`, -1 where it is not in the vocabulary; terms must not be empty."""
    found = np.full(len(start), -1, np.int64)
    term, at = np.arange(len(start)), start.astype(np.int64)
    state = np.full(len(start), t.root) if root is None else np.broadcast_to(root, len(start))
    total = np.zeros(len(start), np.int64)
    while len(term):
        byte = data[at]
        slot = state + byte
        on = t.label[slot] == byte
        term, at, slot, total = term[on], at[on] + 1, slot[on], total[on]
        state, total = t.target[slot].astype(np.int64), total + t.before[slot]
        done = at == end[term]
        full = done & t.final[state]
        found[term[full]] = total[full]
        term, at, state, total = term[~done], at[~done], state[~done], total[~done]
    return found
