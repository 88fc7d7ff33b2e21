"""Regular expressions over bytes compiled into one minimal transition table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANE_BYTES = 512


def _parse(pattern: str):
    """Parse literals, escapes, ``[...]``, ``(...)``, ``|`` and ``? * + {m} {m,} {m,n}``.

    A node is ``("set", bytes)``, ``("cat", nodes)``, ``("alt", nodes)`` or
    ``("rep", node, least, most)``, with ``most`` None for no bound.
    """
    at = 0

    def byte() -> int:
        nonlocal at
        if pattern[at] == "\\":
            at += 1
            if pattern[at] == "x":
                at += 3
                return int(pattern[at - 2:at], 16)
        at += 1
        return ord(pattern[at - 1])

    def charset():
        nonlocal at
        negated = pattern[at] == "^"
        at += negated
        chars: set[int] = set()
        while pattern[at] != "]":
            low = high = byte()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                high = byte()
            chars.update(range(low, high + 1))
        at += 1
        return ("set", frozenset(set(range(256)) - chars if negated else chars))

    def atom():
        nonlocal at
        if pattern[at] == "(":
            at += 1
            node = alternatives()
            at += 1
        elif pattern[at] == "[":
            at += 1
            node = charset()
        else:
            node = ("set", frozenset([byte()]))
        while at < len(pattern) and pattern[at] in "?*+{":
            least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(pattern[at], (0, 0))
            if pattern[at] == "{":
                close = pattern.index("}", at)
                low, comma, high = pattern[at + 1:close].partition(",")
                least, most = int(low), int(high) if high else None if comma else int(low)
                at = close
            at += 1
            node = ("rep", node, least, most)
        return node

    def alternatives():
        nonlocal at
        options, parts = [], []
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                options.append(("cat", parts))
                parts = []
            else:
                parts.append(atom())
        return ("alt", [*options, ("cat", parts)])

    return alternatives()


class _Nfa:
    """States with edges on byte sets and free moves."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, node, start: int, backwards: bool) -> int:
        """Add ``node`` after ``start`` and return the state that ends it."""
        kind = node[0]
        if kind == "set":
            end = self.state()
            self.edges[start].append((node[1], end))
            return end
        if kind == "cat":
            for part in reversed(node[1]) if backwards else node[1]:
                start = self.add(part, start, backwards)
            return start
        end = self.state()
        if kind == "alt":
            for option in node[1]:
                self.free[self.add(option, start, backwards)].append(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            start = self.add(part, start, backwards)
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(part, loop, backwards)].append(loop)
            start = loop
        for _ in range((most or 0) - least):
            self.free[start].append(end)
            start = self.add(part, start, backwards)
        self.free[start].append(end)
        return end


@dataclass
class Automaton:
    """A minimal deterministic automaton; state 0 starts.

    ``table[state, classes[byte]]`` is the next state, ``accepts[state]`` a
    bit for each rule that has a match ending there, ``alive[state]`` tells
    whether any match can still follow.
    """

    classes: np.ndarray
    table: np.ndarray
    accepts: np.ndarray
    alive: np.ndarray

    def __post_init__(self) -> None:
        # Plain lists for walks over a few bytes.
        self.steps, self.kinds = self.table.tolist(), self.classes.tolist()
        self.ends, self.live = self.accepts.tolist(), self.alive.tolist()

    def farthest(self, data: np.ndarray, at: int, stop: int) -> int | None:
        """Walk from ``at`` towards ``stop`` (either way); the last place that accepts."""
        step, state, best = (1, 0, None) if stop >= at else (-1, 0, None)
        for i in range(at, stop, step):
            state = self.steps[state][self.kinds[data[i]]]
            if self.ends[state]:
                best = i
            elif not self.live[state]:
                break
        return best

    def first(self, data: np.ndarray, at: int, stop: int) -> int:
        """The first place from ``at`` on where a match ends, or ``stop``."""
        state = 0
        for i in range(at, stop):
            state = self.steps[state][self.kinds[data[i]]]
            if self.ends[state]:
                return i
        return stop

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read each byte once; every place where a match ends, and the rules' bits.

        Texts advance side by side. Long ones are first cut behind bytes that
        lead every state back to the start, where cutting changes nothing.
        """
        resets = np.flatnonzero((self.table == 0).all(0)[self.classes][data]) + 1
        cuts = np.searchsorted(resets, np.arange(LANE_BYTES, len(data), LANE_BYTES))
        starts = np.unique(np.concatenate([offsets[:-1], resets[cuts[cuts < len(resets)]]]))
        starts = starts[starts < len(data)]
        lengths = np.diff(np.append(starts, len(data)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        codes, width = self.classes[data].astype(np.int32), self.table.shape[1]
        flat, accepting = (self.table * width).ravel(), self.accepts.astype(bool).repeat(width)
        state, places, rules = np.zeros(len(starts), np.int32), [], []
        running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0))
        for i, n in enumerate(running.tolist()):
            state = flat[state[:n] + codes[starts[:n] + i]]
            if (hit := accepting[state]).any():
                places.append(starts[:n][hit] + i)
                rules.append(self.accepts[state[hit] // width])
        if not places:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        places, rules = np.concatenate(places), np.concatenate(rules)
        order = np.argsort(places)
        return places[order], rules[order]


def compile_rules(patterns: list[str], anywhere: bool = True, backwards: bool = False) -> Automaton:
    """Compile ``patterns`` into one automaton by subset construction, then minimise it.

    ``anywhere`` lets matches start at any byte; ``backwards`` reads the
    patterns from their end.
    """
    nfa = _Nfa()
    start = nfa.state()
    final = {nfa.add(_parse(p), nfa_start, backwards): i for i, p in enumerate(patterns)
             for nfa_start in [_branch(nfa, start)]}
    sets = sorted({s for edges in nfa.edges for s, _ in edges}, key=sorted)
    member = np.array([[b in s for s in sets] for b in range(256)])
    _, sample, classes = np.unique(member, axis=0, return_index=True, return_inverse=True)
    classes = classes.ravel()

    def closure(states: set[int]) -> frozenset:
        todo = list(states)
        while todo:
            for t in nfa.free[todo.pop()]:
                if t not in states:
                    states.add(t)
                    todo.append(t)
        return frozenset(states)

    first = closure({start})
    known, queue, rows = {first: 0}, [first], []
    for states in queue:
        edges, row = [e for s in states for e in nfa.edges[s]], []
        for byte in sample.tolist():
            target = closure({t for chars, t in edges if byte in chars} | ({start} if anywhere else set()))
            if target not in known:
                known[target] = len(queue)
                queue.append(target)
            row.append(known[target])
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum(1 << final[s] for s in states if s in final) for states in queue])
    # Minimise: split groups of states until equal states go to equal groups.
    group = np.unique(accepts, return_inverse=True)[1].ravel()
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, pick = np.unique(group, return_index=True)
    pick = np.sort(pick)  # the start state stays first
    rename = np.empty(len(pick), np.int64)
    rename[group[pick]] = np.arange(len(pick))
    table, accepts = rename[group[table[pick]]], accepts[pick]
    alive = accepts > 0
    while (wider := alive | alive[table].any(1)).sum() > alive.sum():
        alive = wider
    return Automaton(classes, table.astype(np.int32), accepts, alive)


def _branch(nfa: _Nfa, start: int) -> int:
    branch = nfa.state()
    nfa.free[start].append(branch)
    return branch
