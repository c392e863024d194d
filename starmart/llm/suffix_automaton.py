"""A generalised suffix automaton over words (Blumer et al., 1987) for n-gram matching."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every contiguous word sequence in the items, using at most two states per word.

    A state represents the phrases that share a set of end positions. `length` is the length of its
    longest phrase, and `link` is its suffix link: the state of the longest suffix that also ends at
    other positions.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[bytes], int]]):
        """Build the automaton from `(name, words, window_size)` tuples."""
        self.edges: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words, _ in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows = self._mark_windows(items)

    def find(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, frozenset]]:
        """Yield `(start, end, item names)` for each matching window, with `end` exclusive.

        Scans `words` once, tracking the longest match that ends at the current word.
        """
        edges = self.edges
        link = self.link
        length = self.length
        windows = self.windows
        vocabulary, state, match_length = edges[0], 0, 0
        for end, word in enumerate(words, start=1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state][word]
            match_length += 1
            for size, names in windows[state]:
                if size <= match_length:
                    yield end - size, end, names

    def _extend(self, last: int, word: bytes) -> int:
        """Append `word` to the prefix ending in state `last` and return the resulting state."""
        if word in self.edges[last]:
            return self._exact_successor(last, word)
        state = self._add_state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact_successor(last, word)
        return state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the successor whose longest phrase is one word longer, cloning it if needed."""
        successor = self.edges[state][word]
        if self.length[successor] == self.length[state] + 1:
            return successor
        edges = dict(self.edges[successor])
        clone = self._add_state(edges, self.link[successor], self.length[state] + 1)
        self.link[successor] = clone
        while state >= 0 and self.edges[state].get(word) == successor:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, edges: dict[bytes, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.edges) - 1

    def _mark_windows(self, items: Sequence[tuple]) -> list[tuple]:
        """Return, per state, the `(size, names)` of windows that are suffixes of its longest phrase."""
        windows_by_state: dict[int, dict[int, set]] = {}
        for name, words, size in items:
            state = 0
            for end, word in enumerate(words, start=1):
                state = self.edges[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if end >= size:
                    windows_by_state.setdefault(state, {}).setdefault(size, set()).add(
                        name
                    )
        windows: list[tuple] = [()] * len(self.edges)
        for state in sorted(range(1, len(windows)), key=self.length.__getitem__):
            state_windows = [
                (size, frozenset(names))
                for size, names in windows_by_state.get(state, {}).items()
            ]
            windows[state] = windows[self.link[state]] + tuple(state_windows)
        return windows
