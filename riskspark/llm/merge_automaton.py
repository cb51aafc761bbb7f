"""A deterministic finite automaton that accepts exactly the token sequences BPE can produce.

Construction starts from one state with a self-loop for each base symbol. Each merge `(u, v)` is
then applied in order (Berglund, Martens and van der Merwe 2024, "Constructing a BPE Tokenization
DFA"):

- wherever an arc `u` is followed by an arc `v`, add an arc `uv` that spans both;
- redirect the `u` arcs to a new copy of their target without `v`, and without `uv` if `u == v`.

All arcs with the same label share a target, and most states have most arcs, so the tables store
one target per token and the missing arcs of each state. Because `uv` inherits the arcs of `u`,
tokens can be ordered so that each merge removes one contiguous range of them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from riskspark.llm.arrays import Ragged

START = 0

# Token ids: (left, right, merged).
Merge = tuple[int, int, int]


@dataclass(frozen=True)
class Arcs:
    """Transition table. Missing arcs are stored as ranges of `state * n_tokens + column[token]`."""

    target: np.ndarray
    column: np.ndarray
    gap_starts: np.ndarray
    gap_ends: np.ndarray

    @classmethod
    def from_merges(cls, n_tokens: int, merges: Sequence[Merge]) -> "Arcs":
        target, copied_from = [START] * n_tokens, [START]
        for left, right, merged in merges:
            target[merged] = target[right]
            copied_from.append(target[left])
            target[left] = len(copied_from) - 1

        column, range_starts, range_lengths = _compute_removed_ranges(n_tokens, merges)
        # Most copied states lose their incoming arcs to a later merge. Store only the remaining
        # states, each with the ranges removed by all merges along its chain of copies.
        ancestor, target = np.unique([START, *target], return_inverse=True)
        state = np.arange(len(ancestor))
        copied_from = np.array(copied_from)
        starts = [np.array([-1])]
        lengths = [np.array([0])]
        while len(ancestor):
            state = state[ancestor != START]
            ancestor = ancestor[ancestor != START]
            starts.append(state * n_tokens + range_starts[ancestor - 1])
            lengths.append(range_lengths[ancestor - 1])
            ancestor = copied_from[ancestor]
        return cls(
            target[1:],
            column,
            *_merge_intervals(np.concatenate(starts), np.concatenate(lengths))
        )

    def exist(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        cells = states * len(self.column) + self.column[tokens]
        return (
            cells
            >= self.gap_ends[self.gap_starts.searchsorted(cells, side="right") - 1]
        )


class MergeAutomaton:
    """BPE automaton: a transition table and a trie that matches tokens one symbol at a time."""

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]):
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right, merged in merges:
            if (
                left not in token_symbols
                or right not in token_symbols
                or merged in token_symbols
            ):
                raise ValueError("each merge must join earlier tokens into a new one")
            token_symbols[merged] = token_symbols[left] + token_symbols[right]

        self._n_tokens = max(token_symbols) + 1
        self.arcs = Arcs.from_merges(self._n_tokens, merges)
        self._label_length = np.zeros(self._n_tokens, np.int64)
        self._label_length[list(token_symbols)] = list(map(len, token_symbols.values()))
        for token in _find_unreachable_tokens(merges):
            del token_symbols[token]
        self._edges, self._child, self._token_at = _build_trie(
            token_symbols, self._n_tokens
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether `tokens` is the BPE tokenization of some word."""
        tokens = np.asarray(tokens, np.int64)
        states = np.append(START, self.arcs.target[tokens])[:-1]
        return bool(
            (np.isin(tokens, self._token_at) & self.arcs.exist(states, tokens)).all()
        )

    def encode(self, words: Ragged) -> Ragged:
        """Tokenize each word of base symbols by finding its unique path through the automaton.

        The scan is vectorized across words. Each cursor tracks a source state and a partially
        matched token. Every prefix has exactly one path, so exactly one cursor completes an arc at
        each symbol. The tokens are then recovered by backtracking from the end of each word.
        """
        symbols, offsets = words
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[offsets] = True
        last_arc = np.zeros(len(symbols), np.int64)

        position = np.flatnonzero(is_boundary[:-1])
        node = np.zeros_like(position)
        state = np.full_like(position, START)
        while len(position):
            edge = node * self._n_tokens + symbols[position]
            edge_index = self._edges.searchsorted(edge)
            has_edge = self._edges[edge_index] == edge
            position = position[has_edge]
            state = state[has_edge]
            node = self._child[edge_index[has_edge]]

            token = self._token_at[node]
            completed = np.flatnonzero(token >= 0)
            completed = completed[self.arcs.exist(state[completed], token[completed])]
            last_arc[position[completed]] = token[completed]

            position = np.concatenate([position, position[completed]]) + 1
            in_word = ~is_boundary[position]
            node = np.concatenate([node, np.zeros_like(completed)])[in_word]
            state = np.concatenate([state, self.arcs.target[token[completed]]])[in_word]
            position = position[in_word]

        on_path = np.zeros(len(symbols), bool)
        end = np.flatnonzero(is_boundary[1:]) + 1
        while len(end):
            on_path[end - 1] = True
            end = end - self._label_length[last_arc[end - 1]]
            end = end[~is_boundary[end]]
        token_ends = np.flatnonzero(on_path)
        return Ragged(last_arc[token_ends], token_ends.searchsorted(offsets))


def _compute_removed_ranges(
    n_tokens: int, merges: Sequence[Merge]
) -> tuple[np.ndarray, ...]:
    """Return each token's column, and the start and length of the range each merge removes.

    Each token is followed by the tokens that extend it, latest merge first. Merge `(u, v)` removes
    `v` and all later extensions of `v`, which are therefore contiguous.
    """
    subtree_size = [1] * n_tokens
    offsets = {}
    lengths = []
    for left, right, merged in reversed(merges):
        offsets[merged] = subtree_size[left]
        subtree_size[left] += subtree_size[merged]
        lengths.append(subtree_size[right])

    column, next_column = [0] * n_tokens, 0
    for token in range(n_tokens):
        if token not in offsets:
            column[token], next_column = next_column, next_column + subtree_size[token]
    for left, _, merged in merges:
        column[merged] = column[left] + offsets[merged]
    starts = [column[right] for _, right, _ in merges]
    return tuple(
        np.array(values, np.int64) for values in (column, starts, lengths[::-1])
    )


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals into disjoint ones and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def _find_unreachable_tokens(merges: Sequence[Merge]) -> set[int]:
    """Return the tokens BPE never emits because an earlier merge keeps their halves from pairing."""
    rank_by_pair = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    unreachable = set()
    for rank_limit, (left, right, merged) in enumerate(merges):
        is_blocked = left in unreachable or right in unreachable
        # Undo the merges of both halves, latest first, and check the pair at their boundary.
        while not is_blocked and (left in rank_by_token or right in rank_by_token):
            if rank_by_token.get(left, -1) > rank_by_token.get(right, -1):
                rank_limit, left = rank_by_token[left], merges[rank_by_token[left]][1]
            else:
                rank_limit, right = (
                    rank_by_token[right] + 1,
                    merges[rank_by_token[right]][0],
                )
            is_blocked = rank_by_pair.get((left, right), rank_limit) < rank_limit
        if is_blocked:
            unreachable.add(merged)
    return unreachable


def _build_trie(
    token_symbols: Mapping[int, tuple[int, ...]], n_tokens: int
) -> tuple[np.ndarray, ...]:
    """Return sorted edges (`node * n_tokens + symbol`), their children, and node tokens (or -1)."""
    child = {np.iinfo(np.int64).max: 0}
    token_at = [-1]
    for token, symbols in token_symbols.items():
        node = 0
        for symbol in symbols:
            node = child.setdefault(node * n_tokens + symbol, len(token_at))
            if node == len(token_at):
                token_at.append(-1)
        token_at[node] = token
    edges = sorted(child)
    return (
        np.array(edges),
        np.array([child[edge] for edge in edges]),
        np.array(token_at),
    )
