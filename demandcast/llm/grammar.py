"""Re-Pair (Larsson and Moffat, 2000): replace the most frequent adjacent pair with a rule until no pair repeats."""

import heapq
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple, TypeVar

Value = TypeVar("Value")

# Bytes are the terminals, and rule ``n`` is the symbol ``FIRST_RULE + n``.
FIRST_RULE = 256
_BOUNDARY, _MERGED = -1, -2


class Grammar(NamedTuple):
    """``rules`` are pairs of terminals or earlier rules, and each of the ``sentences`` expands to one sequence."""

    rules: list[tuple[int, int]]
    sentences: list[list[int]]

    def evaluate(
        self, terminals: Mapping[int, Value], combine: Callable[[Value, Value], Value]
    ) -> list[Value]:
        """Reduce each sequence with the associative function ``combine``. Each rule is evaluated once, bottom-up."""
        values = dict(terminals)
        for symbol, (left, right) in enumerate(self.rules, FIRST_RULE):
            values[symbol] = combine(values[left], values[right])
        return [
            reduce(combine, map(values.get, sentence)) for sentence in self.sentences
        ]


def re_pair(sequences: Sequence[bytes]) -> Grammar:
    """Build one grammar for all sequences, which must be non-empty. Rules never span sequence boundaries."""
    symbols = [
        _BOUNDARY,
        *(symbol for sequence in sequences for symbol in (*sequence, _BOUNDARY)),
    ]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    positions: dict[tuple[int, int], set[int]] = defaultdict(set)
    rules, heap = [], []

    def pair_at(pos: int) -> tuple[int, int]:
        return symbols[pos], symbols[next_pos[pos]]

    def push_if_repeated(pair: tuple[int, int]) -> None:
        if len(positions[pair]) > 1 and _BOUNDARY not in pair:
            heapq.heappush(heap, (-len(positions[pair]), pair))

    for pos in range(len(symbols) - 1):
        positions[pair_at(pos)].add(pos)
    for pair in list(positions):
        push_if_repeated(pair)

    while heap:
        neg_count, pair = heapq.heappop(heap)
        if len(positions[pair]) != -neg_count:
            push_if_repeated(pair)
            continue
        new_pairs = set()
        for left in sorted(positions[pair]):
            # Pairs overlap in a run of one symbol, so the previous replacement may have consumed this position.
            if left not in positions[pair]:
                continue
            right = next_pos[left]
            for pos in (prev_pos[left], left, right):
                positions[pair_at(pos)].remove(pos)
            symbols[left], symbols[right] = FIRST_RULE + len(rules), _MERGED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                positions[pair_at(pos)].add(pos)
                new_pairs.add(pair_at(pos))
        rules.append(pair)
        for new_pair in new_pairs:
            push_if_repeated(new_pair)

    sentences = []
    for symbol in symbols:
        if symbol == _BOUNDARY:
            sentences.append([])
        elif symbol != _MERGED:
            sentences[-1].append(symbol)
    return Grammar(rules, sentences[:-1])
