"""Minimum-cost edits that make roles alternate, computed with min-plus transfer matrices over a four-state automaton.

The automaton accepts role initials matching ``(s?(ua)+)?``. A *transfer matrix* describes a block of turns: for each
entry state, it holds the cheapest ``RepairPath`` to each reachable end state. A path's edits are stored as a rope, so
concatenating two blocks requires no copying.

Cost ties are broken by the lexicographic order of the edits. The paths from a state are listed in that order and are
prefix-free, so the order of concatenated paths follows from the order of their halves and ropes are never compared.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from demandcast.llm.grammar import re_pair

KEEP, REROLE, DELETE, INSERT = "KRDI"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# A turn is encoded as ``len(FAULTS) * initial + fault``, using indices into these sequences. Other roles map to "?".
INITIALS = "?sua"
FAULTS = (None, "truncated", "duplicate", "blank")
LEGAL_PAIRS = ("su", "ua", "au")
# End-of-conversation symbol. It transitions back to ``START``.
END = len(INITIALS) * len(FAULTS)

_SYMBOLS_PER_GRAMMAR = 1 << 17


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a turn is free; ``truncated`` is an extra penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class RepairPath(NamedTuple):
    """An edit path through a block, ending in state ``end``. A ``rope`` is a leaf or a list of two ropes."""

    end: int
    cost: int
    rope: object


Transfer = Sequence[Sequence[RepairPath]]


def join(first: Transfer, second: Transfer) -> Transfer:
    """Return the min-plus product of the transfer matrices of two consecutive blocks."""
    return [
        _cheapest_paths(
            RepairPath(right.end, left.cost + right.cost, [left.rope, right.rope])
            for left in paths
            for right in second[left.end]
        )
        for paths in first
    ]


def iter_leaves(transfer: Transfer, entry_state: int, end_state: int) -> Iterator:
    """Yield the rope leaves of the path from ``entry_state`` to ``end_state``, in order."""
    stack = [next(path.rope for path in transfer[entry_state] if path.end == end_state)]
    while stack:
        rope = stack.pop()
        if isinstance(rope, list):
            stack += reversed(rope)
        else:
            yield rope


def compute_transfers(
    blocks: Iterable[bytes], costs: EditCosts
) -> Iterator[tuple[bytes, Transfer]]:
    """Yield each distinct block with its transfer matrix, whose leaves are edits. Blocks share Re-Pair grammar rules."""
    terminals = {symbol: _terminal_transfer(symbol, costs) for symbol in range(END + 1)}
    for batch in _batch_blocks(dict.fromkeys(blocks)):
        yield from zip(batch, re_pair(batch).evaluate(terminals, join))


class Edit(NamedTuple):
    """One entry in the audit trail. ``new_role`` is set only if the edit assigns a role."""

    edit: str
    new_role: str | None
    cost: int


def _terminal_transfer(symbol: int, costs: EditCosts) -> Transfer:
    """Build the transfer matrix for one symbol: up to two insertions, followed by the edit of the turn itself.

    A third insertion would only revisit a state.
    """
    transfer = []
    for state in STATES:
        paths, insertions = [], ()
        for _ in range(3):
            for end_state, edits in _transitions(state, symbol, costs):
                paths.append(
                    RepairPath(
                        end_state,
                        sum(edit.cost for edit in insertions + edits),
                        insertions + edits,
                    )
                )
            state, role = _expected_transition(state)
            insertions += (Edit(INSERT, role, costs.insert),)
        transfer.append(
            _cheapest_paths(
                sorted(paths, key=lambda path: [edit.edit for edit in path.rope])
            )
        )
    return transfer


def _transitions(
    state: int, symbol: int, costs: EditCosts
) -> Iterator[tuple[int, tuple[Edit, ...]]]:
    if symbol == END:
        if state in (START, AFTER_ASSISTANT):
            yield START, ()
        return
    initial = INITIALS[symbol // len(FAULTS)]
    fault = FAULTS[symbol % len(FAULTS)]
    yield state, (Edit(DELETE, None, costs.delete),)
    if fault in ("blank", "duplicate"):
        return
    penalty = costs.truncated if fault else 0
    next_state, role = _expected_transition(state)
    yield next_state, (Edit(REROLE, role, costs.rerole + penalty),)
    if initial == role[0]:
        yield next_state, (Edit(KEEP, None, penalty),)
    elif initial == "s" and state == START:
        yield AFTER_SYSTEM, (Edit(KEEP, None, penalty),)


def _expected_transition(state: int) -> tuple[int, str]:
    """Return the expected next state and the role that transitions to it."""
    return (
        (AFTER_ASSISTANT, "assistant") if state == AFTER_USER else (AFTER_USER, "user")
    )


def _cheapest_paths(paths: Iterable[RepairPath]) -> list[RepairPath]:
    """Return the first minimum-cost path to each end state, preserving input order."""
    best: dict[int, RepairPath] = {}
    for path in paths:
        if path.end not in best or path.cost < best[path.end].cost:
            best.pop(path.end, None)
            best[path.end] = path
    return list(best.values())


def _batch_blocks(blocks: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for block in blocks:
        batch.append(block)
        size += len(block)
        if size >= _SYMBOLS_PER_GRAMMAR:
            yield batch
            batch, size = [], 0
    yield batch
