"""Reference conversation repair using exhaustive search, or dynamic programming for long conversations."""

import re
from hashlib import sha256
from itertools import pairwise

# Matches valid prefixes of a role sequence, with each role encoded by its first letter.
VALID_ROLE_PREFIX_PATTERN = re.compile("s?(ua)*u?")
VALID_ROLE_SEQUENCE_PATTERN = re.compile("(s?(ua)+)?")


def find_turn_violations(rows: list[tuple]) -> list[str | None]:
    """Return the first violation for each ``(turn, role, text)`` row, or None if it is valid."""
    seen, violations = set(), []
    for _, role, text in rows:
        non_whitespace = re.findall("[^\x20\x09-\x0d]", text)
        if not non_whitespace or (role, text) in seen:
            violations.append("duplicate" if non_whitespace else "blank")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def find_min_cost_repair(
    rows: list[tuple], exhaustive: bool
) -> tuple[int, str, list[str]]:
    """Return the cost, audit string and repaired lines of the minimum-cost repair."""

    def prune_candidates(candidates: list[tuple]) -> list[tuple]:
        candidates = [
            candidate
            for candidate in candidates
            if VALID_ROLE_PREFIX_PATTERN.fullmatch(candidate[2])
        ]
        return (
            candidates
            if exhaustive
            else list({c[2][-1:]: c for c in sorted(candidates, reverse=True)}.values())
        )

    def append_turn(
        candidate: tuple, edit: str, cost: int, role: str, text: str
    ) -> tuple:
        return (
            candidate[0] + cost,
            candidate[1] + edit,
            candidate[2] + (role[:1] or "?"),
            [*candidate[3], f"{role}:{text}"],
        )

    def expand_with_insertions(candidates: list[tuple]) -> list[tuple]:
        single_insertions = [
            append_turn(c, "I", 5, role, "")
            for c in candidates
            for role in ("user", "assistant")
        ]
        return (
            candidates
            + single_insertions
            + [
                append_turn(c, "I", 5, role, "")
                for c in single_insertions
                for role in ("user", "assistant")
            ]
        )

    candidates = [(0, "", "", [])]
    for (_, role, text), violation in zip(rows, find_turn_violations(rows)):
        penalty, next_candidates = 5 * (violation == "truncated"), []
        for candidate in expand_with_insertions(candidates):
            next_candidates.append(
                (candidate[0] + 2, candidate[1] + "D", *candidate[2:])
            )
            if violation in (None, "truncated"):
                next_candidates.append(append_turn(candidate, "K", penalty, role, text))
                next_candidates += [
                    append_turn(candidate, "R", penalty + 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        candidates = prune_candidates(next_candidates)
    cost, audit, _, lines = min(
        c
        for c in expand_with_insertions(candidates)
        if VALID_ROLE_SEQUENCE_PATTERN.fullmatch(c[2])
    )
    return cost, audit, lines


def expected_repair_report(rows: list[tuple]) -> tuple:
    """Return the expected ``repair_report`` values for one conversation. Rows may be in any order."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    violations = find_turn_violations(rows)
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal_transitions = sum(
        row[1][:1] + next_row[1][:1] not in ("su", "ua", "au")
        for row, next_row in pairwise(rows)
    )
    cost, audit, lines = find_min_cost_repair(rows, exhaustive=len(rows) <= 3)
    violation_counts = [
        violations.count(violation) for violation in ("blank", "duplicate", "truncated")
    ]
    return (
        n_gaps,
        *violation_counts,
        n_illegal_transitions,
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )
