"""Parsing of plain-text chat transcripts into canonical turns, using a line-level hidden Markov model.

Regexes alone cannot distinguish a speaker label from ``Note:`` in an answer, infer the role of ``Sam:``, or detect an
unlabelled turn. Each line therefore has a hidden state: its role, and whether it starts a labelled turn, starts an
unlabelled turn, or continues a turn. Each line emits a few features. The model is estimated from counts over labelled
transcripts, and Viterbi decoding recovers the turns.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat,
    explode,
    lit,
    regexp_replace,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from demandcast.functions.columns import ColumnOrName
from demandcast.operators.encoding import build_vocabulary

# Default roles. Any others are learned from the training transcripts.
ROLES = ("user", "assistant", "system", "tool")
MAX_ROLES = 32
# Speaker names are hashed into this many buckets, which bounds the model size without dropping any counts.
NAME_BUCKETS = 1 << 16

LABELLED, UNLABELLED, CONTINUING = KINDS = range(3)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS = pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))

# Supported formats for a one- or two-word speaker name at the start of a line.
_NAME = r"[^\W\d_][\w-]{0,23}(?: \w{1,16})?"
_MARKER = re.compile(
    rf"""(?:\[\d\d?:\d\d(?::\d\d)?\]\ )?
    (?: \#{{1,4}}\ (?P<heading>(?-x:{_NAME}))(?::|$)
      | \[(?P<bracket>(?-x:{_NAME}))\]:?
      | <\|?(?P<tag>(?-x:{_NAME}))\|?>:?
      | \*\*(?P<bold>(?-x:{_NAME}))(?::\*\*|\*\*:)
      | (?P<colon>(?-x:{_NAME})):
    )(?:\ |$)""",
    re.VERBOSE,
)
_LINE_END = re.compile(r"\r?\n")
_COUNTS = pa.schema({"event": pa.string(), "state": pa.int32(), "count": pa.int64()})
_PRIOR_COUNT = 0.5


class _SpeakerLabel(NamedTuple):
    style: str
    name: str

    @property
    def feature(self) -> str:
        return f"name={zlib.crc32(self.name.encode()) % NAME_BUCKETS}"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities over states ``len(KINDS) * role + kind``, plus the name features of known ``speakers``."""

    roles: Sequence[str]
    initial: np.ndarray
    transitions: np.ndarray
    emissions: dict[str, np.ndarray]
    speakers: frozenset[str]

    def evidence(self, lines: Sequence[str]) -> np.ndarray:
        """Return the emission log probability per line and state. Unseen features are ignored."""
        zeros = np.zeros_like(self.initial)
        labels = _detect_speaker_labels(lines)
        features = line_features(lines, labels)
        log_probs = np.array(
            [
                sum(self.emissions.get(name, zeros) for name in names)
                for names in features
            ]
        )
        log_probs[~self._may_name_a_speaker(labels), LABELLED :: len(KINDS)] = -np.inf
        return log_probs

    def parse(self, transcript: str | None) -> list[tuple[str, str]]:
        """Parse a transcript into (role, content) turns."""
        if not transcript or transcript.isspace():
            return []
        lines = _LINE_END.split(transcript.strip("\r\n"))
        return self.turns(
            lines, viterbi(self.initial, self.transitions, self.evidence(lines))
        )

    def turns(
        self, lines: Sequence[str], states: Sequence[int]
    ) -> list[tuple[str, str]]:
        """Group lines into turns according to their states."""
        turns = []
        for line, state in zip(lines, states):
            role, kind = divmod(state, len(KINDS))
            if kind != CONTINUING:
                turns.append((self.roles[role], []))
            turns[-1][1].append(
                line[_MARKER.match(line).end() :] if kind == LABELLED else line
            )
        return [(role, "\n".join(content).strip("\n")) for role, content in turns]

    def _may_name_a_speaker(self, labels: list[_SpeakerLabel | None]) -> np.ndarray:
        """Return a mask of plausible speaker labels.

        Colons also occur in prose, so a colon-style label qualifies only if it is a known speaker, if it repeats,
        or if the transcript has several distinct labels and none is known.
        """
        label_counts = Counter(filter(None, labels))
        known = {label for label in label_counts if label.feature in self.speakers}
        all_unknown = len(label_counts) > 1 and not known
        candidates = {
            label
            for label, n in label_counts.items()
            if label.style != "colon" or n > 1 or all_unknown
        } | known
        return np.array([label in candidates for label in labels])


def fit_transcript_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit a model on each row's ``transcript`` and ``openings`` (each turn's zero-based start ``line`` and ``role``).

    If an opening's optional ``has_label`` is false, any label-like prefix is treated as content. All rows and features
    are counted. More than ``MAX_ROLES`` roles raises an error. Turns with a null role, null transcripts and null
    openings are ignored. With no training rows, a label that names one of the ``roles`` maps to that role.
    """
    observed_roles = build_vocabulary(
        labelled_df.select(explode("openings.role").alias("role")), "role", MAX_ROLES
    )
    roles = tuple(dict.fromkeys([*roles, *observed_roles]))

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            events = Counter(
                event
                for row in batch.to_pylist()
                for event in _events(**row, roles=roles)
            )
            rows = [
                {"event": event, "state": state, "count": n}
                for (event, state), n in events.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, _COUNTS)

    events = labelled_df.select("transcript", "openings").mapInArrow(
        count_events, from_arrow_schema(_COUNTS)
    )
    totals = events.groupBy("event", "state").sum("count").collect()
    counts = {}
    for event, state, n in [
        *totals,
        *((*prior, _PRIOR_COUNT) for prior in _prior_events(roles)),
    ]:
        counts.setdefault(event, np.zeros(len(KINDS) * len(roles)))[state] += n
    return _estimate_model(counts, roles)


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each ``transcript`` into ``turns`` (``role`` and ``content``) and add their ChatML rendering as ``chat``.

    Speaker labels and empty lines around a turn are dropped; every other line belongs to exactly one turn. A null or
    blank transcript yields no turns and an empty chat. Ties between paths are broken by role order. All rows
    (including duplicates) and other columns are preserved; existing ``turns`` and ``chat`` columns are overwritten.
    Time and memory are linear in transcript length, and no shuffle is needed.
    """

    @arrow_udf(from_arrow_type(TURNS))
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([model.parse(text.as_py()) for text in texts], TURNS)

    return transcripts.withColumn("turns", parse("transcript")).withColumn(
        "chat", render_chat("turns")
    )


def render_chat(turns: ColumnOrName) -> Column:
    """Render turns as ChatML, escaping both control tokens in the content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(turn.content, r"<\|(im_start|im_end)\|>", "< |$1| >")
        return concat(
            lit(TURN_START), turn.role, lit("\n"), content, lit(TURN_END + "\n")
        )

    return array_join(transform(turns, render_turn), "")


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence. All inputs are log probabilities."""
    scores, backpointers = initial + emissions[0], []
    for emission in emissions[1:]:
        candidate_scores = scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0) + emission
    path = [int(scores.argmax())]
    for prev_states in reversed(backpointers):
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def line_features(
    lines: Sequence[str], labels: Sequence[_SpeakerLabel | None]
) -> Iterator[list[str]]:
    """Yield the observed features of each line."""
    primary_style = next(
        (label.style for label in labels if label and label.style != "colon"), "colon"
    )
    recent_labels = []
    for i, (line, label) in enumerate(zip(lines, labels)):
        length = len(line[_MARKER.match(line).end() :] if label else line.strip())
        follows = "nothing" if not i else "text" if lines[i - 1].strip() else "gap"
        features = [
            f"length={length.bit_length()}",
            f"follows={follows}",
            f"question={line.rstrip().endswith('?')}",
        ]
        if label:
            # Recency is informative: two speakers alternate regardless of their names, but headings in an answer do not.
            recency = recent_labels.index(label) if label in recent_labels else "never"
            style = "usual" if label.style == primary_style else "other"
            features += [f"marker={style},{recency}", label.feature]
            recent_labels = [label, *recent_labels[:2]]
        else:
            features.append("marker=none")
        yield features


def _detect_speaker_labels(lines: Sequence[str]) -> list[_SpeakerLabel | None]:
    """Return the candidate speaker label for each line, or None where there is no match."""
    return [
        match and _SpeakerLabel(match.lastgroup, match[match.lastgroup].lower())
        for match in map(_MARKER.match, lines)
    ]


def _events(
    transcript: str | None, openings: list[dict] | None, roles: Sequence[str]
) -> Iterator[tuple[str, int]]:
    """Yield an (event, state) pair for each emission and transition in a labelled transcript."""
    if transcript is None:
        return
    lines = _LINE_END.split(transcript)
    openings_by_line = {
        opening["line"]: opening for opening in openings or [] if opening
    }
    labels = _detect_speaker_labels(lines)
    states = []
    role = None
    for i, label in enumerate(labels):
        kind = CONTINUING
        if opening := openings_by_line.get(i):
            role = opening["role"]
            kind = LABELLED if label and opening.get("has_label", True) else UNLABELLED
        states.append(len(KINDS) * roles.index(role) + kind if role in roles else None)
    for (prev_state, state), features in zip(
        pairwise(["start", *states]), line_features(lines, labels)
    ):
        if state is not None:
            yield from ((event, state) for event in (*features, f"after={prev_state}"))


def _prior_events(roles: Sequence[str]) -> Iterator[tuple[str, int]]:
    """Yield events from synthetic two-turn transcripts for every ordered role pair, labelled with the role names."""
    for pair in product(roles, repeat=2):
        openings = [{"line": 2 * turn, "role": role} for turn, role in enumerate(pair)]
        yield from _events(
            "\n".join(f"{role}: text\ntext" for role in pair), openings, roles
        )


def _estimate_model(
    counts: dict[str, np.ndarray], roles: Sequence[str]
) -> TranscriptModel:
    states = np.arange(len(KINDS) * len(roles))
    state_roles, state_kinds = np.divmod(states, len(KINDS))

    def estimate_transitions(prev_state: int | str) -> np.ndarray:
        allowed = (state_kinds != CONTINUING) | (
            prev_state != "start" and state_roles == state_roles[prev_state]
        )
        smoothed = (counts.pop(f"after={prev_state}", 0) + _PRIOR_COUNT) * allowed
        return np.log(
            smoothed / smoothed.sum(), where=allowed, out=np.full(len(states), -np.inf)
        )

    initial = estimate_transitions("start")
    transitions = np.stack([estimate_transitions(state) for state in states.tolist()])

    totals = Counter()
    for event, state_counts in counts.items():
        totals[event.partition("=")[0]] += state_counts
    emissions = {}
    for event, state_counts in counts.items():
        total = totals[event.partition("=")[0]]
        # Smooth towards the feature's marginal frequency, so that rare features are not biased towards rare states.
        emissions[event] = np.log(
            (state_counts + _PRIOR_COUNT * state_counts.sum() / total.sum())
            / (total + _PRIOR_COUNT)
        )
    speakers = {
        event
        for event, n in counts.items()
        if event.startswith("name=") and n[state_kinds == LABELLED].any()
    }
    return TranscriptModel(
        tuple(roles), initial, transitions, emissions, frozenset(speakers)
    )
