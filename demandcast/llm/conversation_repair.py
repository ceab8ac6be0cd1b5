"""Repair conversations at minimum cost so that user and assistant alternate after an optional system turn.

Turns are encoded as a symbol for their role and fault, sorted, and split into fixed-size blocks. A *segment* is the
part of a conversation within one block. Each task compresses its segments into one grammar and computes a transfer
matrix per rule, so a pattern shared by many conversations is solved once. Conversations that span blocks are combined
hierarchically from one small matrix per block, so no task holds more than a block regardless of conversation length.
The edits do not depend on block boundaries. Texts are shuffled once, for the join with their edits.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    bool_or,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from demandcast.llm import turn_automaton as automaton
from demandcast.llm.frames import materialize_lookup_table
from demandcast.llm.text import WHITE_SPACE, text_or_empty
from demandcast.llm.turn_automaton import (
    DELETE,
    END,
    FAULTS,
    INITIALS,
    INSERT,
    KEEP,
    REROLE,
    START,
    EditCosts,
    RepairPath,
)
from demandcast.operators.ordering import number_rows
from demandcast.operators.panel import union_panels
from demandcast.operators.partitioning import group_totals
from demandcast.sources.workspace import materialize

STANDARD_COSTS = EditCosts()
SENTENCE_ENDS = (".", "!", "?")

# Each turn has its own edit and at most two insertions, plus up to two more at the end of the conversation.
_STEPS_PER_TURN = 5
_REPORTS_AT_ONCE = 10_000
_MIN_PARTS_PER_CHAIN = 16

# Boundary conditions for a complete conversation.
_ALONE = {"entry": START, "end": START, "continues": False}

_MATRIX = pa.list_(pa.list_(pa.struct({"end": pa.int32(), "cost": pa.int64()})))
_CROSSINGS = pa.list_(pa.struct({"entry": pa.int32(), "end": pa.int32()}))
_EDITS = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "new_role": pa.string(),
            "cost": pa.int64(),
            "row": pa.int32(),
        }
    )
)
_DIGESTS = pa.schema(
    {"conv_id": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = STANDARD_COSTS, block_turns: int = 1024
) -> DataFrame:
    """Return the minimum-cost edits for rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    The output has one row per input row and one per insertion:

    - ``step`` orders the edits within a conversation; ``turn`` and ``found_role`` come from the input row.
    - ``fault`` is the first that applies: 'blank', 'duplicate' if an earlier turn has the same role and text, or
      'truncated' if the text lacks sentence-ending punctuation. Blank and duplicate turns are always deleted.
    - ``illegal`` flags an invalid transition from the previous input role. Roles are identified by their first letter.
    - ``edit`` is K(eep), R(erole), D(elete) or I(nsert), and ``cost`` is its cost. Ties between repairs are broken by
      the lexicographic order of their edit codes.
    - ``role`` and ``text`` are the repaired turn. Both are null for deletions, and the text is empty for insertions.

    Rows are ordered by ``turn`` (nulls first), then by role and text. A null role or text is treated as empty, null
    ids form one conversation, and a repeated row is a duplicate. Texts and conversations may have any length. Other
    columns are dropped, and empty input produces no edits.
    """
    rows = turns.select(
        col("conv_id").cast("long"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    content = concat_ws(
        ":", isnull("conv_id"), "conv_id", length("role"), "role", "text"
    )
    rows = rows.withColumn("digest", unhex(sha2(content, 256)))
    segments = materialize(_group_into_blocks(_diagnose_turns(rows), block_turns))
    edits = materialize(
        _compute_edits(_with_boundary_states(segments, costs, block_turns), costs)
    )

    # Duplicates are deleted, so the join key is unique on both sides however often a turn was repeated. A left join
    # lets Spark eliminate the join when the caller does not read the text.
    is_retained = col("edit").isin(KEEP, REROLE)
    retained = edits.where(is_retained).join(
        rows.select("digest", "text").dropDuplicates(["digest"]), "digest", "left"
    )
    inserts_and_deletes = edits.where(~is_retained).withColumn(
        "text", when(col("edit") == INSERT, "")
    )
    return retained.unionByName(inserts_and_deletes).drop("digest")


def repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``conv_id``, ``step``, ``role`` and ``text``."""
    return edits.where(col("edit") != DELETE).select("conv_id", "step", "role", "text")


def repair_report(edits: DataFrame) -> DataFrame:
    """Summarize each conversation: ``gaps`` in its turn numbers, fault counts, total ``cost`` and two digests.

    ``audit`` is the concatenated edit codes, and ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.
    Partial hashes cannot be merged, so one task streams a conversation's lines in order without buffering them.
    """
    span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1
    totals = edits.groupBy("conv_id").agg(
        coalesce(span - count_distinct("turn"), lit(0)).try_cast("long").alias("gaps"),
        *[
            count_if(col("fault") == fault).alias(fault)
            for fault in ("blank", "duplicate", "truncated")
        ],
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )
    line = concat(lit("\n"), "role", lit(":"), "text").cast("binary")
    lines = edits.select("conv_id", "step", "edit", line.alias("line"))
    sorted_lines = (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .drop("step")
    )
    digests = sorted_lines.mapInArrow(
        _compute_digests, from_arrow_schema(_DIGESTS)
    ).withColumnRenamed("conv_id", "digested")
    return totals.join(digests, col("conv_id").eqNullSafe(col("digested"))).drop(
        "digested"
    )


def _diagnose_turns(rows: DataFrame) -> DataFrame:
    """Add each turn's 1-based global row number (``place``) and its ``fault``, keeping text only to break sort ties."""
    annotated = rows.withColumns(
        {
            "slot": xxhash64("conv_id", "turn", "role"),
            "salt": spark_partition_id(),
            "last": right(rtrim("text", lit(WHITE_SPACE)), lit(1)),
        }
    )
    metadata = materialize(annotated.drop("text"))

    # Include the text in the sort only where it is needed as a tiebreaker.
    tied_keys = (
        metadata.groupBy("slot")
        .agg((count_distinct("digest") > 1).alias("contested"))
        .where("contested")
    )
    tied_keys = materialize_lookup_table(tied_keys, row_bytes=64)
    sortable = union_panels(
        metadata.join(tied_keys, "slot", "left_anti"),
        annotated.join(tied_keys, "slot", "left_semi"),
    )
    numbered = number_rows(
        sortable, ["conv_id", "turn", "role", "text", "salt"], "place"
    )

    occurrences = group_totals(
        numbered,
        ["digest"],
        F.min("place").alias("first_place"),
        count("*").alias("copies"),
    )
    fault = (
        when(col("last") == "", "blank")
        .when(col("place") > col("first_place"), "duplicate")
        .when(~col("last").isin(*SENTENCE_ENDS), "truncated")
    )
    return numbered.join(
        occurrences.where(col("copies") > 1), "digest", "left"
    ).withColumn("fault", fault)


def _group_into_blocks(diagnosed: DataFrame, block_turns: int) -> DataFrame:
    """Aggregate by conversation and block: the ``first`` row number, sorted ``rows`` and their ``symbols`` as bytes."""
    role_index = array_position(lit(list(INITIALS[1:])), left("role", lit(1)))
    fault_index = coalesce(array_position(lit(list(FAULTS[1:])), col("fault")), lit(0))
    row = struct(
        "place",
        char(len(FAULTS) * role_index + fault_index).alias("symbol"),
        "turn",
        "role",
        "fault",
        "digest",
    )
    segments = diagnosed.groupBy("conv_id", expr(f"place div {block_turns}")).agg(
        F.min("place").alias("first"), sort_array(collect_list(row)).alias("rows")
    )
    return segments.select(
        "conv_id",
        "first",
        "rows",
        array_join("rows.symbol", "").cast("binary").alias("symbols"),
    )


def _with_boundary_states(
    segments: DataFrame, costs: EditCosts, block_turns: int
) -> DataFrame:
    """Add each segment's entry and end states on the optimal repair path, and the preceding role."""

    @arrow_udf(from_arrow_type(_MATRIX))
    def compute_matrix(symbols: pa.Array) -> pa.Array:
        transfers = automaton.compute_transfers(symbols.to_pylist(), costs)
        cost_matrices = {
            segment: _strip_ropes(transfer) for segment, transfer in transfers
        }
        return pa.array(
            [cost_matrices[segment] for segment in symbols.to_pylist()], _MATRIX
        )

    # A segment that touches neither block boundary is a complete conversation.
    first = col("first")
    boundary_segments = segments.where(
        (first % block_turns == 0) | ((first + size("rows")) % block_turns == 0)
    )
    part = struct(
        "first",
        element_at("rows.role", -1).alias("last_role"),
        compute_matrix("symbols").alias("matrix"),
    )
    parts = boundary_segments.select(
        "conv_id", expr(f"first div {block_turns}").alias("block"), part.alias("part")
    )
    last_block = (segments.agg(F.max(first)).first()[0] or 0) // block_turns
    return _entered(
        segments,
        _resolve_boundary_states(
            parts, last_block, max(block_turns, _MIN_PARTS_PER_CHAIN), costs
        ),
    )


def _resolve_boundary_states(
    parts: DataFrame, last_block: int, fan_in: int, costs: EditCosts
) -> DataFrame:
    """Find each part's boundary states on the optimal repair path. A conversation has at most one part per ``block``.

    A conversation's parts in ``fan_in`` consecutive blocks form a *chain*. A chain that may have neighbours is reduced
    by matrix product to one part of the parent level, which is solved recursively for the chain's entry and end states.
    """

    @arrow_udf(from_arrow_type(_MATRIX))
    def multiply_chains(chains: pa.Array) -> pa.Array:
        return pa.array(
            [_strip_ropes(_multiply_transfers(chain)) for chain in chains], _MATRIX
        )

    @arrow_udf(from_arrow_type(_CROSSINGS))
    def resolve_chains(chains: pa.Array, boundaries: pa.Array) -> pa.Array:
        ((_, end_transfer),) = automaton.compute_transfers([bytes([END])], costs)
        states = [
            _best_boundary_states(chain, end_transfer, **bounds)
            for chain, bounds in zip(chains, boundaries.to_pylist())
        ]
        return pa.array(states, _CROSSINGS)

    chains = parts.groupBy("conv_id", expr(f"block div {fan_in}").alias("above")).agg(
        F.min("part.first").alias("first"),
        bool_or((col("block") % fan_in).isin(0, fan_in - 1)).alias("at_edge"),
        sort_array(collect_list("part")).alias("parts"),
    )
    if last_block < fan_in:
        chains = chains.withColumns(
            {
                name: lit(value)
                for name, value in {**_ALONE, "role_before": None}.items()
            }
        )
    else:
        chains, last_role = materialize(chains), element_at(
            "parts.last_role", -1
        ).alias("last_role")
        part = struct(
            "first", last_role, multiply_chains("parts.matrix").alias("matrix")
        )
        parent_parts = chains.where("at_edge").select(
            "conv_id", col("above").alias("block"), part.alias("part")
        )
        chains = _entered(
            chains,
            _resolve_boundary_states(parent_parts, last_block // fan_in, fan_in, costs),
        )

    def build_boundary_row(states: Column, index: Column) -> Column:
        return struct(
            get("parts", index)["first"].alias("first"),
            states["entry"].alias("entry"),
            states["end"].alias("end"),
            coalesce(get("parts", index - 1)["last_role"], "role_before").alias(
                "role_before"
            ),
            ((index + 1 < size("parts")) | col("continues")).alias("continues"),
        )

    boundary_states = resolve_chains("parts.matrix", struct(*_ALONE))
    return chains.select(inline(transform(boundary_states, build_boundary_row)))


def _entered(parts: DataFrame, crossings: DataFrame) -> DataFrame:
    return parts.join(
        materialize_lookup_table(crossings, row_bytes=128), "first", "left"
    ).fillna(_ALONE)


def _best_boundary_states(
    matrices: pa.ListScalar,
    end_transfer: automaton.Transfer,
    entry: int,
    end: int,
    continues: bool,
) -> list[tuple[int, int]]:
    """Return the entry and end state of each part in a chain."""
    if continues:
        return list(automaton.iter_leaves(_multiply_transfers(matrices), entry, end))
    return list(
        automaton.iter_leaves(
            automaton.join(_multiply_transfers(matrices), end_transfer), entry, START
        )
    )[:-1]


def _multiply_transfers(matrices: pa.ListScalar) -> automaton.Transfer:
    """Multiply the transfer matrices. The rope leaves of the product hold each matrix's entry and end states."""
    transfers = (
        [
            [RepairPath(**path, rope=(entry, path["end"])) for path in paths]
            for entry, paths in enumerate(matrix.as_py())
        ]
        for matrix in matrices
    )
    return reduce(automaton.join, transfers)


def _strip_ropes(transfer: automaton.Transfer) -> list[list[tuple[int, int]]]:
    return [[path[:2] for path in paths] for paths in transfer]


def _compute_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    @arrow_udf(from_arrow_type(_EDITS))
    def find_min_cost_edits(
        symbols: pa.Array, entries: pa.Array, ends: pa.Array
    ) -> pa.Array:
        requests = list(zip(symbols.to_pylist(), entries.to_pylist(), ends.to_pylist()))
        states_by_segment, scripts = defaultdict(set), {}
        for segment, *states in requests:
            states_by_segment[segment].add(tuple(states))
        for segment, transfer in automaton.compute_transfers(states_by_segment, costs):
            scripts |= {
                (segment, *states): _build_edit_script(transfer, *states)
                for states in states_by_segment[segment]
            }
        return pa.concat_arrays([scripts[request] for request in requests])

    input_symbols = when(col("continues"), col("symbols")).otherwise(
        concat("symbols", lit(bytes([END])))
    )
    end = when(col("continues"), col("end")).otherwise(START)

    def build_edit_row(edit: Column, index: Column) -> Column:
        row = get("rows", edit["row"])
        prev_role = coalesce(get("rows", edit["row"] - 1)["role"], "role_before")
        initials = concat(left(prev_role, lit(1)), left(row["role"], lit(1)))
        return struct(
            (_STEPS_PER_TURN * col("first") + index).alias("step"),
            row["turn"].alias("turn"),
            row["role"].alias("found_role"),
            row["fault"].alias("fault"),
            coalesce(~initials.isin(*automaton.LEGAL_PAIRS), lit(False)).alias(
                "illegal"
            ),
            edit["edit"].alias("edit"),
            edit["cost"].alias("cost"),
            when(edit["edit"] == KEEP, row["role"])
            .otherwise(edit["new_role"])
            .alias("role"),
            row["digest"].alias("digest"),
        )

    return segments.select(
        "conv_id",
        inline(
            transform(find_min_cost_edits(input_symbols, "entry", end), build_edit_row)
        ),
    )


def _build_edit_script(transfer: automaton.Transfer, entry: int, end: int) -> pa.Array:
    """Return a segment's edits, each with its row index in the segment, as a single-element list array."""
    script, row_index = [], 0
    for edits in automaton.iter_leaves(transfer, entry, end):
        script += [
            (*edit, None if edit.edit == INSERT else row_index) for edit in edits
        ]
        row_index += 1
    return pa.array([script], _EDITS)


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reports = []
    for conv_id, runs in groupby(
        (run for batch in batches for run in _split_by_conversation(batch)),
        key=lambda run: run[0],
    ):
        audit = bytearray()
        sha = hashlib.sha256()
        prefix_len = len("\n")
        for _, edit_codes, lines in runs:
            audit += edit_codes
            if lines:
                sha.update(lines[prefix_len:])
                prefix_len = 0
        reports.append(
            {
                "conv_id": conv_id,
                "audit": audit.decode(),
                "repaired_sha256": sha.hexdigest(),
            }
        )
        if len(reports) == _REPORTS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(reports, _DIGESTS)
            reports = []
    yield pa.RecordBatch.from_pylist(reports, _DIGESTS)


def _split_by_conversation(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int | None, memoryview, memoryview]]:
    """Yield each conversation's id in the batch, with its concatenated edit codes and lines as Arrow buffer views."""
    runs = pc.run_end_encode(batch["conv_id"])
    bounds = np.append(0, runs.run_ends)

    def slice_column(name: str) -> Iterator[memoryview]:
        values = batch[name].cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        byte_bounds = np.frombuffer(offsets, np.int64)[values.offset + bounds]
        content = memoryview(data or b"")
        return (content[start:stop] for start, stop in pairwise(byte_bounds.tolist()))

    return zip(runs.values.to_pylist(), slice_column("edit"), slice_column("line"))
