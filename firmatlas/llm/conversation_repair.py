"""Detect defects in chat conversations and repair their structure with minimum-cost edits.

Spark sorts the turns, detects defects and applies the edits. Python receives only a one-digit code per turn and looks
up the edits in ``repair_tables``. Long conversations are split into parts that are repaired in parallel. Each part is
first summarized as a small transition table, and a tree aggregation of these tables gives each part its boundary
states, so the edits are identical to those from repairing the whole conversation at once.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from firmatlas.llm.frames import add_arrow_columns, as_string_column
from firmatlas.llm.repair_tables import (
    AT_END,
    ROLE_INITIALS,
    START,
    TRUNCATED,
    WORTHLESS,
    RepairTables,
    as_passage,
    compose_transitions,
    iter_boundary_states,
)
from firmatlas.llm.workspace import Workspace
from firmatlas.operators.joins import lookup
from firmatlas.operators.ranking import add_global_row_number
from firmatlas.sources.scratch import checkpoint_with_metrics

# Maximum number of turns, or of per-part transition tables, collected into a single row.
TURNS_PER_PART = 1_024

METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SORT_COLUMNS = ("turn", "role", "text")
_BOUNDARY_STATES_SCHEMA = "array<struct<state int, vector int>>"


def repair_conversations(
    turns_df: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

    Returns one row per ``conv_id`` and ``part``. ``is_whole`` is true for conversations of up to ``part_turns`` turns.
    For longer ones, sum the metrics across parts and concatenate the audits and turns in ``part`` order.

    * ``blank``, ``duplicate`` and ``truncated`` count turns by their first defect: only ASCII whitespace, the same
      role and text as an earlier turn, or no trailing '.', '!' or '?'.
    * ``gaps`` counts missing turn numbers. ``illegal`` counts adjacent turns whose role initials are not su, ua or au.
    * ``audit`` is the edit script: Keep, Rerole, Delete or Insert an empty turn. Blank and duplicate turns are always
      deleted, and keeping a truncated turn costs extra. Ties on minimum ``cost`` go to the alphabetically first script.
    * ``turns`` holds the repaired ``role`` and ``text`` with the original ``turn`` number (null for inserted turns).

    Turns are sorted by number, nulls first, with ties broken by role and text. A null text is blank, a null role is
    invalid, and a repeated row is a duplicate. Rows with a null ``conv_id`` form one conversation. Text length is
    unlimited. Empty input returns no rows.
    """
    if part_turns < 2:
        raise ValueError("a part has at least two turns")
    role, text = (
        F.coalesce(as_string_column(name), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("talk"), F.col("turn").cast("bigint"), role, text
    )
    turn_counts_df = keyed_df.groupBy("talk").count()
    long_ids_df, metrics = checkpoint_with_metrics(
        turn_counts_df.where(F.col("count") > part_turns), {"turns": F.sum("count")}
    )
    if not metrics["rows"]:
        return _apply_repairs(
            _repair_single_part_conversations(keyed_df), is_whole=True
        )
    single_part_df = _repair_single_part_conversations(
        lookup(keyed_df, long_ids_df, "talk", "anti")
    )
    multi_part_df = _parts(
        lookup(keyed_df, long_ids_df, "talk", "semi"), part_turns, metrics["turns"]
    )
    return _apply_repairs(single_part_df, is_whole=True).union(
        _apply_repairs(multi_part_df, is_whole=False)
    )


def build_repair_report(repaired_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its metrics, ``audit`` and transcript checksum (``repaired_sha256``).

    The transcript is one 'role:text' entry per turn, joined by newlines. Partial checksums cannot be merged, so the
    parts of a long conversation are streamed sequentially through a single task.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    transcripts_df = repaired_df.withColumn(
        "transcript", F.array_join(lines, "\n").cast("binary")
    )
    columns = ["conv_id", *METRIC_COLUMNS, "audit"]
    single_part_df = transcripts_df.where("is_whole").select(
        *columns, F.sha2("transcript", 256).alias("repaired_sha256")
    )
    schema = to_arrow_schema(single_part_df.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            metrics, audits, checksum, separator = (
                dict.fromkeys(METRIC_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for part in parts:
                metrics = {name: total + part[name] for name, total in metrics.items()}
                audits.append(part["audit"])
                if part["transcript"]:
                    checksum.update(separator + part["transcript"])
                    separator = b"\n"
            row = {
                "conv_id": conv_id,
                **metrics,
                "audit": "".join(audits),
                "repaired_sha256": checksum.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([row], schema)

    multi_part_df = (
        transcripts_df.where("NOT is_whole")
        .select(*columns, "part", "transcript")
        .repartition("conv_id")
    )
    return single_part_df.union(
        multi_part_df.sortWithinPartitions("conv_id", "part").mapInArrow(
            merge_parts, single_part_df.schema
        )
    )


def _group_turns_by_part(turns_df: DataFrame) -> DataFrame:
    """Collect the sorted ``rows`` of each ``talk`` and ``part`` and encode them as ``digits``.

    The input column ``seen`` flags turns already known to be duplicates.
    """
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    parts_df = turns_df.groupBy("talk", "part").agg(
        F.sort_array(
            F.collect_list(F.struct(*_SORT_COLUMNS, "seen", last_char.alias("last")))
        ).alias("rows")
    )

    def encode_turn(row: Column, index: Column) -> Column:
        is_duplicate = row["seen"] | (
            F.array_position("said", F.col("said")[index]) <= index
        )
        role_code = F.array_position(
            F.lit(list(ROLE_INITIALS)), F.left(row["role"], F.lit(1))
        )
        turn_code = role_code + F.when(
            row["last"].isin(*_SENTENCE_TERMINATORS), 0
        ).otherwise(TRUNCATED)
        return (
            F.when((row["last"] == "") | is_duplicate, WORTHLESS)
            .otherwise(turn_code)
            .cast("string")
        )

    dedup_keys = F.transform("rows", lambda row: F.array(row["text"], row["role"]))
    # Passing the array through explode makes Spark evaluate it once per part instead of once per turn.
    with_keys_df = parts_df.withColumn("said", F.explode(F.array(dedup_keys)))
    return with_keys_df.select(
        "talk",
        "part",
        "rows",
        F.array_join(F.transform("rows", encode_turn), "").alias("digits"),
    )


def _repair_single_part_conversations(turns_df: DataFrame) -> DataFrame:
    """Prepare each conversation for repair as a single part with default boundary states."""
    parts_df = _group_turns_by_part(
        turns_df.withColumns({"part": F.lit(0).cast("bigint"), "seen": F.lit(False)})
    )
    null_turn = F.lit(None).cast("struct<turn bigint, role string>")
    return parts_df.withColumns(
        {
            "state": F.lit(START),
            "vector": F.lit(AT_END),
            "before": null_turn,
            "closes": F.lit(True),
        }
    )


def _parts(turns_df: DataFrame, part_turns: int, total_turns: int) -> DataFrame:
    """Split long conversations into parts, attach each part's boundary context and materialize the result."""
    with Workspace(turns_df.sparkSession) as workspace:
        # The unique id breaks ties, so even identical rows can be spread across tasks.
        hashed_df = turns_df.withColumns(
            {
                "serial": F.monotonically_increasing_id(),
                "digest": F.unhex(F.sha2("text", 256)),
            }
        )
        numbered_df = add_global_row_number(
            workspace.table(hashed_df), ["talk", *_SORT_COLUMNS, "serial"], "place"
        )
        occurrences_df = numbered_df.groupBy("talk", "role", "digest").agg(
            F.min("place").alias("first"), F.count("*").alias("uses")
        )
        flagged_df = lookup(
            numbered_df,
            workspace.table(occurrences_df.where("uses > 1")),
            ["talk", "role", "digest"],
        ).withColumns(
            {
                "seen": F.expr("(place > first) IS TRUE"),
                "part": F.expr(f"place div {part_turns}"),
            }
        )
        parts_df = workspace.table(_group_turns_by_part(flagged_df))
        tables = RepairTables()

        def compute_transitions(digits: pa.Array) -> list:
            return [
                [
                    tables.passage(part_digits).tobytes()
                    for part_digits in digits.to_pylist()
                ]
            ]

        transitions_df = add_arrow_columns(
            parts_df.drop("rows"),
            [F.col("digits")],
            compute_transitions,
            "passage binary",
        )
        last_turn = F.struct(
            *(F.element_at(f"rows.{name}", -1).alias(name) for name in ("turn", "role"))
        )
        last_turns_df = parts_df.select("talk", "part", last_turn.alias("end"))
        context_df = (
            _compute_boundary_states(
                transitions_df, part_turns, total_turns // part_turns, workspace
            )
            .join(
                last_turns_df.selectExpr("talk", "part + 1 AS part", "end AS before"),
                ["talk", "part"],
                "left",
            )
            .join(
                last_turns_df.selectExpr("talk", "part - 1 AS part", "false AS closes"),
                ["talk", "part"],
                "left",
            )
        )
        return workspace.result(
            parts_df.join(
                workspace.table(context_df.fillna({"closes": True})), ["talk", "part"]
            )
        )


def _compute_boundary_states(
    transitions_df: DataFrame, fan_in: int, last_part: int, workspace: Workspace
) -> DataFrame:
    """Compute the ``state`` before and the ``vector`` after each part, recursing over groups of ``fan_in`` parts."""
    members = F.sort_array(F.collect_list(F.struct("part", "passage"))).alias("members")
    grouped_df = transitions_df.groupBy(
        "talk", F.expr(f"part div {fan_in}").alias("group")
    ).agg(members)
    groups_df = workspace.table(grouped_df.withColumnRenamed("group", "part"))
    member_transitions = F.col("members.passage")

    def compose_groups(groups: pa.Array) -> list:
        return [
            [
                compose_transitions([*map(as_passage, transitions)]).tobytes()
                for transitions in groups.to_pylist()
            ]
        ]

    def propagate_states(*columns: pa.Array) -> list:
        rows = zip(*(column.to_pylist() for column in columns))
        return [
            [
                list(
                    iter_boundary_states([*map(as_passage, transitions)], state, vector)
                )
                for transitions, state, vector in rows
            ]
        ]

    if last_part < fan_in:
        groups_df = groups_df.withColumns(
            {"state": F.lit(START), "vector": F.lit(AT_END)}
        )
    else:
        parent_states_df = _compute_boundary_states(
            add_arrow_columns(
                groups_df, [member_transitions], compose_groups, "passage binary"
            ),
            fan_in,
            last_part // fan_in,
            workspace,
        )
        groups_df = groups_df.join(parent_states_df, ["talk", "part"])
    states_df = add_arrow_columns(
        groups_df,
        [member_transitions, F.col("state"), F.col("vector")],
        propagate_states,
        f"around {_BOUNDARY_STATES_SCHEMA}",
    )
    return states_df.select("talk", F.inline(F.arrays_zip("members", "around"))).select(
        "talk", "members.part", "around.*"
    )


def _apply_repairs(parts_df: DataFrame, is_whole: bool) -> DataFrame:
    tables = RepairTables()

    def lookup_edits(*columns: pa.Array) -> zip:
        return zip(*map(tables.repair, *(column.to_pylist() for column in columns)))

    def build_repaired_turn(step: Column) -> Column:
        row = F.get("rows", step["number"])
        role = F.coalesce(step["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            row["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    def is_illegal_transition(role: Column, index: Column) -> Column:
        previous_role = F.coalesce(F.get("rows", index - 1)["role"], "before.role")
        return ~F.concat(F.left(previous_role, F.lit(1)), F.left(role, F.lit(1))).isin(
            *_VALID_ROLE_TRANSITIONS
        )

    inputs = [F.col(name) for name in ("digits", "state", "vector", "closes")]
    edits_df = add_arrow_columns(
        parts_df,
        inputs,
        lookup_edits,
        "cost bigint, audit string, steps array<struct<number int, role string>>",
    )
    turn_numbers = F.array_compact(F.array_append("rows.turn", F.col("before.turn")))
    expected_count = F.coalesce(
        F.array_max(turn_numbers) - F.array_min(turn_numbers) + 1, F.lit(0)
    )
    blank_count = F.size("rows") - F.size(F.array_remove("rows.last", ""))
    metrics = {
        "gaps": expected_count - F.size(F.array_distinct(turn_numbers)),
        "blank": blank_count,
        "duplicate": F.regexp_count("digits", F.lit(str(WORTHLESS))) - blank_count,
        "truncated": F.regexp_count("digits", F.lit(f"[{TRUNCATED}-{WORTHLESS - 1}]")),
        "illegal": F.size(F.filter("rows.role", is_illegal_transition)),
    }
    metric_cols = (
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    )
    turns = F.transform("steps", build_repaired_turn).alias("turns")
    return edits_df.select(
        "talk.conv_id",
        "part",
        F.lit(is_whole).alias("is_whole"),
        *metric_cols,
        "cost",
        "audit",
        turns,
    )
