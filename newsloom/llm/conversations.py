"""Detection and repair of structural defects in conversations, using minimum-cost edits.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. A typical conversation is shuffled once
and searched in full by `newsloom.llm.edit_search`. A long one is range-partitioned and split into parts. Each part is
searched for every pair of entry and end states, and `newsloom.llm.route_chains` combines those routes into exactly
the edits that a single search over the full conversation would find.
"""

import hashlib
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.actions import materialize_with_size
from newsloom.llm.corpus import stored
from newsloom.llm.edit_search import (
    EXPECTED_ROLES,
    START,
    STATES,
    Route,
    RouteSearch,
    Step,
    next_state,
)
from newsloom.llm.route_chains import (
    CLOSING_ROUTES,
    FAN_IN,
    choose_routes,
    serialize_routes,
)
from newsloom.llm.texts import CHUNK_BYTES

MAX_PART_TURNS = 64
MAX_PART_BYTES = 4 << 20
DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
SORT_COLUMNS = ("conv_id", "turn", "role", "text")
ADJACENT_TURN_SCHEMA = "struct<turn: long, role: string>"
MAX_LONG = (1 << 63) - 1
REPAIR_SCHEMA = (
    f"part int, {', '.join(f'{name} long' for name in COUNT_COLUMNS)}, audit string, "
    "turns array<struct<role: string, text: string>>"
)


def repair_conversations(
    turns: DataFrame, max_part_turns: int = MAX_PART_TURNS, fan_in: int = FAN_IN
) -> DataFrame:
    """Return each conversation's repaired ``turns``, with its `COUNT_COLUMNS` and an ``audit`` of the edits.

    A conversation yields one ``whole`` row or, if it exceeds ``max_part_turns`` turns or `MAX_PART_BYTES`, rows indexed
    by ``part``; sum their counts and concatenate their audits and turns. A task combines at most ``fan_in`` parts at a
    time, which does not affect the result.

    Only a turn's first defect is counted: *blank* if it has only ASCII whitespace, *duplicate* if its role and text
    appeared earlier, and *truncated* if it does not end in '.', '!' or '?'. ``gaps`` counts missing turn numbers and
    ``illegal`` counts invalid role transitions between adjacent turns. Roles are identified by their first letter.

    Turns are ordered by number, nulls first, then by role and text. A null role or text is treated as empty, a repeated
    row is a duplicate, and all rows with a null id form one conversation. Other columns are ignored.
    """
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    is_long = expr(
        f"count(*) > {max_part_turns} OR sum(octet_length(text)) > {MAX_PART_BYTES} AS is_long"
    )
    long_ids = (
        rows.groupBy(col("conv_id").alias("long_id"))
        .agg(is_long)
        .where("is_long")
        .drop("is_long")
    )
    long_ids, size = materialize_with_size(long_ids)
    short_df, long_df = (
        rows.join(size.send(long_ids), expr("conv_id <=> long_id"), how)
        for how in ("anti", "semi")
    )
    repaired = _repair_whole_conversations(short_df).withColumn("whole", lit(True))
    if not size.rows:
        return repaired
    return repaired.union(
        _repair_split_conversations(long_df, max_part_turns, fan_in).withColumn(
            "whole", lit(False)
        )
    )


def build_repair_report(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Aggregate `repair_conversations` output per conversation into `COUNT_COLUMNS`, ``audit`` and ``repaired_sha256``.

    The digest covers the turns formatted as ``role:text`` lines. A ``conv_id`` in ``expected`` that has no turns gets
    zero counts, an empty audit and the digest of the empty string.
    """

    def merge_parts(parts: Iterable[dict]) -> Iterator[dict]:
        # The digest must be computed sequentially, so a long conversation's parts are streamed in order.
        for conv_id, group in groupby(parts, itemgetter("conv_id")):
            totals, audits, digest, separator = Counter(), [], hashlib.sha256(), b""
            for part in group:
                totals.update({name: part[name] for name in COUNT_COLUMNS})
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update(separator + part["lines"].encode())
                    separator = b"\n"
            counts = {name: min(totals[name], MAX_LONG) for name in COUNT_COLUMNS}
            yield {
                "conv_id": conv_id,
                **counts,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }

    lines_expr = r"array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\n') AS lines"
    parts = repaired.selectExpr(
        "conv_id", "whole", "part", *COUNT_COLUMNS, "audit", lines_expr
    )
    report = parts.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    sorted_parts = (
        parts.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    report = report.union(
        _map_partitions(
            sorted_parts, merge_parts, report.drop("conv_id").schema.toDDL()
        )
    )
    if expected is None:
        return report
    expected_ids = expected.selectExpr("conv_id AS expected_id").distinct()
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    report = report.join(expected_ids, expr("conv_id <=> expected_id"), "full").fillna(
        defaults
    )
    return report.withColumn("conv_id", coalesce("conv_id", "expected_id")).drop(
        "expected_id"
    )


def _repair_whole_conversations(rows: DataFrame) -> DataFrame:
    def repair_partition(sorted_rows: Iterable[dict]) -> Iterator[dict]:
        # Cache the search: many conversations share the same sequence of roles and defects.
        find_cheapest_route = lru_cache(1 << 12)(
            lambda steps: RouteSearch(steps).cheapest()
        )
        for conv_id, group in groupby(sorted_rows, itemgetter("conv_id")):
            turns, first_seen = list(group), {}
            for turn in turns:
                turn["repeated"] = (
                    first_seen.setdefault((turn["role"], turn["text"]), turn)
                    is not turn
                )
            steps = tuple(map(_turn_to_step, turns))
            yield {
                "conv_id": conv_id,
                "part": 0,
                **_apply_route(turns, steps, find_cheapest_route(steps), START, None),
            }

    return _map_partitions(
        rows.repartition("conv_id").sortWithinPartitions(*SORT_COLUMNS),
        repair_partition,
        REPAIR_SCHEMA,
    )


def _repair_split_conversations(
    rows: DataFrame, max_part_turns: int, fan_in: int
) -> DataFrame:
    def repair_partition(parts: Iterable[dict]) -> Iterator[dict]:
        for part in parts:
            turns = part["turns"]
            closing_route = (
                CLOSING_ROUTES[part["end"]] if part["is_last"] else Route("", 0)
            )
            route = Route(
                part["audits"][part["choice"]] + closing_route.audit,
                part["cost"] + closing_route.cost,
            )
            repaired = _apply_route(
                turns,
                list(map(_turn_to_step, turns)),
                route,
                part["entry"],
                part["previous"],
            )
            yield {"conv_id": part["conv_id"], "part": part["part"], **repaired}

    parts = _search_part_routes(_flag_duplicate_turns(rows), max_part_turns)
    parts = stored(parts.withColumn("place", monotonically_increasing_id()))
    routed_parts = parts.drop("routes", "last").join(
        choose_routes(parts, fan_in).hint("merge"), "place"
    )
    return _map_partitions(routed_parts, repair_partition, REPAIR_SCHEMA)


def _flag_duplicate_turns(rows: DataFrame) -> DataFrame:
    """Add a unique ``serial`` id, and flag rows as ``repeated`` if their role and text occur earlier in the conversation."""
    rows = stored(rows.withColumn("serial", monotonically_increasing_id()))
    first_seen = rows.groupBy("conv_id", "role", sha2("text", 256)).agg(
        expr("min(struct(turn, serial)) AS first")
    )
    first_seen = first_seen.selectExpr("first.serial", "false AS repeated")
    return rows.join(first_seen, "serial", "left").fillna({"repeated": True})


def _search_part_routes(rows: DataFrame, max_part_turns: int) -> DataFrame:
    """Split sorted ``turns`` into parts, each with the minimum-cost ``routes`` and ``audits`` for all state pairs."""

    def search_partition(sorted_rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(sorted_rows, itemgetter("conv_id")):
            for turns in _batch_rows(
                group, max_part_turns, MAX_PART_BYTES, lambda turn: len(turn["text"])
            ):
                steps = list(map(_turn_to_step, turns))
                searches = [RouteSearch(steps, end) for end in STATES]
                candidates = (
                    (searches[end].cheapest(entry), entry, end)
                    for entry in STATES
                    for end in STATES
                )
                routes = sorted(candidate for candidate in candidates if candidate[0])
                yield {
                    "conv_id": conv_id,
                    "turns": turns,
                    "audits": [route.audit for route, _, _ in routes],
                    "routes": serialize_routes(
                        (entry, end, route.cost) for route, entry, end in routes
                    ),
                    "last": {"turn": turns[-1]["turn"], "role": turns[-1]["role"][:1]},
                }

    # The serial id is a tiebreaker that lets range partitioning split runs of identical rows.
    sorted_df = (
        rows.repartitionByRange(*SORT_COLUMNS, "serial")
        .sortWithinPartitions(*SORT_COLUMNS, "serial")
        .drop("serial")
    )
    turns_ddl = (
        "array<struct<turn: long, role: string, text: string, repeated: boolean>>"
    )
    return _map_partitions(
        sorted_df,
        search_partition,
        f"turns {turns_ddl}, audits array<string>, routes binary, last {ADJACENT_TURN_SCHEMA}",
    )


def _turn_to_step(turn: dict) -> Step:
    last_char = turn["text"].rstrip(string.whitespace)[-1:]
    defect = (
        "blank"
        if not last_char
        else (
            "duplicate"
            if turn["repeated"]
            else None if last_char in ".!?" else "truncated"
        )
    )
    return Step(turn["role"][:1], defect)


def _apply_route(
    turns: list[dict],
    steps: Iterable[Step],
    route: Route,
    state: int,
    previous_turn: dict | None,
) -> dict:
    """Apply a route's edits, starting from ``state``, to the turns after ``previous_turn`` and count their defects."""
    edited_turns, remaining_turns = [], iter(turns)
    for edit in route.audit:
        turn = {"text": ""} if edit == "I" else next(remaining_turns)
        if edit != "D":
            edited_turns.append(
                {
                    "role": turn["role"] if edit == "K" else EXPECTED_ROLES[state],
                    "text": turn["text"],
                }
            )
            state = next_state(state, edited_turns[-1]["role"][0])
    adjacent_pairs = list(pairwise([previous_turn, *turns] if previous_turn else turns))
    defects = [step.fault for step in steps]
    gaps = sum(
        max(b["turn"] - a["turn"] - 1, 0)
        for a, b in adjacent_pairs
        if a["turn"] is not None
    )
    return {
        "gaps": min(gaps, MAX_LONG),
        **{defect: defects.count(defect) for defect in DEFECT_TYPES},
        "illegal": sum(
            a["role"][:1] + b["role"][:1] not in VALID_ROLE_TRANSITIONS
            for a, b in adjacent_pairs
        ),
        **route._asdict(),
        "turns": edited_turns,
    }


def _batch_rows(
    rows: Iterable[dict], max_rows: int, max_size: int, size_fn: Callable[[dict], int]
) -> Iterator[list]:
    batch, batch_size = [], 0
    for row in rows:
        batch.append(row)
        batch_size += size_fn(row)
        if len(batch) == max_rows or batch_size >= max_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterable[dict]], Iterable[dict]], columns_ddl: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields rows with ``conv_id`` and the columns in ``columns_ddl``."""
    schema = StructType.fromDDL(
        f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {columns_ddl}"
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def text_size(row: dict) -> int:
        return sum(len(turn["text"]) for turn in row.get("turns", ()))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        results = func(row for chunk in chunks for row in chunk.to_pylist())
        for output_rows in _batch_rows(results, 4096, CHUNK_BYTES, text_size):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return rows.mapInArrow(process_partition, schema)
