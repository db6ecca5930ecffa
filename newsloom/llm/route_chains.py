"""Choose a route through each part of a long conversation, minimizing total cost and breaking ties in ASCII order.

A *link* is one part or a sequence of consecutive parts. Its ``routes`` are the minimum-cost routes between each pair
of states, sorted by audit string. No audit string of a link is a prefix of another, so two chains are ordered by the
first link in which they differ, and consecutive links can be merged into one. Links are therefore merged by tree
reduction, and the chosen routes are propagated back down the tree.
No task processes more than `FAN_IN` links at once, regardless of conversation length.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_schema

from newsloom.llm.corpus import stored
from newsloom.llm.edit_search import START, STATES, RouteSearch

FAN_IN = 1024

# The insertions required after a conversation's last turn, indexed by the state after that turn.
CLOSING_ROUTES = [RouteSearch(()).cheapest(state) for state in STATES]
CHOICE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("place", "part", "choice", "entry", "end", "cost"), pa.int64()
        ),
        "previous": pa.struct({"turn": pa.int64(), "role": pa.string()}),
        "is_last": pa.bool_(),
    }
)


class ChainStep(NamedTuple):
    """The route a chain takes through one link. ``choice`` is its index in that link's routes."""

    choice: int
    entry: int
    end: int
    cost: int


class ChainSearch:
    """Find minimum-cost chains through consecutive links to ``end_state``, or to the conversation's end if None."""

    def __init__(self, links: Sequence[bytes], end_state: int | None):
        self._links = [
            np.frombuffer(routes, np.int64).reshape(-1, 3).tolist() for routes in links
        ]
        terminal_costs = [
            (
                CLOSING_ROUTES[state].cost
                if end_state is None
                else 0 if state == end_state else inf
            )
            for state in STATES
        ]
        self._remaining = [*([inf] * len(STATES) for _ in links), terminal_costs]
        for routes, (exit_costs, entry_costs) in zip(
            reversed(self._links), pairwise(reversed(self._remaining))
        ):
            for entry, state, cost in routes:
                entry_costs[entry] = min(entry_costs[entry], cost + exit_costs[state])
        self.costs = self._remaining[0]

    def legs(self, state: int) -> Iterator[ChainStep]:
        """Yield the steps of the minimum-cost chain from ``state``, whose value in ``costs`` must be finite."""
        for routes, (entry_costs, exit_costs) in zip(
            self._links, pairwise(self._remaining)
        ):
            candidates = (
                ChainStep(choice, *route) for choice, route in enumerate(routes)
            )
            step = next(
                step
                for step in candidates
                if step.entry == state
                and step.cost + exit_costs[step.end] == entry_costs[state]
            )
            yield step
            state = step.end


def serialize_routes(routes: Iterable[tuple[int, int, int]]) -> bytes:
    """Serialize (entry state, end state, cost) tuples into a link's binary ``routes`` value."""
    return np.array(list(routes), np.int64).tobytes()


def merge_routes(links: Sequence[bytes]) -> bytes:
    """Merge consecutive links and return the serialized ``routes`` of the combined link."""
    routes = []
    for end in STATES:
        search = ChainSearch(links, end)
        routes += (
            (list(search.legs(entry)), entry, end, cost)
            for entry, cost in enumerate(search.costs)
            if cost < inf
        )
    return serialize_routes(route[1:] for route in sorted(routes))


def choose_routes(parts: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return a `CHOICE_SCHEMA` row for each materialized part.

    Each part needs a ``conv_id``, ``routes``, its ``last`` turn and a unique ``place`` that increases within a
    conversation. In the output, ``part`` is its zero-based index there and ``previous`` is the preceding turn.
    """
    if fan_in < 2:
        raise ValueError("merging links takes a fan_in of at least 2")
    return _choose_routes_recursively(
        parts.selectExpr("conv_id", "place", "1L AS parts", "routes", "last"),
        fan_in,
        fan_in,
    )


def _choose_routes_recursively(
    links: DataFrame, fan_in: int, bucket_width: int
) -> DataFrame:
    """Choose routes directly if no conversation exceeds ``fan_in`` links; otherwise merge by ``place`` bucket first."""

    @arrow_udf("binary")
    def merge_routes_udf(groups: pa.Array) -> pa.Array:
        return pa.array([merge_routes(group.as_py()) for group in groups], pa.binary())

    def propagate_choices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.to_struct_array():
                yield pa.RecordBatch.from_pylist(
                    list(_expand_member_choices(**group.as_py())), CHOICE_SCHEMA
                )

    members = expr(
        "sort_array(collect_list(struct(place, parts, routes, last))) AS members"
    )
    if links.groupBy("conv_id").count().where(f"count > {fan_in}").isEmpty():
        groups = links.groupBy("conv_id").agg(members).select("members")
    else:
        agg_exprs = (
            "min(place) AS place",
            "sum(parts) AS parts",
            "max_by(last, place) AS last",
        )
        merged = links.groupBy("conv_id", expr(f"place DIV {bucket_width} AS run")).agg(
            members, *map(expr, agg_exprs)
        )
        merged = stored(merged.withColumn("routes", merge_routes_udf("members.routes")))
        groups = merged.join(
            _choose_routes_recursively(
                merged.drop("members", "run"), fan_in, bucket_width * fan_in
            ).hint("merge"),
            "place",
        )
        groups = groups.select("members", "part", "entry", "end", "previous", "is_last")
    return groups.mapInArrow(propagate_choices, from_arrow_schema(CHOICE_SCHEMA))


def _expand_member_choices(
    members: list[dict],
    part: int = 0,
    entry: int = START,
    end: int | None = None,
    previous: dict | None = None,
    is_last: bool = True,
) -> Iterator[dict]:
    """Expand a group's route choice into one choice per member. By default, the group is a whole conversation."""
    for member, step in zip(
        members, ChainSearch([member["routes"] for member in members], end).legs(entry)
    ):
        position = {
            "part": part,
            "previous": previous,
            "is_last": is_last and member is members[-1],
        }
        yield {"place": member["place"], **step._asdict(), **position}
        part = part + member["parts"]
        previous = member["last"]
