"""Skew-tolerant window functions.

A window function sorts each group in a single task, and one collection account can hold a third of
a ledger. ``OrderedGroups`` therefore counts group sizes first. Groups that fit in a task use
regular windows. Oversized groups are range-partitioned into evenly sized slices, each starting with
a seed row that aggregates the preceding slices. Both paths give the same result and run in linear
time after sorting, regardless of how many rows fall in one frame or share a timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve import session
from ledgersieve.functions.literals import named, is_in
from ledgersieve.functions.times import (
    TICK,
    WindowFrame,
    time_bucket,
    floor_to_multiple,
    to_ticks,
)
from ledgersieve.operators.relational import extend, join_lookup, summarize, union
from ledgersieve.operators.staging import stage

BOOKING_ORDER = ("ts", "entry_id")

# Above this many oversized groups, slice every group instead of listing the oversized ones.
_MAX_LISTED_GROUPS = 1_000

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# An aggregate function name (``sum``, ``min`` or ``max``) and its input expression.
Aggregate = tuple[str, str]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key, with null treated as a regular key. Each window method adds columns."""

    keys: tuple[str, ...]
    fitting: DataFrame
    oversized: DataFrame | None = None
    slice_count: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        at_most: int | None = None,
        skew_candidates_df: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group the rows by key. ``at_most``, a known bound on group size, can avoid the count.

        If only some groups can be oversized, pass their rows as ``skew_candidates_df`` to count
        only those.
        """
        keys = tuple(keys)
        max_group_rows = session.limit(df.sparkSession, session.MAX_GROUP_ROWS)
        if at_most is not None and at_most <= max_group_rows:
            return cls(keys, df)

        key_hash = f"xxhash64({', '.join(keys)})"
        sizes_df = (
            (skew_candidates_df or df)
            .groupBy(F.expr(key_hash))
            .count()
            .where(f"count > {max_group_rows}")
        )
        oversized_counts = dict(sizes_df.limit(_MAX_LISTED_GROUPS + 1).collect())
        if not oversized_counts:
            return cls(keys, df)
        if len(oversized_counts) > _MAX_LISTED_GROUPS:
            is_oversized, row_count = "true", df.count()
        else:
            is_oversized = is_in(key_hash, oversized_counts)
            row_count = sum(oversized_counts.values())
        # Sliding sums expand each row into up to three events.
        slice_count = 3 * row_count // max_group_rows + 1
        return cls(
            keys, df.where(f"NOT {is_oversized}"), df.where(is_oversized), slice_count
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.fitting
            if self.oversized is None
            else self.fitting.unionByName(self.oversized)
        )

    def overall(self, **aggregates: str) -> OrderedGroups:
        """Add aggregates computed over each row's entire group."""
        window = f"OVER (PARTITION BY {', '.join(self.keys)})"
        return self._extended(
            {name: f"{aggregate} {window}" for name, aggregate in aggregates.items()},
            lambda df: join_lookup(
                df, summarize(df, self.keys, **aggregates), self.keys, nulls_match=True
            ),
        )

    def running(
        self, order_by: Sequence[str], **aggregates: Aggregate
    ) -> OrderedGroups:
        """Add cumulative aggregates through the current row, in ascending ``order_by`` order."""
        return self._extended(
            _build_window_exprs(
                aggregates,
                _over_clause(self.keys, order_by, _FRAME_THROUGH_CURRENT_ROW),
            ),
            lambda df: self._running_in_slices(df, order_by, aggregates),
        )

    def previous(self, order_by: Sequence[str], **exprs: str) -> OrderedGroups:
        """Add values from the previous row (``lag``), in ascending ``order_by`` order."""
        window = _over_clause(self.keys, order_by)
        return self._extended(
            {name: f"lag({expr}) {window}" for name, expr in exprs.items()},
            lambda df: self._previous_in_slices(df, order_by, exprs),
        )

    def sums(self, frame: WindowFrame, **exprs: str) -> OrderedGroups:
        """Add sliding sums over a booking-time frame around each entry; an empty frame gives 0."""
        # Subtract two cumulative sums, because Spark recomputes a sliding frame for every row.
        start_window = _over_clause(
            self.keys, ["_tick"], _range_frame_up_to(frame.first - 1)
        )
        if frame.stops_at_entry:
            end_window = _over_clause(
                self.keys, ["_tick", "entry_id"], _FRAME_THROUGH_CURRENT_ROW
            )
        else:
            end_window = _over_clause(
                self.keys, ["_tick"], _range_frame_up_to(frame.last)
            )
        return self._timed()._extended(
            {
                name: f"coalesce(sum({expr}) {end_window}, 0) - coalesce(sum({expr}) {start_window}, 0)"
                for name, expr in exprs.items()
            },
            lambda df: self._sums_in_slices(df, frame, exprs),
        )

    def _timed(self) -> OrderedGroups:
        """Add the booking time as a numeric ``_tick`` column so successive windows share a sort."""
        if "_tick" in self.fitting.columns:
            return self
        return self._extended(
            {"_tick": to_ticks("ts")}, lambda df: extend(df, _tick=to_ticks("ts"))
        )

    def _extended(
        self,
        window_exprs: Mapping[str, str],
        transform_oversized: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        oversized_df = (
            None if self.oversized is None else transform_oversized(self.oversized)
        )
        return replace(
            self, fitting=extend(self.fitting, **window_exprs), oversized=oversized_df
        )

    def _sliced(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Range-partition into numbered slices. Staging fixes the bounds for all later reads."""
        partitioned_df = df.repartitionByRange(
            self.slice_count, *map(F.expr, [*self.keys, *order_by])
        )
        return stage(extend(partitioned_df, _slice="spark_partition_id()"))

    def _seeded(
        self,
        sliced_df: DataFrame,
        seeds_df: DataFrame,
        order_by: Sequence[str],
        functions: Mapping[str, Aggregate],
        frame: str = "",
    ) -> DataFrame:
        """Apply window functions within each slice, with the slice's seed as its first row."""
        window = _over_clause([*self.keys, "_slice"], ["_is_row", *order_by], frame)
        window_exprs = _build_window_exprs(functions, window)
        columns = {
            name: window_exprs.get(name, name)
            for name in sliced_df.columns
            if name != "_slice"
        }
        combined_df = union(
            [extend(sliced_df, _is_row="true"), extend(seeds_df, _is_row="false")]
        )
        partitioned_df = combined_df.repartitionById(self.slice_count, "_slice")
        return (
            partitioned_df.selectExpr(*named(**columns), "_is_row")
            .where("_is_row")
            .drop("_is_row")
        )

    def _running_in_slices(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        aggregates: Mapping[str, Aggregate],
    ) -> DataFrame:
        exprs = {name: expr for name, (_, expr) in aggregates.items()}
        functions = {
            name: (function, name) for name, (function, _) in aggregates.items()
        }
        sliced_df = self._sliced(extend(df, **exprs), order_by)
        totals_df = summarize(
            sliced_df, [*self.keys, "_slice"], **_build_window_exprs(functions, "")
        )
        seed_exprs = _build_window_exprs(
            functions, _over_clause(self.keys, ["_slice"], _FRAME_BEFORE_CURRENT_ROW)
        )
        seeds_df = totals_df.selectExpr(*self.keys, "_slice", *named(**seed_exprs))
        return self._seeded(
            sliced_df, seeds_df, order_by, functions, _FRAME_THROUGH_CURRENT_ROW
        )

    def _previous_in_slices(
        self, df: DataFrame, order_by: Sequence[str], exprs: Mapping[str, str]
    ) -> DataFrame:
        lags = {name: ("lag", name) for name in exprs}
        sliced_df = self._sliced(extend(df, **exprs), order_by)
        last_value_exprs = {
            name: f"max_by({name}, struct({', '.join(order_by)}))" for name in exprs
        }
        seeds_df = summarize(
            sliced_df, [*self.keys, "_slice"], **last_value_exprs
        ).selectExpr(
            *self.keys,
            "_slice",
            *named(**_build_window_exprs(lags, _over_clause(self.keys, ["_slice"]))),
        )
        return self._seeded(sliced_df, seeds_df, order_by, lags)

    def _sums_in_slices(
        self, df: DataFrame, frame: WindowFrame, exprs: Mapping[str, str]
    ) -> DataFrame:
        """Sum with a sweep line: add each value as it enters the frame, subtract it on exit."""
        if frame.stops_at_entry:
            event_specs = [(0, 1, 1), (-frame.first, 2, -1)]
        else:
            event_specs = [(-frame.last, 0, 1), (0, 1, 0), (-frame.first, 2, -1)]
        event_structs = ", ".join(
            f"named_struct('_at', _tick + {offset}, '_phase', {phase}, '_sign', {sign})"
            for offset, phase, sign in event_specs
        )
        delta_sums = {
            name: ("sum", f"CASE _sign WHEN 1 THEN {expr} WHEN -1 THEN -({expr}) END")
            for name, expr in exprs.items()
        }
        running_df = self._running_in_slices(
            df.selectExpr("*", f"inline(array({event_structs}))"),
            ["_at", "_phase", "entry_id"],
            delta_sums,
        )
        sum_exprs = named(**{name: f"coalesce({name}, 0)" for name in exprs})
        return running_df.where("_phase = 1").selectExpr(*df.columns, *sum_exprs)


def prefilter_after_anchors(
    df: DataFrame, anchors_df: DataFrame, keys: Sequence[str], span: timedelta
) -> DataFrame:
    """Cheaply pre-filter to a superset of the rows within ``span`` after an anchor's ``ts``."""
    bucket = time_bucket("ts", max(span, TICK))
    buckets_df = anchors_df.selectExpr(
        *keys, f"explode(array({bucket}, {bucket} + 1)) AS _cell"
    ).distinct()
    return join_lookup(
        extend(df, _cell=bucket), buckets_df, [*keys, "_cell"], "semi"
    ).drop("_cell")


def add_frame_min_max(
    probes_df: DataFrame,
    values_df: DataFrame,
    keys: Sequence[str],
    frame: WindowFrame,
    at_most: int | None = None,
) -> DataFrame:
    """Add the ``lowest`` and ``highest`` value from ``values_df`` within each probe row's frame.

    Both inputs need the keys and ``ts``; ``values_df`` also needs ``value``. Probe rows with an
    empty frame are dropped. Time is split into buckets as wide as the frame, so each frame is a
    suffix of one bucket plus a prefix of the next. A backward and a forward running min/max over
    each bucket then cover every probe row without a range join.
    """
    tick = to_ticks("ts")

    def explode_scan_directions(start: str, end: str) -> str:
        structs = (
            f"named_struct('_way', {direction}, '_cell', {floor_to_multiple(position, frame.width)}, "
            f"'_at', {direction} * ({position}))"
            for direction, position in ((-1, start), (1, end))
        )
        return f"inline(array({', '.join(structs)}))"

    frame_bounds = explode_scan_directions(
        f"{tick} + {frame.first}", f"{tick} + {frame.last}"
    )
    events_df = union(
        [
            probes_df.selectExpr("*", "true AS _is_probe", frame_bounds),
            values_df.selectExpr(
                *keys,
                "value",
                "false AS _is_probe",
                explode_scan_directions(tick, tick),
            ),
        ]
    )
    running_min_max = OrderedGroups.of(
        events_df, [*keys, "_way", "_cell"], at_most
    ).running(["_at", "_is_probe"], lowest=("min", "value"), highest=("max", "value"))
    matched_df = running_min_max.rows.where("_is_probe AND lowest IS NOT NULL")
    return summarize(
        matched_df, probes_df.columns, lowest="min(lowest)", highest="max(highest)"
    )


def _over_clause(keys: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} {frame})"
    )


def _range_frame_up_to(offset: int) -> str:
    direction = "PRECEDING" if offset < 0 else "FOLLOWING"
    return f"RANGE BETWEEN UNBOUNDED PRECEDING AND {abs(offset)} {direction}"


def _build_window_exprs(
    aggregates: Mapping[str, Aggregate], window: str
) -> dict[str, str]:
    return {
        name: f"{function}({expr}) {window}"
        for name, (function, expr) in aggregates.items()
    }
