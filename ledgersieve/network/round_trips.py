"""Detect round trips: funds that return to their sender through other accounts.

The search is bidirectional. A partial path has a head, its latest outbound transfer, and a tail,
its earliest return transfer. It expands at whichever end has fewer candidate transfers, so a cycle
through a hub is closed from the low-degree side instead of enumerating all of the hub's payments.
Candidates are joined on account, amount band and time bucket.

Where accounts transfer to each other constantly, every starting transfer has thousands of
candidates within its week. Three optimizations keep that cheap. Within a lane (the transfers with
the same sender, receiver and amount), a path takes only the next transfer in time, found by an
as-of lookup. A dead-end transfer is considered only for closing a cycle. And trips as short as the
cycles in the account graph allow are resolved first, using progressively larger time windows,
before the remaining transfers get the full search.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.cleaning.books import ENTRY_COLUMNS
from ledgersieve.functions.literals import double, literal, named
from ledgersieve.functions.money import band, bands_between
from ledgersieve.functions.times import TICK, WindowFrame, time_bucket, to_ticks
from ledgersieve.operators.ordered import OrderedGroups
from ledgersieve.operators.partners import (
    filter_with_larger_match,
    filter_with_smaller_match,
)
from ledgersieve.operators.relational import extend, join_lookup, summarize, union
from ledgersieve.operators.staging import stage, stage_counted, stage_with_metrics

# A sender-receiver pair with at least this many transfers in the time window counts as busy.
_BUSY_PAIR = 32
# The window then shrinks by this factor until no pair has more than this many transfers in it.
_SHRINK_FACTOR = 10
# Expansion budget per transfer when searching for the shortest cycle through a busy pair.
_STEPS_PER_TRANSFER = 10

_EDGE_KEY = ("account_id", "receiver_account")
_ENDPOINTS_AFTER_STEP = named(
    head="if(forward, step, head)", tail="if(forward, tail, step)"
)


@dataclass(frozen=True)
class RoundTripFinder:
    """Finds cycles of transfers, each later than the last and ``min_ratio`` to 1 times as large."""

    min_ratio: Decimal = Decimal("0.9")
    within: timedelta = timedelta(days=7)
    max_hops: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.min_ratio <= 1 or self.max_hops < 2:
            raise ValueError(
                "min_ratio must be above 0 and at most 1, and max_hops at least 2"
            )

    def find(self, transfers: DataFrame) -> DataFrame:
        """Return transfers that start a round trip, with minimum ``hops`` and earliest return."""
        transfers = _with_degree_estimates(
            extend(stage(transfers), goes_on="true", goes_back="true")
        )
        windows = self._rising_deadlines(transfers)
        if not windows:
            return self._search(transfers, transfers)
        transfers = self._with_dead_ends(transfers)
        with_min_hops = join_lookup(
            transfers, self._fewest_hops(transfers), _EDGE_KEY
        ).fillna(2, ["fewest"])
        starts = stage(with_min_hops.where("goes_on"))
        results = []
        for hops in range(2, self.max_hops + 1):
            is_eligible = f"fewest IN ({hops - 1}, {hops})"
            for window in windows:
                if starts.where(is_eligible).isEmpty():
                    break
                finder = replace(self, within=window, max_hops=hops)
                results.append(
                    stage(
                        finder._search(
                            starts.where(is_eligible), transfers, in_lanes=True
                        )
                    )
                )
                starts = stage(starts.join(results[-1], "entry_id", "anti"))
        unresolved = starts.where(f"fewest < {self.max_hops - 1}")
        return union([*results, self._search(unresolved, transfers, in_lanes=True)])

    def _with_dead_ends(self, transfers: DataFrame) -> DataFrame:
        """Flag whether each transfer has a successor (``goes_on``) or predecessor (``goes_back``)."""
        incoming, outgoing = (
            transfers.selectExpr("entry_id", f"{endpoint} AS account", "ts", "amount")
            for endpoint in reversed(_EDGE_KEY)
        )
        after = WindowFrame.after(self.within)
        before = WindowFrame.before(self.within)
        ratio = self.min_ratio
        matches_by_flag = {
            "goes_on": filter_with_smaller_match(
                incoming, outgoing, ["account"], after, ratio
            ),
            "goes_back": filter_with_larger_match(
                outgoing, incoming, ["account"], before, ratio
            ),
        }
        for flag, matches in matches_by_flag.items():
            flagged = matches.selectExpr("entry_id", f"true AS {flag}")
            transfers = (
                transfers.drop(flag)
                .join(flagged, "entry_id", "left")
                .fillna(False, [flag])
            )
        return stage(transfers)

    def _fewest_hops(self, transfers: DataFrame) -> DataFrame:
        """Compute a lower bound on the length of any cycle through each busy pair."""
        pairs = _with_degree_estimates(
            summarize(transfers, _EDGE_KEY, size="count(1)", amount="0")
        )
        head = "named_struct('account', receiver_account, 'ways', ways_on)"
        tail = "named_struct('account', account_id, 'ways', ways_in)"
        both_directions = f"true, account_id, {head}, false, receiver_account, {tail}"
        steps = pairs.selectExpr(
            f"stack(2, {both_directions}) AS (forward, at_account, step)"
        )
        busy_pairs = pairs.where(f"size >= {_BUSY_PAIR}")
        paths = busy_pairs.selectExpr(*_EDGE_KEY, "size", *named(head=head, tail=tail))
        lower_bounds = [busy_pairs.selectExpr(*_EDGE_KEY, "2 AS fewest")]
        for hops in range(2, self.max_hops):
            costs = summarize(
                paths, [*_EDGE_KEY, "size"], cost="sum(least(head.ways, tail.ways))"
            )
            within_budget = costs.where(f"cost <= {_STEPS_PER_TRANSFER} * size").select(
                *_EDGE_KEY
            )
            frontier = _choose_expansion_end(
                join_lookup(paths, within_budget, _EDGE_KEY, "semi")
            )
            expanded = frontier.join(steps, ["forward", "at_account"]).selectExpr(
                *_EDGE_KEY, "size", *_ENDPOINTS_AFTER_STEP
            )
            paths = stage(expanded.distinct())
            closed = (
                paths.where("head.account = tail.account").select(*_EDGE_KEY).distinct()
            )
            lower_bounds.append(
                extend(
                    join_lookup(within_budget, closed, _EDGE_KEY, "anti"),
                    fewest=str(hops + 1),
                )
            )
            paths = join_lookup(paths, closed, _EDGE_KEY, "anti")
        return summarize(union(lower_bounds), _EDGE_KEY, fewest="max(fewest)")

    def _rising_deadlines(self, transfers: DataFrame) -> list[timedelta]:
        """Return increasing time windows for short trips, up to ``within``; empty if no busy pair."""

        def get_max_pair_count(window: timedelta) -> int:
            bucketed = extend(transfers, stretch=time_bucket("ts", window))
            pair_counts = bucketed.groupBy(
                "account_id", "receiver_account", "stretch"
            ).count()
            return pair_counts.selectExpr("coalesce(max(count), 0)").first()[0]

        if get_max_pair_count(self.within) < _BUSY_PAIR:
            return []
        windows = [self.within / _SHRINK_FACTOR, self.within]
        while (
            windows[0] > _SHRINK_FACTOR * TICK
            and get_max_pair_count(windows[0]) > _SHRINK_FACTOR
        ):
            windows.insert(0, windows[0] / _SHRINK_FACTOR)
        return windows

    def _search(
        self, starts: DataFrame, transfers: DataFrame, in_lanes: bool = False
    ) -> DataFrame:
        steps = self._steps(transfers, in_lanes)
        open_paths = self._starts(starts)
        meets_min_ratio = (
            f"coalesce(tail.amount >= {literal(self.min_ratio)} * head.amount, true)"
        )
        results = []
        for hops in range(2, self.max_hops + 1):
            expansions = self._moves(open_paths, steps, self.max_hops - hops + 1)
            if in_lanes:
                expansions = _next_transfer_on_edge(expansions, transfers)
            return_ts_expr = (
                "if(forward, back_at, coalesce(back_at, step.ts)) AS back_at"
            )
            paths, path_count = stage_counted(
                expansions.selectExpr(
                    *ENTRY_COLUMNS, *_ENDPOINTS_AFTER_STEP, return_ts_expr
                ).distinct()
            )
            closed = summarize(
                paths.where(f"head.account = tail.account AND {meets_min_ratio}"),
                ENTRY_COLUMNS,
                hops=str(hops),
                returned_at="min(coalesce(back_at, head.ts))",
            )
            results.append(closed)
            if not path_count:
                break
            open_paths = join_lookup(
                paths, closed.select("entry_id"), ["entry_id"], "anti"
            )
        return union(results)

    def _steps(self, transfers: DataFrame, in_lanes: bool) -> DataFrame:
        """Emit each transfer as a forward step from its sender and a backward one from its receiver.

        With ``in_lanes``, one forward step represents a lane's transfers up to its ``last_ts``.
        """
        backward_df = extend(
            transfers, stretch=time_bucket("ts", self.within), last_ts="ts"
        )
        lane_keys = [*_EDGE_KEY, "amount", "ways_on", "stretch"]
        lane_aggs = {
            "last_ts": "max(ts)",
            "ts": "min(ts)",
            "goes_on": "bool_or(goes_on)",
        }
        forward_df = (
            summarize(backward_df, lane_keys, **lane_aggs) if in_lanes else backward_df
        )

        def to_steps(
            df: DataFrame, endpoint: str, degree: str, **columns: str
        ) -> DataFrame:
            step = _endpoint_struct(endpoint, "ts", "amount", degree)
            amount_band = band("amount", self.min_ratio)
            return df.selectExpr(
                *named(**columns, step=step, band=amount_band), "stretch", "last_ts"
            )

        forward_exprs = {
            "forward": "true",
            "at_account": "account_id",
            "leads_on": "goes_on",
        }
        backward_exprs = {
            "forward": "false",
            "at_account": "receiver_account",
            "leads_on": "goes_back",
        }
        steps = to_steps(
            forward_df, "receiver_account", "ways_on", **forward_exprs
        ).union(to_steps(backward_df, "account_id", "ways_in", **backward_exprs))
        return stage(steps) if in_lanes else steps

    def _starts(self, transfers: DataFrame) -> DataFrame:
        """Start a path from each transfer. Until expanded, its tail is a deadline with no amount."""
        deadline = f"ts + {literal(self.within + TICK)}"
        path_exprs = named(
            head=_endpoint_struct("receiver_account", "ts", "amount", "ways_on"),
            tail=_endpoint_struct(
                "account_id", deadline, "CAST(NULL AS decimal(18,2))", "ways_in"
            ),
            back_at="CAST(NULL AS timestamp_ntz)",
        )
        return transfers.selectExpr(*ENTRY_COLUMNS, *path_exprs)

    def _moves(self, paths: DataFrame, steps: DataFrame, hops_left: int) -> DataFrame:
        """Join each path to every ``step`` that can extend it."""
        ratio = literal(self.min_ratio)
        # This bound is only for pruning, so it can be loose: every hop is checked exactly.
        min_reachable = (
            f"floor(head.amount * {double(0.999 * float(self.min_ratio) ** hops_left)})"
        )
        bounded_paths = extend(
            _choose_expansion_end(paths),
            low=f"greatest(if(forward, head.amount * {ratio}, {min_reachable}), tail.amount, 0.01)",
            high=f"if(forward, head.amount, least(head.amount, tail.amount / {ratio}))",
        ).where("low <= high")
        first_bucket = time_bucket("head.ts", self.within)
        last_bucket = time_bucket("tail.ts", self.within)
        probes = extend(
            bounded_paths, stretch=f"explode(sequence({first_bucket}, {last_bucket}))"
        )
        probes = extend(
            probes, band=f"explode({bands_between('low', 'high', self.min_ratio)})"
        )
        # A step that can only close a cycle is keyed by the hash of the account it reaches.
        closing_key = "xxhash64(if(forward, tail.account, head.account))"
        target_keys = (
            closing_key if hops_left == 1 else f"explode(array({closing_key}, 0L))"
        )
        probes = extend(probes, aim=target_keys)
        steps = extend(
            steps, aim=f"if(leads_on AND {hops_left} > 1, 0L, xxhash64(step.account))"
        )
        join_keys = ["forward", "at_account", "band", "stretch", "aim"]
        return probes.join(steps, join_keys).where(
            "last_ts > head.ts AND step.ts < tail.ts AND step.amount BETWEEN low AND high"
            f" AND (forward OR coalesce(step.amount * {ratio} <= tail.amount, true))"
        )


def _choose_expansion_end(paths: DataFrame) -> DataFrame:
    account_expr = "if(forward, head.account, tail.account)"
    return extend(paths, forward="head.ways <= tail.ways", at_account=account_expr)


def _next_transfer_on_edge(expansions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Advance steps at or before ``head.ts`` to their lane's next transfer with an as-of lookup."""
    expansions, metrics = stage_with_metrics(
        expansions, waiting="count_if(step.ts <= head.ts)"
    )
    if not metrics["waiting"]:
        return expansions
    probes = extend(
        expansions.where("step.ts <= head.ts"),
        lane="struct(at_account AS account_id, step.account AS receiver_account, step.amount)",
        moment="head.ts",
    )
    candidate_exprs = named(
        lane="struct(account_id, receiver_account, amount)", moment="ts", offer="ts"
    )
    lanes = OrderedGroups.of(
        union([probes, transfers.selectExpr(*candidate_exprs)]), ["lane"]
    )
    with_next_ts = lanes.running(
        [f"-{to_ticks('moment')}", "isnotnull(offer)"], next_ts=("min", "offer")
    ).rows
    advanced = with_next_ts.where("offer IS NULL AND next_ts < tail.ts").withColumn(
        "step", F.col("step").withField("ts", F.col("next_ts"))
    )
    return expansions.where("step.ts > head.ts").union(
        advanced.select(*expansions.columns)
    )


def _with_degree_estimates(transfers: DataFrame) -> DataFrame:
    """Add the receiver's approximate out-degree in lanes and the sender's in-degree in transfers.

    Rows where either degree is zero are dropped.
    """
    lane_count = "approx_count_distinct(xxhash64(receiver_account, amount))"
    out_degrees = summarize(transfers, ["account_id"], lanes=lane_count).toDF(
        "receiver_account", "ways_on"
    )
    in_degrees = (
        transfers.groupBy("receiver_account").count().toDF("account_id", "ways_in")
    )
    with_out_degree = join_lookup(transfers, out_degrees, ["receiver_account"], "inner")
    return stage(join_lookup(with_out_degree, in_degrees, ["account_id"], "inner"))


def _endpoint_struct(account: str, ts: str, amount: str, degree: str) -> str:
    return f"named_struct('account', {account}, 'ts', {ts}, 'amount', {amount}, 'ways', {degree})"
