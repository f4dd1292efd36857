"""Split export files into byte ranges so that large files are decoded in parallel.

Each task reads the CSV records or Parquet row groups that start in its range. Workbooks are not
split, since a sheet has at most about a million rows. Neither are files whose content is stored in
a DataFrame column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersieve.operators.relational import extend, union
from ledgersieve.sources import quoting
from ledgersieve.sources.layouts import ExportStyle
from ledgersieve.sources.trees import ExportFiles

_BYTES_PER_TASK = 1 << 26
# Approximate cost of fetching a Parquet footer, in bytes that could be decoded in the same time.
_FOOTER_COST = 1 << 20


def split_into_ranges(export_files: ExportFiles, style: ExportStyle) -> DataFrame:
    """Return the files' byte ranges, evenly repartitioned as decoding far outweighs the shuffle.

    Each range covers ``[start, stop)``. If quoted fields may contain newlines, ``starts_quoted``
    and ``stops_quoted`` indicate whether a quoted field is open at those two offsets.
    """
    table = export_files.table
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    if not export_files.is_listing:
        return _whole(table, max(parallelism, table.rdd.getNumPartitions()))

    is_large = (
        f"coalesce(format IN ('csv', 'parquet') AND size > {_BYTES_PER_TASK}, false)"
    )
    footer_cost = f"least(size, {_FOOTER_COST} * (size div {_BYTES_PER_TASK} + 1))"
    cost = "size" if style.strict else f"if(format = 'parquet', {footer_cost}, size)"
    totals = (
        f"sum({cost}) FILTER (WHERE {is_large} = {flag})" for flag in ("false", "true")
    )
    small_file_tasks, large_file_tasks = table.selectExpr(
        *(f"ceil({total} / {_BYTES_PER_TASK})" for total in totals)
    ).first()
    unsplit_df = _whole(
        table.where(f"NOT {is_large}"), max(parallelism, small_file_tasks or 0)
    )
    if not large_file_tasks:
        return unsplit_df

    offsets = f"explode(sequence(0L, size - 1, {_BYTES_PER_TASK}))"
    splits_df = extend(
        extend(table.where(is_large), start=offsets), stop=f"start + {_BYTES_PER_TASK}"
    )
    # Use round-robin partitioning: hashing would give some tasks several splits and others none.
    num_partitions = max(parallelism, large_file_tasks)
    if style.line_breaks:
        csv_splits_df = _add_quote_state(
            splits_df.where("format = 'csv'").repartition(num_partitions)
        )
        splits_df = union([splits_df.where("format != 'csv'"), csv_splits_df])
    return union([unsplit_df, splits_df.repartition(num_partitions)])


def _whole(table: DataFrame, num_partitions: int) -> DataFrame:
    null_states = dict.fromkeys(["starts_quoted", "stops_quoted"], "boolean(NULL)")
    return extend(table, start="0L", stop="size", **null_states).repartition(
        num_partitions, "file_path"
    )


def _add_quote_state(splits_df: DataFrame) -> DataFrame:
    """Accumulate quote transitions across each file's splits (16,384 splits per terabyte)."""
    schema = f"{splits_df.schema.toDDL()}, closes boolean, flips bigint"
    window = "OVER (PARTITION BY file_path ORDER BY start)"
    flips_df = extend(
        splits_df.mapInArrow(quoting.with_effects, schema),
        flipped=f"sum(flips) {window}",
    )
    flips_before_reset = f"max(if(closes, flipped - flips, 0)) {window}"
    stop_states_df = extend(
        flips_df, stops_quoted=f"(flipped - {flips_before_reset}) % 2 = 1"
    )
    states_df = extend(
        stop_states_df, starts_quoted=f"lag(stops_quoted, 1, false) {window}"
    )
    return states_df.drop("closes", "flips", "flipped")
