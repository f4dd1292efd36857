"""Read an input's export files as one typed table, with a manifest and an error report.

Tasks open every file and record its header, record count and read status. The schema is merged
from these summaries, so it does not depend on file order. For Parquet files with compatible types,
this pass needs only the footer; Spark scans them in place, with pruning and pushdown. All other
files are decoded in the same pass, cast by Spark and staged. Spark's built-in CSV reader is not
suitable because it does not number records or detect other encodings, and it reads each file in a
single task if cells may contain line breaks.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType

from ledgersieve.functions.literals import literal, named, quoted
from ledgersieve.operators.concurrency import once, run_concurrently
from ledgersieve.operators.key_filter import bloom_anti_join
from ledgersieve.operators.relational import (
    collect_bounded,
    extend,
    join_lookup,
    summarize,
    union,
)
from ledgersieve.operators.staging import stage, stage_with_metrics
from ledgersieve.sources import cells, extras, files, splits
from ledgersieve.sources.decoding import FileDecoder
from ledgersieve.sources.layouts import InputError, Layout
from ledgersieve.sources.trees import ExportFiles

# The source file and row number of a record.
LINEAGE_COLUMNS = ("file_path", "file_row")

_MAX_EXTRA_COLUMNS = 2_000


class ExportDataset:
    """The contents of an input's export files. Bad files and records never fail the read.

    Args:
        export_files: The files to read.
        layout: The input's declared columns, the first of which is its key.
        needs_key: Whether files without the key column are treated as misplaced and yield no rows.
    """

    def __init__(
        self, export_files: ExportFiles, layout: Layout, needs_key: bool = True
    ):
        self.layout = layout
        self._spark = export_files.table.sparkSession
        self._staged, self._seen = stage_with_metrics(
            _decoded(export_files, layout, needs_key),
            lasting=True,
            _exports="count(_format)",
            _read="count_if(_summary.status = 'read')",
            _texts="count_if(_summary.status = 'read' AND _format != 'parquet')",
            _failed="count_if(_summary.status = 'unreadable' AND _summary.records > 0)",
            _split="count_if(_start > 0)",
            _decoded="count(file_row)",
            _scanned="count(_summary.scan)",
            _extras="count_if(size(_summary.kinds) > 0)",
            **{
                c: f"count_if(array_contains(_summary.columns, '{c}'))"
                for c in layout.types
            },
        )

    @property
    def is_all_parquet(self) -> bool:
        return not self._seen["_texts"]

    def require_files(self) -> None:
        """Raise ``FileNotFoundError`` if no file name matches a supported export format."""
        if not self._seen["_exports"]:
            raise FileNotFoundError(
                f"There is no export among the files of {self.layout.name}"
            )

    def require_columns(self) -> None:
        """Raise ``InputError`` if no file was read or a required column is missing from all files.

        In strict mode, a column may be missing from all files and is then filled with nulls.
        """
        if not (self.layout.style.strict and self._seen["_read"]):
            self.layout.require(
                column for column in self.layout.types if self._seen[column]
            )

    @property
    def manifest(self) -> DataFrame:
        """Each file's format and status and, if read, its record count and schema differences."""
        stats = {
            "record_count": "records",
            "missing_columns": f"array_join({self._missing}, ',')",
            "extra_columns": "array_join(extras, ',')",
        }
        stats_if_read = {
            name: f"if(status = 'read', {expr}, NULL)" for name, expr in stats.items()
        }
        return self._files.selectExpr(
            "file_path", "format", "status", *named(**stats_if_read)
        )

    @property
    def columns(self) -> DataFrame:
        """Each column in the successfully read files, with its data types and file count."""
        declared_types = ", ".join(
            f"'{column}', '{data_type}'"
            for column, data_type in self.layout.types.items()
        )
        type_entries = (
            "filter(kinds, kind -> substr(kind, instr(kind, ' ') + 1) = column_name)"
        )
        file_columns_df = self._files.where("status = 'read'").selectExpr(
            "kinds", "explode(concat(columns, extras)) AS column_name"
        )
        column_stats_df = summarize(
            extend(
                file_columns_df,
                types=f"transform({type_entries}, k -> substring_index(k, ' ', 1))",
            ),
            ["column_name"],
            found="array_join(sort_array(array_distinct(flatten(collect_set(types)))), ' ')",
            file_count="count(1)",
        )
        metadata_exprs = named(
            is_listed=f"map_contains_key(map({declared_types}), column_name)",
            data_types=f"coalesce(map({declared_types})[column_name], found)",
        )
        return column_stats_df.selectExpr("column_name", *metadata_exprs, "file_count")

    @property
    def problems(self) -> DataFrame:
        """Read errors, with ``LINEAGE_COLUMNS``, ``column_name``, ``reason`` and ``detail``.

        For a bad cell or record, ``detail`` holds its content so it can be corrected manually.
        """

        def select_problems(
            df: DataFrame, reason: str, detail: str, column: str = "NULL"
        ) -> DataFrame:
            problem_exprs = named(
                column_name=f"string({column})", reason=reason, detail=detail
            )
            return df.selectExpr(*LINEAGE_COLUMNS, *problem_exprs)

        files_df = extend(self._files, file_row="bigint(NULL)")
        records_df = self._records
        missing_columns_df = extend(
            files_df.where("status = 'read'"), name=f"explode({self._missing})"
        )
        bad_cells_df = records_df.selectExpr(*LINEAGE_COLUMNS, "inline(_misfits)")
        missing_key_df = records_df.where(f"_fault IS NULL AND NOT {self._has_key}")
        return union(
            [
                select_problems(files_df.where("status != 'read'"), "status", "detail"),
                select_problems(
                    missing_columns_df,
                    "'missing_column'",
                    "'The column is null in all records'",
                    "name",
                ),
                select_problems(
                    records_df.where("_fault IS NOT NULL"),
                    "'malformed_record'",
                    "_fault",
                ),
                select_problems(bad_cells_df, "'bad_cell'", "text", "name"),
                select_problems(
                    missing_key_df,
                    "'no_key'",
                    f"to_json(struct({', '.join(self.layout.types)}))",
                ),
            ]
        )

    @once
    def decoded(self) -> DataFrame:
        """The well-formed records produced by the decoder, each with a ``bad_cells`` count."""
        return self._records.where("_fault IS NULL").selectExpr(
            *LINEAGE_COLUMNS,
            *self.layout.types,
            *named(bad_cells="size(_misfits)", **self._extra_columns),
        )

    @once
    def rows(self) -> DataFrame:
        """All well-formed records, with lineage, declared and extra columns (sorted by header).

        Bad cells and missing columns are null. In strict mode, records without a key are dropped.
        """
        decoded_df = self.decoded.drop("bad_cells")
        if self.layout.style.strict:
            decoded_df = decoded_df.where(self._has_key)
        df = union([decoded_df, *self._scans()])
        return df.select(
            *LINEAGE_COLUMNS, *self.layout.types, *extras.sort_by_header(df.columns)
        )

    @once
    def first_copies(self) -> DataFrame:
        """The rows deduplicated by key, keeping the first full row in ``LINEAGE_COLUMNS`` order.

        Only the key and lineage columns are shuffled to find duplicates.
        """
        key = self.layout.key
        lineage = f"struct({', '.join(LINEAGE_COLUMNS)})"
        keys_df = self.rows.where(self._has_key).select(key, *LINEAGE_COLUMNS)
        key_stats_df = summarize(
            keys_df, [key], first=f"min({lineage})", copies="count(1)"
        )
        repeated_keys_df = join_lookup(
            keys_df, key_stats_df.where("copies > 1"), [key], "inner"
        )
        duplicates_df = stage(
            repeated_keys_df.where(f"{lineage} != first").select(*LINEAGE_COLUMNS),
            lasting=True,
        )
        return bloom_anti_join(self.rows, duplicates_df)

    @property
    def _missing(self) -> str:
        expected = ", ".join(map(literal, sorted(self.layout.exported)))
        return f"array_except(array({expected}), columns)"

    @property
    def _has_key(self) -> str:
        key = self.layout.key
        is_non_empty = f"{key} != ''" if self.layout.types[key] == "string" else "true"
        return f"({key} IS NOT NULL AND {is_non_empty})"

    @property
    def _parts(self) -> DataFrame:
        summaries_df = self._staged.where("file_row IS NULL")
        return summaries_df.selectExpr(
            "file_path", "_format AS format", "_start", "_summary.*"
        )

    @property
    def _files(self) -> DataFrame:
        """One summary per file. A file with multiple splits takes their worst status."""
        if not self._seen["_split"]:
            return self._parts
        max_aggs = {
            name: f"max({name})"
            for name in ("status", "columns", "extras", "kinds", "scan")
        }
        other_aggs = {"records": "sum(records)", "detail": "max_by(detail, status)"}
        return summarize(self._parts, ["file_path", "format"], **max_aggs, **other_aggs)

    @once
    def _records(self) -> DataFrame:
        """Decoded records of the successfully read files, numbered per file across splits."""
        records_df = self._staged.where(
            "file_row IS NOT NULL" if self._seen["_decoded"] else "false"
        )
        if self._seen["_failed"] or self._seen["_split"]:
            failed_files_df = self._files.where("status != 'read'").select("file_path")
            records_df = join_lookup(
                records_df, stage(failed_files_df, lasting=True), ["file_path"], "anti"
            )
        if self._seen["_split"]:
            running_total = "sum(rows) OVER (PARTITION BY file_path ORDER BY _start)"
            offsets_df = self._parts.selectExpr(
                "file_path", "_start", f"{running_total} - rows AS _offset"
            )
            records_df = join_lookup(
                records_df, stage(offsets_df, lasting=True), ["file_path", "_start"]
            )
            records_df = records_df.withColumn("file_row", F.expr("file_row + _offset"))
        return records_df

    @once
    def _extra_columns(self) -> dict[str, str]:
        if not self._seen["_extras"]:
            return {}
        keys_df = (
            self._files.where("status = 'read'").selectExpr("explode(kinds)").distinct()
        )
        columns = {}
        for (key,) in collect_bounded(
            keys_df, _MAX_EXTRA_COLUMNS, "The list of extra headers"
        ):
            data_type, _, header = key.partition(" ")
            if data_type != "void":
                cast_expr = cells.cast_cell(
                    f"_further[{literal(key)}]", data_type, self.layout.style
                )
                columns[extras.encode_column_name(header, data_type)] = cast_expr
        return {column: columns[column] for column in extras.sort_by_header(columns)}

    def _scans(self) -> list[DataFrame]:
        """Build one Parquet scan per scan key. As with any scan, the driver holds the file list."""
        if not self._seen["_scanned"]:
            return []
        paths_by_key = defaultdict(list)
        scannable_df = self._files.where("status = 'read' AND scan IS NOT NULL")
        for row in scannable_df.select("scan", "file_path").collect():
            paths_by_key[row.scan].append(row.file_path)
        scan_fns = (
            partial(self._scan, paths_by_key[key], *json.loads(key)[:3])
            for key in sorted(paths_by_key)
        )
        return run_concurrently(self._spark, scan_fns)

    def _scan(
        self,
        file_paths: list[str],
        root: str,
        base_path: str,
        partition_types: dict[str, str],
    ) -> DataFrame:
        paths = [files.verbatim(f"{root}/{path}") for path in sorted(file_paths)]
        schema = self._spark.read.parquet(paths[0]).schema
        for name, data_type in partition_types.items():
            schema.add(name, DataType.fromDDL(data_type))
        options = (
            {"basePath": f"{root}/{base_path}"}
            if partition_types
            else {"recursiveFileLookup": True}
        )
        df = self._spark.read.schema(schema).options(**options).parquet(*paths)

        decoded_path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
        normalized_path = f"regexp_replace({decoded_path}, r'\\A(\\w+):///', '$1:/')"
        lineage_exprs = named(
            file_path=f"substr({normalized_path}, {len(root) + 2})",
            file_row="_metadata.row_index + 1",
        )
        # Records without a key were already decoded so they can be reported as problems.
        return conform_to_layout(df, self.layout, *lineage_exprs).where(self._has_key)


def conform_to_layout(
    df: DataFrame, layout: Layout, *additional_exprs: str
) -> DataFrame:
    """Select and cast the layout's columns, plus any extras it keeps and ``additional_exprs``.

    Raises:
        InputError: If a column's type is incompatible with its declared type.
    """
    source_types = dict(df.dtypes)
    if (
        list(source_types.items()) == list(layout.types.items())
        and not additional_exprs
    ):
        return df
    headers = dict(zip(source_types, source_types))
    source_names, columns = layout.places(headers), {}
    for column, declared_type in layout.types.items():
        header = source_names.get(column)
        if header and not layout.accepts(column, source_types[header]):
            raise InputError(
                f"{layout.name}.{column} must be {declared_type} but is {source_types[header]}"
            )
        columns[column] = (F.col(quoted(header)) if header else F.lit(None)).cast(
            declared_type
        )
    for header in layout.extra_places(headers):
        # Serialize nested values to JSON: they are not always comparable and CSV cannot store them.
        if "<" in source_types[header] or source_types[header] == "variant":
            columns[extras.encode_column_name(header, "string")] = F.to_json(
                quoted(header)
            )
        elif source_types[header] != "void":
            columns[extras.encode_column_name(header, source_types[header])] = F.col(
                quoted(header)
            )
    aliased_columns = (expr.alias(name) for name, expr in columns.items())
    return df.select(*aliased_columns, *map(F.expr, additional_exprs))


def _decoded(export_files: ExportFiles, layout: Layout, needs_key: bool) -> DataFrame:
    """Decode the files and cast their columns, collecting failed casts in ``_misfits``."""
    decoder = FileDecoder(layout, needs_key)
    style = layout.style
    raw_df = splits.split_into_ranges(export_files, style).mapInArrow(
        decoder.decode, from_arrow_schema(decoder.schema)
    )
    cast_exprs = {
        c: cells.cast_cell(f"_cells.{c}", data_type, style)
        for c, data_type in layout.types.items()
    }
    cast_errors = ", ".join(
        f"if({c} IS NULL AND _cells.{c} != '', struct('{c}' AS name, _cells.{c} AS text), NULL)"
        for c in layout.types
    )
    return extend(
        raw_df, **cast_exprs, _misfits=f"array_compact(array({cast_errors}))"
    ).drop("_cells")
