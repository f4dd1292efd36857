"""Read spreadsheet exports into one typed DataFrame, keeping every row of every readable sheet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.sources.exports import ExportDataset
from ledgersieve.sources.layouts import Layout
from ledgersieve.sources.trees import ExportFiles


@dataclass(frozen=True)
class Workbooks:
    """The result of reading a set of workbooks.

    Attributes:
        rows: ``file_path``, ``sheet_row``, the layout's columns and ``bad_cells``, the number of
            cells set to null because they do not match their column's type. If the layout keeps
            extra columns, these come last, with one column per header and cell type.
        unreadable: ``file_path`` and ``reason`` for each file that cannot be read as a workbook.
    """

    rows: DataFrame
    unreadable: DataFrame


def list_workbook_files(spark: SparkSession, path: str) -> ExportFiles:
    """List all workbooks in a directory tree."""
    return ExportFiles.below(spark, path).where("format = 'workbook'")


def read_workbooks(export_files: ExportFiles, layout: Layout) -> Workbooks:
    """Read the first sheet of each file whose name contains ``.xls``, matching columns by header.

    Raises:
        FileNotFoundError: If there are no matching files.
    """
    dataset = ExportDataset(
        export_files.where("format = 'workbook'"), layout, needs_key=False
    )
    dataset.require_files()
    decoded_df = dataset.decoded
    unreadable_df = dataset.problems.where("reason = 'unreadable'")
    return Workbooks(
        decoded_df.selectExpr(
            "file_path", "int(file_row) AS sheet_row", *decoded_df.columns[2:]
        ),
        unreadable_df.selectExpr("file_path", "detail AS reason"),
    )
