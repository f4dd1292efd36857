"""A data-skipping index that finds files that may contain a substring or key without opening them.

Each table directory has a small summary table that stores, per file, an n-gram filter for the text
column and a min/max range and membership filter for each key. A search probes these on the
executors and returns the candidate files. The filters can give false positives but no false
negatives, so the caller must still apply its exact predicate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ledgersieve.functions.literals import literal, named
from ledgersieve.sources import files, summaries
from ledgersieve.sources.outputs import write_parquet
from ledgersieve.sources.summaries import PROBED_BYTES, TEXT_INDEX_NAME, SummaryProbe

# Maximum number of lookup rows sent to the executors. Larger lookups would prune few files anyway.
MAX_LEADS = 1_000_000
_SUMMARIES_FOLDER = "_index/summaries"


@dataclass(frozen=True)
class FileIndex:
    """Defines the keys and text column that a table is indexed on.

    Attributes:
        keys: Mapping of key name to an integer SQL expression over the table's columns.
        text: The column to index for substring search, if any.
    """

    keys: Mapping[str, str]
    text: str | None = None

    def build(self, stored: DataFrame, root: str, folder: str, depth: int) -> None:
        """Write file summaries for a folder under ``root``, given its scan and its files' depth."""
        relative_path = f"{literal(folder + '/')} || substring_index(_metadata.file_path, '/', -{depth})"
        columns = {
            "file": relative_path,
            TEXT_INDEX_NAME: f"binary({self.text or 'NULL'})",
        }
        columns |= {name: f"bigint({expr})" for name, expr in self.keys.items()}
        summaries_df = stored.selectExpr(*named(**columns)).mapInArrow(
            partial(summaries.summed_up, list(self.keys)),
            from_arrow_schema(summaries.schema(self.keys)),
        )
        write_parquet(summaries_df, f"{root}/{folder}/{_SUMMARIES_FOLDER}")

    def covers(self, spark: SparkSession, root: str, folder: str) -> bool:
        return files.is_file(spark, f"{root}/{folder}/{_SUMMARIES_FOLDER}/_SUCCESS")

    def narrow(
        self, leads: DataFrame, root: str, folders: Sequence[str]
    ) -> dict[str, list[str]]:
        """Return, per folder, the paths relative to ``root`` that may match a lookup value.

        Falls back to the whole folder if it is not indexed, a search string is empty, or there are
        more than ``MAX_LEADS`` lookup rows.

        Args:
            leads: Lookup values in a ``text`` column, columns named after keys, or both. Nulls
                match nothing.
            root: The table's root directory.
            folders: The folders to search.
        """
        spark = leads.sparkSession
        paths = {folder: [folder] for folder in folders}
        indexed_folders = [
            folder for folder in folders if self.covers(spark, root, folder)
        ]
        probe = self._probe(leads) if indexed_folders else None
        if probe is None or probe.fits_all:
            return paths
        summaries_df = spark.read.schema(
            from_arrow_schema(summaries.schema(self.keys))
        ).parquet(
            *(
                files.verbatim(f"{root}/{folder}/{_SUMMARIES_FOLDER}")
                for folder in indexed_folders
            )
        )
        matches_df = summaries_df.select(probe.columns).mapInArrow(
            probe.matching, "file string"
        )
        # As with any scan, the driver holds the list of files to read.
        candidates = sorted({row.file for row in matches_df.collect()})
        return paths | {
            folder: [f for f in candidates if f.startswith(f"{folder}/")]
            for folder in indexed_folders
        }

    def _probe(self, leads: DataFrame) -> SummaryProbe | None:
        text_expr = TEXT_INDEX_NAME if TEXT_INDEX_NAME in leads.columns else "NULL"
        keys = [key for key in self.keys if key in leads.columns]
        columns = f"substr(binary({text_expr}), 1, {PROBED_BYTES})", *map(
            "bigint({})".format, keys
        )
        lookup_table = (
            leads.selectExpr(*columns).dropna("all").limit(MAX_LEADS + 1).toArrow()
        )
        if len(lookup_table) > MAX_LEADS:
            return None
        search_terms, *key_arrays = (
            column.drop_null().unique() for column in lookup_table.columns
        )
        return SummaryProbe(
            search_terms.to_pylist(),
            {key: array.to_numpy() for key, array in zip(keys, key_arrays)},
        )
