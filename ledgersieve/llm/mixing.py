"""Mix sources to target weights using deterministic hash-based sampling.

Each document gets a sample key (the ``ticket`` column), which is a hash of its id. A source's
target is met by a number of full passes over it, plus one extra copy of each document whose key is
below a threshold. The threshold comes from a histogram of word counts by key, in which only the
boundary bucket is refined. Documents are never sorted or shuffled, however large the source. Mixes
for different budgets are nested: a smaller mix is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.operators.relational import collect_bounded, create_local_df, summarize
from ledgersieve.operators.staging import stage

Source = str | None
Weights = Mapping[Source, float]

# One quota per source and budget is broadcast, so exceeding this limit raises an error.
MAX_QUOTAS = 200_000

_WORD = r"[^\x20\x09-\x0D]+"
_SAMPLE_KEY_BITS = 60
_BUCKET_BITS = 12
_QUOTA_SCHEMA = (
    "source string, budget double, source_size long, target double, passes long, threshold long,"
    " missing double"
)


def round_robin_weights(*weights: float) -> Callable[[list[Source]], Weights]:
    """Return a function assigning weights round-robin to sources (code point order, null last)."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_passes: int
) -> dict[Source, Fraction]:
    """Allocate a total by weight, capping sources at ``max_passes`` and redistributing the rest."""
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            total * shares[source] / remaining_weight, max_passes * sizes[source]
        )
        total -= targets[source]
        remaining_weight -= shares[source]
    return targets


@dataclass
class _Quota:
    """Quota for one source and budget. ``missing`` counts words still needed past the threshold."""

    source: Source
    budget: float
    source_size: int
    target: float
    passes: int
    threshold: int
    missing: float


class SourceMixer:
    """Builds weighted mixes from a DataFrame with ``doc_id``, ``source`` and ``text`` columns.

    A document's size is its word count, split on ASCII whitespace, or 0 for null text. Documents
    are sampled whole, so a source misses its target by at most half a document: the boundary
    document is included if at least half of its words are still needed. A null source is treated
    like any other. Rows with the same id are all counted and are included or excluded together; a
    row with a null id is hashed by its text instead. Empty input produces empty mixes.

    Args:
        documents: The documents to mix. Their text is read once during construction.
        weights: The weight of each source, or a function that maps the sorted sources to their
            weights. Sources without a weight are excluded.
        budgets: The size of each mix, as a multiple of the total word count.
        max_passes: The maximum number of copies of a document. If the weighted sources cannot
            fill a budget, the mix is smaller than requested.
        seed: The hash seed, which determines which documents are sampled.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights | Callable[[list[Source]], Weights],
        budgets: Sequence[float] = (1.0,),
        max_passes: int = 3,
        seed: int = 0,
    ):
        if not budgets or min(budgets) < 0 or max_passes < 1:
            raise ValueError(
                "A mix needs budgets that are not negative, and at least one pass"
            )
        self._documents = documents
        self._budgets = list(budgets)
        self._seed = seed
        word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
        self._sized = stage(
            documents.select(
                "doc_id",
                F.col("source").cast("string"),
                word_count.cast("long").alias("size"),
                self._ticket(documents).alias("ticket"),
            )
        )
        totals_df = summarize(self._sized, ["source"], words="sum(size)")
        sizes = dict(
            collect_bounded(
                totals_df, MAX_QUOTAS // len(budgets), "The list of sources"
            )
        )
        if callable(weights):
            weights = weights(
                sorted(sizes, key=lambda source: (source is None, source))
            )
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("Weights must not be negative")

        self._quotas = {}
        for budget in map(float, budgets):
            total = Fraction(budget) * sum(sizes.values())
            for source, target in allocate_capped_targets(
                sizes, weights, total, max_passes
            ).items():
                passes, remainder = divmod(target, sizes[source] or 1)
                self._quotas[source, budget] = _Quota(
                    source,
                    budget,
                    sizes[source],
                    float(target),
                    passes,
                    0,
                    float(remainder),
                )
        for shift in reversed(range(0, _SAMPLE_KEY_BITS, _BUCKET_BITS)):
            self._refine(shift)

    def allotment(self, budget: float | None = None) -> DataFrame:
        """Return each document's allocation in the mix for a budget (the first by default).

        The columns are ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken``
        (the words the document contributes), ``source`` and the number of ``copies``.
        """
        sizes_df = self._sized
        joined_df, quotas_df, copies = self._with_copies(
            sizes_df, sizes_df["ticket"], budget
        )
        return joined_df.select(
            "doc_id",
            "size",
            quotas_df["source_size"],
            quotas_df["target"],
            (copies * sizes_df["size"]).alias("taken"),
            sizes_df["source"],
            copies.alias("copies"),
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        documents = self._documents
        joined_df, _, copies = self._with_copies(
            documents, self._ticket(documents), budget
        )
        return joined_df.select(
            F.inline(F.array_repeat(F.struct(documents["*"]), copies))
        )

    def _ticket(self, documents: DataFrame) -> Column:
        id_hash, text_hash = (
            F.xxhash64(F.lit(self._seed), documents[c]) for c in ("doc_id", "text")
        )
        row_hash = F.when(documents["doc_id"].isNull(), text_hash).otherwise(id_hash)
        return F.shiftrightunsigned(row_hash, 64 - _SAMPLE_KEY_BITS)

    def _refine(self, shift: int) -> None:
        """Narrow each unresolved threshold to its bucket of ``2 ** shift`` sample keys."""
        unresolved = [quota for quota in self._quotas.values() if quota.missing]
        if not unresolved:
            return
        joined_df, quotas_df = self._with_quotas(self._sized, unresolved)
        candidates_df = (
            joined_df.drop(quotas_df["source"])
            .withColumn(
                "bucket", F.shiftright(F.col("ticket") - F.col("threshold"), shift)
            )
            .where(F.col("bucket").between(0, (1 << _BUCKET_BITS) - 1))
        )
        histogram_df = summarize(
            candidates_df,
            ["source", "budget", "missing", "bucket"],
            words="sum(size)",
            indivisible="min(ticket) = max(ticket)",
        )
        running_total = F.sum("words").over(
            Window.partitionBy("source", "budget").orderBy("bucket")
        )
        boundaries_df = histogram_df.withColumn(
            "missing", F.col("missing") - (running_total - F.col("words"))
        ).where("0 < missing AND missing <= words")
        for boundary in collect_bounded(
            boundaries_df, len(unresolved), "The list of boundaries"
        ):
            quota = self._quotas[boundary.source, boundary.budget]
            include_boundary = (
                boundary.indivisible and 2 * boundary.missing >= boundary.words
            )
            quota.threshold += (boundary.bucket + include_boundary) << shift
            quota.missing = 0.0 if boundary.indivisible else boundary.missing

    def _with_copies(
        self, df: DataFrame, sample_key: Column, budget: float | None
    ) -> tuple[DataFrame, DataFrame, Column]:
        budget = self._budgets[0] if budget is None else budget
        if budget not in self._budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self._budgets} only"
            )
        budget_quotas = (
            quota for quota in self._quotas.values() if quota.budget == budget
        )
        joined_df, quotas_df = self._with_quotas(df, budget_quotas)
        copies = quotas_df["passes"] + (sample_key < quotas_df["threshold"]).cast("int")
        return joined_df, quotas_df, copies.cast("int")

    @staticmethod
    def _with_quotas(
        df: DataFrame, quotas: Iterable[_Quota]
    ) -> tuple[DataFrame, DataFrame]:
        quotas_df = create_local_df(
            df.sparkSession, map(astuple, quotas), _QUOTA_SCHEMA
        )
        join_condition = df["source"].cast("string").eqNullSafe(quotas_df["source"])
        return df.join(F.broadcast(quotas_df), join_condition), quotas_df
