"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are split into few enough segments that any near-duplicate pair has a segment that
differs in at most one bit. Each distinct segment value is indexed once per bit, with that bit
masked as a wildcard. An equi-join on these variants finds values that differ in one bit, and the
fingerprints in the same or neighbouring buckets are then compared in full.

Exact duplicates share a fingerprint and count once, and each variant belongs to at most two values,
so there are no hot join keys. Fingerprints in an oversized bucket are never compared pairwise: see
``_build_midpoint_edges``.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.tasks import encode_utf8, with_arrow_columns
from ledgersieve.operators.graphs import connected_components
from ledgersieve.operators.key_filter import bloom_semi_join, bloom_anti_join
from ledgersieve.operators.relational import join_lookup, summarize
from ledgersieve.operators.staging import stage, stage_with_metrics

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_KEY = ["segment", "value"]


def with_fingerprint(
    documents: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are weighted by frequency.
    A text shorter than ``shingle_words`` forms one shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    compute = partial(_compute_fingerprints, shingle_words)
    return with_arrow_columns(documents, "fingerprint long", compute, encode_utf8(text))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, where edges connect
    fingerprints at most ``max_distance`` bits apart. Blank texts match like any others, and
    duplicate rows are preserved. A row with a null id can connect other documents but never
    supplies the component id. Only ``doc_id`` and ``text`` are read.
    """
    fingerprinted = stage(
        with_fingerprint(documents.select("doc_id", "text"), shingle_words).drop("text")
    )
    fingerprints = stage(
        summarize(fingerprinted, ["fingerprint"], first_id="min(doc_id)")
    )
    components = connected_components(
        links(fingerprints.select("fingerprint"), max_distance)
    )
    labeled = join_lookup(
        fingerprints,
        components.selectExpr("node AS fingerprint", "leader"),
        ["fingerprint"],
    )
    connected = labeled.where("leader IS NOT NULL")
    component_ids = summarize(connected, ["leader"], component_id="min(first_id)")
    assigned = join_lookup(connected, component_ids, ["leader"]).select(
        "fingerprint", "component_id"
    )
    singletons = labeled.where("leader IS NULL").select("fingerprint", "first_id")
    return join_lookup(fingerprinted, assigned.union(singletons), ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id are treated as copies and deduplicated. Rows with a null id are all kept.
    The ids to drop or deduplicate are computed separately from the texts, and only rows that may
    match one of them are shuffled.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    id_stats = summarize(
        groups, ["doc_id"], stays="bool_or(doc_id = component_id)", copies="count(1)"
    )
    affected, metrics = stage_with_metrics(
        id_stats.where("NOT stays OR copies > 1"), repeats="count_if(stays)"
    )
    unaffected = bloom_anti_join(documents, affected.select("doc_id"))
    if not metrics["repeats"]:
        return unaffected
    duplicates = bloom_semi_join(documents, affected.where("stays").select("doc_id"))
    return unaffected.union(duplicates.dropDuplicates(["doc_id"]))


def links(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 32
) -> DataFrame:
    """Return enough near-duplicate edges ``(a, b)`` to connect every pair within ``max_distance``.

    Args:
        fingerprints: Distinct ``fingerprint`` values.
        max_distance: Maximum Hamming distance, from 0 to 4.
        max_bucket_size: A bucket (segment value) with more fingerprints than this is oversized.
            This bounds the comparisons per fingerprint and does not affect connectivity.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("The distance must be from 0 to 4 bits")
    num_segments = max_distance // 2 + 1
    spans = list(pairwise(64 * i // num_segments for i in range(num_segments + 1)))
    segment_exprs = (
        f"fingerprint & {_long_literal((1 << high) - (1 << low))}"
        for low, high in spans
    )
    segments = fingerprints.selectExpr(
        "*", f"posexplode(array({', '.join(segment_exprs)})) AS (segment, value)"
    )
    oversized = summarize(
        segments, _BUCKET_KEY, crowded=f"count(1) > {max_bucket_size}"
    ).where("crowded")
    segments = join_lookup(segments, stage(oversized), _BUCKET_KEY)
    # Oversized buckets get an empty member list.
    members_expr = "collect_list(if(crowded, NULL, fingerprint))"
    buckets = stage(summarize(segments, _BUCKET_KEY, members=members_expr))

    neighbours = _find_one_bit_neighbours(buckets, spans)
    for value_col, members_col in (("zero", "ours"), ("one", "theirs")):
        # Force a sort-merge join: if broadcast, the buckets would take many times their stored size.
        bucket_members = buckets.toDF("segment", value_col, members_col).hint("merge")
        neighbours = join_lookup(neighbours, bucket_members, ["segment", value_col])
    neighbours = stage(neighbours.select("ours", "theirs"))
    same_bucket = buckets.where("size(members) > 1").select("members", "members")
    matches_expr = f"filter(theirs, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance})"
    verified_edges = (
        neighbours.union(same_bucket)
        .selectExpr("explode(ours) AS a", "theirs")
        .selectExpr("a", f"explode({matches_expr}) AS b")
    )

    oversized_neighbours = neighbours.where("size(ours) = 0 OR size(theirs) = 0")
    oversized_members = segments.where("crowded").select("fingerprint")
    dense = oversized_members.union(
        oversized_neighbours.selectExpr("explode(concat(ours, theirs))")
    ).distinct()
    return verified_edges.union(_build_midpoint_edges(dense, max_distance))


def _find_one_bit_neighbours(
    buckets: DataFrame, spans: list[tuple[int, int]]
) -> DataFrame:
    """Find value pairs in a ``segment`` that differ in one bit, clear in ``zero``, set in ``one``."""
    bit_ranges = ", ".join(f"sequence({low}Y, {high - 1}Y)" for low, high in spans)
    wildcard_expr = f"explode(array({bit_ranges})[segment]) AS wildcard"
    variants = buckets.selectExpr(*_BUCKET_KEY, wildcard_expr).selectExpr(
        "segment",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS rest",
        "getbit(value, wildcard) = 1 AS is_set",
    )
    bit_clear, bit_set = (
        variants.where(condition).drop("is_set")
        for condition in ("NOT is_set", "is_set")
    )
    # Force a sort-merge join: Spark estimates the variants at the size of the buckets and would
    # broadcast them, although there are dozens per bucket.
    return bit_clear.join(
        bit_set.hint("merge"), ["segment", "wildcard", "rest"]
    ).selectExpr("segment", "rest AS zero", "rest | shiftleft(1L, wildcard) AS one")


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that connect all near-duplicate fingerprints, with constant work per fingerprint.

    Any near-duplicate pair has a midpoint within half the distance of both. The fingerprint closest
    to that midpoint is a near duplicate of both, so it is enough to group by midpoint and link each
    member to the closest one. Group size is bounded by the number of bit-flip masks.
    """
    flip_masks = (
        _long_literal(sum(1 << bit for bit in bits))
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), num_flips)
    )
    probes = fingerprints.selectExpr(
        "fingerprint", f"explode(array({', '.join(flip_masks)})) AS flip"
    )
    midpoints = probes.groupBy(F.expr("fingerprint ^ flip")).agg(
        F.expr("min(struct(bit_count(flip), fingerprint)).fingerprint AS a"),
        F.collect_list("fingerprint").alias("visitors"),
    )
    matches_expr = (
        f"filter(visitors, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance})"
    )
    return midpoints.selectExpr("a", f"explode({matches_expr}) AS b")


def _long_literal(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL long literal."""
    return f"{bits - (bits >> 63 << 64)}L"


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
        bit_counts = np.zeros(64, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > len(words) - width + 1
    return [np.packbits(majority_bits).view(">i8").astype(np.int64)]
