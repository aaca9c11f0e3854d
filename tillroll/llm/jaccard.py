"""Exact Jaccard similarity join on word shingles, using prefix filtering under several global orderings.

Under any global ordering of shingles, two sets that meet the threshold share a shingle in their prefixes. A pair is
verified only if it passes the prefix filter under every ordering:

1. shingles unique to one text first, which prunes most texts before any pairing (``shingles.apply_prefix_filter``);
2. ascending frequency, so that boilerplate lines produce no candidates; this ordering generates the candidate pairs;
3. additional orderings by independent hashes, whose filters are intersected with the frequency filter (``tile_join``).

Identical texts are deduplicated before the join. Sets that share a prefix shingle form a candidate group (the
``circle`` column), which is split into tiles of bounded size. Each tile is first self-joined together with a few
sampled sets that are replicated to all tiles. After that, only sets outside the group's largest component need to be
compared with the other tiles, so a huge group of near duplicates never produces all of its pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import split_batches_by_bytes
from tillroll.llm.components import connected_components
from tillroll.llm.rows import digest, join_by_row_key, row_key
from tillroll.llm.shingles import BATCH_BYTES, apply_prefix_filter, shingle_sets
from tillroll.llm.tasks import map_batches
from tillroll.llm.tile_join import LINK_SCHEMA, join_tiles
from tillroll.operators.joins import Lookup, lookup_join
from tillroll.runtime.scratch import materialize, write_and_reload

SIMILARITY = 0.75
SHINGLE_WORDS = 5

# A candidate group is split into blocks of about this many sets or shingles, whichever gives smaller blocks.
_PART_SETS, _PART_SHINGLES = 256, 500_000
# Approximate number of sets sampled from a candidate group and replicated to all of its blocks in the first phase.
_SCOUTS = 8


class NearDuplicates(NamedTuple):
    """Join result: ``members`` has one row per input row, and ``links`` one per linked pair of distinct texts.

    Members: ``doc_id``, ``row_key``, the ``digest`` of the text, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` in the connected component) and ``first_row``, the ``row_key`` of the component's first document.
    Links: the digests ``a`` and ``b`` with their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, counting each row's exact duplicates and its matches in ``links``."""
        digest_counts = (
            self.members.filter(col("n_shingles") > 0).groupBy("digest").count()
        )
        symmetric_links = (
            self.links.select("a", "b")
            .union(self.links.select("b", "a"))
            .toDF("text", "digest")
        )
        neighbour_counts = (
            symmetric_links.join(digest_counts, "digest")
            .select("text", "count")
            .toDF("digest", "count")
        )
        counts = (
            digest_counts.union(neighbour_counts)
            .groupBy("digest")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return lookup_join(self.members, counts, ["digest"], "left").fillna(
            {"n_links": 0}
        )


def jaccard_join(
    docs: DataFrame,
    threshold: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    hash_orders: int = 2,
    every_link: bool = False,
) -> NearDuplicates:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Connected components are always exact. With ``every_link``, pairs that are already connected are compared too,
    which is quadratic in the group size; otherwise ``links`` contains enough edges to connect each component.

    A text that is null, empty or has no words has no shingles and is never linked, even to its exact duplicates.
    Texts are never truncated, and the threshold is inclusive. Rows with a null or duplicate ``doc_id`` are matched on
    their own text; a component with only null ids has a null ``component_id``. Repeated rows count as exact
    duplicates. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    exact_threshold = Fraction(str(threshold))
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), digest().alias("digest"), "text"
    )
    doc_digests = write_and_reload(
        texts.withColumn("n_bytes", octet_length("text")).drop("text"), "digests"
    )
    filter_results = write_and_reload(
        apply_prefix_filter(
            texts,
            doc_digests.agg(F.sum("n_bytes")).first()[0] or 0,
            shingle_words,
            exact_threshold,
        ),
        "set-sizes",
    )
    candidate_sets = materialize(
        Lookup(filter_results.filter("may_link").select("digest"), ["digest"])
        .filter(texts.select("digest", "text"))
        .distinct()
        .transform(
            map_batches,
            partial(_build_shingle_sets, shingle_words),
            "digest binary, shingles array<long>",
        )
        .withColumn("node", monotonically_increasing_id())
    )
    links, roots = _find_links_and_components(
        _sort_shingles_by_frequency(candidate_sets),
        exact_threshold,
        hash_orders,
        every_link,
    )

    nodes = candidate_sets.select("node", "digest")
    root_digests = (
        roots.join(nodes, "node")
        .join(nodes.toDF("root", "head"), "root")
        .select("digest", "head")
    )
    docs_with_roots = lookup_join(
        doc_digests.join(filter_results, "digest"), root_digests, ["digest"], "left"
    )
    labelled_docs = docs_with_roots.withColumn(
        "head", when(col("n_shingles") > 0, coalesce("head", "digest"))
    )
    first_doc = F.min(
        struct(isnull("doc_id").alias("no_id"), "doc_id", "row_key")
    ).alias("first")
    representatives = (
        labelled_docs.dropna(subset="head")
        .groupBy("head")
        .agg(first_doc, count("*").alias("rows"))
        .filter("rows > 1")
    )
    members = lookup_join(
        labelled_docs, representatives.drop("rows"), ["head"], "left"
    ).select(
        "doc_id",
        "row_key",
        "digest",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("first.row_key", "row_key").alias("first_row"),
    )
    digest_links = links.join(nodes.toDF("a", "digest_a"), "a").join(
        nodes.toDF("b", "digest_b"), "b"
    )
    return NearDuplicates(
        members,
        digest_links.select("digest_a", "digest_b", "jaccard").toDF(
            "a", "b", "jaccard"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component, choosing the smallest ``doc_id`` and preserving all columns.

    Rows without words are all kept. See ``jaccard_join``.
    """
    members = materialize(
        jaccard_join(docs, threshold, shingle_words).members.filter(
            col("n_shingles") > 0
        )
    )
    is_representative = col("row_key") == col("first_row")
    duplicate_keys = materialize(
        members.filter(is_representative)
        .groupBy("row_key")
        .count()
        .filter("count > 1")
        .select("row_key")
    )
    unique_docs = join_by_row_key(
        docs,
        members.filter(~is_representative).select("row_key").union(duplicate_keys),
        "left_anti",
    )
    if not duplicate_keys.count():
        return unique_docs
    return unique_docs.unionByName(
        join_by_row_key(docs, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _build_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        shingles, offsets = shingle_sets(batch["text"], width)
        sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        yield pa.record_batch({"digest": batch["digest"], "shingles": sets})


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's shingles by ascending frequency, so that its ``n_unique`` unshared shingles come first.

    ``standing`` is the set's priority for leader selection; it is higher for sets whose shingles are more common.
    """
    occurrences = sets.select("node", explode("shingles").alias("shingle"))
    # Write the counts out so that the join reads a plain table and Spark can split skewed shingle keys.
    shared_counts = write_and_reload(
        occurrences.groupBy("shingle").count().filter("count > 1"), "frequencies"
    )
    frequency = coalesce("count", lit(1))
    priority = shiftleft(
        floor(10_000 * (1 - avg(1 / frequency))), 48
    ) + shiftrightunsigned(xxhash64("node"), 16)
    return materialize(
        occurrences.join(shared_counts, "shingle", "left")
        .repartition("node")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct(frequency, "shingle")))["shingle"].alias(
                "shingles"
            ),
            count_if(isnull("count")).alias("n_unique"),
            priority.alias("standing"),
        )
    )


def _assign_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``node`` to candidate groups (``circle``) so that sets that may match on a prefix shingle share one.

    A prefix shingle's leader is its set with the highest ``standing``. The shingle is assigned to the group of that
    set's own top leader, so that near duplicates are grouped once rather than once per shared shingle. ``reach`` is the
    positional filter bound: the largest set size it could match using its shingles from its first in the group onward.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefix = F.slice(
        "shingles",
        1,
        expr(f"int(size * {denominator - numerator} div {denominator}) + 1"),
    )
    prefix_entries = write_and_reload(
        sets.withColumn("size", size("shingles").cast("long"))
        .select(
            "node",
            "size",
            "standing",
            "n_unique",
            posexplode(prefix).alias("place", "shingle"),
        )
        .filter(col("place") >= col("n_unique"))
        .withColumn(
            "reach",
            expr(f"(size - place) * {numerator + denominator} div {numerator} - size"),
        )
        .drop("place", "n_unique"),
        "prefixes",
    )
    leaders = (
        prefix_entries.groupBy("shingle")
        .agg(max_by("node", "standing"), F.max("standing"), F.min("size"), count("*"))
        .toDF("shingle", "leader", "standing", "smallest", "sets")
        .filter(col("sets") > 1)
    )
    node_leaders = materialize(
        prefix_entries.drop("standing")
        .join(write_and_reload(leaders.drop("sets"), "leaders"), "shingle")
        .filter(col("reach") >= col("smallest"))
        .groupBy("node", "size", "leader", "standing")
        .agg(F.max("reach").alias("reach"))
    )
    top_leaders = (
        node_leaders.groupBy("node")
        .agg(max_by("leader", "standing"))
        .toDF("leader", "circle")
    )
    members = materialize(
        lookup_join(node_leaders, top_leaders, ["leader"], "left")
        .groupBy(coalesce("circle", "leader").alias("circle"), "node", "size")
        .agg(F.max("reach").alias("reach"))
    )
    group_sizes = members.groupBy("circle").agg(
        count("*").alias("sets"), _required_block_count().alias("parts")
    )
    return lookup_join(members, group_sizes.filter(col("sets") > 1), ["circle"])


def _find_links_and_components(
    sets: DataFrame, threshold: Fraction, hash_orders: int, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links and the roots of their connected components."""

    def find_links(tile_assignments: DataFrame) -> DataFrame:
        tiles = (
            tile_assignments.join(sets.drop("standing"), "node")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return materialize(
            map_batches(
                tiles,
                partial(join_tiles, threshold, hash_orders, every_link),
                LINK_SCHEMA,
            )
        )

    members = _assign_candidate_groups(sets, threshold).withColumn("label", col("node"))
    is_replicated = (col("node") == col("circle")) | (
        pmod(xxhash64("circle", "node"), "sets") < _SCOUTS
    )
    tile_rows = when(is_replicated, _all_blocks("parts")).otherwise(_own_block("parts"))
    links = find_links(
        _replicate_to_tiles(members, tile_rows, array(lit(0)), probe=True)
    )
    roots = connected_components(links)

    multi_block_members = members.filter(col("parts") > 1)
    if multi_block_members.count():
        if not every_link:
            multi_block_members = multi_block_members.join(
                roots, "node", "left"
            ).withColumn("label", coalesce("root", "node"))
        cross_links = find_links(
            _assign_cross_component_tiles(materialize(multi_block_members))
        )
        links = links.union(cross_links)
        roots = connected_components(cross_links.select("a", "b").union(roots))
    return links.distinct(), roots


def _assign_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair the sets outside each group's largest component with all its sets of a compatible size."""
    largest_components = (
        members.groupBy("circle", "label")
        .agg(count("*").alias("sets"), F.min("size").alias("size"))
        .groupBy("circle")
        .agg(max_by("label", "sets").alias("main"), F.min("size").alias("smallest"))
    )
    is_probe = (col("label") != col("main")) & (col("reach") >= col("smallest"))
    probe_side = lookup_join(members, largest_components, ["circle"]).filter(is_probe)
    num_columns = _required_block_count().alias("columns")
    probe_stats = Lookup(
        probe_side.groupBy("circle").agg(num_columns, F.max("reach").alias("largest")),
        ["circle"],
    )
    build_side = probe_stats.join(members).filter(col("size") <= col("largest"))
    return _replicate_to_tiles(
        build_side, _own_block("parts"), _all_blocks("columns"), probe=False
    ).union(
        _replicate_to_tiles(
            probe_stats.join(probe_side),
            _all_blocks("parts"),
            _own_block("columns"),
            probe=True,
        )
    )


def _replicate_to_tiles(
    members: DataFrame, rows: Column, columns: Column, probe: bool
) -> DataFrame:
    """Replicate each member to every tile in the given rows and columns of its candidate group's grid."""
    replicated = members.withColumn("row", explode(rows)).withColumn(
        "column", explode(columns)
    )
    tile_id = xxhash64("circle", "row", "column")
    return replicated.select(
        tile_id.alias("tile"), "node", "label", "reach", lit(probe).alias("probe")
    )


def _required_block_count() -> Column:
    return ceil(greatest(count("*") / _PART_SETS, F.sum("size") / _PART_SHINGLES))


def _own_block(block_count_col: str) -> Column:
    return array(pmod(xxhash64("node"), block_count_col))


def _all_blocks(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)
