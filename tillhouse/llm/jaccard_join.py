"""An exact Jaccard self-join of documents over word shingles, using R-trees of count vectors.

A corpus does not fit in one R-tree, so the join first determines which documents must share a
tree, without missing any similar pair:

1. Documents with identical shingle sets are deduplicated to a *leader*, the one with the lowest id.
2. Similar sets share some of their rarest shingles. Each such shingle defines a *block*.
3. Within a block, an R-tree of count vectors gives upper bounds on the overlaps. The remaining
   candidate pairs connect documents into *clusters*. No shingle set is shuffled up to this point.
4. Each cluster is joined to its sets and gets its own R-tree, whose candidate pairs are verified.

Pairs stay local to a task, which emits at most one link per document. Blocks and clusters too large
for a task are split into tiles, and members close to their centre skip pairwise comparison.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import as_text, select_id_and_text, map_texts
from tillhouse.llm.groups import join_salted, to_keyed_rows, row_key
from tillhouse.llm.jaccard_tasks import (
    HUB_SCHEMA,
    POSTING_SCHEMA,
    PROFILE_SCHEMA,
    SHINGLE_SET_SCHEMA,
    WIDTH_BITS,
    JaccardTasks,
)
from tillhouse.llm.shingles import JaccardThreshold
from tillhouse.llm.tiles import assign_tiles, map_tiles
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import prepare_lookup
from tillhouse.scratch import materialize, materialize_result

MAX_COMMON_SHINGLES = 1 << 20

_TIER_SLOTS = 1 << 24
_COUNTING_BYTES = 4 * 2**20


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is split on ASCII whitespace and A-Z are lowercased. A shingle has ``shingle_words`` words,
    and a shorter text is a single shingle. Shingles are compared by 64-bit hash. A task holds two
    chunks at a time, each limited to about ``chunk_documents`` documents and ``chunk_shingles``
    shingles.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    chunk_documents: int = 512
    chunk_shingles: int = 1 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie in (0, 1]"
            )

    def components(self, docs: DataFrame, *, count_links: bool = True) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the lowest id in the connected component, and ``n_links`` is the number
        of other documents similar to this one. ``count_links=False`` omits ``n_links``, which
        avoids most comparisons within large groups of near-duplicates.

        A null text or one without words has an empty set and matches nothing. Texts are never
        truncated, and the threshold is inclusive. Documents are deduplicated by id: duplicate rows
        count once, and if an id has several texts, one is chosen deterministically. Rows with a
        null id are dropped. Empty input gives an empty result.
        """
        with _eager_shuffle_cleanup(docs.sparkSession):
            return materialize_result(
                lambda: self._components(docs, count_links), "components"
            )

    def without_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one row per text for the lowest id in each component.

        All columns are preserved. Different texts with the same id are kept or dropped together.
        Rows with a null id belong to no component and are kept.
        """
        components = self.components(docs, count_links=False)
        keyed = to_keyed_rows(docs, row_key(F.col("doc_id"), as_text("text")))
        keys = keyed.select(
            "row_key", F.col("row.doc_id").cast("long").alias("doc_id")
        ).distinct()
        duplicate_keys = keys.join(
            components.filter("doc_id != component_id"), "doc_id"
        ).select("row_key")
        return (
            keyed.dropDuplicates(["row_key"])
            .join(duplicate_keys, "row_key", "left_anti")
            .select("row.*")
        )

    @property
    def _tasks(self) -> JaccardTasks:
        threshold = JaccardThreshold(
            Fraction(self.similarity).limit_denominator(10_000)
        )
        return JaccardTasks(self.shingle_words, threshold)

    def _load(self, size_col: str) -> Column:
        return (F.col(size_col) + self.chunk_shingles // self.chunk_documents).alias(
            "load"
        )

    def _components(self, docs: DataFrame, count_links: bool) -> DataFrame:
        texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
        profiled = map_texts(
            texts, self._tasks.profiles, PROFILE_SCHEMA, _COUNTING_BYTES
        )
        profiled = materialize(profiled, "profiles")
        doc_profiles = profiled.filter(F.col("doc_id").isNotNull())
        documents = materialize(_with_leaders(doc_profiles), "documents")
        leaders = documents.filter("doc_id = leader").drop("leader")

        members = self._block_members(
            texts, leaders, _broadcast_frequency_tiers(profiled)
        )
        clusters = _with_roots(
            connected_components(self._candidate_links(members, doc_profiles))
        )
        clustered = texts.join(leaders.join(clusters, "doc_id"), "doc_id")
        shingle_sets = map_texts(
            clustered, self._tasks.sets, SHINGLE_SET_SCHEMA
        ).dropDuplicates(["doc_id"])
        hubs = materialize(
            self._verified_hubs(materialize(shingle_sets, "sets"), count_links), "hubs"
        )

        components = connected_components(_hubs_to_edges(hubs)).toDF(
            "doc_id", "component"
        )
        degrees = hubs.groupBy("doc_id").agg(F.sum("links").alias("links"))
        leader_lookup = leaders.join(components, "doc_id", "left").join(
            degrees, "doc_id", "left"
        )
        leader_lookup = leader_lookup.select(
            F.col("doc_id").alias("leader"), "component", "links"
        )
        has_words = F.col("n_shingles") > 0
        component = F.when(has_words, F.coalesce("component", "leader")).otherwise(
            F.col("doc_id")
        )
        link_count = F.when(
            has_words, F.zeroifnull("links") + F.col("copies") - 1
        ).otherwise(0)
        return join_salted(
            documents, leader_lookup, "leader", spread_by="doc_id"
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            *([link_count.alias("n_links")] if count_links else []),
        )

    def _block_members(
        self, texts: DataFrame, leaders: DataFrame, tiers: Broadcast
    ) -> DataFrame:
        """Assign leaders to blocks (``group``) so that similar leaders share at least one block.

        Each row includes its block's ``pivot``, the member with the lowest id.
        """
        tasks = self._tasks
        raw_postings = map_texts(
            texts, lambda batch: tasks.postings(batch, tiers.value), POSTING_SCHEMA
        )
        # Common shingles are known to be shared, so avoid counting their blocks in one partition.
        block_window = Window.partitionBy(
            "group", F.when(F.col("is_common"), F.col("doc_id"))
        )
        with_counts = raw_postings.withColumn(
            "members", F.count("*").over(block_window)
        )
        shared_by_doc = with_counts.filter("is_common OR members > 1").groupBy(
            "doc_id", _get_block_width()
        )
        doc_blocks = shared_by_doc.agg(
            F.sort_array(F.collect_set(F.struct("is_common", "group"))).alias("all")
        )
        # Any match shares more than ``spare`` of these blocks, so the last ``spare`` can be pruned.
        prefix_blocks = F.slice(
            "all.group", 1, F.greatest(F.size("all") - F.col("spare"), F.lit(0))
        )
        postings = doc_blocks.join(leaders, "doc_id").select(
            "doc_id",
            "digest",
            "n_shingles",
            "width",
            F.explode(prefix_blocks).alias("group"),
        )
        postings = materialize(postings, "postings")

        blocks = postings.groupBy("group").agg(
            F.min("doc_id").alias("pivot"),
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
        )
        # Near-duplicates share many blocks, so deduplicate blocks with identical members.
        by_membership = blocks.filter("members > 1").groupBy(
            "pivot", "members", "roster"
        )
        distinct_blocks = by_membership.agg(F.min("group").alias("group")).select(
            "group", "pivot"
        )
        return materialize(postings.join(distinct_blocks, "group"), "blocks")

    def _candidate_links(self, members: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return edges that connect every pair in a block that passes the count-vector filter."""
        vectors = profiles.select(
            "doc_id", "digest", F.explode("vectors").alias("counts")
        )
        member_keys = members.select(
            "doc_id", "digest", "n_shingles", "width"
        ).distinct()
        points = vectors.join(member_keys, ["doc_id", "digest"]).filter(
            "size(counts) = width"
        )
        points = materialize(
            points.dropDuplicates(["doc_id", "digest", "width"]), "points"
        )
        points = points.drop("digest")

        # Members within a relaxed threshold of the pivot join its cluster and are marked settled.
        pair_cols = ["doc_id", "pivot", "width"]
        non_pivots = members.filter("doc_id != pivot")
        pivots = points.select(
            F.col("doc_id").alias("pivot"), "width", F.struct("*").alias("other")
        )
        pivot_pairs = (
            non_pivots.select(pair_cols).distinct().join(points, ["doc_id", "width"])
        )
        pivot_pairs = pivot_pairs.join(pivots, ["pivot", "width"])
        min_counts = F.zip_with("counts", "other.counts", lambda x, y: F.least(x, y))
        max_overlap = F.aggregate(
            min_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        size_sum = F.col("n_shingles") + F.col("other.n_shingles")
        is_near = JaccardThreshold(self._tasks.threshold.value**2).is_met(
            max_overlap, size_sum
        )
        pivot_flags = materialize(
            pivot_pairs.select(*pair_cols, is_near.alias("settled")), "pivots"
        )

        flagged = non_pivots.join(pivot_flags, pair_cols)
        flagged = flagged.select(
            "group", "doc_id", "width", "settled", self._load("width")
        )
        tiled = assign_tiles(flagged, self.chunk_shingles).join(
            points, ["doc_id", "width"]
        )
        hubs = map_tiles(tiled, self._tasks.bounded_hubs, HUB_SCHEMA).select(
            "doc_id", "hub"
        )
        return _hubs_to_edges(
            hubs.union(pivot_flags.filter("settled").select("doc_id", "pivot"))
        )

    def _verified_hubs(self, shingle_sets: DataFrame, count_links: bool) -> DataFrame:
        """Return rows of ``doc_id``, a ``hub`` it is connected to and a partial ``links`` count."""
        members = shingle_sets.select("group", "doc_id", self._load("n_shingles"))
        core_members = materialize(
            self._cores(shingle_sets, members, count_links), "cores"
        )
        core_stats = core_members.groupBy("group").agg(
            F.min("doc_id").alias("hub"), F.sum("copies").alias("total")
        )
        core_hubs = core_members.join(prepare_lookup(core_stats, "group"), "group")

        core_flags = core_members.select("doc_id", F.lit(True).alias("settled"))
        flagged = members.join(core_flags, "doc_id", "left").fillna({"settled": False})
        tiled = assign_tiles(flagged, self.chunk_shingles).join(
            shingle_sets.drop("group"), "doc_id"
        )
        tile_hubs = map_tiles(tiled, self._tasks.verified_hubs, HUB_SCHEMA)
        return tile_hubs.union(core_hubs.selectExpr("doc_id", "hub", "total - copies"))

    def _cores(
        self, shingle_sets: DataFrame, members: DataFrame, count_links: bool
    ) -> DataFrame:
        """Find the members that can skip pairwise comparison in clusters too large for one tile.

        Jaccard distance is a metric, so all sets within half the allowed distance of a centre are
        similar to each other. The centre is the set of shingles found in a majority of members. If
        links are not counted, only connectivity matters, so matching the first member is enough.
        """
        cluster_sizes = members.groupBy("group").agg(
            F.count("*").alias("size"), F.sum("load").alias("load")
        )
        oversized = shingle_sets.join(
            prepare_lookup(
                cluster_sizes.filter(cluster_sizes.load > self.chunk_shingles), "group"
            ),
            "group",
        )
        threshold = self._tasks.threshold
        if count_links:
            threshold = JaccardThreshold((1 + threshold.value) / 2)
            exploded = oversized.select(
                "group", "size", F.explode("shingles").alias("shingle")
            )
            majority = (
                exploded.groupBy(exploded.columns).count().filter("2 * count > size")
            )
            centres = majority.groupBy("group").agg(
                F.collect_list("shingle").alias("centre")
            )
        else:
            centres = oversized.filter("doc_id = group").select(
                "group", oversized.shingles.alias("centre")
            )
        overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
        with_centres = shingle_sets.join(prepare_lookup(centres, "group"), "group")
        core_members = with_centres.filter(
            threshold.is_met(overlap, F.col("n_shingles") + F.size("centre"))
        )
        return core_members.select("group", "doc_id", "copies")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each materialized step without waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _with_leaders(profiles: DataFrame) -> DataFrame:
    """Return one row per document, with its shingle set's ``leader`` and number of ``copies``."""
    min_profile = F.min(F.struct("digest", "n_shingles", "spare")).alias("chosen")
    documents = profiles.groupBy("doc_id").agg(min_profile).select("doc_id", "chosen.*")
    duplicate_groups = documents.groupBy("digest").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("copies")
    )
    return join_salted(documents, duplicate_groups, "digest", spread_by="doc_id")


def _broadcast_frequency_tiers(profiled: DataFrame) -> Broadcast:
    """Broadcast a fixed-size lookup table from shingle hash to frequency tier.

    A tier is the bit length of a shingle's document frequency. Tiers only order shingles, and any
    order gives the same links, so they can be approximate: only shingles that repeat within a batch
    are counted, and only the highest tiers that fit are stored. All other shingles have tier 0.
    """
    by_shingle = profiled.filter(F.col("doc_id").isNull()).groupBy("shingle")
    tiers = by_shingle.agg(
        F.length(F.bin(F.sum("documents"))).cast("byte").alias("tier")
    )
    tier_sizes = dict(sorted(tiers.groupBy("tier").count().collect(), reverse=True))
    cumulative_sizes = zip(tier_sizes, accumulate(tier_sizes.values()))
    top_tiers = [
        tier for tier, total in cumulative_sizes if total <= MAX_COMMON_SHINGLES
    ]
    slot = F.pmod("shingle", F.lit(_TIER_SLOTS)).cast("int").alias("slot")
    common_shingles = (
        tiers.filter(F.col("tier").isin(top_tiers)).select(slot, "tier").toArrow()
    )
    lookup = np.zeros(_TIER_SLOTS, np.int8)
    np.maximum.at(
        lookup, common_shingles["slot"].to_numpy(), common_shingles["tier"].to_numpy()
    )
    return profiled.sparkSession.sparkContext.broadcast(lookup)


def _get_block_width() -> Column:
    return F.expr(f"shiftleft(1, int(`group` & {WIDTH_BITS}))").alias("width")


def _hubs_to_edges(hubs: DataFrame) -> DataFrame:
    return (
        hubs.filter("doc_id != hub")
        .selectExpr("doc_id AS high", "hub AS low")
        .distinct()
    )


def _with_roots(components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``group`` for all nodes, including each component's root (lowest id)."""
    roots = components.select("component").distinct().select("component", "component")
    return components.union(roots).toDF("doc_id", "group")
