"""Exact Jaccard self-join on word shingles, using prefix filters under multiple global orderings.

Two sets are *linked* if their similarity meets the threshold. Linked sets must share
a prefix shingle under any shingle ordering. Candidates are generated from the prefixes
of the rarest-first ordering and must pass the prefix filters of additional orderings
before verification (Rong et al., "Efficient and Scalable Processing of String
Similarity Join", 2013).

Candidate pairs are never materialized as rows. Sets are assigned to *groups* by their
most frequent prefix shingle, and groups are split into *blocks* of bounded size. A set
probes the blocks of each group with which it shares a prefix shingle. The unit of work
is a *tile*: a build-side block (``is_host``) paired with a probe-side block (``is_visitor``).

In heavily templated text, even the rarest shingles are *hot keys*, and no ordering
prevents a set from probing every block. Such sets are routed by the partition keys
from ``set_parts`` instead, before any tiles are built.

Finding connected components takes far fewer comparisons than finding all pairs. A first
pass, linear in the number of sets, links each set to similar ones in two blocks chosen
by MinHash. This connects most of a large near-duplicate cluster, and the exact pass then
skips every shingle and group that is confined to one component.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from chalkline.llm.components import connected_components, relabel
from chalkline.llm.frames import row_key, settle, unique_column_name
from chalkline.llm.jaccard_tiles import reduce_to_star_links, find_tile_links
from chalkline.llm.set_parts import MIN_PERCENT, build_partition_postings
from chalkline.llm.shingle_sets import JaccardSettings, ShingleSets
from chalkline.operators.lookup import lookup_join

_NUM_MINHASHES = 2
# Larger sets take up multiple slots in a block, which bounds the block's size in bytes as well as rows.
_SHINGLES_PER_TILE_SLOT = 4096


def cluster_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    *,
    doc_id: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split into words on ASCII whitespace, and A-Z is lowercased. A text with
    fewer words than the shingle size forms a single shingle. A null text or one without
    words has no shingles and no links. Rows with a null or duplicate id are clustered by
    their own text, and a component's id is null only if all of its rows have null ids.
    Other columns are ignored, regardless of their names. Empty input gives empty output.
    """
    sets = ShingleSets(docs, settings, doc_id, text)
    components = _find_components(sets)
    representatives = components.groupBy("component").agg(
        F.min("first")["id"].alias("leader")
    )
    clusters = lookup_join(
        components, representatives, ["component"], spread_by=["digest"]
    ).select("digest", "leader")
    return lookup_join(
        sets.members, clusters, ["digest"], spread_by=["row_key"]
    ).select(
        col("id").alias(doc_id),
        "n_shingles",
        coalesce("leader", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    *,
    doc_id: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, preserving all columns.

    Texts without words form singleton clusters and are kept. Among rows with the same
    id and text, an arbitrary one is kept.
    """
    sets = ShingleSets(docs, settings, doc_id, text)
    key_col = unique_column_name(docs, "row_key")
    representatives = (
        _find_components(sets)
        .groupBy("component")
        .agg(F.min("first")["row_key"].alias("row_key"))
    )
    keys_to_keep = settle(
        representatives.select("row_key")
        .union(sets.members.filter("n_shingles = 0").select("row_key"))
        .toDF(key_col)
    )
    return (
        docs.withColumn(key_col, row_key(doc_id, text))
        .dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    *,
    doc_id: str = "doc_id",
    text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives and a mapping from each document to its representative.

    Documents with identical shingle sets are represented by their smallest id. The first DataFrame
    has one row of ``left_id``, ``right_id`` and ``similarity`` per linked pair of distinct sets,
    so it grows quadratically with the size of a near-duplicate cluster. The second has each
    row's id and ``representative_id``; a text without words is its own representative.
    """
    sets = ShingleSets(docs, settings, doc_id, text)
    linkable = sets.linkable()

    def find_all_links(tile: pa.Table) -> pa.Table:
        return find_tile_links(tile, settings)

    tiles = _exact_tiles(
        linkable,
        _extract_prefixes(linkable).withColumn("component", col("set_no")),
        settings,
    )
    links = (
        tiles.groupBy("tile")
        .applyInArrow(find_all_links, "left long, right long, similarity double")
        .distinct()
    )
    representatives = sets.sets.select("set_no", "first")
    pairs = links.join(representatives.toDF("left", "one"), "left").join(
        representatives.toDF("right", "other"), "right"
    )
    left_id = least("one", "other")["id"]
    right_id = greatest("one", "other")["id"]
    members = lookup_join(
        sets.members,
        sets.sets.select("digest", "first"),
        ["digest"],
        spread_by=["row_key"],
    )
    return (
        pairs.select(
            left_id.alias("left_id"), right_id.alias("right_id"), "similarity"
        ),
        members.select(
            col("id").alias(doc_id),
            coalesce("first.id", "id").alias("representative_id"),
        ),
    )


def count_links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_links`` to the ``find_similar_pairs`` members: the number of other linked rows, including exact duplicates."""
    member_counts = settle(members.groupBy("representative_id").count())
    symmetric_pairs = pairs.select("left_id", "right_id").union(
        pairs.select("right_id", "left_id")
    )
    neighbour_counts = symmetric_pairs.join(
        member_counts.toDF("right_id", "count"), "right_id"
    ).select("left_id", "count")
    totals = (
        member_counts.union(neighbour_counts)
        .groupBy("representative_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return lookup_join(
        members, totals, ["representative_id"], spread_by=members.columns
    ).select(*members.columns, "n_links")


def _find_components(sets: ShingleSets) -> DataFrame:
    """Return the ``digest``, ``first`` member and connected ``component`` of every set."""
    settings = sets.settings
    linkable = sets.linkable()

    def find_star_links(tile: pa.Table) -> pa.Table:
        return reduce_to_star_links(find_tile_links(tile, settings))

    def compute_links(tiles: DataFrame) -> DataFrame:
        return settle(
            tiles.groupBy("tile").applyInArrow(find_star_links, "left long, right long")
        )

    initial_components = connected_components(
        compute_links(_build_minhash_tiles(linkable, settings))
    )

    def with_initial_component(df: DataFrame) -> DataFrame:
        joined = df.join(
            initial_components.withColumnRenamed("node", "set_no"), "set_no", "left"
        )
        return joined.withColumn("component", coalesce("component", "set_no"))

    links = compute_links(
        _exact_tiles(
            linkable, with_initial_component(_extract_prefixes(linkable)), settings
        )
    )
    component_links = relabel(
        relabel(links, "left", initial_components, spread_by="right"),
        "right",
        initial_components,
        spread_by="left",
    )
    merged_components = connected_components(
        settle(component_links.filter(col("left") != col("right")))
    )
    labelled = with_initial_component(sets.sets).select("digest", "first", "component")
    return settle(relabel(labelled, "component", merged_components, spread_by="digest"))


def _build_minhash_tiles(linkable: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Build tiles of sets that share a MinHash value, with each set on both the build and probe sides."""
    min_hashes = transform(
        sequence(lit(1), lit(_NUM_MINHASHES)),
        lambda seed: array_min(
            transform("shared", lambda shingle: xxhash64(shingle, seed))
        ),
    )
    grouped = settle(
        linkable.select("set_no", "n_shingles", explode(min_hashes).alias("group"))
    )
    block_assignments = _assign_blocks(grouped, ["group"], settings).filter(
        "n_sets > 1"
    )
    return _assign_to_tile(
        block_assignments, ["group", "block"], is_host=True, is_visitor=True
    ).join(linkable, "set_no")


def _extract_prefixes(linkable: DataFrame) -> DataFrame:
    prefix = F.slice("shared", 1, col("n_prefix"))
    return linkable.select(
        "set_no", "n_shingles", size("shared").alias("n_shared"), prefix.alias("prefix")
    )


def _exact_tiles(
    linkable: DataFrame, prefixes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Build tiles that cover every pair of linked sets from different components."""
    groups = _assign_groups(_select_probe_keys(linkable, prefixes, settings), settings)
    build_side = settle(_assign_blocks(groups, ["group"], settings))
    probe_side = settle(
        _assign_blocks(
            settle(_plan_block_probes(build_side)), ["group", "host_block"], settings
        )
    )

    tile_cols = ["group", "host_block", "block"]
    tiles = probe_side.select(tile_cols).distinct()
    replicated_build_side = build_side.select(
        "set_no", "group", col("block").alias("host_block")
    ).join(tiles, tile_cols[:2])
    assignments = _assign_to_tile(replicated_build_side, tile_cols, is_host=True).union(
        _assign_to_tile(probe_side, tile_cols, is_visitor=True)
    )
    # Tile sizes are skewed. Unlike hash partitioning, range partitioning avoids putting several full tiles in one task.
    return assignments.join(linkable, "set_no").repartitionByRange("tile")


def _find_cross_component_keys(postings: DataFrame) -> DataFrame:
    """Collect each set's ``keys`` that also occur in another component, with each key's frequency as ``n_sets``."""
    cross_component_keys = settle(
        postings.groupBy("key")
        .agg(
            count("*").alias("n_sets"),
            (F.min("component") != F.max("component")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    keys = collect_list(struct("n_sets", "key", "largest_partner")).alias("keys")
    return settle(
        postings.join(cross_component_keys, "key")
        .groupBy("set_no", "n_shingles", "component")
        .agg(keys)
    )


def _select_probe_keys(
    linkable: DataFrame, prefixes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the sets that may link to another component, with their index keys (``offer``) and ``probe`` keys.

    Keys are prefix shingles. Two linked sets that both have hot keys must also share a partition key.
    Such sets are indexed under both kinds of key, so each can probe with the kind that yields fewer candidates.
    """
    # Positional filter: the overlap of two sets is limited to their first common shingle and those after it.
    n_remaining = (col("n_shared") - col("place")).cast("long")
    max_partner_size = floor(
        n_remaining * (100 + settings.percent) / settings.percent
    ) - col("n_shingles")
    postings = prefixes.select("*", posexplode("prefix").alias("place", "key"))
    by_shingle = _find_cross_component_keys(
        postings.withColumn("largest_partner", max_partner_size)
    )

    def is_hot_key(key: Column) -> Column:
        return key["n_sets"] > settings.crowd_size

    def probe_cost(keys: Column) -> Column:
        return aggregate(
            keys["n_sets"], lit(0).cast("long"), lambda acc, n_sets: acc + n_sets
        )

    hot_key_sets = by_shingle.filter(exists("keys", is_hot_key)).select(
        "set_no", "component"
    )
    if settings.percent < MIN_PERCENT or hot_key_sets.isEmpty():
        return by_shingle.withColumns(
            {"offer": col("keys"), "probe": col("keys")}
        ).drop("keys")
    full_sets = settle(hot_key_sets.join(linkable.drop("n_prefix"), "set_no"))
    by_partition = _find_cross_component_keys(
        build_partition_postings(full_sets, settings.percent)
    ).selectExpr("set_no", "keys AS parts")

    rare_keys = F.filter("keys", lambda key: ~is_hot_key(key))
    hot_keys = F.filter("keys", is_hot_key)
    partition_keys = col("parts")
    cheaper_keys = when(
        probe_cost(partition_keys) < probe_cost(hot_keys), partition_keys
    ).otherwise(hot_keys)
    index_keys = when(partition_keys.isNull(), rare_keys).otherwise(
        concat("keys", partition_keys)
    )
    probe_keys = when(partition_keys.isNull(), rare_keys).otherwise(
        concat(rare_keys, cheaper_keys)
    )
    keyed_sets = by_shingle.join(by_partition, "set_no", "left").withColumns(
        {"offer": index_keys, "probe": probe_keys}
    )
    return settle(keyed_sets.drop("keys", "parts").filter(size("probe") > 0))


def _assign_groups(keyed_sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign each set to a ``group`` by its most frequent probe key.

    A component large enough to fill a block forms its own group, flagged with ``is_connected``.
    """
    large_components = (
        keyed_sets.groupBy("component")
        .count()
        .filter(col("count") >= settings.block_size)
    )
    is_connected = col("count").isNotNull()
    return settle(
        lookup_join(
            keyed_sets, large_components, ["component"], spread_by=["set_no"]
        ).select(
            "set_no",
            "n_shingles",
            "offer",
            "probe",
            is_connected.alias("is_connected"),
            when(is_connected, col("component"))
            .otherwise(array_max("probe")["key"])
            .alias("group"),
        )
    )


def _plan_block_probes(build_side: DataFrame) -> DataFrame:
    """Return the ``group`` and ``host_block`` of each block that a set must probe.

    Across groups, the smaller group probes the larger. Within a group, a set probes its
    own block and all later blocks.
    """
    rank = struct("n_sets", "group").alias("rank")
    may_link_within_group = ((col("n_sets") > 1) & ~col("is_connected")).alias(
        "may_link_at_home"
    )
    ranked = build_side.select("*", rank, may_link_within_group).drop("n_sets")
    index_postings, probe_postings = (
        ranked.select("*", inline(keys_col)) for keys_col in ("offer", "probe")
    )
    group_index = settle(
        index_postings.groupBy(
            "key", col("rank").alias("host_rank"), col("n_blocks").alias("host_blocks")
        ).agg(
            F.min("n_shingles").alias("smallest_host"),
            F.max("largest_partner").alias("largest_visitor"),
        )
    )
    is_same_group = col("host_rank") == col("rank")
    return (
        probe_postings.join(group_index, "key")
        .filter(
            (col("host_rank") > col("rank")) | (is_same_group & col("may_link_at_home"))
        )
        .filter("smallest_host <= largest_partner AND n_shingles <= largest_visitor")
        .select(
            "set_no",
            "n_shingles",
            "host_rank.group",
            when(is_same_group, col("block")).otherwise(0).alias("first_block"),
            (col("host_blocks") - 1).alias("last_block"),
        )
        .distinct()
        .select(
            "set_no",
            "n_shingles",
            "group",
            explode(sequence("first_block", "last_block")).alias("host_block"),
        )
    )


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], settings: JaccardSettings
) -> DataFrame:
    """Hash each row to a ``block`` within its ``keys`` group, and add the group's ``n_sets`` and ``n_blocks``."""
    n_slots = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_TILE_SLOT))
    n_blocks = ceil(n_slots / settings.block_size)
    group_sizes = df.groupBy(*keys).agg(
        count("*").alias("n_sets"), n_blocks.alias("n_blocks")
    )
    with_sizes = lookup_join(df, group_sizes, keys, spread_by=["set_no"], how="inner")
    return with_sizes.withColumn(
        "block", pmod(xxhash64("set_no", *keys), col("n_blocks"))
    )


def _assign_to_tile(
    df: DataFrame,
    tile_cols: Sequence[str],
    *,
    is_host: bool = False,
    is_visitor: bool = False
) -> DataFrame:
    side_flags = lit(is_host).alias("is_host"), lit(is_visitor).alias("is_visitor")
    return df.select("set_no", struct(*tile_cols).alias("tile"), *side_flags)
