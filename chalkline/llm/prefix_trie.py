"""Build a prefix trie of conversations and count the tokens saved by sharing prefixes.

Each conversation is split into blocks with a fixed number of turns, and each block gets a digest
of the prefix ending at that block. Grouping conversations by these digests yields the trie's
*edges*. An edge without siblings is a chain of nodes that all have the same members. Turns are
compared individually only where several edges leave the same node.

There is no per-level iteration, so the number of shuffles does not depend on the trie's depth.
Texts are hashed before the first shuffle.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    desc,
    expr,
    format_string,
    isnotnull,
    left,
    length,
    lit,
    max_by,
    octet_length,
    posexplode,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zeroifnull,
)

from chalkline.llm.frames import settle
from chalkline.operators.lookup import lookup_join

_DIGEST_BYTES = 16
# Limit each window or list to 2 ** _BAND_BITS turn numbers, blocks or ids, regardless of conversation or group size.
_BAND_BITS = 14
_NODES_PER_BATCH = 10_000
_SUBTREE_SUM_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """A prefix trie: ``nodes`` has one row per ``node`` digest, and ``ends`` maps each ``conv_id`` to its end ``node``."""

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    *,
    conv_ids: DataFrame | None = None,
    block_turns: int = 4,
    tokens: str | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, compared by role and text. The root has ``depth`` 0.

    A node's members are the conversations that start with its prefix. Besides ``node`` and ``parent``, each
    node has ``conv_id`` (its smallest member id), ``parent_conv_id``, ``n_convs`` (its member count) and
    ``n_children``. ``n_leaves`` and ``saved_tokens`` are summed over its subtree, including the node itself.
    A node saves the tokens of its last turn ``n_convs - 1`` times. Tokens are counted as code points of
    the text, unless ``tokens`` names a column of token counts.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then by text digest. Duplicate
    rows count as separate turns. A null role or text is treated as empty, and rows with a null id are dropped.
    ``conv_ids`` is an optional single-column DataFrame of additional conversations that have no turns. Other
    columns are ignored, regardless of their names. With no conversations, the trie has no nodes, not even a root.
    """
    role_col, text_col = (
        coalesce(col(name).cast("string"), lit("")) for name in (role, text)
    )
    hashed_turns = settle(
        turns.filter(isnotnull(conv_id)).select(
            col(conv_id).cast("long").alias("conv_id"),
            col(turn).alias("turn"),
            role_col.alias("role"),
            _digest(concat_ws(":", octet_length(role_col), role_col, text_col)).alias(
                "digest"
            ),
            (zeroifnull(tokens) if tokens else length(text_col))
            .cast("long")
            .alias("tokens"),
        )
    )
    all_conv_ids = hashed_turns.select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(
            conv_ids.dropna().select(conv_ids[0].cast("long"))
        )
    # Represent the root as an empty turn, in its own block, at the start of every conversation.
    roots = all_conv_ids.distinct().selectExpr(
        "conv_id", "0L AS depth", "X'' AS digest", "0L AS tokens"
    )
    turns_with_depth = add_turn_depth(hashed_turns, ["role", "digest"]).select(
        roots.columns
    )

    paths = settle(_hash_blocks(turns_with_depth.union(roots), block_turns))
    edges = settle(
        paths.groupBy("start", "end", "first_depth", "digests").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            F.min("tokens").alias("tokens"),
        )
    )
    nodes = settle(_add_child_stats(settle(_edges_to_nodes(edges, block_turns))))
    subtree_sums = _compute_subtree_sums(nodes, paths, block_turns)
    ends = paths.groupBy("conv_id").agg(
        max_by(_node_digest_after(size("tokens"), block_turns), "block_no").alias(
            "node"
        )
    )
    columns = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_SUBTREE_SUM_COLUMNS,
        "node",
        "parent",
    )
    return PrefixTrie(nodes.join(subtree_sums, "node").select(*columns), ends)


def add_turn_depth(turns: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Add ``depth``, the 1-based row number within ``conv_id``, ordered by ``turn`` (nulls first) and ``tie_breakers``."""
    position = coalesce(col("turn").cast("long"), lit(-(2**63)))
    return _add_running_sums(turns, position, ["turn", *tie_breakers], depth=lit(1))


def hash_conversation_ids_by_end_node(ends: DataFrame) -> DataFrame:
    """Return ``ends_sha256`` for each end ``node``: the hash of its conversation ids, sorted and comma-separated.

    Id ranges are serialised in parallel. SHA-256 is sequential, so a single task then streams
    each node's ranges into the hash, holding at most one batch in memory.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_node_digests() -> Iterator[dict]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
            )
            for node, id_ranges in groupby(rows, key=lambda row: row[0]):
                digest = hashlib.sha256(next(id_ranges)[1])
                for _, ids_csv in id_ranges:
                    digest.update(b"," + ids_csv)
                yield {"node": node, "ends_sha256": digest.hexdigest()}

        node_digests = iter_node_digests()
        while rows := list(islice(node_digests, _NODES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    ids_csv = (
        array_join(sort_array(collect_list("conv_id")), ",").cast("binary").alias("ids")
    )
    id_ranges = ends.groupBy(
        "node", shiftright("conv_id", _BAND_BITS).alias("band")
    ).agg(ids_csv)
    sorted_ranges = id_ranges.repartition("node").sortWithinPartitions("node", "band")
    return sorted_ranges.mapInArrow(hash_partition, "node binary, ends_sha256 string")


def _digest(value: Column) -> Column:
    return unhex(left(sha2(value, 256), lit(2 * _DIGEST_BYTES)))


def _block_number(depth: str, block_turns: int) -> Column:
    return expr(f"({depth} + {block_turns - 1}) DIV {block_turns}").alias("block_no")


def _add_running_sums(
    df: DataFrame, place: Column, order_by: Sequence[str | Column], **values: Column
) -> DataFrame:
    """Add an inclusive running sum of each value per conversation. ``order_by`` must be consistent with ``place``.

    Rows are bucketed into bands by ``place``, and each window partition covers one band. The few
    conversations that span several bands get the totals of the preceding bands through a join.
    """
    banded = df.withColumns({"band": shiftright(place, _BAND_BITS), **values})
    prior_bands_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_offsets = (
        banded.groupBy("conv_id", "band")
        .agg(*(F.sum(name).alias(name) for name in values))
        .select(
            "conv_id",
            "band",
            *(
                F.sum(name).over(prior_bands_window).alias(f"carried_{name}")
                for name in values
            ),
        )
        .dropna()
    )
    running_window = (
        Window.partitionBy("conv_id", "band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(name).over(running_window) + zeroifnull(f"carried_{name}")
        for name in values
    }
    return (
        banded.join(band_offsets, ["conv_id", "band"], "left")
        .withColumns(running_sums)
        .drop(*band_offsets.columns[1:])
    )


def _hash_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Return one row per conversation block, with digests of the prefix before it (``start``) and through it (``end``).

    Each block is hashed together with its block number, so the sum of the hashes identifies the whole block
    sequence. Unlike a hash chain, the sum can be computed in parallel. Hashes are summed as four 32-bit parts.
    """
    sorted_turns = sort_array(collect_list(struct("depth", "digest", "tokens")))
    blocks = (
        turns.groupBy("conv_id", _block_number("depth", block_turns))
        .agg(sorted_turns.alias("turns"), F.min("depth").alias("first_depth"))
        .withColumn(
            "digests",
            expr(
                "aggregate(turns, X'', (joined, turn) -> concat(joined, turn.digest))"
            ),
        )
        .withColumn(
            "hash",
            sha2(
                concat(format_string("%d:", "block_no").cast("binary"), "digests"), 256
            ),
        )
    )
    hash_parts = {
        f"sum_{i}": conv(substring("hash", 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(4)
    }
    return _add_running_sums(
        blocks, col("block_no"), ["block_no"], **hash_parts
    ).select(
        "conv_id",
        "block_no",
        "first_depth",
        "digests",
        col("turns.tokens").alias("tokens"),
        _digest(
            concat_ws(":", *(col(name) - part for name, part in hash_parts.items()))
        ).alias("start"),
        _digest(concat_ws(":", *hash_parts)).alias("end"),
    )


def _node_digest_after(n_turns: Column, block_turns: int) -> Column:
    """Return the digest of the node reached after the first ``n_turns`` turns of a block."""
    partial_digest = _digest(
        concat("start", substring("digests", 1, n_turns * _DIGEST_BYTES))
    )
    is_block_end = (col("first_depth") + n_turns - 1) % block_turns == 0
    return (
        when(n_turns == 0, col("start"))
        .when(is_block_end, col("end"))
        .otherwise(partial_digest)
    )


def _explode_edges(edges: DataFrame, block_turns: int) -> DataFrame:
    """Explode each edge into one row per turn, with ``depth``, ``last_tokens``, ``node`` and ``parent``."""
    step = col("step")
    return edges.select(
        "*", posexplode("tokens").alias("step", "last_tokens")
    ).withColumns(
        {
            "depth": col("first_depth") + step,
            "node": _node_digest_after(step + 1, block_turns),
            "parent": when(
                col("first_depth") > 0, _node_digest_after(step, block_turns)
            ),
        }
    )


def _edges_to_nodes(edges: DataFrame, block_turns: int) -> DataFrame:
    """Expand edges into nodes. Only sibling edges can share leading turns, so only their rows need aggregating."""
    branch_points = (
        edges.groupBy("start")
        .agg(count("*").alias("n_siblings"))
        .filter("n_siblings > 1")
    )
    edge_turns = _explode_edges(
        lookup_join(edges, branch_points, ["start"], spread_by=["end"]), block_turns
    )
    merged_nodes = (
        edge_turns.filter("n_siblings IS NOT NULL")
        .groupBy("node", "parent", "depth")
        .agg(
            *(F.min(name).alias(name) for name in ("conv_id", "last_tokens")),
            F.sum("n_convs").alias("n_convs"),
        )
    )
    return merged_nodes.union(
        edge_turns.filter("n_siblings IS NULL").select(merged_nodes.columns)
    )


def _add_child_stats(nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``."""
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    # A single-member parent has the same conv_id as its child, so only shared nodes need a lookup.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    parent_conv_id = when(col("depth") > 0, coalesce("parent_conv_id", "conv_id"))
    return (
        lookup_join(nodes, shared_parents, ["parent"], spread_by=["node"])
        .join(child_counts, "node", "left")
        .withColumns(
            {"n_children": zeroifnull("n_children"), "parent_conv_id": parent_conv_id}
        )
    )


def _compute_subtree_sums(
    nodes: DataFrame, paths: DataFrame, block_turns: int
) -> DataFrame:
    """Compute ``_SUBTREE_SUM_COLUMNS`` for each ``node``.

    Each node is owned by its member with the smallest id. A subtree then consists of the nodes that its
    root's members own at that depth or deeper. Suffix sums of the owned nodes are computed over each
    conversation's blocks, then aggregated over the members of each edge and over the edges through each node.
    """
    node_stats = struct(
        "depth",
        (col("n_children") == 0).cast("long").alias("n_leaves"),
        ((col("n_convs") - 1) * col("last_tokens")).alias("saved_tokens"),
    )

    def sum_owned_from(depth: str, name: str) -> Column:
        return expr(
            f"zeroifnull(aggregate(owned, 0L, (total, it) -> total + if(it.depth < {depth}, 0, it.{name})))"
        )

    owned_nodes = nodes.groupBy("conv_id", _block_number("depth", block_turns)).agg(
        collect_list(node_stats).alias("owned")
    )
    block_sums = {
        name: sum_owned_from("first_depth", name) for name in _SUBTREE_SUM_COLUMNS
    }
    blocks = paths.join(owned_nodes, ["conv_id", "block_no"], "left")
    # Within a block, only the edge's member with the smallest id can own nodes.
    edges = (
        _add_running_sums(
            blocks, -1 - col("block_no"), [desc("block_no")], **block_sums
        )
        .groupBy("start", "end", "first_depth", "digests")
        .agg(
            *(
                F.sum(col(name) - block_sums[name]).alias(name)
                for name in _SUBTREE_SUM_COLUMNS
            ),
            *(F.max(name).alias(name) for name in ("owned", "tokens")),
        )
    )
    subtree_sums = (
        F.sum(col(name) + sum_owned_from("depth", name)).alias(name)
        for name in _SUBTREE_SUM_COLUMNS
    )
    return _explode_edges(edges, block_turns).groupBy("node").agg(*subtree_sums)
