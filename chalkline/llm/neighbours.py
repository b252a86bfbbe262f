"""Approximate maximum inner product search using multi-index hashing.

Each vector is encoded as a 64-bit code, and each quarter of the code is the key of one hash table.
Each table is partitioned into *cells* by the leading bits of its key, and a query probes only the
cells within its search radius. Together, the tables return every code within a given Hamming
radius. These candidates are then reranked by exact inner product.

The radius is estimated from the data: it is the smallest one that achieves the target recall on
a sample of the queries. It is small for clustered vectors. For uniformly distributed vectors
it approaches half the code length, and each query has to probe most cells.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    from_json,
    lag,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chalkline.llm.binary_codes import (
    CODE_BITS,
    N_TABLES,
    SUBSTRING_BITS,
    Coder,
    SubstringTable,
    to_padded_matrix,
    hamming_distances,
    substring_radius,
)
from chalkline.llm.frames import settle
from chalkline.operators.latest import deduplicate_latest

logger = logging.getLogger(__name__)

_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "hamming": pa.int32(),
    }
)
# Floating-point error due to summation order is far below this fraction of the maximum possible score.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for finding ``n_neighbours`` per query at a target ``recall``.

    The rotation is fitted on at most ``sample_rows`` rows, and the radius is estimated from at most
    ``sample_queries`` queries. Each task holds about ``tile_values`` vector components for rows, and as many for queries.
    """

    n_neighbours: int = 20
    recall: float = 0.95
    sample_rows: int = 8192
    sample_queries: int = 256
    tile_values: int = 1 << 21


@dataclass(frozen=True)
class VectorIndex:
    """An index of encoded vectors. ``rows`` has the columns ``id``, ``vector`` and ``code``."""

    rows: DataFrame
    n_rows: int
    coder: Coder
    settings: SearchSettings


def build_index(
    df: DataFrame,
    settings: SearchSettings = SearchSettings(),
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Fit the encoder on a sample and compute a binary code for every row.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Shorter vectors are zero-padded, and duplicate rows are removed. Identical
    vectors are indexed only under their ``n_neighbours + 1`` smallest ids: ties are broken by the smaller id,
    so no search could return the rest. Other columns are ignored. An empty index returns no matches.
    """
    valid_df = _filter_valid_vectors(df, vec_id, vector)
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    n_dims, max_norm = valid_df.agg(F.max(size("vector")), F.max(norm)).first()
    sample = (
        to_padded_matrix(
            _sample_by_id_hash(valid_df, settings.sample_rows)["vector"], n_dims
        )
        if n_dims
        else np.ones((1, 1))
    )
    coder = Coder.fit(sample, max_norm or 1.0)

    vector_window = Window.partitionBy(xxhash64("vector"), "vector").orderBy("id")
    deduplicated_df = (
        valid_df.withColumn("copy_no", dense_rank().over(vector_window))
        .where(col("copy_no") <= settings.n_neighbours + 1)
        .withColumn("is_repeat", lag("id").over(vector_window).eqNullSafe(col("id")))
        .where("NOT is_repeat")
        .select("id", "vector")
    )
    encoded_df = settle(_with_codes(deduplicated_df, coder.row_codes, coder.width))
    return VectorIndex(encoded_df, encoded_df.count(), coder, settings)


def find_nearest_neighbours(
    index: VectorIndex,
    queries_df: DataFrame,
    *,
    radius: int | None = None,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top matches within Hamming distance ``radius``, which is estimated by default.

    The result has ``query_id``, a one-based ``rank``, ``vec_id``, the exact inner product as ``score``, and the
    ``hamming`` distance between the codes. Ties are broken by the smaller id, and the row with the query's own id
    is excluded. Queries with too few matches are retried with a growing radius, up to an exhaustive search.

    Queries are validated in the same way as indexed rows. If several share an id, the vector that sorts last is used.
    """
    pending_df, k = (
        _encode_queries(index, queries_df, vec_id, vector),
        index.settings.n_neighbours,
    )
    radius = (
        _estimate_radius(index, pending_df)
        if radius is None
        else min(max(radius, 0), CODE_BITS)
    )
    result_dfs = []
    while True:
        match_dfs = [
            settle(_probe_table(index, pending_df, table_idx, radius))
            for table_idx in range(min(N_TABLES, radius + 1))
        ]
        top_k_df = settle(_rank_matches(reduce(DataFrame.union, match_dfs), k))
        completed_df = top_k_df.where(col("rank") == k).select("query_id")
        pending_df = pending_df.join(
            completed_df, pending_df.id == completed_df.query_id, "left_anti"
        )
        if radius == CODE_BITS or pending_df.isEmpty():
            return reduce(DataFrame.union, result_dfs, top_k_df)
        result_dfs.append(top_k_df.join(completed_df, "query_id", "left_semi"))
        pending_df, radius = settle(pending_df), min(2 * radius + N_TABLES, CODE_BITS)


def measure_recall(
    index: VectorIndex,
    queries_df: DataFrame,
    results_df: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Evaluate the output of ``find_nearest_neighbours`` against a tiled brute-force search for ``queries_df``.

    For each ``query_id``, returns the number of true neighbours (``n_true``), how many were retrieved (``n_found``),
    the ``recall``, and the ``needed_radius`` to retrieve them all. Queries are validated and deduplicated as in a
    search, and those with no candidates are omitted. Other queries and duplicate rows in ``results_df`` are ignored.
    """
    exact_matches_df = _probe_table(
        index, _encode_queries(index, queries_df, vec_id, vector), 0, CODE_BITS
    )
    retrieved_df = results_df.select(
        "query_id", "vec_id", lit(True).alias("is_found")
    ).distinct()
    n_true = count("*")
    n_found = count("is_found")
    return (
        _rank_matches(exact_matches_df, index.settings.n_neighbours)
        .join(retrieved_df, ["query_id", "vec_id"], "left")
        .groupBy("query_id")
        .agg(
            n_true.alias("n_true"),
            n_found.alias("n_found"),
            (n_found / n_true).alias("recall"),
            F.max("hamming").alias("needed_radius"),
        )
    )


def _encode_queries(
    index: VectorIndex, queries_df: DataFrame, vec_id: str, vector: str
) -> DataFrame:
    coder = index.coder
    valid_df = _filter_valid_vectors(queries_df, vec_id, vector).withColumn(
        "vector", F.slice("vector", 1, coder.width)
    )
    return settle(
        _with_codes(
            deduplicate_latest(valid_df, ["id"], by=["vector"]),
            coder.query_codes,
            coder.width,
        )
    )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vector_type = (
        "array<float>" if dict(df.dtypes)[vector] == "array<float>" else "array<double>"
    )
    vectors_df = df.select(
        col(vec_id).cast("long").alias("id"),
        col(vector).cast(vector_type).alias("vector"),
    )
    # NaN sorts above infinity, and array_contains returns null if the value is absent and the array contains a null.
    return vectors_df.where(
        "id IS NOT NULL AND NOT array_contains(vector, float('-inf')) AND array_max(vector) < float('inf') "
        "AND (array_max(vector) > 0 OR array_min(vector) < 0)"
    )


def _sample_by_id_hash(df: DataFrame, sample_size: int) -> pa.Table:
    """Collect the rows with the lowest id hashes. Only ids are ranked, so each task sends only its sampled vectors."""
    sampled_ids_df = df.select("id").orderBy(xxhash64("id")).limit(sample_size)
    return (
        df.join(broadcast(sampled_ids_df), "id", "left_semi")
        .orderBy("id")
        .limit(sample_size)
        .toArrow()
    )


def _with_codes(
    df: DataFrame, encode: Callable[[np.ndarray], np.ndarray], n_dims: int
) -> DataFrame:
    def encode_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(encode(to_padded_matrix(vectors, n_dims)))

    return df.withColumn("code", arrow_udf(encode_batch, "long")("vector"))


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "hamming"
    ).where(col("rank") <= k)


def _estimate_radius(index: VectorIndex, queries_df: DataFrame) -> int:
    """Estimate the Hamming radius needed for the target recall, using a brute-force search on a sample of the queries."""
    coder, settings = index.coder, index.settings
    query_sample = _sample_by_id_hash(queries_df, settings.sample_queries)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _top_k_matches(
                query_sample,
                batch,
                lambda code: np.arange(len(batch)),
                coder,
                settings.n_neighbours,
            )

    true_neighbours_df = _rank_matches(
        index.rows.mapInArrow(search_batches, from_arrow_schema(_MATCH_SCHEMA)),
        settings.n_neighbours,
    )
    distances = true_neighbours_df.select("hamming").toArrow()["hamming"].to_numpy()
    if not len(distances):
        return CODE_BITS
    radius = int(np.quantile(distances, settings.recall, method="higher"))
    logger.info(
        "a radius of %d bits holds %.3f of the sample's true neighbours",
        radius,
        np.mean(distances <= radius),
    )
    return radius


def _probe_table(
    index: VectorIndex, queries_df: DataFrame, table_idx: int, radius: int
) -> DataFrame:
    """Probe one hash table and return each query's top matches from every tile it is routed to.

    Cells with too many rows or queries are split on the oversized side. A tile pairs one row split with one query split.
    """
    coder = index.coder
    k = index.settings.n_neighbours
    tile_size = max(index.settings.tile_values // coder.width, 1)
    cell_bits = min(
        math.ceil(math.log2(max(index.n_rows / tile_size, 1))), SUBSTRING_BITS
    )
    cell = shiftright("code", SUBSTRING_BITS * (table_idx + 1) - cell_bits).bitwiseAND(
        (1 << cell_bits) - 1
    )
    flip_masks = [
        mask
        for mask in range(1 << cell_bits)
        if mask.bit_count() <= substring_radius(radius, table_idx)
    ]
    index_df = index.rows.withColumn("cell", cell)
    probes_df = queries_df.withColumn(
        "flip", explode(from_json(lit(str(flip_masks)), "array<long>"))
    ).select(*queries_df.columns, cell.bitwiseXOR(col("flip")).alias("cell"))
    n_splits = ceil(count("*") / tile_size)
    index_splits_df = index_df.groupBy("cell").agg(n_splits.alias("n_down"))
    # Safe to broadcast: there are at most 2 ** SUBSTRING_BITS cells.
    grid_df = broadcast(
        probes_df.groupBy("cell")
        .agg(n_splits.alias("n_across"))
        .join(index_splits_df, "cell")
    )

    def group_by_tile(df: DataFrame, split_axis: str, replicate_axis: str):
        tile_coords = {
            split_axis: pmod(xxhash64("id"), f"n_{split_axis}"),
            replicate_axis: col(replicate_axis),
        }
        tile = struct(
            "cell",
            tile_coords["down"].alias("down"),
            tile_coords["across"].alias("across"),
        )
        replicated_df = df.join(grid_df, "cell").withColumn(
            replicate_axis, explode(sequence(lit(0), col(f"n_{replicate_axis}") - 1))
        )
        return replicated_df.select(tile.alias("tile"), "id", "vector", "code").groupBy(
            "tile"
        )

    def search_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return _MATCH_SCHEMA.empty_table()
        hash_table = SubstringTable(rows["code"].to_numpy(), table_idx, cell_bits)
        return pa.table(
            _top_k_matches(
                queries, rows, lambda code: hash_table.probe(code, radius), coder, k
            )
        )

    tiles = group_by_tile(probes_df, "across", "down").cogroup(
        group_by_tile(index_df, "down", "across")
    )
    return tiles.applyInArrow(search_tile, from_arrow_schema(_MATCH_SCHEMA))


def _top_k_matches(
    queries: pa.Table,
    rows: pa.Table,
    get_candidates: Callable[[int], np.ndarray],
    coder: Coder,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches among the rows that ``get_candidates`` selects for its code.

    A fast matrix product prunes rows that cannot be in the top ``k``. The rest are rescored by
    summing in component order, so that a score does not depend on where it was computed.
    """
    ids = rows["id"].to_numpy()
    codes = rows["code"].to_numpy()
    vectors = to_padded_matrix(rows["vector"], coder.width)
    query_ids = queries["id"].to_numpy()
    query_codes = queries["code"].to_numpy()
    match_indices, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
    for query_id, code, query in zip(
        query_ids,
        query_codes.tolist(),
        to_padded_matrix(queries["vector"], coder.width),
    ):
        candidates = get_candidates(code)
        candidates = candidates[ids[candidates] != query_id]
        if len(candidates) > k:
            approx_scores = (
                (vectors @ query)[candidates]
                if 2 * len(candidates) > len(ids)
                else vectors.take(candidates, axis=0) @ query
            )
            tolerance = _ROUNDING_TOLERANCE * coder.longest * np.linalg.norm(query)
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tolerance
            ]
        exact_scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        match_indices.append(candidates[top_k])
        scores.append(exact_scores[top_k])
    query_indices = np.repeat(
        np.arange(-1, len(query_ids)), [len(indices) for indices in match_indices]
    )
    match_indices = np.concatenate(match_indices)
    distances = hamming_distances(
        codes[match_indices], query_codes[query_indices]
    ).astype(np.int32)
    return pa.record_batch(
        [
            query_ids[query_indices],
            ids[match_indices],
            np.concatenate(scores),
            distances,
        ],
        _MATCH_SCHEMA,
    )
