"""Temperature-based sampling of data sources.

A source with a fraction p of all tokens gets a weight proportional to
``p ** exponent``: 1 keeps the natural distribution and 0 weights all sources equally. The
exponent is lowered by bisection until the mixture reaches the target entropy or a
small source would exceed the epoch limit.

Whole documents are then sampled to match the weights. Each source's documents are hashed
into blocks, the blocks are reshuffled for every epoch, and the resulting sequence is
truncated at the source's token budget. Only the per-block totals are sorted across a
source, so no task has to process a large source in units bigger than a block.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from chalkline.llm.frames import settle, unique_column_name, text_or_empty
from chalkline.operators.computed import with_computed_column

_BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a mixture.

    ``budget`` is the number of tokens to sample, as a multiple of the corpus size. ``evenness``
    is the target entropy of the weights, as a fraction of the maximum entropy.
    No source is sampled for more than ``max_epochs`` epochs, even if that means missing the
    target. Each source is split into ``n_blocks`` blocks, or more if needed to keep the largest
    source's blocks at about ``block_tokens`` tokens. ``seed`` controls the shuffling.

    With ``fill``, the budget is a lower bound: once the weights are fixed, as many
    tokens are sampled as ``max_epochs`` allows.
    """

    budget: float = 1.0
    evenness: float = 0.95
    max_epochs: float = 4.0
    n_blocks: int = 4096
    block_tokens: int = 1 << 24
    seed: int = 0
    fill: bool = False

    def __post_init__(self):
        if not (0 < self.budget <= self.max_epochs and 0 <= self.evenness <= 1):
            raise ValueError("needs 0 < budget <= max_epochs and 0 <= evenness <= 1")
        if min(self.n_blocks, self.block_tokens) < 1:
            raise ValueError("needs at least one block of at least one token")


def count_words(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a token estimate that needs no vocabulary."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def solve_exponent(source_sizes: Mapping[int, int], mixture: Mixture) -> float:
    """Find the sampling exponent, given a mapping from token count to the number of sources of that size.

    Returns 1 if the natural distribution already meets the target entropy.
    """
    sizes, n_sources = np.array(sorted(source_sizes.items()), float).T

    def is_within_limits(exponent: float) -> bool:
        weights = sizes**exponent / (n_sources @ sizes**exponent)
        entropy = -n_sources @ (weights * np.log(weights))
        epochs = mixture.budget * (n_sources @ sizes) * weights / sizes
        return (
            entropy < mixture.evenness * np.log(n_sources.sum())
            and epochs.max() <= mixture.max_epochs
        )

    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if is_within_limits(mid) else (mid, high)
    return high


def mix_sources(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    *,
    tokens: str | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample the mixture, returning each row of ``docs`` once per epoch that selects it (possibly none).

    ``tokens`` names a column of token counts; by default the text's word count is
    used. Each source ends up within half a document of its budget. Adds the source's
    ``weight``, a zero-based ``epoch``, and a ``position`` between 0 and 1. When sorted by
    ``position``, any contiguous range of the result contains the sources in proportion to their weights.

    A null source is treated as a source of its own. Rows with no tokens, such as null or empty
    texts, are never sampled. Rows with null or duplicate ids are counted separately. The sample is
    independent of row order and partitioning, except among rows with the same id, token count
    and text. Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    key_col, block_col, size_col, plan_col, offset_col, epoch_start_col = (
        unique_column_name(docs, name)
        for name in ("source", "block", "size", "plan", "offset", "turn")
    )
    sized_df = with_computed_column(
        docs,
        size_col,
        greatest(col(tokens).cast("long"), lit(0)) if tokens else count_words(text),
    )
    # Include the text in the hash to spread rows with duplicate or null ids across blocks.
    doc_hash = xxhash64(
        lit(mixture.seed), doc_id, size_col, *([text] if text in docs.columns else [])
    )
    source_key = coalesce(concat(lit("="), col(source).cast("string")), lit(""))
    keyed_df = sized_df.withColumn(key_col, source_key).filter(col(size_col) > 0)
    hashes_df = settle(
        keyed_df.select(key_col, doc_hash, size_col).toDF("source", "draw", "tokens")
    )
    max_source_tokens = (
        hashes_df.groupBy("source")
        .agg(F.sum("tokens").alias("total"))
        .agg(F.max("total"))
        .first()[0]
        or 0
    )
    n_blocks = lit(
        max(mixture.n_blocks, math.ceil(max_source_tokens / mixture.block_tokens))
    )
    blocks_df = hashes_df.groupBy("source", pmod("draw", n_blocks).alias("block")).agg(
        F.sum("tokens").alias("tokens")
    )

    block_window = (
        Window.partitionBy(key_col, block_col)
        .orderBy(doc_hash)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    doc_midpoint = col(epoch_start_col)["start"] + col(offset_col) + col(size_col) / 2
    budget = col(plan_col)["budget"]
    return (
        keyed_df.withColumn(block_col, pmod(doc_hash, n_blocks))
        .join(
            _plan_blocks(blocks_df, mixture).toDF(key_col, block_col, plan_col),
            [key_col, block_col],
        )
        .withColumn(offset_col, F.sum(size_col).over(block_window) - col(size_col))
        .withColumn(epoch_start_col, explode(col(plan_col)["turns"]))
        .filter(doc_midpoint < budget)
        .withColumns(
            {
                "weight": col(plan_col)["weight"],
                "epoch": col(epoch_start_col)["epoch"],
                "position": doc_midpoint / budget,
            }
        )
        .drop(key_col, block_col, size_col, plan_col, offset_col, epoch_start_col)
    )


def _plan_blocks(blocks_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each sampled block with its source's weight and budget, and its starting token offset in each epoch."""
    # Group sources by size before collecting, so the driver receives at most sqrt(2 * total tokens) rows.
    totals_df = blocks_df.groupBy("source").agg(F.sum("tokens").alias("total"))
    source_sizes = dict(totals_df.groupBy("total").count().collect()) or {1: 1}
    exponent = solve_exponent(source_sizes, mixture)
    normalizer = sum(
        n_sources * total**exponent for total, n_sources in sorted(source_sizes.items())
    )
    target_tokens = mixture.budget * sum(
        n_sources * total for total, n_sources in source_sizes.items()
    )
    if mixture.fill:
        # The smallest source is repeated most often, so it reaches max_epochs first.
        target_tokens = (
            mixture.max_epochs * normalizer * min(source_sizes) ** (1 - exponent)
        )

    total = col("total")
    budget = col("budget")
    epoch = col("epoch")
    shuffle_key = xxhash64(lit(mixture.seed), "source", epoch, "block")
    source_window = Window.partitionBy("source").orderBy(epoch, shuffle_key, "block")
    # Materialize the plan to drop its partitioning by source, which the join would otherwise propagate to the documents.
    return settle(
        blocks_df.withColumn(
            "total", F.sum("tokens").over(Window.partitionBy("source"))
        )
        .withColumn("weight", F.pow(total, exponent) / normalizer)
        .withColumn("budget", F.round(col("weight") * target_tokens).cast("long"))
        .filter(budget > 0)
        .withColumn(
            "epoch", explode(sequence(lit(0), ceil(budget / total).cast("int") - 1))
        )
        .withColumn("start", F.sum("tokens").over(source_window) - col("tokens"))
        .filter(col("start") < budget)
        .groupBy("source", "block", "weight", "budget")
        .agg(collect_list(struct(epoch, "start")).alias("turns"))
        .select("source", "block", struct("weight", "budget", "turns").alias("plan"))
    )
