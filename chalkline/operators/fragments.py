"""Substring matching of many rules against many names.

Testing every rule against every name would be a cross join. Instead, candidate
substrings are extracted only where a fragment's prefix matches, and only at the
lengths of the fragments with that prefix, then equi-joined to the fragments. The
cost per name depends on its length, not on the number of rules.

Strings are sliced as UTF-8 bytes, which gives the same matches as slicing by
character and allows constant-time indexing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, length, min_by, struct

from chalkline.operators.lookup import lookup_join

# Each fragment is indexed by its longest prefix with one of these lengths.
_PREFIX_LENGTHS = (0, 1, 2, 4, 8)


def match_fragments(
    names: DataFrame,
    rules: DataFrame,
    *,
    name: str,
    priority: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per name that contains at least one rule's ``fragment`` as a literal substring.

    ``names`` must be unique on ``within`` and ``name``. A rule applies only to names with
    the same ``within`` values. The result has those columns, ``n_matches``, and ``rule``:
    a struct of the remaining columns of the matching rule with the lowest ``priority``.
    """
    payload_columns = [
        column for column in rules.columns if column not in (*within, "fragment")
    ]
    rules = rules.withColumn("fragment", col("fragment").cast("binary"))
    fragments = rules.groupBy(*within, "fragment").agg(
        count("*").alias("n_rules"),
        min_by(struct(*payload_columns), priority).alias("rule"),
    )
    candidates = _candidate_substrings(names.select(*within, name), rules, name, within)
    matches = lookup_join(
        candidates, fragments, [*within, "fragment"], spread_by=[name], how="inner"
    )
    return matches.groupBy(*within, name).agg(
        F.sum("n_rules").alias("n_matches"),
        min_by("rule", f"rule.{priority}").alias("rule"),
    )


def _candidate_substrings(
    names: DataFrame, rules: DataFrame, name: str, within: Sequence[str]
) -> DataFrame:
    """Return the distinct substrings of each name that match a fragment's prefix and length."""
    prefix_lengths_sql = f"array{_PREFIX_LENGTHS}"
    prefixes = rules.selectExpr(
        *within,
        f"left(fragment, array_max(filter({prefix_lengths_sql}, width -> width <= length(fragment)))) AS opening",
        "length(fragment) AS fragment_length",
    ).distinct()
    used_lengths = prefixes.agg(collect_set(length("opening"))).scalar()
    ngrams = (
        names.withColumns({"bytes": col(name).cast("binary"), "widths": used_lengths})
        .withColumn(
            "width", expr("explode(filter(widths, width -> width <= length(bytes)))")
        )
        .withColumn(
            "start",
            expr("explode(sequence(1, if(width = 0, 1, length(bytes) - width + 1)))"),
        )
        .withColumn("opening", expr("substring(bytes, start, width)"))
    )
    prefix_matches = lookup_join(
        ngrams, prefixes, [*within, "opening"], spread_by=[name], how="inner"
    )
    return prefix_matches.selectExpr(
        *within, name, "substring(bytes, start, fragment_length) AS fragment"
    ).distinct()
