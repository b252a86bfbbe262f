"""Match spelling variants of gym names to registered gyms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, count, regexp_replace, zeroifnull


def match_misspelled_names(names: DataFrame, gyms: DataFrame) -> DataFrame:
    """Return the rows whose ``gym_name`` is not in the registry, with ``likely_gym`` and ``n_candidates``.

    ``names`` must be unique on ``gym_name``. A candidate is a registered name that differs only in
    case, accents, Unicode normalization or whitespace; ``likely_gym`` is the first in sort order.
    """
    match_key = collate(
        regexp_replace("gym_name", r"[\s\p{Z}]+", ""), "UNICODE_CI_AI"
    ).alias("loosely")
    unregistered = names.join(gyms, "gym_name", "left_anti").select("*", match_key)
    candidates = gyms.groupBy(match_key).agg(
        F.min("gym_name").alias("likely_gym"), count("*").alias("n_candidates")
    )
    matched = unregistered.join(candidates, "loosely", "left")
    return matched.select(
        *names.columns, "likely_gym", zeroifnull("n_candidates").alias("n_candidates")
    )
