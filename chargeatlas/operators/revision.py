"""Incremental refresh of a stored per-key result after some keys receive new rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# A hash table of this many integers takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def recompute_changed_keys(
    existing: DataFrame,
    inputs: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    changed_keys: DataFrame,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``compute(inputs)``, assuming ``existing`` is up to date except for ``changed_keys``.

    If the changed keys are few enough to broadcast, only their inputs are shuffled and the other
    existing rows are passed through. Otherwise every key is recomputed. ``changed_keys`` is
    counted, so it should be backed by files.
    """
    if changed_keys.count() > max_keys:
        return compute(inputs)
    keys = broadcast(changed_keys.distinct())
    recomputed = compute(inputs.join(keys, keys.columns, "semi"))
    return recomputed.unionByName(existing.join(keys, keys.columns, "anti"))
