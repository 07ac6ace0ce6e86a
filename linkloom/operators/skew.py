"""A many-to-one join that handles data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from linkloom.functions.names import column
from linkloom.runtime.splits import estimate_size_bytes, get_shuffle_partitions

MAX_HOT_KEYS = 1000
MAX_SALTS = 4096


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, with the same result as a regular left, inner, semi or anti join.

    A lookup table within the session's broadcast threshold is broadcast, avoiding a skewed shuffle.
    Otherwise, hot keys are salted with a hash of ``spread_by`` to distribute their rows across tasks,
    and only their lookup rows are replicated. Detecting hot keys takes one scan of the join keys in
    ``df``. Pass ``key_source`` to scan a cheaper DataFrame with the same keys instead.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a {how} join would return the copied lookup rows")
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)

    num_salts = min(get_shuffle_partitions(df), MAX_SALTS)
    hashes = _find_hot_key_hashes(
        df if key_source is None else key_source,
        join_keys,
        min(4 * num_salts, MAX_HOT_KEYS),
    )
    is_hot_key = xxhash64(*map(column, join_keys)).isin(hashes)
    row_salt = when(
        is_hot_key, pmod(F.hash(*map(column, spread_by)), lit(num_salts))
    ).otherwise(0)
    lookup_salt = explode(
        sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    )
    aligned_df = lookup_df.withColumns(
        {name: column(name).cast(df.schema[name].dataType) for name in join_keys}
    )
    joined_df = df.withColumn("__salt", row_salt).join(
        aligned_df.withColumn("__salt", lookup_salt), [*join_keys, "__salt"], how
    )
    return joined_df.drop("__salt")


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], max_keys: int
) -> list[int]:
    """Return up to ``max_keys`` key hashes, including every key with a frequency above ``1 / max_keys``."""
    hashes_df = df.select(xxhash64(*map(column, keys)).alias("key"))
    return hashes_df.freqItems(["key"], 1 / max_keys).first()[0]
