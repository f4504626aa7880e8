"""Joins between a large table with potentially skewed join keys and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from stayline.plans.workspace import pinned

BROADCAST_SETTING = "spark.stayline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Target number of rows per salt bucket of a join key.
ROWS_PER_SALT = 1_000_000
# Any key excluded by this limit accounts for less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 100_000

_ROW_OVERHEAD_BYTES = 32


def broadcast_limit(df: DataFrame) -> int:
    """The most bytes that may be sent to every executor, from ``spark.stayline.broadcastBytes``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast threshold. This scans ``df``, so it should be cheap to reread."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit(df)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, broadcasting the lookup table if it fits and salting otherwise.

    ``how`` is ``"left"`` or ``"inner"``. ``spread_by`` names the column of ``df`` used to derive
    the salt. It should vary within a join key, as the row id does.
    """
    lookup_df = pinned(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df``, including null, across multiple tasks.

    Only the ``lookup_df`` rows for hot keys are replicated, once per salt value.
    """
    key_hash = xxhash64(*join_keys).alias("_key_hash")
    hot_keys_df = pinned(
        df.groupBy(key_hash)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.select("*", key_hash).join(
            broadcast(hot_keys_df), "_key_hash", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key_hash", "_salts")

    salted_df = with_salt(df, pmod(xxhash64(spread_by), num_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
