"""Type 1 upsert of keyed rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when update rows repeat a merge key."""


def assert_unique(df: DataFrame, keys: list[str], what: str = "updates") -> None:
    """Fail when two rows share a key; NULL key values are equal here."""
    assert_all_unique({what: (df, keys)})


def assert_all_unique(tables: dict[str, tuple[DataFrame, list[str]]]) -> None:
    """Check several keyed tables in one job; fail naming the first repeated key.

    Each table is grouped by its key with a partial count before the shuffle,
    so only repeated keys travel to the driver, and at most one of them.
    """
    checks = [
        df.groupBy(*keys)
        .count()
        .where(F.col("count") > 1)
        .select(F.lit(name).alias("table"), F.to_json(F.struct(*keys)).alias("key"))
        for name, (df, keys) in tables.items()
    ]
    repeated = reduce(DataFrame.unionByName, checks).limit(1).collect()
    if repeated:
        raise DuplicateKeyError(f"{repeated[0]['table']} repeat the key {repeated[0]['key']}")


def upsert(target: DataFrame | None, updates: DataFrame, keys: list[str], check_unique: bool = True) -> DataFrame:
    """Replace matching target rows whole by the update rows, insert new keys.

    Keys match null-safely, so a NULL key replaces a NULL key. Nothing is
    deleted. The anti join ships only the update keys: when the batch is small,
    adaptive execution broadcasts them and the target is never shuffled.
    """
    if check_unique:
        assert_unique(updates, keys)
    if target is None:
        return updates
    update_keys = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    condition = reduce(
        lambda acc, k: acc & F.col(k).eqNullSafe(F.col(f"_u_{k}")),
        keys[1:],
        F.col(keys[0]).eqNullSafe(F.col(f"_u_{keys[0]}")),
    )
    kept = target.join(update_keys, condition, "left_anti")
    return kept.unionByName(updates.select(*target.columns))
