"""What changed between two releases of a table with a unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_releases(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that were added, removed or changed from ``old`` to ``new``, which have the same columns.

    ``changed_columns`` names the differing columns of a changed row, in the
    table's order and joined by commas.  Two NULLs are equal; text is compared exactly.
    """
    values = [c for c in new.columns if c != key]
    sides = [release.select(key, F.struct(*values).alias(side)) for release, side in ((old, "old"), (new, "new"))]
    differing = F.array_join(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]), ",")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(differing != "", "changed"))
    return (sides[0].join(sides[1], key, "full")
            .select(key, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
            .where("change is not null"))
