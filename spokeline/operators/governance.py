"""Column masking and row-level visibility by role.

These transform data for a reader; they are not a security boundary by themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASK = "***MASKED***"
CLEAR_ROLES = frozenset({"ACCOUNTADMIN"})


def mask_columns(df: DataFrame, columns: Iterable[str], role: str,
                 clear_roles: Iterable[str] = CLEAR_ROLES, mask: str = MASK) -> DataFrame:
    """Replace each column with `mask` (NULLs too) unless `role` is a clear role (exact case)."""
    if role in set(clear_roles):
        return df
    return df.withColumns({c: F.lit(mask).cast(df.schema[c].dataType) for c in columns})


def rows_matching_role(df: DataFrame, column: str, role: str, bypass: Iterable[str] = ()) -> DataFrame:
    """Rows whose `column` equals the role name exactly; NULL never matches. Roles in `bypass`
    see every row."""
    if role in set(bypass):
        return df
    return df.filter(F.col(column) == F.lit(role))


def scope_by_grants(df: DataFrame, grants: DataFrame, role: str,
                    scopes: Mapping[str, str], wildcard: str = "*") -> DataFrame:
    """Rows visible to `role`: some grant of that role names a scope in `scopes`
    (scope -> column) with a value equal to the row's column, or the wildcard.

    Comparisons are exact; NULL matches nothing but the wildcard; repeated grants change
    nothing. Each scope is one equality join; the wildcard is looked up once.
    """
    g = grants.filter((F.col("role") == F.lit(role)) & F.col("scope").isin(*scopes))
    seen, visible = df, g.filter(F.col("value") == F.lit(wildcard)).exists()
    for i, (scope, column) in enumerate(scopes.items()):
        values = g.filter(F.col("scope") == F.lit(scope)).select(F.col("value").alias(f"__granted{i}")).distinct()
        seen = seen.join(values, df[column] == values[f"__granted{i}"], "left")
        visible = visible | F.col(f"__granted{i}").isNotNull()
    return seen.filter(visible).select(*[df[c] for c in df.columns])
