"""Rider accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.operators.groups import linked_groups
from spokeline.plans.layers import AS_OF, users_valid


def linked_accounts(users: DataFrame) -> DataFrame:
    """Accounts in groups of two or more: user_id, group_id, accounts."""
    contacts = users.select("user_id", F.explode(F.array(
        F.concat(F.lit("email "), "email"), F.concat(F.lit("phone "), "phone"))).alias("contact"))
    groups = linked_groups(contacts, "user_id", "contact")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes.hint("merge"), "group_id").select("user_id", "group_id", "accounts")


def linked_rider_accounts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Groups of rider accounts that share e-mail addresses or phone numbers."""
    return linked_accounts(users_valid(spark, tables_dir, as_of))
