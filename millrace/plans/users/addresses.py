"""Group accounts into connected components based on shared addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.components import connected_components
from millrace.operators.records import drop_incomplete_records
from millrace.operators.skew import salted_lookup_join
from millrace.session import truncate_lineage


def group_accounts_by_address(changelog: DataFrame) -> DataFrame:
    """Return each account key with its `group_id` (the group's minimum `seq`) and `group_size`.

    Accounts are linked by any current or past address. Null and empty addresses are ignored.
    """
    address = F.nullif("payload.address", F.lit("")).alias("address")
    updates = drop_incomplete_records(changelog).select("record_key", "seq", address)
    accounts = truncate_lineage(
        updates.groupBy("record_key").agg(F.min("seq").alias("node"))
    )
    components = connected_components(_build_address_edges(updates, accounts))
    members = accounts.join(components, "node", "left")
    members = truncate_lineage(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_lookup_join(members, groups, ["component"]).select(
        "record_key", "group_id", "group_size"
    )


def _build_address_edges(updates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build an edge from each account to the lowest node ID at each of its addresses.

    This star topology yields the same components as linking all pairs, but needs only one edge
    per account and address, even when a third of all accounts share an address.
    """
    addresses = updates.select("record_key", "address").dropna().distinct()
    addresses = truncate_lineage(
        salted_lookup_join(addresses, accounts, ["record_key"]).select(
            "address", "node"
        )
    )
    min_nodes = addresses.groupBy("address").agg(F.min("node").alias("a"))
    return salted_lookup_join(addresses, min_nodes, ["address"]).select(
        "a", F.col("node").alias("b")
    )
