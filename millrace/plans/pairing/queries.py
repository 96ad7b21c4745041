"""Queries that run the order join and its reports on a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import joins
from millrace.plans.pairing import jobs, pairs, reports
from millrace.plans.shop import JOIN_WINDOW, FIXED_CLOCK_MS, load, table_path
from millrace.plans.workspace import Workspace
from millrace.streaming.runner import await_termination

_ORDER_LOGS = ("appliance_orders", "user_electronic_orders")
_USER_LOG = "user_updates"
_WINDOW_SECONDS = (60, 300, 900, 1800, 3600, 7200)


def combined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming join's latest record per pair, with the point-in-time user name."""
    workspace = Workspace(spark)
    sources = _table_paths(data_dir, *_ORDER_LOGS, _USER_LOG)
    await_termination(
        jobs.combine_orders(
            spark, *sources, workspace.output, workspace.run, clock_ms=FIXED_CLOCK_MS
        )
    )
    return _flatten_orders(workspace.latest(*pairs.PAIR_KEY))


def join_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `combined_orders`, computed as a batch backfill."""
    log_dfs = (load(spark, data_dir, table) for table in (*_ORDER_LOGS, _USER_LOG))
    pairs_df = pairs.pairs_with_users(*log_dfs, JOIN_WINDOW)
    return _flatten_orders(pairs.build_enriched_orders(pairs_df, FIXED_CLOCK_MS))


def join_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's combined order before user enrichment, with the default user name."""
    pairs_df = joins.interval_join(
        *pairs.load_join_inputs(spark, data_dir), JOIN_WINDOW
    )
    payload = pairs.build_combined_order(FIXED_CLOCK_MS).alias("payload")
    return _flatten_orders(pairs_df.select(*pairs.pair_columns(), payload)).drop(
        "has_user"
    )


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join appliance and electronic orders placed by the same user within 30 minutes."""
    return pairs.select_pair_details(
        joins.interval_join(*pairs.load_join_inputs(spark, data_dir), JOIN_WINDOW)
    )


def recent_order_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order pairs from a streaming join that retains only one day of state."""
    workspace = Workspace(spark)
    sources = _table_paths(data_dir, *_ORDER_LOGS)
    await_termination(
        jobs.pair_recent_orders(
            spark, *sources, workspace.output, workspace.quarantine, workspace.run
        )
    )
    return workspace.rows()


def combined_orders_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pairs that matched no user, with the cause and the backfilled name."""
    workspace = Workspace(spark)
    sources = _table_paths(data_dir, *_ORDER_LOGS, _USER_LOG)
    jobs.backfill_combined_orders(spark, *sources, workspace.output)
    jobs.repair_combined_orders(
        spark, table_path(data_dir, _USER_LOG), workspace.output
    )
    unmatched_df = workspace.table().filter(~F.col("has_user"))
    return unmatched_df.select(
        *pairs.PAIR_KEY, "record_key", "cause", "repair_seq", "user_name"
    )


def combined_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pair counts and totals of the electronics sold with each appliance."""
    workspace = Workspace(spark)
    sources = _table_paths(data_dir, *_ORDER_LOGS)
    await_termination(
        jobs.total_combined_orders(spark, *sources, workspace.output, workspace.run)
    )
    return workspace.table()


def user_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's shopping sessions, split by inactivity gaps of more than 30 minutes."""
    workspace = Workspace(spark)
    await_termination(
        jobs.sessionize_orders(
            spark,
            *_table_paths(data_dir, *_ORDER_LOGS),
            workspace.output,
            workspace.run
        )
    )
    return workspace.table()


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appliance and electronic orders that have no match in the join."""
    return reports.find_unmatched_orders(
        *pairs.load_join_inputs(spark, data_dir), JOIN_WINDOW
    )


def appliance_attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appliance's electronics attach rate and the total value of attached orders."""
    return reports.compute_attach_rates(
        *pairs.load_join_inputs(spark, data_dir), JOIN_WINDOW
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five electronics bought with each appliance, ranked by distinct users."""
    return reports.rank_bought_together(
        *pairs.load_join_inputs(spark, data_dir), JOIN_WINDOW, places=5
    )


def join_window_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and matched orders for join windows from one minute to two hours."""
    return reports.count_pairs_by_join_window(
        *pairs.load_join_inputs(spark, data_dir), _WINDOW_SECONDS
    )


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paired order with its connected component in the graph of order pairs."""
    members_df = joins.linked_groups(
        *pairs.load_join_inputs(spark, data_dir), JOIN_WINDOW
    )
    return members_df.select(
        pairs.side_name(), "seq", "record_key", "group_id", "group_size"
    )


def _table_paths(data_dir: str, *tables: str) -> list[str]:
    return [table_path(data_dir, table) for table in tables]


def _flatten_orders(orders_df: DataFrame) -> DataFrame:
    has_user = F.col("payload").isNotNull().alias("has_user")
    flattened_df = orders_df.select(
        *pairs.PAIR_KEY, "record_key", "ts_ms", has_user, "payload.*"
    )
    return flattened_df.withColumnRenamed("time", "time_ms")
