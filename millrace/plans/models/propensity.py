"""Propensity model for whether an appliance order is paired with an electronic order.

The probability is the overall pairing rate plus an appliance effect and a user effect. Each effect
is the mean residual of the preceding terms, shrunk towards zero to avoid overfitting groups with
few orders.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.skew import salted_lookup_join

# Shrinkage per feature column: the order count at which the mean residual gets half weight.
_SHRINKAGE = {"label": 8, "record_key": 40}


@dataclass(frozen=True)
class PairingModel:
    """A model stored at `path` as a `base` rate table and one effects table per feature column."""

    spark: SparkSession
    path: str

    def fit(self, orders_df: DataFrame) -> None:
        """Fit the model on appliance orders with a `paired` flag and save it."""
        base_rate = (F.count_if("paired") + 1) / (F.count("*") + 2)
        orders_df.agg(base_rate.alias("rate")).write.parquet(f"{self.path}/base")
        scored_df = self._with_base(orders_df)
        for column, shrinkage in _SHRINKAGE.items():
            residual = F.col("paired").cast("double") - F.col("probability")
            effect = F.sum(residual) / (F.count("*") + shrinkage)
            effects_df = scored_df.groupBy(column).agg(effect.alias("effect"))
            effects_df.write.parquet(f"{self.path}/{column}")
            scored_df = self._with_effect(scored_df, column)

    def score(self, orders_df: DataFrame) -> DataFrame:
        """Add `probability` to appliance orders. Unseen appliances and users get a zero effect."""
        scored_df = self._with_base(orders_df)
        for column in _SHRINKAGE:
            scored_df = self._with_effect(scored_df, column)
        return scored_df

    def _with_base(self, orders_df: DataFrame) -> DataFrame:
        base_rate_df = self.spark.read.schema("rate double").parquet(
            f"{self.path}/base"
        )
        return orders_df.withColumn("probability", base_rate_df.scalar())

    def _with_effect(self, orders_df: DataFrame, column: str) -> DataFrame:
        schema = f"{column} string, effect double"
        effects_df = self.spark.read.schema(schema).parquet(f"{self.path}/{column}")
        adjusted = F.col("probability") + F.zeroifnull("effect")
        clipped = F.least(F.greatest(adjusted, F.lit(0.0)), F.lit(1.0))
        return (
            salted_lookup_join(orders_df, effects_df, [column])
            .withColumn("probability", clipped)
            .drop("effect")
        )


def compute_mean_squared_errors(
    scored_df: DataFrame, train_df: DataFrame
) -> dict[str, float | None]:
    """Compute the mean squared error of the model and of a smoothed per-appliance rate baseline."""
    outcome = F.col("paired").cast("double")
    n_orders = F.count("*").alias("n_orders")
    n_paired = F.sum(outcome).alias("n_paired")
    rates_df = train_df.groupBy(F.struct("label").alias("appliance")).agg(
        ((F.sum(outcome) + 1) / (F.count("*") + 2)).alias("rate")
    )
    outcomes_df = scored_df.groupBy(F.struct("label").alias("appliance")).agg(
        n_orders, n_paired, F.sum((F.col("probability") - outcome) ** 2).alias("error")
    )
    rate = F.coalesce("rate", F.lit(0.5))
    n_unpaired = F.col("n_orders") - F.col("n_paired")
    baseline_error = F.col("n_paired") * (1 - rate) ** 2 + n_unpaired * rate**2
    errors_df = outcomes_df.join(rates_df, "appliance", "left").agg(
        (F.sum("error") / F.sum("n_orders")).alias("model"),
        (F.sum(baseline_error) / F.sum("n_orders")).alias("appliance_rate"),
    )
    return errors_df.first().asDict()
