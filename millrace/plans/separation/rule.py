"""Parsing and filtering rule for messages with order numbers above a cutoff."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import substring_after, to_long
from millrace.operators.tables import filter_table, map_table
from millrace.plans.shop import ORDER_CUTOFF, ORDER_PREFIX


@dataclass(frozen=True)
class OrderNumberRule:
    """Match messages consisting of `prefix` followed by an integer greater than `cutoff`.

    A prefixed message whose suffix is not a valid integer is malformed. It is filtered out, or
    fails the job if `strict` is set.
    """

    prefix: str = ORDER_PREFIX
    cutoff: int = ORDER_CUTOFF
    strict: bool = False

    def is_prefixed(self) -> Column:
        """Check whether the payload starts with the prefix (case-sensitive, without trimming)."""
        return F.col("payload").startswith(self.prefix)

    def rest(self) -> Column:
        """Return the substring after the prefix."""
        return substring_after(F.col("payload"), self.prefix)

    def number(self) -> Column:
        """Parse the order number, returning null if the message has none."""
        return F.when(self.is_prefixed(), to_long(self.rest(), strict=self.strict))

    def passes(self) -> Column:
        """Check whether the number exceeds the cutoff. The prefix predicate can be pushed down to Parquet."""
        return self.is_prefixed() & (self.number() > self.cutoff)

    def is_malformed(self) -> Column:
        """Check whether the message has the prefix but its suffix is not a valid integer."""
        return self.is_prefixed() & to_long(self.rest()).isNull()

    def stages(self) -> dict[str, Column]:
        """Return the predicate for each filter stage, from least to most selective."""
        return {
            "read": F.lit(True),
            "prefixed": self.is_prefixed(),
            "numeric": self.number().isNotNull(),
            "passed": self.passes(),
        }

    def on_stream(self, messages: DataFrame) -> DataFrame:
        """Return matching records with the raw order number string as the payload."""
        return messages.filter(self.passes()).withColumn("payload", self.rest())

    def on_table(self, changelog: DataFrame) -> DataFrame:
        """Apply the rule as in `on_stream`, but convert non-matching updates to tombstones."""
        return map_table(filter_table(changelog, self.passes()), self.rest())
