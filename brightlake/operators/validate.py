"""Rule-based validation: every row is kept, either valid or quarantined with its reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_TYPES = [
    "page_view", "search", "product_view", "add_to_cart", "remove_from_cart",
    "checkout_start", "purchase", "login", "signup", "error",
]


def click_rules(event_types: Sequence[str] = EVENT_TYPES) -> dict[str, Column]:
    """The named checks a clickstream event must pass to reach silver."""
    return {
        "well_formed": F.col("body_ok"),
        "has_id": F.col("event_id").isNotNull(),
        "has_ts": F.col("ts").isNotNull(),
        "has_device": F.col("anonymous_id").isNotNull(),
        "known_type": F.col("event_type").isin(*event_types),
        "non_negative_value": F.col("value").isNull() | (F.col("value") >= 0),
    }


def with_reasons(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``reasons`` (failed rule names, sorted; a null outcome fails) and ``valid``."""
    failed = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()]
    return (df.withColumn("reasons", F.array_sort(F.array_compact(F.array(*failed))))
            .withColumn("valid", F.size("reasons") == 0))


def split_valid(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows); together they are exactly the input."""
    checked = with_reasons(df, rules)
    return checked.filter("valid"), checked.filter("NOT valid")
