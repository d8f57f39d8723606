"""Data quality checks to run on policy records before analysis."""

import functools
import itertools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType

from floodrate.functions.geography import flood_zone_type, is_tract_code
from floodrate.functions.rates import RATES, all_rates_zero, uses_new_method
from floodrate.sources.sinks import quote_identifier

VALIDATED_COLUMNS = (
    "id",
    "censusTract",
    "ratedFloodZone",
    "policyEffectiveDate",
    "policyTerminationDate",
    "originalNBDate",
    "policyCost",
)


def deduplicate_records(policies: DataFrame) -> DataFrame:
    """Deduplicate records that differ only in ``id``, keeping the smallest id and adding a ``copy_count``."""
    dedup_keys = [quote_identifier(name) for name in policies.columns if name != "id"]
    deduplicated = policies.groupBy(*dedup_keys).agg(
        F.min("id").alias("id"), count("*").alias("copy_count")
    )
    return deduplicated.select(*map(quote_identifier, policies.columns), "copy_count")


def split_by_validity(policies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid records unchanged, and the invalid ones with a ``reasons`` column listing every failed rule."""
    effective_date = col("policyEffectiveDate")
    inception_date = col("originalNBDate")

    def is_true(condition: Column) -> Column:
        return condition.eqNullSafe(True)

    violations = {
        "bad_tract": ~is_true(is_tract_code(col("censusTract"))),
        "no_zone": ~is_true(col("ratedFloodZone") != ""),
        "no_date": effective_date.isNull() | inception_date.isNull(),
        "bad_term": is_true(col("policyTerminationDate") <= effective_date),
        "late_inception": is_true(inception_date > effective_date),
        "bad_cost": ~is_true(col("policyCost") > 0),
    }
    is_invalid = functools.reduce(operator.or_, violations.values())
    reasons = array_compact(
        array(*(when(violation, name) for name, violation in violations.items()))
    )
    return policies.filter(~is_invalid), policies.filter(is_invalid).withColumn(
        "reasons", reasons
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a flat table: row, null, empty-string and exact distinct counts, plus min and max.

    Columns of the same type are unpivoted and counted by value together, so each column is scanned once and frequent
    values are partially aggregated before the shuffle.
    """
    columns_by_type: dict[DataType, list[str]] = {}
    for field in df.schema:
        columns_by_type.setdefault(field.dataType, []).append(field.name)
    profiles = (
        _profile_columns_of_type(df, columns, data_type)
        for data_type, columns in columns_by_type.items()
    )
    return functools.reduce(DataFrame.union, profiles)


def _profile_columns_of_type(
    df: DataFrame, columns: Sequence[str], data_type: DataType
) -> DataFrame:
    value, frequency = col("value"), col("count")
    value_counts = (
        df.unpivot([], list(map(quote_identifier, columns)), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count placeholder rows keep every column in the profile even when the table is empty.
    placeholders = df.sparkSession.tvf.explode(lit(columns)).select(
        "*", lit(None).cast(data_type), lit(0)
    )
    is_empty = value == "" if isinstance(data_type, StringType) else lit(False)
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(when(is_empty, frequency).otherwise(0)).alias("empty_count"),
            count(value).alias("distinct_count"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
        )
    )


def compute_filter_funnel(
    policies: DataFrame, rules_by_cohort: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Count the rows remaining after, dropped by and independently failing each cohort rule, in a single pass."""
    steps = []
    for cohort, rules in rules_by_cohort.items():
        remaining = [
            count("*"),
            *map(count_if, itertools.accumulate(rules, operator.and_)),
        ]
        steps += [
            struct(
                lit(cohort).alias("cohort"),
                lit(step).alias("step"),
                remaining[step].alias("remaining"),
                (remaining[step - 1] - remaining[step]).alias("dropped"),
                (remaining[0] - count_if(rule)).alias("failing_alone"),
            )
            for step, rule in enumerate(rules, start=1)
        ]
    return policies.agg(array(*steps).alias("steps")).select(inline("steps"))


def audit_zones(policies: DataFrame) -> DataFrame:
    """Report the normalized zone and counts of policies without usable rates, per raw zone code and rating method."""
    null_rate_count = sum(col(rate).isNull().cast("int") for rate in RATES)
    zone_code = coalesce("ratedFloodZone", lit("")).alias("ratedFloodZone")
    policy_rates = policies.select(
        zone_code, uses_new_method().alias("new_method"), *RATES
    )
    return policy_rates.groupBy("ratedFloodZone", "new_method").agg(
        flood_zone_type(col("ratedFloodZone")).alias("FloodZoneType"),
        count("*").alias("policy_count"),
        count_if(all_rates_zero()).alias("all_zero_count"),
        count_if(null_rate_count == len(RATES)).alias("all_null_count"),
        count_if(null_rate_count.between(1, len(RATES) - 1)).alias("partly_null_count"),
    )
