"""Single-pass estimates from mergeable sketches, for sizing a load and checking its skew before it runs.

Only sketches are shuffled, never rows. They are merged in two stages, first per lane (a subset of the
input partitions) and then per group, so no task has to merge a sketch from every input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.dates import known_day
from claimstar.functions.values import MONEY, amount, known, present
from claimstar.sources.extracts import select_non_null, read_extracts, read_table
from claimstar.sources.layouts import PAYMENTS
from claimstar.warehouse.conform import select_source_rows, natural_key_values
from claimstar.warehouse.model import AGENT, INSURED, PLACE, POLICY

MERGE_LANES = 256

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.1 percent.
QUANTILE_SKETCH_SIZE = 4096

# A frequent-items sketch of this size has a count error below 0.1 percent of the total row count.
TRACKED_VALUES = 4000

HOT_KEY_COLUMNS = ("codeinte", "police", "lieusini", "nom_bene")


def _assign_merge_lanes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lane", F.spark_partition_id() % MERGE_LANES)


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the four large dimensions, per year and overall."""
    roles = [dimension.roles[0] for dimension in (INSURED, POLICY, AGENT, PLACE)]
    rows = select_source_rows(read_extracts(spark, data_dir))
    natural_keys = rows.select(
        "received_at",
        *(
            value.alias(name)
            for role in roles
            for name, value in natural_key_values(role).items()
        ),
    )
    hash_exprs = (
        f"IF({' AND '.join(f'{column} IS NOT NULL' for column in role.columns)}, xxhash64({', '.join(role.columns)}), NULL)"
        f" AS {role.dimension.table}"
        for role in roles
    )
    hashed_keys = natural_keys.selectExpr("year(received_at) AS year", *hash_exprs)
    dimension_keys = hashed_keys.unpivot("year", None, "dimension", "key").filter(
        "key IS NOT NULL"
    )
    sketches = (
        _assign_merge_lanes(dimension_keys)
        .groupBy("dimension", "year", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("key", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    period_sketches = sketches.selectExpr(
        "*", "explode(array(string(year), 'all')) AS period_label"
    )
    return period_sketches.groupBy("dimension", "period_label").agg(
        F.sum("rows").alias("keyed_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("members"),
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 payment per cover code and year. Each estimate is an actual payment amount."""
    payments = select_non_null(
        read_table(spark, data_dir, PAYMENTS),
        {
            "codegara": known("codegara"),
            "annee": F.year(known_day("datesais")),
            "amount": amount("mnt_reglement"),
        },
    )
    # Sketch integer cents to avoid the precision loss of a floating-point sketch.
    sketches = (
        _assign_merge_lanes(payments)
        .groupBy("codegara", "annee", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                f"kll_sketch_agg_bigint(bigint(amount * 100), {QUANTILE_SKETCH_SIZE}) AS sketch"
            ),
        )
    )
    merged_sketches = sketches.groupBy("codegara", "annee").agg(
        F.sum("rows").alias("payments"),
        F.expr(f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, 0.{pct}D) * 0.01 AS {MONEY}) AS p{pct}"
        for pct in (50, 90, 99)
    )
    return merged_sketches.selectExpr("codegara", "annee", "payments", *quantile_exprs)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find the agents, policies, places and payees that account for a large share of the payment rows.

    The default ``min_share`` returns every value in at least 1 percent of the rows and none below 0.5 percent.
    """
    payments = read_table(spark, data_dir, PAYMENTS).select(
        *(present(name).alias(name) for name in HOT_KEY_COLUMNS)
    )
    sketches = (
        _assign_merge_lanes(payments)
        .groupBy("lane")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.expr(f"approx_top_k_accumulate({name}, {TRACKED_VALUES}) AS {name}")
                for name in HOT_KEY_COLUMNS
            ),
        )
    )
    top_k = int(1 / min_share) + 1
    top_k_expr = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_VALUES}), {top_k}) AS leaders"
    )
    sketches_by_column = sketches.unpivot(
        "rows", HOT_KEY_COLUMNS, "column_name", "sketch"
    ).groupBy("column_name")
    key_counts = sketches_by_column.agg(
        F.sum("rows").alias("rows"), top_k_expr
    ).selectExpr("*", "inline(leaders) AS (key_value, estimated_rows)")
    hot_keys = key_counts.filter(
        f"key_value IS NOT NULL AND estimated_rows >= {min_share} * rows"
    )
    return hot_keys.select("column_name", "key_value", "estimated_rows")
