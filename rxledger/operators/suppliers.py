"""Supplier-level analysis of drug shortages. Names are compared in their canonical form."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    median,
    try_divide,
    when,
)

from rxledger.functions.status import RESOLVED, active_age_days, is_active, is_resolved
from rxledger.functions.text import canonical_name
from rxledger.operators.graph import bipartite_pagerank, group_by_shared_links
from rxledger.operators.joins import skew_aware_join


def with_normalized_names(clean: DataFrame) -> DataFrame:
    """Add the canonical name columns ``company``, ``drug`` and ``form``."""
    source_cols = {
        "company": "company_name",
        "drug": "generic_name",
        "form": "dosage_form",
    }
    return clean.withColumns(
        {name: canonical_name(source) for name, source in source_cols.items()}
    )


def build_scorecard(
    clean: DataFrame, changes: DataFrame, as_of: date, recent_days: int = 90
) -> DataFrame:
    """Summarize shortage counts and age, affected drugs and recent resolutions per company."""
    is_recent = col("change_date").between(
        as_of - timedelta(days=recent_days - 1), as_of
    )
    resolutions = (
        changes.filter((col("change_type") == RESOLVED) & is_recent)
        .groupBy("shortage_key")
        .agg(count("*").alias("resolutions"))
    )
    per_company = (
        with_normalized_names(clean)
        .join(resolutions, "shortage_key", "left")
        .groupBy("company")
        .agg(
            count("*").alias("shortage_count"),
            count_if(is_active()).alias("active_shortages"),
            count_distinct(when(is_active(), col("drug"))).alias("active_drugs"),
            median(active_age_days(as_of)).alias("median_active_duration_days"),
            count("resolutions").alias("recently_resolved"),
        )
    )
    total_active = clean.agg(count_if(is_active())).scalar()
    return per_company.select(
        *per_company.columns[:-1],
        try_divide("active_shortages", total_active).alias("active_share"),
        "recently_resolved",
    )


def supply_risk(clean: DataFrame) -> DataFrame:
    """Count affected suppliers and classify the supply risk of each drug and form in shortage."""
    per_supplier = (
        with_normalized_names(clean)
        .filter("drug IS NOT NULL")
        .groupBy("drug", "form", "company")
        .agg(
            count("*").alias("packages"),
            count_if(is_active()).alias("active"),
            count_if(is_resolved()).alias("resolved"),
        )
    )
    per_drug = per_supplier.groupBy("drug", "form").agg(
        F.sum("packages").alias("package_count"),
        F.sum("active").alias("active_packages"),
        count("company").alias("supplier_count"),
        expr("count(company) FILTER (WHERE active > 0) AS affected_suppliers"),
        expr(
            "count(company) FILTER (WHERE active = 0 AND resolved > 0) AS recovered_suppliers"
        ),
    )
    risk = (
        when(col("supplier_count") == 0, "unknown")
        .when(col("supplier_count") == 1, "sole_source")
        .when(col("recovered_suppliers") == 0, "no_alternative")
        .otherwise("has_alternative")
    )
    return per_drug.filter("active_packages > 0").withColumn("risk", risk)


def discontinuations(
    clean: DataFrame, as_of: date, horizon_days: int = 180
) -> DataFrame:
    """Count discontinuations within the horizon and remaining suppliers per affected drug and form.

    A supplier remains if it has a package with no discontinuation date, or one after the horizon.
    """
    end_date = col("discontinued_date")
    horizon = as_of + timedelta(days=horizon_days)
    ends_in_horizon = (end_date > lit(as_of)) & (end_date <= lit(horizon))
    is_remaining = isnull(end_date) | (end_date > lit(horizon))
    return (
        with_normalized_names(clean)
        .filter("drug IS NOT NULL")
        .groupBy("drug", "form")
        .agg(
            count_if(ends_in_horizon).alias("ending_packages"),
            F.min(when(ends_in_horizon, end_date)).alias("first_end_date"),
            count_distinct(when(is_remaining, col("company"))).alias(
                "remaining_suppliers"
            ),
        )
        .filter("ending_packages > 0")
    )


def supply_edges(clean: DataFrame) -> DataFrame:
    """Return the distinct (company, drug) pairs with an active shortage."""
    return (
        with_normalized_names(clean.filter(is_active()))
        .select("company", "drug")
        .dropna()
        .distinct()
    )


def supply_components(clean: DataFrame) -> DataFrame:
    """Assign each company and drug to a connected component, labeled by its first company."""
    edges = group_by_shared_links(supply_edges(clean), "company", "drug")
    nodes = edges.selectExpr(
        "stack(2, 'company', company, 'drug', drug) AS (node_type, name)", "component"
    ).distinct()
    sizes = nodes.groupBy("component").agg(
        expr("count_if(node_type = 'company') AS company_count"),
        expr("count_if(node_type = 'drug') AS drug_count"),
    )
    return skew_aware_join(nodes, sizes, "component").select(
        *nodes.columns, "company_count", "drug_count"
    )


def compute_criticality(clean: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each company's PageRank in the company-drug graph of active shortages."""
    ranked = bipartite_pagerank(supply_edges(clean), "company", "drug", iterations)
    return ranked.withColumnRenamed("degree", "drug_count")
