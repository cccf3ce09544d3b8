"""Record linkage for shortage keys and fuzzy matching for drug names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from rxledger.functions.dates import parse_feed_date
from rxledger.functions.identity import DESCRIPTIVE_FIELDS
from rxledger.functions.text import canonical_name, normalize_text
from rxledger.operators.graph import group_by_shared_links
from rxledger.operators.joins import skew_aware_join
from rxledger.operators.similarity import find_similar_pairs


def link_keys(records: DataFrame) -> DataFrame:
    """Group keys that have ever shared a generic name, dosage form, company and posting date.

    A shortage gets multiple keys when it covers several packages, its date format changes or its
    NDC is assigned late. Each key is labelled with its group's smallest key and the group size.
    """
    key_attributes = records.select("shortage_key", *DESCRIPTIVE_FIELDS).distinct()
    match_keys = key_attributes.select(
        "shortage_key",
        normalize_text("generic_name").alias("drug"),
        coalesce(normalize_text("dosage_form"), lit("")).alias("form"),
        normalize_text("company_name").alias("company"),
        parse_feed_date("initial_posting_date").alias("posted"),
    ).selectExpr(
        "shortage_key",
        """CASE WHEN drug != '' AND company != '' AND posted IS NOT NULL
           THEN unhex(md5(to_json(struct(drug, form, company, posted)))) END AS description""",
    )
    components = group_by_shared_links(
        match_keys.distinct(), "shortage_key", "description"
    )
    key_groups = components.selectExpr(
        "shortage_key", "component AS group_key"
    ).distinct()
    group_sizes = key_groups.groupBy("group_key").agg(count("*").alias("group_size"))
    return skew_aware_join(key_groups, group_sizes, "group_key")


def find_similar_names(clean: DataFrame) -> DataFrame:
    """Find all pairs of generic names at edit distance 1 or 2, with each name's row count."""
    name_counts = (
        clean.groupBy(canonical_name("generic_name").alias("name")).count().dropna()
    )
    return find_similar_pairs(name_counts, "name").selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "distance",
        "a.count AS rows_a",
        "b.count AS rows_b",
    )
