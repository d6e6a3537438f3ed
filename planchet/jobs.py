"""Registry of all jobs. Each is a function of ``(spark, data_dir)`` that returns a DataFrame."""

from planchet.plans.analytics.handbooks import handbook_coverage
from planchet.plans.analytics.periods import (
    approx_weight_quantiles,
    issuer_period_rollup,
    types_in_production_by_year,
)
from planchet.plans.analytics.tags import approx_frequent_tags, top_tags_per_issuer
from planchet.plans.crawl.fetches import (
    ingest_summary,
    land_detail_documents,
    pending_ids,
    plan_acquisition,
    select_detail_fetches,
)
from planchet.plans.crawl.pools import (
    approx_discovered_ids,
    discovered_id_pool,
    discovery_curve,
    discovery_stall,
    top_up_pool,
)
from planchet.plans.crawl.searches import (
    build_search_pool,
    crawl_retry_outcomes,
    extract_issuer_codes,
    pick_search_pages,
    search_strategy_yield,
)
from planchet.plans.exports.bulk_load import export_bulk_load_files
from planchet.plans.exports.documents import export_catalog_documents
from planchet.plans.ingest.loads import (
    bootstrap_catalog,
    load_catalog,
    load_catalog_in_chunks,
    load_catalog_restart,
)
from planchet.plans.ingest.stages import (
    assign_coin_ids,
    audit_new_coins,
    link_coin_mints,
    upsert_issuers,
    upsert_mints,
)
from planchet.plans.maintenance.statements import run_maintenance_statement
from planchet.plans.maintenance.tables import (
    backfill_demonetization_year,
    compact_catalog,
    create_catalog_tables,
    migrate_catalog,
)
from planchet.plans.maintenance.tags import normalize_coin_tags
from planchet.plans.models.predictions import classify_coin_metal, impute_coin_weight
from planchet.plans.models.similarity import cluster_coin_standards, lookalike_coins
from planchet.plans.quality.landed import (
    coin_version_history,
    document_field_profile,
    refetch_damaged_files,
    reload_change_report,
    stale_mint_links,
)
from planchet.plans.quality.stored import (
    audit_reconciliation,
    check_constraints,
    issuer_completeness,
    manual_edit_drift,
)
from planchet.plans.quality.suspects import duplicate_coin_candidates, weight_outliers
from planchet.plans.relations.mints import mint_identity_clusters, mint_partnerships
from planchet.plans.relations.types import (
    related_type_distance,
    related_type_families,
    related_type_rank,
)
from planchet.streaming.audit import stream_load_sessions
from planchet.streaming.calls import (
    stream_call_health,
    stream_fetch_latency,
    stream_fetch_queue,
)
from planchet.streaming.documents import stream_load_catalog, stream_year_buckets
from planchet.streaming.edits import stream_title_edits

__all__ = [
    "approx_discovered_ids",
    "approx_frequent_tags",
    "approx_weight_quantiles",
    "assign_coin_ids",
    "audit_new_coins",
    "audit_reconciliation",
    "backfill_demonetization_year",
    "bootstrap_catalog",
    "build_search_pool",
    "check_constraints",
    "classify_coin_metal",
    "cluster_coin_standards",
    "coin_version_history",
    "compact_catalog",
    "crawl_retry_outcomes",
    "create_catalog_tables",
    "discovered_id_pool",
    "discovery_curve",
    "discovery_stall",
    "document_field_profile",
    "duplicate_coin_candidates",
    "export_bulk_load_files",
    "export_catalog_documents",
    "extract_issuer_codes",
    "handbook_coverage",
    "impute_coin_weight",
    "ingest_summary",
    "issuer_completeness",
    "issuer_period_rollup",
    "land_detail_documents",
    "link_coin_mints",
    "load_catalog",
    "load_catalog_in_chunks",
    "load_catalog_restart",
    "lookalike_coins",
    "manual_edit_drift",
    "migrate_catalog",
    "mint_identity_clusters",
    "mint_partnerships",
    "normalize_coin_tags",
    "pending_ids",
    "pick_search_pages",
    "plan_acquisition",
    "refetch_damaged_files",
    "related_type_distance",
    "related_type_families",
    "related_type_rank",
    "reload_change_report",
    "run_maintenance_statement",
    "search_strategy_yield",
    "select_detail_fetches",
    "stale_mint_links",
    "stream_call_health",
    "stream_fetch_latency",
    "stream_fetch_queue",
    "stream_load_catalog",
    "stream_load_sessions",
    "stream_title_edits",
    "stream_year_buckets",
    "top_tags_per_issuer",
    "top_up_pool",
    "types_in_production_by_year",
    "upsert_issuers",
    "upsert_mints",
    "weight_outliers",
]
