"""Registry of the built-in jobs that can be run by name from the command line.

Each job takes a SparkSession and the source table directory, has defaults for all other parameters, and returns a
DataFrame. Jobs that write or deliver data also take an ``environment``.
"""

from __future__ import annotations

from feedwright.audits import bookings as booking_audits
from feedwright.audits import loyalty as loyalty_audits
from feedwright.audits import releases
from feedwright.audits import sources as source_audits
from feedwright.audits import transactions as transaction_audits
from feedwright.loads import (
    archive,
    bookings,
    consolidated,
    erasure,
    inventory,
    loyalty,
    pets,
    repair,
    transactions,
)
from feedwright.marketing import attribution, audiences, buyers
from feedwright.masterdata import customers, identity
from feedwright.masterdata import pets as pet_records
from feedwright.models import lapses, no_shows, recommendations, segments
from feedwright.reports import estimates, grooming, sales

JOBS = (
    loyalty.loyalty_summary_bootstrap,
    loyalty.loyalty_summary_catchup,
    pets.pet_profile_reload,
    pets.pet_profile_true_delta,
    pets.pet_feed_roundtrip,
    bookings.service_booking_history_load,
    bookings.booking_hard_delete_merge,
    transactions.transaction_details_catchup,
    consolidated.transaction_consolidated_load,
    transactions.transaction_details_restart,
    repair.transaction_details_repair,
    repair.loyalty_summary_repair,
    transactions.transaction_receiver_feed,
    archive.feed_split_export,
    erasure.customer_erasure,
    inventory.targets_by_name,
    releases.qa_production_diff,
    source_audits.source_key_audit,
    source_audits.source_link_audit,
    source_audits.source_volume_audit,
    loyalty_audits.loyalty_match_audit,
    loyalty_audits.loyalty_missed_changes,
    loyalty_audits.pet_count_reconciliation,
    booking_audits.booking_join_loss,
    booking_audits.booking_feed_profile,
    booking_audits.booking_missed_changes,
    booking_audits.booking_pet_audit,
    booking_audits.current_order_items,
    transaction_audits.merge_conflict_report,
    transaction_audits.transaction_exclusions,
    transaction_audits.transaction_control_totals,
    transaction_audits.sales_lookback_misses,
    transaction_audits.redemption_reuse_audit,
    customers.customer_golden_record,
    customers.customer_version_history,
    customers.current_membership,
    identity.customer_identity_clusters,
    identity.identity_cluster_update,
    pet_records.pet_duplicate_map,
    pet_records.pet_near_duplicates,
    pet_records.pet_households,
    buyers.customer_360,
    buyers.customer_rfm_scores,
    buyers.tier_sales_as_of,
    buyers.enrollment_cohort_activity,
    audiences.pet_birthday_audience,
    audiences.grooming_reminder_audience,
    attribution.grooming_retail_attribution,
    sales.store_daily_sales,
    sales.store_top_skus,
    sales.basket_pair_rules,
    estimates.store_reach_estimate,
    estimates.sales_lag_quantiles,
    estimates.sales_heavy_hitters,
    grooming.booking_change_feed,
    grooming.store_booking_rates,
    grooming.booking_rebook_flags,
    grooming.service_addon_attach_rates,
    no_shows.no_show_model,
    lapses.customer_lapse_model,
    segments.customer_segments,
    recommendations.product_recommendations,
)
