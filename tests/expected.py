"""Map each deterministic job to the DuckDB SQL that computes its expected result."""

from tillhouse.plans import (
    audits,
    audits_sql,
    baskets,
    baskets_sql,
    catch_up,
    catch_up_sql,
    cleaning,
    cleaning_sql,
    copies,
    copies_sql,
    documents,
    documents_sql,
    key_audits,
    key_audits_sql,
    loads,
    loads_sql,
    loyalty,
    loyalty_sql,
    maintenance,
    maintenance_sql,
    menu,
    menu_sql,
    refreshes,
    refreshes_sql,
    sales,
    sales_sql,
    time_travel,
    time_travel_sql,
    trends,
    trends_sql,
    views,
    views_sql,
)
from tillhouse.streaming import jobs, jobs_sql

EXPECTED_SQL_BY_JOB = {
    loads.warehouse_build: loads_sql.STAGED_ORDER_LINES,
    loads.warehouse_rebuild_subset: loads_sql.SUBSET_LOYALTY_METRICS,
    loads.truck_stage_load: loads_sql.STRICTLY_LOADED_TRUCKS,
    loads.order_header_load: loads_sql.STAGED_ORDER_HEADERS,
    loads.order_detail_incremental_load: loads_sql.ORDER_LINES_BY_LOAD_RUN,
    loads.rejected_record_replay: loads_sql.LOADED_AND_RESCUED_LINES,
    loads.customer_load_restart: loads_sql.STAGED_CUSTOMERS,
    loads.load_all_or_nothing: loads_sql.STRICT_LOAD_OUTCOMES,
    catch_up.warehouse_catch_up: catch_up_sql.CATCH_UP_REPORT,
    views.harmonized_orders: views_sql.HARMONIZED_ORDERS,
    views.analytics_orders: views_sql.ANALYTICS_ORDERS,
    views.loyalty_metrics: views_sql.LOYALTY_METRICS,
    views.truck_franchise_view: views_sql.MAKES_FOR_OWNER,
    refreshes.materialize_join: views_sql.TRUCKS_WITH_OWNERS,
    refreshes.materialize_filter: refreshes_sql.TRUCK_COUNT_FOR_MAKE,
    refreshes.loyalty_metrics_refresh: refreshes_sql.CURRENT_LOYALTY_METRICS,
    refreshes.order_lines_refresh: refreshes_sql.CURRENT_ORDER_LINES,
    refreshes.daily_sales_refresh: refreshes_sql.CURRENT_DAILY_SALES,
    refreshes.staged_order_matching: refreshes_sql.STAGED_LINES_WITH_ORDERS,
    menu.menu_sql_lookup: menu_sql.LISTING_BY_ID,
    menu.warm_snack_count: menu_sql.WARM_SNACK_COUNT,
    menu.max_price_by_subcategory: menu_sql.MAX_PRICE_BY_SUBCATEGORY,
    menu.median_profit_by_item: menu_sql.MEDIAN_PROFIT_BY_ITEM,
    menu.brand_menu_items: menu_sql.ITEMS_OF_BRAND,
    menu.round_profit: menu_sql.WHOLE_DOLLAR_PROFIT,
    menu.menu_price_functions: menu_sql.PRICE_EXTREMES,
    menu.winsorize: menu_sql.CLAMPED_PRICES,
    menu.menu_prices_above: menu_sql.PRICES_ABOVE_FLOOR,
    menu.menu_prices_above_matching: menu_sql.MATCHING_PRICES_ABOVE_FLOOR,
    menu.menu_prices_below: menu_sql.PRICES_BELOW_CEILING,
    documents.menu_ingredients: documents_sql.MENU_INGREDIENTS,
    documents.first_ingredient: documents_sql.FIRST_INGREDIENT,
    documents.document_types: documents_sql.DOCUMENT_TYPES,
    documents.document_paths: documents_sql.DOCUMENT_PATHS,
    documents.cost_variant_table: documents_sql.TYPED_AND_DOUBLED_COSTS,
    documents.ingredient_demand: documents_sql.INGREDIENT_DEMAND,
    maintenance.purge_cutoff_preview: maintenance_sql.PURGE_PREVIEW,
    maintenance.purge_old_orders: maintenance_sql.ORDERS_AFTER_PURGE,
    maintenance.purge_orphan_lines: maintenance_sql.LINES_AFTER_PURGE,
    maintenance.anonymize_lapsed_customers: maintenance_sql.CUSTOMERS_AFTER_ANONYMIZING,
    maintenance.increase_prices: maintenance_sql.MENU_AFTER_INCREASE,
    maintenance.decrease_item_price: maintenance_sql.MENU_AFTER_DECREASE,
    maintenance.clone_maintenance_run: maintenance_sql.MAINTENANCE_REPORT,
    maintenance.stored_routine_calls: maintenance_sql.METRICS_AFTER_EACH_CALL,
    maintenance.price_change_impact: maintenance_sql.PRICE_CHANGE_IMPACT,
    time_travel.order_changes_merge: time_travel_sql.CURRENT_ORDERS,
    time_travel.order_table_compaction: time_travel_sql.CURRENT_ORDERS,
    time_travel.orders_as_of_timestamp: time_travel_sql.ORDERS_AT_TIMESTAMP,
    time_travel.orders_before_statement: time_travel_sql.ORDERS_BEFORE_STATEMENT,
    time_travel.clone_at_offset: time_travel_sql.ORDERS_AT_OFFSET,
    time_travel.order_version_diff: time_travel_sql.CHANGED_ORDERS,
    time_travel.undo_statement: time_travel_sql.UNDONE_ORDERS,
    time_travel.order_row_history: time_travel_sql.ORDER_ROW_HISTORY,
    time_travel.order_commit_impact: time_travel_sql.COMMIT_IMPACT,
    time_travel.expire_snapshots: time_travel_sql.VERSIONS_AFTER_EXPIRY,
    time_travel.truck_time_travel: time_travel_sql.MODEL_YEARS_BY_READ_MODE,
    copies.clone_and_append: copies_sql.TRUCKS_AND_APPENDED_CLONE,
    copies.clone_scratch: copies_sql.SCRATCH_CLONE_ROWS,
    copies.clone_namespace: copies_sql.CLONED_TABLE_SIZES,
    copies.restore_dropped: copies_sql.READABILITY_BY_STEP,
    audits.order_view_loss_audit: audits_sql.LINE_OUTCOMES,
    audits.order_amount_mismatches: audits_sql.AMOUNT_MISMATCHES,
    audits.charged_price_audit: audits_sql.CHARGED_PRICES,
    key_audits.repeated_key_audit: key_audits_sql.DUPLICATE_KEYS,
    key_audits.dangling_key_audit: key_audits_sql.ORPHANED_KEYS,
    key_audits.hot_key_audit: key_audits_sql.HOT_KEYS,
    key_audits.order_id_gaps: key_audits_sql.ID_GAPS,
    cleaning.order_charges_table: cleaning_sql.TYPED_CHARGES,
    cleaning.remove_repeated_lines: cleaning_sql.DISTINCT_ORDER_LINES,
    cleaning.customer_golden_records: cleaning_sql.GOLDEN_CUSTOMERS,
    sales.orders_by_total: sales_sql.RANKED_ORDERS,
    sales.location_sales: sales_sql.LOCATION_SALES,
    sales.franchise_yearly_sales: sales_sql.FRANCHISE_YEARLY_SALES,
    sales.sales_per_resident: sales_sql.SALES_PER_RESIDENT,
    sales.member_profile_sales: sales_sql.MEMBER_PROFILE_SALES,
    sales.brand_daily_sales: sales_sql.BRAND_DAILY_SALES,
    sales.top_items_per_city: sales_sql.TOP_ITEMS_PER_CITY,
    sales.sold_item_profit: sales_sql.SOLD_ITEM_PROFIT,
    baskets.items_bought_together: baskets_sql.DISH_PAIRS,
    trends.truck_sales_trend: trends_sql.TRUCK_SALES_TREND,
    trends.regional_sales_rollup: trends_sql.REGIONAL_SALES_ROLLUP,
    trends.service_time_percentiles: trends_sql.SERVICE_TIME_PERCENTILES,
    trends.customer_cohort_retention: trends_sql.COHORT_RETENTION,
    loyalty.members_by_city: loyalty_sql.MEMBERS_BY_CITY,
    loyalty.top_loyalty_customers: loyalty_sql.TOP_CUSTOMERS,
    loyalty.customer_spend_deciles: loyalty_sql.SPEND_DECILES,
    loyalty.linked_loyalty_accounts: loyalty_sql.LINKED_ACCOUNTS,
    jobs.stream_stage_load: jobs_sql.ORDER_HEADERS_WITH_FILE,
    jobs.stream_order_lines: views_sql.ANALYTICS_ORDERS,
    jobs.stream_loyalty_metrics: views_sql.LOYALTY_METRICS,
    jobs.stream_daily_truck_sales: jobs_sql.DAILY_TRUCK_SALES,
    jobs.stream_order_changes: time_travel_sql.CURRENT_ORDERS,
}
