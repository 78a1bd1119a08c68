"""Reference SQL (DuckDB dialect) per job name, for jobs whose result SQL can state.

Each statement reads the input tables as views named after them.
"""

from tillbook.operators import ledger, log_health, pricing, reports, routing, snapshots, validation

REFERENCE_SQL: dict[str, str] = {
    "account_retention_cohorts": ledger.ACCOUNT_RETENTION_COHORTS_SQL,
    "cash_activity": reports.CASH_ACTIVITY_SQL,
    "account_activity": reports.ACCOUNT_ACTIVITY_SQL,
    "trade_activity": reports.TRADE_ACTIVITY_SQL,
    "view_activity": reports.VIEW_ACTIVITY_SQL,
    "landed_row_counts": reports.LANDED_ROW_COUNTS_SQL,
    "cash_details": reports.CASH_DETAILS_SQL,
    "cash_by_user": reports.CASH_BY_USER_SQL,
    "daily_cash_flow": reports.DAILY_CASH_FLOW_SQL,
    "top_purchased_assets": reports.TOP_PURCHASED_ASSETS_SQL,
    "top_viewed_descriptions": reports.TOP_VIEWED_DESCRIPTIONS_SQL,
    "top_active_users": reports.TOP_ACTIVE_USERS_SQL,
    "hourly_event_volume": reports.HOURLY_EVENT_VOLUME_SQL,
    "weekly_account_churn": reports.WEEKLY_ACCOUNT_CHURN_SQL,
    "host_agent_traffic": reports.HOST_AGENT_TRAFFIC_SQL,
    "asset_interest_funnel": reports.ASSET_INTEREST_FUNNEL_SQL,
    "user_event_activity": reports.USER_EVENT_ACTIVITY_SQL,
    "event_key_inventory": reports.EVENT_KEY_INVENTORY_SQL,
    "log_offset_summary": log_health.LOG_OFFSET_SUMMARY_SQL,
    "event_redeliveries": log_health.EVENT_REDELIVERIES_SQL,
    "producer_retries": log_health.PRODUCER_RETRIES_SQL,
    "late_events": log_health.LATE_EVENTS_SQL,
    "stream_cash_activity": reports.CASH_ACTIVITY_SQL,
    "stream_user_event_activity": reports.USER_EVENT_ACTIVITY_SQL,
    "route_events_batch": routing.ROUTED_RECORDS_SQL,
    "route_events_stream": routing.ROUTED_RECORDS_SQL,
    "unroutable_events": routing.UNROUTABLE_RECORDS_SQL,
    "validate_requests": validation.VALIDATE_REQUESTS_SQL,
    "stream_validate_requests": validation.VALIDATE_REQUESTS_SQL,
    "validation_summary": validation.VALIDATION_SUMMARY_SQL,
    "user_request_mix": validation.USER_REQUEST_MIX_SQL,
    "daily_requested_cash": validation.DAILY_REQUESTED_CASH_SQL,
    "request_sessions": validation.REQUEST_SESSIONS_SQL,
    "price_list": pricing.PRICE_LIST_SQL,
    "daily_price_history": pricing.DAILY_PRICE_HISTORY_SQL,
    "quote_inquiries": pricing.QUOTE_INQUIRIES_SQL,
    "price_trades": pricing.PRICE_TRADES_SQL,
    "latest_snapshots": snapshots.LATEST_SNAPSHOTS_SQL,
    "upsert_latest_snapshots": snapshots.LATEST_SNAPSHOTS_SQL,
    "load_account_snapshots": snapshots.LOAD_ACCOUNT_SNAPSHOTS_SQL,
    "latest_cash_balances": snapshots.LATEST_CASH_BALANCES_SQL,
    "snapshot_positions": snapshots.SNAPSHOT_POSITIONS_SQL,
    "unmerged_lots": snapshots.UNMERGED_LOTS_SQL,
    "normalize_snapshots": snapshots.NORMALIZE_SNAPSHOTS_SQL,
    "portfolio_mix": snapshots.PORTFOLIO_MIX_SQL,
    "snapshot_account_totals": snapshots.SNAPSHOT_ACCOUNT_TOTALS_SQL,
    "snapshot_value_changes": snapshots.SNAPSHOT_VALUE_CHANGES_SQL,
    "snapshot_valuation_at_date": snapshots.SNAPSHOT_VALUATION_AT_DATE_SQL,
    "position_gains_at_date": snapshots.POSITION_GAINS_AT_DATE_SQL,
    "asset_exposure_at_date": snapshots.ASSET_EXPOSURE_AT_DATE_SQL,
    "month_end_valuations": snapshots.MONTH_END_VALUATIONS_SQL,
    "match_account_inquiries": snapshots.MATCH_ACCOUNT_INQUIRIES_SQL,
    "account_lifecycles": ledger.ACCOUNT_LIFECYCLES_SQL,
}

# Columns that identify a row of each job's result.
RESULT_KEYS: dict[str, list[str]] = {
    "cash_activity": ["event_type"],
    "account_activity": ["event_type"],
    "trade_activity": ["description"],
    "view_activity": ["description"],
    "landed_row_counts": ["route"],
    "cash_details": ["partition", "offset"],
    "cash_by_user": ["user_id"],
    "daily_cash_flow": ["day", "event_type"],
    "top_purchased_assets": ["rank"],
    "top_viewed_descriptions": ["rank"],
    "top_active_users": ["rank"],
    "hourly_event_volume": ["hour", "event_type"],
    "weekly_account_churn": ["week_start"],
    "host_agent_traffic": ["host", "user_agent"],
    "asset_interest_funnel": ["asset_name"],
    "user_event_activity": ["user_id"],
    "event_key_inventory": ["key_name"],
    "log_offset_summary": ["partition"],
    "event_redeliveries": ["partition", "offset"],
    "producer_retries": ["partition", "offset"],
    "late_events": ["partition", "offset"],
    "stream_cash_activity": ["event_type"],
    "stream_user_event_activity": ["user_id"],
    "route_events_batch": ["partition", "offset"],
    "route_events_stream": ["partition", "offset"],
    "unroutable_events": ["partition", "offset"],
    "validate_requests": ["seq"],
    "stream_validate_requests": ["seq"],
    "validation_summary": ["action", "status"],
    "user_request_mix": ["user_id", "action", "status"],
    "daily_requested_cash": ["day", "action"],
    "request_sessions": ["user_id", "session_start"],
    "price_list": ["asset_name"],
    "daily_price_history": ["asset_name", "day"],
    "quote_inquiries": ["seq"],
    "price_trades": ["seq"],
    "latest_snapshots": ["user_id"],
    "upsert_latest_snapshots": ["user_id"],
    "load_account_snapshots": ["user_id", "saved_at", "lot_index"],
    "latest_cash_balances": ["user_id"],
    "snapshot_positions": ["user_id", "asset_name"],
    "unmerged_lots": ["user_id", "asset_name"],
    "normalize_snapshots": ["user_id"],
    "portfolio_mix": ["asset_type"],
    "snapshot_account_totals": ["user_id", "saved_at"],
    "snapshot_value_changes": ["user_id", "saved_at"],
    "snapshot_valuation_at_date": ["user_id"],
    "position_gains_at_date": ["user_id", "asset_name"],
    "asset_exposure_at_date": ["asset_name"],
    "month_end_valuations": ["month_end", "user_id"],
    "match_account_inquiries": ["seq"],
    "account_lifecycles": ["account_seq"],
}
