"""Each job against a plain DuckDB statement of what it returns, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from ledgerflow.streaming import queries as streams
from ledgerflow.plans import activity, addresses, ingest, quality, reach, trace, transactions, upserts, watchlist
from tests.compare import assert_same_rows
from tests.conftest import table_dir

FOLDERS = ["sf0.01", "odd"]

CASES = {
    "address_balances": (addresses.address_balances, addresses.ADDRESS_BALANCES_SQL),
    "address_counterparties": (addresses.address_counterparties, addresses.ADDRESS_COUNTERPARTIES_SQL),
    "address_first_last_seen": (addresses.address_first_last_seen, addresses.ADDRESS_FIRST_LAST_SEEN_SQL),
    "address_pair_flows": (addresses.address_pair_flows, addresses.ADDRESS_PAIR_FLOWS_SQL),
    "address_received_totals": (addresses.address_received_totals, addresses.ADDRESS_RECEIVED_TOTALS_SQL),
    "address_reuse_histogram": (addresses.address_reuse_histogram, addresses.ADDRESS_REUSE_HISTOGRAM_SQL),
    "backward_sources": (reach.backward_sources, reach.BACKWARD_SOURCES_SQL),
    "balance_history_monthly": (addresses.balance_history_monthly, addresses.BALANCE_HISTORY_MONTHLY_SQL),
    "block_tx_counts": (activity.block_tx_counts, activity.BLOCK_TX_COUNTS_SQL),
    "category_monthly_inflow": (watchlist.category_monthly_inflow, watchlist.CATEGORY_MONTHLY_INFLOW_SQL),
    "coin_days_destroyed_monthly": (activity.coin_days_destroyed_monthly, activity.COIN_DAYS_DESTROYED_MONTHLY_SQL),
    "coinbase_rewards_monthly": (activity.coinbase_rewards_monthly, activity.COINBASE_REWARDS_MONTHLY_SQL),
    "count_mismatches": (transactions.count_mismatches, transactions.COUNT_MISMATCHES_SQL),
    "daily_tx_counts": (activity.daily_tx_counts, activity.DAILY_TX_COUNTS_SQL),
    "dedup_inputs": (ingest.dedup_inputs, ingest.DEDUP_INPUTS_SQL),
    "dedup_outputs": (ingest.dedup_outputs, ingest.DEDUP_OUTPUTS_SQL),
    "dedup_transactions": (ingest.dedup_transactions, ingest.DEDUP_TRANSACTIONS_SQL),
    "destination_count": (trace.destination_count, trace.DESTINATION_COUNT_SQL),
    "distinct_addresses_monthly": (activity.distinct_addresses_monthly, activity.DISTINCT_ADDRESSES_MONTHLY_SQL),
    "dormant_spends": (activity.dormant_spends, activity.DORMANT_SPENDS_SQL),
    "double_spends": (quality.double_spends, quality.DOUBLE_SPENDS_SQL),
    "duplicate_rows": (quality.duplicate_rows, quality.DUPLICATE_ROWS_SQL),
    "forward_reach": (reach.forward_reach, reach.FORWARD_REACH_SQL),
    "forward_trace_report": (trace.forward_trace_report, trace.FORWARD_TRACE_REPORT_SQL),
    "late_lines_report": (quality.late_lines_report, quality.LATE_LINES_REPORT_SQL),
    "load_inputs": (ingest.load_inputs, ingest.LOAD_INPUTS_SQL),
    "load_outputs": (ingest.load_outputs, ingest.LOAD_OUTPUTS_SQL),
    "load_transactions": (ingest.load_transactions, ingest.LOAD_TRANSACTIONS_SQL),
    "monthly_growth": (activity.monthly_growth, activity.MONTHLY_GROWTH_SQL),
    "monthly_output_volume": (activity.monthly_output_volume, activity.MONTHLY_OUTPUT_VOLUME_SQL),
    "monthly_top_receivers": (activity.monthly_top_receivers, activity.MONTHLY_TOP_RECEIVERS_SQL),
    "monthly_tx_counts": (activity.monthly_tx_counts, activity.MONTHLY_TX_COUNTS_SQL),
    "monthly_tx_counts_named": (activity.monthly_tx_counts_named, activity.MONTHLY_TX_COUNTS_NAMED_SQL),
    "monthly_volume_anomalies": (activity.monthly_volume_anomalies, activity.MONTHLY_VOLUME_ANOMALIES_SQL),
    "nonstandard_outputs": (quality.nonstandard_outputs, quality.NONSTANDARD_OUTPUTS_SQL),
    "null_amount_report": (quality.null_amount_report, quality.NULL_AMOUNT_REPORT_SQL),
    "onward_destinations": (trace.onward_destinations, trace.ONWARD_DESTINATIONS_SQL),
    "orphan_inputs": (quality.orphan_inputs, quality.ORPHAN_INPUTS_SQL),
    "output_value_buckets": (activity.output_value_buckets, activity.OUTPUT_VALUE_BUCKETS_SQL),
    "parse_export_lines": (ingest.parse_export_lines, ingest.PARSE_EXPORT_LINES_SQL),
    "payment_senders": (trace.payment_senders, trace.PAYMENT_SENDERS_SQL),
    "payment_senders_outpoint": (trace.payment_senders_outpoint, trace.PAYMENT_SENDERS_OUTPOINT_SQL),
    "receipt_count": (trace.receipt_count, trace.RECEIPT_COUNT_SQL),
    "rejected_rows": (ingest.rejected_rows, ingest.REJECTED_ROWS_SQL),
    "replayed_lines": (quality.replayed_lines, quality.REPLAYED_LINES_SQL),
    "rolling_30d_tx_counts": (activity.rolling_30d_tx_counts, activity.ROLLING_30D_TX_COUNTS_SQL),
    "self_funded_payments": (reach.self_funded_payments, reach.SELF_FUNDED_PAYMENTS_SQL),
    "spend_edges": (addresses.spend_edges, addresses.SPEND_EDGES_SQL),
    "top_receivers": (addresses.top_receivers, addresses.TOP_RECEIVERS_SQL),
    "top_senders_by_input": (trace.top_senders_by_input, trace.TOP_SENDERS_BY_INPUT_SQL),
    "top_senders_by_payment": (trace.top_senders_by_payment, trace.TOP_SENDERS_BY_PAYMENT_SQL),
    "total_received": (trace.total_received, trace.TOTAL_RECEIVED_SQL),
    "two_hop_destinations": (reach.two_hop_destinations, reach.TWO_HOP_DESTINATIONS_SQL),
    "tx_fees": (transactions.tx_fees, transactions.TX_FEES_SQL),
    "tx_shape_histogram": (transactions.tx_shape_histogram, transactions.TX_SHAPE_HISTOGRAM_SQL),
    "utxo_set": (addresses.utxo_set, addresses.UTXO_SET_SQL),
    "value_conservation_violations": (transactions.value_conservation_violations, transactions.VALUE_CONSERVATION_VIOLATIONS_SQL),
    "watchlist_addresses": (watchlist.watchlist_addresses, watchlist.WATCHLIST_ADDRESSES_SQL),
    "watchlist_first_funders": (watchlist.watchlist_first_funders, watchlist.WATCHLIST_FIRST_FUNDERS_SQL),
    "watchlist_flows": (watchlist.watchlist_flows, watchlist.WATCHLIST_FLOWS_SQL),
    "watchlist_monthly_receipts": (watchlist.watchlist_monthly_receipts, watchlist.WATCHLIST_MONTHLY_RECEIPTS_SQL),
    "watchlist_onward_destinations": (watchlist.watchlist_onward_destinations, watchlist.WATCHLIST_ONWARD_DESTINATIONS_SQL),
    "watchlist_receipts": (watchlist.watchlist_receipts, watchlist.WATCHLIST_RECEIPTS_SQL),
    "watchlist_top_senders": (watchlist.watchlist_top_senders, watchlist.WATCHLIST_TOP_SENDERS_SQL),
    "write_monthly_counts_text": (activity.write_monthly_counts_text, activity.WRITE_MONTHLY_COUNTS_TEXT_SQL),
    "upsert_transactions_from_batches": (upserts.upsert_transactions_from_batches, upserts.UPSERT_TRANSACTIONS_FROM_BATCHES_SQL),
    "upsert_outputs_from_batches": (upserts.upsert_outputs_from_batches, upserts.UPSERT_OUTPUTS_FROM_BATCHES_SQL),
    "upsert_inputs_from_batches": (upserts.upsert_inputs_from_batches, upserts.UPSERT_INPUTS_FROM_BATCHES_SQL),
    "block_conflicts": (upserts.block_conflicts, upserts.BLOCK_CONFLICTS_SQL),
    "stream_dedup_lines": (streams.stream_dedup_lines, streams.STREAM_DEDUP_LINES_SQL),
    "stream_watchlist_alerts": (streams.stream_watchlist_alerts, streams.STREAM_WATCHLIST_ALERTS_SQL),
    "stream_watchlist_spends": (streams.stream_watchlist_spends, streams.STREAM_WATCHLIST_SPENDS_SQL),
    "stream_running_address_totals": (streams.stream_running_address_totals, streams.STREAM_RUNNING_ADDRESS_TOTALS_SQL),
    "stream_monthly_counts": (streams.stream_monthly_counts, streams.STREAM_MONTHLY_COUNTS_SQL),
    "stream_hourly_tx_counts": (streams.stream_hourly_tx_counts, streams.STREAM_HOURLY_TX_COUNTS_SQL),
    "stream_address_sessions": (streams.stream_address_sessions, streams.STREAM_ADDRESS_SESSIONS_SQL),
    "restartable_batch_ingest": (streams.restartable_batch_ingest, streams.RESTARTABLE_BATCH_INGEST_SQL),
    "utxo_age_histogram": (addresses.utxo_age_histogram, addresses.UTXO_AGE_HISTOGRAM_SQL),
    "address_balance_as_of": (addresses.address_balance_as_of, addresses.ADDRESS_BALANCE_AS_OF_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    root = table_dir(folder)
    assert_same_rows(job(spark, root), root, sql)
