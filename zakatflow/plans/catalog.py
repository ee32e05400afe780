"""Every job by name, for command-line runs and tests."""

from __future__ import annotations

from . import changes, listings, maintenance, quality, reports, streams

JOBS = {
    name: getattr(reports, name)
    for name in [
        "collection_report", "collection_totals", "unit_coverage", "dashboard_kpis", "public_kpis",
        "unit_settlement", "unit_payer_summary", "payer_totals", "district_summary", "district_detail",
        "unit_statement", "hierarchy_totals", "donation_stats", "headline_stats", "stock_balance",
        "disbursement_stats", "disbursement_by_category", "disbursement_by_unit", "recipient_totals",
        "recipient_category_counts", "staff_role_counts", "monthly_disbursements", "disbursement_shares",
        "recipient_latest_status", "top_recipients", "recipient_profile", "unit_scorecard",
        "value_payments", "dashboard_units", "daily_stock_flow", "recipient_coverage", "staff_activity",
        "unit_collection_progress",
    ]
}
JOBS.update(
    {
        name: getattr(listings, name)
        for name in [
            "lookup_by_key", "filter_payments", "selection_totals", "filter_recipients", "filter_staff",
            "filter_disbursements", "disbursement_summary", "payment_detail", "payment_roster",
            "donation_ledger", "recipient_directory", "disbursement_detail", "recipient_history",
            "donation_candidates", "recent_payments", "page_disbursements", "other_disbursements",
            "list_units", "list_tariffs", "payer_name_preview", "list_districts", "list_staff",
        ]
    }
)
JOBS.update(
    {
        name: getattr(changes, name)
        for name in [
            "payment_intake", "payment_amendment", "payment_audit_log", "disbursement_intake",
            "stock_after_admission", "disbursement_amendment", "disbursement_status_update",
            "disbursement_deletion", "reconcile_auto_donations", "donate_change", "batch_change_donation",
            "overbooked_donations", "clean_submissions", "proof_file_check", "apply_request_logs",
        ]
    }
)
JOBS.update(
    {
        name: getattr(quality, name)
        for name in [
            "ledger_integrity_check", "key_conflicts", "delete_blockers", "validate_dimensions",
            "normalize_area_codes", "normalize_phones", "duplicate_recipients", "repeated_payers",
        ]
    }
)
JOBS.update(
    {
        name: getattr(streams, name)
        for name in ["live_collection_report", "payment_intake_stream", "disbursement_admission_stream"]
    }
)
JOBS.update({name: getattr(maintenance, name) for name in ["backfill_tariffs", "unit_export", "format_report", "upsert_dimension", "delete_rows"]})
