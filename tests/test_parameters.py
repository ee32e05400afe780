"""Searches, pages and orders with their parameters set, against DuckDB."""

import datetime as dt

import pytest

from zakatflow.operators import listings, reports
from zakatflow.sources.tables import load_ledger

from .oracle import compare

TABLES = ["district", "unit", "staff", "tariff", "payment", "payer", "donation", "recipient", "disbursement"]
NAMES = "SELECT payment_id, string_agg(name, ', ' ORDER BY id) AS payer_names FROM payer GROUP BY payment_id"


@pytest.fixture(scope="module")
def L(spark, sf001):
    return load_ledger(spark, sf001, TABLES)


def test_filter_payments_by_text_and_dates(L, sf001):
    got = listings.filter_payments(L, text="  sari ", start="2025-03-10", end="2025-03-20")
    sql = f"""
    WITH n AS ({NAMES})
    SELECT p.id AS payment_id, p.unit_id, p.created_at, n.payer_names, p.headcount, p.kind, p.paid
    FROM payment p JOIN n ON n.payment_id = p.id
    WHERE contains(lower(n.payer_names), 'sari')
      AND CAST(p.created_at AS DATE) BETWEEN DATE '2025-03-10' AND DATE '2025-03-20'
    """
    compare(got, sql, sf001, "filter_payments")


def test_start_after_end_is_an_error(L):
    with pytest.raises(ValueError):
        listings.filter_payments(L, start="2025-03-20", end="2025-03-10")


def test_selection_totals_with_text(L, sf001):
    got = listings.selection_totals(L, text="Hamba")
    sql = f"""
    WITH n AS ({NAMES})
    SELECT p.unit_id, CAST(count(*) AS BIGINT) AS count, CAST(coalesce(sum(headcount), 0) AS BIGINT) AS headcount,
           CAST(coalesce(sum(cash_due), 0) AS DECIMAL(18,2)) AS cash_due,
           CAST(coalesce(sum(change_due), 0) AS DECIMAL(18,2)) AS change_due
    FROM payment p JOIN n ON n.payment_id = p.id
    WHERE contains(lower(n.payer_names), 'hamba') AND p.unit_id IN (SELECT id FROM unit)
    GROUP BY p.unit_id
    """
    compare(got, sql, sf001, "selection_totals")


def test_filter_recipients_and_staff(L, sf001):
    got = listings.filter_recipients(L, text="an", category=" Fakir ", unit_id=2)
    sql = """SELECT id AS recipient_id, name, category, unit_id FROM recipient
             WHERE contains(lower(name), 'an') AND lower(trim(category)) = 'fakir' AND unit_id = 2"""
    compare(got, sql, sf001, "filter_recipients")
    got = listings.filter_staff(L, text="0800", role="committee")
    sql = """SELECT id AS staff_id, name, phone, role FROM staff
             WHERE (contains(lower(name), '0800') OR contains(lower(phone), '0800')) AND role = 'committee'"""
    compare(got, sql, sf001, "filter_staff")


@pytest.mark.parametrize("period,first", [("week", "2025-03-24"), ("month", "2025-03-01"), ("today", "2025-03-27")])
def test_filter_disbursements_by_period(L, sf001, period, first):
    got = listings.filter_disbursements(L, period=period, as_of=dt.date(2025, 3, 27), status="received", text="a")
    sql = f"""
    SELECT d.id AS disbursement_id, d.created_at, r.name AS recipient_name, r.category, r.unit_id,
           s.name AS staff_name, d.kind, d.amount, d.status
    FROM disbursement d LEFT JOIN recipient r ON r.id = d.recipient_id LEFT JOIN staff s ON s.id = d.staff_id
    WHERE d.status = 'received'
      AND (contains(lower(r.name), 'a') OR contains(lower(s.name), 'a'))
      AND CAST(d.created_at AS DATE) BETWEEN DATE '{first}' AND DATE '2025-03-27'
    """
    compare(got, sql, sf001, f"filter_disbursements {period}")


def test_donation_candidates_in_a_unit(L, sf001):
    got = listings.donation_candidates(L, unit_id=1)
    sql = f"""
    WITH n AS ({NAMES})
    SELECT p.id AS payment_id, p.unit_id, p.change_due, n.payer_names
    FROM payment p LEFT JOIN n ON n.payment_id = p.id
    WHERE p.change_due > 0 AND p.unit_id = 1 AND p.id NOT IN (SELECT payment_id FROM donation)
    """
    compare(got, sql, sf001, "donation_candidates")


def test_directory_by_unit_and_tariffs_by_id(L, sf001):
    got = listings.recipient_directory(L, order="unit")
    sql = """SELECT r.id AS recipient_id, row_number() OVER (ORDER BY u.code NULLS FIRST, r.name, r.id) AS rank,
                    r.name, r.category, u.code AS unit_code
             FROM recipient r LEFT JOIN unit u ON u.id = r.unit_id"""
    compare(got, sql, sf001, "recipient_directory unit")
    got = listings.list_tariffs(L, order="id")
    sql = """SELECT id AS tariff_id, row_number() OVER (ORDER BY id) AS rank, name, price, kg,
                    CASE WHEN kg > 0 THEN 'rice' ELSE 'cash' END AS kind FROM tariff"""
    compare(got, sql, sf001, "list_tariffs id")


def test_pages_top_and_others_with_parameters(L, sf001):
    got = listings.page_disbursements(L, page=3, size=7)
    sql = """
    WITH o AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM disbursement)
    SELECT CAST(o.position AS BIGINT) AS position, o.id AS disbursement_id, r.name AS recipient_name,
           s.name AS staff_name, o.kind, o.amount, o.status,
           CAST((SELECT count(*) FROM disbursement) AS BIGINT) AS total,
           CAST(ceil((SELECT count(*) FROM disbursement) / 7) AS BIGINT) AS pages
    FROM o LEFT JOIN recipient r ON r.id = o.recipient_id LEFT JOIN staff s ON s.id = o.staff_id
    WHERE o.position BETWEEN 15 AND 21
    """
    compare(got, sql, sf001, "page 3")
    assert listings.page_disbursements(L, page=10**6, size=20).count() == 0
    top = reports.top_recipients(L, n=3).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    others = listings.other_disbursements(L, n=2)
    assert others.filter("size(others) > 2").count() == 0


def test_history_of_chosen_recipients(L, sf001):
    got = listings.recipient_history(L, recipient_ids=[1, 2, 3])
    sql = """
    SELECT d.id AS disbursement_id, d.recipient_id,
           row_number() OVER (PARTITION BY d.recipient_id ORDER BY d.created_at DESC, d.id DESC) AS rank,
           d.kind, d.amount, d.status, s.name AS staff_name, d.created_at
    FROM disbursement d LEFT JOIN staff s ON s.id = d.staff_id
    WHERE d.recipient_id IN (1, 2, 3) AND d.recipient_id IN (SELECT id FROM recipient)
    """
    compare(got, sql, sf001, "recipient_history")
