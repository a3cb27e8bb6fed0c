"""Lookups and reports on hand-made rows."""
from cardwise.operators import reports
from cardwise.operators.loading import clean_customers, clean_transactions
from rows import branch, branches_df, customer, customers_df, loan, loans_df, transactions_df, txn


def test_top_states_groups_case(spark):
    cust = customers_df(spark, [customer(state="NY"), customer(state="ny"), customer(state="CA")])
    out = reports.top_states_by_customers(cust).collect()
    assert [(r.CUST_STATE, r.customer_count, r.rank) for r in out] == [("NY", 2, 1), ("CA", 1, 2)]


def test_top_customers_keeps_two_ssns_with_one_name(spark):
    cust = clean_customers(customers_df(spark, [customer(), customer(ssn=900000002, card="9999000000000002")]))
    tx = clean_transactions(transactions_df(spark, [txn(1, value=1.005), txn(2, ssn=900000002, value=5.0)]))
    out = reports.top_customers_by_spend(tx, cust).collect()
    assert [(r.SSN, r.customer_name, r.total_value, r.rank) for r in out] == [
        (900000002, "Ada Lee", 5.0, 1), (900000001, "Ada Lee", 1.01, 2)]


def test_top_months_pool_years_and_name_months(spark):
    tx = clean_transactions(transactions_df(spark, [txn(1, year=2017, month=3), txn(2, year=2018, month=3),
                                                    txn(3, month=13), txn(4, month=13), txn(5, month=13)]))
    out = reports.top_months_by_volume(tx).collect()
    assert [(r.MONTH, r.month_name, r.transaction_count) for r in out] == [(13, None, 3), (3, "March", 2)]


def test_branch_locations_merge_one_city(spark):
    br = branches_df(spark, [branch(1), branch(2)])
    tx = clean_transactions(transactions_df(spark, [txn(1, branch=1, value=2.0), txn(2, branch=2, value=3.0),
                                                    txn(3, branch=1, ttype="Gas", value=100.0)]))
    out = reports.top_branch_locations(tx, br).collect()
    assert [(r.location, r.total_value, r.rank) for r in out] == [("City 1, NY", 5.0, 1)]


def test_rates_empty_segment_and_null_status(spark):
    empty = reports.self_employed_approval_rate(loans_df(spark, [loan(self_emp="No")])).first()
    assert (empty.segment_count, empty.outcome_count, empty.rate) == (0, 0, 0.0)
    rows = [loan(self_emp="Yes", status=s) for s in ("Y", "Y", "N", None)] + [loan(self_emp="yes", status="Y")]
    r = reports.self_employed_approval_rate(loans_df(spark, rows)).first()
    assert (r.segment_count, r.outcome_count, r.rate) == (4, 2, 50.0)
    shares = {(s.segment, s.outcome): s.share for s in reports.loan_outcome_shares(loans_df(spark, rows)).collect()}
    assert shares[("self_employed", "Approved")] == 50.0 and shares[("self_employed", "Rejected")] == 50.0
