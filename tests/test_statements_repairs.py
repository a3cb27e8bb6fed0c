"""Statements, repaired and erased transactions, and the fairness audit. All rows are made up for the tests."""

import datetime as dt

import pytest

from cardwise import jobs
from cardwise.operators import erasure, fairness, repairs, statements
from cardwise.operators.loading import clean_customers, clean_transactions
from rows import customer, customers_df, df, loan, loans_df, transactions_df, txn

CARD, OTHER = "9999000000000001", "9999000000000002"


def test_late_arrivals_go_on_the_open_statement(spark):
    rows = [txn(1, year=None), txn(2, month=10, value=1.005), txn(3, month=11), txn(3, month=11), txn(4, month=10, value=None),
            txn(5, month=2, day=31), txn(6, month=12, value=None), txn(7, card=OTHER, month=13, value=2.0)]
    got = {r.TRANSACTION_ID: (r.CUST_CC_NO, r.statement_month, r.late, r.statement_total)
           for r in statements.card_statements(clean_transactions(transactions_df(spark, rows))).collect()}
    october, november, december = (dt.date(2018, m, 1) for m in (10, 11, 12))
    assert got == {1: (CARD, october, False, 11.01), 2: (CARD, october, False, 11.01), 3: (CARD, november, False, 20.0),
                   4: (CARD, november, True, 20.0), 5: (CARD, november, False, 20.0), 6: (CARD, december, False, None),
                   7: (OTHER, None, False, 2.0)}


@pytest.mark.parametrize("parts, text, expected", [
    ((None, None, None), " 20180307\n", ((2018, 3, 7), ["YEAR", "MONTH", "DAY"])),
    ((2018, None, 7), "2018-03-07", ((2018, 3, 7), ["MONTH"])),
    ((2018, 3, None), "03/07/2018", ((2018, 3, 7), ["DAY"])),
    ((2017, None, 7), "2018-03-07", ((2017, None, 7), [])),
    ((2018, None, None), "20180230", ((2018, None, None), [])),
    ((2018, None, None), "2018/03/07", ((2018, None, None), [])),
    ((2018, None, None), None, ((2018, None, None), [])),
    ((2018, 2, 31), "20180301", ((2018, 2, 31), [])),
])
def test_dates_are_recovered_only_where_they_agree(spark, parts, text, expected):
    raw = transactions_df(spark, [txn(1, year=parts[0], month=parts[1], day=parts[2], timeid=text)])
    row = repairs.repair_transactions(raw, customers_df(spark, [])).first()
    assert ((row.YEAR, row.MONTH, row.DAY), row.repaired) == expected
    assert row.TIMEID == (None if None in expected[0] else "%04d%02d%02d" % expected[0])


def test_holders_are_recovered_only_where_they_are_one(spark):
    people = customers_df(spark, [customer(ssn=1), customer(ssn=1), customer(ssn=1, card=OTHER), customer(ssn=2, card=OTHER)])
    raw = transactions_df(spark, [txn(1, ssn=None), txn(1, ssn=None), txn(2, ssn=None, card=OTHER), txn(3, ssn=9)])
    got = repairs.repair_transactions(raw, people).orderBy("TRANSACTION_ID").collect()
    assert [(r.CUST_SSN, r.repaired) for r in got] == [(1, ["CUST_SSN"])] * 2 + [(None, []), (9, [])]


def test_shared_cards_and_doubtful_requests_erase_nobody(spark):
    people = clean_customers(customers_df(spark, [
        customer(ssn=1, card=CARD), customer(ssn=1, card=OTHER), customer(ssn=2, card=OTHER, first="Bo"),
        customer(ssn=3, card="9999000000000003", first="Cy"), customer(ssn=4, card="9998000000000003", first="Cy")]))
    txns = clean_transactions(transactions_df(spark, [
        txn(1, ssn=1), txn(1, ssn=1), txn(2, card=OTHER, ssn=1), txn(3, card=CARD, ssn=2), txn(4, card="9999000000000003", ssn=3),
        txn(5, card="9998000000000003", ssn=None)]))
    requests = df(spark, [("a", "ADA ", "lee", "01824", "0001"), ("b", "Cy", "Lee", "01824", "0003"),
                          ("c", "No", "One", "01824", "0001"), ("d", "Ada", "Lee", "1", "0001"), ("e", "Ada", "Lee", "01824", "0001")],
                  "request_id string, first_name string, last_name string, zip string, last4 string")
    found = erasure.identified_people(requests, people, txns)
    assert {(r.request_id, r.people, r.SSN) for r in found.collect()} == {("a", 1, 1), ("b", 2, None), ("c", 0, None), ("e", 1, 1)}
    gone = erasure.erased_people(found)
    cards = erasure.erased_cards(people, gone)
    assert [r[0] for r in cards.collect()] == [CARD]
    got = erasure.without_people(txns, gone, cards).orderBy("TRANSACTION_ID").collect()
    assert [(r.CUST_CC_NO, r.CUST_SSN) for r in got] == [
        (None, None), (None, None), (OTHER, None), (None, 2), ("9999000000000003", 3), ("9998000000000003", None)]


def test_erasure_reaches_every_table_and_can_be_repeated(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = jobs.erase_customers(spark, data_dir)
    before = sorted(map(str, first.collect()))
    wh = jobs.warehouse_for(spark, "erase_customers", data_dir)
    given = jobs.transactions(spark, data_dir)
    hidden = given.select("CUST_CC_NO").distinct().join(first.select("CUST_CC_NO").distinct(), "CUST_CC_NO", "left_anti")
    assert not hidden.isEmpty() and first.count() == given.count()
    for name, column in (("customers", "CREDIT_CARD_NO"), ("customer_edits", "card_no"), ("range_requests", "card_no")):
        assert wh.read(name).withColumnRenamed(column, "CUST_CC_NO").join(hidden, "CUST_CC_NO", "left_semi").isEmpty()
    assert wh.read("unresolved_requests").where("people = 1").isEmpty()
    assert sorted(map(str, jobs.erase_customers(spark, data_dir).collect())) == before


def test_audit_pools_strata(spark):
    def applicants(start, gender, approved, rejected, **more):
        return [loan(f"{start}{i}", gender=gender, status="Y" if i < approved else "N", **more) for i in range(approved + rejected)]
    rows = (applicants("a", "Male", 3, 1) + applicants("b", "Female", 1, 3) + applicants("c", "Male", 2, 2, credit=None)
            + applicants("d", "Female", 1, 1, credit=None) + [loan("e", gender=None), loan("f", status=None), loan("a0")])
    got = {r.attribute: r for r in fairness.loan_fairness_audit(loans_df(spark, rows)).collect()}
    sex = got["Gender"]
    assert (sex.first_count, sex.second_count, sex.first_rate) == (8, 6, 62.5)
    assert sex.odds_ratio == pytest.approx((9 / 8 + 2 / 6) / (1 / 8 + 2 / 6))
    assert sex.chi_square == pytest.approx(1 / (4**4 / (64 * 7) + 4 * 2 * 3 * 3 / (36 * 5)))
    assert tuple(got["Married"])[2:] == (0, pytest.approx(100 * 8 / 15), None, None, None)
    empty = fairness.loan_fairness_audit(loans_df(spark, [])).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, None, None, None, None)] * 3
