"""Current records with ties, the transaction mart's storage, and churn scores."""

import datetime as dt

import pytest

from cardwise import jobs
from cardwise.operators import churn, records
from cardwise.operators.loading import clean_customers, clean_transactions
from rows import TS, branch, branches_df, customer, customers_df, transactions_df, txn


def test_master_record_is_one_whole_row(spark):
    later = TS + dt.timedelta(days=1)
    rows = [customer(city="Old", card="3"), customer(city=None, card="2", updated=later), customer(city="A", card="2", updated=later),
            customer(city="B", card="1", updated=later), customer(city="B", card="9", updated=None),
            customer(ssn=7, first=None, updated=None), customer(ssn=7, first="Zed", last=None, updated=None),
            customer(ssn=7, first="Zed", last=None, updated=None)]
    got = {r.SSN: r for r in records.consolidate_customers(clean_customers(customers_df(spark, rows))).collect()}
    master = got[900000001]
    assert (master.CREDIT_CARD_NO, master.CUST_CITY, master.cards, master.record_count) == ("2", "A", ["1", "2", "3", "9"], 5)
    assert (got[7].FIRST_NAME, got[7].LAST_NAME, got[7].record_count) == ("Zed", None, 3)


def test_multi_state_days_count_each_delivery_once(spark):
    places = branches_df(spark, [branch(1), branch(2, state=" nj "), branch(3, state=None)])
    rows = [txn(1, value=1.005), txn(2, branch=2, value=None), txn(2, branch=2, value=None), txn(3, branch=3), txn(4, branch=9),
            txn(5, day=4), txn(6, day=31, month=2), txn(7, day=31, month=2, branch=2)]
    got = records.multi_state_card_days(clean_transactions(transactions_df(spark, rows)), places).collect()
    assert [tuple(r) for r in got] == [("9999000000000001", dt.date(2018, 10, 3), ["NJ", "NY"], 2, 1.01)]


def test_stored_mart_joins_without_a_shuffle(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    mart = jobs.transaction_mart(spark, data_dir)
    again = jobs.warehouse_for(spark, "transaction_mart", data_dir).read("transaction_mart")
    joined = mart.hint("merge").join(again.select("TRANSACTION_ID", "holder_ssn"), "TRANSACTION_ID")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == mart.count() == jobs.transactions(spark, data_dir).select("TRANSACTION_ID").distinct().count()


@pytest.fixture(scope="module")
def history(spark, data_root):
    return jobs.transactions(spark, f"{data_root}/sf0.001").where("YEAR < 2019").cache()


def scores(txns):
    return {(r.as_of, r.CUST_CC_NO): (r.last_date, round(r.score, 9), r.went_unused)
            for r in churn.card_churn_scores(txns).collect()}


def test_scores_rank_well_and_ignore_later_rows(spark, history):
    found = churn.card_churn_scores(history).cache()
    assert churn.churn_ranking_quality(found) >= 0.78
    assert found.where("score is null or score < 0 or score > 1").isEmpty()
    first, last = sorted(r[0] for r in found.select("as_of").distinct().collect())
    assert (last - first).days == 90
    # Without the rows after the earlier day, and with one more on it, its scores stay.
    date = "try_to_date(concat_ws('-', YEAR, MONTH, DAY), 'y-M-d')"
    cut = history.where(f"{date} <= '{first}'")
    earlier, whole = scores(cut.unionByName(cut.limit(5))), scores(history)
    assert max(day for day, _ in earlier) == first
    for (day, card), (seen, score, _) in earlier.items():
        if day == first:
            assert whole[day, card][:2] == (seen, pytest.approx(score, abs=1e-6))


def test_short_histories(spark):
    txns = clean_transactions(transactions_df(spark, [txn(1), txn(2, card="5", day=1), txn(3, month=13)]))
    got = scores(txns)
    assert {card for _, card in got} == {"9999000000000001", "5"} and all(0 < s[1] < 1 and s[2] is None for s in got.values())
    assert scores(clean_transactions(transactions_df(spark, []))) == {}
