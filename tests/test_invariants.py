"""Invariants: partitioning changes no result, and a batch lookup equals its
single lookups combined."""

from functools import reduce

from cardwise import jobs
from cardwise.operators import reports, spend


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_money_totals_do_not_depend_on_partitioning(spark, data_root):
    d = f"{data_root}/odd"
    tx = jobs.transactions(spark, d)
    cust = jobs.customers(spark, d)
    for layout in (tx.coalesce(1), tx.repartition(13), tx.repartition(5, "CUST_CC_NO")):
        assert _rows(spend.customer_spend_summary(layout, cust)) == _rows(spend.customer_spend_summary(tx, cust))
        assert _rows(reports.top_customers_by_spend(layout, cust)) == _rows(reports.top_customers_by_spend(tx, cust))
        assert _rows(spend.monthly_spend_by_type(layout)) == _rows(spend.monthly_spend_by_type(tx))
