"""Cleaning rules on hand-made values."""

from pyspark.sql import functions as F

from cardwise.functions import cleaning
from cardwise.operators.loading import clean_branches, clean_customers, clean_transactions
from rows import branch, branches_df, customer, customers_df, transactions_df, txn


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_branch_phone_slices_raw_text(spark):
    got = _one(spark, cleaning.slice_phone,
               ["2125550123", "5550123", "212-555-0123", "+1 212 555 0123", "n/a", "", "TBD", None])
    assert got == ["(212)555-0123", "(555)012-3", "(212)-55-5-01", "(+1 )212- 555", "(n/a)-", "()-", "(TBD)-", None]


def test_customer_phone_keeps_digits_pads_and_truncates(spark):
    got = _one(spark, cleaning.customer_phone,
               ["2125550123", "5550123", "212-555-0123", "+1 212 555 0123", "n/a", "", None])
    assert got == ["(212)555-0123", "(000)555-0123", "(212)555-0123", "(121)255-5012", "(000)000-0000",
                   "(000)000-0000", None]


def test_branch_zip_repair(spark):
    assert _one(spark, cleaning.normalize_branch_zip, [None, "1824", "501", "123456", "01824-1234"]) == [
        "99999", "01824", "501", "123456", "01824-1234"]


def test_names_recased_only_after_spaces(spark):
    got = _one(spark, cleaning.title_case, ["mary-ANN", "o'BRIEN", "de la cruz", " ÁLVARO ", None])
    assert got == ["Mary-ann", "O'brien", "De La Cruz", " Álvaro ", None]


def test_street_address_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("12", "Elm Road"), (None, "Elm Road")], "a string, s string")
    assert [r[0] for r in df.select(cleaning.street_address("a", "s")).collect()] == ["12, Elm Road", None]


def test_time_id_without_calendar_check(spark):
    df = transactions_df(spark, [txn(1, year=2018, month=2, day=3), txn(2, year=2018, month=2, day=30),
                                 txn(3, year=2018, month=None, day=3), txn(4, year=2018, month=13, day=5)])
    got = {r.TRANSACTION_ID: r.TIMEID for r in clean_transactions(df).collect()}
    assert got == {1: "20180203", 2: "20180230", 3: None, 4: "20181305"}


def test_cleaned_tables_keep_every_row_and_column_order(spark):
    cust = customers_df(spark, [customer(), customer()])
    out = clean_customers(cust)
    assert out.count() == 2
    assert out.columns[-1] == "FULL_STREET_ADDRESS"
    br = clean_branches(branches_df(spark, [branch(zip_=None, phone=None), branch(zip_="1824")]))
    assert [(r.BRANCH_ZIP, r.BRANCH_PHONE) for r in br.collect()] == [("99999", None), ("01824", "(212)555-0000")]
