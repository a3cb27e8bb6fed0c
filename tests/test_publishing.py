"""De-identified tables. All card and social security numbers are made up for the tests."""

import hashlib
import hmac
import os

import pytest

from cardwise import jobs
from cardwise.operators import publishing
from cardwise.operators.loading import clean_transactions
from rows import customer, customers_df, transactions_df, txn

SECRET = "a secret made up for this test"


def token(kind, number, secret=SECRET):
    return hmac.new(secret.encode(), f"{kind}:{number}".encode(), hashlib.sha256).hexdigest()[:32]


@pytest.mark.parametrize("secret", [SECRET, "long " * 40])
def test_tokens_are_keyed_and_shared_by_both_tables(spark, secret):
    tokens = publishing.Tokens(spark, secret)
    txns = clean_transactions(transactions_df(spark, [txn(1), txn(1), txn(2, card="9999000000000002", ssn=None)]))
    rows = publishing.deidentified_transactions(txns, tokens).orderBy("TRANSACTION_ID").collect()
    person = token("person", 900000001, secret)
    assert [(r.card_token, r.person_token) for r in rows] == [
        (token("card", "9999000000000001", secret), person)] * 2 + [(token("card", "9999000000000002", secret), None)]
    people = publishing.deidentified_customers(customers_df(spark, [customer()]), tokens)
    assert [tuple(r) for r in people.collect()] == [(rows[0].card_token, person, "NY", "United States")]


def test_secret_and_numbers_are_stored_nowhere(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    result = jobs.deidentify_warehouse(spark, data_dir, SECRET)
    tokens = publishing.Tokens(spark, SECRET)
    plan = publishing.deidentified_transactions(jobs.transactions(spark, data_dir), tokens)
    plan.count()
    pad = bytes(b ^ 0x36 for b in SECRET.encode())
    shown = plan._jdf.queryExecution().toString() + plan._jdf.queryExecution().debug().toString()
    assert SECRET not in shown and pad.hex().upper() not in shown.upper() and pad.decode("latin-1") not in shown
    raw = spark.read.parquet(f"{data_dir}/card_transactions.parquet")
    assert result.count() == raw.count()
    for hidden, number in (("card_token", "CREDIT_CARD_NO"), ("person_token", "CUST_SSN")):
        assert result.select(hidden).distinct().count() == raw.select(number).distinct().count()
    wh = jobs.warehouse_for(spark, "deidentify_warehouse", data_dir)
    assert wh.read("customers").columns == ["card_token", "person_token", "CUST_STATE", "CUST_COUNTRY"]
    numbers = {str(r[0]).encode() for r in raw.select("CREDIT_CARD_NO").distinct().limit(50).collect()}
    for folder, _, files in os.walk(wh.root.removeprefix("file:")):
        for name in files:
            with open(os.path.join(folder, name), "rb") as fh:
                content = fh.read()
            assert SECRET.encode() not in content and not any(n in content for n in numbers)


def test_no_secret_draws_one_for_the_process(spark):
    assert jobs._drawn_secret() == jobs._drawn_secret() and len(jobs._drawn_secret()) == 64
    with pytest.raises(ValueError, match="secret"):
        publishing.Tokens(spark, "")
