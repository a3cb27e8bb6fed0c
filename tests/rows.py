"""Small hand-made tables for edge-case tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cardwise import schemas

TS = dt.datetime(2018, 4, 21, 16, 49, 2)


def customer(first="Ada", last="Lee", ssn=900000001, card="9999000000000001", zip_="01824", state="NY",
             phone="2125550123", email="ada@example.com", middle="kai", apt="12", street="Elm Road",
             city="City 1", country="United States", updated=TS):
    return (first, middle, last, ssn, card, apt, street, city, state, country, zip_, phone, email, updated)


def txn(tid, card="9999000000000001", year=2018, month=10, day=3, ssn=900000001, branch=1, ttype="Healthcare",
        value=10.0, timeid=None):
    return (tid, day, month, year, timeid, card, ssn, branch, ttype, value)


def branch(code=1, city="City 1", state="NY", zip_="01824", phone="2125550000", name="Example Branch"):
    return (code, name, "Street " + str(code), city, state, zip_, phone, TS)


def loan(app_id="LP1", gender="Male", married="Yes", self_emp="No", status="Y", credit=1, income="low"):
    return (app_id, gender, married, "0", "Graduate", self_emp, credit, "Urban", income, status)


def df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def customers_df(spark, rows):
    return df(spark, rows, schemas.CUSTOMER)


def transactions_df(spark, rows):
    return df(spark, rows, schemas.TRANSACTION)


def branches_df(spark, rows):
    return df(spark, rows, schemas.BRANCH)


def loans_df(spark, rows):
    return df(spark, rows, schemas.LOAN_APPLICATION)
