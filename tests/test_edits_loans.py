"""Customer edits and the loan feed on hand-made rows."""

import datetime as dt

from cardwise import schemas
from cardwise.operators import edits, loans
from cardwise.operators.loading import clean_customers
from rows import customer, customers_df, loan, loans_df

T0 = dt.datetime(2020, 1, 1)


def _edit(cid, field, value, minutes=0, first="Ada", last="Lee", zip_="01824", card="9999000000000001"):
    return (cid, T0 + dt.timedelta(minutes=minutes), first, last, zip_, card, field, value)


def _edits(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER_EDIT)


def test_latest_valid_edit_wins(spark):
    e = _edits(spark, [_edit(1, "CUST_STATE", "ny", 1), _edit(2, "CUST_STATE", "TX", 2),
                       _edit(3, "CUST_STATE", "N.Y.", 3), _edit(2, "CUST_STATE", "TX", 2)])
    p = edits.fold_customer_edits(e).collect()
    assert len(p) == 1 and p[0].CUST_STATE == "TX" and p[0].edit_count == 2


def test_apply_keeps_null_recases_and_counts_rows(spark):
    cust = clean_customers(customers_df(spark, [customer(middle=None), customer(first="Bo", card="9999000000000002")]))
    e = _edits(spark, [_edit(1, "LAST_NAME", "o'NEIL"), _edit(2, "APT_NO", "7"),
                       _edit(3, "CUST_CITY", "Nowhere", card="0000")])
    stamp = dt.datetime(2021, 1, 1)
    batch = edits.apply_customer_edits(cust, e, stamp)
    rows = {r.CREDIT_CARD_NO: r for r in batch.customers.collect()}
    assert len(rows) == 2
    ada = rows["9999000000000001"]
    assert ada.LAST_NAME == "O'neil" and ada.MIDDLE_NAME is None and ada.FULL_STREET_ADDRESS == "7, Elm Road"
    assert ada.LAST_UPDATED == stamp
    assert rows["9999000000000002"].LAST_NAME == "Lee"
    assert [r.card_no for r in batch.unmatched.collect()] == ["0000"]


def test_preview_marks_unchanged_values(spark):
    cust = clean_customers(customers_df(spark, [customer(state="NY")]))
    e = _edits(spark, [_edit(1, "CUST_STATE", "NY"), _edit(2, "CUST_CITY", "Elsewhere")])
    out = {r.field: (r.old_value, r.new_value, r.changed) for r in edits.preview_customer_edits(cust, e).collect()}
    assert out == {"CUST_STATE": ("NY", "NY", False), "CUST_CITY": ("City 1", "Elsewhere", True)}


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED_PAGE)


def test_feed_rejects_and_good_records(spark):
    good = ('[{"Application_ID": "A1", "Gender": "Male", "Credit_History": 1}, 7, '
            '{"Application_ID": "A2", "Credit_History": "yes"}, {"Application_ID": "A3", "Extra": 1}]')
    pages = _pages(spark, [("u1", T0, 200, good), ("u2", T0, 404, None), ("u3", T0, 200, '[{"Application_ID": "A4"'),
                           ("u4", T0, None, None)])
    records, rejects = loans.ingest_loan_feed(pages)
    assert sorted(r.Application_ID for r in records.collect()) == ["A1", "A3"]
    got = sorted((r.url, r.element, r.reason) for r in rejects.collect())
    assert got == [("u1", 2, "record"), ("u1", 3, "record"), ("u2", None, "status"), ("u3", None, "parse"),
                   ("u4", None, "status")]


def test_text_behind_the_array_rejects_the_page(spark):
    good = '[{"Application_ID": "A"}]'
    bodies = [good, f" {good}\n", f"{good} junk", f"{good}[1]", f"{good},", f"{good}, 1"]
    pages = spark.createDataFrame([(str(k), T0, 200, b) for k, b in enumerate(bodies)],
                                  "url string, fetched_at timestamp, status int, body string")
    records, rejects = loans.parse_feed(pages)
    assert sorted(r.url for r in records.collect()) == ["0", "1"]
    assert sorted((r.url, r.reason) for r in rejects.collect()) == [(str(k), "parse") for k in range(2, 6)]


def test_last_value_of_a_repeated_field_counts(spark):
    bodies = ['[{"Application_ID": "A"}, {"Application_ID": "B", "Application_ID": "C"}, {"Application_ID": "D"}]',
              '[{"a":1,"a":2}, "{\\"Application_ID\\":\\"x\\"}"]', '[{"z":1,"z":2,"Application_ID":"A1"}]']
    pages = spark.createDataFrame([(str(k), T0, 200, b) for k, b in enumerate(bodies)],
                                  "url string, fetched_at timestamp, status int, body string")
    records, rejects = loans.parse_feed(pages)
    got = sorted((r.url, r.element, r.Application_ID) for r in records.collect())
    assert got == [("0", 1, "A"), ("0", 2, "C"), ("0", 3, "D"), ("1", 1, None), ("2", 1, "A1")]
    assert [(r.url, r.element, r.reason) for r in rejects.collect()] == [("1", 2, "record")]


def test_larger_url_wins_at_the_same_instant(spark):
    pages = spark.createDataFrame(
        [("a", T0, 200, '[{"Application_ID": "X"}, {"Application_ID": "A", "Gender": "Male"}]'),
         ("b", T0, 200, '[{"Application_ID": "A", "Gender": "Female"}]')],
        "url string, fetched_at timestamp, status int, body string")
    newest = loans.newest_feed_records(loans.parse_feed(pages)[0])
    assert {r.Application_ID: r.Gender for r in newest.collect()} == {"A": "Female", "X": None}


def test_upsert_newest_record_wins_and_is_idempotent(spark):
    stored = loans_df(spark, [loan("A1", status="N"), loan("A2"), loan("A2")])
    pages = _pages(spark, [
        ("u1", T0, 200, '[{"Application_ID": "A1", "Application_Status": "N"}, {"Application_ID": "A1", "Application_Status": "Y"}]'),
        ("u0", T0 - dt.timedelta(days=1), 200, '[{"Application_ID": "A1", "Application_Status": "X"}]')])
    merged = loans.upsert_loan_feed(stored, pages)
    out = sorted((r.Application_ID, r.Application_Status) for r in merged.collect())
    assert out == [("A1", "Y"), ("A2", "Y")]
    again = sorted((r.Application_ID, r.Application_Status) for r in loans.upsert_loan_feed(merged, pages).collect())
    assert again == out


def test_edit_activity_months_are_utc_in_any_session_zone(spark):
    e = _edits(spark, [_edit(1, "CUST_CITY", "X", minutes=-30)])  # 2019-12-31 23:30 UTC
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = edits.customer_edit_activity(e).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.month_start for r in rows] == [dt.date(2019, 12, 1)]
