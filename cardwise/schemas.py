"""Declared schemas of the stored and raw tables.

Every field is nullable and nothing is inferred. Keys are 64-bit so that
operators accept both 32-bit exports and 64-bit stores.
"""

from pyspark.sql import types as T

BRANCH = T.StructType([
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("BRANCH_NAME", T.StringType()),
    T.StructField("BRANCH_STREET", T.StringType()),
    T.StructField("BRANCH_CITY", T.StringType()),
    T.StructField("BRANCH_STATE", T.StringType()),
    T.StructField("BRANCH_ZIP", T.StringType()),
    T.StructField("BRANCH_PHONE", T.StringType()),
    T.StructField("LAST_UPDATED", T.TimestampType()),
])

CUSTOMER = T.StructType([
    T.StructField("FIRST_NAME", T.StringType()),
    T.StructField("MIDDLE_NAME", T.StringType()),
    T.StructField("LAST_NAME", T.StringType()),
    T.StructField("SSN", T.LongType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("APT_NO", T.StringType()),
    T.StructField("STREET_NAME", T.StringType()),
    T.StructField("CUST_CITY", T.StringType()),
    T.StructField("CUST_STATE", T.StringType()),
    T.StructField("CUST_COUNTRY", T.StringType()),
    T.StructField("CUST_ZIP", T.StringType()),
    T.StructField("CUST_PHONE", T.StringType()),
    T.StructField("CUST_EMAIL", T.StringType()),
    T.StructField("LAST_UPDATED", T.TimestampType()),
])

CLEAN_CUSTOMER = T.StructType(
    CUSTOMER.fields + [T.StructField("FULL_STREET_ADDRESS", T.StringType())])

TRANSACTION = T.StructType([
    T.StructField("TRANSACTION_ID", T.LongType()),
    T.StructField("DAY", T.IntegerType()),
    T.StructField("MONTH", T.IntegerType()),
    T.StructField("YEAR", T.IntegerType()),
    T.StructField("TIMEID", T.StringType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("CUST_SSN", T.LongType()),
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("TRANSACTION_TYPE", T.StringType()),
    T.StructField("TRANSACTION_VALUE", T.DoubleType()),
])

CLEAN_TRANSACTION = T.StructType([
    f if f.name != "CREDIT_CARD_NO" else T.StructField("CUST_CC_NO", T.StringType())
    for f in TRANSACTION.fields
])

LOAN_APPLICATION = T.StructType([
    T.StructField("Application_ID", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Married", T.StringType()),
    T.StructField("Dependents", T.StringType()),
    T.StructField("Education", T.StringType()),
    T.StructField("Self_Employed", T.StringType()),
    T.StructField("Credit_History", T.IntegerType()),
    T.StructField("Property_Area", T.StringType()),
    T.StructField("Income", T.StringType()),
    T.StructField("Application_Status", T.StringType()),
])

LOAN_FIELDS = [f.name for f in LOAN_APPLICATION.fields]

FEED_PAGE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CUSTOMER_EDIT = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("new_value", T.StringType()),
])

IDENTITY_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("last4", T.StringType()),
])

PERIOD_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("zip", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("year", T.StringType()),
])

RANGE_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

# Stored table name -> declared schema of its raw form.
TABLES = {
    "bank_branches": BRANCH,
    "card_customers": CUSTOMER,
    "card_transactions": TRANSACTION,
    "loan_applications": LOAN_APPLICATION,
    "loan_feed_pages": FEED_PAGE,
    "customer_edits": CUSTOMER_EDIT,
    "identity_requests": IDENTITY_REQUEST,
    "period_requests": PERIOD_REQUEST,
    "range_requests": RANGE_REQUEST,
}

# The customer fields a change request may set. SSN and card number never change.
EDITABLE_FIELDS = [
    "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "APT_NO", "STREET_NAME", "CUST_CITY",
    "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL",
]
