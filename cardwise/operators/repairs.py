"""Missing transaction fields recovered from what the stored tables still know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions import cleaning, rules
from cardwise.functions import sql_fragments as _q
from cardwise.functions.calendar import date_problem
from cardwise.schemas import CLEAN_TRANSACTION

#: How the source writes dates, with the places of year, month and day in each pattern.
DATE_FORMS = {
    r"^([0-9]{4})([0-9]{2})([0-9]{2})$": (1, 2, 3),
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$": (1, 2, 3),
    r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$": (3, 1, 2),
}
_PARTS = ("YEAR", "MONTH", "DAY")


def _written_part(text: Column, part: int) -> Column:
    """Year, month or day (0 to 2) of a date text; NULL if it has none of the forms."""
    return F.coalesce(*[F.when(text.rlike(form), F.regexp_extract(text, form, places[part]).cast("int"))
                        for form, places in DATE_FORMS.items()])


def _with_dates(raw: DataFrame) -> DataFrame:
    """Fill NULL date parts from the raw TIMEID, if it is a real date that agrees with the others."""
    text = rules.strip("TIMEID")
    written = [_written_part(text, k) for k in range(3)]
    agrees = date_problem(*written).isNull() & written[0].isNotNull()
    for name, value in zip(_PARTS, written):
        agrees = agrees & F.coalesce(F.col(name) == value, F.lit(True))
    filled = {name: F.coalesce(name, F.when(agrees, value)) for name, value in zip(_PARTS, written)}
    names = [F.when(F.col(name).isNull() & agrees, F.lit(name)) for name in _PARTS]
    return raw.withColumns(filled | {"repaired": F.array_compact(F.array(*names))})


def repair_transactions(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned transactions, one for each raw row, with missing date parts and SSNs filled.

    Dates come from the source's own date text, SSNs from customer rows that agree on one
    holder of the card. ``repaired`` lists the filled columns. Values that are present never
    change. Only rows without an SSN are joined, so the others are not shuffled.
    """
    holders = (customers.groupBy("CREDIT_CARD_NO").agg(F.min("SSN").alias("_ssn"), F.max("SSN").alias("_other"))
               .where("_ssn = _other").drop("_other"))
    dated = _with_dates(raw)
    found = (dated.where("CUST_SSN is null").join(holders, "CREDIT_CARD_NO", "left")
             .withColumns({"CUST_SSN": F.col("_ssn"), "repaired": F.when(F.col("_ssn").isNull(), F.col("repaired"))
                           .otherwise(F.array_append("repaired", F.lit("CUST_SSN")))}).drop("_ssn"))
    whole = dated.where("CUST_SSN is not null").unionByName(found)
    return (whole.withColumnRenamed("CREDIT_CARD_NO", "CUST_CC_NO")
            .withColumn("TIMEID", cleaning.time_id("YEAR", "MONTH", "DAY"))
            .select(*CLEAN_TRANSACTION.fieldNames(), "repaired"))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).

REPAIR_TRANSACTIONS_SQL = f"""
WITH written AS (
  SELECT *, {_q.strip('TIMEID')} AS text,
         CASE WHEN regexp_full_match(text, '[0-9]{{8}}') THEN try_cast(text[1:4] || '-' || text[5:6] || '-' || text[7:8] AS DATE)
              WHEN regexp_full_match(text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(text AS DATE)
              WHEN regexp_full_match(text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN try_cast(text[7:10] || '-' || text[1:2] || '-' || text[4:5] AS DATE) END AS seen
  FROM card_transactions),
agreeing AS (
  SELECT *, CASE WHEN coalesce(YEAR = year(seen), true) AND coalesce(MONTH = month(seen), true)
                  AND coalesce(DAY = day(seen), true) THEN seen END AS found FROM written),
holders AS (SELECT CREDIT_CARD_NO, min(SSN) AS holder FROM card_customers GROUP BY ALL HAVING count(DISTINCT SSN) = 1),
repaired AS (
  SELECT TRANSACTION_ID, coalesce(DAY, day(found)) AS d, coalesce(MONTH, month(found)) AS m, coalesce(YEAR, year(found)) AS y,
         CREDIT_CARD_NO AS CUST_CC_NO, coalesce(CUST_SSN, holder) AS ssn, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE,
         list_filter([CASE WHEN YEAR IS NULL AND found IS NOT NULL THEN 'YEAR' END,
                      CASE WHEN MONTH IS NULL AND found IS NOT NULL THEN 'MONTH' END,
                      CASE WHEN DAY IS NULL AND found IS NOT NULL THEN 'DAY' END,
                      CASE WHEN CUST_SSN IS NULL AND holder IS NOT NULL THEN 'CUST_SSN' END], lambda x: x IS NOT NULL) AS repaired
  FROM agreeing LEFT JOIN holders USING (CREDIT_CARD_NO))
SELECT TRANSACTION_ID, d AS DAY, m AS MONTH, y AS YEAR, CAST(y AS VARCHAR) || {_q.pad2('m')} || {_q.pad2('d')} AS TIMEID,
       CUST_CC_NO, ssn AS CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, repaired
FROM repaired
"""
