"""DuckDB SQL fragments used by the reference queries that test the Spark
operators. They restate the cleaning rules independently in another engine's
dialect (DuckDB has no ``initcap`` and needs the ``'g'`` flag to replace every
match)."""


def initcap(x: str) -> str:
    """Lower-case, then upper-case the first letter of each space-separated word."""
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split(lower({x}), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END")


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^[\\s\\x{{0B}}\\x{{85}}\\pZ]+|[\\s\\x{{0B}}\\x{{85}}\\pZ]+$', '', 'g')"


def money(x: str) -> str:
    """Exact sum rounded to cents, as a double."""
    return f"CAST(round(sum(CAST({x} AS DECIMAL(28,6))), 2) AS DOUBLE)"


def slice_phone(x: str) -> str:
    return f"('(' || substr({x}, 1, 3) || ')' || substr({x}, 4, 3) || '-' || substr({x}, 7, 4))"


def pad2(x: str) -> str:
    return f"CASE WHEN length(CAST({x} AS VARCHAR)) < 2 THEN lpad(CAST({x} AS VARCHAR), 2, '0') ELSE CAST({x} AS VARCHAR) END"


CLEAN_CUSTOMERS = f"""clean_customers AS (
  SELECT {initcap('FIRST_NAME')} AS FIRST_NAME, lower(MIDDLE_NAME) AS MIDDLE_NAME,
         {initcap('LAST_NAME')} AS LAST_NAME, SSN, CREDIT_CARD_NO, APT_NO, STREET_NAME, CUST_CITY,
         CUST_STATE, CUST_COUNTRY, CUST_ZIP,
         {slice_phone("lpad(regexp_replace(CUST_PHONE, '[^0-9]', '', 'g'), 10, '0')")} AS CUST_PHONE,
         CUST_EMAIL, LAST_UPDATED, APT_NO || ', ' || STREET_NAME AS FULL_STREET_ADDRESS
  FROM card_customers)"""

CLEAN_TRANSACTIONS = f"""clean_transactions AS (
  SELECT TRANSACTION_ID, DAY, MONTH, YEAR,
         CAST(YEAR AS VARCHAR) || {pad2('MONTH')} || {pad2('DAY')} AS TIMEID,
         CREDIT_CARD_NO AS CUST_CC_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE
  FROM card_transactions)"""

DISTINCT_TRANSACTIONS = """distinct_transactions AS (
  SELECT * FROM clean_transactions QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID) = 1)"""

CLEAN_BRANCHES = f"""clean_branches AS (
  SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
         CASE WHEN BRANCH_ZIP IS NULL THEN '99999' WHEN length(BRANCH_ZIP) = 4 THEN '0' || BRANCH_ZIP
              ELSE BRANCH_ZIP END AS BRANCH_ZIP,
         {slice_phone('BRANCH_PHONE')} AS BRANCH_PHONE, LAST_UPDATED
  FROM bank_branches)"""

TYPE_KEY = "lower(" + strip("TRANSACTION_TYPE") + ")"
