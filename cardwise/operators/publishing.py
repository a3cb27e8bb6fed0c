"""Tables for people who may not see who the customers are.

Card and social security numbers become tokens: HMAC-SHA-256 under a secret, cut to 128
bits. Equal numbers keep equal tokens, so joins and distinct counts work as before. Numbers
are few enough to try them all, which is why a plain hash would not protect them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64


class Tokens:
    """Keyed tokens for numbers.

    The padded secret reaches the plan as a subquery over a one-row table. As a constant
    it would show in query plans, and with them in the session's event log.
    """

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("tokens need a secret")
        key = secret.encode()
        key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
        pads = spark.createDataFrame([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))],
                                     "inner_pad binary, outer_pad binary")
        self._inner = pads.select("inner_pad").scalar()
        self._outer = pads.select("outer_pad").scalar()

    def of(self, kind: str, number: str) -> Column:
        """The token of column ``number``; NULL for NULL. ``kind`` keeps apart the tokens of
        different sorts of number."""
        message = F.concat(F.lit(f"{kind}:"), F.col(number).cast("string")).cast("binary")
        inner = F.unhex(F.sha2(F.concat(self._inner, message), 256))
        return F.substring(F.sha2(F.concat(self._outer, inner), 256), 1, 32)


def deidentified_transactions(transactions: DataFrame, tokens: Tokens) -> DataFrame:
    """Cleaned transactions with tokens for card and SSN; all other columns and all rows stay."""
    return transactions.select("TRANSACTION_ID", "DAY", "MONTH", "YEAR", "TIMEID",
                               tokens.of("card", "CUST_CC_NO").alias("card_token"),
                               tokens.of("person", "CUST_SSN").alias("person_token"),
                               "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE")


def deidentified_customers(customers: DataFrame, tokens: Tokens) -> DataFrame:
    """Tokens, state and country of every customer row, and nothing else."""
    return customers.select(tokens.of("card", "CREDIT_CARD_NO").alias("card_token"),
                            tokens.of("person", "SSN").alias("person_token"), "CUST_STATE", "CUST_COUNTRY")
