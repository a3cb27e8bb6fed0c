"""Whether a loan applicant's gender, marriage or self-employment changes the outcome.

Applicants are compared within strata that agree in all other attributes, and the strata
are pooled as Mantel and Haenszel (1959) do: a common odds ratio, and a test statistic
that follows a chi-squared distribution with one degree of freedom if there is no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.schemas import LOAN_FIELDS

#: The compared values of each attribute.
COMPARED = {"Gender": ("Male", "Female"), "Married": ("Yes", "No"), "Self_Employed": ("Yes", "No")}
_ATTRIBUTES = [c for c in LOAN_FIELDS if c not in ("Application_ID", "Application_Status")]


def _ratio(a, b):
    """``a / b``, NULL for a zero divisor."""
    return F.try_divide(a, b)


def loan_fairness_audit(applications: DataFrame) -> DataFrame:
    """One row per compared attribute: the applicants with either value, their approved
    percentages, the common odds ratio and the test statistic.

    Repeated rows count once. Rows are first counted per combination of attributes, and
    everything after that works on those few counts.
    """
    combinations = (applications.where("Application_Status in ('Y', 'N')").distinct().groupBy(*_ATTRIBUTES)
                    .agg(F.count_if(F.col("Application_Status") == "Y").alias("yes"),
                         F.count_if(F.col("Application_Status") == "N").alias("no")))

    def compared(name: str, first: str, second: str) -> DataFrame:
        def count(value: str, outcome: str):
            return F.coalesce(F.sum(F.when(F.col(name) == value, F.col(outcome))), F.lit(0)).cast("double")
        strata = (combinations.where(F.col(name).isin(first, second)).groupBy(*[c for c in _ATTRIBUTES if c != name])
                  .agg(count(first, "yes").alias("a"), count(first, "no").alias("b"),
                       count(second, "yes").alias("c"), count(second, "no").alias("d")))
        a, b, c, d = map(F.col, "abcd")
        n = a + b + c + d
        excess = F.sum(F.when(n > 1, a - _ratio((a + b) * (a + c), n)))
        variance = F.sum(F.when(n > 1, _ratio((a + b) * (c + d) * (a + c) * (b + d), n * n * (n - 1))))

        def total(of):
            return F.coalesce(F.sum(of), F.lit(0.0))
        return strata.agg(
            total(a + b).cast("long").alias("first_count"), total(c + d).cast("long").alias("second_count"),
            _ratio(100 * total(a), total(a + b)).alias("first_rate"), _ratio(100 * total(c), total(c + d)).alias("second_rate"),
            _ratio(F.sum(_ratio(a * d, n)), F.sum(_ratio(b * c, n))).alias("odds_ratio"),
            _ratio(excess * excess, variance).alias("chi_square"),
        ).select(F.lit(name).alias("attribute"), "*")

    first, *others = [compared(name, *values) for name, values in COMPARED.items()]
    for other in others:
        first = first.unionByName(other)
    return first


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _compared_sql(name: str, first: str, second: str) -> str:
    return f"""SELECT '{name}' AS attribute, coalesce(sum(a + b), 0)::BIGINT AS first_count, coalesce(sum(c + d), 0)::BIGINT AS second_count,
       100.0::DOUBLE * sum(a) / nullif(sum(a + b), 0) AS first_rate, 100.0::DOUBLE * sum(c) / nullif(sum(c + d), 0) AS second_rate,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
       power(sum(a - (a + b) * (a + c) / n) FILTER (WHERE n > 1), 2)
         / nullif(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))) FILTER (WHERE n > 1), 0) AS chi_square
FROM (SELECT *, a + b + c + d AS n FROM (
  SELECT count(*) FILTER (WHERE {name} = '{first}' AND Application_Status = 'Y')::DOUBLE AS a,
         count(*) FILTER (WHERE {name} = '{first}' AND Application_Status = 'N')::DOUBLE AS b,
         count(*) FILTER (WHERE {name} = '{second}' AND Application_Status = 'Y')::DOUBLE AS c,
         count(*) FILTER (WHERE {name} = '{second}' AND Application_Status = 'N')::DOUBLE AS d
  FROM (SELECT DISTINCT * FROM loan_applications)
  WHERE Application_Status IN ('Y', 'N') AND {name} IN ('{first}', '{second}')
  GROUP BY {", ".join(c for c in _ATTRIBUTES if c != name)}))"""


LOAN_FAIRNESS_AUDIT_SQL = "\nUNION ALL\n".join(_compared_sql(name, *values) for name, values in COMPARED.items())
