"""Customer edits in bulk: validate, fold into one patch per customer, preview,
apply, and keep a dated history.

A patch is keyed by the customer as the requester typed them before the change:
card number, lower-cased stripped names and stripped ZIP. For every editable
field the latest accepted edit wins (greatest ``changed_at``, then greatest
``change_id``); a rejected edit never displaces an accepted one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions import cleaning, rules
from cardwise.functions import sql_fragments as _q
from cardwise.operators.validation import VALIDATE_CUSTOMER_EDITS_SQL as _VALIDATED
from cardwise.operators.validation import validate_customer_edits
from cardwise.schemas import CLEAN_CUSTOMER, EDITABLE_FIELDS

PATCH_KEY = ["card_no", "first_key", "last_key", "zip_key"]


def accepted_edits(edits: DataFrame) -> DataFrame:
    """Accepted edits, stripped, each ``change_id`` once, with the patch key."""
    return (validate_customer_edits(edits).where("accepted")
            .dropDuplicates(["change_id"])
            .withColumns({"first_key": F.lower(rules.strip("first_name")),
                          "last_key": F.lower(rules.strip("last_name")),
                          "zip_key": rules.strip("zip")}))


def _finish_value(field: str, value: Column) -> Column:
    if field in ("FIRST_NAME", "LAST_NAME"):
        return cleaning.title_case(value)
    if field == "MIDDLE_NAME":
        return F.lower(value)
    if field == "CUST_PHONE":
        return cleaning.slice_phone(value)
    return value


def fold_edits(accepted: DataFrame, with_versions: bool = False) -> DataFrame:
    """Fold accepted edits (from :func:`accepted_edits`) into one patch per key.

    ``max_by`` over a (changed_at, change_id) struct is a partial aggregate, so
    a customer with many edits is combined map-side before the shuffle. With
    ``with_versions`` each field also keeps its winning ``(changed_at,
    change_id)`` as ``<field>__at``, and ``last_changed_at`` is added; streaming
    merges use these.
    """
    order = F.struct("changed_at", "change_id")
    aggs = []
    for f in EDITABLE_FIELDS:
        hit = F.col("field") == f
        aggs.append(F.max_by(F.when(hit, F.col("new_value")), F.when(hit, order)).alias(f))
        if with_versions:
            aggs.append(F.max(F.when(hit, order)).alias(f + "__at"))
    aggs.append(F.count("*").alias("edit_count"))
    if with_versions:
        aggs.append(F.max("changed_at").alias("last_changed_at"))
    folded = accepted.groupBy(*PATCH_KEY).agg(*aggs)
    return folded.withColumns({f: _finish_value(f, F.col(f)) for f in EDITABLE_FIELDS})


def fold_customer_edits(edits: DataFrame) -> DataFrame:
    """Validate, then fold: one patch per target customer with ``edit_count``."""
    return fold_edits(accepted_edits(edits)).select(*PATCH_KEY, *EDITABLE_FIELDS, "edit_count")


def _customer_key(customers: DataFrame) -> DataFrame:
    return customers.withColumns({
        "_k_card": F.col("CREDIT_CARD_NO"),
        "_k_first": F.lower(rules.strip("FIRST_NAME")),
        "_k_last": F.lower(rules.strip("LAST_NAME")),
        "_k_zip": F.col("CUST_ZIP"),
    })


def _match_condition(cust: DataFrame, patches: DataFrame) -> Column:
    return ((cust["_k_card"] == patches["card_no"]) & (cust["_k_zip"] == patches["zip_key"])
            & (cust["_k_first"] == patches["first_key"]) & (cust["_k_last"] == patches["last_key"]))


def _patched_columns(as_of: Column) -> list[Column]:
    matched = F.col("_matched")
    out = {}
    for f in EDITABLE_FIELDS:
        out[f] = F.when(matched, F.coalesce(F.col("_p_" + f), F.col(f))).otherwise(F.col(f))
    out["FIRST_NAME"] = F.when(matched, cleaning.title_case(out["FIRST_NAME"])).otherwise(F.col("FIRST_NAME"))
    out["LAST_NAME"] = F.when(matched, cleaning.title_case(out["LAST_NAME"])).otherwise(F.col("LAST_NAME"))
    out["MIDDLE_NAME"] = F.when(matched, F.lower(out["MIDDLE_NAME"])).otherwise(F.col("MIDDLE_NAME"))
    out["FULL_STREET_ADDRESS"] = F.when(
        matched, cleaning.street_address(out["APT_NO"], out["STREET_NAME"])).otherwise(
        F.col("FULL_STREET_ADDRESS"))
    out["LAST_UPDATED"] = F.when(matched, as_of).otherwise(F.col("LAST_UPDATED"))
    return [out[name].alias(name) if name in out else F.col(name)
            for name in CLEAN_CUSTOMER.fieldNames()]


def apply_patches(customers: DataFrame, patches: DataFrame, as_of=None) -> DataFrame:
    """Apply patches to cleaned customer rows: one output row per input row.

    A matched row takes each non-NULL patch field, is re-cased, gets its address
    rebuilt and ``LAST_UPDATED`` set to ``as_of`` (a timestamp or a column; by
    default the patch's ``last_changed_at`` when present, else now). Patch keys
    are unique, so the left join cannot add rows. SSN and card never change.
    """
    p = patches.select(*PATCH_KEY, *[F.col(f).alias("_p_" + f) for f in EDITABLE_FIELDS],
                       *([F.col("last_changed_at").alias("_p_at")]
                         if "last_changed_at" in patches.columns else []))
    cust = _customer_key(customers)
    joined = cust.join(p, _match_condition(cust, p), "left").withColumn(
        "_matched", F.col("card_no").isNotNull())
    if as_of is None:
        stamp = F.col("_p_at") if "_p_at" in joined.columns else F.current_timestamp()
    elif isinstance(as_of, Column):
        stamp = as_of
    else:
        stamp = F.lit(as_of).cast("timestamp")
    return joined.select(*_patched_columns(stamp))


def unmatched_patches(customers: DataFrame, patches: DataFrame) -> DataFrame:
    """Patches that identify no customer row (a NULL in the key never matches)."""
    cust = _customer_key(customers).select("_k_card", "_k_first", "_k_last", "_k_zip")
    return patches.join(cust, _match_condition(cust, patches), "left_anti")


@dataclass
class EditBatch:
    """Result of applying one batch of edits."""

    customers: DataFrame   # every customer row, patched where matched
    rejected: DataFrame    # edits refused, with reasons
    unmatched: DataFrame   # patches that identify no customer
    patches: DataFrame     # all patches of the batch


def apply_customer_edits(customers: DataFrame, edits: DataFrame, as_of) -> EditBatch:
    """Validate, fold and apply a batch of edits to cleaned customers."""
    checked = validate_customer_edits(edits)
    patches = fold_customer_edits(edits)
    return EditBatch(
        customers=apply_patches(customers, patches, as_of),
        rejected=checked.where(~F.col("accepted")),
        unmatched=unmatched_patches(customers, patches).select(*PATCH_KEY, "edit_count"),
        patches=patches)


def preview_customer_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Old and new value of every field a patch would set on each matched
    customer row; nothing is written. ``changed`` is a NULL-safe comparison."""
    patches = fold_customer_edits(edits)
    p = patches.select(*PATCH_KEY, *[F.col(f).alias("_p_" + f) for f in EDITABLE_FIELDS])
    cust = _customer_key(customers)
    joined = cust.join(p, _match_condition(cust, p), "inner")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("old_value"),
                               F.col("_p_" + f).alias("new_value")) for f in EDITABLE_FIELDS])
    return (joined.select("SSN", "CREDIT_CARD_NO", F.inline(pairs))
            .where(F.col("new_value").isNotNull())
            .withColumn("changed", ~F.col("old_value").eqNullSafe(F.col("new_value")))
            .distinct())


def customer_edit_activity(edits: DataFrame) -> DataFrame:
    """Accepted and rejected edits per stripped field text and calendar month."""
    checked = validate_customer_edits(edits).dropDuplicates(["change_id"])
    # The UTC calendar date, whatever the session's time zone.
    utc_date = F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / 86_400_000_000).cast("int"))
    return (checked.groupBy("field", F.trunc(utc_date, "month").alias("month_start"))
            .agg(F.count_if("accepted").alias("accepted_count"),
                 F.count_if(~F.col("accepted")).alias("rejected_count"))
            .withColumn("total_count", F.col("accepted_count") + F.col("rejected_count")))


def customer_history_versions(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """A dated history of every customer row: version 0 is the row as stored,
    and each accepted edit that matches the row adds a version holding every
    field as it stood after that edit.

    Edits apply in (changed_at, change_id) order. Each version is valid from its
    change time until the next version's, and the last is current. A window per
    customer row replays that row's own edits, so the work is spread by row.
    """
    acc = accepted_edits(edits)
    cust = _customer_key(customers).withColumn(
        "row_key", F.xxhash64(*[F.col(c) for c in CLEAN_CUSTOMER.fieldNames()]))
    base = cust.dropDuplicates(["row_key"])
    hits = (base.select("row_key", "_k_card", "_k_first", "_k_last", "_k_zip")
            .join(acc, _match_condition(base, acc))
            .select("row_key", "change_id", "changed_at", "field", "new_value"))
    w = (Window.partitionBy("row_key").orderBy("changed_at", "change_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wide = hits.select("row_key", "change_id", "changed_at",
                       *[F.when(F.col("field") == f, F.col("new_value")).alias("_e_" + f)
                         for f in EDITABLE_FIELDS])
    running = wide.select("row_key", "change_id", "changed_at",
                          *[F.last("_e_" + f, ignorenulls=True).over(w).alias("_e_" + f)
                            for f in EDITABLE_FIELDS])
    changed = running.join(base, "row_key")
    cols = {f: F.coalesce(_finish_value(f, F.col("_e_" + f)), F.col(f)) for f in EDITABLE_FIELDS}
    cols["FIRST_NAME"] = cleaning.title_case(cols["FIRST_NAME"])
    cols["LAST_NAME"] = cleaning.title_case(cols["LAST_NAME"])
    cols["MIDDLE_NAME"] = F.lower(cols["MIDDLE_NAME"])
    cols["FULL_STREET_ADDRESS"] = cleaning.street_address(cols["APT_NO"], cols["STREET_NAME"])
    cols["LAST_UPDATED"] = F.col("changed_at")
    versions = changed.select(
        "row_key", F.col("change_id"), F.col("changed_at").alias("valid_from"),
        *[(cols[n] if n in cols else F.col(n)).alias(n) for n in CLEAN_CUSTOMER.fieldNames()])
    originals = base.select("row_key", F.lit(None).cast("bigint").alias("change_id"),
                            F.col("LAST_UPDATED").alias("valid_from"),
                            *CLEAN_CUSTOMER.fieldNames())
    allv = originals.unionByName(versions)
    order = Window.partitionBy("row_key").orderBy(F.col("change_id").isNotNull(), "valid_from", "change_id")
    return (allv.withColumn("version", (F.row_number().over(order) - 1).cast("int"))
            .withColumn("valid_to", F.lead("valid_from").over(order))
            .withColumn("is_current", F.lead("version").over(order).isNull())
            .select("row_key", "version", "change_id", "valid_from", "valid_to", "is_current",
                    *CLEAN_CUSTOMER.fieldNames()))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_S = _q.strip
_ACCEPTED = f"""acc AS (
  SELECT v.*, lower({_S('e.first_name')}) AS first_key, lower({_S('e.last_name')}) AS last_key,
         {_S('e.zip')} AS zip_key
  FROM ({_VALIDATED}) v JOIN (SELECT DISTINCT change_id, first_name, last_name, zip FROM customer_edits) e
    USING (change_id)
  WHERE v.accepted QUALIFY row_number() OVER (PARTITION BY v.change_id) = 1)"""


def _finish(f: str, x: str) -> str:
    if f in ("FIRST_NAME", "LAST_NAME"):
        return _q.initcap(x)
    if f == "MIDDLE_NAME":
        return f"lower({x})"
    if f == "CUST_PHONE":
        return _q.slice_phone(x)
    return x


_FOLD = f"""WITH {_ACCEPTED},
raw_patch AS (SELECT card_no, first_key, last_key, zip_key,
""" + ",\n".join(
    f"  arg_max(new_value, (changed_at, change_id)) FILTER (WHERE field = '{f}') AS _{f}" for f in EDITABLE_FIELDS
) + """,
  count(*) AS edit_count, max(changed_at) AS last_changed_at FROM acc GROUP BY card_no, first_key, last_key, zip_key),
patch AS (SELECT card_no, first_key, last_key, zip_key,
""" + ",\n".join(f"  {_finish(f, '_' + f)} AS {f}" for f in EDITABLE_FIELDS) + """,
  edit_count, last_changed_at FROM raw_patch)"""

FOLD_CUSTOMER_EDITS_SQL = _FOLD + "\nSELECT * EXCLUDE (last_changed_at) FROM patch"

_MATCHED = f""", {_q.CLEAN_CUSTOMERS},
m AS (SELECT c.*, p.card_no, """ + ", ".join(f"p.{f} AS _p_{f}" for f in EDITABLE_FIELDS) + f"""
      FROM clean_customers c JOIN patch p ON c.CREDIT_CARD_NO = p.card_no AND c.CUST_ZIP = p.zip_key
       AND lower({_S('c.FIRST_NAME')}) = p.first_key AND lower({_S('c.LAST_NAME')}) = p.last_key)"""

PREVIEW_CUSTOMER_EDITS_SQL = _FOLD + _MATCHED + "\n" + "\nUNION\n".join(
    f"SELECT SSN, CREDIT_CARD_NO, '{f}' AS field, {f} AS old_value, _p_{f} AS new_value, "
    f"{f} IS DISTINCT FROM _p_{f} AS changed FROM m WHERE _p_{f} IS NOT NULL" for f in EDITABLE_FIELDS)

UNMATCHED_CUSTOMER_EDITS_SQL = _FOLD + f""", {_q.CLEAN_CUSTOMERS}
SELECT card_no, first_key, last_key, zip_key, edit_count FROM patch p
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.CREDIT_CARD_NO = p.card_no AND c.CUST_ZIP = p.zip_key
  AND lower({_S('c.FIRST_NAME')}) = p.first_key AND lower({_S('c.LAST_NAME')}) = p.last_key)
"""

_APPLY_VALUES = {f: f"coalesce(p.{f}, c.{f})" for f in EDITABLE_FIELDS}


def apply_edits_sql(stamp: str) -> str:
    """Reference SQL of applying all edits, stamping matched rows with ``stamp``."""
    return _FOLD + f""", {_q.CLEAN_CUSTOMERS}
SELECT
  CASE WHEN p.card_no IS NULL THEN c.FIRST_NAME ELSE {_q.initcap(_APPLY_VALUES['FIRST_NAME'])} END AS FIRST_NAME,
  CASE WHEN p.card_no IS NULL THEN c.MIDDLE_NAME ELSE lower({_APPLY_VALUES['MIDDLE_NAME']}) END AS MIDDLE_NAME,
  CASE WHEN p.card_no IS NULL THEN c.LAST_NAME ELSE {_q.initcap(_APPLY_VALUES['LAST_NAME'])} END AS LAST_NAME,
  c.SSN, c.CREDIT_CARD_NO,
""" + ",\n".join(f"  CASE WHEN p.card_no IS NULL THEN c.{f} ELSE {_APPLY_VALUES[f]} END AS {f}"
                 for f in EDITABLE_FIELDS[3:]) + f""",
  CASE WHEN p.card_no IS NULL THEN c.LAST_UPDATED ELSE {stamp} END AS LAST_UPDATED,
  CASE WHEN p.card_no IS NULL THEN c.FULL_STREET_ADDRESS
       ELSE {_APPLY_VALUES['APT_NO']} || ', ' || {_APPLY_VALUES['STREET_NAME']} END AS FULL_STREET_ADDRESS
FROM clean_customers c LEFT JOIN patch p ON c.CREDIT_CARD_NO = p.card_no AND c.CUST_ZIP = p.zip_key
  AND lower({_S('c.FIRST_NAME')}) = p.first_key AND lower({_S('c.LAST_NAME')}) = p.last_key
"""


APPLY_CUSTOMER_EDITS_SQL = apply_edits_sql("(SELECT max(changed_at) FROM customer_edits)")

CUSTOMER_EDIT_ACTIVITY_SQL = f"""
WITH v AS (SELECT * FROM ({_VALIDATED}) QUALIFY row_number() OVER (PARTITION BY change_id) = 1)
SELECT field, CAST(date_trunc('month', changed_at) AS DATE) AS month_start,
       count(*) FILTER (WHERE accepted) AS accepted_count, count(*) FILTER (WHERE NOT accepted) AS rejected_count,
       count(*) AS total_count
FROM v GROUP BY ALL
"""
