"""Queries without reference SQL, checked against brute force in Python,
against exact answers, or by held-out quality."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from cardwise import jobs
from cardwise.operators import approx, identity
from cardwise.operators.loading import clean_transactions, distinct_transactions
from cardwise.sources.tables import read_table
from rows import customer, customers_df


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_identity_clusters_equal_union_find(spark, data_root):
    cust = read_table(spark, f"{data_root}/odd", "card_customers")
    got = {(r.SSN, r.CREDIT_CARD_NO): (r.cluster_id, r.cluster_size)
           for r in identity.identity_clusters(cust).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    recs = set()
    for r in cust.select("SSN", "CREDIT_CARD_NO", "CUST_EMAIL").collect():
        e = r.CUST_EMAIL.strip().lower() if r.CUST_EMAIL is not None else None
        recs.add((r.SSN, r.CREDIT_CARD_NO, e or None))
    for ssn, card, e in recs:
        parent[find(("s", ssn))] = find(("c", card))
        if e:
            parent[find(("s", ssn))] = find(("e", e))
    members = defaultdict(set)
    for ssn, card, _ in recs:
        members[find(("s", ssn))].add(ssn)
    expected = {(ssn, card): (min(members[find(("s", ssn))]), len(members[find(("s", ssn))]))
                for ssn, card, _ in recs}
    assert got == expected


def test_long_chain_resolves_to_one_cluster(spark):
    # a chain of 40 records, each sharing a card with the next (made-up values)
    rows = [customer(ssn=900000000 + i, card=f"99990000000{i:05d}", email=f"u{i}@example.com") for i in range(40)]
    rows += [customer(ssn=900000000 + i, card=f"99990000000{i + 1:05d}", email=None) for i in range(39)]
    out = identity.identity_clusters(customers_df(spark, rows)).collect()
    assert {r.cluster_id for r in out} == {900000000}
    assert {r.cluster_size for r in out} == {40}


def test_fuzzy_match_equals_brute_force(spark, data_root):
    data = f"{data_root}/odd"
    got = {(r.request_id, r.SSN, r.CREDIT_CARD_NO): (r.first_distance, r.last_distance)
           for r in jobs.fuzzy_identity_match(spark, data).collect()}
    reqs = read_table(spark, data, "identity_requests").collect()
    custs = jobs.customers(spark, data).collect()

    def norm(x):
        return x.strip().lower() if x is not None else None

    expected = {}
    for q in reqs:
        for c in custs:
            vals = [norm(q.first_name), norm(q.last_name), norm(q.zip), norm(q.last4),
                    norm(c.FIRST_NAME), norm(c.LAST_NAME), norm(c.CUST_ZIP), c.CREDIT_CARD_NO]
            if any(v is None for v in vals):
                continue
            if norm(c.CUST_ZIP) != norm(q.zip) or c.CREDIT_CARD_NO.strip()[-4:] != norm(q.last4):
                continue
            fd = _levenshtein(norm(q.first_name), norm(c.FIRST_NAME))
            ld = _levenshtein(norm(q.last_name), norm(c.LAST_NAME))
            if fd <= 1 and ld <= 1 and fd + ld > 0:
                k = (q.request_id, c.SSN, c.CREDIT_CARD_NO)
                old = expected.get(k, (9, 9))
                expected[k] = (min(old[0], fd), min(old[1], ld))
    assert got == expected


def test_approximate_answers_within_stated_error(spark, data_root):
    data = f"{data_root}/sf0.01"
    tx = clean_transactions(read_table(spark, data, "card_transactions"))
    exact = {r.BRANCH_CODE: r.n for r in tx.groupBy("BRANCH_CODE").agg(F.countDistinct("CUST_CC_NO").alias("n")).collect()}
    for r in approx.approx_distinct_cards_by_branch(tx).collect():
        assert abs(r.est_cards - exact[r.BRANCH_CODE]) <= max(2, 0.05 * exact[r.BRANCH_CODE])
    d = distinct_transactions(tx)
    n = d.count()
    counts = {r.CUST_CC_NO: r["count"] for r in d.groupBy("CUST_CC_NO").count().collect()}
    heavy = {r.CUST_CC_NO: r.est_count for r in approx.approx_heavy_cards(tx).collect()}
    for card, c in counts.items():
        if c >= 0.001 * n:
            assert card in heavy
        if c < 0.0005 * n:
            assert card not in heavy
    for card, est in heavy.items():
        assert abs(est - counts[card]) <= 0.0005 * n
    values = defaultdict(list)
    for r in d.where(F.col("TRANSACTION_VALUE").isNotNull()).select(
            F.lower(F.trim("TRANSACTION_TYPE")).alias("t"), "TRANSACTION_VALUE").collect():
        values[r.t].append(r.TRANSACTION_VALUE)
    for r in approx.approx_value_quantiles_by_type(tx).collect():
        vals = sorted(values[r.type])
        assert r.value_count == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in vals) <= (q + 0.01) * len(vals)
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)


def test_heavy_cards_when_every_id_is_delivered_three_times(spark):
    rows = spark.range(3000).selectExpr("id % 1000 AS TRANSACTION_ID", "CAST(id % 1000 % 40 AS STRING) AS CUST_CC_NO")
    heavy = {r.CUST_CC_NO: r.est_count for r in approx.approx_heavy_cards(rows, 0.02).collect()}
    assert heavy == {str(k): 25 for k in range(40)}


def test_stratified_sample_size_and_repeatability(spark, data_root):
    tx = clean_transactions(read_table(spark, f"{data_root}/sf0.01", "card_transactions"))
    s1 = approx.stratified_transaction_sample(tx, 0.01, 7)
    s2 = approx.stratified_transaction_sample(tx, 0.01, 7)
    assert sorted(r[0] for r in s1.select("TRANSACTION_ID").collect()) == \
        sorted(r[0] for r in s2.select("TRANSACTION_ID").collect())
    key = F.lower(F.trim("TRANSACTION_TYPE"))
    pop = {r.k: r["count"] for r in distinct_transactions(tx).groupBy(key.alias("k")).count().collect()}
    got = {r.k: r["count"] for r in s1.groupBy(key.alias("k")).count().collect()}
    for k, n in pop.items():
        f = 0.01
        assert abs(got.get(k, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert s1.groupBy("TRANSACTION_ID").count().where("count > 1").count() == 0


def test_loan_model_quality_on_feed_labels(spark, data_root):
    data = f"{data_root}/sf0.01"
    scored = jobs.loan_approval_model(spark, data)
    from cardwise.operators.loans import newest_feed_records
    from cardwise.sources.feed import parse_feed
    records, _ = parse_feed(read_table(spark, data, "loan_feed_pages"))
    truth = newest_feed_records(records).where(F.col("Application_Status").isin("Y", "N"))
    rows = scored.join(truth.select("Application_ID", "Application_Status"), "Application_ID").collect()
    pos = [r.score for r in rows if r.Application_Status == "Y"]
    neg = [r.score for r in rows if r.Application_Status == "N"]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    acc = sum((r.predicted_status == r.Application_Status) for r in rows) / len(rows)
    assert auc >= 0.80
    assert acc >= max(len(pos), len(neg)) / len(rows)
    assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_segments_and_forecast_shapes(spark, data_root):
    data = f"{data_root}/sf0.001"
    seg = jobs.customer_spend_segments(spark, data)
    assert seg.select("SSN").distinct().count() == seg.count()
    assert {r.segment for r in seg.collect()} <= {0, 1, 2, 3}
    fc = jobs.monthly_spend_forecast(spark, data).collect()
    assert fc and all(r.MONTH is not None and 1 <= r.MONTH <= 12 for r in fc)
