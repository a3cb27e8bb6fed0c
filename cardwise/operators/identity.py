"""Identity resolution: clusters of customer records linked by shared SSNs,
cards or e-mail addresses, and near-miss suggestions for failed logins."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions import rules
from cardwise.session import cut_lineage


def _symmetric(edges: DataFrame, dedupe: bool = True) -> DataFrame:
    e = edges.where(F.col("u") != F.col("v"))
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.distinct() if dedupe else both


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    m = edges.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("m"))
    out = edges.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    # Repeated edges change no minimum; the small-star step removes them.
    return _symmetric(out, dedupe=False)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest among them."""
    low = edges.where(F.col("v") < F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"))
    out = (low.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(m.select("u", F.col("m").alias("v"))))
    return _symmetric(out)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node is either a centre or a leaf with exactly one
    centre, checked in one aggregation over the leaf-to-centre edges."""
    directed = edges.where(F.col("u") > F.col("v"))
    roles = (directed.select(F.col("u").alias("n"), F.col("v").alias("c"))
             .unionByName(directed.select(F.col("v").alias("n"), F.lit(None).cast("string").alias("c"))))
    bad = (roles.groupBy("n")
           .agg(F.countDistinct("c").alias("centres"), F.count_if(F.col("c").isNull()).alias("as_centre"))
           .where((F.col("centres") > 1) | ((F.col("centres") >= 1) & (F.col("as_centre") > 0))))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``u, v`` string
    pairs, by alternating large-star and small-star rounds (Kiveris et al.,
    2014), which converge in a logarithmic number of rounds.

    Returns ``node, component`` where the component is its smallest node. Each
    round is checkpointed to the shared folder, so lineage stays short and a
    lost executor costs one round at most. The loop ends when every edge joins
    a node to its component's centre: a star forest.
    """
    e = cut_lineage(_symmetric(edges.select("u", "v")))
    while True:
        # Each star step reads its input twice; the large-star result is kept
        # for the small-star step so that neither recomputes the other.
        large = _large_star(e).persist(StorageLevel.MEMORY_AND_DISK)
        e = cut_lineage(_small_star(large))
        large.unpersist()
        if _is_star_forest(e):
            break
    leaves = e.where(F.col("u") > F.col("v")).select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = e.where(F.col("u") < F.col("v")).select(F.col("u").alias("node"), F.col("u").alias("component"))
    return leaves.unionByName(centres).distinct()


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customer records (distinct SSN, card and e-mail key) linked by a
    shared SSN, card or non-empty e-mail, transitively to the end.

    SSNs, cards and e-mails are the graph's nodes and each record links its
    own; records sharing a key then fall into one component. ``cluster_id`` is
    the smallest SSN in the cluster and ``cluster_size`` its distinct SSNs.
    """
    email = F.lower(rules.strip("CUST_EMAIL"))
    recs = customers.select("SSN", "CREDIT_CARD_NO",
                            F.when(email != "", email).alias("email_key")).distinct()
    s_node = F.concat(F.lit("s:"), F.lpad(F.col("SSN").cast("string"), 20, "0"))
    c_node = F.concat(F.lit("c:"), F.col("CREDIT_CARD_NO"))
    e_node = F.concat(F.lit("e:"), F.col("email_key"))
    edges = (recs.select(s_node.alias("u"), c_node.alias("v"))
             .unionByName(recs.where(F.col("email_key").isNotNull()).select(s_node.alias("u"), e_node.alias("v"))))
    comp = connected_components(edges)
    pairs = recs.select("SSN", "CREDIT_CARD_NO", s_node.alias("node")).distinct()
    labelled = pairs.join(comp, "node")
    stats = (labelled.groupBy("component")
             .agg(F.min("SSN").alias("cluster_id"), F.countDistinct("SSN").alias("cluster_size")))
    return (labelled.join(stats, "component").select("SSN", "CREDIT_CARD_NO", "cluster_id", "cluster_size")
            .distinct())


def fuzzy_identity_match(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose first and last names are each within one edit (insert,
    delete or replace of a code point) of a login request's, with ZIP and card
    suffix equal and at least one name different. ZIP and suffix are the
    blocking key of an equi-join; the edit distance is a residual condition
    with an early-exit threshold."""
    req = requests.select("request_id",
                          F.lower(rules.strip("first_name")).alias("_rf"),
                          F.lower(rules.strip("last_name")).alias("_rl"),
                          rules.strip("zip").alias("_zip"), rules.strip("last4").alias("_l4"))
    cust = customers.select("SSN", "CREDIT_CARD_NO",
                            F.lower(rules.strip("FIRST_NAME")).alias("_cf"),
                            F.lower(rules.strip("LAST_NAME")).alias("_cl"),
                            rules.strip("CUST_ZIP").alias("_zip"),
                            F.right(rules.strip("CREDIT_CARD_NO"), F.lit(4)).alias("_l4"))
    j = req.join(cust, ["_zip", "_l4"])
    fd = F.levenshtein("_rf", "_cf", 1)
    ld = F.levenshtein("_rl", "_cl", 1)
    cand = (j.select("request_id", "SSN", "CREDIT_CARD_NO", fd.alias("fd"), ld.alias("ld"))
            .where(F.col("fd").between(0, 1) & F.col("ld").between(0, 1) & ((F.col("fd") + F.col("ld")) > 0)))
    return (cand.groupBy("request_id", "SSN", "CREDIT_CARD_NO")
            .agg(F.min("fd").cast("int").alias("first_distance"), F.min("ld").cast("int").alias("last_distance")))
