"""Customer data: masked analyst view and identity clusters.

Identity clusters are connected components of customer keys linked by a shared
normalised email or phone.  They are computed by min-label propagation on the
bipartite graph of keys and contact values: each round, every contact value
takes the smallest label of its keys, then every key the smallest label of its
values.  The key that gave the old label takes the smaller one too, and every
label is then replaced by its own label, so long chains need few rounds.  The
minima are aggregations (map-side combined, so one contact value shared by a
third of all customers is still one row per task), the joins go through
``skew_safe_join``, and every round's labels are stored to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import folded_email
from contrail.operators.joins import skew_safe_join
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.sources.tables import StarTables


# ---------------------------------------------------------------- masking

def phone_digits(col: str = "phone"):
    return F.regexp_replace(F.col(col), r"[^0-9]", "")


def customer_pii_masked(dim_customer: DataFrame) -> DataFrame:
    """Contact data replaced by stable pseudonyms; names, address and city dropped."""
    email = folded_email()
    digits = phone_digits()
    return dim_customer.select(
        "customer_key", "customer_id",
        F.when(email.isNotNull() & (email != ""), F.sha2(email, 256)).alias("email_hash"),
        F.when(F.length(digits) >= 4, F.substring(digits, -4, 4)).alias("phone_last4"),
        F.year("date_of_birth").cast("int").alias("birth_year"),
        "gender", "country",
    )


# ---------------------------------------------------------------- identity clusters

def contact_edges(dim_customer: DataFrame) -> DataFrame:
    """(customer_key, contact) pairs: normalised non-empty emails and phones with 7+ digits."""
    keyed = dim_customer.where(F.col("customer_key").isNotNull())
    email = folded_email()
    emails = keyed.where(email.isNotNull() & (email != "")).select(
        "customer_key", F.concat(F.lit("e:"), email).alias("contact"))
    digits = phone_digits()
    phones = keyed.where(F.length(digits) >= 7).select(
        "customer_key", F.concat(F.lit("p:"), digits).alias("contact"))
    return emails.unionByName(phones).distinct()


def identity_clusters(store: TableStore, dim_customer: DataFrame) -> DataFrame:
    """customer_key, cluster_id (smallest key of its cluster) and cluster_size."""
    store.replace("clusters.edges", contact_edges(dim_customer))
    edges = store.read("clusters.edges")
    labels = store.replace(
        "clusters.labels",
        dim_customer.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()
        .withColumn("label", F.col("customer_key")))
    while True:
        with_label = skew_safe_join(edges, labels.withColumnRenamed("customer_key", "l_key"),
                                    "customer_key", "l_key")
        contact_label = with_label.groupBy("contact").agg(F.min("label").alias("c_label"))
        back = skew_safe_join(edges, contact_label.withColumnRenamed("contact", "c_contact"),
                              "contact", "c_contact")
        nearest = back.groupBy("customer_key").agg(F.min("c_label").alias("offer"))
        # The key whose number is the label takes the offer too, and with it all keys of that label.
        offered = (
            labels.join(nearest, "customer_key")
            .select(F.explode(F.array("customer_key", "label")).alias("customer_key"), "offer")
            .groupBy("customer_key").agg(F.min("offer").alias("offer"))
        )
        nearer = store.replace("clusters.nearer", labels.join(offered, "customer_key", "left").select(
            "customer_key", F.col("label").alias("before"), F.least("label", "offer").alias("label")))
        jumps = nearer.select(F.col("customer_key").alias("j_key"), F.col("label").alias("jump"))
        nxt = skew_safe_join(nearer, jumps, "label", "j_key").select(
            "customer_key", F.col("jump").alias("label"), (F.col("jump") < F.col("before")).alias("changed"))
        stored = store.replace("clusters.labels", nxt)
        labels = stored.drop("changed")
        if stored.where("changed").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    joined = skew_safe_join(labels, sizes.withColumnRenamed("label", "s_label"), "label", "s_label")
    return joined.select("customer_key", F.col("label").cast("bigint").alias("cluster_id"), "cluster_size")


# ---------------------------------------------------------------- runners over a table folder

def run_customer_pii_masked(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "customer_pii_masked"))
    return store.replace("dim_customer_masked", customer_pii_masked(StarTables(spark, folder).dim_customer))


def run_customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "customer_identity_clusters"))
    return identity_clusters(store, StarTables(spark, folder).dim_customer)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CUSTOMER_PII_MASKED_SQL = """
SELECT customer_key, customer_id,
       CASE WHEN email IS NOT NULL AND replace(lower(trim(email)), 'ß', 'ss') <> '' THEN sha256(replace(lower(trim(email)), 'ß', 'ss')) END AS email_hash,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 4
            THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) END AS phone_last4,
       CAST(year(date_of_birth) AS INTEGER) AS birth_year, gender, country
FROM dim_customer
"""
