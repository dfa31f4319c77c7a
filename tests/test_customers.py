import pandas as pd
import pytest

from contrail.plans import customers as c
from contrail.sources.table_store import TableStore
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_masked_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(c.run_customer_pii_masked(spark, folder), folder, c.CUSTOMER_PII_MASKED_SQL)


def _union_find_clusters(pdf: pd.DataFrame) -> dict:
    import re

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for key, email, phone in pdf[["customer_key", "email", "phone"]].itertuples(index=False, name=None):
        if pd.isna(key):
            continue
        key = int(key)
        parent.setdefault(key, key)
        contacts = []
        if isinstance(email, str) and email.strip(" ").lower():
            contacts.append("e:" + email.strip(" ").lower())
        if isinstance(phone, str):
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 7:
                contacts.append("p:" + digits)
        for contact in contacts:
            if contact in owner:
                union(key, owner[contact])
            else:
                owner[contact] = key
    roots = {k: find(k) for k in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {k: (r, sizes[r]) for k, r in roots.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clusters_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    want = _union_find_clusters(pd.read_parquet(f"{folder}/dim_customer.parquet"))
    got = {r.customer_key: (r.cluster_id, r.cluster_size) for r in c.run_customer_identity_clusters(spark, folder).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_chain_links_transitively(spark, scratch_dir):
    from contrail.schema import DIM_CUSTOMER

    # Made-up customers: 5-4 share an email, 4-3 a phone, 3-2 an email; 1 stands alone.
    rows = [
        (5, "C5", None, None, "a@x.test", None, None, None, None, None, None),
        (4, "C4", None, None, " A@X.test", "+1 555 000 1111", None, None, None, None, None),
        (3, "C3", None, None, "b@x.test", "1-555-000-1111", None, None, None, None, None),
        (2, "C2", None, None, "B@x.test ", "12", None, None, None, None, None),
        (1, "C1", None, None, "", "12", None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, DIM_CUSTOMER)
    got = {r.customer_key: (r.cluster_id, r.cluster_size)
           for r in c.identity_clusters(TableStore(spark, scratch_dir), df).collect()}
    assert got == {5: (2, 4), 4: (2, 4), 3: (2, 4), 2: (2, 4), 1: (1, 1)}


def test_a_long_chain_needs_few_rounds(spark, scratch_dir):
    import random

    from contrail.schema import DIM_CUSTOMER

    # Made-up customers in one chain: each shares an email with the one before or a phone with the next.
    keys = random.Random(5).sample(range(1, 5001), 600)
    rows = [(k, f"C{k}", None, None, f"m{(i + 1) // 2}@x.test", f"555000{1000 + i // 2}", None, None, None, None, None)
            for i, k in enumerate(keys)]

    class CountingStore(TableStore):
        rounds = 0

        def replace(self, table, *args, **kwargs):
            self.rounds += table == "clusters.labels"
            return super().replace(table, *args, **kwargs)

    store = CountingStore(spark, scratch_dir)
    got = c.identity_clusters(store, spark.createDataFrame(rows, DIM_CUSTOMER)).collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {(min(keys), 600)} and len(got) == 600
    assert store.rounds <= 20
