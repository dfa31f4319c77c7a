"""Merged customers, their key mapping and their bookings agree, also after a stop."""

from collections import Counter

import pytest

from contrail.plans import customer_merge as merge
from contrail.schema import FACT_BOOKING, STAR_SCHEMA
from contrail.sources.table_store import TableStore
from contrail.sources.tables import StarTables


def made_up_customers(spark, last_email: str | None = None):
    """Invented people: 3, 5 and 9 are linked in a chain by an email and a phone number."""
    people = [
        (5, "c5", None, "Lee", "ANA@example.org ", "+1 (555) 010-0200"), (3, "c3", "Ana", None, "ana@example.org", None),
        (9, "c9", "Anna", "Li", None, "15550100200"), (7, "c7", "Bo", None, " ", "12-34"), (8, "c8", "Cy", None, last_email, "1234"),
        (None, "c0", "No", "Key", "ana@example.org", None),
    ]
    names = STAR_SCHEMA["dim_customer"].fieldNames()
    rows = [tuple(dict(zip(("customer_key", "customer_id", "first_name", "last_name", "email", "phone"), p)).get(n) for n in names)
            for p in people]
    return spark.createDataFrame(rows, STAR_SCHEMA["dim_customer"])


def made_up_bookings(spark):
    keys = [9, 9, 5, 3, 7, None, 404]
    return spark.createDataFrame([(i // 2, 20240101, k, 1, "Online", "Confirmed", 1, None) for i, k in enumerate(keys)], FACT_BOOKING)


def test_people_linked_in_a_chain(spark, scratch_dir):
    found = merge.merge_customers(TableStore(spark, scratch_dir), made_up_customers(spark), made_up_bookings(spark))
    assert {tuple(r) for r in found["key_mapping"].collect()} == {(3, 3), (5, 3), (9, 3), (7, 7), (8, 8)}
    people = {r.customer_key: (r.customer_id, r.first_name, r.last_name, r.phone) for r in found["customers"].collect()}
    assert people == {3: ("c3", "Ana", "Lee", "+1 (555) 010-0200"), 7: ("c7", "Bo", None, "12-34"), 8: ("c8", "Cy", None, "1234")}
    assert Counter(r.customer_key for r in found["bookings"].collect()) == {3: 4, 7: 1, None: 1, 404: 1}


class StoppingStore(TableStore):
    stop = ""

    def _write(self, name, *args):
        if self.stop and name.endswith(self.stop):
            raise InterruptedError(name)
        return super()._write(name, *args)


@pytest.mark.parametrize("stop", ["customers", "bookings", "current"])
def test_a_stop_leaves_the_tables_of_one_run(spark, scratch_dir, stop):
    store = StoppingStore(spark, scratch_dir)
    merge.merge_customers(store, made_up_customers(spark), made_up_bookings(spark))
    store.stop = stop
    with pytest.raises(InterruptedError):
        merge.merge_customers(store, made_up_customers(spark, "ana@example.org"), made_up_bookings(spark))
    tables = merge.merged_tables(store)
    assert {r.surviving_key for r in tables["key_mapping"].collect()} == {r.customer_key for r in tables["customers"].collect()} == {3, 7, 8}


def test_nothing_is_lost_on_odd_rows(spark, odd):
    bookings = StarTables(spark, odd).fact_booking
    found = merge.run_customer_merge(spark, odd)
    others = [c for c in bookings.columns if c != "customer_key"]
    assert found.columns == bookings.columns
    a, b = bookings.select(others), found.select(others)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert found.select("customer_key").distinct().count() < bookings.select("customer_key").distinct().count()
