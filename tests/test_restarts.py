"""Jobs that stop between writing their data and logging it, and are run again after another delivery."""

import pytest
from pyspark.sql import functions as F

from contrail.plans import loads
from contrail.schema import DELIVERED_TABLES
from contrail.sources.deliveries import split_fields
from contrail.sources.table_store import TableStore
from contrail.sources.tables import read_landing

JOBS = {
    "load": ("fact_flight", lambda s, x: loads.load_deliveries(s, x, ("fact_flight",)), loads.LOAD_LOG),
    "upsert": ("dim_customer", lambda s, x: loads.upsert_deliveries(s, x, "dim_customer", "customer_key"),
               "deliveries.merged_dim_customer"),
    "history": ("dim_customer_history", loads.merge_customer_history, "deliveries.merged_dim_customer_history"),
}


class StoppingStore(TableStore):
    """Fails once, when a job is about to write the table named ``stop``."""

    stop = ""

    def _write(self, name, *args):
        if name == self.stop:
            self.stop = ""
            raise InterruptedError(name)
        return super()._write(name, *args)


@pytest.mark.parametrize("job", JOBS)
def test_a_stop_before_the_log_changes_nothing(spark, data_root, scratch_dir, job):
    folder = f"{data_root}/sf0.1"  # the smallest copy with several customer deliveries
    table, run, log = JOBS[job]
    landing = read_landing(spark, folder)
    last = landing.where(F.col("table_name") == table.removesuffix("_history")).agg(F.max("arrived_at")).first()[0]
    earlier = landing.where(F.col("arrived_at") < F.lit(last))
    stores = [StoppingStore(spark, f"{scratch_dir}/{name}") for name in ("stopped", "undisturbed")]
    for store in stores:
        loads.link_tables(store, folder, DELIVERED_TABLES)
    stores[0].stop = log
    with pytest.raises(InterruptedError):
        run(stores[0], earlier)
    run(stores[0], landing)
    run(stores[1], earlier)
    run(stores[1], landing)
    a, b = (store.read(table) for store in stores)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("stop", ["deliveries.attempt_load", "fact_flight", "fact_booking", "dim_flight", loads.LOAD_LOG])
def test_a_stopped_load_goes_on_with_other_tables_and_lines(spark, odd, scratch_dir, stop):
    """Whatever was written stays written once, and whatever was not is loaded when its lines come again."""
    landing = read_landing(spark, odd)
    first = landing.where(F.col("table_name") == "fact_flight").agg(F.min("arrived_at")).first()[0]
    some = landing.where(F.col("arrived_at") > F.lit(first))
    stores = [StoppingStore(spark, f"{scratch_dir}/{name}") for name in ("stopped", "undisturbed")]
    for store in stores:
        loads.link_tables(store, odd, DELIVERED_TABLES)
    stores[0].stop = stop
    with pytest.raises(InterruptedError):
        loads.load_deliveries(stores[0], landing)
    loads.load_deliveries(stores[0], some, ("fact_flight",))
    loads.load_deliveries(stores[0], some.where("table_name <> 'dim_flight'"))
    loads.load_deliveries(stores[0], landing)
    loads.load_deliveries(stores[1], landing)
    for table in (*DELIVERED_TABLES, loads.LOAD_LOG):
        assert same_rows(*(store.read(table) for store in stores)), table


@pytest.mark.parametrize("job", ["upsert", "history"])
def test_a_stopped_merge_goes_on_without_some_lines(spark, data_root, scratch_dir, job):
    folder = f"{data_root}/sf0.1"
    table, run, _ = JOBS[job]
    landing = read_landing(spark, folder)
    last = landing.where(F.col("table_name") == "dim_customer").agg(F.max("arrived_at")).first()[0]
    stores = [StoppingStore(spark, f"{scratch_dir}/{name}") for name in ("stopped", "undisturbed")]
    for store in stores:
        loads.link_tables(store, folder, DELIVERED_TABLES)
    stores[0].stop = table
    with pytest.raises(InterruptedError):
        run(stores[0], landing)
    run(stores[0], landing.where(F.col("arrived_at") < F.lit(last)))
    run(stores[0], landing)
    run(stores[1], landing.where(F.col("arrived_at") < F.lit(last)))
    run(stores[1], landing)
    assert same_rows(*(store.read(table) for store in stores))


def test_long_quoted_fields_split_in_linear_time(spark):
    # A made-up line: one field of 20,000 characters full of commas and doubled quotes.
    field = 'a,""' * 5000
    line = f'1,"{field}",,"",x'
    frame = spark.createDataFrame([(line,), ('1,"a"b,2',), ('1,"a',), ('"a""",b',)], "line string")
    got = [r[0] for r in frame.select(split_fields(F.col("line"))).collect()]
    assert got == [["1", field.replace('""', '"'), None, "", "x"], None, None, ['a"', "b"]]


def test_emails_agree_up_to_case(spark):
    from contrail.plans.customers import customer_pii_masked

    columns = "customer_key long, customer_id string, email string, phone string, date_of_birth date, gender string, country string"
    people = [(1, "a", " Wei\u00df@example.org", None, None, None, None), (2, "b", "WEISS@EXAMPLE.ORG", None, None, None, None)]
    assert customer_pii_masked(spark.createDataFrame(people, columns)).select("email_hash").distinct().count() == 1


def test_quarantine_keeps_the_line(spark, odd):
    landing = read_landing(spark, odd)
    bad = loads.quarantine_lines(landing)
    assert bad.join(landing, ["file_name", "arrived_at", "line_no", "line"], "left_anti").isEmpty()
