"""Reports over visitors, sales, claims and production, on small rows and by their laws."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quarry.operators import validation, weblogs
from quarry.plans import claims, contacts, production, sales
from quarry.plans import weblogs as log_jobs
from quarry.session import read_table


def test_sessions(spark):
    at = lambda day, hour, minute: datetime(2023, 7, day, hour, minute)
    rows = [("a", at(1, 23, 50), 5), ("a", at(2, 0, 20), None), ("a", at(2, 0, 51), 7), ("a", at(2, 0, 51), 1), ("b", at(1, 1, 0), None), ("b", None, 3)]
    got = weblogs.sessions(spark.createDataFrame(rows, "host string, t timestamp, size bigint"), "host", "t", "size")
    got = got.select("addr", "session_start", "session_end", "requests", "bytes").collect()
    assert {tuple(r) for r in got} == {("a", at(1, 23, 50), at(2, 0, 20), 2, 5), ("a", at(2, 0, 51), at(2, 0, 51), 2, 8), ("b", at(1, 1, 0), at(1, 1, 0), 1, 0)}


def test_visitors_of_two_periods(spark):
    rows = [("a", date(2023, 7, 1)), ("b", date(2023, 7, 1)), ("b", date(2023, 8, 1)), ("c", date(2023, 8, 1)), ("c", date(2023, 8, 2)), ("c", date(2023, 9, 2))]
    df = spark.createDataFrame(rows * 2, "host string, d date")
    got = weblogs.compare_visitors(df, "host", "d", ("2023-07-01", "2023-07-31"), ("2023-08-01", "2023-08-31"))
    assert {tuple(r) for r in got.collect()} == {(1, 2, 2, 1, 1, 1), (2, 0, 1, 0, 0, 1)}


def test_values_of_transactions(spark):
    rows = [("02/28/2013", " 34", "(999) 123-4567"), ("2013-02-30", "3.4e1", "999 123 456"), ("28-02-13", "34.5", "9991234567"), ("2/8/2013", "2147483648", "x9991234567"), (None, None, None)]
    df = spark.createDataFrame(rows, "d string, n string, p string").select(sales.day_of("d"), sales.whole_number("n"), sales.phone_number("p"))
    day = date(2013, 2, 28)
    assert [tuple(r) for r in df.collect()] == [(day, 34, "999-123-4567"), (None, 34, None), (day, None, "999-123-4567"), (None, None, None), (None, None, None)]


def test_pairs_bought(spark):
    day = date(2013, 1, 1)
    rows = [("x", day, 1), ("x", day, 2), ("x", day, 2), ("y", day, 1), ("y", day, 2), ("y", day, 3), ("z", day, 3)]
    got = sales.pairs_bought(spark.createDataFrame(rows, "cust_id string, transaction_date date, prod_subclass int"))
    assert {tuple(r) for r in got.collect()} == {(1, 2, 2, 2, 2, 1.5), (1, 3, 1, 2, 2, 0.75), (2, 3, 1, 2, 2, 0.75)}


def test_smoothing_by_position(spark):
    df = spark.createDataFrame([(1, 10), (2, 14), (3, 20), (4, None), (None, 7), (10, 3)], "p int, v int")
    assert sorted(map(tuple, validation.smooth_by_position(df, "v", "p", 2).where("v is not null and p is not null").collect())) == [(1, 10), (2, 10), (3, 20), (10, 3)]
    with pytest.raises(ValueError):
        validation.smooth_by_position(df.where("p is not null").withColumn("p", -F.col("p")), "v", "p")


def test_laws_of_reports(spark, odd_dir):
    found = production.production_reconciliation(spark, odd_dir)
    assert found.agg(F.sum("runs")).first()[0] == read_table(spark, odd_dir, "production").count()
    summary = claims.policy_claims_summary(spark, odd_dir)
    assert summary.count() == read_table(spark, odd_dir, "policy_master").count()
    assert summary.where("claims != clean_claims + rejected_claims").count() == 0
    rejected = {r[0] for r in summary.where("rejected_claims > 0").select("policy_master_id").collect()}
    assert {r["policy_master_id"] for r in claims.policies_with_rejected_claims(spark, odd_dir).collect()} == rejected
    lines = log_jobs.parse_common_log(spark, odd_dir).where("time is not null").count()
    assert log_jobs.visitor_sessions(spark, odd_dir).agg(F.sum("requests")).first()[0] == lines
    txns = read_table(spark, odd_dir, "retail_txns")
    assert sales.clean_transactions(spark, odd_dir).count() == txns.distinct().count()


def test_contacts_through_a_program(spark, odd_dir):
    capitals = str.maketrans("abcdefghijklmnopqrstuvwxyz\t\n", "ABCDEFGHIJKLMNOPQRSTUVWXYZ  ")
    want = [(r[0], *((x or "").translate(capitals) or None for x in r[1:])) for r in read_table(spark, odd_dir, "contacts").select("contact_id", "name", "job_title").collect()]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in contacts.pipe_through_program(spark, odd_dir).collect())
    assert contacts.title_clusters_masi(spark, odd_dir).where("size(titles) < 2").count() == 0
