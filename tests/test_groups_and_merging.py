"""Merged aggregates, linked rows and paired calls against plain Python, on made-up rows."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from compare import duck
from pyspark.sql import functions as F

from quarry.operators import reduction
from quarry.operators.calls import call_outcomes
from quarry.operators.groups import linked_groups, shared_value_links
from quarry.operators.merging import frequent_values, triangular_factor
from quarry.plans import claims, sales, weblogs
from quarry.sources.logs import parse_service_time


@pytest.mark.parametrize("k", [1, 5, 40])
def test_frequent_values_keep_their_bounds(spark, k):
    rng = random.Random(k)
    values = [f"v{int(rng.paretovariate(0.7)) % 300}" for _ in range(5000)] + [f"once{i}" for i in range(2000)]
    true, n = Counter(values), len(values)
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 50, "uri string").repartition(9)
    found = {r["value"]: (r["count"], r["max_error"]) for r in frequent_values(df, "uri", k).collect()}
    assert len(found) <= k and {v for v, t in true.items() if t > n / k} <= set(found)
    assert all(1 <= low <= true[v] <= low + error and error <= n / k for v, (low, error) in found.items())
    assert frequent_values(df.where("uri is null"), "uri", k).collect() == []


def test_small_singular_values_survive(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=400) * 100 + 1000
    rows = np.column_stack([x, x + rng.normal(size=400) * 1e-6, rng.normal(size=400)])
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], "transaction_id long, a double, b double, c double").repartition(5)
    r = triangular_factor(df, ["a", "b", "c"], list(rows.mean(axis=0)))
    expected = np.linalg.svd(rows - rows.mean(axis=0), compute_uv=False)
    assert np.allclose(np.linalg.svd(r, compute_uv=False), expected, rtol=1e-6)
    singular = reduction.truncated_svd(df, ["a", "b", "c"], 3)[1].orderBy("component").collect()
    assert np.allclose([s.singular_value for s in singular], expected, rtol=1e-4) and expected[2] > 0


def test_linked_groups_follow_chains(spark):
    rows = [(f"c{i:03}", i // 2 if i % 2 else (i + 1) // 2 + 1000, f"e{(i + 1) // 2}", " ") for i in range(200)]
    rows += [("d1", None, "", None), ("d2", None, "", " "), ("c000", 5000, None, None), ("d3", 5000, None, None), ("d3", 5000, None, None)]
    rows = [(a, str(b) if b is not None else None, c, d) for a, b, c, d in rows]
    df = spark.createDataFrame(rows, "id string, customer string, engine string, chassis string")
    got = {r["key"]: r["group"] for r in linked_groups(shared_value_links(df, "id", ["customer", "engine", "chassis"])).collect()}
    parent = {r[0]: r[0] for r in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for column in (1, 2, 3):
        first = {}
        for r in rows:
            if r[column] and r[column].strip():
                a, b = sorted((root(r[0]), root(first.setdefault(r[column], r[0]))))
                parent[b] = a
    assert {x: got.get(x, x) for x in parent} == {x: root(x) for x in parent}
    assert linked_groups(spark.createDataFrame([], "a string, b string")).collect() == []


def test_calls_meet_their_first_answer(spark):
    at = lambda s: datetime(2023, 7, 1, tzinfo=timezone.utc) + timedelta(seconds=s)
    rows = [("Request", "A", "1", 0), ("Request", "A", "1", 5), ("Error", "A", "1", 2), ("Error", "A", "1", 3), ("Error", "A", "1", 3),
            ("Response", "B", "1", 1), ("Request", "B", "1", 2), ("Error", "B", "1", 2), ("Response", "B", "1", 2), ("Request", "B", "1", 9), ("Response", "B", "1", 9),
            ("Other", "C", "1", 1), ("Response", "C", "2", 1)]
    df = spark.createDataFrame([(a, b, c, at(s)) for a, b, c, s in rows], "type string, service_name string, req_id string, moment timestamp")
    got = sorted((r.service_name, _seconds(r.requested_at), r.outcome, r.wait_ms) for r in call_outcomes(df.repartition(4)).collect())
    assert got == [("A", 0, "Error", 2000), ("A", 5, None, None), ("B", 2, "Response", 0), ("B", 9, "Response", 0)]


def _seconds(moment):
    return moment.minute * 60 + moment.second


def test_service_times(spark):
    texts = ["07/01/23 00:27:23:210 CST", "02/29/23 00:00:00:000 UTC", "12/31/23 23:59:59:999 EST", "07/01/23 00:00:60:000 UTC", "07/01/23 24:00:00:000 UTC", "07/01/23 00:00:00:000 PST"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(F.date_format(parse_service_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    assert got == ["2023-07-01 06:27:23.210", None, "2024-01-01 04:59:59.999", None, None, None]


def test_whole_numbers_are_decided_by_their_digits(spark):
    cases = {" 34": 34, "34.0": 34, "3.4e1": 34, "+.5e1": 5, "-7.": -7, "340e-1": 34, "0e99999999999": 0, "2147483648": None, "1e-30": None,
             "34.00000000000000000001": None, "NA": None, "": None, ".": None, "1e99": None, "3.45e1": None, "00012": 12, "0.00": 0}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r[0]: r[1] for r in df.select("t", sales.whole_number("t")).collect()} == cases


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_jobs_on_tables(spark, request, folder):
    base = request.getfixturevalue(folder)
    vectors = sales.customer_purchase_vectors(spark, base).collect()
    total = sales.clean_transactions(spark, base).where("reason is null and amt > 0").agg(F.sum("amt"), F.countDistinct("prod_subclass"), F.countDistinct("cust_id")).first()
    assert (sum(sum(r["values"]) for r in vectors), {r["size"] for r in vectors}, len(vectors)) == (total[0], {total[1]}, total[2])
    assert all(list(r.indices) == sorted(set(r.indices)) and len(r.indices) == len(r["values"]) for r in vectors)
    groups = claims.linked_claims(spark, base).collect()
    assert len(groups) == duck(base, "SELECT count(DISTINCT claim_id) FROM claims")[1][0][0]
    assert Counter(r.group_id for r in groups) == {r.group_id: r.group_claims for r in groups}
    calls = weblogs.service_call_outcomes(spark, base)
    assert calls.count() == calls.select("service_name", "req_id", "requested_at").distinct().count() > 0
    uris = {r.uri: r for r in weblogs.frequent_uris(spark, base, 20).collect()}
    counts = {r.uri: r["count"] for r in weblogs.parse_common_log(spark, base).where("uri is not null").groupBy("uri").count().collect()}
    n = sum(counts.values())
    assert {u for u, c in counts.items() if c > n / 20} <= set(uris)
    assert all(r.requests <= counts[u] <= r.requests + r.max_error and r.max_error <= n / 20 for u, r in uris.items())
