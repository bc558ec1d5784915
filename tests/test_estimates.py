"""Approximate, sampled and graph jobs against brute-force answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from farebox.operators import estimates
from farebox.plans import estimates as jobs
from farebox.plans import models


def test_quantiles_within_rank_band(spark, sf01):
    got = {(r.pu_borough, r.time_slot, r.taxi_type): r for r in jobs.approx_revenue_per_mile_quantiles(spark, sf01).collect()}
    fact = models.fact_plan(spark, sf01).where(F.col("revenue_per_mile").isNotNull())
    groups = fact.groupBy("pu_borough", "time_slot", "taxi_type").agg(F.sort_array(F.collect_list("revenue_per_mile")).alias("v")).collect()
    assert len(groups) == len(got)
    for g in groups:
        vals = g.v
        r = got[(g.pu_borough, g.time_slot, g.taxi_type)]
        assert r.trips == len(vals)
        for p, q in ((25, r.p25), (50, r.p50), (75, r.p75), (90, r.p90)):
            target = math.ceil(p / 100 * len(vals))
            band = max(1, math.ceil(0.01 * len(vals)))
            lo, hi = max(1, target - band), min(len(vals), target + band)
            assert vals[lo - 1] <= q <= vals[hi - 1], (g.pu_borough, p)


def test_distinct_counts_within_five_percent(spark, sf01):
    staged = models.staged_union(spark, sf01)
    exact = {
        (r.taxi_type, r.file_month): r
        for r in staged.select("taxi_type", F.regexp_extract("_source_file", r"(\d{4}-\d{2})", 1).alias("file_month"),
                               "pu_location_id", "do_location_id", "pickup_datetime", "dropoff_datetime", "vendor_id",
                               F.col("fare_amount").cast("decimal(38,9)").alias("f"), F.col("total_amount").cast("decimal(38,9)").alias("t"))
        .groupBy("taxi_type", "file_month")
        .agg(F.count_distinct(F.struct("pu_location_id", "do_location_id")).alias("routes"),
             F.count_distinct(F.struct("pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "vendor_id", "f", "t")).alias("keys"))
        .collect()
    }
    for r in jobs.approx_distinct_routes(spark, sf01).collect():
        e = exact[(r.taxi_type, r.file_month)]
        assert abs(r.routes - e.routes) <= 0.05 * e.routes + 1
        assert abs(r.trip_keys - e.keys) <= 0.05 * e.keys + 1


def test_key_sample_is_bernoulli_by_key(spark, sf01):
    staged = models.staged_union(spark, sf01)
    cands = staged.where(~F.col("is_invalid_trip"))
    n = cands.count()
    k = estimates.key_sample(cands, 0.1, 3).count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(n * 0.1 * 0.9)
    again = estimates.key_sample(cands, 0.1, 3).count()
    assert again == k


def test_sampled_estimates_near_exact_for_big_groups(spark, sf01):
    est = {(r.pu_borough, r.time_slot, r.taxi_type): r for r in jobs.sampled_zone_demand(spark, sf01).collect()}
    exact = models.fact_plan(spark, sf01).groupBy("pu_borough", "time_slot", "taxi_type").count().collect()
    big = [e for e in exact if e["count"] >= 1000]
    assert big
    for e in big:
        r = est[(e.pu_borough, e.time_slot, e.taxi_type)]
        assert abs(r.est_trips - e["count"]) <= 0.5 * e["count"]


def test_zone_flow_rank_matches_dense_power_iteration(spark, sf001):
    fact = models.fact_plan(spark, sf001)
    got = {r.location_id: r.score for r in jobs.zone_flow_rank(spark, sf001).collect()}
    edges = fact.where("pu_location_id is not null and do_location_id is not null").groupBy("pu_location_id", "do_location_id").count().collect()
    ids = sorted({e.pu_location_id for e in edges} | {e.do_location_id for e in edges})
    idx = {z: i for i, z in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e.pu_location_id], idx[e.do_location_id]] += e["count"]
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(5000):
        dm = s[out == 0].sum()
        flow = (s[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + dm / n)
        if np.abs(new - s).max() <= 1e-12:
            s = new
            break
        s = new
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for z, i in idx.items():
        assert abs(got[z] - s[i]) < 1e-9
