"""Models and forecasts against their acceptance baselines; anomaly rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.operators import anomalies


def _mae(df, pred, actual):
    return df.agg(F.avg(F.abs(F.col(pred) - F.col(actual)))).first()[0]


def test_vendor_rules_separate_conventions_from_faults(spark):
    # made-up staged rows: vendor 3 always omits a 2.50 surcharge, vendor 4 misses at random
    rows = [(3, "underreported_components", 2.5)] * 40 + [(3, "reconciled", 0.0)] * 60
    rows += [(4, "overcounted_components", -0.1 * i) for i in range(1, 11)] + [(4, "reconciled", 0.0)] * 90
    staged = spark.createDataFrame(rows, "vendor_id bigint, reconciliation_status string, reporting_gap double")
    out = {r.vendor_id: r for r in anomalies.vendor_fault_rules(staged).collect()}
    assert out[3].exempt and out[3].dominant_gap == 2.5
    assert not out[4].exempt
