"""Staging, quarantine and document round trips."""

from __future__ import annotations

import json
import os
import uuid

from fledge.plans import ingest, jobs, profile
from fledge.session import shared_dir


def test_ingest_and_quarantine_hold_every_line_once(spark, sf001):
    raw = jobs.raw_sales(spark, sf001)
    typed, quarantine = ingest.ingest_sales(raw, os.path.join(shared_dir(spark), f"ingest-{uuid.uuid4().hex[:8]}"))
    assert typed.count() + quarantine.count() == raw.count()
    ids = sorted(r["ID"] for r in typed.select("ID").union(quarantine.select("ID")).collect())
    assert ids == sorted(r["ID"] for r in raw.select("ID").collect())
    assert quarantine.columns == ["ID", "Timestamp"]


def test_bounds_document_round_trip(spark):
    bounds = spark.createDataFrame([("QuantitySold_Week1", 0.0, 90.0), ("AdjustmentAmount_Week1", -2.0, 7.5)],
                                   "column_name string, min double, max double")
    path = os.path.join(shared_dir(spark), f"bounds-{uuid.uuid4().hex[:8]}")
    profile.save_bounds(bounds, path)
    lines = [r[0] for r in spark.read.text(path).collect()]
    assert len(lines) == 1
    assert json.loads(lines[0]) == {"QuantitySold_Week1": {"min": 0.0, "max": 90.0},
                                    "AdjustmentAmount_Week1": {"min": -2.0, "max": 7.5}}
    assert sorted(profile.load_bounds(spark, path).collect()) == sorted(bounds.collect())
