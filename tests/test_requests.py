"""Validation of scoring request bodies, JSON and form."""

from __future__ import annotations

import datetime as dt
import json
from urllib.parse import urlencode

import pytest

from fledge.plans import validation
from fledge.sources import schemas

NAMES = schemas.model_inputs()
BASE = {n: (1000 if n.startswith("Quantity") else 300) for n in NAMES}
RECEIVED = dt.datetime(2020, 5, 4, 9, 0)


def _bounds(spark):
    rows = [(n, 300.0, 6000.0) if n.startswith("Quantity") else (n, 200.0, 500.0) for n in NAMES]
    return validation.Bounds.from_table(spark.createDataFrame(rows, schemas.BOUNDS))


def _status(spark, channel, payload):
    df = spark.createDataFrame([(1, RECEIVED, RECEIVED, channel, payload, None)], schemas.REQUESTS)
    row = validation.validate_requests(df, _bounds(spark)).collect()[0]
    return row["status"], row["error_column"]


def _json(**changes):
    body = dict(BASE)
    body.update(changes)
    return json.dumps(body)


@pytest.mark.parametrize("payload, expected", [
    (_json(), ("ok", None)),
    (_json(QuantitySold_Week2=300), ("ok", None)),
    (_json(QuantitySold_Week2=6000), ("ok", None)),
    (_json(QuantitySold_Week2=6000.9), ("ok", None)),
    (_json(QuantitySold_Week2=299), ("NotInRange", "QuantitySold_Week2")),
    (_json(QuantitySold_Week2=6001), ("NotInRange", "QuantitySold_Week2")),
    (_json(AdjustmentAmount_Week1=0), ("NotInRange", "AdjustmentAmount_Week1")),
    (_json(AdjustmentAmount_Week1="300"), ("ok", None)),
    (_json(AdjustmentAmount_Week1="300.5"), ("InvalidValue", "AdjustmentAmount_Week1")),
    (_json(AdjustmentAmount_Week1=None), ("InvalidValue", "AdjustmentAmount_Week1")),
    (_json(OnPromotion_Week1=3), ("NotInCols", "OnPromotion_Week1")),
    (json.dumps({k: v for k, v in BASE.items() if k != "QuantitySold_Week3"}), ("MissingColumns", None)),
    (json.dumps(dict(reversed(list(BASE.items())))), ("ok", None)),
    (_json()[:40], ("InvalidPayload", None)),
    ("[1, 2, 3]", ("InvalidPayload", None)),
    # Numbers and bodies made up to lie at the edges of the rules.
    (_json().replace('"QuantitySold_Week2": 1000', '"QuantitySold_Week2": 299.9999999'), ("NotInRange", "QuantitySold_Week2")),
    (_json().replace('"QuantitySold_Week2": 1000', '"QuantitySold_Week2": 6000.9999999'), ("ok", None)),
    (_json().replace('"QuantitySold_Week2": 1000', '"QuantitySold_Week2": 1e30'), ("NotInRange", "QuantitySold_Week2")),
    (_json().replace('"QuantitySold_Week2": 1000', '"QuantitySold_Week2": 1.5e3'), ("ok", None)),
    (_json(QuantitySold_Week2=12345678901234567890), ("NotInRange", "QuantitySold_Week2")),
    (_json(QuantitySold_Week2="12345678901234567890"), ("NotInRange", "QuantitySold_Week2")),
    (_json() + " xyz", ("InvalidPayload", None)),
    (_json() + "," + _json(), ("InvalidPayload", None)),
    (_json().replace('"', "'"), ("InvalidPayload", None)),
    (_json(QuantitySold_Week2=float("nan")), ("InvalidPayload", None)),
])
def test_json_requests(spark, payload, expected):
    assert _status(spark, "api", payload) == expected


def _form(**changes):
    body = {k: str(v) for k, v in BASE.items()}
    body.update(changes)
    return urlencode(body)


@pytest.mark.parametrize("payload, expected", [
    (_form(), ("ok", None)),
    (_form(QuantitySold_Week1=" 300 "), ("ok", None)),
    (_form(QuantitySold_Week1="300.5"), ("InvalidValue", "QuantitySold_Week1")),
    (_form(QuantitySold_Week1="abc"), ("InvalidValue", "QuantitySold_Week1")),
    (_form(QuantitySold_Week1=""), ("InvalidValue", "QuantitySold_Week1")),
    (_form(QuantitySold_Week1="1,200"), ("InvalidValue", "QuantitySold_Week1")),
    (_form(QuantitySold_Week1="6001"), ("NotInRange", "QuantitySold_Week1")),
    (_form(**{" QuantitySold_Week9": "5"}), ("NotInCols", " QuantitySold_Week9")),
])
def test_form_requests(spark, payload, expected):
    assert _status(spark, "form", payload) == expected


def test_an_undecodable_form_name_is_unexpected(spark):
    assert _status(spark, "form", _form() + "&%zz=1") == ("NotInCols", "%zz")


def test_first_failure_in_payload_order_decides(spark):
    body = {"AdjustmentAmount_Week1": 1, **{k: v for k, v in BASE.items() if k != "AdjustmentAmount_Week1"},
            "extra": 1}
    assert _status(spark, "api", json.dumps(body)) == ("NotInRange", "AdjustmentAmount_Week1")


def test_parse_keeps_order_duplicates_and_number_flags(spark):
    payload = '{"b": 2, "a": "300", "b": 6000.9, "c": null}'
    df = spark.createDataFrame([(1, RECEIVED, RECEIVED, "api", payload, None),
                                (1, RECEIVED, RECEIVED, "api", payload, None)], schemas.REQUESTS)
    rows = [(r["position"], r["name"], r["value"], r["is_number"]) for r in
            validation.parse_requests(df).orderBy("position").collect()]
    assert rows[::2] == [(1, "b", "2", True), (2, "a", "300", False), (3, "b", "6000.9", True), (4, "c", None, False)]
    assert len(rows) == 8


def test_reordered_request_binds_by_name(spark):
    ordered, reordered = _json(), json.dumps(dict(reversed(list(BASE.items()))))
    df = spark.createDataFrame([(1, RECEIVED, RECEIVED, "api", ordered, None),
                                (2, RECEIVED, RECEIVED, "api", reordered, None)], schemas.REQUESTS)
    bounds = _bounds(spark)
    wide = validation.request_inputs_wide(validation.with_status(df, bounds), bounds).orderBy("request_id").collect()
    assert [wide[0][n] for n in NAMES] == [wide[1][n] for n in NAMES] == [float(BASE[n]) for n in NAMES]


def test_rejection_report_explains(spark):
    df = spark.createDataFrame([(1, RECEIVED, RECEIVED, "api", _json(QuantitySold_Week2=6001), None),
                                (2, RECEIVED, RECEIVED, "api", _json(OnPromotion_Week1=1), None),
                                (3, RECEIVED, RECEIVED, "api", _json(), None)], schemas.REQUESTS)
    bounds = _bounds(spark)
    rows = {r["request_id"]: r for r in
            validation.rejection_report(validation.with_status(df, bounds), bounds).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["expected_min"], rows[1]["expected_max"]) == (300.0, 6000.0)
    assert rows[1]["message"] == "Values entered are not in range, please retrain the model."
    assert rows[2]["expected_columns"] == NAMES and rows[2]["message"] == "Not in columns"
