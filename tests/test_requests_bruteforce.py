"""Request jobs against a plain-Python implementation of the same rules, on whole tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter
from decimal import Decimal, InvalidOperation
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest

from fledge.plans import jobs

from .conftest import data_root

NAMES = [f"{m}_Week{k}" for m in ("QuantitySold", "AdjustmentAmount") for k in range(1, 5)]
WHOLE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")


class _Number(str):
    """A JSON number kept as its text."""


def _entries(channel, payload):
    """(name, value, is_number) in payload order, or None when the body is unreadable."""
    if channel == "api":
        try:
            pairs = json.loads(payload, object_pairs_hook=lambda kv: kv, parse_int=_Number,
                               parse_float=_Number, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            return None
        if not isinstance(pairs, list):
            return None
        out = []
        for name, value in pairs:
            if isinstance(value, _Number):
                out.append((name, str(value), True))
            elif value is None:
                out.append((name, None, False))
            elif isinstance(value, str):
                out.append((name, value, False))
            else:
                out.append((name, json.dumps(value), False))
        return out
    if channel == "form":
        out = []
        for seg in payload.split("&"):
            if seg == "":
                continue
            name, sep, value = seg.partition("=")
            dec = lambda s: None if BAD_ESCAPE.search(s) else unquote_plus(s)
            out.append((name if dec(name) is None else dec(name), dec(value) if sep else "", False))
        return out
    return None


def _check(value, is_number):
    if value is None:
        return None
    if is_number:
        try:
            return int(Decimal(value))
        except InvalidOperation:
            return None
    return int(value.strip()) if WHOLE.match(value) else None


def _status(entries, bounds):
    if entries is None:
        return "InvalidPayload", None
    for name, value, is_number in entries:
        if name not in bounds:
            return "NotInCols", name
        v = _check(value, is_number)
        if v is None:
            return "InvalidValue", name
        lo, hi = bounds[name]
        if v < lo or v > hi:
            return "NotInRange", name
    if any(n not in {e[0] for e in entries} for n in bounds):
        return "MissingColumns", None
    return "ok", None


def _tables(folder):
    requests = pq.read_table(os.path.join(folder, "score_requests.parquet")).to_pylist()
    bounds = {r["column_name"]: (r["min"], r["max"]) for r in
              pq.read_table(os.path.join(folder, "request_bounds.parquet")).to_pylist()}
    return requests, bounds


def _key(ts):
    return ts.replace(tzinfo=None).isoformat()


FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_statuses_match_plain_python(spark, folder):
    root = os.path.join(data_root(), folder)
    requests, bounds = _tables(root)
    want = Counter((r["request_id"], _key(r["received_at"]), r["channel"],
                    *_status(_entries(r["channel"], r["payload"]), bounds)) for r in requests)
    got = Counter((r["request_id"], _key(r["received_at"]), r["channel"], r["status"], r["error_column"])
                  for r in jobs.validate_requests_job(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_parsed_entries_match_plain_python(spark, folder):
    root = os.path.join(data_root(), folder)
    requests, _ = _tables(root)

    want = Counter()
    for r in requests:
        for pos, (name, value, is_number) in enumerate(_entries(r["channel"], r["payload"]) or [], start=1):
            want[(r["request_id"], _key(r["received_at"]), pos, name, value, is_number)] += 1
    got = Counter((r["request_id"], _key(r["received_at"]), r["position"], r["name"], r["value"],
                   r["is_number"]) for r in jobs.parse_requests_job(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_and_range_flags_match_plain_python(spark, folder):
    root = os.path.join(data_root(), folder)
    requests, bounds = _tables(root)
    names = [n for n in NAMES if n in bounds]
    want_cols, want_ranges = Counter(), Counter()
    for r in requests:
        e = _entries(r["channel"], r["payload"])
        key = (r["request_id"], _key(r["received_at"]))
        if e is None:
            want_cols[(*key, None, None)] += 1
            want_ranges[(*key, None, None)] += 1
            continue
        present = [x[0] for x in e]
        want_cols[(*key, tuple(n for n in present if n not in bounds), tuple(n for n in names if n not in present))] += 1
        checks = [(n, _check(v, isn)) for n, v, isn in e if n in bounds]
        want_ranges[(*key, tuple(n for n, c in checks if c is None),
                     tuple(n for n, c in checks if c is not None and not bounds[n][0] <= c <= bounds[n][1]))] += 1
    tup = lambda a: None if a is None else tuple(a)
    got_cols = Counter((r["request_id"], _key(r["received_at"]), tup(r["unknown_columns"]), tup(r["missing_columns"]))
                       for r in jobs.validate_columns_job(spark, root).collect())
    got_ranges = Counter((r["request_id"], _key(r["received_at"]), tup(r["invalid_values"]), tup(r["out_of_range"]))
                         for r in jobs.validate_ranges_job(spark, root).collect())
    assert got_cols == want_cols
    assert got_ranges == want_ranges


@pytest.mark.parametrize("folder", FOLDERS)
def test_wide_inputs_match_plain_python(spark, folder):
    root = os.path.join(data_root(), folder)
    requests, bounds = _tables(root)
    names = [n for n in NAMES if n in bounds]
    want = Counter()
    for r in requests:
        e = _entries(r["channel"], r["payload"])
        if _status(e, bounds)[0] != "ok":
            continue
        first = {}
        for n, v, isn in e:
            first.setdefault(n, float(v) if isn else float(int(v.strip())))
        want[(r["request_id"], _key(r["received_at"]), *[first[n] for n in names])] += 1
    got = Counter((r["request_id"], _key(r["received_at"]), *[r[n] for n in names])
                  for r in jobs.request_inputs_wide_job(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejection_report_matches_plain_python(spark, folder):
    root = os.path.join(data_root(), folder)
    requests, bounds = _tables(root)
    names = tuple(n for n in NAMES if n in bounds)
    want = Counter()
    for r in requests:
        status, column = _status(_entries(r["channel"], r["payload"]), bounds)
        if status == "ok":
            continue
        ranged = status in ("NotInRange", "InvalidValue")
        listed = status in ("NotInCols", "MissingColumns")
        want[(r["request_id"], _key(r["received_at"]), status, column,
              bounds[column][0] if ranged else None, bounds[column][1] if ranged else None,
              names if listed else None)] += 1
    got = Counter()
    for r in jobs.rejection_report_job(spark, root).collect():
        got[(r["request_id"], _key(r["received_at"]), r["status"], r["error_column"], r["expected_min"],
             r["expected_max"], None if r["expected_columns"] is None else tuple(r["expected_columns"]))] += 1
        assert r["message"]
        if r["status"] == "NotInRange":
            assert r["message"] == "Values entered are not in range, please retrain the model."
        if r["status"] == "NotInCols":
            assert r["message"] == "Not in columns"
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_outcome_summary_matches_plain_python(spark, folder):
    root = os.path.join(data_root(), folder)
    requests, bounds = _tables(root)
    rows, ids = Counter(), {}
    for r in requests:
        status, _ = _status(_entries(r["channel"], r["payload"]), bounds)
        key = (r["received_at"].astimezone(dt.timezone.utc).date(), r["channel"], status)
        rows[key] += 1
        ids.setdefault(key, set()).add(r["request_id"])
    want = {k: (n, len(ids[k])) for k, n in rows.items()}
    got = {(r["day"], r["channel"], r["status"]): (r["n_rows"], r["n_request_ids"])
           for r in jobs.request_outcome_summary_job(spark, root).collect()}
    assert got == want
