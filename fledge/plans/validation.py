"""Validation of scoring requests against the model's inputs and bounds.

A request body is a JSON object (channel ``api``) or a URL-encoded form
(channel ``form``).  Each request row keeps its parsed entries as an array of
``(position, name, value, is_number)`` and every check runs on that array with
higher-order functions, so validation is a shuffle-free projection that keeps
repeated rows repeated.  The bounds table has one row per model input; it is read
once and inlined as literals.

Rules: names match exactly.  A JSON number is checked truncated toward zero;
text, after trimming blanks, must be an optional sign and ASCII digits; JSON
null is invalid.  Bounds are inclusive.  The first failing name in payload
order decides a rejected request's status; a complete, valid request is
``ok``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import model_inputs

# Status values of a validated request.
OK = "ok"
INVALID_PAYLOAD = "InvalidPayload"
NOT_IN_COLS = "NotInCols"
INVALID_VALUE = "InvalidValue"
NOT_IN_RANGE = "NotInRange"
MISSING_COLUMNS = "MissingColumns"

# Messages returned with each rejection.
MESSAGES = {
    NOT_IN_RANGE: "Values entered are not in range, please retrain the model.",
    NOT_IN_COLS: "Not in columns",
    INVALID_VALUE: "Values entered are not whole numbers",
    MISSING_COLUMNS: "Model inputs are missing",
    INVALID_PAYLOAD: "Request body is not a JSON object",
}

# Variant types that are JSON numbers.
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# Text accepted as a whole number after trimming blanks.
WHOLE_NUMBER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# A name of a JSON object and the text of its value (only the start of a nested one).
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
JSON_PAIR = JSON_STRING + r'\s*:\s*(' + JSON_STRING + r'|[^\s",{}\[\]]+|[{\[])'
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ENTRY_TYPE = "array<struct<position:int,name:string,value:string,is_number:boolean>>"


@dataclass(frozen=True)
class Bounds:
    """Expected input names, in reporting order, with inclusive ranges."""

    names: tuple[str, ...]
    ranges: dict[str, tuple[float, float]]

    @classmethod
    def from_table(cls, bounds: DataFrame) -> "Bounds":
        rows = bounds.select("column_name", "min", "max").collect()  # one row per model input
        order = {name: i for i, name in enumerate(model_inputs())}
        names = sorted({r["column_name"] for r in rows}, key=lambda n: (order.get(n, len(order)), n))
        ranges = {r["column_name"]: (float(r["min"]), float(r["max"])) for r in rows}
        return cls(tuple(names), ranges)

    def names_col(self) -> Column:
        return F.array(*[F.lit(n) for n in self.names]).cast("array<string>")

    def range_map(self) -> Column:
        pairs = []
        for name in self.names:
            lo, hi = self.ranges[name]
            pairs += [F.lit(name), F.struct(F.lit(lo).alias("min"), F.lit(hi).alias("max"))]
        return F.create_map(*pairs)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _json_entries(payload: Column) -> Column:
    """Entries of a body that is exactly one JSON object.

    Numbers keep their text, which the parser would change, unless a nested value or a repeated name hides their place.
    """
    objects = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<map<string,variant>>", STRICT_JSON)
    texts = F.regexp_extract_all(payload, F.lit(JSON_PAIR), F.lit(1))

    def entry(plain: Column, texts: Column) -> Callable[[Column, Column], Column]:
        return lambda e, i: F.struct(
            (i + 1).cast("int").alias("position"),
            e["key"].alias("name"),
            F.when(F.schema_of_variant(e["value"]) == "VOID", F.lit(None).cast("string"))
             .when(plain & F.schema_of_variant(e["value"]).rlike(NUMERIC_VARIANT), F.get(texts, i))
             .otherwise(e["value"].cast("string")).alias("value"),
            F.schema_of_variant(e["value"]).rlike(NUMERIC_VARIANT).alias("is_number"))

    only = _once(objects, lambda o: F.map_entries(F.when(F.size(o) == 1, F.get(o, F.lit(0)))))
    both = F.struct(only.alias("entries"), texts.alias("texts"))
    return _once(both, lambda b: F.transform(b["entries"], entry(F.size(b["texts"]) == F.size(b["entries"]), b["texts"])))


def _form_entries(payload: Column) -> Column:
    pairs = F.filter(F.split(payload, "&"), lambda s: s != "")
    return F.transform(pairs, lambda s, i: F.struct(
        (i + 1).cast("int").alias("position"),
        F.coalesce(F.try_url_decode(F.substring_index(s, "=", 1)), F.substring_index(s, "=", 1)).alias("name"),
        F.when(F.instr(s, "=") > 0, F.try_url_decode(F.substr(s, F.instr(s, "=") + 1)))
         .otherwise(F.lit("")).alias("value"),
        F.lit(False).alias("is_number"),
    ))


def with_entries(requests: DataFrame) -> DataFrame:
    """Add ``entries``: the body's names and raw values in payload order (NULL if unreadable)."""
    entries = (F.when(F.col("channel") == "api", _json_entries(F.col("payload")))
                .when(F.col("channel") == "form", _form_entries(F.col("payload"))))
    return requests.withColumn("entries", entries.cast(ENTRY_TYPE))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per name occurrence of each request, in payload order."""
    return (with_entries(requests)
            .select("request_id", "received_at", F.explode("entries").alias("e"))
            .select("request_id", "received_at", "e.position", "e.name", "e.value", "e.is_number"))


def check_value(entry: Column) -> Column:
    """The whole number checked against the bounds, or NULL when the value is not one."""
    value = entry["value"]
    double = value.try_cast("double")
    # Doubles of 2^53 and more are whole; the digits before the point are cut from plain numbers as text.
    with_exponent = F.when(F.abs(double) < 2.0 ** 53, F.when(double < 0, F.ceil(double)).otherwise(F.floor(double)).cast("double")).otherwise(double)
    number = F.when(value.rlike("[eE]"), with_exponent).otherwise(F.regexp_extract(value, "^-?[0-9]+", 0).try_cast("double"))
    text = F.when(value.rlike(WHOLE_NUMBER_TEXT), F.trim(value, F.lit(" \t\r\n")).try_cast("double"))
    return F.when(entry["is_number"], number).otherwise(text)


def input_value(entry: Column) -> Column:
    """The value fed to the model: a JSON number as written, text as its integer."""
    return F.when(entry["is_number"], entry["value"].try_cast("double")) \
            .otherwise(F.trim(entry["value"], F.lit(" \t\r\n")).try_cast("bigint").cast("double"))


def _annotated(bounds: Bounds) -> Column:
    names = bounds.names_col()
    ranges = bounds.range_map()
    return F.transform(F.col("entries"), lambda e: F.struct(
        e["name"].alias("name"),
        F.array_contains(names, e["name"]).alias("expected"),
        check_value(e).alias("check"),
        F.element_at(ranges, e["name"]).alias("bound"),
    ))


def validate_columns(requests: DataFrame, bounds: Bounds) -> DataFrame:
    """Unknown names (payload order) and missing model inputs (input order) per request."""
    names = bounds.names_col()
    df = with_entries(requests)
    unknown = F.transform(F.filter("entries", lambda e: ~F.array_contains(names, e["name"])), lambda e: e["name"])
    missing = F.filter(names, lambda n: ~F.exists("entries", lambda e: e["name"] == n))
    return df.select("request_id", "received_at",
                     F.when(F.col("entries").isNotNull(), unknown).alias("unknown_columns"),
                     F.when(F.col("entries").isNotNull(), missing).alias("missing_columns"))


def validate_ranges(requests: DataFrame, bounds: Bounds) -> DataFrame:
    """Model inputs with no whole-number value, and those outside their bounds, per request."""
    df = with_entries(requests).withColumn("checks", _annotated(bounds))
    present = F.filter("checks", lambda c: c["expected"])
    invalid = F.transform(F.filter(present, lambda c: c["check"].isNull()), lambda c: c["name"])
    outside = F.transform(
        F.filter(present, lambda c: c["check"].isNotNull()
                 & ((c["check"] < c["bound"]["min"]) | (c["check"] > c["bound"]["max"]))),
        lambda c: c["name"])
    return df.select("request_id", "received_at",
                     F.when(F.col("entries").isNotNull(), invalid).alias("invalid_values"),
                     F.when(F.col("entries").isNotNull(), outside).alias("out_of_range"))


def with_status(requests: DataFrame, bounds: Bounds) -> DataFrame:
    """Add ``entries``, ``status`` and ``error_column`` to every request row."""
    names = bounds.names_col()
    df = with_entries(requests).withColumn("checks", _annotated(bounds))
    errors = F.transform("checks", lambda c: F.struct(
        F.when(~c["expected"], F.lit(NOT_IN_COLS))
         .when(c["check"].isNull(), F.lit(INVALID_VALUE))
         .when((c["check"] < c["bound"]["min"]) | (c["check"] > c["bound"]["max"]), F.lit(NOT_IN_RANGE))
         .alias("status"),
        c["name"].alias("name")))
    first = F.get(F.filter(errors, lambda e: e["status"].isNotNull()), 0)
    missing = F.exists(names, lambda n: ~F.exists("entries", lambda e: e["name"] == n))
    status = (F.when(F.col("entries").isNull(), F.lit(INVALID_PAYLOAD))
               .when(F.col("first_error").isNotNull(), F.col("first_error.status"))
               .when(F.col("missing"), F.lit(MISSING_COLUMNS))
               .otherwise(F.lit(OK)))
    return (df.withColumn("first_error", first).withColumn("missing", missing)
              .withColumn("status", status)
              .withColumn("error_column", F.when(F.col("entries").isNotNull(), F.col("first_error.name")))
              .drop("checks", "first_error", "missing"))


def validate_requests(requests: DataFrame, bounds: Bounds) -> DataFrame:
    """One status per request row: ``ok`` or the error that rejects it."""
    return with_status(requests, bounds).select("request_id", "received_at", "channel", "status", "error_column")


def with_outcome(validated: DataFrame, accepted: bool) -> DataFrame:
    """The accepted or the rejected requests.

    They are picked inside an array: Spark would move a plain filter on ``status`` below the columns it is made from, and
    parse each body again for it.
    """
    picked = F.filter(F.array(F.struct("*")), lambda request: (request["status"] == OK) == F.lit(accepted))
    return validated.select(F.explode(picked).alias("request")).select("request.*")


def rejection_report(validated: DataFrame, bounds: Bounds) -> DataFrame:
    """Each rejected request with its error, what was expected, and a message."""
    ranges = bounds.range_map()
    bound = F.element_at(ranges, F.col("error_column"))
    ranged = F.col("status").isin(NOT_IN_RANGE, INVALID_VALUE)
    listed = F.col("status").isin(NOT_IN_COLS, MISSING_COLUMNS)
    messages = F.create_map(*[x for k, v in MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    return (with_outcome(validated.select("request_id", "received_at", "status", "error_column"), accepted=False)
            .select("request_id", "received_at", "status", "error_column",
                    F.when(ranged, bound["min"]).alias("expected_min"),
                    F.when(ranged, bound["max"]).alias("expected_max"),
                    F.when(listed, bounds.names_col()).alias("expected_columns"),
                    F.element_at(messages, F.col("status")).alias("message")))


def request_inputs(validated: DataFrame, bounds: Bounds) -> DataFrame:
    """Add one double column per model input, bound by name (first occurrence wins)."""
    def named(name: str):
        return lambda e: e["name"] == name

    cols = [input_value(F.get(F.filter("entries", named(name)), 0)).alias(name) for name in bounds.names]
    return validated.select("*", *cols)


def request_inputs_wide(validated: DataFrame, bounds: Bounds) -> DataFrame:
    """Accepted requests as one wide numeric row each."""
    accepted = with_outcome(validated.select("request_id", "received_at", "status", "entries"), accepted=True)
    wide = request_inputs(accepted, bounds)
    return wide.select("request_id", "received_at", *bounds.names)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def request_outcome_summary(validated: DataFrame) -> DataFrame:
    """Requests per UTC day, channel and status, with distinct request ids."""
    return (validated.groupBy(utc_day("received_at").alias("day"), "channel", "status")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("request_id").alias("n_request_ids")))


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Request ids delivered more than once, with their payload variety and span."""
    cols = ["request_id", "sent_at", "received_at", "channel", "payload", "client_ref"]
    copies = requests.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    return (copies.groupBy("request_id")
            .agg(F.sum("c").alias("n_rows"), F.count_distinct("payload").alias("n_payloads"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
                 (F.max("c") >= 2).alias("exact_copies"))
            .where(F.col("n_rows") >= 2))
