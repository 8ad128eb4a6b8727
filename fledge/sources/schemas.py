"""Declared schemas of the raw and derived tables."""

from pyspark.sql import types as T

# Sales movement lines as exported.
SALES_RAW = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("ItemNumber", T.LongType()),
    T.StructField("ItemDescription", T.StringType()),
    T.StructField("FamilyName", T.StringType()),
    T.StructField("CategoryName", T.StringType()),
    T.StructField("ClassName", T.StringType()),
    T.StructField("QuantitySold", T.LongType()),
    T.StructField("WeightSold", T.DoubleType()),
    T.StructField("OnPromotion", T.IntegerType()),
    T.StructField("OrgUnitNumber", T.LongType()),
    T.StructField("dayofweek", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("hrs", T.IntegerType()),
])

# Waste and stock adjustment lines as exported.
WASTE_RAW = T.StructType([
    T.StructField("AdjustmentID", T.LongType()),
    T.StructField("TimeStamp", T.StringType()),
    T.StructField("ItemNumber", T.LongType()),
    T.StructField("ItemDescription", T.StringType()),
    T.StructField("OrgUnitNumber", T.LongType()),
    T.StructField("AdjustmentReason", T.StringType()),
    T.StructField("AdjustmentAmount", T.LongType()),
])

# Price markdown lines as exported; prices in cents.
MARKDOWNS_RAW = T.StructType([
    T.StructField("MarkdownID", T.LongType()),
    T.StructField("TimeStamp", T.StringType()),
    T.StructField("ItemNumber", T.LongType()),
    T.StructField("ItemDescription", T.StringType()),
    T.StructField("OrgUnitNumber", T.LongType()),
    T.StructField("RegularPrice", T.LongType()),
    T.StructField("MarkdownPrice", T.LongType()),
])

# Scoring requests sent to the launch-success model.
REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("client_ref", T.StringType()),
])

# Accepted inclusive range of each model input.
BOUNDS = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])

# Measures pivoted into the feature table, in column order.
WEEKLY_MEASURES = ("QuantitySold", "OnPromotion", "AdjustmentAmount")
# The measures that feed the model.
MODEL_MEASURES = ("QuantitySold", "AdjustmentAmount")


def feature_columns(weeks: int = 4, measures=WEEKLY_MEASURES) -> list[str]:
    """Wide feature names grouped by measure: ``<measure>_Week<k>``."""
    return [f"{m}_Week{k}" for m in measures for k in range(1, weeks + 1)]


def model_inputs(weeks: int = 4) -> list[str]:
    """The model's input names: quantities first, then waste."""
    return feature_columns(weeks, MODEL_MEASURES)


def feature_table_schema(weeks: int = 4) -> T.StructType:
    """Schema of the labelled per-item feature table."""
    fields = [T.StructField("ItemDescription", T.StringType())]
    fields += [T.StructField(c, T.LongType()) for c in feature_columns(weeks)]
    fields.append(T.StructField("SalesSuccess", T.IntegerType()))
    return T.StructType(fields)
