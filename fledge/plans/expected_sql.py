"""Expected results stated as SQL (DuckDB dialect): what the jobs return.

Each constant is one self-contained statement over the raw tables, registered
as views under their own names (``item_movement``, ``adjustment_details``,
``score_requests``, ``request_bounds``).  The tests run these statements and
compare them with the Spark jobs row for row.
"""

# Day-first shapes with '/' or '-', and the ISO shape, as RE2 patterns.
_DMY_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})((?: \d{1,2}:\d{2}(?::\d{2})?)?)$"
_DMY_DASH = r"^(\d{1,2})-(\d{1,2})-(\d{4})((?: \d{1,2}:\d{2}(?::\d{2})?)?)$"
_ISO = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{2}:\d{2})?$"


def _parse(col: str) -> str:
    t = f"trim({col})"
    hour_ok = f"coalesce(try_cast(regexp_extract({t}, ' (\\d{{1,2}}):', 1) AS INTEGER), 0) < 24"
    return (f"(CASE WHEN NOT ({hour_ok}) THEN NULL "
            f"WHEN regexp_matches({t}, '{_DMY_SLASH}') "
            f"THEN try_cast(regexp_replace({t}, '{_DMY_SLASH}', '\\3-\\2-\\1\\4') AS TIMESTAMP) "
            f"WHEN regexp_matches({t}, '{_DMY_DASH}') "
            f"THEN try_cast(regexp_replace({t}, '{_DMY_DASH}', '\\3-\\2-\\1\\4') AS TIMESTAMP) "
            f"WHEN regexp_matches({t}, '{_ISO}') THEN try_cast({t} AS TIMESTAMP) END)")


_USABLE_SALES = f"""
sales_parsed AS (
  SELECT *, {_parse('Timestamp')} AS ts FROM item_movement
),
usable_sales AS (
  SELECT ID, ItemNumber, ItemDescription, FamilyName, CategoryName, ClassName, ts AS "Timestamp",
         CAST(ts AS DATE) AS "Date", CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS WeekDate,
         QuantitySold, OnPromotion, OrgUnitNumber
  FROM sales_parsed WHERE ts IS NOT NULL
)"""

_COHORT_BODY = """
lifespan AS (
  SELECT ItemDescription, min("Date") AS ItemMinDate, max("Date") AS ItemMaxDate,
         CAST(min("Date") + INTERVAL 1 MONTH AS DATE) AS NewProductDate
  FROM usable_sales WHERE ItemDescription IS NOT NULL GROUP BY ItemDescription
),
hstart AS (SELECT min("Date") AS d FROM usable_sales WHERE ItemDescription IS NOT NULL),
new_items AS (
  SELECT l.* FROM lifespan l, hstart h WHERE l.ItemMinDate > h.d AND l.NewProductDate < l.ItemMaxDate
),
sales_life AS (
  SELECT s.ID, s.ItemDescription, s.FamilyName, s.CategoryName, s.ClassName, s."Date", s.WeekDate,
         s.QuantitySold, s.OnPromotion, l.ItemMinDate, l.ItemMaxDate, l.NewProductDate
  FROM usable_sales s JOIN lifespan l USING (ItemDescription)
),
cohort AS (
  SELECT s.* FROM sales_life s JOIN new_items n USING (ItemDescription)
  WHERE s.WeekDate > s.ItemMinDate AND s.WeekDate <> DATE '{excluded}'
),
weekly AS (
  SELECT ItemDescription, FamilyName, CategoryName, ClassName, WeekDate,
         CAST(coalesce(sum(QuantitySold), 0) AS BIGINT) AS QuantitySold,
         CAST(coalesce(sum(OnPromotion), 0) AS BIGINT) AS OnPromotion
  FROM cohort WHERE FamilyName IS NOT NULL AND CategoryName IS NOT NULL AND ClassName IS NOT NULL
  GROUP BY ALL
),
totals AS (
  SELECT FamilyName, CategoryName, ClassName, ItemDescription,
         CAST(sum(QuantitySold) AS BIGINT) AS TotalQuantitySold, count(*) AS WeeksCount,
         CAST(sum(QuantitySold) AS DOUBLE) / count(*) AS AverageSales
  FROM weekly GROUP BY ALL
)"""

_COHORT = _USABLE_SALES + "," + _COHORT_BODY.format(excluded="2020-04-27")


def _thresholds(name: str, source: str, fraction: str) -> str:
    """Interpolated percentile per category: v(i) + (r - i) * (v(i+1) - v(i))."""
    return f"""
{name}_ranked AS (
  SELECT CategoryName, AverageSales AS v,
         row_number() OVER (PARTITION BY CategoryName ORDER BY AverageSales) - 1 AS k,
         count(*) OVER (PARTITION BY CategoryName) AS n
  FROM {source}
),
{name}_pos AS (
  SELECT CategoryName, n, CAST({fraction} AS DOUBLE) * (n - 1) AS r,
         floor(CAST({fraction} AS DOUBLE) * (n - 1)) AS i,
         max(CASE WHEN k = floor(CAST({fraction} AS DOUBLE) * (n - 1)) THEN v END) AS vi,
         max(CASE WHEN k = floor(CAST({fraction} AS DOUBLE) * (n - 1)) + 1 THEN v END) AS vnext
  FROM {name}_ranked GROUP BY CategoryName, n
),
{name} AS (
  SELECT CategoryName, n AS n_items,
         CASE WHEN i >= n - 1 THEN vi ELSE vi + (r - i) * (vnext - vi) END AS threshold
  FROM {name}_pos
)"""


_LABELS_BODY = "," + _thresholds("thresholds", "totals", "0.9") + """,
labels AS (
  SELECT t.FamilyName, t.CategoryName, t.ClassName, t.ItemDescription, t.AverageSales, h.threshold,
         CAST(t.AverageSales >= h.threshold AS INTEGER) AS SalesSuccess
  FROM totals t JOIN thresholds h USING (CategoryName)
)"""
_LABELS = _COHORT + _LABELS_BODY

_USABLE_WASTE = f"""
waste_parsed AS (
  SELECT *, {_parse('TimeStamp')} AS ts FROM adjustment_details
),
usable_waste AS (
  SELECT AdjustmentID, ItemNumber, ItemDescription, OrgUnitNumber, AdjustmentReason, ts AS "Timestamp",
         CAST(ts AS DATE) AS "Date", CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS WeekDate,
         AdjustmentAmount
  FROM waste_parsed WHERE ts IS NOT NULL
)"""
_WASTE_BODY = """
nonzero AS (SELECT * FROM usable_waste WHERE AdjustmentAmount IS DISTINCT FROM 0),
weekly_waste AS (
  SELECT ItemDescription, WeekDate, CAST(coalesce(sum(AdjustmentAmount), 0) AS BIGINT) AS AdjustmentAmount
  FROM nonzero WHERE ItemDescription IS NOT NULL GROUP BY ALL
),
waste_cum AS (
  SELECT *, CAST(sum(AdjustmentAmount) OVER (PARTITION BY ItemDescription ORDER BY WeekDate
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS AdjustmentAmountCum
  FROM weekly_waste
)"""

_USABLE_WASTE = _USABLE_WASTE + "," + _WASTE_BODY
_FEATURES_BODY = """,
with_waste AS (
  SELECT w.ItemDescription, w.FamilyName, w.CategoryName, w.ClassName, w.WeekDate, w.QuantitySold,
         w.OnPromotion, c.AdjustmentAmount, c.AdjustmentAmountCum
  FROM weekly w LEFT JOIN waste_cum c USING (ItemDescription, WeekDate)
),
ordinals AS (
  SELECT *, row_number() OVER (PARTITION BY ItemDescription
                               ORDER BY FamilyName, CategoryName, ClassName, WeekDate) AS n
  FROM with_waste
),
wide AS (
  SELECT ItemDescription,
    max(CASE WHEN n = 1 THEN QuantitySold END) AS QuantitySold_Week1,
    max(CASE WHEN n = 2 THEN QuantitySold END) AS QuantitySold_Week2,
    max(CASE WHEN n = 3 THEN QuantitySold END) AS QuantitySold_Week3,
    max(CASE WHEN n = 4 THEN QuantitySold END) AS QuantitySold_Week4,
    max(CASE WHEN n = 1 THEN OnPromotion END) AS OnPromotion_Week1,
    max(CASE WHEN n = 2 THEN OnPromotion END) AS OnPromotion_Week2,
    max(CASE WHEN n = 3 THEN OnPromotion END) AS OnPromotion_Week3,
    max(CASE WHEN n = 4 THEN OnPromotion END) AS OnPromotion_Week4,
    max(CASE WHEN n = 1 THEN AdjustmentAmount END) AS AdjustmentAmount_Week1,
    max(CASE WHEN n = 2 THEN AdjustmentAmount END) AS AdjustmentAmount_Week2,
    max(CASE WHEN n = 3 THEN AdjustmentAmount END) AS AdjustmentAmount_Week3,
    max(CASE WHEN n = 4 THEN AdjustmentAmount END) AS AdjustmentAmount_Week4
  FROM ordinals WHERE n <= 4 GROUP BY ItemDescription
),
labelled AS (
  SELECT t.*, l.SalesSuccess FROM totals t JOIN labels l USING (ItemDescription)
)"""
_FEATURES = _LABELS + "," + _USABLE_WASTE + _FEATURES_BODY

_FILLED = """
  coalesce(QuantitySold_Week1, 0) AS QuantitySold_Week1, coalesce(QuantitySold_Week2, 0) AS QuantitySold_Week2,
  coalesce(QuantitySold_Week3, 0) AS QuantitySold_Week3, coalesce(QuantitySold_Week4, 0) AS QuantitySold_Week4,
  coalesce(OnPromotion_Week1, 0) AS OnPromotion_Week1, coalesce(OnPromotion_Week2, 0) AS OnPromotion_Week2,
  coalesce(OnPromotion_Week3, 0) AS OnPromotion_Week3, coalesce(OnPromotion_Week4, 0) AS OnPromotion_Week4,
  coalesce(AdjustmentAmount_Week1, 0) AS AdjustmentAmount_Week1,
  coalesce(AdjustmentAmount_Week2, 0) AS AdjustmentAmount_Week2,
  coalesce(AdjustmentAmount_Week3, 0) AS AdjustmentAmount_Week3,
  coalesce(AdjustmentAmount_Week4, 0) AS AdjustmentAmount_Week4"""

_LAUNCH_BODY = f""",
launch AS (
  SELECT w.ItemDescription, {_FILLED}, CAST(l.SalesSuccess AS INTEGER) AS SalesSuccess
  FROM wide w JOIN labelled l USING (ItemDescription)
),
per_item AS (
  SELECT w.ItemDescription, {_FILLED}, CAST(b.SalesSuccess AS INTEGER) AS SalesSuccess
  FROM wide w JOIN (SELECT ItemDescription, max(SalesSuccess) AS SalesSuccess FROM labels GROUP BY ALL) b
  USING (ItemDescription)
)"""
_LAUNCH = _FEATURES + _LAUNCH_BODY


def launch_sql(sources: str, excluded_week: str) -> str:
    """CTE list from typed line sources to ``labels``, ``launch`` and ``per_item``.

    ``sources`` defines ``usable_sales`` (ItemDescription, FamilyName,
    CategoryName, ClassName, "Date", WeekDate, QuantitySold, OnPromotion) and
    ``usable_waste`` (ItemDescription, WeekDate, AdjustmentAmount).
    """
    return (sources + "," + _COHORT_BODY.format(excluded=excluded_week) + _LABELS_BODY + "," + _WASTE_BODY
            + _FEATURES_BODY + _LAUNCH_BODY)

INGEST_SALES_SQL = "WITH " + _USABLE_SALES + " SELECT * FROM usable_sales"
INGEST_WASTE_SQL = "WITH " + _USABLE_WASTE + " SELECT * FROM usable_waste"
SALES_TIME_QUARANTINE_SQL = ("WITH " + _USABLE_SALES.split(",\nusable_sales")[0]
                             + " SELECT ID, \"Timestamp\" FROM sales_parsed WHERE ts IS NULL")
PARSE_SALE_TIMES_SQL = f"""
SELECT "Timestamp", {_parse('"Timestamp"')} AS parsed, CAST({_parse('"Timestamp"')} AS DATE) AS "Date",
       CAST(date_trunc('week', CAST({_parse('"Timestamp"')} AS DATE)) AS DATE) AS WeekDate
FROM (SELECT DISTINCT "Timestamp" FROM item_movement WHERE "Timestamp" IS NOT NULL)"""
ITEM_LIFESPAN_SQL = "WITH " + _COHORT + " SELECT * FROM lifespan"
HISTORY_START_SQL = ("WITH " + _USABLE_SALES + """ SELECT min("Date") AS history_start, max("Date") AS history_end
FROM usable_sales WHERE ItemDescription IS NOT NULL""")
SALES_WITH_LIFESPAN_SQL = "WITH " + _COHORT + " SELECT * FROM sales_life"
NEW_ITEMS_SQL = "WITH " + _COHORT + " SELECT * FROM new_items"
NEW_PRODUCT_COHORT_SQL = "WITH " + _COHORT + " SELECT * FROM cohort"
WEEKLY_SALES_SQL = "WITH " + _COHORT + " SELECT * FROM weekly"
CUMULATIVE_SALES_SQL = "WITH " + _COHORT + """
SELECT ItemDescription, FamilyName, CategoryName, ClassName, WeekDate, QuantitySold,
       CAST(sum(QuantitySold) OVER (PARTITION BY ItemDescription ORDER BY FamilyName, CategoryName, ClassName, WeekDate
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS CumulativeQuantitySold
FROM weekly"""
ITEM_TOTALS_SQL = "WITH " + _COHORT + " SELECT * FROM totals"
CATEGORY_COUNTS_SQL = "WITH " + _COHORT + " SELECT CategoryName, count(*) AS n_items FROM totals GROUP BY ALL"
CATEGORY_THRESHOLD_SQL = "WITH " + _LABELS + " SELECT CategoryName, threshold, n_items FROM thresholds"
SUCCESS_LABELS_SQL = "WITH " + _LABELS + " SELECT * FROM labels"
ITEM_TOTALS_LABELLED_SQL = "WITH " + _FEATURES + """
SELECT FamilyName, CategoryName, ClassName, ItemDescription, TotalQuantitySold, WeeksCount, AverageSales,
       SalesSuccess FROM labelled"""
CATEGORY_SUCCESS_SUMMARY_SQL = "WITH " + _LABELS + """
SELECT CategoryName, count(*) AS n_rows, CAST(sum(SalesSuccess) AS BIGINT) AS n_success,
       CAST(sum(SalesSuccess) AS DOUBLE) / count(*) AS success_share, max(threshold) AS threshold,
       max(AverageSales) AS max_average
FROM labels GROUP BY CategoryName"""
LABEL_SENSITIVITY_SQL = ("WITH " + _COHORT + ","
                         + ",".join(_thresholds(f"t{p}", "totals", f"{p / 100}") for p in (50, 75, 80, 90, 95))
                         + ", bars AS ("
                         + " UNION ALL ".join(f"SELECT CategoryName, {p} AS p, threshold FROM t{p}"
                                              for p in (50, 75, 80, 90, 95))
                         + """)
SELECT b.CategoryName, CAST(b.p AS INTEGER) AS p, b.threshold,
       CAST(sum(CASE WHEN t.AverageSales >= b.threshold THEN 1 ELSE 0 END) AS BIGINT) AS n_success
FROM bars b JOIN totals t USING (CategoryName) GROUP BY ALL""")
LAUNCH_CALENDAR_SQL = "WITH " + _COHORT + """,
pairs AS (
  SELECT DISTINCT s.ItemDescription, s.CategoryName, CAST(date_trunc('week', n.ItemMinDate) AS DATE) AS launch_week
  FROM usable_sales s JOIN new_items n USING (ItemDescription)
),
tagged AS (
  SELECT *, max(CASE WHEN CategoryName IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY ItemDescription) AS has_cat
  FROM pairs
)
SELECT launch_week, CategoryName, count(*) AS n_launches FROM tagged
WHERE CategoryName IS NOT NULL OR has_cat = 0 GROUP BY ALL"""
WEEKLY_SALES_ALL_ITEMS_SQL = "WITH " + _USABLE_SALES + """
SELECT ItemDescription, WeekDate, CAST(coalesce(sum(QuantitySold), 0) AS BIGINT) AS QuantitySold,
       CAST(coalesce(sum(OnPromotion), 0) AS BIGINT) AS OnPromotion, count(*) AS n_lines
FROM usable_sales WHERE ItemDescription IS NOT NULL GROUP BY ALL"""
ITEM_CODE_CONFLICTS_SQL = """
SELECT ItemDescription, count(DISTINCT ItemNumber) AS n_codes,
       list(DISTINCT ItemNumber ORDER BY ItemNumber) AS codes, count(*) AS n_lines
FROM item_movement WHERE ItemDescription IS NOT NULL AND ItemNumber IS NOT NULL
GROUP BY ItemDescription HAVING count(DISTINCT ItemNumber) >= 2"""
MULTI_HIERARCHY_ITEMS_SQL = "WITH " + _LABELS + """
SELECT ItemDescription, count(*) AS n_hierarchies, count(*) * count(*) AS n_feature_rows,
       min(SalesSuccess) <> max(SalesSuccess) AS label_conflict,
       list(DISTINCT CategoryName ORDER BY CategoryName) AS categories
FROM labels GROUP BY ItemDescription HAVING count(*) >= 2"""
_SALES_CHECKS = ("unusable_time", "ts IS NULL"), ("null_item", "ItemDescription IS NULL"), \
    ("null_family", "FamilyName IS NULL"), ("null_category", "CategoryName IS NULL"), \
    ("null_class", "ClassName IS NULL"), ("null_quantity", "QuantitySold IS NULL"), \
    ("negative_quantity", "QuantitySold < 0"), ("null_promotion", "OnPromotion IS NULL"), \
    ("null_item_number", "ItemNumber IS NULL")
SALES_QUALITY_REPORT_SQL = ("WITH " + _USABLE_SALES.split(",\nusable_sales")[0] + ", counts AS (SELECT "
                            + "count(*) AS lines, count(*) - count(DISTINCT ID) AS repeated_lines, "
                            + ", ".join(f"count(*) FILTER (WHERE {cond}) AS {name}" for name, cond in _SALES_CHECKS)
                            + " FROM sales_parsed) UNPIVOT counts ON COLUMNS(*) INTO NAME \"check\" VALUE n")
_WASTE_CHECKS = ("unusable_time", "ts IS NULL"), ("null_item", "ItemDescription IS NULL"), \
    ("zero_amount", "AdjustmentAmount = 0"), ("negative_amount", "AdjustmentAmount < 0"), \
    ("null_amount", "AdjustmentAmount IS NULL"), ("null_reason", "AdjustmentReason IS NULL"), \
    ("unsold_item", "ItemDescription IS NOT NULL AND ItemDescription NOT IN "
                    "(SELECT ItemDescription FROM item_movement WHERE ItemDescription IS NOT NULL)")
WASTE_QUALITY_REPORT_SQL = ("WITH " + _USABLE_WASTE.split(",\nusable_waste")[0] + ", counts AS (SELECT "
                            + "count(*) AS lines, count(*) - count(DISTINCT AdjustmentID) AS repeated_lines, "
                            + ", ".join(f"count(*) FILTER (WHERE {cond}) AS {name}" for name, cond in _WASTE_CHECKS)
                            + " FROM waste_parsed) UNPIVOT counts ON COLUMNS(*) INTO NAME \"check\" VALUE n")
NONZERO_ADJUSTMENTS_SQL = "WITH " + _USABLE_WASTE + " SELECT * FROM nonzero"
WEEKLY_WASTE_SQL = "WITH " + _USABLE_WASTE + " SELECT * FROM weekly_waste"
CUMULATIVE_WASTE_SQL = "WITH " + _USABLE_WASTE + " SELECT * FROM waste_cum"
WEEKLY_SALES_WITH_WASTE_SQL = "WITH " + _FEATURES + " SELECT * FROM with_waste"
LOST_WASTE_SQL = "WITH " + _FEATURES + """
SELECT w.ItemDescription, w.WeekDate, w.AdjustmentAmount, w.WeekDate <= n.ItemMinDate AS before_launch
FROM weekly_waste w JOIN new_items n USING (ItemDescription)
WHERE NOT EXISTS (SELECT 1 FROM weekly s WHERE s.ItemDescription = w.ItemDescription AND s.WeekDate = w.WeekDate)"""
SALE_WEEK_ORDINAL_SQL = "WITH " + _FEATURES + """
SELECT ItemDescription, FamilyName, CategoryName, ClassName, WeekDate, QuantitySold, OnPromotion, AdjustmentAmount,
       'Week' || CAST(n AS VARCHAR) AS SaleWeek FROM ordinals"""
FIRST_SELLING_WEEKS_SQL = "WITH " + _FEATURES + """
SELECT ItemDescription, 'Week' || CAST(n AS VARCHAR) AS SaleWeek, QuantitySold, OnPromotion, AdjustmentAmount
FROM ordinals WHERE n <= 4"""
WEEKLY_FEATURES_WIDE_SQL = "WITH " + _FEATURES + " SELECT * FROM wide"
LAUNCH_FEATURES_SQL = "WITH " + _LAUNCH + " SELECT * FROM launch"
LAUNCH_FEATURES_PER_ITEM_SQL = "WITH " + _LAUNCH + " SELECT * FROM per_item"
MODEL_FRAME_SQL = "WITH " + _LAUNCH + """
SELECT ItemDescription,
  CAST(QuantitySold_Week1 AS DOUBLE) AS QuantitySold_Week1, CAST(QuantitySold_Week2 AS DOUBLE) AS QuantitySold_Week2,
  CAST(QuantitySold_Week3 AS DOUBLE) AS QuantitySold_Week3, CAST(QuantitySold_Week4 AS DOUBLE) AS QuantitySold_Week4,
  CAST(AdjustmentAmount_Week1 AS DOUBLE) AS AdjustmentAmount_Week1,
  CAST(AdjustmentAmount_Week2 AS DOUBLE) AS AdjustmentAmount_Week2,
  CAST(AdjustmentAmount_Week3 AS DOUBLE) AS AdjustmentAmount_Week3,
  CAST(AdjustmentAmount_Week4 AS DOUBLE) AS AdjustmentAmount_Week4,
  CAST(SalesSuccess AS INTEGER) AS label
FROM per_item"""
_PROFILED = ", ".join(
    [f"{m}_Week{k}" for m in ("QuantitySold", "OnPromotion", "AdjustmentAmount") for k in range(1, 5)]
    + ["SalesSuccess"])
PROFILE_FEATURES_SQL = "WITH " + _LAUNCH + f""",
long AS (
  SELECT column_name, CAST(value AS DOUBLE) AS value
  FROM (UNPIVOT (SELECT {_PROFILED.replace('SalesSuccess', 'CAST(SalesSuccess AS BIGINT) AS SalesSuccess')}
                 FROM launch) ON {_PROFILED} INTO NAME column_name VALUE value)
)
SELECT column_name, count(*) AS "count", avg(value) AS mean, stddev_samp(value) AS std, min(value) AS "min",
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS "max"
FROM long GROUP BY column_name"""
_INPUTS = ", ".join(f"{m}_Week{k}" for m in ("QuantitySold", "AdjustmentAmount") for k in range(1, 5))
LEARN_BOUNDS_SQL = "WITH " + _LAUNCH + f"""
SELECT column_name, CAST(min(value) AS DOUBLE) AS "min", CAST(max(value) AS DOUBLE) AS "max"
FROM (UNPIVOT (SELECT {_INPUTS} FROM launch) ON {_INPUTS} INTO NAME column_name VALUE value)
GROUP BY column_name"""
BOUNDS_COVERAGE_SQL = "WITH " + _LAUNCH + f"""
SELECT b.column_name, count(*) AS n_rows,
       CAST(sum(CASE WHEN v.value < b."min" THEN 1 ELSE 0 END) AS BIGINT) AS n_below,
       CAST(sum(CASE WHEN v.value > b."max" THEN 1 ELSE 0 END) AS BIGINT) AS n_above,
       CAST(count(*) - sum(CASE WHEN v.value < b."min" THEN 1 ELSE 0 END)
            - sum(CASE WHEN v.value > b."max" THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share_within
FROM (UNPIVOT (SELECT {_INPUTS} FROM launch) ON {_INPUTS} INTO NAME column_name VALUE value) v
JOIN request_bounds b USING (column_name) GROUP BY b.column_name"""
REPEATED_REQUESTS_SQL = """
WITH copies AS (
  SELECT request_id, sent_at, received_at, channel, payload, client_ref, count(*) AS c
  FROM score_requests GROUP BY ALL
)
SELECT request_id, CAST(sum(c) AS BIGINT) AS n_rows, count(DISTINCT payload) AS n_payloads,
       timezone('UTC', min(received_at)) AS first_received, timezone('UTC', max(received_at)) AS last_received,
       max(c) >= 2 AS exact_copies
FROM copies GROUP BY request_id HAVING sum(c) >= 2"""
CATEGORY_LAUNCH_OUTCOMES_SQL = "WITH " + _LABELS + """,
per_item AS (SELECT ItemDescription, CategoryName, max(SalesSuccess) AS top_seller FROM labels GROUP BY ALL)
SELECT p.CategoryName, CAST(date_trunc('month', n.ItemMinDate) AS DATE) AS launch_month, count(*) AS n_items,
       CAST(sum(p.top_seller) AS BIGINT) AS n_top_sellers, CAST(sum(p.top_seller) AS DOUBLE) / count(*) AS success_share
FROM per_item p JOIN new_items n USING (ItemDescription) GROUP BY ALL"""

# Exact stratified split: per class, rows ranked by md5('0:' || item); the lowest
# ranks up to the class quota are test.  Quotas share ceil(0.25 n) by largest remainder.
_SPLIT = _LAUNCH + """,
class_sizes AS (SELECT SalesSuccess, count(*) AS n_c FROM per_item GROUP BY SalesSuccess),
total AS (SELECT sum(n_c) AS n, CAST(ceil(0.25 * sum(n_c)) AS BIGINT) AS t FROM class_sizes),
shares AS (
  SELECT c.SalesSuccess, (t.t * c.n_c) / t.n AS exact_share, floor((t.t * c.n_c) / t.n) AS base, t.t
  FROM class_sizes c, total t
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY exact_share - base DESC, SalesSuccess) AS remainder_rank,
         t - sum(base) OVER () AS leftover
  FROM shares
),
quotas AS (SELECT SalesSuccess, CAST(base AS BIGINT) + CASE WHEN remainder_rank <= leftover THEN 1 ELSE 0 END AS quota
           FROM ordered),
ranked AS (
  SELECT p.ItemDescription, p.SalesSuccess, q.quota,
         row_number() OVER (PARTITION BY p.SalesSuccess ORDER BY md5('0:' || p.ItemDescription), p.ItemDescription) - 1
           AS class_rank
  FROM per_item p JOIN quotas q USING (SalesSuccess)
),
split AS (
  SELECT ItemDescription, SalesSuccess, CASE WHEN class_rank < quota THEN 'test' ELSE 'train' END AS split,
         class_rank - quota AS train_rank
  FROM ranked
)"""
STRATIFIED_SPLIT_SQL = "WITH " + _SPLIT + " SELECT ItemDescription, SalesSuccess, split FROM split"
STRATIFIED_FOLDS_SQL = "WITH " + _SPLIT + """
SELECT ItemDescription, SalesSuccess, CAST(train_rank % 5 AS INTEGER) AS fold FROM split WHERE split = 'train'"""
CLASS_WEIGHTS_SQL = "WITH " + _SPLIT + """
SELECT ItemDescription, SalesSuccess, CASE WHEN SalesSuccess = 1 THEN 8.3 ELSE 1.0 END AS weight
FROM split WHERE split = 'train'"""

WEEKLY_WASTE_BY_REASON_SQL = "WITH " + _USABLE_WASTE + """
SELECT ItemDescription, WeekDate, AdjustmentReason, CAST(coalesce(sum(AdjustmentAmount), 0) AS BIGINT) AS AdjustmentAmount
FROM nonzero WHERE ItemDescription IS NOT NULL GROUP BY ItemDescription, WeekDate, AdjustmentReason"""

RENAMED_ITEMS_SQL = "WITH " + _COHORT + """
SELECT s.ItemDescription, s.ItemNumber, l.ItemMinDate, list_sort(list(DISTINCT o.ItemDescription)) AS earlier_names,
       min(o."Date") AS first_sold,
       s.ItemDescription IN (SELECT ItemDescription FROM new_items) AS in_new_items
FROM (SELECT DISTINCT ItemDescription, ItemNumber FROM usable_sales) s
JOIN lifespan l ON l.ItemDescription = s.ItemDescription
JOIN usable_sales o ON o.ItemNumber = s.ItemNumber AND o.ItemDescription <> s.ItemDescription AND o."Date" < l.ItemMinDate
GROUP BY s.ItemDescription, s.ItemNumber, l.ItemMinDate"""

STORE_ROLLOUT_SQL = "WITH " + _COHORT + """,
lines AS (SELECT s.*, n.ItemMinDate FROM usable_sales s JOIN new_items n USING (ItemDescription)),
weeks AS (
  SELECT ItemDescription, ItemMinDate, WeekDate, count(DISTINCT OrgUnitNumber) AS n_stores,
         CAST(coalesce(sum(QuantitySold), 0) AS BIGINT) AS QuantitySold
  FROM lines GROUP BY ALL
)
SELECT w.ItemDescription, w.WeekDate,
       CAST(date_diff('day', CAST(date_trunc('week', w.ItemMinDate) AS DATE), w.WeekDate) // 7 AS INTEGER) AS weeks_since_launch,
       w.n_stores, (SELECT count(DISTINCT l.OrgUnitNumber) FROM lines l
                    WHERE l.ItemDescription = w.ItemDescription AND l.WeekDate <= w.WeekDate) AS n_stores_so_far,
       w.QuantitySold, w.QuantitySold / w.n_stores AS units_per_store
FROM weeks w"""

PROMOTION_VS_MARKDOWN_SQL = "WITH " + _USABLE_SALES + f""",
cuts AS (
  SELECT DISTINCT ItemDescription, CAST(date_trunc('week', {_parse('TimeStamp')}) AS DATE) AS WeekDate
  FROM markdowns WHERE MarkdownPrice < RegularPrice
),
weeks AS (
  SELECT ItemDescription, WeekDate, coalesce(sum(QuantitySold), 0) AS QuantitySold, coalesce(sum(OnPromotion), 0) > 0 AS promoted,
         (ItemDescription, WeekDate) IN (SELECT (ItemDescription, WeekDate) FROM cuts
                                         WHERE ItemDescription IS NOT NULL AND WeekDate IS NOT NULL) AS marked_down
  FROM usable_sales WHERE ItemDescription IS NOT NULL AND WeekDate <> DATE '2020-04-27' GROUP BY ItemDescription, WeekDate
),
kinds AS (
  SELECT ItemDescription, promoted, marked_down, count(*) AS WeeksCount, sum(QuantitySold) / count(*) AS AverageSales
  FROM weeks GROUP BY ALL
)
SELECT k.*, CASE WHEN b.AverageSales > 0 THEN k.AverageSales / b.AverageSales END AS lift
FROM kinds k LEFT JOIN kinds b ON b.ItemDescription = k.ItemDescription AND NOT b.promoted AND NOT b.marked_down"""

SALES_BY_WEEK_SQL = "WITH " + _USABLE_SALES + """
SELECT WeekDate, count(*) AS n_lines, min("Date") AS first_date, max("Date") AS last_date FROM usable_sales GROUP BY WeekDate"""

LAUNCH_MONTHS_SQL = "WITH " + _LAUNCH + """,
launched AS (
  SELECT CAST(date_trunc('month', l.ItemMinDate) AS DATE) AS launch_month, p.SalesSuccess
  FROM per_item p JOIN lifespan l USING (ItemDescription)
),
months AS (SELECT launch_month, count(*) AS n_test, CAST(sum(SalesSuccess) AS BIGINT) AS n_success FROM launched GROUP BY ALL)
SELECT m.launch_month, count(*) AS n_train, m.n_test, m.n_success
FROM months m JOIN launched e ON e.launch_month < m.launch_month
GROUP BY ALL HAVING min(e.SalesSuccess) = 0 AND max(e.SalesSuccess) = 1"""
