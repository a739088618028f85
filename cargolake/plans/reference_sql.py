"""Reference SQL (DuckDB dialect) for the jobs whose results can be stated exactly.

Each constant computes, over the raw feed tables registered as views under
their own names, what the job of the same name returns. They restate the
cleaning, deduplication and star-join rules independently of the Spark code
and serve as its test oracle. DuckDB lacks ``initcap`` and reads dates with
``strptime``, so the name rule and each date layout are spelled out.
"""

from __future__ import annotations

# -- shared fragments -------------------------------------------------------------

_NAME = "array_to_string(list_transform(string_split(lower(trim({c}, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


def _name(c: str) -> str:
    return _NAME.format(c=c)


def _code(c: str) -> str:
    return f"upper(trim({c}, ' '))"


_AMOUNT = """(CASE
    WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(trim({c}, ' ') AS DOUBLE)
    WHEN regexp_full_match(lower(trim({c}, ' ')), '[+-]?nan') THEN 'nan'::DOUBLE
    WHEN regexp_full_match(lower(trim({c}, ' ')), '[+]?infinity') THEN 'inf'::DOUBLE
    WHEN regexp_full_match(lower(trim({c}, ' ')), '-infinity') THEN '-inf'::DOUBLE
END)"""


def _amount(c: str) -> str:
    return _AMOUNT.format(c=c)


def _positive(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) AND {x} > 0 THEN {x} ELSE 0.0 END)"


# Layout, the shape it must match whole, and the strptime format reading it.
_LAYOUTS = [
    ("yyyy-MM-dd", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ("dd/MM/yyyy", "[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
    ("d-MMM-yyyy", "[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y"),
    ("MM-dd-yyyy", "[0-9]{2}-[0-9]{2}-[0-9]{4}", "%m-%d-%Y"),
    ("dd-MM-yyyy", "[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
    ("yyyy/MM/dd", "[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    ("yyyyMMdd", "[0-9]{8}", "%Y%m%d"),
]


def _date_candidates(c: str) -> list[str]:
    t = f"trim({c}, ' ')"
    return [
        f"(CASE WHEN regexp_full_match({t}, '{shape}') THEN try_strptime({t}, '{fmt}') END)"
        for _, shape, fmt in _LAYOUTS
    ]


def _date(c: str) -> str:
    return "coalesce(" + ", ".join(_date_candidates(c)) + ")"


def _layout(c: str) -> str:
    parts = [
        f"CASE WHEN {cand} IS NOT NULL THEN '{layout}' END"
        for (layout, _, _), cand in zip(_LAYOUTS, _date_candidates(c))
    ]
    return "coalesce(" + ", ".join(parts) + ")"


def _money(x: str) -> str:
    return f"round(sum(({x})::DECIMAL(38,6)), 2)::DOUBLE"


def _money_avg(x: str) -> str:
    m = f"(sum(({x})::DECIMAL(38,6)) * 1000000)::HUGEINT"
    return f"((({m}) + 5000 * count(*)) // (10000 * count(*)))::DOUBLE / 100"


_CLEAN = f"""clean AS (
    SELECT
        {_code('shipment_id')} AS shipment_id,
        coalesce({_code('customer_id')}, 'UNKNOWN') AS customer_id,
        coalesce({_code('product_id')}, 'UNKNOWN') AS product_id,
        coalesce({_code('carrier_id')}, 'UNKNOWN') AS carrier_id,
        trim(origin_port, ' ') AS origin_port,
        trim(destination_port, ' ') AS destination_port,
        CASE WHEN {_code('shipment_mode')} IN ('SEA', 'AIR') THEN {_code('shipment_mode')} ELSE 'UNKNOWN' END AS shipment_mode,
        CASE WHEN {_code('shipment_status')} IN ('DELIVERED', 'IN_TRANSIT') THEN {_code('shipment_status')} ELSE 'UNKNOWN' END AS shipment_status,
        {_date('shipment_date')} AS shipment_date,
        {_positive(_amount('freight_cost_usd'))} AS freight_cost_usd,
        ingestion_time, source_file, file_modified, line_no
    FROM shipment_rows
)"""

_ARRIVAL_DESC = "ingestion_time DESC, file_modified DESC, source_file DESC, line_no DESC"

_FACT = f"""{_CLEAN},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY {_ARRIVAL_DESC}) AS rn FROM clean
),
fact AS (
    SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
)"""


def _latest(source: str, key: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {_ARRIVAL_DESC}) AS rn FROM {source}
    ) WHERE rn = 1"""


_CLEAN_CUSTOMERS = f"""(SELECT
        {_code('customer_id')} AS customer_id,
        coalesce({_name('customer_name')}, 'UNKNOWN') AS customer_name,
        coalesce({_code('country')}, 'UNKNOWN') AS country,
        coalesce({_name('city')}, 'UNKNOWN') AS city,
        tier, ingestion_time, source_file, file_modified, line_no
    FROM customer_rows)"""
_CLEAN_PRODUCTS = f"""(SELECT
        {_code('product_id')} AS product_id,
        {_name('product_name')} AS product_name,
        coalesce({_code('category')}, 'UNKNOWN') AS category,
        {_positive(_amount('weight_kg'))} AS weight_kg,
        ingestion_time, source_file, file_modified, line_no
    FROM product_rows)"""
_CLEAN_CARRIERS = f"""(SELECT
        {_code('carrier_id')} AS carrier_id,
        coalesce({_name('carrier_name')}, 'UNKNOWN') AS carrier_name,
        coalesce({_code('carrier_type')}, 'UNKNOWN') AS carrier_type,
        coalesce({_code('country')}, 'UNKNOWN') AS country,
        ingestion_time, source_file, file_modified, line_no
    FROM carrier_rows)"""

_DIMS = f"""dim_customer AS ({_latest(_CLEAN_CUSTOMERS, 'customer_id')}),
dim_product AS ({_latest(_CLEAN_PRODUCTS, 'product_id')}),
dim_carrier AS ({_latest(_CLEAN_CARRIERS, 'carrier_id')})"""

_BASE = f"""{_FACT},
{_DIMS},
base AS (
    SELECT
        f.shipment_id, f.customer_id, f.product_id, f.carrier_id, f.origin_port, f.destination_port,
        f.shipment_mode, f.shipment_status, f.shipment_date, f.freight_cost_usd,
        coalesce(trim(c.customer_name, ' '), 'Unknown') AS customer_name,
        coalesce(c.country, 'Unknown') AS customer_country,
        coalesce(trim(c.city, ' '), 'Unknown') AS city,
        coalesce(trim(p.product_name, ' '), 'Unknown') AS product_name,
        coalesce(trim(p.category, ' '), 'Unknown') AS category,
        p.weight_kg::DOUBLE AS weight_kg,
        coalesce(trim(r.carrier_name, ' '), 'Unknown') AS carrier_name,
        coalesce(trim(r.carrier_type, ' '), 'Unknown') AS carrier_type,
        coalesce(trim(r.country, ' '), 'Unknown') AS carrier_country
    FROM fact f
    LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
    LEFT JOIN dim_product p ON f.product_id = p.product_id
    LEFT JOIN dim_carrier r ON f.carrier_id = r.carrier_id
)"""

_DELIVERED = "sum(CASE WHEN shipment_status = 'DELIVERED' THEN 1 ELSE 0 END)::BIGINT"
_IN_TRANSIT = "sum(CASE WHEN shipment_status = 'IN_TRANSIT' THEN 1 ELSE 0 END)::BIGINT"
_RATE = (
    "CASE WHEN count(*) FILTER (WHERE shipment_status = 'DELIVERED') > 0 THEN "
    "((count(*) FILTER (WHERE shipment_status = 'DELIVERED') * 20000 + count(*)) // (2 * count(*)))::DOUBLE / 100 END"
)
_REVENUE = "sum(freight_cost_usd::DECIMAL(38,6))::DOUBLE"

# -- queries ---------------------------------------------------------------------

CLEAN_SHIPMENT_ROWS_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

PARSE_SHIPMENT_DATES_SQL = f"""
SELECT shipment_date AS raw_text, {_date('shipment_date')} AS parsed_date,
       {_layout('shipment_date')} AS layout, count(*) AS rows
FROM shipment_rows GROUP BY shipment_date"""

PARSE_FREIGHT_COSTS_SQL = f"""
SELECT freight_cost_usd AS raw_text, {_amount('freight_cost_usd')} AS amount,
       {_positive(_amount('freight_cost_usd'))} AS cleaned_cost, count(*) AS rows
FROM shipment_rows GROUP BY freight_cost_usd"""

LOAD_FACT_SHIPMENTS_SQL = f"WITH {_FACT} SELECT * FROM fact"

DUPLICATE_COUNT_SQL = f"""WITH {_CLEAN},
per_id AS (SELECT shipment_id, count(*) AS n FROM clean GROUP BY shipment_id)
SELECT sum(n)::BIGINT AS raw_rows, count(*) AS fact_rows, (sum(n) - count(*))::BIGINT AS audit_rows,
       count(*) FILTER (WHERE n > 1) AS ids_with_duplicates
FROM per_id"""

LOAD_DIM_CUSTOMER_SQL = f"WITH {_DIMS} SELECT * FROM dim_customer"
LOAD_DIM_PRODUCT_SQL = f"WITH {_DIMS} SELECT * FROM dim_product"
LOAD_DIM_CARRIER_SQL = f"WITH {_DIMS} SELECT * FROM dim_carrier"

BUILD_SHIPMENT_BASE_SQL = f"WITH {_BASE} SELECT * FROM base"

GOLD_DAILY_SHIPMENTS_SQL = f"""WITH {_BASE}
SELECT shipment_date, count(*) AS total_shipments, {_money('freight_cost_usd')} AS total_cost,
       {_money_avg('freight_cost_usd')} AS avg_cost, {_DELIVERED} AS delivered_cnt, {_IN_TRANSIT} AS in_transit_cnt
FROM base GROUP BY shipment_date"""

GOLD_CUSTOMER_SUMMARY_SQL = f"""WITH {_BASE}
SELECT customer_id, customer_name, customer_country, city, count(*) AS total_shipments,
       {_money('freight_cost_usd')} AS total_cost
FROM base GROUP BY ALL"""

GOLD_PRODUCT_SUMMARY_SQL = f"""WITH {_BASE}
SELECT product_id, product_name, category, count(*) AS total_shipments,
       {_money('freight_cost_usd')} AS total_cost
FROM base GROUP BY ALL"""

GOLD_CARRIER_SUMMARY_SQL = f"""WITH {_BASE}
SELECT carrier_id, carrier_name, carrier_country, carrier_type, count(*) AS total_shipments,
       {_money('freight_cost_usd')} AS total_cost
FROM base GROUP BY ALL"""

KPI_OVERVIEW_SQL = f"""WITH {_BASE}
SELECT count(*) AS total_shipments, {_REVENUE} AS revenue,
       count(DISTINCT customer_id) AS customers, {_RATE} AS deliverycompletionrate
FROM base"""

REVENUE_BY_COUNTRY_SQL = f"WITH {_BASE} SELECT customer_country, {_REVENUE} AS revenue FROM base GROUP BY 1"
SHIPMENTS_BY_CATEGORY_SQL = f"WITH {_BASE} SELECT category, count(*) AS shipments FROM base GROUP BY 1"
REVENUE_BY_CATEGORY_SQL = f"WITH {_BASE} SELECT category, {_REVENUE} AS revenue FROM base GROUP BY 1"

ROUTE_SUMMARY_SQL = f"""WITH {_BASE}
SELECT origin_port, destination_port, count(*) AS shipments, {_money('freight_cost_usd')} AS total_cost,
       {_money_avg('freight_cost_usd')} AS avg_cost, {_DELIVERED} / count(*) AS delivered_share
FROM base GROUP BY 1, 2"""

MODE_STATUS_MATRIX_SQL = f"""WITH {_FACT}
SELECT shipment_mode, {_DELIVERED} AS delivered, {_IN_TRANSIT} AS in_transit,
       sum(CASE WHEN shipment_status = 'UNKNOWN' THEN 1 ELSE 0 END)::BIGINT AS unknown, count(*) AS total
FROM fact GROUP BY 1"""

KPI_BY_MONTH_SQL = f"""WITH {_BASE}
SELECT date_trunc('month', shipment_date)::DATE AS month, count(*) AS total_shipments, {_REVENUE} AS revenue,
       count(DISTINCT customer_id) AS customers, {_RATE} AS deliverycompletionrate
FROM base GROUP BY 1"""

CUSTOMER_ACTIVITY_SPAN_SQL = f"""WITH {_BASE}
SELECT customer_id, min(shipment_date) AS first_date, max(shipment_date) AS last_date,
       count(DISTINCT shipment_date) AS active_days, count(*) AS shipments,
       date_diff('day', min(shipment_date), max(shipment_date))::INTEGER AS span_days
FROM base WHERE shipment_date IS NOT NULL GROUP BY 1"""

COUNTRY_REVENUE_SHARE_SQL = f"""WITH {_BASE},
c AS (SELECT customer_country, sum(freight_cost_usd::DECIMAL(38,6)) AS r, count(*) AS shipments FROM base GROUP BY 1)
SELECT customer_country, round(r, 2)::DOUBLE AS revenue,
       CASE WHEN sum(r) OVER () <> 0 THEN round(r * 100 / sum(r) OVER (), 2)::DOUBLE END AS share_pct, shipments
FROM c"""

FREIGHT_COST_HISTOGRAM_SQL = f"""WITH {_FACT}
SELECT CASE WHEN freight_cost_usd = 0 THEN 0.0 ELSE pow(10, floor(log10(freight_cost_usd))) END AS bucket_low,
       count(*) AS shipments, {_money('freight_cost_usd')} AS total_cost
FROM fact GROUP BY 1"""

STATUS_TRANSITIONS_SQL = f"""WITH {_CLEAN},
seq AS (
    SELECT shipment_status AS to_status,
           lag(shipment_status) OVER (PARTITION BY shipment_id
               ORDER BY ingestion_time, file_modified, source_file, line_no) AS from_status
    FROM clean WHERE shipment_id IS NOT NULL
)
SELECT from_status, to_status, count(*) AS transitions FROM seq WHERE from_status IS NOT NULL GROUP BY 1, 2"""

RANK_SHIPMENT_VERSIONS_SQL = f"""WITH {_CLEAN}
SELECT shipment_id, ingestion_time, source_file, file_modified, line_no,
       row_number() OVER (PARTITION BY shipment_id ORDER BY {_ARRIVAL_DESC})::INTEGER AS version_rank,
       count(*) OVER (PARTITION BY shipment_id) AS versions
FROM clean"""

SHIPMENT_VERSION_HISTORY_SQL = f"""WITH {_CLEAN}
SELECT shipment_id, count(*) AS versions,
       arg_min(ingestion_time, (ingestion_time, file_modified, source_file, line_no)) AS first_arrival,
       arg_max(ingestion_time, (ingestion_time, file_modified, source_file, line_no)) AS last_arrival,
       arg_min(shipment_status, (ingestion_time, file_modified, source_file, line_no)) AS first_status,
       arg_max(shipment_status, (ingestion_time, file_modified, source_file, line_no)) AS last_status,
       count(DISTINCT shipment_status) > 1 AS status_changed,
       count(DISTINCT freight_cost_usd) > 1 AS cost_changed
FROM clean GROUP BY shipment_id"""

MISSING_SHIPMENT_DAYS_SQL = f"""WITH {_FACT},
d AS (SELECT DISTINCT shipment_date::DATE AS day FROM fact WHERE shipment_date IS NOT NULL)
SELECT g::DATE AS missing_date
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS g FROM d)
WHERE g::DATE NOT IN (SELECT day FROM d)"""


_MONEY_SUM = "round(sum(freight_cost_usd::DECIMAL(38,6)), 2)::DOUBLE"
_EXACT = "sum(freight_cost_usd::DECIMAL(38,6))"
_ARRIVAL_ASC = "ingestion_time, file_modified, source_file, line_no"


def _usable(x: str) -> str:
    return f"coalesce(isfinite({x}) AND {x} > 0, false)"


AMBIGUOUS_SHIPMENT_DATES_SQL = """
WITH t AS (
    SELECT trim(shipment_date, ' ') AS raw_text FROM shipment_rows
    WHERE regexp_full_match(trim(shipment_date, ' '), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
)
SELECT raw_text, strptime(raw_text, '%m-%d-%Y') AS parsed_as, strptime(raw_text, '%d-%m-%Y') AS alternative,
       count(*) AS rows
FROM t
WHERE substr(raw_text, 1, 2)::INT BETWEEN 1 AND 12 AND substr(raw_text, 4, 2)::INT BETWEEN 1 AND 12
  AND substr(raw_text, 1, 2)::INT <> substr(raw_text, 4, 2)::INT
GROUP BY raw_text"""


def _profile_column(table: str, column: str, invalid: str | None, cleaned: str | None) -> str:
    v = f"{column}"
    bad = "0" if invalid is None else (
        f"sum(CASE WHEN {v} IS NOT NULL AND trim({v}, ' ') <> '' AND ({invalid}) THEN 1 ELSE 0 END)"
    )
    distinct = f"count(DISTINCT {v})" if cleaned is None else f"count(DISTINCT CASE WHEN {v} IS NOT NULL THEN {cleaned} END)"
    return f"""SELECT '{column}' AS column_name, count(*) AS total_rows,
        count(*) FILTER (WHERE {v} IS NULL) AS null_count,
        count(*) FILTER (WHERE {v} IS NOT NULL AND trim({v}, ' ') = '') AS blank_count,
        ({bad})::BIGINT AS invalid_count, {distinct} AS {'distinct_values' if cleaned is None else 'distinct_cleaned'},
        '{table}' AS table_name
    FROM {table}"""


_SHIPMENT_INVALID = {
    "shipment_mode": f"{_code('shipment_mode')} NOT IN ('SEA', 'AIR')",
    "shipment_status": f"{_code('shipment_status')} NOT IN ('DELIVERED', 'IN_TRANSIT')",
    "shipment_date": f"{_date('shipment_date')} IS NULL",
    "freight_cost_usd": f"NOT {_usable(_amount('freight_cost_usd'))}",
}
_SHIPMENT_COLUMNS = [
    "shipment_id", "customer_id", "product_id", "carrier_id", "origin_port", "destination_port",
    "shipment_mode", "shipment_status", "shipment_date", "freight_cost_usd",
]

SHIPMENT_QUALITY_REPORT_SQL = "SELECT * EXCLUDE (table_name) FROM (" + " UNION ALL ".join(
    _profile_column("shipment_rows", c, _SHIPMENT_INVALID.get(c), None) for c in _SHIPMENT_COLUMNS
) + ")"

_DIMENSION_CLEANING = {
    "customer_rows": {
        "customer_id": _code("customer_id"), "customer_name": _name("customer_name"),
        "country": _code("country"), "city": _name("city"), "tier": "tier",
    },
    "product_rows": {
        "product_id": _code("product_id"), "product_name": _name("product_name"),
        "category": _code("category"), "weight_kg": _positive(_amount("weight_kg")),
    },
    "carrier_rows": {
        "carrier_id": _code("carrier_id"), "carrier_name": _name("carrier_name"),
        "carrier_type": _code("carrier_type"), "country": _code("country"),
    },
}

DIMENSION_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _profile_column(
        table, column, f"NOT {_usable(_amount('weight_kg'))}" if column == "weight_kg" else None, cleaned
    )
    for table, columns in _DIMENSION_CLEANING.items()
    for column, cleaned in columns.items()
)

QUARANTINE_INVALID_SHIPMENTS_SQL = f"""
WITH r AS (
    SELECT source_file, line_no, ingestion_time, shipment_id,
        list_filter([
            CASE WHEN shipment_id IS NULL OR trim(shipment_id, ' ') = '' THEN 'missing_id' END,
            CASE WHEN {_date('shipment_date')} IS NULL THEN 'bad_date' END,
            CASE WHEN NOT {_usable(_amount('freight_cost_usd'))} THEN 'bad_cost' END,
            CASE WHEN _rescued_data IS NOT NULL THEN 'malformed_line' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM shipment_rows
)
SELECT source_file, line_no, arg_max(shipment_id, ingestion_time) AS shipment_id,
       arg_max(reasons, ingestion_time) AS reasons
FROM r WHERE len(reasons) > 0 GROUP BY source_file, line_no"""

CUSTOMER_VERSION_CONFLICTS_SQL = f"""
SELECT {_code('customer_id')} AS customer_id, count(*) AS versions, count(DISTINCT customer_id) AS id_spellings,
       count(DISTINCT {_name('customer_name')}) AS names, count(DISTINCT {_code('country')}) AS countries,
       count(DISTINCT {_name('city')}) AS cities
FROM customer_rows WHERE customer_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT {_name('customer_name')}) > 1
    OR count(DISTINCT {_code('country')}) > 1 OR count(DISTINCT {_name('city')}) > 1"""

LATE_ARRIVING_SHIPMENTS_SQL = f"""WITH {_CLEAN},
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY {_ARRIVAL_ASC}) AS rn
        FROM clean WHERE shipment_id IS NOT NULL
    ) WHERE rn = 1
),
g AS (SELECT ingestion_time::DATE AS load_date, date_diff('day', shipment_date::DATE, ingestion_time::DATE) AS gap FROM firsts)
SELECT load_date, count(*) AS first_arrivals, count(*) FILTER (WHERE gap > 30) AS late_arrivals,
       max(gap)::INTEGER AS max_days_late
FROM g GROUP BY 1"""

SHIPMENT_DUPLICATES_AUDIT_SQL = f"WITH {_FACT} SELECT * EXCLUDE (rn) FROM ranked WHERE rn > 1"

RECONCILE_BRONZE_FACT_AUDIT_SQL = f"""WITH {_FACT}
SELECT source_file, count(*) AS raw_rows, count(*) FILTER (WHERE rn = 1) AS fact_rows,
       count(*) FILTER (WHERE rn > 1) AS audit_rows
FROM ranked GROUP BY 1"""

STREAM_RAW_DAILY_VOLUME_SQL = f"""WITH {_CLEAN}
SELECT shipment_date, count(*) AS raw_rows, {_MONEY_SUM} AS raw_cost, count(DISTINCT source_file) AS distinct_files
FROM clean GROUP BY 1"""

STREAM_FIRST_SEEN_SHIPMENTS_SQL = f"""WITH {_CLEAN}
SELECT shipment_id, customer_id, shipment_status, shipment_date, freight_cost_usd, ingestion_time, source_file, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY {_ARRIVAL_ASC}) AS rn
    FROM clean WHERE shipment_id IS NOT NULL
) WHERE rn = 1"""

STREAM_EVENT_TIME_WINDOWS_SQL = f"""WITH {_CLEAN},
d AS (SELECT * FROM clean WHERE shipment_date IS NOT NULL),
loads AS (SELECT ingestion_time, max(shipment_date) AS latest FROM d GROUP BY 1),
marks AS (
    SELECT ingestion_time,
           max(latest) OVER (ORDER BY ingestion_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 30 DAY AS wm
    FROM loads
),
kept AS (
    SELECT d.* FROM d JOIN marks USING (ingestion_time)
    WHERE marks.wm IS NULL OR d.shipment_date + INTERVAL 1 DAY > marks.wm
)
SELECT date_trunc('day', shipment_date) AS window_start, date_trunc('day', shipment_date) + INTERVAL 1 DAY AS window_end,
       count(*) AS rows, {_MONEY_SUM} AS cost
FROM kept GROUP BY 1, 2"""

TOP_ROUTES_BY_REVENUE_SQL = f"""WITH {_BASE},
r AS (SELECT origin_port, destination_port, {_MONEY_SUM} AS total_cost, count(*) AS shipments FROM base GROUP BY 1, 2),
k AS (SELECT *, rank() OVER (ORDER BY total_cost DESC)::INTEGER AS revenue_rank FROM r)
SELECT * FROM k WHERE revenue_rank <= 10"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""WITH {_BASE},
c AS (
    SELECT customer_id, max(customer_name) AS customer_name, max(customer_country) AS customer_country,
           count(*) AS shipments, {_MONEY_SUM} AS revenue
    FROM base GROUP BY 1
),
k AS (SELECT *, rank() OVER (ORDER BY revenue DESC)::INTEGER AS revenue_rank FROM c)
SELECT * FROM k WHERE revenue_rank <= 20"""

CUSTOMER_RANK_IN_COUNTRY_SQL = f"""WITH {_BASE},
c AS (SELECT customer_id, customer_country, {_EXACT} AS r FROM base GROUP BY 1, 2)
SELECT customer_id, customer_country, round(r, 2)::DOUBLE AS revenue,
       rank() OVER (PARTITION BY customer_country ORDER BY round(r, 2) DESC)::INTEGER AS country_rank,
       CASE WHEN sum(r) OVER (PARTITION BY customer_country) <> 0
            THEN r::DOUBLE / (sum(r) OVER (PARTITION BY customer_country))::DOUBLE END AS country_share
FROM c"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""WITH {_BASE},
d AS (SELECT shipment_date, {_EXACT} AS r, count(*) AS n FROM base WHERE shipment_date IS NOT NULL GROUP BY 1)
SELECT shipment_date, round(r, 2)::DOUBLE AS daily_revenue,
       round(sum(r) OVER (ORDER BY shipment_date ROWS UNBOUNDED PRECEDING), 2)::DOUBLE AS running_revenue,
       (sum(n) OVER (ORDER BY shipment_date ROWS UNBOUNDED PRECEDING))::BIGINT AS running_shipments
FROM d"""

DAILY_SHIPMENTS_MOVING_AVERAGE_SQL = f"""WITH {_BASE},
d AS (
    SELECT shipment_date, count(*) AS shipments, {_DELIVERED} AS dl
    FROM base WHERE shipment_date IS NOT NULL GROUP BY 1
)
SELECT shipment_date, shipments, sum(shipments) OVER w / 7.0 AS avg_7d, (sum(dl) OVER w)::BIGINT AS delivered_7d
FROM d WINDOW w AS (ORDER BY shipment_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

MONTHLY_REVENUE_GROWTH_SQL = f"""WITH {_BASE},
m AS (
    SELECT date_trunc('month', shipment_date)::DATE AS month, round({_EXACT}, 2) AS rev
    FROM base WHERE shipment_date IS NOT NULL GROUP BY 1
)
SELECT a.month, a.rev::DOUBLE AS revenue, b.rev::DOUBLE AS prev_revenue,
       CASE WHEN b.rev <> 0 THEN round((a.rev - b.rev) * 100 / b.rev, 2)::DOUBLE END AS growth_pct
FROM m a LEFT JOIN m b ON b.month = (a.month - INTERVAL 1 MONTH)::DATE"""

REVENUE_ROLLUP_COUNTRY_CATEGORY_SQL = f"""WITH {_BASE}
SELECT customer_country, category,
       (CASE grouping(customer_country, category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INTEGER AS grouping_level,
       count(*) AS shipments, {_MONEY_SUM} AS revenue
FROM base GROUP BY ROLLUP (customer_country, category)"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""WITH {_BASE},
f AS (SELECT customer_id, min(shipment_date) AS first FROM base WHERE shipment_date IS NOT NULL GROUP BY 1)
SELECT date_trunc('month', first)::DATE AS month, count(*) AS new_customers FROM f GROUP BY 1"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""WITH {_BASE},
a AS (SELECT DISTINCT customer_id, date_trunc('month', shipment_date)::DATE AS month FROM base WHERE shipment_date IS NOT NULL)
SELECT a.month, count(*) AS active_customers, count(b.customer_id) AS retained_customers
FROM a LEFT JOIN a b ON b.customer_id = a.customer_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
GROUP BY 1"""

COST_PER_KG_BY_CATEGORY_SQL = f"""WITH {_BASE}
SELECT category, count(*) AS shipments, {_MONEY_SUM} AS total_cost,
       sum(weight_kg::DECIMAL(38,6))::DOUBLE AS total_weight,
       {_EXACT}::DOUBLE / sum(weight_kg::DECIMAL(38,6))::DOUBLE AS cost_per_kg
FROM base WHERE weight_kg > 0 GROUP BY 1"""

CARRIER_MODE_SUMMARY_SQL = f"""WITH {_BASE}
SELECT carrier_id, carrier_name, shipment_mode, count(*) AS shipments, {_MONEY_SUM} AS total_cost,
       {_DELIVERED} / count(*) AS delivered_share, {_IN_TRANSIT} AS in_transit
FROM base GROUP BY 1, 2, 3"""

CUSTOMER_REVENUE_CONCENTRATION_SQL = f"""WITH {_BASE},
c AS (SELECT customer_id, {_EXACT} AS r FROM base GROUP BY 1),
o AS (SELECT *, row_number() OVER (ORDER BY r DESC, customer_id ASC) AS i, count(*) OVER () AS n FROM c),
d AS (SELECT ceil(10 * i / n)::INTEGER AS decile, count(*) AS customers, sum(r) AS r FROM o GROUP BY 1)
SELECT decile, customers, round(r, 2)::DOUBLE AS revenue,
       CASE WHEN sum(r) OVER () <> 0 THEN r::DOUBLE / (sum(r) OVER ())::DOUBLE END AS revenue_share
FROM d"""

CARRIER_SHARE_BY_ROUTE_SQL = f"""WITH {_BASE},
c AS (SELECT origin_port, destination_port, carrier_id, count(*) AS shipments FROM base GROUP BY 1, 2, 3)
SELECT origin_port, destination_port, carrier_id, shipments,
       shipments / sum(shipments) OVER (PARTITION BY origin_port, destination_port) AS route_share,
       rank() OVER (PARTITION BY origin_port, destination_port ORDER BY shipments DESC)::INTEGER AS route_rank
FROM c"""

PRODUCT_CATEGORY_MIX_BY_COUNTRY_SQL = f"""WITH {_BASE},
c AS (SELECT customer_country, category, count(*) AS shipments FROM base GROUP BY 1, 2)
SELECT customer_country, category, shipments,
       shipments / sum(shipments) OVER (PARTITION BY customer_country) AS country_share
FROM c"""

UNKNOWN_REFERENCE_SHARE_BY_DAY_SQL = f"""WITH {_BASE}
SELECT shipment_date, count(*) AS shipments,
       count(*) FILTER (WHERE customer_name = 'Unknown') AS unknown_customer,
       count(*) FILTER (WHERE product_name = 'Unknown') AS unknown_product,
       count(*) FILTER (WHERE carrier_name = 'Unknown') AS unknown_carrier,
       count(*) FILTER (WHERE customer_name = 'Unknown' OR product_name = 'Unknown' OR carrier_name = 'Unknown')
           / count(*) AS unknown_share
FROM base GROUP BY 1"""

_ROUTE_MATCH = (
    "{a}.origin_port IS NOT DISTINCT FROM {b}.origin_port AND "
    "{a}.destination_port IS NOT DISTINCT FROM {b}.destination_port AND {a}.shipment_mode = {b}.shipment_mode"
)

FREIGHT_COST_OUTLIERS_SQL = f"""WITH {_FACT},
p AS (SELECT * FROM fact WHERE freight_cost_usd > 0),
m AS (SELECT origin_port, destination_port, shipment_mode, median(freight_cost_usd) AS med FROM p GROUP BY ALL),
j AS (SELECT p.*, m.med FROM p JOIN m ON {_ROUTE_MATCH.format(a='p', b='m')}),
d AS (SELECT origin_port, destination_port, shipment_mode, median(abs(freight_cost_usd - med)) AS mad FROM j GROUP BY ALL),
s AS (
    SELECT j.*, (j.freight_cost_usd - j.med) / (1.4826 * d.mad) AS z
    FROM j JOIN d ON {_ROUTE_MATCH.format(a='j', b='d')} WHERE d.mad > 0
)
SELECT shipment_id, origin_port, destination_port, shipment_mode, freight_cost_usd, med AS route_median, z AS robust_z
FROM s WHERE abs(z) > 3.5"""

ORPHAN_SHIPMENTS_SQL = f"""WITH {_BASE},
flags AS (
    SELECT f.shipment_id, f.customer_id, f.product_id, f.carrier_id,
           NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id) AS missing_customer,
           NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id) AS missing_product,
           NOT EXISTS (SELECT 1 FROM dim_carrier d WHERE d.carrier_id = f.carrier_id) AS missing_carrier
    FROM fact f
)
SELECT * FROM flags WHERE missing_customer OR missing_product OR missing_carrier"""


def _filled(table: str, key: str, fillable: list[str], name: str) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in fillable)
    return f"""SELECT '{name}' AS dimension, (SELECT count(*) FROM {table}) AS raw_rows, count(*) AS dim_rows,
        count(*) FILTER (WHERE {nulls}) AS unknown_filled
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {_code(key)} ORDER BY {_ARRIVAL_DESC}) AS rn FROM {table}
    ) WHERE rn = 1"""


LOAD_ALL_DIMENSIONS_SQL = " UNION ALL ".join(
    [
        _filled("customer_rows", "customer_id", ["customer_name", "country", "city"], "dim_customer"),
        _filled("product_rows", "product_id", ["category"], "dim_product"),
        _filled("carrier_rows", "carrier_id", ["carrier_name", "carrier_type", "country"], "dim_carrier"),
    ]
)

PUBLISH_GOLD_TABLES_SQL = f"""WITH {_BASE},
daily AS (SELECT count(*) AS n, {_MONEY_SUM} AS c FROM base GROUP BY shipment_date),
cust AS (SELECT count(*) AS n, {_MONEY_SUM} AS c FROM base GROUP BY customer_id, customer_name, customer_country, city),
prod AS (SELECT count(*) AS n, {_MONEY_SUM} AS c FROM base GROUP BY product_id, product_name, category),
carr AS (SELECT count(*) AS n, {_MONEY_SUM} AS c FROM base GROUP BY carrier_id, carrier_name, carrier_country, carrier_type)
SELECT 'base' AS table_name, count(*) AS table_rows, count(*) AS shipments, {_MONEY_SUM} AS total_cost FROM base
UNION ALL SELECT 'daily_shipments', count(*), sum(n)::BIGINT, round(sum(c::DECIMAL(38,6)), 2)::DOUBLE FROM daily
UNION ALL SELECT 'customer_summary', count(*), sum(n)::BIGINT, round(sum(c::DECIMAL(38,6)), 2)::DOUBLE FROM cust
UNION ALL SELECT 'product_summary', count(*), sum(n)::BIGINT, round(sum(c::DECIMAL(38,6)), 2)::DOUBLE FROM prod
UNION ALL SELECT 'carrier_summary', count(*), sum(n)::BIGINT, round(sum(c::DECIMAL(38,6)), 2)::DOUBLE FROM carr"""


LOAD_BATCH_SUMMARY_SQL = f"""WITH {_FACT},
lines AS (SELECT ingestion_time, source_file, line_no, count(*) AS n FROM clean GROUP BY ALL),
per_load AS (
    SELECT ingestion_time, count(DISTINCT source_file) AS files, sum(n)::BIGINT AS raw_rows,
           (sum(n) - count(*))::BIGINT AS repeated_lines
    FROM lines GROUP BY 1
),
pairs AS (SELECT DISTINCT ingestion_time, shipment_id FROM clean),
ids AS (SELECT ingestion_time, count(*) AS shipment_ids FROM pairs GROUP BY 1),
firsts AS (
    SELECT first_load AS ingestion_time, count(*) AS new_shipments
    FROM (SELECT shipment_id, min(ingestion_time) AS first_load FROM pairs GROUP BY shipment_id) GROUP BY 1
),
outcome AS (
    SELECT ingestion_time, count(*) FILTER (WHERE rn = 1) AS fact_rows, count(*) FILTER (WHERE rn > 1) AS audit_rows
    FROM ranked GROUP BY 1
)
SELECT p.ingestion_time, p.files, p.raw_rows, p.repeated_lines, i.shipment_ids,
       coalesce(f.new_shipments, 0)::BIGINT AS new_shipments,
       (i.shipment_ids - coalesce(f.new_shipments, 0))::BIGINT AS known_shipments,
       coalesce(o.fact_rows, 0)::BIGINT AS fact_rows, coalesce(o.audit_rows, 0)::BIGINT AS audit_rows
FROM per_load p
JOIN ids i USING (ingestion_time)
LEFT JOIN firsts f USING (ingestion_time)
LEFT JOIN outcome o USING (ingestion_time)"""

CUSTOMER_TIER_REVENUE_SQL = f"""WITH {_FACT},
{_DIMS}
SELECT CASE WHEN c.customer_id IS NULL THEN 'Unknown'
            WHEN nullif(lower(trim(c.tier, ' ')), '') IS NULL THEN 'untiered'
            ELSE lower(trim(c.tier, ' ')) END AS tier,
       count(DISTINCT f.customer_id) AS customers, count(*) AS shipments,
       round(sum(f.freight_cost_usd::DECIMAL(38,6)), 2)::DOUBLE AS revenue
FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1"""



def _changes(label: str, source: str, key: str, columns: dict[str, str]) -> str:
    lags = ", ".join(f"lag({expr}) OVER w AS prev_{c}, ({expr}) AS new_{c}" for c, expr in columns.items())
    parts = [
        f"""SELECT '{label}' AS dimension, {key} AS entity_id, '{c}' AS column_name,
               prev_{c} AS old_value, new_{c} AS new_value, ingestion_time AS changed_at, source_file, line_no
        FROM v WHERE rn > 1 AND prev_{c} IS DISTINCT FROM new_{c}"""
        for c in columns
    ]
    return f"""(WITH v AS (
        SELECT *, {lags}, row_number() OVER w AS rn FROM {source} WHERE {key} IS NOT NULL
        WINDOW w AS (PARTITION BY {key} ORDER BY {_ARRIVAL_ASC})
    ) {" UNION ALL ".join(parts)})"""


DIMENSION_CHANGE_LOG_SQL = " UNION ALL ".join(
    [
        "SELECT * FROM " + _changes(
            "dim_customer", _CLEAN_CUSTOMERS, "customer_id",
            {c: f"{c}::VARCHAR" for c in ("customer_name", "country", "city", "tier")},
        ),
        "SELECT * FROM " + _changes(
            "dim_product", _CLEAN_PRODUCTS, "product_id",
            {"product_name": "product_name::VARCHAR", "category": "category::VARCHAR",
             "weight_kg": "weight_kg::DECIMAL(38,6)::VARCHAR"},
        ),
        "SELECT * FROM " + _changes(
            "dim_carrier", _CLEAN_CARRIERS, "carrier_id",
            {c: f"{c}::VARCHAR" for c in ("carrier_name", "carrier_type", "country")},
        ),
    ]
)

STALE_IN_TRANSIT_SHIPMENTS_SQL = f"""WITH {_FACT},
ref AS (SELECT max(ingestion_time) AS as_of FROM fact)
SELECT shipment_id, customer_id, carrier_id, origin_port, destination_port, shipment_date,
       date_diff('day', shipment_date::DATE, as_of::DATE)::INTEGER AS days_in_transit,
       ingestion_time AS last_update, as_of
FROM fact, ref
WHERE shipment_status = 'IN_TRANSIT' AND shipment_date IS NOT NULL
  AND date_diff('day', shipment_date::DATE, as_of::DATE) > 60"""

CARRIER_COUNTRY_COVERAGE_SQL = f"""WITH {_BASE},
p AS (
    SELECT carrier_id, carrier_name, customer_country, count(*) AS shipments,
           sum(freight_cost_usd::DECIMAL(38,6)) AS r
    FROM base GROUP BY ALL
)
SELECT carrier_id, carrier_name, customer_country, shipments, round(r, 2)::DOUBLE AS revenue,
       shipments / sum(shipments) OVER (PARTITION BY customer_country) AS country_share
FROM p"""

CUSTOMER_CHURN_BY_MONTH_SQL = f"""WITH {_BASE},
a AS (
    SELECT DISTINCT customer_id, date_trunc('month', shipment_date)::DATE AS month
    FROM base WHERE shipment_date IS NOT NULL
),
flag AS (
    SELECT a.month, EXISTS (
        SELECT 1 FROM a b WHERE b.customer_id = a.customer_id AND b.month > a.month
          AND b.month <= (a.month + INTERVAL 3 MONTH)::DATE
    ) AS stays
    FROM a
)
SELECT month, count(*) AS active_customers, count(*) FILTER (WHERE NOT stays) AS churned_customers,
       count(*) FILTER (WHERE NOT stays) / count(*) AS churn_rate,
       (month + INTERVAL 3 MONTH)::DATE <= (SELECT max(month) FROM a) AS complete
FROM flag GROUP BY month"""

_SAME_ROUTE = "{a}.origin_port IS NOT DISTINCT FROM {b}.origin_port AND {a}.destination_port IS NOT DISTINCT FROM {b}.destination_port"

CARRIER_LANE_CHANGES_SQL = f"""WITH {_BASE},
per AS (
    SELECT origin_port, destination_port, date_trunc('month', shipment_date)::DATE AS month, carrier_id,
           count(*) AS shipments
    FROM base WHERE shipment_date IS NOT NULL GROUP BY ALL
),
cur AS (
    SELECT *, shipments / sum(shipments) OVER (PARTITION BY origin_port, destination_port, month) AS share
    FROM per
),
rm AS (SELECT DISTINCT origin_port, destination_port, month FROM per),
prev AS (
    SELECT origin_port, destination_port, (month + INTERVAL 1 MONTH)::DATE AS month, carrier_id, share AS prev_share
    FROM cur
),
k AS (
    SELECT origin_port, destination_port, month, carrier_id FROM cur
    UNION
    SELECT p.origin_port, p.destination_port, p.month, p.carrier_id
    FROM prev p JOIN rm ON {_SAME_ROUTE.format(a="p", b="rm")} AND p.month = rm.month
)
SELECT k.origin_port, k.destination_port, k.month, k.carrier_id,
       coalesce(c.shipments, 0)::BIGINT AS shipments, coalesce(c.share, 0.0) AS share,
       CASE WHEN EXISTS (SELECT 1 FROM rm r WHERE {_SAME_ROUTE.format(a="r", b="k")}
                         AND (r.month + INTERVAL 1 MONTH)::DATE = k.month)
            THEN coalesce(p.prev_share, 0.0) END AS prev_share,
       coalesce(c.share, 0.0) - CASE WHEN EXISTS (SELECT 1 FROM rm r WHERE {_SAME_ROUTE.format(a="r", b="k")}
                         AND (r.month + INTERVAL 1 MONTH)::DATE = k.month)
            THEN coalesce(p.prev_share, 0.0) END AS share_change
FROM k
LEFT JOIN cur c ON {_SAME_ROUTE.format(a="c", b="k")} AND c.month = k.month AND c.carrier_id = k.carrier_id
LEFT JOIN prev p ON {_SAME_ROUTE.format(a="p", b="k")} AND p.month = k.month AND p.carrier_id = k.carrier_id"""

PORT_PAIR_SEASONALITY_SQL = f"""WITH {_BASE},
d AS (
    SELECT origin_port, destination_port, year(shipment_date) AS y, month(shipment_date)::INTEGER AS month_of_year
    FROM base WHERE shipment_date IS NOT NULL
),
obs AS (SELECT month_of_year, count(DISTINCT y) AS years FROM d GROUP BY 1),
per AS (SELECT origin_port, destination_port, month_of_year, count(*) AS shipments FROM d GROUP BY ALL)
SELECT per.origin_port, per.destination_port, per.month_of_year, per.shipments, obs.years,
       per.shipments / obs.years AS avg_shipments,
       per.shipments / sum(per.shipments) OVER (PARTITION BY per.origin_port, per.destination_port) AS route_share
FROM per JOIN obs USING (month_of_year)"""

CARRIER_ROUTE_CONCENTRATION_SQL = f"""WITH {_BASE},
per AS (
    SELECT origin_port, destination_port, date_trunc('month', shipment_date)::DATE AS month, carrier_id,
           count(*) AS n
    FROM base WHERE shipment_date IS NOT NULL GROUP BY ALL
)
SELECT origin_port, destination_port, month, count(*) AS carriers, sum(n)::BIGINT AS shipments,
       max(n) / sum(n) AS top_share, sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM per GROUP BY ALL"""

PRODUCT_WEIGHT_OUTLIERS_SQL = f"""WITH {_DIMS},
p AS (SELECT product_id, product_name, category, weight_kg::DOUBLE AS weight_kg FROM dim_product WHERE weight_kg > 0),
m AS (SELECT category, median(weight_kg) AS med FROM p GROUP BY 1),
j AS (SELECT p.*, m.med FROM p JOIN m ON p.category IS NOT DISTINCT FROM m.category),
d AS (SELECT category, median(abs(weight_kg - med)) AS mad FROM j GROUP BY 1),
s AS (
    SELECT j.*, (j.weight_kg - j.med) / (1.4826 * d.mad) AS z
    FROM j JOIN d ON j.category IS NOT DISTINCT FROM d.category WHERE d.mad > 0
)
SELECT product_id, product_name, category, weight_kg, med AS category_median, z AS robust_z
FROM s WHERE abs(z) > 3.5"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {_BASE},
a AS (
    SELECT DISTINCT customer_id, date_trunc('month', shipment_date)::DATE AS month
    FROM base WHERE shipment_date IS NOT NULL
),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
per AS (
    SELECT f.cohort_month,
           ((year(a.month) * 12 + month(a.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)))::INTEGER
               AS months_since,
           count(*) AS active_customers
    FROM a JOIN f USING (customer_id) GROUP BY 1, 2
)
SELECT per.cohort_month, per.months_since, sz.cohort_size, per.active_customers,
       per.active_customers / sz.cohort_size AS retention
FROM per JOIN sz USING (cohort_month)"""

# -- what later loads change ---------------------------------------------------------

_WITHOUT_JUNE = _FACT.replace(
    "FROM shipment_rows",
    "FROM shipment_rows WHERE NOT (ingestion_time >= TIMESTAMP '2025-06-01' AND ingestion_time < TIMESTAMP '2025-07-01')",
)
WITHDRAW_LOADS_SQL = f"WITH {_WITHOUT_JUNE} SELECT * FROM fact"

KPI_HISTORY_AS_KNOWN_SQL = f"""WITH {_CLEAN},
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(ingestion_time)), date_trunc('month', max(ingestion_time)), INTERVAL 1 MONTH
    ))::DATE AS month FROM clean
),
known AS (
    SELECT m.month, c.*, row_number() OVER (PARTITION BY m.month, shipment_id ORDER BY {_ARRIVAL_DESC}) AS rn
    FROM months m JOIN clean c ON c.ingestion_time < m.month + INTERVAL 1 MONTH
)
SELECT month, count(*) AS total_shipments, {_REVENUE} AS revenue,
       count(DISTINCT customer_id) AS customers, {_RATE} AS deliverycompletionrate
FROM known WHERE rn = 1 GROUP BY month"""

COUNTRY_REVENUE_RESTATEMENT_SQL = f"""WITH {_BASE},
customer_loads AS (SELECT * FROM {_CLEAN_CUSTOMERS}),
placed AS (
    SELECT f.shipment_id, f.customer_id, f.freight_cost_usd,
        coalesce((
            SELECT arg_max(c.country, (c.ingestion_time, c.file_modified, c.source_file, c.line_no))
            FROM customer_loads c WHERE c.customer_id = f.customer_id AND c.ingestion_time <= f.ingestion_time
        ), 'Unknown') AS country_then
    FROM fact f
)
SELECT country_then, customer_country AS country_now, count(*) AS shipments, {_money('p.freight_cost_usd')} AS revenue
FROM placed p JOIN base b ON p.shipment_id IS NOT DISTINCT FROM b.shipment_id
GROUP BY ALL"""

BUILD_CUSTOMER_HISTORY_SQL = f"""WITH loads AS (
    SELECT * FROM {_CLEAN_CUSTOMERS}
    QUALIFY row_number() OVER (PARTITION BY customer_id, ingestion_time ORDER BY {_ARRIVAL_DESC}) = 1
),
marked AS (
    SELECT *, lag(ingestion_time) OVER w IS NULL
        OR lag(customer_name) OVER w <> customer_name OR lag(country) OVER w <> country
        OR lag(city) OVER w <> city OR lag(tier) OVER w IS DISTINCT FROM tier AS begins
    FROM loads WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_time)
)
SELECT customer_id, customer_name, country, city, tier, ingestion_time AS valid_from,
       lead(ingestion_time) OVER w AS valid_to, lead(ingestion_time) OVER w IS NULL AS is_current
FROM marked WHERE begins WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_time)"""

CARRIER_DELIVERY_DAYS_SQL = f"""WITH {_FACT},
reported AS (
    SELECT shipment_id, min((ingestion_time, file_modified, source_file, line_no)) AS first_row,
        min((ingestion_time, file_modified, source_file, line_no)) FILTER (WHERE shipment_status = 'DELIVERED') AS report
    FROM clean GROUP BY shipment_id
),
d AS (
    SELECT f.carrier_id, f.shipment_mode, CASE WHEN r.first_row < r.report
        THEN date_diff('day', f.shipment_date::DATE, (r.report[1])::DATE) END AS days
    FROM fact f JOIN reported r USING (shipment_id) WHERE f.shipment_status = 'DELIVERED'
)
SELECT carrier_id, shipment_mode, count(*) AS delivered, count(days) AS measured,
    list_sort(list(days) FILTER (WHERE days IS NOT NULL))[ceil(count(days) * 0.5)::BIGINT] AS median_days,
    list_sort(list(days) FILTER (WHERE days IS NOT NULL))[((count(days) * 9 + 9) // 10)::BIGINT] AS p90_days
FROM d GROUP BY ALL"""

SUSPECTED_DOUBLE_BOOKINGS_SQL = f"""WITH {_FACT}
SELECT shipment_id, min(shipment_id) OVER w AS first_id, count(*) OVER w AS bookings,
       customer_id, shipment_date, freight_cost_usd
FROM fact WHERE shipment_id IS NOT NULL AND shipment_date IS NOT NULL AND freight_cost_usd > 0
WINDOW w AS (PARTITION BY customer_id, product_id, carrier_id, origin_port, destination_port, shipment_date, freight_cost_usd)
QUALIFY count(*) OVER w > 1"""

LATE_VERSION_COST_CORRECTIONS_SQL = f"""WITH {_CLEAN},
v AS (
    SELECT shipment_id, ingestion_time::DATE AS load_date, freight_cost_usd::DECIMAL(38,6) AS cost,
        lag(freight_cost_usd::DECIMAL(38,6)) OVER (
            PARTITION BY shipment_id ORDER BY ingestion_time, file_modified, source_file, line_no) AS before
    FROM clean WHERE shipment_id IS NOT NULL
)
SELECT load_date, count(DISTINCT shipment_id) AS shipments, count(*) AS corrections,
    round(coalesce(sum(cost - before) FILTER (WHERE cost > before), 0), 2)::DOUBLE AS increase,
    round(coalesce(sum(cost - before) FILTER (WHERE cost < before), 0), 2)::DOUBLE AS decrease,
    round(sum(cost - before), 2)::DOUBLE AS total_correction
FROM v WHERE cost <> before GROUP BY load_date"""

QUARANTINE_TREND_BY_FILE_SQL = f"""WITH lines AS (
    SELECT DISTINCT source_file, ingestion_time, line_no,
        coalesce(trim(shipment_id, ' '), '') = '' AS missing_id,
        {_date('shipment_date')} IS NULL AS bad_date,
        {_positive(_amount('freight_cost_usd'))} = 0 AS bad_cost,
        _rescued_data IS NOT NULL AS malformed_line
    FROM shipment_rows
)
SELECT source_file, ingestion_time::DATE AS load_date, count(*) AS lines,
    count(*) FILTER (WHERE missing_id OR bad_date OR bad_cost OR malformed_line) AS quarantined,
    count(*) FILTER (WHERE missing_id) AS missing_id, count(*) FILTER (WHERE bad_date) AS bad_date,
    count(*) FILTER (WHERE bad_cost) AS bad_cost, count(*) FILTER (WHERE malformed_line) AS malformed_line,
    count(*) FILTER (WHERE missing_id OR bad_date OR bad_cost OR malformed_line) / count(*) AS quarantined_share
FROM lines GROUP BY ALL"""

CUSTOMER_BILLING_RUN_SQL = f"""WITH {_CLEAN},
states AS (
    SELECT shipment_id, date_trunc('month', ingestion_time)::DATE AS month, customer_id, freight_cost_usd::DECIMAL(38,6) AS cost
    FROM clean QUALIFY row_number() OVER (PARTITION BY shipment_id, date_trunc('month', ingestion_time) ORDER BY {_ARRIVAL_DESC}) = 1
),
paired AS (
    SELECT *, lag(month) OVER w AS before, lag(customer_id) OVER w AS old_customer, lag(cost) OVER w AS old_cost
    FROM states WINDOW w AS (PARTITION BY shipment_id ORDER BY month)
),
entries AS (
    SELECT month, customer_id, before IS NULL AS is_new,
        cost - CASE WHEN old_customer = customer_id THEN old_cost ELSE 0 END AS amount FROM paired
    UNION ALL
    SELECT month, old_customer, false, -old_cost FROM paired WHERE old_customer <> customer_id
)
SELECT month AS billing_month, customer_id, count(*) FILTER (WHERE is_new) AS new_shipments,
    round(coalesce(sum(amount) FILTER (WHERE is_new), 0), 2)::DOUBLE AS new_charges,
    count(*) FILTER (WHERE NOT is_new) AS corrected_shipments,
    round(coalesce(sum(amount) FILTER (WHERE NOT is_new), 0), 2)::DOUBLE AS corrections,
    round(sum(amount), 2)::DOUBLE AS amount_due
FROM entries WHERE is_new OR amount <> 0 GROUP BY ALL"""

DASHBOARD_KPIS_SQL = f"""WITH {_BASE}
SELECT 'total_shipments' AS kpi, NULL AS member, count(*)::DOUBLE AS value FROM base
UNION ALL SELECT 'total_revenue', NULL, {_REVENUE} FROM base
UNION ALL SELECT 'active_customers', NULL, count(DISTINCT customer_id)::DOUBLE FROM base
UNION ALL SELECT 'delivery_completion_pct', NULL, {_RATE} FROM base
UNION ALL SELECT 'revenue_by_country', customer_country, {_REVENUE} FROM base GROUP BY ALL
UNION ALL SELECT 'revenue_by_category', category, {_REVENUE} FROM base GROUP BY ALL
UNION ALL SELECT 'shipments_by_category', category, count(*)::DOUBLE FROM base GROUP BY ALL"""


def _lost(table: str, key: str, columns: dict[str, str]) -> str:
    """Lost values of one feed; ``columns`` maps each column to the test of a usable text."""
    order = "ingestion_time, file_modified, source_file, line_no"
    parts = [
        f"""SELECT '{table}' AS table_name, r AS record_id, '{c}' AS column_name, arg_max(v, o) AS last_text,
            max(o)[1] AS last_seen, (SELECT min(n.ingestion_time) FROM {table} n
                WHERE {_code('n.' + key)} = r AND (n.ingestion_time, n.file_modified, n.source_file, n.line_no) > max(o)) AS lost_at
        FROM (SELECT {_code(key)} AS r, {c} AS v, ({order}) AS o, max(({order})) OVER (PARTITION BY {_code(key)}) AS newest
            FROM {table} WHERE {_code(key)} <> '')
        WHERE trim(v, ' ') <> '' AND {usable} GROUP BY r, newest HAVING max(o) < newest"""
        for c, usable in columns.items()
    ]
    return " UNION ALL ".join(parts)


_READ_AMOUNT = _positive(_amount("v")) + " > 0"
RECOVER_LOST_VALUES_SQL = " UNION ALL ".join(
    [
        _lost(
            "shipment_rows",
            "shipment_id",
            dict.fromkeys(
                ["customer_id", "product_id", "carrier_id", "origin_port", "destination_port", "shipment_mode", "shipment_status"],
                "true",
            )
            | {"shipment_date": _date("v") + " IS NOT NULL", "freight_cost_usd": _READ_AMOUNT},
        ),
        _lost("customer_rows", "customer_id", dict.fromkeys(["customer_name", "country", "city", "tier"], "true")),
        _lost("product_rows", "product_id", {"product_name": "true", "category": "true", "weight_kg": _READ_AMOUNT}),
        _lost("carrier_rows", "carrier_id", dict.fromkeys(["carrier_name", "carrier_type", "country"], "true")),
    ]
)


def _before_newest_month(sql: str) -> str:
    """``sql`` over the rows loaded before the month of the newest shipment load."""
    for table in ("shipment_rows", "customer_rows", "product_rows", "carrier_rows"):
        cut = f"(SELECT * FROM {table} WHERE ingestion_time < (SELECT date_trunc('month', max(ingestion_time)) FROM all_shipment_rows))"
        sql = sql.replace(f"FROM {table}", f"FROM {cut}")
    return sql.replace("all_shipment_rows", "shipment_rows")


REFRESH_GOLD_INCREMENT_SQL = f"WITH totals AS ({PUBLISH_GOLD_TABLES_SQL}), changes AS (" + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name,
        (SELECT count(*) FROM ({_before_newest_month(sql)})) AS rows_before,
        (SELECT count(*) FROM ({sql})) AS rows_after,
        (SELECT count(*) FROM (({_before_newest_month(sql)}) INTERSECT ALL ({sql}))) AS rows_unchanged"""
    for name, sql in {
        "base": BUILD_SHIPMENT_BASE_SQL,
        "daily_shipments": GOLD_DAILY_SHIPMENTS_SQL,
        "customer_summary": GOLD_CUSTOMER_SUMMARY_SQL,
        "product_summary": GOLD_PRODUCT_SUMMARY_SQL,
        "carrier_summary": GOLD_CARRIER_SUMMARY_SQL,
    }.items()
) + ") SELECT changes.*, shipments, total_cost FROM changes JOIN totals USING (table_name)"


REFERENCE_SQL: dict[str, str] = {
    "clean_shipment_rows": CLEAN_SHIPMENT_ROWS_SQL,
    "parse_shipment_dates": PARSE_SHIPMENT_DATES_SQL,
    "parse_freight_costs": PARSE_FREIGHT_COSTS_SQL,
    "load_fact_shipments": LOAD_FACT_SHIPMENTS_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "load_dim_customer": LOAD_DIM_CUSTOMER_SQL,
    "load_dim_product": LOAD_DIM_PRODUCT_SQL,
    "load_dim_carrier": LOAD_DIM_CARRIER_SQL,
    "build_shipment_base": BUILD_SHIPMENT_BASE_SQL,
    "gold_daily_shipments": GOLD_DAILY_SHIPMENTS_SQL,
    "gold_customer_summary": GOLD_CUSTOMER_SUMMARY_SQL,
    "gold_product_summary": GOLD_PRODUCT_SUMMARY_SQL,
    "gold_carrier_summary": GOLD_CARRIER_SUMMARY_SQL,
    "kpi_overview": KPI_OVERVIEW_SQL,
    "revenue_by_country": REVENUE_BY_COUNTRY_SQL,
    "shipments_by_category": SHIPMENTS_BY_CATEGORY_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "route_summary": ROUTE_SUMMARY_SQL,
    "mode_status_matrix": MODE_STATUS_MATRIX_SQL,
    "kpi_by_month": KPI_BY_MONTH_SQL,
    "customer_activity_span": CUSTOMER_ACTIVITY_SPAN_SQL,
    "country_revenue_share": COUNTRY_REVENUE_SHARE_SQL,
    "freight_cost_histogram": FREIGHT_COST_HISTOGRAM_SQL,
    "status_transitions": STATUS_TRANSITIONS_SQL,
    "rank_shipment_versions": RANK_SHIPMENT_VERSIONS_SQL,
    "shipment_version_history": SHIPMENT_VERSION_HISTORY_SQL,
    "missing_shipment_days": MISSING_SHIPMENT_DAYS_SQL,
    "ambiguous_shipment_dates": AMBIGUOUS_SHIPMENT_DATES_SQL,
    "shipment_quality_report": SHIPMENT_QUALITY_REPORT_SQL,
    "dimension_quality_report": DIMENSION_QUALITY_REPORT_SQL,
    "quarantine_invalid_shipments": QUARANTINE_INVALID_SHIPMENTS_SQL,
    "customer_version_conflicts": CUSTOMER_VERSION_CONFLICTS_SQL,
    "late_arriving_shipments": LATE_ARRIVING_SHIPMENTS_SQL,
    "shipment_duplicates_audit": SHIPMENT_DUPLICATES_AUDIT_SQL,
    "reconcile_bronze_fact_audit": RECONCILE_BRONZE_FACT_AUDIT_SQL,
    "upsert_fact_increment": LOAD_FACT_SHIPMENTS_SQL,
    "upsert_dim_customer_increment": LOAD_DIM_CUSTOMER_SQL,
    "top_routes_by_revenue": TOP_ROUTES_BY_REVENUE_SQL,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE_SQL,
    "customer_rank_in_country": CUSTOMER_RANK_IN_COUNTRY_SQL,
    "daily_revenue_running_total": DAILY_REVENUE_RUNNING_TOTAL_SQL,
    "daily_shipments_moving_average": DAILY_SHIPMENTS_MOVING_AVERAGE_SQL,
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH_SQL,
    "revenue_rollup_country_category": REVENUE_ROLLUP_COUNTRY_CATEGORY_SQL,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH_SQL,
    "monthly_active_customers": MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "cost_per_kg_by_category": COST_PER_KG_BY_CATEGORY_SQL,
    "carrier_mode_summary": CARRIER_MODE_SUMMARY_SQL,
    "customer_revenue_concentration": CUSTOMER_REVENUE_CONCENTRATION_SQL,
    "carrier_share_by_route": CARRIER_SHARE_BY_ROUTE_SQL,
    "product_category_mix_by_country": PRODUCT_CATEGORY_MIX_BY_COUNTRY_SQL,
    "unknown_reference_share_by_day": UNKNOWN_REFERENCE_SHARE_BY_DAY_SQL,
    "freight_cost_outliers": FREIGHT_COST_OUTLIERS_SQL,
    "orphan_shipments": ORPHAN_SHIPMENTS_SQL,
    "load_all_dimensions": LOAD_ALL_DIMENSIONS_SQL,
    "publish_gold_tables": PUBLISH_GOLD_TABLES_SQL,
    "load_batch_summary": LOAD_BATCH_SUMMARY_SQL,
    "customer_tier_revenue": CUSTOMER_TIER_REVENUE_SQL,
    "dimension_change_log": DIMENSION_CHANGE_LOG_SQL,
    "stale_in_transit_shipments": STALE_IN_TRANSIT_SHIPMENTS_SQL,
    "carrier_country_coverage": CARRIER_COUNTRY_COVERAGE_SQL,
    "customer_churn_by_month": CUSTOMER_CHURN_BY_MONTH_SQL,
    "carrier_lane_changes": CARRIER_LANE_CHANGES_SQL,
    "port_pair_seasonality": PORT_PAIR_SEASONALITY_SQL,
    "carrier_route_concentration": CARRIER_ROUTE_CONCENTRATION_SQL,
    "product_weight_outliers": PRODUCT_WEIGHT_OUTLIERS_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "dashboard_kpis_sql": DASHBOARD_KPIS_SQL,
}
