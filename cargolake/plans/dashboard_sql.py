"""The dashboard's figures as SQL over the published tables, which sessions find by name."""

from __future__ import annotations

# Costs are summed exactly. Amounts that no decimal holds are feed errors, and are summed as doubles.
_REVENUE = """CASE WHEN max(freight_cost_usd) < 1E32
        THEN coalesce(CAST(try_sum(try_cast(freight_cost_usd AS DECIMAL(38, 6))) AS DOUBLE), sum(freight_cost_usd))
        ELSE sum(freight_cost_usd) END"""

DASHBOARD_KPIS = f"""
WITH totals AS (
    SELECT count(*) AS shipments, {_REVENUE} AS revenue, count(DISTINCT customer_id) AS customers,
        count_if(shipment_status = 'DELIVERED') AS delivered
    FROM freight_base
),
headline AS (
    SELECT stack(4,
        'total_shipments', CAST(shipments AS DOUBLE),
        'total_revenue', revenue,
        'active_customers', CAST(customers AS DOUBLE),
        'delivery_completion_pct',
            CASE WHEN delivered > 0 THEN CAST((delivered * 20000 + shipments) div (2 * shipments) AS DOUBLE) / 100 END
    ) AS (kpi, value) FROM totals
)
SELECT kpi, CAST(NULL AS STRING) AS member, value FROM headline
UNION ALL
SELECT 'revenue_by_country', customer_country, {_REVENUE} FROM freight_base GROUP BY customer_country
UNION ALL
SELECT 'revenue_by_category', category, {_REVENUE} FROM freight_base GROUP BY category
UNION ALL
SELECT 'shipments_by_category', category, CAST(count(*) AS DOUBLE) FROM freight_base GROUP BY category
"""
