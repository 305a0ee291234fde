"""Gold tables and reports for sales, customer and market basket analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.marts import baskets, customers, sales
from tierflow.queries import sql
from tierflow.queries.workspace import read_orders, stored
from tierflow.schemas import GOLD_CUSTOMERS, GOLD_DAILY_REVENUE, GOLD_ORDER_TOTALS
from tierflow.sources.files import read_dataset

QUARTER_END = date(2025, 3, 31)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order-level gold table and read it back."""
    return stored(sales.order_totals(read_orders(spark, data_dir)), GOLD_ORDER_TOTALS)


ORDER_TOTALS_SQL = f"""{sql.WITH_SALES}
SELECT order_id, customer_id, line_count, units, goods_amount, fee AS shipping_fee, rebate AS discount, net_amount
FROM totals
"""


def priced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each sold order line using the catalog price in effect on its order date."""
    return sales.priced_order_lines(
        read_orders(spark, data_dir), read_dataset(spark, data_dir, "product_catalog")
    )


PRICED_LINES_SQL = f"""{sql.WITH_SALES}
SELECT id AS order_id, line_number::INTEGER AS line_number, sold.product_id, quantity::INTEGER AS quantity,
       coalesce(order_day, ingest_date) AS price_day, coalesce(price, 10) AS unit_price,
       if(price IS NULL, 'default', 'catalog') AS price_source, sold.quantity * unit_price AS total_amount
FROM sold LEFT JOIN product_catalog entry
  ON entry.product_id = sold.product_id::VARCHAR AND isfinite(price) AND valid_from <= coalesce(order_day, ingest_date)
QUALIFY row_number() OVER (PARTITION BY id, line_number ORDER BY valid_from DESC, entry_id DESC) = 1
"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue gold table and read it back."""
    return stored(sales.daily_revenue(read_orders(spark, data_dir)), GOLD_DAILY_REVENUE)


DAILY_REVENUE_SQL = f"""{sql.WITH_SALES}
SELECT order_day, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(units)::BIGINT AS units, sum(net_amount) AS net_amount,
       sum(sum(net_amount)) OVER (ORDER BY order_day RANGE INTERVAL 6 DAY PRECEDING) AS net_amount_7d
FROM totals WHERE order_day IS NOT NULL AND line_count > 0 GROUP BY order_day
"""


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and month, with subtotals and a grand total."""
    return sales.category_rollup(
        read_orders(spark, data_dir), read_dataset(spark, data_dir, "product_catalog")
    )


CATEGORY_TOTALS_SQL = f"""{sql.WITH_SALES},
categories AS (
    SELECT product_id, nullif(lower(trim(category, ' ')), '') AS name FROM product_catalog
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY entry_id DESC) = 1),
lines AS (
    SELECT id, quantity, coalesce(name, 'unknown') AS kind, coalesce(left(order_day::VARCHAR, 7), 'unknown') AS period
    FROM sold LEFT JOIN categories ON categories.product_id = sold.product_id::VARCHAR)
SELECT coalesce(kind, 'ALL') AS category, coalesce(period, 'ALL') AS order_month, count(DISTINCT id) AS order_count,
       sum(quantity)::BIGINT AS units, units * 10::DOUBLE AS goods_amount
FROM lines GROUP BY CUBE (kind, period) HAVING count(*) > 0
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten products by units sold, along with their units from the previous week."""
    return sales.top_products(read_orders(spark, data_dir))


BEST_SELLERS_SQL = f"""{sql.WITH_SALES},
weekly AS (
    SELECT date_trunc('week', order_day)::DATE AS week_start, product_id, sum(quantity)::BIGINT AS units,
           count(DISTINCT id) AS order_count
    FROM sold WHERE order_day IS NOT NULL GROUP BY ALL)
SELECT this.week_start,
       row_number() OVER (PARTITION BY this.week_start ORDER BY this.units DESC, this.product_id)::INTEGER AS place,
       this.product_id, this.units, this.order_count,
       this.units / sum(this.units) OVER (PARTITION BY this.week_start) AS share,
       coalesce(earlier.units, 0) AS previous_units
FROM weekly this
LEFT JOIN weekly earlier ON earlier.product_id = this.product_id AND earlier.week_start = this.week_start - 7
QUALIFY place <= 10
"""


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer-level gold table as of the end of the quarter and read it back."""
    return stored(
        customers.customer_summary(read_orders(spark, data_dir), QUARTER_END),
        GOLD_CUSTOMERS,
    )


CUSTOMER_RFM_SQL = f"""{sql.WITH_SALES},
customers AS (
    SELECT customer_id, min(order_day) AS first_day, max(order_day) AS last_day, count(*) AS order_count,
           sum(units) * 10::DOUBLE AS goods_amount
    FROM totals WHERE customer_id IS NOT NULL AND line_count > 0 AND order_day <= DATE '{QUARTER_END}' GROUP BY ALL)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY goods_amount) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM customers
"""


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically, with days since the previous order and cumulative spend."""
    return customers.customer_order_sequence(read_orders(spark, data_dir))


ORDER_SEQUENCES_SQL = f"""{sql.WITH_SALES}
SELECT order_id, customer_id, order_day, row_number() OVER in_time AS order_number,
       (order_day - lag(order_day) OVER in_time)::INTEGER AS days_since_previous, goods_amount,
       sum(goods_amount) OVER in_time AS running_amount
FROM totals WHERE customer_id IS NOT NULL AND order_day IS NOT NULL AND line_count > 0
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_day, order_id)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention for cohorts defined by first-order week."""
    return customers.cohort_retention(read_orders(spark, data_dir))


COHORT_RETENTION_SQL = f"""{sql.WITH_SALES},
visits AS (
    SELECT customer_id, date_trunc('week', order_day)::DATE AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM totals WHERE customer_id IS NOT NULL AND order_day IS NOT NULL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
"""

_WITH_PAIRS = f"""{sql.WITH_SALES},
members AS (SELECT DISTINCT id, product_id FROM sold),
products AS (SELECT product_id, count(*) AS baskets FROM members GROUP BY ALL),
pairs AS (
    SELECT product_a, product_b, together, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
          FROM members a JOIN members b ON a.id = b.id AND a.product_id < b.product_id GROUP BY ALL)
    JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b
    WHERE together >= 3)"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift."""
    return baskets.product_pairs(read_orders(spark, data_dir))


PRODUCT_PAIRS_SQL = f"""{_WITH_PAIRS}
SELECT *, together / baskets_a AS confidence_ab, together / baskets_b AS confidence_ba,
       together * (SELECT count(DISTINCT id) FROM members) / (baskets_a * baskets_b) AS lift
FROM pairs
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two or more products ordered together."""
    return baskets.frequent_itemsets(read_orders(spark, data_dir))


FREQUENT_ITEMSETS_SQL = f"""{sql.WITH_SALES},
members AS (SELECT DISTINCT id, product_id FROM sold),
everything AS (SELECT count(DISTINCT id) AS baskets, greatest(10, ceil(baskets / 1000)) AS needed FROM members),
contained AS (
    WITH RECURSIVE grown AS (
        SELECT id, [product_id] AS items FROM members
        QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT needed FROM everything)
        UNION ALL
        SELECT grown.id, list_append(items, product_id)
        FROM grown JOIN members ON members.id = grown.id AND product_id > items[-1]
        QUALIFY count(*) OVER (PARTITION BY items, product_id) >= (SELECT needed FROM everything))
    FROM grown WHERE len(items) > 1)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INTEGER AS set_size, count(*) AS basket_count,
       basket_count / (SELECT baskets FROM everything) AS support
FROM contained GROUP BY items
"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families by finding connected components over strong co-purchase links."""
    return baskets.product_families(read_orders(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""{_WITH_PAIRS},
links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM pairs WHERE 10 * together >= baskets_a + baskets_b - together),
relatives AS (
    WITH RECURSIVE reach AS (
        SELECT product_id, product_id AS reached FROM products
        UNION SELECT product_id, there FROM reach JOIN links ON here = reached)
    FROM reach)
SELECT product_id, min(reached) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE here = product_id) AS link_count
FROM relatives GROUP BY product_id
"""
