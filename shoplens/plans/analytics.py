"""Analytics queries over a folder of shop tables.

Each function takes ``(spark, folder)``, reads the tables it needs and returns a
lazy DataFrame. The ``*_SQL`` constants beside them state the same answers in plain
SQL over views named after the tables; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import catalog, customers, engagement, sales
from shoplens.sources.shop import ShopTables

FOOD = "Food"
PRICE_LIMIT = 10000
COUNTRY = "Calvène"
PREFERRED_METHODS = ("Card", "MobileWallet")
WALLET = "MobileWallet"
LOOKUP_PRODUCT = 3
TIMELINE_USER = 7
BIG_ORDER = 20000


def _t(spark: SparkSession, folder: str) -> ShopTables:
    return ShopTables(spark, folder)


# --- products and categories -------------------------------------------------------------

def products_in_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.products_in_category(t.products, t.categories, FOOD)


PRODUCTS_IN_CATEGORY_SQL = """
SELECT p.product_id, p.name, p.price, p.stock FROM products p
WHERE p.category_id IN (SELECT category_id FROM categories WHERE name = 'Food')
"""


def products_below_price(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.products_below_price(_t(spark, folder).products, PRICE_LIMIT)


PRODUCTS_BELOW_PRICE_SQL = "SELECT product_id, name, price FROM products WHERE price < 10000"


def average_price(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.average_price(_t(spark, folder).products)


AVERAGE_PRICE_SQL = """
SELECT round(sum(price)::DOUBLE / count(*), 6)::DECIMAL(14,6) AS avg_price,
       round(sum(price)::DOUBLE / count(*), 2)::DECIMAL(14,2) AS avg_price_2dp
FROM products
"""


def product_count_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.product_count_by_category(t.products, t.categories)


PRODUCT_COUNT_BY_CATEGORY_SQL = """
SELECT c.name AS category, count(*) AS product_count
FROM products p JOIN categories c USING (category_id) GROUP BY c.name
"""


def average_price_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.average_price_by_category(t.products, t.categories)


AVERAGE_PRICE_BY_CATEGORY_SQL = """
SELECT c.name AS category, round(sum(p.price)::DOUBLE / count(*), 2)::DECIMAL(14,2) AS avg_price
FROM products p JOIN categories c USING (category_id) GROUP BY c.name
"""


def large_categories(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.large_categories(t.products, t.categories, 3)


LARGE_CATEGORIES_SQL = """
SELECT c.name AS category, count(*) AS product_count
FROM products p JOIN categories c USING (category_id) GROUP BY c.name HAVING count(*) > 3
"""


def products_above_average_price(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.products_above_average_price(_t(spark, folder).products)


PRODUCTS_ABOVE_AVERAGE_PRICE_SQL = """
SELECT product_id, name, price FROM products
WHERE price * (SELECT count(*) FROM products) > (SELECT sum(price) FROM products)
"""


def price_gap_to_average(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.price_gap_to_average(_t(spark, folder).products)


PRICE_GAP_TO_AVERAGE_SQL = """
SELECT product_id, name, price,
       (price - (SELECT round(sum(price)::DOUBLE / count(*), 6)::DECIMAL(14,6) FROM products))
           ::DECIMAL(15,6) AS gap
FROM products
"""


def price_with_category_average(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.price_with_category_average(t.products, t.categories)


PRICE_WITH_CATEGORY_AVERAGE_SQL = """
WITH named AS (SELECT p.*, c.name AS category FROM products p JOIN categories c USING (category_id))
SELECT product_id, name, category, price,
       round(sum(price) OVER (PARTITION BY category_id)::DOUBLE
             / count(*) OVER (PARTITION BY category_id), 2)::DECIMAL(14,2) AS category_avg
FROM named
"""


def price_rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.price_rank_in_category(t.products, t.categories)


PRICE_RANK_IN_CATEGORY_SQL = """
SELECT p.product_id, p.name, c.name AS category, p.price,
       rank() OVER (PARTITION BY p.category_id ORDER BY p.price DESC)::INTEGER AS price_rank
FROM products p JOIN categories c USING (category_id)
"""


def most_expensive_per_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.most_expensive_per_category(t.products, t.categories)


MOST_EXPENSIVE_PER_CATEGORY_SQL = """
WITH named AS (SELECT p.*, c.name AS category FROM products p JOIN categories c USING (category_id))
SELECT category, product_id, name, price FROM named n
WHERE price = (SELECT max(price) FROM named m WHERE m.category_id = n.category_id)
"""


def category_price_extremes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.category_price_extremes(t.products, t.categories)


CATEGORY_PRICE_EXTREMES_SQL = """
WITH named AS (SELECT p.*, c.name AS category FROM products p JOIN categories c USING (category_id)),
hi AS (SELECT category, max(price) AS hi, min(price) AS lo FROM named GROUP BY category)
SELECT h.category,
       (SELECT max(name COLLATE "C") FROM named n WHERE n.category = h.category AND n.price = h.hi)
           AS most_expensive,
       (SELECT max(name COLLATE "C") FROM named n WHERE n.category = h.category AND n.price = h.lo)
           AS cheapest
FROM hi h
"""


def cheapest_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.cheapest_products(_t(spark, folder).products, 3)


CHEAPEST_PRODUCTS_SQL = """
SELECT product_id, name, price FROM products ORDER BY price, product_id LIMIT 3
"""


def products_by_price(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.products_by_price(_t(spark, folder).products)


PRODUCTS_BY_PRICE_SQL = """
SELECT product_id, name, price FROM products ORDER BY price DESC, product_id
"""


def product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.product_lookup(t.products, t.categories, LOOKUP_PRODUCT)


PRODUCT_LOOKUP_SQL = """
SELECT p.product_id, p.name, p.price, p.stock, c.name AS category
FROM products p JOIN categories c USING (category_id) WHERE p.product_id = 3
"""


# --- customers ---------------------------------------------------------------------------

def customers_by_country_and_payment(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customers_by_country_and_payment(_t(spark, folder).customers, COUNTRY,
                                                      PREFERRED_METHODS)


CUSTOMERS_BY_COUNTRY_AND_PAYMENT_SQL = """
SELECT customer_id, name, city, payment_preference FROM customers
WHERE country = 'Calvène' AND (payment_preference = 'Card' OR payment_preference = 'MobileWallet')
"""


def customers_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customers_by_payment(_t(spark, folder).customers, WALLET)


CUSTOMERS_BY_PAYMENT_SQL = """
SELECT customer_id, name, city FROM customers WHERE payment_preference = 'MobileWallet'
ORDER BY city COLLATE "C", customer_id
"""


def customers_left_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.customers_left_orders(t.customers, t.orders)


CUSTOMERS_LEFT_ORDERS_SQL = """
SELECT c.customer_id, c.name, o.order_id FROM customers c LEFT JOIN shop_orders o USING (customer_id)
"""


def customers_right_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.customers_right_orders(t.customers, t.orders)


CUSTOMERS_RIGHT_ORDERS_SQL = """
SELECT o.order_id, c.name FROM customers c RIGHT JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def customers_full_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.customers_full_orders(t.customers, t.orders)


CUSTOMERS_FULL_ORDERS_SQL = """
SELECT c.customer_id, c.name, o.order_id
FROM customers c FULL JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def customers_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.customers_with_orders(t.customers, t.orders)


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT customer_id, name FROM customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.customers_without_orders(t.customers, t.orders)


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def order_count_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.order_count_per_customer(t.customers, t.orders)


ORDER_COUNT_PER_CUSTOMER_SQL = """
SELECT c.customer_id, c.name, count(o.order_id) AS order_count
FROM customers c LEFT JOIN shop_orders o USING (customer_id) GROUP BY c.customer_id, c.name
"""


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.repeat_customers(t.orders, t.customers, 1)


REPEAT_CUSTOMERS_SQL = """
WITH n AS (SELECT customer_id, count(*) AS order_count FROM shop_orders GROUP BY customer_id
           HAVING count(*) > 1)
SELECT n.customer_id, c.name, n.order_count FROM n LEFT JOIN customers c USING (customer_id)
"""


def customers_above_average_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.customers_above_average_revenue(t.customers, t.orders, t.order_lines)


CUSTOMERS_ABOVE_AVERAGE_REVENUE_SQL = """
WITH r AS (SELECT o.customer_id, sum(l.quantity * l.unit_price) AS revenue
           FROM order_lines l JOIN shop_orders o USING (order_id) GROUP BY o.customer_id)
SELECT r.customer_id, c.name, r.revenue::DECIMAL(31,2) AS revenue
FROM r JOIN customers c USING (customer_id)
WHERE r.revenue * (SELECT count(*) FROM r) > (SELECT sum(revenue) FROM r)
"""


def customer_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.customer_revenue_rank(t.customers, t.orders, t.order_lines)


CUSTOMER_REVENUE_RANK_SQL = """
WITH r AS (SELECT c.customer_id, c.name, sum(l.quantity * l.unit_price) AS revenue
           FROM customers c JOIN shop_orders o USING (customer_id) JOIN order_lines l USING (order_id)
           GROUP BY c.customer_id, c.name)
SELECT customer_id, name, revenue::DECIMAL(31,2) AS revenue,
       (rank() OVER (ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM r
"""


def same_city_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, the customers living there and the pairs of distinct customers they form."""
    return customers.pair_counts(_t(spark, folder).customers, "city", "customer_id")


SAME_CITY_PAIR_COUNTS_SQL = """
SELECT city, count(DISTINCT customer_id) AS members,
       (count(DISTINCT customer_id) * (count(DISTINCT customer_id) - 1) // 2)::BIGINT AS pairs
FROM customers WHERE city IS NOT NULL GROUP BY city
"""


def same_category_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per category id, its products and the pairs of distinct products they form."""
    return customers.pair_counts(_t(spark, folder).products, "category_id", "product_id")


SAME_CATEGORY_PAIR_COUNTS_SQL = """
SELECT category_id, count(DISTINCT product_id) AS members,
       (count(DISTINCT product_id) * (count(DISTINCT product_id) - 1) // 2)::BIGINT AS pairs
FROM products WHERE category_id IS NOT NULL GROUP BY category_id
"""


# --- orders and sales --------------------------------------------------------------------

def shop_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.shop_counts(t.orders, t.customers, t.activity_logs, COUNTRY,
                             country_measure="customers_in_calvene")


SHOP_COUNTS_SQL = """
SELECT 'orders' AS measure, count(*) AS value FROM shop_orders
UNION ALL SELECT 'delivered_orders', count(*) FROM shop_orders WHERE status = 'delivered'
UNION ALL SELECT 'customers_in_calvene', count(*) FROM customers WHERE country = 'Calvène'
UNION ALL SELECT 'activity_logs', count(*) FROM activity_logs
"""


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.total_revenue(_t(spark, folder).order_lines)


TOTAL_REVENUE_SQL = """
SELECT sum(quantity * unit_price)::DECIMAL(31,2) AS revenue FROM order_lines
"""


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_product(_t(spark, folder).order_lines)


REVENUE_BY_PRODUCT_SQL = """
SELECT product_id, sum(quantity * unit_price)::DECIMAL(31,2) AS revenue
FROM order_lines GROUP BY product_id ORDER BY revenue DESC
"""


def revenue_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_order(_t(spark, folder).order_lines, BIG_ORDER)


REVENUE_BY_ORDER_SQL = """
SELECT order_id, sum(quantity * unit_price)::DECIMAL(31,2) AS revenue
FROM order_lines GROUP BY order_id HAVING sum(quantity * unit_price) > 20000
ORDER BY revenue DESC, order_id
"""


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return sales.orders_by_status(_t(spark, folder).orders)


ORDERS_BY_STATUS_SQL = """
SELECT status, count(*) AS order_count FROM shop_orders GROUP BY status ORDER BY order_count DESC
"""


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.revenue_by_city(t.orders, t.order_lines)


REVENUE_BY_CITY_SQL = """
SELECT o.delivery_city, sum(l.quantity * l.unit_price)::DECIMAL(31,2) AS revenue
FROM order_lines l JOIN shop_orders o USING (order_id) GROUP BY o.delivery_city
ORDER BY revenue DESC
"""


def orders_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.orders_with_customer(t.orders, t.customers)


ORDERS_WITH_CUSTOMER_SQL = """
SELECT o.order_id, c.name, o.order_date, o.status FROM shop_orders o JOIN customers c USING (customer_id)
"""


def delivered_orders_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.orders_with_customer(t.orders, t.customers, status="delivered")


DELIVERED_ORDERS_WITH_CUSTOMER_SQL = """
SELECT o.order_id, c.name, o.order_date, o.status FROM shop_orders o JOIN customers c USING (customer_id)
WHERE o.status = 'delivered'
"""


def order_revenue_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.order_revenue_with_customer(t.order_lines, t.orders, t.customers)


ORDER_REVENUE_WITH_CUSTOMER_SQL = """
WITH r AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM order_lines GROUP BY order_id)
SELECT r.order_id, c.name, r.revenue::DECIMAL(31,2) AS revenue
FROM r JOIN shop_orders o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
ORDER BY revenue DESC, order_id
"""


def delivered_orders_above_average(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.delivered_orders_above_average(t.orders, t.customers, t.order_lines)


DELIVERED_ORDERS_ABOVE_AVERAGE_SQL = """
WITH d AS (SELECT o.order_id, c.name, o.order_date, sum(l.quantity * l.unit_price) AS revenue
           FROM shop_orders o JOIN customers c USING (customer_id) JOIN order_lines l USING (order_id)
           WHERE o.status = 'delivered' GROUP BY o.order_id, c.name, o.order_date)
SELECT order_id, name, order_date, revenue::DECIMAL(31,2) AS revenue FROM d
WHERE revenue * (SELECT count(*) FROM d) > (SELECT sum(revenue) FROM d)
ORDER BY revenue DESC
"""


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.order_details(t.orders, t.customers, t.order_lines)


ORDER_DETAILS_SQL = """
SELECT o.order_id, c.name, o.order_date, o.status, o.delivery_city,
       coalesce((SELECT sum(l.quantity * l.unit_price) FROM order_lines l WHERE l.order_id = o.order_id),
                0)::DECIMAL(12,2) AS total_amount
FROM shop_orders o JOIN customers c USING (customer_id)
"""


def order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_sequence(_t(spark, folder).orders)


ORDER_SEQUENCE_SQL = """
SELECT order_id, customer_id, order_date,
       (row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id))::INTEGER AS seq
FROM shop_orders
"""


def latest_order_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return sales.latest_order_per_customer(_t(spark, folder).orders)


LATEST_ORDER_PER_CUSTOMER_SQL = """
SELECT customer_id, order_id, order_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rn
  FROM shop_orders) WHERE rn = 1
"""


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    return sales.recent_orders(_t(spark, folder).orders, 5, status="delivered")


RECENT_ORDERS_SQL = """
SELECT order_id, customer_id, order_date FROM shop_orders WHERE status = 'delivered'
ORDER BY order_date DESC, order_id DESC LIMIT 5
"""


def best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.best_sellers(t.products, t.order_lines, 3)


BEST_SELLERS_SQL = """
SELECT l.product_id, p.name, sum(l.quantity)::BIGINT AS units_sold
FROM order_lines l JOIN products p USING (product_id) GROUP BY l.product_id, p.name
ORDER BY units_sold DESC, product_id LIMIT 3
"""


def products_never_ordered(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.products_never_ordered(t.products, t.order_lines)


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
"""


def distinct_delivery_cities(spark: SparkSession, folder: str) -> DataFrame:
    return sales.distinct_delivery_cities(_t(spark, folder).orders)


DISTINCT_DELIVERY_CITIES_SQL = "SELECT DISTINCT delivery_city FROM shop_orders"


def product_city_grid(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.product_city_grid(t.products, t.orders, 10)


PRODUCT_CITY_GRID_SQL = """
SELECT p.product_id, p.name AS product, c.delivery_city
FROM products p, (SELECT DISTINCT delivery_city FROM shop_orders) c
ORDER BY p.product_id, c.delivery_city COLLATE "C" NULLS FIRST LIMIT 10
"""


# --- activity, reviews and prices --------------------------------------------------------

def product_views(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.product_views(_t(spark, folder).activity_logs)


PRODUCT_VIEWS_SQL = """
SELECT metadata.product_id AS product_id, count(*) AS view_count
FROM activity_logs WHERE action = 'product_view' GROUP BY 1
"""


def activity_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.activity_by_city(_t(spark, folder).activity_logs)


ACTIVITY_BY_CITY_SQL = """
SELECT metadata.city AS city, count(*) AS events FROM activity_logs
WHERE metadata.city IS NOT NULL GROUP BY 1 ORDER BY events DESC, city COLLATE "C"
"""


def activity_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.activity_by_device(_t(spark, folder).activity_logs)


ACTIVITY_BY_DEVICE_SQL = """
SELECT metadata.device AS device, count(*) AS events FROM activity_logs
WHERE metadata.device IS NOT NULL GROUP BY 1 ORDER BY events DESC
"""


def review_summary(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.review_summary(_t(spark, folder).reviews)


REVIEW_SUMMARY_SQL = """
SELECT product_id,
       (((10 * sum(rating)) // count(*)
         + CASE WHEN 2 * ((10 * sum(rating)) % count(*)) >= count(*) THEN 1 ELSE 0 END) / 10.0
       )::DOUBLE AS avg_rating,
       count(*) AS review_count
FROM reviews GROUP BY product_id
"""


def reviews_at_least(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.reviews_at_least(_t(spark, folder).reviews, 4)


REVIEWS_AT_LEAST_SQL = "SELECT * FROM reviews WHERE rating >= 4"


def product_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.product_review_texts(_t(spark, folder).reviews, LOOKUP_PRODUCT)


PRODUCT_REVIEW_TEXTS_SQL = "SELECT review_id, comment, rating FROM reviews WHERE product_id = 3"


def user_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.user_timeline(_t(spark, folder).activity_logs, TIMELINE_USER)


USER_TIMELINE_SQL = "SELECT * FROM activity_logs WHERE user_id = 7 ORDER BY ts DESC"


def price_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.price_timeline(_t(spark, folder).price_history, LOOKUP_PRODUCT)


PRICE_TIMELINE_SQL = """
SELECT product_id, price, changed_at FROM price_history WHERE product_id = 3 ORDER BY changed_at
"""


def most_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return engagement.most_viewed_products(t.activity_logs, t.products)


MOST_VIEWED_PRODUCTS_SQL = """
WITH v AS (SELECT metadata.product_id AS viewed, count(*) AS view_count FROM activity_logs
           WHERE action = 'product_view' GROUP BY 1)
SELECT p.product_id, p.name, p.category_id, v.view_count
FROM v LEFT JOIN products p ON p.product_id = v.viewed ORDER BY view_count DESC, product_id
"""
