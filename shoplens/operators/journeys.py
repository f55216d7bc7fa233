"""How customers come back, what they do on the way to an order, and how orders reach them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import revenue_sum, utc_date
from shoplens.operators.marts import with_place_name
from shoplens.schemas import REVENUE


def customer_cohorts(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """How many customers of each first month ordered in each later month, and for how much.

    Orders become one row per customer and month before customers are looked up, so a customer
    with very many orders is a few rows.
    """
    month = F.trunc("order_date", "month").alias("month")
    per_order = order_lines.groupBy("order_id").agg(revenue_sum().alias("revenue"))
    active = (orders.select("order_id", "customer_id", month).join(per_order, "order_id", "left")
              .groupBy("customer_id", "month").agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")))
    first = orders.groupBy("customer_id").agg(F.trunc(F.min("order_date"), "month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counted = (active.join(first, "customer_id").groupBy("cohort_month", later)
               .agg(F.count("*").alias("customer_count"), F.sum("revenue").cast(REVENUE).alias("revenue")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customer_count"))).over(Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "months_later", size.alias("cohort_size"), "customer_count", "revenue")


def product_funnel(products: DataFrame, activity_logs: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per product: users who viewed it, who then put it in the cart, and who then ordered it.

    Each step keeps one time per user and product: the first view, the first cart add from then
    on, and the last order, since a later order than the cart add is enough.
    """
    pair = ["product_id", "user_id"]
    events = activity_logs.select("user_id", F.col("metadata.product_id").alias("product_id"), "action", "ts").filter(
        F.col("product_id").isNotNull())
    views = events.filter("action = 'product_view'").groupBy(pair).agg(F.min("ts").alias("viewed"))
    carts = (events.filter("action = 'add_to_cart'").join(views, pair).filter("ts >= viewed")
             .groupBy(pair).agg(F.min("ts").alias("added")))
    bought = (order_lines.select("order_id", "product_id").join(orders.select(
        "order_id", F.col("customer_id").alias("user_id"), "order_date"), "order_id")
        .groupBy(pair).agg(F.max("order_date").alias("ordered")))
    steps = views.join(carts.join(bought, pair, "left"), pair, "left")
    ordered = F.col("ordered") >= utc_date(F.col("added"))
    counts = steps.groupBy("product_id").agg(F.count("*").alias("viewers"), F.count("added").alias("cart_users"),
                                             F.count_if(ordered).alias("buyers"))
    none = F.lit(0).cast("bigint")
    return products.select("product_id", "name").join(counts, "product_id", "left").select(
        "product_id", "name", *[F.coalesce(c, none).alias(c) for c in ("viewers", "cart_users", "buyers")])


def delivery_report(deliveries: DataFrame, orders: DataFrame, share: tuple[int, int] = (9, 10)) -> DataFrame:
    """Per city: deliveries, those that arrived or came back, and how many days customers waited.

    ``slow_days`` is the fewest days within which ``share`` of the deliveries arrived. Deliveries
    are counted per city and number of days first; all else follows from these few rows.
    """
    placed = with_place_name(deliveries.drop("_place"), "city", "_place").join(
        orders.select("order_id", "order_date"), "order_id", "left")
    days = F.when(F.col("status") == "delivered", F.date_diff("delivery_date", "order_date")).alias("days")
    is_ = lambda status: F.count_if(F.col("status") == status)
    counted = placed.groupBy(F.col("_place").alias("city"), days).agg(
        F.count("*").alias("n"), is_("delivered").alias("delivered"), is_("returned").alias("returned"))
    known = F.when(F.col("days").isNotNull(), F.col("n"))
    so_far = F.sum(known).over(Window.partitionBy("city").orderBy("days"))
    all_known = F.sum(known).over(Window.partitionBy("city"))
    within = F.when(so_far * share[1] >= all_known * share[0], F.col("days"))
    return counted.withColumn("within", within).groupBy("city").agg(
        F.sum("n").alias("delivery_count"), F.sum("delivered").alias("delivered_count"), F.sum("returned").alias("returned_count"),
        (F.sum(F.col("days") * F.col("n")) / F.sum(known)).alias("mean_days"), F.min("within").alias("slow_days"))


def sales_by_listed_price(price_history: DataFrame, order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, units and revenue of each product while each listed price was valid.

    A price is valid from the day of its change up to the day before the next one; the last
    price of a day counts. Sales are summed per product and day before their price is looked up.
    """
    latest = F.max(F.struct("changed_at", "price"))["price"]
    listed = price_history.groupBy("product_id", utc_date(F.col("changed_at")).alias("day")).agg(latest.alias("price"))
    per_order = order_lines.groupBy("product_id", "order_id").agg(F.sum("quantity").alias("units"), revenue_sum().alias("revenue"))
    sold = (per_order.join(orders.select("order_id", F.col("order_date").alias("day")), "order_id").groupBy("product_id", "day")
            .agg(F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    both = listed.withColumn("valid_from", F.col("day")).unionByName(sold, allowMissingColumns=True)
    valid_from = F.last("valid_from", ignorenulls=True).over(Window.partitionBy("product_id").orderBy("day"))
    total = lambda column, kind: F.coalesce(F.sum(column), F.lit(0)).cast(kind)
    periods = (both.withColumn("valid_from", valid_from).filter("valid_from is not null").groupBy("product_id", "valid_from")
               .agg(F.max("price").alias("price"), total("orders", "bigint").alias("order_count"),
                    total("units", "bigint").alias("units_sold"), total("revenue", REVENUE).alias("revenue")))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return periods.select("product_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "price",
                          "order_count", "units_sold", "revenue")


def _unknown(df: DataFrame, key: str) -> Column:
    """A key that no row has, for references to nothing."""
    return F.lit(df.agg(F.least(F.coalesce(F.min(key), F.lit(0)), F.lit(0)) - 1).first()[0]).cast("bigint")


def sales_star(order_lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
               categories: DataFrame) -> dict[str, DataFrame]:
    """A fact table ``sales``, one row per order line, and the dimensions that it refers to.

    ``days``, ``customers``, ``products`` and ``cities`` each have a row of their own for what is
    missing or unknown, so an inner join of the fact with its dimensions keeps every line.
    """
    no_customer, no_product = _unknown(customers, "customer_id"), _unknown(products, "product_id")
    placed = with_place_name(orders.select("order_id", "customer_id", "order_date", "delivery_city"), "delivery_city", "city")
    # A city's key follows from its name; the few names make an equal one for two of them unthinkable.
    city_key = F.coalesce(F.when(F.col("city").isNotNull(), F.xxhash64("city")), F.lit(0)).alias("city_key")
    day_key = F.coalesce(F.date_format("order_date", "yyyyMMdd").cast("int"), F.lit(0)).alias("day_key")
    known = lambda df, key: df.select(key, F.col(key).alias(f"_{key}"))
    sales = (order_lines.join(placed, "order_id", "left").join(known(customers, "customer_id"), "customer_id", "left")
             .join(known(products, "product_id"), "product_id", "left")
             .select("line_id", "order_id", day_key, F.coalesce("_customer_id", no_customer).alias("customer_key"),
                     F.coalesce("_product_id", no_product).alias("product_key"), city_key, "quantity",
                     (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)").alias("revenue")))

    def with_unknown(df: DataFrame, key: str, value: Column) -> DataFrame:
        one = df.sparkSession.range(1).select(value.cast(df.schema[key].dataType).alias(key))
        return df.unionByName(one, allowMissingColumns=True)

    named = F.col("name").alias("category")
    items = products.join(categories.select("category_id", named), "category_id", "left").select(
        F.col("product_id").alias("product_key"), F.col("name").alias("product"), "category")
    dates = placed.filter("order_date is not null").select(
        day_key, "order_date", F.year("order_date").alias("year"), F.month("order_date").alias("month")).distinct()
    people = customers.select(F.col("customer_id").alias("customer_key"), F.col("name").alias("customer"), "country")
    return {"sales": sales, "days": with_unknown(dates, "day_key", F.lit(0)),
            "customers": with_unknown(people, "customer_key", no_customer),
            "products": with_unknown(items, "product_key", no_product),
            "cities": with_unknown(placed.filter("city is not null").select(city_key, "city").distinct(), "city_key", F.lit(0))}
