"""Further marketplace reports built from the raw tables.

Each function takes the (staged or raw) DataFrames it reads and returns one
report. Aggregation happens before joins wherever the grain allows, and
zero-filled grids are built per member with ``sequence`` rather than with a
cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import hours_between, month_start, seconds_between
from marketlens.functions.numeric import to_money
from marketlens.functions.text import city_normal_form, haversine_km, url_host, url_parameter, url_path
from marketlens.operators.analytics import member_month_spine, neighbour_in_order, period_growth, stage_durations
from marketlens.operators.tables import latest_per_key, net_totals
from marketlens.plans.marts import UNCATEGORIZED

TS = "order_purchase_timestamp"


def _ratio(num, den):
    """Unrounded ratio as a double; NULL on a zero or NULL divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def seller_monthly_gmv(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly GMV, orders, items and growth per seller, gap-free from the first sale to the last purchase month."""
    lines = (items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id", "price")
             .join(orders.select("order_id", month_start(TS).alias("month_start")), "order_id"))
    measured = lines.groupBy("seller_id", "month_start").agg(
        F.sum("price").alias("gmv"), F.count_distinct("order_id").alias("orders_count"),
        F.count("*").alias("items_sold"))
    first = measured.groupBy("seller_id").agg(F.min("month_start").alias("_first"))
    last = orders.select(F.max(month_start(TS))).scalar()
    spine = member_month_spine(first, ["seller_id"], F.col("_first"), last)
    grid = spine.join(measured, ["seller_id", "month_start"], "left").select(
        "seller_id", "month_start", to_money(F.coalesce("gmv", F.lit(0))).alias("gmv"),
        F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
        F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"))
    return period_growth(grid, "gmv", "month_start", by=["seller_id"])


def person_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, purchase month) of orders paired with their buyer row."""
    return (orders.select("customer_id", month_start(TS).alias("month_start"))
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .where(F.col("customer_unique_id").isNotNull())
            .select("customer_unique_id", "month_start").distinct())


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-purchase month and month offset: cohort size, persons buying again, and their share."""
    pm = person_months(orders, customers)
    cohort = pm.groupBy("customer_unique_id").agg(F.min("month_start").alias("cohort_month"))
    activity = (pm.join(cohort, "customer_unique_id")
                .select("cohort_month", F.months_between("month_start", "cohort_month").cast("bigint").alias("month_offset"))
                .groupBy("cohort_month", "month_offset").agg(F.count("*").alias("active")))
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    last = pm.select(F.max("month_start")).scalar()
    spine = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.months_between(last, F.col("cohort_month")).cast("bigint"))).alias("month_offset"))
    grid = spine.join(activity, ["cohort_month", "month_offset"], "left")
    return grid.select("cohort_month", "month_offset", F.col("cohort_size").cast("bigint").alias("cohort_size"),
                       F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                       _ratio(F.coalesce("active", F.lit(0)), F.col("cohort_size")).alias("share"))


def state_monthly_sales(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """GMV, orders and buyers per buyer state at the time of the order and purchase month."""
    buyers = (orders.select("order_id", "customer_id", month_start(TS).alias("month_start"))
              .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left"))
    lines = items.select("order_id", "price").join(buyers, "order_id")
    return lines.groupBy("customer_state", "month_start").agg(
        to_money(F.sum("price")).alias("gmv"), F.count_distinct("order_id").alias("orders_count"),
        F.count_distinct("customer_unique_id").alias("buyers"))


def route_delivery_performance(items: DataFrame, orders: DataFrame, customers: DataFrame,
                               sellers: DataFrame) -> DataFrame:
    """Delivery performance of lines per route from seller state to buyer state (unrounded)."""
    timed = stage_durations(orders).select("order_id", "customer_id", "transit_time_hours", "delay_delivery_hours")
    orders_states = timed.join(customers.select("customer_id", "customer_state"), "customer_id")
    lines = (items.select("order_id", "seller_id")
             .join(sellers.select("seller_id", "seller_state"), "seller_id")
             .join(orders_states, "order_id"))
    agg = lines.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("lines"), F.count("delay_delivery_hours").alias("delivered_lines"),
        F.avg("transit_time_hours").alias("avg_transit_hours"),
        F.count_if(F.col("delay_delivery_hours") <= 0).alias("_on_time"),
        F.avg("delay_delivery_hours").alias("avg_delay_hours"))
    return agg.select("seller_state", "customer_state", "lines", "delivered_lines", "avg_transit_hours",
                      _ratio(F.col("_on_time"), F.col("delivered_lines")).alias("on_time_rate"), "avg_delay_hours")


def valid_point() -> F.Column:
    return F.col("geolocation_lat").between(-90, 90) & F.col("geolocation_lng").between(-180, 180)


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One centroid per zip prefix, with point counts, repeated-point share inputs and the main state."""
    g = geolocation.withColumn("_valid", valid_point())
    main = g.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count("*").alias("points"),
        F.count_distinct("geolocation_lat", "geolocation_lng").alias("distinct_points"),
        F.count_if(~F.col("_valid")).alias("invalid_points"),
        F.avg(F.when(F.col("_valid"), F.col("geolocation_lat"))).alias("centroid_lat"),
        F.avg(F.when(F.col("_valid"), F.col("geolocation_lng"))).alias("centroid_lng"))
    per_state = (g.where(F.col("geolocation_state").isNotNull())
                 .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), "geolocation_state")
                 .agg(F.count("*").alias("_n")))
    state = per_state.groupBy("zip_code_prefix").agg(
        F.min_by("geolocation_state", F.struct(-F.col("_n"), F.col("geolocation_state"))).alias("state"))
    return main.join(state, "zip_code_prefix", "left").select(
        "zip_code_prefix", F.col("points").cast("bigint").alias("points"),
        F.col("distinct_points").cast("bigint").alias("distinct_points"),
        F.col("invalid_points").cast("bigint").alias("invalid_points"), "centroid_lat", "centroid_lng", "state")


def valid_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip prefix over its valid points (one row per zip)."""
    return (geolocation.where(valid_point())
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip"))
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")))


def shipping_distance(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                      geolocation: DataFrame) -> DataFrame:
    """Mean seller-to-buyer great-circle distance (km) of lines per (seller state, buyer state).

    Points are reduced to one centroid per zip first, so each line joins one
    row per side instead of every point of the zip.
    """
    cent = valid_centroids(geolocation)
    buyer = (orders.select("order_id", "customer_id")
             .join(customers.select("customer_id", "customer_zip_code_prefix", "customer_state"), "customer_id")
             .join(cent.select(F.col("zip").alias("customer_zip_code_prefix"), F.col("lat").alias("lat2"),
                               F.col("lng").alias("lng2")), "customer_zip_code_prefix"))
    seller = (sellers.select("seller_id", "seller_zip_code_prefix", "seller_state")
              .join(cent.select(F.col("zip").alias("seller_zip_code_prefix"), F.col("lat").alias("lat1"),
                                F.col("lng").alias("lng1")), "seller_zip_code_prefix"))
    lines = items.select("order_id", "seller_id").join(seller, "seller_id").join(buyer, "order_id")
    dist = haversine_km(F.col("lat1"), F.col("lng1"), F.col("lat2"), F.col("lng2"))
    return lines.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("lines"), F.avg(dist).alias("avg_distance_km"))


def url_breakdown(pages: DataFrame, parameter: str = "utm_source") -> DataFrame:
    """Pages per host, path and traffic source parsed from the URL text."""
    return (pages.where(F.col("url").isNotNull())
            .groupBy(url_host("url").alias("host"), url_path("url").alias("path"),
                     url_parameter("url", parameter).alias("source"))
            .agg(F.count("*").alias("pages")))


def order_net_totals(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: billed goods plus freight, amount paid, the gap and the paid ratio."""
    billed = F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0))
    sums = net_totals({"billed": (items, billed), "paid": (payments, F.col("payment_value"))}, "order_id")
    return sums.select("order_id", to_money(F.col("billed")).alias("billed"), to_money(F.col("paid")).alias("paid"),
                       to_money(F.col("paid") - F.col("billed")).alias("gap"),
                       _ratio(F.col("paid"), F.when(F.col("billed") != 0, F.col("billed"))).alias("paid_ratio"))


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """One review row per order: answered last, then created last, then the highest review id."""
    r = reviews.where(F.col("order_id").isNotNull()).withColumns({
        "_answer": F.col("review_answer_timestamp").try_cast("timestamp_ntz"),
        "_created": F.col("review_creation_date").try_cast("timestamp_ntz")})
    best = latest_per_key(r, ["order_id"], ["_answer", "_created", "review_id"])
    return best.select("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                       "review_creation_date", "review_answer_timestamp")


def zip_city_resolution(geolocation: DataFrame) -> DataFrame:
    """One clean city name per zip prefix: the normal form carried by most rows, ties to the smallest.

    Rows collapse to one per (zip, raw spelling) before the accent-stripping
    step, so the Python helper sees each spelling of a zip once.
    """
    spellings = (geolocation.where(F.col("geolocation_city").isNotNull())
                 .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), "geolocation_city")
                 .agg(F.count("*").alias("_rows"))
                 .withColumn("_norm", city_normal_form("geolocation_city"))
                 .where(F.col("_norm") != ""))
    per_norm = spellings.groupBy("zip_code_prefix", "_norm").agg(F.sum("_rows").alias("_n"))
    best = per_norm.groupBy("zip_code_prefix").agg(F.min_by("_norm", F.struct(-F.col("_n"), F.col("_norm"))).alias("city"))
    stats = spellings.groupBy("zip_code_prefix").agg(F.count("*").alias("spellings"), F.sum("_rows").alias("rows"))
    return best.join(stats, "zip_code_prefix").select(
        "zip_code_prefix", "city", F.col("spellings").cast("bigint").alias("spellings"),
        F.col("rows").cast("bigint").alias("rows"))


def shared_review_ids(reviews: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Review ids attached to two or more orders, with their orders, rows and persons."""
    people = (orders.select("order_id", "customer_id")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .select("order_id", "customer_unique_id"))
    r = reviews.where(F.col("review_id").isNotNull()).select("review_id", "order_id")
    agg = (r.join(people, "order_id", "left").groupBy("review_id")
           .agg(F.count_distinct("order_id").alias("orders"), F.count("*").alias("rows"),
                F.count_distinct("customer_unique_id").alias("persons")))
    return agg.where(F.col("orders") >= 2).select(
        "review_id", F.col("orders").cast("bigint").alias("orders"), F.col("rows").cast("bigint").alias("rows"),
        F.col("persons").cast("bigint").alias("persons"))


def line_categories(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each line's English category, 'Uncategorized' when product, category or translation is missing."""
    names = translation.select("product_category_name", "product_category_name_english")
    cats = products.select("product_id", "product_category_name").join(F.broadcast(names), "product_category_name", "left")
    return (items.join(cats.select("product_id", "product_category_name_english"), "product_id", "left")
            .withColumn("category_name", F.coalesce("product_category_name_english", F.lit(UNCATEGORIZED))))


def review_score_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame,
                             translation: DataFrame) -> DataFrame:
    """Mean score and low-score share per category over every (review row, line of its order) pair.

    Reviews reduce to per-order sums and lines to per-(order, category)
    counts; the pair totals are products of the two, so review-by-line pairs
    are never materialised.
    """
    score = F.trim(F.col("review_score")).try_cast("bigint")
    per_order = (reviews.select("order_id", score.alias("s")).where(F.col("s").isNotNull())
                 .groupBy("order_id").agg(F.count("*").alias("_k"), F.sum("s").alias("_sum"),
                                          F.count_if(F.col("s") <= 2).alias("_low")))
    per_cat = (line_categories(items.select("order_id", "product_id"), products, translation)
               .groupBy("order_id", "category_name").agg(F.count("*").alias("_m")))
    pairs = per_cat.join(per_order, "order_id").groupBy("category_name").agg(
        F.sum(F.col("_m") * F.col("_k")).alias("pairs"), F.sum(F.col("_m") * F.col("_sum")).alias("_score"),
        F.sum(F.col("_m") * F.col("_low")).alias("_lows"))
    return pairs.select("category_name", F.col("pairs").cast("bigint").alias("pairs"),
                        _ratio(F.col("_score"), F.col("pairs")).alias("avg_score"),
                        _ratio(F.col("_lows"), F.col("pairs")).alias("low_share"))


def monthly_delivery_performance(fct_orders: DataFrame) -> DataFrame:
    """Per purchase month: orders with lines, how many were delivered, mean stage hours and lateness.

    Means are over orders where the stage has both times (unrounded);
    on_time_rate is orders with delay <= 0 over orders with a delay;
    inverted_orders counts orders whose dispatch or transit is negative (a
    step recorded before the one it follows).
    """
    o = fct_orders.where(F.col(TS).isNotNull()).withColumn("month_start", month_start(TS))
    agg = o.groupBy("month_start").agg(
        F.count("*").alias("orders"), F.count("delay_delivery_hours").alias("delivered_orders"),
        F.avg("approval_time_hours").alias("avg_approval_hours"),
        F.avg("dispatch_time_hours").alias("avg_dispatch_hours"),
        F.avg("transit_time_hours").alias("avg_transit_hours"),
        F.avg("delay_delivery_hours").alias("avg_delay_hours"),
        F.count_if(F.col("delay_delivery_hours") <= 0).alias("_on_time"),
        F.count_if(F.col("delay_delivery_hours") > 0).alias("late_orders"),
        F.count_if((F.col("dispatch_time_hours") < 0) | (F.col("transit_time_hours") < 0)).alias("inverted_orders"))
    return agg.select("month_start", "orders", "delivered_orders", "avg_approval_hours", "avg_dispatch_hours",
                      "avg_transit_hours", "avg_delay_hours",
                      _ratio(F.col("_on_time"), F.col("delivered_orders")).alias("on_time_rate"),
                      "late_orders", "inverted_orders")


def seller_cohort_retention(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Cohort table of sellers: for each first-sale month, how many sellers sell again in each later month.

    Lines count when their seller is known and their order exists. One row
    per cohort month and every offset up to the last month with a sale;
    zero-filled; share is unrounded.
    """
    sm = (items.select("order_id", "seller_id")
          .join(sellers.select("seller_id"), "seller_id")
          .join(orders.select("order_id", month_start(TS).alias("month_start")), "order_id")
          .select("seller_id", "month_start").distinct())
    cohort = sm.groupBy("seller_id").agg(F.min("month_start").alias("cohort_month"))
    activity = (sm.join(cohort, "seller_id")
                .select("cohort_month", F.months_between("month_start", "cohort_month").cast("bigint").alias("month_offset"))
                .groupBy("cohort_month", "month_offset").agg(F.count("*").alias("active")))
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    last = sm.select(F.max("month_start")).scalar()
    spine = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.months_between(last, F.col("cohort_month")).cast("bigint"))).alias("month_offset"))
    grid = spine.join(activity, ["cohort_month", "month_offset"], "left")
    return grid.select("cohort_month", "month_offset", F.col("cohort_size").cast("bigint").alias("cohort_size"),
                       F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                       _ratio(F.coalesce("active", F.lit(0)), F.col("cohort_size")).alias("share"))


def freight_share_by_route(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Freight against goods value per route from seller state to buyer state.

    Lines with a known seller and an order with a buyer row. gmv and freight
    are sums (a NULL freight counts as 0); freight_share = freight / gmv,
    NULL when gmv is 0; avg_freight is the mean freight per line.
    """
    buyers = orders.select("order_id", "customer_id").join(customers.select("customer_id", "customer_state"),
                                                           "customer_id")
    lines = (items.select("order_id", "seller_id", "price", F.coalesce("freight_value", F.lit(0)).alias("_freight"))
             .join(sellers.select("seller_id", "seller_state"), "seller_id")
             .join(buyers, "order_id"))
    agg = lines.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("lines"), F.sum("price").alias("_gmv"), F.sum("_freight").alias("_fr"))
    return agg.select("seller_state", "customer_state", "lines", to_money(F.col("_gmv")).alias("gmv"),
                      to_money(F.col("_fr")).alias("freight"),
                      _ratio(F.col("_fr"), F.when(F.col("_gmv") != 0, F.col("_gmv"))).alias("freight_share"),
                      _ratio(F.col("_fr"), F.col("lines")).alias("avg_freight"))


def review_answer_lag(reviews: DataFrame) -> DataFrame:
    """How fast reviews are answered, per creation month and score.

    Review rows (repeats included) whose creation date and score are
    readable. answered: rows with an answer time; avg_lag_hours: mean whole
    hours from creation to answer over answered rows (unrounded);
    within_day_share: answered within 24 hours / answered; early_answers:
    answers recorded before the creation date.
    """
    r = (reviews.select(F.col("review_creation_date").try_cast("timestamp_ntz").alias("_created"),
                        F.col("review_answer_timestamp").try_cast("timestamp_ntz").alias("_answered"),
                        F.trim(F.col("review_score")).try_cast("bigint").alias("review_score"))
         .where(F.col("_created").isNotNull() & F.col("review_score").isNotNull())
         .withColumn("_lag", hours_between("_created", "_answered")))
    agg = r.groupBy(month_start("_created").alias("month_start"), "review_score").agg(
        F.count("*").alias("reviews"), F.count("_lag").alias("answered"), F.avg("_lag").alias("avg_lag_hours"),
        F.count_if((F.col("_lag") >= 0) & (F.col("_lag") < 24)).alias("_day"),
        F.count_if(F.col("_lag") < 0).alias("early_answers"))
    return agg.select("month_start", "review_score", "reviews", "answered", "avg_lag_hours",
                      _ratio(F.col("_day"), F.col("answered")).alias("within_day_share"), "early_answers")


def repeat_purchase_interval(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Time between a person's consecutive purchases, summarised per first-purchase month.

    Orders are paired with their buyer row; a person's orders are taken in
    purchase order (ties by order id). Per cohort month: persons, repeat
    persons (two orders or more), avg_days_to_second (first to second
    purchase) and avg_gap_days (every gap between consecutive purchases),
    in fractional days from whole seconds. The previous purchase is found
    per (person, purchase day) with day edges stitched separately, so one
    person with very many orders does not land in a single task.
    """
    pairs = (orders.select("order_id", "customer_id", TS)
             .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
             .where(F.col("customer_unique_id").isNotNull() & F.col(TS).isNotNull()))
    day = F.datediff(F.to_date(F.col(TS)), F.lit("1970-01-01").cast("date"))
    with_prev = neighbour_in_order(pairs, ["customer_unique_id"], [TS, "order_id"], day, "prev", "_p")
    gaps = with_prev.withColumn("_gap", seconds_between(F.col("_p")[TS], TS) / F.lit(86400.0))
    # The first order has no gap, so the earliest order with a gap is the second purchase.
    first_gap_order = F.when(F.col("_gap").isNotNull(), F.struct(F.col(TS), F.col("order_id")))
    per_person = gaps.groupBy("customer_unique_id").agg(
        F.min(month_start(TS)).alias("cohort_month"), F.count("*").alias("_orders"),
        F.min_by("_gap", first_gap_order).alias("_second_gap"),
        F.sum("_gap").alias("_gap_sum"), F.count("_gap").alias("_gaps"))
    agg = per_person.groupBy("cohort_month").agg(
        F.count("*").alias("persons"), F.count_if(F.col("_orders") >= 2).alias("repeat_persons"),
        F.avg("_second_gap").alias("avg_days_to_second"),
        F.sum("_gap_sum").alias("_s"), F.sum("_gaps").alias("_n"))
    return agg.select("cohort_month", F.col("persons").cast("bigint").alias("persons"),
                      F.col("repeat_persons").cast("bigint").alias("repeat_persons"), "avg_days_to_second",
                      _ratio(F.col("_s"), F.col("_n")).alias("avg_gap_days"))
