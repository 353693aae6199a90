"""Declared data checks of the warehouse and the reports that run them.

The suites are data (``Check`` records). The runner fuses every row-level
check of a table (not NULL, accepted values, ranges, expressions) into one
aggregate pass over that table and every key check of a table (unique,
unique combination) into one grouping-sets pass; references anti-join
distinct keys. The result is one report row per check with its failure
count and pass, warn or error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import checks as chk
from marketlens.plans import staging
from marketlens.sources.tables import Sources

ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)
# The 27 two-letter codes of the country's states and federal district.
STATE_CODES = ("AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA", "PB",
               "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO")


# ---------------------------------------------------------------------------
# Checks over the raw tables, each in the shape of its own report.
# ---------------------------------------------------------------------------

def _raw_score(df: DataFrame) -> DataFrame:
    return df.withColumn("review_score", F.expr(staging.REVIEW_SCORE))


NOT_NULL_CHECKS = (
    ("shop_orders", ("order_id", "customer_id", "order_status")),
    ("customers", ("customer_id", "customer_unique_id", "customer_state", "customer_zip_code_prefix")),
    ("order_items", ("order_id", "product_id", "price")),
    ("order_payments", ("order_id", "payment_type", "payment_value", "payment_installments")),
    ("order_reviews", ("order_id", "review_score")),
    ("products", ("product_id", "product_category_name", "product_name_lenght")),
    ("sellers", ("seller_id", "seller_zip_code_prefix")),
    ("geolocation", ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")),
    ("category_translation", ("string_field_0", "string_field_1")),
)
NOT_NULL_WARN = {("products", "product_category_name"), ("products", "product_name_lenght")}


def _raw(raw: Sources, name: str) -> DataFrame:
    df = raw.table(name)
    return _raw_score(df) if name == "order_reviews" else df


def _one_pass_counts(df: DataFrame, table: str, conds: Sequence[tuple[str, Column]]) -> DataFrame:
    """Count rows meeting each condition in one aggregate over ``df``: (table_name, column_name, failures)."""
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(conds)])
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"c{i}").alias("failures"))
                                  for i, (name, _) in enumerate(conds)]))
    return agg.select(F.lit(table).alias("table_name"), stacked.alias("s")).select(
        "table_name", "s.column_name", F.col("s.failures").cast("bigint").alias("failures"))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(raw: Sources) -> DataFrame:
    """The 26 declared not-NULL checks on the raw tables, one aggregate pass per table."""
    parts = [_one_pass_counts(_raw(raw, t), t, [(c, F.col(c).isNull()) for c in cols]) for t, cols in NOT_NULL_CHECKS]
    sev = F.when(F.struct("table_name", "column_name").isin(
        *[F.struct(F.lit(t), F.lit(c)) for t, c in sorted(NOT_NULL_WARN)]), F.lit("warn")).otherwise(F.lit("error"))
    return _union(parts).select("table_name", "column_name", sev.alias("severity"), "failures",
                                chk.status_of(F.col("failures"), sev).alias("status"))


UNIQUE_KEYS = (("shop_orders", "order_id"), ("customers", "customer_id"), ("products", "product_id"),
               ("sellers", "seller_id"))


def check_unique(raw: Sources) -> DataFrame:
    """Repeated values of the four declared single-column keys."""
    return _union([chk.unique_violations(raw.table(t), c).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col("value").cast("string").alias("value"),
        "occurrences") for t, c in UNIQUE_KEYS])


def check_accepted_values(raw: Sources) -> DataFrame:
    """Values outside the declared lists of order status, payment type and review score."""
    specs = (("shop_orders", "order_status", F.col("order_status"), ORDER_STATUSES),
             ("order_payments", "payment_type", F.col("payment_type"), PAYMENT_TYPES),
             ("order_reviews", "review_score", F.expr(staging.REVIEW_SCORE), REVIEW_SCORES))
    return _union([chk.accepted_values_violations(raw.table(t), expr, values).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col("value").cast("string").alias("value"),
        "occurrences") for t, c, expr, values in specs])


REFERENCES = (
    ("order_items", "order_id", "shop_orders", "order_id", "error"),
    ("order_payments", "order_id", "shop_orders", "order_id", "error"),
    ("order_reviews", "order_id", "shop_orders", "order_id", "error"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix", "warn"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix", "warn"),
    ("products", "product_category_name", "category_translation", "string_field_0", "warn"),
)


def check_relationships(raw: Sources) -> DataFrame:
    """Dangling child values of the six declared references."""
    return _union([chk.relationship_violations(raw.table(ct), cc, raw.table(pt), pc).select(
        F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"), F.col("value").cast("string").alias("value"),
        F.col("child_rows").cast("bigint").alias("child_rows"), F.lit(sev).alias("severity"))
        for ct, cc, pt, pc, sev in REFERENCES])


RANGES = (("order_items", "price", 0, None, False), ("order_payments", "payment_value", 0, None, True),
          ("order_payments", "payment_installments", 0, None, True),
          ("geolocation", "geolocation_lat", -90, 90, True), ("geolocation", "geolocation_lng", -180, 180, True))


def check_accepted_range(raw: Sources) -> DataFrame:
    """Rows outside the declared numeric ranges, one aggregate pass per table."""
    parts = []
    for table, specs in groupby(RANGES, key=lambda r: r[0]):
        conds = [(c, chk.range_condition(c, lo, hi, inc)) for _, c, lo, hi, inc in specs]
        parts.append(_one_pass_counts(raw.table(table), table, conds))
    return _union(parts).select("table_name", "column_name", "failures",
                                chk.status_of(F.col("failures"), "error").alias("status"))


def check_expression(raw: Sources) -> DataFrame:
    """Review rows answered before they were created (unreadable dates pass)."""
    r = staging.staged("stg_order_reviews", raw.reviews)
    return chk.expression_violations(r, F.col("review_answer_timestamp") >= F.col("review_creation_date")).select(
        "order_id", "review_id", "review_creation_date", "review_answer_timestamp")


COMBINATIONS = (("order_payments", ("order_id", "payment_sequential"), "error"),
                ("order_reviews", ("order_id", "review_id"), "error"),
                ("geolocation", ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"), "warn"))


def _combination_report(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    dup = chk.unique_combination_violations(df, cols)
    return dup.agg(F.count("*").alias("failures"),
                   F.coalesce(F.sum(F.col("occurrences") - 1), F.lit(0)).alias("extra_rows")).select(
        F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("column_list"),
        F.col("failures").cast("bigint").alias("failures"), F.col("extra_rows").cast("bigint").alias("extra_rows"))


def check_unique_combination(raw: Sources) -> DataFrame:
    """Repeated tuples of the three declared composite keys (NULLs equal)."""
    return _union([_combination_report(raw.table(t), t, cols).withColumn(
        "status", chk.status_of(F.col("failures"), sev)) for t, cols, sev in COMBINATIONS])


def check_at_least_one(raw: Sources) -> DataFrame:
    """Product categories (NULL its own group) where no product has a photo count."""
    return chk.at_least_one_violations(raw.products, "product_photos_qty", ["product_category_name"]).select(
        F.col("product_category_name").alias("category_name"), F.col("rows").cast("bigint").alias("products"))


def check_cardinality_equality(raw: Sources) -> DataFrame:
    """(buyer id, frequency) pairs found among orders or buyer rows but not both."""
    return chk.cardinality_equality_violations(raw.orders, "customer_id", raw.customers, "customer_id",
                                               "orders", "customers").select(
        "side", "value", F.col("frequency").cast("bigint").alias("frequency"))


def check_equal_rowcount(raw: Sources) -> DataFrame:
    """Orders and buyer rows have the same number of rows."""
    return chk.equal_rowcount(raw.orders, raw.customers)


def check_fewer_rows_than(raw: Sources) -> DataFrame:
    """Per state, fewer sellers than buyer rows (NULL states matched with each other)."""
    a = raw.sellers.select(F.col("seller_state").alias("state"))
    b = raw.customers.select(F.col("customer_state").alias("state"))
    return chk.fewer_rows_than(a, b, ["state"])


def check_equality(raw: Sources) -> DataFrame:
    """Order ids that have orders but no payment, or payments but no order."""
    a = raw.orders.select("order_id").where(F.col("order_id").isNotNull())
    b = raw.payments.select("order_id").where(F.col("order_id").isNotNull())
    return chk.equality_violations(a, b, ["order_id"])


def check_exclusive_ranges(raw: Sources) -> DataFrame:
    """Per person, purchase-to-estimate windows that are inverted, open or overlapping."""
    pairs = raw.orders.join(raw.customers.select("customer_id", "customer_unique_id"), "customer_id").select(
        "customer_unique_id", "order_id", F.col("order_purchase_timestamp").alias("lower_bound"),
        F.col("order_estimated_delivery_date").alias("upper_bound"))
    return chk.exclusive_range_violations(pairs, "lower_bound", "upper_bound", ["customer_unique_id"],
                                          tiebreak=["order_id"]).select(
        "customer_unique_id", "order_id", "lower_bound", "upper_bound", "violation")


def check_not_accepted_values(raw: Sources, deny: Sequence[str] = ("not_defined",)) -> DataFrame:
    """Payment types on the deny list that occur."""
    return chk.not_accepted_values_violations(raw.payments, "payment_type", deny).select(
        "value", F.col("occurrences").cast("bigint").alias("occurrences"))


def check_not_constant(raw: Sources) -> DataFrame:
    """Payment types whose installment count never varies."""
    return chk.not_constant_violations(raw.payments, "payment_installments", ["payment_type"]).select(
        "payment_type", F.col("constant_value").cast("bigint").alias("constant_value"),
        F.col("rows").cast("bigint").alias("rows"))


def check_not_empty_string(raw: Sources) -> DataFrame:
    """City names that are empty after trimming, for buyers, sellers and zip points."""
    specs = (("customers", "customer_city"), ("sellers", "seller_city"), ("geolocation", "geolocation_city"))
    return _union([_one_pass_counts(raw.table(t), t, [(c, chk.empty_string_condition(c))]) for t, c in specs])


def check_not_null_proportion(raw: Sources, at_least: float = 0.95, at_most: float = 1.0) -> DataFrame:
    """Per photo count, whether at least 95% of products carry a category."""
    return chk.not_null_proportion(raw.products, "product_category_name", at_least, at_most,
                                   ["product_photos_qty"]).select(
        F.col("product_photos_qty").alias("photos_qty"), F.col("rows").cast("bigint").alias("rows"),
        F.col("non_null").cast("bigint").alias("non_null"), "proportion", "passed")


def check_recency(raw: Sources, as_of: datetime = datetime(2025, 4, 1), days: int = 7) -> DataFrame:
    """Per order status, whether the latest purchase is within ``days`` of ``as_of``."""
    return chk.recency(raw.orders, "order_purchase_timestamp", as_of, "DAY", days, ["order_status"]).select(
        "order_status", F.col("latest").alias("latest_purchase"), "threshold", "passed")


def check_relationships_where(raw: Sources) -> DataFrame:
    """One-star reviews whose order is not a delivered order, with the order's status if it exists."""
    reviews = raw.reviews
    bad = chk.relationships_where_violations(
        reviews, "order_id", raw.orders, "order_id",
        child_filter=F.trim(F.col("review_score")) == "1",
        parent_filter=F.col("order_status") == "delivered")
    status = (raw.orders.where(F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.max("order_status").alias("parent_status")))
    return bad.select("review_id", "order_id").join(status, "order_id", "left").select(
        "review_id", "order_id", "parent_status")


def check_sequential_values(raw: Sources) -> DataFrame:
    """Payment sequence numbers that do not follow the previous one of the order by one."""
    return chk.sequential_violations(raw.payments, "payment_sequential", ["order_id"]).select(
        "order_id", "payment_sequential", F.col("previous_value").cast("bigint").alias("previous_value"))


def check_sequential_days(raw: Sources, unit: str = "day", step: int = 1) -> DataFrame:
    """Purchase days of a buyer state that do not follow its previous one by one day."""
    buyers = raw.customers.select("customer_id", "customer_state")
    days = (raw.orders.select("customer_id", F.to_date("order_purchase_timestamp").alias("purchase_day"))
            .join(buyers, "customer_id").select("customer_state", "purchase_day").distinct())
    return chk.sequential_violations(days, "purchase_day", ["customer_state"], step, unit=unit).select(
        "customer_state", "purchase_day", F.col("previous_value").alias("previous_day"))


# ---------------------------------------------------------------------------
# Reconciliations between staged and core tables.
# ---------------------------------------------------------------------------

def reconcile_item_price(items: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Line price totals before and after the line fact: fan-out or lost lines show up here."""
    return chk.reconcile_totals(items, F.col("price"), fct_order_items, F.col("price"))


def reconcile_order_total(items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Price plus freight of the lines against the order fact's total value."""
    staged = F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0))
    return chk.reconcile_totals(items, staged, fct_orders, F.col("total_value"))


def reconcile_payment_value(payments: DataFrame, fct_order_payments: DataFrame) -> DataFrame:
    """Payment totals before and after the payment fact."""
    return chk.reconcile_totals(payments, F.col("payment_value"), fct_order_payments, F.col("payment_value"))


# ---------------------------------------------------------------------------
# Declared suites over staging, core and mart tables.
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is not_null, unique, accepted_values, relationships,
    range, expression, unique_combination or reconcile.

    ``where`` is an SQL condition for the rows to check (all by default; a
    reconciliation compares whole tables and takes none). More failures than
    ``error_above`` are an error, if the severity is; more than ``warn_above``
    a warning.
    """

    layer: str
    table: str
    kind: str
    columns: tuple[str, ...]
    severity: str = "error"
    args: dict = field(default_factory=dict, hash=False, compare=False)
    name: str = ""
    where: str = ""
    warn_above: int = 0
    error_above: int = 0

    def __post_init__(self) -> None:
        if self.where and self.kind == "reconcile":
            raise ValueError("a reconciliation compares whole tables and takes no row filter")

    @property
    def check_name(self) -> str:
        return self.name or f"{self.kind}_{self.table}_{'__'.join(self.columns)}"


# Checks of raw tables that tolerate some failures.
THRESHOLD_CHECKS = (
    Check("raw", "shop_orders", "not_null", ("order_delivered_customer_date",), name="delivered_has_date",
          where="order_status = 'delivered'", warn_above=0, error_above=50),
    Check("raw", "shop_orders", "expression", ("order_delivered_customer_date", "order_delivered_carrier_date"),
          args={"predicate": "order_delivered_customer_date >= order_delivered_carrier_date"}, name="delivered_after_carrier",
          where="order_status = 'delivered'", warn_above=100, error_above=1000),
    Check("raw", "order_payments", "expression", ("payment_installments",), args={"predicate": "payment_installments >= 1"},
          name="card_installments", where="payment_type = 'credit_card'", warn_above=0, error_above=10),
    Check("raw", "products", "expression", ("product_weight_g",), args={"predicate": "product_weight_g > 0"}, name="listed_weight",
          where="product_category_name IS NOT NULL", warn_above=0, error_above=100),
    Check("raw", "customers", "relationships", ("customer_zip_code_prefix",), name="zip_known",
          args={"parent": "geolocation", "field": "geolocation_zip_code_prefix"}, where="customer_state = 'SP'", warn_above=10, error_above=50),
)


def _pk(layer: str, table: str, col: str) -> list[Check]:
    return [Check(layer, table, "unique", (col,)), Check(layer, table, "not_null", (col,))]


def _nn(layer: str, table: str, *cols: str, severity: str = "error") -> list[Check]:
    return [Check(layer, table, "not_null", (c,), severity) for c in cols]


def _expr(layer: str, table: str, name: str, sql: str, cols: tuple[str, ...], severity: str = "error") -> Check:
    return Check(layer, table, "expression", cols, severity, {"predicate": sql}, name)


def _range(layer: str, table: str, col: str, lo=None, hi=None, inclusive: bool = True) -> Check:
    return Check(layer, table, "range", (col,), "error", {"min": lo, "max": hi, "inclusive": inclusive})


def _values(layer: str, table: str, col: str, values: Sequence) -> Check:
    return Check(layer, table, "accepted_values", (col,), "error", {"values": tuple(values)})


def _ref(layer: str, table: str, col: str, parent: str, field_: str, severity: str = "error") -> Check:
    return Check(layer, table, "relationships", (col,), severity, {"parent": parent, "field": field_})


def _combo(layer: str, table: str, *cols: str, severity: str = "error") -> Check:
    return Check(layer, table, "unique_combination", tuple(cols), severity)


def declared_checks() -> list[Check]:
    """The 147 declared checks plus the three reconciliations: 150."""
    s, c, r = "staging", "core", "reporting"
    out: list[Check] = []
    out += _pk(s, "stg_orders", "order_id") + _nn(s, "stg_orders", "customer_id", "order_status")
    out += [_values(s, "stg_orders", "order_status", ORDER_STATUSES)]
    out += _pk(s, "stg_customers", "customer_id") + _nn(s, "stg_customers", "customer_unique_id", "customer_state",
                                                       "customer_zip_code_prefix")
    out += [_ref(s, "stg_customers", "customer_zip_code_prefix", "stg_geolocation", "geolocation_zip_code_prefix", "warn")]
    out += _nn(s, "stg_order_items", "order_id", "product_id", "price")
    out += [_ref(s, "stg_order_items", "order_id", "stg_orders", "order_id"),
            _range(s, "stg_order_items", "price", 0, None, inclusive=False)]
    out += [_combo(s, "stg_order_payments", "order_id", "payment_sequential")]
    out += _nn(s, "stg_order_payments", "order_id", "payment_type", "payment_value", "payment_installments")
    out += [_ref(s, "stg_order_payments", "order_id", "stg_orders", "order_id"),
            _values(s, "stg_order_payments", "payment_type", PAYMENT_TYPES),
            _range(s, "stg_order_payments", "payment_value", 0), _range(s, "stg_order_payments", "payment_installments", 0)]
    out += [_combo(s, "stg_order_reviews", "order_id", "review_id"),
            _expr(s, "stg_order_reviews", "stg_order_reviews_answered_after_created",
                  "review_answer_timestamp >= review_creation_date", ("review_answer_timestamp", "review_creation_date"))]
    out += _nn(s, "stg_order_reviews", "order_id", "review_score")
    out += [_ref(s, "stg_order_reviews", "order_id", "stg_orders", "order_id"),
            _values(s, "stg_order_reviews", "review_score", REVIEW_SCORES)]
    out += _pk(s, "stg_products", "product_id")
    out += _nn(s, "stg_products", "product_category_name", "product_name_length", severity="warn")
    out += [_ref(s, "stg_products", "product_category_name", "stg_category_translation", "product_category_name", "warn")]
    out += _pk(s, "stg_sellers", "seller_id") + _nn(s, "stg_sellers", "seller_zip_code_prefix")
    out += [_ref(s, "stg_sellers", "seller_zip_code_prefix", "stg_geolocation", "geolocation_zip_code_prefix", "warn")]
    out += [_combo(s, "stg_geolocation", "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                   severity="warn")]
    out += _nn(s, "stg_geolocation", "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
    out += [_range(s, "stg_geolocation", "geolocation_lat", -90, 90), _range(s, "stg_geolocation", "geolocation_lng", -180, 180)]
    out += _nn(s, "stg_category_translation", "product_category_name", "product_category_name_english")

    out += _pk(c, "dim_dates", "date_day") + _nn(c, "dim_dates", "year", "is_weekend")
    out += [_values(c, "dim_dates", "is_weekend", (True, False))]
    out += _pk(c, "dim_customers", "customer_key") + _pk(c, "dim_customers", "customer_unique_id")
    out += _nn(c, "dim_customers", "customer_state", "first_order_date", "last_order_date")
    out += [_expr(c, "dim_customers", "dim_customers_dates", "last_order_date >= first_order_date",
                  ("last_order_date", "first_order_date"))]
    out += _pk(c, "dim_products", "product_key") + _pk(c, "dim_products", "product_id")
    out += _nn(c, "dim_products", "product_category_name_english", severity="warn")
    out += _pk(c, "dim_sellers", "seller_key") + _pk(c, "dim_sellers", "seller_id") + _nn(c, "dim_sellers", "seller_state")
    out += [_values(c, "dim_sellers", "seller_state", STATE_CODES)]
    out += [_combo(c, "fct_order_items", "order_id", "order_item_id")] + _pk(c, "fct_order_items", "order_item_key")
    out += _nn(c, "fct_order_items", "customer_key") + _nn(c, "fct_order_items", "product_key", "seller_key", severity="warn")
    out += _nn(c, "fct_order_items", "price") + [_expr(c, "fct_order_items", "fct_order_items_price", "price >= 0", ("price",))]
    out += _pk(c, "fct_orders", "order_key") + _nn(c, "fct_orders", "customer_key", "total_value")
    out += [_expr(c, "fct_orders", "fct_orders_total", "total_value >= 0", ("total_value",)),
            _expr(c, "fct_orders", "fct_orders_approval", "approval_time_hours >= 0", ("approval_time_hours",)),
            _expr(c, "fct_orders", "fct_orders_dispatch", "dispatch_time_hours >= 0", ("dispatch_time_hours",), "warn"),
            _expr(c, "fct_orders", "fct_orders_transit", "transit_time_hours >= 0", ("transit_time_hours",), "warn")]
    out += [_combo(c, "fct_order_payments", "order_id", "payment_sequential")] + _pk(c, "fct_order_payments", "order_payment_key")
    out += _nn(c, "fct_order_payments", "order_id") + _nn(c, "fct_order_payments", "order_key", severity="warn")
    out += _nn(c, "fct_order_payments", "payment_value", "payment_type")
    out += [_expr(c, "fct_order_payments", "fct_order_payments_value", "payment_value >= 0", ("payment_value",))]
    out += [_combo(c, "fct_reviews", "order_id", "review_id"),
            _expr(c, "fct_reviews", "fct_reviews_dates", "review_answer_timestamp >= review_creation_date",
                  ("review_answer_timestamp", "review_creation_date"))]
    out += _pk(c, "fct_reviews", "review_key") + _nn(c, "fct_reviews", "review_id", "order_id")
    out += _nn(c, "fct_reviews", "order_key", severity="warn") + _nn(c, "fct_reviews", "review_score")
    out += [_values(c, "fct_reviews", "review_score", REVIEW_SCORES)]

    out += _pk(r, "mart_executive_summary", "month_key") + _pk(r, "mart_executive_summary", "month_start")
    out += [_range(r, "mart_executive_summary", m, 0, 1) for m in ("retention_rate_3m", "cancelled_rate", "on_time_rate")]
    out += _pk(r, "mart_top_performers", "top_performer_key")
    out += _nn(r, "mart_top_performers", "entity_type", "direction", "entity_id", "rank")
    out += [_values(r, "mart_top_performers", "entity_type", ("product", "seller", "region")),
            _values(r, "mart_top_performers", "direction", ("top", "bottom")),
            _values(r, "mart_top_performers", "rank", (1, 2, 3))]
    out += [_combo(r, "mart_product_performance", "month_start", "category_name")]
    out += _pk(r, "mart_product_performance", "product_performance_key")
    out += _nn(r, "mart_product_performance", "month_start", "category_name", "gmv", "orders_count")
    out += [_range(r, "mart_product_performance", "gmv", 0), _range(r, "mart_product_performance", "orders_count", 0)]
    out += _pk(r, "mart_catalog_quality", "product_key")
    out += _pk(r, "mart_seller_performance", "seller_key")
    out += _nn(r, "mart_seller_performance", "seller_state", "orders_count", "is_active", "total_gmv")
    out += [_range(r, "mart_seller_performance", "orders_count", 0), _range(r, "mart_seller_performance", "total_gmv", 0)]
    out += _pk(r, "mart_customer_analysis", "customer_key") + _nn(r, "mart_customer_analysis", "customer_state",
                                                                 "customer_status")
    out += _pk(r, "mart_payment_preferences", "payment_pref_key") + _nn(r, "mart_payment_preferences", "payment_type")

    out += [Check(c, "fct_order_items", "reconcile", ("price",), "error", {"fn": "item_price"}, "reconcile_item_price"),
            Check(c, "fct_orders", "reconcile", ("total_value",), "error", {"fn": "order_total"}, "reconcile_order_total"),
            Check(c, "fct_order_payments", "reconcile", ("payment_value",), "error", {"fn": "payment_value"},
                  "reconcile_payment_value")]
    return out


ROW_KINDS = ("not_null", "accepted_values", "range", "expression")
KEY_KINDS = ("unique", "unique_combination")


def _row_failure(check: Check) -> Column:
    col = check.columns[0]
    if check.kind == "not_null":
        return F.count_if(F.col(col).isNull())
    if check.kind == "range":
        a = check.args
        return F.count_if(chk.range_condition(col, a["min"], a["max"], a["inclusive"]))
    if check.kind == "expression":
        return F.count_if(~F.expr(check.args["predicate"]))
    values = check.args["values"]
    # Failures of an accepted-values check are the distinct offending values.
    return F.count_distinct(F.when(F.col(col).isNotNull() & ~F.col(col).isin(*values), F.col(col)))


def _group_failures(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    df = tables[check.table].where(check.where or "true")
    if check.kind == "unique":
        failures = chk.unique_violations(df, check.columns[0]).agg(F.count("*").alias("failures"))
    elif check.kind == "unique_combination":
        failures = chk.unique_combination_violations(df, check.columns).agg(F.count("*").alias("failures"))
    elif check.kind == "relationships":
        bad = chk.relationship_violations(df, check.columns[0], tables[check.args["parent"]], check.args["field"])
        failures = bad.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("failures"))
    else:
        fn = check.args["fn"]
        rec = {"item_price": lambda: reconcile_item_price(tables["stg_order_items"], tables["fct_order_items"]),
               "order_total": lambda: reconcile_order_total(tables["stg_order_items"], tables["fct_orders"]),
               "payment_value": lambda: reconcile_payment_value(tables["stg_order_payments"],
                                                                tables["fct_order_payments"])}[fn]()
        failures = rec.select(F.when(F.col("passed"), 0).otherwise(1).alias("failures"))
    return failures.select(F.lit(check.check_name).alias("check_name"), F.col("failures").cast("bigint").alias("failures"))


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run ``checks`` over named ``tables``: one report row per check.

    Columns: layer, table_name, check_name, check_type, column_list,
    severity, failures, status ('pass', 'warn' or 'error').
    """
    parts: list[DataFrame] = []
    scope = lambda ck: (ck.table, ck.where)
    for (table, where), same in groupby(sorted(checks, key=scope), key=scope):
        group = list(same)
        rows = tables[table].where(where) if where else tables[table]
        row_level = [ck for ck in group if ck.kind in ROW_KINDS]
        if row_level:
            agg = rows.agg(*[_row_failure(ck).alias(f"f{i}") for i, ck in enumerate(row_level)])
            stacked = F.explode(F.array(*[F.struct(F.lit(ck.check_name).alias("check_name"),
                                                   F.col(f"f{i}").cast("bigint").alias("failures"))
                                          for i, ck in enumerate(row_level)]))
            parts.append(agg.select(stacked.alias("s")).select("s.check_name", "s.failures"))
        keys = [ck for ck in group if ck.kind in KEY_KINDS]
        if keys:
            parts.append(chk.key_check_failures(
                rows, [(ck.check_name, ck.columns, ck.kind == "unique_combination") for ck in keys]))
        parts += [_group_failures(ck, tables) for ck in group if ck.kind not in ROW_KINDS + KEY_KINDS]
    meta = spark.createDataFrame(
        [(ck.layer, ck.table, ck.check_name, ck.kind, ",".join(ck.columns), ck.severity,
          ck.warn_above, ck.error_above) for ck in checks],
        "layer string, table_name string, check_name string, check_type string, column_list string, severity string, "
        "warn_above long, error_above long")
    return meta.join(_union(parts), "check_name").select(
        "layer", "table_name", "check_name", "check_type", "column_list", "severity", "failures",
        chk.status_of(F.col("failures"), F.col("severity"), F.col("warn_above"), F.col("error_above")).alias("status"))


def threshold_checks(raw: Sources, checks: Sequence[Check] | None = None) -> DataFrame:
    """Checks of the raw tables that each have a row filter and limits of their own for a warning and an error.

    Columns: check_name, rows_checked (rows that pass the filter), failures, status.
    """
    checks = checks or THRESHOLD_CHECKS
    names = {ck.table for ck in checks} | {ck.args["parent"] for ck in checks if ck.kind == "relationships"}
    tables = {name: raw.table(name) for name in sorted(names)}
    counts = _union([tables[ck.table].where(ck.where or "true").agg(F.count("*").alias("rows_checked"))
                     .select(F.lit(ck.check_name).alias("check_name"), "rows_checked") for ck in checks])
    return counts.join(run_checks(raw.spark, tables, checks), "check_name").select("check_name", "rows_checked", "failures", "status")


def warehouse_tables(wh) -> dict[str, DataFrame]:
    """Named staging, core and mart tables of a ``Warehouse`` for the declared suites."""
    from marketlens.plans.warehouse import BUILD_ORDER, STAGING
    out = {view: getattr(wh, name) for view, name in STAGING.items()}
    out.update({n: getattr(wh, n) for n in BUILD_ORDER})
    return out


def quality_report(spark: SparkSession, wh) -> DataFrame:
    """All 150 declared checks over staging, core and mart tables of ``wh``."""
    return run_checks(spark, warehouse_tables(wh), declared_checks())


GRAIN_CHECKS = (
    ("dim_dates", ("date_day",)), ("dim_customers", ("customer_key",)), ("dim_customers", ("customer_unique_id",)),
    ("dim_products", ("product_key",)), ("dim_products", ("product_id",)), ("dim_sellers", ("seller_key",)),
    ("dim_sellers", ("seller_id",)), ("fct_order_items", ("order_id", "order_item_id")),
    ("fct_order_items", ("order_item_key",)), ("fct_orders", ("order_key",)),
    ("fct_order_payments", ("order_id", "payment_sequential")), ("fct_order_payments", ("order_payment_key",)),
    ("fct_reviews", ("order_id", "review_id")), ("fct_reviews", ("review_key",)),
)


def core_grain_checks(wh) -> DataFrame:
    """The 14 declared grain checks of the core tables: duplicated values or tuples per check.

    All checks of one table run in one grouping-sets pass over it.
    """
    parts = []
    for table, group in groupby(GRAIN_CHECKS, key=lambda g: g[0]):
        specs = [(f"{table}:{','.join(cols)}", cols, len(cols) > 1) for _, cols in group]
        found = chk.key_check_failures(getattr(wh, table), specs)
        parts.append(found.select(F.split_part("check_name", F.lit(":"), F.lit(1)).alias("table_name"),
                                  F.split_part("check_name", F.lit(":"), F.lit(2)).alias("column_list"), "failures"))
    return _union(parts).withColumn("status", chk.status_of(F.col("failures"), "error"))


CORE_RULES = (
    ("dim_customers_dates", "dim_customers", "last_order_date >= first_order_date", "error"),
    ("dim_sellers_state", "dim_sellers", "seller_state IN (%s)" % ", ".join(f"'{c}'" for c in STATE_CODES), "error"),
    ("fct_order_items_price", "fct_order_items", "price >= 0", "error"),
    ("fct_orders_total", "fct_orders", "total_value >= 0", "error"),
    ("fct_orders_approval", "fct_orders", "approval_time_hours >= 0", "error"),
    ("fct_orders_dispatch", "fct_orders", "dispatch_time_hours >= 0", "warn"),
    ("fct_orders_transit", "fct_orders", "transit_time_hours >= 0", "warn"),
    ("fct_order_payments_value", "fct_order_payments", "payment_value >= 0", "error"),
    ("fct_reviews_dates", "fct_reviews", "review_answer_timestamp >= review_creation_date", "error"),
    ("fct_reviews_score", "fct_reviews", "review_score BETWEEN 1 AND 5", "error"),
)


def core_rule_checks(wh) -> DataFrame:
    """The ten declared value rules of the core tables; rows with NULL tested values pass."""
    parts = []
    for table, rules in groupby(sorted(CORE_RULES, key=lambda r: r[1]), key=lambda r: r[1]):
        rules = list(rules)
        counts = _one_pass_counts(getattr(wh, table), table, [(name, ~F.expr(cond)) for name, _, cond, _ in rules])
        sev = {name: s for name, _, _, s in rules}
        parts.append(counts.select(F.col("column_name").alias("rule"), "failures").withColumn(
            "severity", F.coalesce(*[F.when(F.col("rule") == n, F.lit(s)) for n, s in sev.items()])))
    out = _union(parts)
    return out.select("rule", "severity", "failures", chk.status_of(F.col("failures"), F.col("severity")).alias("status"))
