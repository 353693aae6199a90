"""Reading raw tables from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, FloatType, StringType, StructField, StructType, TimestampNTZType

from marketlens.sources.schemas import RAW_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str, declared: bool = True) -> DataFrame:
    """Read one raw table; with ``declared`` the declared schema is imposed.

    Parquet column pruning and filter pushdown apply as usual: only the
    columns a job selects are read.
    """
    reader = spark.read
    if declared and name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Sources:
    """Lazy access to the nine raw tables of one folder, by attribute."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def path(self, name: str) -> str | None:
        """Where the files of a table are; None for tables that are not read from files."""
        return table_path(self.base, name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base, name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @cached_property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    @cached_property
    def pages(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.base, "pages"))


def load_csv(spark: SparkSession, path: str, schema=None, header: bool = True,
             columns: list[str] | None = None) -> DataFrame:
    """Load delimited text files.

    With a declared ``schema`` (a StructType or DDL string) no inference pass
    is made, and a line or field that does not fit it, or would lose part of
    its value, fails the load; without one, types are inferred, which costs an extra scan. Fields may hold quotes
    (doubled), line breaks and outer spaces. An empty field is NULL, a pair of
    double quotes the empty text.
    ``header`` says whether each file's first line holds column names (it is
    then skipped); ``columns`` names the columns by position, for files whose
    header line is missing or not to be trusted.
    """
    # Spark takes '' for NULL unless NULL has a mark of its own; this one can't stand in a text.
    reader = spark.read.options(header=header, multiLine=True, escape='"', nullValue="\uffff")
    if schema is None:
        df = reader.option("inferSchema", True).csv(path)
    else:
        fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
        text = StructType([StructField(field.name, StringType()) for field in fields])
        raw = reader.options(mode="FAILFAST", enforceSchema=True).schema(text).csv(path)
        df = raw.select(*[_typed(field) for field in fields])
    return df.toDF(*columns) if columns else df


# Times as text, without a zone and with nothing behind the microseconds but zeros.
PLAIN_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{0,6}0*)?)?)?\s*$"
PLAIN_DATE = r"^\s*\d{4}-\d{1,2}-\d{1,2}\s*$"


def _typed(field: StructField) -> Column:
    """The text of a field as its declared type; text that does not fit, or only after rounding, is an error in every session."""
    text, kind = F.col(field.name), field.dataType
    value = text.try_cast(kind)
    loses = F.lit(False)
    if isinstance(kind, DecimalType):
        # Spark rounds to the declared scale; the same text with more room for decimals shows it.
        loses = text.try_cast(DecimalType(38, min(38 - kind.precision + kind.scale, 37))) != value
    elif isinstance(kind, (DoubleType, FloatType)):
        loses = F.abs(value).eqNullSafe(F.lit(float("inf"))) & ~text.rlike("(?i)inf")
    elif isinstance(kind, TimestampNTZType):
        loses = ~text.rlike(PLAIN_TIME)
    elif isinstance(kind, DateType):
        loses = ~text.rlike(PLAIN_DATE)
    misfit = F.raise_error(F.concat(F.lit(f"{field.name} is no {kind.simpleString()}: "), text))
    return F.when(text.isNotNull() & (value.isNull() | loses), misfit).otherwise(value).alias(field.name)


def publish_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose each table to SQL under its name (session-scoped temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def publish_queries(spark: SparkSession, queries: dict[str, str]) -> list[str]:
    """Expose each query to SQL under its name.

    Every use of such a view runs the query's text anew and so sees files that
    arrived later, which a view over a DataFrame does not.
    """
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return sorted(queries)
