"""Table utilities that work on any DataFrame: series, dedupe, pivots, unions, projections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.session import checkpointed


def generate_series(spark: SparkSession, n: int, name: str = "generated_number") -> DataFrame:
    """Integers 1..n in column ``name``; ``n`` must be positive. Spread over many partitions."""
    if n < 1:
        raise ValueError("n must be positive")
    return spark.range(1, n + 1).select(F.col("id").alias(name))


def date_spine(spark: SparkSession, unit: str, start, end, name: str = "date_day") -> DataFrame:
    """One row per ``unit`` ('hour', 'day', 'month', ...) from ``start`` included to ``end`` excluded.

    Units of a day or more give dates, shorter ones timestamps without a time zone.
    """
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    kind = "timestamp_ntz" if unit.lower() in ("hour", "minute", "second") else "date"
    s, e = (F.lit(str(end_point)).cast(kind) for end_point in (start, end))
    spine = spark.range(1).select(F.explode(F.sequence(s, e, step)).alias(name))
    return spine.where(F.col(name) < e)


def deduplicate(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first whole row of each group in ``order`` (sort expressions, e.g. ``F.desc(c)``)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep per group the whole row with the greatest ``order`` values (compared left to right).

    Unlike a window, ``max_by`` aggregates partially on the map side, so a
    group holding a large share of the rows never sorts in one task.
    Identical rows collapse into one.
    """
    rest = [c for c in df.columns if c not in by]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    out = df.groupBy(*by).agg(best.alias("_row"))
    return out.select(*[F.col(c) if c in by else F.col(f"_row.{c}").alias(c) for c in df.columns])


def pivot_table(df: DataFrame, by: Sequence[str], col: str, values: Sequence, agg: str = "sum",
                then: Column | int = 1, otherwise: Column | int = 0, prefix: str = "", suffix: str = "",
                quote_names: bool = False) -> DataFrame:
    """One conditional aggregate column per listed value: ``agg(when(col == v, then).otherwise(otherwise))``.

    With the defaults this counts matching rows, 0 where none match (a plain
    ``pivot().count()`` would give NULL).
    """
    fn = getattr(F, agg)
    t = then if isinstance(then, Column) else F.lit(then)
    o = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    cols = [fn(F.when(F.col(col) == F.lit(v), t).otherwise(o)).alias(f"{prefix}{v}{suffix}") for v in values]
    return df.groupBy(*by).agg(*cols)


def unpivot_table(df: DataFrame, keep: Sequence[str], remove: Sequence[str] | None = None,
                  cast_to: str = "string", field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Columns to rows of (name, value) with one value type; NULL values are kept."""
    values = [c for c in df.columns if c not in keep] if remove is None else \
        [c for c in df.columns if c not in keep and c not in remove]
    typed = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in values])
    return typed.unpivot(list(keep), values, field_name, value_name)


def union_tables(tables: Mapping[str, DataFrame], source_column: str | None = "_source_relation",
                 column_override: Mapping[str, str] | None = None) -> DataFrame:
    """Stack tables by column name: missing columns become NULL, types follow the first table that has the column.

    ``column_override`` forces a type per column; ``source_column`` tags each row with its table's name.
    """
    types: dict[str, str] = {}
    for df in tables.values():
        for name, t in df.dtypes:
            types.setdefault(name, t)
    types.update(column_override or {})
    parts = []
    for label, df in tables.items():
        present = set(df.columns)
        cols = [(F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        if source_column:
            cols = [F.lit(label).alias(source_column), *cols]
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                running: Mapping[str, str] | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` across the whole table without a single-partition window.

    The table is range-partitioned by ``order``, each partition counts its
    rows, the counts become offsets through a window over one row per
    partition, and each row's rank is its partition's offset plus its
    position inside the partition. ``order`` must make rows unique for the
    ranks to be deterministic. ``running`` names columns to add up in the same
    order, each with the name of its running total.
    """
    # Range boundaries are sampled anew whenever the rows are dealt out, so
    # each row's partition is fixed in a checkpoint that all branches read.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = checkpointed(df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()))
    totals = {name: F.lit(1), **{total: F.col(col) for col, total in (running or {}).items()}}
    sizes = sorted_rows.groupBy("_pid").agg(*[F.sum(value).alias(total) for total, value in totals.items()])
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *[F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(f"_before_{total}") for total in totals])
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return sorted_rows.join(offsets, "_pid").select(
        *df.columns, *[(F.col(f"_before_{total}") + F.sum(value).over(within)).alias(total) for total, value in totals.items()])


def column_values(df: DataFrame, col: str, limit: int | None = None, where: Column | None = None,
                  value_name: str = "value") -> DataFrame:
    """Distinct non-NULL values with their row counts, most frequent first, ranked 1..k (ties by value).

    With ``limit`` only the top values are kept (a distributed top-k);
    without it every distinct value is ranked with ``global_rank``.
    """
    src = df.where(where) if where is not None else df
    counts = (src.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(value_name))
              .agg(F.count("*").alias("occurrences")))
    order = [F.desc("occurrences"), F.asc(value_name)]
    if limit:
        top = counts.orderBy(*order).limit(limit)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return global_rank(counts, order)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Every string column's exact '' becomes NULL; nothing is trimmed."""
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if isinstance(df.schema[c].dataType, StringType)
                       else F.col(c) for c in df.columns])


def project_columns(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = "",
                    rename: Mapping[str, str] | None = None) -> DataFrame:
    """All columns but ``exclude`` (matched without case), in source order, with prefix and suffix.

    An explicit ``rename`` (matched without case) wins over prefix and suffix.
    """
    drop = {c.lower() for c in exclude}
    renames = {k.lower(): v for k, v in (rename or {}).items()}
    return df.select(*[F.col(c).alias(renames.get(c.lower(), f"{prefix}{c}{suffix}"))
                       for c in df.columns if c.lower() not in drop])


def histogram(df: DataFrame, col: str, min_value: float, max_value: float, buckets: int,
              by: Sequence[str] = ()) -> DataFrame:
    """Row counts per equal-width bucket: 1..buckets inside, 0 below, buckets + 1 at or above the max.

    Columns: those of ``by`` (groups with a histogram each), bucket,
    lower_bound, upper_bound (NULL on the open side), lines.
    NULL values are left out.
    """
    width = (max_value - min_value) / buckets
    b = F.width_bucket(F.col(col).cast("double"), F.lit(float(min_value)), F.lit(float(max_value)), F.lit(buckets))
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, b.cast("bigint").alias("bucket")).agg(
        F.count("*").alias("lines"))
    k = F.col("bucket")
    lower = F.when(k >= 1, F.lit(min_value) + (k - 1) * F.lit(width))
    upper = F.when(k <= buckets, F.lit(min_value) + k * F.lit(width))
    return counts.select(*by, "bucket", lower.cast("double").alias("lower_bound"), upper.cast("double").alias("upper_bound"),
                         "lines")


def net_totals(parts: Mapping[str, tuple[DataFrame, Column]], by: str) -> DataFrame:
    """Grouped sums of several measures from several tables, NULL read as 0, 0 where a table has no row.

    ``parts`` maps an output name to (table, value expression). Tables are
    stacked and summed in one aggregation, so no join is needed to put the
    measures side by side.
    """
    names = list(parts)
    stacked = None
    for name, (df, value) in parts.items():
        cols = [F.col(by)] + [(F.coalesce(value, F.lit(0)) if n == name else F.lit(0)).alias(n) for n in names]
        piece = df.where(F.col(by).isNotNull()).select(*cols)
        stacked = piece if stacked is None else stacked.unionByName(piece)
    return stacked.groupBy(by).agg(*[F.sum(n).alias(n) for n in names])


def tables_like(spark: SparkSession, pattern: str, exclude: Sequence[str] = (),
                database: str | None = None) -> dict[str, DataFrame]:
    """Catalog tables and views whose names match a SQL LIKE ``pattern`` (e.g. 'stg_%'), by name.

    Use with ``union_tables`` to stack tables picked by prefix or pattern.
    """
    import fnmatch

    glob = pattern.replace("%", "*").replace("_", "?")
    names = [t.name for t in spark.catalog.listTables(database)
             if fnmatch.fnmatchcase(t.name, glob) and t.name not in set(exclude)]
    return {name: spark.table(name if database is None else f"{database}.{name}") for name in sorted(names)}
