"""Self-service exploration of a wide table: filters, totals, pivots and domains.

Filters are plain column predicates, so Catalyst pushes them (and the
column list) into the Parquet scan when the table is read from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_values(df: DataFrame, filters: dict | None) -> DataFrame:
    """AND of IN-lists; a scalar is a one-item list and an empty list sets no condition."""
    for col, values in (filters or {}).items():
        if values is None:
            continue
        if not isinstance(values, (list, tuple, set)):
            values = [values]
        if len(values) == 0:
            continue
        df = df.where(F.col(col).isin(list(values)))
    return df


def filter_ranges(df: DataFrame, ranges: dict | None) -> DataFrame:
    """Each column must lie in at least one of its inclusive (lo, hi) ranges."""
    for col, spans in (ranges or {}).items():
        if not spans:
            continue
        cond = reduce(lambda a, b: a | b, [F.col(col).between(lo, hi) for lo, hi in spans])
        df = df.where(cond)
    return df


def self_service_totals(df: DataFrame, rows=("league_id", "season_id", "scoring_period_id"),
                        values=("points_actual",), value_filters=None, range_filters=None,
                        dropna: bool = True) -> DataFrame:
    """Sum the measures by the chosen columns after filtering.

    Rows with a NULL group value are dropped (unless ``dropna`` is False) and an
    all-NULL group sums to 0.
    """
    rows, values = list(rows), list(values)
    df = filter_ranges(filter_values(df, value_filters), range_filters)
    if dropna and rows:
        df = df.dropna(subset=rows)
    aggs = []
    for v in values:
        s = F.sum(v)
        dtype = df.schema[v].dataType
        zero = F.lit(0).cast(dtype) if isinstance(dtype, (T.DecimalType, T.DoubleType)) else F.lit(0)
        out = F.coalesce(s, zero)
        if isinstance(dtype, T.DecimalType):
            out = out.cast(T.DecimalType(min(38, dtype.precision + 10), dtype.scale))
        aggs.append(out.alias(v))
    return df.groupBy(*rows).agg(*aggs)


def self_service_pivot(df: DataFrame, rows, columns, values=("points_actual",),
                       levels=None, value_filters=None, range_filters=None) -> DataFrame:
    """Totals spread over one or more pivot columns; headers are 'measure / v1 / v2'.

    Pass ``levels`` (list of value tuples) to fix the output columns; otherwise
    every distinct level becomes a column. Rows with a NULL in ``rows`` are dropped.
    """
    rows, columns, values = list(rows), list(columns), list(values)
    df = filter_ranges(filter_values(df, value_filters), range_filters)
    label = F.concat_ws(" / ", *[F.coalesce(F.col(c).cast("string"), F.lit("null"))
                                 for c in columns])
    df = df.dropna(subset=rows).withColumn("_level", label) if rows else df.withColumn("_level", label)
    if levels is None:
        levels = sorted(r[0] for r in df.select("_level").distinct().collect())
    else:
        text = lambda v: "null" if v is None else str(v).lower() if isinstance(v, bool) else str(v)
        levels = [" / ".join(text(v) for v in
                             (lv if isinstance(lv, (list, tuple)) else [lv])) for lv in levels]
    aggs = [F.sum(v).alias(v) for v in values]
    piv = df.groupBy(*rows).pivot("_level", levels).agg(*aggs)
    renames = []
    for lv in levels:
        for v in values:
            src = lv if len(values) == 1 else f"{lv}_{v}"
            renames.append(F.col(f"`{src}`").alias(f"{v} / {lv}"))
    return piv.select(*rows, *renames)


def filter_domains(df: DataFrame) -> DataFrame:
    """Values a filter offers per column: distinct text, numeric min/mid/max, integer min/max."""
    text_cols, num_cols, int_cols = [], [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            text_cols.append(f.name)
        elif isinstance(f.dataType, (T.DecimalType, T.DoubleType, T.FloatType)):
            num_cols.append(f.name)
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            int_cols.append(f.name)
    frames = []
    if text_cols:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text_value"))
            for c in text_cols])).alias("s")).select("s.*")
        frames.append(stacked.where(F.col("text_value").isNotNull()).distinct().select(
            "column_name", F.lit("value").alias("kind"), "text_value",
            F.lit(None).cast("double").alias("num_value")))
    if num_cols or int_cols:
        aggs = []
        for c in num_cols + int_cols:
            aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
        mm = df.agg(*aggs)
        rows = []
        for c in num_cols:
            lo, hi = F.col(f"{c}__min"), F.col(f"{c}__max")
            for kind, val in (("min", lo), ("mid", (lo + hi) / 2), ("max", hi)):
                rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"),
                                     val.cast("double").alias("num_value")))
        for c in int_cols:
            for kind, val in (("min", F.col(f"{c}__min")), ("max", F.col(f"{c}__max"))):
                rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"),
                                     val.cast("double").alias("num_value")))
        frames.append(mm.select(F.explode(F.array(*rows)).alias("r")).select(
            "r.column_name", "r.kind", F.lit(None).cast("string").alias("text_value"),
            "r.num_value").where(F.col("num_value").isNotNull()))
    return reduce(DataFrame.unionByName, frames)


def mart_sql(spark, tables: dict, sql: str) -> DataFrame:
    """Run ad-hoc SQL over the given DataFrames registered as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
