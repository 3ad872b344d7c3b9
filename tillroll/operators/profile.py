"""Profiling: summaries, counts, distinct values and per-column descriptions.

Each profile is one aggregate per table, whatever the number of columns, so
the table is scanned once; wide results are unpivoted with ``stack``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.missing import is_missing
from tillroll.operators.columns import col, require_columns
from tillroll.operators.quantiles import exact_quantiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def sql_type_name(dt: T.DataType) -> str:
    """SQL name of a Spark type: BIGINT, DOUBLE, STRING, DATE..."""
    return dt.simpleString().upper()


def numeric_summary(df: DataFrame, column: str) -> DataFrame:
    """Count, minimum, maximum, mean and sample deviation of ``column``.

    With one value the deviation is NULL; with none the count is 0.
    """
    require_columns(df, [column])
    x = col(column).cast("double")
    x = F.when(~F.isnan(x), x)
    return df.agg(
        F.count(x).cast("bigint").alias("n"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
    )


def value_counts(df: DataFrame, column: str, name: str | None = None, count_name: str = "count") -> DataFrame:
    """Rows per present value (exact text), most frequent first."""
    require_columns(df, [column])
    c = col(column)
    present = df.where(~is_missing(c, df.schema[column].dataType))
    return (
        present.groupBy(c.alias(name or column))
        .agg(F.count("*").cast("bigint").alias(count_name))
        .orderBy(F.desc(count_name), F.asc(name or column))
    )


def distinct_values(df: DataFrame, column: str, dropna: bool = True, name: str | None = None) -> DataFrame:
    """Distinct values of ``column``, without missing ones unless ``dropna`` is False."""
    require_columns(df, [column])
    c = col(column)
    src = df.where(~is_missing(c, df.schema[column].dataType)) if dropna else df
    return src.select(c.alias(name or column)).distinct()


def group_mean(df: DataFrame, by: str, measure: str) -> DataFrame:
    """Mean of ``measure`` per value of ``by``."""
    require_columns(df, [by, measure])
    return df.groupBy(col(by)).agg(F.avg(col(measure)).alias(f"mean_{measure}"))


def most_common_value(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """The single most frequent value and its count; ties go to the smallest."""
    return value_counts(df, column, name=name, count_name="n").limit(1)


def head_rows(df: DataFrame, n: int, order_col: str, position: str = "position") -> DataFrame:
    """First ``n`` rows in ``order_col`` order, numbered from 1."""
    top = df.orderBy(col(order_col)).limit(n)
    w = Window.orderBy(col(order_col))
    data = [c for c in df.columns if c != order_col]
    return top.select(F.row_number().over(w).cast("bigint").alias(position), *[col(c) for c in data])


def missing_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing and empty-text cells per column, with the table's row count.

    Columns: table_name, column_name, missing_cells, empty_cells, rows.
    """
    out = None
    for name, df in tables.items():
        aggs = [F.count("*").cast("bigint").alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = col(f.name)
            aggs.append(F.count_if(is_missing(c, f.dataType)).cast("bigint").alias(f"_m{i}"))
            empty = (c == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(False)
            aggs.append(F.count_if(empty).cast("bigint").alias(f"_e{i}"))
        wide = df.agg(*aggs)
        n = len(df.schema.fields)
        parts = ", ".join(
            f"'{f.name.replace(chr(39), chr(39) * 2)}', _m{i}, _e{i}" for i, f in enumerate(df.schema.fields)
        )
        long = wide.selectExpr(
            f"'{name}' as table_name", f"stack({n}, {parts}) as (column_name, missing_cells, empty_cells)", "_rows as rows"
        )
        out = long if out is None else out.unionByName(long)
    return out


def column_info(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each column with its position, SQL type, present cells and the row count.

    Columns: table_name, position, column_name, data_type, present, rows.
    """
    out = None
    for name, df in tables.items():
        aggs = [F.count("*").cast("bigint").alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            aggs.append(F.count_if(~is_missing(col(f.name), f.dataType)).cast("bigint").alias(f"_p{i}"))
        wide = df.agg(*aggs)
        n = len(df.schema.fields)
        parts = ", ".join(
            f"cast({i + 1} as bigint), '{f.name.replace(chr(39), chr(39) * 2)}', '{sql_type_name(f.dataType)}', _p{i}"
            for i, f in enumerate(df.schema.fields)
        )
        long = wide.selectExpr(
            f"'{name}' as table_name",
            f"stack({n}, {parts}) as (position, column_name, data_type, present)",
            "_rows as rows",
        )
        out = long if out is None else out.unionByName(long)
    return out


def describe_columns(df: DataFrame, quartiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Descriptive statistics of every column, one row per (column, statistic).

    Numbers: count, mean, std (sample), min, q25, q50, q75, max. Dates: the same
    without std, as days since 1970-01-01. Text: count, unique, top (ties go to
    the smallest text) and freq. ``value`` holds numbers; ``text`` holds top.
    Numeric and date columns are unpivoted into one (column, value) table so
    all quartiles come from one grouped exact-quantile run.
    """
    numeric, dates, texts = [], [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, _NUMERIC):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.DateType):
            dates.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            texts.append(f.name)
    parts = []
    measured = numeric + dates
    if measured:
        exprs = []
        for name in numeric:
            exprs.append(F.struct(F.lit(name).alias("column_name"), col(name).cast("double").alias("v")))
        for name in dates:
            exprs.append(
                F.struct(F.lit(name).alias("column_name"), F.unix_date(col(name)).cast("double").alias("v"))
            )
        long = df.select(F.explode(F.array(*exprs)).alias("_s")).select("_s.column_name", "_s.v")
        long = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
        basic = long.groupBy("column_name").agg(
            F.count("*").cast("double").alias("count"),
            F.avg("v").alias("mean"),
            F.stddev_samp("v").alias("std"),
            F.min("v").alias("min"),
            F.max("v").alias("max"),
        )
        stat_names = ["count", "mean", "std", "min", "max"]
        stack = ", ".join(f"'{s}', `{s}`" for s in stat_names)
        basic_long = basic.selectExpr("column_name", f"stack({len(stat_names)}, {stack}) as (statistic, value)")
        basic_long = basic_long.where(~((F.col("statistic") == "std") & F.col("column_name").isin(*dates)))
        q = exact_quantiles(long, "v", list(quartiles), by=["column_name"])
        q_names = F.concat(F.lit("q"), F.format_string("%d", F.round(F.col("q") * 100).cast("int")))
        q_long = q.select("column_name", q_names.alias("statistic"), "value")
        parts.append(basic_long.unionByName(q_long).withColumn("text", F.lit(None).cast("string")))
    for name in texts:
        c = col(name)
        present = df.where(c.isNotNull())
        counts = present.groupBy(c.alias("v")).agg(F.count("*").alias("c"))
        top = counts.orderBy(F.desc("c"), F.asc("v")).limit(1)
        summary = counts.agg(F.sum("c").cast("double").alias("count"), F.count("*").cast("double").alias("unique"))
        rows = summary.selectExpr(
            f"'{name}' as column_name", "stack(2, 'count', count, 'unique', unique) as (statistic, value)"
        ).withColumn("text", F.lit(None).cast("string"))
        top_rows = top.selectExpr(
            f"'{name}' as column_name",
            "stack(2, 'top', cast(null as double), v, 'freq', cast(c as double), cast(null as string)) "
            "as (statistic, value, text)",
        )
        parts.append(rows.unionByName(top_rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", "statistic", "value", "text")
