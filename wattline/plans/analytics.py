"""Marts and dashboard analyses over the stored tables.

The dashboard's own default range (2025-01-01 to 2025-02-01) is the default of every operator;
these jobs pass ``ALL_HISTORY`` so a job covers every stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import explore, marts, quality, series
from wattline.session import work_dir
from wattline.sources.tables import TableSet

ALL_HISTORY = ("0001-01-01", "9999-12-31")


def _slices(t: TableSet, start, end) -> tuple[DataFrame, DataFrame]:
    return explore.generation_in_period(t.fuel_generation, start, end), explore.sales_in_period(t.retail_sales, start, end)


def total_generation_by_fuel(spark: SparkSession, root: str) -> DataFrame:
    return marts.total_generation_by_fuel(TableSet(spark, root).fuel_generation)


def monthly_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_sales_summary(TableSet(spark, root).retail_sales)


def mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return marts.refresh_marts(t.fuel_generation, t.retail_sales, work_dir(spark, "marts"))


def mart_tests(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    gen = quality.model_tests("total_generation_by_fuel", marts.total_generation_by_fuel(t.fuel_generation),
                              ("fuel_type", "month"), ("fuel_type", "month"))
    sales = quality.model_tests("monthly_sales_summary", marts.monthly_sales_summary(t.retail_sales),
                                ("period", "state_desc", "sector_name"), ("period", "state_desc", "sector_name"))
    return gen.unionByName(sales)


def generation_in_period(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1]) -> DataFrame:
    return explore.generation_in_period(TableSet(spark, root).fuel_generation, start, end)


def sales_in_period(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1]) -> DataFrame:
    return explore.sales_in_period(TableSet(spark, root).retail_sales, start, end)


def daily_generation_by_fuel(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1], fuels=None) -> DataFrame:
    gen, _ = _slices(TableSet(spark, root), start, end)
    return explore.daily_generation_by_fuel(gen, fuels)


def avg_sales_by_state(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1], states=None) -> DataFrame:
    _, sales = _slices(TableSet(spark, root), start, end)
    return explore.avg_sales_by_state(sales, states)


def national_generation(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1]) -> DataFrame:
    gen, _ = _slices(TableSet(spark, root), start, end)
    return explore.national_generation(gen)


def national_sales(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1]) -> DataFrame:
    _, sales = _slices(TableSet(spark, root), start, end)
    return explore.national_sales(sales)


def sector_sales(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1], sectors=None, states=None) -> DataFrame:
    _, sales = _slices(TableSet(spark, root), start, end)
    return explore.sector_sales(sales, sectors, states)


def national_trend(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1]) -> DataFrame:
    gen, sales = _slices(TableSet(spark, root), start, end)
    return explore.national_trend(gen, sales)


def national_trend_monthly(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1]) -> DataFrame:
    gen, sales = _slices(TableSet(spark, root), start, end)
    return explore.national_trend(gen, sales, grain="month")


def distinct_members(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1]) -> DataFrame:
    gen, sales = _slices(TableSet(spark, root), start, end)
    return explore.members_in_period(gen, sales)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    names = ("landings", "fuel_records", "retail_records", "runs", "fuel_generation", "retail_sales")
    return quality.row_counts({n: getattr(t, n) for n in names})


def generation_pivot(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1]) -> DataFrame:
    gen, _ = _slices(TableSet(spark, root), start, end)
    return explore.generation_pivot(gen)


def state_sales_pivot(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1], states=None) -> DataFrame:
    """Mean monthly sales, one column per state; by default the five preselected states."""
    _, sales = _slices(TableSet(spark, root), start, end)
    if states is None:
        # Five names at most: the column list of the wide result.
        states = [r[0] for r in explore.default_states(sales).orderBy("rank").collect()]
    return explore.state_sales_pivot(sales, states)


def latest_generation_rows(spark: SparkSession, root: str, n: int = 5000, offset: int = 0) -> DataFrame:
    return explore.latest_rows(TableSet(spark, root).fuel_generation, n, offset)


def default_states(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1]) -> DataFrame:
    _, sales = _slices(TableSet(spark, root), start, end)
    return explore.default_states(sales)


def generation_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Write a forecast of every series for the week after the last known day, and return one for the
    last known week, made without it, to compare with what was then reported."""
    generation = TableSet(spark, root).fuel_generation
    last = F.lit(generation.agg(F.max("period")).first()[0]).cast("date")
    series.forecast(generation, last).write.parquet(f"{work_dir(spark, 'generation_forecast')}/next_week")
    return series.forecast(generation, F.date_sub(last, series.AHEAD))


def related_series(spark: SparkSession, root: str) -> DataFrame:
    """The five series most like each series, to check it or to stand in for its missing readings."""
    return series.related(TableSet(spark, root).fuel_generation)


def dashboard_session(spark: SparkSession, root: str, start=ALL_HISTORY[0], end=ALL_HISTORY[1]) -> DataFrame:
    """One session: both slices are cached once and feed every analysis; the result lists each
    analysis with its row count and a total of its measure, as the page would render them."""
    gen, sales = _slices(TableSet(spark, root), start, end)
    gen, sales = gen.persist(), sales.persist()
    states = [r[0] for r in explore.default_states(sales).orderBy("rank").collect()]
    views = {
        "daily_generation_by_fuel": (explore.daily_generation_by_fuel(gen), "value"),
        "generation_pivot": (explore.generation_pivot(gen), None),
        "avg_sales_by_state": (explore.avg_sales_by_state(sales, states), "sales"),
        "state_sales_pivot": (explore.state_sales_pivot(sales, states), None),
        "national_trend": (explore.national_trend(gen, sales), "total_generation"),
        "sector_sales": (explore.sector_sales(sales), "sales"),
    }
    out = None
    for name, (df, measure) in views.items():
        total = F.sum(measure).cast("double") if measure else F.lit(None).cast("double")
        part = df.agg(F.count(F.lit(1)).alias("rows"), total.alias("total")).select(
            F.lit(name).alias("analysis"), "rows", "total")
        out = part if out is None else out.unionByName(part)
    return out
