"""Register sales from receipt files: units per product, revenue per
register, named metrics, price distribution and rejected files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import histograms
from cauce.operators.ordering import value_counts_spans, values_at_positions
from cauce.sources import receipts
from cauce.sources.files import write_report_csv
from cauce.sources.tables import read_table


def units_by_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("name").agg(F.sum(F.col("quantity").cast("long")).alias("units"))


def revenue_by_register(lines: DataFrame) -> DataFrame:
    return lines.groupBy("register").agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def positional_quartiles(lines: DataFrame, value: str = "amount") -> DataFrame:
    """(name, value) of the amounts at zero-based positions q, 2q and 3q of the
    ascending order, q = floor(n / 4)."""
    spans = value_counts_spans(lines, value)
    n = lines.agg(F.count(F.col(value)).alias("n"))
    q = F.floor(F.col("n") / 4).cast("long")
    positions = n.select(F.explode(F.array(
        F.struct(F.lit("percentile_25_por_caja").alias("name"), q.alias("pos")),
        F.struct(F.lit("percentile_50_por_caja").alias("name"), (q * 2).alias("pos")),
        F.struct(F.lit("percentile_75_por_caja").alias("name"), (q * 3).alias("pos")))).alias("p")).select("p.*")
    return values_at_positions(spans, value, positions).select("name", "value")


def sales_metrics(lines: DataFrame) -> DataFrame:
    """Seven (metric, value) rows as integer text: best and worst register by
    revenue, the three positional quartiles of line amounts, the product
    with the most units and the one with the most revenue.  Ties go to the
    smallest register number or product name."""
    reg = revenue_by_register(lines)
    regs = reg.agg(F.min_by("register", F.struct(-F.col("revenue"), F.col("register"))).alias("best"),
                   F.min_by("register", F.struct(F.col("revenue"), F.col("register"))).alias("worst"))
    prod = lines.groupBy("name").agg(F.sum(F.col("quantity").cast("long")).alias("units"),
                                     F.sum("amount").alias("revenue"))
    prods = prod.agg(F.min_by("name", F.struct(-F.col("units"), F.col("name"))).alias("top_units"),
                     F.min_by("name", F.struct(-F.col("revenue"), F.col("name"))).alias("top_revenue"))
    scalars = regs.crossJoin(prods).select(F.explode(F.array(
        F.struct(F.lit("caja_con_mas_ventas").alias("metric"), F.col("best").cast("string").alias("value")),
        F.struct(F.lit("caja_con_menos_ventas").alias("metric"), F.col("worst").cast("string").alias("value")),
        F.struct(F.lit("producto_mas_vendido_por_unidad").alias("metric"), F.col("top_units").alias("value")),
        F.struct(F.lit("producto_de_mayor_ingreso").alias("metric"), F.col("top_revenue").alias("value")),
    )).alias("m")).select("m.*")
    names = lines.sparkSession.createDataFrame(
        [("percentile_25_por_caja",), ("percentile_50_por_caja",), ("percentile_75_por_caja",)], "metric string")
    quart = names.join(positional_quartiles(lines).withColumnRenamed("name", "metric"), "metric", "left") \
        .select("metric", F.col("value").cast("string").alias("value"))
    return scalars.unionByName(quart)


def parsed_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed receipt files, checkpointed once in the shared checkpoint folder:
    every report below reads the parsed rows several times, and parsing is
    the only Python step."""
    from cauce.session import cut_lineage

    return cut_lineage(receipts.parse_receipt_files(read_table(spark, base_dir, "receipt_files")))


def accepted_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts.sales_lines(parsed_receipts(spark, base_dir))


@dataclass
class SalesReport:
    product_units: DataFrame
    register_revenue: DataFrame
    metrics: DataFrame
    rejected: DataFrame


def register_sales_job(files: DataFrame, out_dir: str | None = None) -> SalesReport:
    """Parse receipt files (file_name, content) and build the three reports.

    Parsing runs once and is checkpointed when ``out_dir`` is given (the
    reports then read the written lines instead of re-parsing); each report
    is written as one headed CSV under ``out_dir``.
    """
    parsed = receipts.parse_receipt_files(files)
    if out_dir:
        parsed.write.mode("overwrite").parquet(f"{out_dir}/parsed")
        parsed = files.sparkSession.read.parquet(f"{out_dir}/parsed")
    lines = receipts.sales_lines(parsed)
    report = SalesReport(units_by_product(lines), revenue_by_register(lines).select("register", "revenue"),
                         sales_metrics(lines), receipts.rejections(parsed))
    if out_dir:
        write_report_csv(report.product_units, f"{out_dir}/product_units", [F.col("units").desc(), "name"])
        write_report_csv(report.register_revenue, f"{out_dir}/register_revenue",
                         [F.col("revenue").desc(), "register"])
        write_report_csv(report.metrics, f"{out_dir}/metrics")
        report.rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return report


def register_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from cauce.session import workspace

    return register_sales_job(read_table(spark, base_dir, "receipt_files"), workspace(spark, "sales-report")).metrics


def product_units_report(spark: SparkSession, base_dir: str, csv_path: str | None = None) -> DataFrame:
    """Units per product, also written largest first as one headed CSV file."""
    from cauce.session import workspace

    units = units_by_product(accepted_lines(spark, base_dir))
    write_report_csv(units, csv_path or f"{workspace(spark, 'product-units')}/csv", [F.col("units").desc(), "name"])
    return units


def register_revenue_report(spark: SparkSession, base_dir: str, csv_path: str | None = None) -> DataFrame:
    """Revenue and line count per register, revenue also written largest
    first as one headed CSV file."""
    from cauce.session import workspace

    revenue = revenue_by_register(accepted_lines(spark, base_dir))
    write_report_csv(revenue, csv_path or f"{workspace(spark, 'register-revenue')}/csv",
                     [F.col("revenue").desc(), "register"])
    return revenue


def receipt_rejections(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Rejected files with their first failed check, copied to a quarantine
    folder."""
    from cauce.session import workspace

    return quarantine_rejected(spark, base_dir, folder or f"{workspace(spark, 'quarantine')}/files")


def quarantine_rejected(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """List rejected files and copy them, with their text, to ``folder``."""
    files = read_table(spark, base_dir, "receipt_files")
    from cauce.session import publish

    rejected = publish(receipts.rejections(receipts.parse_receipt_files(files)), "rejections")
    receipts.quarantine(files, rejected, folder)
    return rejected


def price_histogram_weighted(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Unit prices weighted by quantity sold over equal bins from the lowest to
    the highest price; density = weight ÷ (W × width), W the total weight."""
    lines = receipts.receipt_lines(parsed_receipts(spark, base_dir))
    # Fold lines to one row per distinct price first; the histogram passes
    # then read that small table.
    prices = (lines.groupBy(F.col("unit_price").cast("double").alias("x"))
              .agg(F.sum(F.col("quantity").cast("long")).alias("w")))
    hist = histograms.histogram_fixed(prices, "x", bins, weight="w")
    total = lines.agg(F.sum(F.col("quantity").cast("long")).alias("__W"))
    return (hist.crossJoin(F.broadcast(total))
            .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("weight"),
                    F.when(F.col("__W") != 0, F.col("n") / (F.col("__W") * (F.col("hi") - F.col("lo"))))
                    .alias("density")))


def receipt_product_heavy_hitters(spark: SparkSession, base_dir: str, share: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of all units.  Unit totals per
    product come from a partial aggregate, so the shuffle carries one row
    per product and task; the totals returned are exact."""
    lines = receipts.receipt_lines(parsed_receipts(spark, base_dir))
    per = lines.groupBy("name").agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    total = lines.agg(F.sum(F.col("quantity").cast("long")).alias("__U"))
    return (per.crossJoin(F.broadcast(total)).where(F.col("units") >= F.lit(share) * F.col("__U"))
            .select("name", F.col("units").cast("double").alias("units_est")))


def receipt_register_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, lines and files per register and receipt day.

    The day is the date in a file name such as ``caja_7_20240131_12.yaml``.
    Files named otherwise, or without a real date, count under a null day, so
    the days of a register add up to its revenue."""
    stamp = F.regexp_extract("file_name", r"(?s)^caja_[0-9]+_([0-9]{8})_.*", 1)
    per_file = accepted_lines(spark, base_dir).groupBy("register", "file_name").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    return (per_file.groupBy("register", F.try_to_date(stamp, "yyyyMMdd").alias("receipt_day"))
            .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files")))


def receipt_resend_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted receipts that were sent more than once, and the revenue their
    extra copies add.

    Files of equal content form a set, named by its smallest file name.  Only
    one file of each set is parsed."""
    from cauce.session import cut_lineage

    files = receipts.yaml_files(read_table(spark, base_dir, "receipt_files"))
    sets = cut_lineage(files.groupBy(F.sha2("content", 256).alias("digest"))
                       .agg(F.min("file_name").alias("file_name"), F.count(F.lit(1)).alias("files"))
                       .where("files > 1").select("file_name", "files"))
    parsed = cut_lineage(receipts.parse_receipt_files(files.join(sets, "file_name", "left_semi")))
    amounts = receipts.sales_lines(parsed).groupBy("file_name").agg(F.sum("amount").alias("amount"))
    amount = F.coalesce("amount", F.lit(0).cast("long"))
    return (parsed.where("reason is null").select("file_name", "register").join(sets, "file_name")
            .join(amounts, "file_name", "left")
            .select(F.col("file_name").alias("first_file"), "register", "files", amount.alias("amount"),
                    (amount * (F.col("files") - 1)).alias("overstated")))
