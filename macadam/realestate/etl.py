"""Property ETL job: load compressed deed files into silver and build three gold summaries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from macadam.functions.dates import month_start
from macadam.operators.aggregates import union_with_label
from macadam.operators.cleaning import require_key
from macadam.operators.ranking import with_rank
from macadam.plans import gold, silver
from macadam.realestate.analyses import COMMUNE, DEPARTMENT, department_breakdown
from macadam.realestate.tables import MUTATIONS, sale_rules, with_price
from macadam.sources.delimited import CsvFormat, CsvFormats, read_raw_table


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    csv_format: CsvFormats = CsvFormat(),
) -> gold.JobResult:
    """Rebuild ``silver``, ``gold`` and ``report.json`` from the raw ``mutations`` files."""
    silver_dir = f"{output_dir}/silver"
    report = gold.publish_report(
        spark, load(spark, input_dir, silver_dir, csv_format), output_dir
    )
    return gold.JobResult(summarise(spark, silver_dir, f"{output_dir}/gold"), report)


def load(
    spark: SparkSession,
    input_dir: str,
    silver_dir: str,
    csv_format: CsvFormats = CsvFormat(),
) -> dict[str, int]:
    """Overwrite the silver table with sales from gzip or plain CSV files and return row counts."""
    raw_df = read_raw_table(spark, input_dir, MUTATIONS, csv_format)
    with silver.SilverLoad(spark, silver_dir) as silver_load:
        return silver_load.store_valid(raw_df, MUTATIONS, sale_rules(), with_price)


def summarise(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> dict[str, DataFrame]:
    """Publish each department's sales by commune, month and type from the silver table."""
    sales = silver.read_silver(spark, silver_dir, MUTATIONS)
    sales = sales.withColumn("month", month_start("date_mutation"))
    communes = require_key(department_breakdown(sales, "nom_commune"), *COMMUNE)
    ranked = with_rank(communes, "mean_price", [DEPARTMENT])
    summaries = {
        "commune": (ranked, [DEPARTMENT, "rank", "nom_commune"]),
        "month": (department_breakdown(sales, "month"), [DEPARTMENT, "month"]),
        "type": (department_breakdown(sales, "type_local"), [DEPARTMENT, "type_local"]),
    }
    return gold.publish_summaries(spark, summaries, gold_dir)


def combined(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union the summaries, with an ``analysis`` column identifying each row's source."""
    groups = [*COMMUNE, "month", "type_local"]
    return union_with_label(summaries, "analysis").select(
        "analysis", *groups, "n_sales", "mean_price", "pct_of_department", "rank"
    )
