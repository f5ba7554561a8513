"""Command-line interface: `python -m shelftally --help`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelftally.analyses.report import (
    build_combined_answers,
    retail_report,
    sql_over_feeds,
)
from shelftally.loads.assortment import AssortmentSummaries
from shelftally.loads.cleaning import clean_purchases
from shelftally.loads.current_stock import CurrentStock
from shelftally.loads.feed_tables import PurchaseTable, StockTable, load_feeds
from shelftally.loads.headlines import DailyHeadlines
from shelftally.loads.level_history import StockLevelHistory
from shelftally.loads.product_totals import ProductTotals
from shelftally.loads.shop_sales import DailyShopSales
from shelftally.loads.validation import (
    check_purchase_lines,
    check_stock_lines,
    write_validated_feed,
)
from shelftally.models.holdout import Period
from shelftally.models.shortage import ShortageModel
from shelftally.plans.catalog import discover_plans
from shelftally.session import build_session
from shelftally.sinks.folders import Folder
from shelftally.sinks.stored_table import list_superseded_folders
from shelftally.sources import tables
from shelftally.sources.archive import read_archive
from shelftally.sources.landing import FILES_PER_BATCH
from shelftally.sql import QUESTIONS, register_views, run_question, run_sql
from shelftally.streaming.area_windows import HourlyAreaRevenue, PaypalShare
from shelftally.streaming.best_sellers import DailyBestSellers
from shelftally.streaming.ingest import PurchaseIngest
from shelftally.streaming.sessions import ShopSessions
from shelftally.streaming.stock import AvailableStock, StockAlerts

# Jobs that load from a landing folder, each with a reader for the table that can bootstrap it.
LOADS = {
    "purchases": (PurchaseTable, tables.purchases),
    "stock": (StockTable, tables.stock),
    "shop-sales": (DailyShopSales, tables.purchases),
    "product-totals": (ProductTotals, tables.purchases),
    "current-stock": (CurrentStock, tables.stock),
}
# Jobs that summarise the loaded days, each with readers for its input tables.
SUMMARIES = {
    "headlines": (DailyHeadlines, [tables.purchases, tables.stock]),
    "shop-sales": (DailyShopSales, [tables.purchases]),
    "assortment": (AssortmentSummaries, [tables.purchases]),
    "stock-history": (StockLevelHistory, [tables.stock]),
}
RECOMPUTABLE_SUMMARIES = ("headlines", "assortment")
VALIDATIONS = {
    "purchases": (check_purchase_lines, tables.purchase_feed),
    "stock": (check_stock_lines, tables.stock_feed),
}
STREAMS = {
    "best-sellers": DailyBestSellers,
    "hourly-revenue": HourlyAreaRevenue,
    "paypal-share": PaypalShare,
    "shop-sessions": ShopSessions,
    "stock-alerts": StockAlerts,
    "available-stock": AvailableStock,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, plan in discover_plans().items():
            print(f"{name}: {plan.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelftally").setLevel(logging.INFO)
    result_df = options.run(SparkSession.getActiveSession() or build_session(), options)
    if result_df is not None:
        _output_result(result_df, options)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer the ten daily questions from purchase and stock files."""
    report = retail_report(
        spark,
        options.purchases,
        options.stock,
        infer=options.infer,
        strict=options.strict,
    )
    print(report.describe_inputs())
    if options.output:
        report.write(options.output)
        return
    for question, answer_df in report.answers.items():
        print(question)
        _output_result(answer_df, options)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query."""
    return discover_plans()[options.name](spark, options.data)


def _question(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the SQL query for one of the daily questions."""
    register_views(*tables.read_purchases_and_stock(spark, options.data))
    query_params = {
        name: getattr(options, name)
        for name in ("n", "payment_type")
        if name in options
    }
    return run_question(spark, options.name, **query_params)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run your own SQL over purchases, stock and purchases_with_area."""
    register_views(*tables.read_purchases_and_stock(spark, options.data))
    return run_sql(spark, options.text)


def _sql_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run ad hoc SQL directly against purchase and stock files."""
    read_options = {"infer": options.infer, "strict": options.strict}
    return sql_over_feeds(
        spark, options.purchases, options.stock, options.text, **read_options
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load both landing folders into a data folder, and answer the ten questions from its tables."""
    load_feeds(
        spark, options.data, options.purchases, options.stock, options.start_from
    )
    return build_combined_answers(*tables.read_purchases_and_stock(spark, options.data))


def _restatements(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the metrics restated by the latest load of a shop-sales table."""
    return DailyShopSales(spark, options.table).restatements()


def _clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean the purchases; written as purchases.parquet of another data folder, all queries can read them."""
    return clean_purchases(tables.purchases(spark, options.data))


def _archive(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Convert a landing folder to a feed table, with one numbered row per line."""
    return read_archive(spark, options.landing)


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Split a feed into accepted and quarantined lines, and count both per file."""
    validator, reader = VALIDATIONS[options.feed]
    feed_df = reader(spark, options.data)
    return write_validated_feed(
        validator(feed_df), options.table, feed_df
    ).counts_per_file


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge new deliveries from a landing folder into a table."""
    job_cls, bootstrap_reader = LOADS[options.job]
    table = job_cls(spark, options.table)
    if options.start_from:
        table.start_from(bootstrap_reader(spark, options.start_from))
    print(f"deliveries loaded: {len(table.load(options.landing))}")


def _summarise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add newly loaded days to a summary table, and update days that were redelivered."""
    job_cls, readers = SUMMARIES[options.job]
    if options.redo and options.job not in RECOMPUTABLE_SUMMARIES:
        raise SystemExit(
            f"--redo applies only to {' and '.join(RECOMPUTABLE_SUMMARIES)}"
        )
    redo = {"redo": options.redo} if options.redo else {}
    arrivals = tables.get_latest_arrivals(
        spark, options.data, *[read.__name__ for read in readers]
    )
    days = job_cls(spark, options.table).add(
        *[read(spark, options.data) for read in readers], arrivals=arrivals, **redo
    )
    print(f"days added: {len(days)}")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a result table as files are added to its input tables."""
    job = STREAMS[options.job](spark, options.table)
    streams = [
        tables.read_table_stream(spark, options.data, name, options.files_per_batch)
        for name in job.inputs
    ]
    job.start(*streams, **_get_trigger_options(options)).awaitTermination()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append purchase files to a typed table as they land."""
    ingest = PurchaseIngest(spark, options.table)
    ingest.start(
        options.landing, options.files_per_batch, **_get_trigger_options(options)
    ).awaitTermination()


def _get_trigger_options(options: argparse.Namespace) -> dict:
    return (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )


def _get_job_classes() -> dict[str, type]:
    batch_jobs = {
        name: job_cls for name, (job_cls, _) in {**LOADS, **SUMMARIES}.items()
    }
    return {**batch_jobs, **STREAMS, "ingest": PurchaseIngest}


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read the output table of a load, summary or streaming job."""
    return _get_job_classes()[options.job](spark, options.table).read()


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the superseded version folders of a job's tables without deleting them."""
    folder = Folder(spark, options.table)
    nested_tables = sorted(
        {name.partition("/")[0] for name in folder.find("*/series=*")}
    )
    for path in [folder.path, *map(folder.child, nested_tables)]:
        for superseded_path in list_superseded_folders(spark, path):
            print(superseded_path)


def _fit_risk(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the shortage model on data before the given day, and save it."""
    ShortageModel.fit(
        *tables.read_purchases_and_stock(spark, options.data), options.day
    ).save(spark, options.model)


def _score_risk(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the given day's morning stock with a saved shortage model."""
    purchases_df, stock_df = tables.read_purchases_and_stock(spark, options.data)
    return ShortageModel.load(spark, options.model).score(
        purchases_df, stock_df, Period(options.day, options.day)
    )


def _parser() -> argparse.ArgumentParser:
    data, table, landing, result, streaming, risk, files = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    data.add_argument(
        "--data",
        required=True,
        help="folder with purchases.parquet, stock.parquet and the feeds",
    )
    table.add_argument(
        "--table", required=True, help="folder that holds the job's table"
    )
    landing.add_argument(
        "--landing", required=True, help="folder in which the deliveries land"
    )
    result.add_argument(
        "--output", help="new folder to write Parquet to, instead of printing"
    )
    result.add_argument("--rows", type=int, default=20, help="rows to print")
    streaming.add_argument(
        "--every", help="keep running, with a batch every so often, such as '1 minute'"
    )
    streaming.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="most files in one batch",
    )
    risk.add_argument("--model", required=True, help="folder of the stored model")
    risk.add_argument(
        "--day", required=True, type=date.fromisoformat, help="such as 2025-04-27"
    )
    files.add_argument(
        "purchases", help="JSON Lines file, folder, pattern or landing folder"
    )
    files.add_argument("stock", help="CSV file, folder, pattern or landing folder")
    files.add_argument(
        "--infer", action="store_true", help="take the schemas from the files"
    )
    files.add_argument("--strict", action="store_true", help="fail on a malformed line")

    parser = argparse.ArgumentParser(
        prog="shelftally", description="Purchase and stock analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("report", _report, files, result)
    add_command("sql-files", _sql_files, files, result).add_argument("text")
    daily = add_command("daily", _daily, data, result)
    daily.add_argument("purchases", help="landing folder of the purchases")
    daily.add_argument("stock", help="landing folder of the stock")
    daily.add_argument(
        "--start-from", metavar="DATA", help="data folder from which to fill new tables"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    add_command("query", _query, data, result).add_argument(
        "name", choices=discover_plans(), metavar="name"
    )
    question = add_command("question", _question, data, result)
    question.add_argument("name", choices=QUESTIONS)
    question.add_argument(
        "-n", type=int, default=argparse.SUPPRESS, help="length of the list"
    )
    question.add_argument("--payment-type", default=argparse.SUPPRESS)
    add_command("sql", _sql, data, result).add_argument("text")

    add_command("clean", _clean, data, result)
    add_command("archive", _archive, landing, result)
    add_command("validate", _validate, data, table, result).add_argument(
        "feed", choices=VALIDATIONS
    )
    load = add_command("load", _load, landing, table)
    load.add_argument("job", choices=LOADS)
    load.add_argument(
        "--start-from",
        metavar="DATA",
        help="data folder from which to fill a new table",
    )
    summarise = add_command("summarise", _summarise, data, table)
    summarise.add_argument("job", choices=SUMMARIES)
    summarise.add_argument(
        "--redo",
        nargs="+",
        type=date.fromisoformat,
        metavar="DAY",
        help="days to compute again",
    )
    add_command("stream", _stream, data, table, streaming).add_argument(
        "job", choices=STREAMS
    )
    add_command("ingest", _ingest, landing, table, streaming)
    add_command("show", _show, table, result).add_argument(
        "job", choices=_get_job_classes()
    )
    add_command("restatements", _restatements, table, result)
    add_command("superseded", _superseded, table)
    add_command("fit-risk", _fit_risk, data, risk)
    add_command("score-risk", _score_risk, data, risk, result)
    return parser
