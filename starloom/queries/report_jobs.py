"""End-to-end report jobs. Each query writes its reports and reads back the stored output."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import NumericType

from starloom.jobs.product_tables import run_product_scores
from starloom.jobs.report_run import ReportCheckpoint, run_full_analysis, run_reports
from starloom.operators.prepare import deduplicate_deliveries
from starloom.operators.rankings import product_scores, top_reviewed_games
from starloom.plans.ranking import with_row_number
from starloom.plans.scratch import materialize, create_scratch_folder
from starloom.queries import activity, outliers, rankings, statistics, text, votes
from starloom.queries.common import (
    DELIVERIES_SQL,
    KEPT_REVIEWS_SQL,
    export_lines_to_scratch,
    load_prepared_reviews,
)
from starloom.queries.ingest import PARSED_LINES_SQL
from starloom.reports import PRODUCT_SCORES_SCHEMA, REPORTS, STANDARD_REPORTS
from starloom.sources.formats import CSV
from starloom.sources.report_store import ReportStore
from starloom.sources.tables import read_table

_PRODUCT_RANKINGS = ("top_reviewed_games", "top_rated_games", "worst_rated_games")

_SQL_BY_REPORT = {
    "global_statistics": statistics.GLOBAL_STATISTICS_SQL,
    "rating_distribution": statistics.RATING_DISTRIBUTION_SQL,
    "yearly_activity": activity.YEARLY_ACTIVITY_SQL,
    "monthly_activity": activity.MONTHLY_ACTIVITY_SQL,
    "top_reviewed_games": rankings.TOP_REVIEWED_GAMES_SQL,
    "top_rated_games": rankings.TOP_RATED_GAMES_SQL,
    "worst_rated_games": rankings.WORST_RATED_GAMES_SQL,
    "length_vs_rating": text.LENGTH_VS_RATING_SQL,
    "positive_words_frequency": text.POSITIVE_WORDS_FREQUENCY_SQL,
    "negative_words_frequency": text.NEGATIVE_WORDS_FREQUENCY_SQL,
    "rating_outliers": outliers.RATING_OUTLIERS_SQL,
    "verified_statistics": statistics.VERIFIED_STATISTICS_SQL,
    "day_of_week_analysis": activity.DAY_OF_WEEK_ANALYSIS_SQL,
    "helpful_votes_analysis": votes.HELPFUL_VOTES_ANALYSIS_SQL,
    "top_reviewers": rankings.TOP_REVIEWERS_SQL,
}


def _get_report_columns(name: str) -> list[list[str]]:
    return [column.split() for column in REPORTS[name].schema.split(",")]


def _read_with_position(
    store: ReportStore, name: str, limit: int | None = None
) -> DataFrame:
    report_df = with_row_number(
        store.read(name, limit), REPORTS[name].order(), "position"
    )
    return report_df.select(lit(name).alias("report"), "*")


def _read_with_position_sql(name: str) -> str:
    return f"(SELECT '{name}' AS report, (row_number() OVER ())::INT AS position, * FROM ({_SQL_BY_REPORT[name]}))"


def _unpivot_report(store: ReportStore, name: str) -> DataFrame:
    report_df = _read_with_position(store, name)
    cells = []
    for field in report_df.schema.fields[2:]:
        value, null_value = col(field.name), lit(None)
        number_value, text_value = (
            (value, null_value)
            if isinstance(field.dataType, NumericType)
            else (null_value, value)
        )
        cells.append(
            struct(
                lit(field.name), number_value.cast("double"), text_value.cast("string")
            )
        )
    exploded_cells = inline(array(*cells)).alias(
        "column_name", "number_value", "text_value"
    )
    return report_df.select("report", "position", exploded_cells)


def _unpivot_report_sql(name: str) -> str:
    cells = ", ".join(
        (
            f"('{column}', NULL::DOUBLE, r.{column}::VARCHAR)"
            if data_type in ("string", "boolean")
            else f"('{column}', r.{column}::DOUBLE, NULL::VARCHAR)"
        )
        for column, data_type in _get_report_columns(name)
    )
    return f"""
    SELECT report, position, cell.*
    FROM {_read_with_position_sql(name)} r, LATERAL (VALUES {cells}) cell(column_name, number_value, text_value)
    """


def full_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the raw JSON lines and unpivot the fifteen stored CSV reports to one row per cell."""
    output_dir = create_scratch_folder(spark, "reports")
    run_full_analysis(spark, export_lines_to_scratch(spark, data_dir), output_dir)
    store = ReportStore(spark, output_dir)
    return reduce(
        DataFrame.union, (_unpivot_report(store, name) for name in STANDARD_REPORTS)
    )


FULL_ANALYSIS_JOB_SQL = f"WITH reviews AS {PARSED_LINES_SQL}" + "UNION ALL".join(
    map(_unpivot_report_sql, STANDARD_REPORTS)
)


def product_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product scores job on the raw JSON lines and return the stored score of every product."""
    return run_product_scores(
        spark,
        export_lines_to_scratch(spark, data_dir),
        create_scratch_folder(spark, "scores"),
    ).read()


PRODUCT_SCORES_JOB_SQL = (
    f"WITH reviews AS {PARSED_LINES_SQL} {rankings.PRODUCT_SCORES_SQL}"
)


def publish_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the scores visible to a plain CSV reader after an initial run, an interrupted run and a completed rerun."""
    table = ReportStore(spark, create_scratch_folder(spark, "scores")).score_table
    history_df = load_prepared_reviews(spark, data_dir).select("asin", "overall")
    deliveries_df = deduplicate_deliveries(
        read_table(spark, data_dir, "review_feed"), "asin", "overall"
    ).drop("delivery_id")
    updated_scores_df = product_scores(history_df.union(deliveries_df))

    def take_snapshot(run_number: int) -> DataFrame:
        published_df = (
            CSV.reader(spark, PRODUCT_SCORES_SCHEMA)
            .option("recursiveFileLookup", True)
            .load(table.path)
        )
        return materialize(
            published_df.select(lit(run_number).alias("after_run"), "*"), "reading"
        )

    table.replace(product_scores(history_df))
    first_snapshot_df = take_snapshot(1)
    table.draft(updated_scores_df)
    second_snapshot_df = take_snapshot(2)
    table.replace(updated_scores_df)
    return first_snapshot_df.union(second_snapshot_df).union(take_snapshot(3))


PUBLISH_PRODUCT_SCORES_SQL = f"""
SELECT after_run, asin, avg(overall) AS avg_score, count(*) AS review_count
FROM (
    SELECT unnest([1, 2, 3]) AS after_run, asin, overall FROM {KEPT_REVIEWS_SQL}
    UNION ALL
    SELECT 3, asin, overall FROM {DELIVERIES_SQL}
)
GROUP BY after_run, asin
"""

_REPORTS_COMPLETED_BEFORE_STOP = 7


def resume_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run before its eighth report is committed, resume it and list which run wrote each report."""
    reviews_df = load_prepared_reviews(spark, data_dir)
    store = ReportStore(spark, create_scratch_folder(spark, "reports"))

    def simulate_interruption(name: str) -> None:
        if name == STANDARD_REPORTS[_REPORTS_COMPLETED_BEFORE_STOP - 1]:
            raise InterruptedError

    with suppress(InterruptedError):
        run_reports(reviews_df, store, on_stored=simulate_interruption)
    run_reports(reviews_df, store, resume=True)

    def summarize_report(name: str, run_number: int) -> DataFrame:
        report_df = store.read(name)
        return report_df.select(
            lit(name).alias("report"),
            lit(",".join(report_df.columns)).alias("header"),
            count("*").alias("row_count"),
            lit(run_number).alias("written_in_run"),
        )

    return reduce(
        DataFrame.union,
        (
            summarize_report(name, run_number)
            for name, run_number in ReportCheckpoint(store).complete.items()
        ),
    )


RESUME_REPORT_RUN_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS report, '{",".join(column for column, _ in _get_report_columns(name))}' AS header, count(*) AS row_count,
           {1 if index < _REPORTS_COMPLETED_BEFORE_STOP else 2} AS written_in_run
    FROM ({_SQL_BY_REPORT[name]})
    """ for index, name in enumerate(STANDARD_REPORTS))


def stored_report_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three product rankings and read back the first 100 rows of each, as a dashboard would."""
    store = ReportStore(spark, create_scratch_folder(spark, "reports"))
    run_reports(load_prepared_reviews(spark, data_dir), store, _PRODUCT_RANKINGS)
    return reduce(
        DataFrame.union,
        (_read_with_position(store, name, 100) for name in _PRODUCT_RANKINGS),
    )


STORED_REPORT_HEADS_SQL = " UNION ALL ".join(
    f"SELECT * FROM {_read_with_position_sql(name)} WHERE position <= 100"
    for name in _PRODUCT_RANKINGS
)


def stored_scores_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read product scores from a store with a score table and from one that falls back to the most-reviewed ranking."""
    reviews_df = load_prepared_reviews(spark, data_dir)
    output_dir = create_scratch_folder(spark, "reports")
    full_store = ReportStore(spark, f"{output_dir}/both")
    ranking_only_store = ReportStore(spark, f"{output_dir}/ranking_only")
    full_store.score_table.replace(product_scores(reviews_df))
    full_store.write("top_reviewed_games", top_reviewed_games(reviews_df))
    ranking_only_store.write(
        "top_reviewed_games", full_store.read("top_reviewed_games")
    )
    return (
        full_store.read_product_scores()
        .withColumn("folder", lit("both"))
        .unionByName(
            ranking_only_store.read_product_scores().withColumn(
                "folder", lit("ranking_only")
            ),
            True,
        )
        .select("folder", "asin", "review_count", "avg_score", "avg_rating")
    )


STORED_SCORES_FALLBACK_SQL = f"""
SELECT 'both' AS folder, asin, review_count, avg_score, NULL::DOUBLE AS avg_rating FROM ({rankings.PRODUCT_SCORES_SQL})
UNION ALL
SELECT 'ranking_only', asin, review_count, NULL, avg_rating FROM ({rankings.TOP_REVIEWED_GAMES_SQL})
"""
