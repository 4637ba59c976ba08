"""File-based storage for generated reports."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.files import Location
from starloom.operators.rankings import score_sort_order
from starloom.plans.ranking import top_n
from starloom.reports import PRODUCT_SCORES_SCHEMA, REPORTS, get_report
from starloom.sources.formats import CSV, FileFormat
from starloom.sources.published_table import PublishedTable

_DRAFTS_PATTERN = re.compile("_drafts-[0-9a-f]{32}")


class ReportNotStored(FileNotFoundError):
    """Raised when the requested report is missing from the report folder."""


class ReportStore:
    """Stores each report in ``folder`` as a single sorted file, such as ``top_rated_games.csv``.

    Reports have a bounded number of rows. The score table grows with the number of products, so it is stored as
    multiple part files in the ``product_scores`` subfolder.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: FileFormat = CSV):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.file_format = file_format
        self.score_table = PublishedTable(
            spark, f"{folder}/product_scores", PRODUCT_SCORES_SCHEMA, file_format
        )

    def file(self, name: str) -> Location:
        """Return the file location of the report ``name``."""
        return self.folder / f"{get_report(name).name}.{self.file_format.name}"

    def names(self) -> list[str]:
        """List the names of the stored reports."""
        file_names = set(self.folder.names())
        return [
            name for name in REPORTS if f"{name}.{self.file_format.name}" in file_names
        ]

    def write(self, name: str, df: DataFrame) -> None:
        """Write a report. Readers see the previous version until the new one is complete."""
        with self.drafts() as staging_folder:
            self.draft(name, df, staging_folder).publish_as(self.file(name))

    @contextmanager
    def drafts(self) -> Iterator[Location]:
        """Yield a hidden staging folder that is removed on exit. Folders left by killed runs are retired first."""
        for name in filter(_DRAFTS_PATTERN.fullmatch, self.folder.names()):
            (self.folder / name).retire()
        with self.folder.temporary_folder("_drafts") as folder:
            yield folder

    def draft(self, name: str, df: DataFrame, staging_folder: Location) -> Location:
        """Write a report as a single sorted file in ``staging_folder`` and return its location."""
        folder = staging_folder / name
        self.file_format.writer(
            df.coalesce(1).sortWithinPartitions(*get_report(name).order())
        ).save(folder.path)
        (file_name,) = (entry for entry in folder.names() if entry.startswith("part-"))
        return folder / file_name

    def read(self, name: str, limit: int | None = None) -> DataFrame:
        """Read a report with its declared schema and sort order, optionally only the first ``limit`` rows."""
        report, file = get_report(name), self.file(name)
        if not file.exists():
            raise ReportNotStored(
                f"the report {name!r} is not stored in {self.folder.path}; run the report job first"
            )
        df = self.file_format.reader(self.spark, report.schema).load(file.path)
        if limit is None:
            return df.coalesce(1).sortWithinPartitions(*report.order())
        return top_n(df, report.order(), limit)

    def read_product_scores(self, limit: int | None = None) -> DataFrame:
        """Read the score table, falling back to ``top_reviewed_games``. The two have different schemas."""
        if self.score_table.exists():
            scores_df = self.score_table.read()
            sort_order = score_sort_order()
            return (
                scores_df.orderBy(*sort_order)
                if limit is None
                else top_n(scores_df, sort_order, limit)
            )
        if self.file("top_reviewed_games").exists():
            return self.read("top_reviewed_games", limit)
        raise ReportNotStored(
            f"{self.folder.path} holds neither the score table nor the report 'top_reviewed_games'"
        )
