"""Output tables for downstream consumers, stored as plain files that can be read without this library."""

import re

from pyspark.sql import DataFrame, SparkSession

from starloom.files import Location, RunOwnedFolder
from starloom.sources.formats import PARQUET, FileFormat

_DRAFT_PATTERN = re.compile(r"_draft-([0-9a-f]{32})")
_MANAGED_FILE_PATTERN = re.compile(r"part-starloom-[0-9a-f]{32}-.+")
_REPLACES = "_committed/replaces"
_EXTENDS = "_committed/extends"


class PublishedTable:
    """A table made up of the non-hidden data files it has published directly under ``path``.

    Each write is staged in a hidden draft folder and committed with a marker file, then its files are moved to the
    table root. A run that fails before the commit leaves the previous table intact; one that fails after it is
    completed by the next write. Replaced files and drafts from interrupted runs are moved to the hidden ``_retired``
    folder rather than deleted. Other files in the folder are left untouched. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.file_format = file_format
        self.folder = Location(spark, self.path)

    def exists(self) -> bool:
        """Return whether a result has been published."""
        return bool(self.files())

    def files(self) -> list[Location]:
        """List the current data files, including committed files that are still in a draft folder."""
        committed_drafts = list(filter(_is_committed, self._drafts()))
        replaced = {
            name for draft in committed_drafts for name in self._replaced_by(draft)
        }
        published = [
            self.folder / name
            for name in filter(self._holds_rows, self.folder.names())
            if name not in replaced
        ]
        return published + [
            file for draft in committed_drafts for file in _list_staged_files(draft)
        ]

    def read(self) -> DataFrame:
        """Read the currently published rows. The DataFrame stays valid until the table is overwritten."""
        return self.file_format.reader(self.spark, self.schema).load(
            [file.path for file in self.files()]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.publish(self.draft(df))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files."""
        self.publish(self.draft(df), replace=False)

    def draft(self, df: DataFrame) -> RunOwnedFolder:
        """Stage ``df`` in a draft folder hidden from readers and return that folder."""
        draft = RunOwnedFolder(self.folder, "_draft")
        self.file_format.writer(df).save((draft / "rows").path)
        return draft

    def publish(self, draft: RunOwnedFolder, replace: bool = True) -> None:
        """Commit ``draft`` and move its files to the table root."""
        for stale_draft in (
            other for other in self._drafts() if other.name != draft.name
        ):
            if _is_committed(stale_draft):
                self._reveal(stale_draft)
            stale_draft.retire()
        (draft / (_REPLACES if replace else _EXTENDS)).create()
        self._reveal(draft)
        draft.remove()

    def _holds_rows(self, name: str) -> bool:
        return bool(_MANAGED_FILE_PATTERN.fullmatch(name))

    def _drafts(self) -> list[Location]:
        return [
            self.folder / name
            for name in self.folder.names()
            if _DRAFT_PATTERN.fullmatch(name)
        ]

    def _replaced_by(self, draft: Location) -> list[str]:
        names = self.folder.names() if (draft / _REPLACES).exists() else []
        return [
            name
            for name in names
            if self._holds_rows(name) and not name.startswith(_part_file_prefix(draft))
        ]

    def _reveal(self, draft: Location) -> None:
        """Retire replaced files and move staged files into place. Safe to retry after a failure at any step."""
        for name in self._replaced_by(draft):
            (self.folder / name).retire()
        for file in _list_staged_files(draft):
            file.move_to(
                self.folder / file.name.replace("part-", _part_file_prefix(draft), 1)
            )


def _part_file_prefix(draft: Location) -> str:
    return f"part-starloom-{_DRAFT_PATTERN.fullmatch(draft.name)[1]}-"


def _list_staged_files(draft: Location) -> list[Location]:
    return [
        draft / f"rows/{name}" for name in (draft / "rows").names_matching("part-*")
    ]


def _is_committed(draft: Location) -> bool:
    return (draft / _REPLACES).exists() or (draft / _EXTENDS).exists()
