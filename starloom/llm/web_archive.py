"""A folder of WARC files together with their capture index."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from starloom.llm.capture_index import Scope, build_index, find_captures
from starloom.llm.warc import read_records, write_records


@dataclass(frozen=True)
class WebArchive:
    """An indexed WARC archive. ``folder`` is an absolute path or URI that all executors can access via Arrow."""

    folder: str

    def write(self, pages: DataFrame, captured_at: datetime) -> None:
        """Archive and index the pages; see ``write_records``. Archives are write-once."""
        build_index(
            write_records(pages, f"{self.folder}/warc", captured_at),
            f"{self.folder}/index",
        )

    def find(self, urls: DataFrame, scope: Scope = "exact") -> DataFrame:
        """Look up the record locations for each ``url``; see ``find_captures``."""
        return find_captures(urls, f"{self.folder}/index", scope)

    def fetch(self, urls: DataFrame, scope: Scope = "exact") -> DataFrame:
        """Read the records for each ``url``; see ``read_records``. Only those records' byte ranges are read."""
        return read_records(self.find(urls, scope), f"{self.folder}/warc")
