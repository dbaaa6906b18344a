"""Text folders: report lines written one per line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from verdant.session import run_folder
from verdant.sources.tables import stored


def with_text_folder(lines: DataFrame, job: str, out: str | None = None) -> DataFrame:
    """Write the ``line`` column to a text folder and return ``lines``, computed once.

    The rows are stored as a table first; the text folder and the result both
    come from it. ``out`` defaults to a new folder under the checkpoint root.
    """
    lines = stored(lines, run_folder(lines.sparkSession, job))
    lines.select("line").write.text(out or run_folder(lines.sparkSession, f"{job}_text"))
    return lines
