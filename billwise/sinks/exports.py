"""Exports of report tables for serving."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(records: DataFrame, folder: str, label_col: str = "report", record_col: str = "record") -> None:
    """Write labelled JSON records as JSON Lines, one sub-folder per label.

    ``records`` holds one JSON object per row in ``record_col`` (see
    ``billwise.plans.reports.json_records``); each label becomes a folder
    ``<folder>/<label_col>=<label>/`` of text files with one object per line.
    The folder must not exist yet.
    """
    records.select(label_col, record_col).write.mode("errorifexists").partitionBy(label_col).text(folder)
