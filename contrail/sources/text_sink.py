"""The text-report sink: ordered lines written as text files to a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, order_col: str = "line_no", line_col: str = "line") -> None:
    """Write ``line_col`` in ``order_col`` order as text; fails if ``path`` already exists.

    A global sort keeps the order across part files, so large reports are
    still written by many tasks.
    """
    lines.orderBy(order_col).select(line_col).write.mode("errorifexists").text(path)
