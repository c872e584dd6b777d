"""Check-in CSV files.

Two shapes of input are supported:

* a DataFrame of lines ``(file_name, line_no, line)`` such as the ``checkin_lines``
  feed, where a file's lines may lie in any partition; and
* a folder of CSV files, read one whole file per row (``read_checkin_folder``), which
  is how the batch and the streaming loads see a landing folder.

A file is accepted only when its first line is exactly the expected header; files
with another header are quarantined (listed by ``header_report``) instead of having
their columns misaligned.  Every later non-blank line of an accepted file is one row
with the six values as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.functions.csvline import is_blank, split_csv_line
from aerolake.operators.joins import broadcast_if_bounded

# Accepted file names are broadcast to the line scan only up to this many files;
# beyond it the scan joins them by a shuffle on file_name.
MAX_BROADCAST_FILES = 250_000


def header_report(lines: DataFrame) -> DataFrame:
    """One row per file whose first line is not the expected header (or that has no
    first line): ``file_name, header, n_lines``.

    One aggregate counts the lines of each file and keeps its first line, combined
    map-side, so the lines are scanned once and none is grouped whole.
    """
    header = F.get(F.collect_list(F.when(F.col("line_no") == 1, F.col("line"))), 0)
    return (
        lines.groupBy("file_name")
        .agg(header.alias("header"), F.count(F.lit(1)).alias("n_lines"))
        .filter(F.col("header").isNull() | (F.col("header") != F.lit(specs.CHECKIN_HEADER)))
    )


def accepted_files(lines: DataFrame) -> DataFrame:
    """Names of the files whose first line is exactly the expected header."""
    return lines.filter(
        (F.col("line_no") == 1) & (F.col("line") == F.lit(specs.CHECKIN_HEADER))
    ).select("file_name")


def scan_accepted_lines(lines: DataFrame) -> DataFrame:
    """Scan rows from the lines of files whose header was checked before; other columns stay."""
    return _fields(lines)


def _fields(lines: DataFrame) -> DataFrame:
    # A generator splits the line: filters on its columns are not pushed below it, where they would split every line again.
    others = [c for c in lines.columns if c not in ("file_name", "line_no", "line")]
    return lines.filter((F.col("line_no") > 1) & ~is_blank("line")).select(
        "file_name", "line_no", F.inline(F.array(split_csv_line("line", specs.CHECKIN_FIELDS))), *others
    )


def scan_checkin_lines(
    lines: DataFrame,
    refused: DataFrame | None = None,
    max_broadcast_files: int = MAX_BROADCAST_FILES,
) -> DataFrame:
    """Scan rows of every accepted file from a DataFrame of lines.

    Without ``refused``, the accepted files are found from the first lines and
    semi-joined to the scan.  With ``refused`` (a stored header report, usually a
    handful of files), the scan anti-joins that list instead and needs no extra pass
    over the lines.  Either file list is broadcast when its size is under
    ``max_broadcast_files`` and shuffle-joined otherwise; lines are never grouped
    per file.
    """
    if refused is None:
        good = broadcast_if_bounded(accepted_files(lines), max_broadcast_files)
        return _fields(lines.join(good, "file_name", "left_semi"))
    bad = broadcast_if_bounded(refused.select("file_name"), max_broadcast_files, stored=True)
    return _fields(lines.join(bad, "file_name", "left_anti"))


def recoverable_files(report: DataFrame) -> DataFrame:
    """Refused files whose header names the expected columns, each once, in another order:
    ``file_name`` and the ``names`` in the file's order."""
    names = F.split("header", ",", -1)
    expected = F.array_sort(F.array(*map(F.lit, specs.CHECKIN_FIELDS)))
    return report.filter(F.array_sort(names) == expected).select("file_name", names.alias("names"))


def scan_reordered_lines(lines: DataFrame, files: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Scan rows of the ``recoverable_files``, each value under the column its own header names."""
    rows = _fields(lines.join(broadcast_if_bounded(files, max_broadcast_files), "file_name"))
    values = F.array(*specs.CHECKIN_FIELDS)
    named = {c: F.element_at(values, F.array_position("names", F.lit(c)).cast("int")) for c in specs.CHECKIN_FIELDS}
    return rows.select("file_name", "line_no", *[v.alias(c) for c, v in named.items()])


def split_file_text(files: DataFrame, text_col: str = "value") -> DataFrame:
    """Turn whole-file rows ``(file_name, <text>, ...)`` into numbered lines of the
    accepted files, keeping any other columns.  The header check needs no join here:
    a file's first line travels with it."""
    others = [c for c in files.columns if c not in ("file_name", text_col)]
    arr = F.split(F.col(text_col), "\n")
    with_lines = files.select(
        "file_name",
        *others,
        arr.getItem(0).alias("_header"),
        F.posexplode(arr).alias("_pos", "_line"),
    )
    return with_lines.filter(F.col("_header") == F.lit(specs.CHECKIN_HEADER)).select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_line").alias("line"),
        *others,
    )


def scan_checkin_texts(files: DataFrame, text_col: str = "value") -> DataFrame:
    """Scan rows of every accepted file from whole-file rows."""
    return _fields(split_file_text(files, text_col))


def read_checkin_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a landing folder as ``(file_name, value, arrived_at)``, where
    ``arrived_at`` is the file's modification time (when it landed)."""
    raw = spark.read.format("text").option("wholetext", "true").load(folder)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        "value",
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def read_checkin_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in a landing folder as ``(file_name, line_no, line)``,
    the shape the incremental load and the header check take.  A trailing newline
    does not make an extra line."""
    files = read_checkin_folder(spark, folder).select("file_name", "value")
    arr = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return files.select("file_name", F.posexplode(arr).alias("pos", "raw")).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("raw").alias("line"),
    )


def read_checkin_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Scan rows of every accepted CSV file in a landing folder."""
    return scan_checkin_texts(read_checkin_folder(spark, folder).drop("arrived_at"))


def folder_header_report(files: DataFrame, text_col: str = "value") -> DataFrame:
    """``header_report`` for whole-file rows."""
    arr = F.split(F.col(text_col), "\n")
    n = F.size(arr) - F.when(F.col(text_col).endswith("\n"), 1).otherwise(0)
    return files.select(
        "file_name",
        arr.getItem(0).alias("header"),
        n.cast("long").alias("n_lines"),
    ).filter(F.col("header") != F.lit(specs.CHECKIN_HEADER))
