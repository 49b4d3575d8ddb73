"""Read and write the six sources as CSV files with headers.

Quoted values may contain line breaks, so the files are not splittable. Deliver a large source as a
directory of many files.
"""

from pyspark.sql import DataFrame

from watchmill.sources.landing import Landing
from watchmill.sources.schemas import Source
from watchmill.toolkit.frames import create_small_df

# RFC 4180 quoting, with no whitespace trimming on read or write.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fail on mismatched headers between files instead of silently misaligning columns.
READ_OPTIONS = CSV_DIALECT | {"multiLine": True, "enforceSchema": False}
# Auto-detecting the line separator would rewrite carriage returns inside values.
EXPORT_LINE_END = "\n"
# Cap the file size: each file is read by one task, and a Parquet partition is far larger as CSV.
EXPORT_FILE_LINES = 200_000
HEADER_ALIASES = {"timestamp": "event_timestamp"}

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
LINES_PER_FILE = 2**33


def export_csv(landing: Landing, source: Source, output_dir: str) -> None:
    """Export a source with its line numbers and landing dates for ``ExportedCsvLanding``."""
    path = f"{output_dir}/{source.file_name}"
    writer = landing.raw(source).write.option("maxRecordsPerFile", EXPORT_FILE_LINES)
    writer.csv(path, quoteAll=True, lineSep=EXPORT_LINE_END, **CSV_DIALECT)


class ExportedCsvLanding(Landing):
    """Landing zone for CSV files whose first columns are ``line_no`` and ``landed_on``."""

    def raw(self, source: Source) -> DataFrame:
        path = f"{self.folder}/{source.file_name}"
        reader = self.spark.read.schema(source.landed_schema)
        return reader.csv(path, lineSep=EXPORT_LINE_END, **READ_OPTIONS)


class DeliveredCsvLanding(Landing):
    """CSV files as producers deliver them: ``views_raw.csv`` is one file or a folder of files.

    Columns are found by their header. Lines are ordered by file path, then by their place in the
    file, and count as landed on the UTC day when their file was last modified.
    """

    def raw(self, source: Source) -> DataFrame:
        raw_df = self.spark.read.csv(
            f"{self.folder}/{source.file_name}", **READ_OPTIONS
        )
        paths = sorted(raw_df.inputFiles())
        file_numbers = (
            {"file": path, "file_no": index} for index, path in enumerate(paths)
        )
        mtime_seconds = "unix_seconds(_metadata.file_modification_time)"
        df = raw_df.withColumnsRenamed(HEADER_ALIASES).selectExpr(
            "input_file_name() AS file",
            f"monotonically_increasing_id() % {LINES_PER_FILE} AS place",
            f"date_from_unix_date(int({mtime_seconds} DIV 86400)) AS landed_on",
            *source.columns,
        )
        return df.join(create_small_df(self.spark, file_numbers), "file").selectExpr(
            f"file_no * {LINES_PER_FILE} + place AS line_no",
            "landed_on",
            *source.columns,
        )
