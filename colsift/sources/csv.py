"""Read CSV files with a header row, treating every column as a string."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from colsift.frames import SPLIT_BYTES, aggregate, select_columns
from colsift.functions.sqltext import literal

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MULTILINE = {"multiLine": True, "unescapedQuoteHandling": "RAISE_ERROR"}
_FILE = "_metadata.file_path"
# With escaped quotes removed, a quote at a field boundary opens or closes the field.
# Mid-field quotes, as in 5" disk, do not match.
_EDGE_QUOTE = r'(?<![^,])"|"(?![^,])'


class CsvInput:
    """A CSV file, or a directory of CSV files with the same header whose paths sort in row order.

    Each line is one record, terminated by LF, CRLF or CR, and blank lines are skipped. This keeps
    files splittable and confines malformed data to its line: an unclosed quote consumes the rest
    of the line, short rows are padded with nulls and extra fields are ignored. A header mismatch
    between files fails the read.

    With ``multiline``, quoted fields may contain line breaks. Each file is then read by one task
    and must use consistent line endings. An unbalanced quote is an error, as it would merge rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Iterable[str] | None = None,
        multiline: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = None if columns is None else list(columns)
        self.multiline = multiline
        if multiline:
            self._require_paired_quotes()

    def rows(self) -> DataFrame:
        """Return all rows, reading empty fields as null."""
        return select_columns(self._scan(self.spark), self.columns)

    def head(self, n_rows: int) -> DataFrame:
        """Return the first ``n_rows`` of :meth:`rows` without scanning the entire input."""
        df = self._scan(self._unsplitting)
        n_remaining = n_rows
        for file, row_count in self._leading_row_counts(df, n_rows):
            if row_count >= n_remaining:
                last_file_df = df.filter(f"{_FILE} = {literal(file)}").limit(
                    n_remaining
                )
                df = df.filter(f"{_FILE} < {literal(file)}").union(last_file_df)
                break
            n_remaining -= row_count
        return select_columns(df, self.columns)

    @cached_property
    def _unsplitting(self) -> SparkSession:
        """A cloned session with file splitting disabled, so a limit returns a file's first rows."""
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        max_file_bytes = max([1, *(size for _, size in self._file_sizes)])
        session.conf.set("spark.sql.files.maxPartitionBytes", max_file_bytes)
        session.conf.set("spark.sql.files.openCostInBytes", max_file_bytes)
        return session

    @cached_property
    def _header(self) -> tuple[StructType, bool]:
        """The schema, and whether Spark generated names for blank or duplicate header fields."""
        names = self._reader(self._unsplitting).csv(
            self.path, header=False
        ).first() or [None]
        if all(names) and len({name.lower() for name in names}) == len(names):
            return (
                StructType([StructField(name, StringType()) for name in names]),
                False,
            )
        if len(self._file_sizes) > 1:
            self._require_equal_first_lines()
        return self._reader(self._unsplitting).csv(self.path).schema, True

    @cached_property
    def _file_sizes(self) -> list[tuple[str, int]]:
        files_df = self.spark.read.format("binaryFile").load(self.path)
        return sorted(files_df.selectExpr(_FILE, "length").collect())

    def _reader(self, session: SparkSession) -> DataFrameReader:
        return session.read.options(**DIALECT, **(_MULTILINE if self.multiline else {}))

    def _scan(self, session: SparkSession) -> DataFrame:
        schema, has_generated_names = self._header
        return self._reader(session).csv(
            self.path, schema, enforceSchema=has_generated_names
        )

    def _require_equal_first_lines(self) -> None:
        """Scan for header mismatches, which Spark cannot check against generated column names."""
        lines = self.spark.read.text(self.path).filter("_metadata.file_block_start = 0")
        numbered_lines = lines.filter("trim(value) != ''").selectExpr(
            f"{_FILE} AS file", "value", "monotonically_increasing_id() AS read_order"
        )
        headers = aggregate(
            numbered_lines, ["file"], header="min_by(value, read_order)"
        )
        if headers.select("header").distinct().count() > 1:
            raise ValueError(f"the files at {self.path} have different headers")

    def _require_paired_quotes(self) -> None:
        lines = self.spark.read.text(self.path).filter("""contains(value, '"')""")
        quote_count_expr = (
            f"""regexp_count(replace(value, '""'), {literal(_EDGE_QUOTE)})"""
        )
        quote_counts = lines.selectExpr(f"{_FILE} AS file", f"{quote_count_expr} AS n")
        if (
            unbalanced := aggregate(quote_counts, ["file"], n="sum(n)")
            .filter("n % 2 = 1")
            .first()
        ):
            raise ValueError(
                f"a quote in {unbalanced.file} is never closed; read it line by line"
            )

    def _leading_row_counts(
        self, df: DataFrame, max_rows: int
    ) -> Iterator[tuple[str, int]]:
        """Lazily yield row counts per file in path order, counting small files in batches."""
        for files in self._file_runs():
            path_filter = (
                f"{_FILE} >= {literal(files[0])} AND {_FILE} <= {literal(files[-1])}"
            )
            batch_df = df.filter(path_filter).selectExpr(f"{_FILE} AS file")
            if len(files) == 1:
                batch_df = batch_df.limit(max_rows)
            yield from sorted(batch_df.groupBy("file").count().collect())

    def _file_runs(self) -> Iterator[list[str]]:
        """Batch consecutive files up to ``SPLIT_BYTES``. A larger file gets its own batch."""
        batch, batch_bytes = [], 0
        for file, size in self._file_sizes:
            if batch and batch_bytes + size > SPLIT_BYTES:
                yield batch
                batch, batch_bytes = [], 0
            batch.append(file)
            batch_bytes += size
        if batch:
            yield batch
