"""Read and write RFC 4180 CSV files.

Spark's default dialect escapes quotes with a backslash and trims cells on write. This module doubles
quotes, treats backslashes as literal characters and preserves whitespace, as other CSV tools expect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sluiceway.functions.csv_cells import has_open_quote, is_blank
from sluiceway.functions.numbers import floor_div
from sluiceway.functions.text import quoted_col
from sluiceway.session import shuffle_partitions
from sluiceway.sources import storage

BYTE_ORDER_MARK = "\ufeff"
MAX_COLUMNS = 250_000
_MIN_PART_LINES = 5_000
_MAX_PART_LINES = 1_000_000

# Unless charToEscapeQuoteEscaping is set, the parser uses NUL for it and drops NUL characters.
DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
READ_OPTIONS = {
    **DIALECT,
    # Use a custom name so Spark does not treat a data column called _corrupt_record as the corrupt record column.
    "columnNameOfCorruptRecord": "_sluiceway_damaged_line",
    "maxColumns": str(MAX_COLUMNS),
}
_WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "lineSep": "\n",
    # Limit file size: multiline CSV is not splittable, so each file is read by a single task.
    "maxRecordsPerFile": "250000",
}

# Source position columns. An input split is a contiguous range of a file that one task reads
# sequentially, so sorting by the split columns and then by `ROW` restores file order.
FILE, ROW = "_file", "_row"
SPLIT_COLUMNS = (FILE, "_part", "_block")

# Suffix for part-file folders, so that a file name is never read back as null or taken for an in-progress copy.
_PARTS_SUFFIX = ".parts"
# Escaping can triple a name's length, so longer names could exceed path limits. Their folders use the name's
# hash, which is over this limit too and so cannot collide. The table in `_LONG_NAMES_FOLDER` maps it to the name.
_MAX_NAME_BYTES = 63
_LONG_NAMES_FOLDER = "_long_names"


@dataclass(frozen=True)
class CsvFiles:
    """Reader for CSV files with headers at `path`, which can be a file, a folder or a glob.

    `multiline` allows line breaks inside quoted cells. Files are then not splittable, so use it for
    folders of moderately sized files and not for single large ones. `in_parts` selects the layout of
    `restore_csv_files`, where each file is a folder of part files that each have a header. `types`
    maps non-string columns to their SQL types; values that fail the cast become null. A line with
    more than `max_cells` cells fails the job, even if the extra cells would be ignored.
    """

    path: str
    multiline: bool = False
    in_parts: bool = False
    types: Mapping[str, str] = field(default_factory=dict)
    max_cells: int = MAX_COLUMNS

    def by_name(self, spark: SparkSession, origin: bool = False) -> DataFrame:
        """Read all columns using the names in the header. Empty cells become null.

        Fails if the input is missing or headers differ between files. `origin` adds the source
        position columns `SPLIT_COLUMNS` and `ROW`.
        """
        reader = spark.read.options(**self._options(), enforceSchema=False)
        columns = reader.csv(self.path, recursiveFileLookup=self.in_parts).columns
        raw_df = reader.csv(self.path, self._schema(columns), recursiveFileLookup=False)
        return self._typed(self._select(raw_df, columns, origin))

    def by_position(
        self, spark: SparkSession, columns: Sequence[str], origin: bool = False
    ) -> DataFrame:
        """Read the leading cells into `columns` by position, ignoring the header names.

        Blank lines are skipped, empty and missing cells become null, and extra cells are ignored.
        """
        raw_df = spark.read.options(**self._options()).csv(
            self.path, self._schema(columns)
        )
        return self._typed(self._select(raw_df, columns, origin))

    def watch(
        self, spark: SparkSession, columns: Sequence[str], **options: str
    ) -> DataFrame:
        """Stream incoming files of any age, parsed as in `by_position`, with `FILE` as the first column."""
        reader = spark.readStream.options(
            **{**self._options(), **storage.NO_FILE_AGE_LIMIT_OPTIONS, **options}
        )
        raw_df = reader.csv(self.path, self._schema(columns))
        return self._typed(
            self._with_long_names(
                raw_df.select(self._split()[0], *map(quoted_col, columns))
            )
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read every line as `line_text`, including headers and blank lines, with `SPLIT_COLUMNS` and `ROW`."""
        if self.in_parts and not storage.has_glob_match(
            spark, f"{self.path}/file_name=*"
        ):
            return CsvFiles(self.path).lines(spark)
        return self._select(
            spark.read.schema(self._schema(["line_text"])).text(self.path),
            ["line_text"],
            True,
        )

    def headers(self, spark: SparkSession) -> DataFrame:
        """Return the first line of each non-empty file as `file_name` and `line_text`."""
        first_splits_df = self.lines(spark).filter(
            (F.col("_part") == 0) & (F.col("_block") == 0)
        )
        return first_splits_df.groupBy(F.col(FILE).alias("file_name")).agg(
            F.min_by("line_text", ROW).alias("line_text")
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: quoted_col(name).try_cast(data_type)
                for name, data_type in self.types.items()
            }
        )

    def _options(self) -> dict[str, str | bool]:
        return {
            **READ_OPTIONS,
            "header": True,
            "multiLine": self.multiline,
            "maxColumns": str(self.max_cells),
        }

    def _schema(self, columns: Sequence[str]) -> StructType:
        partition_fields = (
            [StructField("file_name", StringType()), StructField("part_no", LongType())]
            if self.in_parts
            else []
        )
        return StructType(
            [StructField(name, StringType()) for name in columns] + partition_fields
        )

    def _split(self) -> list[Column]:
        block_start = F.col("_metadata.file_block_start").alias("_block")
        if self.in_parts:
            file_name = F.left("file_name", F.length("file_name") - len(_PARTS_SUFFIX))
            return [file_name.alias(FILE), F.col("part_no").alias("_part"), block_start]
        # The path is a URI, where "+" is literal. Escape it so that url_decode does not turn it into a space.
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        return [path.alias(FILE), F.lit(0).cast("bigint").alias("_part"), block_start]

    def _select(self, df: DataFrame, columns: Sequence[str], origin: bool) -> DataFrame:
        if not origin:
            return df.select(*map(quoted_col, columns))
        position_columns = [*self._split(), F.monotonically_increasing_id().alias(ROW)]
        return self._with_long_names(
            df.select(*map(quoted_col, columns), *position_columns)
        )

    def _with_long_names(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        lookup_glob = f"{self.path}/{_LONG_NAMES_FOLDER}/part-*"
        if not (self.in_parts and storage.has_glob_match(spark, lookup_glob)):
            return df
        joined_df = df.join(spark.read.parquet(lookup_glob).distinct(), FILE, "left")
        return joined_df.withColumn(FILE, F.coalesce("_long_name", FILE)).select(
            *map(quoted_col, df.columns)
        )


def get_write_options(df: DataFrame) -> dict[str, str]:
    """Return CSV write options for `df`. Single-column output is quoted so empty cells do not become blank lines."""
    return {**_WRITE_OPTIONS, "quoteAll": str(len(df.columns) == 1)}


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", header: bool = True
) -> int:
    """Write a folder of CSV part files and return the row count. Nulls are written as empty cells."""
    options = get_write_options(df)
    return storage.write_and_count(
        df, lambda writer: writer.options(**options).csv(path, mode, header=header)
    )


def write_csv_if_not_empty(df: DataFrame, path: str) -> int:
    """Like `write_csv`, but if `df` is empty, return 0 and leave any existing export untouched."""
    return 0 if df.isEmpty() else write_csv(df, path)


def read_export(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read the output of `write_csv` or a streaming CSV sink, failing on any value that does not match `schema`."""
    reader = spark.read.options(
        **READ_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.csv(path, schema, header=header)


def restore_csv_files(
    lines_df: DataFrame, path: str, part_lines: int | None = None
) -> CsvFiles:
    """Restore CSV files from a table of `file_name`, `line_no` and `line_text`, appending them to `path`.

    Each file becomes a folder of part files that all start with its header, so that large files are
    written and read in parallel. `part_lines` sets the number of lines per part. By default, parts
    are sized so that each task handles a few.
    """
    file_name = F.col("file_name")
    is_long_name = F.octet_length(file_name) > _MAX_NAME_BYTES
    name_hash = F.sha2(file_name, 256)
    line_count, has_long_names = lines_df.agg(
        F.count("*"), F.bool_or(is_long_name)
    ).first()
    if has_long_names:
        long_names_df = (
            lines_df.filter(is_long_name)
            .select(name_hash.alias(FILE), file_name.alias("_long_name"))
            .distinct()
        )
        long_names_df.write.parquet(f"{path}/{_LONG_NAMES_FOLDER}", "append")
    if part_lines is None:
        target_part_lines = line_count // (
            4 * shuffle_partitions(lines_df.sparkSession)
        )
        part_lines = min(max(target_part_lines, _MIN_PART_LINES), _MAX_PART_LINES)
    partition_columns = ("file_name", "part_no")
    is_header = F.col("line_no") == 1
    part_no = floor_div(F.greatest("line_no", F.lit(0)), part_lines)
    folder_name = F.concat(
        F.when(is_long_name, name_hash).otherwise(file_name), F.lit(_PARTS_SUFFIX)
    )
    lines_df = lines_df.withColumns({"file_name": folder_name, "part_no": part_no})
    # Readers strip a leading byte order mark, so double it when it is part of the header text.
    header = F.regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", "$0$0")
    headers_df = (
        lines_df.withColumn("part_no", F.explode(F.array("part_no", F.lit(0))))
        .groupBy(*partition_columns)
        .agg(F.max(F.when(is_header, header)).alias("header"))
        .select(
            *partition_columns,
            F.max("header").over(Window.partitionBy("file_name")).alias("line_text"),
        )
        .fillna({"line_text": ""})
    )
    (
        lines_df.filter(~is_header & ~is_blank(F.col("line_text")))
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, F.asc_nulls_first("line_no"))
        .select(
            *partition_columns,
            _normalize_quoting(F.col("line_text")).alias("line_text"),
        )
        .write.mode("append")
        .partitionBy(*partition_columns)
        .text(path)
    )
    return CsvFiles(path, in_parts=True)


def _normalize_quoting(line: Column) -> Column:
    """Add quotes where Spark's parser would otherwise deviate from RFC 4180, preserving cell values.

    Spark skips lines containing only whitespace or control characters, even a header, and treats an
    opening quote at the very end of a line as a literal character.
    """
    return (
        F.when(line.rlike(r"\A[\x00-\x20]*+\z"), F.concat(F.lit('"'), line, F.lit('"')))
        .when(
            (line.endswith(',"') | (line == '"')) & has_open_quote(line),
            F.concat(line, F.lit('"')),
        )
        .otherwise(line)
    )
