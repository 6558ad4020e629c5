"""Read a directory of CSV files whose headers differ from file to file.

Spark's CSV reader applies one header to all files and cannot distinguish records with too few
fields from those with too many. Files are therefore read as text lines, which lets Spark split a
large file across tasks, and each line is joined to its own file's header to map fields to columns.

Fields are comma-delimited and may be enclosed in double quotes. Embedded quotes are escaped by
doubling; backslashes are literal. Empty lines are skipped, and the first non-empty line of a file
is its header.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.errors import MissingColumnsError, UnreadFilesError
from tillhouse.operators.coercion import DEFAULT_RULES, TextRules, nullify_missing
from tillhouse.schemas import ORDER_COLUMNS
from tillhouse.scratch import materialize, materialize_with_metrics
from tillhouse.session import configured
from tillhouse.sources import files, listing

# Identifies an input split: the part of a file that a single task reads.
SPLIT_KEY = ("file_path", "file_uri", "split_start")

_CSV_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_BYTES_IN_MB = 1024 * 1024
_MAX_FILES_IN_ERROR = 20
# Hadoop's default local file system looks for a checksum file, and fails if the name has a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's relative ``file_path``, ``size_bytes`` and ``size_mb`` from metadata."""
    files.require_exists(spark, folder)
    files_df = listing.list_readable_parts(spark, folder).unionByName(
        listing.list_skipped_files(spark, folder), allowMissingColumns=True
    )
    sizes_df = files_df.groupBy("file_path").agg(
        F.sum("size_bytes").alias("size_bytes")
    )
    return sizes_df.withColumn(
        "size_mb", F.rint(F.col("size_bytes") * 100 / _BYTES_IN_MB) / 100
    )


def check_headers(
    spark: SparkSession, folder: str, multi_line: bool = False
) -> DataFrame:
    """Return the column count and the missing and extra columns of each readable file."""
    return CsvSource(spark, folder, multi_line).headers().drop("field_indexes")


def read_header_names(
    spark: SparkSession, folder: str, multi_line: bool = False
) -> DataFrame:
    """Return each header field's raw name (``delivered``) and normalized ``column_name``."""
    headers_df = CsvSource(spark, folder, multi_line).names()
    names_df = headers_df.select(
        "file_path", F.posexplode(F.arrays_zip("delivered", "names"))
    )
    return names_df.select("file_path", F.col("pos") + 1, "col.*").toDF(
        "file_path", "column_no", "delivered", "column_name"
    )


def find_missing_columns(
    spark: SparkSession, folder: str, multi_line: bool = False
) -> DataFrame:
    """Return one row for each order column missing from each file's header."""
    invalid_df = check_headers(spark, folder, multi_line).filter(~F.col("schema_ok"))
    missing_column = F.explode(F.split("missing_columns", ",")).alias("column_name")
    return invalid_df.select("file_path", missing_column)


def validate_headers(
    spark: SparkSession, folder: str, multi_line: bool = False
) -> None:
    """Raise ``MissingColumnsError`` for missing columns or ``UnreadFilesError`` for skipped files.

    The message gives the number of affected files, any missing columns and the first few files.
    """
    invalid_df = materialize(
        check_headers(spark, folder, multi_line).filter(~F.col("schema_ok"))
    )
    message = F.format_string("%s lacks %s", "file_path", "missing_columns")
    if errors := _format_file_errors(invalid_df, message):
        missing = (
            invalid_df.select(F.explode(F.split("missing_columns", ",")))
            .distinct()
            .collect()
        )
        columns = ", ".join(sorted(name for (name,) in missing))
        raise MissingColumnsError(f"The columns {columns} are missing from {errors}")
    skipped_df = listing.list_skipped_files(spark, folder)
    if errors := _format_file_errors(
        skipped_df, F.format_string("%s (%s)", "file_path", "reason")
    ):
        raise UnreadFilesError(f"No load would read {errors}")


def scan_csv(
    spark: SparkSession,
    folder: str,
    rules: TextRules = DEFAULT_RULES,
    multi_line: bool = False,
) -> DataFrame:
    """Read the order columns as strings, with ``file_path`` and ``record_no`` for lineage.

    A value is null if it is missing, the record is too short or the file lacks the column.
    ``over_long`` flags records with more fields than their header.
    """
    source = CsvSource(spark, folder, multi_line)
    lines_df = materialize(source.fields(materialize(source.headers())))
    records_df = number_records(
        lines_df.join(materialize(index_splits(lines_df)), list(SPLIT_KEY))
    )
    return nullify_missing(records_df, ORDER_COLUMNS, rules).select(
        "file_path", "record_no", *ORDER_COLUMNS, "over_long"
    )


def index_splits(lines_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per split of materialized ``CsvSource.fields`` output, with ``aggregates``.

    Adding ``record_shift`` to a line's ``position`` gives its record number within the file, where
    the header is 0. Only this small index is sorted, so records are numbered without a shuffle.
    """
    splits_df = lines_df.groupBy(*SPLIT_KEY).agg(
        F.count("*").alias("lines"),
        F.min("position").alias("first_position"),
        *aggregates,
    )
    cumsum = F.sum("lines").over(Window.partitionBy("file_path").orderBy(*SPLIT_KEY))
    return splits_df.withColumn(
        "record_shift", cumsum - F.col("lines") - F.col("first_position")
    )


def number_records(indexed_df: DataFrame) -> DataFrame:
    """Add ``record_no`` to lines joined with ``index_splits`` and drop the header rows."""
    record_no = F.col("position") + F.col("record_shift")
    return indexed_df.withColumn("record_no", record_no).filter("record_no > 0")


class CsvSource:
    """A CSV file or a directory read recursively. Raises ``FileNotFoundError`` if missing.

    With ``multi_line``, quoted fields may contain line breaks. Files are then not splittable, so
    each one is read by a single task.
    """

    def __init__(self, spark: SparkSession, folder: str, multi_line: bool = False):
        files.require_exists(spark, folder)
        parts_df = listing.list_readable_parts(spark, folder).drop("size_bytes")
        self._parts, metrics = materialize_with_metrics(
            parts_df, packed=F.count_if(listing.needs_hadoop_codec())
        )
        self._can_peek = (
            not multi_line
            and not metrics["packed"]
            and listing.can_read_first_lines(spark, folder)
        )
        self._lines = _read_lines(spark, str(folder), multi_line)

    def names(self) -> DataFrame:
        """Return each file's raw (``delivered``) and normalized (``names``) column names."""
        first_lines_df = self._parts.join(self._first_lines(), "file_uri", "left")
        header_line = F.min_by("text", F.when(F.col("text") != "", F.col("file_uri")))
        headers_df = first_lines_df.groupBy("file_path").agg(header_line.alias("text"))
        fields = _split_fields(F.regexp_replace("text", f"^{_BYTE_ORDER_MARK}", ""))
        raw = F.coalesce(F.transform(fields, _unquote), F.array())
        names = F.transform("delivered", _normalize_column_name)
        return headers_df.select("file_path", raw.alias("delivered")).withColumn(
            "names", names
        )

    def headers(self) -> DataFrame:
        """Return each file's header validation result and the field index of each order column."""
        names = F.col("names")
        required = F.lit(list(ORDER_COLUMNS))
        missing = F.array_sort(F.array_except(required, names))
        extra = F.filter(names, lambda col: ~F.array_contains(required, col))
        indexes = F.transform(
            required, lambda col: (F.array_position(names, col) - 1).cast("int")
        )
        return self.names().select(
            "file_path",
            F.size(names).alias("column_count"),
            F.array_join(missing, ",").alias("missing_columns"),
            F.array_join(extra, ",").alias("extra_columns"),
            (F.size(missing) == 0).alias("schema_ok"),
            indexes.alias("field_indexes"),
        )

    def fields(self, headers_df: DataFrame) -> DataFrame:
        """Parse the non-empty lines of the files in ``headers_df`` into the order columns.

        ``position`` is consecutive within each split. Split boundaries depend on the cluster size
        at execution time, so materialize the result before reusing it.
        """
        lines_df = self._lines.filter(F.col("text") != "").withColumns(
            {
                "position": F.monotonically_increasing_id(),
                "fields": _split_fields(F.col("text")),
            }
        )
        values = [
            _unquote(F.get("fields", F.get("field_indexes", index))).alias(column)
            for index, column in enumerate(ORDER_COLUMNS)
        ]
        has_extra_fields = F.size("fields") > F.col("column_count")
        return (
            lines_df.join(self._parts, "file_uri")
            .join(headers_df, "file_path")
            .select(
                *SPLIT_KEY,
                "position",
                "text",
                *values,
                has_extra_fields.alias("over_long"),
            )
        )

    def _first_lines(self) -> DataFrame:
        """Return the first non-empty line of each ``file_uri`` as ``text``.

        If only Spark can open or parse the files, fall back to a scan keeping one line per split.
        """
        if self._can_peek:
            return listing.first_lines(self._parts)
        lines_df = self._lines.filter(F.col("text") != "")
        is_first_row = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
        # A very high file open cost stops Spark from packing multiple splits into one partition.
        with configured(
            lines_df.sparkSession, {"spark.sql.files.openCostInBytes": "1t"}
        ):
            first_lines_df = materialize(
                lines_df.withColumn("opens", is_first_row).filter("opens")
            )
        return first_lines_df.groupBy("file_uri").agg(
            F.min_by("text", "split_start").alias("text")
        )


def _read_lines(spark: SparkSession, folder: str, multi_line: bool) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, **_RAW_LOCAL_FS_OPTIONS)
    if multi_line:
        # With a one-field schema, longer records go unparsed into the corrupt record column.
        raw_df = reader.schema("only string, unparsed string").csv(
            folder, multiLine=True, escape='"', columnNameOfCorruptRecord="unparsed"
        )
        quote = F.lit('"')
        requoted = F.concat(quote, F.replace("only", quote, F.lit('""')), quote)
        text = F.coalesce(F.btrim("unparsed", F.lit("\r\n")), requoted, F.lit('""'))
    else:
        raw_df = reader.text(folder, lineSep="\n")
        line = F.col("value")
        text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
            line
        )
    return raw_df.select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        text.alias("text"),
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Most lines have no quotes and skip the regex."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def _normalize_column_name(name: Column) -> Column:
    """Lowercase a column name and replace spaces with underscores.

    The first ``lower`` call in a JVM takes seconds to load Unicode tables, so ASCII names avoid it.
    """
    ascii_name = F.translate(name, ascii_uppercase + " ", ascii_lowercase + "_")
    unicode_name = F.translate(F.lower(name), " ", "_")
    return F.when(F.octet_length(name) == F.length(name), ascii_name).otherwise(
        unicode_name
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _format_file_errors(invalid_df: DataFrame, message: Column) -> str:
    """Format the file count and the first few messages, or return an empty string if no files."""
    count = invalid_df.count()
    examples = invalid_df.orderBy("file_path").select(message).take(_MAX_FILES_IN_ERROR)
    suffix = f"; and {count - len(examples)} more" if count > len(examples) else ""
    return (
        f"{count} file(s): {'; '.join(text for (text,) in examples)}{suffix}"
        if count
        else ""
    )
