"""Load sensor exports: CSV files that each have their own header and encoding.

A file is *excluded* if the filter rejects its name. Otherwise it is *failed* if it is unreadable, has no header or has
a record with more fields than the header; *empty* if it has only a header; and *loaded* in all other cases. A file is
decoded as UTF-8 if it is entirely valid UTF-8, and as Latin-1 otherwise. Empty lines are ignored and multiline fields
are not supported. Only loaded files produce records, and a bad file never prevents the others from loading.
"""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostweave.functions.csv_text import (
    NULL_TOKENS,
    parse_header_fields,
    suffix_duplicate_names,
    split_fields,
    standard_name,
    cast_field_sql,
)
from hostweave.functions.sql import with_expressions
from hostweave.operators.imputation import nullify_non_finite
from hostweave.operators.ranking import with_row_index, with_exclusive_prefix_sum
from hostweave.schema import FLOW_TYPES
from hostweave.scratch import (
    reliable_checkpoint,
    prepare_lookup_table,
    repartition_if_small,
)
from hostweave.sources.folders import (
    SPLIT_BYTES,
    plan_file_splits,
    list_folder_files,
    read_file_splits,
)
from hostweave.sources.tables import TABLE_SCHEMAS

log = logging.getLogger(__name__)

_MANIFEST_COLUMNS = (
    "file_name",
    "status",
    "size_bytes",
    "encoding",
    "header_fields",
    "records",
    "reason",
)
_LAYOUT_COLUMNS = ("is_utf8", "slots", "extra_slots")
_BYTE_ORDER_MARK = r"\A\xEF\xBB\xBF"
_LINES_PER_CHUNK = 1000


@dataclass(frozen=True)
class FileFilter:
    """Accepts file names that match ``pattern`` and contain none of the ``excluded_words`` (case-insensitive).

    The pattern is case-sensitive and supports the ``*`` and ``?`` wildcards.
    """

    pattern: str = "*.csv"
    excluded_words: tuple[str, ...] = ("html", "zip", "txt", "pcap")

    def admits(self, name_col: str) -> Column:
        regex = re.escape(self.pattern).replace(r"\*", ".*").replace(r"\?", ".")
        condition = F.col(name_col).rlike(rf"(?s)\A{regex}\z")
        for word in self.excluded_words:
            condition &= ~F.lower(name_col).contains(word.lower())
        return condition


@dataclass(frozen=True)
class FlowFiles:
    """A set of sensor exports: ``files`` has one row per file and ``lines`` has one row per loaded record."""

    files: DataFrame
    lines: DataFrame

    def manifest(self) -> DataFrame:
        """Return each file's status and size, plus its encoding and counts if loaded, or the reason if not."""
        return self.files.select(*_MANIFEST_COLUMNS)

    def records(self) -> DataFrame:
        """Return typed records with their ``file_name`` and per-file ``record_number``. Supports streaming input.

        Columns are matched by name. Non-standard columns are stored as strings in the ``extra_fields`` map.
        """
        return _parse_records(self.lines, "file_name", "record_number")

    def flows(self) -> DataFrame:
        """Return records with a zero-based ``row_id`` ordered by file name, then line. Raise if there are none."""
        counts = self.files.select("file_name", "status", "records")
        status_counts = dict(counts.groupBy("status").count().collect())
        log.info("Flow files by status: %s", status_counts)
        if status_counts.keys() <= {"excluded"}:
            raise FileNotFoundError("No file has the name of a flow export")
        if "loaded" not in status_counts:
            raise ValueError(f"None of the flow files could be loaded: {status_counts}")
        offsets = with_exclusive_prefix_sum(
            counts.filter("records > 0"), "first_row_id", "records", ["file_name"]
        )
        lines = self.lines.join(
            prepare_lookup_table(offsets.select("file_name", "first_row_id")),
            "file_name",
        )
        return _parse_records(
            lines, "first_row_id + record_number AS row_id", "file_name"
        )

    def merged_columns(self) -> DataFrame:
        """Return each column's position by first appearance and its file, record and distinct spelling counts."""
        aggs = (
            F.expr("min(file_name) AS file_name"),
            F.expr("count(*) AS files"),
            F.expr("sum(records) AS records"),
        )
        headers = (
            self.files.filter("status = 'loaded'").groupBy("names", "header").agg(*aggs)
        )
        # The aggregation is sort-based, so drop the header arrays to keep the rows narrow.
        occurrences = headers.selectExpr(
            "*", "posexplode(names) AS (place, column_name)"
        ).selectExpr(
            "* EXCEPT (names, header)",
            "header[place] AS spelling",
            "array_position(names, column_name) = place + 1 AS first_in_file",
        )
        column_stats = occurrences.groupBy("column_name").agg(
            F.min(F.struct("file_name", "place")).alias("first_use"),
            F.expr("sum(if(first_in_file, files, 0)) AS files"),
            F.expr("sum(if(first_in_file, records, 0)) AS records"),
            F.expr("count(DISTINCT spelling) AS spellings"),
        )
        return with_row_index(column_stats, "place", ["first_use"]).selectExpr(
            "column_name",
            "int(place) AS column_position",
            "files",
            "records",
            "spellings",
        )


def open_drop_folder(
    spark: SparkSession, path: str, file_filter: FileFilter = FileFilter()
) -> FlowFiles:
    """Load exports from a folder or, if ``path`` ends in ``.parquet``, from an archive with one row per file."""
    if path.rstrip("/").endswith(".parquet"):
        archive = from_file_rows(
            repartition_if_small(
                spark.read.schema(TABLE_SCHEMAS["flow_files"]).parquet(path)
            ),
            file_filter,
        )
        return FlowFiles(reliable_checkpoint(archive.files), archive.lines)
    return from_folder(spark, path, file_filter)


def from_file_rows(
    files_df: DataFrame, file_filter: FileFilter = FileFilter()
) -> FlowFiles:
    """Load exports from a batch or streaming DataFrame with ``file_name`` and ``file_bytes`` columns.

    Lines are repartitioned before the expensive parsing and casting to avoid skew from one very large file.
    """
    content = F.when(file_filter.admits("file_name"), F.col("file_bytes"))
    size_sql = (
        "size_bytes"
        if "size_bytes" in files_df.columns
        else "bigint(length(file_bytes)) AS size_bytes"
    )
    decoded_df = _with_columns_no_inline(
        files_df.selectExpr("file_name", size_sql, "file_bytes"),
        is_utf8=F.is_valid_utf8(content.cast("string")),
        text=F.decode(content, "ISO-8859-1"),
    )
    text = F.when(
        F.col("is_utf8"), F.regexp_replace("text", _BYTE_ORDER_MARK, "")
    ).otherwise(F.col("text"))
    file_lines = _with_columns_no_inline(decoded_df, lines=_split_lines(text))
    file_stats = _with_columns_no_inline(
        file_lines.drop("file_bytes", "text"),
        first_line=F.get("lines", 0),
        line_count=F.array_size("lines").cast("bigint"),
        most_fields=_max_field_count("lines"),
    )
    classified = _classify_files(file_stats, file_filter, F.lit(None).cast("string"))
    lines = classified.filter("status = 'loaded'").select(
        "file_name",
        *_LAYOUT_COLUMNS,
        F.expr("posexplode(slice(lines, 2, int(records))) AS (record_number, line)"),
    )
    lines = lines.repartition(
        "file_name", F.expr(f"record_number div {_LINES_PER_CHUNK}")
    )
    return FlowFiles(
        classified.drop("lines"),
        lines.withColumn("record_number", F.expr("bigint(record_number)")),
    )


def from_folder(
    spark: SparkSession, folder: str, file_filter: FileFilter = FileFilter()
) -> FlowFiles:
    """Load the exports directly inside a folder, including those with names that Spark's file sources skip."""
    return from_listing(list_folder_files(spark, folder), file_filter)


def from_listing(
    listing: DataFrame,
    file_filter: FileFilter = FileFilter(),
    piece_bytes: int = SPLIT_BYTES,
) -> FlowFiles:
    """Load the exports in a ``list_folder_files`` result, splitting large files across tasks.

    Excluded files are never opened. The others are read once for validation and again whenever their records are
    read, so they must not change in between.
    """
    splits, num_tasks = plan_file_splits(
        listing.filter(file_filter.admits("file_name")), piece_bytes
    )
    raw_df = _with_lines(read_file_splits(splits, num_tasks, tolerant=True))
    count_cols = F.coalesce(F.array_size("lines"), F.lit(0)).alias(
        "line_count"
    ), _max_field_count("lines").alias("most_fields")
    format_cols = F.get("lines", 0).alias("first_line"), F.is_valid_utf8(
        F.col("content").cast("string")
    ).alias("is_utf8")
    split_stats = reliable_checkpoint(
        raw_df.select(*splits.columns, "error", "mark", *count_cols, *format_cols)
    )
    # In a Latin-1 file a byte order mark (BOM) is text: it starts the header, or is the header if on its own line.
    bom_is_header = "length(kept_mark) > 3"
    file_stats = split_stats.groupBy("file_name").agg(
        F.expr("bool_and(is_utf8) AS is_utf8"),
        F.expr("if(bool_and(is_utf8), '', max(mark)) AS kept_mark"),
        F.expr("sum(line_count) AS line_count"),
        F.expr(
            "min_by(first_line, if(line_count > 0, piece_start, NULL)) AS first_line"
        ),
        F.expr("max(most_fields) AS most_fields"),
        F.expr("min(error) AS error"),
    )
    first_line = f"concat(left(kept_mark, 3), if({bom_is_header}, '', first_line))"
    file_stats = with_expressions(
        file_stats,
        {"line_count": f"line_count + int({bom_is_header})", "first_line": first_line},
    )
    classified = reliable_checkpoint(
        _classify_files(
            listing.join(file_stats, "file_name", "left"), file_filter, F.col("error")
        )
    )

    line_offset = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("piece_start")
    ) - F.col("line_count")
    layouts = classified.filter("status = 'loaded'").select(
        "file_name", "kept_mark", *_LAYOUT_COLUMNS
    )
    valid_splits = split_stats.select(
        *splits.columns, line_offset.alias("lines_before")
    ).join(layouts, "file_name")
    first_record = f"lines_before + int({bom_is_header}) - 1 AS first_record"
    lines = _with_lines(read_file_splits(valid_splits, num_tasks)).selectExpr(
        "file_name",
        *_LAYOUT_COLUMNS,
        first_record,
        "posexplode(lines) AS (place, line)",
    )
    numbered_lines = lines.withColumn("record_number", F.expr("first_record + place"))
    return FlowFiles(classified, numbered_lines.filter("record_number >= 0"))


def with_standard_names(df: DataFrame) -> DataFrame:
    """Normalize raw sensor column names using the same rules as for file headers."""
    headers = F.transform(
        F.lit([header.strip() for header in df.columns]), standard_name
    )
    return df.toDF(
        *df.sparkSession.range(1).select(suffix_duplicate_names(headers)).first()[0]
    )


def _split_lines(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\r?\n|\r\z"), "")


def _max_field_count(lines_col: str) -> Column:
    return F.array_max(F.transform(lines_col, lambda line: F.size(split_fields(line))))


def _with_lines(splits: DataFrame) -> DataFrame:
    """Add each split's non-empty ``lines``, moving any BOM and a line ending directly after it into ``mark``."""
    prefix = F.decode(F.substring("content", 1, 5), "ISO-8859-1")
    bom = F.when(
        F.col("piece_start") == 0,
        F.regexp_extract(prefix, rf"{_BYTE_ORDER_MARK}(\r?\n)?", 0),
    ).otherwise("")
    text = F.decode(F.substr("content", F.length(bom) + 1), "ISO-8859-1")
    return _with_columns_no_inline(splits, mark=bom, lines=_split_lines(text))


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that the optimizer cannot inline them into every downstream expression."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def _as_utf8(line_col: str) -> Column:
    """Reinterpret a line's bytes as UTF-8. Lines are first decoded as Latin-1, which is lossless."""
    return F.encode(line_col, "ISO-8859-1").cast("string")


def _decode_line(line_col: str) -> Column:
    return F.when(F.col("is_utf8"), _as_utf8(line_col)).otherwise(F.col(line_col))


def _classify_files(
    file_stats: DataFrame, file_filter: FileFilter, error: Column
) -> DataFrame:
    """Derive each file's status and the field index of each column from its first line and counts."""
    header_df = _with_columns_no_inline(
        file_stats, header=parse_header_fields(_decode_line("first_line"))
    )
    header_df = _with_columns_no_inline(
        header_df, bare_names=F.transform("header", standard_name)
    )
    field_count_error = F.format_string(
        "a record has %d fields but the header has %d", "most_fields", F.size("header")
    )
    status_and_reason = (
        F.when(
            ~file_filter.admits("file_name"),
            F.array(F.lit("excluded"), F.lit("the name is not that of a flow export")),
        )
        .when(
            error.isNotNull(),
            F.array(F.lit("failed"), F.concat(F.lit("it cannot be read: "), error)),
        )
        .when(
            F.col("first_line").isNull(),
            F.array(F.lit("failed"), F.lit("there is no header line")),
        )
        .when(
            F.col("most_fields") > F.size("header"),
            F.array(F.lit("failed"), field_count_error),
        )
        .when(
            F.col("line_count") == 1,
            F.array(F.lit("empty"), F.lit("there is only a header")),
        )
        .otherwise(F.array(F.lit("loaded"), F.lit(None)))
    )
    classified = _with_columns_no_inline(
        header_df,
        names=suffix_duplicate_names(F.col("bare_names")),
        verdict=status_and_reason,
    )
    standard_cols = f"array{tuple(FLOW_TYPES)}"
    index_sql = "int(array_position(names, name)) - 1"
    return classified.selectExpr(
        "*",
        "verdict[0] AS status",
        "verdict[1] AS reason",
        "if(status = 'loaded', if(is_utf8, 'utf-8', 'latin-1'), NULL) AS encoding",
        "if(status = 'loaded', size(header), NULL) AS header_fields",
        "if(status = 'loaded', line_count - 1, 0) AS records",
        f"transform({standard_cols}, name -> {index_sql}) AS slots",
        f"map_from_entries(transform(array_except(names, {standard_cols}), name -> (name, {index_sql}))) AS extra_slots",
    ).drop("first_line", "bare_names", "verdict")


def _parse_records(lines: DataFrame, *leading_exprs: str) -> DataFrame:
    def get_extra_value(_: Column, index: Column) -> Column:
        return F.when(
            ~F.get("fields", index).isin(*NULL_TOKENS), F.get("fields", index)
        )

    fields_df = _with_columns_no_inline(
        lines, fields=split_fields(_decode_line("line"))
    )
    cast_exprs = {
        name: cast_field_sql(f"get(fields, slots[{index}])", data_type)
        for index, (name, data_type) in enumerate(FLOW_TYPES.items())
    }
    records = with_expressions(fields_df, cast_exprs).withColumn(
        "extra_fields", F.transform_values("extra_slots", get_extra_value)
    )
    return nullify_non_finite(
        records.selectExpr(*leading_exprs, *cast_exprs, "extra_fields")
    )
