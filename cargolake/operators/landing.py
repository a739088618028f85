"""Reports over landed CSV files given as a table of (path, source, modified, content).

Header work reads only each file's first line (``substring_index``), so it
costs one short string per file however large the file is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolake.functions.amounts import DECIMAL_TEXT
from cargolake.sources.csvtext import RESCUED, bind_records, content_lines, header_names, split_fields


def file_headers(landing: DataFrame) -> DataFrame:
    """(source, path, modified, header) with the header's field names."""
    first_line = F.regexp_replace(F.substring_index("content", "\n", 1), r"\r\z", "")
    return landing.select("source", "path", "modified", split_fields(first_line).alias("header"))


def infer_source_schema(landing: DataFrame) -> DataFrame:
    """Per source, every column name found in its headers, in order of first appearance.

    Files are scanned by modified time, then path, each header left to right.
    Raw values are kept as text, so every column's type is ``string``.
    """
    names = file_headers(landing).select(
        "source", "path", "modified", F.posexplode("header").alias("_idx", "column_name")
    ).filter(F.col("column_name").isNotNull())
    firsts = names.groupBy("source", "column_name").agg(
        F.min(F.struct("modified", "path", "_idx")).alias("_first"),
        F.count_distinct("path").alias("files_with_column"),
    )
    # One row per (source, column): a source's window holds its column names only.
    order = Window.partitionBy("source").orderBy("_first")
    return firsts.select(
        "source",
        "column_name",
        F.row_number().over(order).cast("int").alias("position"),
        F.lit("string").alias("data_type"),
        "files_with_column",
    )


def infer_column_types(landing: DataFrame) -> DataFrame:
    """Per source and column name, the narrowest type that all values have, with the counts it rests on.

    ``bigint``, ``double`` and ``date`` need every value to fit; one misfit, or no
    value at all, makes the column a ``string``. Values are taken as written, and
    lines with more or fewer fields than their header are left out.
    """
    lines = content_lines(landing.select("path", "source", "content"))
    headers = header_names(lines, "path")
    fields = split_fields("line")
    cells = (
        lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
        .join(headers, "path")
        .filter(F.size(fields) == F.size("header"))
        .select("source", F.explode(F.arrays_zip(F.col("header").alias("name"), fields.alias("value"))).alias("cell"))
    )
    value = F.col("cell.value")
    is_integer = value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    is_date = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
    counts = cells.groupBy("source", F.col("cell.name").alias("column_name")).agg(
        F.count(value).alias("filled"),
        F.count_if(is_integer).alias("integers"),
        F.count_if(value.rlike(DECIMAL_TEXT)).alias("numbers"),
        F.count_if(is_date).alias("dates"),
    )
    # A file may have a header only.
    names = file_headers(landing).select("source", F.explode("header").alias("column_name")).distinct()

    def count(c: str) -> Column:
        return F.coalesce(c, F.lit(0))

    filled = count("filled")
    data_type = (
        F.when(filled == 0, "string")
        .when(filled == F.col("integers"), "bigint")
        .when(filled == F.col("numbers"), "double")
        .when(filled == F.col("dates"), "date")
        .otherwise("string")
    )
    return (
        names.filter(F.col("column_name").isNotNull())
        .join(counts, ["source", "column_name"], "left")
        .select(
            "source",
            "column_name",
            data_type.alias("data_type"),
            *[count(c).alias(c) for c in ("filled", "integers", "numbers", "dates")],
        )
    )


def typed_records(landing: DataFrame, source: str, types: dict[str, str]) -> DataFrame:
    """The records of one source with the given column types; what doesn't fit its type is NULL."""
    files = landing.filter(F.col("source") == source).select("path", "modified", "content")
    lines = content_lines(files)
    records = bind_records(lines, header_names(lines, "path"), "path", list(types))
    values = [F.col(f"`{name}`").try_cast(data_type).alias(name) for name, data_type in types.items()]
    return records.select(*values, RESCUED, "path", "modified", "line_no")


def widen_schema(stored: DataFrame | None, found: DataFrame) -> DataFrame:
    """The stored schema with newly found columns appended after the known ones, per source."""
    if stored is None:
        return found
    known = stored.select("source", "column_name", "position", "data_type")
    new = found.join(known.select("source", "column_name"), ["source", "column_name"], "left_anti")
    offset = known.groupBy("source").agg(F.max("position").alias("_known"))
    order = Window.partitionBy("source").orderBy("position")
    appended = (
        new.join(offset, "source", "left")
        .withColumn(
            "position",
            (F.coalesce(F.col("_known"), F.lit(0)) + F.row_number().over(order)).cast("int"),
        )
        .drop("_known")
    )
    counts = found.select("source", "column_name", "files_with_column")
    kept = known.join(counts, ["source", "column_name"], "left").withColumn(
        "files_with_column", F.coalesce(F.col("files_with_column"), F.lit(0)).cast("long")
    )
    return kept.unionByName(appended.select(*kept.columns))


def schema_change_log(landing: DataFrame) -> DataFrame:
    """Per file, the columns its header adds to or omits from the schema known from earlier files.

    A name's first file is found by aggregation; a file's known names are those
    whose first file came before it. ``reordered`` compares the order of the
    names this header shares with the previous file of the source.
    """
    headers = file_headers(landing)
    # Files of a source in arrival order; one row per file, ordered within its source.
    order = Window.partitionBy("source").orderBy("modified", "path")
    files = headers.withColumn("_file_no", F.row_number().over(order)).withColumn(
        "_prev", F.lag("header").over(order)
    )
    names = files.select(
        "source", "_file_no", F.posexplode("header").alias("_idx", "column_name")
    ).filter(F.col("column_name").isNotNull())
    first_file = names.groupBy("source", "column_name").agg(F.min("_file_no").alias("_first_no"))
    known_before = files.select("source", "path", "_file_no", "header").join(
        first_file, "source"
    ).filter(F.col("_first_no") < F.col("_file_no"))
    missing = (
        known_before.filter(~F.array_contains("header", F.col("column_name")))
        .groupBy("path")
        .agg(F.array_sort(F.collect_set("column_name")).alias("missing_columns"))
    )
    first_here = first_file.withColumnRenamed("_first_no", "_file_no")
    added = (
        names.join(first_here, ["source", "_file_no", "column_name"])
        .groupBy("source", "_file_no")
        .agg(F.array_sort(F.collect_list(F.struct("_idx", "column_name"))).alias("_added"))
        .select("source", "_file_no", F.col("_added.column_name").alias("added_columns"))
    )
    shared_now = F.filter("header", lambda x: F.array_contains(F.col("_prev"), x))
    shared_before = F.filter("_prev", lambda x: F.array_contains(F.col("header"), x))
    out = (
        files.join(added, ["source", "_file_no"], "left")
        .join(missing, "path", "left")
        .select(
            "source",
            "path",
            F.coalesce("added_columns", F.array().cast("array<string>")).alias("added_columns"),
            F.coalesce("missing_columns", F.array().cast("array<string>")).alias("missing_columns"),
            F.coalesce(shared_now != shared_before, F.lit(False)).alias("reordered"),
        )
    )
    return out.filter(
        (F.size("added_columns") > 0) | (F.size("missing_columns") > 0) | F.col("reordered")
    )


def malformed_lines(landing: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header, with the raw line."""
    lines = content_lines(landing.select("path", "source", "content"))
    counted = lines.withColumn("_fields", F.size(split_fields("line")))
    expected = counted.filter(F.col("line_no") == 1).select(
        "path", F.col("_fields").alias("expected_fields")
    )
    return (
        counted.filter((F.col("line_no") > 1) & (F.col("line") != ""))
        .join(expected, "path")
        .filter(F.col("_fields") != F.col("expected_fields"))
        .select(
            "path",
            "source",
            "line_no",
            F.col("expected_fields").cast("int"),
            F.col("_fields").cast("int").alias("found_fields"),
            F.col("line").alias("raw_line"),
        )
    )
