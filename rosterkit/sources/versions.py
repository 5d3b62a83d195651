"""Raw files of any layout and delimiter, and what changes when a partner delivers a file again.

Partners write files with commas or pipes, and sometimes the header with one and the data with the other.
Here the header is split by whichever gives more names, and each data line by whichever gives a number of
fields nearer to the number of names.  So every delivered line becomes a row, whatever its file's layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions.text import snake_name, split_delimited, strip_bom, unique_names
from rosterkit.sources.ingest import FILE_KEY, UNKNOWN, classify, parse_with_headers, raw_header_fields


def header_fields(line: Column) -> Column:
    """Fields of a header line, split by ``,`` or ``|``, whichever gives more; ties go to the comma."""
    comma, pipe = (split_delimited(strip_bom(line), mark, empty_as_null=False) for mark in ",|")
    return F.when(F.size(pipe) > F.size(comma), pipe).otherwise(comma)


def data_fields(line: Column, names: Column) -> Column:
    """Fields of a data line, split by ``,`` or ``|``, whichever gives a number nearer to that of the names."""
    comma, pipe = (split_delimited(line, mark) for mark in ",|")
    off = [F.abs(F.size(fields) - F.size(names)) for fields in (comma, pipe)]
    return F.when(off[1] < off[0], pipe).otherwise(comma)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its unique header names, its layout by them, and ``usual_layout``, the one that reading
    only commas gives.  A file without line 1 counts as having an empty header."""
    first = F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line"))), F.lit(""))
    heads = lines.groupBy(*FILE_KEY).agg(first.alias("header"))
    plain = heads.select(*FILE_KEY, F.transform(header_fields(F.col("header")), snake_name).alias("plain"),
                         F.transform(raw_header_fields(F.col("header")), snake_name).alias("usual"))
    return plain.select(*FILE_KEY, unique_names(F.col("plain")).alias("names"), classify(F.col("plain")).alias("layout"),
                        classify(F.col("usual")).alias("usual_layout"), F.lit(False).alias("fused"))


def parse_any(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """The non-empty data lines of the files in ``heads``: file_path, modtime, row_in_file, layout, fields."""
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(*FILE_KEY, "line_no", "line")
    return parse_with_headers(data, heads, data_fields)


def unknown_rows(lines: DataFrame) -> DataFrame:
    """Rows of the files whose layout can't be told from a comma-delimited header; ``layout`` is what both delimiters tell."""
    return parse_any(lines, file_headers(lines).where(F.col("usual_layout") == UNKNOWN))


def file_versions(lines: DataFrame) -> DataFrame:
    """Each delivered version of each file, with the modification times of the versions before and after it."""
    order = Window.partitionBy("file_path").orderBy("modtime")
    return lines.select(*FILE_KEY).distinct().select(
        *FILE_KEY, F.lag("modtime").over(order).alias("previous_modtime"), F.lead("modtime").over(order).alias("next_modtime"))


def version_changes(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows that each version of a file has more or less often than the version before it.

    ``rows`` has file_path, modtime and fields (a map; NULL values don't count), ``versions`` is as
    :func:`file_versions` gives.  Each row counts for its own version and against the next one, so one
    aggregation compares all versions.  Returns file_path, previous_modtime, modtime, change (``added`` or
    ``removed``), fields and copies.
    """
    content = F.array_sort(F.map_entries(F.map_filter("fields", lambda _, value: value.isNotNull())))
    counts = rows.groupBy(*FILE_KEY, content.alias("content")).agg(F.count("*").alias("copies"))
    steps = F.array(F.struct("previous_modtime", "modtime", F.col("copies").alias("more")),
                    F.struct(F.col("modtime").alias("previous_modtime"), F.col("next_modtime").alias("modtime"), (-F.col("copies")).alias("more")))
    changes = (counts.join(versions, list(FILE_KEY)).select("file_path", "content", F.inline(steps))
               .where("previous_modtime is not null and modtime is not null")
               .groupBy("file_path", "previous_modtime", "modtime", "content").agg(F.sum("more").alias("more"))
               .where("more <> 0"))
    return changes.select("file_path", "previous_modtime", "modtime",
                          F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"),
                          F.map_from_entries("content").alias("fields"), F.abs("more").alias("copies"))
