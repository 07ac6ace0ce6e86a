"""Read external CSV and JSON files line by line, so malformed records do not affect the rest.

Even a single large CSV file with multiline cells is read in parallel: whether a physical line starts
a record depends on the number of preceding quotes, which is computed as a running sum over file blocks.
"""

from collections.abc import Sequence
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    map_filter,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_replace,
    size,
    struct,
    to_variant_object,
    when,
)

from linkloom.catalog import RECORD_ID
from linkloom.errors import InvalidMergeKeyError
from linkloom.functions.aggregates import ordered_list
from linkloom.functions.control import pushdown_barrier
from linkloom.functions.names import require_unique_names
from linkloom.functions.text import has_balanced_quotes, split_quoted
from linkloom.operators.skew import lookup_join
from linkloom.runtime.files import Storage
from linkloom.runtime.metadata import MAX_FILES, create_local_df
from linkloom.runtime.scratch import ScratchDir

_BLOCK_KEY = ["file", "block"]


def read_numbered_lines(
    paths: Sequence[str], scratch: ScratchDir, is_csv: bool
) -> DataFrame:
    """Return ``(source, file, line_no, line_text)`` for every line, where ``source`` is an index into ``paths``.

    Line numbers start at 1 in each file, and a CSV header is line 0. For CSV, each output line is a complete
    record. If the last record has an unclosed quote, its physical lines are returned as separate rows.
    """
    quote_parity = (
        (~has_balanced_quotes(col("value"))).cast("int") if is_csv else lit(0)
    )
    block_cols = [
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
    ]
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("row")
    lines = scratch.store(
        scratch.spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
        .select(
            *block_cols,
            monotonically_increasing_id().alias("row"),
            "value",
            quote_parity.alias("flips"),
        )
        .withColumns(
            {
                "row": count("*").over(block_window),
                "is_even": _exclusive_running_sum("flips", block_window) % 2 == 0,
            }
        )
        .withColumn("n_even", count_if("is_even").over(block_window))
    )

    # Running count of record starts per block: even-parity lines, or odd-parity ones if it starts inside quotes.
    n_record_starts = when(col("in_quotes"), col("row") - col("n_even")).otherwise(
        col("n_even")
    )
    file_window = Window.partitionBy("file")
    ordered_file_window = file_window.orderBy("block")
    last_even, last_odd = (
        F.max(when(col("is_even") == is_even, col("row"))) for is_even in (True, False)
    )
    last_record_start = col("rows_before") + when(
        col("in_quotes"), col("last_odd")
    ).otherwise(col("last_even"))
    unclosed_row = when(
        F.sum("flips").over(file_window) % 2 == 1,
        F.max(last_record_start).over(file_window),
    )
    blocks_df = (
        lines.groupBy(*_BLOCK_KEY)
        .agg(
            F.sum("flips").alias("flips"),
            F.max("row").alias("row"),
            F.max("n_even").alias("n_even"),
            last_even.alias("last_even"),
            last_odd.alias("last_odd"),
        )
        .withColumns(
            {
                "in_quotes": _exclusive_running_sum("flips", ordered_file_window) % 2
                == 1,
                "rows_before": _exclusive_running_sum("row", ordered_file_window),
            }
        )
        .withColumns({"n_opened": n_record_starts, "unclosed_row": unclosed_row})
        .select(
            *_BLOCK_KEY,
            "in_quotes",
            "rows_before",
            "unclosed_row",
            _exclusive_running_sum("n_opened", ordered_file_window).alias("n_earlier"),
        )
    )

    # Number each line of an unclosed record separately, so they are never aggregated into a single row.
    unclosed_offset = greatest(
        col("rows_before") + col("row") - col("unclosed_row"), lit(0)
    )
    numbered_df = lines.join(blocks_df, _BLOCK_KEY).withColumn(
        "line_no", col("n_earlier") + n_record_starts + unclosed_offset - int(is_csv)
    )
    if is_csv:
        record = array_join(ordered_list("value", struct("block", "row")), "\n")
        numbered_df = numbered_df.groupBy("file", "line_no").agg(record.alias("value"))
    text = regexp_replace("value", r"\r\z", "").alias("line_text")
    return numbered_df.join(
        broadcast(_map_files_to_sources(lines, paths, scratch)), "file"
    ).select("source", "file", "line_no", text)


def parse_csv_lines(
    lines: DataFrame, key: str
) -> tuple[DataFrame, dict[int, list[str]]]:
    """Parse CSV lines using each file's own header.

    Return the data rows with ``cells`` and ``record_id`` (null if invalid), and the headers of each source.
    """
    text = col("line_text")
    split_df = lines.withColumn(
        "texts",
        pushdown_barrier(when(has_balanced_quotes(text), split_quoted(text, ","))),
    )
    header_rows = sorted(
        MAX_FILES.collect(
            split_df.where("line_no = 0").select("file", "source", "texts")
        )
    )
    headers_by_source: dict[int, list[str]] = {}
    for file, source, headers in header_rows:
        if key not in (headers or []):
            raise InvalidMergeKeyError(
                f"there is no key column {key!r} in {file}, only {headers}"
            )
        require_unique_names(headers, str.lower)
        headers_by_source[source] = list(
            dict.fromkeys(headers_by_source.get(source, []) + headers)
        )

    headers = create_local_df(
        lines.sparkSession,
        (row[::2] for row in header_rows),
        "file string, headers array<string>",
    )
    cells_by_header = when(
        size("texts") == size("headers"), map_from_arrays("headers", "texts")
    )
    parsed_df = (
        lookup_join(
            split_df.where("line_no > 0"), headers, ["file"], spread_by=["line_no"]
        )
        .withColumn(
            "texts", map_filter(cells_by_header, lambda _, cell_text: cell_text != "")
        )
        .select(
            *lines.columns,
            to_variant_object("texts").alias("cells"),
            col("texts")[key].alias(RECORD_ID),
        )
    )
    return parsed_df, headers_by_source


def _exclusive_running_sum(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(window) - col(name)


def _map_files_to_sources(
    lines: DataFrame, paths: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Map each file to the index of the input path that matches or contains it."""
    index_by_path = {
        Storage(scratch.spark, path).absolute(path): index
        for index, path in enumerate(paths)
    }

    def find_source_index(uri: str) -> int:
        path = PurePosixPath(unquote(urlsplit(uri).path))
        return next(
            index_by_path[str(candidate)]
            for candidate in (path, *path.parents)
            if str(candidate) in index_by_path
        )

    files = MAX_FILES.collect(lines.select("file").distinct())
    return create_local_df(
        scratch.spark,
        ((row.file, find_source_index(row.file)) for row in files),
        "file string, source int",
    )
