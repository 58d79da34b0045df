"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

Uses only DataFrame functions. Only ids are sorted; each text is shuffled once, to join it with its deletions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    floor,
    get,
    greatest,
    lead,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    replace,
    row_number,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom import storage
from riskloom.llm.batches import temp_column_name
from riskloom.llm.scratch import Scratch
from riskloom.llm.skew import with_group_aggregates
from riskloom.llm.suffix_array import suffix_array
from riskloom.operators.running_totals import running_totals_by_range

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_repeated_runs(
    documents: DataFrame, min_lines: int = 2, min_words: int = 50
) -> DataFrame:
    """Find the maximal runs of lines in ``documents`` (doc_id, text) that duplicate earlier ones.

    A run of consecutive lines is a duplicate if it also starts at an earlier position, ordered by doc_id and then
    line, and has at least ``min_lines`` lines or ``min_words`` words. A short recurring line, such as a heading,
    therefore does not qualify by itself. Lines are trimmed before comparison, and blank lines are skipped.

    Returns doc_id, text_hash, first_line and last_line (zero-based, inclusive) and longest_match, the length of the
    longest line sequence that starts in the run and also occurs elsewhere. Overlapping or adjacent duplicates are
    merged into one run.

    Null and empty texts have no lines, and rows with a null id are ignored. Identical rows are treated as a single
    document. Different texts with the same id are ordered by their hash.
    """
    with Scratch("line-dedup") as scratch:
        lines = scratch.write(_explode_lines(documents))
        suffixes = suffix_array(
            _find_candidate_segments(lines, min_lines, min_words, scratch),
            _DOCUMENT_KEY_COLUMNS,
            scratch,
        )
        return storage.checkpoint(
            _merge_overlapping_runs(_find_duplicate_runs(suffixes, scratch))
        )


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = 2, min_words: int = 50
) -> DataFrame:
    """Remove the runs found by ``find_repeated_runs`` from each ``text``, and add ``n_runs`` and ``n_lines_removed``.

    All rows are preserved, as are existing columns unless an output column has the same name. Null texts and texts
    without duplicates are unchanged. A text with all of its lines removed becomes empty.
    """
    doc_id_col = temp_column_name()
    text_hash_col = temp_column_name()
    runs_col = temp_column_name()
    deletions = (
        find_repeated_runs(documents, min_lines, min_words)
        .groupBy(col("doc_id").alias(doc_id_col), col("text_hash").alias(text_hash_col))
        .agg(collect_list(sequence("first_line", "last_line")).alias(runs_col))
    )
    join_condition = (col("doc_id") == col(doc_id_col)) & (
        xxhash64("text") == col(text_hash_col)
    )
    removed_line_numbers = flatten(runs_col)
    output_columns = {
        "text": when(removed_line_numbers.isNull(), col("text")).otherwise(
            _remove_lines(col("text"), removed_line_numbers)
        ),
        "n_runs": coalesce(array_size(runs_col), lit(0)),
        "n_lines_removed": coalesce(array_size(removed_line_numbers), lit(0)),
    }
    # A shuffle hash join streams the texts, avoiding the sort that a sort-merge join would need.
    joined = documents.join(deletions.hint("shuffle_hash"), join_condition, "left")
    return joined.withColumns(output_columns).drop(doc_id_col, text_hash_col, runs_col)


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``position`` indexes the non-blank lines and ``line_no`` indexes all lines."""

    def build_line_struct(line: Column, line_no: Column) -> Column:
        return struct(
            line_no.alias("line_no"),
            xxhash64(line).alias("symbol"),
            _count_words(line).alias("n_words"),
        )

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    non_blank_lines = F.filter(
        transform(trimmed_lines, build_line_struct), lambda line: line["n_words"] > 0
    )
    return (
        documents.filter(col("doc_id").isNotNull())
        .select("doc_id", xxhash64("text").alias("text_hash"), "text")
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            posexplode(non_blank_lines).alias("position", "line"),
        )
        .select(*_DOCUMENT_KEY_COLUMNS, "position", "line.*")
    )


def _count_words(line: Column) -> Column:
    """Count the words in a line. For single-spaced lines, count spaces, which is several times faster than a regex."""
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    needs_regex = (line == "") | line.contains("  ") | line.contains("\t")
    return when(needs_regex, regexp_count(line, lit(r"[^ \t]+"))).otherwise(
        n_spaces + 1
    )


def _find_candidate_segments(
    lines: DataFrame, min_lines: int, min_words: int, scratch: Scratch
) -> DataFrame:
    """Return the segments to index, splitting documents at unique lines, which cannot be part of a duplicate run.

    ``last_lines[d]`` is the last line of the run of d + 1 lines starting at the current row, or null if that run is
    too short to qualify.
    """
    # Materialize this side of the join so adaptive execution can split partitions skewed by a very frequent line.
    repeated_symbols = scratch.write(
        lines.groupBy("symbol").count().filter(col("count") > 1).select("symbol")
    )
    repeated_lines = (
        lines.join(repeated_symbols, "symbol", "left_semi")
        .repartition(*_DOCUMENT_KEY_COLUMNS)
        .distinct()
    )

    document_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("position")
    segment_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS, "stretch")
    ordered_segment_window = segment_window.orderBy("position")
    last_lines, n_words = [], lit(0)
    for offset in range(min_lines):
        n_words += lead("n_words", offset).over(ordered_segment_window)
        meets_threshold = (n_words >= min_words) | lit(offset + 1 == min_lines)
        last_lines.append(
            when(meets_threshold, lead("line_no", offset).over(ordered_segment_window))
        )
    segments = repeated_lines.withColumn(
        "stretch", col("position") - row_number().over(document_window)
    ).withColumns(
        {
            "length": count("*").over(segment_window).cast("int"),
            "remaining": F.max("position").over(segment_window) - col("position") + 1,
            "stretch_words": F.sum("n_words").over(segment_window),
            "last_lines": array(last_lines),
        }
    )
    candidates = segments.filter(
        (col("length") >= min_lines) | (col("stretch_words") >= min_words)
    )
    return candidates.select(
        *_DOCUMENT_KEY_COLUMNS,
        "position",
        "symbol",
        "length",
        "remaining",
        "line_no",
        "last_lines",
    )


def _find_duplicate_runs(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the runs that meet the length threshold and are not the first occurrence in their LCP interval.

    At depth d, an interval is a maximal range of ranks in which adjacent suffixes share a prefix of d lines, so it
    contains every occurrence of one run.
    """
    suffixes_by_depth = suffixes.select(
        "*", posexplode("last_lines").alias("lines_ahead", "last_line")
    ).withColumns(
        {
            "opens": (col("lcp") <= col("lines_ahead")).cast("int"),
            "range": floor(sqrt("rank")),
        }
    )
    # Bucketing by sqrt(rank) keeps the number of ranges close to the number of rows per range at any input size.
    with_intervals = running_totals_by_range(
        suffixes_by_depth, ["lines_ahead"], "range", "rank", ["opens", "lcp"]
    )
    occurrences = with_intervals.filter(col("last_line").isNotNull()).select(
        *_DOCUMENT_KEY_COLUMNS,
        col("line_no").alias("first_line"),
        "last_line",
        greatest("lcp", "next_lcp").alias("longest_match"),
        "lines_ahead",
        col("running_opens").alias("interval"),
    )
    occurrence_key = struct(*_DOCUMENT_KEY_COLUMNS, "first_line")
    occurrences = with_group_aggregates(
        scratch.write(occurrences),
        ["lines_ahead", "interval"],
        ["doc_id"],
        earliest=(F.min, occurrence_key),
    )
    return occurrences.filter(occurrence_key != col("earliest"))


def _merge_overlapping_runs(duplicate_runs: DataFrame) -> DataFrame:
    document_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy(
        "first_line", "last_line"
    )
    previous_max_end = F.max("last_line").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicate_runs.withColumn("is_apart", col("first_line") > previous_max_end + 1)
        .withColumn("run", count_if("is_apart").over(document_window))
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            F.max("longest_match").alias("longest_match"),
        )
        .drop("run")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_line_numbers, lambda line_no: get(lines, line_no)), "\n"
        )

    # Bind the split result to a lambda argument so the text is split once, not once per remaining line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
