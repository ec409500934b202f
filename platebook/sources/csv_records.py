"""Reassemble multiline CSV records without reading the whole file in a single task.

Whether a line starts inside a quoted field depends on all preceding lines. There are only two
states (inside or outside quotes), so each line is a transition that sets, preserves or flips the
state. The same is true of a whole input split. The state can therefore be computed as a prefix
scan: first across splits, using one row per split, and then across the lines within each split.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platebook.errors import UnreadableFileError
from platebook.functions.csv_text import has_malformed_quotes, is_blank
from platebook.operators.numbering import with_read_order
from platebook.runtime.location import StoragePath
from platebook.runtime.scratch import drop_materialised, materialise
from platebook.sources.yearly import with_input_split

_IS_HEADER_SQL = "source_block.start = 0 AND place = 1"


def read_records(file: StoragePath) -> DataFrame:
    """Return each `record` after the header, in file order within the `source_block` it starts in.

    Blank records are dropped. Spark would silently misparse a malformed line, so a quote that is
    not closed immediately before a comma or the end of a record makes the whole file unreadable.
    """
    lines_df = _lines_with_quote_state(file)
    splits_df = materialise(_summarise_splits(lines_df), "csv-splits")
    (malformed_count,) = splits_df.agg(F.sum("torn")).first()
    if malformed_count:
        raise UnreadableFileError(f"{malformed_count} lines are badly quoted")

    # The first lines of a split may continue a record that started in an earlier split.
    keyed_df = lines_df.join(
        splits_df.select("source_block", "continued"), "source_block"
    )
    keyed_df = keyed_df.select(
        F.coalesce("begun", "continued").alias("begun"), _line_struct()
    )
    partitioned_df = keyed_df.select("begun.*", "line").repartition("source_block")
    record_text = F.array_join(
        F.sort_array(F.collect_list("line"))["value"], "\n"
    ).alias("text")
    records_df = partitioned_df.groupBy("source_block", "place").agg(record_text)
    return (
        records_df.filter(~F.expr(_IS_HEADER_SQL))
        .sortWithinPartitions("source_block", "place")
        .select(_strip_carriage_return("text").alias("record"), "source_block")
        .filter(~is_blank(F.col("record")))
    )


def _lines_with_quote_state(file: StoragePath) -> DataFrame:
    """Read the file's lines and annotate each with its quote state.

    `torn` flags malformed quoting and `inside` flags a line that ends inside quotes. `begun` is
    the start position of the line's record, or null if the record started in an earlier split.
    """
    scan_df = with_input_split(file.spark.read.text(file.uri, lineSep="\n"))
    line_window = Window.partitionBy("source_block").orderBy("place")
    numbered_df = with_read_order(scan_df, "place").withColumn(
        "place", F.row_number().over(line_window)
    )
    # The header has looser quoting rules and never spans multiple lines.
    line = F.when(F.expr(_IS_HEADER_SQL), "").otherwise(_strip_carriage_return("value"))
    transitions_df = numbered_df.withColumns(
        {
            "from_outside": has_malformed_quotes(line),
            "from_inside": has_malformed_quotes(F.concat(F.lit('"'), line)),
        }
    )
    prefix_df = materialise(
        _accumulate_transitions(transitions_df, line_window), "csv-lines"
    )

    end_states = (
        F.max_by(name, "place").alias(name) for name in ("from_outside", "from_inside")
    )
    splits_df = _accumulate_transitions(
        prefix_df.groupBy("source_block").agg(*end_states), _file_order_window()
    )
    entry_state = (
        F.lag("from_outside", default=False)
        .over(_file_order_window())
        .alias("entered_inside")
    )
    state_df = prefix_df.join(
        splits_df.select("source_block", entry_state), "source_block"
    )
    state_df = state_df.withColumn(
        "inside", F.expr("IF(entered_inside, from_inside, from_outside)")
    )
    state_df = state_df.withColumn(
        "goes_on", F.coalesce(F.lag("inside").over(line_window), "entered_inside")
    )

    open_quote, close_quote = (
        F.when(F.col(name), '"').otherwise("") for name in ("goes_on", "inside")
    )
    record_start = F.when(~F.col("goes_on"), F.struct("source_block", "place"))
    annotated_df = state_df.select(
        *("source_block", "place", "value", "inside"),
        has_malformed_quotes(F.concat(open_quote, line, close_quote)).alias("torn"),
        F.last(record_start, ignorenulls=True).over(line_window).alias("begun"),
    )
    lines_df = materialise(annotated_df, "csv-lines")
    drop_materialised(prefix_df)
    return lines_df


def _accumulate_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's state transition with the cumulative transition up to and including it."""
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    parity_df = transitions_df.withColumn(
        "flipped", F.count_if(outside & ~inside).over(window) % 2 == 1
    )
    flipped = F.col("flipped")
    base_state = F.last(
        F.when(outside == inside, outside != flipped), ignorenulls=True
    ).over(window)
    cumulative_transitions = {
        "from_outside": F.coalesce(base_state, F.lit(False)) != flipped,
        "from_inside": F.coalesce(base_state, F.lit(True)) != flipped,
    }
    return parity_df.withColumns(cumulative_transitions).drop("flipped")


def _summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's malformed line count (`torn`) and preceding record start (`continued`)."""
    splits_df = lines_df.groupBy("source_block").agg(
        F.count_if("torn").alias("torn"),
        F.max_by("inside", "place").alias("inside"),
        F.max("begun").alias("begun"),
    )
    has_unclosed_quote = F.col("inside") & F.isnull(
        F.lead("inside").over(_file_order_window())
    )
    preceding_window = _file_order_window().rowsBetween(Window.unboundedPreceding, -1)
    return splits_df.select(
        "source_block",
        F.greatest("torn", has_unclosed_quote.cast("int")).alias("torn"),
        F.max("begun").over(preceding_window).alias("continued"),
    )


def _file_order_window() -> WindowSpec:
    return Window.partitionBy("source_block.part").orderBy("source_block.start")


def _line_struct() -> Column:
    return F.struct("source_block.start", "place", "value").alias("line")


def _strip_carriage_return(column: str) -> Column:
    return F.regexp_replace(column, r"\r\z", "")
