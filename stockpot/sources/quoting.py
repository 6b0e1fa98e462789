"""Reassembly of multiline CSV records from files that are split across tasks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockpot.operators.joins import lookup_join
from stockpot.operators.sizing import checkpoint

# Longer records are assumed to result from an unterminated quote.
MAX_RECORD_BYTES = 8 << 20

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'^(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)
_SPLIT_KEY = ["path", "split"]
_RECORD_KEY = ["path", "record"]


def ends_inside_quotes(line: Column) -> Column:
    """Return whether ``line``, parsed as the start of a record, ends inside a quoted field.

    Only a quote at the start of a field opens a quoted field; other quotes are literal characters.
    """
    return line.rlike(_ENDS_INSIDE_QUOTES_PATTERN)


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, separated by LF.

    Each line's ``text`` is located by ``path``, ``split`` and ``position``. A split's initial quote
    state is unknown, so both cases are computed and then resolved from the file's preceding splits.
    If a quote is not closed by EOF or within ``MAX_RECORD_BYTES``, its lines stay separate records.
    """
    lines = checkpoint(_with_quote_state_cases(lines))
    with_start_state = lookup_join(
        lines, _resolve_split_start_states(lines), _SPLIT_KEY
    )
    state = F.col("cases")[F.col("start")]
    numbered = with_start_state.withColumn(
        "record", F.col("earlier") + state["ended"] - (1 - state["inside"])
    )
    is_multiline = (state["inside"] + state["was_inside"] > 0) & (
        F.col("record") < F.col("records")
    )
    record_sizes = (
        numbered.filter(is_multiline)
        .groupBy(_RECORD_KEY)
        .agg(F.sum(F.octet_length("text")).alias("bytes"))
    )
    flagged_lines = lookup_join(
        numbered,
        record_sizes.filter(F.col("bytes") > MAX_RECORD_BYTES),
        _RECORD_KEY,
        "left",
    )
    should_merge = is_multiline & F.col("bytes").isNull()
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "position", "text")))[
        "text"
    ]
    merged_records = (
        flagged_lines.filter(should_merge)
        .groupBy("path", "rejected", "record")
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
        .drop("record")
    )
    return (
        flagged_lines.filter(~should_merge)
        .select(*merged_records.columns)
        .union(merged_records)
    )


def _with_quote_state_cases(lines: DataFrame) -> DataFrame:
    """Add ``cases``: each line's quote state if its split starts outside (0) or inside (1) quotes.

    Each case holds the line's start and end states and a running count of ``ended`` records.
    """
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("position")
    transitions = (
        ends_inside_quotes(F.concat(F.lit(prefix), "text")) for prefix in ("", '"')
    )
    with_states = _with_cumulative_states(
        lines, *(transition.cast("int") for transition in transitions), split_window
    )
    states = (F.col("states")[start] for start in (0, 1))
    cases = (
        F.struct(
            F.lag(state, default=start).over(split_window).alias("was_inside"),
            state.alias("inside"),
            F.sum(1 - state).over(split_window).alias("ended"),
        )
        for start, state in enumerate(states)
    )
    return with_states.select(*lines.columns, F.array(*cases).alias("cases"))


def _resolve_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's ``start`` state, ``earlier`` record count and file total ``records``."""
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("split")
    splits = lines.groupBy(_SPLIT_KEY).agg(F.max_by("cases", "position").alias("cases"))
    with_states = _with_cumulative_states(
        splits, *(F.col("cases")[start]["inside"] for start in (0, 1)), ordered_window
    )
    with_start_state = with_states.withColumn(
        "start", F.lag(F.col("states")[0], default=0).over(ordered_window)
    )
    record_count = F.col("cases")[F.col("start")]["ended"]
    return with_start_state.select(
        *_SPLIT_KEY,
        "start",
        (F.sum(record_count).over(ordered_window) - record_count).alias("earlier"),
        F.sum(record_count).over(file_window).alias("records"),
    )


def _with_cumulative_states(
    rows: DataFrame, from_0: Column, from_1: Column, order: WindowSpec
) -> DataFrame:
    """Add ``states``: the state after each row, for initial states 0 and 1.

    Each row sets the state to a constant, toggles it or leaves it unchanged. The current state is
    therefore the last constant (or the initial state) plus the number of toggles since, modulo 2.
    """
    with_transitions = rows.withColumns({"from_0": from_0, "from_1": from_1})
    from_0 = F.col("from_0")
    from_1 = F.col("from_1")
    flips = F.col("flips")
    last_reset = F.last(
        F.when(from_0 == from_1, from_0 + flips), ignorenulls=True
    ).over(order)
    states = (
        ((F.coalesce("fixed", F.lit(start)) + flips) % 2).cast("int")
        for start in (0, 1)
    )
    return (
        with_transitions.withColumn("flips", F.count_if(from_0 > from_1).over(order))
        .withColumn("fixed", last_reset)
        .withColumn("states", F.array(*states))
    )
