"""Conversion job: build, fix or update a stored panel from raw bar files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.conventions import ENRICHED_FIELDS, Frequency
from barloom.operators.arrival import deduplicate_by_arrival
from barloom.operators.columns import MissingColumnError, select_fields, split_names
from barloom.operators.maintenance import (
    filter_after_end,
    align_between_bounds,
    extend_series,
    extend_calendar,
    merge_instruments,
    select_rows_to_append,
)
from barloom.operators.panel import Panel, build_panel, compute_instrument_ranges
from barloom.operators.screening import ValidationResult
from barloom.operators.selection import limit_symbols
from barloom.runtime.scratch import materialize
from barloom.sources.bar_files import (
    FIELD_NAMES,
    FIELD_VALUES,
    LINE_ORDER,
    field_value,
    validate_lines,
)
from barloom.sources.panel_store import PanelStore

MAX_FIELD_COLUMNS = 1000


@dataclass(frozen=True)
class ConversionFilter:
    """The fields to convert, with an optional symbol limit for trial runs.

    Field names are given as they appear in the headers. ``include`` overrides ``exclude``.
    """

    include: str | Iterable[str] = ()
    exclude: str | Iterable[str] = ()
    symbol_limit: int | None = None

    def stored_names(self) -> Column:
        """Return a line's lowercased header names, with empty strings for unselected fields."""
        included = split_names(self.include)
        excluded = split_names(self.exclude)

        def to_stored_name(name: Column) -> Column:
            is_selected = name.isin(included) if included else ~name.isin(excluded)
            return F.when(is_selected, F.lower(name)).otherwise("")

        return F.transform(FIELD_NAMES, to_stored_name)


def build_from_lines(
    lines: DataFrame,
    target: PanelStore,
    selection: ConversionFilter = ConversionFilter(),
) -> None:
    """Full mode: rebuild the panel from all valid lines, keeping the first of any duplicates."""
    validated = _parse_and_validate(lines, target.frequency, selection)
    _require_parsable_dates(validated, target)
    bars = _with_field_columns(validated.accepted, target.frequency)
    target.replace(build_panel(bars, target.frequency, LINE_ORDER), validated.rejected)


def build_by_field(
    lines: DataFrame,
    target: PanelStore,
    selection: ConversionFilter = ConversionFilter(),
) -> None:
    """Full mode: build a long-format panel from any number of fields, which may vary by symbol.

    ``lines`` must have been read without an explicit field list. The output has one series per
    symbol and ``field_name`` found in that symbol's files, with the value in ``field_value``.
    """
    if FIELD_NAMES not in lines.columns:
        raise ValueError(
            "A panel by field takes its fields from the headers, not from a list"
        )
    frequency = target.frequency
    validated = _parse_and_validate(lines, target.frequency, selection)
    _require_parsable_dates(validated, target)
    panel = build_panel(validated.accepted, frequency, LINE_ORDER)
    values = panel.values.join(
        _get_distinct_field_names(validated.accepted, "symbol"), "symbol"
    ).select(
        "symbol",
        "field_name",
        frequency.time_column,
        frequency.index_column,
        "is_gap",
        field_value(F.col(FIELD_NAMES), F.col("field_name")).alias("field_value"),
    )
    target.replace(replace(panel, values=values), validated.rejected)


def fix_from_lines(
    lines: DataFrame,
    target: PanelStore,
    selection: ConversionFilter = ConversionFilter(),
) -> None:
    """Fix mode: overwrite the supplied symbols' series and add new symbols to the instruments.

    The calendar and existing instrument ranges are unchanged. A symbol keeps its stored series
    if the time range of its input lines contains no calendar entry.
    """
    stored_panel = target.read()
    frequency = target.frequency
    valid_df, rejected_df = _parse_and_validate(lines, frequency, selection)
    valid_df = _with_field_columns(valid_df, frequency)
    bars = deduplicate_by_arrival(
        _align_to_panel_schema(stored_panel, valid_df, LINE_ORDER),
        ["symbol", frequency.time_column],
        LINE_ORDER,
    )
    values = materialize(align_between_bounds(bars, stored_panel.calendar))
    instruments = merge_instruments(
        stored_panel.instruments, compute_instrument_ranges(valid_df, frequency), "fix"
    )
    new_spans = compute_instrument_ranges(values, frequency)
    spans = (
        target.series_spans()
        .join(new_spans, "symbol", "left_anti")
        .unionByName(new_spans)
    )
    target.fix(Panel(stored_panel.calendar, instruments, values), spans, rejected_df)


def update_from_lines(
    lines: DataFrame,
    target: PanelStore,
    selection: ConversionFilter = ConversionFilter(),
    delivery: str | None = None,
) -> None:
    """Update mode: append the valid lines to the panel using ``extend_panel``."""
    bars, rejected_df = _parse_and_validate(
        lines, target.frequency, selection, [delivery] if delivery else []
    )
    bars = _with_field_columns(bars, target.frequency)
    extend_panel(bars, target, LINE_ORDER, delivery, rejected_df)


def extend_panel(
    bars: DataFrame,
    target: PanelStore,
    arrival_cols: Sequence[str],
    delivery: str | None = None,
    rejected_df: DataFrame | None = None,
) -> None:
    """Append later sessions and new symbols idempotently, without modifying stored rows.

    Bars at or before their symbol's instrument end time or last stored row are dropped. If
    ``delivery`` names a batch column, the result is equivalent to applying the batches in order.
    """
    stored_panel = target.read()
    spans = target.series_spans()
    frequency = target.frequency
    bars = _align_to_panel_schema(
        stored_panel, bars, [*arrival_cols, delivery] if delivery else arrival_cols
    )

    calendar = extend_calendar(stored_panel.calendar, bars, delivery)
    new_bars = materialize(
        select_rows_to_append(
            bars, stored_panel.instruments, frequency, arrival_cols, delivery
        )
    )
    instruments = merge_instruments(
        stored_panel.instruments,
        compute_instrument_ranges(new_bars, frequency),
        "update",
    )
    instruments_without_series = None
    if target.is_fixed():
        new_bars = filter_after_end(new_bars, spans, frequency)
        instruments_without_series = stored_panel.instruments.join(
            spans, "symbol", "left_anti"
        )
    increment = Panel(
        calendar,
        instruments,
        extend_series(new_bars, spans, calendar, instruments_without_series),
    )
    spans = merge_instruments(
        spans, compute_instrument_ranges(new_bars, frequency), "update"
    )
    target.extend(increment, spans.drop("status"), rejected_df)


def _parse_and_validate(
    lines: DataFrame,
    frequency: Frequency,
    selection: ConversionFilter,
    passthrough_cols: Sequence[str] = (),
) -> ValidationResult:
    """Parse the selected fields once and split the lines into accepted and rejected rows."""
    if FIELD_NAMES in lines.columns:
        fields = [selection.stored_names().alias(FIELD_NAMES), FIELD_VALUES]
    else:
        available_fields = [
            name for name, data_type in lines.dtypes if data_type == "double"
        ]
        field_filters = (
            map(str.lower, split_names(n))
            for n in (selection.include, selection.exclude)
        )
        fields = select_fields(available_fields, *field_filters)
    key_cols = [
        *LINE_ORDER,
        *passthrough_cols,
        "symbol",
        "raw_time",
        frequency.time_column,
    ]
    bars, rejected_df = validate_lines(
        materialize(lines.select(*key_cols, *fields)), frequency
    )
    if selection.symbol_limit is not None:
        bars = limit_symbols(bars, selection.symbol_limit)
    return ValidationResult(bars, rejected_df)


def _require_parsable_dates(lines: ValidationResult, target: PanelStore) -> None:
    """Guard against publishing an empty panel because of a wrong date column or format."""
    if not lines.accepted.isEmpty() or lines.rejected.isEmpty():
        return
    if lines.rejected.filter(F.isnotnull("raw_time")).isEmpty():
        raise MissingColumnError("No file has the date column")
    if target.exists():
        raise ValueError(
            "No line has a symbol and a usable date; the stored panel stays"
        )


def _get_distinct_field_names(bars: DataFrame, *key_cols: str) -> DataFrame:
    headers = bars.select(*key_cols, FIELD_NAMES).distinct()
    names = headers.select(*key_cols, F.explode(FIELD_NAMES).alias("field_name"))
    return names.filter(F.col("field_name") != "").distinct()


def _with_field_columns(bars: DataFrame, frequency: Frequency) -> DataFrame:
    """Expand each header field into its own column, unless the bars are already in wide format.

    Non-alphanumeric characters in column names are replaced with ``_``, and names that collide
    with the panel's own columns are prefixed with ``field_``.
    """
    if FIELD_NAMES not in bars.columns:
        return bars
    names = [
        name
        for (name,) in _get_distinct_field_names(bars)
        .limit(MAX_FIELD_COLUMNS + 1)
        .collect()
    ]
    if len(names) > MAX_FIELD_COLUMNS:
        raise ValueError(
            f"The files name over {MAX_FIELD_COLUMNS} fields; convert them by field"
        )
    standard_fields = [name for name in ENRICHED_FIELDS if name in names]
    reserved_names = {*bars.columns, frequency.index_column, "is_gap"}
    columns = {}
    for name in standard_fields + sorted(set(names) - set(standard_fields)):
        column = re.sub(r"\W", "_", name)
        while column in reserved_names or column in columns or column.startswith("_"):
            column = f"field_{column}"
        columns[column] = field_value(F.col(FIELD_NAMES), name)
    return bars.withColumns(columns).drop(FIELD_NAMES, FIELD_VALUES)


def _align_to_panel_schema(
    panel: Panel, bars: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Project bars onto the panel's fields, filling missing fields with null."""
    if "field_name" in panel.fields:
        raise ValueError(
            "A panel by field is rebuilt in full; it cannot be fixed or updated"
        )
    existing_cols = set(bars.columns)
    fields = [
        name if name in existing_cols else F.lit(None).cast("double").alias(name)
        for name in panel.fields
    ]
    return bars.select(
        "symbol", panel.frequency.time_column, *passthrough_cols, *fields
    )
