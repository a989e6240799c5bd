"""Expressions for time series labels.

Samples store their labels as a map. Spark cannot compare maps, so operators work on a
*label set*: the map's non-empty entries as an array sorted by name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_MAP_TYPE = "map<string,string>"
LABEL_ENTRIES_TYPE = "array<struct<key:string,value:string>>"


def labels_or_empty(labels: Column | str) -> Column:
    """Return the label map, or an empty map if it is null."""
    return F.coalesce(labels, F.create_map().cast(LABEL_MAP_TYPE))


def create_label_map(labels: Mapping[str, Column]) -> Column:
    """Create a label map from the given names and values."""
    entries = [part for name, value in labels.items() for part in (F.lit(name), value)]
    return F.create_map(*entries).cast(LABEL_MAP_TYPE)


def merge_labels(base: Column, overrides: Column) -> Column:
    """Merge two label maps. ``overrides`` takes precedence, and an empty override removes the label."""
    retained_labels = F.map_filter(
        base, lambda name, _: ~F.map_contains_key(overrides, name)
    )
    non_empty_overrides = F.map_filter(overrides, lambda _, value: value != "")
    return F.when(F.size(overrides) == 0, base).otherwise(
        F.map_concat(retained_labels, non_empty_overrides)
    )


def label_set(labels: Column | str) -> Column:
    """Normalize a label map to a comparable, sorted label set. Empty labels are treated as missing."""
    return to_label_set(F.map_entries(labels_or_empty(labels)))


def to_label_set(entries: Column | str) -> Column:
    """Convert an array of ``key``/``value`` structs to a label set."""
    return F.sort_array(F.filter(entries, lambda entry: entry["value"] != ""))


def label_text(entries: Column | str) -> Column:
    """Format a label set as ``name=value,name=value`` for display."""
    return F.array_join(
        F.transform(
            entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
        ),
        ",",
    )


def label_value(labels: Column, name: str) -> Column:
    """Look up a label in a label map, returning an empty string if it is missing."""
    return F.coalesce(F.try_element_at(labels, F.lit(name)), F.lit(""))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")
