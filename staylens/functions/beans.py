"""Expressions for parsing JMX MBean names (``domain:key=value,key=value``) and applying rewrite templates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def bean_domain(bean: Column) -> Column:
    """Extract the domain (the part before the first colon), or null if there is no colon."""
    return F.when(bean.contains(":"), F.substring_index(bean, ":", 1))


def bean_properties(bean: Column) -> Column:
    """Extract the ``key=value`` properties in their original order, or null if there is no colon."""
    return F.split(F.get(F.split(bean, ":", 2), 1), ",")


def snake_case(name: Column) -> Column:
    """Convert to snake case, e.g. ``PeakTaskCount`` to ``peak_task_count``. Consecutive capitals are not split."""
    return F.lower(F.regexp_replace(name, r"(?<=[\p{Ll}\d])(?=\p{Lu})", "_"))


def format_rule_input(bean: Column, attr_group: Column, attr_name: Column) -> Column:
    """Build the string that rewrite rules match against: ``domain<key=value, key=value><attr_group>attr_name``."""
    return F.format_string(
        "%s<%s><%s>%s",
        F.substring_index(bean, ":", 1),
        F.concat_ws(", ", bean_properties(bean)),
        F.coalesce(attr_group, F.lit("")),
        attr_name,
    )


def substitute_capture_groups(template: str, text: Column, regex: str) -> Column:
    """Replace ``$1`` to ``$9`` in ``template`` with the groups that ``regex`` captures in ``text``.

    Unmatched or nonexistent groups yield an empty string. The pattern is padded with nine groups
    in a branch that never matches, so every group index is valid.
    """
    padded_regex = f"{regex}|(?!){'()' * 9}"
    tokens = re.split(r"\$([1-9])", template)
    parts = [
        F.regexp_extract(text, padded_regex, int(token)) if index % 2 else F.lit(token)
        for index, token in enumerate(tokens)
        if token
    ]
    return F.concat(*parts)


def sanitize_metric_name(text: Column) -> Column:
    """Convert to a valid metric name: lowercase, with each run of characters outside ``[a-z0-9:]`` replaced by ``_``."""
    return F.regexp_replace(F.lower(text), "[^a-z0-9:]+", "_")
