"""Convert raw broker JMX readings into named, labelled metric samples.

A broker reports the same attributes on every scrape, so filters and rules are evaluated once per
distinct attribute and the result is joined back to the readings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staylens.functions.beans import (
    bean_domain,
    bean_properties,
    substitute_capture_groups,
    sanitize_metric_name,
    format_rule_input,
    snake_case,
)
from staylens.functions.labels import (
    LABEL_ENTRIES_TYPE,
    is_finite,
    labels_or_empty,
    merge_labels,
)
from staylens.operators.lookups import lookup_join
from staylens.operators.series import select_sample_columns
from staylens.operators.targets import get_target_labels
from staylens.sources.workspace import materialize

ATTRIBUTE_KEY_COLUMNS = ("bean", "attr_group", "attr_name")
RULES_PER_PASS = 64

_WILDCARD = "*"


def with_filter_decisions(beans_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Add ``verdict`` (denied, allowed or unlisted) and the deciding ``filter_id``. Input rows must be distinct.

    A glob matches beans in its domain that have all of its properties, in any order. Extra properties
    are allowed only if the glob ends in ``*``. The join key is the domain plus the glob's first
    property, so each bean is compared only with candidate globs.
    """
    glob = F.col("bean_glob")
    globs_df = filters_df.select(
        "filter_id",
        "effect",
        F.concat(bean_domain(glob), F.lit(":"), bean_properties(glob)[0]).alias(
            "glob_anchor"
        ),
        F.array_remove(bean_properties(glob), _WILDCARD).alias("required"),
        glob.endswith(_WILDCARD).alias("open_ended"),
    )
    bean = F.col("bean")
    properties = F.col("properties")
    exploded_df = beans_df.withColumn("properties", bean_properties(bean)).withColumn(
        "property", F.explode_outer(F.array_append(properties, _WILDCARD))
    )
    join_condition = (
        (F.concat(bean_domain(bean), F.lit(":"), "property") == F.col("glob_anchor"))
        & (F.size(F.array_except("required", properties)) == 0)
        & (F.col("open_ended") | (F.size(F.array_except(properties, "required")) == 0))
    )
    deny_filter_id, allow_filter_id = (
        F.min(F.when(F.col("effect") == effect, F.col("filter_id")))
        for effect in ("deny", "allow")
    )
    verdict = (
        F.when(deny_filter_id.isNotNull(), "denied")
        .when(allow_filter_id.isNotNull(), "allowed")
        .otherwise("unlisted")
    )
    return (
        exploded_df.join(globs_df, join_condition, "left")
        .groupBy(*beans_df.columns)
        .agg(
            verdict.alias("verdict"),
            F.coalesce(deny_filter_id, allow_filter_id).alias("filter_id"),
        )
    )


def summarize_bean_decisions(
    readings_df: DataFrame, filters_df: DataFrame
) -> DataFrame:
    """Return the filter decision and ``readings`` count for each distinct bean."""
    beans_df = readings_df.groupBy("bean").agg(F.count("*").alias("readings"))
    return with_filter_decisions(beans_df, filters_df).select(
        "bean", "verdict", "filter_id", "readings"
    )


def compute_rule_coverage(
    readings_df: DataFrame, rules_df: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Count the readings each rule ``matched`` and ``won`` (matched first), and mark it live, shadowed or dead."""

    def add_matches(acc: Column, rule_batch: Sequence[Row]) -> Column:
        return F.concat(
            acc,
            F.array(
                *(
                    F.when(_matches_rule(rule), F.lit(rule.rule_id).cast("long"))
                    for rule in rule_batch
                )
            ),
        )

    attributes_df = readings_df.groupBy(*ATTRIBUTE_KEY_COLUMNS).agg(
        F.count("*").alias("readings")
    )
    evaluated_df = _fold_rules(
        attributes_df,
        rules_df,
        F.array().cast("array<bigint>"),
        add_matches,
        rules_per_pass,
    )
    matches_df = evaluated_df.withColumn("winner", F.array_min("outcome")).withColumn(
        "rule_id", F.explode_outer("outcome")
    )
    counts_df = matches_df.groupBy("rule_id").agg(
        F.sum("readings").alias("matched"),
        F.sum(F.when(F.col("rule_id") == F.col("winner"), F.col("readings"))).alias(
            "won"
        ),
    )
    status = (
        F.when(F.col("matched") == 0, "dead")
        .when(F.col("won") == 0, "shadowed")
        .otherwise("live")
    )
    return (
        rules_df.select("rule_id")
        .join(counts_df, "rule_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def apply_rewrite_rules(
    attributes_df: DataFrame, rules_df: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Add ``metric`` and ``rule_labels`` from the first matching rule, dropping unmatched rows."""

    def add_first_match(acc: Column, rule_batch: Sequence[Row]) -> Column:
        return F.coalesce(
            acc,
            *(
                F.when(_matches_rule(rule), _build_rewrite_struct(rule))
                for rule in rule_batch
            ),
        )

    null_rewrite = F.lit(None).cast(f"struct<name:string,entries:{LABEL_ENTRIES_TYPE}>")
    evaluated_df = _fold_rules(
        attributes_df, rules_df, null_rewrite, add_first_match, rules_per_pass
    )
    matched_df = evaluated_df.select(
        *attributes_df.columns, F.inline(F.array("outcome"))
    ).filter(F.col("name").isNotNull())

    def should_keep_label(entry: Column, index: Column) -> Column:
        is_first_occurrence = F.array_position("entries.key", entry["key"]) == index + 1
        return is_first_occurrence & (entry["value"] != "")

    labels = F.map_from_entries(F.filter("entries", should_keep_label))
    return matched_df.select(
        *attributes_df.columns,
        sanitize_metric_name(F.col("name")).alias("metric"),
        labels.alias("rule_labels"),
    )


def export_samples(
    readings_df: DataFrame,
    filters_df: DataFrame,
    rules_df: DataFrame,
    targets_df: DataFrame,
) -> DataFrame:
    """Return one sample per finite reading that has a known target, passes the filters and matches a rule.

    Target labels take precedence over rule labels with the same name.
    """
    finite_df = readings_df.filter(is_finite("val"))
    allowed_df = with_filter_decisions(
        finite_df.select(*ATTRIBUTE_KEY_COLUMNS).distinct(), filters_df
    ).filter(F.col("verdict") == "allowed")
    attribute_key = F.struct(*ATTRIBUTE_KEY_COLUMNS).alias("attribute")
    metric_lookup_df = apply_rewrite_rules(
        allowed_df.select(*ATTRIBUTE_KEY_COLUMNS), rules_df
    ).select(attribute_key, "metric", "rule_labels")
    named_df = lookup_join(
        finite_df.select(attribute_key, "target_id", "ts", "val"),
        metric_lookup_df,
        "attribute",
    )
    labelled_df = lookup_join(named_df, get_target_labels(targets_df), "target_id")
    return select_sample_columns(
        labelled_df.withColumn(
            "labels", merge_labels(F.col("rule_labels"), F.col("static_labels"))
        )
    )


def _fold_rules(
    attributes_df: DataFrame,
    rules_df: DataFrame,
    initial_value: Column,
    merge_batch: Callable[[Column, Sequence[Row]], Column],
    rules_per_pass: int,
) -> DataFrame:
    """Fold all rules, in ``rule_id`` order, into the ``outcome`` column.

    Rules are inlined as literal expressions, so each regex is compiled once per task rather than once
    per row. They are fetched in batches to keep the query plan small regardless of the rule count.
    """
    bean, group, name = (F.col(column) for column in ATTRIBUTE_KEY_COLUMNS)
    evaluated_df = attributes_df.withColumns(
        {
            "text": format_rule_input(bean, group, name),
            "snake_text": format_rule_input(bean, group, snake_case(name)),
            "outcome": initial_value,
        }
    )
    remaining_rules_df = rules_df.withColumn(
        "label_templates", F.map_entries(labels_or_empty("label_templates"))
    )
    while rule_batch := remaining_rules_df.orderBy("rule_id").take(rules_per_pass):
        evaluated_df = evaluated_df.withColumn(
            "outcome", merge_batch(F.col("outcome"), rule_batch)
        )
        if len(rule_batch) < rules_per_pass:
            break
        evaluated_df = materialize(evaluated_df)
        remaining_rules_df = remaining_rules_df.filter(
            F.col("rule_id") > rule_batch[-1].rule_id
        )
    return evaluated_df


def _rule_input_column(rule: Row) -> Column:
    return F.col("snake_text" if rule.snake_case else "text")


def _matches_rule(rule: Row) -> Column:
    return _rule_input_column(rule).rlike(rule.rule_regex)


def _build_rewrite_struct(rule: Row) -> Column:
    def render_template(template: str | None) -> Column:
        return substitute_capture_groups(
            template or "", _rule_input_column(rule), rule.rule_regex
        )

    entries = (
        F.struct(F.lower(render_template(name)), render_template(value))
        for name, value in rule.label_templates
    )
    return F.struct(
        render_template(rule.name_template).alias("name"),
        F.array(*entries).cast(LABEL_ENTRIES_TYPE).alias("entries"),
    )
