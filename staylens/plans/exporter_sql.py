"""DuckDB SQL equivalents of the ``exporter`` queries."""

from staylens.plans.common_sql import grid_cte, label, label_text

_FILTER_RESULTS_CTE = """
beans AS (
    SELECT bean, count(*) AS readings, string_split(bean[instr(bean, ':') + 1:], ',') AS properties
    FROM bean_readings GROUP BY bean),
globs AS (
    SELECT *, [p FOR p IN string_split(bean_glob[instr(bean_glob, ':') + 1:], ',') IF p <> '*'] AS required
    FROM bean_filters),
deciders AS (
    SELECT bean, readings, min(filter_id) FILTER (effect = 'deny') AS denier,
           min(filter_id) FILTER (effect = 'allow') AS allower
    FROM beans LEFT JOIN globs
      ON contains(bean, ':') AND split_part(bean, ':', 1) = split_part(bean_glob, ':', 1)
     AND list_has_all(properties, required) AND (ends_with(bean_glob, '*') OR list_has_all(required, properties))
    GROUP BY bean, readings),
verdicts AS (
    SELECT bean, CASE WHEN denier IS NOT NULL THEN 'denied' WHEN allower IS NOT NULL THEN 'allowed'
                      ELSE 'unlisted' END AS verdict,
           coalesce(denier, allower) AS filter_id, readings
    FROM deciders)"""

_RULE_MATCHES_CTE = r"""
readings AS (
    SELECT *, row_number() OVER () AS reading_id,
           split_part(bean, ':', 1) || '<' || replace(regexp_extract(bean, ':(.*)', 1), ',', ', ') || '><'
               || coalesce(attr_group, '') || '>' AS head
    FROM bean_readings),
matches AS (
    SELECT *, rule_id = min(rule_id) OVER (PARTITION BY reading_id) AS wins
    FROM (
        SELECT *, head || if(snake_case, lower(regexp_replace(attr_name, '([a-z0-9])([A-Z])', '\1_\2', 'g')),
                             attr_name) AS text
        FROM readings, relabel_rules)
    WHERE regexp_matches(text, rule_regex))"""

_CAPTURE_GROUPS = ", ".join(
    f"regexp_extract(text, rule_regex, {group_index})" for group_index in range(1, 10)
)


def _render_template(template: str) -> str:
    for group_index in range(1, 10):
        template = f"replace({template}, '${group_index}', coalesce(captures[{group_index}], ''))"
    return template


_EXPORTED_CTE = f"""{_FILTER_RESULTS_CTE}, {_RULE_MATCHES_CTE},
rewritten AS (
    SELECT *, [{_CAPTURE_GROUPS}] AS captures,
           coalesce([e FOR e IN map_entries(static_labels) IF e.key <> 'instance'], []) AS fixed
    FROM matches JOIN scrape_targets USING (target_id) JOIN verdicts USING (bean)
    WHERE wins AND verdict = 'allowed' AND isfinite(val)),
labelled AS (
    SELECT *, [e.key FOR e IN fixed] AS fixed_names,
           coalesce([{{'key': lower(t.key), 'value': {_render_template("t.value")}}}
                     FOR t IN map_entries(label_templates)], []) AS templated
    FROM rewritten),
exported AS (
    SELECT regexp_replace(lower({_render_template("name_template")}), '[^a-z0-9:]+', '_', 'g') AS metric, job,
           coalesce(nullif(static_labels['instance'], ''), address) AS instance,
           map_from_entries(list_sort(
               [e FOR e IN fixed IF e.value <> '']
               || [e FOR e IN templated IF e.value <> '' AND NOT list_contains(fixed_names, e.key)])) AS labels,
           ts, val
    FROM labelled)"""

BROKER_METRIC_EXPORT_JOB = f"""
WITH {_EXPORTED_CTE}
SELECT metric, job, instance, {label_text("map_entries(labels)")} AS label_text, ts, val FROM exported
"""

MONITORING_END_TO_END_JOB = f"""
WITH {_EXPORTED_CTE}, {grid_cte("metric IN ('mq_shard_bytes', 'mq_copies_wanted')", "exported")},
shards AS (
    SELECT {label("env")} AS env, {label("topic")} AS topic, {label("partition")} AS part, ts,
           sum(val) FILTER (metric = 'mq_shard_bytes') AS size,
           nullif(sum(val) FILTER (metric = 'mq_copies_wanted'), 0) AS replicas
    FROM grid GROUP BY ALL)
SELECT env, topic, ts, count(*) AS partitions, count(*) - count(replicas) AS partitions_without_replicas,
       sum(size) AS size_bytes, sum(size / replicas) AS unreplicated_bytes
FROM shards WHERE size IS NOT NULL GROUP BY env, topic, ts
"""

FILTER_BEANS = f"WITH {_FILTER_RESULTS_CTE} SELECT * FROM verdicts"

RELABEL_RULE_COVERAGE = f"""
WITH {_RULE_MATCHES_CTE}
SELECT rule_id, count(reading_id) AS matched, count(*) FILTER (wins) AS won,
       CASE WHEN matched = 0 THEN 'dead' WHEN won = 0 THEN 'shadowed' ELSE 'live' END AS status
FROM (SELECT rule_id FROM relabel_rules) LEFT JOIN matches USING (rule_id) GROUP BY rule_id
"""
