"""Schemas of the data exchanged between jobs."""

ENVELOPE_SCHEMA = (
    "msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary, "
    "msg_time timestamp, msg_time_type int"
)
CHAT_MESSAGE_SCHEMA = "update_id bigint, chat_id bigint, sent_at timestamp, content_type string, body string"
LABELLED_REVIEW_SCHEMA = "review_id bigint, review string, rating int"
SAMPLE_SCHEMA = "metric string, job string, instance string, labels map<string,string>, ts timestamp, val double"

# Schemas of the tables in a dataset directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "review_files": "file_id bigint, file_name string, csv_text string",
    "train_reviews": LABELLED_REVIEW_SCHEMA,
    "test_reviews": LABELLED_REVIEW_SCHEMA,
    "chat_messages": CHAT_MESSAGE_SCHEMA,
    "review_topic": ENVELOPE_SCHEMA,
    "rating_topic": ENVELOPE_SCHEMA,
    "statistics_topic": ENVELOPE_SCHEMA,
    "metric_samples": SAMPLE_SCHEMA,
    "scrape_targets": (
        "target_id bigint, job string, address string, interval_s int, static_labels map<string,string>"
    ),
    "bean_readings": (
        "target_id bigint, bean string, attr_group string, attr_name string, ts timestamp, val double"
    ),
    "bean_filters": "filter_id bigint, effect string, bean_glob string",
    "relabel_rules": (
        "rule_id bigint, rule_regex string, name_template string, label_templates map<string,string>, "
        "snake_case boolean"
    ),
}
