"""Generators for a small edge-case dataset. All data, including texts and chat messages, is synthetic.

It covers cases that clean data lacks: samples exactly on and just off grid timestamps, gaps equal to
the lookback, series that cross chunk boundaries, and offsets that cross block boundaries.
"""

import csv
import io
import random

from staylens.operators.scans import BLOCK_SIZE
from staylens.operators.series import DEFAULT_GRID
from tests.support import MIDNIGHT, at, make_envelope, rated

EDGE_CASE_TEXTS = [
    "",
    " ",
    "The hotel's staff, were GREAT!",
    "not good good",
    'a "quoted" word, and a back\\slash',
    "two\nlines\r\nand a\ttab ",
    "no\N{NO-BREAK SPACE}break 😍 é Ünï",
    "was.",
    "“curly” — dash's end",
]
BAD_VALUES = [None, float("nan"), float("inf"), float("-inf")]
BAD_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"\xff\xfe",
    b'{"review":"\xff"}',
    b"[{}]",
    b"{}",
    b'{"review":"cut',
    b"null",
    b"{} x",
]
_CHUNK_SECONDS = int(DEFAULT_GRID.step.total_seconds()) * 4096
# Seconds from MIDNIGHT to ten minutes before a boundary shared by all chunk sizes.
START_OFFSET_SECONDS = -int(MIDNIGHT.timestamp()) % _CHUNK_SECONDS - 600


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    return {
        "review_files": [
            (file_id, name, _generate_csv_text(rng))
            for file_id, name in enumerate(["a b.csv", "_x=1%.csv", "007", "é/.."])
        ],
        "train_reviews": _generate_labelled_rows(rng),
        "test_reviews": _generate_labelled_rows(rng),
        "chat_messages": _generate_chat_messages(rng),
        "review_topic": _generate_topic_rows(
            rng,
            lambda seconds: {
                "review": rng.choice([*EDGE_CASE_TEXTS, "brand new words", 7, None])
            },
        ),
        "rating_topic": _generate_topic_rows(
            rng, lambda seconds: _generate_rated_payload(rng, seconds)
        ),
        "statistics_topic": _generate_topic_rows(
            rng, lambda seconds: _generate_statistics_payload(rng)
        ),
        "metric_samples": _generate_samples(rng),
        **_generate_exporter_tables(rng),
    }


def _jitter(row_number):
    """Return a timestamp offset in seconds: plus or minus one microsecond for two in seven rows, otherwise zero."""
    return {0: 1e-6, 3: -1e-6}.get(row_number % 7, 0)


def _generate_csv_text(rng):
    buffer = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_terminator,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(rng.choice([["Review", "Rating"], ['a "b"\nc', "", "third"]]))
    for _ in range(25):
        record = [
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice(["1", "+5", "-1", "4.5", " 2", "", "3000000000"]),
            "1e3",
        ]
        writer.writerow(record[: rng.choice([0, 1, 2, 2, 2, 3])])
    return buffer.getvalue().removesuffix(rng.choice(["", line_terminator]))


def _generate_labelled_rows(rng):
    return [
        (
            row_id,
            rng.choice([*EDGE_CASE_TEXTS, None]),
            rng.choice([None, 0, 1, 2, 4, 5, 9]),
        )
        for row_id in range(40)
    ]


def _generate_chat_messages(rng):
    bodies = [
        *EDGE_CASE_TEXTS,
        None,
        "/start",
        "/help@bot",
        "/help\nme",
        "/Start",
        " /start",
        "/started",
    ]
    unique_messages = [
        (
            update_id,
            1,
            at(rng.randrange(-90_000, 90_000)),
            rng.choice(["text", "text", "photo"]),
            rng.choice(bodies),
        )
        for update_id in range(40)
    ]
    return rng.choices(unique_messages, k=90)


def _generate_topic_rows(rng, make_payload):
    rows = []
    for partition in range(3):
        offset, seconds = BLOCK_SIZE - 20, -600
        for _ in range(50):
            offset += rng.choice([1] * 12 + [2, 3 * BLOCK_SIZE])
            seconds += rng.choice([0, 0.001, 5, 29.999, 30, 60])
            event_time = seconds - rng.choice([0] * 6 + [1, 90, 4000])
            payload = (
                rng.choice(BAD_PAYLOADS)
                if rng.random() < 0.15
                else make_payload(event_time)
            )
            rows.append(
                make_envelope(
                    offset, payload, event_time + _jitter(len(rows)), partition
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_rated_payload(rng, seconds):
    if rng.random() < 0.3:
        return {
            "review": rng.choice([None, *EDGE_CASE_TEXTS[:3]]),
            "rating": rng.choice([2, "n/a", 3.5]),
            "sensor_time": "2024-06-15T01:50:00+02:00",
        }
    latency_ms = rng.choice([-5, 0, 999, 1001, 30_000, 30_000, 3_000_000_000])
    return rated(
        0,
        seconds,
        rng.choice(EDGE_CASE_TEXTS),
        rng.choice([0.0, 1.0, 4.0, 5.0]),
        latency_ms,
    )[4]


def _generate_statistics_payload(rng):
    start = rng.choice([-3600, -300, -30, 0, 300, 330])
    payload = {
        "window_start": at(start).isoformat(),
        "window_end": at(start + 300).isoformat(),
        "count": rng.randrange(4),
    }
    for measure in ("review_length", "rating", "time_diff_ms"):
        payload |= {
            f"{statistic}_{measure}": rng.choice([1, 2, 2.5, "3", 2**40])
            for statistic in ("min", "max", "avg", "stddev")
        }
    return {name: value for name, value in payload.items() if rng.random() < 0.8}


def _generate_samples(rng):
    value_generators = {
        "up": lambda: rng.choice([0] * 8 + [1]),
        "node_load1": lambda: rng.choice([0.5, 0.6, 0.7, 0.8, 2]),
        "node_cpu_seconds_total": lambda: rng.choice([-3, 0, 5, 5, 80.25, 1000]),
        "kafka_log_size": lambda: rng.choice([100, 200]),
        "kafka_log_numlogsegments": lambda: rng.choice([-0.0, 0.0, 1]),
        "kafka_cluster_partition_replicascount": lambda: rng.choice([0, 0, 2]),
        "hotel_review_avg_processing_time_ms": rng.random,
    }
    label_variants_per_series = [
        [None, [], [("zone", "")], [("zone", None)]],
        [
            [("topic", "É"), ("mode", "idle")],
            [("mode", "idle"), ("env", ""), ("topic", "É")],
        ],
        [[("topic", "z"), ("topic1", " "), ("job", "other")]],
    ]
    rows = []
    for metric, generate_value in value_generators.items():
        for instance in ("a", "A"):
            for label_variants in label_variants_per_series:
                seconds = START_OFFSET_SECONDS + rng.choice([0, 7])
                for _ in range(40):
                    seconds += rng.choice(
                        [0, 0.001, 5, 14.999, 15, 15, 15, 30, 30, 45] * 3
                        + [299.999, 300, 300.001, 9000]
                    )
                    value = (
                        rng.choice(BAD_VALUES)
                        if rng.random() < 0.1
                        else float(generate_value())
                    )
                    rows.append(
                        (
                            metric,
                            "node",
                            instance,
                            rng.choice(label_variants),
                            at(seconds + _jitter(len(rows))),
                            value,
                        )
                    )
    rng.shuffle(rows)
    return rows


def _generate_exporter_tables(rng):
    mbean_names = [
        "d:type=A,name=x",
        "d:name=x,type=A",
        "d:type=A",
        "d:type=AB",
        "D:type=A",
        "e:type=A,k=v:w",
        "e:k=1",
        "no colon",
        "d:",
    ]
    return {
        "scrape_targets": [
            (1, "node", "a", 5, None),
            (2, "node", "host", 5, [("instance", "a"), ("kind", "fixed")]),
            (3, "node", "A", 5, [("instance", ""), ("kind", "")]),
            (4, "other", "a", 5, []),
        ],
        "bean_filters": [
            (4, "allow", "d:type=A,*"),
            (2, "allow", "d:type=A"),
            (3, "allow", "e:*"),
            (9, "deny", "e:k=1,*"),
            (1, "ignore", "d:*"),
            (5, "allow", "no colon"),
        ],
        "relabel_rules": [
            (
                3,
                r"type=(\w+)(, name=(\w+))?><(\w*)>(.*)",
                "M-$1__$5$9",
                [("Kind", "$3"), ("group", "g/$4")],
                True,
            ),
            (1, r"<name=(\w+).*>PeakCPUTime", "peak_$1", None, None),
            (7, "type=A", "shadowed", [], False),
            (8, "never", "dead", [], False),
        ],
        "bean_readings": [
            (
                rng.randrange(6),
                rng.choice(mbean_names),
                rng.choice([None, "Heap"]),
                rng.choice(["PeakCPUTime", "p99Rate"]),
                at(i % 7),
                rng.choice([1.0, 2.0, *BAD_VALUES]),
            )
            for i in range(400)
        ],
    }
