"""Small synthetic corpora for the tests."""

import random
import re

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use for output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "salt",
    "Size",
    "group",
    "vector",
    "block",
    "slot",
    "score",
    "words",
    "root",
    "a.b",
)
_SYLLABLES = ("an", "ble", "ción", "er", "he", "in", "on", "que", "re", "st", "th", "ü")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, word_count):
    """Generate ``word_count`` random pseudo-words, grouped into sentences with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for i in range(word_count):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choice([". ", ". ", ".\n"]) if i % 9 == 8 else " "
        parts.append((word.capitalize() if i % 9 == 0 else word) + separator)
    return "".join(parts).strip()


def documents(spark, texts, sources=("web",)):
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)])
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


# Covers nulls in every column, blank and very long texts, duplicate rows, and duplicate IDs with different texts.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, generate_text(1, 60), None, "web"),
    (4, generate_text(1, 60), None, "web"),
    (5, generate_text(2, 70), "en", "web"),
    (5, generate_text(3, 80), "en", "news"),
    (None, generate_text(4, 50), "en", "web"),
    (None, None, None, None),
    (-(2**63), "İSTANBUL K\u00a0ß \u2028 😍 ▁ \x00 e\u0301", "", ""),
    (6, "x" * 300_000, "en", "web"),
    (7, generate_text(5, 60_000), "en", "web"),
    (8, generate_text(1, 60), "en", "news"),
]
