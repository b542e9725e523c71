"""Line-first cleaning: drop lines that aren't prose, then documents that lose too much with them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
MENU_MARKS = "|>»›•·"
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "sign up for our newsletter", "subscribe to our newsletter", "share this article",
    "click here to", "skip to content", "back to top", "log in or register",
)
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)), re.IGNORECASE)
_WHITESPACE = " \t\n\v\f\r"
_ODD_MARKS = re.compile(r"[#*$%&|<>{}\[\]=~^_\\]+|[!?]{2,}")

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def line_fault(line: str) -> str | None:
    """Why a line isn't prose: ``punctuation``, ``navigation`` or ``boilerplate``; None if it is.

    Punctuation fails a line in which a third of the words carry symbols or runs of exclamation marks. Navigation fails
    a line with three or more menu marks and fewer than four words between them. Boilerplate fails a line of up to 30
    words with one of the listed phrases.
    """
    words, marks = len(line.split()), sum(map(line.count, MENU_MARKS))
    if marks >= 3 and words - marks < 4 * (marks + 1):
        return "navigation"
    if 3 * len(_ODD_MARKS.findall(line)) > words + 2:
        return "punctuation"
    return "boilerplate" if words <= 30 and _BOILERPLATE.search(line) else None


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-2] * len(known) + ids[1:-1], return_inverse=True)
    _, window, count = np.unique(pairs * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    inside = np.zeros(len(words), bool)
    for offset in range(3):
        inside[offset : len(words) - 2 + offset] |= again
    return int(inside.sum())


def text_statistics(raw: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated three-word windows."""
    if not raw:
        return 0, 0, 0, 0, 0
    text, words = raw.decode("utf-8", "replace"), raw.split()
    lines = [line for line in text.split("\n") if line.strip(_WHITESPACE)]
    return (
        len(words), len(text) - sum(map(text.count, _WHITESPACE)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words),
    )


def clean_lines(docs: DataFrame, max_lost: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with word statistics of the whole text, ``clean_text``, ``lost_share`` and ``mostly_prose``.

    ``clean_text`` holds the lines without a fault; blank lines stay. ``lost_share`` is the share of code points in
    faulty lines, and ``mostly_prose`` is true if it is at most ``max_lost``. A null text stays null, and it and a text
    without words lose nothing. Columns that have the new names are replaced, all others pass through.
    """
    schema = f"{STATISTICS}, clean_text string, lost_share double, mostly_prose boolean"
    added = [field.split()[0] for field in schema.split(", ")]
    docs = docs.drop(*added)

    def clean(raw: bytes | None) -> tuple:
        if raw is None:
            return *text_statistics(raw), None, 0.0, True
        text = raw.decode("utf-8", "replace")
        good = [line for line in text.split("\n") if not line.strip(_WHITESPACE) or line_fault(line) is None]
        clean_text = "\n".join(good)
        lost = (len(text) - len(clean_text)) / max(1, len(text))
        return *text_statistics(raw), clean_text, lost, lost <= max_lost

    kinds = [pa.int64()] * 5 + [pa.string(), pa.float64(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [clean(raw) for raw in batch.column(text_col).cast(pa.binary()).to_pylist()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            new = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added])

    nulls = {name: F.lit(None).cast(kind) for name, kind in (field.split() for field in schema.split(", "))}
    return docs.mapInArrow(run, docs.limit(0).withColumns(nulls).schema)
