"""Removal of lines that recur across documents with changing fields, by a fixed-depth template tree.

Passages also recur in the middle of lines, so the tree takes the sentences of a line one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType
from xxhash import xxh64_intdigest

from cardlens.llm.tables import written
from cardlens.llm.words import raw_texts

FIELD = b"<*>"
_SENTENCE_BREAK = r"(?<=[.!?])(?=[ \t])"
_BYTES_BREAK = re.compile(_SENTENCE_BREAK.encode())
_DIGIT = re.compile(rb"[0-9]")
_TEXT_KEY = ("_text_hash", "_text_bytes")
_RUN = ("run", "sentence", "words", "leading", "least")
LONG_WORDS = 8
RUN_WORDS = 4
_SKETCH = 64


def runs_of(text: bytes, min_words: int, leading: int, min_constant: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(hash, number of the sentence, constant words, constant leading words, constant words needed) of every run.

    Words with a digit are fields. The words after the first ``leading`` ones are cut into two or more even runs of at
    most ``RUN_WORDS``. A run's hash covers its place, its words, and the leaf: the number of words and the leading
    ones. A sentence whose leading words are enough for a template has the leaf as one more run, without words.
    """
    sentence = -1
    for line in text.split(b"\n"):
        parts = _BYTES_BREAK.split(line)
        for part in parts:
            sentence += 1
            words = part.split()
            if not words:
                continue
            if _DIGIT.search(part):
                words = [FIELD if _DIGIT.search(word) else word for word in words]
            least = max(-int(-min_constant * len(words) // 1), min_words if len(parts) > 1 else 1)
            if len(words) - words.count(FIELD) < least:
                continue
            first = words[:leading]
            fixed = len(first) - first.count(FIELD)
            leaf = b"%d %b" % (len(words), b" ".join(first))
            if fixed >= least:
                yield xxh64_intdigest(leaf) - (1 << 63), sentence, 0, fixed, least
            rest = len(words) - len(first)
            runs = min(rest, max(2, -(-rest // RUN_WORDS)))
            for number in range(runs):
                run = words[leading + rest * number // runs : leading + rest * (number + 1) // runs]
                constant = len(run) - run.count(FIELD)
                if constant:
                    yield xxh64_intdigest(b"%b\n%d %b" % (leaf, number, b" ".join(run))) - (1 << 63), sentence, constant, fixed, least


def _text_runs(texts: DataFrame, min_words: int, leading: int, min_constant: float) -> DataFrame:
    """The runs of each different text, as one array for each of their values."""
    kinds = [pa.int64(), *[pa.int32()] * (len(_RUN) - 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(zip(*runs_of(text, min_words, leading, min_constant))) or [()] * len(_RUN) for text in raw_texts(batch.column(2))]
            values = [pa.array([runs[i] for runs in found], pa.list_(kind)) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *values], [*_TEXT_KEY, *_RUN])

    arrays = ", ".join(f"{name} array<{'long' if name == 'run' else 'int'}>" for name in _RUN)
    return texts.mapInArrow(run, f"_text_hash long, _text_bytes int, {arrays}").dropDuplicates(list(_TEXT_KEY))


@F.pandas_udf(IntegerType())
def _unrelated(sketches: pd.Series) -> pd.Series:
    """How many texts are left if near copies, which share at least half of their runs, count once."""

    def near(a: set[int], b: set[int]) -> bool:
        lowest = sorted(a | b)[:_SKETCH]
        return 2 * sum(run in a and run in b for run in lowest) >= len(lowest)

    def count(texts) -> int:
        kept: list[set[int]] = []
        for text in map(set, texts):
            if not any(near(text, other) for other in kept):
                kept.append(text)
        return len(kept)

    return sketches.map(count).astype("int32")


def _recurring(found: DataFrame, runs: DataFrame, min_texts: int, long_texts: int) -> DataFrame:
    """Templates that ``min_texts`` different texts have, and long ones that ``long_texts`` unrelated texts have.

    Only long templates of fewer than ``min_texts`` texts compare their texts, so the comparisons of each are bounded.
    Templates with the same texts share them.
    """
    once = written(found.select("template", (F.col("constant") >= LONG_WORDS).alias("long"), *_TEXT_KEY).distinct(), "template-texts")
    counts = written(once.groupBy("template", "long").agg(F.count("*").alias("texts")).where(F.col("texts") >= min(min_texts, long_texts)), "template-counts")
    few = counts.where(F.col("long") & (F.col("texts") >= long_texts) & (F.col("texts") < min_texts))
    members = written(once.join(few, "template", "left_semi").select("template", *_TEXT_KEY), "long-template-texts")
    groups = members.groupBy("template").agg(F.sort_array(F.collect_list(F.struct(*_TEXT_KEY))).alias("group"))
    groups = written(groups, "long-template-groups")
    sketches = runs.join(members.select(*_TEXT_KEY).distinct(), list(_TEXT_KEY), "left_semi")
    lowest = F.slice(F.array_sort(F.array_distinct("run")), 1, _SKETCH)
    sketches = written(sketches.select(*_TEXT_KEY, lowest.alias("sketch")), "text-sketches")
    texts = groups.select("group").distinct().select("group", F.explode("group").alias("text")).select("group", "text.*")
    texts = texts.join(sketches, list(_TEXT_KEY)).groupBy("group").agg(F.sort_array(F.collect_list("sketch")).alias("sketches"))
    unrelated = texts.where(_unrelated("sketches") >= long_texts).select("group")
    long = groups.join(unrelated, "group", "left_semi").select("template")
    return counts.where(F.col("texts") >= min_texts).select("template").union(long)


def recurring_sentences(
    texts: DataFrame, min_texts: int = 10, leading: int = 3, min_constant: float = 0.5, min_words: int = 5, long_texts: int = 3,
) -> DataFrame:
    """The sentences, by text and number, whose template occurs in at least ``min_texts`` different texts.

    A template of at least ``LONG_WORDS`` constant words hardly recurs by chance, so ``long_texts`` texts are enough for
    it. Near copies count as one of these, as a document isn't to be emptied because others were made from it.

    ``texts`` has the columns of its key and ``text``; copies count once. Sentences fall through a tree of fixed depth:
    first by their number of words, then by their first ``leading`` words. In a leaf, the other words are taken in short
    runs. A run that fewer than ``min_texts`` texts have at its place holds a field, as does any word with a digit; the
    runs that are left make the template. With ``long_texts`` in its place, they make a second template.
    Templates with less than ``min_constant`` of their words constant are no templates. A sentence that shares its line
    with others needs ``min_words`` constant words too, as short ones recur in prose by chance.

    Runs travel as hashes, and only those that recur are brought back to their sentences. A run together with its leaf
    stays rare in ordinary prose however large the corpus is. Nothing is gathered.
    """
    runs = written(_text_runs(texts, min_words, leading, min_constant), "text-runs")
    counts = runs.select(F.explode(F.array_distinct("run")).alias("run")).groupBy("run").agg(F.count("*").alias("texts"))
    counts = written(counts.where(F.col("texts") >= min(min_texts, long_texts)), "recurring-runs")
    each = runs.select(*_TEXT_KEY, F.inline(F.arrays_zip(*_RUN))).join(counts, "run")

    def template(times: int) -> list:
        constant = F.col("texts") >= times
        return [F.bit_xor(F.when(constant, F.col("run"))), F.max(F.when(constant, F.col("leading"))) + F.sum(F.when(constant, F.col("words")))]

    names = ["common", "common_words", "rare", "rare_words"]
    columns = [column.alias(name) for column, name in zip(template(min_texts) + template(long_texts), names)]
    found = each.groupBy(*_TEXT_KEY, "sentence").agg(F.max("least").alias("least"), *columns)
    both = F.array_distinct(F.array(*[F.struct(F.col(t).alias("template"), F.col(n).alias("constant")) for t, n in zip(names[::2], names[1::2])]))
    found = found.select(*_TEXT_KEY, "sentence", "least", F.inline(both)).where(F.col("constant") >= F.col("least")).drop("least")
    found = written(found, "templates")
    recurring = written(_recurring(found, runs, min_texts, long_texts), "recurring-templates")
    return found.join(recurring, "template", "left_semi").select(*_TEXT_KEY, "sentence").distinct()


@F.pandas_udf(StringType())
def _without(text: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts without the dropped sentences; a line that loses all of them goes with its line break."""

    def clean(text: str, dropped) -> str:
        gone, number, lines = set(dropped), 0, []
        for line in text.split("\n"):
            sentences = re.split(_SENTENCE_BREAK, line)
            left = [sentence for no, sentence in enumerate(sentences, number) if no not in gone]
            number += len(sentences)
            if left:
                lines.append("".join(left))
        return "\n".join(lines)

    return pd.Series([None if d is None else clean(t, d) for t, d in zip(text, dropped)], dtype=object)


def without_recurring_lines(
    docs: DataFrame, min_texts: int = 10, leading: int = 3, min_constant: float = 0.5, min_words: int = 5, text_col: str = "text",
    long_texts: int = 3,
) -> DataFrame:
    """``docs`` with ``clean_text``, the text without recurring lines and sentences, and ``n_dropped_lines``, their number.

    Copies of one text count once, so a document isn't emptied because it was copied, and all of them lose the same
    sentences. Blank lines stay. A null text stays null and loses nothing. Columns that have the new names are replaced.
    """
    docs = docs.drop("clean_text", "n_dropped_lines")
    key = [F.xxhash64(text_col).alias(_TEXT_KEY[0]), F.octet_length(text_col).alias(_TEXT_KEY[1])]
    texts = docs.where(F.col(text_col).isNotNull()).select(*key, F.col(text_col).alias("text"))
    dropped = recurring_sentences(texts, min_texts, leading, min_constant, min_words, long_texts)
    dropped = dropped.groupBy(*_TEXT_KEY).agg(F.collect_list("sentence").alias("_dropped"))
    dropped = written(dropped, "dropped-lines")
    # the dropped lines grow with the corpus, so texts meet them in a merge join at every size
    marked = docs.withColumns(dict(zip(_TEXT_KEY, key))).join(dropped.hint("merge"), list(_TEXT_KEY), "left")
    changed = F.col("_dropped").isNotNull()
    clean = F.when(changed, _without(F.when(changed, F.col(text_col)), "_dropped")).otherwise(F.col(text_col))
    number = F.when(changed, F.size("_dropped")).otherwise(0).cast("long")
    return marked.withColumns({"clean_text": clean, "n_dropped_lines": number}).drop(*_TEXT_KEY, "_dropped")
