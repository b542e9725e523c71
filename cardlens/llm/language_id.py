"""Language identification of whole texts by a recurrent network that labels every byte."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.byte_gru import PAD, ByteGru, fit

UNDETERMINED = "und"
WINDOW = 64
_TEXTS_AT_ONCE = 2048
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass
class LanguageModel:
    """A trained network and the languages it tells apart, in the order of its classes."""

    network: ByteGru | None
    languages: list[str]


def learn_languages(
    labelled: DataFrame, per_language: int = 1500, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """Train on one window of 64 bytes from about ``per_language`` texts of each language.

    The sample is chosen by a hash of the id, so it is the same for every partitioning, and its size does not grow with
    the table. Rows with a null or empty text, or a null language, teach nothing. If no row is left, the model knows no
    language and calls every text ``und``.
    """
    rows = labelled.where((F.length(text_col) > 0) & F.col(lang_col).isNotNull())
    counts = {row[0]: row[1] for row in rows.groupBy(lang_col).count().collect()}
    if not counts:
        return LanguageModel(None, [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share[F.col(lang_col)] * (1 << 20)
    start = F.pmod(F.xxhash64(id_col, F.lit(1)), F.greatest(F.octet_length(text_col) - WINDOW, F.lit(0)) + 1)
    window = F.col(text_col).cast("binary").substr(start.cast("int") + 1, F.lit(WINDOW))
    sample = rows.where(drawn).select(F.col(lang_col), window).collect()
    languages = sorted(counts)
    windows = np.full((WINDOW, len(sample)), PAD, np.uint8)
    for i, (_, text) in enumerate(sample):
        windows[: len(text), i] = np.frombuffer(text, np.uint8)
    order = np.lexsort(windows)
    classes = np.array([languages.index(lang) for lang, _ in sample])
    return LanguageModel(fit(windows[:, order], classes[order], len(languages)), languages)


def _has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def _pooled(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Mean class probabilities over all bytes of each text; zeros for an empty one."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    sizes = np.diff(offsets)
    windows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    start, end = offsets[owner] + nth * WINDOW, offsets[owner + 1]
    total = np.zeros((len(texts), len(model.languages)))
    for low in range(0, len(owner), _TEXTS_AT_ONCE):
        part = slice(low, low + _TEXTS_AT_ONCE)
        place = start[part] + np.arange(WINDOW)[:, None]
        inside = place < end[part]
        labels = model.network.label(np.where(inside, data[np.minimum(place, len(data) - 1)], np.uint8(PAD)))
        labels *= inside[:, None]
        np.add.at(total, owner[part], labels.sum(axis=0).T)
    return total / np.maximum(sizes, 1)[:, None]


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score",
) -> DataFrame:
    """``docs`` with the predicted language and its probability, pooled over every position of the whole text.

    A null text, or one without a letter, is ``und`` with score zero. Columns that already have the new names are
    replaced; all others pass through. Repeated rows stay and an empty table gives an empty one.
    """
    docs = docs.drop(lang_col, score_col)
    if not model.languages:
        return docs.withColumns({lang_col: F.lit(UNDETERMINED), score_col: F.lit(0.0)})
    names = np.array([*model.languages, UNDETERMINED], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col)
            pooled = _pooled(model, texts)
            known = np.array([t.is_valid and _has_letter(t.as_buffer().to_pybytes()) for t in texts.cast(pa.binary())], bool)
            best = np.where(known, pooled.argmax(axis=1), len(model.languages))
            score = np.where(known, np.minimum(pooled.max(axis=1), 1), 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score)], [*batch.schema.names, lang_col, score_col]
            )

    schema = docs.limit(0).withColumns({lang_col: F.lit(""), score_col: F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)


def in_known_language(docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents for most of whose text the network settles on one language, with their own columns."""
    judged = with_language(docs, model, text_col, "_language", "_language_score")
    return judged.where((F.col("_language") != UNDETERMINED) & (F.col("_language_score") >= min_score)).drop("_language", "_language_score")
