"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes, and how often.

Equal texts are tokenised and aligned once. Both tokenizers see a text behind one space, so that its first word looks
like any other. Places where a token of each ends cut a text into groups; two tokens are linked if they share a byte.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.tables import written

SLICE_BYTES = 1 << 20
TABLE_PAIRS = 4_000_000
# Where a byte-level vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 itself, then the rest."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + place): b for place, b in enumerate(rest)}


@lru_cache(maxsize=2)
def _byte_level_model(spec: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The tokenizer in a byte-level vocabulary's JSON, and the bytes of each of its tokens."""
    spec, alphabet = json.loads(spec), byte_level_alphabet()
    special = {token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(map(alphabet.get, t)): i for t, i in spec["model"]["vocab"].items() if i not in special}
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    return tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), table


@lru_cache(maxsize=2)
def _piece_model(spec: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The tokenizer in a SentencePiece model file, and the bytes of each of its tokens."""
    model = sentencepiece.SentencePieceProcessor(model_proto=spec)
    return model, [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]


@lru_cache(maxsize=2)
def _token_lengths(tokenizers: TokenizerPair) -> tuple[np.ndarray, np.ndarray]:
    tables = _byte_level_model(tokenizers.byte_level_json)[1], _piece_model(tokenizers.piece_model)[1]
    return tuple(np.array(list(map(len, table))) for table in tables)


@dataclass(frozen=True)
class TokenizerPair:
    """Two vocabularies as file contents, so that tasks need no file: byte-level BPE (A) and SentencePiece (B)."""

    byte_level_json: bytes
    piece_model: bytes

    @classmethod
    def read(cls, byte_level_path: str, piece_path: str) -> TokenizerPair:
        with open(byte_level_path, "rb") as a, open(piece_path, "rb") as b:
            return cls(a.read(), b.read())

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of each text by A and by B; both empty where either doesn't give back the text's bytes."""
        (a_model, a_table), (b_model, b_table) = _byte_level_model(self.byte_level_json), _piece_model(self.piece_model)
        for text, b in zip(texts, b_model.encode(texts, num_threads=1)):
            a = a_model.encode_ordinary(" " + text)
            whole = b" " + text.encode()
            exact = b"".join(map(a_table.__getitem__, a)) == whole == b"".join(map(b_table.__getitem__, b))
            yield (np.array(a if exact else [], np.uint16), np.array(b if exact else [], np.uint16))

    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of every token of A and of B."""
        return _token_lengths(self)


def _slices(sizes: list[int], limit: int) -> Iterator[slice]:
    """Runs of rows whose sizes add up to about ``limit``; a larger row stands alone."""
    start = total = 0
    for row, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, row)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def tokenised_texts(docs: DataFrame, tokenizers: TokenizerPair, text_col: str = "text") -> DataFrame:
    """(text_key, copies, a, b) of each distinct text: how many documents have it, and its token ids as 16-bit integers.

    Null and empty texts are left out. Texts that a tokenizer cannot give back byte for byte have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(pc.binary_length(batch.column(2)).to_pylist(), SLICE_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids = list(tokenizers.encode(part.column(2).to_pylist()))
                a, b = (pa.array([side.tobytes() for side in sides], pa.binary()) for sides in zip(*ids))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), a, b], ["text_key", "copies", "a", "b"])

    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text != ''")
    texts = texts.groupBy("text").agg(F.count("*").alias("copies")).select(F.md5("text").alias("text_key"), "copies", "text")
    return texts.mapInArrow(run, "text_key string, copies long, a binary, b binary")


@dataclass
class Alignment:
    """Aligned tokens of several texts, laid end to end. Every text ends with a group.

    ``ends`` lists the byte places where tokens end, which are also where the shared bytes of each linked pair end;
    ``of_a`` and ``of_b`` tell whose tokens end there.
    """

    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray
    of_a: np.ndarray
    of_b: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(cls, a: list[bytes], b: list[bytes], lengths: tuple[np.ndarray, np.ndarray]) -> Alignment:
        ids = [np.frombuffer(b"".join(side), np.uint16) for side in (a, b)]
        a_ends, b_ends = (np.cumsum(size[side]) for side, size in zip(ids, lengths))
        marks = np.zeros(a_ends[-1] + 1 if len(a_ends) else 0, np.uint8)
        marks[a_ends] = 1
        marks[b_ends] += 2
        ends = np.flatnonzero(marks)
        marks = marks[ends]
        last = np.cumsum([len(text) // 2 for text in a])
        return cls(*ids, ends, (marks & 1).astype(bool), marks > 1, np.r_[0, a_ends][last])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values``, one for each place in ``ends``, over each text."""
        upto = np.searchsorted(self.ends, self.text_ends, "right")
        return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][upto], prepend=0)

    @cached_property
    def links(self) -> np.ndarray:
        """Each linked pair in text order, as A's id times 65,536 plus B's id."""
        a, b = (ids[np.cumsum(ending) - ending].astype(np.int64) for ids, ending in ((self.a, self.of_a), (self.b, self.of_b)))
        return a << 16 | b

    def groups(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of A and B in order."""
        both = self.of_a & self.of_b
        group, a_upto, b_upto = np.cumsum(both) - both, np.cumsum(self.of_a)[both], np.cumsum(self.of_b)[both]
        marked = np.empty(len(self.a) + len(self.b), np.int32)
        marked[np.arange(len(self.a)) + np.r_[0, b_upto][group[self.of_a]]] = self.a + 65536 * both[self.of_a].astype(np.int32)
        marked[np.arange(len(self.b)) + a_upto[group[self.of_b]]] = self.b + 131072 * both[self.of_b].astype(np.int32)
        stops = np.cumsum(self.per_text(self.of_a) + self.per_text(self.of_b))
        table = _written_ids()
        return [
            table[marked[start:stop]].tobytes().translate(None, b"\0")[:-1] for start, stop in zip(np.r_[0, stops], stops)
        ]


@dataclass
class PairTable:
    """Sorted pairs with their numbers, for looking up many pairs at once.

    Each pair has a home slot by its hash. The few that share a slot with another are found by binary search.
    """

    keys: np.ndarray
    documents: np.ndarray
    top: np.ndarray

    @cached_property
    def _shift(self) -> np.uint64:
        return np.uint64(61 - len(self.keys).bit_length())

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift

    @cached_property
    def _home(self) -> np.ndarray:
        home = np.zeros(1 << 64 - int(self._shift), np.int32)
        home[self._slot(self.keys)] = np.arange(len(self.keys))
        return home

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``top`` and ``documents`` of each pair, zero for those that aren't in the table."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        row = self._home[self._slot(pairs)]
        away = np.flatnonzero(self.keys[row] != pairs)
        row[away] = np.minimum(np.searchsorted(self.keys, pairs[away]), len(self.keys) - 1)
        away = away[self.keys[row[away]] != pairs[away]]
        found = self.top[row], self.documents[row]
        for values in found:
            values[away] = 0
        return found


@lru_cache(maxsize=1)
def _written_ids() -> np.ndarray:
    """Every 16-bit id in decimal, followed by a comma, then all of them by a bar, then by a semicolon."""
    digits = np.arange(65536).astype("S5")
    return np.concatenate([np.char.add(digits, mark) for mark in (b",", b"|", b";")]).astype("S6")


def _aligned(batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """The rows of ``batch`` (text_key, copies, a, b) in slices of bounded size, each with its alignment."""
    sizes = pc.binary_length(batch.column(2)).to_pylist()
    for rows in _slices(sizes, SLICE_BYTES):
        part = batch.slice(rows.start, rows.stop - rows.start)
        yield part, Alignment.of(part.column(2).to_pylist(), part.column(3).to_pylist(), lengths)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[starts], np.add.reduceat(values[order], starts) if len(keys) else values


def pair_counts(tokens: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """(pair, documents, top) of each linked pair of ids: in how many documents it is linked, and whether no other pair
    with the same id of A is linked in more. ``pair`` is A's id times 65,536 plus B's id."""
    held_pairs = 1 << 21

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, held, waiting = tokenizers.lengths(), (np.empty(0, np.int64), np.empty(0, np.int64)), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return _summed(*(np.concatenate(side) for side in zip(held, *waiting)))

        for batch in batches:
            for part, alignment in _aligned(batch, lengths):
                text = np.repeat(np.arange(part.num_rows), alignment.per_text(np.ones_like(alignment.ends)))
                once = np.unique(text << 32 | alignment.links)
                waiting.append(_summed(once & 0xFFFFFFFF, np.asarray(part.column(1))[once >> 32]))
                if sum(len(keys) for keys, _ in waiting) > held_pairs:
                    held, waiting = merged(), []
                    if len(held[0]) > held_pairs:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["pair", "documents"])
                        held = tuple(side[:0] for side in held)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, merged())), ["pair", "documents"])

    found = tokens.select("text_key", "copies", "a", "b").mapInArrow(count, "pair long, documents long")
    found = written(found.groupBy("pair").agg(F.sum("documents").alias("documents")), "token-pairs")
    a = F.shiftright("pair", 16).alias("a_id")
    most = found.groupBy(a).agg(F.max("documents").alias("most"))
    return found.join(most, a == most["a_id"]).select("pair", "documents", (F.col("documents") == F.col("most")).alias("top"))


def pair_scores(
    tokens: DataFrame, pairs: DataFrame, tokenizers: TokenizerPair, table_pairs: int = TABLE_PAIRS
) -> DataFrame:
    """(text_key, n_best, count_sum) of each text: its links that are the ``top`` of their id of A, and the sum of
    ``documents`` over its links.

    The table of pairs goes to the tasks in parts of about ``table_pairs`` rows (some 70 MB). Two vocabularies have a
    fixed number of pairs, so the number of parts, each of which costs a pass over the tokens, doesn't grow with the
    corpus for good.
    """
    spark = tokens.sparkSession
    parts = max(1, -(-pairs.count() // table_pairs))

    def scorer(table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lengths, pairs = tokenizers.lengths(), PairTable(*table.value)
            for batch in batches:
                for part, alignment in _aligned(batch, lengths):
                    sums = [pa.array(alignment.per_text(values)) for values in pairs.find(alignment.links)]
                    yield pa.RecordBatch.from_arrays([part.column(0), *sums], ["text_key", "n_best", "count_sum"])

        return run

    scores = []
    for number in range(parts):
        rows = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == number).toArrow().sort_by("pair")
        table = spark.sparkContext.broadcast(
            tuple(rows[name].to_numpy().astype(kind) for name, kind in (("pair", "i8"), ("documents", "i8"), ("top", "i1")))
        )
        part = tokens.select("text_key", "copies", "a", "b").mapInArrow(scorer(table), "text_key string, n_best long, count_sum long")
        scores.append(part)
    while len(scores) > 1:
        scores = [scores[0].union(scores[1]).groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), *scores[2:]]
    return scores[0]


def token_groups(tokens: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """(text_key, n_a, n_b, n_groups, n_links, groups) of each text; ``groups`` lists the ids of each group,
    ``a1,a2|b1;a3|b2,b3``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = tokenizers.lengths()
        for batch in batches:
            for part, alignment in _aligned(batch, lengths):
                of_a, of_b = alignment.of_a, alignment.of_b
                columns = [pa.array(alignment.per_text(ending)) for ending in (of_a, of_b, of_a & of_b, of_a | of_b)]
                groups = pa.array(alignment.groups(), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, groups], ["text_key", "n_a", "n_b", "n_groups", "n_links", "groups"])

    kinds = "text_key string, n_a long, n_b long, n_groups long, n_links long, groups string"
    return tokens.select("text_key", "copies", "a", "b").mapInArrow(run, kinds)


def aligned_documents(
    docs: DataFrame, tokenizers: TokenizerPair, digest: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every document.

    Texts are shuffled whole and each distinct one is tokenised once; its measures are then joined to all its documents.
    With ``digest`` the column ``groups`` holds the SHA-256 of the list of groups, for comparing alignments without
    moving them. Null and empty texts, and texts that a tokenizer cannot give back, have zeros and empty groups. Rows
    that repeat an id stay rows of their own; an empty table gives an empty one.
    """
    tokens = written(tokenised_texts(docs, tokenizers, text_col), "tokens")
    groups = token_groups(tokens, tokenizers)
    if digest:
        groups = groups.withColumn("groups", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(""))
    scores = written(pair_scores(tokens, written(pair_counts(tokens, tokenizers), "pair-counts"), tokenizers), "pair-scores")
    measures = groups.join(scores, "text_key")
    keys = docs.select(F.col(id_col).alias("doc_id"), F.md5(F.col(text_col).cast("string")).alias("text_key"))
    found = keys.join(written(measures, "alignments") if digest else measures, "text_key", "left").drop("text_key")
    return found.fillna(0, ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]).fillna("", ["groups"])
