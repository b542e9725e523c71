"""Token alignment against a version that walks both token lists of one text at a time."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cardlens.llm.token_alignment import TokenizerPair, aligned_documents, byte_level_alphabet, pair_counts, pair_scores, tokenised_texts

COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
TEXTS = [
    "One plain sentence, twice.", "One plain sentence, twice.", None, "", " ", "\n\n  tabs\tand\r\nline ends ", "naïve café — 東京 🙂 ​ x",
    "<|endoftext|></s><s>[INST] marks are text", "null\0byte", "\u0085\u001c  odd spaces　here", "don't we'll 12345 6,789.0", "▁ a real bar",
    "x" * 3000 + " " * 500 + "never ending " * 4000,
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def walked(text, a_model, b_model):
    """(a ids, b ids, groups, links) of one text, by walking both token lists."""
    alphabet = byte_level_alphabet()
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    a_bytes = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a]
    pieces = [b_model.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    groups, links, i, j, done_a, done_b = [([], [])], [], 0, 0, 0, 0
    while i < len(a):
        links.append((a[i], b[j]))
        end_a, end_b = done_a + len(a_bytes[i]), done_b + len(b_bytes[j])
        if end_a <= end_b:
            groups[-1][0].append(a[i])
            i, done_a = i + 1, end_a
        if end_b <= end_a:
            groups[-1][1].append(b[j])
            j, done_b = j + 1, end_b
        if end_a == end_b:
            groups.append(([], []))
    return a, b, groups[:-1], links


def test_alignment_of_odd_texts_equals_a_walk_over_tokens(spark, paths):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 copies", "'old' text_key", "0 pair")
    a_model, b_model = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    texts = [walked(text, a_model, b_model) if text else None for text in TEXTS]
    documents = Counter(link for text in texts if text for link in set(text[3]))
    most = Counter()
    for (a, _), count in documents.items():
        most[a] = max(most[a], count)
    got = {row["doc_id"]: row for row in aligned_documents(docs, TokenizerPair.read(*paths)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(texts):
        if text is None:
            assert [got[i][name] for name in COUNTS] == [0] * 6 and got[i]["groups"] == ""
            continue
        a, b, groups, links = text
        best = sum(documents[link] == most[link[0]] for link in links)
        assert [got[i][name] for name in COUNTS] == [len(a), len(b), len(groups), len(links), best, sum(documents[link] for link in links)]
        assert got[i]["groups"] == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    assert sum(text is not None for text in texts) >= 9


def test_pairs_in_several_parts_give_the_same_scores(spark, paths):
    docs = spark.createDataFrame(list(enumerate(TEXTS[:8] * 3)), "doc_id long, text string")
    tokenizers = TokenizerPair.read(*paths)
    tokens = tokenised_texts(docs, tokenizers).persist()
    pairs = pair_counts(tokens, tokenizers)
    whole, parts = (pair_scores(tokens, pairs, tokenizers, size) for size in (10**6, 10))
    assert pairs.count() > 40 and whole.count() > 4 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_an_empty_table_has_no_alignments(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_documents(docs, TokenizerPair.read(*paths)).isEmpty()
