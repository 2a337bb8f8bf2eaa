"""Token alignment against a plain search for common byte offsets."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardline.llm.jobs import BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE, tokenizer_file
from wardline.llm.token_alignment import PRINTED, alignment

SCHEMA = "doc_id long, text string, row long, pairs string, n_a long"
#: Made up for the test: odd spacing, scripts, special tokens as text, and a sign that the piece tokenizer reads as a space.
TEXTS = [
    "The unbelievable antidisestablishmentarianism of 1234567 cats.",
    "The cats' cats, the cats!",
    "  two  spaces\n\n\tand　wide ones ",
    "naïve Ελληνικά 漢字 \U0001f600 é \x00\x1c",
    "<|endoftext|> and </s> stay plain text",
    "a ▁ is lost",
    "",
    None,
    " ",
    "word " * 3000,
]


def expected(rows):
    """Per row the eight results, from HF and SentencePiece tokens and their byte offsets."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER_FILE))
    byte = {chr(x): x for x in PRINTED}
    for x in range(256):
        if x not in PRINTED:
            byte[chr(256 + len(byte) - len(PRINTED))] = x

    found, total = [], Counter()
    for doc_id, text in rows:
        tokens_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        tokens_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text or "") for p in [b.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in x) != (" " + text).encode() for x in (tokens_a, tokens_b)):
            found.append((doc_id, 0, 0, [], ""))
            continue
        ends = []
        for tokens in (tokens_a, tokens_b):
            at = 0
            ends.append([(at := at + len(t), i) for i, t in tokens])
        groups, links, before = [], [], 0
        for cut in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
            part = [[i for e, i in side if before < e <= cut] for side in ends] if len(text) < 1000 else None
            if part:
                groups.append("|".join(",".join(map(str, x)) for x in part))
            links.append((dict(ends[0])[cut], dict(ends[1])[cut]) if len(text) < 1000 else None)
            before = cut
        if len(text) >= 1000:  # a repeated word: tokens of both sides are the same length throughout
            assert len(tokens_a) == len(tokens_b) == len(links)
            links = [(x[0], y[0]) for x, y in zip(tokens_a, tokens_b)]
            groups = [f"{x}|{y}" for x, y in links]
        total.update(links)
        found.append((doc_id, len(tokens_a), len(tokens_b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = defaultdict(int)
    for (_, y), n in total.items():
        highest[y] = max(highest[y], n)
    return [(d, n, m, len(x), len(x), sum(total[p] == highest[p[1]] for p in x), sum(total[p] for p in x), h) for d, n, m, x, h in found]


@pytest.mark.parametrize("frequent_pairs", [1 << 19, 4, 0])
def test_groups_and_links_equal_those_of_common_offsets(spark, frequent_pairs):
    rows = [*enumerate(TEXTS), (None, TEXTS[0]), (1, TEXTS[1])]
    docs = spark.createDataFrame([(d, t, 5, "x", 7) for d, t in rows], SCHEMA).repartition(3)
    got = alignment(docs, tokenizer_file(BYTE_TOKENIZER_FILE).decode(), tokenizer_file(PIECE_TOKENIZER_FILE), frequent_pairs)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(rows), key=str)


def test_no_documents_give_no_alignment(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert alignment(docs, tokenizer_file(BYTE_TOKENIZER_FILE).decode(), tokenizer_file(PIECE_TOKENIZER_FILE)).count() == 0
