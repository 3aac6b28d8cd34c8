from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from plantpulse.llm.packing import TOKENIZER, _encoder, fill, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
COLUMNS = "doc_id long, text string, length int"


def test_pieces_join_to_the_documents_and_sequences_to_little_padding(spark, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    # Made-up odd texts: white space of all kinds, capitals with special lower cases, one very long.
    texts += [None, "", " \n", "a\x1cb c d é ́x İΣΣ 'S don't", "<|endoftext|> x<|startoftext|>", "long text " * 40_000, "a\x01b \x01 c\x01", "\x01"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], COLUMNS).repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, FILE).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    tokenizer = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        parts = sorted(pieces[i], key=lambda r: r.start)
        assert [r.start for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        ids = np.frombuffer(b"".join(r.ids for r in parts), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] and parts[0].doc_tokens == len(ids)
    padding = 0
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        size = sum(r.length for r in parts)
        assert size <= 4096 and len(parts) <= 64
        padding += 0 if size & (size - 1) == 0 else 4096 - size
    assert padding < 0.01 * sum(r.length for parts in sequences.values() for r in parts)


def test_words_are_encoded_once_whatever_punctuation_follows(monkeypatch):
    seen = []
    tokenizer = Tokenizer.from_file(FILE)

    class Watched:
        @staticmethod
        def from_str(_):
            return Watched()

        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr("tokenizers.Tokenizer", Watched)
    encode = _encoder.__wrapped__("")
    # Made-up words with all kinds of ends.
    words = ["plant", "don't", "caf\u00e9", "\u0130", "e\u0301", "\u00d7", "\u00b2", "x\u2026", "9", "<|endoftext|>", "<|endoftext", "'", "\u0436", "A\u030a", "\u00c5"]
    ends = ["", ".", ",", "'", "'s", "...", "!?)", "$$$", "|>", ".\u0301", "=\u0338", "-", "'.s"]
    for text in [" ".join(word + end for word in words) for end in ends] + [f"{w}{e}" for w in words for e in ends]:
        assert np.frombuffer(encode(text), dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert sum("plant" in text for text in seen) < len(ends)


def test_limits_hold_together():
    rng = np.random.default_rng(5)
    tokens = rng.integers(1, 300, 400)
    loss = (tokens * rng.random(400)).astype(int)
    limits = np.array([512, 5, 200])
    sequences, placed = fill(np.column_stack([tokens, loss]), limits)
    assert (placed == tokens).all()
    for sequence in sequences:
        borne = sum(max(0, end - max(start, tokens[p] - loss[p])) for p, start, end in sequence)
        assert sum(end - start for _, start, end in sequence) <= 512 and len(sequence) <= 5 and borne <= 200


def test_prompt_tokens_bear_no_loss_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(i, "a b c d e f g", 4) for i in range(20)], COLUMNS)
    got = pack_documents(docs.coalesce(1), FILE, length=64, max_loss=8, prompt="length").collect()
    loss = defaultdict(int)
    for r in got:
        loss[r.sequence_id] += max(0, r.start + r.length - max(4, r.start))
    assert max(loss.values()) <= 8 and sum(r.length for r in got) == 160
    assert pack_documents(docs.limit(0), FILE).collect() == []
