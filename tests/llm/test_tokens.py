"""Packing, the token store and byte-level BPE against the tokenizer libraries themselves."""

from __future__ import annotations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from hirelens.llm import byte_bpe, packing, token_store

# Made up for the tests: odd spaces, signs, scripts and special-token text.
TEXTS = ["", None, "It's a test.  Two  spaces\n\nand lines. End", "É̀ İ Σας ₤ 12a3 x　y", "日本語。テスト 🙂🙂",
         "<|endoftext|> a", "same words here. " * 700, " \n ", "same words here. " * 700]


def library_ids(path, end_id):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [np.array(e.ids + [end_id], "<u4") for e in
            tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_every_id_lies_in_one_piece(make_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    pieces = packing.pack_documents(make_docs(TEXTS).repartition(2), path, end_id=1, length=256).collect()
    for doc, ids in enumerate(library_ids(path, 1)):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == ids.tobytes()
    by_sequence = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == by_sequence.get(piece.sequence_id, 0)
        by_sequence[piece.sequence_id] = piece.offset + piece.length
    assert max(by_sequence.values()) <= 256


def test_cuts_cost_as_little_as_any():
    rng = np.random.default_rng(1)
    for _ in range(60):
        length, total = int(rng.choice([4, 8, 16])), int(rng.integers(1, 80))
        costs = rng.choice([0, 3, 24, 48], total)
        least = [0] + [10 ** 9] * total
        for j in range(1, total):
            for i in range(max(0, j - length), j - length // 2 + 1):
                pad = 0 if j - i == length // 2 else length - (j - i)
                least[j] = min(least[j], least[i] + pad + int(costs[j]))
        tail = packing._tail_costs(length)
        best = min(least[i] + tail[total - i] for i in range(max(0, total - length), total + 1))
        cuts = packing.choose_cuts(costs, length, last=False)
        windows = np.diff(cuts)
        cost = sum(int(costs[c]) for c in cuts[1:] if c < total) + tail[total - cuts[-1]] \
            + sum(0 if w == length // 2 else length - w for w in windows)
        assert cost == best


def test_token_store_round_trip_and_random_access(spark, make_docs, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    token_store.write_token_store(make_docs(TEXTS), str(tmp_path / "store"), path)
    start = 0
    for row, ids in zip(token_store.read_token_store(spark, str(tmp_path / "store")).orderBy("doc_id").collect(),
                        library_ids(path, 0), strict=True):
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_any_id_is_read_without_decoding():
    ids = np.random.default_rng(3).choice([0, 5, 255, 256, 70_000, 2 ** 32 - 1], 3000).astype(np.uint32)
    levels = token_store.encode_levels(ids)
    assert np.array_equal(token_store.decode_levels(levels), ids)
    assert [token_store.token_at(levels, i) for i in range(3000)] == ids.tolist()


def test_byte_bpe_equals_the_rank_library(make_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                              special_tokens={})
    encoded = byte_bpe.encode_texts(make_docs(TEXTS), path, offsets=True)
    for row in byte_bpe.decode_ids(encoded, path).collect():
        text = TEXTS[row.doc_id] or ""
        ids = other.encode_ordinary(text)
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
        assert bytes(row.decoded).decode() == text
        assert row.ids_at == other.decode_with_offsets(ids)[1]
        assert row.key == "extra"


def test_empty_tables_give_no_rows(spark, make_docs, tokenizer_dir, tmp_path):
    docs = make_docs([])
    assert packing.pack_documents(docs, f"{tokenizer_dir}/word_bpe_49k.json").count() == 0
    token_store.write_token_store(docs, str(tmp_path / "store"), f"{tokenizer_dir}/byte_bpe_50k.json")
    assert token_store.read_token_store(spark, str(tmp_path / "store")).count() == 0
