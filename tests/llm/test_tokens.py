"""BPE and packing against the tokenizer libraries and an exhaustive packer."""

from __future__ import annotations

import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tunefold.llm import byte_bpe, packing

TEXTS = [None, "", " ", "a", "it's  two\n\n lines \t", " lead", "trail ", "a\x00b", "漢字かな 👍🏽 é½", "z" * 3000, "x y " * 500]


def test_ids_and_decoding_match_the_library(make_docs, tokenizer_dir):
    tokens = byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(tokens)}
    library = tiktoken.Encoding("x", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    texts = TEXTS + ["".join(rng.choice(" \t\n\r\x0b\x1c\x85　'stvdeabXé漢1²,.!-\x00") for _ in range(40)) for _ in range(400)]
    docs = make_docs(list(enumerate(texts)))
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, tokens), tokens).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(make_docs, tokenizer_dir):
    tokens = byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    library = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    texts = [*TEXTS, "end <|endoftext|> x", "a\n <|endoftext|>b"]
    pieces = packing.tokenised_pieces(make_docs(list(enumerate(texts))), tokens, {"<|endoftext|>": 50256}, capacity=64)
    rows = packing.pack_pieces(pieces, capacity=64).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(bytes(r.ids) for r in own) == np.array(ids, "<u4").tobytes()
        assert all(r.length == 64 for r in own[1:])
        assert [r.start for r in own] == np.r_[0, np.cumsum([r.length for r in own])][:-1].tolist()
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        edges = np.r_[0, np.cumsum([r.length for r in own])]
        assert [r.offset for r in own] == edges[:-1].tolist() and edges[-1] <= 64


def fewest(items, capacity):
    best = len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for k, room in enumerate(rooms):
            if room >= items[i]:
                place(i + 1, rooms[:k] + [room - items[i]] + rooms[k + 1 :])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


def test_plans_use_as_few_sequences_as_possible():
    rng = random.Random(7)
    for _ in range(300):
        capacity = rng.choice([10, 20, 37])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 8))), reverse=True)
        counts = np.bincount(np.array(items, int), minlength=capacity + 1)
        plan, used = packing.plan_packing(counts, capacity), np.zeros(capacity + 1, int)
        for filling, times in plan:
            assert sum(length * n for length, n in filling.items()) <= capacity
            for length, n in filling.items():
                used[length] += n * times
        assert (used == counts).all()
        assert sum(times for _, times in plan) == fewest(items, capacity)
