"""Token pieces against the tokenizer alone, and packing against its promises.  All texts are made up."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from threadsift.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATH = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def texts():
    rng = random.Random(4)
    parts = ["word", " ", "  ", "\n", "\t", "'s", "12", "é", "漢字", "\x1c", "\x85", "\xa0", "　", "​", ".", ",", "<|endoftext|>", "😀", "It's", "\r\n"]
    return [None, "", " ", "a" * 300, *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300))]


def test_rank_file_gives_the_same_ids_as_the_tokenizer_file(tokenizer):
    with open(PATH, "rb") as file:
        encoder = packing.encoder(file.read())
    long = [f"a.{blank * 12_000}{end}" for blank in (" ", "\n", "\t ") for end in ("", "word", ".", "\x1c", f"b{' ' * 20_000}c")]
    for text in [*filter(None, texts()), *long]:
        assert encoder(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_very_long_white_space_is_encoded(tokenizer):
    with open(PATH, "rb") as file:
        encoder = packing.encoder(file.read())
    n = 2_000_000
    ids = encoder(" " * n + "x")
    assert len(tokenizer.decode(ids.tolist(), skip_special_tokens=False)) == n + 1


def test_pieces_rebuild_documents_and_fill_sequences(spark, tokenizer):
    rows = [*enumerate(texts()), (None, "no id"), (3, "again")]
    docs = spark.createDataFrame([(n, t, "clash") for n, t in rows], "doc_id long, text string, length string")
    packed = packing.pack(packing.token_pieces(docs, PATH, 32, with_ids=True), 32).collect()
    whole, used = defaultdict(list), defaultdict(list)
    for p in packed:
        assert p.length == len(p.ids) <= 32
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        used[p.sequence_id].append((p.offset, p.length))
        if p.doc_id not in (None, 3):
            whole[p.doc_id].append(p)
    for doc_id, pieces in whole.items():
        pieces.sort(key=lambda p: p.piece)
        ids = [i for p in pieces for i in p.ids]
        assert ids == [*tokenizer.encode(rows[doc_id][1] or "", add_special_tokens=False).ids, 0]
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:n]) for n in range(len(pieces))]
        assert all(p.length == 32 for p in pieces[1:])
    assert sorted(used) == list(range(len(used)))
    for spans in used.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 32
    assert packing.pack(packing.token_pieces(docs.limit(0), PATH)).count() == 0


@pytest.mark.parametrize("lengths", ["mixed", "large", "one", "few"])
def test_plan_places_every_piece_in_few_sequences(lengths):
    rng = np.random.default_rng(1)
    drawn = {"mixed": rng.integers(1, 513, 20_000), "large": rng.integers(100, 400, 5000), "one": np.full(1001, 200), "few": np.array([512, 3, 300, 212])}[lengths]
    counts = np.bincount(drawn, minlength=513).tolist()
    patterns, bound = packing.plan(counts)
    placed = Counter()
    for pattern, n in patterns.items():
        assert n > 0 and sum(pattern) <= 512
        for length in pattern:
            placed[length] += n
    assert [placed[n] for n in range(513)] == counts
    fewest = max(-(-int(drawn.sum()) // 512), int((drawn > 256).sum()), -(-len(drawn) // (512 // int(drawn.min()))))
    assert fewest <= bound + 1 and bound <= sum(patterns.values())
    assert sum(patterns.values()) <= fewest * (1.01 if lengths == "mixed" else 1.1) + 1
