"""Encoding against a common library, packing against its own rules."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from petromart.llm.bpe import Encoder, decode_documents, encode_documents
from petromart.llm.jobs import pack_for_training
from petromart.llm.packing import SPLIT_PATTERN, TextEncoder, pack_documents, plan_fillings

ODD = [None, "", "a", "aaaaaaa" * 40, "it's  two\n\n\n words ", "日本語 🙂🙂 ßé", "=-" * 300, "<|endoftext|>", "x" * 200_000]


def library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(documents, ranks):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("aeinrst h'1\né漢") for _ in range(rng.randrange(200))) for _ in range(300)]
    rows = decode_documents(encode_documents(documents(list(enumerate(texts))), ranks), ranks).collect()
    encode = library(ranks).encode_ordinary
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert bytes(r.text_utf8).decode() == text
        if len(text) < 100_000:
            assert np.frombuffer(r.ids, "<u4").tolist() == encode(text)


def test_any_text_encodes_like_the_library(ranks):
    encoder, encode = Encoder(ranks), library(ranks).encode_ordinary

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.one_of(st.sampled_from("abe tn='\n"), st.characters(exclude_categories=["Cs"]))))
    def check(text):
        assert np.frombuffer(next(iter(encoder.encode([text]))), "<u4").tolist() == encode(text)

    check()


def test_pieces_fill_sequences_without_gaps(documents, ranks):
    rng = random.Random(2)
    texts = ODD[:-1] + [" word" * rng.randrange(1, 150) for _ in range(400)] + ["z y" * 500]
    rows = pack_documents(documents([*enumerate(texts), (0, None)]), ranks, size=64).collect()
    encode, places, pieces = library(ranks).encode_ordinary, defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(pieces.pop(0)) == 2  # the repeated row is packed twice
    for doc_id, got in pieces.items():
        ids, at = np.array([*encode(texts[doc_id] or ""), 0], "<u4"), 0
        for i, (piece, start, length, crc) in enumerate(sorted(got)):
            assert (piece, start, crc) == (i, at, zlib.crc32(ids[at:at + length].tobytes())) and (not i or length == 64)
            at += length
        assert at == len(ids)
    total = sum(r.length for r in rows)
    assert len(places) <= -(-total // 64) + 2
    assert pack_documents(documents([]), ranks).count() == 0


def test_packed_tokens_equal_the_tokenizer_file(documents):
    # Made-up texts with the end mark of the vocabulary inside.
    texts = [t for t in ODD if t is None or len(t) < 1000] + ["a  <|endoftext|>  b", "<|endoftext|><|endoftext|>", "<|endof text|> it's\n"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_for_training(documents(list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_plan_is_optimal_where_pairs_must_match():
    # 60 + 40 and 55 + 45 fill sequences; putting 45 beside 40 and 10 does not.
    plan = plan_fillings({60: 5, 40: 5, 55: 3, 45: 3, 10: 0}, 100)
    assert sum(f.times for f in plan) == 8
    assert sum(f.times for f in plan_fillings({6: 3, 5: 2, 4: 2, 3: 2, 2: 1}, 10)) == 5


def test_very_long_white_space_is_packed(documents, ranks):
    """Runs that the library's pattern matcher gives up on; ids equal those of the corpus encoder."""
    texts = ["\n" * 2_000_000, "a  b" + " " * 1_200_000 + "x  ", "\t" * 1_100_000 + "\n\u2003é", "plain"]
    docs = documents(list(enumerate(texts)))
    own = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encode_documents(docs, ranks).collect()}
    got = {r.doc_id: TextEncoder(ranks, {}).encode(texts[r.doc_id]) for r in docs.collect()}
    assert got == own
    packed = pack_documents(docs, ranks).collect()
    assert {i: sum(r.length for r in packed if r.doc_id == i) for i in own} == {i: len(ids) + 1 for i, ids in own.items()}


def test_every_filling_wastes_as_little_as_any_could():
    rng = random.Random(6)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(rng.randrange(1, 6))}
        left = Counter(counts)
        for filling in plan_fillings(counts, 30):
            for _ in range(filling.times):
                first = max(n for n, c in left.items() if c)
                rest = [n for n, c in (left - Counter([first])).items() for _ in range(c)]
                sums = {0}
                for n in rest:
                    sums |= {s + n for s in sums if s + n <= 30 - first}
                assert sum(n * k for n, k in filling.parts) == first + max(sums)
                left -= Counter(dict(filling.parts))
        assert not +left
