import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtside.llm.packing import pack_documents, plan_packing
from courtside.llm.text_arrays import text_chunks
from courtside.llm.tokens import PieceEncoder
from tests.llm.documents import ODD_TEXTS, frame, prose


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_encoder_matches_the_tokenizer(tokenizer_json):
    rng = random.Random(3)
    plain, encoder = Tokenizer.from_str(tokenizer_json), PieceEncoder(tokenizer_json)
    alphabet = "ab'sT re  \n\t ́ëÉ̈ΣσİŸ1２3\x1c\x85漢😀!?-…<| ×÷"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a<|endoftext|>b", "<|ENDOFTEXT|> it's 'll", "", None]
    with np.errstate(over="ignore"):
        for chunk in text_chunks(pa.array(texts), 5000):
            ids, begins = encoder.encode(chunk, 0)
            for i in range(chunk.rows):
                want = plain.encode(texts[chunk.first + i] or "", add_special_tokens=False).ids + [0]
                assert ids[begins[i]:begins[i + 1]].tolist() == want, texts[chunk.first + i]


def fill(plan, counts, capacity):
    """The sequences that a plan makes, each checked to be filled from 0."""
    sequences = {}
    for length, n in counts.items():
        where = plan.place(np.full(n, length), np.arange(n))
        for sequence, offset in zip(*(x.tolist() for x in where)):
            sequences.setdefault(sequence, []).append((offset, length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert sorted(sequences) == list(range(plan.sequences))
    return len(sequences)


def fewest(lengths, capacity):
    """Brute force: try every bin for every piece, longest first."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def search(i, gaps):
        if len(gaps) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(gaps)
            return
        for at in {g: j for j, g in enumerate(gaps) if g >= lengths[i]}.values():
            search(i + 1, [g - lengths[i] if j == at else g for j, g in enumerate(gaps)])
        search(i + 1, [*gaps, capacity - lengths[i]])

    search(0, [])
    return best[0]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=9))
def test_plans_are_near_the_optimum(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    used = fill(plan_packing(counts, 12), counts, 12)
    assert fewest(lengths, 12) <= used <= fewest(lengths, 12) + 1


def test_large_plans_waste_little():
    rng = random.Random(2)
    counts = {n: rng.randint(0, 2000) for n in range(1, 513)}
    used = fill(plan_packing(counts, 512), counts, 512)
    assert used <= 1.01 * sum(n * c for n, c in counts.items()) / 512


def test_documents_come_back_whole(spark, tokenizer_json):
    rng = random.Random(4)
    texts = ODD_TEXTS[:-1] + [prose(rng, "cc", rng.randint(1, 90)) for _ in range(60)]
    rows = list(enumerate(texts)) + [(3, "one")]
    packed = pack_documents(frame(spark, [(i, t, None, None) for i, t in rows]), tokenizer_json, 64).collect()
    plain = Tokenizer.from_str(tokenizer_json)
    pieces, sequences = {}, {}
    for r in packed:
        ids = np.frombuffer(r.token_ids, "<u4")
        assert len(ids) == r.length <= 64 and zlib.crc32(r.token_ids) == r.ids_crc32
        pieces.setdefault(r.doc_id, {})[r.piece] = (r.start, ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in rows:
        own = [pieces[i][n] for n in range(len(pieces[i]))]
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.concatenate([ids for _, ids in own]).tolist() == want
        assert [start for start, _ in own] == [64 * n for n in range(len(own))]
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
    assert pack_documents(frame(spark, []), tokenizer_json).collect() == []
