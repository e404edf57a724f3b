import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from campaignlake.llm.packing import pack_pieces, plan_sequences, token_pieces
from campaignlake.llm.token_counts import count_tokens

# Made up for the test: plain and accented prose, contractions, white space, other scripts, a special token's string.
TEXTS = [
    None, "", " ", "\n\n  x", "It's  the dog's 42nd day!\n\tWe'll see...  ", "Ça été où straße œuvre №5", "Привет мир 你好 é",
    "a<|endoftext|>b <|startoftext|> c", "tab\x1cfile\x85line\xa0end", "don'T STOP 1234 ''' ---", "!'sabc x'LLama 're' 'd ''ll '", "×3÷2 İstanbul ÉTÉ ŒUVRE œuvre a1b2", "word " * 5000, "x" * 3000, "It's  the dog's 42nd day!\n\tWe'll see...  ",
]


@pytest.fixture
def docs(spark):
    rows = [(k, text, "other", 1) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, length int")


def tokenizer_text(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def test_counts_equal_the_library(docs):
    content = tokenizer_text("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    found = {r.doc_id: r for r in count_tokens(docs, content).collect()}
    for k, text in enumerate(TEXTS):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[k].n_bytes, found[k].n_tokens, found[k].over_limit) == (len((text or "").encode()), want, want > 512)
    assert count_tokens(docs.limit(0), content).count() == 0


def test_packing_is_an_exact_round_trip(docs):
    content = tokenizer_text("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    pieces = token_pieces(docs, content, 64)
    texts = defaultdict(dict)
    for r in pieces.collect():
        assert r.start == 64 * r.piece and r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
        texts[r.doc_id][r.piece] = r.ids
    for k, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(texts[k][p] for p in sorted(texts[k])) == b"".join(i.to_bytes(4, "little") for i in ids)
    packed = pack_pieces(pieces.drop("ids"), 64).collect()
    assert len(packed) == sum(map(len, texts.values()))
    check_places([(r.sequence_id, r.offset, r.length) for r in packed], 64)
    assert pack_pieces(pieces.limit(0), 64).count() == 0


def check_places(places, capacity):
    sequences = defaultdict(list)
    for sequence, offset, length in places:
        sequences[sequence].append((offset, length))
    for rows in sequences.values():
        at = 0
        for offset, length in sorted(rows):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(40))
def test_plan_places_every_piece_once_and_uses_few_sequences(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 64, 2048])
    top = rng.choice([capacity, capacity // 2, capacity // 3])
    counts = Counter(rng.randint(1, max(1, top)) for _ in range(rng.choice([1, 30, 3000])))
    placed, places = Counter(), []
    for p in plan_sequences(counts, capacity):
        assert p.first == placed[p.length]
        placed[p.length] = p.last
        for nth in range(p.last - p.first):
            places.append((p.sequence + nth // p.per_sequence, p.offset + nth % p.per_sequence * p.length, p.length))
    assert placed == counts
    used = check_places(places, capacity)

    gaps = []  # first fit, longest first, piece by piece
    for length in sorted(counts.elements(), reverse=True):
        k = next((k for k, gap in enumerate(gaps) if gap >= length), None)
        if k is None:
            gaps.append(capacity - length)
        else:
            gaps[k] -= length
    assert used <= len(gaps) * 1.02 + 1


