"""Token files: ids equal the tokenizer's own, exact round trips, damaged files."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from bourse.llm import range_coder, token_files
from bourse.llm.batches import tokenizer_file

ODD = ["", " ", "a", "a  b", "a \n b", "tail ", "\n lead", "it's 3.50 don't", "x y  z", "梦 \U0001f600é", "a\x1c b \x1cc", "w" * 5000,
       "a\t\t b   c", " a", "  a"]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file("byte_bpe_50k.json").decode()


def test_coder_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 63, 129, 1000, 30_000):
        for alphabet, ids in ((50257, rng.integers(0, 50257, n)), (2, rng.integers(0, 2, n)), (1, np.zeros(n, int)),
                              (50257, np.tile([5, 9, 50256], n)[:n]), (999, rng.zipf(1.4, n) % 999)):
            assert (range_coder.decode(range_coder.encode(ids, alphabet), n, alphabet) == ids).all()
    repeated = np.tile(rng.integers(0, 50257, 200), 400)
    assert len(range_coder.encode(repeated, 50257)) < len(repeated) / 2


def test_words_give_the_ids_of_the_whole_text(definition):
    rng = random.Random(2)
    plain = Tokenizer.from_str(definition)
    texts = ODD + ["".join(rng.choices(["a", "b's", " ", " ", "\n", "9", ".", "é", " ", "\x1f", "word"], k=rng.randint(0, 20))) for _ in range(3000)]
    ids, sizes = token_files.WordTokenizer(definition).encode(texts)
    cuts = np.cumsum(sizes)
    for text, a, b in zip(texts, cuts - sizes, cuts, strict=True):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_are_cut_where_the_tokenizer_cuts(definition, monkeypatch):
    rng = random.Random(4)
    plain, tokenizer = Tokenizer.from_str(definition), token_files.WordTokenizer(definition)
    monkeypatch.setattr(token_files, "MAX_PIECES", 3000)
    parts = [*" \n\t\r'.,-(5", "  ", "\n\n", "'s", "'re", "Word", "été", "слово", "2×3÷4", "\u00a0", "\u3000", "e\u0301", "½", "梦", "\x0b", "\x85", "<|endoftext|>"]
    for _ in range(8):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(1500)]
        ids, sizes = tokenizer.encode(texts)
        cuts = np.cumsum(sizes)
        for text, a, b in zip(texts, cuts - sizes, cuts, strict=True):
            assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_known_words_are_not_tokenised_again(definition):
    tokenizer = token_files.WordTokenizer(definition)
    tokenizer.encode(["So a word, and another; so on."])
    tokenizer.tokenizer = tokenizer.plain = None
    ids, _ = tokenizer.encode(["So another, a word; and so on, and on."])
    assert ids.tolist() == Tokenizer.from_str(definition).encode("So another, a word; and so on, and on.").ids


def test_files_come_back_in_order(spark, definition, scratch):
    rng = random.Random(3)
    rows = [(i * 3, " ".join(rng.choices(["one", "two", "Three", "\n"], k=rng.randint(0, 90)))) for i in range(400)]
    rows += [(1_000 + i, t) for i, t in enumerate(ODD)] + [(7, None), (None, "no id"), (9, "again"), (9, "again")]
    rng.shuffle(rows)
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), f"{scratch}/t", definition, block_ids=900)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/t").collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_str(definition), 0
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in got] == [k for k, _ in rows]
    for (_, text), r in zip(rows, got, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.ids, r.start, r.n_tokens) == (ids, start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", definition)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_damage_is_noticed():
    block = token_files.write_block(0, 0, [1, None], np.array([600, 400]), np.arange(1000)) + b"\n"
    (_, _, doc_ids, _, ids), = token_files.read_blocks(block)
    assert doc_ids == [1, None] and (ids == np.arange(1000)).all()
    broken = bytearray(block)
    broken[-300] ^= 4
    with pytest.raises(ValueError, match="checksum"):
        list(token_files.read_blocks(bytes(broken)))
