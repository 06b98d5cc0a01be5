"""Token counts, against encoding every text in one piece."""

import os
import random

import pytest
from tokenizers import Tokenizer

from friendmesh.llm.tokens import count_tokens

# Pieces that word splitters treat differently, put together at random for the test.
PIECES = ["  ", " ", "\xa0", "　", "́", "\x85", "\x1f", "\n", "\t", "é", "ß ", "×", "中", "日本 ", "a", "b1", "123", "A", "I'll", "'s", "'", "’s", ".", ",", "?", "!?", "<|endoftext|>", "<|", "|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_whole_encoding(spark, name):
    rng = random.Random(name)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(3000)] + ["word " * 100_000, "x" * 5000, "", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encodings = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    expected = {(i, len((t or "").encode()), len(e)) for i, (t, e) in enumerate(zip(texts, encodings, strict=True))}
    assert {tuple(r) for r in count_tokens(docs, name, batch_bytes=5000).collect()} == expected
    assert count_tokens(docs.limit(0), name).count() == 0
