import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from martforge.llm import bpe
from tests.llm.helpers import documents

# made-up text pieces with odd blanks, digits, scripts and the special token's string
PIECES = ["a", "b", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "é", "é", "1", "²", "'s", "'",
          "<|endoftext|>", "<|endo", "😀", "中", "_", "\x00", "​", "aaaa", "The", "tion"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_equals_the_tokenizers_library(reference):
    codec = bpe.Codec(bpe.read_vocabulary())
    rng = random.Random(7)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 15))) for _ in range(3000)]
    texts.append("x" * 50_000 + "ab" * 20_000)
    encoded = codec.encode(texts)
    expected = reference.encode_batch(texts, add_special_tokens=False)
    for text, ids, other in zip(texts, encoded, expected):
        assert np.frombuffer(ids, "<u4").tolist() == other.ids, text
        assert codec.decode(ids) == text


def test_frame_with_null_empty_repeated_and_clashing_columns(spark, reference):
    frame = documents(spark, {1: None, 2: "", 3: "Hello  world\n", 4: "Hello  world\n"}).selectExpr(
        "*", "'x' as key", "1 as token_ids", "2 as decoded")
    rows = {r.doc_id: r for r in bpe.encode_texts(frame, bpe.read_vocabulary()).collect()}
    assert [rows[i].decoded for i in (1, 2, 3, 4)] == ["", "", "Hello  world\n", "Hello  world\n"]
    assert np.frombuffer(rows[3].token_ids, "<u4").tolist() == reference.encode("Hello  world\n").ids
    assert len(rows[1].token_ids) == 0
    assert bpe.encode_texts(frame.limit(0), bpe.read_vocabulary()).count() == 0
