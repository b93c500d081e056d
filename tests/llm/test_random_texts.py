"""Token ids of many random texts against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewright.llm.token_files import byte_encoder
from tablewright.llm.word_bpe import read_definition, word_bpe

PARTS = ["<|endoftext|>", "<|endoftext|>", "end.", "a", "I'll", "Été", "ré", "漢字", "12", "“", "…", "x_y", "Σ", "İ", "e\u0301", "\u0301", " ", " ", "  ", "\n", "\n\n", "\t", "\r", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u202f", "\u205f", "\u3000", "\u200b", "\ufeff", "<|", "|>", "\0"]


@pytest.mark.parametrize("kind", ["byte", "word"])
def test_random_texts_equal_the_library(kind):
    path = os.path.join(os.environ["TOKENIZER_DIR"], {"byte": "byte_bpe_50k.json", "word": "word_bpe_49k.json"}[kind])
    library, definition = Tokenizer.from_file(path), read_definition(path)
    encoder = byte_encoder(definition) if kind == "byte" else word_bpe(definition).encoder()
    draw = random.Random(8)
    texts = ["", None, "end.\n\n<|endoftext|>next", "x" * 3000, " " * 3000, "word " * 3000]
    texts += ["".join(draw.choice(PARTS[draw.choice([0, 2]) :]) for _ in range(draw.randrange(25))) for _ in range(20_000)]
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for size in (len(texts), 997):
        for k in range(0, len(texts), size):
            ids, offsets = encoder.texts(pa.array(texts[k : k + size]))
            got = [x.tolist() for x in np.split(ids, offsets[1:-1])]
            for text, a, b in zip(texts[k:], got, want[k:], strict=False):
                assert a == b, repr(text)
