"""Word by word encoding against the tokenizer on whole texts.  All texts are made up for the tests."""

import os
import random

from tokenizers import Tokenizer

from featurecast.llm.token_files import WordwiseEncoder


def test_ids_are_those_of_whole_texts_also_with_special_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(4)
    pieces = ["word", " ", "  ", "<|endoftext|>", "<|endoftext", "|>", "\n", "\t", "don't", "42", "é", "\u00a0", "..."]
    texts = ["", "<|endoftext|>", *("".join(draw.choices(pieces, k=draw.randrange(1, 12))) for _ in range(2000))]
    tokenizer = Tokenizer.from_file(path)
    expected = [encoded.ids for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert any(50256 in ids for ids in expected)
    assert [ids.tolist() for ids in WordwiseEncoder(path).encode(texts)] == expected
