"""Texts are encoded few at a time, however many rows a batch has."""

import numpy as np
import pyarrow as pa
import pytest

from featurecast.llm import pieces


class OneIdPerText:
    """Stands in for a vocabulary and notes how many texts it gets together."""

    def __init__(self):
        self.sizes = []

    def encode(self, texts):
        self.sizes.append(len(texts))
        return np.zeros(len(texts), np.int32), np.ones(len(texts), np.int64)

    def count(self, texts):
        return self.encode(texts)[1]

    def decode(self, ids):
        return "a"


class Texts:
    """Hands back the function that would run in the tasks."""

    def mapInArrow(self, run, schema):
        return run


@pytest.mark.parametrize("job", [pieces.round_trip, pieces.encode_pieces, pieces.count_pieces])
def test_large_batches_are_encoded_in_slices(monkeypatch, job):
    model = OneIdPerText()
    monkeypatch.setattr(pieces, "piece_model", lambda file: model)
    monkeypatch.setattr(pieces, "_texts", lambda documents: Texts())
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(3000)), "text": ["a"] * 3000})
    found = pa.Table.from_batches(job(None, "")(iter([batch])))
    assert found["doc_id"].to_pylist() == list(range(3000))
    assert sum(model.sizes) == 3000 and max(model.sizes) <= 512
