"""Token files: ids and places read back equal those of the tokenizers library, at any width of an id."""

import os
import zlib

import numpy as np
import pytest

from timecost.llm import token_files
from timecost.llm.word_lexicon import default_vocabulary, load

# Made-up texts; a quotation mark is the token whose id also ends documents.
TEXTS = ['say "so" "', None, "", " \n", "a b c", 'x" ' * 3000, "Été <|endoftext|> 42", "same", "same"]
SCHEMA = "doc_id long, text string, place string, task string"


def test_documents_read_back(spark, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_vocabulary())
    documents = spark.createDataFrame([(3 * i, t, "?", None) for i, t in enumerate(TEXTS)] + [(None, "nobody's", "?", None)], SCHEMA).repartition(3)
    token_files.write_token_files(documents, f"{scratch}/ids", 1, file_ids=500, block_ids=64)
    read = token_files.read_token_files(spark, f"{scratch}/ids")
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read.collect()}
    expected = {3 * i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    expected = {None: tokenizer.encode("nobody's", add_special_tokens=False).ids + [1]} | expected
    assert ids == expected
    start = 0
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.summarize(read).collect()}
    for doc_id, said in expected.items():
        assert found[doc_id] == (start, len(said), zlib.crc32(np.array(said, "<u4").tobytes()))
        start += len(said)


@pytest.mark.parametrize("width", [1, 7, 8, 15, 17, 32])
def test_any_stretch_of_ids(width, scratch):
    import pyarrow as pa

    ids = np.random.default_rng(width).integers(0, 1 << width, 1000).astype(np.uint32)
    content = token_files.build_file(ids, np.array([400, 0, 600]), pa.array([5, None, 7]), width, 64, 2, 90)
    assert len(content) < 1000 * width / 8 + 8 * (6 + 17 + 6) + 3 + 8
    with open(os.path.join(scratch, "one"), "wb") as f:
        f.write(content + b"\n")
    file = token_files.TokenFile(np.memmap(f.name, np.uint8, "r"))
    assert (file.task, file.before, file.ends.tolist(), file.doc_ids.to_pylist()) == (2, 90, [400, 400, 1000], [5, None, 7])
    for a, b in ((0, 1000), (63, 65), (64, 128), (999, 1000), (10, 10)):
        assert file.ids(a, b).tolist() == ids[a:b].tolist()


def test_forgotten_words_are_merged_again(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "KNOWN_WORDS", 1)
    encoder = token_files.Encoder(load(default_vocabulary()))
    texts = pa.array(["alpha beta", None, "beta gamma 12", "<|endoftext|>!"])
    first, again = encoder.encode(texts, 1), encoder.encode(texts, 1)
    assert first[0].tolist() == again[0].tolist() and first[1].tolist() == again[1].tolist() == [3, 1, 5, 3]


def test_no_documents(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    token_files.write_token_files(none, f"{scratch}/ids", 1)
    assert token_files.summarize(token_files.read_token_files(spark, f"{scratch}/ids")).count() == 0
