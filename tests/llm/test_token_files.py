import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tradeflow.llm import token_files
from tradeflow.storage import new_work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PLAIN = Tokenizer.from_file(TOKENIZER)
with open(TOKENIZER, encoding="utf-8") as definition:
    ENCODER = token_files.WordEncoder(definition.read())


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), min_size=1, max_size=300))
def test_blocks_give_back_their_ids(ids):
    block = token_files.packed_block(np.array(ids, np.uint32))
    assert token_files.unpacked_block(b"before" + block, 6).tolist() == ids


def test_rare_large_ids_do_not_widen_a_block():
    ids = np.array([7] * 4000 + [2**31], np.uint32)
    assert len(token_files.packed_block(ids)) < 30


def test_any_stretch_of_a_file_can_be_read():
    draw = random.Random(1)
    ids = np.array([draw.randrange(49_000) for _ in range(3 * token_files.BLOCK + 5)], np.uint32)
    file = token_files.TokenFile(token_files.file_content(ids, [3, None, 9], [10, 0, len(ids) - 10], (2, 1)) + b"\n")
    assert (file.place, file.documents) == ((2, 1), [3, None, 9])
    for start, stop in [(0, 0), (0, 5), (8191, 8193), (20_000, len(ids)), (0, len(ids))]:
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert [(n, s, len(i)) for n, s, i in file.each_document()] == [(3, 0, 10), (None, 10, 0), (9, 10, len(ids) - 10)]


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(st.text(alphabet="aaΣs'\u0301é   \u3000\t\n\x1c\xa0.,!#5中<|endoftext|>ZİtTǅ한\u1112\u1161ʰª²", max_size=40))
def test_words_encode_as_their_text(text):
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("ids_in_file", [50, 1 << 24])
def test_documents_come_back_from_their_files(spark, odd_documents, documents, ids_in_file):
    docs = odd_documents.union(documents(*((i, f"Text {i}, it's <|endoftext|> number {i * i}") for i in range(90, 10, -1))))
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs.repartition(5), TOKENIZER, folder, ids_in_file=ids_in_file)
    found = token_files.read_token_files(spark, folder, token_files.ids_checksum, "ids_crc32").collect()
    expected = {}
    for r in docs.collect():
        ids = [*PLAIN.encode(r.text or "", add_special_tokens=False).ids, 1]
        expected.setdefault(r.doc_id, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    begin = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == begin
        expected[r.doc_id].remove((r.n_tokens, r.ids_crc32))
        begin += r.n_tokens
    assert not any(expected.values())
    in_order = [r.doc_id or -1 for r in sorted(found, key=lambda r: r.start)]
    assert in_order == sorted(in_order)


def test_no_documents(spark, documents):
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(documents((1, "a")).limit(0), TOKENIZER, folder)
    assert token_files.read_token_files(spark, folder, token_files.ids_checksum, "ids_crc32").count() == 0
