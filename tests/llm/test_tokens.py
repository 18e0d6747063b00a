import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from editsurge.llm import packing, tokenfiles
from editsurge.llm.tokens import ChunkEncoder, load_encoder
from editsurge.session import fresh_dir

TEXTS = [None, "", " ", "one", "two  spaces and\nlines \n x  \n", " lead 'it's' 12.5% <|endoftext|> end ", "é ß ñ 漢字 🙂 " * 30,
         "word " * 5000, "a b\x1c c  d", "long" * 3000, "twin text", "twin text"]


def whole(name, text, end):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return [*t.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_like_whole_texts(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        encoder = ChunkEncoder(f.read())
    assert [a.tolist() for a in encoder.encode(TEXTS, 7)] == [whole(name, t, 7) for t in TEXTS]


def test_packing_places_every_id_once_without_padding(spark):
    name = "byte_bpe_50k.json"
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, start string")
    encoder = load_encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = packing.pack_documents(docs.repartition(2), encoder, longest=256, shortest=32).collect()
    by_doc, by_window = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_doc.setdefault(r.id, []).append(r)
        by_window.setdefault(r.sequence_id, []).append(r)
    for i, t in enumerate(TEXTS * 3):
        parts = sorted(by_doc[i if i else None], key=lambda r: r.start)
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == whole(name, t, 1)
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
    for w in by_window.values():
        w.sort(key=lambda r: r.offset)
        assert [r.offset for r in w] == np.cumsum([0, *[r.length for r in w]])[:-1].tolist()
        assert sum(r.length for r in w) == w[0].window <= 256 and w[0].window.bit_count() == 1
    assert sum(w[0].window < 32 for w in by_window.values()) <= 2 * 5
    assert packing.pack_documents(docs.limit(0), encoder).count() == 0


def test_token_files_give_back_every_document(spark):
    name = "word_bpe_49k.json"
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoder = load_encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    folder = tokenfiles.write_token_files(docs, encoder, fresh_dir(spark, "token-files"), width=64)
    rows = sorted(tokenfiles.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    before = 0
    for i, (r, t) in enumerate(zip(rows, TEXTS, strict=True)):
        want = whole(name, t, 2)
        assert (r.id, r.start, r.n_tokens) == (i if i else None, before, len(want))
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        before += len(want)
    crc = spark.createDataFrame([(rows[-1].ids,)], "b binary").select(F.crc32("b")).first()[0]
    assert crc == zlib.crc32(rows[-1].ids)
    file = spark.read.parquet(f"{folder}/manifest").orderBy("part").first()
    reader = tokenfiles.TokenFile(f"{file.file}.arrow")
    n = file.n_tokens
    last, mask = reader.row((n - 1) // 64)
    assert sum(mask.to_pylist()) == (n - 1) % 64 + 1 and last.base is not None
    assert reader.tokens(0, n).tolist()[:64] == reader.row(0)[0].tolist()
    empty = tokenfiles.write_token_files(docs.limit(0), encoder, fresh_dir(spark, "token-files"))
    assert tokenfiles.read_token_files(spark, empty).count() == 0
