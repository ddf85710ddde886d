import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cadence.llm import packing
from cadence.llm.packing import combinations, pack_documents, solve_counts
from cadence.llm.queries import tokenizer_path
from corpus import ODD_TEXTS, prose


def test_pieces_hold_every_token_once_in_full_sequences(spark, monkeypatch):
    texts = [*ODD_TEXTS, "<|endoftext|> it's  1234\n\n", *(prose(i, 11 * i) for i in range(1, 220)), prose(9, 9000)]
    own = Tokenizer.from_file(tokenizer_path())
    wanted = {i: [*own.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    got = pack_documents(docs.coalesce(2), tokenizer_path()).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and r.doc_tokens == len(wanted[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
        assert r.length == len(r.token_ids) // 4 > 0
        sequences[r.sequence_id].append((r.offset, r.length))
    assert ids == wanted
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        size = sum(n for _, n in parts)
        assert size <= 2048 and size & (size - 1) == 0
    assert pack_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_long_runs_of_white_space_keep_their_tokens():
    with open(tokenizer_path()) as file:
        tokenizer = packing.load_tokenizer(file.read())
    own = Tokenizer.from_file(tokenizer_path())
    runs = [" " * 10_000, "\n" * 10_001, " \t\r\n\u3000\xa0" * 3000, " " * 1_000_000]
    for run in runs:
        for text in (run, f"a{run}", f"{run}b 1", f"a {run}\x1c.", f"a{run}<|endoftext|>{run}b", f"{run}é{run}"):
            ids = own.encode(text, add_special_tokens=False).ids
            assert packing.tokenize(tokenizer, text, 1).tolist() == [*ids, 1]


def test_small_blocks_carry_over(monkeypatch):
    pieces = [packing.Piece(i, 0, n, np.arange(n, dtype="<u4")) for i, n in enumerate([700, 900, 30, 2000, 2047, 1, 1348] * 9)]
    full, rest = packing.pack_block(pieces, 2048)
    assert all(sum(len(p.ids) for p in s) == 2048 for s in full)
    assert sum(len(p.ids) for p in rest) < 2048
    assert sum(len(p.ids) for s in [*full, rest] for p in s) == sum(len(p.ids) for p in pieces)


def test_least_squares_finds_an_exact_mix():
    a = combinations().astype(float)
    assert set((np.arange(1, 65) @ a).tolist()) == {64.0}
    x = np.zeros(a.shape[1])
    x[[3, 70, 500]] = 40, 25, 60
    found = solve_counts(a, a @ x)
    assert (found >= 0).all() and np.abs(a @ found - a @ x).max() < 1e-6


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    """Stages in order over made-up documents: junk, copies, a leaked item and an address."""
    item = prose(77, 40)
    good = [prose(i, 120) for i in range(60)]
    junk = [" ".join(w + "###" for w in prose(100 + i, 120).split()) for i in range(60)]
    texts = [*good, *junk, good[0], f"{prose(300, 90)} {item}", f"write to ann@mail.example.com {prose(301, 90)}", None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {*range(60), 122} <= packed
    assert not packed & {*range(60, 120), 120, 121}
    hidden = corpus_pipeline.hide_personal_data(spark, docs, str(tmp_path)).where("doc_id = 122").first()
    assert "[EMAIL]" in hidden.text and hidden.n_chars == len(hidden.text)
    assert os.path.exists(tokenizer_path())
