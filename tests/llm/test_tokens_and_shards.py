import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsentry.llm.encoders import byte_level_encoder, piece_counter, tokenizer_path
from flowsentry.llm.packing import SequencePlan, pack_documents
from flowsentry.llm.sharding import shuffled_shards
from flowsentry.llm.token_counts import count_tokens

ODD_TEXT = st.lists(st.sampled_from(["a", "b", " ", "  ", "\n", "\t", "é", "'s", "12", "<|endoftext|>", "▁", "<s>", "的", " ", "word", "."])).map("".join)


@pytest.fixture(scope="module")
def libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


@settings(max_examples=500, deadline=None)
@given(text=ODD_TEXT)
def test_word_memory_gives_the_tokens_of_the_whole_text(libraries, text):
    byte_level, pieces = libraries
    ids = byte_level_encoder(tokenizer_path("byte_bpe_50k.json"))(text)
    assert np.frombuffer(ids, "<u4").tolist() == byte_level.encode(text, add_special_tokens=False).ids
    assert piece_counter(tokenizer_path("piece_bpe_32k.model"))(text) == len(pieces.encode(text))


def place_pieces(lengths, capacity):
    """Sequence and offset of each piece, and the number of sequences."""
    plan = SequencePlan(np.bincount(lengths, minlength=capacity + 1), capacity)
    rank = np.array([np.sum(lengths[:i] == n) for i, n in enumerate(lengths)])
    return *plan.place(lengths, rank), plan.sequences


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_pieces_fill_sequences_without_gaps(lengths):
    sequence, offset, used = place_pieces(np.array(lengths), 20)
    by = defaultdict(list)
    for n, s, o in zip(lengths, sequence.tolist(), offset.tolist(), strict=True):
        by[s].append((o, n))
    assert len(by) == used
    for pieces in by.values():
        ends = 0
        for o, n in sorted(pieces):
            assert o == ends
            ends += n
        assert ends <= 20


def test_exact_combinations_leave_no_gap():
    lengths = np.array([12, 5, 3] * 50 + [11, 9] * 30 + [20] * 7)
    assert place_pieces(lengths, 20)[2] == lengths.sum() // 20


def test_packed_pieces_give_the_documents_back(spark):
    texts = [None, "", "one two", "long text, " * 900, "one two"]
    df = spark.createDataFrame([(i if i != 4 else 2, t, i) for i, t in enumerate(texts)], "id long, text string, piece int").where("id <> 2 or piece = 2")
    encode = byte_level_encoder(tokenizer_path("byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in pack_documents(df, "id", "text").collect():
        found[r.id].append((r.piece, r.start, bytes(r.ids)))
    for i in range(4):
        pieces = sorted(found[i])
        assert b"".join(p[2] for p in pieces) == encode(texts[i] or "") + np.array([2], "<u4").tobytes()
        assert [p[1] for p in pieces] == np.cumsum([0, *(len(p[2]) // 4 for p in pieces[:-1])]).tolist()
        assert all(len(p[2]) == 4096 for p in pieces[1:])
    assert pack_documents(df.limit(0), "id", "text").count() == 0


def test_packing_does_not_depend_on_how_documents_lie_over_partitions(spark):
    # Short documents lie in other partitions than the long ones that they complete.
    df = spark.range(2000).select("id", F.repeat(F.lit("a "), (F.col("id") % 900 + 10).cast("int")).alias("text"))
    rows = pack_documents(df.repartitionByRange(40, F.length("text")), "id", "text").select("id", F.expr("octet_length(ids) div 4").alias("n"), "sequence_id", "offset").collect()
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.n))
    for pieces in by.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
        assert sum(pieces[-1]) <= 1024
    assert len({r.id for r in rows}) == 2000
    assert len(by) <= 1.005 * -(-sum(r.n for r in rows) // 1024)


def test_shards_hold_every_row_once_in_random_order(spark):
    df = spark.range(1000).select(F.when(F.col("id") > 600, F.col("id")).alias("id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"), F.lit(7).alias("slot"), F.lit("b").alias("bucket"))
    rows = shuffled_shards(df, 3, ["id"], F.length("text"), bucket_bytes=5000).collect()
    assert sorted((r.id or -1, r.text, r.bucket) for r in rows) == sorted((r.id or -1, r.text, r.bucket) for r in df.collect())
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(3)]
    assert [len(s) for s in slots] in ([334, 333, 333], [333, 334, 333], [333, 333, 334])
    assert all(s == list(range(len(s))) for s in slots)
    order = [r.id for r in sorted(rows, key=lambda r: (r.shard, r.slot)) if r.id]
    assert order != sorted(order)
    assert shuffled_shards(df.limit(0), 3, ["id"], F.length("text")).count() == 0


def test_counts_are_reused_from_the_cache(spark, scratch):
    cache = os.path.join(scratch, "cache")
    df = spark.createDataFrame([(1, "one two"), (2, "one two"), (2, "one two"), (3, None), (4, ""), (5, "x " * 50000)], "text_digest long, text string")
    found = [(r.text_digest, r.n_tokens) for r in count_tokens(df, "text", cache).collect()]
    count = piece_counter(tokenizer_path("piece_bpe_32k.model"))
    assert sorted(found) == [(1, count("one two")), (2, count("one two")), (2, count("one two")), (3, 0), (4, 0), (5, count("x " * 50000))]
    assert spark.read.parquet(cache).count() == 3
    # A stored count is taken as it is: nothing is encoded again.
    more = spark.createDataFrame([(6, "new"), (7, "one two")], "text_digest long, text string")
    assert count_tokens(more, "text", cache).count() == 2
    assert spark.read.parquet(cache).count() == 4
    assert count_tokens(df.limit(0), "text", cache).count() == 0


def test_an_unsuitable_vocabulary_is_refused():
    with pytest.raises(ValueError):
        byte_level_encoder(tokenizer_path("word_bpe_49k.json"))
