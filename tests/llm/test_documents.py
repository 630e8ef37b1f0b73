"""Operators over documents against brute force, on small rows made up for the tests."""

import os
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationstats.llm.contamination import contamination
from stationstats.llm.language import LanguageModel, Lattice, Pieces, fit_languages, letter_words, vocabulary, with_language
from stationstats.llm.near_duplicates import Similarity, near_duplicates
from stationstats.llm.packing import near_equal, pack_lengths, packed
from stationstats.llm.quality import fit_quality, quality_scores
from stationstats.llm.words import smaller_batches

SCHEMA = "doc_id bigint, text string, lang string, row string"
rng = random.Random(5)
VOCABULARY = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("an", "el", "ir", "om", "u", "é")]


def prose(words):
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Unusual texts, exact and near copies, and many documents that share most of their words."""
    base, shared = prose(200), prose(60)
    near = [" ".join(w if rng.random() > 0.004 else "x" for w in base.split(" ")) for _ in range(60)]
    crowd = [shared + " " + prose(25) for _ in range(60)]
    return [None, "", " \n\t", "one", "ONE", "two words", "Two  Words", "a b c", base, base.upper(), *near, *crowd, prose(30_000), "\x00 \x85   é"]


def word_lists(texts, pattern):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    return [re.findall(pattern, t) for t in lower]


@pytest.mark.parametrize("like", [Similarity(), Similarity(shingle=3, percent=85, depth=5), Similarity(crowded=4, block_bytes=3000)])
def test_near_duplicates_equal_brute_force(spark, texts, like):
    sets = []
    for words in word_lists(texts, r"[^\x20\x09-\x0D]+"):
        k = min(like.shingle, max(len(words), 1))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)})
    leader = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b]):
            low, high = sorted((leader[a], leader[b]))
            leader = [low if x == high else x for x in leader]
    docs = spark.createDataFrame([(i, t, None, "r") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in near_duplicates(docs, like).collect()}
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(leader))
    assert all(r.n_shingles == len(sets[i]) and r.kept == (leader[i] == i) for i, r in found.items())


def test_contamination_equals_brute_force(spark, texts):
    items = [(1, texts[8]), (2, " ".join(texts[-2].split(" ")[500:517])), (3, "two words"), (4, None), (5, "é"), (6, "..."), (None, "one"), (1, texts[8])]
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for (item, _), words in zip(items, word_lists([t for _, t in items], word)):
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add("" if item is None else str(item))
    docs = spark.createDataFrame([(i, t, None, "r") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in contamination(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    for i, words in enumerate(word_lists(texts, word)):
        hit, names = set(), set()
        for size in range(1, 11):
            for k in range(len(words) - size + 1):
                if known := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= known
        r = found[i]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(words), len(hit), sorted(names), bool(hit))


def test_packing_keeps_every_id_once(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    # Made-up texts with the strings of special tokens, whole, in capitals and cut in two.
    special = ["a <|ENDOFTEXT|> b<|endoftext|>C <|endoftext|><|ENDOFTEXT|>", "<|ENDOFTEXT|><|endoftext|> <|startoftext|> <|endof", "text|>"]
    texts = [*texts, *special, "<|endoftext|> It's ÜBER 12,5 ΣΑΣ 你好 \x1c x", "é ǅ"]
    docs = spark.createDataFrame([(i, t, None, "r") for i, t in enumerate(texts)], SCHEMA).coalesce(2)
    rows = packed(docs, path, capacity=256, with_ids=True).collect()
    ids, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += r.ids
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert ids == {i: whole.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert max(ends.values()) <= 256 and sum(256 - x for x in ends.values()) < 2 * 3 * 256


def test_near_equal_partition():
    sizes = [rng.randint(1, 1000) for _ in range(400)]
    bins = near_equal(sizes, 20)
    loads = [sum(sizes[i] for i in items) for items in bins]
    assert sorted(i for items in bins for i in items) == list(range(400)) and max(loads) - min(loads) < 20
    assert pack_lengths([], 8) == [] and pack_lengths([8, 16], 8) == [[(0, 0, 8)], [(1, 0, 8)], [(1, 8, 8)]]


@pytest.mark.parametrize("sizes", [[1200] * 300, [2100] * 100, [4095] * 9, [1], [4000, 4000, 100], None])
def test_window_count_rises_until_all_fit(sizes):
    sizes = sizes or [rng.randint(1, 3000) for _ in range(900)]
    least = -(-sum(sizes) // 4096)
    dealt = near_equal(sizes, least)
    packs = pack_lengths(sizes, 4096)
    assert max(sum(x[2] for x in pack) for pack in packs) <= 4096
    assert least <= len(packs) <= least + max(1, least // 50)
    if least > 1 and max(sum(sizes[i] for i in items) for items in dealt) > 4096 and len({x[0] for pack in packs for x in pack}) == sum(map(len, packs)):
        assert len(packs) > least  # no document was cut, so the count rose
    places = sorted(x for pack in packs for x in pack)
    ends = {}
    for item, start, length in places:
        assert start == ends.get(item, 0) and length > 0
        ends[item] = start + length
    assert [ends[k] for k in range(len(sizes))] == sizes


def test_quality_and_language_on_held_out_rows(spark, test_data_dir):
    docs = spark.read.parquet(str(test_data_dir / "sf0.01/documents.parquet"))
    labels = spark.read.parquet(str(test_data_dir / "sf0.01/labels.parquet"))
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    scored = quality_scores(docs, fit_quality(docs, labels, part != 0)).where(part == 0).join(labels, "doc_id")
    right = scored.select(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int").alias("right")).agg(F.avg("right")).first()[0]
    assert right > 0.95
    model = fit_languages(docs, part != 0, vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    found = with_language(docs, model).where(part == 0)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None, None, "a"), (2, "12 !", None, "b"), (3, "a" * 5000, None, "c")], SCHEMA)
    assert [r.lang_pred == "und" for r in with_language(odd, model).orderBy("doc_id").collect()] == [True, True, False]
    assert quality_scores(odd, fit_quality(docs, labels.limit(0), part != 0)).count() == 3


def test_long_pieces_count_in_segmentations():
    word = "implementation"
    pieces = Pieces.of([word, "▁" + word, "▁"])
    codes, first, end, _ = letter_words(pa.array([word]))
    reach = Lattice(codes, first, end - first, pieces).forward(np.full((len(pieces.hashes) + 1, 1), 0.5))
    assert reach[len(word), 0, 0] == 0.5 + 0.5 + 0.5 ** len(word)


def test_long_runs_of_letters_count_all_segmentations():
    pieces = Pieces.of(["a", "b", "ab", "ba", "abba", "▁a", "▁ab", "bab" * 4])
    chance = np.array([[rng.uniform(0.01, 0.2) for _ in range(2)] for _ in range(len(pieces.hashes) + 1)])
    model = LanguageModel(["x", "y"], pieces, chance)
    known = {"a": 0, "b": 1, "ab": 2, "ba": 3, "abba": 4, "▁a": 5, "▁ab": 6, "bab" * 4: 7}
    share = {piece: chance[np.flatnonzero(pieces.order == k)[0]] for piece, k in known.items()}
    texts = ["".join(rng.choice(["a", "b", "c", "bab" * 4]) for _ in range(n)) for n in (3, 25, 60, 90, 800)]
    codes, first, end, text = letter_words(pa.array([texts[0], None, *texts[1:], "ab ba"]))
    scores = model.word_scores(codes, first, end, text)
    for number, word in zip((0, 2, 3, 4, 5), texts):
        reach = [np.ones(2)]  # scaled by 2 for each letter
        for stop in range(1, len(word) + 1):
            total = np.zeros(2)
            for start in range(max(0, stop - 12), stop):
                part = word[start:stop]
                pieces_here = [share.get(part, chance[-1] if len(part) == 1 else 0)] + ([share.get("▁" + part, 0)] if not start else [])
                total = total + reach[start] * sum(pieces_here) * 2.0 ** len(part)
            reach.append(total)
        assert np.allclose(scores[text == number].sum(axis=0), np.log(reach[-1]) - len(word) * np.log(2))


def test_dealing_many_short_items_takes_little_memory():
    sizes = [20 + k % 7 for k in range(3000)]
    tracemalloc.start()
    bins = near_equal(sizes, 512)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(i for items in bins for i in items) == list(range(3000))
    assert peak < 8e6  # an array of 512 numbers for each item would take 12 MB, and there are two


def test_a_batch_is_gone_before_the_next_is_read():
    held = []

    def batches():
        for _ in range(3):
            held.append(pa.total_allocated_bytes() - before)
            yield pa.RecordBatch.from_arrays([pa.array(["word " * 1000] * 1000)], ["text"])

    before = pa.total_allocated_bytes()
    for part in smaller_batches(batches(), 0, 1 << 20):
        assert part.num_rows
        del part
    assert len(held) == 3 and max(held) < 1e6


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert near_duplicates(docs).count() == 0 and contamination(docs, items).count() == 0
    assert fit_languages(docs, F.lit(True), ["a"]).languages == []
