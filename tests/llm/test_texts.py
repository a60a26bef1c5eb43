"""Operators on documents against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import decontamination, jobs, language_model, packing, resampling, secrets, shingle_join, toxicity, words

SCHEMA = "doc_id long, text string, id long, n_chars long"
ODD = [None, "", " \n\t", "one", "One", "a b c d", "a b c d", "é ñ   ü", "x " * 30_000, "\x00 \\ \" ' &lt;"]


def frame(spark, texts):
    """Documents with an extra column whose name clashes with an inner one."""
    return spark.createDataFrame([(i, t, 7, None) for i, t in enumerate(texts)], SCHEMA)


def prose(seed: int, n: int) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choice("etaoinsrdl") for _ in range(source.randint(2, 7))) for _ in range(n)]


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def changed(base: list[str], seed: int, n: int) -> list[str]:
    source, out = random.Random(seed), list(base)
    for k in source.sample(range(len(out)), n):
        out[k] = f"new{seed}x{k}"
    return out


def components(n, links):
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(1, 200)
    texts = [" ".join(changed(base, seed, seed % 9)) for seed in range(60)] + [" ".join(prose(s, 40)) for s in range(100, 120)]
    texts += [texts[3], texts[5].upper(), *ODD]
    sets = []
    for text in texts:
        found = tokens(text)
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    got = {r["id"]: r for r in shingle_join.near_duplicate_classes(frame(spark, texts)).collect()}
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == components(len(texts), links)


def test_blocks_of_many_short_near_copies_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "_links", lambda percent: lambda table: pa.table({"a": [0], "b": [table.num_rows]}))
    sets = spark.range(9_000).select("id", F.lit(10).cast("long").alias("n"), F.array(*[F.lit(k).cast("long") for k in range(9)], F.col("id") + 100).alias("shingles"))
    # At 95 percent none is similar to another, so every two blocks meet.
    joined = [r["b"] for r in shingle_join._class_links(sets, 0.2, 95).collect()]
    assert len(joined) >= 10 and max(joined) < 4_500
    # At 80 percent all are similar to the first, and no blocks meet.
    assert {(r["a"], r["b"]) for r in shingle_join._class_links(sets, 0.2, 80).collect()} == {(k, 0) for k in range(9_000)}


def test_near_duplicates_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_MEMBERS", 7)
    test_near_duplicates_equal_all_pairs(spark)


def test_packing_keeps_every_token(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    texts = [*ODD, "It's <|endoftext|> don’t x…. 12ab ”.b a×b é.", *(" ".join(prose(s, 30 * s)) for s in range(40))]
    pieces = packing.tokenised(frame(spark, texts), file, length=256)
    placed = packing.packed(pieces, length=256).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in placed if r["id"] == i), key=lambda r: r["piece"])
        ids = b"".join(r["ids"] for r in own)
        assert list(memoryview(ids).cast("I")) == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in own] == list(range(0, len(ids) // 4, 256))
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= -(-sum(r["length"] for r in placed) // 256) + 2


def test_few_open_sequences_close_the_fullest():
    at, offsets = packing.best_fit([6, 5, 4, 3], 10, most_open=1)
    assert (at, offsets) == ([0, 1, 2, 2], [0, 0, 0, 4]) or (at, offsets) == ([0, 1, 1, 2], [0, 0, 5, 0])


def test_benchmark_texts_are_found_with_words_replaced(spark):
    item, short = prose(7, 30), prose(8, 6)
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(short)), (2, None), (3, "")], "item_id long, text string")
    swapped = list(item)
    swapped[4] = swapped[15] = swapped[26] = "other"
    around = prose(9, 50)
    texts = [" ".join([*around, *item]), " ".join([*swapped, *around]).upper(), " ".join([*around, *short, *around]), " ".join(around), *ODD,
             " ".join(item[:8]), " ".join(item[:6] + around + item[6:12])]
    docs = frame(spark, texts)
    found = {(r["id"], r["item_id"]): (r["first_word"], r["n_words"], r["n_equal"]) for r in decontamination.passages(docs, benchmark).collect()}
    assert found == {(0, 0): (50, 30, 30), (1, 0): (0, 30, 27), (2, 1): (50, 6, 6)}
    clean = decontamination.without_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == list(range(3, len(texts)))


def test_an_excerpt_between_two_others_is_found(spark):
    item = prose(11, 59)
    texts = [" ".join([*prose(12, 45), *item[:15]]), " ".join(item[15:45]), " ".join([*item[45:], *prose(13, 66)])]
    docs, benchmark = frame(spark, texts).coalesce(1), spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = decontamination.passages(docs, benchmark).collect()
    assert sorted((r["id"], r["first_word"], r["n_words"]) for r in found) == [(0, 45, 15), (1, 0, 30), (2, 0, 14)]


@pytest.mark.parametrize("n", [10, 11, 12, 13])
def test_three_replaced_words_are_found_at_every_place(n):
    item, around = prose(14, n), prose(15, 20)
    texts = [" ".join([*around, *("other" if k in at else w for k, w in enumerate(item)), *around]) for at in combinations(range(n), 3)]

    def hashed(rows):
        return next(words.chunks(words.texts_of(pa.array(rows))))[2]

    index = decontamination.Index([5], [hashed([" ".join(item)]).hashes])
    assert list(index.hits(hashed(texts))) == [(i, 5, 20, n, n - 3) for i in range(len(texts))]


def test_repeated_words_take_time_in_proportion(spark):
    benchmark = spark.createDataFrame([(0, "x " * 400), (1, "a b " * 300 + "end"), (2, "a " * 12)], "item_id long, text string")
    docs = frame(spark, ["x " * 100_000, "a b " * 60_000, "x " * 12, " ".join(["x " * 5 + "y"] * 5_000), " ".join(prose(1, 50))])
    started = time.monotonic()
    found = {(r["id"], r["item_id"]): (r["first_word"], r["n_words"], r["n_equal"]) for r in decontamination.passages(docs, benchmark).collect()}
    assert found == {(0, 0): (0, 400, 400), (1, 1): (0, 601, 600), (3, 0): found[3, 0]}
    assert [r["doc_id"] for r in decontamination.without_passages(docs, benchmark).orderBy("doc_id").collect()] == [2, 4]
    assert time.monotonic() - started < 60


def test_passages_equal_all_alignments(spark):
    """Texts of few different words, so that passages, near misses and repeats are frequent."""
    source = random.Random(12)
    items = [[source.choice("abc") for _ in range(n)] for n in (4, 9, 10, 12, 13, 20, 40)]
    texts = [[source.choice("abc") for _ in range(source.choice([3, 9, 12, 25, 60]))] for _ in range(60)]
    expected = set()
    for (i, text), (k, item) in product(enumerate(texts), enumerate(items)):
        need = min(13, len(item))
        allowed = 3 if need >= 10 else 0
        if any(sum(x != y for x, y in zip(text[a : a + need], item[b : b + need])) <= allowed
               for a in range(len(text) - need + 1) for b in range(len(item) - need + 1)):
            expected.add((i, k))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    docs = frame(spark, [" ".join(t) for t in texts])
    assert {(r["id"], r["item_id"]) for r in decontamination.passages(docs, benchmark).collect()} == expected
    left = {r["doc_id"] for r in decontamination.without_passages(docs, benchmark).collect()}
    assert left == set(range(len(texts))) - {i for i, _ in expected}


#: Made-up credentials in every form that is searched, and strings that only look alike.
SECRET_TEXTS = ['Password = "abc123def" x', "token:abc secret=token:abcdefgh", "AKIA" + "A1" * 9, "AKIA" + "A1" * 7, "é" + "0af9" * 8, "0af9" * 5,
                "api_key=a.b/c+d=", "xK9fQ2mZ7pL4vT8wR1nB3c", "3f2b8a10-11aa-22bb-33cc-0123456789ab", "2024-01-01T00:00:00+00:00", "no-secret-in-this-long-name-here"]


def test_secrets_equal_a_plain_scan(spark):
    texts = [*ODD, *SECRET_TEXTS, " ".join(SECRET_TEXTS) * 3]
    got = {r["doc_id"]: r["secrets"] for r in secrets.with_secrets(frame(spark, texts)).collect()}
    patterns = [(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6), (r"AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    for i, text in enumerate(texts):
        plain = sorted((m.start(), k, m.end()) for k, (p, g, least) in enumerate(patterns) for m in re.finditer(p, text or "") if len(m[g]) >= least)
        assert [(s["start"], s["rank"], s["end"]) for s in got[i] if s["kind"] != "entropy"] == plain
    added = [texts[i] for i in got if i < len(ODD) + len(SECRET_TEXTS) and any(s["kind"] == "entropy" for s in got[i])]
    assert added == ["xK9fQ2mZ7pL4vT8wR1nB3c"]
    masked = {r["doc_id"]: r["text"] for r in secrets.without_secrets(frame(spark, texts)).collect()}
    assert masked[len(ODD)] == '[SECRET]" x' and [masked[i] for i in range(len(ODD))] == ODD


def test_long_strings_and_many_secrets_take_time_in_proportion(spark):
    source = random.Random(3)
    key = "".join(source.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/") for _ in range(400_000))
    texts = ["data:image/png;base64," + key, "z1" * 200_000, "abcdefghijklm1" * 30_000, "token=abcdef " * 20_000]
    started = time.monotonic()
    got = {r["doc_id"]: r["secrets"] for r in secrets.with_secrets(frame(spark, texts)).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in got[0]] == [("entropy", 22, 22 + len(key))]
    assert not got[1] and len(got[3]) == 20_000 and got[3][-1]["end"] == 13 * 20_000 - 1
    assert time.monotonic() - started < 60


def test_window_entropy(spark):
    row = spark.range(1).select(secrets.peak_entropy(F.lit("aaaaabcd"), 4), secrets.peak_entropy(F.lit("abababab"), 4)).first()
    assert row[0] == pytest.approx(2.0) and row[1] == pytest.approx(1.0)


def test_resampling_keeps_good_texts(spark):
    good = [" ".join(prose(s, 60)) for s in range(60)]
    bad = [" ".join(w + "$$$" for w in prose(s, 60)) for s in range(200, 230)]
    docs = frame(spark, [*good, *bad])
    labels = spark.createDataFrame([(i, i < 60) for i in range(0, 90, 2)] + [(1, None)], "doc_id long, good boolean")
    model, scored = resampling.fit(docs, labels)
    assert sorted(r["id"] for r in resampling.sampled(scored, model).collect()) == list(range(60))
    chosen = resampling.select(docs, model)
    assert chosen.columns == docs.columns and sorted(r["doc_id"] for r in chosen.collect()) == list(range(60))
    model, scored = resampling.fit(docs, labels, keep=17)
    assert resampling.sampled(scored, model).count() == 17
    model, scored = resampling.fit(frame(spark, ODD), labels)
    assert scored.count() == len(ODD)


def test_resampling_judges_documents_without_an_id(spark):
    good = [" ".join(prose(s, 60)) for s in range(60)]
    bad = [" ".join(w + "$$$" for w in prose(s, 60)) for s in range(200, 230)]
    model, _ = resampling.fit(frame(spark, [*good, *bad]), spark.createDataFrame([(i, i < 60) for i in range(90)], "doc_id long, good boolean"))
    without = spark.createDataFrame([(None, t, 7, None) for t in [*good, *bad]], SCHEMA)
    kept = {r["text"] for r in resampling.select(without, model).collect()}
    assert len(kept) >= 50 and kept <= set(good)


def test_toxicity_on_held_out_rows(spark):
    texts = [" ".join([*prose(s, 30), *["vile", "foul"][: 1 + s % 2] * (s % 3 == 0), *prose(s + 999, 10)]) for s in range(600)]
    docs = frame(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r["id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600)) >= 195
    assert all(0 <= scores[i] <= 1 for i in range(600, 600 + len(ODD)))
    assert len(model.weights) < toxicity.BUCKETS / 50


def test_language_model_beats_word_counts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = language_model.scored_texts(docs, F.col("doc_id") % 10 == 0).where("held_out").toPandas()
    assert rows["score"].sum() > rows["base_score"].sum()
    odd = language_model.scored_texts(frame(spark, ODD), F.col("doc_id") == 3).toPandas().set_index("id").sort_index()
    assert odd["n_tokens"].tolist() == [len(tokens(t)) + 1 for t in ODD]
    assert odd["train_tokens"].unique().tolist() == [sum(len(tokens(t)) + 1 for i, t in enumerate(ODD) if i != 3)]
    assert odd["n_known"][3] == 2 and odd["n_known"][0] == 1


def test_held_out_texts_change_no_score(spark):
    """Base scores equal plain counts, and other held-out texts leave every score as it was."""
    texts = [" ".join(prose(s % 7, 40 + s)) for s in range(60)]
    held_out = F.col("doc_id") >= 50
    one = language_model.scored_texts(frame(spark, texts), held_out).toPandas().set_index("id").sort_index()
    other = language_model.scored_texts(frame(spark, texts[:55] + ["zap " * 5_000] * 5), held_out).toPandas().set_index("id").sort_index()
    assert np.allclose(one["score"][:55], other["score"][:55]) and np.allclose(one["base_score"][:55], other["base_score"][:55])
    counts = Counter(t for text in texts[:50] for t in [*tokens(text), None])
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    plain = [sum(math.log10((counts[t] + 0.1) / total) for t in [*tokens(text), None]) for text in texts]
    assert np.allclose(one["base_score"], plain)


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    labels, benchmark = docs.select("doc_id", F.lit(True)), docs.select("doc_id", "text")
    model, scored = resampling.fit(docs, labels)
    assert resampling.select(docs, model).count() == scored.count() == 0
    assert toxicity.score(docs, toxicity.fit(docs, labels.select("doc_id", F.lit(1)))).count() == 0
    assert language_model.scored_texts(docs, F.lit(False)).count() == 0
    assert shingle_join.near_duplicate_classes(docs).count() == 0
    assert decontamination.without_passages(docs, benchmark).count() == 0
    assert secrets.without_secrets(docs).count() == 0
    assert jobs.packed_documents(docs).count() == 0
