"""The corpus operators on small tables with odd rows, against plain Python."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from formshred.llm import bpe, exact_dedup, fingerprints, language_model, licenses, line_dedup
from formshred.llm import mixing, quality, sharding, simhash
from tests.test_plans import plan_text

LONG = "one very long text of many words " * 3000
# Invented rows: nulls in every column, empty, long and repeated texts, repeated ids, and extra
# columns named like the operators' own.
ROWS = [
    (1, "First line of the text\nshort\nA line that two texts share", "a", 1),
    (2, "a line that two texts share  \nand one of its own", "a", 2),
    (3, None, None, None),
    (4, "", "b", 3),
    (5, "same text", "b", 3),
    (6, "same text", "b", 3),
    (6, "same text", "b", 3),
    (None, "same text", None, 3),
    (8, LONG, "c", 4),
    (9, " \n\t ", "c", 4),
]
SCHEMA = "doc_id long, text string, source string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({"row": F.lit("own"), "key": F.lit(1), "print": F.lit(2)})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_exact_dedup_keeps_one_row_of_each_text(docs, empty):
    def marked(rows):
        return exact_dedup.mark_duplicates(rows.withColumn("digest", exact_dedup.text_digest("text")), "digest", "doc_id")

    found = marked(docs).collect()
    assert len(found) == len(ROWS) and {r.row for r in found} == {"own"}
    same = [r for r in found if r.text == "same text"]
    assert {(r.keep_id, r.group_size) for r in same} == {(6, 4)} and sum(r.kept for r in same) == 1
    assert sorted(r.keep_id for r in found if not r.text) == [4, 4]
    assert marked(empty).count() == 0


def test_small_filter_changes_no_result(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 2000).cast("string").alias("text"))
    found = exact_dedup.mark_duplicates(rows, "text", "id", filter_bits=1)
    assert found.filter("kept").count() == 2000 and found.filter("group_size = 2").count() == 2000


def test_line_index_is_reversible(spark, docs, empty):
    first = docs.filter("doc_id <> 2")
    index = line_dedup.add_documents(line_dedup.empty_index(spark), first)
    both = line_dedup.add_documents(index, docs.filter("doc_id = 2"))
    second = docs.filter("doc_id = 2")
    assert line_dedup.drop_shared_lines(second, both).first().text == "and one of its own"
    back = line_dedup.remove_documents(both, docs.filter("doc_id = 1"))
    assert line_dedup.drop_shared_lines(second, back).first().n_dropped == 0
    done = {r.doc_id: r for r in line_dedup.deduplicate_lines(docs).collect()}
    assert (done[1].n_dropped, done[2].n_dropped, done[3].text, done[3].n_lines) == (0, 1, "", 1)
    assert line_dedup.deduplicate_lines(empty).count() == 0


def test_lines_do_not_carry_their_text(spark, docs):
    index = line_dedup.add_documents(line_dedup.empty_index(spark), docs)
    text = plan_text(line_dedup.drop_shared_lines(docs, index))
    carried = re.findall(r"\) Generate\s*\n.*?explode\(.*?, \[([^\]]*)\], false, \[line#", text, flags=re.S)
    assert carried and all(re.fullmatch(r"own#\w+, doc_id#\w+", names) for names in carried)


def test_cuckoo_filter_finds_all_it_holds():
    rng = random.Random(1)
    keys = [rng.getrandbits(48) for _ in range(5000)]
    cuckoo = line_dedup.Cuckoo([], 100)
    for key in keys:
        cuckoo.add(key)
    for key in keys[:2500]:
        cuckoo.remove(key)
    tables = [np.array(table, dtype=np.uint16) for table in cuckoo.tables]
    assert line_dedup.may_hold(tables, np.array(keys[2500:])).all()
    assert line_dedup.may_hold(tables, np.array(keys[:2500])).mean() < 0.05


def test_simhash_groups_match_brute_force(spark, docs, empty):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints for _ in range(6)]
    values = np.unique(np.array(prints, dtype=np.uint64).view(np.int64))
    roots = {v: v for v in values.tolist()}
    near = [(a, b) for a in roots for b in roots if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    while changes := [(a, b) for a, b in near if roots[a] != roots[b]]:
        for a, b in changes:
            roots[a] = roots[b] = min(roots[a], roots[b])
    found = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values.tolist()], "print long"))
    assert {r.node: r.root for r in found.collect()} == {n: r for n, r in roots.items() if any(n in p for p in near)}
    grouped = simhash.group_near_copies(docs)
    assert {r.component_id for r in grouped.collect() if r.text == "same text"} == {5}
    assert simhash.keep_one_of_each(grouped).count() == 5
    assert simhash.group_near_copies(empty).count() == 0


def test_simhash_of_few_words():
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0
    assert simhash.simhash("Two WORDS") % 2**64 == xxhash.xxh64_intdigest("two words", 42)


def test_mix_meets_targets_and_deals_every_block(docs, empty):
    assert mixing.targets([100, 100, 100], mixing.Mix()) == [200.0, 250 / 3, 500 / 3]
    dealt = mixing.split_blocks([7, 0, 30], 5, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == [7, 0, 30] and set(dealt.sum(axis=1)) <= {7, 8}
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    drawn = mixing.draw_mix(sized, "size", "source", "doc_id")
    assert drawn.count() == len(ROWS) and drawn.filter("size(draws) > 2").count() == 0
    in_order = drawn.select("doc_id", F.explode("draws").alias("draw")).orderBy("draw.shard", "draw.place", "doc_id")
    mixed = [row.doc_id for row in mixing.mixed_rows(drawn, 24).collect()]
    assert Counter(mixed) == Counter(row.doc_id for row in in_order.collect())
    once = {doc_id for doc_id, times in Counter(row.doc_id for row in docs.collect()).items() if times == 1}
    assert [i for i in mixed if i in once] == [row.doc_id for row in in_order.collect() if row.doc_id in once]
    assert mixing.draw_mix(sized.limit(0), "size", "source", "doc_id").count() == 0


def test_taken_words_are_those_of_the_mix(spark, sf001, monkeypatch):
    found = mixing.mix_documents(spark, sf001).collect()
    assert len(found) == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()
    assert all(row.taken == row.size * len(row.draws) for row in found) and any(row.taken for row in found)
    whole = mixing.mixed_rows
    monkeypatch.setattr(mixing, "mixed_rows", lambda drawn, shards: whole(drawn, shards).limit(0))
    assert mixing.mix_documents(spark, sf001).filter("taken > 0").count() == 0


def test_whole_documents_reach_their_shards(spark, sf001, monkeypatch):
    whole = sharding.shard_rows
    monkeypatch.setattr(sharding, "shard_rows", lambda *given: whole(*given).withColumn("text", F.lit("moved")))
    found = sharding.shard_documents(spark, sf001).select("size", "text_crc32").distinct().collect()
    assert [tuple(row) for row in found] == [(13, zlib.crc32(b"moved"))]


def test_shards_are_even_and_slots_have_no_gaps(spark, docs):
    rows = spark.range(5000).select("id", F.xxhash64("id").alias("key"), (F.col("id") % 97).alias("size"))
    found = sharding.shard_rows(rows, "key", "size", 7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.01 * sizes.max()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    odd = docs.select("doc_id", "text", F.lit(None).cast("long").alias("key"), F.lit(None).cast("long").alias("size"))
    assert sharding.shard_rows(odd, "key", "size").select("shard").distinct().count() == 1
    assert sharding.shard_rows(odd.limit(0), "key", "size").count() == 0


def test_bpe_matches_the_library(spark, docs, empty):
    from tokenizers import Tokenizer

    file = bpe.read_tokenizer()
    library = Tokenizer.from_str(file)
    texts = ["<|endoftext|>x <|startoftext|>", "a" * 5000, "It's ΣΑΣ İstanbul 12345 日本語 don't", "\x85 \x1c é", "\n", "End. end, END., ... .end ,a\tb. Élan. \u0130."]
    more = spark.createDataFrame([(t,) for t in texts], "text string")
    for rows in (docs.select("text"), more):
        for row in bpe.decode(bpe.encode(rows, file), file).collect():
            ids = library.encode(row.text or "", add_special_tokens=False).ids
            assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(empty, file).count() == 0


def test_bpe_forgets_stretches_not_met_again(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bpe, "MOST_KNOWN", 100)
    file = bpe.read_tokenizer()
    encoder, library = bpe.TextEncoder(file), Tokenizer.from_str(file)
    for number in range(0, 1000, 50):
        texts = ["Often met, " + " ".join(f"once{i}" for i in range(number, number + 50))]
        assert encoder.encode(texts)[0].tolist() == library.encode(texts[0], add_special_tokens=False).ids
        assert "met," in encoder.known and len(encoder.known) + len(encoder.older) < 500


def test_quality_model_learns_a_rule_of_two_features():
    rng = np.random.default_rng(3)
    values = rng.random((4000, len(quality.FEATURES)))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality.fit(values[:3000], labels[:3000])
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert quality.fit(values[:0], labels[:0]).score(values[:2]).tolist() == [0.5, 0.5]


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = quality.score_documents(spark, sf001).filter("held_out").join(labels, "doc_id")
    assert found.filter("predicted = quality").count() >= 0.9 * found.count()


def test_quality_keeps_all_without_labels(docs, spark):
    assert quality.keep_good(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == len(ROWS)


def test_language_model_counts(docs, empty):
    model, words = language_model.train(docs)
    assert model.tokens == words.agg(F.sum("count")).first()[0]
    scored = language_model.add_word_scores(language_model.score_texts(docs, model), words).collect()
    assert len(scored) == len(ROWS) and all(r.score < 0 and r.n_known == r.n_tokens for r in scored)
    nothing, none = language_model.train(empty)
    unseen = language_model.add_word_scores(language_model.score_texts(docs, nothing), none).collect()
    assert nothing.tokens == 0 and {r.n_known for r in unseen} == {0}
    assert language_model.score_texts(empty, model).count() == 0


def test_filter_returns_counts_near_the_true_ones(spark):
    rows = spark.createDataFrame([(" ".join(f"w{i}" for i in range(300) for _ in range(1 + i % 40)),)], "text string")
    model, words = language_model.train(rows, filter_bits=1 << 24)
    exact = words.toPandas()
    found = language_model._look_up(exact.gram.to_numpy().view(np.uint64), model)
    assert (np.abs(np.log(found / exact["count"].to_numpy())) <= np.log(language_model.BASE) + 0.01).mean() > 0.98


def test_filter_grows_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TURN_BYTES", 1 << 16)
    # Invented words, each in one text only.
    texts = spark.range(2000).select(
        F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.hex(F.xxhash64("id", i)))).alias("text")
    )
    model, words = language_model.train(texts)
    assert len(model.turns) > 1
    found = language_model._look_up(words.toPandas().gram.to_numpy().view(np.uint64), model)
    assert found.min() == 1 and (found <= 2).mean() > 0.98
    unseen = np.random.default_rng(1).integers(0, 2**63, 20000, dtype=np.uint64)
    assert (language_model._look_up(unseen, model) > 0).mean() < 0.03
    assert language_model.score_texts(texts, model).filter("score < 0 and n_tokens = 101").count() == 2000


def test_pairs_seen_once_count(spark):
    model, _ = language_model.train(spark.createDataFrame([("red fox",), ("blue hen",)], "text string"))
    texts = spark.createDataFrame([("red fox",), ("red hen",)], "text string")
    seen, unseen = [row.score for row in language_model.score_texts(texts, model).collect()]
    assert seen > unseen + 0.1


def test_sketches(spark):
    texts = [("a b c d e f g h " * 3,), (LONG,), ("two words",), ("",), (None,), (" ".join(map(str, range(9000))),)]
    rows = spark.createDataFrame(texts, "text string").withColumn("s", fingerprints.sketch(F.col("text")))
    found = rows.select("s", fingerprints.containment(F.col("s"), F.col("s")).alias("same")).collect()
    assert all(r.same == 1 for r in found) and [len(r.s) > 0 for r in found] == [True, True, True, False, False, True]
    assert abs(len(found[5].s) / 8996 - fingerprints.SHARE) < 0.02


def test_sketches_find_short_texts_in_long_ones(spark):
    rng = random.Random(5)
    words = [str(rng.randrange(500)) for _ in range(3000)]
    # Made-up texts: parts of the long one, half of them with a foreign second half.
    parts = [words[i : i + n] for n in (3, 5, 8, 12, 30) for i in range(0, 2000, 100)]
    parts = [part if i % 2 else part[: len(part) // 2 + 1] + ["x"] * (len(part) // 2) for i, part in enumerate(parts)]

    def shingles(text):
        return {tuple(text[i : i + 5]) for i in range(max(1, len(text) - 4))}

    exact = [len(shingles(part) & shingles(words)) / len(shingles(part)) for part in parts]
    rows = spark.createDataFrame([(" ".join(part), " ".join(words)) for part in parts], "short string, long string")
    sketches = [fingerprints.sketch(F.col(name)) for name in rows.columns]
    found = [row[0] for row in rows.select(fingerprints.containment(*sketches)).collect()]
    assert found == pytest.approx(exact) and 1 in found


def test_license_scan_resolves_overlaps(spark, docs, empty):
    # Invented notices.
    text = "Licensed under the Apache License, Version 2.0. GNU General Public License v3; all rights\nreserved"
    found = licenses.scan_licenses(spark.createDataFrame([(text,), ("cc-BY " * 3000,)], "text string")).collect()
    assert [(x.label, x.first_word) for x in found[0].phrases] == [("gpl", 9), ("reserved", 13)]
    assert [x.label for x in found[0].licenses] == ["apache-2.0", "gpl-3.0"]
    assert len(found[1].phrases) == 3000
    odd = licenses.scan_licenses(docs).collect()
    assert len(odd) == len(ROWS) and all(r.phrases == r.licenses == [] for r in odd)
    assert licenses.scan_licenses(empty).count() == 0


def test_every_pattern_needs_its_keyword():
    for rule in [*licenses.PHRASE_RULES, *licenses.SIGNATURES]:
        required = re.sub(r"\([^()]*\)\?", "", rule.pattern).replace("licen[cs]e", "license licence")
        assert rule.keyword in re.split("[ ()|}]", required), rule
