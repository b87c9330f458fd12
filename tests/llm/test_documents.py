"""Operators on documents, against plain Python over small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest

from forumlens.llm import (fingerprints, language_id, ngram_join, packing, range_coder, secret_scan, sharding,
                           source_mixing, token_files)
from forumlens.llm.token_ids import encoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, node string"
needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ba", "ne", "ti", "ro", "ku", "la"]) for _ in range(rng.randint(1, 4))) for _ in range(count)]


def edited(text: str, seed: int, changes: int) -> str:
    rng, out = random.Random(seed), text.split()
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(1000)}"
    return " ".join(out)


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, unrelated texts, and odd rows; ``node`` is a column name used inside."""
    base, passage = " ".join(words(1, 200)), " ".join(words(2, 60))
    texts = [base, base, *[edited(base, s, s % 12) for s in range(12)],
             *[f"{' '.join(words(s, 80))} {passage}" for s in range(20, 32)],
             None, "", " \n\t", "one", "ONE", "a b c", "A  b\nc", "c b a", "x " * 3000]
    return spark.createDataFrame([(i, t, "en" if i % 5 else None, f"src{i % 2}", "x") for i, t in enumerate(texts)], SCHEMA)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} if len(found) > 4 else {tuple(found)} if found else set()


def test_near_duplicates_equal_brute_force(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_components(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}


@pytest.mark.parametrize("text", ["one", "two words", "now three words", "here are four words"])
def test_a_short_text_alone_has_one_shingle(spark, text):
    rows = spark.createDataFrame([(7, text)], "doc_id long, text string")
    assert [tuple(r) for r in ngram_join.near_duplicate_components(rows).collect()] == [(7, 1, 7)]


def test_sets_with_few_common_shingles_do_not_meet_a_large_group(spark):
    """Sets of 100 shingles link only if their prefixes share about ten."""
    group = [(1, node, 100, 20, 0, node) for node in range(40)]
    few = [(1, node, 100, 2, node, node) for node in range(100, 140)]
    smaller = [(1, 200, 76, 2, 200, 200)]               # three quarters of the size: two may be enough
    rows = spark.createDataFrame([*group, *few, *smaller, (1, 300, 100, 20, 300, 300)],
                                 "shingle long, node long, n int, lists int, family long, component long")
    met = sorted((r.node, r.node_b) for r in ngram_join.meeting_pairs(rows).collect())
    assert met == sorted([(300, node) for node in range(40)]
                         + [(node, 200) for node in [*range(40), *range(100, 140), 300]])


def test_a_node_joins_the_family_that_leads_its_lists_through_several_heads(spark):
    headed = spark.createDataFrame([(1, 1, 100, 30), (2, 1, 100, 30), (3, 1, 100, 4), (3, 2, 100, 4), (4, 2, 100, 1)],
                                   "node long, head long, n int, lists long")
    families = spark.createDataFrame([(1, 1), (2, 1)], "node long, family long")
    found = {tuple(r) for r in ngram_join.main_families(headed, families).collect()}
    assert found == {(1, 1), (2, 1), (3, 1)}


def test_lists_of_one_family_or_one_component_are_not_compared(spark):
    met = spark.createDataFrame([(s, n) for s, nodes in ((1, (1, 2)), (2, (2, 3)), (3, (1, 3))) for n in nodes],
                                "shingle long, node long")
    placed = spark.createDataFrame([(1, 10, 1), (2, 10, 2), (3, 30, 2)], "node long, family long, component long")
    found = ngram_join.parted_lists(met, placed)
    assert sorted(tuple(r) for r in found.collect()) == [(3, 1, 10, 1), (3, 3, 30, 2)]


def test_repeated_shingles_are_counted_in_little_memory():
    rng = np.random.default_rng(5)
    window = [rng.integers(0, 400_000, 1000).astype(np.uint64) for _ in range(1000)]
    want, counts = np.unique(np.concatenate(window), return_counts=True)
    tracemalloc.start()
    values, found = ngram_join.repeated_values(window, 5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (values == want[counts >= 5]).all() and (found == counts[counts >= 5]).all()
    assert not window and most < 2.5 * 8_000_000
    for few in ([], [3], [3, 3], [0, 3, 3, 3]):
        values, found = ngram_join.repeated_values([np.array(few, np.uint64)], 3)
        assert values.tolist() == [3] * (len(few) == 4) and found.tolist() == [3] * (len(few) == 4)



def test_secret_spans_equal_plain_patterns_and_random_strings_are_added(spark):
    rng = random.Random(3)
    mixed = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(n))
    # Credentials made up for this test.
    texts = [f"é password = '{mixed(20)}' token=short ABC", f"AKIA{'Q7' * 9} deadbeefdeadbeef00", None, "", "token=api_key=\"abcdefghijklmnop\"",
             f"key {mixed(40)} end", " ".join(["ordinary_name_number_12", *words(5, 300)]), "😀 secret:aaaaaaaaaaaa,secret:bbbbbbbbbbbb"]
    texts += [f"x secret: {mixed(30)}" for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(rows)
    digest = {r.doc_id: r for r in secret_scan.secret_digest(found).collect()}
    kinds = [("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
              lambda m: len(m[2]) >= 12), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
             ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, pattern, long) in enumerate(kinds)
                       for m in re.finditer(pattern, text or "") if long(m))
        assert digest[i].base_sha256 == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()
    assert digest[5].n_random == 1 and digest[6].n_random == 0
    clean = {r.doc_id: r.text for r in secret_scan.redact(rows, found).collect()}
    assert clean[0] == "é [assign]' token=short ABC" and clean[2] is None and clean[5] == "key [random] end"


def test_blocks_of_ids_come_back_and_damage_shows():
    rng = np.random.default_rng(0)
    for ids in (np.zeros(0, "<u4"), np.arange(5), rng.integers(0, 65536, 20_000), np.tile([7, 8, 9], 9000)):
        assert (range_coder.decode_blocks(range_coder.encode_blocks(ids.astype("<u4"))) == ids).all()
    blocks = range_coder.encode_blocks(rng.integers(0, 500, 9000).astype("<u4"))
    blocks[1] = blocks[1][:-5] + bytes([blocks[1][-5] ^ 255]) + blocks[1][-4:]
    broken = blocks[0][:40] + bytes([blocks[0][40] ^ 255]) + blocks[0][41:]
    with pytest.raises(ValueError):
        range_coder.decode_blocks([broken, blocks[1]])
    assert range_coder.decode_blocks(range_coder.encode_blocks(np.array([65535, 3], "<u4"))).tolist() == [65535, 3]
    with pytest.raises(ValueError, match="65536"):
        range_coder.encode_blocks(np.array([5, 65536, 7], "<u4"))


def test_ids_without_order_cost_little_more_than_their_entropy():
    chances = 1 / np.arange(1, 3001)
    ids = np.random.default_rng(1).choice(3000, 400_000, p=chances / chances.sum()).astype("<u4")
    part = np.bincount(ids) / len(ids)
    entropy = -(part[part > 0] * np.log2(part[part > 0])).sum()
    blocks = range_coder.encode_blocks(ids)
    assert 8 * sum(map(len, blocks)) / len(ids) < entropy + 1.5
    assert (range_coder.decode_blocks(blocks) == ids).all()


@needs_vocabulary
def test_token_files_and_windows_hold_the_library_ids(spark, docs, tmp_path):
    own = encoder(vocabulary_path())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for text in ["don't I'LL", "İstanbul ΣΑΣ", "éx 12³Ⅷ", "日本語 😀x", "a\x1cb\xa0c", "<|endoftext|>a"]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    ids = {i: np.array([*own.tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}
    token_files.write_token_files(docs, str(tmp_path / "set"), vocabulary_path())
    start = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "set")).orderBy("doc_id").collect():
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids[row.doc_id]), ids[row.doc_id].tobytes())
        start += row.n_tokens
    pieces = packing.pack_documents(docs, vocabulary_path(), window=256).collect()
    held = {i: [] for i in ids}
    windows: dict[int, list] = {}
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        held[p.doc_id].append((p.start, p.length))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts, total in [*((held[i], len(ids[i])) for i in ids), *((w, None) for w in windows.values())]:
        end = 0
        for at, length in sorted(parts):
            assert at == end
            end += length
        assert end == total if total else end <= 256
    assert len(windows) == max(windows) + 1 <= 1.15 * sum(map(len, ids.values())) / 256


def test_shards_keep_groups_and_slots(docs):
    rows = sharding.shard_documents(docs, shards=4).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    shard_of: dict[str, set] = {}
    for r in rows:
        assert r.size == len(texts[r.doc_id].encode()) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        shard_of.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(rows) == len(texts) and all(len(s) == 1 for s in shard_of.values())
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.best_fit_decreasing([5, 4, 3, 2, 2], 8) == [0, 1, 0, 1, 1]


def test_fingerprints_tell_equal_and_edited_texts(docs):
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    rows = fingerprints.fingerprint_documents(docs).orderBy("doc_id").collect()
    for i, row in enumerate(rows):
        half, after = len(texts[i]) // 2, texts[(i + 1) % len(texts)]
        changed = texts[i][:len(texts[i]) - half] + after[:half]
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert row.fingerprint == fingerprints.fingerprint(texts[i])
    assert len({r.fingerprint for r in rows}) == len(set(texts))
    _, left, right = fingerprints.differing(*map(fingerprints.fingerprint, ("a b.\nc d.\n\ne f.", "a b.\nc x.\n\ne f.")))
    assert sum(left.values()) == sum(right.values()) == 1


def test_languages_and_mixing_on_held_out_texts(spark):
    stems = {"en": ["the", "and", "with", "house"], "de": ["der", "und", "mit", "haus"]}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(stems[lang], k=40)) + (" idiotic" * (i % 7 == 0)), lang, f"a.{lang}", "x")
            for i in range(300) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None), (901, "", "en", "b", None)], SCHEMA)
    model = language_id.train_trigrams(docs.where("doc_id < 100").selectExpr("lang AS language", "text"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, *model).collect()}
    assert all(found[r[0]].language == r[2] and found[r[0]].accepted for r in rows)
    assert len(found) == 302 and not found[900].accepted and not found[901].accepted
    labels = spark.createDataFrame([(r[0], 1, int(r[0] % 7 == 0)) for r in rows[:150]], "doc_id long, quality int, toxic int")
    mixed = {r.doc_id: r.rate for r in source_mixing.mix_documents(docs, labels).collect()}
    assert all((mixed[r[0]] < 0.5) == (r[0] % 7 == 0) for r in rows[150:])


def test_rare_languages_and_regional_tags_are_learned(spark):
    rows = [(i, "the house and the garden with a tree", ("en", "en-US", "EN_gb")[i % 3], "a", "x") for i in range(600)]
    rows += [(1000 + i, "talo ja puutarha sekä vanha puu", "fi", "a", "x") for i in range(2)]
    sample = language_id.labelled_sample(spark.createDataFrame(rows, SCHEMA), most=20)
    assert {r.language: r["count"] for r in sample.groupBy("language").count().collect()} == {"en": 20, "fi": 2}


@pytest.mark.parametrize("operator", [
    ngram_join.near_duplicate_components, sharding.shard_documents, fingerprints.fingerprint_documents,
    secret_scan.find_secrets, lambda d: source_mixing.mix_documents(d, d.selectExpr("doc_id", "1 AS quality", "0 AS toxic")),
    lambda d: language_id.identify_languages(d, ["en"], np.zeros((language_id.BUCKETS, 1), np.float32))])
def test_an_empty_table_gives_no_rows(docs, operator):
    assert operator(docs.limit(0)).count() == 0
