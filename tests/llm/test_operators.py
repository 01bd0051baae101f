"""Corpus operators against brute force, on small invented texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import exact, mixing, outliers, packing, passages, repeats, scoring, shards, similar, token_counts
from starloom.llm.lattice import Lattice
from starloom.llm.tokens import scored_pieces, tokenizer_path
from starloom.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, hash int, size string"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages and odd texts; all invented for the test."""
    draw = random.Random(5)
    words = ["".join(draw.choice(["ka", "to", "mi", "Re", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(300)]

    def text(n: int) -> list[str]:
        return [draw.choice(words) for _ in range(n)]

    passage, base = text(70), text(120)
    texts: list[str | None] = [None, "", " \n\t", "one", "one two", "a" * 3000, "ab " * 400, "x <|endoftext|> y", "a  b c　d\n\n"]
    texts += [" ".join(text(20) + passage + text(draw.randint(0, 40))) for _ in range(12)]
    for _ in range(12):
        near = list(base)
        near[draw.randrange(120)] = "changed" + draw.choice(words)
        texts.append(" ".join(near))
    texts += [" ".join(text(60)) for _ in range(10)]
    return texts + texts[:25]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i: text or "" for i, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["en", "de", None][i % 3], ["b", "a", None][i % 3], 1, "x") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_exact_copies_survive_hash_collisions(docs, texts):
    for hashed in (exact.content_hash, lambda text: F.length(text) % 3):
        for row in exact.exact_copies(docs, hashed=hashed).collect():
            same = [i for i, text in texts.items() if text == texts[row.doc_id]]
            assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
    once = exact.without_copies(docs.unionByName(docs))
    assert once.columns == docs.columns and once.count() == len(set(texts.values()))


def test_passages_go_where_a_smaller_document_has_them(docs, texts):
    words = {i: text.encode().split() for i, text in texts.items()}
    first: dict[tuple, int] = {}
    for i, own in words.items():
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    for row in passages.remove_passages(docs).collect():
        own = words[row.doc_id]
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < row.doc_id for j in range(50)}
        kept = b" ".join(word for k, word in enumerate(own) if k not in gone).decode()
        assert (row.n_words, row.n_removed, row.kept_text) == (len(own), len(gone), kept)


def test_repeated_strings_go_after_their_first_place(docs, texts):
    seen: set[bytes] = set()
    found = by_id(repeats.remove_repeats(docs))
    for i, text in texts.items():
        data, gone = text.encode(), set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        assert found[i].kept == bytes(byte for k, byte in enumerate(data) if k not in gone)
        assert found[i].n_spans == sum(k - 1 not in gone for k in gone)


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_groups_are_the_connected_documents(docs, texts, words, percent):
    sets = {}
    for i, text in texts.items():
        own = text.encode().lower().split()
        sets[i] = {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
    found = by_id(similar.similar_groups(docs, words, percent))
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(sets[i]), group[i]) for i in texts}


def test_token_counts_equal_the_tokenizer(docs, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    found = by_id(token_counts.count_tokens(docs, path))
    assert {i: row.n_tokens for i, row in found.items()} == {
        i: len(plain.encode(text, add_special_tokens=False).ids) for i, text in texts.items()
    }


def test_packing_is_a_round_trip(docs, texts):
    path = tokenizer_path("word_bpe_49k.json")
    plain, packed = Tokenizer.from_file(path), packing.pack_documents(docs, path, size=256).collect()
    ids = {i: np.array([*plain.encode(x, add_special_tokens=False).ids, 2], "<u4") for i, x in texts.items()}
    assert sum(row.length for row in packed) == sum(map(len, ids.values()))
    filled: Counter[int] = Counter()
    for row in sorted(packed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes())
    # A sequence is only opened for a piece that fits nowhere, so no two could be one.
    smallest = sorted(filled.values())[:2]
    assert max(filled.values()) <= 256 < sum(smallest)


def test_targets_stop_at_three_times_a_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, "d": 0, None: 400}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    targets, open_sources, rest = {}, set(sizes), float(sum(sizes.values()))
    while True:
        share = {s: rest * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * sizes[s]}
        if not full:
            break
        targets |= {s: 3.0 * sizes[s] for s in full}
        open_sources, rest = open_sources - full, rest - sum(3 * sizes[s] for s in full)
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {row.source: row.target for row in rows} == pytest.approx(targets | share)


def test_a_mix_takes_whole_sizes_near_each_target(docs, texts):
    rows = mixing.mixture_plan(docs).collect()
    sizes = {i: len(text.encode().split()) for i, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(0 <= row.taken <= 3 * row.size and (not row.size or row.taken % row.size == 0) for row in rows)
    for source in {["b", "a", None][i % 3] for i in texts}:
        own = [row for i, row in enumerate(sorted(rows)) if ["b", "a", None][i % 3] == source]
        assert {row.source_size for row in own} == {sum(row.size for row in own)}
        # Whole documents are drawn, so a source misses its target by a few of its largest ones at most.
        assert abs(sum(row.taken for row in own) - own[0].target) < 4 * max(row.size for row in own)


def test_shards_follow_the_published_jump_hash(docs, texts):
    def jump(key: int, shards: int) -> int:
        at, following = -1, 0
        while following < shards:
            at, key = following, (key * 2862933555777941757 + 1) % 2**64
            following = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
        return at

    keys = {row.doc_id: row.key % 2**64 for row in docs.select("doc_id", F.xxhash64("doc_id").alias("key")).collect()}
    for row in shards.shard_documents(docs, 16).collect():
        data = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert (row.shard, row.grown_shard) == (jump(keys[row.doc_id], 16), jump(keys[row.doc_id], 17))


def test_quality_counts(docs, texts):
    for row in outliers.judge_quality(docs).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) if triples[tuple(words[k : k + 3])] > 1 for j in range(3)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_a_new_shard_takes_rows_only_into_itself(docs):
    rows = shards.shard_documents(docs, 4).collect()
    assert all(row.grown_shard in (row.shard, 4) for row in rows)
    for shard in range(4):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_quality_rules_reject_symbol_noise(spark):
    draw = random.Random(3)
    # Invented prose, and the same kind of prose with symbols strewn in.
    clean = [" ".join(draw.choice(["sol", "luna", "mar", "tierra", "aire"]) + str(draw.randrange(90)) for _ in range(80)) for _ in range(60)]
    noisy = [text.replace("a", "a%%##") for text in clean[:6]]
    rows = [(i, text, "es", "s") for i, text in enumerate([*clean, *noisy, "too short", None])]
    found = by_id(outliers.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {i for i, row in found.items() if not row.kept} == set(range(60, 68))


def test_quality_rules_hold_where_two_fifths_are_noise(spark):
    draw = random.Random(4)
    # Invented prose; 40 of 100 texts have symbols strewn in.
    texts = [" ".join(draw.choice(["sol", "luna", "mar", "tierra", "aire"]) + str(draw.randrange(90)) for _ in range(80)) for _ in range(100)]
    rows = [(i, text.replace("a", "a%%##") if i < 40 else text, "es", "s") for i, text in enumerate(texts)]
    found = by_id(outliers.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {i for i, row in found.items() if not row.kept} == set(range(40))


def test_lattice_sums_all_segmentations():
    lattice = Lattice([b" ", b"a", b"b", b"ab", b" a"], np.log([0.2, 0.3, 0.1, 0.2, 0.2]))
    expected = 0.2 * 0.3 * 0.1 + 0.2 * 0.2 + 0.2 * 0.1
    assert np.exp(lattice.log_probability([b"ab"])) == pytest.approx([expected])


def test_words_of_any_length_teach_the_pieces():
    pieces = [b" ", b"a", b"b", b"ab", b"ba", b" a"]
    lattice = Lattice(pieces, np.log([0.2, 0.3, 0.1, 0.2, 0.1, 0.1]))
    for length in (3, 121, 255, 256, 257, 700, 5000):
        # Every byte of a word, and the blank before it, lies in one piece of each segmentation.
        found = lattice.expected_counts([b"ab" * (length // 2) + b"a" * (length % 2)], np.array([2.0]))
        assert found @ [len(piece) for piece in pieces] == pytest.approx(2 * (length + 1))


def test_scores_follow_counts_and_cover_every_text(docs, texts):
    found = by_id(scoring.score_documents(docs, tokenizer_path("piece_bpe_32k.model")))
    tokens = {i: [*text.encode().lower().split(), b"\n"] for i, text in texts.items()}
    seen = Counter(x for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for x in own)
    for i, own in tokens.items():
        row = found[i]
        base = sum(np.log10((seen[x] + 0.5) / (seen.total() + 0.5 * (len(seen) + 1))) for x in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(x in seen for x in own), seen.total())
        assert row.base_score == pytest.approx(base) and np.isfinite(row.score)


def test_the_end_counts_once_where_all_texts_are_held_out(spark):
    held_out = next(i for i in range(20) if zlib.crc32(str(i).encode()) % 5 == 1)
    docs = spark.createDataFrame([(held_out, "one two three", "en")], "doc_id long, text string, lang string")
    row = scoring.score_documents(docs, tokenizer_path("piece_bpe_32k.model")).first()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (True, 4, 0, 0)


def test_texts_of_one_template_are_not_linked(spark):
    # Invented form letters: two of 64 words differ, so 3-word shingles agree by 56 of 68.
    letter = [f"w{i}" for i in range(64)]
    rows = [(i, " ".join([*letter[:10], f"name{i}", *letter[11:40], f"sum{i}", *letter[41:]])) for i in range(300)]
    rows += [(300 + i, rows[i][1].replace("w63", "w64")) for i in range(5)]
    found = by_id(similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90))
    assert {i: row.component_id for i, row in found.items()} == {i: i % 300 for i in range(305)}


def test_similar_groups_store_less_than_half_the_text(spark):
    # Invented texts of random words; every tenth has a near copy.
    draw = random.Random(3)
    rows = [(i, " ".join(f"w{draw.randrange(9000)}" for _ in range(1500))) for i in range(400)]
    rows += [(400 + i, f"{rows[i][1]} more") for i in range(0, 400, 10)]
    folder = Path(scratch_path(spark, "x").removeprefix("file:")).parent

    def size() -> int:
        return sum(path.stat().st_size for path in folder.rglob("*.parquet"))

    before = size()
    found = by_id(similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: row.component_id for i, row in found.items()} == {i: i % 400 for i, _ in rows}
    assert size() - before < sum(len(text) for _, text in rows) / 2


def test_lattice_score_owes_nothing_to_word_counts(docs, texts, monkeypatch):
    path = tokenizer_path("piece_bpe_32k.model")
    vocabulary = scored_pieces(path)
    pieces, scores = list(vocabulary), np.array(list(vocabulary.values()))
    monkeypatch.setattr(scoring, "fit_pieces", lambda words, pieces, scores, languages: np.tile(scores, (languages, 1)))
    monkeypatch.setattr(scoring, "FREQUENT", 100)
    lattice, found = Lattice(pieces, scores), by_id(scoring.score_documents(docs, path))
    for i, text in texts.items():
        words = text.encode().lower().split()
        expected = lattice.log_probability(words).sum() / np.log(10) if words else 0.0
        assert found[i].lattice_score == pytest.approx(expected)


def test_empty_tables_give_empty_results(empty):
    results = [
        exact.exact_copies(empty),
        passages.remove_passages(empty),
        repeats.remove_repeats(empty),
        mixing.mixture_plan(empty),
        token_counts.count_tokens(empty, tokenizer_path("byte_bpe_50k.json")),
        packing.pack_documents(empty, tokenizer_path("word_bpe_49k.json")),
        similar.similar_groups(empty),
        outliers.judge_quality(empty),
        shards.shard_documents(empty),
        scoring.score_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    ]
    assert [df.count() for df in results] == [0] * len(results)
