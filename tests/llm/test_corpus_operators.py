"""Corpus operators on small tables with nulls, ties and repeated rows, against brute force."""

import hashlib
import itertools
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from estate_analytics.llm import (
    components, edit_fingerprints, line_dedup, neighbour_quality, ngram_join, packing, quality_rules,
    repeated_passages, source_mixing, suffix_tree_model, texts, tokens, training_order,
)

# ``first``, ``key`` and ``n`` also name columns that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, first string, key long, n int"


def sentence(rng, n):
    return " ".join(rng.choice("the of river and stone green walks to a in bright window".split()) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, near copies, a shared passage, blanks and nulls."""
    rng = random.Random(5)
    base, shared = sentence(rng, 120), sentence(rng, 25)
    texts = [sentence(rng, rng.randint(1, 150)) for _ in range(20)]
    texts += [base, base, base.replace("river", "stream", 1), base + " end", "", None, " \n\t", "one", "one", "x" * 30_000]
    texts += [f"{sentence(rng, 30)}\n{shared}\n{sentence(rng, 30)}" for _ in range(4)]
    out = [(i, t, "en" if i % 3 else None, f"src{i % 4}", 0, "a", 1, 2) for i, t in enumerate(texts)]
    return [*out, out[3], (None, base, "en", None, 0, "a", 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def definition():
    return tokens.read_tokenizer()


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    part = {i: i for i in sets if i is not None}
    for _ in part:
        for a in part:
            for b in part:
                if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    got = ngram_join.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), part.get(i)) for i, s in sets.items()}


def test_cells_yield_every_pair_that_sketches_allow():
    """Documents with one shingle set, or sets apart, in a key of three blocks and in batches that cut cells."""
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 8).astype(np.int64)
    rows = []
    for i in range(60):
        n = 250 if i % 2 else 300
        long = base if i % 3 else rng.integers(0, 2**63, 8)
        rows.append((i // 20, i % 3 - 1 if i < 20 else 0, i, i % 7, n, [int(v) for v in (long if n > 256 else long[:4] ^ long[4:])]))
    rows.sort(key=lambda r: (r[0], r[4]))
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    names = ["cell", "side", "leader", "part", "n_shingles", "sketch"]
    batches = [pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[a : a + 13]), kinds)], names=names) for a in range(0, 60, 13)]
    got = {p for b in ngram_join._near_in_cells(iter(batches), 80) for p in zip(*(c.to_pylist() for c in b.columns))}
    want = set()
    for x in rows:
        for y in rows:
            compared = x[0] == y[0] and x[2] < y[2] and x[3] != y[3] and (x[1] == 0 and x[4] <= y[4] or y[1] == 0 and y[4] <= x[4] or x[1] != y[1])
            if compared and x[2] % 3 and y[2] % 3:
                want.add((x[2], y[2]))
    assert got == want


def test_large_groups_keep_only_the_pairs_that_connect_them():
    """300 sets whose sketches all allow links make 299 pairs, not 44,850."""
    n = 300
    columns = {"cell": [1] * n, "side": [0] * n, "leader": list(range(n)), "part": list(range(n)), "n_shingles": [100] * n, "sketch": [[1, 2, 3, 4]] * n}
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))
    pairs = [p for b in ngram_join._joined_in_cells(iter([batch]), 80) for p in zip(*(c.to_pylist() for c in b.columns))]
    reached = {0}
    for _ in pairs:
        reached |= {x for p in pairs if reached & set(p) for x in p}
    assert len(pairs) == n - 1 and reached == set(range(n))


def test_shingling_many_texts_holds_little_at_once():
    """4 MB of texts in one batch need under 60 MB beside them."""
    column = pa.array([sentence(random.Random(i), 400) for i in range(2_000)])
    batch = pa.RecordBatch.from_arrays([column], names=["text"])
    texts.powers.cache_clear()
    tracemalloc.start()
    count = sum(len(texts.shingle_sets(some.column("text"))) for some in texts.slices(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 2_000 and peak < 60_000_000


@pytest.mark.parametrize("blocks", [1, 2])
def test_links_connect_what_brute_force_connects(blocks):
    rng = random.Random(7)
    sets = [set(range(k, k + 40)) - {rng.randrange(80) for _ in range(rng.randint(0, 6))} for k in (0, 20, 40) for _ in range(15)]
    sets = sorted((np.array(sorted(s), np.uint64) for s in sets), key=len)
    side = np.array([0 if blocks == 1 else 2 * (i % 2) - 1 for i in range(len(sets))])

    def parts(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
        return label

    both = [(i, j) for i in range(len(sets)) for j in range(i) if blocks == 1 or side[i] != side[j]]
    want = [(i, j) for i, j in both if 5 * len(np.intersect1d(sets[i], sets[j])) >= 4 * len(np.union1d(sets[i], sets[j]))]
    got = ngram_join._linked(sets, side, 80)
    assert parts(got) == parts(want) and len(got) == len(sets) - len(set(parts(want)))


def test_repeated_passages_match_brute_force(docs, rows):
    first, want = {}, {}
    for i, t, *_ in sorted((r for r in {r[0]: r for r in rows}.values() if r[0] is not None), key=lambda r: r[0]):
        data = (t or "").encode()
        cut = set()
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                cut.update(range(k, k + 50))
        want[i] = (len(cut), hashlib.sha256(bytes(c for k, c in enumerate(data) if k not in cut)).hexdigest())
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in got if r.doc_id is not None} == want


def test_runs_merge_in_order_with_their_common_prefixes():
    rng = random.Random(1)
    runs = []
    for size in (0, 1, 40, 25):
        strings = sorted({bytes(rng.choice(b"ab") for _ in range(9)) for _ in range(size)})
        runs.append((strings, [len(os.path.commonprefix(p)) for p in zip([b""] + strings, strings)]))
    order, shared = repeated_passages.merge_runs(runs)
    feeds = [iter(s) for s, _ in runs]
    merged = [next(feeds[r]) for r in order]
    assert merged == sorted(s for r, _ in runs for s in r)
    assert shared[1:] == [len(os.path.commonprefix(p)) for p in zip(merged, merged[1:])]


def test_equal_lines_go_at_any_length_and_long_ones_within_two_edits(spark):
    line = "the green river walks to a bright window of stone"
    texts = {1: f"{line}\nhi\n\nhi\n", 2: f"{line[:-1]}\nonly here, a line of its own that stays", 3: f"hi\n \nho\n{line}\n \n{line}", 4: None}
    docs = spark.createDataFrame([(k, v, "a") for k, v in texts.items()], "doc_id long, text string, hash string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: (f"{line}\nhi\n\n", 1), 2: ("only here, a line of its own that stays", 1), 3: (" \nho\n ", 3), 4: (None, 0)}


def test_groups_of_similar_lines_match_brute_force(spark):
    rng = random.Random(6)
    lines = {sentence(rng, 6)[:33] for _ in range(12)}
    for _ in range(250):
        line = list(rng.choice(sorted(lines)))
        line[rng.randrange(len(line))] = rng.choice(["", "q", "zz"])
        lines.add("".join(line))
    table = spark.createDataFrame([(k, x) for k, x in enumerate(sorted(lines))], "doc_id long, line string").selectExpr("*", "xxhash64(line) AS hash")
    pairs = table.alias("a").crossJoin(table.alias("b")).where("a.hash <> b.hash AND levenshtein(a.line, b.line) <= 2")
    want = components.connected_components(pairs.selectExpr("a.hash AS a", "b.hash AS b")).collect()
    got = line_dedup.similar_lines(table, spark.createDataFrame([], "hash long, only long"), 2).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in want} and len(got) > 100


def test_banded_distance_equals_the_plain_one(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(4, 9)))
    pairs = [(word(), word()) for _ in range(3000)]
    table = spark.createDataFrame(pairs, "a string, b string")
    plain = [r[0] for r in table.selectExpr("levenshtein(a, b)").collect()]
    for most in (1, 2, 3):
        assert [r[0] for r in table.selectExpr(line_dedup.within_edits("a", "b", most)).collect()] == [n <= most for n in plain]


def test_edits_at_both_ends_of_a_long_line_are_found(spark):
    line = "".join(random.Random(4).choice("abcdé ") for _ in range(50_000))
    pairs = [(line, f"x{line[:-1]}"), (f"x{line[:-1]}", line), (line, f"x{line[1:-1]}yz"), (line, line[:-2]), (line, f"{line[:9]}{line[12:]}")]
    got = spark.createDataFrame(pairs, "a string, b string").selectExpr(line_dedup.within_edits("a", "b", 2)).collect()
    assert [r[0] for r in got] == [True, True, False, True, False]


def test_small_languages_are_not_judged_by_large_ones(spark):
    """Texts made up for the test: much English, a little Greek, and one document in a language of its own."""
    rng = random.Random(3)
    greek = lambda n: " ".join(rng.choice("και το ποτάμι πράσινο παράθυρο πέτρα στο περπατά φωτεινό ένα".split()) for _ in range(n))
    rows = [(i, sentence(rng, 40_000), "en") for i in range(100)] + [(i, greek(100), "el") for i in range(100, 120)]
    rows += [(120, greek(100).upper(), "xx"), (121, "7 " * 5 + " ".join(str(rng.random()) for _ in range(90)), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()} >= set(range(100, 121))
    assert {r.doc_id for r in quality_rules.judge_quality(docs).where("NOT kept AND NOT base_failed").collect()} == {121}


def test_packing_is_gapless_and_rebuilds_every_document(docs, rows, definition):
    got = packing.pack_documents(docs, definition, tokens=64).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    ids = tokens.encoder(definition)._ids(["" if rows[20][1] is None else rows[20][1]])[0] + np.array([1], "<u4").tobytes()
    pieces = sorted((r for r in got if r.doc_id == 20), key=lambda r: r.piece)
    assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[k : k + 256]) for k in range(0, len(ids), 256)]


def test_word_ids_equal_those_of_whole_texts(definition, monkeypatch):
    """Words made up for the test, of which only a few stay known from one call to the next."""
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    rng, encoder = random.Random(8), tokens.Encoder(definition)
    odd = ["|", "a|b", "||", "été", "Été,", "don't", "3.14", "x" * 300, "é" * 90 + ".", "\u0301a", "ΟΔΟΣ", "...", "a.,", "<|", "｜"]
    for _ in range(30):
        batch = [" ".join(rng.choice(odd) if rng.random() < 0.2 else "".join(rng.choices("aeinrst", k=3)) for _ in range(40)) for _ in range(5)]
        assert encoder.encode(pa.array([*batch, ""])) == encoder._ids([*batch, ""])


def test_ids_of_any_mix_of_signs_equal_those_of_whole_texts(definition):
    """Strings made up for the test, in which letters, digits, signs and rarer characters meet in every order."""
    rng, encoder = random.Random(9), tokens.Encoder(definition)
    rare = map(chr, (0, 0x1C, 0x7F, 0x85, 0xA0, 0xB2, 0xBD, 0x130, 0x149, 0x301, 0x30A, 0x331, 0x1F71, 0x2019, 0x2026, 0x212A, 0x4E2D, 0x1F600))
    signs = [*"''''''abstdlmrevWHT.,|<-_ \n\t019", *"ZßéÉçσςΣяЯ", *rare]
    for _ in range(20):
        batch = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(100)] + ["W", chr(0x30A), "<|endoftext|> a"]
        assert encoder.encode(pa.array(["cut off", *batch])[1:]) == encoder._ids(batch)


def test_accents_and_signs_do_not_need_the_whole_tokenizer(definition, monkeypatch):
    """Words made up for the test go to the model alone, whatever signs stand around them."""
    encoder, sent = tokens.Encoder(definition), []
    whole = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: sent.extend(texts) or whole(texts))
    text = " ".join(f"({w}a), {w}a! {w}" for w in map("".join, itertools.product("aéñößя", repeat=4)))
    assert encoder.encode(pa.array([text])) == whole([text])
    assert sum(map(len, sent)) < len(text) / 2


def test_known_words_take_bounded_memory(definition):
    """Neither ever new words nor very long ones, both made up for the test, fill a worker's memory."""
    encoder = tokens.Encoder(definition)
    tracemalloc.start()
    try:
        for start in itertools.product("abcdefghijklmno", repeat=2):
            encoder.encode(pa.array([" ".join("".join((*start, *end)) for end in itertools.product("abcdefghijklmno", repeat=3))]))
        words = tracemalloc.get_traced_memory()[0]
        encoder.encode(pa.array([" ".join(f"{k}" + "xy" * 5_000 for k in range(300))]))
        longer = tracemalloc.get_traced_memory()[0] - words
    finally:
        tracemalloc.stop()
    assert words < 70e6 and longer < 1e6


def test_vector_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(3).integers(1, 101, 500)
    for by in ("norm", "dot"):
        place = packing.best_fit(lengths, (100, 3, 6_000), by=by)
        for b in range(place.max() + 1):
            mine = lengths[place == b]
            assert mine.sum() <= 100 and len(mine) <= 3 and (len(mine) == 1 or (mine**2).sum() <= 6_000)


def test_training_order_round_trip(spark, docs, definition, tmp_path):
    got = training_order.write_training_order(docs, definition, str(tmp_path / "shards"), length=32, per_shard=50).collect()
    assert sorted(r.slot for r in got) == list(range(len(got)))
    for r in got:
        (file,) = (tmp_path / "shards" / f"shard={r.shard}").glob("part-*")
        assert zlib.crc32(file.read_bytes()[r.byte_offset : r.byte_offset + 64]) == r.ids_crc32
    assert sorted(training_order.permuted(np.arange(777), 777, 9)) == list(range(777))


def test_budget_goes_to_siblings_before_ancestors():
    supply = {("a", "en"): 10, ("a", "de"): 100, ("b", "en"): 100}
    assert source_mixing.budget_leaves(100, supply, {}) == {("a", "en"): 10, ("a", "de"): 40, ("b", "en"): 50}
    assert source_mixing.budget_leaves(180, {("a", "en"): 10, ("a", "de"): 20, ("b", "en"): 200}, {}) == {("a", "en"): 10, ("a", "de"): 20, ("b", "en"): 150}


def test_pipeline_keeps_curated_documents_and_the_share_of_the_crawl(spark):
    for crawl, kept in ((5, 5), (60, 31)):  # 30 beside 70, and the document on which the quota ends
        rows = [(i, "one two", "en", "src0" if i < crawl else "src1") for i in range(crawl + 70)]
        left = corpus_pipeline.source_mixing(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "")
        assert dict(left.groupBy("source").count().collect()) == {"src0": kept, "src1": 70}


def test_fingerprints_follow_edits():
    text = sentence(random.Random(8), 400)
    same, edited, other = edit_fingerprints.fingerprints([text, text[:500] + "!" + text[500:], sentence(random.Random(9), 400)])
    assert edit_fingerprints.likeness(same, edited) > 0.8 > 0.3 > edit_fingerprints.likeness(same, other)


def test_similar_fingerprints_share_a_group(spark):
    text, other = (sentence(random.Random(k), 400) for k in (8, 9))
    rows = [(5, text), (3, text), (7, text[:900] + "!" + text[900:]), (4, other), (None, text), (4, text[:50])]
    prints = edit_fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    got = edit_fingerprints.with_groups(prints).select("doc_id", "n_chars", "group_id").collect()
    n = len(text)
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted([(5, n, 3), (3, n, 3), (7, n + 1, 3), (4, len(other), 4), (None, n, None), (4, 50, 4)], key=key)


def test_groups_of_drifting_fingerprints_match_brute_force(spark, monkeypatch):
    """Copies that differ from each other more than from the text between them, in bands of several blocks."""
    monkeypatch.setattr(edit_fingerprints, "BLOCK", 40)
    rng = np.random.default_rng(7)
    prints = np.repeat(rng.integers(0, 256, (2, 128), np.uint8), 150, 0)
    prints = np.where(rng.random(prints.shape) < 0.12, rng.integers(0, 256, prints.shape, np.uint8), prints)
    part = np.arange(300)
    for a in range(300):
        same = prints == prints[a]
        for b in np.flatnonzero(same.reshape(300, 16, 8).all(2).any(1) & (same.mean(1) >= 0.8)):
            part[part == max(part[a], part[b])] = min(part[a], part[b])
    table = spark.createDataFrame([(i, p.tobytes().hex()) for i, p in enumerate(prints)], "doc_id long, fingerprint string")
    assert {r.doc_id: r.group_id for r in edit_fingerprints.with_groups(table).collect()} == dict(enumerate(part.tolist()))


def test_every_operator_takes_odd_rows_and_an_empty_table(spark, docs, rows, definition):
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(25)] + [(3, None, 1)], "doc_id long, quality int, toxic int")
    jobs = {
        "quality": quality_rules.judge_quality, "scores": suffix_tree_model.score_documents,
        "votes": lambda d: neighbour_quality.score_quality(d, labels), "prints": edit_fingerprints.fingerprint_documents,
        "lines": line_dedup.remove_repeated_lines, "near": ngram_join.near_duplicate_groups, "passages": repeated_passages.remove_repeated_passages,
        "packed": lambda d: packing.pack_documents(d, definition), "mixed": lambda d: source_mixing.mix_sources(d, {}, {}, share=1.0),
    }
    for name, job in jobs.items():
        assert job(docs.limit(0)).count() == 0, name
        n = job(docs).count()
        assert n >= len(rows) if name == "packed" else n == len(rows), name


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 91)], "a long, b long")
    assert {(r.node, r.component) for r in components.connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(90, 90), (91, 90)}


def test_pipeline_stages_keep_the_columns(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
