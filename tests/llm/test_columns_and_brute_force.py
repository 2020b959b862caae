"""Columns named like those used inside, and plain recomputation of what the corpus operators return."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from estate_analytics.llm import edit_fingerprints, line_dedup, packing, quality_rules, source_mixing, suffix_tree_model, tokens, training_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TAKEN = (
    "row hash key line first last end whole rest place bucket left mix domain tokens copies id size own at group stay stays only "
    "n_removed _doc_id _lost _kept _lang upto before count part text_ component_id n_shingles kept"
).split()


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test, with copies, repeated lines, blanks and nulls."""
    rng = random.Random(21)
    words = "The river and stone, green walks to a in bright window. café été # | 12".split()
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = ["\n".join(line(rng.randint(1, 14)) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    texts += [texts[3], texts[3] + " end", "", None, " \n\t", "one", "same line here\n" * 5, line(9_000)]
    return [(i, t, "en" if i % 4 else None, f"src{i % 3}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_stages_leave_columns_with_any_name_as_they_are(spark, rows):
    named = spark.createDataFrame([(*r, 7, *(f"{r[0]}-{c}" for c in TAKEN)) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in TAKEN))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, named, "")
        assert left.columns == named.columns, name
        for r in left.collect():
            assert all(r[c] == f"{r.doc_id}-{c}" for c in TAKEN), name


def test_base_figures_of_quality(docs, rows):
    for r in quality_rules.judge_quality(docs).collect():
        text = rows[r.doc_id][1] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 2_000 else None
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        if inside is not None:
            assert r.n_repeat_words == len(inside)
            assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words)) and not (r.base_failed and r.kept)


def test_unigram_scores(docs, rows):
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, *_ in rows}
    split = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t, *_ in rows}
    seen = [w for i, ws in split.items() if not held[i] for w in ws]
    counts = {w: seen.count(w) for w in set(seen)}
    for r in suffix_tree_model.score_documents(docs).collect():
        own = split[r.doc_id]
        score = sum(math.log10((counts.get(w, 0) + 1) / (len(seen) + len(counts) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in counts for w in own), len(seen))
        assert r.base_score == pytest.approx(score, rel=1e-9)
        assert r.score < 0


def test_mixing_takes_whole_epochs_and_then_the_first_documents_of_an_order(docs, rows):
    supply = {}
    for _, t, lang, source in rows:
        supply.setdefault(("other", lang or "", source), []).append(len(WORD.findall(t or "")))
    quota = source_mixing.budget_leaves(1.4 * sum(map(sum, supply.values())), {k: 2 * sum(v) for k, v in supply.items()}, {})
    got = source_mixing.mix_sources(docs, {}, {}, share=1.4, epochs=2).collect()
    for leaf, sizes in supply.items():
        taken = sorted(((r.mix.copies, r.mix.tokens) for r in got if (r.lang or "", r.source) == leaf[1:]), reverse=True)
        total = sum(c * n for c, n in taken)
        assert total >= quota[leaf] - 1e-6 and total - quota[leaf] <= max(sizes)
        assert {c for c, _ in taken} <= {int(quota[leaf] // sum(sizes)), int(quota[leaf] // sum(sizes)) + 1}


def test_every_document_is_packed_with_its_own_ids(docs, rows):
    definition = tokens.read_tokenizer()
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(definition)
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows}
    pieces = packing.pack_documents(docs, definition, tokens=512).collect()
    for r in pieces:
        assert r.start == 512 * r.piece and r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
    assert {i: sum(r.length for r in pieces if r.doc_id == i) for i in ids} == {i: len(x) for i, x in ids.items()}


def test_training_files_hold_every_token(docs, rows, tmp_path):
    definition = tokens.read_tokenizer()
    got = training_order.write_training_order(docs, definition, str(tmp_path / "order"), length=64, per_shard=20).collect()
    wanted = sum(len(tokens.encoder(definition)._ids([t or ""])[0]) // 4 + 1 for _, t, *_ in rows)
    assert sum(r.n_tokens for r in got) == wanted and max(r.n_tokens for r in got) == 64


def test_edited_texts_of_fingerprints(docs, rows):
    """The last half of each text gives way to the beginning of the next document."""
    texts = [t or "" for _, t, *_ in rows]
    got = {r.doc_id: r for r in edit_fingerprints.fingerprint_documents(docs).collect()}
    for i, text in enumerate(texts):
        half, other = len(text) // 2, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - half] + other[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_lines_lose_only_repeats(docs, rows):
    kept = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    seen = set()
    for i, text, *_ in rows:
        seen |= set((text or "").split("\n"))
    left = [x for t in kept.values() if t for x in t.split("\n") if x.strip()]
    assert len(left) == len(set(left)) and set(left) <= seen
