"""The source audit against exact arithmetic over every document, and on odd rows."""

import random
import re
from collections import Counter

import numpy as np

from estate_analytics.llm import source_divergence


def brute_force(rows, least, top):
    """Every (lang, source, part, item, value, rank) from plain dictionaries and unbounded integers."""
    counts, documents = {}, {}
    for doc, (_, text, lang, source) in enumerate(rows):
        own = counts.setdefault(lang or "", {}).setdefault(source or "", Counter())
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            term = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term)
            own[term] += 1
            documents.setdefault((lang or "", term), set()).add(doc)
    out = set()
    for lang, sources in counts.items():
        kept = sorted({t for own in sources.values() for t in own if len(documents[lang, t]) >= least})
        whole = sum(sources.values(), Counter())
        share = lambda own: {t: 1 + 10**9 * (own[t] + 1) // (sum(own[x] for x in kept) + len(kept)) for t in kept}
        shares, q = {s: share(own) for s, own in sources.items()}, share(whole)
        far = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = [(-sum(far(p[t], o[t]) for t in kept), other.encode()) for other, o in shares.items() if other != s]
            terms = [(-far(p[t], q[t]), t.encode()) for t in kept if sources[s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


def test_audit_matches_brute_force(spark, monkeypatch):
    """Chunks hold several terms, terms several spellings; the last rows have nulls, no terms and repeated rows."""
    monkeypatch.setattr(source_divergence, "HELD_ROWS", 50)
    monkeypatch.setattr(source_divergence, "CELLS", 20)
    rng = random.Random(3)
    words = ["The", "the,", "(the", "a-b", "río", "RÍO", "Étang.", "x1y", "www.site.org/the", "12", *(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(90))]
    rows = [(i, " ".join(rng.choices(words, weights=[9] * 10 + [1] * 90, k=rng.randint(0, 40))), rng.choice(["en", "es"]), f"s{rng.randint(0, 3)}") for i in range(80)]
    rows += [(90, "the the", None, None), (91, None, "en", "bare"), (92, "1 2", "fr", "a"), (93, "", "fr", "b"), rows[3], rows[3], (94, "the\x0brío the", "es", "s1")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, source string, chunk string, n int")
    got = source_divergence.audit_sources(docs, least=3, top=12).collect()
    want = brute_force(rows, 3, 12)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    count, total = np.array([0, 7, 10**15 - 1, 4 * 10**15]), np.array(8 * 10**15 + 3)
    assert source_divergence.shares(count, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(total) for c in count]
