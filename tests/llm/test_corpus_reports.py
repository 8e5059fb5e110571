"""Filter audit, source differences and nearest vectors against plain Python versions."""

import collections
import itertools
import math
import re

import numpy as np
import pytest

from hygeo.llm import filter_audit, nearest_vectors, source_terms

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(source_terms.LETTERS, source_terms.LETTERS.lower())


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents with every odd case; the extra columns clash with names used inside."""
    plain = " ".join(f"Wort{i}, is-is 'é{i % 3}" for i in range(40))
    texts = [plain, plain, None, "", "A B C", "tail " + plain, "x " * 60, "many 50% | words # " + plain, plain.upper(), "  \n\t ", "long " * 30_000]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "x", 1) for i, t in enumerate(texts)]
    rows += [(i + 20, texts[i % 9], "en", "big", "y", 2) for i in range(80)] + [(None, plain, "fr", "alone", None, 3), (0, plain, "en", "big", None, 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, digest string, n int").repartition(5)


def audit(documents, labels):
    """The audit, step by step for each order."""
    out = collections.defaultdict(lambda: [0] * 7)
    rows = []
    seen = set()
    for r in sorted(documents, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.source or "")):
        text = r.text or ""
        words = WORD.findall(text)
        fails = {"A"} if len(words) < 50 else set()
        fails |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
        fails |= {"D"} if re.search("[#$%&*|]", text) else set()
        fails |= {"E"} if text in seen else set()
        seen.add(text)
        rows.append((r.source or "", fails, *labels.get(r.doc_id, (0, 0))))
    for part, fails, good, toxic in rows:
        for order in map("".join, itertools.permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order):
                total = out[part, order, step + 1]
                now = letter in fails and not gone
                total[2] += letter in fails and gone
                gone |= now
                for i, add in enumerate([not gone, now, 0, fails == {letter}, now and good, now and toxic]):
                    total[i] += int(add)
    shapley = collections.Counter()
    for (part, order, step), total in out.items():
        shapley[part, order[step - 1]] += total[1]
    return {(*k, *v[:6], shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_equals_brute_force(spark, corpus):
    labels = spark.createDataFrame([(i, int(i % 2), int(i % 3 == 0)) for i in range(40)] * 2, "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in filter_audit.audit_filters(corpus, labels).collect()]
    assert len(got) == len(set(got))
    assert set(got) == audit(corpus.collect(), {i: (i % 2, i % 3 == 0) for i in range(40)})
    assert filter_audit.audit_filters(corpus.limit(0), labels).count() == 0


def test_unique_texts_are_cleared(spark):
    texts = spark.createDataFrame([(i % 900, bytearray(str(i % 900), "ascii")) for i in range(1000)], "n long, digest binary")
    found = filter_audit.possible_repeats(texts).collect()
    assert all(r.possible for r in found if r.n < 100)
    assert sum(r.possible for r in found if r.n >= 100) < 80


def differences(documents, least, top):
    groups, held = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for r in documents:
        terms = TERM.findall((r.text or "").translate(LOWER))
        groups[r.lang or "", r.source or ""].update(terms)
        held[r.lang or ""].update(set(terms))
    out = set()
    for lang, in_documents in held.items():
        kept = [t for t, n in in_documents.items() if n >= least]
        whole = sum((c for (g, _), c in groups.items() if g == lang), collections.Counter())
        share = lambda counts: {t: 1 + 10**9 * (counts[t] + 5) // (sum(counts[k] for k in kept) + 5 * len(kept)) for t in kept}
        shares = {s: share(c) for (g, s), c in groups.items() if g == lang}
        for source, p in shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other) for other, q in shares.items() if other != source]
            overall = share(whole)
            more = [(overall[t] - p[t], t) for t in kept if groups[lang, source][t] and p[t] > overall[t]]
            order = lambda x: (x[0], x[1].encode())
            out |= {(lang, source, "pair", item, -v, i + 1) for i, (v, item) in enumerate(sorted(pairs, key=order))}
            out |= {(lang, source, "term", item, -v, i + 1) for i, (v, item) in enumerate(sorted(more, key=order)[:top])}
    return out


@pytest.mark.parametrize("least, top", [(30, 50), (1, 7)])
def test_source_differences_equal_brute_force(corpus, monkeypatch, least, top):
    got = [tuple(r) for r in source_terms.source_differences(corpus, least, top).collect()]
    assert len(got) == len(set(got))
    assert set(got) == differences(corpus.collect(), least, top)


def test_only_sums_are_shuffled_to_count_terms(corpus):
    plan = source_terms.term_counts(corpus)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Aggregate") == 1 and "CoGroup" not in plan


def test_no_documents_have_no_differences(corpus):
    assert source_terms.source_differences(corpus.limit(0)).count() == 0


def cosines(rows):
    """All valid rows by id, and the cosine of each two."""
    valid = {i: np.array(v, dtype=float) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    return valid, lambda a, b: float(valid[a] @ valid[b] / np.linalg.norm(valid[a]) / np.linalg.norm(valid[b]))


def test_nearest_vectors_of_odd_rows(spark):
    """Made-up vectors: repeats, ties, invalid rows, another length and a single row of its length."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=5).tolist()) for i in range(60)] + [(60 + i, [1.0, 2.0, 3.0, 4.0, 5.0]) for i in range(45)]
    rows += [(200, None), (201, []), (202, [0.0] * 5), (203, [1.0, None, 1.0, 1.0, 1.0]), (204, [float("nan")] + [1.0] * 4),
             (205, [float("inf")] + [1.0] * 4), (250, [1.0, 1.0]), (251, [1.0, 0.5]), (300, [1.0] * 9), (None, [1.0] * 5), (100, [1.0, 2.0, 3.0, 4.0, 5.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, key string, rank int").repartition(4)
    found = collections.defaultdict(list)
    for r in nearest_vectors.nearest_vectors(table, table.vec_id % 50 == 0).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    valid, cosine = cosines(rows)
    assert set(found) == {0, 50, 100, 250}
    for query, near in found.items():
        others = [i for i in valid if i != query and len(valid[i]) == len(valid[query])]
        assert [r for r, _, _ in sorted(near)] == list(range(1, min(5, len(others)) + 1))
        assert all(score == pytest.approx(cosine(query, i), abs=1e-12) for _, i, score in near)
    assert [i for _, i, _ in sorted(found[100])] == [60, 61, 62, 63, 64]
    assert [i for _, i, _ in sorted(found[250])] == [251]
    assert nearest_vectors.nearest_vectors(table.limit(0), table.vec_id % 50 == 0).count() == 0


def test_nearest_vectors_recall(spark):
    """Of vectors without any structure, the hardest case, nine in ten true neighbours are found."""
    vectors = np.random.default_rng(5).normal(size=(4000, 48))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest_vectors(table, table.vec_id % 20 == 0).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit[::20] @ unit.T
    near[np.arange(200), np.arange(0, 4000, 20)] = -1
    want = {(20 * q, int(i)) for q, row in enumerate(near) for i in np.argsort(-row)[:5]}
    assert len(got) == 1000 and len(got & want) >= 900
