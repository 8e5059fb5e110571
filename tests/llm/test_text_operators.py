"""Text operators on small made-up rows: nulls, empty and long texts, repeats and clashing columns."""

import collections
import os
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hygeo.llm import (decontamination, hidden_markov, html_text, jaccard_join, packing, personal_data,
                       quality_classifier, secret_scan, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed, n):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 997}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with every odd case; the extra columns clash with names used inside."""
    base = sentence(1, 120)
    texts = [base, base, base + " tail", base.replace("w5 ", "x5 "), None, "", "  \n ", "one", "One", "one two",
             sentence(2, 5000), sentence(3, 60) + "\n" + sentence(3, 60), "A b. C d!\nline\nline\n"]
    rows = [(i, t, "en" if i % 2 else None, i, "x") for i, t in enumerate(texts)] + [(None, "no id here", "en", 0, None), (2, base, "en", 0, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, node long, score string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_near_copies_equal_brute_force(docs, nothing):
    def shingles(text):
        w = WORD.findall((text or "").lower())
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())

    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    want = collections.Counter((d, len(s), first[g] if s else d) for (d, s), g in zip(rows, group))
    assert collections.Counter(map(tuple, jaccard_join.jaccard_components(docs).collect())) == want
    assert jaccard_join.jaccard_components(nothing).count() == 0


def test_a_shared_id_links_nothing(spark):
    """Two made-up texts too different to link, one of them repeated, all under one id."""
    text = [f"t{i}" for i in range(100)]
    other = " ".join(text[:40] + [f"x{i}" for i in range(20)] + text[60:])
    rows = [(5, " ".join(text)), (5, other), (3, " ".join(text[:99])), (7, " ".join(text))]
    got = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == [(3, 97, 3), (5, 98, 3), (5, 98, 5), (7, 98, 3)]


def test_large_regions_join_exactly():
    """Pivots, windows and direct comparison find what all pairs find."""
    texts = []
    for k in range(300):
        words = [f"t{i}" for i in range(90)]
        for j in range(k % 7):
            words[(k * 13 + j * 29) % 90] = f"v{k}x{j}"
        texts.append(" ".join(words))
    block = next(jaccard_join.text_blocks(pa.array(texts)))
    row, h = jaccard_join.shingle_sets(block)
    got = jaccard_join.link_sets(row, h, len(texts))
    sets = [set(h[row == i].tolist()) for i in range(len(texts))]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    assert got.tolist() == root


def test_quality_and_toxicity(spark, docs, nothing):
    made = [(i, ("idiot " if i % 3 == 0 else "") + sentence(i, 40) + ("### !!!" if i % 4 == 0 else "."), int(i % 4 > 0), int(i % 3 == 0))
            for i in range(240)]
    rows = spark.createDataFrame(made, "doc_id long, text string, quality int, toxic int")
    labels = rows.drop("text").filter("doc_id < 180")
    quality = quality_classifier.score_quality(rows, quality_classifier.train_quality(rows, labels)).join(rows, "doc_id")
    assert quality.filter("doc_id >= 180 and (score >= 0.5) = (quality = 1)").count() >= 57
    weights = toxicity.train_toxicity(rows, labels)
    toxic = toxicity.score_toxicity(rows, weights).join(rows, "doc_id")
    assert toxic.filter("doc_id >= 180 and (score >= 0.5) = (toxic = 1)").count() >= 57
    found = toxic.filter("toxic = 1 and size(sentences) > 0").first()
    assert "idiot" in found.text[found.sentences[0].start:found.sentences[0].end]
    assert toxicity.score_toxicity(docs, weights).filter("score between 0 and 1").count() == docs.count()
    untrained = quality_classifier.train_quality(nothing, labels)
    assert {r.score for r in quality_classifier.score_quality(docs, untrained).collect()} == {0.5}
    assert quality_classifier.score_quality(nothing, untrained).count() == 0


def test_hidden_markov_probabilities(docs, nothing):
    got = hidden_markov.hidden_markov_scores(docs, F.col("doc_id") != 10).collect()
    assert len(got) == docs.count() and all(r.score < 0 and r.n_known <= r.n_tokens for r in got)
    assert {r.n_tokens for r in got if r.doc_id in (4, 5, 6)} == {1}
    assert hidden_markov.hidden_markov_scores(nothing, F.lit(True)).count() == 0


def test_training_counts_every_text(docs, monkeypatch):
    """The last round's expected counts are those of all training tokens, each counted once."""
    totals, maximise = [], hidden_markov._maximise
    monkeypatch.setattr(hidden_markov, "_maximise", lambda total, common: totals.append(total[:hidden_markov.CLASSES].sum()) or maximise(total, common))
    tokens = hidden_markov.hidden_markov_scores(docs, F.lit(True)).first().train_tokens
    assert totals[-1] == pytest.approx(tokens, rel=1e-3)


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, packing.TOKENIZER_FILE))
    rows = docs.filter("doc_id is not null and (doc_id <> 2 or text like '%tail')")
    got = packing.pack_documents(rows, folder).collect()
    pieces = {(r.doc_id, r.piece): r for r in got}
    for r in rows.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [packing.END_ID]
        mine = [pieces[k] for k in sorted(pieces) if k[0] == r.doc_id]
        assert sum(p.length for p in mine) == len(ids)
        for p in mine:
            raw = b"".join(i.to_bytes(4, "little") for i in ids[p.start:p.start + p.length])
            assert zlib.crc32(raw) == p.ids_crc32
    bins = collections.defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert packing.pack_documents(nothing, folder).count() == 0


def test_encoder_equals_tokenizer():
    from tokenizers import Tokenizer
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    texts = ["a   b", "a  ", "  ", "\n\n x  y\n\nz ", "", "x　 y   z ", "it's we'll, 12.5% (ok)!!", "é  é,", None, "1,2;3",
             "<|endoftext|>", "a  <|endoftext|>  b.<|endoftext|><|endoftext|>x ", "", "<|endo", "ftext|>", "d"]
    block = next(packing.text_blocks(pa.array(texts)))
    ids, starts = encoder.encode(block)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for i, text in enumerate(texts):
        assert ids[starts[i]:starts[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_personal_data_learns_from_every_candidate(spark, monkeypatch):
    """The numbers are made up."""
    seen = []
    monkeypatch.setattr(personal_data, "checkpoint", lambda df: seen.append(df.count()) or df)
    values = [F.lit(1.0).alias(c) for c in personal_data.FEATURES]
    candidates = spark.range(20_500).select(
        F.lit("phone").alias("family"), F.col("id").cast("string").alias("match"), F.lit("").alias("before"), F.lit(True).alias("base"), *values)
    assert personal_data.fit_candidates(candidates) == (None, {}) and seen == [20_500]


def test_every_candidate_counts_for_trees_and_thresholds(spark, monkeypatch):
    """Each candidate is judged once, by trees that don't know it, and the final trees know all."""
    known, judged = [], []
    monkeypatch.setattr(personal_data, "_fit", lambda voted: known.append({r.size for r in voted.collect()}) or len(known) - 1)
    monkeypatch.setattr(personal_data, "_scored", lambda voted, model: judged.append(
        ({r.size for r in voted.collect()}, model)) or voted.withColumn("score", F.col("label") * 0.9))
    values = [F.lit(1.0).alias(c) for c in personal_data.FEATURES if c != "size"]
    candidates = spark.range(400).select(F.lit("email").alias("family"), (F.col("id") % 2 == 0).alias("base"), F.lit("").alias("before"),
                                         F.col("id").cast("string").alias("match"), F.col("id").cast("double").alias("size"), *values)
    monkeypatch.setattr(personal_data, "_votes", lambda: F.col("base").cast("double"))
    model, thresholds = personal_data.fit_candidates(candidates)
    everything = set(map(float, range(400)))
    assert known[model] == everything == judged[0][0] | judged[1][0] and thresholds == {"email": 0.9}
    assert all(not rows & known[by] for rows, by in judged)


def test_personal_data_and_secrets(spark, nothing):
    """All addresses, numbers and secrets are made up."""
    text = "é mail a.b@c-d.example or +1 (509) 555-6973, card 4111 1111 1111 1111 at 10.0.0.7 not 999.1.1.1"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (1, text)], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(rows).collect()}
    assert [text[s.start:s.end] for s in found[1].base] == ["a.b@c-d.example", "10.0.0.7", "4111 1111 1111 1111", "+1 (509) 555-6973"]
    assert found[2].spans == found[3].spans == [] and personal_data.personal_data(nothing).count() == 0
    both = rows.limit(1).crossJoin(spark.createDataFrame([(found[1].base,)], "spans array<struct<rank:int,start:long,end:long,kind:string>>"))
    assert both.select(personal_data.redact(F.col("text"), F.col("spans"))).first()[0] == (
        "é mail [email] or [phone], card [card] at [ip] not 999.1.1.1")
    secret = "user=alice https://db.example.com/x Zk3jf9ALwq8sPdo20fjeKx then token: 'abcdef1'"
    rows = spark.createDataFrame([(1, secret), (2, "only Zk3jf9ALwq8sPdo20fjeKx"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.find_secrets(rows).collect()}
    assert found == {1: ["identifier", "opaque", "assign"], 2: [], 3: []}
    assert secret_scan.find_secrets(nothing).count() == 0


def test_secrets_link_wherever_they_stand(spark):
    """A made-up key 160 characters before its identifier is found at every place in a text."""
    key = "Zk3jf9ALwq8sPdo20fjeKx" * 4
    rows = [(i, "." * i + " " + k + " " + "." * 158 + " user=alice") for i in range(0, 200, 10) for k in (key, key * 5)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [[s.kind for s in r.spans] for r in found] == [["opaque", "identifier"]] * len(rows)


def test_leaks_with_other_values(spark, nothing):
    """A made-up question with its numbers and names replaced is found; an unrelated text is not."""
    question = "A train leaves Chicago at 60 mph and travels for 5 hours before Bob counts 60 people on it."
    rows = spark.createDataFrame([
        (1, "Some words before. " + question.replace("60", "45").replace("Bob", "Alice") + " More words follow."),
        (2, "A train ride for 5 hours is long."), (3, None), (4, ""), (None, question)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "short"), (10, question)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(rows, benchmark).collect()] == [(1, 7)]
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    short = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Name it."), (3, "who wrote hamlet")], "item_id long, text string")
    asked = spark.createDataFrame([(1, "Question: who wrote Hamlet, then?"), (2, "Name it. Who wrote Macbeth?"), (3, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in decontamination.find_leaks(asked, short).collect()) == [(1, 1, 1.0, 0), (1, 3, 1.0, 0)]
    assert decontamination.find_leaks(rows, benchmark.limit(0)).count() == 0


def test_leaks_with_repeated_windows(spark):
    """Made-up questions: copies and variants count one by one, and values must agree in one of them."""
    numbers = "What is the mean of the numbers 3, 5, 7, 9, 11, 13, 15?"
    train = "A train leaves the station at 60 mph and travels for 5 hours before the guard counts 60 people on it."
    first, second = train.replace("60", "45").replace("5 hours", "7 hours"), train.replace("60", "80").replace("5 hours", "9 hours")
    rows = spark.createDataFrame([
        (1, numbers), (2, train + " " + first), (3, first + " Then another one. " + second), (4, train.replace("60 mph", "45 mph")),
        (5, first.replace("travels for", "travels on and on for") + " " + second.replace("travels for", "then travels for"))],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, numbers), (2, train)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(rows, benchmark).collect()}
    assert found == {(1, 1), (2, 2), (3, 2), (5, 2)}


def test_page_text(spark):
    """Made-up pages: the article without menu, advert, form, script and comments."""
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a><a>News</a></nav><article><h1>A &amp; b</h1>"
            "<p>First   <b>par</b>agraph is here.<p>Second one<script>x='</p>'</script> follows.<div class='ad'>Buy now</div>"
            "<p>Third.</p></article><div class='comments'><p>Nice post</p></div><footer>&copy; us</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p>cut off &am")], "page_id long, url string, html string")
    got = {r.page_id: r for r in html_text.extract_main_text(rows, html_text.learn_weights(rows)).collect()}
    assert got[1].text == "A & b First paragraph is here. Second one follows. Third."
    assert got[2].text == got[3].text == "" and got[1].n_chars == len(got[1].text)


def test_wrappers_named_like_asides():
    """Made-up pages whose layout wrappers carry names such as has-sidebar."""
    text = "The old bridge was built by the people of the town."
    side = "<div class='sidebar'>Buy now</div>"
    for page in (f"<div class='content has-sidebar'><article><h1 class='article-header'>How the town got its bridge</h1><p>{text}</p></article>{side}</div>",
                 f"<div id='page' class='with-menu'><h1>How the town got its bridge</h1><p>{text}</p>{side}</div>",
                 f"<main><div class='has-sidebar'><h1>How the town got its bridge</h1><p>{text}</p>{side}</div></main>"):
        assert html_text.main_text(f"<html><body>{page}</body></html>", {}) == "How the town got its bridge " + text
    comments = "<div class='comments-area'><article class='comment'>Nice post</article></div>"
    assert html_text.main_text(f"<article><p>{text}</p></article>{comments}", {}) == text
