"""Text jobs on small tables made up for the tests, with nulls, empty and repeated texts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epistar.llm import (decontamination, fingerprints, html_text, language_model, mixing, near_duplicates,
                         personal_data, token_counts, toxicity, url_rules)
from epistar.llm.signature_tree import SignatureTree
from epistar.sources.tables import new_run_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n, words=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


def table(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], len(t or ""))
                                  for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "é\U0001F600 \x00", prose(1, 30_000), "one", "x" * 200_000]


def test_mix_reaches_targets_and_repeats_alike(spark):
    docs = table(spark, [prose(i, 20 + i % 50) for i in range(600)] + ODD[:5])
    run = lambda: {r.row.doc_id: r for r in mixing.allot(docs).collect()}
    got = run()
    assert got == run() and len(got) == 605
    for name in ("a", "b", None):
        own = [r for r in got.values() if r.row.source == name]
        assert abs(sum(r.size * len(r.positions) for r in own) - own[0].target) < 70
        assert all(len(r.positions) <= 3 and all(0 <= p <= 1 for p in r.positions) for r in own)
    assert not got[600].positions and got[600].size == 0
    order = mixing.mix(docs)
    assert order.columns == docs.columns and order.count() == sum(len(r.positions) for r in got.values())


def test_phrases_are_found_exactly_and_nearby(spark):
    item = prose(2, 12)
    words = item.split()
    docs = table(spark, [f"before {item.upper()} after", " ".join(words[:5] + ["gap"] + words[5:]), *ODD])
    items = spark.createDataFrame([("i", item), ("short", "one"), ("none", ""), (None, None)], "item_id string, text string")
    hits = lambda slack: {r.key: {(m.item, m.start, m.end) for m in r.matches}
                          for r in decontamination.contamination(docs, items, slack=slack).collect()}
    exact = hits(0)
    assert exact[0] == {("i", 1, 13)} and exact[1] == set() and exact[2] == set()
    assert exact[5] == exact[8] == {("short", 0, 1)}
    assert any(m[0] == "i" for m in hits(1)[1])


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    item = prose(2, 12)
    spark.createDataFrame([("long", item), ("short", "of the")], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = table(spark, ["one of the many", f"before {item} after", "of the " * 9])
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()} == {0, 2}


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for i in range(60):
        base = prose(100 + i // 6, 60).split()
        for k in range(i % 6):
            base[(7 * k + i) % 60] = "changed"
        texts.append(" ".join(base))
    texts += ODD + ["a b", "A b"]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split(" ")) != [""] and
            (t or "").strip() else set() for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.key: r.component_id for r in near_duplicates.near_duplicate_components(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_groups_larger_than_a_bin_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BIN_SETS", 20)
    monkeypatch.setattr(near_duplicates, "SHARED", 2)
    base = prose(9, 300).split()
    texts = [" ".join(base[:i] + [f"new{i}"] + base[i + 1:]) for i in range(120)]
    got = near_duplicates.near_duplicate_components(table(spark, texts))
    assert {r.component_id for r in got.collect()} == {0}


def test_signature_tree_connects_what_all_pairs_connect():
    r = np.random.default_rng(3)
    sets = []
    for _ in range(40):
        base = r.integers(1, 2**63, 50, dtype=np.uint64)
        sets += [np.unique(np.where(r.random(50) < p, r.integers(1, 2**63, 50, dtype=np.uint64), base))
                 for p in (0, 0.05, 0.1, 0.2)]
    tree, group = SignatureTree(sets, 80), list(range(len(sets)))
    for links in (tree.links(),):
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
    for i in range(len(sets)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                assert group[i] == group[j]


def test_fingerprints_estimate_similarity(spark):
    a, b = prose(5, 600, 10**6).split(), prose(6, 600, 10**6).split()
    rows = [(" ".join(a), " ".join(a[:450] + b[:150])), (" ".join(a), " ".join(b)), ("same", "same"), ("", None), ("", "x")]
    df = spark.createDataFrame(rows, "a string, b string").withColumns(
        {c + c: fingerprints.fingerprint(F.col(c)) for c in "ab"})
    got = [r[0] for r in df.select(fingerprints.likeness(F.col("aa"), F.col("bb"))).collect()]
    assert abs(got[0] - 0.6) < 0.15 and got[1] < 0.08 and got[2:] == [1, 1, 0]


def test_personal_data_is_found_and_redacted(spark):
    # Made-up addresses, numbers and an access token.
    text = 'é a@b.example 10.0.0.256 10.0.0.1 pay 4111 1111 1111 1111 +1 (555) 555-0100 token = "' + "0a1b" * 9 + '"'
    docs = table(spark, [text, *ODD] + ["9" * 20_000, "a@b.example " * 300])
    got = {r.row.doc_id: r for r in personal_data.personal_spans(docs).collect()}
    found = [(s.kind, text[s.start:s.end]) for s in got[0].base]
    assert found == [("email", "a@b.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 555-0100")]
    assert len(got[len(ODD) + 2].base) == 300 and not any(got[i].spans for i in range(1, len(ODD) + 2))
    clean = personal_data.personal_spans(docs).where("row.doc_id = 0").select(
        personal_data.redact(F.col("row.text"), F.col("base"))).first()[0]
    assert clean.startswith("é [EMAIL] 10.0.0.256 [IP] pay [CARD] [PHONE] token")


def test_toxic_words_are_learnt(spark):
    # Made-up insult in otherwise random text.
    texts = [prose(i, 40) + (" bonehead, " + prose(i, 9) + " bonehead" if i % 4 == 0 else "") for i in range(400)]
    docs = table(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(7, None)], "doc_id long, toxic int")
    got = {r.row.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((got[i].score >= 0.3) == (i % 4 == 0) for i in range(300, 400)) and len(got) == 408
    spans = [texts[300][s.start:s.end] for s in got[300].spans]
    assert spans == ["bonehead", "bonehead"] and got[400].score == got[401].score < 0.3


@pytest.mark.parametrize("n, toxic, words", [(2400, 20, 40), (60, 15, 1800)])
def test_rare_toxic_labels_and_long_documents_are_learnt(spark, monkeypatch, n, toxic, words):
    monkeypatch.setattr(toxicity, "TRAINING_DOCS", 240)
    # Made-up insult in otherwise random text.
    texts = [prose(i, words) + (" bonehead" * 3 if i % (n // toxic) == 0 else "") for i in range(n)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % (n // toxic) == 0)) for i in range(n)], "doc_id long, toxic int")
    got = {r.row.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((got[i] >= toxicity.THRESHOLD) == (i % (n // toxic) == 0) for i in range(n))


def test_language_model_is_a_distribution_and_learns(spark):
    docs = table(spark, ["a b c d e f g h " * 12] * 150 + ODD[:5] + ["unseen words"])
    got = {r.key: r for r in language_model.language_scores(docs, docs.where("doc_id < 150")).collect()}
    assert got[0].score > got[0].base_score / 2 and got[0].n_tokens == 97 and got[0].train_tokens == 97 * 150
    assert got[150].n_tokens == got[151].n_tokens == 1 and got[155].n_known == 1 and got[155].score < -3
    network = language_model.Network.fresh(np.ones(language_model.CLASSES * language_model.PER_CLASS), 9.0)
    every = np.arange(language_model.CLASSES * language_model.PER_CLASS + 1)
    value, _ = network.output(np.repeat(np.ones((1, language_model.STATE), np.float32), len(every), axis=0), every)
    assert abs(np.exp(value).sum() - 1) < 1e-3


@pytest.mark.parametrize("share", [language_model.SHARE_TOKENS, 20_000])
def test_language_model_learns_from_long_documents_in_shares(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "SHARE_TOKENS", share)
    docs = table(spark, ["a b c d e f g h " * 2000] * 6)
    got = language_model.language_scores(docs, docs).collect()
    assert len(got) == 6 and all(r.score > r.base_score / 2 for r in got)


def test_token_counts_come_from_the_cache(spark, monkeypatch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    cache, docs = new_run_folder(spark, "test-cache"), table(spark, ODD)
    first = token_counts.token_counts(docs, tokenizer, cache).collect()
    assert len(first) == len(ODD) and {r.n_tokens for r in first if r.key < 2} == {0}
    assert spark.read.parquet(cache).count() == len({t or "" for t in ODD})
    again = token_counts.token_counts(docs.limit(4), tokenizer, cache)
    assert again.count() == 4 and spark.read.parquet(cache).count() == len({t or "" for t in ODD})


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("b.com", "/", "block"), ("a.b.com", "/x", "allow")], "host string, path string, verdict string")
    urls = {"http://a.B.com/xy?q": "allow", "http://a.b.com/y": "block", "http://ab.com/": "allow", "b.com/": "allow",
            "http://b.com": "allow", None: "allow"}
    pages = spark.createDataFrame([(u, "clash") for u in urls] * 2, "url string, host string")
    got = url_rules.judge(pages, rules).collect()
    assert len(got) == 12 and all(r.verdict == urls[r.row.url] for r in got)
    assert url_rules.judge(pages, rules.limit(0)).where("verdict = 'allow'").count() == 12


def test_page_text_leaves_out_furniture_and_site_templates(spark):
    page = lambda i: (f"<html><head><title>t</title></head><body><nav>menu</nav><div class='ad'>buy</div><div>Site slogan</div>"
                      f"<script>if (a < b) '</p>'</script><p>Text&nbsp;{i} &amp; <b>more</b><br>words<p>End {i}<footer>f</footer>")
    pages = spark.createDataFrame([(f"http://h.example/{i}", page(i)) for i in range(8)]
                                  + [("http://h.example/m", "<p>out</p><article><h1>In</h1>\n a\n b</article>"), (None, None),
                                     ("x", "<div")], "url string, html string")
    got = {r.row.url: r.text for r in html_text.extract(pages).collect()}
    assert got["http://h.example/3"] == "Text 3 & more words\n\nEnd 3"
    assert got["http://h.example/m"] == "In\n\na b" and got[None] == "" and len(got) == 11


def test_page_text_leaves_out_what_recurs_inside_articles(spark):
    page = lambda i: f"<article><h1>Story {i}</h1><div>Read our other stories</div><p>Text {i}</p></article>"
    pages = spark.createDataFrame([(f"http://h.example/{i}", page(i)) for i in range(8)]
                                  + [(f"http://copies.example/{i}", page(1)) for i in range(8)], "url string, html string")
    got = {r.row.url: r.text for r in html_text.extract(pages).collect()}
    assert got["http://h.example/3"] == "Story 3\n\nText 3"
    assert got["http://copies.example/3"] == "Story 1\n\nRead our other stories\n\nText 1"


def test_comment_articles_are_not_the_main_part():
    # Made-up reader comment.
    assert html_text.main_text("<div>Long story</div><article class='comment'>I agree</article>", set()) == "Long story"


def test_furniture_names_do_not_delete_the_article():
    text = lambda page: html_text.main_text(page, set())
    story = "<article><div class='entry-header'><h1>Head</h1></div><p>Story <span class='ad'>buy</span> goes on</article>"
    for name in ("layout has-sidebar", "sidebar"):
        assert text(f"<div class='{name}'>{story}</div>") == "Head\n\nStory goes on"
    assert text("<article><div class='header'><h1>Head</h1></div><p>Story</article>") == "Head\n\nStory"
    assert text("<p>A story in plain elements</p><div class='related'><article>Teaser</article></div>") == "A story in plain elements"


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline_stages_accept_odd_and_empty_tables(spark, rows, tmp_path):
    docs = table(spark, ODD + [prose(i, 50) for i in range(20)]).withColumn("key", F.lit("clash"))
    docs = docs if rows == "odd" else docs.limit(0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, 1), (10, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(8, 50)[:100])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == docs.columns and (out.count() > 0) == (rows == "odd")
