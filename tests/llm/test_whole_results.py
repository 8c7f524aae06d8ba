"""Text jobs lose nothing: articles inside forms, repeated ids, short texts and the training order."""

import random

import corpus_pipeline
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from epistar.llm import decontamination, fingerprints, html_text, near_duplicates

DOCS = "doc_id long, text string, source string, n_chars long, digest string, clean string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(400)}" for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "ab"[k % 2], 0, "clash", "clash") for k, (i, t) in enumerate(rows)], DOCS)


def test_wrappers_and_words_in_attributes_keep_the_article():
    text = lambda page: html_text.main_text(page, set())
    story = "<h1>Head</h1><p>Story goes on for a while</p>"
    for around in ("form", "aside", "header", "dialog"):
        assert text(f"<{around}><p>menu</p><article>{story}</article></{around}>") == "Head\n\nStory goes on for a while"
    assert text(f"<body><form method='post'><div>{story}</div></form></body>") == "Head\n\nStory goes on for a while"
    assert text(f"<article>{story}<form>Your name</form></article><form>Search</form>") == "Head\n\nStory goes on for a while"
    for words in ('title="the hidden truth"', 'class="content hidden md:block"', "data-x='display none'", 'aria-hidden="false"'):
        assert text(f"<div {words}>{story}</div>") == "Head\n\nStory goes on for a while"
    for words in ("hidden", "class=x hidden=''", 'aria-hidden="true"', 'style="color:red; display: none"'):
        assert text(f"<p>Seen</p><div {words}>{story}</div>") == "Seen"


def test_unrelated_short_texts_have_unlike_fingerprints(spark):
    for n in (1, 4, 6):
        r = random.Random(n)
        texts = spark.createDataFrame([(i, " ".join(f"{r.random():.9f}" for _ in range(n))) for i in range(200)], "i int, text string")
        made = texts.select("i", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
        prints = [x.f for x in made]
        assert len(set(prints)) == 200
        same = lambda a, b: sum(x == y for x, y in zip(a, b)) / 256
        highest = max(same(prints[i], prints[j]) for i in range(200) for j in range(i))
        assert (highest - 1 / 16) / (1 - 1 / 16) < 0.5
        assert prints[:20] == [x.f for x in texts.where("i < 20").select(fingerprints.fingerprint(F.col("text")).alias("f")).collect()]


def test_texts_that_share_an_id_are_judged_each_on_its_own(spark):
    a, b = prose(1, 60), prose(2, 60)
    near = " ".join(a.split()[:-1] + ["end"])
    docs = table(spark, [(1, a), (2, near), (2, b), (2, ""), (3, b), (3, b), (None, near), (None, prose(3, 60)), (4, None)])
    kept = sorted(((r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=repr)
    assert kept == sorted([(1, a), (2, b), (2, ""), (None, prose(3, 60)), (4, None)], key=repr)
    found = near_duplicates.near_duplicate_components(docs.where("doc_id IS NOT NULL")).collect()
    assert len(found) == 7 and sum(r.n_shingles == 0 for r in found) == 2


def test_training_order_survives_many_files(spark, tmp_path, monkeypatch):
    docs = table(spark, [(i, prose(i, 30)) for i in range(400)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen = []
    stage = lambda spark, docs, folder: seen.append(corpus_pipeline.mix_sources(spark, docs, folder)) or seen[0].repartition(9)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("mix", stage)])
    out = corpus_pipeline.run(spark, str(tmp_path))
    at = {}
    for r in seen[0].collect():
        at.setdefault(r.doc_id, []).append(r[corpus_pipeline.POSITION])
    got = [at[r.doc_id].pop(0) for r in out.collect()]
    assert out.columns == docs.columns and len(got) > 300 and got == sorted(got) and got[0] < 0.05


def test_phrase_index_is_read_in_small_groups_of_rows(spark, tmp_path):
    # Long texts of numbers, made up for the test: each fills an index block.
    texts = spark.range(10).coalesce(1).select(
        F.col("id").alias("doc_id"), F.array_join(F.sequence(F.col("id"), F.lit(600_000)), " ").alias("text"))
    decontamination.build_index(texts, str(tmp_path / "index"))
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    groups = [m.row_group(i) for m in files for i in range(m.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 10
    assert max(g.total_byte_size for g in groups) < 1 << 25
