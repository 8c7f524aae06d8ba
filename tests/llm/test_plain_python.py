"""Text jobs return what plain Python finds in small tables of made-up texts."""

import hashlib
import math
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from epistar.llm import decontamination, language_model, personal_data, token_counts, url_rules

WORDS = ["the", "Über", "x9", "né", "10.0.0.7", "300.1.2.3", "1.2.3.4.5", "a.b+c@mail.example", "@@x@y.z", "+49 (30) 555-0101",
         "+1 2", "4111111111111111", "4111-1111-1111-1111", "4111 1111 1111 1112", "00000000000000", "\U0001F600", "a@b", "<|endoftext|>",
         "don't", "\x00", "\u00a0", "tabs\t", "two  spaces", "line\n", "E=mc2", "x@y.example.", "+", "- -", "٣٤"]


def texts():
    r = random.Random(5)
    return [None, "", " \n\t", "one", "one", "9" * 3000, "é" * 500] + [
        " ".join(r.choice(WORDS) for _ in range(r.choice((3, 12, 60)))) for _ in range(150)]


ITEMS = [("i1", "The Über x9 né don't"), ("i2", "the"), ("i3", " ".join(WORDS[:16])), ("i4", ""), ("i5", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("texts"))
    rows = texts() + ["before " + " ".join(WORDS[2:16]) + " after", "x9 né don t The Über x9 né don't"]
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out, rows


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(int(c) for c in reversed(digits))) % 10 == 0


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, kind, m.end()) for k, (kind, pattern, good) in enumerate(kinds)
             for m in re.finditer(pattern, text) if good(m.group())]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_personal_data(spark, folder):
    got = {r.doc_id: r for r in personal_data.document_personal_data(spark, folder[0]).collect()}
    assert len(got) == len(folder[1])
    for i, text in enumerate(folder[1]):
        want = base_spans(text or "")
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (i, text, want, got[i].spans)
        assert set(want) <= set(got[i].spans.split(",")) | {""}


def test_numbers_are_found_that_no_labeler_votes_for(spark):
    # Made-up numbers. "Durchwahl" is no cue word; a bare number after it gets no vote at all.
    r = random.Random(3)
    number = lambda: str(r.randrange(10 ** 7, 10 ** 8))
    rows = []
    for i in range(400):
        kind = i % 8
        rows.append((f"Telefon: 0{r.randrange(100, 999)} {number()}" if kind == 0 else
                     f"Durchwahl: 0{r.randrange(100, 999)} {number()}" if kind in (1, 2) else
                     f"Durchwahl {number()}" if kind == 3 else f"{r.choice(['Lager', 'Bestand', 'Los'])} {number()}", kind))
    docs = spark.createDataFrame(rows, "text string, kind int")
    got = [(r.row.kind, [s.kind for s in r.spans]) for r in personal_data.personal_spans(docs).collect()]
    hits = [kind for kind, spans in got if "number" in spans]
    assert sum(k == 3 for k in hits) == 50 and sum(k < 4 for k in hits) == 200
    assert sum(k < 4 for k in hits) / len(hits) == 1.0  # precision
    m = docs.where("kind = 3").select(F.explode(personal_data.candidates(F.col("text"))).alias("m")).select("m.*")
    assert m.where("form OR cue OR context").count() == 0 and m.count() == 50


def test_contamination(spark, folder):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    windows = {}
    for item, text in ITEMS:
        w = words(text)
        windows[item] = {tuple(w[k:k + 10]) for k in range(max(1, len(w) - 9))} if w else set()
    for r in decontamination.contamination_report(spark, folder[0]).collect():
        own = words(folder[1][r.doc_id])
        hit, items = set(), set()
        for item, group in windows.items():
            for w in group:
                for k in range(len(own) - len(w) + 1):
                    if tuple(own[k:k + len(w)]) == w:
                        hit |= set(range(k, k + len(w)))
                        items.add(str(item))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(own), len(hit), len(items), digest)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabulary files")
def test_token_counts(spark, folder):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: r for r in token_counts.document_token_counts(spark, folder[0]).collect()}
    for i, text in enumerate(folder[1]):
        n = len(model.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 512)


def test_url_rules(spark, tmp_path):
    hosts = ["example.net", "EXAMPLE.com", "a.example.com", "example.org", "notexample.net", "net", "x.org:80", ""]
    paths = ["", "/", "/en/", "/en/a?b#c", "/de", "/de/x", "/fr/#/en/", "?q=/de/", "/EN/", "#x"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "example.net/en/", "://net/", "a://b://net/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    for r in url_rules.page_verdicts(spark, str(tmp_path)).collect():
        m = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m.group(1).lower(), m.group(2)) if m else ("", "")
        fits = [rule for rule in rules for h, p in [rule.split("/", 1)]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        best = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, best) and (best is None or r.verdict == rules[best])


def test_unigram_base_of_the_language_model(spark, folder):
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")) + [None]
    counts = {}
    for i, text in enumerate(folder[1]):
        for t in tokens(text) if zlib.crc32(str(i).encode()) % 10 else ():
            counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    for r in language_model.document_language_scores(spark, folder[0]).collect():
        own = tokens(folder[1][r.doc_id])
        base = sum(math.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0
