"""Feeds don't wait for each other while they are ingested."""

from threading import Barrier

from epistar.sources.feeds import CASES, DEATHS
from epistar.streaming import ingest


def test_feeds_are_ingested_at_the_same_time(spark, monkeypatch):
    both = Barrier(2, timeout=20)  # passes only when two feeds are under way together
    seen = []
    monkeypatch.setattr(ingest, "ingest_feed", lambda spark, landing, *rest: (both.wait(), seen.append(landing)))
    ingest.ingest_feeds(spark, "landing", "raw", "progress", (CASES, DEATHS), state_store=None)
    assert sorted(seen) == ["landing/tb_cases", "landing/tb_deaths"]
