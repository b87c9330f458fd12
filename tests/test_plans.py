"""Physical plans: no Cartesian products or nested-loop joins, no row-at-a-time
Python, Python only where pages are parsed, and pruned Parquet scans."""

from __future__ import annotations

import pytest

from forumlens.plans import community, entities, ingest, messages

PAGE_PARSING = {"extract_posts", "ingest_pages_basic", "crawl_to_post_stream"}
QUERIES = {
    "community_report": community.community_report,
    "cohesion_summary": community.cohesion_summary,
    "community_top_words": community.community_top_words,
    "top_words": community.top_words,
    "lemmatize": ingest.lemmatize,
    "remove_stop_tokens": ingest.remove_stop_tokens,
    "clean_scraped_items_linguistic": ingest.clean_scraped_items_linguistic,
    "extract_posts": ingest.extract_posts,
    "ingest_pages_basic": ingest.ingest_pages_basic,
    "crawl_to_post_stream": ingest.crawl_to_post_stream,
    "top_closed_authors": messages.top_closed_authors,
    "sliding_word_counts": messages.sliding_word_counts,
    "load_entity_model": entities.load_entity_model,
    "accept_submissions": entities.accept_submissions,
}


def explained(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, sf001, name):
    plan = physical(QUERIES[name](spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
    uses_python = "MapInPandas" in plan or "PythonMapInArrow" in plan or "MapInArrow" in plan
    assert uses_python == (name in PAGE_PARSING), name


def test_scan_reads_only_needed_columns(spark, sf001):
    df = community.top_words(spark, sf001)
    text = explained(spark, df)
    schemas = [line for line in text.splitlines() if "post_store" in line and "ReadSchema" in line]
    assert schemas and all("doc_id" not in line for line in schemas)


def test_window_filters_reach_the_scan(spark, sf001):
    df = messages.read_post_stream(spark, sf001).where("partition = 1")
    text = explained(spark, df)
    assert "PushedFilters: [IsNotNull(partition), EqualTo(partition,1)]" in text
