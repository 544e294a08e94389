"""Plan shape: built-in expressions, partial aggregation before shuffles, few exchanges."""

from __future__ import annotations

import re

from marketbars.operators import cleaning
from marketbars.plans import jobs
from tests.helpers import feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|rangepartitioning|RoundRobinPartitioning\(\d+\))", plan)


def test_enrich_plan(spark, sf001):
    plan = _plan(jobs.enriched(spark, sf001))
    hashes = [e for e in _exchanges(plan) if e.startswith("hash")]
    # Copies collapse per record; the windows share one ticker exchange.
    assert len(hashes) == 2
    assert any(re.match(r"hashpartitioning\(seq#\d+L?, ticker#\d+, bar_time#\d+", h) for h in hashes)
    assert any(re.match(r"hashpartitioning\(ticker#\d+, \d+\)", h) for h in hashes)
    assert "partial_first" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_summary_reuses_ticker_partitioning(spark, sf001):
    plan = _plan(jobs.summarized(spark, sf001))
    hashes = [e for e in _exchanges(plan) if e.startswith("hash")]
    assert len(hashes) == 2


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(jobs.coverage(spark, sf001))
    assert "vendor_note" not in plan and "received_at" not in plan


def test_top_movers_uses_top_k(spark, sf001):
    plan = _plan(jobs.top_movers(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_hot_copies_collapse_before_the_shuffle(spark):
    # One made-up record repeated many times, next to a few ordinary ones.
    hot = {"seq": 7, "batch_id": 1, "ticker": "HOT", "exchange_code": "X",
           "bar_time": "2024-01-02T00:00:00-05:00", "close": 1.0}
    rows = [hot] * 4000 + [
        {"seq": 100 + i, "batch_id": 1, "ticker": "HOT", "exchange_code": "X",
         "bar_time": f"2024-01-{3 + i:02d}T00:00:00-05:00", "close": 2.0} for i in range(5)
    ]
    df = feed(spark, rows).repartition(4)
    collapsed = cleaning.collapse_copies(df)
    plan = _plan(collapsed)
    first_exchange = plan.index("Exchange hashpartitioning")
    assert plan.index("partial_first") > first_exchange  # printed top-down: partial sits below
    assert "HashAggregate" in plan
    assert collapsed.count() == 6
    clean = cleaning.clean_bars(df).collect()
    assert len(clean) == 6 and {r.seq for r in clean} == {7, 100, 101, 102, 103, 104}
