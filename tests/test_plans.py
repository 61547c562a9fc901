"""Physical plan shape of the main jobs."""

from __future__ import annotations

import re

from pairscore.operators import records as P
from pairscore.plans import flow, inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm(spark, small_dir):
    plan = _plan(flow.top_pairs(inputs.kept_corpus(spark, small_dir)))
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan, slow
    assert "WindowGroupLimit" in plan


def test_stop_lists_are_broadcast(spark, small_dir):
    plan = _plan(inputs.kept_corpus(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2 and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan


def test_parser_is_evaluated_once_per_record(spark, small_dir):
    plan = _plan(P.parse_records(inputs.corpus_records(spark, small_dir)))
    assert plan.count("aggregate(transform(") == 1
    assert "Generate" in plan
    below_generate = plan.split("Generate", 1)[1]
    assert not re.search(r"(^|\n)[\s:+-]*Filter ", below_generate)


def test_score_filter_computes_the_score_once(spark, small_dir):
    from pairscore.plans import ranking

    plan = _plan(ranking.significant_pairs(spark, small_dir))
    assert plan.count("ln(") == 4
