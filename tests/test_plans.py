"""Physical plan shape of the flagship job: what must hold at any scale."""

import re

from collocate.plans.collocations import collocations_by_decade


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small_dir):
    df = collocations_by_decade(spark, small_dir)
    df.collect()
    plan = _plan(df)
    # sums are partial before every shuffle
    assert plan.count("partial_sum") >= 2
    # the top-k is limited per task before the ranking shuffle
    assert "WindowGroupLimit" in plan
    # no Python in the hot path and no pairs-of-everything
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    # the stop words are removed by anti-joins before the pair sums
    assert "LeftAnti" in plan


def _scans(plan) -> list[str]:
    """Names of the tables an executed plan scans, with finished stages and subqueries opened."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _scans(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _scans(plan.plan())
    if kind.startswith("Reused"):
        return []
    found = re.findall(r"/(\w+)\.parquet", plan.toString().splitlines()[0]) if kind == "FileSourceScanExec" else []
    for below in (plan.children(), plan.subqueries()):
        for i in range(below.size()):
            found += _scans(below.apply(i))
    return found


def test_flagship_reads_each_record_table_once(spark, small_dir):
    # The word counts are saved once, which scans the unigram records; the ranking's own
    # plan then reads the saved counts and scans the bigram records once.
    df = collocations_by_decade(spark, small_dir)
    df.collect()
    scans = _scans(df._jdf.queryExecution().executedPlan())
    assert scans.count("bigram_records") == 1
    assert scans.count("unigram_records") == 0


def test_fields_of_a_record_are_split_once(spark, small_dir):
    from collocate.sources import records

    for parsed in (records.parse_bigrams(records.raw_bigrams(spark, small_dir)), records.parse_unigrams(records.raw_unigrams(spark, small_dir))):
        generators = [line for line in _plan(parsed).splitlines() if "Generate" in line]
        assert generators and all("split(" not in line for line in generators)


def test_code_of_the_score_stays_small_enough_to_be_compiled(spark):
    from collocate.functions.score import with_llr

    stats = spark.range(9).selectExpr("id AS c12", "id + 5 AS c1", "id + 7 AS c2", "id + 1000 AS n")
    stages = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(with_llr(stats)._jdf.queryExecution().executedPlan())
    assert 0 < max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def test_decade_shift_and_rank_changes_score_pairs_once(spark, small_dir):
    from collocate.plans.collocations import collocation_decade_shift
    from collocate.plans.trends import collocation_rank_changes

    for job, most in ((collocation_decade_shift, 1), (collocation_rank_changes, 0)):
        df = job(spark, small_dir)
        df.collect()
        assert _scans(df._jdf.queryExecution().executedPlan()).count("bigram_records") == most


def test_judged_pair_scores_scores_pairs_once(spark, small_dir):
    from collocate.plans.judgments import judged_pair_scores

    df = judged_pair_scores(spark, small_dir)
    df.collect()
    assert _scans(df._jdf.queryExecution().executedPlan()).count("bigram_records") == 0
