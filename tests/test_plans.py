"""Plan shape of the batch queries: no cartesian products, hot keys reduced before shuffles."""

import re

import pytest

from docforge.plans import candidates, jobs, log_reports, text_reports
from docforge.sources.tables import change_log, table



def routes(spark, base):
    return log_reports.route_records(change_log(spark, base))


def job_documents(spark, base):
    return jobs.job_documents(change_log(spark, base))


def candidate_documents(spark, base):
    return candidates.candidate_documents(change_log(spark, base), table(spark, base, "resume_files"))[0]


def candidate_index(spark, base):
    return candidates.candidate_index(change_log(spark, base), table(spark, base, "resume_files"))


BATCH_QUERIES = [
    routes, log_reports.cdc_record_kinds, log_reports.hot_keys_top,
    log_reports.cdc_late_records, log_reports.capture_lag_daily, log_reports.transaction_summary,
    job_documents, jobs.cdc_latest_per_key, jobs.job_version_history, jobs.job_lifetime,
    jobs.recruiter_activity, jobs.noop_job_updates,
    candidate_documents, candidate_index, candidates.orphan_resume_files,
    candidates.candidate_identity_clusters,
    text_reports.text_clean_corpus,
    
    
]


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_cartesian_products(spark, data_dir, query):
    plan = final_plan(query(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_latest_per_key_is_reduced_before_the_shuffle(spark, data_dir):
    plan = jobs.job_index(jobs._log(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, data_dir):
    plan = final_plan(log_reports.hot_keys_top(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_topic_filter_reaches_the_scan(spark, data_dir):
    df = change_log(spark, f"{data_dir}/sf0.001", topics=["jobsrv.portal.job"]).select("offset")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*(EqualTo|In)\(topic", plan)
    assert "ReadSchema: struct<topic:string,offset:bigint>" in plan
