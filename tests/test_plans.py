"""Physical plans: built-in expressions only, pruned scans, partial aggregation."""

import pytest

from tributary.plans import bank, colours, enrichment, lookups, text, users


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [text.word_count_job, bank.bank_balance_job, colours.favourite_colour_counts_job,
        users.user_table_snapshot_job, enrichment.enrich_purchases_left_job, bank.bank_balance_changelog_job,
        colours.favourite_colour_changelog_job, enrichment.enrich_purchases_as_of_left_job]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_batch_jobs_run_no_python(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_word_count_reads_only_what_it_needs(spark, data_dir):
    plan = plan_of(text.word_count(text.read_records(spark, f"{data_dir}/sf0.001", "text_lines")))
    assert "ReadSchema: struct<value:string,partition:int,offset:bigint>" in plan
    assert "partial_count" in plan


def test_word_count_shuffles_counts_but_no_text(spark, data_dir):
    df = text.word_count(text.read_records(spark, f"{data_dir}/sf0.01", "text_lines"))
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    exchanges = [line for line in final.splitlines() if " Exchange " in line]
    assert exchanges and all("hashpartitioning(word" in line for line in exchanges)
    assert final.count("split(") == 1


def test_lookups_decode_only_the_balances_asked_for(spark, data_dir):
    plan = lookups.lookup_balance_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    below_decoding = plan[plan.index("parse_json"):] if "parse_json" in plan else plan
    assert "LeftSemi" in below_decoding


def test_balance_pushes_the_key_filter_to_the_scan(spark, data_dir):
    plan = plan_of(bank.bank_balance(bank.read_records(spark, f"{data_dir}/sf0.001", "bank_transactions")))
    assert "PushedFilters: [IsNotNull(key)]" in plan
    assert "partial_sum" in plan


def test_small_user_table_is_broadcast_after_measuring(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    df = enrichment.enrich_purchases(enrichment.read_records(spark, folder, "user_purchases"),
                                     enrichment.read_records(spark, folder, "user_profiles"), "left")
    df.count()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_large_user_table_is_not_broadcast(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    p = enrichment.read_records(spark, folder, "user_purchases")
    u = enrichment.read_records(spark, folder, "user_profiles")
    df = enrichment.enrich_purchases(p, u, "left", broadcast_limit=0)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in logical.lower()
