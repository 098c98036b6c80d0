"""Each batch job over the sf0.01 tables equals the SQL stated beside it."""

import os

import pytest

from compare import compare, duck
from tributary.plans import bank, colours, enrichment, erasure, landing, lookups, overview, text, users

LOOKUPS = lookups.lookup_sql()

CASES = {
    "word_count": (text.word_count_job, text.WORD_COUNT_SQL),
    "line_tokens": (text.line_tokens_job, text.LINE_TOKENS_SQL),
    "top_words": (text.top_words_job, text.TOP_WORDS_SQL),
    "trending_words": (text.trending_words_job, text.TRENDING_WORDS_SQL),
    "encode_word_counts": (text.encode_word_counts_job, text.ENCODE_WORD_COUNTS_SQL),
    "document_word_count": (text.document_word_count_job, text.DOCUMENT_WORD_COUNT_SQL),
    "text_line_rejects": (text.text_line_rejects_job, text.TEXT_LINE_REJECTS_SQL),
    "word_count_changelog": (text.word_count_changelog_job, text.WORD_COUNT_CHANGELOG_SQL),
    "bank_balance": (bank.bank_balance_job, bank.BANK_BALANCE_SQL),
    "decode_transactions": (bank.decode_transactions_job, bank.DECODE_TRANSACTIONS_SQL),
    "transaction_rejects": (bank.transaction_rejects_job, bank.TRANSACTION_REJECTS_SQL),
    "encode_balances": (bank.encode_balances_job, bank.ENCODE_BALANCES_SQL),
    "balance_as_of": (bank.balance_as_of_job, bank.BALANCE_AS_OF_SQL),
    "bank_balance_changelog": (bank.bank_balance_changelog_job, bank.BANK_BALANCE_CHANGELOG_SQL),
    "account_statements": (bank.account_statements_job, bank.ACCOUNT_STATEMENTS_SQL),
    "overdraft_periods": (bank.overdraft_periods_job, bank.OVERDRAFT_PERIODS_SQL),
    "late_transactions": (bank.late_transactions_job, bank.LATE_TRANSACTIONS_SQL),
    "repeated_transactions": (bank.repeated_transactions_job, bank.REPEATED_TRANSACTIONS_SQL),
    "event_balances": (bank.event_balances_job, bank.EVENT_BALANCES_SQL),
    "top_balances": (bank.top_balances_job, bank.TOP_BALANCES_SQL),
    "overdrawn_accounts": (bank.overdrawn_accounts_job, bank.OVERDRAWN_ACCOUNTS_SQL),
    "enrich_balances": (bank.enrich_balances_job, bank.ENRICH_BALANCES_SQL),
    "user_table_snapshot": (users.user_table_snapshot_job, users.USER_TABLE_SNAPSHOT_SQL),
    "user_table_as_of": (users.user_table_as_of_job, users.USER_TABLE_AS_OF_SQL),
    "live_users_per_tier": (users.live_users_per_tier_job, users.LIVE_USERS_PER_TIER_SQL),
    "user_profile_history": (users.user_profile_history_job, users.USER_PROFILE_HISTORY_SQL),
    "deleted_users": (users.deleted_users_job, users.DELETED_USERS_SQL),
    "favourite_colour_counts": (colours.favourite_colour_counts_job, colours.FAVOURITE_COLOUR_COUNTS_SQL),
    "favourite_colour_changelog": (colours.favourite_colour_changelog_job, colours.FAVOURITE_COLOUR_CHANGELOG_SQL),
    "colour_vote_stream": (colours.colour_vote_stream_job, colours.COLOUR_VOTE_STREAM_SQL),
    "user_colour_table": (colours.user_colour_table_job, colours.USER_COLOUR_TABLE_SQL),
    "colour_count_deltas": (colours.colour_count_deltas_job, colours.COLOUR_COUNT_DELTAS_SQL),
    "colour_vote_rejects": (colours.colour_vote_rejects_job, colours.COLOUR_VOTE_REJECTS_SQL),
    "colour_transitions": (colours.colour_transitions_job, colours.COLOUR_TRANSITIONS_SQL),
    "favourite_colour_counts_as_of": (colours.favourite_colour_counts_as_of_job,
                                      colours.FAVOURITE_COLOUR_COUNTS_AS_OF_SQL),
    "event_colour_counts": (colours.event_colour_counts_job, colours.EVENT_COLOUR_COUNTS_SQL),
    "encode_colour_counts": (colours.encode_colour_counts_job, colours.ENCODE_COLOUR_COUNTS_SQL),
    "enrich_purchases_inner": (enrichment.enrich_purchases_inner_job, enrichment.ENRICH_PURCHASES_INNER_SQL),
    "enrich_purchases_left": (enrichment.enrich_purchases_left_job, enrichment.ENRICH_PURCHASES_LEFT_SQL),
    "purchase_enrichment": (enrichment.purchase_enrichment_job, enrichment.PURCHASE_ENRICHMENT_SQL),
    "enrich_purchases_as_of_inner": (enrichment.enrich_purchases_as_of_inner_job,
                                     enrichment.ENRICH_PURCHASES_AS_OF_INNER_SQL),
    "enrich_purchases_as_of_left": (enrichment.enrich_purchases_as_of_left_job,
                                    enrichment.ENRICH_PURCHASES_AS_OF_LEFT_SQL),
    "unmatched_purchases": (enrichment.unmatched_purchases_job, enrichment.UNMATCHED_PURCHASES_SQL),
    "sales_per_tier": (enrichment.sales_per_tier_job, enrichment.SALES_PER_TIER_SQL),
    "user_retention": (enrichment.user_retention_job, enrichment.USER_RETENTION_SQL),
    "purchases_per_user": (enrichment.purchases_per_user_job, enrichment.PURCHASES_PER_USER_SQL),
    "order_enrichment_inner": (enrichment.order_enrichment_inner_job, enrichment.ORDER_ENRICHMENT_INNER_SQL),
    "order_enrichment_left": (enrichment.order_enrichment_left_job, enrichment.ORDER_ENRICHMENT_LEFT_SQL),
    "event_enrich_as_of": (enrichment.event_enrich_as_of_job, enrichment.EVENT_ENRICH_AS_OF_SQL),
    "lookup_user_info": (lookups.lookup_user_info_job, LOOKUPS["lookup_user_info"]),
    "lookup_balance": (lookups.lookup_balance_job, LOOKUPS["lookup_balance"]),
    "lookup_colour_count": (lookups.lookup_colour_count_job, LOOKUPS["lookup_colour_count"]),
    "serve_lookups": (lookups.serve_lookups_job, LOOKUPS["serve_lookups"]),
    "lookups_as_requested": (lookups.lookups_as_requested_job, LOOKUPS["lookups_as_requested"]),
    "user_overview": (overview.user_overview_job, overview.USER_OVERVIEW_SQL),
    "misspelt_users": (overview.misspelt_users_job, overview.MISSPELT_USERS_SQL),
    "erase_deleted_users": (erasure.erase_deleted_users_job, erasure.ERASE_DELETED_USERS_SQL),
    "partition_offsets": (landing.partition_offsets_job, landing.PARTITION_OFFSETS_SQL),
}


# sf0.01 holds the regular tables; odd, beside it when present, holds a small
# copy with extra nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, folder, con, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, folder), con, sql)
    assert ok, msg
