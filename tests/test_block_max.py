import random

import pytest
from tests.support import assert_matches_sql, collect_tuples
from vitrine.plans import search, search_sql


def test_bm25_store_search_matches_sql(spark, data_dir):
    assert_matches_sql(
        search.bm25_store_search(spark, data_dir), search_sql.GLOBAL_HITS, data_dir
    )
