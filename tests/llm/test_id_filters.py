from __future__ import annotations

import pytest

from creditflow.llm import id_filters
from tests.llm.corpus import documents


@pytest.mark.parametrize(("bitmap_words", "most_doubtful"), [(1, 1001), (2**20, 340)])
def test_exclude_ids_is_exact_even_with_saturated_bitmap(
    spark, monkeypatch, bitmap_words, most_doubtful
):
    monkeypatch.setattr(id_filters, "_BITMAP_WORDS", bitmap_words)
    docs = documents(
        spark, [(doc_id,) for doc_id in (None, *range(-500, 500))]
    ).selectExpr("*", "1 word", "1 bits")
    exclusions_df = docs.filter("doc_id % 3 = 0 OR doc_id IS NULL")
    filtered_df = id_filters.exclude_ids(docs, exclusions_df)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(-500, 500) if doc_id % 3
    ]
    assert (
        334 <= id_filters.prefilter_by_ids(docs, exclusions_df).count() <= most_doubtful
    )
