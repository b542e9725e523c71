"""Jobs whose result SQL cannot state exactly (sketches, first rows by storage position, tokens, vectors, pixels),
checked against direct computations in pandas and NumPy on the odd tables."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from cardlens.plans import  listings, ordering


@pytest.fixture(scope="module")
def odd_listings(odd_dir):
    return pq.read_table(f"{odd_dir}/listings.parquet").to_pandas()


def test_card_texts_take_the_first_stored_row(spark, odd_dir, odd_listings):
    got = {r["card_identifier_id"]: r for r in listings.card_texts(spark, odd_dir).collect()}
    rows = odd_listings[odd_listings["card_identifier_id"].notna()]
    assert set(got) == set(rows["card_identifier_id"].astype("int64"))
    for card, grp in rows.groupby("card_identifier_id"):
        first = grp.iloc[0]
        r = got[int(card)]
        assert (r["title"], r["description"]) == (first["title"], first["description"])
        assert r["n_rows"] == len(grp)
        pairs = {(None if pd.isna(t) else t, None if pd.isna(d) else d) for t, d in zip(grp["title"], grp["description"])}
        assert r["n_variants"] == len(pairs)


def test_approx_distinct_counts_within_error(spark, odd_dir, odd_listings):
    got = {r["split"]: r for r in listings.approx_distinct_counts(spark, odd_dir).collect()}
    for split, grp in odd_listings.groupby("split"):
        r = got[split]
        assert r["n_rows"] == len(grp)
        assert r["ids"] == pytest.approx(grp["id"].nunique(), rel=0.02)
        assert r["cards"] == pytest.approx(grp["card_identifier_id"].nunique(), rel=0.02)


def test_shuffle_rows_is_a_permutation_of_training_rows(spark, odd_dir, odd_listings):
    got = ordering.shuffle_rows(spark, odd_dir).toPandas()
    n = int((odd_listings["split"] == "train").sum())
    assert sorted(got["row_pos"]) == list(range(n))
    again = ordering.shuffle_rows(spark, odd_dir).toPandas()
    assert got.sort_values("row_pos")["id"].tolist() == again.sort_values("row_pos")["id"].tolist()


def test_assign_batches_covers_each_row_once_per_epoch(spark, odd_dir, odd_listings):
    got = ordering.assign_batches(spark, odd_dir, batch_size=32).toPandas()
    n = int((odd_listings["split"] == "train").sum())
    for _, ep in got.groupby("epoch"):
        assert len(ep) == n
        sizes = ep.groupby("batch_id").size().sort_index()
        assert list(sizes.index) == list(range(len(sizes)))
        assert (sizes.iloc[:-1] == 32).all() and 1 <= sizes.iloc[-1] <= 32


def test_ordering_jobs_shuffle_no_text(spark, odd_dir):
    for job in (ordering.shuffle_rows, ordering.assign_batches):
        plan = job(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
        above_hash = plan[:plan.index("xxhash64")]
        assert "title" not in above_hash and "description" not in above_hash
