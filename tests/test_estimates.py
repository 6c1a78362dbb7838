"""Approximate jobs stay within their stated error of the exact answer."""

from daycast.plans import preparation, training, training_sql
from tests.frames import duckdb_frame


def test_approx_dedup_audit_within_two_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = preparation.approx_dedup_audit(spark, folder).first()
    exact = preparation.dedup_audit(spark, folder).first()
    assert approx["raw_rows"] == exact["raw_rows"]
    assert abs(approx["approx_kept_rows"] - exact["kept_rows"]) <= 0.02 * exact["kept_rows"]


def test_approx_split_cut_near_exact_ranks(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = training.approx_split_cut(spark, folder).first()
    ranked = duckdb_frame(
        folder,
        f"WITH {training_sql.TRAINING_CTE} SELECT transaction_date, min(rnk) AS first_rank, any_value(n) AS n, "
        "any_value(t) AS t, any_value(v) AS v FROM cuts GROUP BY transaction_date",
    )
    first = {str(r.transaction_date)[:10]: r.first_rank for r in ranked.itertuples()}
    n, t, v = int(ranked.n.iloc[0]), int(ranked.t.iloc[0]), int(ranked.v.iloc[0])
    assert got["validation_start"] <= got["test_start"]
    assert abs(first[str(got["validation_start"])] - (v + 1)) <= 0.01 * n
    assert abs(first[str(got["test_start"])] - (t + 1)) <= 0.01 * n
