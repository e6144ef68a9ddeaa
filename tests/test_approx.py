"""The estimated-count reports against their exact versions."""

from __future__ import annotations

import pytest

from reelstar import jobs

PAIRS = [
    ("approx_releases_by_month", "releases_by_month", 1, 0.05),
    ("approx_language_markets", "language_markets", 1, 0.05),
    ("approx_top_genres", "top_genres", 1, 0.05),
]


@pytest.mark.parametrize("estimate, exact, groups, tolerance", PAIRS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_groups_counts_close(spark, data_dir, folder, estimate, exact, groups, tolerance):
    root = f"{data_dir}/{folder}"
    got = {tuple(r)[:groups]: tuple(r)[groups:] for r in getattr(jobs, estimate)(spark, root).collect()}
    want = {tuple(r)[:groups]: tuple(r)[groups:] for r in getattr(jobs, exact)(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (count, *rest) in want.items():
        est = got[key][0]
        assert abs(est - count) <= max(1, tolerance * count), (key, est, count)
        assert list(got[key][1:]) == pytest.approx(rest, rel=1e-9) if rest and rest[0] is not None else True


def test_prolific_people_estimates_close(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    exact = {(r[0], r[1]): r[2] for r in jobs.people_film_counts(spark, root).collect()}
    for name, category, count, _ in jobs.approx_prolific_people(spark, root).collect():
        truth = exact[(name, category)]
        assert abs(count - truth) <= max(1, 0.15 * truth)
