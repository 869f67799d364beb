"""Growth of engagement counts between collected copies of made-up posts."""

import datetime as dt

import pytest

from quill.operators.posts import COUNT_FEATURES, count_growth, is_original
from quill.plans.features import author_feature_drift, count_feature_stats
from quill.sources.tables import SCHEMAS, read_table


def copy(post, hour, favorites, author=1, followers=10, hashtags=None, lang="en"):
    at = dt.datetime(2026, 3, 1, hour)
    who = (author, "name", None, None, None, 5, followers, 1, 2)
    return (post, at, at, lang, False, "hello", hashtags, None, None, None, favorites, 0, who)


def test_growth_compares_the_first_copy_with_the_last(spark):
    rows = [
        copy(1, 9, 7), copy(1, 3, 4), copy(1, 6, 90), copy(1, 9, 7),
        copy(2, 1, 5, followers=None), copy(2, 5, 2, author=3, hashtags=["a", "b"]),
        copy(3, 1, 5), copy(3, 1, 5), copy(4, 1, 5),
    ]
    found = count_growth(spark.createDataFrame(rows, SCHEMAS["posts"])).collect()
    growth = {(r.statusID, r.author_id, r.hours, r.feature): r.growth for r in found}
    expected = {(1, 1, 6.0, c): 3 if c == "favoriteCount" else 0 for c in COUNT_FEATURES}
    expected |= {(2, 3, 4.0, c): {"favoriteCount": -3, "hashTagsCount": 2}.get(c, 0) for c in COUNT_FEATURES if c != "userFollowersCount"}
    assert growth == expected


def test_drift_averages_growth_per_author(spark, tables_odd):
    posts = read_table(spark, tables_odd, "posts")
    std = {r.feature: r.std for r in count_feature_stats(spark, tables_odd).collect()}
    groups = {}
    for r in count_growth(posts.where(is_original())).collect():
        if r.author_id is not None:
            groups.setdefault((r.author_id, r.feature), []).append((r.hours, r.growth))
    found = {(r.author_id, r.feature): r for r in author_feature_drift(spark, tables_odd).collect()}
    assert found and set(found) == set(groups)
    for key, own in groups.items():
        r, mean = found[key], sum(g for _, g in own) / len(own)
        assert (r.posts, r.gap_hours, r.mean_growth) == (len(own), pytest.approx(sum(h for h, _ in own) / len(own)), pytest.approx(mean))
        assert r.feature_shift == pytest.approx(mean / std[key[1]] if std[key[1]] else 0.0)
