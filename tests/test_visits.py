"""Visit-line splitting, rejects and rankings."""

from __future__ import annotations

from pulseboard.operators import sketches, visits
from pulseboard.plans import weblogs


def _lines(spark, values):
    return spark.createDataFrame([("obj", i + 1, v) for i, v in enumerate(values)],
                                 "object_key string, line_no long, value string")


def test_field_rules(spark):
    # Made-up visit lines, several deliberately malformed.
    lines = _lines(spark, ["1,u,d,1.5,a,c,l,w,3", "1,u,d,1.5,a,c,l,w,3,,", "1,u,d,1.5,a,c,l,w,",
                           '1,u,d,1.5,"a,b",c,l,w,3', "", "1,u,d,x,a,c,l,w,3", " ", ",,,",
                           "1,u,d, 2.5E-1 ,a,c,l,w,3", "1,u,d,1.2.3,a,c,l,w,3",
                           "1,u,d,.5,a,c,l,w,3", "1,u,d,5.,a,c,l,w,3", "1,u,d,-7,a,c,l,w,3"])
    ok = {r.line_no: (r.destURL, r.adRevenue) for r in visits.parse_visits(lines).collect()}
    assert ok == {1: ("u", 1.5), 2: ("u", 1.5), 9: ("u", 0.25), 13: ("u", -7.0)}
    bad = {r.line_no: (r.n_fields, r.reason) for r in visits.rejected_visits(lines).collect()}
    assert bad == {3: (8, "field_count"), 4: (10, "field_count"), 5: (1, "field_count"),
                   6: (9, "bad_revenue"), 7: (1, "field_count"), 8: (0, "field_count"),
                   10: (9, "bad_revenue"), 11: (9, "bad_revenue"), 12: (9, "bad_revenue")}


def test_top_k_ties_break_by_url(spark):
    pop = spark.createDataFrame([("b", 2, 1.0), ("a", 2, 1.0), ("c", 1, 3.0)],
                                "destURL string, visits long, revenue double")
    assert [r.destURL for r in visits.top_pages_by_visits(pop, 2).collect()] == ["a", "b"]
    assert [r.destURL for r in visits.top_pages_by_revenue(pop, 3).collect()] == ["c", "a", "b"]


def test_ranking_is_dense_and_independent_of_partitions(spark):
    pop = spark.range(500).selectExpr("concat('p', cast(id as string)) AS destURL",
                                      "id % 13 AS visits", "cast(id % 17 AS double) AS revenue")
    a = {r.destURL: (r.revenue_rank, r.visits_rank)
         for r in visits.page_ranking(pop.repartition(1)).collect()}
    b = {r.destURL: (r.revenue_rank, r.visits_rank)
         for r in visits.page_ranking(pop.repartition(9)).collect()}
    assert a == b
    assert sorted(v[0] for v in a.values()) == list(range(1, 501))
    rows = sorted(pop.collect(), key=lambda r: (-r.visits, r.destURL))
    assert [a[r.destURL][1] for r in rows] == list(range(1, 501))


def test_approximations_hold_their_bounds(spark, sf001):
    all_visits = weblogs.all_visits(spark, sf001)
    exact = {r.destURL: r.visits for r in visits.page_popularity(all_visits).collect()}
    n = sum(exact.values())
    approx_pages = sketches.approx_page_count(all_visits).first().approx_pages
    assert abs(approx_pages - len(exact)) <= 0.05 * len(exact)
    top = {r.destURL: r.approx_visits
           for r in sketches.approx_top_pages(all_visits.repartition(5), 20).collect()}
    kth = sorted(exact.values(), reverse=True)[19]
    assert len(top) == 20
    for url, est in top.items():
        assert abs(est - exact[url]) <= 0.001 * n
        assert exact[url] >= kth - 0.002 * n
    for url, cnt in exact.items():
        if cnt > kth + 0.002 * n:
            assert url in top
