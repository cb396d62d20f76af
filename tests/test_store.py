"""Reading visit logs straight from text objects in a store prefix."""

from __future__ import annotations

from pulseboard.operators import visits
from pulseboard.plans import weblogs
from pulseboard.sources import visit_logs


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines))


def test_text_objects_are_numbered_per_object(spark, tmp_path):
    # Made-up visit lines; the big object spans several read splits.
    big = [f"10.0.0.{i % 7},http://x.example/p/{i % 13},2025-01-01,{i % 5}.25,UA,USA,en,w,{i % 3}"
           for i in range(20000)]
    _write(tmp_path / "logs" / "a" / "part-00000", big)
    _write(tmp_path / "logs" / "a" / "part-00001", ["", "1,u,d,x,a,c,l,w,3", "1,u,d,2,a,c,l,w,3"])
    _write(tmp_path / "logs" / "b_$folder$", [])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = visit_logs.read_text_objects(
            spark, [str(tmp_path / "logs" / "a" / "part-00000"),
                    str(tmp_path / "logs" / "a" / "part-00001")])
        got = {(r.object_key.rsplit("/", 1)[-1], r.line_no): r.value for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("part-00000", i + 1): v for i, v in enumerate(big)}
    want.update({("part-00001", 1): "", ("part-00001", 2): "1,u,d,x,a,c,l,w,3",
                 ("part-00001", 3): "1,u,d,2,a,c,l,w,3"})
    assert got == want


def test_report_from_store_matches_table_form(spark, tmp_path):
    rows = [f"ip,http://p.example/{i % 9},d,{i % 4}.5,ua,c,l,w,1" for i in range(300)]
    for n in range(12):
        _write(tmp_path / "store" / f"part-{n:05d}", rows[n * 25:(n + 1) * 25])
    _write(tmp_path / "store" / "x_$folder$", [])
    report = weblogs.top_pages_from_store(spark, str(tmp_path / "store"), max_files=10, k=5)
    lines = spark.createDataFrame([("o", i, v) for i, v in enumerate(rows[:250])],
                                  "object_key string, line_no long, value string")
    want = visits.top_pages_report(visits.page_popularity(visits.parse_visits(lines)), 5)
    assert sorted(report.collect()) == sorted(want.collect())
