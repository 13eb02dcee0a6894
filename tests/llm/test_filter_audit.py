import duckdb

from cartlens.llm import filter_audit
from cartlens.testing import compare

DOCS = "doc_id long, text string, lang string, n int, bits int"
LABELS = "doc_id long, quality int, toxic int"


def check(spark, docs, labels):
    frames = {"documents": spark.createDataFrame([(*d, 0, 0) for d in docs], DOCS), "labels": spark.createDataFrame(labels, LABELS)}
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(name, frame.toArrow())
    got = [tuple(r) for r in filter_audit.audit_filters(frames["documents"], frames["labels"]).collect()]
    ok, message = compare(got, con.execute(filter_audit.FILTER_AUDIT_SQL).fetchall())
    assert ok, message
    return {r[:3]: r[3:] for r in got}


def test_audit_matches_sql(spark):
    long = " ".join(f"w{i}" for i in range(250))
    docs = [(1, long, "en"), (2, long, "fr"), (3, long, None), (3, long, None), (4, None, "en"), (5, "", ""), (6, "  \t\n", "en"),
            (7, long + " 100%", "en"), (8, "AB " * 300, "en"), (9, long.upper(), "fr"), (None, long, "fr"), (10, "été x " * 120000, "fr")]
    got = check(spark, docs, [(1, 1, 0), (2, 1, 1), (2, None, None), (8, 0, 1), (99, 1, 1)])
    assert len(got) == 3 * 120 * 5
    # In English, document 7 fails D alone; 4, 6 and 8 fail others.
    assert got["en", "DABCE", 1] == (4, 1, 0, 1, 0, 0, 120)


def test_empty_tables(spark):
    assert check(spark, [], []) == {}
    assert len(check(spark, [(1, "a", "en")], [])) == 600


def test_copies_of_a_frequent_text_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr("cartlens.llm.skew.ROWS_A_TASK", 10)
    got = check(spark, [(i, "same" if i % 3 else f"text {i}", "en") for i in range(300)], [(5, 1, 1)])
    assert got["en", "EABCD", 1][1] == 199
