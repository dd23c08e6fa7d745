"""Source audit, lexical search and page archives against SQL and direct computation. All texts are made up."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barsmith.llm import archives, divergence, lexical, queries

JOBS = {
    "divergence": (queries.source_divergence, divergence.SOURCE_DIVERGENCE_SQL),
    "search": (queries.benchmark_search, lexical.BENCHMARK_SEARCH_SQL),
    "archives": (queries.archived_pages, archives.ARCHIVED_PAGES_SQL),
}


def sql_rows(statement: str, **tables: str) -> list[str]:
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return sorted(map(str, con.execute(statement).fetchall()))


def rows_of(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_jobs_equal_their_sql(spark, data_root, job, scale):
    run, statement = JOBS[job]
    folder = os.path.join(data_root, scale)
    tables = {n: os.path.join(folder, f"{n}.parquet") for n in ("documents", "benchmark", "pages")}
    assert rows_of(run(spark, folder)) == sql_rows(statement, **tables)


@pytest.fixture(scope="module")
def odd_texts(spark, tmp_path_factory):
    """Copies, ties, empty and null values, and words that only differ in case or script."""
    rng = random.Random(5)
    vocabulary = [a + b for a in "ka lo Mi ren tü sho 日本 7x".split() for b in "el for gas hin a1".split()]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 40))), rng.choice(["x", "y", None]), rng.choice(["s", "t", "u", None])) for i in range(150)]
    rows += [(200 + i, rows[3][1], "x", "s") for i in range(60)]  # one bag, many ties
    rows += [(300, None, "x", "empty"), (301, "", None, "t"), (302, " .,- ", "lonely", "s"), (303, "one two", "lonely", "t")]
    folder = str(tmp_path_factory.mktemp("texts"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(7)
    frame.select("*", F.lit(1).alias("n"), F.lit("old").alias("term"), F.lit("?").alias("bag")).write.parquet(f"{folder}/documents.parquet")
    items = [(1, rows[3][1]), (2, "KAEL kael nowhere"), (3, None), (4, "nowhere"), (5, " ".join(vocabulary))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("job", ["divergence", "search"])
def test_odd_texts_give_what_the_sql_says(spark, odd_texts, job):
    run, statement = JOBS[job]
    tables = {n: f"{odd_texts}/{n}.parquet/*.parquet" for n in ("documents", "benchmark")}
    assert rows_of(run(spark, odd_texts)) == sql_rows(statement, **tables)


def test_search_in_blocks_equals_search_at_once(spark, odd_texts):
    docs, items = (spark.read.parquet(f"{odd_texts}/{n}.parquet") for n in ("documents", "benchmark"))
    assert rows_of(lexical.search(docs, items, block_bytes=200)) == rows_of(lexical.search(docs, items))
    assert lexical.search(docs.limit(0), items).count() == 0 == lexical.search(docs, items.limit(0)).count()
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_skyband_keeps_terms_that_few_others_dominate():
    rng = np.random.default_rng(2)
    n, lang_n = rng.integers(1, 9, 700), rng.integers(5, 14, 700)
    terms = pa.array([f"{v:06x}" for v in rng.permutation(700)])
    names = terms.to_pylist()
    beaten = [sum(n[j] >= n[i] and lang_n[j] <= lang_n[i] and names[j] < names[i] for j in range(700)) for i in range(700)]
    assert sorted(divergence.skyband(n, lang_n, terms, 5)) == [i for i in range(700) if beaten[i] < 5]
    share = divergence.shares(np.array([10**13, 0]), np.array([3 * 10**13, 7]))
    assert share.tolist() == [1 + 10**9 * (10**13 + 1) // (3 * 10**13), 1 + 10**9 // 7]


def test_archives_give_every_page_back(spark, tmp_path):
    """Bodies that look like records, end in line ends, or need many segments."""
    rng = random.Random(9)
    long = "".join(rng.choices("aé\r\n ", k=5000))
    bodies = ["", None, "\r\n\r\n", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 3, long, "x" * 99, "y" * 100, "end\r", "end\n"]
    rows = [(i, None if i == 2 else f"http://a.b/{i}\r\nX: y", b, "old") for i, b in enumerate([*bodies, *bodies])] + [(4, "again", long, "old"), (None, None, long, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    folder = str(tmp_path / "archives")
    archives.write_archives(pages, folder, segment_bytes=700)
    found = archives.read_archives(spark, folder).withColumn("page", archives.key_of(F.col("record_id"))).collect()
    assert len(found) == len(rows) == len({r["record_id"] for r in found})
    names = {r["record_id"]: r for r in found}
    for r in found:
        body = (bodies * 2)[int(r["page"])] if r["page"] else long
        assert (names[r["refers_to"]] if r["refers_to"] else r)["payload"] == (body or "").encode()
        assert r["payload_bytes"] == len((body or "").encode()) and (r["record_type"] == "revisit") == (r["refers_to"] is not None)
        assert r["uri"] is None or "\r" not in r["uri"]
    assert {int(r["page"]) for r in found if r["record_type"] == "revisit" and r["page"]} == {12, 13, 15, 4}
    assert archives.read_records(spark, folder).where("segment > 2").count() > 5
    archives.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_damaged_archives_are_errors():
    record = archives._record([("WARC-Type", "resource")], b"abc\ndef")
    assert [r.block for r in archives.parse_records(iter((record + b"\r\n\r\n" + record).split(b"\n")))] == [b"abc\ndef"] * 2
    for broken in (record[3:], record[:-20], b"junk"):
        with pytest.raises(ValueError):
            list(archives.parse_records(iter(broken.split(b"\n"))))
    with pytest.raises(ValueError):
        archives.unchunked(archives.chunked(b"a" * 90)[:50])
