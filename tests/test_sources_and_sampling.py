"""Readers against files written here, sample exports, random samples and approximations."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from oracle import bag
from starmart.jobs import quality
from starmart.operators import profile, sampling
from starmart.plans import reports
from starmart.plans.arrivals import AIRLINE_DAT_SCHEMA, ARRIVAL_RECORDS_SCHEMA, PARTITION_COLUMN, TABLE_OF_SOURCE, read_table
from starmart.plans.star import Star
from starmart.sources.catalog import SourceSpec, open_source
from starmart.sources.readers import clean_header, read_delimited, read_parquet_dataset, read_positional


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_header_names_are_cleaned():
    assert clean_header(" mode_name") == "mode_name"
    assert clean_header("Median Age") == "Median_Age"
    assert clean_header("Foreign-born") == "Foreign_born"


def test_mode_csv_leading_space_header_and_no_final_newline(spark, scratch):
    path = _write(os.path.join(scratch, "mode.csv"), "cod_mode, mode_name\n1.0,Air\n2.0, Sea \n9.0,Not reported")
    rows = read_delimited(spark, path).collect()
    assert read_delimited(spark, path).columns == ["cod_mode", "mode_name"]
    assert [tuple(r) for r in rows] == [("1.0", "Air"), ("2.0", " Sea "), ("9.0", "Not reported")]


def test_quoted_commas_and_semicolons(spark, scratch):
    path = _write(os.path.join(scratch, "countries.csv"), 'code,country_name\n582,"MEXICO Air Sea, and Not Reported"\n236,AFGHANISTAN\n')
    assert read_delimited(spark, path).where("code = '582'").first().country_name == "MEXICO Air Sea, and Not Reported"
    semi = _write(os.path.join(scratch, "demo.csv"), "City;State Code;Count\nAlpha ;SA;12\nBéta;SB;\n")
    got = [tuple(r) for r in read_delimited(spark, semi, sep=";").collect()]
    assert read_delimited(spark, semi, sep=";").columns == ["City", "State_Code", "Count"]
    assert got == [("Alpha ", "SA", "12"), ("Béta", "SB", None)]


def test_positional_dat_with_bad_ids(spark, scratch):
    # Carrier lines made up for the test: a malformed id and an id beyond 32 bits become NULL.
    text = "\n".join(
        [
            '2,"Air One, Inc",\\N,A1,AAA,ONE,Nation,Y',
            "x,Bad Id,\\N,-,BBB,TWO,Nation,N",
            "99999999999,Huge Id,\\N,,CCC,THREE,Nation,Y",
            "-1,Placeholder,\\N,\\N,DDD,FOUR,Nation,Y",
        ]
    )
    path = _write(os.path.join(scratch, "airlines.dat"), text + "\n")
    rows = read_positional(spark, path, AIRLINE_DAT_SCHEMA).collect()
    assert [r.Airline_ID for r in rows] == [2, None, None, -1]
    assert [r.IATA for r in rows] == ["A1", "-", None, "\\N"]
    assert rows[0].Name == "Air One, Inc" and rows[1].Name == "Bad Id"


def test_parquet_dir_skips_other_files_and_missing_path_fails(spark, small_tables, scratch):
    raw = read_table(spark, small_tables, "arrival_records")
    folder = os.path.join(scratch, "sas_data")
    raw.repartition(3).write.parquet(folder)
    _write(os.path.join(folder, "notes.txt"), "not parquet\n")
    assert bag(read_parquet_dataset(spark, folder).collect()) == bag(raw.collect())
    single = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    assert read_parquet_dataset(spark, os.path.join(folder, single)).count() > 0
    with pytest.raises(AnalysisException):
        read_parquet_dataset(spark, os.path.join(scratch, "missing"))
    spec = SourceSpec("immigration", folder, "parquet", ARRIVAL_RECORDS_SCHEMA)
    assert open_source(spark, spec).columns == [f.name for f in ARRIVAL_RECORDS_SCHEMA.fields]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
@pytest.mark.parametrize("n", [0, 10, 10_000])
def test_export_sample_sizes_and_existing_path(spark, small_tables, scratch, fmt, n):
    raw = read_table(spark, small_tables, "arrival_records")
    path = os.path.join(scratch, f"sample-{fmt}-{n}")
    sampling.export_sample(raw, path, n, ["cicid"], fmt, header=True)
    reader = spark.read.schema(ARRIVAL_RECORDS_SCHEMA)
    back = reader.parquet(path) if fmt == "parquet" else reader.option("header", True).csv(path)
    total = raw.count()
    assert back.count() == min(n, total)
    expected = raw.orderBy("cicid").limit(n)
    assert bag(back.collect()) == bag(expected.collect())
    with pytest.raises(AnalysisException):
        sampling.export_sample(raw, path, n, ["cicid"], fmt)


def test_bernoulli_bounds_and_reproducibility(spark, tables):
    raw = read_table(spark, tables, "arrival_records")
    n = raw.count()
    assert sampling.bernoulli(raw, 0.0, 7).count() == 0
    assert sampling.bernoulli(raw, 1.0, 7).count() == n
    p = 0.01
    got = sampling.bernoulli(raw, p, 7)
    assert abs(got.count() - p * n) <= 4 * math.sqrt(n * p * (1 - p))
    assert bag(got.collect()) == bag(sampling.bernoulli(raw, p, 7).collect())


def test_stratified_sample_keeps_every_day(spark, tables):
    fact = Star.from_tables(spark, tables).conformed()
    p = 0.01
    sample = sampling.stratified_keep_one(fact, PARTITION_COLUMN, p, 3)
    per_day = {r[0]: r[1] for r in fact.groupBy(PARTITION_COLUMN).count().collect()}
    kept = {r[0]: r[1] for r in sample.groupBy(PARTITION_COLUMN).count().collect()}
    assert set(kept) == set(per_day)
    for day, n in per_day.items():
        k = kept[day]
        assert k == 1 or abs(k - p * n) <= 4 * math.sqrt(n * p * (1 - p)), day
    assert not (bag(sample.collect()) - bag(fact.collect()))


def test_approx_distinct_travellers_error(spark, tables):
    fact = Star.from_tables(spark, tables).fact
    approx = {r[0]: r[2] for r in reports.approx_distinct_travellers_by_port(fact).collect()}
    exact = {
        r[0]: r[1]
        for r in fact.groupBy("immigration_country_port")
        .agg(F.count_distinct("immigration_admission_number"))
        .collect()
    }
    errors = [abs(approx[k] - v) / v for k, v in exact.items() if v]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_stay_quantiles_rank_error(spark, tables):
    fact = Star.from_tables(spark, tables).conformed()
    got = {r[0]: r for r in reports.approx_stay_quantiles(fact).collect()}
    stays = (
        fact.select("immigration_visa_type", reports.counted_stay().alias("s")).where("s is not null").collect()
    )
    groups: dict = {}
    for r in stays:
        groups.setdefault(r[0], []).append(r[1])
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n_with_stay == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[key][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (key, q)


def test_preview_and_has_rows_on_empty_tables(spark, small_tables):
    star = Star.from_tables(spark, small_tables)
    empty = star.fact.where(F.lit(False))
    tables = {"arrivals": star.fact, "nothing": empty}
    previews = {r.relation: r.preview for r in sampling.preview(tables).collect()}
    assert previews["nothing"] is None and previews["arrivals"].startswith("{")
    flags = {r.relation: r.has_rows for r in sampling.has_rows(tables).collect()}
    assert flags == {"arrivals": True, "nothing": False}
    counts = {r.relation: r.n_rows for r in sampling.row_counts({("clean", "arrivals"): star.fact, ("clean", "nothing"): empty}).collect()}
    assert counts["nothing"] == 0 and counts["arrivals"] == star.fact.count()


def test_repeated_rows_match_grouping_whole_rows(spark, odd_tables):
    raw = read_table(spark, odd_tables, "arrival_records")
    direct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    hashed = profile.repeated_rows(raw, profile.hash_candidates(raw))
    assert bag(direct.collect()) == bag(hashed.collect())
    assert direct.count() > 0


def test_stratified_sample_with_early_draw_is_stable(spark, tables):
    star = Star.from_tables(spark, tables)
    fact = star.conformed(sampling.with_draw(star.fact, 5, "draw"))
    a = sampling.stratified_keep_one(fact, PARTITION_COLUMN, 0.01, 5, draw="draw")
    b = sampling.stratified_keep_one(fact, PARTITION_COLUMN, 0.01, 5, draw="draw")
    assert "draw" not in a.columns
    assert bag(a.collect()) == bag(b.collect())
    assert {r[0] for r in a.select(PARTITION_COLUMN).distinct().collect()} == {
        r[0] for r in star.conformed().select(PARTITION_COLUMN).distinct().collect()
    }


def test_duplicate_profile_same_with_and_without_broadcast(spark, odd_tables):
    raw = {"arrival_records": read_table(spark, odd_tables, "arrival_records")}
    keys = {"arrival_records": ["cicid"]}
    sent = profile.duplicate_profile(raw, keys)
    joined = profile.duplicate_profile(raw, keys, max_broadcast_rows=-1)
    assert bag(sent.collect()) == bag(joined.collect())


def test_profiles_see_undeclared_columns_and_raw_names(spark, small_tables, scratch):
    for table in TABLE_OF_SOURCE.values():
        df = spark.read.parquet(os.path.join(small_tables, f"{table}.parquet"))
        if table == "travel_modes":
            # Invented rows that differ in the undeclared column only.
            df = df.limit(1).withColumnRenamed("mode_name", "mode_name ").withColumn("note", F.explode(F.array(F.lit("a"), F.lit("b"))))
        df.write.parquet(os.path.join(scratch, f"{table}.parquet"))
    nulls = quality.null_profile(spark, scratch).where("relation = 'travel_modes'").collect()
    assert {(r.column_name, r.n_null) for r in nulls} == {("cod_mode", 0), ("mode_name ", 0), ("note", 0)}
    repeats = quality.duplicate_profile(spark, scratch).where("relation = 'travel_modes'").collect()
    assert [r.kind for r in repeats] == ["key"]


def test_text_sample_keeps_every_value(spark, scratch):
    # Invented values that delimited text tends to change.
    values = [" outer ", "", None, 'a "quoted" one', "a,b", "back\\slash", '\\"', "two\nlines", "\\", '"']
    df = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "id long, first string, last string")
    for header in (False, True):
        path = os.path.join(scratch, f"text-{header}")
        sampling.export_sample(df, path, 100, ["id"], "csv", header=header)
        back = sampling.read_text_sample(spark, path, df.schema, header)
        assert [tuple(r) for r in back.orderBy("id").collect()] == [(i, v, v) for i, v in enumerate(values)]
