"""Builds become visible only as a whole and only after they pass their audit."""

from __future__ import annotations

import pytest

from starmart.plans import releases, warehouse
from starmart.plans.arrivals import parquet_catalog
from starmart.plans.star import Star


@pytest.fixture(scope="module")
def sources(spark, small_tables):
    return parquet_catalog(small_tables).open_checked(spark)


def build(spark, sources, home, name, **changed):
    star = Star.from_sources({**sources, **changed})
    warehouse.write_tables(spark, star, releases.build_root(home, name))
    return star


def test_a_bad_build_harms_no_reader(spark, sources, scratch):
    assert releases.visible_build(spark, scratch) is None
    star = build(spark, sources, scratch, "first")
    assert releases.release(spark, scratch, "first") == releases.Outcome(True, [], [])
    reader = warehouse.read_fact(spark, f"{releases.build_root(scratch, 'first')}/fact")
    n = reader.count()

    build(spark, sources, scratch, "damaged")
    modes = f"{releases.build_root(scratch, 'damaged')}/mode"
    warehouse.write_dimension(star.dims["mode"].where("mode_code > 1"), modes, "overwrite")
    assert releases.release(spark, scratch, "damaged") == releases.Outcome(False, ["mode"], [])

    build(spark, sources, scratch, "empty", immigration=sources["immigration"].limit(0))
    assert releases.release(spark, scratch, "empty") == releases.Outcome(False, [], ["fact"])
    assert releases.visible_build(spark, scratch) == "first"

    build(spark, sources, scratch, "second")
    assert releases.release(spark, scratch, "second").released
    assert releases.visible_build(spark, scratch) == "second"
    assert reader.count() == n
    assert releases.return_to_former(spark, scratch) == "first"
    assert releases.visible_build(spark, scratch) == "first"


def test_without_a_former_release_there_is_no_return(spark, scratch):
    with pytest.raises(ValueError, match="no former release"):
        releases.return_to_former(spark, scratch)
