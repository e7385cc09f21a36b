"""Test physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest

from starsieve.domain import CATALOG_SCHEMA
from starsieve.operators import gallery
from starsieve.operators.cleaning import clean_catalog
from starsieve.operators.labels import asset_classes
from starsieve.operators.pictures import decode_files, filter_rgb
from starsieve.queries import discover_queries
from starsieve.session import overridden
from starsieve.sources.csv_lines import parse_records
from starsieve.sources.tables import read_table
from tests.support.settings import NO_BROADCAST_NO_AQE_CONF

# HotSpot does not JIT-compile methods with more than this many bytes of bytecode.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def table(spark, data_folders):
    return lambda name: read_table(spark, data_folders["sf0.001"], name)


@pytest.fixture
def plan(spark, data_folders, capsys):
    """Return a function that explains a DataFrame or named query without auto-broadcast or AQE."""

    def explain(query, mode: str = "formatted") -> str:
        with overridden(spark, NO_BROADCAST_NO_AQE_CONF):
            if isinstance(query, str):
                query = discover_queries()[query](spark, data_folders["sf0.001"])
            query.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "catalog_profile",
        "run_band_box_stats",
        "correlation_matrix",
        "redshift_density_by_class",
    ],
)
def test_statistics_avoid_python_udfs_and_unbounded_aggregates(plan, name):
    forbidden = "Python|InArrow|InPandas|Cartesian|NestedLoop|percentile|collect_list"
    assert not re.search(forbidden, plan(name))


@pytest.mark.parametrize(
    "name",
    ["scaled_features", "crop_to_object", "remove_background", "largest_regions"],
)
def test_row_wise_queries_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def test_cleaning_uses_one_codegen_stage_and_prunes_id_columns(plan, table):
    clean_df = clean_catalog(table("photometry"))
    assert "Found 1 WholeStageCodegen" in plan(clean_df, "codegen")
    assert "obj_id" not in plan(clean_df)


def test_selective_filters_are_pushed_down(plan):
    plan_text = plan("receding_stars")
    assert (
        "EqualTo(class,STAR)" in plan_text and "GreaterThan(redshift,0.0)" in plan_text
    )


def test_image_label_join_prunes_content_column(plan):
    assert "content" not in plan("image_label_join")


def test_class_sampling_applies_group_limit_before_shuffle(plan, table, monkeypatch):
    monkeypatch.setattr(
        gallery, "_with_pictures", lambda sampled_df, _images_df: sampled_df
    )
    classes_df = asset_classes(table("asset_map"), table("morphology"))
    assert "row_number(), 8, Partial" in plan(
        gallery.sample_images_by_class(table("galaxy_images"), classes_df)
    )


def test_group_results_use_single_hashed_join_key(plan):
    assert re.search(r"Left keys \[1\]: \[xxhash64\(run_id", plan("run_band_box_stats"))


def test_filters_do_not_repeat_decoding_or_parsing(plan, table):
    assert (
        plan(filter_rgb(decode_files(table("image_files")))).count("decode_picture")
        == 1
    )
    records_df = clean_catalog(parse_records(table("catalog_lines"), CATALOG_SCHEMA))
    assert plan(records_df).count("split(") == 1


def test_parser_codegen_stays_below_jit_method_size_limit(plan, table):
    records_df = clean_catalog(parse_records(table("catalog_lines"), CATALOG_SCHEMA))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(records_df, "codegen"))
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
