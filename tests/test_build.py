import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import append_rows, file_rows
from tests.comparison import assert_same_rows
from tests.worked_example import (
    EXPECTED,
    EXPECTED_BY_FULL_KEY,
    make_example_files,
    make_example_tables,
)
from tractweave.__main__ import main
from tractweave.jobs import businesses, features, geometry, profiles, publishing
from tractweave.jobs.territory import Territory
from tractweave.operators.layers import layer_utm
from tractweave.operators.tabular import MissingColumnsError
from tractweave.plans.build import STAGES
from tractweave.plans.businesses import BusinessDirectory
from tractweave.settings import DEFAULT_SETTINGS
from tractweave.sources.outputs import FEATURE_TABLE, read_feature_table, write_table


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> str:
    return append_rows(tmp_path_factory.mktemp("example"), **make_example_tables(spark))


@pytest.fixture(scope="module")
def built(spark, example, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("built")
    features.build_unit_features(spark, example, str(output_dir))
    return output_dir


def assert_measures(df, expected: dict) -> None:
    rows = df.orderBy("cve_unidad_territorial").collect()
    assert [row.cve_unidad_territorial for row in rows] == ["u1", "u2", "u3"]
    for column, values in expected.items():
        assert [row[column] for row in rows] == pytest.approx(values, abs=1e-6), column


def read_features(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for part_file in directory.rglob("part-*")
        for line in part_file.read_text("utf-8").splitlines()
    ]


def test_feature_table_has_expected_values_and_geometry(spark, built):
    features_df = read_feature_table(spark, str(built))
    assert_measures(features_df, EXPECTED)
    first_unit = features_df.filter("unit_fid = 1").first()
    assert (first_unit.geometry, first_unit.nomdt) == (
        make_example_tables(spark)["unit_polygons"][0][-1],
        "Sur",
    )
    assert layer_utm(features_df).crs == "EPSG:32614"


def test_build_writes_history_tables_reports_and_map_layers(spark, built):
    for history_table in ("consolidate_snapshots", "clean_businesses"):
        assert spark.read.parquet(str(built / history_table)).count() == 8
    assert json.loads((built / "census_matches.json").read_text())["n_unmatched"] == 1
    assert json.loads((built / "population.json").read_text())["population"] == 1320
    layer = read_features(built / "demographic_layers" / "layer_name=pob_total")
    assert {
        f["properties"]["layer_value"]: f["properties"]["class_no"] for f in layer
    } == {220: 0, 500: 4, 600: 5}


def test_resumed_build_reruns_only_stale_stages(spark, tmp_path):
    tables = make_example_tables(spark)
    data_dir = append_rows(tmp_path, **tables)
    output_dir = str(tmp_path / "out")

    def read_stage_run_numbers() -> list[int]:
        return [
            json.loads(Path(output_dir, "_stages", f"{name}.json").read_text())[
                "run_no"
            ]
            for name in STAGES
        ]

    features.resume_feature_build(spark, data_dir, output_dir)
    assert read_stage_run_numbers() == [1, 1, 1, 1, 1, 2, 2, 2]
    assert_measures(read_feature_table(spark, output_dir), EXPECTED)

    append_rows(
        tmp_path,
        crime_reports=[
            (*row[:3], "HURTO MENOR", *row[4:]) for row in tables["crime_reports"]
        ],
    )
    assert_measures(
        features.build_unit_features(spark, data_dir, output_dir, resume=True), EXPECTED
    )
    assert read_stage_run_numbers() == [1, 1, 1, 1, 3, 3, 3, 3]

    full_key_settings = replace(DEFAULT_SETTINGS, business_key="cvegeo")
    assert_measures(
        features.build_unit_features(
            spark, data_dir, output_dir, full_key_settings, resume=True
        ),
        EXPECTED_BY_FULL_KEY,
    )
    assert read_stage_run_numbers() == [4] * 8
    assert len(read_features(Path(output_dir, "demographic_layers"))) == 9


def test_build_from_file_tables_matches_expected(spark, tmp_path):
    data_dir = append_rows(
        tmp_path,
        **{name: file_rows(files) for name, files in make_example_files(spark).items()},
    )
    assert_measures(
        features.build_unit_features_from_files(spark, data_dir, str(tmp_path / "out")),
        EXPECTED,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "skipped_files")),
        [("b/reports.csv", "missing_column")],
    )
    top_unit = (
        publishing.business_summary(spark, data_dir, str(tmp_path / "out"))
        .filter("rank_no = 1")
        .first()
    )
    assert top_unit.nombre_unidad_territorial == 'Peña "1"'


def test_build_from_raw_files_matches_expected(spark, tmp_path):
    for files in make_example_files(spark).values():
        for path, content in files.items():
            (tmp_path / path).parent.mkdir(exist_ok=True)
            (tmp_path / path.replace("09_csv", "09_csv (1)")).write_bytes(content)
    assert_measures(
        features.build_unit_features_from_folder(spark, str(tmp_path)), EXPECTED
    )


def test_exported_geojson_uses_lon_lat_coordinates(spark, example, built):
    summary = (
        publishing.export_geojson_features(spark, example, str(built))
        .filter("unit_fid = 2")
        .first()
    )
    feature = json.loads(summary.feature_json)
    assert feature in read_features(built / "geojson_features")
    assert feature["properties"]["nombre_unidad_territorial"] == 'Peña "2"'
    assert (feature["geometry"]["type"], summary.geometry_type, summary.n_points) == (
        "Polygon",
        "Polygon",
        5,
    )
    vertices = (
        geometry.reproject_unit_vertices(spark, example)
        .filter("unit_fid = 2")
        .orderBy("point_no")
        .collect()
    )
    assert feature["geometry"]["coordinates"] == [
        [[vertex.longitud, vertex.latitud] for vertex in vertices]
    ]
    assert (
        summary.min_lon
        == min(vertex.longitud for vertex in vertices)
        == pytest.approx(-98.99525, abs=1e-5)
    )


def test_story_layers_include_labels_and_map_centre(spark, example, built):
    publishing.story_layers(spark, example, str(built))
    layer = read_features(built / "story_layers" / "layer_name=indice_equilibrio")
    assert sorted(
        feature["properties"]["indice_equilibrio_str"] for feature in layer
    ) == ["0.00", "0.91", "2.55"]
    centre = json.loads((built / "map_centre.json").read_text())
    assert (centre["union_area_m2"], centre["centre_x"] - 499_000) == pytest.approx(
        (5.25e6, 1392.857143)
    )


@pytest.mark.parametrize(
    "job",
    [
        publishing.population_check,
        publishing.business_summary,
        publishing.quality_report,
        publishing.story_layers,
        publishing.export_geojson_features,
    ],
)
def test_missing_table_or_column_raises_descriptive_error(
    spark, example, built, tmp_path, job
):
    with pytest.raises(FileNotFoundError, match="run the build first"):
        job(spark, example, str(tmp_path))
    write_table(
        read_feature_table(spark, str(built)).drop("pob_total", "num_negocios"),
        str(tmp_path),
        FEATURE_TABLE,
    )
    with pytest.raises(MissingColumnsError, match="pob_total|num_negocios"):
        job(spark, example, str(tmp_path))


def test_rejects_input_table_missing_required_column(spark, example, tmp_path):
    reports_df = Territory(spark, example).read("crime_reports")
    reports_df.drop("latitud").write.parquet(str(tmp_path / "crime_reports.parquet"))
    with pytest.raises(MissingColumnsError, match="latitud"):
        Territory(spark, str(tmp_path)).read("crime_reports")


def test_smoothing_redistributes_population_only_within_zones(spark, tmp_path):
    tables = make_example_tables(spark)
    zones_as_units = [
        (10 + row[0], f"z{row[0]}", None, None, *row[-2:])
        for row in tables["zone_polygons"]
    ]
    data_dir = append_rows(
        tmp_path, **tables | {"unit_polygons": tables["unit_polygons"] + zones_as_units}
    )
    smooth = features.smooth_population_surface
    with pytest.raises(RuntimeError, match="not settled"):
        smooth(spark, data_dir, max_passes=2)
    units = {
        row.cve_unidad_territorial: row
        for row in smooth(spark, data_dir, cell_m=500).collect()
    }
    assert [units[key].pob_smooth for key in ("z1", "z2", "z3", "z5")] == pytest.approx(
        [400, 200, 800, 40]
    )
    assert [units[key].pob_even for key in ("u1", "u2", "u3")] == pytest.approx(
        EXPECTED["pob_total"]
    )
    # The western half of z2 borders a denser zone and belongs to u1, so population shifts from u2 to u1.
    assert units["u1"].pob_shift > 1 > -1 > units["u2"].pob_shift


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_latest_release_filter_is_pushed_down_with_many_source_files(
    spark, tmp_path, monkeypatch, capsys, broadcast_rows
):
    monkeypatch.setattr("tractweave.plans.businesses.BROADCAST_ROWS", broadcast_rows)
    record = make_example_tables(spark)["business_records"][0]
    rows = [(f"denue_{2020 + i % 3} ({i}).zip", *record[1:]) for i in range(3000)]
    rows += [
        ("denue_2024.zip", *record[1:5], None, *record[6:]),
        ("undated.zip", *record[1:]),
    ]
    territory = Territory(spark, append_rows(tmp_path, business_records=rows))
    directory = BusinessDirectory(territory.read("business_records"), DEFAULT_SETTINGS)
    assert (directory.dated().count(), directory.cleaned().count()) == (3002, 3000)
    assert_same_rows(directory.newest().selectExpr("year(snapshot)"), 1000 * [(2022,)])
    directory.newest().explain("formatted")
    assert "GreaterThanOrEqual(source_file,denue_2022" in capsys.readouterr().out


def test_rejected_records_are_quarantined_unchanged(spark, tmp_path):
    valid_record = make_example_tables(spark)["business_records"][0]
    invalid_record = (*valid_record[:5], " 95 ", *valid_record[6:])
    businesses.business_rejects(
        spark,
        append_rows(tmp_path, business_records=[valid_record, invalid_record]),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")),
        [(*invalid_record, "out_of_range")],
    )


def test_profiles_each_column_of_raw_tables(spark, example):
    profile = {
        (row.table_name, row.column_name): row
        for row in profiles.table_profile(spark, example).collect()
    }
    assert len(profile) == 40
    assert profile["business_records", "id_denue"][2:] == (2, "string", 8, 7, 1, 0)


def test_profile_reports_every_crs_in_layer(spark, tmp_path):
    units = [(i, None, None, None, f"EPSG:{i % 15}", None) for i in range(30)]
    data_dir = append_rows(
        tmp_path, **make_example_tables(spark) | {"unit_polygons": units}
    )
    profiles.table_profile(spark, data_dir, str(tmp_path / "out"))
    crs_counts_df = spark.read.parquet(str(tmp_path / "out" / "unit_polygons_crs"))
    assert_same_rows(crs_counts_df, [(f"EPSG:{i}", 2) for i in range(15)])


def test_cli_runs_job_with_settings(spark, example, built, tmp_path, monkeypatch):
    monkeypatch.setattr("tractweave.__main__.build_session", lambda: spark)
    (tmp_path / "settings.json").write_text('{"control_total": 1200}')
    options = [
        "--output-dir",
        built,
        "--settings",
        tmp_path / "settings.json",
        "--save",
        tmp_path / "result",
    ]
    main(["population_check", example, *map(str, options)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), [(1320, 1200, 120, 10.0)]
    )
    with pytest.raises(SystemExit):
        main(["preview_rows", example, "--set", "rows=2"])
