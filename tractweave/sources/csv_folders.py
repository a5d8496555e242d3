"""Readers for folders of arbitrarily large CSV files, with per-file headers and encodings.

Parsing follows the rules of :mod:`tractweave.sources.delimited` but uses Spark's native readers,
so large files are split across tasks. The first scan finds each file's header and checks whether
it is valid UTF-8. The second reads all files by position as Latin-1, which preserves every byte,
and then selects and decodes each file's fields.

Spark cannot split a file whose fields contain line breaks. With ``multi_line``, files are therefore read
line by line, and the parity of the preceding quote count determines whether a line continues a record.
This requires every field containing a quote to be quoted, as specified by RFC 4180.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractweave.execution import broadcast_if_small, materialize_with_metrics, stage
from tractweave.functions.numbers import parse_number
from tractweave.sources.delimited import (
    CENSUS_CODE_COLUMNS,
    COORDINATE_COLUMNS,
    CRIME_COLUMNS,
    LATIN_1,
    NULL_TOKENS,
    UTF_8,
    build_string_schema,
)
from tractweave.sources.files import OK, DecodeResult

LINES_PER_RUN = 8192
BYTES_PER_TASK = 32 << 20

_CSV_OPTIONS = {"escape": '"'}


def scan_census_folder(
    spark: SparkSession,
    folder: str,
    pattern: str,
    measures: Sequence[str],
    multi_line: bool = False,
) -> DecodeResult:
    """Read census rows as strings from UTF-8 or Latin-1 files."""
    columns = {name: name.upper() for name in (*CENSUS_CODE_COLUMNS, *measures)}
    records, layouts = _scan_csv_folder(spark, folder, pattern, columns, multi_line)
    return DecodeResult(
        records, layouts.select("file_path", F.lit(OK).alias("outcome"))
    )


def scan_crime_folder(
    spark: SparkSession, folder: str, pattern: str, multi_line: bool = False
) -> DecodeResult:
    """Read crime report categories and numeric coordinates. Invalid files are skipped entirely."""
    records, layouts = _scan_csv_folder(
        spark, folder, pattern, dict(zip(CRIME_COLUMNS, CRIME_COLUMNS)), multi_line
    )
    coordinates = {name: parse_number(name) for name in COORDINATE_COLUMNS}
    is_invalid = F.greatest(
        *(
            F.col(name).isNotNull() & number.isNull()
            for name, number in coordinates.items()
        )
    )
    typed_records = stage(
        records.withColumns(coordinates | {"is_bad": is_invalid}), "crime"
    )
    outcome = (
        F.when(F.col("text_encoding") != UTF_8, "not_utf8")
        .when(F.array_contains("positions", 0), "missing_column")
        .when(F.col("is_bad"), "bad_coordinate")
        .otherwise(OK)
    )
    invalid_files = (
        typed_records.filter("is_bad").select("file_path", "is_bad").distinct()
    )
    audit = stage(
        layouts.join(invalid_files, "file_path", "left").select(
            "file_path", outcome.alias("outcome")
        ),
        "audit",
    )
    valid_records = typed_records.join(
        broadcast_if_small(audit.filter(F.col("outcome") == OK)),
        "file_path",
        "left_semi",
    )
    return DecodeResult(valid_records.select("file_path", *CRIME_COLUMNS), audit)


def _scan_csv_folder(
    spark: SparkSession,
    folder: str,
    pattern: str,
    columns: Mapping[str, str],
    multi_line: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the requested columns, and each file's encoding and 1-based column ``positions`` (0 if missing)."""
    listing_options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    lines = spark.read.options(**listing_options).text(
        folder, lineSep="\n" if multi_line else None
    )
    line_position = "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS line_no) AS place"
    lines = lines.selectExpr("_metadata.file_path", line_position, "value")
    if multi_line:
        lines = stage(_merge_multiline_records(stage(lines, "lines")), "records")
    lines = lines.filter("trim(value) != ''")
    # collect_set lets Spark use hash aggregation for min(struct). With bool_and it would sort every line.
    is_utf8 = F.array_min(F.collect_set(F.is_valid_utf8("value")))
    headers = stage(
        lines.groupBy("file_path")
        .agg(
            is_utf8.alias("is_utf8"), F.expr("min(struct(place, value AS line)) AS top")
        )
        .select("*", "top.*")
        .selectExpr(
            "file_path",
            "place AS header_place",
            f"IF(is_utf8, '{UTF_8}', '{LATIN_1}') AS text_encoding",
            rf"IF(is_utf8, regexp_replace(line, r'\A\x{{FEFF}}', ''), decode(binary(line), '{LATIN_1}')) AS header",
        ),
        "headers",
    )
    max_fields = headers.selectExpr(
        "coalesce(max(regexp_count(header, ',')), 0) + 1"
    ).first()[0]
    fields = [f"field_{position}" for position in range(max_fields)]
    header_names = F.array(*(f"names.{field}" for field in fields))
    layouts = headers.withColumn(
        "names", F.from_csv("header", build_string_schema(fields), _CSV_OPTIONS)
    ).select(
        "file_path",
        "header_place",
        "text_encoding",
        F.array(
            *(
                F.array_position(header_names, header).cast("int")
                for header in columns.values()
            )
        ).alias("positions"),
    )

    if multi_line:
        parsed = F.from_csv(
            F.decode(F.col("value").cast("binary"), LATIN_1),
            build_string_schema(fields),
            _CSV_OPTIONS,
        )
        rows = lines.join(broadcast_if_small(layouts), "file_path").filter(
            "place > header_place"
        )
        rows = rows.select(*layouts.columns, F.inline(F.array(parsed)))
    else:
        reader = spark.read.options(
            **listing_options, **_CSV_OPTIONS, header=True, encoding=LATIN_1
        )
        rows = reader.csv(folder, build_string_schema(fields)).select(
            "_metadata.file_path", *fields
        )
        rows = rows.join(broadcast_if_small(layouts), "file_path")
    decoded_columns = {}
    for i, name in enumerate(columns):
        raw = F.expr(f"get(fields, positions[{i}] - 1)")
        text = F.when(
            F.col("text_encoding") == UTF_8, F.encode(raw, LATIN_1).cast("string")
        ).otherwise(raw)
        decoded_columns[name] = F.when(~raw.isin(*NULL_TOKENS), text)
    records = rows.withColumn("fields", F.array(*fields)).withColumns(decoded_columns)
    return records.select("file_path", "text_encoding", *columns), layouts


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into complete records. A line with an odd quote count opens or closes a multiline record.

    Quotes are counted in short runs of lines, which are repartitioned into a task count based on their total size.
    """
    lines = lines.withColumn(
        "toggles",
        F.expr("""(octet_length(value) - octet_length(replace(value, '"'))) % 2"""),
    )
    lines = lines.selectExpr(
        "*", "place.split", f"place.line_no div {LINES_PER_RUN} AS run"
    )
    run_keys = ["file_path", "split", "run"]
    file_window = Window.partitionBy("file_path")
    n_bytes = F.sum(F.octet_length("file_path") + F.octet_length("value"))
    runs = lines.groupBy(*run_keys).agg(
        F.sum("toggles").alias("own"), n_bytes.alias("n_bytes")
    )
    prior_toggles = F.sum("own").over(file_window.orderBy("split", "run")) - F.col(
        "own"
    )
    total_toggles = F.sum("own").over(file_window)
    runs, metrics = materialize_with_metrics(
        runs.withColumns({"earlier": prior_toggles, "total": total_toggles}),
        unbalanced=F.expr("min(IF(total % 2 = 1, file_path, NULL))"),
        n_bytes=F.sum("n_bytes"),
    )
    if metrics["unbalanced"]:
        raise ValueError(f"A quote is never closed in {metrics['unbalanced']}")
    n_tasks = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        (metrics["n_bytes"] or 0) // BYTES_PER_TASK + 1,
    )
    counted_lines = lines.repartition(n_tasks, *run_keys).join(
        broadcast_if_small(runs.select(*run_keys, "earlier")), run_keys
    )
    run_window = Window.partitionBy(*run_keys).orderBy("place.line_no")
    counted_lines = counted_lines.withColumn(
        "before",
        F.col("earlier") + F.sum("toggles").over(run_window) - F.col("toggles"),
    )

    is_single_line = F.expr("toggles = 0 AND before % 2 = 0")
    parts = F.sort_array(F.collect_list(F.struct("place", "value"))).alias("parts")
    merged = (
        counted_lines.filter(~is_single_line)
        .groupBy("file_path", F.expr("before div 2"))
        .agg(parts)
    )
    merged = merged.select(
        "file_path", F.col("parts")[0].place, F.array_join("parts.value", "\n")
    )
    records = (
        counted_lines.filter(is_single_line)
        .select("file_path", "place", "value")
        .union(merged)
    )
    strip_cr_expr = r"IF(endswith(value, '\r'), string(substring(binary(value), 1, octet_length(value) - 1)), value)"
    return records.withColumn("value", F.expr(strip_cr_expr))
