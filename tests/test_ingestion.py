"""Tests for lossless, idempotent ingestion of source files into typed tables."""

import gzip
import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, snapshot_mtimes, sql_rows
from tonnecast.plans import (
    baselines,
    experiments,
    exploration,
    ingestion,
    products,
    regression,
)
from tonnecast.sources.delimited import CSV_DIALECT, Delivery, read_delimited
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.tables import SCHEMAS, read_table


def actions_by_dataset(status_df) -> dict[str, str]:
    return {row.dataset: row.action for row in status_df.collect()}


def test_staging_is_lossless_and_idempotent(spark, awkward_data, tmp_path):
    source_dir = str(tmp_path / "delivered")
    staging_dir = tmp_path / "staged"
    deliveries = ingestion.build_deliveries(source_dir)
    for name, delivery in deliveries.items():
        df = read_table(spark, awkward_data, name)
        writer = df.select(df.columns[::-1]).write.options(**CSV_DIALECT, sep="\t")
        writer.csv(delivery.path, compression="gzip" if name == "sell_in" else "none")

    assert actions_by_dataset(
        ingestion.stage_inputs(spark, source_dir, staging_dir)
    ) == dict.fromkeys(deliveries, "landed")
    for name, delivery in deliveries.items():
        source_df = read_table(spark, awkward_data, name)
        staged_df = (
            Experiment(spark, staging_dir).table(name).read().select(source_df.columns)
        )
        int_type = "int" if delivery.schema else "bigint"
        assert staged_df.dtypes == [
            (column, int_type if dtype == "int" else dtype)
            for column, dtype in source_df.dtypes
        ]
        assert_same_rows(staged_df, source_df, tolerance=0)

    assert_same_rows(
        products.seasonality_profile(spark, staging_dir),
        products.seasonality_profile(spark, awkward_data),
    )
    mtimes = snapshot_mtimes(staging_dir)
    assert actions_by_dataset(
        ingestion.stage_inputs(spark, source_dir, staging_dir)
    ) == dict.fromkeys(deliveries, "kept")
    assert snapshot_mtimes(staging_dir) == mtimes


def test_forecasts_from_custom_named_files_match_parquet_forecasts(
    spark, awkward_data, tmp_path
):
    for name, file_name in (
        ("sell_in", "sold.tsv.gz"),
        ("forecast_targets", "wanted.tsv.gz"),
    ):
        df = read_table(spark, awkward_data, name)
        lines = [
            "\t".join("" if cell is None else json.dumps(cell) for cell in row[::-1])
            for row in df.collect()
        ]
        (tmp_path / file_name).write_bytes(
            gzip.compress("\n".join(["\t".join(df.columns[::-1]), *lines]).encode())
        )
    jobs = {
        "same_month": baselines.naive_same_month_job,
        "regression": regression.lag_regression_job,
    }
    output_dir = tmp_path / "output"
    file_names = ["sold.tsv.gz", "wanted.tsv.gz"]
    actual = experiments.forecast_deliveries(
        spark, tmp_path, output_dir, *file_names, list(jobs), awkward_data
    )
    expected = [
        (method, *row[:2])
        for method, job in jobs.items()
        for row in job(spark, awkward_data).collect()
    ]
    assert_same_rows(actual, expected)
    assert (output_dir / "regression" / "regression.csv" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    ("last_line", "divided"),
    [('7\t"a ""b"""', True), ('7\t"a\nb"', False), ("\t", False)],
)
def test_uncompressed_file_is_split_only_if_each_line_is_a_record(
    spark, configure, tmp_path, last_line, divided
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = ["product_id\tnote", *(f"{i}\tin stock" for i in range(500)), last_line]
    (tmp_path / "stock.txt").write_text("\n".join(lines) + "\n")
    df = read_delimited(spark, Delivery(str(tmp_path / "stock.txt")))
    assert len(df.collect()) == 501 and (df.rdd.getNumPartitions() > 1) == divided


def test_partially_written_table_is_restaged(spark, tmp_path):
    (tmp_path / "ids.txt").write_text("product_id\n1\n2\n")
    table = Experiment(spark, tmp_path).table("targets")
    spark.range(5).toDF("product_id").write.parquet(f"{table.path}/version=unfinished")
    assert ingestion.stage_once(Delivery(str(tmp_path / "ids.txt")), table) == "landed"
    assert_same_rows(table.read(), [(1,), (2,)])


def test_read_delimited_infers_separator_and_schema(spark, tmp_path):
    (tmp_path / "file.txt").write_text(
        'id;code;weight;note\n1;007;2;"a;b"\n5000000000;12;NaN;\n'
    )
    df = read_delimited(spark, Delivery(str(tmp_path / "file.txt")))
    assert df.dtypes == [
        ("id", "bigint"),
        ("code", "string"),
        ("weight", "double"),
        ("note", "string"),
    ]
    assert_same_rows(
        df, [(1, "007", 2.0, "a;b"), (5000000000, "12", float("nan"), None)]
    )


def test_read_delimited_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "file.txt").write_text("producto\n1\n")
    with pytest.raises(ValueError, match="producto"):
        read_delimited(
            spark, Delivery(str(tmp_path / "file.txt"), SCHEMAS["forecast_targets"])
        )


def test_history_files_are_parsed_with_their_own_headers_across_splits(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    source_dir = tmp_path / "files"
    source_dir.mkdir()
    # The malformed lines are synthetic test data.
    lines = [f"{i},201901,{i}.5" for i in range(500)] + ["", "product_id,periodo,tn"]
    (source_dir / "long one.csv").write_text(
        "\n".join(["product_id,periodo,tn", *lines]) + "\n"
    )
    (source_dir / "short.csv.gz").write_bytes(
        gzip.compress(b"\xef\xbb\xbftn,periodo,product_id\r\n,201902,7\r\n")
    )
    (source_dir / "wrong.csv").write_text("id,periodo,tn\n1,201901,1\n")

    loaded_df = ingestion.load_history_files(
        spark, source_dir.as_uri(), tmp_path / "out"
    )
    expected = [("long one.csv", i, date(2019, 1, 1), i + 0.5) for i in range(500)]
    assert_same_rows(
        loaded_df, [*expected, ("short.csv.gz", 7, date(2019, 2, 1), None)]
    )
    assert Experiment(spark, tmp_path / "out").read_report("history_lines") == {
        "accepted": 501,
        "rejected": 3,
    }


def test_sales_load_is_idempotent_and_writes_sorted_files(spark, sample_data, tmp_path):
    ingestion.load_sales_table(spark, sample_data, tmp_path)
    valid_df = ingestion.load_sales_table(spark, sample_data, tmp_path)
    all_sales_df = Experiment(spark, tmp_path).table("sales", ["sales_year"]).read()
    n_quarantined = all_sales_df.filter("sales_year = 'quarantine'").count()
    assert (
        n_quarantined
        and valid_df.count() + n_quarantined
        == read_table(spark, sample_data, "sell_in").count()
    )

    for path in snapshot_mtimes(tmp_path / "sales"):
        if path.suffix == ".parquet":
            arrow_table = pq.ParquetFile(path).read(
                ["product_id", "period", "customer_id"]
            )
            sort_keys = [(name, "ascending") for name in arrow_table.column_names]
            assert arrow_table.equals(
                arrow_table.sort_by(sort_keys, null_placement="at_start")
            )


def test_every_sales_line_is_either_accepted_or_counted_as_rejected(
    spark, awkward_data, tmp_path
):
    rejected_df = ingestion.quarantine_sales_lines(spark, awkward_data, tmp_path)
    experiment = Experiment(spark, tmp_path)
    [(n_lines,)] = sql_rows(
        awkward_data,
        "SELECT count(*) FROM landed_lines WHERE dataset = 'sell_in' AND line_no > 1",
    )
    report = experiment.read_report("sell_in_lines")
    assert report == {
        "accepted": n_lines - rejected_df.count(),
        "rejected": rejected_df.count(),
    }
    assert_same_rows(
        experiment.table("rejections").read(),
        rejected_df.groupBy("file_name", "reason").count(),
    )


def test_exploration_job_writes_tables_and_is_idempotent(spark, awkward_data, tmp_path):
    first_result = exploration.exploration_job(spark, awkward_data, tmp_path).collect()
    assert_same_rows(
        exploration.exploration_job(spark, awkward_data, tmp_path), first_result
    )
    experiment = Experiment(spark, tmp_path)
    assert_same_rows(
        experiment.table("catalog").read(),
        read_table(spark, awkward_data, "product_catalog"),
    )
    assert experiment.read_report("sales_rows")["unusable"] == 15
