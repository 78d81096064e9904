from __future__ import annotations

import pytest

from nightrate.errors import SchemaError
from nightrate.llm.__main__ import main
from tests.builders import read_input_records


def test_job_writes_all_output_rows(spark, tiny_data, tmp_path):
    main(["secret_report", tiny_data, f"{tmp_path}/report", "--local", "8"])
    assert (
        len(read_input_records(tiny_data, "documents"))
        == spark.read.load(f"{tmp_path}/report").count()
    )


def test_schema_error_names_missing_column(spark, tmp_path):
    spark.range(1).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(SchemaError, match="text"):
        main(["secret_report", str(tmp_path), f"{tmp_path}/report", "--local", "8"])
