import pytest

from millbook.llm.__main__ import main
from millbook.llm.queries import KEY_SETTING
from tests.llm.support import documents
from tests.support import settings


def test_pseudonymization_query_requires_key_and_writes_parquet(spark, tmp_path):
    documents(spark, ["one two"]).write.parquet(f"{tmp_path}/documents.parquet")
    args = [
        "pseudonymized_documents",
        "--source",
        str(tmp_path),
        "--output",
        f"{tmp_path}/result",
    ]
    with pytest.raises(ValueError, match=KEY_SETTING):
        main(args)
    with settings(spark, {KEY_SETTING: "made up for the test"}):
        main(args)
    assert list(map(tuple, spark.read.parquet(f"{tmp_path}/result").collect())) == [
        (0, "one two", 0)
    ]
