import json
from dataclasses import replace

import pytest

from tests.support import write_parquet
from tierforge import (
    BronzeLayer,
    ChangeSpec,
    Expectation,
    FileSource,
    GoldLayer,
    PipelineConfig,
    SilverLayer,
)


@pytest.fixture
def config(landing):
    write_parquet(
        landing / "1.parquet", key=[1, 1, 2, None], at=[1, 2, 1, 1], op=list("IUII")
    )
    bronze = BronzeLayer(
        "bronze",
        FileSource((str(landing),)),
        expectations=(Expectation("keyed", "key > 0", "drop"),),
    )
    silver = SilverLayer(
        "silver",
        "bronze",
        "upsert",
        ChangeSpec(("key",), ("at",), delete_condition="op = 'D'"),
    )
    return PipelineConfig("sales", "qa", (bronze, silver, GoldLayer("copy", "silver")))


def prepend_layers(config, *layers):
    return replace(config, layers=(*layers, *config.layers))


def select_run_rows(df, run, *columns):
    return df.filter(df.run_group_id == run.run_group_id).select(*columns)


def test_with_dependents_returns_load_order_regardless_of_input_order(config):
    extended_config = prepend_layers(config, GoldLayer("raw", "bronze"))
    assert [
        layer.name for layer in extended_config.with_dependents(["copy", "silver"])
    ] == ["silver", "copy"]
