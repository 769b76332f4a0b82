import re

import pytest

from tests.llm.corpus import get_physical_plan
from wayleave.llm.tokens import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer()


@pytest.fixture
def assert_native(spark, monkeypatch):
    """Return a check that result and checkpoint plans have no Python UDFs, Cartesian products or nested loop joins."""
    dataframe_cls, plans = type(spark.range(0)), []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )

    def check_plans(result_df):
        assert plans and not re.search(
            "Python|Pandas|InArrow|Cartesian|NestedLoop",
            "".join([*plans, get_physical_plan(result_df)]),
        )

    return check_plans
