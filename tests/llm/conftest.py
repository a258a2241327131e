import re

import pytest


@pytest.fixture
def python_steps(spark, monkeypatch):
    """Return a function listing Python operators in the plans of a DataFrame and prior checkpoints."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def find_python_operators(df):
        record_plan(df)
        return re.findall(r"\w*(?:Python|Arrow|Pandas)\w*", "".join(plans))

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    return find_python_operators
