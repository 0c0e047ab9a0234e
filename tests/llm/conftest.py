import pytest

from shoalmark.llm import recipe


@pytest.fixture(scope="package", autouse=True)
def corpus_settings(spark):
    """Apply the corpus jobs' Spark settings to the tests in this package only."""
    recipe.configure_session(spark)
    yield
    for name in recipe.SESSION_SETTINGS:
        spark.conf.unset(name)
