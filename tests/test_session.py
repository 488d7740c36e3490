import pytest

from jobsieve.session import changed_setting

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


@pytest.mark.parametrize("before", [None, "7"])
def test_changed_setting_is_restored_after_exception(spark, set_conf, before):
    if before:
        set_conf(CONFIG_KEY, before)
    with pytest.raises(InterruptedError), changed_setting(spark, CONFIG_KEY, "3"):
        assert spark.conf.get(CONFIG_KEY) == "3"
        raise InterruptedError
    assert spark.conf.get(CONFIG_KEY, None) == before
