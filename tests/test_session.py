"""Tests that explicit session configs take precedence over the library's defaults."""

from ledgerlake.session import defaults

CHOSEN = "spark.sql.files.maxRecordsPerFile"
OPEN = "spark.sql.streaming.stateStore.providerClass"


def test_defaults_apply_only_to_unset_configs_and_revert_on_exit(spark):
    session = spark.newSession()
    session.conf.set(CHOSEN, "7")
    spark_default = session.conf.get(OPEN)
    with defaults(session, {CHOSEN: "1", OPEN: "Preferred"}):
        assert [session.conf.get(key) for key in (CHOSEN, OPEN)] == ["7", "Preferred"]
    assert [session.conf.get(key) for key in (CHOSEN, OPEN)] == ["7", spark_default]
