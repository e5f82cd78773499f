"""Session helpers: cluster settings and namespace placement."""

import uuid

from trackpulse import config


def test_configure_for_scale_sets_and_overrides(spark):
    keys = list(config.SCALE_SETTINGS) + list(config.SESSION_SETTINGS)
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        config.configure_for_scale(spark, shuffle_partitions=123)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "123"
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_new_namespace_lives_under_the_checkpoint_root(spark):
    name = f"trackpulse_ns_{uuid.uuid4().hex[:8]}"
    config.ensure_namespace(spark, name)
    config.ensure_namespace(spark, name)  # a second call is a no-op
    location = spark.sql(f"DESCRIBE DATABASE {name}").where("info_name = 'Location'").first()[1]
    assert config.checkpoint_root(spark).rstrip("/").replace("file:", "") in location
