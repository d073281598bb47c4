"""Jobs follow their input files when these change within one session."""

from wagerwise.plans.model_jobs import written_features


def test_feature_table_follows_changed_profiles(spark, sf0001, tmp_path):
    for name in ("wagers", "bettors", "bettor_attributes", "churn_labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    everyone = {r[0] for r in written_features(spark, str(tmp_path)).select("customer_id").collect()}
    half = sorted(everyone)[: len(everyone) // 2]
    profiles = spark.read.parquet(f"{sf0001}/bettors.parquet")
    profiles.where(profiles["customer_id"].isin(half)).write.mode("overwrite").parquet(str(tmp_path / "bettors.parquet"))
    assert sorted(r[0] for r in written_features(spark, str(tmp_path)).select("customer_id").collect()) == half
