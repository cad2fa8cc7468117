from propensia.operators.preprocessing import fit_cleaner, fit_encoder, fit_imputer, fit_name_reset


def test_levels_that_differ_in_case_or_signs_keep_their_own_columns(spark):
    rows = [(1, "Family", 2.0), (2, "family", None), (3, "a & b", 1.0), (4, None, 0.0)]
    train = spark.createDataFrame(rows, "id int, kind string, size double")
    encoder = fit_encoder(train, ["kind", "size"])
    reset = fit_name_reset(encoder.output_features)
    again = fit_name_reset(reset.output_features)
    assert again.output_features == ["kind_Family", "kind_a___b", "kind_family_2", "size"]
    found = again.transform(reset.transform(encoder.transform(train))).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, 1.0, 0.0, 0.0, 2.0), (2, 0.0, 0.0, 1.0, None), (3, 0.0, 1.0, 0.0, 1.0), (4, 0.0, 0.0, 0.0, 0.0)]


def test_constant_with_nulls_is_still_constant_when_filled(spark):
    rows = [(i, None if i % 7 == 0 else 0.1, float(i)) for i in range(100)]
    train = spark.createDataFrame(rows, "id int, same double, other double")
    filled = fit_imputer(train, ["same", "other"]).transform(train)
    assert fit_cleaner(filled, ["same", "other"], ("id",)).output_features == ["other"]
