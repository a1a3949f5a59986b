-- One row per subject and feature, with its text and its value under the stored preprocessor.
-- uses: subject_features
SELECT
    subject, feature, feature_idx, raw,
    CASE
        WHEN feature_idx < 3 THEN coalesce(list_position(categories, raw), 0) - 1
        ELSE (raw::DOUBLE - center) / spread
    END AS encoded_value
FROM (
    UNPIVOT (SELECT subject, COLUMNS(* EXCLUDE (subject))::VARCHAR FROM subject_features)
    ON COLUMNS(* EXCLUDE (subject)) INTO NAME feature VALUE raw
)
JOIN model_features USING (feature)
