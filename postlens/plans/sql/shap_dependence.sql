-- The attributions of posting hour and view count, each beside a partner feature.
-- uses: archived_subjects AS subjects, attributions
SELECT
    subject AS post_id, own.feature, other.feature AS partner, own.raw::DOUBLE AS raw_value, own.encoded_value,
    own.shap_value, other.raw::DOUBLE AS partner_raw_value, other.encoded_value AS partner_encoded_value
FROM attributions AS own JOIN attributions AS other USING (subject)
WHERE (own.feature, other.feature) IN (('post_hour', 'is_peak_hour'), ('log_total_views', 'is_video'))
