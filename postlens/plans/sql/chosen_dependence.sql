-- The attributions of three chosen features, each beside a given partner or else the one it interacts with most.
-- uses: interaction_strengths
WITH pairs AS (
    SELECT 'hashtag_count' AS feature, 'platform' AS partner, false AS is_automatic
    UNION ALL
    SELECT feature, partner, true FROM interaction_strengths WHERE is_chosen AND feature IN ('total_views', 'platform')
)
SELECT
    own.subject AS post_id, pairs.*, if(own.feature_idx < 3, NULL, TRY_CAST(own.raw AS DOUBLE)) AS raw_value,
    own.encoded_value, own.shap_value,
    if(other.feature_idx < 3, NULL, TRY_CAST(other.raw AS DOUBLE)) AS partner_raw_value,
    other.encoded_value AS partner_encoded_value
FROM pairs
JOIN attributions AS own ON own.feature = pairs.feature
JOIN attributions AS other ON other.feature = partner AND other.subject = own.subject
