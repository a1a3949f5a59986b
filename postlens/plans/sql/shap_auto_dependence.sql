-- The attributions of posting hour and view count, each beside the feature that it interacts with most.
-- uses: shap_auto_partner
SELECT
    subject AS post_id, own.feature, other.feature AS partner, own.raw::DOUBLE AS raw_value, own.encoded_value,
    own.shap_value, TRY_CAST(other.raw AS DOUBLE) AS partner_raw_value, other.encoded_value AS partner_encoded_value
FROM attributions AS own JOIN attributions AS other USING (subject)
WHERE (own.feature, other.feature) IN (SELECT feature, partner FROM shap_auto_partner WHERE is_chosen)
