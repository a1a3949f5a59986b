-- The valid drafts, as subjects for a model.
-- uses: validate_requests
SELECT request_id AS subject, *, 0::BIGINT AS total_views FROM validate_requests WHERE is_valid
