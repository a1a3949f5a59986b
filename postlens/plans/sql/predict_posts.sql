-- Each archived post under the stored model.
-- uses: archived_subjects AS subjects, margins
SELECT subject AS post_id, margin, p_high, (margin > 0)::INT AS prediction FROM margins WHERE model_name = 'full'
