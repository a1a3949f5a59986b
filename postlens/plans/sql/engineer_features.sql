-- The 20 features and the label of each archived post.
-- uses: archived_subjects AS subjects, subject_features
SELECT post_id, subject_features.* EXCLUDE (subject), engagement_class
FROM subject_features JOIN subjects USING (subject)
