-- How strongly each other feature interacts with posting hour and with view count.
-- uses: interaction_strengths
SELECT * FROM interaction_strengths WHERE feature IN ('post_hour', 'log_total_views')
