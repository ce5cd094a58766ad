-- The published changes of status.
-- uses: published_changes
SELECT * FROM published_changes WHERE property = 'attr' AND prop_key = 'status'
