-- The published changes of the six attributes that the snapshot follows.
-- uses: published_changes
SELECT * FROM published_changes
WHERE (property = 'attr'
       AND prop_key IN ('tracker', 'project', 'priority', 'status', 'assigned_to'))
   OR (property = 'cf' AND prop_key = 'resolution')
