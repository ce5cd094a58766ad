-- The published notes of each issue journal.
SELECT id, if(notes = '', NULL, '**Text not imported**') AS notes
FROM journals WHERE journalized_type = 'Issue'
